"""Activation-rate analyses and encounter-based analyses of site A.

Analyses that only read cleaned patient characteristics start from
patients_clean: the patient master has exactly its rows and the same
characteristic columns, so the encounter join would not change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.jobs import inputs
from cohortkit.jobs import sql_common as _q
from cohortkit.plans import analysis as A
from cohortkit.plans import cohort as plan
from cohortkit.plans import episodes, subgroups
from cohortkit.plans import transitions as T
from cohortkit.plans import utilization as U
from cohortkit.sources.extracts import ENCOUNTER_EXTRACT, PATIENT_EXTRACT, read_extract
from cohortkit.sources.headers import matched


def rates_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate for every value of the five characteristics."""
    return A.dimension_rates(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def extreme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest- and lowest-activation value of each characteristic, ties kept."""
    return A.extremes(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def rate_gap_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's rate against the overall rate and its characteristic's best."""
    return A.rate_gap_vs_overall(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def age_standardized_rate_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race rates adjusted to the overall birth-year mix."""
    return A.age_standardized_rate_by_race(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def rate_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rates with 95% Wilson score intervals."""
    return A.rate_confidence_intervals(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def activation_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of activation against each characteristic."""
    return A.activation_chi_square(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def small_cell_suppressed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by characteristic with groups under 11 patients suppressed."""
    return A.small_cell_suppressed_rates(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def rate_by_race_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate for each race category and birth-year bin combination."""
    return A.rate_by_race_and_age(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def rate_by_usage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate by encounter usage band."""
    return A.rate_by_usage_band(inputs.master(spark, data_dir, inputs.FLAG))


def usage_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and share per usage band, empty bands included."""
    return A.usage_band_distribution(spark, inputs.master(spark, data_dir, inputs.FLAG))


def encounter_counts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean encounters per patient by characteristic and activation."""
    return A.encounter_counts_by_group(inputs.master(spark, data_dir, inputs.CHARACTERISTICS))


def top_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred patients with the most encounters."""
    return A.top_utilizers(inputs.master(spark, data_dir, inputs.FLAG), 100)


def encounter_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of encounters per patient."""
    return U.encounter_count_quantiles(inputs.master(spark, data_dir, inputs.FLAG))


def encounter_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters and distinct patients per visit month."""
    return U.monthly_volume(inputs.visits(spark, data_dir))


def approx_patients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters and estimated distinct patients per visit month."""
    return U.approx_patients_per_month(inputs.visits(spark, data_dir))


def approx_patients_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct patients per department."""
    raw, m = inputs.encounters(spark, data_dir)
    return U.approx_patients_by_department(raw, m["patient_id"], matched(m, "department", "encounters"))


def department_activation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known patients per department and the share activated."""
    raw, m = inputs.encounters(spark, data_dir)
    dept = matched(m, "department", "encounters")
    return U.department_activation_reach(raw, m["patient_id"], dept, inputs.clean_patients(spark, data_dir, inputs.FLAG))


def encounter_type_mix_by_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit types of patients with and without an activated portal."""
    raw, m = inputs.encounters(spark, data_dir)
    kind = matched(m, "encounter_type", "encounters")
    return U.encounter_type_mix(raw, m["patient_id"], kind, inputs.clean_patients(spark, data_dir, inputs.FLAG))


def activation_by_first_visit_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate by the year of each patient's first recorded visit."""
    return U.activation_by_first_visit_year(inputs.clean_patients(spark, data_dir, inputs.FLAG), inputs.visits(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portal-status changes between consecutive extracts of each patient."""
    rows = plan.clean_patient_rows(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT)
    return T.status_transitions(rows)


def activation_by_extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort activation as it stood at the end of each extract month."""
    rows = plan.clean_patient_rows(read_extract(spark, data_dir, PATIENT_EXTRACT), PATIENT_EXTRACT)
    return T.activation_by_extract_month(rows)


def activation_by_visit_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate by days since each patient's last visit."""
    return A.activation_by_visit_recency(inputs.master(spark, data_dir, inputs.FLAG))


def activation_by_main_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation rate by each patient's most-visited department."""
    raw, m = inputs.encounters(spark, data_dir)
    dept = matched(m, "department", "encounters")
    return U.activation_by_main_department(raw, m["patient_id"], dept, inputs.clean_patients(spark, data_dir, inputs.FLAG))


def lowest_engagement_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of characteristics with a lower rate than every broader group."""
    return subgroups.lowest_subgroups(inputs.clean_patients(spark, data_dir, inputs.CHARACTERISTICS))


def shrunken_department_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation reach per department, with small departments drawn towards the overall rate."""
    return subgroups.shrunken_rates(department_activation_reach(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's visits grouped into episodes with gaps of at most 30 days."""
    return episodes.care_episodes(plan.encounter_rows(read_extract(spark, data_dir, ENCOUNTER_EXTRACT), ENCOUNTER_EXTRACT))


# Reference SQL (DuckDB, tables registered as views under their names).

_DIMS = ("birth_year_bin", "omb_race", "omb_ethnicity", "smoking_group", "sex_assigned_at_birth")
_LONG = (
    f"SELECT patient_id, activated_flag, encounter_count, dimension, value FROM ({_q.MASTER_A}) "
    f"UNPIVOT (value FOR dimension IN ({', '.join(_DIMS)}))"
)
_RATE = "sum(activated_flag)::DOUBLE / count(*)::DOUBLE"

RATES_BY_DIMENSION_SQL = (
    f"SELECT dimension, value, count(patient_id)::BIGINT AS n, {_RATE} AS activation_rate FROM ({_LONG}) GROUP BY ALL"
)

EXTREME_GROUPS_SQL = (
    "SELECT dimension, 'highest' AS extreme, value, n, activation_rate FROM ("
    f"SELECT *, max(activation_rate) OVER (PARTITION BY dimension) AS hi FROM ({RATES_BY_DIMENSION_SQL})) "
    "WHERE activation_rate = hi UNION ALL "
    "SELECT dimension, 'lowest', value, n, activation_rate FROM ("
    f"SELECT *, min(activation_rate) OVER (PARTITION BY dimension) AS lo FROM ({RATES_BY_DIMENSION_SQL})) "
    "WHERE activation_rate = lo"
)

RATE_GAP_VS_OVERALL_SQL = (
    "SELECT dimension, value, n, activation_rate, overall_rate, activation_rate - overall_rate AS gap, "
    "CASE WHEN best <> 0 THEN activation_rate / best END AS ratio_to_best FROM ("
    "SELECT *, max(activation_rate) OVER (PARTITION BY dimension) AS best, "
    f"(SELECT {_RATE} FROM ({_q.CLEAN_A})) AS overall_rate FROM ({RATES_BY_DIMENSION_SQL}))"
)

AGE_STANDARDIZED_RATE_BY_RACE_SQL = (
    "SELECT omb_race, sum(n)::BIGINT AS n, sum(k)::DOUBLE / sum(m)::DOUBLE AS crude_rate, "
    "list_reduce(list(w::DOUBLE * (k::DOUBLE / m::DOUBLE) ORDER BY birth_year_bin), lambda a, b: a + b) "
    "/ sum(w)::DOUBLE AS adjusted_rate FROM ("
    "SELECT omb_race, birth_year_bin, count(patient_id) AS n, sum(activated_flag) AS k, count(*) AS m "
    f"FROM ({_q.CLEAN_A}) GROUP BY ALL) c JOIN ("
    f"SELECT birth_year_bin, count(*) AS w FROM ({_q.CLEAN_A}) GROUP BY ALL) b USING (birth_year_bin) GROUP BY omb_race"
)

_Z = 1.959963984540054
RATE_CONFIDENCE_INTERVALS_SQL = (
    "SELECT dimension, value, rows, activated, p AS activation_rate, "
    f"(p + {_Z * _Z!r} / (2.0 * m)) / (1.0 + {_Z * _Z!r} / m) - {_Z!r} * sqrt(p * (1.0 - p) / m + {_Z * _Z!r} / (4.0 * m * m)) / (1.0 + {_Z * _Z!r} / m) AS lower, "
    f"(p + {_Z * _Z!r} / (2.0 * m)) / (1.0 + {_Z * _Z!r} / m) + {_Z!r} * sqrt(p * (1.0 - p) / m + {_Z * _Z!r} / (4.0 * m * m)) / (1.0 + {_Z * _Z!r} / m) AS upper "
    "FROM (SELECT dimension, value, count(*)::BIGINT AS rows, sum(activated_flag)::BIGINT AS activated, "
    f"count(*)::DOUBLE AS m, {_RATE} AS p FROM ({_LONG}) GROUP BY ALL)"
)

SMALL_CELL_SUPPRESSED_RATES_SQL = (
    "SELECT dimension, value, CASE WHEN n >= 11 THEN n END AS n, CASE WHEN n >= 11 THEN activation_rate END "
    f"AS activation_rate, n < 11 AS suppressed FROM ({RATES_BY_DIMENSION_SQL})"
)

RATE_BY_RACE_AND_AGE_SQL = (
    f"SELECT omb_race, birth_year_bin, count(patient_id)::BIGINT AS n, {_RATE} AS activation_rate "
    f"FROM ({_q.CLEAN_A}) GROUP BY ALL"
)

RATE_BY_USAGE_BAND_SQL = (
    f"SELECT encounter_count_group, count(patient_id)::BIGINT AS n, {_RATE} AS activation_rate "
    f"FROM ({_q.MASTER_A}) GROUP BY ALL"
)

USAGE_BAND_DISTRIBUTION_SQL = (
    "SELECT b.encounter_count_group, coalesce(c.patients, 0)::BIGINT AS patients, "
    f"coalesce(c.patients, 0)::DOUBLE / (SELECT count(*) FROM ({_q.MASTER_A}))::DOUBLE AS share "
    "FROM (VALUES ('0'), ('1'), ('2-3'), ('4-10'), ('11+')) b(encounter_count_group) LEFT JOIN ("
    f"SELECT encounter_count_group, count(*) AS patients FROM ({_q.MASTER_A}) GROUP BY ALL) c USING (encounter_count_group)"
)

ENCOUNTER_COUNTS_BY_GROUP_SQL = (
    "SELECT dimension, value, activated_flag, count(*)::BIGINT AS patients, "
    f"sum(encounter_count)::DOUBLE / count(*)::DOUBLE AS mean_encounters FROM ({_LONG}) GROUP BY ALL"
)

TOP_UTILIZERS_SQL = (
    "SELECT (row_number() OVER (ORDER BY encounter_count DESC, patient_id))::INTEGER AS position, patient_id, "
    f"encounter_count, activated_flag FROM ({_q.MASTER_A}) WHERE patient_id IS NOT NULL "
    "ORDER BY encounter_count DESC, patient_id LIMIT 100"
)

_VISITS = (
    f"SELECT {_q.trim('PatientDurableKey')} AS patient_id, {_q.parse_date('Date')} AS visit_time, "
    f"{_q.trim('DepartmentName')} AS department, EncounterType FROM encounter_extract"
)

ENCOUNTER_MONTHLY_VOLUME_SQL = (
    "SELECT CAST(date_trunc('month', visit_time) AS DATE) AS month, count(*)::BIGINT AS encounters, "
    f"count(DISTINCT patient_id)::BIGINT AS patients FROM ({_VISITS}) WHERE visit_time IS NOT NULL GROUP BY 1"
)

DEPARTMENT_ACTIVATION_REACH_SQL = (
    "SELECT department, count(*)::BIGINT AS patients, sum(activated_flag)::BIGINT AS activated_patients, "
    "sum(activated_flag)::DOUBLE / count(*)::DOUBLE AS reach FROM ("
    f"SELECT DISTINCT v.department, v.patient_id, c.activated_flag FROM ({_VISITS}) v "
    f"JOIN ({_q.CLEAN_A}) c ON v.patient_id = c.patient_id) GROUP BY department"
)

ENCOUNTER_TYPE_MIX_BY_ACTIVATION_SQL = (
    "SELECT encounter_type, activated_flag, encounters, "
    "encounters::DOUBLE / (sum(encounters) OVER (PARTITION BY activated_flag))::DOUBLE AS share FROM ("
    "SELECT v.EncounterType AS encounter_type, c.activated_flag, count(*)::BIGINT AS encounters "
    f"FROM ({_VISITS}) v JOIN ({_q.CLEAN_A}) c ON v.patient_id = c.patient_id GROUP BY ALL)"
)

ACTIVATION_BY_FIRST_VISIT_YEAR_SQL = (
    "SELECT year(f.first_visit)::INTEGER AS first_visit_year, count(c.patient_id)::BIGINT AS n, "
    f"sum(c.activated_flag)::DOUBLE / count(*)::DOUBLE AS activation_rate FROM ({_q.CLEAN_A}) c LEFT JOIN ("
    f"SELECT patient_id, min(visit_time) AS first_visit FROM ({_VISITS}) WHERE patient_id IS NOT NULL GROUP BY 1) f "
    "ON c.patient_id = f.patient_id GROUP BY 1"
)

STATUS_TRANSITIONS_SQL = (
    "SELECT portal_status AS from_status, next_status AS to_status, count(*)::BIGINT AS transitions, "
    "count(DISTINCT patient_id)::BIGINT AS patients FROM ("
    "SELECT patient_id, portal_status, lead(portal_status) OVER (PARTITION BY patient_id "
    "ORDER BY extracted_at, src_file, src_line) AS next_status FROM ("
    f"SELECT DISTINCT ON (src_file, src_line) * FROM ({_q.clean_rows('patient_extract', _q.PATIENT_HEADERS_A)}) "
    "WHERE patient_id IS NOT NULL)) WHERE next_status IS NOT NULL GROUP BY ALL"
)

ACTIVATION_BY_EXTRACT_MONTH_SQL = (
    "WITH r AS (SELECT DISTINCT ON (src_file, src_line) patient_id, extracted_at, src_file, src_line, activated_flag, "
    "CAST(date_trunc('month', timezone('UTC', extracted_at)) AS DATE) AS month "
    f"FROM ({_q.clean_rows('patient_extract', _q.PATIENT_HEADERS_A)}) WHERE patient_id IS NOT NULL), "
    "m AS (SELECT DISTINCT month FROM r), "
    "latest AS (SELECT m.month, r.patient_id, r.activated_flag FROM m JOIN r ON r.month <= m.month "
    "QUALIFY row_number() OVER (PARTITION BY m.month, r.patient_id "
    "ORDER BY r.extracted_at DESC, r.src_file DESC, r.src_line DESC) = 1) "
    "SELECT month, count(*)::BIGINT AS patients, sum(activated_flag)::BIGINT AS activated, "
    "sum(activated_flag)::DOUBLE / count(*)::DOUBLE AS activation_rate FROM latest GROUP BY month"
)

ACTIVATION_BY_VISIT_RECENCY_SQL = (
    f"WITH m AS ({_q.MASTER_A}) "
    "SELECT CASE WHEN d IS NULL THEN 'no dated visit' WHEN d <= 90 THEN '0-90 days' WHEN d <= 180 THEN '91-180 days' "
    "WHEN d <= 365 THEN '181-365 days' WHEN d <= 730 THEN '1-2 years' ELSE 'over 2 years' END AS recency_band, "
    f"count(patient_id)::BIGINT AS n, {_RATE} AS activation_rate FROM ("
    "SELECT patient_id, activated_flag, (SELECT CAST(max(last_encounter_date) AS DATE) FROM m) "
    "- CAST(last_encounter_date AS DATE) AS d FROM m) GROUP BY 1"
)

ACTIVATION_BY_MAIN_DEPARTMENT_SQL = (
    "SELECT d.main_department, count(c.patient_id)::BIGINT AS n, "
    "sum(c.activated_flag)::DOUBLE / count(*)::DOUBLE AS activation_rate "
    f"FROM ({_q.CLEAN_A}) c JOIN (SELECT patient_id, department AS main_department FROM ("
    "SELECT patient_id, department, count(*) AS k FROM ("
    f"SELECT {_q.trim('PatientDurableKey')} AS patient_id, {_q.trim('DepartmentName')} AS department "
    "FROM encounter_extract) WHERE patient_id IS NOT NULL GROUP BY ALL) "
    "QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY k DESC, department ASC NULLS FIRST) = 1) d "
    "ON c.patient_id = d.patient_id GROUP BY d.main_department"
)

LOWEST_ENGAGEMENT_SUBGROUPS_SQL = (
    f"WITH g AS (SELECT {', '.join(_DIMS)}, grouping({', '.join(_DIMS)})::INTEGER AS open, count(patient_id)::BIGINT AS n, "
    f"{_RATE} AS activation_rate FROM ({_q.CLEAN_A}) GROUP BY CUBE ({', '.join(_DIMS)})), "
    "lower AS (SELECT * FROM g WHERE n >= 100 AND open < 31 AND NOT EXISTS (SELECT 1 FROM g b "
    "WHERE b.open <> g.open AND (b.open & g.open) = g.open AND b.activation_rate <= g.activation_rate AND "
    + " AND ".join(f"(b.open & {16 >> i} > 0 OR b.{d} = g.{d})" for i, d in enumerate(_DIMS))
    + f")) SELECT {', '.join(_DIMS)}, n, activation_rate, (rank() OVER (ORDER BY activation_rate))::INTEGER AS position FROM lower"
)

SHRUNKEN_DEPARTMENT_RATES_SQL = (
    f"WITH d AS ({DEPARTMENT_ACTIVATION_REACH_SQL}), "
    "t AS (SELECT count(*) - 1.0::DOUBLE AS k, sum(patients)::DOUBLE AS n, sum(patients::DOUBLE * patients) AS squares, "
    "sum(activated_patients)::DOUBLE / sum(patients) AS m FROM d), "
    "s AS (SELECT k, n, squares, m, (SELECT sum(patients * (reach - m) * (reach - m)) FROM d) / nullif(m * (1 - m), 0) AS scatter FROM t), "
    "r AS (SELECT m, least(greatest(coalesce((scatter - k) / nullif(n - squares / n - k, 0), 0), 0), 1) AS r FROM s) "
    "SELECT d.*, (r * activated_patients + (1 - r) * m) / (r * patients + 1 - r) AS shrunken_rate FROM d, r"
)

CARE_EPISODES_SQL = (
    f"WITH v AS (SELECT {_q.trim('PatientDurableKey')} AS patient_id, CAST({_q.parse_date('Date')} AS DATE) AS day, EncounterKey "
    "FROM encounter_extract), "
    "d AS (SELECT patient_id, day, count(nullif(EncounterKey, '')) AS k FROM v WHERE patient_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL), "
    "s AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) <= 30 THEN 0 ELSE 1 END AS starts FROM d), "
    "e AS (SELECT *, (sum(starts) OVER (PARTITION BY patient_id ORDER BY day))::BIGINT AS episode FROM s) "
    "SELECT patient_id, episode, min(day) AS start_date, max(day) AS end_date, count(*)::BIGINT AS visit_days, "
    "sum(k)::BIGINT AS encounter_count FROM e GROUP BY ALL"
)
