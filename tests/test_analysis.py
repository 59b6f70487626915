"""Rate analyses against reference SQL; statistics, estimates and quantiles
against brute-force computations."""

import math

import pytest

from cohortkit.jobs import analysis as A
from cohortkit.operators.stats import chi2_upper_tail, chi_square_by_dimension
from tests.conftest import assert_matches_sql, duck, sf_dir

WITH_SQL = [
    "rates_by_dimension",
    "extreme_groups",
    "rate_gap_vs_overall",
    "age_standardized_rate_by_race",
    "rate_confidence_intervals",
    "small_cell_suppressed_rates",
    "rate_by_race_and_age",
    "rate_by_usage_band",
    "usage_band_distribution",
    "encounter_counts_by_group",
    "top_utilizers",
    "encounter_monthly_volume",
    "department_activation_reach",
    "encounter_type_mix_by_activation",
    "activation_by_first_visit_year",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_analysis_matches_sql(spark, folder, name):
    d = sf_dir(folder)
    assert_matches_sql(getattr(A, name)(spark, d), d, getattr(A, name.upper() + "_SQL"))


def test_chi2_upper_tail_closed_forms():
    for x in (0.1, 1.0, 3.84, 10.0, 50.0):
        assert chi2_upper_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
        assert chi2_upper_tail(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)
    # 95th percentile of chi-square with 3 degrees of freedom
    assert chi2_upper_tail(7.814727903251178, 3) == pytest.approx(0.05, rel=1e-9)


def test_chi_square_against_brute_force(spark):
    # small made-up group counts: (dimension, value, rows, activated)
    data = [("a", "x", 10, 3), ("a", "y", 20, 15), ("a", "z", 5, 1), ("b", "only", 7, 2), ("c", "p", 4, 0), ("c", "q", 6, 0)]
    counts = spark.createDataFrame(data, "dimension string, value string, rows bigint, activated bigint")
    got = {r["dimension"]: r for r in chi_square_by_dimension(counts).collect()}
    rows = [(m, k) for d, _, m, k in data if d == "a"]
    n = sum(m for m, _ in rows)
    kk = sum(k for _, k in rows)
    stat = 0.0
    for m, k in rows:
        for obs, col_total in ((k, kk), (m - k, n - kk)):
            e = m * col_total / n
            stat += (obs - e) ** 2 / e
    assert got["a"]["statistic"] == pytest.approx(stat, rel=1e-12)
    assert got["a"]["df"] == 2 and got["a"]["groups"] == 3
    assert got["a"]["p_value"] == pytest.approx(math.exp(-stat / 2), rel=1e-9)
    assert got["b"]["statistic"] is None and got["b"]["p_value"] is None
    assert got["c"]["statistic"] is None and got["c"]["p_value"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chi_square_job_matches_counts(spark, folder):
    d = sf_dir(folder)
    got = {r["dimension"]: r for r in A.activation_chi_square(spark, d).collect()}
    counts = A.rate_confidence_intervals(spark, d).collect()
    for dim, r in got.items():
        cells = [(c["rows"], c["activated"]) for c in counts if c["dimension"] == dim]
        n = sum(m for m, _ in cells)
        kk = sum(k for _, k in cells)
        assert r["groups"] == len(cells)
        if len(cells) > 1 and 0 < kk < n:
            stat = sum((k - m * kk / n) ** 2 / (m * kk / n) + ((m - k) - m * (n - kk) / n) ** 2 / (m * (n - kk) / n) for m, k in cells)
            assert r["statistic"] == pytest.approx(stat, rel=1e-9)
            assert 0.0 <= r["p_value"] <= 1.0


def _within(approx, true):
    return abs(approx - true) <= max(0.05 * true, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_patients_by_department(spark, folder):
    d = sf_dir(folder)
    got = {r["department"]: (r["exact_rows"], r["approx_patients"]) for r in A.approx_patients_by_department(spark, d).collect()}
    sql = (
        f"SELECT {A._q.trim('DepartmentName')}, count(*), count(DISTINCT {A._q.trim('PatientDurableKey')}) "
        "FROM encounter_extract GROUP BY 1"
    )
    exact = {r[0]: (r[1], r[2]) for r in duck(d).execute(sql).fetchall()}
    assert set(got) == set(exact)
    for k, (rows, true) in exact.items():
        assert got[k][0] == rows
        assert _within(got[k][1], true), (k, got[k], true)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_patients_per_month(spark, folder):
    d = sf_dir(folder)
    got = {r["month"]: (r["encounters"], r["approx_patients"]) for r in A.approx_patients_per_month(spark, d).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(d).execute(A.ENCOUNTER_MONTHLY_VOLUME_SQL).fetchall()}
    assert set(got) == set(exact)
    for k, (rows, true) in exact.items():
        assert got[k][0] == rows and _within(got[k][1], true)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encounter_count_quantiles_rank_bound(spark, folder):
    d = sf_dir(folder)
    counts = sorted(r[0] for r in duck(d).execute(f"SELECT encounter_count FROM ({A._q.MASTER_A})").fetchall())
    n = len(counts)
    got = A.encounter_count_quantiles(spark, d).collect()
    assert [r["quantile"] for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        target = math.ceil(r["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(counts) if v == r["value"]]
        assert ranks, r
        assert min(abs(x - target) for x in ranks) <= 0.01 * n


def test_top_utilizers_is_a_prefix_of_the_full_order(spark):
    d = sf_dir("sf0.001")
    got = A.top_utilizers(spark, d).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    keys = [(-r["encounter_count"], r["patient_id"]) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_transitions_match_sql(spark, folder):
    d = sf_dir(folder)
    assert_matches_sql(A.status_transitions(spark, d), d, A.STATUS_TRANSITIONS_SQL)


def test_consecutive_pairs_stitch_chunks_of_a_hot_key(spark):
    from cohortkit.operators.sequence import consecutive_pairs

    # made-up sequences: key 'hot' has 60 rows spread over several chunks
    rows = [("hot", i, f"s{i % 4}") for i in range(60)] + [("a", 1, "x"), ("a", 2, "y"), ("b", 5, "z")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = sorted(tuple(r) for r in consecutive_pairs(df, "k", ["o"], "v", partitions=7).collect())
    want = []
    for key in ("hot", "a", "b"):
        seq = sorted((o, v) for k, o, v in rows if k == key)
        want += [(key, a[1], b[1]) for a, b in zip(seq, seq[1:])]
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_activation_by_extract_month_matches_sql(spark, folder):
    d = sf_dir(folder)
    assert_matches_sql(A.activation_by_extract_month(spark, d), d, A.ACTIVATION_BY_EXTRACT_MONTH_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_activation_by_visit_recency_matches_sql(spark, folder):
    d = sf_dir(folder)
    assert_matches_sql(A.activation_by_visit_recency(spark, d), d, A.ACTIVATION_BY_VISIT_RECENCY_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_activation_by_main_department_matches_sql(spark, folder):
    d = sf_dir(folder)
    assert_matches_sql(A.activation_by_main_department(spark, d), d, A.ACTIVATION_BY_MAIN_DEPARTMENT_SQL)
