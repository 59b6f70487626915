"""Tables made to be handed on (CSV files, the shareable table), and analyses of
subgroups, episodes and drift: against reference SQL and plain Python."""

import csv
import datetime as dt
import io
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.jobs import analysis, audits, cohort, sites
from cohortkit.plans.cohort import DIMENSIONS, MASTER_COLUMNS
from cohortkit.plans.episodes import care_episodes
from cohortkit.plans.sharing import HIDDEN_FIRST, shareable_rows
from cohortkit.plans.subgroups import lowest_subgroups, shrunken_rates
from tests.conftest import assert_matches_sql, sf_dir

JOBS = [
    (cohort, "cohort_csv_export"),
    (cohort, "shareable_patient_table"),
    (audits, "extract_drift"),
    (analysis, "lowest_engagement_subgroups"),
    (analysis, "shrunken_department_rates"),
    (analysis, "care_episodes"),
    (sites, "language_access_gap"),
    (sites, "patient_complete_record"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, folder, module, name):
    d = sf_dir(folder)
    assert_matches_sql(getattr(module, name)(spark, d), d, getattr(module, name.upper() + "_SQL"))


def patients(spark, count=600):
    """Made-up patients, unevenly spread over the characteristics."""
    draw = random.Random(8)
    rows = []
    for n in range(count):
        values = [draw.choice("aaaaab"), draw.choice("ccccd"), draw.choice("eeef"), draw.choice("gggggh"), draw.choice("iij")]
        flag = int(draw.random() < (0.2 if values[0] == "b" else 0.6))
        rows.append((str(n) if n else None, *values, flag, draw.choice(["0", "1"])))
    return rows, spark.createDataFrame(rows, ["patient_id", *DIMENSIONS, "activated_flag", "encounter_count_group"])


def test_rare_combinations_are_hidden_step_by_step(spark):
    rows, df = patients(spark)
    table = [dict(zip([*DIMENSIONS, "activated_flag", "band"], r[1:])) for r in rows]

    def alike():
        return Counter(tuple(r[d] for d in DIMENSIONS) for r in table)

    for name in HIDDEN_FIRST:
        counts = alike()
        rare = [r for r in table if counts[tuple(r[d] for d in DIMENSIONS)] < 11]
        for r in rare:
            r[name] = None
    counts = alike()
    expected = Counter(tuple(r.values()) for r in table if counts[tuple(r[d] for d in DIMENSIONS)] >= 11)
    got = shareable_rows(df).select(*DIMENSIONS, "activated_flag", "encounter_count_group").collect()
    assert Counter(map(tuple, got)) == expected and len(rows) - len(got) < 11
    assert shareable_rows(df.limit(0)).collect() == [] and shareable_rows(df.limit(10)).collect() == []


def test_subgroups_equal_full_enumeration(spark):
    rows, df = patients(spark)
    rates, sizes = {}, {}
    for named in itertools.chain.from_iterable(itertools.combinations(range(5), k) for k in range(6)):
        groups = defaultdict(list)
        for r in rows:
            groups[tuple(r[1 + i] if i in named else None for i in range(5))].append(r)
        for key, held in groups.items():
            rates[key] = sum(r[6] for r in held) / len(held)
            sizes[key] = sum(r[0] is not None for r in held)

    def broader(key):
        named = [i for i in range(5) if key[i] is not None]
        for free in itertools.chain.from_iterable(itertools.combinations(named, k) for k in range(1, len(named) + 1)):
            yield tuple(None if i in free else v for i, v in enumerate(key))

    found = {k for k in rates if any(k) and sizes[k] >= 20 and all(rates[k] < rates[b] for b in broader(k))}
    expected = {(*k, sizes[k], rates[k], 1 + sum(rates[o] < rates[k] for o in found)) for k in found}
    assert expected and {tuple(r) for r in lowest_subgroups(df, smallest=20).collect()} == expected


def test_departments_are_drawn_to_the_mean_by_hand(spark):
    data = [("big", 1000, 500), ("small", 4, 4), ("middle", 100, 30), (None, 50, 40)]
    reach = spark.createDataFrame([(d, n, k, k / n) for d, n, k in data], "department string, patients long, activated_patients long, reach double")
    total = sum(n for _, n, _ in data)
    m = sum(k for _, _, k in data) / total
    scatter = sum(n * (k / n - m) ** 2 for _, n, k in data) / (m * (1 - m))
    r = (scatter - 3) / (total - sum(n * n for _, n, _ in data) / total - 3)
    got = {x.department: x.shrunken_rate for x in shrunken_rates(reach).collect()}
    assert 0 < r < 1 and got == {d: pytest.approx((r * k + (1 - r) * m) / (r * n + 1 - r)) for d, n, k in data}
    same = reach.withColumns({"activated_patients": F.col("patients"), "reach": F.lit(1.0)})
    assert {x.shrunken_rate for x in shrunken_rates(same).collect()} == {1.0}


def test_episodes_equal_a_plain_loop(spark):
    draw = random.Random(6)
    start = dt.datetime(2024, 1, 1, 9)
    rows = [(draw.choice(["-1", "-1", "a", "", None]), start + dt.timedelta(days=draw.randrange(2000) ** 2 // 2500, hours=n % 9), n % 2) for n in range(400)]
    rows += [("a", None, 1)]
    days = defaultdict(Counter)
    for patient, time, counted in rows:
        if patient is not None and time:
            days[patient][time.date()] += counted
    expected = []
    for patient, visits in days.items():
        found = []
        for day in sorted(visits):
            if not found or (day - found[-1][-1]).days > 10:
                found.append([])
            found[-1].append(day)
        expected += [(patient, n, e[0], e[-1], len(e), sum(visits[d] for d in e)) for n, e in enumerate(found, 1)]
    df = spark.createDataFrame(rows, "patient_id string, visit_time timestamp_ntz, key_counted int")
    assert sorted(map(tuple, care_episodes(df, longest_gap=10).collect())) == sorted(expected)
