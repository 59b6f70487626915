"""Jobs that follow patients over time: against reference SQL on whole tables,
and against plain Python on small tables where one id holds most rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from cohortkit.operators.ordered import PIECE, OrderedRows
from cohortkit.plans import history as H
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TEXT = ["portal_status", "birth_year_bin", "smoking_group", "omb_race", "omb_ethnicity", "first_race", "sex_assigned_at_birth"]


@pytest.fixture(scope="module")
def extract():
    """Made-up cleaned rows in extract order: (id, hours since the start, file, line, status, race); id -1 holds most."""
    draw = random.Random(2)
    rows = []
    for line in range(900):
        patient = draw.choice(["-1", "-1", "-1", "a", "b", "c", ""])
        rows.append((patient, draw.randrange(0, 4000, 50), f"f{line % 3}", line, draw.choice(["Activated", "Pending", "Pending"]), draw.choice("xy")))
    return sorted(rows, key=lambda r: r[1:4])


def cleaned(spark, rows):
    data = [(f, n, START + dt.timedelta(hours=at), p, *[s if c == "portal_status" else r for c in TEXT], int(s == "Activated")) for p, at, f, n, s, r in rows]
    schema = "src_file string, src_line long, extracted_at timestamp, patient_id string, " + ", ".join(f"{c} string" for c in TEXT)
    copies = data[::7]  # some rows landed twice
    return spark.createDataFrame(data + copies + [(*data[0][:3], None, *data[0][4:])], schema + ", activated_flag long")


def per_patient(rows):
    found = {}
    for row in rows:
        found.setdefault(row[0], []).append(row)
    return found


@pytest.mark.parametrize("pieces", [1, 12])
def test_versions_of_a_frequent_id(spark, extract, pieces):
    expected = []
    for patient, rows in per_patient(extract).items():
        starts = [r for before, r in zip([None, *rows], rows) if not before or before[4:] != r[4:]]
        ends = [r[1] for r in starts[1:]] + [None]
        expected += [(patient, n, r[4], r[5], r[1], end) for n, (r, end) in enumerate(zip(starts, ends), 1)]

    def hours(c):
        return ((F.unix_seconds(c) - int(START.timestamp())) / 3600).cast("long")

    got = H.patient_versions(cleaned(spark, extract), pieces)
    got = got.select("patient_id", "version", "portal_status", "omb_race", hours("valid_from"), hours("valid_to"))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("pieces", [1, 12])
def test_status_and_follow_up_of_visits(spark, extract, pieces):
    draw = random.Random(4)
    visits = [(n, draw.choice(["-1", "-1", "a", "none", "", None]), draw.choice([None, *range(-100, 4200, 25)]), draw.choice("pq")) for n in range(700)]
    times = {n: None if at is None else START.replace(tzinfo=None) + dt.timedelta(hours=at) for n, _, at, _ in visits}
    df = spark.createDataFrame([(n, p, times[n], d) for n, p, _, d in visits], "n long, patient_id string, visit_time timestamp_ntz, department string")
    known, expected, counted = per_patient(extract), [], {}
    for n, patient, at, department in visits:
        rows = known.get(patient, []) if at is not None else []
        before = [r for r in rows if r[1] <= at]
        after = rows[len(before) :]
        expected.append((n, before[-1][4] if before else None))
        if before and before[-1][4] != "Activated" and after:
            flags = counted.setdefault(department, {})
            flags[patient] = max(flags.get(patient, 0), int(after[0][4] == "Activated"))
    rows = cleaned(spark, extract)
    got = H.status_at_visits(df, rows, pieces)
    assert sorted((r.n, r.portal_status) for r in got.collect()) == sorted(expected)
    found = H.activation_after_visits(df, rows, pieces).collect()
    assert {r.department: (r.patients, r.activated_patients) for r in found} == {d: (len(f), sum(f.values())) for d, f in counted.items()}


def test_a_frequent_id_is_spread_over_pieces(spark, extract):
    ordered = OrderedRows(H.dated(cleaned(spark, extract)), "patient_id", H.ORDER, 12)
    sizes = ordered.rows.groupBy("patient_id", PIECE).count().collect()
    frequent = [r["count"] for r in sizes if r.patient_id == "-1"]
    assert len(frequent) >= 4 and max(frequent) < 3 * 1000 / 12


def test_survival_by_hand(spark):
    # Made-up follow-ups in race x: activated after 2 days (two patients) and 5 days; not seen again after 2 and 9 days.
    rows = []
    for patient, end, status in [("a", 2, "Activated"), ("b", 2, "Activated"), ("c", 5, "Activated"), ("d", 2, "Pending"), ("e", 9, "Pending")]:
        rows += [(patient, 0, "f", len(rows), "Pending", "x"), (patient, end * 24 + 23, "g", len(rows) + 1, status, "y")]
    rows += [("f", 0, "f", 90, "Activated", "x"), ("f", 50, "g", 91, "Pending", "x")]  # active from the start: not followed
    got = [tuple(r) for r in H.time_to_activation(cleaned(spark, rows)).orderBy("days").collect()]
    assert [r[:4] for r in got] == [("x", 2, 5, 2), ("x", 5, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([0.6, 0.3])
