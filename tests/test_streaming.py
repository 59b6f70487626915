"""Streaming jobs stopped and restarted part-way end equal to the batch jobs."""

import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.plans import cohort as plan
from cohortkit.streaming import jobs
from cohortkit.streaming.sources import read_extract_stream
from tests.conftest import rows_of, sf_dir


def _land_files(spark, table, folder, files):
    """Copy the rows of the given extract files into ``folder``, one Parquet
    file each, with modification times in extract order."""
    src = spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for seq, name in files:
        out = os.path.join(folder, f"{seq:04d}")
        src.where(F.col("src_file") == name).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (1_600_000_000 + seq, 1_600_000_000 + seq))
    return src


def _files_in_order(spark, table):
    src = spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet")
    firsts = src.groupBy("src_file").agg(F.min("extracted_at").alias("t"))
    ranked = firsts.select("src_file", F.row_number().over(Window.orderBy("t", "src_file")).alias("seq"))
    return [(r["seq"], r["src_file"]) for r in ranked.orderBy("seq").collect()]


def _run_in_two_parts(spark, table, run):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, root = os.path.join(base, "landing"), os.path.join(base, "job")
    files = _files_in_order(spark, table)
    half = len(files) // 2
    src = _land_files(spark, table, landing, files[:half])
    run(read_extract_stream(spark, landing + "/*", src.schema), root)
    _land_files(spark, table, landing, files[half:])
    return src, run(read_extract_stream(spark, landing + "/*", src.schema), root)


def test_encounter_summary_stream_resumes(spark):
    src, got = _run_in_two_parts(
        spark, "encounter_extract", lambda s, root: jobs.encounter_summary_stream(spark, s, root)
    )
    assert rows_of(got) == rows_of(plan.encounter_summary(src))


def test_patients_clean_stream_resumes(spark):
    box = {}

    def run(stream, root):
        jobs.patients_clean_stream(spark, stream, root)
        box["root"] = root
        return jobs.read_patients_clean(spark, root)

    src, got = _run_in_two_parts(spark, "patient_extract", run)
    assert rows_of(got) == rows_of(plan.patients_clean(src))
    summary = jobs.read_summary_smoking(spark, box["root"])
    assert rows_of(summary) == rows_of(plan.summary_by(plan.patients_clean(src), "smoking_group"))


def test_patient_current_stream_resumes(spark):
    src, got = _run_in_two_parts(spark, "patient_extract", lambda s, root: jobs.patient_current_stream(spark, s, root))
    rows = plan.clean_patient_rows(src)
    order = [F.col(c).desc() for c in ("extracted_at", "src_file", "src_line")]
    last = rows.withColumn("_r", F.row_number().over(Window.partitionBy("patient_id").orderBy(*order)))
    assert rows_of(got) == rows_of(last.where("_r = 1").select(*plan.CLEAN_COLUMNS))


def test_keyed_table_reads_the_same_after_compaction(spark):
    import tempfile as _t

    from cohortkit.streaming.batchlog import BatchLog

    log = BatchLog(spark, _t.mkdtemp(prefix="batchlog-test-"))
    schema = "k string, v bigint"
    # made-up upserts: batch 0 inserts a and b, batch 1 updates a, batch 2 adds c
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]
    for i, rows in enumerate(batches):
        attempt = log.new_attempt()
        log.commit(i, attempt, {"t": log.write(spark.createDataFrame(rows, schema), "t", i, attempt)})
        if i == 1:
            log.compact("t", schema, ["k"], i)
    # a replayed batch 1 with other content is ignored: its first commit wins
    attempt = log.new_attempt()
    log.commit(1, attempt, {"t": log.write(spark.createDataFrame([("a", 99)], schema), "t", 1, attempt)})
    got = sorted(tuple(r) for r in log.read_keyed("t", schema, ["k"]).collect())
    assert got == [("a", 2), ("b", 1), ("c", 3)]


def test_commit_log_snapshots_keep_every_batch(spark, monkeypatch):
    import tempfile as _t

    from cohortkit.streaming import batchlog

    monkeypatch.setattr(batchlog, "SNAPSHOT_EVERY", 3)
    root = _t.mkdtemp(prefix="batchlog-snap-")
    log = batchlog.BatchLog(spark, root)
    for i in range(8):
        log.commit(i, log.new_attempt(), {"t": f"p{i}"})
    # a replay of batch 1 after its snapshot must not replace the first commit
    log.commit(1, log.new_attempt(), {"t": "replayed"})
    fresh = batchlog.BatchLog(spark, root)
    assert fresh.commits() == [(i, {"t": f"p{i}"}) for i in range(8)]
    assert os.path.isdir(os.path.join(root, "_commit_snapshots"))


def test_append_table_reads_the_same_after_compaction(spark):
    import tempfile as _t

    from cohortkit.streaming.batchlog import BatchLog

    log = BatchLog(spark, _t.mkdtemp(prefix="batchlog-append-"))
    schema = "k string"
    for i in range(5):
        attempt = log.new_attempt()
        log.commit(i, attempt, {"t": log.write(spark.createDataFrame([(f"r{i}",)], schema), "t", i, attempt)})
        if i == 2:
            log.compact_append("t", schema, i)
    assert sorted(r[0] for r in log.read_append("t", schema).collect()) == [f"r{i}" for i in range(5)]


def _ranges(root):
    """First and last batch of each rewritten run of batches."""
    records = []
    for name in os.listdir(os.path.join(root, "_bases")):
        if name.endswith(".json"):
            with open(os.path.join(root, "_bases", name)) as f:
                records += [json.loads(line) for line in f]
    return sorted((r["first_batch"], r["batch_id"]) for r in records)


def _landed(spark, table):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = _land_files(spark, table, os.path.join(base, "landing"), _files_in_order(spark, table))
    return src, os.path.join(base, "landing") + "/*", os.path.join(base, "job")


def test_many_small_files_take_one_batch_and_no_state(spark):
    src, landing, root = _landed(spark, "encounter_extract")
    got = jobs.encounter_summary_stream(spark, read_extract_stream(spark, landing, src.schema, max_bytes_per_trigger=1 << 30), root)
    assert rows_of(got) == rows_of(plan.encounter_summary(src))
    assert len(os.listdir(os.path.join(root, "encounter_counts"))) == 1
    assert not os.path.exists(os.path.join(root, "_checkpoint", "state"))


def test_runs_of_batches_are_rewritten_once_per_length(spark, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    src, landing, root = _landed(spark, "encounter_extract")
    stream = read_extract_stream(spark, landing, src.schema, max_files_per_trigger=1)
    got = jobs.encounter_upsert_stream(spark, stream, root)
    batches = len(_files_in_order(spark, "encounter_extract"))
    runs = [(end - size + 1, end) for end in range(batches) for size in [(end + 1) & -(end + 1)] if size > 1]
    assert _ranges(root) == sorted(runs)
    last = Window.partitionBy("EncounterKey").orderBy(*[F.col(c).desc() for c in ("extracted_at", "src_file", "src_line")])
    keyed = src.where("EncounterKey != ''").withColumn("_r", F.row_number().over(last)).where("_r = 1")
    columns = ("src_file", "src_line")
    assert rows_of(got.select("encounter_key", *columns)) == rows_of(keyed.select(F.col("EncounterKey").alias("encounter_key"), *columns))


def test_seen_patients_are_kept_on_disk_and_settings_stay(spark):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    src, landing, root = _landed(spark, "patient_extract")
    jobs.patients_clean_stream(spark, read_extract_stream(spark, landing, src.schema), root)
    assert spark.conf.get(name, None) == before
    with open(os.path.join(root, "_checkpoint", "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
