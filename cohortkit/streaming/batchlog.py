"""Exactly-once output of micro-batches without deleting anything.

Each streaming job owns a root folder. A micro-batch writes each of its
outputs into a fresh folder ``<root>/<name>/batch=<id>/attempt=<uuid>`` and
then appends one commit record naming those folders to ``<root>/_commits``.
Readers use, for each batch id, only its first committed attempt, so a batch
replayed after a failure (Spark re-delivers the same rows) can never count
twice, and an attempt that failed before its commit is simply never read.

Three table shapes are read from the log:

* append tables: the union of every committed batch;
* snapshot tables: the folder written by the newest committed batch;
* keyed tables (upserts): the latest row per key, by batch id.

Runs of batches of append and keyed tables can be written once more as one
base, which reads then take instead of them.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = "batch_id bigint, committed_at timestamp_ntz, attempt string, outputs map<string,string>"
BASE_SCHEMA = "name string, first_batch bigint, batch_id bigint, committed_at timestamp_ntz, path string"


# The commit log is written down as one snapshot file every this many batches.
SNAPSHOT_EVERY = 100


class BatchLog:
    """The commit log of one streaming job. One job writes to a root at a
    time; the log is read from storage once per process and then kept
    current in memory as batches commit.

    Commit records go to ``_commits/after=<n>``, where ``n`` is the last batch
    of the newest log snapshot (``_commit_snapshots/upto=<n>``, one file with
    every first-committed record up to ``n``). Loading reads that snapshot
    and one segment, so start-up cost does not grow with the job's age.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: dict[int, dict[str, str]] | None = None
        self._segment = -1

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch={batch_id:020d}/attempt={attempt}"

    def write(self, df: DataFrame, name: str, batch_id: int, attempt: str) -> str:
        p = self.path(name, batch_id, attempt)
        df.write.mode("errorifexists").parquet(p)
        return p

    def _segment_path(self, segment: int) -> str:
        return f"{self.root}/_commits/after={segment:020d}"

    def commit(self, batch_id: int, attempt: str, outputs: dict[str, str]) -> None:
        committed = self._load()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame([(batch_id, now, attempt, outputs)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._segment_path(self._segment))
        committed.setdefault(batch_id, dict(outputs))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0 and batch_id > self._segment:
            self._snapshot(batch_id)

    def _snapshot(self, upto: int) -> None:
        """Write every first-committed record up to ``upto`` as one file and
        start a new segment after it."""
        records = [(b, None, None, o) for b, o in sorted(self._commits.items()) if b <= upto]
        snap = self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1)
        snap.write.mode("errorifexists").json(f"{self.root}/_commit_snapshots/upto={upto:020d}/attempt={uuid.uuid4().hex}")
        self._segment = upto

    def _read(self, reader) -> DataFrame | None:
        try:
            return reader()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _load(self) -> dict[int, dict[str, str]]:
        """First committed attempt of each batch, read from storage once: the
        newest complete snapshot plus the segment written after it. One small
        record per micro-batch reaches the driver."""
        if self._commits is not None:
            return self._commits
        files = self._read(
            lambda: self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.root}/_commit_snapshots").select("path").collect()
        )
        # A crash can leave an attempt without a file, or two whole ones with the same records.
        snapshots = {int(m.group(1)): r["path"] for r in files or [] if (m := re.search(r"upto=([0-9]+)/", r["path"]))}
        self._segment = max(snapshots, default=-1)
        committed: dict[int, dict[str, str]] = {}
        if self._segment >= 0:
            snap = self.spark.read.schema(COMMIT_SCHEMA).json(snapshots[self._segment])
            committed = {r["batch_id"]: dict(r["outputs"] or {}) for r in snap.collect()}
        log = self._read(lambda: self.spark.read.schema(COMMIT_SCHEMA).json(self._segment_path(self._segment)))
        if log is not None:
            first = Window.partitionBy("batch_id").orderBy("committed_at", "attempt")
            rows = log.withColumn("_r", F.row_number().over(first)).where("_r = 1").select("batch_id", "outputs").collect()
            for r in rows:
                committed.setdefault(r["batch_id"], dict(r["outputs"] or {}))
        self._commits = committed
        return committed

    def commits(self) -> list[tuple[int, dict[str, str]]]:
        """(batch id, outputs) of every committed batch, ascending."""
        return sorted(self._load().items())

    def committed_paths(self, name: str) -> list[tuple[int, str]]:
        return [(b, outputs[name]) for b, outputs in self.commits() if name in outputs]

    def _parts(self, name: str, first: int = 0, last: int | None = None) -> list[str]:
        """Folders that together hold each committed batch from ``first`` to ``last`` once: the widest bases, else the batches."""
        bases = self._bases(name)
        parts, covered = [], first - 1
        for batch, path in self.committed_paths(name):
            if batch <= covered or (last is not None and batch > last):
                continue
            ends = [end for start, end in bases if start == batch and (last is None or end <= last)]
            covered = max(ends, default=batch)
            parts.append(bases[batch, covered] if ends else path)
        return parts

    def read_append(self, name: str, schema, first: int = 0, last: int | None = None) -> DataFrame:
        """Every committed batch of an append table, or those from ``first`` to ``last``."""
        paths = self._parts(name, first, last)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact_append(
        self, name: str, schema, batch_id: int, first: int = 0, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Rewrite the batches of an append table from ``first`` to ``batch_id`` as one base, their rows merged by ``merge``."""
        self._write_base(name, first, batch_id, merge(self.read_append(name, schema, first, batch_id)))

    def read_snapshot(self, name: str, schema) -> DataFrame:
        paths = self.committed_paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(paths[-1][1])

    def _bases(self, name: str) -> dict[tuple[int, int], str]:
        """Folder of each base, by its first and last batch. One small record per compaction reaches the driver."""
        bases = self._read(lambda: self.spark.read.schema(BASE_SCHEMA).json(f"{self.root}/_bases"))
        if bases is None:
            return {}
        first = F.coalesce("first_batch", F.lit(0)).alias("first_batch")
        rows = bases.where(F.col("name") == name).orderBy(F.desc("committed_at")).select(first, "batch_id", "path").collect()
        return {(r["first_batch"], r["batch_id"]): r["path"] for r in rows}

    def read_keyed(self, name: str, schema, keys: list[str]) -> DataFrame:
        """Latest committed row per key (merge on read). Each batch holds at
        most one row per key; the grouped max over (batch id, row) runs as a
        partial aggregate."""
        # The batch id, for a base that of its last batch, comes from the path.
        batch = F.regexp_extract(F.col("_metadata.file_path"), r".*/(?:batch|base)=([0-9]+)/", 1).cast("bigint")
        paths = self._parts(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths).withColumn("_batch", batch)
        payload = [c for c in rows.columns if c not in keys and c != "_batch"]
        latest = rows.groupBy(*keys).agg(F.max(F.struct("_batch", *payload)).alias("_r"))
        return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in payload])

    def compact(self, name: str, schema, keys: list[str], batch_id: int) -> None:
        """Write the merged table as of ``batch_id`` as a new base. A base is
        an exact copy of what reads return, so writing it twice is harmless."""
        self._write_base(name, 0, batch_id, self.read_keyed(name, schema, keys))

    def _write_base(self, name: str, first: int, batch_id: int, df: DataFrame) -> None:
        path = f"{self.root}/{name}/base={batch_id:020d}/attempt={self.new_attempt()}"
        df.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame(
            [(name, first, batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), path)], BASE_SCHEMA
        )
        record.coalesce(1).write.mode("append").json(f"{self.root}/_bases")
