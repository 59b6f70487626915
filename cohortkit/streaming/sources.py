"""Reading landed extract files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_extract_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 256 << 20,
) -> DataFrame:
    """Stream the Parquet extract files landing in ``landing_dir``.

    Files are taken oldest first. A micro-batch takes files up to
    ``max_bytes_per_trigger``, so that catching up on many small files takes few
    batches, or up to ``max_files_per_trigger`` files if that is given. The jobs give the same
    result however files are grouped into batches, as long as they land in
    extract order. The schema is given up front, as a stream cannot infer it
    safely.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(landing_dir)
