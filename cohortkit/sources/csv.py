"""Reading headed CSV extract files whose headers may differ between files.

Spark's CSV reader takes the header of one file and reads every other file by
position, which silently swaps columns when files order their headers
differently. This reader first collects each file's own header (only the start
of a file is read for it), then reads each group of files that share a header with that
header, and unions the groups by name. Every value stays a string; the
pandas-style NA tokens become null.

Records are numbered within their file without a shuffle: with
``multiLine`` a file is never split, so its records are consecutive in one
partition and ``monotonically_increasing_id`` increases by one per record;
subtracting the file's first id gives the record number.
"""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import READER_NA_TOKENS
from cohortkit.sources.headers import addressable

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


# Smaller files give their headers in one job that reads them whole, larger ones in a job each that stops after the first line.
WHOLE_FILE_BYTES = 32 << 20
HEADERS_AT_ONCE = 32


def file_headers(spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES) -> dict[str, list[str]]:
    """Header fields of every CSV file under ``path``, by file path; files without a line are left out.

    A job for every file would cost far more than reading it when there are
    many small ones. Only files above ``whole_file_bytes`` get their own, several of which run at a time.
    """
    size = F.col("_metadata.file_size")
    start = F.substring_index(F.substring_index("value", "\n", 1), "\r", 1)
    small = spark.read.text(path, wholetext=True).where(size <= whole_file_bytes)
    lines = {unquote(r["path"]): r["line"] for r in small.select(F.col("_metadata.file_path").alias("path"), start.alias("line")).collect()}
    large = spark.read.format("binaryFile").load(path).where(F.col("length") > whole_file_bytes).select("path").collect()

    def first_line(file: str) -> str:
        line = spark.read.text(file).first()
        return line["value"] if line else ""

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        files = [r["path"] for r in large]
        lines.update(zip(files, pool.map(first_line, files)))
    lines = {file: line.lstrip("\ufeff") for file, line in lines.items()}
    return {file: next(csv.reader(io.StringIO(line))) for file, line in lines.items() if line}


def _null_tokens(c, tokens):
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def read_raw_csv(
    spark: SparkSession, path: str, multi_line: bool = True, na_tokens: tuple[str, ...] = READER_NA_TOKENS
) -> DataFrame:
    """Read headed CSV files into string columns named by each file's header.

    Adds ``src_file`` (the file name) and ``src_line`` (the record's line
    number counting the header as 1 and each record as one line). Without
    ``multi_line`` large files are read in several splits, and records of later
    splits count from the split's first byte: numbers then have gaps but keep
    the file's order. A header
    repeated within a file keeps its first column. Values exactly equal to
    an NA token (case-sensitive, untrimmed) become null; other values keep
    their white space.
    """
    headers = file_headers(spark, path)
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in sorted(headers.items()):
        groups.setdefault(tuple(header), []).append(file)
    parts = []
    for header, files in groups.items():
        positional = ", ".join(f"`_c{i}` string" for i in range(len(header)))
        raw = (
            spark.read.options(**CSV_READ_OPTIONS)
            .option("multiLine", str(multi_line).lower())
            .schema(positional)
            .csv(files)
        )
        first_pos = {name: i for i, name in enumerate(addressable(list(header))) if header.index(header[i]) == i}
        parts.append(
            raw.select(
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_start"),
                F.monotonically_increasing_id().alias("_id"),
                *[_null_tokens(F.col(f"_c{i}"), na_tokens).alias(name) for name, i in first_pos.items()],
            )
        )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    first = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"))  # one row per split
    numbered = rows.join(first, ["_file", "_start"])
    data_cols = [c for c in rows.columns if not c.startswith("_")]
    return numbered.select(
        F.element_at(F.split("_file", "/"), -1).alias("src_file"),
        (F.col("_start") + F.col("_id") - F.col("_first") + F.lit(2)).cast("bigint").alias("src_line"),
        *data_cols,
    )
