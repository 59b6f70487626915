"""Generic profiling operators: repeated rows, value counts, column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def whole_row_counts(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity in ``_copies``.

    A grouped count over every column: partial aggregation collapses repeated
    rows before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def row_copies(df: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Distinct rows with their multiplicity in ``_copies``.

    With ``identity`` given, rows equal in those columns are known to be
    copies of each other (landed extracts: ``src_file`` and ``src_line``), so
    only the identity columns are shuffled instead of whole rows.
    """
    if identity is None:
        return whole_row_counts(df)
    return df.groupBy(*identity).agg(F.count(F.lit(1)).alias("_copies"))


def repeated_rows_by(df: DataFrame, key: str, identity: list[str] | None = None) -> DataFrame:
    """Per ``key``: ``rows`` and ``repeated_rows`` (rows minus distinct whole rows).
    ``key`` must be one of the ``identity`` columns when those are given."""
    return (
        row_copies(df, identity)
        .groupBy(key)
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        )
    )


def stack_columns(df: DataFrame, columns: dict[str, Column], name: str = "field", value: str = "value") -> DataFrame:
    """Long form: one row per input row and entry of ``columns`` (nulls kept)."""
    pairs = F.array(*[F.struct(F.lit(k).alias(name), c.cast("string").alias(value)) for k, c in columns.items()])
    return df.select(F.inline(pairs))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values and, for text
    columns, the shortest and longest value in characters.

    The table is stacked into (column, value) pairs and counted per distinct
    pair first, so every later step works on distinct values only. An empty
    table gives a row of zeros per column.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    def entry(f):
        v = F.col(f"`{f.name}`").cast("string")
        n = F.length(v)
        return F.struct(
            F.lit(f.name).alias("column_name"),
            v.alias("value"),
            (n if f.name in text_cols else F.lit(None).cast("int")).alias("len"),
        )

    stacked = df.select(F.inline(F.array(*[entry(f) for f in df.schema.fields])))
    per_value = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("c"), F.min("len").alias("len")
    )
    none = [F.struct(F.lit(c), F.lit(None).cast("string"), F.lit(0).cast("bigint"), F.lit(None).cast("int")) for c in df.columns]
    counted = per_value.union(df.sparkSession.range(1).select(F.inline(F.array(*none))))
    return counted.groupBy("column_name").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.min("len").cast("int").alias("min_length"),
        F.max("len").cast("int").alias("max_length"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The sorted non-null values of a column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def table_shape(df: DataFrame, stage: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One row: the stage name, its row count and its column count (helper
    columns in ``exclude`` not counted)."""
    n_cols = len([c for c in df.columns if c not in exclude])
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_columns"),
    )
