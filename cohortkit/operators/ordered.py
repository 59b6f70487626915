"""Running values over each key's rows in order, also for keys with very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sampled rows per piece; more of them make the pieces more even.
SAMPLED = 50

PIECE = "_piece"


class OrderedRows:
    """Rows of a table in order within each key.

    A window over a key puts all its rows in one task, which fails for a
    placeholder id that holds a large share of a table. Such keys are therefore
    cut into pieces, each of about as many rows as an average shuffle partition,
    at places taken from a sample of the order columns. Windows run within
    pieces; what a piece needs to know of the others is one row, and there are
    no more pieces than twice the number of partitions, so those rows are broadcast.

    ``order_by`` must tell a key's rows apart, and its columns hold numbers or
    text without nulls. ``pieces`` is the number of pieces that the whole table
    would be cut into (default: the number of shuffle partitions).
    """

    def __init__(self, rows: DataFrame, key: str, order_by: list[str], pieces: int | None = None):
        self.key, self.order_by = key, order_by
        spark = rows.sparkSession
        place = F.struct(*order_by)
        wanted = SAMPLED * (pieces or int(spark.conf.get("spark.sql.shuffle.partitions")))
        sample = rows.select(key, place.alias("place")).sample(min(1.0, wanted / max(rows.count(), 1)), seed=1)
        frequent = sample.groupBy(key).agg(F.sort_array(F.collect_list("place")).alias("places")).where(F.size("places") > SAMPLED)
        every = F.sequence(F.lit(SAMPLED), F.size("places") - 1, F.lit(SAMPLED))
        found = frequent.select(key, F.transform(every, lambda i: F.get("places", i)).alias("_cuts"))
        cuts = found.collect()
        self.is_cut = bool(cuts)
        if not self.is_cut:
            self.rows = rows.withColumn(PIECE, F.lit(None).cast("int"))
            return
        bounds = spark.createDataFrame(cuts, found.schema)
        steps = [1 << bit for bit in reversed(range(max(len(c) for _, c in cuts).bit_length()))]
        # binary search for the number of cuts before the row
        before = F.aggregate(
            F.array(*map(F.lit, steps)),
            F.lit(0),
            lambda low, step: F.when(F.get("_cuts", low + step - 1) < place, low + step).otherwise(low),
        )
        piece = F.when(F.col("_cuts").isNotNull(), before).cast("int")
        self.rows = rows.join(F.broadcast(bounds), key, "left").withColumn(PIECE, piece).drop("_cuts")

    def _add(self, name: str, within: Column, edge: Column, carried: Column, combine) -> None:
        if not self.is_cut:
            self.rows = self.rows.withColumn(name, within)
            return
        edges = self.rows.where(F.col(PIECE).isNotNull()).groupBy(self.key, PIECE).agg(edge.alias("_edge"))
        others = edges.select(F.col(self.key).alias("_key"), F.col(PIECE).alias("_of"), carried.alias("_carried"))
        same = (F.col(self.key) == F.col("_key")) & (F.col(PIECE) == F.col("_of"))
        joined = self.rows.join(F.broadcast(others), same, "left")
        self.rows = joined.withColumn(name, combine(within, F.col("_carried"))).drop("_key", "_of", "_carried")

    def add_latest(self, name: str, value: Column, own: bool = True, later: bool = False) -> None:
        """Adds the last value that isn't null up to each row.

        Without ``own``, the row itself doesn't count. With ``later``, rows
        are taken from the end, which gives the next value instead of the last.
        """
        order = [F.desc(c) if later else F.asc(c) for c in self.order_by]
        rows = Window.partitionBy(self.key, PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
        pieces = Window.partitionBy(self.key).orderBy(F.desc(PIECE) if later else F.asc(PIECE)).rowsBetween(Window.unboundedPreceding, -1)
        place = F.when(value.isNotNull(), F.struct(*self.order_by))  # rows without a value never come first or last
        self._add(
            name,
            F.last(value, ignorenulls=True).over(rows),
            (F.min_by if later else F.max_by)(value, place),
            F.last("_edge", ignorenulls=True).over(pieces),
            F.coalesce,
        )

    def add_running_sum(self, name: str, value: Column) -> None:
        """Adds the sum of a whole-number column up to and including each row."""
        rows = Window.partitionBy(self.key, PIECE).orderBy(*self.order_by).rowsBetween(Window.unboundedPreceding, 0)
        pieces = Window.partitionBy(self.key).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
        self._add(name, F.sum(value).over(rows), F.sum(value), F.sum("_edge").over(pieces), lambda a, b: a + F.coalesce(b, F.lit(0)))
