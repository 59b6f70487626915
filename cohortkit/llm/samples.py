"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows_per_class: int) -> DataFrame:
    """Texts with their 0/1 labels, at most ``rows_per_class`` ids of each combination of labels.

    Ids are chosen by hash, so the choice does not depend on how the tables
    are laid out. Only the chosen ids, a bounded number, are broadcast.
    Rows with a null id or label are left out, and an id labelled twice counts
    with its largest labels.
    """
    known = labels.select("doc_id", *columns).dropna().groupBy("doc_id").agg(*(F.max(c).alias(c) for c in columns))
    order = F.xxhash64(F.lit("sample"), "doc_id")
    classes = [r.asDict() for r in known.select(*columns).distinct().limit(1 << len(columns)).collect()]
    chosen = None
    for values in classes:
        same = F.lit(True)
        for column, value in values.items():
            same &= F.col(column) == value
        part = known.where(same).orderBy(order, "doc_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = known.limit(0) if chosen is None else chosen
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
