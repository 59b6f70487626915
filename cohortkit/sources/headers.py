"""Matching inconsistent extract headers to canonical field names.

Headers match an alias when both are equal after lower-casing and removing
every character outside a-z and 0-9, so ``Patient_Durable_Key``,
``PATIENT DURABLE KEY`` and ``PatientDurableKey`` are the same field. Matching
looks only at the schema; no data row is read.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised before any row is read when a mandatory field has no header."""


@dataclass(frozen=True)
class Field:
    """A canonical field and the header aliases that feed it, by priority."""

    name: str
    aliases: tuple[str, ...]
    mandatory: bool = False


_COMPARED = frozenset(string.ascii_lowercase + string.digits)


def spelling(header: str) -> str:
    """What headers are compared by: their letters a-z, without case, and digits."""
    return "".join(filter(_COMPARED.__contains__, header.lower()))


def field_positions(columns: list[str], fields: tuple[Field, ...]) -> dict[str, int | None]:
    """Position of the column that feeds each field, or None.

    A field takes the columns of its first alias that has any. Of several
    spellings the one that comes last in the table counts; of a header that is
    repeated exactly, its first column does.
    """
    spelled = [spelling(c) for c in columns]
    found: dict[str, int | None] = {}
    for field in fields:
        found[field.name] = None
        for alias in map(spelling, field.aliases):
            same = [at for at, s in enumerate(spelled) if s == alias]
            if same:
                found[field.name] = columns.index(columns[same[-1]])
                break
    return found


def match_fields(columns: list[str], fields: tuple[Field, ...]) -> dict[str, str | None]:
    """Header of the column that feeds each field, or None."""
    return {name: None if at is None else columns[at] for name, at in field_positions(columns, fields).items()}


def addressable(headers: list[str]) -> list[str]:
    """Headers changed so that Spark can tell them apart, with the same spelling.

    Dots and back-ticks, which Spark reads as syntax, become underscores, and
    headers that differ only in case get underscores at the end.
    """
    used: set[str] = set()
    out = []
    for header in headers:
        name = header.replace(".", "_").replace("`", "_")
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        out.append(name)
    return out


def with_addressable_headers(df: DataFrame) -> DataFrame:
    """``df`` with every column reachable by name; later columns of an exactly repeated header are dropped."""
    names = addressable(df.columns)
    if names == df.columns:
        return df
    repeated = [name for at, name in enumerate(names) if df.columns.index(df.columns[at]) < at]
    return df.toDF(*names).drop(*repeated)


def missing_mandatory(columns: list[str], fields: tuple[Field, ...]) -> list[str]:
    """Canonical names of mandatory fields that no header matches, ascending."""
    matched = match_fields(columns, fields)
    return sorted(f.name for f in fields if f.mandatory and matched[f.name] is None)


def require_columns(df: DataFrame, fields: tuple[Field, ...], source: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise if a mandatory field has no header."""
    missing = missing_mandatory(df.columns, fields)
    if missing:
        raise MissingColumnsError(
            f"{source}: no header matches mandatory field(s) {', '.join(missing)}; "
            f"headers are {df.columns}"
        )
    return df


def field_column(df: DataFrame, header: str | None) -> Column:
    """Column for a matched header, or a null string when unmatched."""
    if header is None:
        return F.lit(None).cast("string")
    return df[header].cast("string")


def fill_absent_columns(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add a constant column for each name in ``defaults`` that ``df`` lacks,
    so the output schema does not depend on which optional headers matched."""
    missing = {name: F.lit(v) for name, v in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def matched(matches: dict[str, str | None], name: str, source: str = "input") -> str:
    """The header matched for ``name``, or an error naming the missing field."""
    header = matches.get(name)
    if header is None:
        raise MissingColumnsError(f"{source}: no header matches field {name}")
    return header
