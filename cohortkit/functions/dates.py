"""Parsing of visit dates typed in several formats."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted visit-date formats (Spark datetime patterns), in priority order.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy",
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy h:mm a",
    "M/d/yyyy h:mm:ss a",
    "M/d/yy",
    "yyyyMMdd",
)


# Session time zones without daylight-saving gaps: in these the parsed
# instant converts back to exactly the wall-clock time that was written.
UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Universal", "Zulu"}


def _session_in_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in UTC_ZONES


def _parse_one(c: Column, fmt: str) -> Column:
    # try_to_timestamp checks that the whole text fits and is a real calendar
    # date and time, and parses it in the session time zone. In UTC the cast
    # to timestamp_ntz returns the written wall-clock value. Elsewhere a
    # written time inside a daylight-saving gap would shift, so valid text is
    # read again with to_timestamp_ntz, which never passes through a zone.
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if _session_in_utc():
        return parsed.cast("timestamp_ntz")
    return F.when(parsed.isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def _first_of(c: Column, fmts: list[str]) -> Column:
    parsed = [_parse_one(c, f) for f in fmts]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_timestamp(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse text to ``timestamp_ntz``; text fitting no format gives null.

    The default formats are dispatched on cheap shape tests (a slash, a dash,
    eight digits, an AM/PM marker) so each row is tried against at most two
    patterns instead of failing through all of them. Other format lists are
    tried in order.
    """
    c = F.col(c) if isinstance(c, str) else c
    if tuple(formats) != DATE_FORMATS:
        return _first_of(c, list(formats))
    n = F.length(c)
    ampm = F.upper(F.substring(c, -2, 2)).isin("AM", "PM")
    colons = F.length(c) - F.length(F.regexp_replace(c, ":", ""))
    slash = (
        F.when(ampm & (colons == 1), _parse_one(c, "M/d/yyyy h:mm a"))
        .when(ampm & (colons == 2), _parse_one(c, "M/d/yyyy h:mm:ss a"))
        .when(colons == 1, _parse_one(c, "M/d/yyyy H:mm"))
        .when(colons == 2, _parse_one(c, "M/d/yyyy H:mm:ss"))
        .when(colons == 0, _first_of(c, ["M/d/yyyy", "M/d/yy"]))
    )
    out = (
        F.when(c.contains("/"), slash)
        .when((n == 10) & c.contains("-"), _parse_one(c, "yyyy-MM-dd"))
        .when((n == 19) & c.contains("-"), _parse_one(c, "yyyy-MM-dd HH:mm:ss"))
        .when(n == 8, _parse_one(c, "yyyyMMdd"))
    )
    return out.cast("timestamp_ntz")


def utc_micros(c: Column | str) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz`` read as UTC, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    seconds = F.unix_date(c.cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("second"), c) * 1_000_000).cast("bigint")
