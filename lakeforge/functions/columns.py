"""Scalar column functions, all native Spark expressions.

They stay inside whole-stage code generation; none of them calls Python.
Each takes and returns a ``Column`` (names are accepted where noted).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str

# SAS stores dates as days since this day.
SAS_EPOCH = "1960-01-01"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c).cast("bigint"))


def from_epoch_ms_seconds(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp with the fraction of a second dropped."""
    return F.timestamp_seconds(F.floor(_col(c).cast("bigint") / 1000))


def calendar_parts(c: ColumnOrName) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp.

    The year is the calendar year, not the ISO week year, so 2016-01-01 is
    week 53 of year 2016.
    """
    ts = _col(c)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }


# Weekday numberings: first day named, then the number it gets.
WEEKDAY_CONVENTIONS = ("monday0", "sunday0", "monday1", "sunday1")


def weekday(c: ColumnOrName, convention: str = "monday1") -> Column:
    """Day of week under one of four numberings.

    ``monday0``: Monday=0..Sunday=6; ``sunday0``: Sunday=0..Saturday=6;
    ``monday1`` (ISO): Monday=1..Sunday=7; ``sunday1``: Sunday=1..Saturday=7.
    """
    d = _col(c)
    if convention == "monday0":
        return F.weekday(d)
    if convention == "sunday0":
        return F.dayofweek(d) - 1
    if convention == "monday1":
        return F.weekday(d) + 1
    if convention == "sunday1":
        return F.dayofweek(d)
    raise ValueError(f"unknown weekday convention {convention!r}")


def from_sas_days(c: ColumnOrName) -> Column:
    """SAS day numbers (days since 1960-01-01, as doubles) to dates; NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), _col(c).cast("int"))


def day_label(c: ColumnOrName) -> Column:
    """Two-digit day of month of a date, e.g. '07'."""
    return F.date_format(_col(c), "dd")


# Character classes for keep_chars.
CAPITALS_AND_DIGITS = "A-Z0-9"
LETTERS = "A-Za-z"
ALPHANUMERICS = "A-Za-z0-9"


def keep_chars(c: ColumnOrName, allowed: str) -> Column:
    """Delete every character outside the regex class ``allowed``."""
    return F.regexp_replace(_col(c), f"[^{allowed}]", "")


def strip_outer(c: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs (``trim`` alone leaves tabs)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def clean_label(c: ColumnOrName) -> Column:
    """Remove every apostrophe, then trim outer spaces and tabs."""
    return strip_outer(F.regexp_replace(_col(c), "'", ""))


# Country labels that name no real country start with one of these.
INVALID_LABEL_PREFIXES = ("INVALID", "Collapsed", "No Country")


def collapse_invalid(c: ColumnOrName) -> Column:
    """Fold invalid, collapsed or missing country labels to 'INVALID'."""
    label = _col(c)
    pattern = "^(" + "|".join(INVALID_LABEL_PREFIXES) + ")"
    return F.when(label.rlike(pattern), F.lit("INVALID")).otherwise(label)


def city_key(c: ColumnOrName) -> Column:
    """Join key for city names: tabs removed, lower case, outer spaces trimmed."""
    return F.trim(F.lower(F.regexp_replace(_col(c), "\t", "")))


def sentence_case(c: ColumnOrName) -> Column:
    """First character upper-cased and the rest lower-cased; NULL stays NULL."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def split_item(c: ColumnOrName, sep: str, i: int) -> Column:
    """The ``i``-th (0-based) piece of a split, NULL when out of range."""
    return F.get(F.split(_col(c), sep), i)


def coordinates(c: ColumnOrName, order: Sequence[str] = ("latitude", "longitude")) -> dict[str, Column]:
    """Split 'a, b' at the first comma into two trimmed doubles named by ``order``.

    A part that is not a number gives NULL.
    """
    parts = F.split(_col(c), ",", 2)
    return {
        name: F.trim(F.get(parts, i)).try_cast("double") for i, name in enumerate(order)
    }


def region_suffix(c: ColumnOrName, width: int | None = None) -> Column:
    """'US-CA' to 'CA': everything after the first dash, or characters 4 and 5."""
    s = _col(c)
    if width is not None:
        return F.substring(s, 4, width)
    return F.get(F.split(s, "-", 2), 1)


def round_half_up(c: ColumnOrName, scale: int) -> Column:
    """Round to ``scale`` places with halves away from zero."""
    return F.round(_col(c), scale)


def to_decimal(c: ColumnOrName, scale: int, precision: int = 18) -> Column:
    """Round to ``scale`` places as a decimal, the way a numeric(p, s) column stores it."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def looks_numeric(c: ColumnOrName) -> Column:
    """True when the text is an unsigned decimal: digits, optionally '.digits'."""
    return _col(c).rlike(UNSIGNED_DECIMAL)


def assign_category(key: Sequence[ColumnOrName], choices: Sequence[str], seed: int = 0) -> Column:
    """One of ``choices`` per row, uniform over keys and repeatable.

    The pick is a 64-bit hash of the key columns and the seed, so the same
    key, choices and seed give the same label in every run and partitioning.
    """
    if not choices:
        raise ValueError("choices must not be empty")
    h = F.xxhash64(F.lit(seed), *[_col(k) for k in key])
    idx = F.pmod(h, F.lit(len(choices)))
    return F.get(F.array(*[F.lit(x) for x in choices]), idx.cast("int"))


def text_of_number(c: ColumnOrName) -> Column:
    """Render a code as text; whole-number doubles lose their '.0' ('582')."""
    v = _col(c)
    return F.when(v == F.floor(v), F.floor(v).cast("bigint").cast("string")).otherwise(v.cast("string"))


def digits_only_int(c: ColumnOrName) -> Column:
    """Text of digits as an int; NULL, empty or non-digit text gives NULL."""
    s = _col(c)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("int"))


def number_text_to_long(c: ColumnOrName) -> Column:
    """Numeric text such as '1.54107E+12' to the nearest bigint; junk gives NULL."""
    return F.round(_col(c).try_cast("double")).try_cast("bigint")
