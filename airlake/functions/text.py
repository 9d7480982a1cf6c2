"""Column expressions for the raw text of the feeds: readings, dates and names.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned plain decimal: optional digits, optional point, at least one digit.
# ``\z`` anchors at the true end of the text (Java's ``$`` also matches before a
# final line break, which would let "12\n" through).
PLAIN_NUMBER = r"^[0-9]*\.?[0-9]+\z"

# A decimal number with an optional sign and an optional exponent, e.g. -5, 1e2.
SIGNED_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Markers that the feeds use for a missing reading.
MISSING_MARKERS = ("NA", "None")

# What ``\s`` matches in a pattern.
WHITE_SPACE = " \t\n\x0b\f\r"

# Day layouts accepted in date text, with an optional time of day after a space.
_TIME = r"(?: ([01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
_DMY = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}" + _TIME + r"\z"
_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME + r"\z"
_DMY_HOUR = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"
_YMD_HOUR = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c: Column | str) -> Column:
    """The text as a double when it is an unsigned plain decimal, else NULL."""
    c = _c(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def clean_reading(c: Column | str, scale: int = 0) -> Column:
    """A plain-decimal reading rounded half-up to ``scale`` decimals; other text is NULL.

    Fractional scales round the exact decimal value of the text (``0.45`` gives
    0.5), not its nearest binary double.
    """
    if scale == 0:
        return F.round(plain_number(c), 0)
    c = _c(c)
    exact = F.round(c.try_cast("decimal(38,12)"), scale).cast("double")
    return F.when(c.rlike(PLAIN_NUMBER), F.coalesce(exact, F.round(c.try_cast("double"), scale)))


def round_mean(c: Column | str, scale: int = 0) -> Column:
    """Mean of a column rounded half-up; the column's values have at most ``scale`` decimals.

    Fractional values are averaged as whole tenths (hundredths and so on), which are exact and
    can't overflow.
    """
    c = _c(c)
    if scale == 0:
        return F.round(F.avg(c), 0)
    return F.round(F.avg(F.round(c * 10**scale, 0)), 0) / 10**scale


def exact_mean(c: Column | str, scale: int = 0) -> Column:
    """Mean of a column rounded half-up to ``scale`` decimals, computed on exact decimals.

    Binary doubles added in any order can miss a mean of exactly one half. Values from 10^15 up don't
    fit the decimals; groups with such a value are averaged as doubles.
    """
    c = _c(c)
    exact = (c.cast("decimal(28,12)") * 10**scale).cast("decimal(28,12)")
    total, n = F.sum(exact), F.count(exact)
    rest = total % n
    whole = F.call_function("div", total, n) + F.when(rest + rest >= n, 1).otherwise(0)
    return F.when(n == F.count(c), whole / 10**scale).otherwise(F.round(F.avg(c), scale))


def signed_number(c: Column | str) -> Column:
    """Trimmed text read as a double if it is a signed decimal with optional exponent."""
    t = strip_ws(_c(c))
    return F.when(t.rlike(SIGNED_NUMBER), t.try_cast("double"))


def without_markers(c: Column | str, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """The text, or NULL where it is one of the missing-value markers."""
    c = _c(c)
    return F.when(~c.isin(*markers), c)


def strip_ws(c: Column | str) -> Column:
    """Removes white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_c(c), F.lit(WHITE_SPACE))


def squeeze_ws(c: Column | str) -> Column:
    """Trims and turns each inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"\s{2,}|[\t-\r]", " ")


def parse_day(c: Column | str) -> Column:
    """Date of a ``dd-MM-yyyy`` or ``yyyy-MM-dd`` text, optionally followed by a time.

    Impossible dates and any other text give NULL.
    """
    c = _c(c)
    turned = F.concat(F.substring(c, 7, 4), F.substring(c, 3, 4), F.substring(c, 1, 2))
    return F.when(c.rlike(_DMY), turned).when(c.rlike(_YMD), F.substring(c, 1, 10)).try_cast("date")


def hour_of(c: Column | str) -> Column:
    """Hour of day of a date text carrying ``HH:mm`` or ``HH:mm:ss``; NULL without a time."""
    c = _c(c)
    h = F.coalesce(
        F.when(c.rlike(_DMY_HOUR), F.regexp_extract(c, _DMY_HOUR, 1)),
        F.when(c.rlike(_YMD_HOUR), F.regexp_extract(c, _YMD_HOUR, 1)),
    )
    return F.when(parse_day(c).isNotNull(), h.cast("int"))


def name_from_file(c: Column | str, suffix: str) -> Column:
    """Lower-cased file name without ``suffix`` (matched case-insensitively); NULL if absent."""
    low, end = F.lower(_c(c)), suffix.lower()
    named = F.endswith(low, F.lit(end)) & ~F.contains(low, F.lit("\n"))
    return F.when(named, F.left(low, F.char_length(low) - len(end)))


def location_loc(c: Column | str) -> Column:
    """Trimmed text before the first hyphen (all of it when there is none)."""
    return strip_ws(F.substring_index(_c(c), "-", 1))


def location_field(c: Column | str, index: int) -> Column:
    """A hyphen-separated field of a location, trimmed, squeezed and lower-cased.

    NULL when the field is absent or blank.
    """
    part = F.get(F.split(_c(c), "-"), index)
    return F.nullif(F.lower(squeeze_ws(part)), F.lit(""))


def location_station(c: Column | str) -> Column:
    """Canonical station name: the second field of ``City - Station - note``."""
    return location_field(c, 1)


def location_city(c: Column | str) -> Column:
    """Canonical city spelling before aliases: the first field of the location."""
    return location_field(c, 0)


def month_label(c: Column | str) -> Column:
    """Month of a date as ``MM-yyyy`` text."""
    return F.date_format(_c(c), "MM-yyyy")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(c), "month")


def display_number(c: Column | str, digits: int = 2) -> Column:
    """Text with ``digits`` decimals, rounded half-up, with thousands separators."""
    return F.format_number(F.round(_c(c), digits), digits)
