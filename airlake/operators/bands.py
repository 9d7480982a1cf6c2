"""Breakpoint bands: cleaning the band tables, looking up a band, interpolating the index.

The breakpoint table has one row per category (six in practice) and does not
grow with the data. It is read once into a ``Bands`` value, and each lookup
becomes a ``CASE WHEN`` expression with one branch per band: no join, no
shuffle, and the lookup stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.text import plain_number
from airlake.sources.tables import BAND_POLLUTANTS


def clean_breakpoints(bands: DataFrame) -> DataFrame:
    """Makes the sixteen pollutant bounds numeric; category and index bounds stay as they are.

    Each bound comes from the column of the same name and must be a plain
    unsigned decimal; anything else (empty, ``3.5+``, signs, spaces) is NULL.
    Bounds are not rounded, so fractional CO and lead bands stay apart.
    """
    cols = [F.col("aqi_category"), F.col("aqi_min").cast("int"), F.col("aqi_max").cast("int")]
    for p in BAND_POLLUTANTS:
        for end in ("min", "max"):
            name = f"{p}_{end}"
            cols.append(plain_number(F.col(name).cast("string")).alias(name))
    return bands.select(*cols)


# Order of the range columns in the range-text breakpoint table.
RANGE_POLLUTANTS = ("pm25", "pm10", "no2", "o3", "co", "so2", "nh3", "pb")

_RANGE = r"^\s*([0-9]*\.?[0-9]+)\s*-\s*([0-9]*\.?[0-9]+)\s*\z"
_OPEN_TOP = r"^\s*([0-9]*\.?[0-9]+)\s*\+\s*\z"


def parse_band_ranges(ranges: DataFrame) -> DataFrame:
    """Splits ``lo-hi`` range text into numeric bounds per pollutant.

    ``N+`` is an open top band: ``min = N`` and ``max`` NULL. Any other text
    gives both bounds NULL.
    """
    cols = [F.col("category").alias("aqi_category")]
    for p in RANGE_POLLUTANTS:
        text = F.col(f"{p}_range")
        closed = text.rlike(_RANGE)
        open_top = text.rlike(_OPEN_TOP)
        lo = F.when(closed, F.regexp_extract(text, _RANGE, 1)).when(
            open_top, F.regexp_extract(text, _OPEN_TOP, 1)
        )
        hi = F.when(closed, F.regexp_extract(text, _RANGE, 2))
        cols.append(lo.try_cast("double").alias(f"{p}_min"))
        cols.append(hi.try_cast("double").alias(f"{p}_max"))
    return ranges.select(*cols)


@dataclass(frozen=True)
class Band:
    category: str | None
    aqi_min: int | None
    aqi_max: int | None
    bounds: dict


@dataclass(frozen=True)
class Bands:
    """A breakpoint table, one row per band, held as values for lookups built as expressions."""

    rows: tuple

    @classmethod
    def from_frame(cls, clean: DataFrame) -> "Bands":
        """Reads a cleaned breakpoint table."""
        rows = []
        for r in clean.collect():
            d = r.asDict()
            bounds = {p: (d.get(f"{p}_min"), d.get(f"{p}_max")) for p in BAND_POLLUTANTS}
            rows.append(Band(d["aqi_category"], d["aqi_min"], d["aqi_max"], bounds))
        return cls(tuple(rows))

    def _matching(self, pollutant: str):
        """Bands usable for a concentration lookup, lowest first."""
        usable = [b for b in self.rows if None not in b.bounds[pollutant]]
        return sorted(usable, key=lambda b: b.bounds[pollutant][0])

    def band(self, pollutant: str, value: Column) -> Column:
        """Struct of the band whose closed ``[p_min, p_max]`` holds ``value``; NULL if none."""
        expr = None
        for b in self._matching(pollutant):
            lo, hi = b.bounds[pollutant]
            hit = (value >= F.lit(lo)) & (value <= F.lit(hi))
            payload = F.struct(
                F.lit(b.category).cast("string").alias("aqi_category"),
                F.lit(b.aqi_min).cast("int").alias("aqi_min"),
                F.lit(b.aqi_max).cast("int").alias("aqi_max"),
                F.lit(lo).cast("double").alias("lo"),
                F.lit(hi).cast("double").alias("hi"),
            )
            expr = F.when(hit, payload) if expr is None else expr.when(hit, payload)
        if expr is None:
            return F.lit(None).cast(
                "struct<aqi_category:string,aqi_min:int,aqi_max:int,lo:double,hi:double>"
            )
        return expr

    def sub_index(self, pollutant: str, value: Column) -> Column:
        """``round((aqi_max - aqi_min) / (hi - lo) * (value - lo) + aqi_min)``, half-up, in the value's band.

        NULL without a band, with a NULL index bound, or for a band of zero width.
        """
        expr = None
        for b in self._matching(pollutant):
            lo, hi = b.bounds[pollutant]
            index = F.lit(None).cast("double")
            if None not in (b.aqi_min, b.aqi_max) and lo != hi:
                index = F.round(F.lit((b.aqi_max - b.aqi_min) / (hi - lo)) * (value - F.lit(lo)) + F.lit(b.aqi_min), 0)
            hit = (value >= F.lit(lo)) & (value <= F.lit(hi))
            expr = F.when(hit, index) if expr is None else expr.when(hit, index)
        return F.lit(None).cast("double") if expr is None else expr

    def capped_index(self, pollutant: str, value: Column) -> Column:
        """The index value of a concentration; above the top band, that band's highest index."""
        usable = self._matching(pollutant)
        if not usable:
            return self.sub_index(pollutant, value)
        above = F.when(value > F.lit(usable[-1].bounds[pollutant][1]), F.lit(usable[-1].aqi_max).cast("double"))
        return F.coalesce(self.sub_index(pollutant, value), above)

    def category_of(self, index: Column) -> Column:
        """Category whose closed ``[aqi_min, aqi_max]`` holds an index value; NULL if none."""
        expr = None
        for b in sorted(
            (b for b in self.rows if b.aqi_min is not None and b.aqi_max is not None),
            key=lambda b: b.aqi_min,
        ):
            hit = (index >= F.lit(b.aqi_min)) & (index <= F.lit(b.aqi_max))
            expr = F.when(hit, F.lit(b.category)) if expr is None else expr.when(hit, F.lit(b.category))
        return F.lit(None).cast("string") if expr is None else expr

    def min_of(self, category: str, pollutant: str):
        for b in self.rows:
            if b.category == category:
                return b.bounds[pollutant][0]
        return None
