"""Views over the rate table: leading causes, cause shares and yearly trends.

Rates of causes that share a year, sex and age band share a denominator,
so they can be added and compared within that group. For a coarser
grouping the rate is recomputed from deaths and population instead (see
``vitalstats.operators.rates``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.functions.expressions import quote

GROUP = ["Year", "Sex", "age_group_category"]


def top_causes(rates: DataFrame, by: Sequence[str] = GROUP, k: int = 10,
               bands: Sequence[str] | None = None, rate_col: str = "death_percentage",
               cause_col: str = "Cause_code") -> DataFrame:
    """The ``k`` highest non-null rates per group, ranked 1..k.

    Ties are broken by cause code ascending. ``bands`` optionally keeps only
    some age bands. Spark plans the rank filter as a per-partition group
    limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    rows = rates.where(F.col(rate_col).isNotNull())
    if bands is not None:
        rows = rows.where(F.col("age_group_category").isin(list(bands)))
    order = Window.partitionBy(*by).orderBy(F.col(rate_col).desc(), F.col(cause_col).asc())
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", cause_col, rate_col)


def cause_share(rates: DataFrame, by: Sequence[str] = GROUP,
                rate_col: str = "death_percentage", cause_col: str = "Cause_code",
                bands: Sequence[str] | None = None, band_columns: bool = False) -> DataFrame:
    """Each cause's share of the summed rate of its group (proportional mortality).

    Only non-null rates take part; the share is null when the group's sum
    is 0. The input holds one row per group and cause, so a window
    partition holds at most one row per distinct cause code, however many
    death rows stand behind the rates; the window costs one shuffle of the
    rate rows and no second pass over their inputs.

    With ``band_columns`` the rates of a cause come in one row, with a column for each of ``bands``
    instead of ``rate_col``. The result is the same, but one row per cause is shuffled and sorted
    for all bands together.
    """
    if band_columns:
        return _share_by_band(rates, by, bands, cause_col)
    rows = rates.where(F.col(rate_col).isNotNull())
    if bands is not None:
        rows = rows.where(F.col("age_group_category").isin(list(bands)))
    value = F.col(rate_col).cast("double")
    total = F.sum(value).over(Window.partitionBy(*by))
    return rows.select(*by, cause_col, F.try_divide(value, total).alias("share"))


def _share_by_band(rates: DataFrame, by: Sequence[str], bands: Sequence[str], cause_col: str) -> DataFrame:
    ids = [c for c in by if c != "age_group_category"]

    def share(band: str) -> Column:
        """A struct, so that a share that is null differs from a rate that is missing."""
        value = F.col(quote(band)).cast("double")
        total = F.sum(value).over(Window.partitionBy(*ids))
        return F.when(value.isNotNull(), F.struct(F.try_divide(value, total).alias("share"))).alias(band)

    shares = rates.select(*ids, cause_col, *map(share, bands))
    long = shares.unpivot([*ids, cause_col], [quote(b) for b in bands], "age_group_category", "__s")
    return long.where("__s IS NOT NULL").select(*by, cause_col, "__s.share")


def age_trend(rates: DataFrame, by: Sequence[str] = GROUP,
              rate_col: str = "death_percentage",
              bands: Sequence[str] | None = None) -> DataFrame:
    """Summed rate of all causes per group, as a yearly series per band and sex."""
    rows = rates
    if bands is not None:
        rows = rows.where(F.col("age_group_category").isin(list(bands)))
    return rows.groupBy(*by).agg(F.sum(F.col(rate_col).cast("double")).alias("total_rate"))
