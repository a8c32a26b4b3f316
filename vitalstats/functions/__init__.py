"""Column expressions and the fixed layout of the source files."""

from vitalstats.functions.expressions import (
    age_band,
    format_cause,
    is_plain_count,
    parse_count,
    revision_of,
    sum_skipping_nulls,
    year_as_int,
)
from vitalstats.functions import layout

__all__ = [
    "age_band",
    "format_cause",
    "is_plain_count",
    "layout",
    "parse_count",
    "revision_of",
    "sum_skipping_nulls",
    "year_as_int",
]
