"""Column expressions used by the mortality tables.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalstats.functions.layout import AGE_BANDS, DEFAULT_BAND, REVISION_FILES

# A count cell is a decimal or exponent number with optional sign and
# surrounding white space: ' 3', '3.0', '-2', '1e3'. Anything else ('..',
# '1,204', 'n/a', 'NaN', '3d') reads as null.
NUMBER_TEXT = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
# A plain count is one or more ASCII digits and nothing else.
PLAIN_COUNT_TEXT = r"[0-9]+"
# An integer year with optional surrounding white space; group 1 is the number.
YEAR_TEXT = r"\s*([+-]?[0-9]+)\s*"


def full_match(pattern: str) -> str:
    """Anchor a pattern so that it must match the whole text.

    ``\\z`` rather than ``$``: in Java regular expressions ``$`` also
    matches before a final line break, which would accept '3\\n'.
    """
    return f"^(?:{pattern})\\z"


NUMBER_PATTERN = full_match(NUMBER_TEXT)
PLAIN_COUNT_PATTERN = full_match(PLAIN_COUNT_TEXT)
YEAR_PATTERN = full_match(YEAR_TEXT)


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Builders of SQL expression text. Wide rows need the same expression for
# dozens of columns; building each as one SQL text costs one call into the
# JVM instead of one per function application.


# Characters a number cell may hold: digits, point, exponent, signs and the
# white space of NUMBER_TEXT (space, tab, line feed, vertical tab, form feed,
# carriage return).
NUMBER_CHARS = "0123456789.eE+- \t\n\u000B\f\r"
_NUMBER_CHARS_SQL = "'0123456789.eE+- \\t\\n\\u000B\\u000C\\r'"


def parse_count_sql(x: str) -> str:
    """SQL for ``parse_count`` of the SQL expression ``x``.

    A cell made only of number characters is cast; the cast itself rejects
    malformed arrangements ('1e', '+-1', '..'), so this accepts exactly the
    texts of NUMBER_PATTERN while avoiding a regular expression per cell.
    """
    return (f"CASE WHEN length(translate({x}, {_NUMBER_CHARS_SQL}, '')) = 0 "
            f"THEN try_cast({x} AS DOUBLE) END")


def parse_counts_sql(columns: Sequence[str]) -> str:
    """SQL for the array of ``parse_count`` of the SQL expressions ``columns``.

    Nearly all rows hold nothing but digits and nulls. One test of the whole row finds them, and
    their cells are cast at once; only in other rows is each cell checked by itself. The loop there
    keeps the generated code short: Java does not compile methods above 8,000 bytes of bytecode.
    """
    cells = ", ".join(columns)
    plain = f"concat({', '.join(f'coalesce({c}, {sql_text(str())})' for c in columns)}) RLIKE r'^[0-9]*\\z'"
    # Digits are read fastest as a whole number; those too long for one are read as a double.
    cast = ", ".join(f"coalesce(CAST(try_cast({c} AS BIGINT) AS DOUBLE), try_cast({c} AS DOUBLE))" for c in columns)
    return f"CASE WHEN {plain} THEN array({cast}) ELSE transform(array({cells}), x -> {parse_count_sql('x')}) END"


def parse_positive_sql(x: str) -> str:
    """SQL like ``parse_count_sql`` in which a negative count is null too."""
    return f"CASE WHEN {parse_count_sql(x)} >= 0 THEN {parse_count_sql(x)} END"


def year_sql(x: str) -> str:
    """SQL for ``year_as_int`` of the SQL expression ``x``."""
    return (f"CASE WHEN {x} RLIKE r'{YEAR_PATTERN}' "
            f"THEN try_cast(regexp_extract({x}, r'{YEAR_PATTERN}', 1) AS INT) END")


def sum_skipping_nulls_sql(values: Sequence[str]) -> str:
    """SQL for ``sum_skipping_nulls`` of SQL expressions."""
    if not values:
        return "CAST(NULL AS DOUBLE)"
    present = " OR ".join(f"({v}) IS NOT NULL" for v in values)
    total = " + ".join(f"coalesce({v}, 0D)" for v in values)
    return f"CASE WHEN {present} THEN {total} END"


def format_cause_sql(x: str) -> str:
    """SQL for ``format_cause`` of the SQL expression ``x``."""
    return (f"CASE WHEN length({x}) = 4 "
            f"THEN concat(substring({x}, 1, 3), '.', substring({x}, 4, 1)) ELSE {x} END")


def age_band_sql(x: str, bands: Mapping[str, Sequence[str]] = AGE_BANDS,
                 default: str | None = DEFAULT_BAND) -> str:
    """SQL for ``age_band`` of the SQL expression ``x``."""
    whens = " ".join(f"WHEN {x} IN ({', '.join(map(sql_text, slots))}) THEN {sql_text(label)}"
                     for label, slots in bands.items() if slots)
    other = "CAST(NULL AS STRING)" if default is None else sql_text(default)
    return f"CASE {whens} ELSE {other} END" if whens else other


def parse_count(c: str | Column) -> Column:
    """Read a text count as a double; text that is not a number gives null."""
    if isinstance(c, str):
        return F.expr(parse_count_sql(quote(c)))
    return F.when(F.length(F.translate(c, NUMBER_CHARS, "")) == 0, c.try_cast("double"))


def is_plain_count(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else.

    Checked as "not empty, and nothing left once the digits are removed",
    which avoids a regular expression per cell.
    """
    c = _col(c)
    return (F.length(c) > 0) & (F.length(F.translate(c, "0123456789", "")) == 0)


def year_as_int(c: str | Column) -> Column:
    """The integer written by a year text, white space ignored; else null.

    '2011' and ' 2011' give 2011; '2010.0' and '201x' give null.
    """
    if isinstance(c, str):
        return F.expr(year_sql(quote(c)))
    return F.when(c.rlike(YEAR_PATTERN),
                  F.regexp_extract(c, YEAR_PATTERN, 1).try_cast("int"))


def format_cause(c: str | Column) -> Column:
    """Insert a dot after the third character of a four-character code.

    'A009' becomes 'A00.9' and '1000' becomes '100.0'; codes of any other
    length, and null, pass through unchanged.
    """
    if isinstance(c, str):
        return F.expr(format_cause_sql(quote(c)))
    return F.when(F.length(c) == 4,
                  F.concat(F.substring(c, 1, 3), F.lit("."), F.substring(c, 4, 1))
                  ).otherwise(c)


def age_band(c: str | Column, bands: Mapping[str, Sequence[str]] = AGE_BANDS,
             default: str | None = DEFAULT_BAND) -> Column:
    """Map an age-slot label to its band label.

    Slots named in no band get ``default``; with ``default=None`` they get
    null, which lets a caller leave them out.
    """
    if isinstance(c, str):
        return F.expr(age_band_sql(quote(c), bands, default))
    expr = None
    for label, slots in bands.items():
        cond = c.isin(list(slots))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def revision_of(c: str | Column, files: Mapping[str, int] = REVISION_FILES) -> Column:
    """ICD revision of a death file name; null for files that are not death files."""
    if isinstance(c, str):
        x = quote(c)
        whens = " ".join(f"WHEN {x} = {sql_text(name)} THEN {int(revision)}"
                         for name, revision in files.items())
        return F.expr(f"CAST(CASE {whens} END AS INT)" if whens else "CAST(NULL AS INT)")
    expr = None
    for name, revision in files.items():
        cond = c == F.lit(name)
        value = F.lit(revision).cast("int")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("int")


def sum_skipping_nulls(values: Sequence[Column]) -> Column:
    """Sum of columns, left to right, skipping nulls; null when all are null."""
    total = None
    any_value = None
    for v in values:
        total = F.coalesce(v, F.lit(0.0)) if total is None else total + F.coalesce(v, F.lit(0.0))
        present = v.isNotNull()
        any_value = present if any_value is None else (any_value | present)
    if total is None:
        return F.lit(None).cast("double")
    return F.when(any_value, total)
