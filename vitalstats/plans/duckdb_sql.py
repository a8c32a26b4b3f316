"""SQL statements for DuckDB over the input tables, registered as views under their names.

Each constant states in plain SQL what one query returns, row for row, so
tests can compare the Spark jobs with an independent engine. The long
column lists are spelled out from the file layout when this module is
imported.
"""

from __future__ import annotations

from vitalstats.functions.expressions import NUMBER_TEXT, PLAIN_COUNT_TEXT, YEAR_PATTERN
from vitalstats.functions.layout import (
    AGE_BANDS,
    DEATH_SLOTS,
    DEFAULT_BAND,
    DEFAULT_COUNTRY,
    DEFAULT_COUNTRY_NAME,
    DEFAULT_YEARS,
    INFANT_LABELS,
    INFANT_SLOTS,
    POP_SLOTS,
    REVISION_FILES,
    SLOT_LABELS,
)


def _quote(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _num(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{NUMBER_TEXT}') "
            f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)")


def _year(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '{YEAR_PATTERN}', 1) AS INTEGER)"


def _cause_code(x: str) -> str:
    return (f"(CASE WHEN length({x}) = 4 THEN substr({x}, 1, 3) || '.' || substr({x}, 4, 1) "
            f"ELSE {x} END)")


def _band(x: str, default: str | None = DEFAULT_BAND) -> str:
    whens = " ".join(f"WHEN {x} IN ({_quote(slots)}) THEN '{label}'"
                     for label, slots in AGE_BANDS.items())
    other = f"'{default}'" if default is not None else "NULL"
    return f"(CASE {whens} ELSE {other} END)"


_FILES = _quote(REVISION_FILES)
_ICD = "(CASE source_file " + " ".join(
    f"WHEN '{name}' THEN {rev}" for name, rev in REVISION_FILES.items()) + " END)"
_YEARS = _quote(DEFAULT_YEARS)

DEATHS_LONG_SQL = f"""
SELECT Country, Year, List, Cause, Sex, CAST({_ICD} AS INTEGER) AS icd_code,
       unnest([{_quote(SLOT_LABELS + INFANT_LABELS)}]) AS age_group,
       unnest([{", ".join(DEATH_SLOTS + INFANT_SLOTS)}]) AS death_count
FROM mort_deaths WHERE source_file IN ({_FILES})
"""

POPULATION_LONG_SQL = f"""
SELECT Country, Year, Sex,
       unnest([{_quote(SLOT_LABELS)}]) AS age_group,
       unnest([{", ".join(POP_SLOTS)}]) AS population
FROM mort_population
"""

JOINED_LONG_ALL_SQL = f"""
SELECT d.Country, d.Year, d.Sex, d.age_group, d.List, d.Cause, d.icd_code,
       d.death_count, p.population, c.name AS country_name
FROM ({DEATHS_LONG_SQL}) d
JOIN ({POPULATION_LONG_SQL}) p
  ON d.Country = p.Country AND d.Year = p.Year AND d.Sex = p.Sex AND d.age_group = p.age_group
JOIN country_codes c ON c.country = d.Country
"""

PREPARED_SQL = f"""
SELECT * FROM ({JOINED_LONG_ALL_SQL}) j
WHERE Country = '{DEFAULT_COUNTRY}' AND Year IN ({_YEARS})
"""


def _rates(source: str, keys: str, where: str = "TRUE", default: str | None = DEFAULT_BAND,
           slot_filter: str = "TRUE", components: bool = False) -> str:
    extra = ("CAST(SUM(d) AS DOUBLE) AS deaths, CAST(SUM(p) AS DOUBLE) AS population, "
             if components else "")
    return f"""
WITH t AS (
  SELECT Country, country_name, {_year('Year')} AS Year, Sex,
         {_band('age_group', default)} AS age_group_category,
         {_cause_code('Cause')} AS Cause_code,
         {_num('death_count')} AS d, {_num('population')} AS p
  FROM ({source}) s WHERE {where} AND {slot_filter}
)
SELECT {keys}, {extra}
       CAST(SUM(d) / NULLIF(SUM(p), 0) * 100 AS FLOAT) AS death_percentage
FROM t
WHERE Cause_code IS NOT NULL AND Cause_code <> 'AAA'
GROUP BY {keys}
"""


_AUS = f"country_name = '{DEFAULT_COUNTRY_NAME}'"
_KEYS = "Year, Sex, age_group_category, Cause_code"
_COUNTRY_KEYS = "Country, country_name, Year, Sex, age_group_category, Cause_code"

AUSTRALIAN_DEATH_RATES_SQL = _rates(PREPARED_SQL, _KEYS, _AUS)

AUSTRALIAN_RATE_COMPONENTS_SQL = _rates(PREPARED_SQL, _KEYS, _AUS, components=True)

AUSTRALIAN_MAPPED_BAND_RATES_SQL = _rates(
    PREPARED_SQL, _KEYS, _AUS, default=None,
    slot_filter=f"age_group IN ({_quote([s for v in AGE_BANDS.values() for s in v])})")

DEATH_RATES_BY_COUNTRY_SQL = _rates(JOINED_LONG_ALL_SQL, _COUNTRY_KEYS)

_COLLAPSED_JOINED = f"""
SELECT d.Country, d.Year, d.Sex, d.age_group, d.Cause, d.death_count, p.population,
       c.name AS country_name
FROM (SELECT Country, Year, Sex, age_group, Cause,
             CAST(SUM({_num('death_count')}) AS VARCHAR) AS death_count
      FROM ({DEATHS_LONG_SQL}) x GROUP BY Country, Year, Sex, age_group, Cause) d
JOIN (SELECT Country, Year, Sex, age_group,
             CAST(SUM({_num('population')}) AS VARCHAR) AS population
      FROM ({POPULATION_LONG_SQL}) y GROUP BY Country, Year, Sex, age_group) p
  ON d.Country = p.Country AND d.Year = p.Year AND d.Sex = p.Sex AND d.age_group = p.age_group
JOIN country_codes c ON c.country = d.Country
"""

AUSTRALIAN_COLLAPSED_RATES_SQL = _rates(
    _COLLAPSED_JOINED, _KEYS,
    f"Country = '{DEFAULT_COUNTRY}' AND Year IN ({_YEARS}) AND {_AUS}")

COLLAPSED_RATES_BY_COUNTRY_SQL = _rates(_COLLAPSED_JOINED, _COUNTRY_KEYS)


def _top(rates: str, group: str, k: int = 10) -> str:
    return f"""
SELECT {group}, CAST(rank AS INTEGER) AS rank, Cause_code, death_percentage FROM (
  SELECT *, row_number() OVER (PARTITION BY {group}
                               ORDER BY death_percentage DESC, Cause_code ASC) AS rank
  FROM ({rates}) r WHERE death_percentage IS NOT NULL
) WHERE rank <= {k}
"""


def _share(rates: str, group: str) -> str:
    return f"""
SELECT {group}, Cause_code,
       CAST(death_percentage AS DOUBLE)
         / NULLIF(SUM(CAST(death_percentage AS DOUBLE)) OVER (PARTITION BY {group}), 0) AS share
FROM ({rates}) r WHERE death_percentage IS NOT NULL
"""


def _trend(rates: str, group: str) -> str:
    return f"""
SELECT {group}, SUM(CAST(death_percentage AS DOUBLE)) AS total_rate
FROM ({rates}) r GROUP BY {group}
"""


_GROUP = "Year, Sex, age_group_category"
_COUNTRY_GROUP = "Country, country_name, Year, Sex, age_group_category"

TOP_CAUSES_SQL = _top(AUSTRALIAN_DEATH_RATES_SQL, _GROUP)
CAUSE_SHARE_SQL = _share(AUSTRALIAN_DEATH_RATES_SQL, _GROUP)
AGE_TREND_SQL = _trend(AUSTRALIAN_DEATH_RATES_SQL, _GROUP)
TOP_CAUSES_BY_COUNTRY_SQL = _top(DEATH_RATES_BY_COUNTRY_SQL, _COUNTRY_GROUP)
CAUSE_SHARE_BY_COUNTRY_SQL = _share(DEATH_RATES_BY_COUNTRY_SQL, _COUNTRY_GROUP)
AGE_TREND_BY_COUNTRY_SQL = _trend(DEATH_RATES_BY_COUNTRY_SQL, _COUNTRY_GROUP)

AUSTRALIAN_ALL_AGES_RATES_SQL = f"""
WITH t AS (
  SELECT {_year('Year')} AS Year, Sex, {_cause_code('Cause')} AS Cause_code,
         {_num('death_count')} AS d, {_num('population')} AS p
  FROM ({PREPARED_SQL}) s WHERE {_AUS}
)
SELECT Year, Sex, Cause_code,
       CAST(SUM(d) / NULLIF(SUM(p), 0) * 100 AS FLOAT) AS death_percentage
FROM t WHERE Cause_code IS NOT NULL AND Cause_code <> 'AAA'
GROUP BY Year, Sex, Cause_code
"""
TOP_CAUSES_ALL_AGES_SQL = _top(AUSTRALIAN_ALL_AGES_RATES_SQL, "Year, Sex")

CAUSE_CODE_CATALOG_SQL = f"""
SELECT CAST({_ICD} AS INTEGER) AS icd_code, List, Cause, {_cause_code('Cause')} AS Cause_code,
       COUNT(*) AS rows
FROM mort_deaths WHERE source_file IN ({_FILES})
GROUP BY ALL
"""

_CELL_FILTER = f"value IS NOT NULL AND NOT regexp_full_match(value, '{PLAIN_COUNT_TEXT}')"

BAD_COUNT_CELLS_SQL = f"""
SELECT * FROM (
  SELECT 'mort_deaths' AS tbl, source_file, Country, Admin1, SubDiv, Year, List, Cause, Sex,
         unnest([{_quote(DEATH_SLOTS + INFANT_SLOTS)}]) AS col,
         unnest([{", ".join(DEATH_SLOTS + INFANT_SLOTS)}]) AS value
  FROM mort_deaths WHERE source_file IN ({_FILES})
) WHERE {_CELL_FILTER}
UNION ALL
SELECT * FROM (
  SELECT 'mort_population' AS tbl, CAST(NULL AS VARCHAR) AS source_file, Country, Admin1, SubDiv,
         Year, CAST(NULL AS VARCHAR) AS List, CAST(NULL AS VARCHAR) AS Cause, Sex,
         unnest([{_quote(POP_SLOTS)}]) AS col, unnest([{", ".join(POP_SLOTS)}]) AS value
  FROM mort_population
) WHERE {_CELL_FILTER}
"""

_KEY_CHECKS = [
    ("Country", "[0-9]{4}"),
    ("Year", "[0-9]{4}"),
    ("Sex", "[0-9]"),
]


def _malformed(table: str, with_cause: bool) -> str:
    checks = list(_KEY_CHECKS) + ([("Cause", "[A-Z0-9]+")] if with_cause else [])
    fields = ", ".join(f"'{f}'" for f, _ in checks)
    bad = ", ".join(f"({f} IS NULL OR NOT regexp_full_match({f}, '{p}'))" for f, p in checks)
    values = ", ".join(f for f, _ in checks)
    src = ("source_file" if with_cause else "CAST(NULL AS VARCHAR)")
    cause = ("Cause" if with_cause else "CAST(NULL AS VARCHAR)")
    where = f"WHERE source_file IN ({_FILES})" if with_cause else ""
    return f"""
SELECT tbl, source_file, Country, Year, Sex, Cause, field, value FROM (
  SELECT '{table}' AS tbl, {src} AS source_file, Country, Year, Sex, {cause} AS Cause,
         unnest([{fields}]) AS field, unnest([{values}]) AS value, unnest([{bad}]) AS bad
  FROM {table} {where}
) WHERE bad
"""


MALFORMED_KEYS_SQL = _malformed("mort_deaths", True) + " UNION ALL " + _malformed(
    "mort_population", False)

UNMATCHED_DEATH_ROWS_SQL = f"""
SELECT d.Country, d.Year, d.Sex, d.age_group, COUNT(*) AS lost_rows
FROM ({DEATHS_LONG_SQL}) d
WHERE NOT EXISTS (
  SELECT 1 FROM ({POPULATION_LONG_SQL}) p
  WHERE p.Country = d.Country AND p.Year = d.Year AND p.Sex = d.Sex AND p.age_group = d.age_group)
GROUP BY ALL
"""

UNKNOWN_COUNTRY_CODES_SQL = f"""
WITH d AS (SELECT Country, COUNT(*) AS n FROM mort_deaths
           WHERE source_file IN ({_FILES}) AND Country IS NOT NULL GROUP BY Country),
     p AS (SELECT Country, COUNT(*) AS n FROM mort_population
           WHERE Country IS NOT NULL GROUP BY Country),
     u AS (SELECT Country FROM d UNION SELECT Country FROM p)
SELECT u.Country, COALESCE(d.n, 0) AS death_rows, COALESCE(p.n, 0) AS population_rows
FROM u LEFT JOIN d ON d.Country = u.Country LEFT JOIN p ON p.Country = u.Country
WHERE u.Country NOT IN (SELECT country FROM country_codes)
"""

_DEATH_ROW = "source_file, " + ", ".join(
    ["Country", "Admin1", "SubDiv", "Year", "List", "Cause", "Sex", "Frmat", "IM_Frmat"]
    + DEATH_SLOTS + INFANT_SLOTS)

REPEATED_DEATH_KEYS_SQL = f"""
WITH v AS (SELECT {_DEATH_ROW}, COUNT(*) AS copies FROM mort_deaths
           WHERE source_file IN ({_FILES}) GROUP BY ALL)
SELECT Country, Admin1, SubDiv, Year, List, Cause, Sex,
       SUM(copies)::BIGINT AS rows, COUNT(*) AS versions
FROM v GROUP BY Country, Admin1, SubDiv, Year, List, Cause, Sex
HAVING SUM(copies) > 1
"""

POPULATION_KEY_MULTIPLICITY_SQL = """
WITH u AS (SELECT Country, Year, Sex, Admin1, SubDiv, COUNT(*) AS n
           FROM mort_population GROUP BY ALL)
SELECT Country, Year, Sex, SUM(n)::BIGINT AS rows, COUNT(*) AS units
FROM u GROUP BY Country, Year, Sex HAVING SUM(n) > 1
"""

REVISION_COVERAGE_SQL = f"""
SELECT Country, Year, list_sort(list_distinct(list(CAST({_ICD} AS INTEGER)))) AS icd_codes,
       COUNT(*) AS rows
FROM mort_deaths WHERE source_file IN ({_FILES})
GROUP BY Country, Year
"""


def _slot_sum(cols) -> str:
    parts = " + ".join(f"COALESCE({_num(c)}, 0)" for c in cols)
    present = " OR ".join(f"{_num(c)} IS NOT NULL" for c in cols)
    return f"(CASE WHEN {present} THEN {parts} END)"


SLOT_TOTAL_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT 'mort_deaths' AS tbl, source_file, Country, Admin1, SubDiv, Year, List, Cause, Sex,
         {_num('Deaths1')} AS total, {_slot_sum(DEATH_SLOTS[1:])} AS slots_sum
  FROM mort_deaths WHERE source_file IN ({_FILES})
  UNION ALL
  SELECT 'mort_population', NULL, Country, Admin1, SubDiv, Year, NULL, NULL, Sex,
         {_num('Pop1')}, {_slot_sum(POP_SLOTS[1:])}
  FROM mort_population
) WHERE total IS NULL OR slots_sum IS NULL OR total <> slots_sum
"""

DISTINCT_DEATH_ROWS_SQL = f"""
SELECT {_DEATH_ROW}, COUNT(*) AS copies FROM mort_deaths GROUP BY ALL
"""

INPUT_FILE_CHECK_SQL = (
    "SELECT file, required, rows > 0 AS present, rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS file, {'false' if rev == 10 else 'true'} AS required, "
        f"(SELECT COUNT(*) FROM mort_deaths WHERE source_file = '{name}') AS rows"
        for name, rev in REVISION_FILES.items())
    + " UNION ALL SELECT 'pop', true, (SELECT COUNT(*) FROM mort_population)"
    + " UNION ALL SELECT 'country_codes', true, (SELECT COUNT(*) FROM country_codes))")
