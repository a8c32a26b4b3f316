"""Builders of small wide tables for tests (all values made up for the tests)."""

from __future__ import annotations

from vitalstats.functions.layout import DEATH_FILE_COLUMNS, POP_SLOTS

DEATH_COLUMNS = ["source_file", *DEATH_FILE_COLUMNS]
POP_COLUMNS = ["Country", "Admin1", "SubDiv", "Year", "Sex", "Frmat", *POP_SLOTS, "Lb"]


def death_row(source_file="Morticd10_part1", Country="5020", Year="2010", Sex="1",
              Cause="A009", List="104", Admin1=None, SubDiv=None, **cells):
    row = {c: None for c in DEATH_COLUMNS}
    row.update(source_file=source_file, Country=Country, Year=Year, Sex=Sex, Cause=Cause,
               List=List, Admin1=Admin1, SubDiv=SubDiv, Frmat="00", IM_Frmat="01")
    row.update({k: str(v) if v is not None else None for k, v in cells.items()})
    return tuple(row[c] for c in DEATH_COLUMNS)


def pop_row(Country="5020", Year="2010", Sex="1", Admin1=None, SubDiv=None, **cells):
    row = {c: None for c in POP_COLUMNS}
    row.update(Country=Country, Year=Year, Sex=Sex, Admin1=Admin1, SubDiv=SubDiv, Frmat="00")
    row.update({k: str(v) if v is not None else None for k, v in cells.items()})
    return tuple(row[c] for c in POP_COLUMNS)


def frames(spark, deaths, population, countries=(("5020", "Australia"),)):
    schema_d = ", ".join(f"{c} string" for c in DEATH_COLUMNS)
    schema_p = ", ".join(f"{c} string" for c in POP_COLUMNS)
    return (spark.createDataFrame(list(deaths), schema_d),
            spark.createDataFrame(list(population), schema_p),
            spark.createDataFrame(list(countries), "country string, name string"))
