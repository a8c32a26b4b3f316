"""Names and fixed values of the cause-of-death source files.

These values describe the published file layout and the default
selection of the rate tables; every operator takes them as overridable
parameters.
"""

from __future__ import annotations

# Age-slot count columns of a wide death row, and the four infant slots.
DEATH_SLOTS = [f"Deaths{i}" for i in range(1, 27)]
INFANT_SLOTS = [f"IM_Deaths{i}" for i in range(1, 5)]
# Age-slot columns of a wide population row.
POP_SLOTS = [f"Pop{i}" for i in range(1, 27)]

# Slot labels used in the long tables: '1'..'26' and 'IM1'..'IM4'.
SLOT_LABELS = [str(i) for i in range(1, 27)]
INFANT_LABELS = [f"IM{i}" for i in range(1, 5)]

# Death file name -> ICD revision of the rows it holds.
REVISION_FILES = {
    "Morticd10_part1": 10,
    "Morticd10_part2": 10,
    "Morticd10_part3": 10,
    "Morticd10_part4": 10,
    "Morticd10_part5": 10,
    "Morticd10_part6": 10,
    "Morticd9": 9,
    "Morticd8": 8,
    "MortIcd7": 7,
}
REVISION10_PARTS = [f"Morticd10_part{i}" for i in range(1, 7)]
OLDER_REVISIONS = {"Morticd9": 9, "Morticd8": 8, "MortIcd7": 7}
POPULATION_FILE = "pop"
COUNTRY_FILE = "country_codes"

# Columns dropped from the wide files before reshaping.
DROPPED_COLUMNS = ["Admin1", "SubDiv", "Frmat", "IM_Frmat"]

# Columns of a wide death row as delivered, in file order.
DEATH_KEY_COLUMNS = ["Country", "Admin1", "SubDiv", "Year", "List", "Cause", "Sex",
                     "Frmat", "IM_Frmat"]
DEATH_FILE_COLUMNS = DEATH_KEY_COLUMNS + DEATH_SLOTS + INFANT_SLOTS

# Join keys of the long tables; the wide tables join on the first three.
WIDE_JOIN_KEYS = ["Country", "Year", "Sex"]
LONG_JOIN_KEYS = ["Country", "Year", "Sex", "age_group"]

# Age bands of the published rates: label -> slot labels. Slots not named
# here fall into DEFAULT_BAND.
AGE_BANDS = {
    "kid-before-10": ["3", "4", "5", "6", "7"],
    "teenager-10-19": ["8", "9"],
    "young-adult-20-29": ["10", "11"],
    "adult-30-54": ["12", "13", "14", "15", "16"],
    "elder-55-79": ["17", "18", "19", "20", "21"],
}
DEFAULT_BAND = "old-80+"

# Cause code of the all-causes total row, removed from the rate tables.
EXCLUDED_CAUSES = ["AAA"]

# Default selection: country code and name, and the reporting years.
DEFAULT_COUNTRY = "5020"
DEFAULT_COUNTRY_NAME = "Australia"
DEFAULT_YEARS = ["2010", "2011", "2012", "2013", "2014", "2015"]

# Rates are deaths per 100 people (percent of population).
RATE_MULTIPLIER = 100.0

# Output column orders.
PREPARED_COLUMNS = ["Country", "Year", "Sex", "age_group", "List", "Cause", "icd_code",
                    "death_count", "population", "country_name"]
RATE_KEYS = ["Year", "Sex", "age_group_category", "Cause_code"]
COUNTRY_RATE_KEYS = ["Country", "country_name", "Year", "Sex", "age_group_category",
                     "Cause_code"]
