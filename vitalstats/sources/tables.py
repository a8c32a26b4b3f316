"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from vitalstats.functions.layout import PREPARED_COLUMNS

# Tables of a cause-of-death data folder, one Parquet file or folder each.
DEATHS = "mort_deaths"
POPULATION = "mort_population"
COUNTRIES = "country_codes"
INDEX_PAGES = "index_pages"
ARCHIVES = "mort_archives"
RELEASES = "release_archives"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Rebalance ``df`` round-robin when its partitions leave many of the cluster's cores idle.

    A few large files can give fewer scan tasks than there are cores, and
    everything pipelined after the scan then runs in those few tasks. Spark
    cuts inputs into about one split per core, often one or two fewer. Moving
    every row costs more than those idle cores, so an input whose splits
    busy three quarters of them is returned unchanged, like a
    large one. Filters and column pruning still reach the scan below the
    rebalance.
    """
    try:
        target = minimum or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if 4 * partitions >= 3 * target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, folder: str, name: str, rebalance: bool = False) -> DataFrame:
    """Read one table of a data folder, optionally rebalanced with ``spread``."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if rebalance else df


def read_mortality(spark: SparkSession, folder: str,
                   rebalance: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The wide death rows (rebalanced unless told not to), wide population rows and
    the country list."""
    return (read_table(spark, folder, DEATHS, rebalance=rebalance),
            read_table(spark, folder, POPULATION), read_table(spark, folder, COUNTRIES))


# Schema of the prepared hand-off table: every column text but the revision.
PREPARED_SCHEMA = StructType([
    StructField(c, IntegerType() if c == "icd_code" else StringType(), True)
    for c in PREPARED_COLUMNS
])


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read the prepared table with its schema given, so that partition folders
    (``Year=2010``) keep their keys as exact text instead of inferred numbers."""
    return spark.read.schema(PREPARED_SCHEMA).parquet(path).select(*PREPARED_COLUMNS)
