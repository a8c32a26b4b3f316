"""Ready-to-run jobs over a data folder of input tables.

Each function takes a session and the folder holding the input tables
(``mort_deaths``, ``mort_population``, ``country_codes``, ``index_pages``,
``mort_archives``) and returns a DataFrame. Jobs that publish or hand off a
table write it under a new run folder inside ``spark.checkpoint.dir`` and
return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.functions.expressions import quote
from vitalstats.functions.layout import (
    AGE_BANDS,
    COUNTRY_RATE_KEYS,
    DEFAULT_BAND,
    DEFAULT_COUNTRY_NAME,
    RATE_KEYS,
    REVISION10_PARTS,
    SLOT_LABELS,
)
from vitalstats.operators import certainty, comparisons, dashboard, fitting, life_tables
from vitalstats.operators.rates import (
    band_slots,
    band_totals,
    conform_schema,
    death_rates,
    rate,
    sort_rates,
)
from vitalstats.operators.reshape import (
    select_death_files,
    unpivot_deaths,
    unpivot_population,
)
from vitalstats.plans import arrivals
from vitalstats.plans import archives as archive_job
from vitalstats.plans import prepare as prepare_job
from vitalstats.plans import refresh
from vitalstats.plans.workspace import run_folder
from vitalstats.sources import links
from vitalstats.sources.csv_files import file_report, load_death_files, load_parts_by_name
from vitalstats.sources.sinks import preview, publish_table, require_non_empty, write_parquet
from vitalstats.sources.tables import (
    ARCHIVES,
    DEATHS,
    INDEX_PAGES,
    POPULATION,
    RELEASES,
    read_mortality,
    read_prepared,
    read_table,
    table_path,
)
from vitalstats.streaming.staging import (
    ArchiveStager,
    RatesRefresh,
    archive_table_stream,
    start_staging,
)

# --- preparation and publication -------------------------------------------------------


def _checked_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mortality tables, after checking that the preparation job can run on them.

    Fails when a required file (revisions 9, 8 and 7, population, country
    list) has no rows, or when no revision-10 part has any.
    """
    # Counted as stored; only the job itself needs the rows spread over all cores.
    prepare_job.require_input_files(*read_mortality(spark, folder, rebalance=False))
    return read_mortality(spark, folder)


def prepare_mortality(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Prepared long table for country 5020, 2010-2015, written as four Parquet files at ``target``."""
    deaths, population, countries = _checked_inputs(spark, folder)
    out = target or f"{run_folder(spark, 'prepare_mortality')}/australia_data"
    prepared = prepare_job.prepare_mortality(deaths, population, countries, parts=4)
    prepare_job.run_prepare(prepared, out, files=None)
    return spark.read.parquet(out)


def deaths_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide death row of the nine death files as 30 long rows, tagged with its revision."""
    return unpivot_deaths(select_death_files(read_table(spark, folder, DEATHS, rebalance=True)))


def population_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide population row as 26 long rows."""
    return unpivot_population(read_table(spark, folder, POPULATION))


def _joined_all(spark: SparkSession, folder: str, rebalance: bool = True) -> DataFrame:
    deaths, population, countries = read_mortality(spark, folder, rebalance=rebalance)
    return prepare_job.prepare_mortality(deaths, population, countries, selection=None)


def joined_long_all(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared long table over every country and year, written as Parquet."""
    joined = _joined_all(spark, folder)
    require_non_empty(_joined_all(spark, folder, rebalance=False), "no joined rows; nothing written")
    out = f"{run_folder(spark, 'joined_long_all')}/joined"
    write_parquet(joined, out)
    return spark.read.parquet(out)


def preview_joined(spark: SparkSession, folder: str) -> DataFrame:
    """Five joined rows for a person to read before the selection.

    The death rows are not rebalanced here: the limit lets the scan stop as
    soon as five joined rows are found, which a shuffle would prevent.
    """
    return preview(_joined_all(spark, folder, rebalance=False), 5)


# --- rates from band totals -----------------------------------------------------------


def _australian_totals(spark: SparkSession, folder: str, bands=AGE_BANDS,
                       default_band: str | None = DEFAULT_BAND,
                       collapse: bool = False) -> DataFrame:
    deaths, population, countries = read_mortality(spark, folder)
    selection = prepare_job.DEFAULT_SELECTION
    d = selection.apply(select_death_files(deaths))
    p = selection.apply(population)
    named = countries.where(F.col("name") == F.lit(DEFAULT_COUNTRY_NAME))
    return band_totals(d, p, named, bands, default_band, collapse=collapse, year_as_number=True)


def _all_country_totals(spark: SparkSession, folder: str, collapse: bool = False,
                        band_rows: bool = True) -> DataFrame:
    deaths, population, countries = read_mortality(spark, folder)
    return band_totals(select_death_files(deaths), population, countries, collapse=collapse,
                       year_as_number=True, per_key=True, band_rows=band_rows)


def australian_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Australian rates per Year, Sex, band and cause, in the published schema."""
    return conform_schema(death_rates(_australian_totals(spark, folder), RATE_KEYS))


def top_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading causes per year, sex and age band for Australia."""
    return dashboard.top_causes(australian_rates(spark, folder))


def cause_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each cause's share of the summed rate of its year, sex and band for Australia."""
    return dashboard.cause_share(australian_rates(spark, folder))


def age_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly summed rate per age band and sex for Australia."""
    return dashboard.age_trend(australian_rates(spark, folder))


def rate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Australian rates with the summed deaths and population behind each."""
    rates = death_rates(_australian_totals(spark, folder), RATE_KEYS)
    return rates.select(*RATE_KEYS, "deaths", "population",
                        F.col("death_percentage").cast("float").alias("death_percentage"))


def death_rate_mapped_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Australian rates over the five named bands only; other slots are left out."""
    totals = _australian_totals(spark, folder, AGE_BANDS, None)
    return conform_schema(death_rates(totals, RATE_KEYS))


def death_rate_all_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Australian rate per year, sex and cause over all ages, recomputed from counts."""
    totals = _australian_totals(spark, folder, {"all ages": SLOT_LABELS}, None)
    keys = ["Year", "Sex", "Cause_code"]
    return death_rates(totals, keys).select(
        *keys, F.col("death_percentage").cast("float").alias("death_percentage"))


def top_causes_all_ages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading causes per year and sex for Australia over all ages."""
    return dashboard.top_causes(death_rate_all_ages(spark, folder), by=["Year", "Sex"])


def death_rate_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Australian rates with each side summed to its join key before the join."""
    totals = _australian_totals(spark, folder, collapse=True)
    return conform_schema(death_rates(totals, RATE_KEYS))


def _country_rates(spark: SparkSession, folder: str, collapse: bool = False) -> DataFrame:
    totals = _all_country_totals(spark, folder, collapse)
    return totals.select(*COUNTRY_RATE_KEYS, rate().cast("float").alias("death_percentage"))


def death_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per country, year, sex, band and cause over every country; published."""
    out = f"{run_folder(spark, 'death_rate_by_country')}/published"
    publish_table(_country_rates(spark, folder), out)
    return spark.read.parquet(out)


def death_rate_by_country_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per country with each side summed to its join key before the join."""
    return _country_rates(spark, folder, collapse=True)


def death_rate_by_country_collapsed_published(spark: SparkSession, folder: str,
                                              target: str | None = None) -> DataFrame:
    """The collapsed rates per country, published at ``target``, whose earlier rows they replace."""
    target = target or f"{run_folder(spark, 'death_rate_by_country_collapsed')}/published"
    publish_table(_country_rates(spark, folder, collapse=True), target)
    return spark.read.parquet(target)


def age_standardised_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Death rates that can be compared between countries of different age structure."""
    deaths, population, countries = read_mortality(spark, folder)
    return comparisons.standardised_rates(select_death_files(deaths), population, countries)


def similar_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The five countries most like each country by causes of death, under revision 10."""
    deaths, _, countries = read_mortality(spark, folder)
    return comparisons.similar_countries(deaths.where(F.col("source_file").isin(REVISION10_PARTS)), countries)


def _death_files_and_population(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    deaths, population, _ = read_mortality(spark, folder)
    return select_death_files(deaths), population


def life_expectancy(spark: SparkSession, folder: str) -> DataFrame:
    """Life table per country, year and sex."""
    return life_tables.life_expectancy(*_death_files_and_population(spark, folder))


def life_years_lost_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Years of life expectancy gained if a cause of death disappeared."""
    return life_tables.years_lost_by_cause(*_death_files_and_population(spark, folder))


def mortality_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Death rates by age for the five years after each country's last reported one."""
    return life_tables.forecast_rates(*_death_files_and_population(spark, folder))


def smoothed_death_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Death rates by country and cause, steadied where there are few people."""
    return certainty.smoothed_rates(*_death_files_and_population(spark, folder))


def top_cause_certainty(spark: SparkSession, folder: str) -> DataFrame:
    """How sure each rank among the leading Australian causes of death is."""
    return certainty.rank_certainty(top_causes(spark, folder), rate_components(spark, folder))


def fitted_death_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Death counts by cause and age, adjusted until they agree with the reported totals."""
    return fitting.fitted_counts(select_death_files(read_table(spark, folder, DEATHS)))


_COUNTRY_GROUP = ["Country", "country_name", "Year", "Sex", "age_group_category"]


def top_causes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading causes per country, year, sex and age band."""
    return dashboard.top_causes(_country_rates(spark, folder), by=_COUNTRY_GROUP)


def cause_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each cause's share of the summed rate of its country, year, sex and band."""
    totals = _all_country_totals(spark, folder, band_rows=False)
    bands = list(band_slots())
    keys = [c for c in totals.columns if c not in bands]
    rates = totals.select(*keys, *[rate(F.col(quote(b)).deaths, F.col(quote(b)).population).cast("float").alias(b)
                                   for b in bands])
    return dashboard.cause_share(rates, by=_COUNTRY_GROUP, bands=bands, band_columns=True)


def age_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly summed rate per country, sex and age band."""
    return dashboard.age_trend(_country_rates(spark, folder), by=_COUNTRY_GROUP)


# --- checks on the delivered files ----------------------------------------------------


# --- index pages and archives ---------------------------------------------------------


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor with an href in every fetched index page."""
    return links.extract_links(read_table(spark, folder, INDEX_PAGES))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Archive links to fetch, with their absolute address and object name."""
    return links.archive_manifest(read_table(spark, folder, INDEX_PAGES))


def archive_download_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Linked archive names against the archive objects already stored."""
    manifest = links.archive_manifest(read_table(spark, folder, INDEX_PAGES))
    return links.download_gaps(manifest, read_table(spark, folder, ARCHIVES))


def _unzip(spark: SparkSession, folder: str, job: str, stage: bool = True,
           table: str = ARCHIVES) -> archive_job.UnzipResult:
    objects = read_table(spark, folder, table)
    return archive_job.unzip_archives(objects, run_folder(spark, job), stage)


def unzip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Winning member of every flattened name, extracted to the run's extracted folder."""
    return _unzip(spark, folder, "unzip_archives", stage=False).winners


def stage_members(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted members other than spreadsheets and PDF documents, staged for reading."""
    return archive_job.staged_members(_unzip(spark, folder, "stage_members"))


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of every member of every stored archive."""
    objects = read_table(spark, folder, ARCHIVES)
    return archive_job.member_audit(archive_job.list_archives(objects, run_folder(spark, "archive_members")))


def archives_to_rates(spark: SparkSession, folder: str, target: str | None = None,
                      prepared: str | None = None) -> DataFrame:
    """The whole data path from stored archives to the Australian rates published at ``target``."""
    objects = read_table(spark, folder, ARCHIVES)
    return archive_job.archives_to_rates(objects, run_folder(spark, "archives_to_rates"), target, prepared)


def refresh_published_rates(spark: SparkSession, folder: str, target: str | None = None,
                            prepared: str | None = None) -> DataFrame:
    """Publish the Australian rates, then again at the same place with a new release; what changed."""
    work = run_folder(spark, "refresh_published_rates")
    places = prepared or f"{work}/australia_data", target or f"{work}/published"
    objects = read_table(spark, folder, ARCHIVES)
    refresh.refresh_rates(objects, f"{work}/before", *places)
    return refresh.refresh_rates(refresh.with_release(objects, read_table(spark, folder, RELEASES)), f"{work}/after", *places)


def rate_changes_by_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Which archive changed which published Australian rate, in the order of their arrival."""
    work = run_folder(spark, "rate_changes_by_archive")
    columns = ["path", "modificationTime", "content"]
    objects = read_table(spark, folder, ARCHIVES).select(columns).union(read_table(spark, folder, RELEASES).select(columns))
    return arrivals.follow_archives(objects, f"{work}/state", target or f"{work}/published")


def staged_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which input files a rates run reads, finds empty or has to skip."""
    result = _unzip(spark, folder, "staged_file_report")
    return file_report(spark, result.staged, result.winners)


def load_staged_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Staged death files loaded as one text table tagged with their file name."""
    result = _unzip(spark, folder, "load_staged_deaths")
    loaded = load_death_files(spark, result.staged)
    if loaded is None:
        raise ValueError("no staged death file to load")
    out = f"{result.staged.rsplit('/', 1)[0]}/staged_deaths"
    write_parquet(loaded, out)
    return spark.read.parquet(out)


def current_death_records(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every staged death record, written as Parquet."""
    result = _unzip(spark, folder, "current_death_records")
    lines = load_death_files(spark, result.staged, line="line")
    if lines is None:
        raise ValueError("no staged death file to load")
    out = f"{result.staged.rsplit('/', 1)[0]}/current_records"
    write_parquet(comparisons.current_records(lines), out)
    return spark.read.parquet(out)


def excess_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths per country, year and sex above those expected from the five years before."""
    return comparisons.excess_deaths(current_death_records(spark, folder))


def staged_file_parts_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The revision-10 parts of the later release, matched by header name."""
    result = _unzip(spark, folder, "staged_file_parts_by_name", table=RELEASES)
    parts = load_parts_by_name(spark, result.staged)
    if parts is None:
        raise ValueError("no staged revision-10 part to load")
    return parts


# --- streams ---------------------------------------------------------------------------


def _archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The table of archive objects as a stream, stored as a folder of files or as one file."""
    path = table_path(folder, ARCHIVES)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(where).isDirectory():
        return archive_table_stream(spark, path)
    return archive_table_stream(spark, folder, pattern=f"{ARCHIVES}.parquet")


def archive_stream_staging(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stage archive members as a stream of arriving archive objects; final staged rows.

    Called again with the same ``work`` folder, it goes on from its recorded progress.
    """
    work = work or run_folder(spark, "archive_stream_staging")
    stager = ArchiveStager(work)
    start_staging(_archive_stream(spark, folder), stager, f"{work}/checkpoint").awaitTermination()
    return stager.staged_rows(spark)


def rates_on_arrival(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Republish the Australian rates as archive objects arrive; final published rows.

    Called again with the same ``work`` folder, it goes on from its recorded progress.
    """
    work = work or run_folder(spark, "rates_on_arrival")
    refresh = RatesRefresh(work)
    stager = ArchiveStager(work, on_batch=refresh)
    start_staging(_archive_stream(spark, folder), stager, f"{work}/checkpoint").awaitTermination()
    return sort_rates(refresh.published(spark))
