"""Staging archive members, and refreshing the published rates, as archives land.

Archive objects arrive as a stream (a ``binaryFile`` file-stream source over
the raw prefix, or a file-stream source over tables of the same shape), in
any order and batching. Each micro-batch, in ``foreachBatch``:

1. lists the members of the batch's archives (once, saved as Parquet);
2. merges the batch's candidates with the winners committed by the latest
   earlier batch: per flattened name the greatest archive path wins, and
   within it the member listed last, so arrival order does not matter;
3. writes the members whose name the batch wins to the extracted and
   staging folders, overwriting an earlier winner's file;
4. commits the merged winners as this batch's state;
5. optionally refreshes downstream tables (``RatesRefresh``).

Progress lives in the stream's checkpoint and in the per-batch state
folders. A batch replayed after a stop recomputes from the same earlier
state and overwrites its own outputs, so a restart at any point loses no
member, stages none twice and ends with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vitalstats.plans import aggregate as aggregate_job
from vitalstats.plans import prepare as prepare_job
from vitalstats.operators.rates import PUBLISHED_SCHEMA
from vitalstats.plans.archives import prepare_from_staged
from vitalstats.sources.archives import (
    UNSTAGED_SUFFIXES,
    is_staged,
    list_members,
    name_members,
    winning_members,
    write_members,
    zip_objects,
    filesystem_for,
)
from vitalstats.sources.csv_files import missing_inputs
from vitalstats.sources.sinks import write_parquet

# Shape of an archive object: a binaryFile row.
ARCHIVE_SCHEMA = StructType([
    StructField("path", StringType(), True),
    StructField("modificationTime", TimestampType(), True),
    StructField("length", LongType(), True),
    StructField("content", BinaryType(), True),
])

WINNER_COLUMNS = ["name", "archive", "member_path", "member_index", "length", "md5", "is_utf8"]


def archive_file_stream(spark: SparkSession, folder: str, pattern: str = "*.zip",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive objects landing under ``folder`` as a ``binaryFile`` stream."""
    reader = (spark.readStream.format("binaryFile").schema(ARCHIVE_SCHEMA)
              .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def archive_table_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of archive-object rows landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:012d}"


def committed_batches(root: str) -> list[int]:
    """Ids of the batch folders under ``root`` whose Parquet write committed."""
    from pyarrow import fs

    filesystem, base = filesystem_for(root)
    try:
        entries = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    except FileNotFoundError:
        return []
    ids = []
    for entry in entries:
        name = entry.base_name
        if entry.type != fs.FileType.Directory or not name.startswith("batch-"):
            continue
        marker = filesystem.get_file_info(f"{entry.path}/_SUCCESS")
        if marker.type == fs.FileType.File:
            ids.append(int(name[len("batch-"):]))
    return sorted(ids)


def merge_winners(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per name, the greater of the current winner and the candidates."""
    both = current.select(*WINNER_COLUMNS).unionByName(candidates.select(*WINNER_COLUMNS))
    return winning_members(both.withColumn("skipped", F.lit(False)))


class ArchiveStager:
    """The ``foreachBatch`` function that stages archive members as they land.

    ``work`` is a shared folder owned by this stream: it holds the member
    listings, the winner state, and the ``extracted`` and
    ``file_for_process`` folders. ``on_batch`` runs after each committed
    batch with the session and the stager.
    """

    def __init__(self, work: str, suffixes: Sequence[str] = UNSTAGED_SUFFIXES,
                 on_batch: Callable[[SparkSession, "ArchiveStager"], None] | None = None):
        self.work = work.rstrip("/")
        self.suffixes = tuple(suffixes)
        self.on_batch = on_batch
        self.extracted = f"{self.work}/extracted"
        self.staged = f"{self.work}/file_for_process"
        self.state_root = f"{self.work}/state"

    def winners(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Winners committed by the latest batch (before batch ``before`` if given)."""
        ids = [b for b in committed_batches(self.state_root) if before is None or b < before]
        if not ids:
            return None
        return spark.read.parquet(_batch_dir(self.state_root, ids[-1]))

    def staged_rows(self, spark: SparkSession) -> DataFrame:
        """The staged members as of the latest committed batch."""
        winners = self.winners(spark)
        if winners is None:
            return spark.createDataFrame([], "name string, archive string, length bigint, "
                                             "md5 string")
        return winners.where(is_staged("name", self.suffixes)).select(
            "name", "archive", "length", "md5")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        archives = zip_objects(batch)
        listing = _batch_dir(f"{self.work}/members", batch_id)
        write_parquet(name_members(list_members(archives)), listing)
        candidates = winning_members(spark.read.parquet(listing))
        previous = self.winners(spark, before=batch_id)
        merged = candidates if previous is None else merge_winners(previous, candidates)
        state = _batch_dir(self.state_root, batch_id)
        pending = _batch_dir(f"{self.work}/pending", batch_id)
        write_parquet(merged, pending)
        merged = spark.read.parquet(pending)
        won = merged.join(candidates.select("name", "archive", "member_index"),
                          ["name", "archive", "member_index"], "left_semi")
        write_members(archives, won, self.extracted, _batch_dir(f"{self.work}/written", batch_id),
                      self.staged, self.suffixes)
        write_parquet(merged, state)
        if self.on_batch is not None:
            self.on_batch(spark, self)


class RatesRefresh:
    """After each staged batch, republish the Australian rates from the staged files.

    A refresh replaces the whole published table. Until the required files
    have been staged nothing is published. If a refresh fails for any other
    reason, staging goes on, since a later archive may correct the input; until
    one does, ``published`` raises instead of showing the older table as current.
    """

    def __init__(self, work: str, target: str | None = None,
                 selection: prepare_job.Selection | None = prepare_job.DEFAULT_SELECTION):
        self.work = work.rstrip("/")
        self.prepared = f"{self.work}/australia_data"
        self.target = target or f"{self.work}/published"
        self.selection = selection
        self.state = f"{self.work}/refresh_error.txt"

    def _record(self, error: str) -> None:
        filesystem, path = filesystem_for(self.state)
        with filesystem.open_output_stream(path) as out:
            out.write(error.encode())

    def _error(self) -> str:
        from pyarrow import fs

        filesystem, path = filesystem_for(self.state)
        if filesystem.get_file_info(path).type != fs.FileType.File:
            return ""
        with filesystem.open_input_stream(path) as stored:
            return stored.read().decode()

    def __call__(self, spark: SparkSession, stager: ArchiveStager) -> None:
        if missing_inputs(spark, stager.staged):
            return
        try:
            prepared = prepare_from_staged(spark, stager.staged, self.selection, parts=4)
            prepare_job.run_prepare(prepared, self.prepared, files=None)
            aggregate_job.run_aggregate(spark, self.prepared, self.target)
        except (AnalysisException, ValueError) as error:
            self._record(str(error))
            return
        self._record("")

    def published(self, spark: SparkSession) -> DataFrame:
        """The published table, or no rows in its schema before the first publication.

        Raises if the latest refresh failed.
        """
        if error := self._error():
            raise RuntimeError(f"the latest refresh failed, so the published rates are out of date: {error}")
        try:
            return spark.read.schema(PUBLISHED_SCHEMA).parquet(self.target)
        except AnalysisException:
            return spark.createDataFrame([], PUBLISHED_SCHEMA)


def start_staging(stream: DataFrame, stager: ArchiveStager, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start the staging stream; with ``available_now`` it stops once caught up."""
    writer = stream.writeStream.foreachBatch(stager).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
