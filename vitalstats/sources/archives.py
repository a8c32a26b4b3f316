"""ZIP archives of the raw prefix: listing, choosing and extracting members.

An archive cannot be split, so one task opens each archive from its bytes
(a ``binaryFile`` row or a table row of the same shape). Listing streams
every member through MD5 and a UTF-8 check without holding it whole; the
member bytes never enter a DataFrame, so nothing large is shuffled. The
members that win their flattened name are then written by the tasks that
read their archives, each file first under a temporary name and then moved
into place, so a retried task leaves the same result.
"""

from __future__ import annotations

import codecs
import hashlib
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.executors import ensure_on_executors

MEMBER_SCHEMA = ("archive string, member_index int, member_path string, is_dir boolean, "
                 "length bigint, md5 string, is_utf8 boolean")
WRITTEN_SCHEMA = "archive string, member_index int, name string, path string, staged_path string"

# Member names of these types are documents, not data, and are not staged.
UNSTAGED_SUFFIXES = (".xlsx", ".pdf")
_CHUNK = 1 << 20
# Folders the list of members to write is split into, by a hash of the archive path.
PICK_FOLDERS = 32


def scan_archives(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Objects under ``folder`` (searched recursively) whose names match ``pattern``.

    The frame has the columns path, modificationTime, length and content.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder))


def zip_objects(objects: DataFrame) -> DataFrame:
    """Objects whose path ends with '.zip' (case-sensitive)."""
    return objects.where(F.col("path").endswith(".zip"))


def _archive_reader(value: pa.Scalar):
    """A seekable reader over one archive's bytes in the Arrow batch, without a copy."""
    return pa.BufferReader(value.as_buffer())


def _digest(stream) -> tuple[int, str, bool]:
    md5 = hashlib.md5()
    decoder = codecs.getincrementaldecoder("utf-8")()
    valid = True
    size = 0
    while True:
        chunk = stream.read(_CHUNK)
        if not chunk:
            break
        size += len(chunk)
        md5.update(chunk)
        if valid:
            try:
                decoder.decode(chunk)
            except UnicodeDecodeError:
                valid = False
    if valid:
        try:
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            valid = False
    return size, md5.hexdigest(), valid


def _list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", "member_index", "member_path", "is_dir", "length", "md5", "is_utf8"]
    for batch in batches:
        paths = batch.column("path")
        contents = batch.column("content")
        for i in range(batch.num_rows):
            archive = paths[i].as_py()
            rows = {n: [] for n in names}
            with zipfile.ZipFile(_archive_reader(contents[i])) as z:
                for index, info in enumerate(z.infolist()):
                    with z.open(info) as member:
                        size, md5, valid = _digest(member)
                    for n, v in zip(names, [archive, index, info.filename, info.is_dir(),
                                            size, md5, valid]):
                        rows[n].append(v)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("archive", pa.string()), ("member_index", pa.int32()),
                ("member_path", pa.string()), ("is_dir", pa.bool_()),
                ("length", pa.int64()), ("md5", pa.string()), ("is_utf8", pa.bool_())]))


def list_members(archives: DataFrame) -> DataFrame:
    """One row per member of every archive, directories included.

    ``archives`` has ``path`` and ``content``. Each row gives the member's
    position in its archive's list (from 0), its full path, whether it is a
    directory, its uncompressed length, the lower-case hex MD5 of its bytes
    and whether they are valid UTF-8. A corrupt archive fails the job.
    """
    ensure_on_executors(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(_list_batches, MEMBER_SCHEMA)


def flattened_name(member_path: str | Column = "member_path") -> Column:
    """The member path after its last '/', with every '.file' made '.csv' when it ends so."""
    path = F.col(member_path) if isinstance(member_path, str) else member_path
    base = F.substring_index(path, "/", -1)
    return F.when(base.endswith(".file"), F.replace(base, F.lit(".file"), F.lit(".csv"))
                  ).otherwise(base)


def skipped(member_path: str | Column = "member_path",
            is_dir: str | Column = "is_dir") -> Column:
    """Directories and macOS metadata members are not extracted."""
    path = F.col(member_path) if isinstance(member_path, str) else member_path
    directory = F.col(is_dir) if isinstance(is_dir, str) else is_dir
    return directory | path.contains("__MACOSX")


def name_members(members: DataFrame) -> DataFrame:
    """Add ``skipped`` and the flattened ``name`` (null when skipped)."""
    skip = skipped()
    return members.withColumn("skipped", skip).withColumn(
        "name", F.when(~skip, flattened_name()))


def winning_members(named: DataFrame) -> DataFrame:
    """The member that wins each flattened name.

    The winner comes from the greatest archive path and, within it, is the
    member listed last. ``max`` of a struct is partially aggregated, so a
    name shared by many members is combined before the shuffle.
    """
    best = (named.where(~F.col("skipped"))
            .groupBy("name")
            .agg(F.max(F.struct("archive", "member_index", "member_path", "length", "md5",
                                "is_utf8")).alias("__w")))
    return best.select("name", "__w.archive", "__w.member_path", "__w.member_index",
                       "__w.length", "__w.md5", "__w.is_utf8")


def is_staged(name: str | Column = "name",
              suffixes: Sequence[str] = UNSTAGED_SUFFIXES) -> Column:
    """True unless the name ends with one of ``suffixes`` in any letter case."""
    lowered = F.lower(F.col(name) if isinstance(name, str) else name)
    cond = None
    for suffix in suffixes:
        c = lowered.endswith(suffix.lower())
        cond = c if cond is None else (cond | c)
    return ~cond if cond is not None else F.lit(True)


def filesystem_for(folder: str):
    """A pyarrow file system and path for a folder given as a path or URI."""
    from pyarrow import fs

    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    if folder.startswith(("s3a://", "s3n://")):
        folder = "s3://" + folder.split("://", 1)[1]
    if "://" in folder:
        try:
            return fs.FileSystem.from_uri(folder)
        except pa.ArrowInvalid as error:
            raise ValueError(f"members cannot be written to {folder}: {error}") from error
    return fs.LocalFileSystem(), folder


def _put(targets: list[tuple[object, str]], name: str, source) -> list[str]:
    """Stream ``source`` into ``folder/name`` of every (file system, folder) target.

    Each copy is written under a hidden temporary name and then moved into
    place, so a retried task overwrites a finished file with the same bytes
    and never leaves a partial one under the real name.
    """
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"unsafe member name {name!r}")
    tag = uuid.uuid4().hex
    pending = [(fs_, f"{folder}/.{name}.{tag}.tmp", f"{folder}/{name}") for fs_, folder in targets]
    outs = [fs_.open_output_stream(tmp) for fs_, tmp, _ in pending]
    try:
        try:
            while True:
                chunk = source.read(_CHUNK)
                if not chunk:
                    break
                for out in outs:
                    out.write(chunk)
        finally:
            for out in outs:
                out.close()
    except Exception:
        for fs_, tmp, _ in pending:
            fs_.delete_file(tmp)
        raise
    for fs_, tmp, final in pending:
        fs_.move(tmp, final)
    return [final for _, _, final in pending]


def _picked(folder: str, archive: str) -> dict[int, str]:
    """Index and name of the members to write from ``archive``."""
    from pyarrow import fs
    from pyarrow import parquet

    filesystem, base = filesystem_for(folder)
    part = f"{base}/part={zlib.crc32(archive.encode()) % PICK_FOLDERS}"
    if filesystem.get_file_info(part).type != fs.FileType.Directory:
        return {}
    found = parquet.read_table(part, filesystem=filesystem, partitioning=None,
                               columns=["member_index", "name"],
                               filters=[("archive", "=", archive)])
    return dict(zip(found["member_index"].to_pylist(), found["name"].to_pylist()))


def _writer(picks_folder: str, extract_folder: str, stage_folder: str | None,
            suffixes: Sequence[str]):
    lowered = tuple(s.lower() for s in suffixes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extracted = filesystem_for(extract_folder)
        extracted[0].create_dir(extracted[1], recursive=True)
        staged_target = None
        if stage_folder is not None:
            staged_target = filesystem_for(stage_folder)
            staged_target[0].create_dir(staged_target[1], recursive=True)
        schema = pa.schema([("archive", pa.string()), ("member_index", pa.int32()),
                            ("name", pa.string()), ("path", pa.string()),
                            ("staged_path", pa.string())])
        for batch in batches:
            paths = batch.column("path")
            contents = batch.column("content")
            for i in range(batch.num_rows):
                archive = paths[i].as_py()
                picks = _picked(picks_folder, archive)
                if not picks:
                    continue
                out = {field: [] for field in schema.names}
                with zipfile.ZipFile(_archive_reader(contents[i])) as z:
                    for index, info in enumerate(z.infolist()):
                        if index not in picks:
                            continue
                        name = picks[index]
                        targets = [extracted]
                        if staged_target is not None and not name.lower().endswith(lowered):
                            targets.append(staged_target)
                        with z.open(info) as member:
                            written = _put(targets, name, member)
                        row = [archive, index, name, written[0],
                               written[1] if len(written) > 1 else None]
                        for field, value in zip(schema.names, row):
                            out[field].append(value)
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return write


def write_members(archives: DataFrame, winners: DataFrame, extract_folder: str,
                  manifest_folder: str, stage_folder: str | None = None,
                  suffixes: Sequence[str] = UNSTAGED_SUFFIXES) -> DataFrame:
    """Write each winning member to ``extract_folder/<name>`` and, unless its name
    ends with one of ``suffixes``, copy it to ``stage_folder/<name>``.

    The winners are saved under ``manifest_folder``, split by a hash of the
    archive path, and each task looks up those of its own archives. So the
    archives are read once and stay where they are read, however many winners
    there are and whichever archive holds them. The members are written while
    the manifest (one row per written member) is saved as Parquet; the manifest
    is returned as read back, so later use of it never repeats the writes.
    """
    spark = archives.sparkSession
    ensure_on_executors(spark)
    picks = f"{manifest_folder}/picks"
    (winners.select("archive", "member_index", "name",
                    (F.crc32(F.col("archive").cast("binary")) % PICK_FOLDERS).alias("part"))
     .repartition("part").sortWithinPartitions("part", "archive")
     .write.mode("overwrite").partitionBy("part").parquet(picks))
    written = archives.select("path", "content").mapInArrow(
        _writer(picks, extract_folder, stage_folder, suffixes), WRITTEN_SCHEMA)
    written.write.mode("overwrite").parquet(f"{manifest_folder}/members")
    return spark.read.schema(WRITTEN_SCHEMA).parquet(f"{manifest_folder}/members")
