"""Small ZIP archives built for tests; names and bytes are made up."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq


def make_zip(members: list[tuple[str, bytes | None]]) -> bytes:
    """A ZIP holding ``members`` in order; bytes None marks a directory entry."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            if data is None:
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buffer.getvalue()


def object_table(objects: list[tuple[str, bytes]]) -> pa.Table:
    when = dt.datetime(2020, 1, 1)
    return pa.table({
        "path": [p for p, _ in objects],
        "modificationTime": pa.array([when] * len(objects), pa.timestamp("us")),
        "length": pa.array([len(b) for _, b in objects], pa.int64()),
        "content": pa.array([b for _, b in objects], pa.binary()),
    })


def write_objects(path: str, objects: list[tuple[str, bytes]]) -> str:
    pq.write_table(object_table(objects), path)
    return path


def expected_winners(objects: list[tuple[str, bytes]]) -> dict[str, tuple[str, int, bytes]]:
    """Flattened name -> (archive, member index, bytes) computed member by member."""
    best: dict[str, tuple[str, int, bytes]] = {}
    for path, content in objects:
        if not path.endswith(".zip"):
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for index, info in enumerate(z.infolist()):
                if info.is_dir() or "__MACOSX" in info.filename:
                    continue
                name = info.filename.split("/")[-1]
                if name.endswith(".file"):
                    name = name.replace(".file", ".csv")
                candidate = (path, index, z.read(info))
                if name not in best or (path, index) > best[name][:2]:
                    best[name] = candidate
    return best
