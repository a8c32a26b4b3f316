"""Writing prepared and published tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

ROWS_PER_GROUP = 4_000_000


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet.

    ``files`` rebalances the rows into that many files with a round-robin
    shuffle (the upstream work keeps its own parallelism); None keeps one
    file per task, which is the right choice for large outputs.
    """
    out = df.repartition(files) if files else df
    # Repetitive rows pack so tightly that a file would be one row group, which only one task can read.
    writer = out.write.mode(mode).option("parquet.block.row.count.limit", ROWS_PER_GROUP)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(df: DataFrame, target: str, format: str = "parquet", mode: str = "overwrite",
                  options: Mapping[str, str] | None = None, as_table: bool = False) -> None:
    """Replace a published table with ``df``.

    ``target`` is a path, or a catalog table name when ``as_table`` is set.
    Any installed Spark data source can be named in ``format``.
    """
    writer = df.write.format(format).mode(mode).options(**dict(options or {}))
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def require_non_empty(df: DataFrame, message: str = "no rows selected") -> DataFrame:
    """Raise ``ValueError`` when ``df`` has no rows; return it otherwise.

    The check stops at the first row found, so a non-empty input costs
    little more than one partition.
    """
    if df.isEmpty():
        raise ValueError(message)
    return df


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows for a person to read; sorted first when the choice must repeat."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def show_preview(df: DataFrame, n: int = 5) -> None:
    """Print ``n`` rows with values shown in full."""
    df.show(n, truncate=False)
