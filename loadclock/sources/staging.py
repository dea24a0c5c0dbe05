"""Materializing intermediate tables on shared storage.

Iterative jobs (lineage levels) and multi-output jobs (the monthly report)
cut their lineage by writing a table under the session's checkpoint folder
and reading it back.  The files live on the storage the cluster names in
``spark.checkpoint.dir``, so a lost executor never loses them, and the
read-back carries exact sizes for adaptive planning.

Inside ``with temporary(spark):`` the tables staged on the way are removed at
the end, but for those staged with ``result=True``, which pass to the enclosing
block, if there is one.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadclock.settings import ensure_checkpoint_dir

_counter = itertools.count()
_open_blocks: list[list[str]] = []


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Remove what is staged inside once the block ends, also by an error."""
    made: list[str] = []
    _open_blocks.append(made)
    try:
        yield
    finally:
        _open_blocks.remove(made)
        for folder in made:
            remove(spark, folder)


def discard(table: DataFrame) -> None:
    """Remove what :func:`materialize` returned in an open :func:`temporary` block,
    once nothing reads it any more."""
    folders = {file.rsplit("/", 1)[0] for file in table.inputFiles()}
    for made in _open_blocks:
        for path in [path for path in made if any(folder.endswith(path.rsplit("/", 1)[1]) for folder in folders)]:
            remove(table.sparkSession, path)
            made.remove(path)


def stage_folder(df: DataFrame, label: str) -> str:
    """A new folder name under the checkpoint location for ``label``."""
    base = ensure_checkpoint_dir(df.sparkSession).rstrip("/")
    return f"{base}/stage-{uuid.uuid4().hex[:12]}-{next(_counter)}-{label}"


def materialize(
    df: DataFrame, label: str, partition_by: list[str] | None = None, result: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    ``result`` keeps the table beyond the innermost :func:`temporary` block.
    """
    path = stage_folder(df, label)
    if len(_open_blocks) > result:
        _open_blocks[-1 - result].append(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )
