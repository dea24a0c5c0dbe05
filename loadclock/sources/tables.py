"""Reading the input tables.

A :class:`Tables` value names where the extracts live and reads each one with
its declared schema.  Parquet folders are the default; a JDBC source reads the
same tables from a database, partitioned on a numeric column so that the
largest logs are fetched by many tasks at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadclock import schemas


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the declared schema of ``name``."""
    declared = schema or schemas.SOURCES[name]
    return spark.read.schema(declared).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one table over JDBC, split on ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the result of a query run by the source database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and order the columns of ``df`` to ``schema``."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Tables:
    """Where the input tables of a run are read from.

    ``root`` is a folder of ``<name>.parquet`` datasets.  ``overrides`` maps a
    table name to an already built DataFrame (a staged union, a test table),
    which is used instead of the scan.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise KeyError(f"no source for table {name!r}")
        return read_table(self.spark, self.root, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self.overrides)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, {k: conform(v, schemas.SOURCES[k]) for k, v in frames.items()})
