"""Writing derived tables, report files and published targets."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from loadclock import schemas
from loadclock.settings import Settings
from loadclock.sources.staging import materialize, remove, temporary


def write_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; others are untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def with_period(df: DataFrame, settings: Settings) -> DataFrame:
    """Tag rows with the first day of their reporting month."""
    return df.withColumn("period", F.lit(settings.period_start).cast("date"))


STORED_FACT = StructType([*schemas.FACT.fields, StructField("period", DateType())])


def partition_folder(spark: SparkSession, path: str, **values: str) -> str:
    """Folder of one partition under ``path``, named as Spark names and reads it."""
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return "/".join([path.rstrip("/"), *(names.getPartitionPathString(name, value) for name, value in values.items())])


def slice_folder(spark: SparkSession, path: str, tenant: str, settings: Settings) -> str:
    """Folder of one tenant's fact of the reported month in a stored fact."""
    return partition_folder(spark, path, tenant=tenant, period=str(settings.period_start))


def write_slice(fact: DataFrame, path: str, tenant: str, settings: Settings) -> None:
    """Replace one tenant's stored fact of the month, also by no rows at all."""
    fact.drop("tenant").write.mode("overwrite").parquet(slice_folder(fact.sparkSession, path, tenant, settings))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact with its declared types: tenants stay text."""
    return spark.read.schema(STORED_FACT).parquet(path)


def write_fact(fact: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Store a month's fact partitioned by tenant and period; returns it as
    stored.  Other periods are untouched, and tenants that have no rows in the
    month any more lose theirs."""
    spark = fact.sparkSession
    with temporary(spark):
        fact = materialize(fact.select(*schemas.FACT_COLUMNS), "fact")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        known = []
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            stored = read_fact(spark, path).where(F.col("period") == F.lit(settings.period_start))
            known = stored.select("tenant").distinct().join(fact, "tenant", "left_anti").collect()
        write_partitions(with_period(fact, settings), path, ("tenant", "period"))
        for row in known:
            write_slice(fact.limit(0), path, row["tenant"], settings)
    return read_fact(spark, path).where(F.col("period") == F.lit(settings.period_start)).select(*schemas.FACT_COLUMNS)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header.  ``single_file`` is for small, bounded tables such
    as the readiness list (one row per tenant)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """One CSV file with a header at exactly ``path``, for small, bounded tables.

    The file is written beside it first and then takes its place at once.
    """
    spark, beside = df.sparkSession, f"{path}-{uuid.uuid4().hex[:12]}"
    write_csv(df, beside, single_file=True)
    fs, jvm = spark._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    part = fs.Path(beside).getFileSystem(configuration).globStatus(fs.Path(f"{beside}/part-*"))[0].getPath()
    options = jvm.new_array(fs.Options.Rename, 1)
    options[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(part.toUri(), configuration).rename(part, fs.Path(path), options)
    remove(spark, beside)


def period_name(settings: Settings) -> str:
    """The reported month by its first and last day, for folders and files."""
    return f"Tat_{settings.period_start}_{settings.period_end}"


def report_path(root: str, name: str, settings: Settings, fmt: str = "parquet") -> str:
    """Where a month's report table lies: a folder, or a CSV file named by period."""
    folder = f"{root.rstrip('/')}/{period_name(settings)}"
    return f"{folder}/{name}_{period_name(settings)}.csv" if fmt == "csv" else f"{folder}/{name}"


def write_report(tables: Mapping[str, DataFrame], root: str, settings: Settings, fmt: str = "parquet") -> dict[str, str]:
    """Write each report table of the month; returns their paths by name.

    Report tables are small (one row per tenant or frequency), so CSV
    output is written as one file per table for mailing.
    """
    paths = {name: report_path(root, name, settings, fmt) for name in tables}
    for name, df in tables.items():
        if fmt == "csv":
            write_csv_file(df, paths[name])
        else:
            df.write.mode("overwrite").parquet(paths[name])
    return paths


def publish_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace a table in a database over JDBC."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
