"""Load logs that arrive as text files, turned into one typed table.

Delivered files are read as a stream.  Every batch writes the rows of its
readable files, one line about each file, and the unreadable files with the
reason, into folders named by batch; a batch that is repeated after a restart
replaces its own folders.  Which version of a file counts is decided when the
table is read, so the order of arrival doesn't matter.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from loadclock import schemas
from loadclock.streaming.loads import read_stream

#: The columns of a file, in the order of the table.
ATTEMPT = StructType([*(f for f in schemas.LOAD_LOG.fields if f.name != "tenant"), StructField("note", StringType())])
#: What is stored for a delivered file: one row with its reason or number of
#: attempts, and one row for each attempt.
STORED = StructType([
    StructField("tenant", StringType()), StructField("extract_id", LongType()), StructField("extract_name", StringType()),
    StructField("delivered_at", TimestampNTZType()), StructField("reason", StringType()), StructField("attempts", LongType()), *ATTEMPT.fields,
])
#: Encodings that files may state, with the codec that reads each.
ENCODINGS = {"UTF-8": "utf-8", "windows-1252": "cp1252"}
#: Attempts handed to Spark at a time.
ROWS_PER_BATCH = 10_000

VALUE = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^",\r\n]*))(,|\r?\n|\Z)')
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
NUMBER = re.compile(r"[+-]?[0-9]{1,19}")


class Unreadable(ValueError):
    """A delivered file that breaks the format; the text says how."""


def lines(text: str) -> Iterator[list[str | None]]:
    """Values of each CSV line; an empty value without quotes is None."""
    at, line, end = 0, [], ","
    while at < len(text) or (line and end == ","):
        value = VALUE.match(text, at)
        if value is None:
            raise Unreadable("malformed CSV")
        quoted, plain, end = value.groups()
        line.append(quoted.replace('""', '"') if quoted is not None else plain or None)
        at = value.end()
        if end != ",":
            yield line
            line = []


def typed(value: str | None, kind: object) -> object:
    """``value`` as the given column type."""
    if value is None or isinstance(kind, StringType):
        return value
    if isinstance(kind, LongType) and NUMBER.fullmatch(value) and -(2**63) <= int(value) < 2**63:
        return int(value)
    if isinstance(kind, TimestampNTZType) and TIME.fullmatch(value):
        try:
            return dt.datetime.fromisoformat(value)
        except ValueError:
            pass
    raise Unreadable("value of the wrong type")


def decoded(content: bytes | None, encoding: str | None) -> str:
    """The file's text without its byte order mark."""
    if encoding not in ENCODINGS:
        raise Unreadable("unknown encoding")
    try:
        return (content or b"").decode(ENCODINGS[encoding]).removeprefix("\ufeff")
    except UnicodeDecodeError:
        raise Unreadable("not in the stated encoding") from None


def attempts(text: str) -> Iterator[dict[str, object]]:
    """The load attempts of a file.  A broken file raises :class:`Unreadable`, some
    only at their end, after attempts were given."""
    found = lines(text)
    header = next(found, [])
    if sorted(name or "" for name in header) != sorted(ATTEMPT.names):
        raise Unreadable("missing or unknown columns")
    kinds = [ATTEMPT[name].dataType for name in header]
    count, line = 0, next(found, None)
    for following in found:
        if len(line) != len(header):
            raise Unreadable("wrong number of values")
        yield {name: typed(value, kind) for name, value, kind in zip(header, line, kinds)}
        count, line = count + 1, following
    if line is None or len(line) != 2 or line[0] != "END" or not re.fullmatch("[0-9]+", line[1] or ""):
        raise Unreadable("cut short")
    if int(line[1]) != count:
        raise Unreadable("wrong number of attempts")


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stored rows of delivered files.  Each file is checked to its end before its
    attempts are given, a limited number at a time."""
    schema = to_arrow_schema(STORED)
    for batch in batches:
        for n in range(batch.num_rows):
            file = {name: batch.column(name)[n].as_py() for name in batch.schema.names}
            about = {"tenant": file["tenant"], "extract_id": file["extract_id"], "extract_name": file["file_name"], "delivered_at": file["delivered_at"]}
            try:
                text = decoded(file["content"], file["encoding"])
                state = {"attempts": sum(1 for _ in attempts(text))}
            except Unreadable as error:
                text, state = None, {"reason": str(error)}
            yield pa.RecordBatch.from_pylist([about | state], schema)
            rows = attempts(text) if text is not None else iter(())
            while part := [about | row for row in islice(rows, ROWS_PER_BATCH)]:
                yield pa.RecordBatch.from_pylist(part, schema)


def run_extracts(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Store everything that has arrived in ``folder`` under ``out``, with the
    unreadable files in ``<out>/quarantine``; returns the stored rows."""
    stored = f"{out.rstrip('/')}/files"

    def store(batch: DataFrame, number: int) -> None:
        path = f"{stored}/batch={number}"
        batch.mapInArrow(parse, STORED).write.mode("overwrite").parquet(path)
        broken = batch.sparkSession.read.schema(STORED).parquet(path).where("reason is not null")
        broken.select("tenant", "extract_id", "extract_name", "delivered_at", "reason").write.mode("overwrite").parquet(
            f"{out.rstrip('/')}/quarantine/batch={number}"
        )

    query = (
        read_stream(spark, folder, "load_extracts", files_per_batch).writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(STORED).parquet(stored).select(*STORED.names)


def current_attempts(stored: DataFrame) -> DataFrame:
    """Attempts of the newest readable version of each file, repeats included."""
    newest = stored.where("attempts is not null").groupBy("tenant", "extract_name").agg(
        F.max(F.struct("delivered_at", "extract_id"))["extract_id"].alias("extract_id")
    )
    rows = stored.where("attempts is null and reason is null")
    return rows.join(newest, ["tenant", "extract_name", "extract_id"], "left_semi").select("tenant", *ATTEMPT.names)


def failed_tenants(stored: DataFrame) -> DataFrame:
    """Tenants with a file of which no version is readable."""
    files = stored.where("attempts is not null or reason is not null").groupBy("tenant", "extract_name").agg(F.count("attempts").alias("n"))
    return files.where("n = 0").select("tenant").distinct()
