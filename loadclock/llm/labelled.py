"""Bounded samples of labelled documents, and held-out parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int, column: str = "doc_id") -> Column:
    """True for ids whose CRC-32 (of the id as text) falls in ``part``."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[bytes, int]]:
    """Texts and labels of at most ``most`` labelled rows outside the held-out
    third, chosen by a hash of the id.

    An id with several labels takes the largest; null ids, labels and texts
    take no part.  The sample's ids are few enough to broadcast, so the
    documents are filtered where they are read.
    """
    ids = labels.where(~held_out(3, 1)).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    ids = ids.groupBy("doc_id").agg(F.max(label).alias("label"))
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(ids), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most)
    return [(bytes(row.text), int(row.label)) for row in rows.toLocalIterator()]
