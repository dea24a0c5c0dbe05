"""Similarity join of documents on word n-grams, through parity sketches.

A document is the set of its distinct word n-grams.  Imagine a very long row of
bits in which every n-gram flips one bit: two documents differ in at most as
many bits as they have n-grams that only one of them holds, and a Jaccard
similarity of at least ``t`` bounds that number by ``(a + b) * (1 - t) / (1 + t)``
for sets of ``a`` and ``b`` n-grams.  The row is cut into one cell more than the
largest such number in a band of set sizes, so by the pigeonhole principle
similar documents agree on whole cells.  A cell is never stored: the XOR of the
hashes of its flipped bits names its content.

Long documents have hundreds of cells.  Each document gives ``CELLS`` of them,
the same ones for all documents of a size band; short documents, which have
fewer cells, are cut several times over with different seeds.  A pair right at
the threshold agrees on each cell with odds of about 0.3, so it is missed with
odds of about 1 in 70,000, and closer pairs far less often.  Candidates whose
whole parity sketches, a bit or more for each n-gram, differ in more bits than
similar sets can are ruled out; the others are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadclock.llm import components, scan
from loadclock.sources.staging import materialize, temporary

CELLS = 32
#: Sets larger than this name a cell only by two n-grams or more, since many
#: unrelated documents share a single one.
SMALL_SET = 12


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for low, high, data, offsets in scan.blocks(texts):
        words = scan.pieces(data, offsets, scan.NOT_SPACE, scan.LOWER_VALUES)
        row, _, code = scan.windows(words, high - low, width, short_whole=True)
        ends = np.searchsorted(row, np.arange(high - low + 1))
        for i in range(high - low):
            yield np.unique(code[ends[i] : ends[i + 1]])


def cell_keys(codes: np.ndarray, threshold: float) -> np.ndarray:
    """Bucket keys of one set: its cells in its own size band and the next."""
    ratio = 1 / threshold
    band = int(np.floor(np.log(len(codes)) / np.log(ratio) + 1e-9))
    keys = []
    for size_band in (band, band + 1):
        apart = int(2 * ratio ** (size_band + 1) * (1 - threshold) / (1 + threshold))
        cells = apart + 1
        cuts = -(-CELLS // cells)
        seeds = scan.mix(np.arange(1, cuts + 1, dtype=np.uint64) + np.uint64(size_band << 8))
        bits = scan.mix(codes[None, :] ^ seeds[:, None])
        cell = ((bits >> np.uint64(40)) * np.uint64(cells) >> np.uint64(24)).astype(np.int64)
        cell += cells * np.arange(cuts)[:, None]
        chosen = cell < CELLS
        cell, bits = cell[chosen], bits[chosen]
        parity = np.zeros(CELLS, np.uint64)
        np.bitwise_xor.at(parity, cell, scan.mix(bits))
        full = np.flatnonzero(np.bincount(cell, minlength=CELLS) >= (2 if len(codes) > SMALL_SET else 1))
        keys.append(scan.mix(parity[full] + (full + (size_band + 1) * CELLS).astype(np.uint64)))
    return np.concatenate(keys)


def _sketch(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, keys, ends, sketches = [], [], [], [0], []
        for codes in shingle_sets(batch.column(2), width):
            sizes.append(len(codes))
            sketches.append(components.parity_sketches(np.zeros(len(codes), np.int64), codes, 1)[0])
            names.append(scan.mix(scan.mix(codes).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(codes)))[0])
            if len(codes):
                keys.append(cell_keys(codes, threshold))
            ends.append(ends[-1] + (len(keys[-1]) if len(codes) else 0))
        flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:2],
                pa.array(sizes, pa.int64()),
                pa.array(np.array(names, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64))),
                pa.array(sketches, pa.list_(pa.int64())),
            ],
            ["doc_id", "mark", "n_shingles", "set_id", "keys", "sketch"],
        )


def _shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), width))
        ends = np.cumsum([0, *map(len, sets)])
        flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))],
            ["id", "shingles"],
        )


def _grouped_sets(documents: DataFrame, width: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """(doc_id, mark, n_shingles, set_id) of every row, and for each set of
    n-grams its ``component`` of linked sets and smallest ``doc_id``.

    ``mark`` hashes a row's id and text; rows without n-grams have no set.
    """
    mark = F.xxhash64("doc_id", "text").alias("mark")
    texts = documents.select("doc_id", mark, F.col("text").cast("binary").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sketches = materialize(
        texts.transform(
            scan.map_texts, partial(_sketch, width=width, threshold=threshold),
            f"doc_id {id_type}, mark long, n_shingles long, set_id long, keys array<long>, sketch array<long>",
        ),
        "sketches",
    )
    first = sketches.where("n_shingles > 0").groupBy("set_id")
    sets = first.agg(F.min("doc_id").alias("doc_id"), F.min("mark").alias("mark"))
    keys = first.agg(F.min("keys").alias("keys"))
    shared = components.shared_buckets(keys.select(F.explode(F.array_distinct("keys")).alias("key"), F.col("set_id").alias("id")))
    alike = shared.select(F.col("id").alias("set_id")).distinct()
    candidates = sets.join(alike, "set_id", "left_semi")
    sized = sketches.join(alike, "set_id", "left_semi").groupBy(F.col("set_id").alias("id")).agg(
        F.min("n_shingles").alias("size"), F.min("sketch").alias("sketch")
    )
    chosen = (
        texts.join(candidates.select("mark", "set_id"), "mark")
        .dropDuplicates(["set_id"])
        .select(F.col("set_id").alias("id"), "text")
        .transform(scan.map_texts, partial(_shingles, width=width), "id long, shingles array<long>")
    )
    chosen = materialize(chosen, "shingles")

    def verify(pairs: DataFrame) -> DataFrame:
        x = chosen.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        y = chosen.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        both = pairs.join(x, "a").join(y, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
        alike = F.col("shared") >= threshold * (F.size("x") + F.size("y") - F.col("shared"))
        return both.where(alike).select("a", "b")

    groups = components.linked_groups(shared, sized, verify, components.can_be_alike(threshold))
    grouped = sets.select("set_id", "doc_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    rows = sketches.select(
        "doc_id", "mark", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")
    )
    return rows, grouped.withColumn("component", F.coalesce("component", "set_id"))


def near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Words are stretches without ASCII white space, A-Z in lower case.  Two
    documents link when their n-gram sets have a Jaccard similarity of at least
    ``threshold``; ``component_id`` is the smallest ``doc_id`` that links reach.
    A text of fewer words than ``width`` is one n-gram; a null text or one
    without words has none and is its own component.  Repeated rows come back
    repeated.  A null ``doc_id`` never names a component unless no other can.
    """
    with temporary(documents.sparkSession):
        rows, grouped = _grouped_sets(documents, width, threshold)
        smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        named = grouped.join(smallest, "component").select("set_id", "component_id")
        found = rows.join(named, "set_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        return materialize(found, "near-duplicates", result=True)


def keep_one_of_each(documents: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """``documents`` with one row of each group of near copies.

    The row with the smallest id stays.  Documents without words are copies of
    nothing and stay.  Rows that share both id and text are one document, of
    which one row stays; rows that share an id alone are judged by their texts.
    """
    with temporary(documents.sparkSession):
        rows, grouped = _grouped_sets(documents, width, threshold)
        placed = rows.join(grouped.select("set_id", "component"), "set_id")
        first = placed.groupBy("component").agg(F.min(F.struct("doc_id", "mark")).alias("first")).select("first.mark")
        kept = first.union(rows.where("n_shingles = 0").select("mark")).distinct()
        kept = materialize(kept, "kept-documents", result=True)
    marked = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("mark"))
    return marked.join(kept, "mark", "left_semi").dropDuplicates(["mark"]).select("row.*")
