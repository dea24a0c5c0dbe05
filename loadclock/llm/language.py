"""Language identification by rank-order profiles.

A language's profile is its most frequent character n-grams in order of
frequency.  A text gets a profile of its own, and the language whose ranks
differ least in sum (an n-gram missing from a profile costs the profile's whole
length) is its language.  N-grams have one to three letters and stay inside a
word; a word's edge counts as a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType
from pyspark.sql.window import Window

from loadclock.llm import scan
from loadclock.llm.labelled import held_out

PROFILE = 400
#: About so many documents of each language shape its profile.
SAMPLE = 2_000
UNKNOWN = "und"

_BITS = np.uint64(21)


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a blank."""
    points = np.fromiter((i if chr(i).isalpha() else 32 for i in range(0x110000)), np.uint64, 0x110000)
    return points


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as packed code points, and their counts."""
    points = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    blank = points == 32
    points = points[~(blank & np.r_[False, blank[:-1]])]
    blank = points == 32
    pairs = points[:-1] << _BITS | points[1:]
    triples = pairs[:-1] << _BITS | points[2:]
    return np.unique(np.concatenate([points[~blank], pairs, triples[~blank[1:-1]]]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE`` most frequent n-grams in order; ties by code points."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            grams, counts = ngram_counts(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams.view(np.int64), pa.int64()),
                    pa.array(counts, pa.int64()),
                ],
                ["lang", "gram", "n"],
            )


def learn_profiles(documents: DataFrame, per_language: int = SAMPLE) -> dict[str, np.ndarray]:
    """Profiles from about ``per_language`` documents of each language.

    Documents are chosen by a hash of their id, the whole text counts, and
    documents of the held-out quarter or without a language take no part.
    """
    rows = documents.where(~held_out(4, 2)).where("lang is not null and text is not null")
    sizes = {row.lang: row.n for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    counts = rows.where(place < share[F.col("lang")]).select("lang", "text").transform(scan.map_texts, _count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    profiles: dict[str, list[int]] = {}
    for row in top.where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def _predict(batches: Iterator[pa.RecordBatch], profiles: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    ranks = np.full((len(known) + 1, len(names)), -1)
    for column, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), column] = np.arange(len(profiles[name]))
    for batch in batches:
        langs, scores = [], []
        for value in batch.column(batch.num_columns - 1):
            own = ranked(*ngram_counts(value.as_py() or "")) if names else []
            if len(own) == 0:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(known, own)
            at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
            rank = ranks[at]
            away = np.where(rank < 0, PROFILE, np.abs(rank - np.arange(len(own))[:, None])).sum(axis=0)
            best = int(np.argmin(away))
            langs.append(names[best])
            scores.append(float(1 - away[best] / (PROFILE * len(own))))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
            [*batch.schema.names[:-1], "lang_pred", "score"],
        )


def identify(rows: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``rows`` with ``lang_pred`` and ``score`` in place of ``text``.

    A null text or one without letters is ``und`` with score 0; ties go to the
    language that sorts first.  The score is 1 for a text whose ranks equal its
    language's and 0 for one that shares no n-gram with it.
    """
    others = [f for f in rows.schema.fields if f.name != "text"]
    schema = StructType([*others]).add("lang_pred", StringType()).add("score", DoubleType())
    return rows.select(*(f.name for f in others), "text").transform(scan.map_texts, partial(_predict, profiles=profiles), schema)
