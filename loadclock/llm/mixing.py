"""Mixing sources to target weights by fitting token budgets.

Each source gets a budget of words.  A source smaller than its budget is
repeated whole, up to ``MOST_COPIES`` times in all; what then remains of the
budget is met by choosing documents whose lengths sum to it.  Only the number
of documents of each exact length matters for that, so a bounded-knapsack
dynamic programme over those counts finds the sum, and seeded hashes decide
which documents of a length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadclock.sources.staging import materialize

MOST_COPIES = 3
SEED = 17
#: Documents of one source and length are ranked in this many hashed parts, so
#: that a third of all rows sharing one length is ranked by many tasks.
PARTS = 64
#: Largest remaining budget, in words, that the exact programme fits.
EXACT_WORDS = 1 << 15

WORDS = r"[^\x20\x09-\x0D]+"


def share_out(sizes: pd.DataFrame, weights: tuple[float, ...], copies: int = MOST_COPIES) -> pd.DataFrame:
    """Targets of the sources, in their order: shares of the total size by
    weight, none above ``copies`` times its source, the excess shared anew."""
    size = sizes["size"].to_numpy(float)
    weight = np.resize(np.array(weights, float), len(size))
    target, full, left = np.zeros(len(size)), size <= 0, size.sum()
    while not full.all() and left > 0:
        offer = left * weight / weight[~full].sum()
        over = ~full & (offer > copies * size)
        if not over.any():
            target[~full] = offer[~full]
            break
        target[over] = copies * size[over]
        left -= target[over].sum()
        full |= over
    return sizes.assign(target=target)


def fit_lengths(length: np.ndarray, count: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that they sum to ``budget``.

    Every length gives its even share first.  The budget left over is filled
    with single documents, longest first, down to ``EXACT_WORDS``; the rest is
    fitted exactly where the counts allow it, else as near below as they do.
    """
    total = int((length * count).sum())
    taken = np.floor(count * (min(budget, total) / max(total, 1))).astype(np.int64)
    left = budget - int((length * taken).sum())
    for i in np.argsort(-length, kind="stable"):
        if left <= EXACT_WORDS:
            break
        more = min(int(count[i] - taken[i]), -(-(left - EXACT_WORDS) // int(length[i])), left // int(length[i]))
        taken[i] += more
        left -= more * int(length[i])
    left = max(left, 0)
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    last = np.full(left + 1, -1)
    lots: list[tuple[int, int]] = []
    for i in np.argsort(length, kind="stable"):
        if length[i] > left or reached.all():
            break
        spare, lot = int(count[i] - taken[i]), 1
        while spare > 0:
            lot = min(lot, spare)
            weight = lot * int(length[i])
            if weight > left:
                break
            new = np.flatnonzero(reached[:-weight] & ~reached[weight:]) + weight
            reached[new] = True
            last[new] = len(lots)
            lots.append((i, lot))
            spare, lot = spare - lot, lot * 2
    at = int(np.flatnonzero(reached)[-1])
    while at > 0:
        i, lot = lots[last[at]]
        taken[i] += lot
        at -= lot * int(length[i])
    return taken


def _plan(frame: pd.DataFrame) -> pd.DataFrame:
    """Whole copies of a source, and documents to add of each length."""
    source_size, target = int(frame["source_size"].iloc[0]), float(frame["target"].iloc[0])
    whole = min(int(target // source_size), MOST_COPIES)
    rest = round(target) - whole * source_size if whole < MOST_COPIES else 0
    extra = fit_lengths(frame["size"].to_numpy(), frame["n"].to_numpy(), max(rest, 0))
    return frame[["mark", "size", "n", "source_size", "target"]].assign(whole=whole, extra=extra)


def targets(ids: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Size and target of each source; the driver sees one row per source."""
    sizes = ids.groupBy("mark", "source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last())
    shared = share_out(sizes.select("mark", "size").toPandas(), weights)
    return ids.sparkSession.createDataFrame(
        list(zip(shared["mark"], map(int, shared["size"]), map(float, shared["target"]))),
        "mark string, source_size long, target double",
    )


def choose(ids: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """What the mix takes of each source (``mark``) and document size.

    ``whole`` copies of every document, and one more of those whose ``order``
    is not above ``cut``.
    """
    part = F.shiftrightunsigned("order", 58).alias("part")
    counts = materialize(
        ids.where("size > 0").groupBy("mark", "size", part).agg(F.count("*").alias("n")), "length-counts"
    )
    lengths = counts.groupBy("mark", "size").agg(F.sum("n").alias("n")).join(targets(ids, weights), "mark")
    plan = materialize(
        lengths.groupBy("mark").applyInPandas(
            _plan, "mark string, size long, n long, source_size long, target double, whole long, extra long"
        ),
        "mix-plan",
    )
    before = F.sum("n").over(Window.partitionBy("mark", "size").orderBy("part")) - F.col("n")
    edge = (
        counts.withColumn("before", before)
        .join(plan.where("extra > 0 and extra < n").select("mark", "size", "extra"), ["mark", "size"])
        .where("before < extra and extra <= before + n")
        .select("mark", "size", "part", (F.col("extra") - F.col("before")).alias("nth"))
    )
    place = F.row_number().over(Window.partitionBy("mark", "size").orderBy(F.shiftrightunsigned("order", 1)))
    cuts = (
        ids.select("mark", "size", part, "order")
        .join(edge, ["mark", "size", "part"])
        .withColumn("place", place)
        .where("place = nth")
        .select("mark", "size", F.shiftrightunsigned("order", 1).alias("cut"))
    )
    return materialize(
        plan.join(cuts, ["mark", "size"], "left").select(
            "mark", "size", "source_size", "target", "whole",
            F.coalesce("cut", F.when(F.col("extra") > 0, F.lit((1 << 63) - 1)).otherwise(F.lit(-1))).alias("cut"),
        ),
        "mix-choice",
    )


def _sized(documents: DataFrame, carry: list[Column]) -> DataFrame:
    source = F.col("source").cast("string")
    return documents.select(
        *carry, source.alias("source"), F.coalesce(F.concat(F.lit("="), source), F.lit("-")).alias("mark"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(SEED)).alias("order"),
    )


def _copies() -> Column:
    return F.coalesce(F.col("whole") + (F.shiftrightunsigned("order", 1) <= F.col("cut")).cast("long"), F.lit(0))


def mix_sizes(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Per row of ``documents``: its words and those that the mix takes of it.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``size`` counts the words between ASCII white space (none for null) and
    ``taken`` is ``size`` times the row's copies.  Sources in order of code
    points, null last, weigh ``weights``, repeating.  The choice depends on
    ids, sizes and the seed alone, so reruns agree; rows that share id, source
    and size are taken alike.
    """
    ids = materialize(_sized(documents, [F.col("doc_id")]), "sizes")
    chosen = choose(ids, weights)
    sources = targets(ids, weights)
    return (
        ids.join(chosen.select("mark", "size", "whole", "cut"), ["mark", "size"], "left")
        .join(sources, "mark")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))
    )


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The rows that the mix takes, with ``copies`` as their last column.

    A column of that name in ``documents`` is replaced.
    """
    chosen = choose(materialize(_sized(documents, [F.col("doc_id")]), "sizes"), weights)
    rows = _sized(documents, [F.struct("*").alias("row")]).drop("source")
    taken = rows.join(chosen.select("mark", "size", "whole", "cut"), ["mark", "size"]).withColumn("_copies", _copies())
    columns = [F.col("row")[c].alias(c) for c in documents.columns if c != "copies"]
    return taken.where("_copies > 0").select(*columns, F.col("_copies").alias("copies"))
