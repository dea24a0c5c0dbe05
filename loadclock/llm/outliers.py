"""Quality rules for texts: fixed limits, then robust multivariate outliers.

Each text is counted once (words, symbols, repeated lines and word windows).
Texts that pass the fixed limits are described by a vector of transformed
statistics, and each language and source gets a centre and a covariance by the
minimum-covariance-determinant method: concentration steps over all its rows
keep the share ``CORE`` of rows closest to the current centre and estimate anew
from them, so junk does not shape the estimate that judges it.  A text whose
Mahalanobis distance is beyond ``LIMIT`` is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loadclock.llm import scan
from loadclock.sources.staging import materialize, temporary

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]
STATISTICS = ["word_length", "symbols", "marks", "capitals", "duplicate_lines", "repeated_words"]

#: Share of a group's rows that shape its estimate, and concentration steps.
CORE, STEPS = 0.75, 5
#: Largest distance of a kept text, in robust standard deviations.
LIMIT = 7.0
#: Words of a group's typical text added to each text before its shares are
#: taken, so that a few words alone are never an outlier.
PRIOR_WORDS = 60
#: Least standard deviation of each statistic: groups of near constant texts
#: don't reject a text for a difference that no reader would see.
LEAST_SPREAD = [0.25, 0.06, 0.08, 0.08, 0.12, 0.10]
#: Groups with fewer rows share one estimate for their language.
LEAST_ROWS = 200
#: Rows of one group that one task measures.
TASK_ROWS = 10_000

_symbol = np.isin(np.arange(256), list(b"#*$%&|<>"))
_mark = np.isin(np.arange(256), list(b"!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~"))
_capital = (np.arange(256) >= 65) & (np.arange(256) < 91)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {name: [np.zeros(0, np.int64)] for name in COUNTS}
        for low, high, data, offsets in scan.blocks(batch.column(batch.num_columns - 1)):
            rows = high - low

            def total(marked: np.ndarray) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(marked)])
                return sums[offsets[1:]] - sums[offsets[:-1]]

            words = scan.pieces(data, offsets, scan.NOT_SPACE)
            n_words = scan.per_row(words.row, rows)
            found["n_words"].append(n_words)
            found["word_chars"].append(total((scan.STARTS_CHARACTER & scan.NOT_SPACE)[data]))
            found["n_symbols"].append(total(_symbol[data]))
            found["n_marks"].append(total(_mark[data]))
            found["n_capitals"].append(total(_capital[data]))

            lines = scan.pieces(data, offsets, scan.NOT_NEWLINE)
            filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
            row, line = lines.row[filled], lines.hash[filled]
            n_lines = scan.per_row(row, rows)
            _, first = np.unique(scan.mix(line + row.astype(np.uint64)), return_index=True)
            found["n_lines"].append(n_lines)
            found["n_dup_lines"].append(n_lines - scan.per_row(row[first], rows))

            row, at, code = scan.windows(words, rows, 5, short_whole=False)
            own = scan.mix(code + row.astype(np.uint64))
            order = np.argsort(own)
            same = own[order][1:] == own[order][:-1]
            again = np.zeros(len(own), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            covered = np.zeros(len(words.row), bool)
            for step in range(5):
                covered[at[again] + step] = True
            found["n_repeat_words"].append(np.bincount(words.row[covered], minlength=rows))
        columns = [pa.array(np.concatenate(found[name]).astype(np.int64)) for name in COUNTS]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], *COUNTS])


def text_counts(rows: DataFrame) -> DataFrame:
    """``rows`` with the counts of each text in place of its column ``text``.

    A null text counts as empty.  Words are stretches without ASCII white
    space; a duplicate line equals an earlier line of the text that holds a
    word; repeated words stand in a window of five that occurs twice or more.
    """
    others = [f for f in rows.schema.fields if f.name != "text"]
    schema = StructType([*others, *(StructField(c, LongType()) for c in COUNTS)])
    return rows.select(*(f.name for f in others), F.col("text").cast("binary")).transform(scan.map_texts, _count, schema)


def base_failed() -> Column:
    """Too short to judge, or mostly repeating itself."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _rates() -> dict[str, tuple[Column, Column]]:
    """Numerator and denominator of each statistic before its transform."""
    words, lines = F.col("n_words"), F.col("n_lines")
    return {
        "word_length": (F.col("word_chars"), words),
        "symbols": (F.col("n_symbols"), words),
        "marks": (F.col("n_marks"), words),
        "capitals": (F.col("n_capitals"), words),
        "duplicate_lines": (F.col("n_dup_lines"), lines),
        "repeated_words": (F.col("n_repeat_words"), words),
    }


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its rows' moments."""
    size = len(STATISTICS)
    for frame in batches:
        centres, inverses = [], []
        for moments in frame["moments"]:
            centre = np.array(moments[:size])
            square = np.zeros((size, size))
            square[np.triu_indices(size)] = moments[size:]
            square = square + np.triu(square, 1).T
            spread = square - np.outer(centre, centre) + np.diag(np.square(LEAST_SPREAD))
            centres.append(centre)
            inverses.append(np.linalg.inv(spread).ravel())
        yield pd.DataFrame({"group": frame["group"], "slots": frame["slots"], "centre": centres, "inverse": inverses})


def _distance() -> Column:
    """Mahalanobis distance of ``x`` from its group's estimate."""
    size = len(STATISTICS)
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    terms = [away[i] * away[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)]
    return F.sqrt(F.greatest(sum(terms[1:], terms[0]), F.lit(0.0)))


def _for_all_slots(table: DataFrame) -> DataFrame:
    """Each group's row once for every slot that the group's vectors are dealt over."""
    return table.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1))).drop("slots")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each ``group`` of vectors ``x``.

    Vectors meet their group's figures by group and ``slot``, of which a group has
    ``slots``, so that a large group is measured by many tasks.
    """
    size = len(STATISTICS)
    moments = F.array(
        *(F.avg(F.col("x")[i]) for i in range(size)),
        *(F.avg(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(i, size)),
    )
    middle = vectors.groupBy("group").agg(
        F.max("slots").alias("slots"), F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(size))).alias("centre")
    )
    diagonal = [1 / v**2 if i == j else 0.0 for i, v in enumerate(LEAST_SPREAD) for j in range(size)]
    estimate = middle.withColumn("inverse", F.array(*map(F.lit, diagonal)))
    for _ in range(STEPS):
        measured = vectors.join(_for_all_slots(estimate), ["group", "slot"]).select("group", "slot", "slots", "x", _distance().alias("distance"))
        nearest = measured.groupBy("group").agg(F.max("slots").alias("slots"), F.percentile_approx("distance", CORE).alias("most"))
        core = measured.join(_for_all_slots(nearest), ["group", "slot"]).where("distance <= most")
        estimate = materialize(
            core.groupBy("group").agg(F.max("slots").alias("slots"), moments.alias("moments")).mapInPandas(
                _fit, "group string, slots long, centre array<double>, inverse array<double>"
            ),
            "estimates",
        )
    return estimate.drop("slots")


def _part(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def _part_of(lang: str, source: str) -> Column:
    """A name for the rows of one language and source; null is a value."""
    return F.concat_ws("\n", _part(lang), _part(source))


def _vector() -> Column:
    """The transformed statistics of a row with counts and typical shares."""
    shares = []
    for name, (top, under) in _rates().items():
        prior = 5 if name == "duplicate_lines" else PRIOR_WORDS
        share = (top + prior * F.col(f"typical_{name}")) / (under + prior)
        shares.append(share if name == "word_length" else F.sqrt(share))
    return F.array(*shares)


def fit_rules(counts: DataFrame) -> DataFrame:
    """What texts of each language and source are judged by.

    ``counts`` has the columns ``COUNTS``, ``part`` (from :func:`_part_of`) and
    ``lang``; rows that fail the fixed limits take no part.
    """
    passed = counts.where(~base_failed())
    typical = [
        F.percentile_approx(top / F.greatest(under, F.lit(1)), 0.5).alias(f"typical_{name}")
        for name, (top, under) in _rates().items()
    ]
    parts = passed.groupBy("part").agg(F.count("*").alias("rows"), F.first("lang").alias("lang"), *typical)
    group = F.when(F.col("rows") >= LEAST_ROWS, F.col("part")).otherwise(_part("lang"))
    parts = materialize(parts.withColumn("group", group).drop("lang"), "parts")
    slots = parts.groupBy("group").agg(F.ceil(F.sum("rows") / TASK_ROWS).alias("slots"))
    parts = materialize(parts.drop("rows").join(slots, "group"), "parts")
    # The slots are stored with the vectors, so a repeated task finds the same ones.
    slot = F.pmod(F.monotonically_increasing_id(), F.col("slots")).alias("slot")
    vectors = materialize(passed.drop("lang").join(parts, "part").select("group", "slots", slot, _vector().alias("x")), "vectors")
    return materialize(parts.drop("slots").join(robust_estimates(vectors), "group").drop("group"), "rules", result=True)


def _verdict(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to counted rows."""
    known = counts.join(rules, "part", "left").withColumn("x", _vector())
    return known.withColumns(
        {"base_failed": base_failed(), "distance": F.when(~base_failed(), _distance())}
    ).withColumn("kept", F.coalesce(~F.col("base_failed") & (F.col("distance") <= LIMIT), F.lit(False)))


def judge(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``documents``.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored.  Null languages and sources form groups of their own.  Rows with
    ``base_failed`` (fewer than 10 words, or over a fifth of the words in
    repeated windows) take no part in the estimates and are never kept.
    """
    rows = documents.select("doc_id", "lang", _part_of("lang", "source").alias("part"), "text")
    counts = materialize(text_counts(rows), "counts")
    return _verdict(counts, fit_rules(counts)).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "distance"
    )


def keep_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their own columns.

    Every row is judged by its own text, also when ids repeat.  The texts are
    scanned once for the estimates and once for the verdict, and never
    shuffled.
    """
    part = _part_of("lang", "source").alias("part")
    with temporary(documents.sparkSession):
        rules = fit_rules(materialize(text_counts(documents.select("lang", part, "text")), "counts"))
    rows = documents.select(F.struct("*").alias("row"), part, "text")
    return _verdict(text_counts(rows), rules).where("kept").select("row.*")
