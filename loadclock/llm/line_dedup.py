"""Removing lines that repeat, also with small changes, across a corpus.

Lines that are equal but for white space at their ends and the case of A-Z are
merged first, whatever their length.  Each distinct line of at least
``LEAST_CHARACTERS`` characters then gets a MinHash signature of its character
windows, which are wider for long lines: one hash per window, its smallest values in ``SLOTS`` slots,
empty slots filled from others.  Lines that agree on one of the ``BANDS`` bands
of the signature are candidates.  Those whose parity sketches are too far apart
cannot be alike; of the others the exact Jaccard similarity decides.  Linked
lines form components, of which the first line stays.

Shorter lines have too few windows to tell a small change from another line,
so only their exact repeats are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from loadclock.llm import components, scan
from loadclock.sources.staging import discard, materialize, temporary

LEAST_CHARACTERS = 40
#: Characters in a window, and the lengths of the lines compared by it.  A changed
#: word of six letters breaks five windows more than a window has characters, so wide
#: ones would part short lines that differ in one word.  Long lines of one language
#: share many narrow windows by chance.  Two lines are compared by the first width
#: that both have, or else by the narrow one.
WINDOWS = ((5, LEAST_CHARACTERS, 160), (10, 112, 1 << 62))
SLOTS, BANDS = 40, 10
SIMILARITY = 0.75
#: A long line that repeats itself can have as few different narrow windows as a line
#: too short for wide ones.  With more than this it is like none of those.
FEW_WINDOWS = int((WINDOWS[1][1] - WINDOWS[0][0]) / SIMILARITY)

_EMPTY = np.uint64((1 << 64) - 1)


class _Lines:
    """The lines of a block of texts, trimmed, and their windows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lines = scan.pieces(data, offsets, scan.NOT_NEWLINE)
        solid = np.flatnonzero(scan.NOT_SPACE[data])
        first, last = np.searchsorted(solid, lines.start), np.searchsorted(solid, lines.end)
        filled = first < last
        start, end = solid[first[filled]], solid[last[filled] - 1] + 1
        self.row = lines.row[filled]
        self.characters = np.append(np.flatnonzero(scan.STARTS_CHARACTER[data]), len(data))
        self.at, self.to = np.searchsorted(self.characters, start), np.searchsorted(self.characters, end)
        newlines = np.concatenate([[0], np.cumsum(data == 10)])
        self.number = newlines[start] - newlines[offsets[self.row]]
        self.sums = scan.running(scan.LOWER_VALUES[data])
        self.code = scan.stretch_hash(self.sums, start, end)

    def of_class(self, number: int, chosen: np.ndarray | None = None) -> np.ndarray:
        """Which of the lines, or of the chosen ones, can be compared by a width."""
        _, least, end = WINDOWS[number]
        chosen = np.arange(len(self.at)) if chosen is None else chosen
        length = self.to[chosen] - self.at[chosen]
        fits = (length >= least) & (length < end)
        if number == 0:
            long = np.flatnonzero(length >= end)
            fits[long[self._repeats_itself(chosen[long])]] = True
        return chosen[fits]

    def _repeats_itself(self, long: np.ndarray) -> np.ndarray:
        """Places in ``long`` of the lines with at most ``FEW_WINDOWS`` different narrow windows."""
        width, cells = WINDOWS[0][0], 4096
        # Most lines show more than that near their start.
        codes, count = self.windows(long, width, FEW_WINDOWS * 4 // 3)
        seen = np.zeros((len(long), cells), bool)
        seen[np.repeat(np.arange(len(long)), count), (codes % np.uint64(cells)).astype(np.int64)] = True
        few = np.flatnonzero(np.count_nonzero(seen, axis=1) <= FEW_WINDOWS)
        row, _ = _distinct_windows(*self.windows(long[few], width))
        return few[scan.per_row(row, len(few)) <= FEW_WINDOWS]

    def windows(self, chosen: np.ndarray, width: int, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all or the first character windows of some lines, and each line's number of them."""
        count = self.to[chosen] - self.at[chosen] - width + 1
        count = count if first is None else np.minimum(count, first)
        begin = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(self.at[chosen] - begin, count)
        return scan.stretch_hash(self.sums, self.characters[at], self.characters[at + width]), count


def band_keys(codes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Band keys, one row per line, of lines with ``count`` window hashes each."""
    lines = len(count)
    slot = (codes >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)
    least = np.full(lines * SLOTS, _EMPTY)
    np.minimum.at(least, np.repeat(np.arange(lines) * SLOTS, count) + slot.astype(np.int64), scan.mix(codes))
    least = least.reshape(lines, SLOTS)
    filled, attempt = least.copy(), 0
    while (gaps := np.nonzero(filled == _EMPTY))[0].size:
        attempt += 1
        other = scan.mix(gaps[1].astype(np.uint64) + np.uint64(attempt * SLOTS)) % np.uint64(SLOTS)
        filled[gaps] = least[gaps[0], other.astype(np.int64)]
    keys = np.arange(BANDS, dtype=np.uint64)[None, :]
    for part in np.split(filled, SLOTS // BANDS, axis=1):
        keys = scan.mix(keys * np.uint64(31) + part)
    return keys


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of (doc_id, mark, text) rows; the long ones with band keys."""
    for batch in batches:
        for low, _, data, offsets in scan.blocks(batch.column(2)):
            lines = _Lines(data, offsets)
            signed = [lines.of_class(number) for number in range(len(WINDOWS))]
            # The last bit of a key tells the width of its windows.
            keys = [
                band_keys(*lines.windows(chosen, width)) & ~np.uint64(1) | np.uint64(number)
                for number, (chosen, (width, *_)) in enumerate(zip(signed, WINDOWS))
            ]
            line = np.concatenate(signed)
            order = np.argsort(line, kind="stable")
            keys, ends = np.concatenate(keys)[order], np.searchsorted(line[order], np.arange(len(lines.at) + 1)) * BANDS
            row = pa.array(lines.row + low)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(row), batch.column(1).take(row), pa.array(lines.number, pa.int64()),
                    pa.array(lines.code.view(np.int64)), _lists(keys.ravel(), ends),
                ],
                ["doc_id", "mark", "number", "line", "keys"],
            )


def _named_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines whose codes each (text, codes) row names."""
    for batch in batches:
        wanted = batch.column(1)
        ends, named = wanted.offsets.to_numpy(), wanted.values.to_numpy().view(np.uint64)
        for low, high, data, offsets in scan.blocks(batch.column(0)):
            lines = _Lines(data, offsets)
            own = scan.mix(lines.code + lines.row.astype(np.uint64))
            here = np.repeat(np.arange(high - low), np.diff(ends[low : high + 1]))
            asked = scan.mix(named[ends[low] : ends[high]] + here.astype(np.uint64))
            chosen = np.flatnonzero(np.isin(own, asked))
            chosen = chosen[np.unique(own[chosen], return_index=True)[1]]
            for number, (width, *_) in enumerate(WINDOWS):
                own_width = lines.of_class(number, chosen)
                start, end = lines.characters[lines.at[own_width]], lines.characters[lines.to[own_width]]
                # A line of two widths passes on its text once.
                once = np.isin(own_width, lines.of_class(0, chosen)) if number else np.zeros(len(own_width), bool)
                texts = [None if o else data[a:b].tobytes() for a, b, o in zip(start, end, once)]
                row, windows = _distinct_windows(*lines.windows(own_width, width))
                sketches, ends_at = components.parity_sketches(row, windows, len(own_width))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(lines.code[own_width].view(np.int64)), pa.array(texts, pa.binary()),
                        pa.array([number] * len(own_width), pa.int64()), pa.array(scan.per_row(row, len(own_width)), pa.int64()),
                        _lists(sketches, ends_at),
                    ],
                    ["id", "text", "class", "size", "sketch"],
                )


def _distinct_windows(codes: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of every different window of each line."""
    row = np.repeat(np.arange(len(count)), count)
    first = np.unique(scan.mix(codes + row.astype(np.uint64)), return_index=True)[1]
    return row[first], codes[first]


def _window_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows of single lines, told apart by row, and their rows."""
    _, _, data, offsets = next(scan.blocks(texts, 1 << 62))
    lines = _Lines(data, offsets)
    codes, count = lines.windows(np.arange(len(lines.at)), width)
    row = np.repeat(np.arange(len(count)), count)
    own, first = np.unique(scan.mix(codes + row.astype(np.uint64)), return_index=True)
    return own, row[first]


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) of (a, b, line a, line b, width) that are similar enough."""
    for batch in batches:
        for width, *_ in WINDOWS:
            part = batch.filter(pc.equal(batch.column(4), width))
            if rows := part.num_rows:
                (x, x_row), (y, y_row) = (_window_sets(part.column(c), width) for c in (2, 3))
                shared = scan.per_row(x_row[np.isin(x, y, assume_unique=True)], rows)
                alike = shared >= SIMILARITY * (scan.per_row(x_row, rows) + scan.per_row(y_row, rows) - shared)
                yield part.select([0, 1]).filter(pa.array(alike))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, text, numbers) with the numbered lines cut from each text.

    Rows without numbers pass with a null text; rows left blank are dropped.
    """
    for batch in batches:
        texts, stays = [], []
        for text, numbers in zip(batch.column(1), batch.column(2).to_pylist()):
            if numbers:
                gone = set(numbers)
                text = b"\n".join(line for i, line in enumerate(text.as_py().split(b"\n")) if i not in gone)
            texts.append(text if numbers else None)
            stays.append(not numbers or bool(text.strip()))
        cut = pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["row", "cut"])
        yield cut.filter(pa.array(stays))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(mark, numbers): the lines to remove, by the hash of a row's id and text.

    Of every group of alike lines the one with the smallest ``doc_id``, then
    the smallest hash and line number, stays.
    """
    with temporary(documents.sparkSession):
        mark = F.xxhash64("doc_id", "text").alias("mark")
        texts = documents.select("doc_id", mark, F.col("text").cast("binary").alias("text"))
        id_type = documents.schema["doc_id"].dataType.simpleString()
        lines = materialize(
            texts.transform(scan.map_texts, _sign, f"doc_id {id_type}, mark long, number long, line long, keys array<long>"), "lines"
        )
        place = F.struct("doc_id", "mark", "number")
        distinct = materialize(
            lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times"), F.min("keys").alias("keys")),
            "distinct-lines",
        )
        # Keys take most of the space, so tables that hold them go once they were read.
        places = materialize(lines.select("line", "mark", "number"), "line-places")
        discard(lines)
        buckets = distinct.select(F.explode("keys").alias("key"), F.col("line").alias("id"))
        members = components.shared_buckets(buckets.withColumn("class", F.col("key").bitwiseAND(1)))
        firsts = materialize(distinct.select("line", "first", "times"), "first-lines")
        discard(distinct)
        wanted = (
            firsts.join(members.select(F.col("id").alias("line")).distinct(), "line", "left_semi")
            .groupBy(F.col("first.mark").alias("mark"))
            .agg(F.collect_list("line").alias("wanted"))
        )
        chosen = materialize(
            texts.dropDuplicates(["mark"]).join(wanted, "mark").select("text", "wanted").transform(
                scan.map_texts, _named_lines, "id long, text binary, class long, size long, sketch array<long>"
            ),
            "line-texts",
        )
        line_texts = chosen.where("text is not null").select("id", "text")

        def verify(pairs: DataFrame) -> DataFrame:
            both = pairs.join(line_texts.toDF("a", "x"), "a").join(line_texts.toDF("b", "y"), "b")
            lengths = [F.char_length(F.col(c).cast("string")) for c in ("x", "y")]
            narrow = (F.greatest(*lengths) < WINDOWS[0][2]) | (F.least(*lengths) < WINDOWS[1][1])
            width = F.when(narrow, WINDOWS[0][0]).otherwise(WINDOWS[1][0]).alias("width")
            return both.select("a", "b", "x", "y", width).transform(scan.map_texts, _alike, "a long, b long")

        groups = components.linked_groups(members, chosen.drop("text"), verify, components.can_be_alike(SIMILARITY))
        grouped = firsts.join(groups.withColumnRenamed("id", "line"), "line", "left")
        repeated = materialize(
            grouped.where("times > 1 or component is not null").withColumn("component", F.coalesce("component", "line")),
            "repeated-lines",
        )
        stays = repeated.groupBy("component").agg(F.min("first").alias("stays"))
        gone = repeated.join(stays, "component").select("line", "stays")
        gone_lines = (
            places.join(gone, "line")
            .where((F.col("mark") != F.col("stays.mark")) | (F.col("number") != F.col("stays.number")))
            .groupBy("mark")
            .agg(F.collect_list("number").alias("numbers"))
        )
        return materialize(gone_lines, "gone-lines", result=True)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one.

    Needs ``doc_id`` and ``text``; all columns are returned as they are but for
    ``text``.  A row is dropped when nothing but white space is left of its
    text; rows with null or empty texts, and rows without repeated lines, stay
    as they are.  Rows that share both id and text are one document and keep
    the same lines.
    """
    marked = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("mark"))
    found = marked.join(repeated_lines(documents), "mark", "left").select(
        "row", F.when(F.col("numbers").isNotNull(), F.col("row.text").cast("binary")).alias("text"), "numbers"
    )
    schema = StructType([StructField("row", found.schema["row"].dataType), StructField("cut", BinaryType())])
    text = F.coalesce(F.col("cut").cast("string"), F.col("row.text")).alias("text")
    return found.transform(scan.map_texts, _cut, schema).select(
        *(text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns)
    )
