"""Runs of repeating words in texts, found through string synchronising sets.

A run is a longest stretch of words in which words ``period`` apart are equal
and which spans that period at least twice.  Periods below twelve words are
found by comparing the text with itself, shifted.  Longer ones are found scale
by scale.  At scale ``t`` the words choose, by the smallest hash among ``t + 1``
neighbouring windows of ``t`` words, positions that depend only on the next
``2 * t`` words.  A run of period ``3 * t`` to ``6 * t`` therefore holds two chosen
positions with equal contexts one period apart, and such pairs propose periods.

Windows inside a run of a period up to ``t / 3`` choose nothing, or repetitive
text would choose every position.  Those runs are known from earlier scales;
where two of them with one period meet, the shifts that line them up propose the
periods that would be missing.  Every proposal is extended both ways as far as
the words stay equal, so only real runs are returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadclock.llm import scan

LEAST_WORDS = 12
_FIRST_SCALE = 4
_NONE = np.uint64((1 << 64) - 1)


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """0, 1, ... ``count`` - 1 for each entry, and the entry of each number."""
    entry = np.repeat(np.arange(len(count)), count)
    return np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count), entry


def _short_periods(codes: np.ndarray) -> np.ndarray:
    """Runs of every period below three times the first scale."""
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(3 * _FIRST_SCALE, len(codes))):
        equal = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] + period >= max(_FIRST_SCALE, 2 * period)]
        found.append(np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)]))
    return np.concatenate(found)


def _context_pairs(sums: np.ndarray, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods proposed by equal contexts of chosen positions."""
    n = len(sums) - 1
    at = np.arange(n - scale + 1)
    names = scan.stretch_hash(sums, at, at + scale)
    dense = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale)]
    inside = np.zeros(n + 2, np.int64)
    np.add.at(inside, dense[:, 0], 1)
    np.add.at(inside, dense[:, 1] - scale + 1, -1)
    names[np.cumsum(inside)[: len(names)] > 0] = _NONE
    least, width = names, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    first, last = names[: n - 2 * scale + 1], names[scale:]
    least = np.minimum(least[: len(first)], last)
    chosen = np.flatnonzero((least != _NONE) & ((least == first) | (least == last)))
    contexts = scan.stretch_hash(sums, chosen, chosen + 2 * scale)
    order = np.argsort(contexts, kind="stable")
    contexts, chosen = contexts[order], chosen[order]
    places, periods = [], []
    # Equal contexts lie more than a third of a scale apart, so few steps suffice.
    for step in range(1, len(chosen)):
        gap = chosen[step:] - chosen[:-step]
        near = (contexts[step:] == contexts[:-step]) & (gap < 6 * scale)
        if not near.any():
            break
        near &= gap >= 3 * scale
        places.append(chosen[:-step][near])
        periods.append(gap[near])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def _meeting_runs(sums: np.ndarray, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods proposed by two touching runs of one small period."""
    dense = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= 3 * scale)]
    dense = dense[np.lexsort((dense[:, 0], dense[:, 2]))]
    x, y = dense[:-1], dense[1:]
    meet = (x[:, 2] == y[:, 2]) & (y[:, 0] <= x[:, 1])
    x, y = x[meet], y[meet]
    shift, pair = _spread(x[:, 2])
    there, here, small = x[pair, 0] + shift, y[pair, 0], x[pair, 2]
    alike = scan.stretch_hash(sums, there, there + small) == scan.stretch_hash(sums, here, here + small)
    pair, apart = pair[alike], (here - there)[alike]
    small, start = y[pair, 2], y[pair, 0]
    most = np.minimum((x[:, 1] - x[:, 0])[pair], (y[:, 1] - y[:, 0])[pair]) + small
    first = 3 * scale + (apart - 3 * scale) % small
    count = np.maximum((np.minimum(6 * scale - 1, most) - first) // small + 1, 0)
    number, entry = _spread(count)
    period = first[entry] + number * small[entry]
    place = start[entry] + small[entry] - period
    return place[place >= 0], period[place >= 0]


def _equal_words(sums: np.ndarray, place: np.ndarray, period: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``place`` on (or before it) equal those a period later."""
    n = len(sums) - 1
    most = place if back else n - place - period
    count = np.zeros_like(place)
    for bit in reversed(range(int(most.max(initial=0)).bit_length())):
        more = np.flatnonzero(count + (1 << bit) <= most)
        start = place[more] - count[more] - (1 << bit) if back else place[more] + count[more]
        end = start + (1 << bit)
        same = scan.stretch_hash(sums, start, end) == scan.stretch_hash(sums, start + period[more], end + period[more])
        count[more[same]] += 1 << bit
    return count


def find_runs(codes: np.ndarray, longest: int | None = None) -> np.ndarray:
    """(start, end, period) of every run of at least ``LEAST_WORDS`` words.

    ``codes`` names each word; ``longest`` bounds the length of a run, where it
    is known, as in texts that are parted by codes of their own.
    """
    longest = len(codes) if longest is None else longest
    runs, scale, sums = _short_periods(codes), _FIRST_SCALE, scan.running(codes)
    while True:
        # Ascending periods: of one stretch, the smallest period comes first.
        runs = runs[np.sort(np.unique(runs[:, 0] * (len(codes) + 1) + runs[:, 1], return_index=True)[1])]
        if 6 * scale > longest:
            return runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
        proposed = np.concatenate([_context_pairs(sums, runs, scale), _meeting_runs(sums, runs, scale)], axis=1)
        place, period = np.unique(proposed, axis=1)
        start = place - _equal_words(sums, place, period, back=True)
        end = place + period + _equal_words(sums, place, period, back=False)
        found = np.column_stack([start, end, period])[end - start >= 2 * period]
        runs = np.concatenate([runs, found[np.argsort(found[:, 2], kind="stable")]])
        scale *= 2


def _join_words(data: np.ndarray, words: scan.Pieces, kept: np.ndarray, rows: int) -> tuple[bytes, np.ndarray]:
    """The kept words, each followed by a space, and where each row's begin."""
    start, length = words.start[kept], words.end[kept] - words.start[kept] + 1
    number, word = _spread(length)
    joined = np.append(data, np.uint8(32))[start[word] + number]
    ends = np.cumsum(length)
    joined[ends - 1] = 32
    first = np.searchsorted(words.row[kept], np.arange(rows + 1))
    return joined.tobytes(), np.append(0, ends)[first]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each (doc_id, text) row."""
    for batch in batches:
        columns: list[list] = [[] for _ in range(7)]
        for low, high, data, offsets in scan.blocks(batch.column(1)):
            rows = high - low
            words = scan.pieces(data, offsets, scan.NOT_SPACE)
            count = scan.per_row(words.row, rows)
            begin = np.cumsum(count) - count
            # A code of its own after each text keeps runs from crossing over.
            codes = np.empty(len(words.row) + rows, np.uint64)
            codes[np.arange(len(words.row)) + words.row] = words.hash
            codes[begin + count + np.arange(rows)] = scan.mix(np.arange(1, rows + 1, dtype=np.uint64) << np.uint64(32))
            runs = find_runs(codes, int(count.max(initial=0)))
            row = np.searchsorted(begin + np.arange(rows), runs[:, 0], "right") - 1
            repeated = np.zeros(len(codes) + 1, np.int64)
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(repeated)[np.arange(len(words.row)) + words.row] == 0)
            text, at = _join_words(data, words, kept, rows)
            runs = np.column_stack([runs[:, 0] - (begin + np.arange(rows))[row], runs[:, 1] - runs[:, 0], runs[:, 2]])
            order = np.lexsort((runs[:, 2], runs[:, 0], row))
            runs, ends = runs[order], np.searchsorted(row[order], np.arange(rows + 1))
            for i in range(rows):
                own = runs[ends[i] : ends[i + 1]].tolist()
                best = max(own, key=lambda r: (r[1], -r[0], -r[2]), default=None)
                listed = "".join(f"{s},{n},{p}\n" for s, n, p in own)
                values = [
                    len(own), *(best or [None] * 3), 1000 * best[1] // best[2] if best else None,
                    hashlib.sha256(listed.encode()).hexdigest(),
                    hashlib.sha256(text[at[i] : max(at[i], at[i + 1] - 1)]).hexdigest(),
                ]
                for column, value in zip(columns, values):
                    column.append(value)
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", *_RESULT])


_RESULT = {
    "n_runs": "long", "start": "long", "length": "long", "period": "long", "exponent_milli": "long",
    "runs_sha256": "string", "collapsed_sha256": "string",
}


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """The runs of repeating words of every row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Words are stretches
    without ASCII white space, numbered from 0.  Returns ``doc_id``, the number of
    runs, the longest run (``start``, ``length``, ``period`` and the thousandfold
    ``length / period``; NULL without one; ties go to the smallest start, then
    period), and two digests: of all runs, and of the text that is left when each
    run keeps only its first period.  A null or empty text has no words and no
    runs; repeated rows come back repeated.  Words are compared by 64-bit hashes.
    """
    result = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} {t}" for c, t in _RESULT.items())
    texts = documents.select("doc_id", documents["text"].cast("binary").alias("text"))
    return texts.transform(scan.map_texts, _digest, result)
