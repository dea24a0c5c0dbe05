"""Removing benchmark passages from texts with a suffix automaton.

The benchmark items become one generalised suffix automaton over words: every
run of words that occurs in an item is a path in it.  A text is streamed
through the automaton, which always knows the longest run of item words that
ends at the current word.  Where that run reaches a window (ten words, or a
whole shorter item), the window's words are marked.

Only stretches of item words can hold a window, so the automaton reads just
those stretches of a text that are long enough; a vectorised scan finds them.
Items are compiled in blocks of at most ``BLOCK_WORDS`` words, each applied in
its own pass over the same partitions, so that no task holds more than one
block's automaton per pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from loadclock.llm import scan

WINDOW = 10
BLOCK_WORDS = 1_000_000


class ItemAutomaton:
    """Suffix automaton of the windows of several word sequences."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        #: Per state, the windows it ends with: (words, item ids).
        self.found: dict[int, list[tuple[int, set[str]]]] = {}
        sequences = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items if len(words)]
        for _, words in sequences:
            self._add(words)
        for name, words in sequences:
            self._mark(name, words, min(window, len(words)))
        self.shortest = min([window, *(len(words) for _, words in sequences)])
        self._inherit()

    def _state(self, length: int, link: int, arcs: dict[int, int]) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` whose longest run is one word longer."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self._state(self.length[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def _mark(self, name: str, words: list[int], width: int) -> None:
        for state, length, _ in self.follow(words):
            if length >= width:
                while self.length[self.link[state]] >= width:
                    state = self.link[state]
                known = self.found.setdefault(state, [])
                for size, names in known:
                    if size == width:
                        names.add(name)
                        break
                else:
                    known.append((width, {name}))

    def _inherit(self) -> None:
        """Nearest state on each state's chain of links that ends a window."""
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.found else self.nearest[self.link[state]]

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """State, length of the longest known run, and end, word by word."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length, end

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """First word, end and items of every window in ``words``."""
        for state, length, end in self.follow(words):
            state = self.nearest[state]
            while state > 0:
                for width, names in self.found[state]:
                    if width <= length:
                        yield end - width, end, names
                state = self.nearest[self.link[state]]


_compiled: dict[str, ItemAutomaton] = {}


def _automaton(items: Broadcast, window: int) -> ItemAutomaton:
    """The automaton of a broadcast block, built once in each worker."""
    if items.value[0] not in _compiled:
        _compiled.clear()
        _compiled[items.value[0]] = ItemAutomaton([(n, _words(t)) for n, t in items.value[1]], window)
    return _compiled[items.value[0]]


def _words(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return scan.pieces(data, np.array([0, len(data)]), scan.ALPHANUMERIC, scan.LOWER_VALUES).hash


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; touching ones become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _find(batches: Iterator[pa.RecordBatch], items: Broadcast, window: int) -> Iterator[pa.RecordBatch]:
    """Adds a block's findings to the last four columns: text, words, byte
    and word spans (flat pairs), items."""
    automaton = _automaton(items, window)
    for batch in batches:
        texts, _, spans, sizes, names = batch.columns[-5:]
        counts, all_spans, all_sizes, all_names = [], spans.to_pylist(), sizes.to_pylist(), names.to_pylist()
        for low, high, data, offsets in scan.blocks(texts):
            words = scan.pieces(data, offsets, scan.ALPHANUMERIC, scan.LOWER_VALUES)
            counts.append(scan.per_row(words.row, high - low))
            if not len(automaton.vocabulary) or not len(words.row):
                continue
            place = np.minimum(np.searchsorted(automaton.vocabulary, words.hash), len(automaton.vocabulary) - 1)
            known = automaton.vocabulary[place] == words.hash
            breaks = np.flatnonzero(~known | np.r_[True, words.row[1:] != words.row[:-1]])
            edges = np.unique(np.r_[0, breaks, breaks[~known[breaks]] + 1, len(known)])
            for start, end in zip(edges[:-1], edges[1:]):
                if end - start < automaton.shortest or not known[start]:
                    continue
                row = low + int(words.row[start])
                hits: list[tuple[int, int]] = []
                for first, last, which in automaton.windows(place[start:end].tolist()):
                    hits.append((first, last))
                    all_names[row] = sorted(which.union(all_names[row]))
                base = int(offsets[words.row[start]])
                first_word = int(np.searchsorted(words.row, words.row[start]))
                for first, last in _merge(hits):
                    at, to = int(start) + first, int(start) + last
                    all_spans[row] += [int(words.start[at]) - base, int(words.end[to - 1]) - base]
                    all_sizes[row] += [at - first_word, to - first_word]
        for found in (all_spans, all_sizes):
            for row, flat in enumerate(found):
                if len(flat) > 2:
                    found[row] = list(chain.from_iterable(_merge(list(zip(flat[::2], flat[1::2])))))
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-4],
                pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                pa.array(all_spans, pa.list_(pa.int64())),
                pa.array(all_sizes, pa.list_(pa.int64())),
                pa.array(all_names, pa.list_(pa.string())),
            ],
            batch.schema.names,
        )


def _item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """Benchmark items in blocks of about ``block_words`` words.

    Rows arrive one partition at a time, so the driver holds one block and one
    partition at most.
    """
    block, size = [], 0
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for name, text in items.toLocalIterator():
        block.append((name or "", bytes(text)))
        size += len(text) // 2 + 1
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def find_passages(
    rows: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``rows`` with what they share with the benchmark.

    Adds ``n_words``, ``byte_spans`` and ``word_spans`` (flat pairs of first
    and end, in UTF-8 bytes and in words, sorted and apart from each other) and
    ``items`` (ids of the items found, sorted).  Words are stretches of ASCII
    letters, digits and all other characters beyond ASCII, A-Z in lower case.
    A null text has no words; items without words are never found; a null item
    id reads as an empty string.
    """
    empty = F.array().cast("array<long>")
    found = rows.select(
        "*", F.col(text).cast("binary").alias("_bytes"), F.lit(0).cast("long").alias("n_words"),
        empty.alias("byte_spans"), empty.alias("word_spans"), F.array().cast("array<string>").alias("items"),
    )
    longs = ArrayType(LongType())
    schema = StructType(
        [
            *found.schema.fields[:-4], StructField("n_words", LongType()), StructField("byte_spans", longs),
            StructField("word_spans", longs), StructField("items", ArrayType(StringType())),
        ]
    )
    for block in _item_blocks(benchmark, block_words):
        shared = rows.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, block))
        found = found.transform(scan.map_texts, partial(_find, items=shared, window=window), schema)
    return found.drop("_bytes")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``documents``: how much of it benchmark windows cover.

    ``items_sha256`` is the SHA-256 of the found item ids, sorted as strings
    and joined by commas.
    """
    found = find_passages(documents.select("doc_id", "text"), benchmark)
    covered = F.aggregate(
        F.transform("word_spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda s, x: s + x
    )
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (first column) without the byte spans of the second."""
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if spans:
                edges = [0, *spans, len(text)]
                text = b" ".join(part for a, b in zip(edges[::2], edges[1::2]) if (part := text[a:b].strip(b" ")))
            texts.append(text)
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(texts, pa.binary())], [*batch.schema.names[2:], "cut"])


def remove_passages(
    documents: DataFrame, benchmark: DataFrame, longest: int = 10, coverage: float = 0.5
) -> DataFrame:
    """``documents`` without the benchmark passages in their texts.

    A passage is cut out when it has at least ``longest`` words or is a whole
    shorter item.  A row is dropped when passages cover more than ``coverage``
    of its words.  Other rows, columns and texts stay as they are.
    """
    row = documents.select(F.struct("*").alias("row"), F.col("text").alias("_text"))
    found = find_passages(row, benchmark, "_text", longest).drop("_text")
    hit = F.aggregate(
        F.transform("word_spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda s, x: s + x
    )
    found = found.where(hit <= coverage * F.col("n_words"))
    spans = found.select(F.col("row.text").cast("binary").alias("text"), "byte_spans", "row")
    cut = spans.transform(scan.map_texts, _cut, StructType([StructField("row", found.schema["row"].dataType)]).add("cut", "binary"))
    return cut.select(
        *(F.col("cut").cast("string").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns)
    )
