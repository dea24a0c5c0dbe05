"""Counting word pieces without building them.

A word is cut greedily into the longest vocabulary pieces from its start on.
The vocabulary becomes a trie in which every node also knows what happens when
the next character doesn't fit: how many pieces are then complete, and at which
node the rest of the characters read so far continues.  So a word is counted in
one pass over its characters, however long its pieces are.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from loadclock.llm import scan

#: Stands before the first character of a word in the vocabulary.
WORD_START = "▁"
#: Counts of different words that a task remembers.
REMEMBERED = 500_000


def _bytes(character: str) -> int:
    return len(character.encode("utf-8", "replace"))


class PieceCounter:
    """Longest-match automaton of a vocabulary.

    A character that starts no piece counts as its UTF-8 bytes, as in
    vocabularies with one piece for each byte.
    """

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = [0]
        for piece in pieces:
            node = 0
            for character in piece:
                if character not in self.next[node]:
                    self.next[node][character] = len(self.next)
                    self.next.append({})
                    whole.append(0)
                node = self.next[node][character]
            whole[node] = 1
        for character, node in self.next[0].items():
            whole[node] = whole[node] or _bytes(character)
        self._connect(whole)
        self.known: dict[str, int] = {}

    def _connect(self, whole: list[int]) -> None:
        self.popped, self.rest = [0] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for character, child in self.next[node].items():
                queue.append(child)
                if whole[child]:
                    self.popped[child] = whole[child]
                    continue
                self.popped[child], self.rest[child] = self._step(self.popped[node], self.rest[node], character)

    def _step(self, count: int, node: int, character: str) -> tuple[int, int]:
        while character not in self.next[node]:
            if not node:
                return count + _bytes(character), 0
            count, node = count + self.popped[node], self.rest[node]
        return count, self.next[node][character]

    def word(self, word: str) -> int:
        """Pieces of one word."""
        count = node = 0
        for character in WORD_START + word:
            count, node = self._step(count, node, character)
        while node:
            count, node = count + self.popped[node], self.rest[node]
        return count

    def text(self, text: str) -> tuple[int, int]:
        """Words and pieces of a text."""
        words, known = text.split(), self.known
        total = 0
        for word in words:
            count = known.get(word)
            if count is None:
                count = self.word(word)
                if len(known) < REMEMBERED:
                    known[word] = count
            total += count
        return len(words), total


_counters: dict[str, PieceCounter] = {}


def _count(batches: Iterator[pa.RecordBatch], name: str, vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    """One counter serves all tasks of a worker process."""
    if name not in _counters:
        _counters.clear()
        _counters[name] = PieceCounter(vocabulary.value)
    counter = _counters[name]
    for batch in batches:
        counts = [counter.text(value.as_py() or "") for value in batch.column(batch.num_columns - 1)]
        words, pieces = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
            [*batch.schema.names[:-1], "n_words", "n_tokens"],
        )


def read_vocabulary(path: str) -> list[str]:
    """Pieces of a SentencePiece model file, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``rows`` with ``n_words`` and ``n_tokens`` in place of ``text``.

    Words stand between white space (as Unicode defines it); a null or blank
    text has none.  The vocabulary is broadcast: its size does not depend on
    the corpus.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    others = [f for f in rows.schema.fields if f.name != "text"]
    schema = StructType([*others]).add("n_words", LongType()).add("n_tokens", LongType())
    count = partial(_count, name=uuid.uuid4().hex, vocabulary=shared)
    return rows.select(*(f.name for f in others), "text").transform(scan.map_texts, count, schema)
