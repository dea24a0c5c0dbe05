"""Text quality by a small convolutional network over bytes, in numpy.

Each byte has a learnt vector.  Filters read overlapping chunks of ``WIDTH``
bytes, a new one every ``HOP`` bytes, over the whole text; the highest response
of each filter anywhere in the text is kept, and these are combined into one
probability.  Memory stays at one part of a text at a time, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from loadclock.llm import scan

HOP, WIDTH = 8, 16
VECTOR, FILTERS = 4, 32
#: Most labelled texts to train on, and passes over them.
SAMPLE, PASSES = 4_000, 25
PART_BYTES = 1 << 18


@dataclass
class Network:
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, seed: int = 5) -> "Network":
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32),
            rng.normal(0, (WIDTH * VECTOR) ** -0.5, (WIDTH * VECTOR, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), np.zeros(1, np.float32),
        )

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response and the chunk that gave it."""
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        half = HOP * VECTOR
        for start in range(0, max(1, len(text)), PART_BYTES):
            seen = self.bytes[_padded(text[start : start + PART_BYTES + HOP])].reshape(-1, half)
            response = seen[:-1] @ self.filters[:half] + seen[1:] @ self.filters[half:]
            top = response.argmax(axis=0)
            value = response[top, np.arange(FILTERS)]
            higher = value > best
            best[higher], where[higher] = value[higher], top[higher] + start // HOP
        return np.maximum(best + self.bias, 0), where

    def probability(self, text: bytes) -> float:
        z = float(self.pooled(text)[0] @ self.weights + self.offset[0])
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _padded(text: bytes) -> np.ndarray:
    """Bytes filled up with zeros to whole hops, two at least."""
    size = max(WIDTH, -(-len(text) // HOP) * HOP)
    return np.frombuffer(text.ljust(size, b"\0"), np.uint8)


def train(texts: list[tuple[bytes, int]], passes: int = PASSES, rate: float = 4e-3, batch: int = 32) -> Network:
    """Fit a network to labelled texts; both labels weigh the same in all."""
    net, rng = Network.start(), np.random.default_rng(11)
    if not texts:
        return net
    share = float(np.clip(np.mean([label for _, label in texts]), 1e-3, 1 - 1e-3))
    values = [net.bytes, net.filters, net.bias, net.weights, net.offset]
    mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    net.weights[:] = rng.normal(0, 0.3, FILTERS)
    chunk = np.arange(WIDTH)
    for done in range(passes):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            slopes = [np.zeros_like(v) for v in values]
            for i in order[low : low + batch]:
                text, label = texts[i]
                pooled, where = net.pooled(text)
                error = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.offset[0], -30, 30))) - label
                error *= 0.5 / (share if label else 1 - share)
                slopes[3] += error * pooled
                slopes[4] += error
                back = error * net.weights * (pooled > 0)
                whole = _padded(text)
                at = np.minimum(where[:, None] * HOP + chunk, len(whole) - 1)
                seen = whole[at]
                slopes[2] += back
                slopes[1] += net.bytes[seen].reshape(FILTERS, -1).T * back
                np.add.at(slopes[0], seen, (net.filters.T * back[:, None]).reshape(FILTERS, WIDTH, VECTOR))
            step += 1
            pace = rate * (1 - done / passes)
            for value, slope, m, s in zip(values, slopes, mean, square):
                slope /= batch
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                value -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def _score(batches: Iterator[pa.RecordBatch], net: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [net.probability(value.as_py() or b"") for value in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(scores, pa.float64())], [*batch.schema.names[:-1], "score"]
        )


def score(rows: DataFrame, net: Network) -> DataFrame:
    """``rows`` with ``score`` (0 to 1, higher: better) in place of ``text``.

    A null text scores as an empty one.
    """
    others = [f for f in rows.schema.fields if f.name != "text"]
    schema = StructType([*others]).add("score", DoubleType())
    return rows.select(*(f.name for f in others), F.col("text").cast("binary")).transform(scan.map_texts, partial(_score, net=net), schema)
