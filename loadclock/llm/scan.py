"""Vectorised scans of UTF-8 text columns inside Arrow tasks.

A batch's texts are read as one array of bytes, in blocks of bounded size.
Every stretch of text (a word, a line, a character window) is named by a
64-bit polynomial hash taken from running sums, so no piece of text becomes a
Python object.  Two different stretches share a hash with odds of about one in
2^64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 18
#: Rows that pass to a Python task at once; whole texts can be long.
BATCH_ROWS = 500
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def map_texts(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``rows.mapInArrow`` with batches small enough for whole texts.

    Lowers the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` to
    ``BATCH_ROWS`` if it is higher.
    """
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(rows.sparkSession.conf.get(limit)) <= BATCH_ROWS:
        rows.sparkSession.conf.set(limit, str(BATCH_ROWS))
    return rows.mapInArrow(function, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a one-to-one map)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``size``."""
    return _powers(max(BLOCK_BYTES, 1 << max(0, size - 1).bit_length()) + 1)


VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_lower = np.arange(256)
_lower[65:91] += 32
LOWER_VALUES = VALUES[_lower]

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[10] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a binary column into row ranges of about ``size`` bytes.

    Yields the first row, the row after the last, the bytes, and the rows'
    offsets in them.  Nulls read as empty; one long text is never cut.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null(b"")
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, where, held = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


@dataclass
class Pieces:
    """Stretches of text: the row, first and end position, and hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def running(values: np.ndarray) -> np.ndarray:
    """Running hash sums over symbol values, one longer than the input."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][: len(values)], dtype=np.uint64, out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the symbols from ``start`` to before ``end``, wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def pieces(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, values: np.ndarray = VALUES) -> Pieces:
    """The longest stretches of bytes marked in ``inside``, never across rows."""
    mask = inside[data]
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1]
    last[:-1] &= ~mask[1:]
    full = offsets[:-1] < offsets[1:]
    at, to = offsets[:-1][full], offsets[1:][full] - 1
    first[at], last[to] = mask[at], mask[to]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Pieces(row, start, end, stretch_hash(running(values[data]), start, end))


def per_row(row: np.ndarray, rows: int) -> np.ndarray:
    """How many of the sorted entries of ``row`` each row has."""
    return np.bincount(row, minlength=rows)


def windows(words: Pieces, rows: int, width: int, short_whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and hash of every run of ``width`` words in a row.

    With ``short_whole`` a row of fewer words, but not none, gives one run of
    all its words.
    """
    count = per_row(words.row, rows)
    begin = np.cumsum(count) - count
    index = np.arange(len(words.row))
    left = count[words.row] - (index - begin[words.row])
    sums = running(words.hash)
    at = index[left >= width]
    row, code = words.row[at], stretch_hash(sums, at, at + width)
    if short_whole and (short := np.flatnonzero((count > 0) & (count < width))).size:
        row = np.concatenate([row, short])
        code = np.concatenate([code, stretch_hash(sums, begin[short], begin[short] + count[short])])
        at = np.concatenate([at, begin[short]])
        order = np.argsort(row, kind="stable")
        row, at, code = row[order], at[order], code[order]
    return row, at, code
