"""Toxicity by a weighted lexicon.

Texts are folded letter by letter: case, accents, look-alike letters of other
scripts and digits or signs that stand for letters.  An Aho-Corasick automaton
then finds all lexicon stems in one pass.  A stem counts where a word begins
with it and no exception phrase covers it; the weights found, taken per length
of the text, give the score.

Stems and weights are learnt from labelled texts, of which near copies count
once.  A stem that clean texts also hold by chance counts from its second
occurrence on.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from loadclock.llm import scan

#: Most labelled texts that the lexicon is learnt from.
SAMPLE = 6_000
#: Toxic texts that must speak for a stem, and the stems' lengths.
LEAST_TEXTS = 4
STEMS = range(4, 11)
#: Least logarithm of the odds that a text with the stem is toxic, after two
#: standard errors are taken off.
LEAST_WEIGHT = 1.5

#: Signs and digits read as the letters that they replace.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "l", "+": "t"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ł": "l", "ø": "o", "đ": "d",
}


#: Beyond this point no letter stands for a Latin one.
_LAST_LETTER = 0x20000


@cache
def _invisible() -> dict[int, None]:
    """Accents that stand alone, and signs without a shape, such as soft hyphens."""
    return {point: None for point in range(128, _LAST_LETTER) if unicodedata.category(chr(point)) in ("Mn", "Me", "Cf")}


def visible(text: str) -> str:
    """``text`` without characters that only part or decorate its letters."""
    return text if text.isascii() else text.translate(_invisible())


@cache
def _folding() -> dict[int, str]:
    """One character for one: the plain letter that each stands for."""
    table = {}
    for point in range(128, _LAST_LETTER):
        base = unicodedata.normalize("NFKD", chr(point))[:1].lower()
        base = LOOK_ALIKES.get(base, base)
        if len(base) == 1 and base != chr(point):
            table[point] = base
    return table | {i: chr(i + 32) for i in range(65, 91)} | {ord(a): b for a, b in SUBSTITUTES.items()}


def fold(text: str) -> str:
    """The folded text; every character keeps its place."""
    return text.translate(_folding())


_WORD = re.compile(r"[a-z]+")


@dataclass
class Lexicon:
    """Stems with weight and the occurrences that don't count, phrases that
    excuse them, and the score's curve."""

    stems: dict[str, tuple[float, int]] = field(default_factory=dict)
    exceptions: set[str] = field(default_factory=set)
    slope: float = 4.0
    middle: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for stem in self.stems:
            found.add_word(stem, stem)
        for phrase in self.exceptions:
            found.add_word(phrase, phrase)
        found.make_automaton()
        return found if len(found) else None

    def density(self, text: str, automaton: ahocorasick.Automaton | None) -> float:
        """Weights of the stems in a text, against the logarithm of its length."""
        text = visible(text)
        if automaton is None or not text:
            return 0.0
        hits, excused = [], []
        for last, term in automaton.iter(fold(text)):
            start = last - len(term) + 1
            if start == 0 or not text[start - 1].isalpha():
                (hits if term in self.stems else excused).append((start, last, term))
        count = Counter(term for a, b, term in hits if not any(c <= a and b <= d for c, d, _ in excused))
        total = sum(self.stems[term][0] * max(0, n - self.stems[term][1]) for term, n in count.items())
        return total / (1 + np.log1p(len(text) / 500))


def _different(texts: list[tuple[bytes, int]]) -> list[tuple[list[str], int]]:
    """Folded words and labels of the texts that aren't near copies of earlier
    ones: copies mostly share the smallest hashes of their word triples."""
    seen: set[int] = set()
    kept = []
    for text, label in texts:
        words = _WORD.findall(fold(visible(text.decode("utf-8", "replace"))))
        triples = {zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))}
        marks = {min(triples), max(triples)}
        if seen.isdisjoint(marks):
            kept.append((words, label))
        seen |= marks
    return kept


def learn(texts: list[tuple[bytes, int]]) -> Lexicon:
    """A lexicon from labelled UTF-8 texts (1: toxic)."""
    different = _different(texts)
    once, twice = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for words, label in different:
        for stem, n in Counter(word[:k] for word in words for k in STEMS if len(word) >= k).items():
            once[stem][label] += 1
            if n > 1:
                twice[stem][label] += 1
    totals = [1 + sum(label == which for _, label in different) for which in (0, 1)]
    found = []
    for free, counts in enumerate((once, twice)):
        for stem, (clean, toxic) in counts.items():
            if toxic < LEAST_TEXTS:
                continue
            weight = float(np.log((toxic + 0.5) / totals[1]) - np.log((clean + 0.5) / totals[0]))
            bound = weight - 2 * (1 / (toxic + 0.5) + 1 / (clean + 0.5)) ** 0.5
            if bound >= LEAST_WEIGHT:
                found.append((bound, len(stem), stem, weight, free))
    stems: dict[str, tuple[float, int]] = {}
    for _, _, stem, weight, free in sorted(found, reverse=True):
        if not any(stem.startswith(other) or other.startswith(stem) for other in stems):
            stems[stem] = weight, free
    phrases: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    begins = tuple(stem for stem, (_, free) in stems.items() if not free)
    for words, label in different if begins else []:
        for phrase in {f"{a} {b}" for a, b in zip(words, words[1:]) if a.startswith(begins) or b.startswith(begins)}:
            phrases[phrase][label] += 1
    lexicon = Lexicon(stems, {phrase for phrase, (clean, toxic) in phrases.items() if clean >= 2 and not toxic})
    _calibrate(lexicon, texts)
    return lexicon


def _calibrate(lexicon: Lexicon, texts: list[tuple[bytes, int]]) -> None:
    """Let the score pass 0.7 where that parts the labels with fewest errors."""
    automaton = lexicon.automaton()
    found = [(lexicon.density(text.decode("utf-8", "replace"), automaton), label) for text, label in texts]
    found = sorted((x, label) for x, label in found if x > 0)
    if not found:
        return
    x, toxic = np.array([x for x, _ in found]), np.array([label == 1 for _, label in found])
    errors = np.cumsum(np.r_[0, toxic]) + np.cumsum(np.r_[0, ~toxic[::-1]])[::-1]
    at = int(np.argmin(errors[:-1]))
    edge = (x[at] + (x[at - 1] if at else 0.0)) / 2
    lexicon.slope = 4.0 / edge
    lexicon.middle = edge - np.log(0.7 / 0.3) / lexicon.slope


def _score(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    automaton = lexicon.automaton()
    for batch in batches:
        x = np.array([lexicon.density(value.as_py() or "", automaton) for value in batch.column(batch.num_columns - 1)], float)
        score = 1 / (1 + np.exp(-np.clip(lexicon.slope * (x - lexicon.middle), -30, 30)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "score"])


def score(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``rows`` with ``score`` (0 to 1, higher: toxic likelier) for ``text``.

    Null and empty texts, and texts without terms, get the lowest score.
    """
    others = [f for f in rows.schema.fields if f.name != "text"]
    schema = StructType([*others]).add("score", DoubleType())
    return rows.select(*(f.name for f in others), "text").transform(scan.map_texts, partial(_score, lexicon=lexicon), schema)
