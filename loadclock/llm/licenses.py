"""Licence wording in texts, found with templates that mark what may vary.

A template is the words of a licence with two kinds of marks.  What stands between
``<<optional>>`` and ``<<end>>`` may be missing; ``<<any 0-20>>`` stands for 0 to 20
words of any kind, such as a name or a year.  All other words are mandatory.  The
templates are compiled into one automaton over words: a state for each word of a
template, with the states that may follow.  It runs from every place in a text where
the first two words of a template stand, and accepts where the wording is complete.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadclock.llm import scan

#: Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of licences and of the notices that apply them, by label.
TEMPLATES = [
    ("gpl-2.0", "licensed under the <<optional>>terms of the<<end>> gnu general public license <<optional>>as published by the free software foundation<<end>> <<optional>>either<<end>> version 2"),
    ("gpl-3.0", "licensed under the <<optional>>terms of the<<end>> gnu general public license <<optional>>as published by the free software foundation<<end>> <<optional>>either<<end>> version 3"),
    ("gpl-notice", """this program is free software you can redistribute it and or modify it under the terms of the
        gnu general public license as published by the free software foundation <<any 0-12>> <<optional>>or at your option any later version<<end>>"""),
    ("apache-2.0", "licensed under the apache license <<optional>>version<<end>> 2 0 <<optional>>the license<<end>>"),
    ("cc-by-4.0", "licensed under <<optional>>a<<end>> <<optional>>the<<end>> <<optional>>creative commons attribution<<end>> cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under <<optional>>a<<end>> <<optional>>the<<end>> <<optional>>creative commons attribution noncommercial<<end>> cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under <<optional>>a<<end>> <<optional>>the<<end>> <<optional>>creative commons attribution sharealike<<end>> cc by sa 4 0"),
    ("mit-text", """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the following conditions
        the above copyright notice and this permission notice <<optional>>including the next paragraph<<end>> shall be
        included in all copies or substantial portions of the software <<optional>>the software is provided as is
        without warranty of any kind<<end>>"""),
    ("isc-text", """permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose with or
        without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"""),
    ("bsd-text", """redistribution and use in source and binary forms with or without modification are permitted provided that
        the following conditions are met <<any 0-1>> redistributions of source code must retain the above copyright notice this
        list of conditions and the following disclaimer <<any 0-1>> redistributions in binary form must reproduce the above
        copyright notice this list of conditions and the following disclaimer in the documentation and or other materials
        provided with the distribution <<optional>><<any 0-1>> neither the name of <<any 1-20>> nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written permission<<end>>"""),
    ("spdx-identifier", "spdx license identifier <<any 1-3>>"),
]

_ANY = 0


def word_codes(text: str) -> list[int]:
    """The code of each word of ``text``, as the scan names it; never 0."""
    data = np.frombuffer(text.encode(), np.uint8)
    return scan.pieces(data, np.array([0, len(data)]), scan.ALPHANUMERIC, scan.LOWER_VALUES).hash.tolist()


@dataclass
class Automaton:
    """Word states with their followers; state 0 stands before every template."""

    words: list[int] = field(default_factory=lambda: [_ANY])
    follow: list[set[int]] = field(default_factory=lambda: [set()])
    accepts: dict[int, list[int]] = field(default_factory=dict)

    def _state(self, word: int, after: set[int]) -> int:
        self.words.append(word)
        self.follow.append(set())
        for state in after:
            self.follow[state].add(len(self.words) - 1)
        return len(self.words) - 1

    def add(self, template: str, label: int) -> None:
        """Compile ``template``; accepting states name ``label``."""
        ends, skipped = {0}, []
        for part in re.split(r"(<<.*?>>)", template):
            if part == "<<optional>>":
                skipped.append(ends)
            elif part == "<<end>>":
                ends = ends | skipped.pop()
            elif gap := re.fullmatch(r"<<any (\d+)-(\d+)>>", part):
                least, most = map(int, gap.groups())
                last, ends = ends, ends if least == 0 else set()
                for count in range(1, most + 1):
                    last = {self._state(_ANY, last)}
                    ends = ends | last if count >= least else ends
            elif part.startswith("<<"):
                raise ValueError(f"unknown mark {part}")
            else:
                for word in word_codes(part):
                    ends = {self._state(word, ends)}
        if skipped or 0 in ends:
            raise ValueError(f"an optional part without an end, or no mandatory word: {template}")
        for state in ends:
            self.accepts.setdefault(state, []).append(label)

    def openings(self) -> np.ndarray:
        """The pairs of words that templates begin with."""
        pairs = set()
        for first in self.follow[0]:
            for second in self.follow[first]:
                pairs.add((self.words[first], self.words[second]))
            if first in self.accepts or _ANY in (self.words[first], *(self.words[s] for s in self.follow[first])):
                raise ValueError("a template must begin with two mandatory words")
        return np.array(sorted(pairs), np.uint64).reshape(-1, 2)

    def run(self, codes: list[int], at: int, end: int) -> dict[int, int]:
        """Labels accepted from word ``at`` on, with the end of their longest wording."""
        states, found = {0}, {}
        while at < end and states:
            word = codes[at]
            states = {s for state in states for s in self.follow[state] if self.words[s] in (word, _ANY)}
            at += 1
            for state in states:
                for label in self.accepts.get(state, ()):
                    found[label] = at
        return found


def _match(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], templates: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    automaton, labels = Automaton(), [*phrases.values(), *(label for label, _ in templates)]
    for number, wording in enumerate([*phrases, *(wording for _, wording in templates)]):
        automaton.add(wording, number)
    openings = automaton.openings()
    pairs = scan.mix(openings[:, 0]) ^ openings[:, 1]
    for batch in batches:
        out: list[tuple] = []
        for low, high, data, offsets in scan.blocks(batch.column(1)):
            words = scan.pieces(data, offsets, scan.ALPHANUMERIC, scan.LOWER_VALUES)
            ends = np.searchsorted(words.row, np.arange(high - low + 1))
            starts = np.flatnonzero(np.isin(words.hash, openings[:, 0]))
            starts = starts[starts + 1 < len(words.hash)]
            starts = starts[np.isin(scan.mix(words.hash[starts]) ^ words.hash[starts + 1], pairs)]
            places = np.searchsorted(starts, ends)
            for i in range(high - low):
                begin, end = int(ends[i]), int(ends[i + 1])
                base, every, named, covered, reach = [], set(), set(), 0, begin
                chosen = starts[places[i] : places[i + 1]].tolist()
                # From the first opening on; texts without one need no codes.
                codes = words.hash[chosen[0] : end].tolist() if chosen else []
                for at in chosen:
                    found = automaton.run(codes, at - chosen[0], end - chosen[0])
                    phrases_here = [number for number in found if number < len(phrases)]
                    base += [at - begin] * len(phrases_here)
                    named.update(labels[number] for number in phrases_here)
                    every.update(labels[number] for number in found)
                    if found:
                        stop = max(found.values()) + chosen[0]
                        covered += max(0, stop - max(at, reach))
                        reach = max(reach, stop)
                out.append((
                    end - begin, len(base), min(base, default=None), max(base, default=None),
                    ",".join(sorted(named)), ",".join(sorted(every)), covered / max(1, end - begin),
                ))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = zip(*out) if out else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(list, columns), kinds)], ["doc_id", *_RESULT])


_RESULT = {
    "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
    "base_labels": "string", "labels": "string", "score": "double",
}


def find_licenses(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: Iterable[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """The licences that each row of ``documents`` names or quotes.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Words are stretches of
    letters and digits (any byte beyond ASCII counts as a letter), A-Z in lower case.
    Returns ``doc_id``, ``n_words``; ``n_base``, how often a phrase stands in the text,
    with the first and last such word number (NULL without one); ``base_labels`` of
    the phrases and ``labels`` of phrases and templates, each sorted and joined by
    commas; and ``score``, the share of words that belong to licence wording.  A null
    or empty text has no words, no labels and score 0; repeated rows stay repeated.
    """
    texts = documents.select("doc_id", documents["text"].cast("binary").alias("text"))
    result = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} {t}" for c, t in _RESULT.items())
    return texts.transform(scan.map_texts, partial(_match, phrases=dict(phrases), templates=list(templates)), result)
