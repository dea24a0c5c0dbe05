"""Repeating words, licence wording and shared beginnings, against plain versions."""

import hashlib
import random
import re
from collections import Counter

import pytest
from loadclock.llm import conversation_trie, licenses, periodic_runs
from made_rows import documents, empty

__all__ = ["documents", "empty"]

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_runs(text):
    words, found = WORD.findall(text or ""), {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    runs = sorted((s, e - s, q) for (s, e), q in found.items())
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
    return (
        len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
        digest("".join("%d,%d,%d\n" % r for r in runs)), digest(" ".join(w for i, w in enumerate(words) if i not in gone)),
    )


def repetitive(rng):
    """Made-up words that repeat at several scales."""
    words = []
    while len(words) < 150:
        block = [rng.choice("abc") for _ in range(rng.randrange(1, 7))]
        words += (block * 40)[: rng.randrange(1, 60)]
        if rng.random() < 0.4:
            words += words[-rng.randrange(1, len(words) + 1) :]
    return " ".join(words)


def test_runs_match_plain_ones(spark, documents, empty):
    rng = random.Random(3)
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + " " + fibonacci[-2])
    made = [repetitive(rng) for _ in range(60)] + [fibonacci[-1], "x " * 500, "\n".join(["one two three"] * 9), "é ü " * 11]
    frame = spark.createDataFrame(list(enumerate(made, 1000)), "doc_id long, text string").union(documents.select("doc_id", "text"))
    found = Counter(map(tuple, periodic_runs.repeated_stretches(frame).collect()))
    assert found == Counter((r.doc_id, *plain_runs(r.text)) for r in frame.collect())
    assert periodic_runs.repeated_stretches(empty).count() == 0


def plain_phrases(text):
    words = LETTERS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [
        (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_plain_ones(spark, documents, empty):
    # Made-up notices.
    made = ["Released under the MIT License. MIT license!", "CC BY CC-BY cc by", "gnu general public license apache license", "the mit", "mit", "cc", "cc\0by",
            "Licensed under CC BY-NC 4.0.\n" + "word " * 3000 + "Apache License"]
    frame = spark.createDataFrame(list(enumerate(made, 1000)), "doc_id long, text string").union(documents.select("doc_id", "text"))
    found = licenses.find_licenses(frame)
    assert Counter(tuple(r)[:6] for r in found.collect()) == Counter((r.doc_id, *plain_phrases(r.text)) for r in frame.collect())
    assert found.where("score < 0 or score > 1 or score is null").isEmpty()
    assert licenses.find_licenses(empty).count() == 0


def test_templates_accept_what_may_vary_and_nothing_else(spark):
    template = [("t", "may be used by <<any 1-3>> and <<optional>>any of<<end>> its heirs")]
    texts = {
        "It may be used by Ann B. Lee and its heirs.": "t", "may be used by Ann and any of its heirs": "t",
        "may be used by and its heirs": "", "may be used by one two three four and its heirs": "",
        "may be used by Ann and any its heirs": "", "may be lent by Ann and its heirs": "", "may be used by and and its heirs": "t",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(frame, {}, template).collect()}
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())
    assert found[0].score == pytest.approx(10 / 11)
    for wrong in ("<<optional>>only this<<end>>", "one <<optional>>two three", "one <<maybe>> two"):
        with pytest.raises(ValueError):
            licenses.Automaton().add(wrong, 0)


def plain_trie(conversations):
    nodes = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv_id)
    children = Counter(path[:-1] for path in nodes if path)
    leaves, saved = Counter(), Counter()
    for path, members in nodes.items():
        again = (len(members) - 1) * len(WORD.findall(path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += again
    return Counter(
        (
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), children[path], leaves[path], saved[path],
            digest(",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))),
        )
        for path, members in nodes.items()
    )


@pytest.mark.parametrize("partitions", ["1", "3", "41"])
def test_trie_matches_plain_one(spark, partitions, monkeypatch):
    # Made-up turns, most of them shared; more partitions than one task merges.
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 16)
    rng = random.Random(int(partitions))
    talks = {c: [(rng.choice(["user", "", "bot"]), rng.choice(["hi", "how are you", "", "a b c"])) for _ in range(rng.randrange(6))] for c in range(300)}
    talks |= {c: talks[7] for c in range(300, 400)} | {400: [("user", "on")] * 90, 401: [("user", "on")] * 60}
    rows = [(c, n, r or None, t or None) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = Counter(map(tuple, conversation_trie.prefix_trie(turns, ids).collect()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == plain_trie(talks)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string, path string"
    assert conversation_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    # Made-up turns: without numbers, repeated, and with an extra column.
    rows = [(5, None, None, None, "x"), (5, 1, "user", "one two", "x"), (5, 1, "user", "one two", "x"), (4, 0, "", "", None)]
    found = Counter(map(tuple, conversation_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()))
    assert found == plain_trie({5: [("", ""), ("user", "one two"), ("user", "one two")], 4: [("", "")]})
