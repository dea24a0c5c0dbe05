"""Near duplicates and repeated lines against plain comparisons of all pairs."""

import random
import re
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from loadclock.llm import components, line_dedup, shingle_join
from made_rows import documents, empty

__all__ = ["documents", "empty"]

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = WORD.findall(lower(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def groups(items, share, sets=lambda x, y: (x, y)):
    """Smallest key that each item reaches over links of all pairs, whose ``sets`` are compared."""
    label = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            x, y = sets(items[i], items[j])
            both = len(x & y)
            if both and both >= share * (len(x) + len(y) - both):
                old, new = label[i], label[j]
                label = [new if k == old else k for k in label]
    return label


def expected_components(rows):
    label = groups([shingles(r.text) for r in rows], 0.75)
    ids = {k: min((r.doc_id for r, m in zip(rows, label) if m == k and r.doc_id is not None), default=None) for k in label}
    return sorted(((r.doc_id, len(shingles(r.text)), ids[k]) for r, k in zip(rows, label)), key=str)


def test_near_duplicates_match_all_pairs(documents):
    found = sorted(map(tuple, shingle_join.near_duplicates(documents).collect()), key=str)
    assert found == expected_components(documents.collect())


def test_chains_of_edits_link_at_the_threshold(spark):
    rng = random.Random(3)
    rows = []
    for family in range(8):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60 + 40 * family)]
        for step in range(6):
            rows.append((len(rows), " ".join(words)))
            for _ in range(1 + family // 3):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, shingle_join.near_duplicates(frame).collect()), key=str)
    assert found == expected_components(frame.collect())


def test_one_document_of_each_group_stays(documents):
    rows = documents.collect()
    kept = shingle_join.keep_one_of_each(documents)
    assert kept.schema == documents.schema
    left = kept.collect()
    label = groups([shingles(r.text) for r in left], 0.75)
    assert len(set(label)) == len(left)
    blank = {(r.doc_id, r.text) for r in rows if not shingles(r.text)}
    assert len(left) == len(set(groups([shingles(r.text) for r in rows if shingles(r.text)], 0.75))) + len(blank)


@cache
def windows(line, width):
    return {line[k : k + width] for k in range(len(line) - width + 1)}


def line_windows(x, y):
    """Windows of two lines by the first width that both have, or else the narrow one; short lines are alike only as copies."""
    if x == y:
        return {x}, {y}
    for width, least, end in line_dedup.WINDOWS:
        if min(len(x), len(y)) >= least and max(len(x), len(y)) < end:
            return windows(x, width), windows(y, width)
    if min(len(x), len(y)) >= line_dedup.LEAST_CHARACTERS:
        return windows(x, line_dedup.WINDOWS[0][0]), windows(y, line_dedup.WINDOWS[0][0])
    return {x}, {y}


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(60, length))) + "." for length in [160] * 20 + [400] * 20]
    texts = []
    for i in range(60):
        parts = [rng.choice(lines) for _ in range(rng.randrange(1, 5))]
        parts = [p[: 1 - rng.randrange(2, 40)] if rng.random() < 0.2 else p for p in parts]
        parts = [p.replace(p[20:22], "XY", 1) if rng.random() < 0.3 else "  " + p.upper() if rng.random() < 0.2 else p for p in parts]
        texts.append("\n".join([*parts, "short"][: rng.randrange(1, 6)]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame).collect()}

    places = [(i, n, lower(line.strip())) for i, t in enumerate(texts) for n, line in enumerate(t.split("\n"))]
    label = groups([p[2] for p in places], line_dedup.SIMILARITY, line_windows)
    gone = {p[:2] for k, p in zip(label, places) if p[:2] != min(q[:2] for m, q in zip(label, places) if m == k)}
    expected = {}
    for i, text in enumerate(texts):
        left = "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in gone)
        if left.strip():
            expected[i] = left
    assert found == expected


def test_short_lines_go_when_they_repeat_exactly(spark):
    texts = ["One text.\nAll rights reserved.", "Another text.\n  all rights reserved. \nIts end.", "All rights reserved.", "All rights reserved!"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert found == {0: texts[0], 1: "Another text.\nIts end.", 3: texts[3]}


def test_lines_with_one_changed_word_are_alike(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))
    texts, firsts = [], []
    for length in range(80, 111, 3):
        words = [word() for _ in range(length // 7)]
        words[-1] += "z" * (length - len(" ".join(words)))
        firsts.append(" ".join(words))
        words[len(words) // 2] = word()
        texts += [firsts[-1], " ".join(words)]
        assert len(texts[-1]) == length
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.text for r in line_dedup.remove_repeated_lines(frame).collect()) == sorted(firsts)


def test_long_lines_are_compared_with_short_ones_they_repeat(spark):
    unit = "0123456789 one phrase over and over, "
    texts = ["=" * 45, "=" * 500, (unit * 3)[:105], unit * 30, (unit * 3)[:105] + "".join(map(chr, range(0x4E00, 0x4E64)))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.remove_repeated_lines(frame).collect()} == {0, 2, 4}


def test_copies_that_share_many_buckets_are_compared_once(spark):
    rows = [(key, i) for key in range(40) for i in range(50)] + [(99, 7), (99, 60), (100, 8)]
    members = components.shared_buckets(spark.createDataFrame(rows, "key long, id long"))
    assert members.count() == 52
    assert {tuple(r) for r in members.select("first", "id").where("place > 1").collect()} == {(0, i) for i in range(1, 50)} | {(7, 60)}


def test_pairs_are_listed_by_one_of_their_buckets(spark):
    buckets = {1: [10, 11, 12, 13], 2: [10, 11, 12, 13, 14], 3: [11, 12, 14]}
    keys = {i: [k for k, ids in buckets.items() if i in ids] for i in range(10, 15)}
    rows = [(k, i, place, i, keys[i]) for k, ids in buckets.items() for place, i in enumerate(ids, 1)]
    members = spark.createDataFrame(rows, "key long, id long, place int, component long, keys array<long>")
    listed = [tuple(r) for start, end in ((1, 2), (2, 9)) for r in components.untested_pairs(members, start, end, F.lit(True)).collect()]
    assert sorted(listed) == [(a, b) for a in range(10, 15) for b in range(a + 1, 15)]


def test_odd_rows_keep_their_lines_and_columns(documents, empty):
    found = line_dedup.remove_repeated_lines(documents)
    assert found.schema == documents.schema
    texts = [r.text for r in found.collect()]
    assert None in texts and "" in texts and " \n\t" in texts
    assert "a\nb" in texts and "a\nb\na" not in texts and texts.count("one") == 1
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert shingle_join.near_duplicates(empty).count() == 0
    assert shingle_join.keep_one_of_each(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 99), (99, 101), (7, 7)]
    found = dict(map(tuple, components.connected(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {99: 99, 100: 99, 101: 99}


def test_sketches_rule_out_no_similar_sets(spark):
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 3, 40, 900, 5000):
        whole = rng.integers(0, 1 << 62, size, dtype=np.uint64)
        for kept in (1.0, 0.9, 0.8, 0.7, 0.3):
            sets.append(np.unique(whole[: max(1, round(size * kept))]))
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    flat, ends = components.parity_sketches(row, np.concatenate(sets), len(sets))
    sketches = np.split(flat, ends[1:-1])
    rows = spark.createDataFrame(
        [(i, len(s), [int(w) for w in sketch]) for i, (s, sketch) in enumerate(zip(sets, sketches))],
        "id long, size long, sketch array<long>",
    )
    pairs = rows.alias("x").join(rows.alias("y"), F.col("x.id") < F.col("y.id"))
    possible = {(r[0], r[1]) for r in pairs.where(components.can_be_alike(0.75)).select("x.id", "y.id").collect()}
    alike = {
        (i, j)
        for i in range(len(sets))
        for j in range(i + 1, len(sets))
        if len(np.intersect1d(sets[i], sets[j])) >= 0.75 * len(np.union1d(sets[i], sets[j]))
    }
    assert alike <= possible
    assert len(possible) < len(sets) * (len(sets) - 1) / 4
