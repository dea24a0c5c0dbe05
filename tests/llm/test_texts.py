"""Quality rules, benchmark passages, mixing and token counts."""

import hashlib
import random
import re
from collections import Counter

from conftest import data_dir
from loadclock.llm import decontaminate, jobs, mixing, outliers, token_counts
from made_rows import documents, empty

__all__ = ["documents", "empty"]

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    times = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if times[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_text_counts_match_plain_ones(spark, documents):
    extra = ["x y z a b " * 3, "a b\n\na b\r\n a b\na b", "é#é ü|<b>", "a\x0bb\x0cc\x1fd e"]
    frame = documents.select("doc_id", "text", "lang", "source").union(
        spark.createDataFrame([(100 + i, t, "en", "s") for i, t in enumerate(extra)], "doc_id long, text string, lang string, source string")
    )
    found = Counter(tuple(r)[:6] for r in outliers.judge(frame).collect())
    assert found == Counter((r.doc_id, *plain_counts(r.text)) for r in frame.collect())


def test_quality_rules_part_labelled_documents(spark):
    folder = data_dir("sf0.01")
    verdicts = jobs.quality_verdicts(spark, folder)
    labels = jobs.table(spark, folder, "labels")
    counts = {(r.quality, r.kept): r["count"] for r in verdicts.join(labels, "doc_id").where("not base_failed").groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts[0, False] >= 0.8 * (counts[0, False] + counts.get((0, True), 0))


def test_kept_documents_have_their_own_columns(documents, empty):
    kept = outliers.keep_documents(documents)
    assert kept.schema == documents.schema and 0 < kept.count() < documents.count()
    assert outliers.keep_documents(empty).count() == outliers.judge(empty).count() == 0


def items_found(text, items, window=10):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, hit, names = ITEM_WORD.findall(low), set(), set()
    for name, item in items:
        parts = ITEM_WORD.findall((item or "").lower())
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if parts else 0):
            for k in range(len(words) - size + 1):
                if words[k : k + size] == parts[i : i + size]:
                    hit.update(range(k, k + size))
                    names.add(str(name))
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


def test_benchmark_windows_match_plain_search(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choice("abcdeé") for _ in range(n))
    items = [(i, words(rng.randrange(1, 25))) for i in range(4, 30)] + [(1, None), (2, "?!"), (3, "a b a b a b"), (3, "tail end")]
    items = [(i, t) for i, t in items if t is None or len(t) > 7 or i < 4]
    texts = [words(rng.randrange(0, 90)) for _ in range(40)] + [None, "", "TAIL, end!", "z. " + items[0][1].upper() + " z"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: items_found(t, items) for i, t in enumerate(texts)}
    assert {r.doc_id: tuple(r)[1:] for r in decontaminate.contamination(frame, bench).collect()} == expected
    small = decontaminate.find_passages(frame, bench, block_words=20)
    sizes = {r.doc_id: sum(b - a for a, b in zip(r.word_spans[::2], r.word_spans[1::2])) for r in small.collect()}
    assert sizes == {i: e[1] for i, e in expected.items()}


def test_passages_are_cut_and_the_rest_stays(spark, documents, empty):
    item = " ".join(f"Q{i}" for i in range(12))
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = spark.createDataFrame([(1, f"{'Before, ' * 9}{item} after."), (2, f"x {item}"), (3, "q0 q1 stays")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in decontaminate.remove_passages(rows, bench, coverage=0.6).collect()}
    assert left == {1: "Before, " * 8 + "Before, after.", 3: "q0 q1 stays"}
    same = decontaminate.remove_passages(documents, bench)
    assert same.schema == documents.schema
    assert Counter(map(tuple, same.collect())) == Counter(map(tuple, documents.collect()))
    assert decontaminate.remove_passages(empty, bench).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice(["a", "b", "b", "b", "b", None])) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "", "c"), (1002, "only one", "d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sizes(frame).collect()
    taken, target, size = Counter(), {}, {}
    for r in found:
        taken[r.source_size] += r.taken
        target[r.source_size], size[r.source_size] = r.target, r.source_size
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
    assert sum(r.size for r in found) == round(sum(target.values()))
    assert all(abs(taken[k] - target[k]) <= 2 and target[k] <= 3 * size[k] for k in target)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix_sizes(frame.repartition(5)).collect()), key=str)


def test_mix_takes_odd_rows(documents, empty):
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == [*documents.columns, "copies"]
    assert mixing.mix_documents(empty).count() == mixing.mix_sizes(empty).count() == 0


def greedy(word, pieces):
    word, count, at = "▁" + word, 0, 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in pieces), 0)
        count += 1 if size else len(word[at].encode())
        at += size or 1
    return count


def test_token_counts_match_plain_longest_match(spark):
    rng = random.Random(4)
    pieces = {"".join(rng.choice("▁abcé") for _ in range(rng.randrange(1, 7))) for _ in range(120)}
    pieces = {p for p in pieces if "▁" not in p[1:]}
    texts = [" ".join("".join(rng.choice("abcdé漢") for _ in range(rng.randrange(1, 15))) for _ in range(30)) for _ in range(20)]
    frame = spark.createDataFrame([*enumerate([*texts, None, " ", ""])], "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame, sorted(pieces)).collect()}
    assert found == {i: sum(greedy(w, pieces) for w in (t or "").split()) for i, t in enumerate([*texts, None, " ", ""])}


def test_dividing_large_groups_changes_no_verdict(spark, monkeypatch):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")

    def verdicts():
        return {r.doc_id: (r.kept, round(r.distance or 0, 6)) for r in outliers.judge(documents).collect()}

    whole = verdicts()
    monkeypatch.setattr(outliers, "TASK_ROWS", 7)
    assert verdicts() == whole
