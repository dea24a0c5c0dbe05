"""Lineage tracing, deepest rows and output repair on small built graphs."""

import pytest
from pyspark.sql import functions as F

from loadclock.operators import lineage as LN
from loadclock.schemas import LINEAGE_EDGE_COLUMNS
from loadclock.settings import DEFAULT_AS_OF, Settings

EDGE_SCHEMA = (
    "tenant string, dataset_id int, function_name string, in_file_name string, in_path string, "
    "out_path string, in_created_at timestamp_ntz, in_file_size long"
)


def edges(spark, pairs, tenant="t"):
    rows = [(tenant, 1, "Copy-File", a, a, b, None, 1) for a, b in pairs]
    return spark.createDataFrame(rows, EDGE_SCHEMA).select(*LINEAGE_EDGE_COLUMNS)


def test_diamond(spark):
    traced = LN.trace_lineage(edges(spark, [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e")]))
    deep = {(r.in_path, r.out_path): (r.level, r.root_name) for r in LN.lineage_deepest(traced).collect()}
    assert len(deep) == 5
    assert deep[("d", "e")] == (3, "a")
    assert deep[("b", "d")] == (2, "a")
    # trace keeps every root reached at every level
    levels = sorted((r.level, r.root_name) for r in traced.where(F.col("in_path") == "d").collect())
    assert levels == [(1, "d"), (2, "b"), (2, "c"), (3, "a")]


def test_self_loop_kept_not_extended(spark):
    traced = LN.trace_lineage(edges(spark, [("a", "a")]))
    assert [(r.level, r.root_name) for r in traced.collect()] == [(1, "a")]


def test_self_loop_then_step(spark):
    traced = LN.trace_lineage(edges(spark, [("a", "a"), ("a", "b")]))
    got = sorted((r.in_path, r.out_path, r.level) for r in traced.collect())
    assert got == [("a", "a", 1), ("a", "b", 1), ("a", "b", 2)]


def test_cycle_fails_naming_tenant(spark):
    with pytest.raises(LN.LineageCycleError, match="Loop Co"):
        LN.trace_lineage(edges(spark, [("a", "b"), ("b", "a")], tenant="Loop Co"))


def test_paths_match_case_insensitively_within_tenant(spark):
    df = edges(spark, [("A\\x", "B\\Y ")]).unionByName(edges(spark, [("b\\y", "c")])).unionByName(
        edges(spark, [("b\\y", "z")], tenant="other")
    )
    traced = LN.trace_lineage(df)
    deep = LN.lineage_deepest(traced).where((F.col("tenant") == "t") & (F.col("in_path") == "b\\y")).first()
    assert deep.level == 2 and deep.root_name == "A\\x"
    other = LN.lineage_deepest(traced).where(F.col("tenant") == "other").first()
    assert other.level == 1


def brute_force_contains(patterns, paths):
    import re

    def rx(p):
        out = ""
        i = 0
        while i < len(p):
            ch = p[i]
            if ch == "%":
                out += ".*"
            elif ch == "_":
                out += "."
            elif ch == "[" and "]" in p[i:]:
                j = p.index("]", i)
                out += "[" + p[i + 1:j] + "]"
                i = j
            else:
                out += re.escape(ch)
            i += 1
        return re.compile("^.*" + out + ".*$", re.S)

    return sorted(
        (t, p, q) for t, p in patterns for t2, q in paths if t == t2 and rx(p.lower()).match(q.lower())
    )


def test_substring_join_equals_brute_force(spark):
    # made-up file names and paths for the test
    patterns = [("t", "AB_CD_0001.csv"), ("t", "x1"), ("t", "STR[0-9]_D020_9"), ("u", "AB_CD_0001.csv"),
                ("t", "Q%Z_12345678")]
    paths = [("t", "\\\\s\\in\\ab_cd_0001.csv"), ("t", "\\\\s\\in\\abXcdY0001.csv_fixed.txt"),
             ("t", "\\\\s\\x1\\f.txt"), ("t", "\\\\s\\str7_d020_9.csv"), ("t", "\\\\s\\strx_d020_9.csv"),
             ("u", "\\\\s\\other.csv"), ("t", "q--z_12345678"), ("t", "qz-12345678")]
    p = spark.createDataFrame(patterns, "tenant string, pattern string")
    q = spark.createDataFrame(paths, "tenant string, path string")
    got = sorted(tuple(r) for r in LN.substring_matches(p, q).select("tenant", "pattern", "path").collect())
    assert got == brute_force_contains(patterns, paths)


def test_repair_takes_smallest_matching_path(spark):
    settings = Settings(as_of=DEFAULT_AS_OF)
    rows = [("t", 1, "Copy-File", "f1.csv", "raw\\f1.csv", None, None, 1, 1, "f1.csv", "raw\\f1.csv"),
            ("t", 1, "Move-File", "f2.csv", "raw\\f2.csv", None, None, 1, 1, "f2.csv", "raw\\f2.csv"),
            ("t", 1, "Copy-File", "f3.csv", "raw\\f3.csv", None, None, 1, 1, "f3.csv", "raw\\f3.csv")]
    deep = spark.createDataFrame(rows, EDGE_SCHEMA + ", level int, root_name string, root_path string")
    loads = spark.createDataFrame(
        [("t", "split\\b\\F1.csv"), ("t", "split\\a\\f1.csv"), ("t", "split\\f2.csv")],
        "tenant string, file_path string",
    )
    out = {r.in_file_name: r.out_path for r in LN.repair_outputs(deep, loads, settings).collect()}
    assert out == {"f1.csv": "split\\a\\f1.csv", "f2.csv": None, "f3.csv": None}


def test_long_fragments_cut_few_rows_per_path(spark):
    """Chosen stretches find what all start positions would, with far fewer rows."""
    import random

    # made-up names and folders for the test
    rng = random.Random(4)
    names = ["".join(rng.choice("ab01") for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    paths = [("t", f"\\\\share\\{rng.choice(names)}\\{rng.choice(names).upper()}{rng.choice(['', '.csv'])}") for _ in range(200)]
    patterns = [("t", n) for n in names] + [("t", "b_" + n[:20]) for n in names] + [("t", "")]
    p = spark.createDataFrame(sorted(set(patterns)), "tenant string, pattern string")
    q = spark.createDataFrame(sorted(set(paths)), "tenant string, path string")
    got = sorted(tuple(r) for r in LN.substring_matches(p, q).collect())
    assert got == brute_force_contains(sorted(set(patterns)), sorted(set(paths)))
    longer = q.withColumn("path", F.concat("path", F.lit("\\" + "0123456789abcdefghijklmnop" * 3)))
    grams = F.size(F.array_distinct(F.transform("_g", lambda _, i: F.array_min(F.slice("_g", i + 1, LN.RUN)))))
    rows = longer.withColumn("_g", LN._gram_hashes("path")).agg(F.sum(grams), F.sum(F.length("path"))).first()
    assert rows[0] < rows[1] / 3


def plain_deepest(rows):
    """Longest chain and smallest root of every step, by plain recursion."""
    def level(i, seen=()):
        a, b = rows[i]
        feeds = [j for j, (c, d) in enumerate(rows) if d == a and not (a == b and c == d)]
        below = [level(j) for j in feeds]
        deep = max((n for n, _ in below), default=0)
        return deep + 1, min((r for n, r in below if n == deep), default=a)

    return [(*rows[i], *level(i)) for i in range(len(rows))]


def test_deepest_chains_match_plain_recursion(spark):
    import random

    rng = random.Random(8)
    for size in (6, 14):
        pairs = sorted({tuple(sorted((f"f{rng.randrange(size):02}", f"f{rng.randrange(size):02}"))) for _ in range(2 * size)})
        found = LN.deepest_chains(edges(spark, pairs).union(edges(spark, [("alone", None), (None, "f00")])))
        got = sorted((r.in_path, r.out_path, r.level, r.root_name) for r in found.where("in_path is not null and out_path is not null").collect())
        # The step without an input feeds f00 as well.
        assert [g[:2] for g in got] == pairs and found.count() == len(pairs) + 2
        if not any(p[0] == "f00" for p in pairs):
            assert got == sorted(plain_deepest(pairs))


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    """A thousand steps with short cuts, in a few dozen written tables at most."""
    rounds = []
    write = LN.materialize
    monkeypatch.setattr(LN, "materialize", lambda df, label, **k: rounds.append(label) or write(df, label, **k))
    chain = [(f"{i:04}", f"{i + 1:04}") for i in range(1000)] + [(f"{i:04}", f"{i + 2:04}") for i in range(0, 998, 7)]
    found = {(r.in_path, r.out_path): (r.level, r.root_name) for r in LN.deepest_chains(edges(spark, chain)).collect()}
    assert found == {(a, b): (int(a) + 1, "0000") for a, b in chain}
    assert len(rounds) < 30


def test_deepest_chains_name_tenants_with_cycles(spark):
    straight = edges(spark, [(f"{i}", f"{i + 1}") for i in range(20)], tenant="fine")
    loops = edges(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("x", "a"), ("c", "d")], tenant="Loop Co")
    with pytest.raises(LN.LineageCycleError, match="Loop Co") as error:
        LN.deepest_chains(straight.union(loops))
    assert error.value.tenants == ["Loop Co"]


def test_patterns_search_shared_folders_once(spark, monkeypatch):
    searched = []
    search = LN._long_fragment_candidates
    monkeypatch.setattr(LN, "_long_fragment_candidates", lambda runs, parts: searched.append(parts) or search(runs, parts))
    names = [f"\\\\share\\a long folder name\\work\\sales_{i:09}.csv" for i in range(50)]
    paths = spark.createDataFrame([("t", n) for n in names], "tenant string, path string")
    wanted = ["SALES_000000007.csv", "name", "s_0", "%_%", "00000001_.csv", "none of these"]
    patterns = spark.createDataFrame([("t", w) for w in wanted], "tenant string, pattern string")
    got = sorted((r.pattern, r.path) for r in LN.substring_matches(patterns, paths).collect())
    tests = {
        wanted[0]: lambda n: n.endswith("sales_000000007.csv"), wanted[4]: lambda n: "_00000001" in n[:-5],
        wanted[5]: lambda n: False,
    }
    assert got == sorted((w, n) for w in wanted for n in names if tests.get(w, lambda n: True)(n))
    assert searched[0].count() == len(names) + 1
