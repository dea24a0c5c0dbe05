"""Lineage of processing steps.

Each processing step is an edge from its input path to its output path.  A
chain follows an edge whose input is another edge's output.  Tracing runs
level by level: a level is one distributed join of the current frontier with
the edge table on (tenant, path key), deduplicated and written to shared
storage before the next level starts, so the plan never grows and a lost
executor only repeats one level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadclock.functions import expressions as X
from loadclock.schemas import LINEAGE_COLUMNS, LINEAGE_EDGE_COLUMNS
from loadclock.settings import Settings
from loadclock.sources.staging import materialize


class LineageCycleError(RuntimeError):
    """Raised when processing steps form a cycle longer than a self-loop."""

    def __init__(self, tenants: list[str]):
        self.tenants = tenants
        super().__init__(
            "processing steps form a cycle for tenant(s): " + ", ".join(sorted(tenants))
        )


def lineage_edges(prepared_steps: DataFrame) -> DataFrame:
    """Distinct step edges with their path keys."""
    return (
        prepared_steps.select(*LINEAGE_EDGE_COLUMNS)
        .distinct()
        .withColumn("_in_key", X.text_key("in_path"))
        .withColumn("_out_key", X.text_key("out_path"))
    )


def trace_lineage(prepared_steps: DataFrame) -> DataFrame:
    """Every (edge, level, root) a chain of steps reaches.

    Each edge starts a chain at level 1 with its own input as root.  An edge
    whose input equals a reached edge's output is reached one level deeper
    with that root.  A step that rewrites its file in place (output equal to
    input) is kept, but steps in place never extend each other.  A chain that leads back to its own root is a cycle and
    raises :class:`LineageCycleError` naming the tenants.
    """
    edges = materialize(lineage_edges(prepared_steps), "lineage-edges")
    first = edges.select(
        *LINEAGE_EDGE_COLUMNS,
        F.lit(1).alias("level"),
        F.col("in_file_name").alias("root_name"),
        F.col("in_path").alias("root_path"),
        "_in_key",
        "_out_key",
        F.col("_in_key").alias("_root_key"),
    )
    levels = [first]
    frontier = first
    depth = 1
    while True:
        a, b = frontier.alias("a"), edges.alias("b")
        in_place = (F.col("a._in_key") == F.col("a._out_key")) & (F.col("b._in_key") == F.col("b._out_key"))
        step = a.where(F.col("a._out_key").isNotNull()).join(
            b,
            (F.col("a.tenant") == F.col("b.tenant")) & (F.col("a._out_key") == F.col("b._in_key")),
            "inner",
        ).where(~F.coalesce(in_place, F.lit(False)))
        nxt = step.select(
            *[F.col(f"b.{c}").alias(c) for c in LINEAGE_EDGE_COLUMNS],
            F.lit(depth + 1).alias("level"),
            F.col("a.root_name").alias("root_name"),
            F.col("a.root_path").alias("root_path"),
            F.col("b._in_key").alias("_in_key"),
            F.col("b._out_key").alias("_out_key"),
            F.col("a._root_key").alias("_root_key"),
        ).distinct()
        nxt = materialize(nxt, f"lineage-level-{depth + 1}")
        stats = nxt.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("_out_key") == F.col("_root_key")).alias("cycles"),
        ).first()
        if stats["n"] == 0:
            break
        if stats["cycles"]:
            bad = nxt.where(F.col("_out_key") == F.col("_root_key"))
            raise LineageCycleError([r["tenant"] for r in bad.select("tenant").distinct().collect()])
        levels.append(nxt)
        frontier = nxt
        depth += 1
    out = levels[0]
    for frame in levels[1:]:
        out = out.unionByName(frame)
    return out.select(*LINEAGE_COLUMNS)


def deepest_chains(prepared_steps: DataFrame) -> DataFrame:
    """Every step once, with the length of the longest chain that ends in it
    and the smallest first file of the chains of that length.

    These are the rows of :func:`trace_lineage` that :func:`lineage_deepest`
    can choose, without listing every root of every step.  A path's chains come
    from :func:`longest_ways`.  A step in place leads from the path as others
    left it to the path as later steps find it, so such steps never feed each
    other.  Steps on or behind a cycle raise :class:`LineageCycleError`.
    """
    steps = materialize(lineage_edges(prepared_steps), "lineage-edges")
    own = F.struct(F.col("in_file_name").alias("root_name"), F.col("in_path").alias("root_path"))
    return _with_ways(steps, own).select(
        *LINEAGE_EDGE_COLUMNS, (F.coalesce("length", F.lit(0)) + 1).alias("level"),
        *(F.when(F.col("length").isNotNull(), F.col("root")[c]).otherwise(own[c]).alias(c) for c in ("root_name", "root_path")),
    )


def _with_ways(steps: DataFrame, own: Column) -> DataFrame:
    """``steps`` with the ``length`` and ``root`` of the longest way to each one's
    input, which are NULL where no step leads to it.

    ``own`` describes the way that starts with a step.
    """
    in_place = F.col("_in_key") == F.col("_out_key")
    # Stored, so that few such paths are sent to the steps and not all steps to them.
    kept = materialize(steps.where(in_place).select("tenant", "_in_key", F.lit(True).alias("_kept")).distinct(), "steps-in-place")
    after = F.concat("_in_key", F.lit(_AFTER))
    steps = steps.join(kept, ["tenant", "_in_key"], "left").withColumns({
        "source": F.when(F.col("_kept") & ~F.coalesce(in_place, F.lit(False)), after).otherwise(F.col("_in_key")),
        "target": F.when(in_place, after).otherwise(F.col("_out_key")),
    })
    links = steps.where("source is not null and target is not null").select("tenant", "source", "target", own.alias("root"))
    # Only ways to paths that a step reads are asked for, which spares the last step of every chain.
    ways = longest_ways(links.join(steps.select("tenant", F.col("source").alias("target")), ["tenant", "target"], "left_semi"))
    return steps.drop("target").join(ways.withColumnRenamed("target", "source"), ["tenant", "source"], "left")


def deepest_steps(prepared_steps: DataFrame) -> DataFrame:
    """:func:`lineage_deepest` of the steps' :func:`deepest_chains`.

    Steps with the same input share their chains, so those that only one row is
    kept of are merged before the chains are looked for.  Which one stays depends
    on whether a step leads to their input: ties go to the smallest first file,
    which is then the same for all of them, or else their own.
    """
    keys = {"_out_key": X.text_key("out_path"), "_in_key": X.text_key("in_path")}
    own, rest = ("in_file_name", "in_path"), ("function_name", "in_created_at", "in_file_size")
    # Sorting by a number first spares comparing long paths that begin alike.
    merged = prepared_steps.withColumns(keys).groupBy(F.xxhash64("tenant", *keys).alias("_hash"), "tenant", *keys, "dataset_id").agg(
        F.min(F.struct(*own, *rest, "out_path")).alias("first"), F.min(F.struct(*rest, *own, "out_path")).alias("fed")
    )
    # Most steps are logged once: their second description is left out, and the keys follow from the paths.
    alike = F.struct(*(F.col("first")[c].alias(c) for c in (*rest, *own, "out_path"))).eqNullSafe(F.col("fed"))
    merged = materialize(merged.select("tenant", "dataset_id", "first", F.when(~alike, F.col("fed")).alias("fed")), "merged-steps")
    merged = merged.withColumns({"_out_key": X.text_key("first.out_path"), "_in_key": X.text_key("first.in_path")})
    own_root = F.struct(F.col("first.in_file_name").alias("root_name"), F.col("first.in_path").alias("root_path"))
    found = _with_ways(merged, own_root)
    is_fed = F.col("length").isNotNull()

    def chosen(name: str) -> Column:
        return F.when(is_fed & F.col("fed").isNotNull(), F.col("fed")[name]).otherwise(F.col("first")[name]).alias(name)

    return found.select(
        "tenant", "dataset_id", *map(chosen, ("function_name", "in_file_name", "in_path", "out_path", "in_created_at", "in_file_size")),
        (F.coalesce("length", F.lit(0)) + 1).cast("int").alias("level"),
        *(F.when(is_fed, F.col("root")[c]).otherwise(own_root[c]).alias(c) for c in ("root_name", "root_path")),
    )


# Ends the key of a path as the steps that follow a step in place find it.
_AFTER = "\u0000"


def longest_ways(links: DataFrame) -> DataFrame:
    """(tenant, target, length, root): the longest way to each linked path.

    ``links`` has (tenant, source, target, root); ``root`` describes a way that
    starts with that link, and the smallest one of the longest ways is returned.
    Each round settles the paths that are only reached from settled ones.  Then
    a link from a path that has a single source looks further back and starts at
    that source instead.  Such stretches double with every round, so a chain
    without branches, or with mere short cuts, takes a number of rounds that grows
    with the logarithm of its length.
    """
    known, waiting = settle_ways(links)
    if waiting is not None:
        raise LineageCycleError([r["tenant"] for r in waiting.select("tenant").distinct().collect()])
    longest = known.groupBy("tenant", "target").agg(F.min(_longest_first()).alias("best"))
    return longest.select("tenant", "target", (-F.col("best.neg")).alias("length"), F.col("best.root").alias("root"))


def settle_ways(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The whole ways to settled paths, and the ways to all others, if there are any:
    those paths lie on a cycle or behind one."""
    state = links.select("tenant", "target", F.col("source").alias("via"), F.lit(1).alias("length"), "root")
    settled: list[DataFrame] = []
    while True:
        state = materialize(_settle(state), f"lineage-round-{len(settled) + 1}")
        counts = state.agg(F.count_if("settled").alias("settled"), F.count("via").alias("waiting")).first()
        if not counts["waiting"]:
            return reduce(DataFrame.union, [*settled, state.drop("settled")]), None
        if settled and not counts["settled"]:
            return reduce(DataFrame.union, settled), state.where("via is not null").drop("settled")
        settled.append(state.where("settled").drop("settled"))
        state = materialize(look_back(state.where("not settled").drop("settled")), "lineage-stretches")


def _longest_first() -> Column:
    return F.struct((-F.col("length")).alias("neg"), "root")


def _settle(state: DataFrame) -> DataFrame:
    """Make ways from settled paths, and from those nothing leads to, whole ones.

    A way is whole once it has no ``via``; a path is settled once all ways to it
    are, and is returned in one row.
    """
    waits = F.col("via").isNotNull()
    paths = state.groupBy("tenant", "target").agg(
        F.max("via").isNull().alias("settled"), F.min(F.when(~waits, _longest_first())).alias("known")
    )
    source = paths.select("tenant", F.col("target").alias("via"), (~F.col("settled")).alias("open"), "known")
    back = F.when(~F.col("open"), F.col("known"))
    moved = state.where(waits).join(source, ["tenant", "via"], "left").select(
        "tenant", "target", F.when(F.col("open"), F.col("via")).alias("via"),
        (F.col("length") - F.coalesce(back["neg"], F.lit(0))).alias("length"),
        F.when(back.isNotNull(), back["root"]).otherwise(F.col("root")).alias("root"), F.lit(False).alias("settled"),
    )
    whole = paths.where("known is not null").select(
        "tenant", "target", F.lit(None).cast("string").alias("via"), (-F.col("known.neg")).alias("length"), "known.root", "settled"
    )
    return moved.union(whole)


def look_back(state: DataFrame) -> DataFrame:
    """Start ways from paths with a single source at that source."""
    waits = F.col("via").isNotNull()
    single = state.groupBy("tenant", "target").agg(
        F.min("via").alias("first"), F.max("via").alias("last"), F.bool_and(waits).alias("open"), F.min(_longest_first()).alias("way")
    ).where("open and first = last")
    moved = state.where(waits).join(single.select("tenant", F.col("target").alias("via"), "first", "way"), ["tenant", "via"], "left")
    return moved.select(
        "tenant", "target", F.coalesce("first", "via").alias("via"),
        (F.col("length") - F.coalesce("way.neg", F.lit(0))).alias("length"),
        F.when(F.col("first").isNotNull(), F.col("way.root")).otherwise(F.col("root")).alias("root"),
    ).union(state.where(~waits))


def lineage_deepest(lineage: DataFrame) -> DataFrame:
    """The deepest row per (tenant, output, dataset, input), paths compared
    case-insensitively without trailing spaces and NULLs grouped together.

    Ties go to the smallest root name, root path, function, input create time
    and input size.  An aggregation rather than a window: partial minima are
    combined before the shuffle, so a hot edge never lands whole in one task.
    """
    best = F.min(
        F.struct(
            (-F.col("level")).alias("neg_level"),
            "root_name", "root_path", "function_name", "in_created_at", "in_file_size",
            "in_file_name", "in_path", "out_path",
        )
    ).alias("best")
    grouped = lineage.groupBy(
        "tenant",
        X.text_key("out_path").alias("_out_key"),
        "dataset_id",
        X.text_key("in_path").alias("_in_key"),
    ).agg(best)
    return grouped.select(
        "tenant",
        "dataset_id",
        F.col("best.function_name").alias("function_name"),
        F.col("best.in_file_name").alias("in_file_name"),
        F.col("best.in_path").alias("in_path"),
        F.col("best.out_path").alias("out_path"),
        F.col("best.in_created_at").alias("in_created_at"),
        F.col("best.in_file_size").alias("in_file_size"),
        (-F.col("best.neg_level")).cast("int").alias("level"),
        F.col("best.root_name").alias("root_name"),
        F.col("best.root_path").alias("root_path"),
    )


# Patterns and paths are joined on stretches of GRAM characters, of which the one
# with the smallest hash is chosen in every run of RUN neighbours.
GRAM, RUN = 8, 6
# Lengths of the text that joins shorter patterns to paths: each pattern uses the
# greatest that its longest fragment has.
PIECE_LENGTHS = (1, 2, 4, 8)


def _literal_runs(pattern: Column) -> Column:
    """Literal fragments of a LIKE pattern, split at its wildcards."""
    return F.split(F.lower(pattern), r"%|_|\[[^\]]*\]")


def _longest_run(pattern: Column) -> Column:
    runs = _literal_runs(pattern)
    ranked = F.transform(runs, lambda r: F.struct((-F.length(r)).alias("neg_len"), r.alias("run")))
    return F.element_at(F.array_sort(ranked), 1)["run"]


def _gram_hashes(text: str) -> Column:
    """Hashes of the stretches of ``GRAM`` characters in column ``text``, in order."""
    last = F.length(text) - GRAM + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.substr(text, i, F.lit(GRAM)))))


def _long_fragment_candidates(patterns: DataFrame, paths: DataFrame) -> DataFrame:
    """Pairs that share the stretch chosen in the last run of a long fragment.

    A path that holds the fragment holds that run, and chooses the same stretch.
    """
    wanted = patterns.withColumn("_grams", _gram_hashes("_run")).select(
        "tenant", "pattern", F.array_min(F.slice("_grams", -RUN, RUN)).alias("_gram")
    )
    hashed = paths.withColumn("_path", F.lower("path")).withColumn("_grams", _gram_hashes("_path"))
    chosen = F.transform("_grams", lambda _, i: F.array_min(F.slice("_grams", i + 1, RUN)))
    return (
        hashed.select("tenant", "path", F.explode(F.array_distinct(chosen)).alias("_gram"))
        .join(wanted, ["tenant", "_gram"]).select("tenant", "pattern", "path")
    )


def _short_fragment_candidates(patterns: DataFrame, paths: DataFrame) -> DataFrame:
    """Pairs that share the end of a pattern's fragment, at any place of the path.

    Paths are cut only into the lengths that their tenant's patterns use.
    """
    fits = F.greatest(*(F.when(F.length("_run") >= n, n) for n in PIECE_LENGTHS))
    wanted = patterns.withColumn("_n", fits).select("tenant", "pattern", "_n", F.expr("right(_run, _n)").alias("_piece"))
    lower_path = F.lower("path")
    # One row per start position: splitting k spaces gives k + 1 pieces, so
    # positions are generated without a per-element lambda.
    last = F.greatest(F.length(lower_path) - F.col("_n"), F.lit(0))
    pieces = (
        paths.join(wanted.select("tenant", "_n").distinct(), "tenant")
        .select("tenant", "path", "_n", F.posexplode(F.split(F.repeat(F.lit(" "), last), " ")).alias("_pos", "_unused"))
        .select("tenant", "path", "_n", lower_path.substr(F.col("_pos") + 1, F.col("_n")).alias("_piece"))
    )
    return pieces.join(wanted, ["tenant", "_n", "_piece"]).select("tenant", "pattern", "path").distinct()


def substring_matches(patterns: DataFrame, paths: DataFrame) -> DataFrame:
    """All (tenant, pattern, path) where ``path LIKE '%pattern%'``.

    ``patterns`` has (tenant, pattern), ``paths`` has (tenant, path).
    A pattern can only match a path that contains its longest literal fragment.
    The fragment holds neither ``%`` nor ``_``, so it lies in one part of the path
    between them.  Fragments are looked up in the different parts only, since
    folders and dates stand in many paths; then the full pattern is checked.
    Names end in sequence numbers and extensions, which is why the end of the
    fragment is used.
    """
    runs = patterns.select("tenant", "pattern").withColumn("_run", _longest_run(F.col("pattern")))
    paths = paths.select("tenant", "path")
    parts = paths.select("tenant", "path", F.explode(F.array_distinct(F.split(F.lower("path"), "[%_]"))).alias("_part"))
    different = parts.select("tenant", F.col("_part").alias("path")).distinct()
    length = F.length("_run")
    found = _long_fragment_candidates(runs.where(length >= GRAM + RUN - 1), different).union(
        _short_fragment_candidates(runs.where((length > 0) & (length < GRAM + RUN - 1)), different)
    )
    found = found.where(F.contains("path", _longest_run(F.col("pattern")))).withColumnRenamed("path", "_part")
    candidates = parts.join(found, ["tenant", "_part"]).select("tenant", "pattern", "path").distinct()
    # Patterns without literal text can match any path.
    anywhere = paths.join(runs.where(length == 0), "tenant").select("tenant", "pattern", "path")
    return candidates.union(anywhere).where(X.matches_like(F.col("path"), F.col("pattern"), contains=True))


DEEPEST_COLUMNS = (
    "tenant", "dataset_id", "function_name", "in_file_name", "in_path", "out_path", "in_created_at", "in_file_size", "level",
    "root_name", "root_path",
)


def is_broken(settings: Settings) -> Column:
    """Whether a step logged no output although its function can be repaired."""
    return F.col("out_path").isNull() & F.col("function_name").isin(settings.repair_function_list)


def repair_outputs(deepest: DataFrame, loads: DataFrame, settings: Settings) -> DataFrame:
    """Fill in the output path of repairable steps that did not log one.

    A row with no output whose function is in the repair list takes the
    smallest loaded path of its tenant that contains its chain's first file
    name (as a LIKE pattern, case ignored).  All other rows are unchanged.
    """
    broken = F.coalesce(is_broken(settings), F.lit(False))
    # Stored, since they are looked up in several ways and are mostly few enough to be sent to the paths.
    patterns = materialize(
        deepest.where(broken & F.col("root_name").isNotNull()).select("tenant", F.col("root_name").alias("pattern")).distinct(), "patterns"
    )
    tenants_with_work = patterns.select("tenant").distinct()
    paths = (
        loads.join(tenants_with_work, "tenant", "left_semi")
        .select("tenant", F.col("file_path").alias("path"))
        .distinct()
    )
    fixes = (
        substring_matches(patterns, paths)
        .groupBy("tenant", "pattern")
        .agg(F.min("path").alias("_repaired"))
        .withColumnRenamed("pattern", "root_name")
    )
    # Whole steps need no look-up.
    repaired = deepest.where(broken).join(fixes, ["tenant", "root_name"], "left").withColumn("out_path", F.col("_repaired"))
    return deepest.where(~broken).select(*DEEPEST_COLUMNS).union(repaired.select(*DEEPEST_COLUMNS))
