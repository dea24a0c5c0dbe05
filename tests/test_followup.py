"""The jobs that explain the figures, on the hand-worked month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from loadclock.operators import lineage as LN
from test_lineage import edges
from test_worked_case import at, case

__all__ = ["case"]


def found(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.mark.parametrize("pairs", [
    [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("a", "d")],
    [("a", "a"), ("a", "b"), ("x", "a"), ("b", "b"), ("b", "c")],
    [("a", None), ("z", "a")],
])
def test_layers_give_the_deepest_rows_of_the_full_trace(spark, pairs):
    steps = edges(spark, pairs)
    assert found(LN.lineage_deepest(LN.deepest_chains(steps)), "*") == found(LN.lineage_deepest(LN.trace_lineage(steps)), "*")
    # Copies of a step that only differ in case, age or function leave one row.
    others = steps.withColumns({"function_name": F.lit("A"), "in_path": F.upper("in_path"), "in_file_size": F.lit(0).cast("long")})
    steps = steps.union(others).union(steps.withColumn("in_file_name", F.lit("0")))
    assert found(LN.deepest_steps(steps), "*") == found(LN.lineage_deepest(LN.trace_lineage(steps)), "*")
