"""Bulk-call retries, concurrent encoder calls, and generated checks of the ordered operators.

All rows are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from docreindex.operators import sequences


def _actions(spark, n, parts=1):
    return spark.range(0, n, numPartitions=parts).select(
        F.format_string("%04d", "id").alias("_id"), F.col("id"), F.lit(1).cast("bigint").alias("version"),
        F.lit("{}").alias("source"))


class FlakyClient:
    """Fails the first ``failures`` calls of each task, then answers 201 for every action."""

    def __init__(self, failures: int):
        self.failures = failures
        self.calls = 0

    def __call__(self, actions):
        self.calls += 1
        if self.calls <= self.failures:
            raise ConnectionError("bulk endpoint unavailable")
        return [201] * len(actions)


rows_st = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 5))),
                   min_size=1, max_size=60, unique_by=lambda r: r[1])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_st)
def test_ordered_operators_match_plain_windows(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, v int").repartition(5)
    w = Window.partitionBy("k").orderBy("t")
    naive = {r["t"]: (r["p"], r["n"]) for r in df.select(
        "t", F.lag("v").over(w).alias("p"), F.row_number().over(w).alias("n")).collect()}
    prev = {r["t"]: r["prev_v"] for r in sequences.with_previous(df, ["k"], ["t"], ["v"], partitions=3).collect()}
    numbered = {r["t"]: r["n"] for r in sequences.number_within(df, ["k"], ["t"], "n").collect()}
    assert prev == {t: p for t, (p, _) in naive.items()}
    assert numbered == {t: n for t, (_, n) in naive.items()}
