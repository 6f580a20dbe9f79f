"""Bulk-call planning and request sizes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docreindex.jobs import batches as jobs
from docreindex.operators import batches
from tests import model


def test_bulk_calls_respect_limits_and_are_greedy(spark):
    # made-up actions of known sizes in three partitions
    df = spark.range(0, 300, numPartitions=3).select(
        F.format_string("%04d", "id").alias("_id"), F.col("id"),
        F.repeat(F.lit("x"), (F.col("id") % 7 + 1).cast("int") * 10).alias("source"))
    rows = batches.plan_bulk_calls(df, max_entries=8, max_bytes=200).collect()
    assert sorted(r["_id"] for r in rows) == [f"{i:04d}" for i in range(300)]
    calls = {}
    for r in rows:
        calls.setdefault((r["part"], r["call"]), []).append(r)
    for members in calls.values():
        assert len(members) <= 8 and (sum(m["bytes"] for m in members) <= 200 or len(members) == 1)
    for (part, call), members in calls.items():
        following = calls.get((part, call + 1))
        if following:
            first = min(following, key=lambda m: m["_id"])
            assert len(members) == 8 or sum(m["bytes"] for m in members) + first["bytes"] > 200


def test_request_body_sizes(spark, sf001):
    sizes = {(r["bucket"], r["batch"]): (r["requests"], r["body_bytes"])
             for r in jobs.request_body_sizes(spark, sf001).collect()}
    bodies = {(r["bucket"], r["batch"]): (len(r["ids"]), len(r["body"].encode("utf-8")))
              for r in jobs.encode_requests(spark, sf001).collect()}
    assert sizes == bodies
    assert all(json.loads(r["body"]) for r in jobs.encode_requests(spark, sf001).limit(1).collect())


def test_bulk_call_plan_covers_every_document(spark, sf001):
    got = jobs.bulk_call_plan(spark, sf001).collect()
    assert sorted(r["_id"] for r in got) == sorted(r["_id"] for r in model.rows(sf001, "accounts"))
