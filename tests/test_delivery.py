"""Upserts touch only what changed, and runs deliver through a connector once or not at all."""

from __future__ import annotations

import functools
import re

import pytest
from pyspark.sql import functions as F

from docreindex.jobs import common
from docreindex.operators import filters, merges
from docreindex.plans import reindex
from tests import model


@pytest.fixture(params=["sf001", "odd"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def _actions(spark, table_dir):
    return reindex.versioned_actions(common.accounts(spark, table_dir))


def test_large_and_small_upserts_agree(spark, table_dir):
    """With the changed ids broadcast and with them shuffled."""
    stored = common.table(spark, table_dir, "index_docs")
    winners = merges.upsert_winners(_actions(spark, table_dir))
    expected = model.model_snapshot(model.merge_upsert(model.stored_snapshot(table_dir), model.account_actions(table_dir)))
    for most in (merges.BROADCAST_IDS, 0):
        snapshot = merges.merge_winners(stored, winners, broadcast_ids=most)
        assert model.snapshot_rows(merges.snapshot_view(snapshot)) == expected


def test_a_small_upsert_shuffles_no_stored_bodies(spark, sf001):
    stored = common.table(spark, sf001, "index_docs")
    few = merges.upsert_winners(_actions(spark, sf001).filter("id % 50 = 0"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = merges.merge_winners(stored, few)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "FullOuter" not in plan
    # unchanged documents go from the scan to the result: no exchange below the anti-join's stored side
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    assert "BroadcastHashJoin" in lines[start]
    below = []
    for line in lines[start + 1:]:
        below.append(line)
        if "Scan parquet" in line:
            break
    assert "body" in below[-1] and not any(re.search(r"\bExchange\b", line) for line in below)


def _strict_case(spark, table_dir):
    """Accounts that a strict run can write into an empty index, and that index."""
    accounts = filters.select_documents(common.accounts(spark, table_dir), common.standard_selection())
    accounts = accounts.filter("version >= 0").withColumn("key", F.col("esDocument.accountId")).filter("key is not null")
    once = accounts.groupBy("key").agg(F.min("_id").alias("_id"))
    return accounts.join(once, ["key", "_id"], "left_semi").drop("key"), common.table(spark, table_dir, "index_docs").limit(0)


def test_strict_run_with_a_conflict_delivers_nothing(spark, sf001):
    calls = []
    with pytest.raises(merges.StrictWriteAborted):
        reindex.reindex(common.accounts(spark, sf001), common.table(spark, sf001, "index_docs"), common.standard_selection(),
                        mode="fragile", connector=calls.append)
    assert not calls
    with pytest.raises(ValueError):
        reindex.reindex(common.accounts(spark, sf001), None, common.standard_selection(), connector=calls.append)


def test_failed_delivery_writes_no_snapshot(spark, sf001, monkeypatch):
    accounts, empty = _strict_case(spark, sf001)
    written = []
    monkeypatch.setattr(merges, "write_snapshot", lambda *a: written.append(a))

    def refused(frame):
        raise ConnectionError("made up: the index refuses the delivery")

    with pytest.raises(ConnectionError):
        reindex.reindex(accounts.limit(1), empty, common.standard_selection(), mode="fragile", connector=refused)
    assert not written
