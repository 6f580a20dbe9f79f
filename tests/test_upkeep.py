"""Index upkeep and live delivery against plain statements of their rules."""

from __future__ import annotations

import json

import pytest

from docreindex.functions.encoders import PayloadShapeEncoder
from docreindex.jobs import export, upkeep, writes
from docreindex.plans import upkeep as plans
from docreindex.sources import drift
from tests import model


@pytest.fixture(params=["sf001", "odd"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def _last_events(table_dir):
    last = {}
    for e in model.rows(table_dir, "account_changes"):
        key = (e["cluster_time"], e["change_id"])
        if e["accountId"] not in last or key > last[e["accountId"]][0]:
            last[e["accountId"]] = (key, e["op"])
    return last


def test_rebuild_index(spark, table_dir):
    best = {}
    for r in model.rows(table_dir, "accounts"):
        if None in (r["accountId"], r["esDocument"], r["version"]) or r["version"] < 0:
            continue
        held = best.get(r["accountId"])
        if held is None or (-r["version"], r["_id"]) < (-held["version"], held["_id"]):
            best[r["accountId"]] = r
    vectors = {(r["id"], r["version"]): r["body"]["resumeVector"] for r in model.rows(table_dir, "index_docs")}
    got = upkeep.rebuild_index(spark, table_dir).collect()
    assert len(got) == len(best)
    for r in got:
        source = best[r["id"]]
        assert (r["version"], json.loads(r["body"])) == (source["version"], model.body(source["esDocument"]))
        assert repr(r["resumeVector"]) == repr(vectors.get((r["id"], r["version"])))


def test_restore_index_from_export(spark, table_dir):
    best = {}

    def offer(account, rank, origin, doc):
        if account not in best or rank > best[account][0]:
            best[account] = (rank, origin, doc)

    exported = export.load_account_export(spark, table_dir).collect()
    for r in sorted(exported, key=lambda r: r["_id"]):
        if r["esDocument"] is not None and r["version"] is not None and r["version"] >= 0:
            offer(r["accountId"], (r["version"], 0), "export", json.loads(r["esDocument"]))
    for e in model.rows(table_dir, "account_changes"):
        if e["op"] != "delete" and e["esDocument"] is not None and e["version"] is not None and e["version"] >= 0:
            offer(e["accountId"], (e["version"], 1, e["cluster_time"], e["change_id"]), "feed", e["esDocument"])
    deleted = {a for a, (_, op) in _last_events(table_dir).items() if op == "delete"}
    expected = {a: (rank[0], origin, model.body(doc)) for a, (rank, origin, doc) in best.items() if a not in deleted}
    got = upkeep.restore_index_from_export(spark, table_dir).collect()
    assert len(got) == len(expected)
    assert {r["id"]: (r["version"], r["origin"], json.loads(r["body"])) for r in got} == expected


def test_purged_index_keeps_all_others_and_a_second_purge_removes_nothing(spark, table_dir):
    stored, changes = (spark.read.parquet(f"{table_dir}/{t}.parquet") for t in ("index_docs", "account_changes"))
    removed, snapshot = plans.purge_deleted(stored, changes)
    assert snapshot.count() == stored.count() - removed.count()
    assert plans.purge_deleted(snapshot, changes)[0].count() == 0


def test_resent_documents_replace_whole_and_lower_no_version(spark, table_dir):
    replies, accounts, stored = (spark.read.parquet(f"{table_dir}/{t}.parquet")
                                 for t in ("bulk_replies", "accounts", "index_docs"))
    plan, letters, snapshot = plans.resend_failed(replies, accounts, stored)
    before = {r["id"]: r["version"] for r in stored.select("id", "version").collect()}
    after = {r["id"]: r for r in snapshot.select("id", "version", "body.resumeVector").collect()}
    assert all(after[i]["version"] >= v for i, v in before.items())
    written = {r["id"]: r["version"] for r in plan.filter("result = 'indexed'").collect()}
    assert all((after[i]["version"], after[i]["resumeVector"]) == (v, None) for i, v in written.items())
    assert letters.count() == plan.filter("result = 'dead letter'").count()


def test_second_backfill_embeds_nothing(spark, sf001):
    def encoder():
        return PayloadShapeEncoder(writes.FULL_SHAPE, width=64)

    _, snapshot = plans.backfill_vectors(spark.read.parquet(f"{sf001}/index_docs.parquet"), encoder)
    assert plans.backfill_vectors(snapshot, encoder)[0].count() == 0


class _SizeChecked:
    """Refuses calls over the limits; a single larger action may pass."""

    def __call__(self, actions):
        size = sum(len(a.source.encode()) for a in actions)
        assert len(actions) <= 5 and (size <= 100 or len(actions) == 1)
        return [201] * len(actions)


def test_schema_drift_on_made_up_lines(spark):
    lines = ['﻿ {"_id":{"$oid":"a"},"accountId":5,"version":null,"esDocument":{"summary":7}} ',
             '{"_id":{"$oid":"b"},"accountId":{"$numberLong":"5"},"new":[1,[2,"x"],{"k ":true}],"new":null}',
             '{"version":1e999}', '{"version":NaN}', '{"version":1} x', "[]", "null", "", None]
    got = {(r["path"], r["type"]): (r["lines"], r["expected"])
           for r in drift.schema_drift(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    assert got == {
        ("_id", "object"): (2, True), ("_id.$oid", "string"): (2, True), ("accountId", "number"): (1, True),
        ("accountId", "object"): (1, True), ("accountId.$numberLong", "string"): (1, True),
        ("version", "null"): (1, True), ("version", "number"): (1, True), ("esDocument", "object"): (1, True),
        ("esDocument.summary", "number"): (1, False), ("new", "array"): (1, False), ("new", "null"): (1, False),
        ("new[]", "number"): (1, False), ("new[]", "array"): (1, False), ("new[]", "object"): (1, False),
        ("new[][]", "number"): (1, False), ("new[][]", "string"): (1, False), ("new[].k ", "boolean"): (1, False)}


def test_schema_drift_job_counts_lines(spark, table_dir):
    assert upkeep.export_schema_drift(spark, table_dir).filter("path = '_id' AND expected").count() == 1
