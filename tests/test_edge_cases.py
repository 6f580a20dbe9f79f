"""Hand-written edge cases for selection, alignment, writes, batching and embedding.

All rows below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from docreindex.functions import payload
from docreindex.functions.encoders import PayloadShapeEncoder, json_endpoint_encoder, request_body
from docreindex.operators import batches, filters, merges, sequences
from docreindex.plans import reindex
from docreindex.schema import DOCUMENT

DOC_SCHEMA = f"_id string, accountId bigint, version bigint, esDocument {DOCUMENT}"


def _doc(**fields):
    base = dict(accountId=None, state=None, country=None, lastModified=None, jsLastAppliedDate=None, summary=None,
                additionalInfo=None, allJobDescs=None, allNormalizedJobTitles=None, anycompany=None, allAttrs=None,
                locale=None)
    base.update(fields)
    return base


def _accounts(spark, rows):
    return spark.createDataFrame(rows, DOC_SCHEMA)


def test_active_window_each_bound_by_either_date(spark):
    cases = [(100, None, True), (200, None, False), (None, 150, True), (None, None, False),
             (50, 250, True), (250, 50, True), (50, 60, False), (250, 300, False)]
    rows = [(str(i), 1, 1, _doc(lastModified=lm, jsLastAppliedDate=js)) for i, (lm, js, _) in enumerate(cases)]
    kept = {r["_id"] for r in filters.filter_active_window(_accounts(spark, rows), 100, 200).collect()}
    assert kept == {str(i) for i, (_, _, keep) in enumerate(cases) if keep}


@pytest.mark.parametrize("argument,kept", [
    ("all", {"US", "CA", None}), ("US,CA", {"US", "CA"}), ("ROW", {"CA"}), ("ROW,US", {"CA"}),
    ("all,US", {"US"}), ("US, CA", {"US"})])
def test_country_sentinels(spark, argument, kept):
    rows = [(c or "null", 1, 1, _doc(country=c)) for c in ("US", "CA", None)]
    got = {r["esDocument"]["country"] for r in filters.filter_country(_accounts(spark, rows), argument).collect()}
    assert got == kept


def test_state_is_exact(spark):
    rows = [(s, 1, 1, _doc(state=s)) for s in ("PUBLISHED", "PUBLISHED ", "published", "SEARCHABLE")]
    got = {r["_id"] for r in filters.filter_state(_accounts(spark, rows), "PUBLISHED,SEARCHABLE").collect()}
    assert got == {"PUBLISHED", "SEARCHABLE"}


ALIGNMENT = [
    (["d1", "d2"], ["t1", "t2"], ["c1", "c2"], [("d1", "t1", "c1"), ("d2", "t2", "c2")]),
    (["d1", "d2"], ["t1", "t2"], ["c1"], [("d1", "t1", ""), ("d2", "t2", "")]),
    (["d1", "d2"], ["t1"], ["c1", "c2"], [("", "", "c1"), ("", "", "c2")]),
    (["d1"], [], None, []),
    (None, [], ["c1"], [("", "", "c1")]),
    (None, None, None, []),
    ([None], ["t1"], [None], [(None, "t1", None)]),
    (["d1"], ["t1"], None, [("d1", "t1", "")]),
]


def test_experience_alignment_table(spark):
    rows = [(str(i), 1, 1, _doc(allJobDescs=d, allNormalizedJobTitles=t, anycompany=c))
            for i, (d, t, c, _) in enumerate(ALIGNMENT)]
    got = {r["_id"]: [tuple(e) for e in r["x"]] for r in _accounts(spark, rows).select(
        "_id", payload.experiences_aligned(F.col("esDocument")).alias("x")).collect()}
    assert got == {str(i): expected for i, (_, _, _, expected) in enumerate(ALIGNMENT)}


def test_payload_defaults_for_null_elements_and_missing_attributes(spark):
    attrs = dict(skills=[None, dict(label=None, monthsOfExperience=None)], educations=None,
                 occupations=[dict(label=None)], certifications=[], experiences=None)
    rows = [("a", 1, 1, _doc(allAttrs=attrs)), ("b", 1, 1, _doc())]
    got = {r["_id"]: json.loads(r["p"]) for r in _accounts(spark, rows).select(
        "_id", F.to_json(payload.resume_payload(F.col("esDocument"))).alias("p")).collect()}
    assert got["a"]["skills"] == [{"label": "", "monthsOfExperience": 0}] * 2
    assert got["a"]["occupationNames"] == [""] and got["a"]["educations"] == []
    assert got["b"]["skills"] == [] and got["b"]["summary"] == ""


def _stored(spark, rows):
    schema = "id bigint, version bigint, body struct<a: bigint, b: bigint, resumeVector: array<float>>, indexed_at timestamp"
    return spark.createDataFrame(rows, schema)


def _actions(spark, rows):
    return spark.createDataFrame(rows, "_id string, id bigint, version bigint, body struct<a: bigint, b: bigint>")


def test_versioned_write_rules(spark):
    stored = _stored(spark, [(2, 4, (1, 2, None), None), (3, 4, (1, 2, None), None), (4, 4, (1, 2, None), None),
                             (6, 4, (1, 2, None), None)])
    actions = _actions(spark, [("n", 1, 1, (0, 0)), ("up", 2, 5, (9, None)), ("eq", 3, 4, (0, 0)),
                               ("old", 4, 3, (0, 0)), ("nul", None, 5, (0, 0)), ("v5", 7, 5, (0, 0)),
                               ("v6", 7, 6, (0, 0)), ("neg", 8, -1, (0, 0))])
    labelled, snapshot = merges.merge_versioned(stored, actions)
    got = {r["_id"]: (r["outcome"], r["reason"]) for r in labelled.collect()}
    assert got == {"n": ("indexed", None), "up": ("indexed", None), "eq": ("conflict", "not newer"),
                   "old": ("conflict", "not newer"), "nul": ("failed", "missing id"),
                   "v5": ("conflict", "superseded in batch"), "v6": ("indexed", None),
                   "neg": ("failed", "invalid version")}
    snap = {r["id"]: (r["version"], r["body"]["a"], r["body"]["b"]) for r in snapshot.collect()}
    assert snap == {1: (1, 0, 0), 2: (5, 9, None), 3: (4, 1, 2), 4: (4, 1, 2), 6: (4, 1, 2), 7: (6, 0, 0)}
    # applying the same actions again changes nothing
    again, snapshot2 = merges.merge_versioned(snapshot, actions)
    assert {r["outcome"] for r in again.collect()} <= {"conflict", "failed"}
    assert {r["id"]: r["version"] for r in snapshot2.collect()} == {k: v[0] for k, v in snap.items()}


def test_strict_write_raises_before_writing(spark):
    stored = _stored(spark, [(2, 4, (1, 2, None), None)])
    with pytest.raises(merges.StrictWriteAborted):
        merges.merge_strict(stored, _actions(spark, [("eq", 2, 4, (0, 0))]))
    with pytest.raises(merges.MissingTarget):
        merges.merge_strict(None, _actions(spark, [("n", 1, 1, (0, 0))]))
    _, snap = merges.merge_strict(stored, _actions(spark, [("up", 2, 5, (9, 9)), ("n", 1, 1, (0, 0))]))
    assert {r["id"]: r["version"] for r in snap.collect()} == {1: 1, 2: 5}


def test_upsert_merges_fields_and_accepts_older_versions(spark):
    stored = _stored(spark, [(2, 4, (1, 2, [0.5]), None), (3, 4, (1, 2, None), None), (6, 4, (1, 2, None), None)])
    actions = _actions(spark, [("x", 2, 5, (9, None)), ("y", 3, 3, (None, 7)), ("z", 1, 1, (0, 0)),
                               ("w", None, 1, (0, 0)), ("v", 6, None, (None, None))])
    snap = {r["id"]: (r["version"], r["body"]["a"], r["body"]["b"], r["body"]["resumeVector"])
            for r in merges.merge_upsert(stored, actions).collect()}
    assert snap == {2: (5, 9, 2, [0.5]), 3: (3, 1, 7, None), 1: (1, 0, 0, None), 6: (None, 1, 2, None)}
    assert merges.upsert_rejects(actions).count() == 1


def test_unknown_mode_is_rejected_before_reading(spark):
    with pytest.raises(reindex.UnknownMode):
        reindex.reindex(None, None, filters.Selection(["A"]), mode="dyr")


def test_batches_are_full_except_the_last_per_bucket(spark):
    df = spark.range(0, 1037).select(F.format_string("%05d", "id").alias("_id"), (F.col("id") % 3).alias("accountId"))
    out = batches.assign_batches(df, 100, batches.account_bucket(4), ["_id"])
    sizes = {}
    for r in out.groupBy("bucket", "batch").count().collect():
        sizes.setdefault(r["bucket"], {})[r["batch"]] = r["count"]
    for per_bucket in sizes.values():
        last = max(per_bucket)
        assert sorted(per_bucket) == list(range(last + 1))
        assert all(n == 100 for b, n in per_bucket.items() if b != last) and 1 <= per_bucket[last] <= 100
    with pytest.raises(ValueError):
        batches.assign_batches(df, 0, batches.account_bucket(4), ["_id"])


def test_sequences_split_a_hot_key_and_stay_exact(spark):
    # one key carries most rows, so it spans many range partitions
    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("k"),
                                     F.col("id").alias("t"), (F.col("id") * 7 % 13).alias("v"))
    prev = sequences.with_previous(df.repartition(16), ["k"], ["t"], ["v"])
    rows = {r["t"]: r["prev_v"] for r in prev.collect()}
    ordered = {}
    for r in sorted(df.collect(), key=lambda r: (r["k"], r["t"])):
        ordered.setdefault(r["k"], []).append(r)
    for group in ordered.values():
        for i, r in enumerate(group):
            assert rows[r["t"]] == (group[i - 1]["v"] if i else None)
    numbered = {r["t"]: r["n"] for r in sequences.number_within(df.repartition(16), ["k"], ["t"], "n").collect()}
    for group in ordered.values():
        assert [numbered[r["t"]] for r in group] == list(range(1, len(group) + 1))


def test_bursts_cut_at_gaps_over_the_limit(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    minutes = [0, 30, 61, 91, 200]
    rows = [(i, 1, "update", i, t0 + dt.timedelta(minutes=m), t0) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "change_id bigint, accountId bigint, op string, version bigint, "
                                     "cluster_time timestamp, ingested_at timestamp")
    from docreindex.operators.feed import bursts
    got = sorted((r["burst_start"], r["changes"], r["max_version"]) for r in bursts(df, 1800).collect())
    assert got == [(t0, 2, 1), (t0 + dt.timedelta(minutes=61), 2, 3), (t0 + dt.timedelta(minutes=200), 1, 4)]


def _payload_frame(spark, n):
    return spark.range(0, n).select(F.col("id"), F.to_json(F.struct(F.col("id").alias("accountId"),
                                                                      F.array(F.col("id")).alias("skills"))).alias("payload"))


def _failing_encoder():
    return PayloadShapeEncoder(["skills"], lambda p: p["accountId"] == 13)


def test_endpoint_encoder_round_trip():
    calls = []

    def endpoint(body: str) -> str:
        calls.append(body)
        return json.dumps([[float(len(p["skills"]))] for p in json.loads(body)["resumes"]])

    encode = json_endpoint_encoder(endpoint)
    assert encode(['{"skills": [1, 2]}', '{"skills": []}']) == [[2.0], [0.0]]
    assert json.loads(calls[0]) == {"resumes": [{"skills": [1, 2]}, {"skills": []}]}
    assert request_body(["1", "2"]) == '{"resumes":[1,2]}'


def test_snapshot_diff_kinds(spark):
    from docreindex.operators.index_checks import snapshot_diff

    schema = "id bigint, version bigint, body struct<a: bigint>"
    before = spark.createDataFrame([(1, 1, (1,)), (2, 1, (1,)), (3, 1, (1,)), (4, 1, None)], schema)
    after = spark.createDataFrame([(1, 1, (1,)), (2, 2, (1,)), (3, 1, (9,)), (4, 1, None), (5, 1, (1,))], schema)
    got = {r["id"]: r["change"] for r in snapshot_diff(before, after).collect()}
    assert got == {2: "replaced", 3: "replaced", 5: "inserted"}
    assert {r["id"]: r["change"] for r in snapshot_diff(after, before).collect()} == \
        {2: "replaced", 3: "replaced", 5: "removed"}


def test_model_reply_kinds(spark):
    # made-up model replies covering each way a reply can be unusable
    import datetime as dt

    from docreindex.operators import replies

    t0 = dt.datetime(2026, 1, 1)
    rows = [
        (1, [7, 8], 200, "[[1.0, 2.0], [3, 4]]"),
        (2, [7, 8], 200, "[[1.0, 2.0]]"),
        (3, [7], 200, "[[1.0], [2.0]]"),
        (4, [7, 8], 200, "[[1.0, 2.0], null]"),
        (5, [7], 200, "[[1.0, 2."),
        (6, [7], 200, '[["a"]]'),
        (7, [7], 429, '{"message": "slow down"}'),
        (8, [7], 200, None),
        (9, [7, 7], 200, "[[1], [2]]"),
    ]
    df = spark.createDataFrame([(r, ids, st, body, 10, t0) for r, ids, st, body in rows],
                               "reply_id bigint, request_ids array<bigint>, status int, body string, "
                               "latency_ms int, received_at timestamp")
    kinds = {r["reply_id"]: r["kind"] for r in replies.classify_replies(df).collect()}
    assert kinds == {1: "usable", 2: "short", 3: "long", 4: "malformed", 5: "malformed", 6: "malformed",
                     7: "error", 8: "malformed", 9: "usable"}
    decoded = sorted((r["reply_id"], r["pos"], r["accountId"]) for r in replies.decode_responses(df).collect())
    assert decoded == [(1, 0, 7), (1, 1, 8), (9, 0, 7), (9, 1, 7)]


def test_export_lines_are_parsed_or_quarantined(spark):
    # made-up export lines, one per kind of damage
    from docreindex.sources import export

    lines = [
        (1, '{"_id": {"$oid": "a1"}, "accountId": 5, "version": 2, "esDocument": {"accountId": 5, "state": "HIDDEN"}}'),
        (2, '﻿{"_id": {"$oid": "a2"}, "accountId": {"$numberLong": "6"}, "version": null}'),
        (3, '{"_id": {"$oid": "a3"}, "accountId": 7, "version": "3"}'),
        (4, '{"_id": {"$oid": "a4"}, "accountId": 8, "version": 1, "esDocument": {"summary": "caf\\u00e9"'),
        (5, "null"), (6, "[]"), (7, "{}"), (8, ""), (9, "   "),
        (10, '{"_id": "a10", "accountId": 9, "version": 1}'),
        (11, '{"_id": {"$oid": "a11"}, "accountId": "9", "version": 1}'),
        (12, '{"_id": {"$oid": "a1"}, "accountId": 5, "version": 9, "extra": true}'),
        (13, '{"_id": {"$oid": "a13"}, "accountId": 10, "version": 1, "esDocument": {"summary": "caf\\u00e9", "x": 1}}'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string").withColumn("file_name", F.lit("export-1.json"))
    parsed = {r["line_id"]: r for r in export.parse_export_lines(df).collect()}
    reasons = {k: r["reason"] for k, r in parsed.items()}
    assert reasons == {1: None, 2: None, 3: "bad version", 4: "not a JSON object", 5: "not a JSON object",
                       6: "not a JSON object", 7: "bad _id", 8: "empty line", 9: "empty line", 10: "bad _id",
                       11: "bad accountId", 12: None, 13: None}
    assert parsed[2]["accountId"] == 6 and parsed[2]["esDocument"] is None
    assert parsed[13]["esDocument"]["summary"] == "café"
    first = {r["_id"]: (r["line_id"], r["version"])
             for r in export.first_per_store_id(export.valid_documents(export.parse_export_lines(df))).collect()}
    assert first == {"a1": (1, 2), "a2": (2, None), "a13": (13, 1)}
