"""Jobs without SQL that states the result, checked against the plain-Python model at sf0.01 and on the odd tables."""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docreindex.jobs import documents, export, index, replies, writes
from docreindex.operators import merges
from tests import model

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def table_dir(request):
    return request.getfixturevalue(request.param)


def _by_id(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_drop_unindexed_fields(spark, table_dir):
    got = {k: json.loads(v) if v else None for k, v in _by_id(documents.drop_unindexed_fields(spark, table_dir),
                                                              "_id", "body").items()}
    assert got == {r["_id"]: model.body(r["esDocument"]) for r in model.rows(table_dir, "accounts")}


def test_index_actions_and_envelope(spark, table_dir):
    accounts = model.rows(table_dir, "accounts")
    expected = Counter((r["accountId"], r["version"], json.dumps(model.body(r["esDocument"]), sort_keys=True))
                      for r in accounts)
    actions = documents.index_actions(spark, table_dir).collect()
    assert {(a["_index"], a["version_type"]) for a in actions} == {("resumes-v8", "external")}
    got = Counter((a["_id"], a["version"], json.dumps(model.parse(a["_source"]), sort_keys=True)) for a in actions)
    assert got == expected
    env = documents.upsert_envelope(spark, table_dir).collect()
    assert Counter((e["accountId"], e["version"], json.dumps(model.parse(e["doc"]), sort_keys=True))
                  for e in env) == expected
    connector = writes.sink_connector(spark, table_dir).collect()
    assert Counter((e["accountId"], e["version"], json.dumps(model.parse(e["doc"]), sort_keys=True))
                  for e in connector) == expected


def test_flatten_document(spark, table_dir):
    got = sorted(json.dumps({**r.asDict(), "allAttrs": json.loads(r["allAttrs"]) if r["allAttrs"] else None},
                            sort_keys=True) for r in documents.flatten_document(spark, table_dir).collect())
    expected = []
    for r in model.rows(table_dir, "accounts"):
        doc = r["esDocument"] or {}
        row = {"version": r["version"]}
        for f in ("accountId", "state", "country", "lastModified", "jsLastAppliedDate", "summary", "additionalInfo",
                  "allJobDescs", "allNormalizedJobTitles", "anycompany", "allAttrs", "locale"):
            row[f] = doc.get(f)
        expected.append(json.dumps(row, sort_keys=True))
    assert got == sorted(expected)


@pytest.mark.parametrize("job,build", [(documents.resume_payload, model.payload),
                                       (documents.resume_payload_structured, model.payload_structured)])
def test_payloads(spark, table_dir, job, build):
    got = {k: json.loads(v) for k, v in _by_id(job(spark, table_dir), "_id", "payload").items()}
    expected = {r["_id"]: build(r["esDocument"]) for r in model.rows(table_dir, "accounts") if r["esDocument"]}
    assert got == expected


def test_merge_versioned(spark, table_dir):
    expected = model.merge_versioned(model.stored_snapshot(table_dir), model.account_actions(table_dir))
    assert model.snapshot_rows(writes.merge_versioned(spark, table_dir)) == model.model_snapshot(expected)


def test_merge_upsert(spark, table_dir):
    expected = model.merge_upsert(model.stored_snapshot(table_dir), model.account_actions(table_dir))
    assert model.snapshot_rows(writes.merge_upsert(spark, table_dir)) == model.model_snapshot(expected)


def _flat_selected(r) -> bool:
    import datetime as dt
    lo = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2023, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    ts = r["lastModifiedDate"]
    return (r["state"] in ("PUBLISHED", "SEARCHABLE") and r["country"] in ("US", "CA")
            and ts is not None and lo <= ts <= hi)


def test_reindex_upsert(spark, table_dir):
    expected = model.merge_upsert(model.stored_snapshot(table_dir), model.account_actions(table_dir, _flat_selected))
    assert model.snapshot_rows(writes.reindex_upsert(spark, table_dir)) == model.model_snapshot(expected)


def test_reindex_upsert_with_embedding(spark, table_dir):
    actions = model.account_actions(table_dir, _flat_selected)
    winners = model.upsert_winners(actions)
    vectors, errors = {}, {}
    for i, a in winners.items():
        p = model.payload_structured(a["body"])
        account = p["accountId"]
        errors[i] = account is not None and account % 97 == 0
        vectors[i] = None if errors[i] else [float(len(p["experiences"])), float(len(p["skills"])),
                                              float(len(p["educations"]))]
    snap = model.merge_upsert(model.stored_snapshot(table_dir), actions, vectors)
    got = {r["id"]: (r["version"], r["embed_error"], model.rounded(r["vector"]))
           for r in writes.reindex_upsert_with_embedding(spark, table_dir).collect()}
    assert got == {i: (snap[i][0], errors[i], model.rounded(snap[i][2])) for i in winners}


def test_strict_writes_abort_or_write(spark, table_dir):
    actions = [{"_id": r["_id"], "id": (r["esDocument"] or {}).get("accountId"), "version": r["version"]}
               for r in model.rows(table_dir, "accounts")]
    stored = {k: v[0] for k, v in model.stored_snapshot(table_dir).items()}
    all_indexed = all(o == "indexed" for o, _ in model.classify(actions, stored).values())
    if all_indexed:
        assert writes.merge_strict(spark, table_dir).count() > 0
    else:
        with pytest.raises(merges.StrictWriteAborted):
            writes.merge_strict(spark, table_dir)
        with pytest.raises(merges.StrictWriteAborted):
            writes.reindex_fragile(spark, table_dir)


def _shape(doc, sections):
    p = model.payload(doc)
    return [float(len(p[s])) for s in sections]


def test_embed_strict(spark, table_dir):
    got = {k: model.rounded(v) for k, v in _by_id(writes.embed_strict(spark, table_dir), "_id", "resumeVector").items()}
    expected = {r["_id"]: model.rounded(_shape(r["esDocument"], writes.FULL_SHAPE))
                for r in model.rows(table_dir, "accounts") if r["esDocument"]}
    assert got == expected


def test_embed_lenient(spark, table_dir):
    got = {r["_id"]: (model.rounded(r["resumeVector"]), r["embed_error"])
           for r in writes.embed_lenient(spark, table_dir).collect()}
    expected = {}
    for r in model.rows(table_dir, "accounts"):
        doc = r["esDocument"]
        if doc is None:
            continue
        account = doc.get("accountId")
        failed = account is None or account % 97 == 0
        expected[r["_id"]] = (None if failed else model.rounded(_shape(doc, writes.SKILLS_EDUCATIONS)), failed)
    assert got == expected


def test_reindex_with_embedding(spark, table_dir):
    got = {r["_id"]: (r["outcome"], model.rounded(r["vector"]))
           for r in writes.reindex_with_embedding(spark, table_dir).collect()}
    picked = [r for r in model.rows(table_dir, "accounts") if model.selected(r["esDocument"], **model.STANDARD)]
    actions = [{"_id": r["_id"], "id": r["accountId"], "version": r["version"]} for r in picked]
    stored = {k: v[0] for k, v in model.stored_snapshot(table_dir).items()}
    outcome = model.classify(actions, stored)
    assert got == {r["_id"]: (outcome[r["_id"]][0], model.rounded(_shape(r["esDocument"], writes.FULL_SHAPE)))
                   for r in picked}


def _usable(reply):
    if reply["status"] != 200 or reply["body"] is None:
        return None
    try:
        vectors = json.loads(reply["body"])
    except ValueError:
        return None
    if not isinstance(vectors, list) or len(vectors) != len(reply["request_ids"]):
        return None
    for v in vectors:
        if not isinstance(v, list) or any(isinstance(x, bool) or not isinstance(x, (int, float)) for x in v):
            return None
    return vectors


def test_decode_and_attach(spark, table_dir):
    decoded = {}
    latest = {}
    for reply in model.rows(table_dir, "encoder_replies"):
        vectors = _usable(reply)
        if vectors is None:
            continue
        for pos, (account, vec) in enumerate(zip(reply["request_ids"], vectors)):
            decoded[(reply["reply_id"], pos)] = (account, model.rounded(vec))
            key = (reply["received_at"], reply["reply_id"], pos)
            if account is not None and (account not in latest or key > latest[account][0]):
                latest[account] = (key, model.rounded(vec))
    got = {(r["reply_id"], r["pos"]): (r["accountId"], model.rounded(r["vector"]))
           for r in replies.decode_responses(spark, table_dir).collect()}
    assert got == decoded
    attached = {k: model.rounded(v) for k, v in _by_id(replies.attach_vector(spark, table_dir), "_id",
                                                       "resumeVector").items()}
    assert attached == {r["_id"]: latest.get(r["accountId"], (None, None))[1]
                        for r in model.rows(table_dir, "accounts")}


def test_encoder_reply_health(spark, table_dir):
    expected = {}
    for reply in model.rows(table_dir, "encoder_replies"):
        n = len(reply["request_ids"])
        if reply["status"] != 200:
            kind = "error"
        else:
            try:
                vectors = json.loads(reply["body"]) if reply["body"] is not None else None
            except ValueError:
                vectors = None
            ok = isinstance(vectors, list) and all(
                isinstance(v, list) and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in v)
                for v in vectors)
            kind = "malformed" if not ok else "short" if len(vectors) < n else "long" if len(vectors) > n else "usable"
        agg = expected.setdefault((reply["status"], kind), [0, 0, 0])
        agg[0] += 1
        agg[1] += n
        agg[2] += reply["latency_ms"]
    got = {(r["status"], r["kind"]): (r["replies"], r["requests"], round(r["avg_latency_ms"], 6))
           for r in replies.encoder_reply_health(spark, table_dir).collect()}
    assert got == {k: (a, b, round(c / a, 6)) for k, (a, b, c) in expected.items()}


def test_approximate_summaries(spark, table_dir):
    accounts = model.rows(table_dir, "accounts")
    exact = {}
    for r in accounts:
        doc = r["esDocument"] or {}
        if r["accountId"] is not None or True:
            exact.setdefault((doc.get("state"), doc.get("country")), set())
            if r["accountId"] is not None:
                exact[(doc.get("state"), doc.get("country"))].add(r["accountId"])
    got = {(r["state"], r["country"]): r["accounts_est"] for r in index.approx_distinct_accounts(spark, table_dir).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids) + 1e-9
    lengths = sorted(len(r["esDocument"]["summary"]) for r in accounts
                     if r["esDocument"] and r["esDocument"]["summary"] is not None)
    for row in index.approx_summary_length_quantiles(spark, table_dir).collect():
        target = row["p"] * len(lengths)
        ranks = [i for i, v in enumerate(lengths, 1) if v == row["length_est"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(lengths) + 1


def _fit(value, dtype: pa.DataType):
    """A JSON value under the document schema; whatever is of another JSON type becomes null."""
    if pa.types.is_struct(dtype):
        return {f.name: _fit(value.get(f.name), f.type) for f in dtype.fields} if isinstance(value, dict) else None
    if pa.types.is_list(dtype):
        return [_fit(v, dtype.value_type) for v in value] if isinstance(value, list) else None
    wanted = bool if pa.types.is_boolean(dtype) else int if pa.types.is_integer(dtype) else str
    return value if type(value) is wanted else None


def _valid_export_lines(table_dir: str):
    """``(line_id, accountId, version, body, store id)`` of every export line that fits the schema."""
    document = pq.read_schema(f"{table_dir}/accounts.parquet").field("esDocument").type
    out = []
    for r in model.rows(table_dir, "export_lines"):
        line = r["line"][1:] if r["line"].startswith("\ufeff") else r["line"]
        try:
            o = json.loads(line)
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        oid = o.get("_id")
        if not (isinstance(oid, dict) and isinstance(oid.get("$oid"), str)):
            continue
        a = o.get("accountId")
        if isinstance(a, int) and not isinstance(a, bool):
            account = a
        elif isinstance(a, dict) and isinstance(a.get("$numberLong"), str) and a["$numberLong"].lstrip("-").isdigit():
            account = int(a["$numberLong"])
        else:
            continue
        v = o.get("version")
        if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
            continue
        out.append((r["line_id"], account, v, _fit(o.get("esDocument"), document), oid["$oid"]))
    return out


def test_export_loader(spark, table_dir):
    best = {}
    for line_id, account, v, inner, key in _valid_export_lines(table_dir):
        if key not in best or line_id < best[key][0]:
            best[key] = (line_id, account, v, inner)
    got = {r["_id"]: (r["line_id"], r["accountId"], r["version"],
                      json.loads(r["esDocument"]) if r["esDocument"] else None)
           for r in export.load_account_export(spark, table_dir).collect()}
    assert got == best


def test_backfill_reasons_are_consistent(spark, table_dir):
    got = _by_id(index.embedding_backfill_candidates(spark, table_dir), "id", "reason")
    for r in model.rows(table_dir, "index_docs"):
        vec = r["body"]["resumeVector"]
        if not vec:
            assert got[r["id"]] == "missing"
        elif len(vec) != 64 or not all(model.finite(x) for x in vec):
            assert got[r["id"]] == "invalid"
        else:
            assert r["id"] not in got
    assert not math.isnan(0.0)


def test_index_snapshot_diff(spark, table_dir):
    stored = model.stored_snapshot(table_dir)
    picked = [r for r in model.rows(table_dir, "accounts") if model.selected(r["esDocument"], **model.STANDARD)]
    actions = [{"_id": r["_id"], "id": r["accountId"], "version": r["version"], "body": model.body(r["esDocument"])}
               for r in picked]
    outcome = model.classify(actions, {k: v[0] for k, v in stored.items()})
    expected = {}
    for a in actions:
        if outcome[a["_id"]][0] == "indexed":
            old = stored.get(a["id"])
            expected[a["id"]] = ("replaced" if old else "inserted", old[0] if old else None, a["version"])
    got = {r["id"]: (r["change"], r["old_version"], r["new_version"])
           for r in writes.index_snapshot_diff(spark, table_dir).collect()}
    assert got == expected
