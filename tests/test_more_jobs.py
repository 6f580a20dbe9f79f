"""Heavy hitters, request bodies and export-versus-source, against plain-Python statements."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from docreindex.jobs import batches, export, feed
from tests import model
from tests.compare import normalize
from tests.test_jobs_brute_force import _valid_export_lines


@pytest.fixture(params=["sf001", "odd"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_hot_accounts(spark, table_dir):
    seen, counts = set(), Counter()
    for e in model.rows(table_dir, "account_changes"):
        if e["change_id"] not in seen:
            seen.add(e["change_id"])
            counts[e["accountId"]] += 1
    total = sum(counts.values())
    got = {r["accountId"]: r["changes_est"] for r in feed.approx_hot_accounts(spark, table_dir).collect()}
    for account, n in counts.items():
        if n >= 0.01 * total:
            assert account in got
        if n < 0.005 * total:
            assert account not in got
    for account, est in got.items():
        assert abs(est - counts[account]) <= 0.005 * total


def test_encode_requests(spark, table_dir):
    accounts = model.rows(table_dir, "accounts")
    buckets = {}
    for r in sorted(accounts, key=lambda r: r["_id"]):
        b = -1 if r["accountId"] is None else r["accountId"] % 4
        buckets.setdefault(b, []).append(r)
    expected = {}
    for b, members in buckets.items():
        for i, r in enumerate(members):
            if r["esDocument"] is None:
                continue
            ids, payloads = expected.setdefault((b, i // 100), ([], []))
            ids.append(r["esDocument"]["accountId"])
            payloads.append(model.payload(r["esDocument"]))
    got = {(r["bucket"], r["batch"]): (list(r["ids"]), json.loads(r["body"])["resumes"])
           for r in batches.encode_requests(spark, table_dir).collect()}
    assert got == {k: (ids, p) for k, (ids, p) in expected.items()}
    assert all(list(json.loads(r["body"])) == ["resumes"] for r in batches.encode_requests(spark, table_dir).collect())


def test_export_newer_than_source(spark, table_dir):
    exported = {}
    for _, account, version, _, _ in _valid_export_lines(table_dir):
        if version is not None:
            exported[account] = max(version, exported.get(account, version))
    source = {}
    for r in model.rows(table_dir, "accounts"):
        if r["accountId"] is not None and r["version"] is not None:
            source[r["accountId"]] = max(r["version"], source.get(r["accountId"], r["version"]))
    expected = {a: (v, source.get(a)) for a, v in exported.items() if source.get(a) is None or source[a] < v}
    got = {r["accountId"]: (r["export_version"], r["source_version"])
           for r in export.export_newer_than_source(spark, table_dir).collect()}
    assert got == expected


def test_embedding_retry_candidates(spark, table_dir):
    from docreindex.jobs import replies

    latest, attempts = {}, Counter()
    for reply in model.rows(table_dir, "encoder_replies"):
        for account in set(a for a in reply["request_ids"] if a is not None):
            attempts[account] += 1
            key = (reply["received_at"], reply["reply_id"])
            if account not in latest or key > latest[account][0]:
                latest[account] = (key, reply["status"])
    expected = {a: (s, k[0], attempts[a]) for a, (k, s) in latest.items() if s in (429, 500, 503)}
    got = {r["accountId"]: (r["last_status"], normalize(r["last_received_at"]), r["attempts"])
           for r in replies.embedding_retry_candidates(spark, table_dir).collect()}
    assert got == {a: (s, normalize(t), n) for a, (s, t, n) in expected.items()}
