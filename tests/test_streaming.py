"""Streaming jobs: final results, restarts and redelivery."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docreindex.jobs import stream as jobs
from docreindex.operators.merges import snapshot_view
from docreindex.streaming import feed
from tests import model
from tests.compare import multiset


def _expected_index(table_dir: str) -> dict:
    snap = model.stored_snapshot(table_dir)
    seen, best = set(), {}
    for e in model.rows(table_dir, "account_changes"):
        if e["change_id"] in seen:
            continue
        seen.add(e["change_id"])
        if e["op"] == "delete" or e["version"] is None or e["esDocument"] is None:
            continue
        key = (e["version"], e["cluster_time"], e["change_id"])
        if e["accountId"] not in best or key > best[e["accountId"]][0]:
            best[e["accountId"]] = (key, e)
    for account, (_, e) in best.items():
        if account not in snap or e["version"] > snap[account][0]:
            snap[account] = (e["version"], model.body(e["esDocument"]), None)
    return model.model_snapshot(snap)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_apply_account_changes_stream(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    got = model.snapshot_rows(jobs.apply_account_changes_stream(spark, table_dir))
    assert got == _expected_index(table_dir)


def _split_feed(table_dir: str, target, parts: int):
    """Copies of the stored feed cut into arrival-ordered files, each copy also redelivering some events."""
    table = pq.read_table(f"{table_dir}/account_changes.parquet").sort_by("ingested_at")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    folders = []
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i:
            chunk = pa.concat_tables([chunk, table.slice(bounds[i - 1], min(5, bounds[i] - bounds[i - 1]))])
        folders.append(chunk)
    return folders


def test_index_stream_survives_stop_and_restart(spark, sf001, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    stored = spark.read.parquet(f"{sf001}/index_docs.parquet")
    stream = str(tmp_path / "state")
    for i, chunk in enumerate(_split_feed(sf001, feed_dir, 3)):
        pq.write_table(chunk, feed_dir / f"part-{i}.parquet")
        feed.apply_changes_to_index(feed.read_feed(spark, str(feed_dir)), stream)
    got = model.snapshot_rows(snapshot_view(feed.current_snapshot(spark, stream, stored)))
    assert got == _expected_index(sf001)


def test_capture_survives_restart_and_redelivery(spark, sf001, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for i, chunk in enumerate(_split_feed(sf001, feed_dir, 2)):
        pq.write_table(chunk, feed_dir / f"part-{i}.parquet")
        feed.capture_changes(feed.read_feed(spark, str(feed_dir)), str(tmp_path / "events"),
                             str(tmp_path / "checkpoint"))
    events = feed.read_events(spark, str(tmp_path / "events"))
    ids = [r["change_id"] for r in events.select("change_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["change_id"] for r in model.rows(sf001, "account_changes")}


def test_hourly_counts_survive_restart(spark, sf001, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for i, chunk in enumerate(_split_feed(sf001, feed_dir, 2)):
        pq.write_table(chunk, feed_dir / f"part-{i}.parquet")
        feed.changes_per_hour(feed.read_feed(spark, str(feed_dir)), str(tmp_path / "result"),
                              str(tmp_path / "checkpoint"))
    got = {(r["window_start"], r["op"]): r["changes"] for r in spark.read.parquet(str(tmp_path / "result")).collect()}
    expected = {}
    seen = set()
    for e in model.rows(sf001, "account_changes"):
        if e["change_id"] in seen:
            continue
        seen.add(e["change_id"])
        hour = e["cluster_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        expected[(hour, e["op"])] = expected.get((hour, e["op"]), 0) + 1
    assert got == expected


def test_equal_versions_across_batches(spark, tmp_path):
    # made-up feed: id 1 gets two version-5 events in separate micro-batches; id 2 only ties the store
    import datetime as dt

    from docreindex.schema import DOCUMENT

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [(1, 4, {"accountId": 1, "summary": "stored", "resumeVector": [1.0]}, t0),
         (2, 4, {"accountId": 2, "summary": "stored", "resumeVector": None}, t0)],
        "id bigint, version bigint, body struct<accountId: bigint, summary: string, resumeVector: array<float>>, "
        "indexed_at timestamp")
    schema = (f"change_id bigint, accountId bigint, op string, version bigint, cluster_time timestamp, "
              f"ingested_at timestamp, esDocument {DOCUMENT}")

    def event(change, account, version, minutes, summary):
        doc = {"accountId": account, "summary": summary}
        at = t0 + dt.timedelta(minutes=minutes)
        return (change, account, "update", version, at, at, doc)

    feed_dir = tmp_path / "feed"
    stream = str(tmp_path / "state")
    batches = [[event(1, 1, 5, 10, "first"), event(2, 2, 4, 10, "tie")], [event(3, 1, 5, 20, "second")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(feed_dir))
        feed.apply_changes_to_index(feed.read_feed(spark, str(feed_dir)), stream)
    got = {r["id"]: (r["version"], r["body"]["summary"], r["body"]["resumeVector"])
           for r in feed.current_snapshot(spark, stream, stored).collect()}
    assert got == {1: (5, "second", None), 2: (4, "stored", None)}


@pytest.mark.parametrize("job", [jobs.change_feed_dedup, jobs.changes_per_hour_stream,
                                 jobs.debounced_reindex_triggers, jobs.apply_account_changes_stream],
                         ids=lambda j: j.__name__)
def test_job_goes_on_from_its_state_folder(spark, sf001, tmp_path, job):
    tables, state = tmp_path / "tables", str(tmp_path / "state")
    (tables / "account_changes.parquet").mkdir(parents=True)
    for name in ("index_docs", "accounts"):
        (tables / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    changes = pq.read_table(f"{sf001}/account_changes.parquet")
    half = len(changes) // 2
    pq.write_table(changes.slice(0, half), tables / "account_changes.parquet" / "part-0.parquet")
    job(spark, str(tables), state_dir=state)
    pq.write_table(changes.slice(half), tables / "account_changes.parquet" / "part-1.parquet")
    resumed = job(spark, str(tables), state_dir=state)
    assert multiset(resumed.collect()) == multiset(job(spark, sf001).collect())
