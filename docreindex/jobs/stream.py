"""Streaming jobs over the change feed; each runs the stream to the end of the feed.

Each job returns the final result read back from what its stream wrote.  With
a ``state_dir`` the stream keeps its progress and output there, so the next
call reads only what the feed has gained since; without one it starts afresh in
the shared folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from docreindex.jobs import common
from docreindex.operators import feed as feed_ops
from docreindex.operators.merges import snapshot_view, write_snapshot
from docreindex.session import new_table_path
from docreindex.streaming import feed

log = logging.getLogger("docreindex")


def _feed(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed.read_feed(spark, table_dir, "account_changes.parquet")


def _state_partitions(spark: SparkSession) -> int:
    """Spread stream state over as many partitions as the cluster runs tasks at once."""
    return spark.sparkContext.defaultParallelism


def _folder(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return f"{state_dir.rstrip('/')}/{name}" if state_dir else new_table_path(spark, name)


def _captured(spark: SparkSession, table_dir: str, state_dir: str | None) -> DataFrame:
    root = _folder(spark, "feed-capture", state_dir)
    feed.capture_changes(_feed(spark, table_dir), f"{root}/events", f"{root}/checkpoint", _state_partitions(spark))
    return feed.read_events(spark, f"{root}/events")


def change_feed_dedup(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """The feed read as a stream, each change once."""
    return _captured(spark, table_dir, state_dir).select(
        "change_id", "accountId", "op", "version", "cluster_time", "ingested_at")


def changes_per_hour_stream(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct change events per UTC hour and operation, as a streaming aggregate."""
    root = _folder(spark, "changes-per-hour", state_dir)
    feed.changes_per_hour(_feed(spark, table_dir), f"{root}/result", f"{root}/checkpoint", _state_partitions(spark))
    return spark.read.parquet(f"{root}/result").select("window_start", "op", "changes")


def debounced_reindex_triggers(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """One reindex trigger per burst of edits (gaps of at most 30 minutes) to an account."""
    events = _captured(spark, table_dir, state_dir)
    return feed_ops.bursts(events, 1800).select("accountId", "burst_start", "burst_end", "changes", "max_version")


def apply_account_changes_stream(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored index kept current from the feed; the final snapshot."""
    stored = common.table(spark, table_dir, "index_docs")
    root = _folder(spark, "index-stream", state_dir)
    feed.apply_changes_to_index(_feed(spark, table_dir), root, _state_partitions(spark))
    log.info("index stream ignored %d delete event(s)", feed.ignored_deletes(spark, root))
    return snapshot_view(write_snapshot(feed.current_snapshot(spark, root, stored)))


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------

_DISTINCT = "(SELECT DISTINCT ON (change_id) * FROM account_changes)"
CHANGE_FEED_DEDUP_SQL = f"SELECT change_id, accountId, op, version, cluster_time, ingested_at FROM {_DISTINCT}"
CHANGES_PER_HOUR_STREAM_SQL = f"""SELECT to_timestamp((epoch_us(cluster_time) // 3600000000) * 3600) AS window_start,
  op, count(*) AS changes FROM {_DISTINCT} GROUP BY ALL"""
DEBOUNCED_REINDEX_TRIGGERS_SQL = f"""WITH e AS (
  SELECT accountId, change_id, version, cluster_time,
    CASE WHEN lag(cluster_time) OVER w IS NULL
           OR epoch_us(cluster_time) - epoch_us(lag(cluster_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM {_DISTINCT} WINDOW w AS (PARTITION BY accountId ORDER BY cluster_time, change_id)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY accountId ORDER BY cluster_time, change_id) AS burst FROM e)
SELECT accountId, min(cluster_time) AS burst_start, max(cluster_time) AS burst_end, count(*) AS changes,
       max(version) AS max_version FROM g GROUP BY accountId, burst"""
