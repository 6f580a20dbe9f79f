"""Batch jobs over the change feed of the collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.jobs import common
from docreindex.operators import feed, sketches

AS_OF = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)


def _changes(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.table(spark, table_dir, "account_changes")


def latest_change_per_account(spark: SparkSession, table_dir: str) -> DataFrame:
    """The change an external-versioned index keeps for each account."""
    return feed.latest_change_per_account(_changes(spark, table_dir))


def late_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Change events that arrived more than an hour after they happened."""
    return feed.late_changes(_changes(spark, table_dir))


def version_regressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Change events whose version is below the account's previous event."""
    return feed.version_regressions(_changes(spark, table_dir))


def account_state_as_of(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each account's last change at or before the as-of instant."""
    return feed.account_state_as_of(_changes(spark, table_dir), AS_OF)


def hot_accounts_top(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten accounts with the most distinct change events."""
    return feed.hot_accounts_top(_changes(spark, table_dir), 10)


def index_lag_behind_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accounts whose feed version is ahead of the stored index."""
    return feed.index_lag(_changes(spark, table_dir), common.table(spark, table_dir, "index_docs"))


def approx_hot_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accounts with at least about 1% of the distinct change events, found with bounded memory."""
    hitters = sketches.heavy_hitters(_changes(spark, table_dir), "accountId", "change_id", 0.01, 0.005)
    return hitters.select("accountId", F.col("estimate").alias("changes_est"))


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------

_DISTINCT = "(SELECT DISTINCT ON (change_id) * FROM account_changes)"
LATEST_CHANGE_PER_ACCOUNT_SQL = f"""SELECT accountId, change_id, version, op, cluster_time FROM (
  SELECT *, row_number() OVER (PARTITION BY accountId ORDER BY version DESC, cluster_time DESC, change_id DESC) AS rn
  FROM {_DISTINCT} WHERE version IS NOT NULL) WHERE rn = 1"""
LATE_CHANGES_SQL = f"""SELECT change_id, accountId, (epoch_us(ingested_at) - epoch_us(cluster_time)) // 1000000 AS delay_seconds
FROM {_DISTINCT} WHERE epoch_us(ingested_at) - epoch_us(cluster_time) > 3600000000"""
VERSION_REGRESSIONS_SQL = f"""SELECT change_id, accountId, version, previous_version FROM (
  SELECT *, lag(version) OVER (PARTITION BY accountId ORDER BY cluster_time, change_id) AS previous_version
  FROM {_DISTINCT} WHERE version IS NOT NULL) WHERE version < previous_version"""
ACCOUNT_STATE_AS_OF_SQL = f"""SELECT accountId, change_id, op, version, op <> 'delete' AS present FROM (
  SELECT *, row_number() OVER (PARTITION BY accountId ORDER BY cluster_time DESC, change_id DESC) AS rn
  FROM {_DISTINCT} WHERE cluster_time <= TIMESTAMPTZ '2026-05-15 00:00:00+00') WHERE rn = 1"""
HOT_ACCOUNTS_TOP_SQL = f"""SELECT row_number() OVER (ORDER BY changes DESC, accountId) AS rank, accountId, changes
FROM (SELECT accountId, count(*) AS changes FROM {_DISTINCT} GROUP BY accountId)
ORDER BY changes DESC, accountId LIMIT 10"""
INDEX_LAG_BEHIND_FEED_SQL = f"""WITH f AS (
  SELECT accountId, max(version) FILTER (WHERE op <> 'delete') AS feed_version, max(cluster_time) AS last_change
  FROM {_DISTINCT} GROUP BY accountId)
SELECT f.accountId, f.feed_version, s.version AS stored_version, f.last_change
FROM f LEFT JOIN index_docs s ON f.accountId = s.id
WHERE f.feed_version IS NOT NULL AND (s.version IS NULL OR f.feed_version > s.version)"""
