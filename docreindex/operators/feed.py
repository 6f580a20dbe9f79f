"""Change-feed analysis: what the collection's change stream says about each account.

Redelivered events are identical copies sharing a ``change_id``; every
operator here counts each change once.  Per-account winners use aggregates of
ordered structs (``max(struct(version, cluster_time, change_id, ...))``), which
combine map-side, so an account carrying a large share of the events does not
pin one task; ordered comparisons between consecutive events use the
range-partitioned sequence operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docreindex.operators.sequences import group_starts, with_previous

KEY = "accountId"


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (copies of a redelivered event are identical)."""
    return changes.dropDuplicates(["change_id"])


def latest_change_per_account(changes: DataFrame) -> DataFrame:
    """Per account, the event an external-versioned index keeps.

    Among events with a version: highest version, then later ``cluster_time``,
    then larger ``change_id``.
    """
    best = F.max(F.struct("version", "cluster_time", "change_id", "op"))
    return (distinct_changes(changes).filter(F.col("version").isNotNull())
            .groupBy(KEY).agg(best.alias("w"))
            .select(KEY, "w.change_id", "w.version", "w.op", "w.cluster_time"))


def late_changes(changes: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Events ingested more than ``threshold_s`` after they happened, with the delay."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("cluster_time")
    return (distinct_changes(changes).filter(delay_us > F.lit(threshold_s * 1_000_000))
            .select("change_id", KEY, F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def version_regressions(changes: DataFrame) -> DataFrame:
    """Events whose version is below the previous event's of the same account.

    Events with a version, ordered by ``cluster_time`` then ``change_id``.
    """
    versioned = distinct_changes(changes).filter(F.col("version").isNotNull()).select(
        "change_id", KEY, "version", "cluster_time")
    ordered = with_previous(versioned, [KEY], ["cluster_time", "change_id"], ["version"])
    return (ordered.filter(F.col("version") < F.col("prev_version"))
            .select("change_id", KEY, "version", F.col("prev_version").alias("previous_version")))


def account_state_as_of(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each account's last change at or before ``as_of`` (ties to the larger ``change_id``)."""
    last = F.max(F.struct("cluster_time", "change_id", "op", "version"))
    return (distinct_changes(changes).filter(F.col("cluster_time") <= F.lit(as_of))
            .groupBy(KEY).agg(last.alias("w"))
            .select(KEY, "w.change_id", "w.op", "w.version", (F.col("w.op") != "delete").alias("present")))


def hot_accounts_top(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most events, ties to the smaller id, ranked from 1."""
    counts = distinct_changes(changes).groupBy(KEY).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.desc("changes"), F.asc(KEY)).limit(k)
    # the ranking window sees only the k rows left after the top-k
    return top.select(F.row_number().over(Window.orderBy(F.desc("changes"), F.asc(KEY))).alias("rank"),
                      KEY, "changes")


def bursts(changes: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Collapse each account's edits into bursts separated by more than ``gap_s``.

    A burst is a maximal run of events (by ``cluster_time``) in which each
    follows the previous by at most the gap; one row per burst with its first
    and last time, size and highest version.
    """
    events = distinct_changes(changes).select("change_id", KEY, "version", "cluster_time")
    order = ["cluster_time", "change_id"]
    with_prev = with_previous(events, [KEY], order, ["cluster_time"])
    gap = F.unix_micros("cluster_time") - F.unix_micros("prev_cluster_time")
    starts = F.col("prev_cluster_time").isNull() | (gap > F.lit(gap_s * 1_000_000))
    labelled = group_starts(with_prev, [KEY], order, starts, "cluster_time", "burst_start")
    return labelled.groupBy(KEY, "burst_start").agg(
        F.max("cluster_time").alias("burst_end"), F.count(F.lit(1)).alias("changes"),
        F.max("version").alias("max_version"))


def index_lag(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Accounts whose feed version is ahead of the stored index (or not stored at all)."""
    per_account = distinct_changes(changes).groupBy(KEY).agg(
        F.max(F.when(F.col("op") != "delete", F.col("version"))).alias("feed_version"),
        F.max("cluster_time").alias("last_change"))
    joined = per_account.join(stored.select(F.col("id").alias(KEY), F.col("version").alias("stored_version")),
                              KEY, "left")
    return (joined.filter(F.col("feed_version").isNotNull()
                          & (F.col("stored_version").isNull() | (F.col("feed_version") > F.col("stored_version"))))
            .select(KEY, "feed_version", "stored_version", "last_change"))
