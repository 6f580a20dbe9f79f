"""Upkeep of the stored index: rebuild, restore, purge, resend and content checks.

Every operator picks its winning rows on keys alone and brings the document
bodies back with one join, so bodies never pass through an aggregate.  An
index snapshot has the layout of :mod:`docreindex.operators.merges`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docreindex.functions.columns import conform
from docreindex.operators import outcomes
from docreindex.operators.documents import indexed_body
from docreindex.operators.merges import VECTOR
from docreindex.operators.replies import RETRYABLE
from docreindex.schema import UNINDEXED_FIELDS

MISSING_DOCUMENT = "missing document"
DEAD_LETTER, NO_SOURCE = "dead letter", "no source"
EXPORT, FEED = "export", "feed"


def _now(now: dt.datetime | None) -> Column:
    return F.lit(now or dt.datetime.now(dt.timezone.utc))


# ---- choosing source documents ---------------------------------------------------


def invalid_sources(accounts: DataFrame) -> DataFrame:
    """Source rows that cannot be indexed: ``(_id, id, version, reason)``."""
    reason = (F.when(F.col("accountId").isNull(), F.lit(outcomes.MISSING_ID))
              .when(F.col("version").isNull() | (F.col("version") < 0), F.lit(outcomes.INVALID_VERSION))
              .when(F.col("esDocument").isNull(), F.lit(MISSING_DOCUMENT)))
    return accounts.select("_id", F.col("accountId").alias("id"), "version", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def source_winners(accounts: DataFrame) -> DataFrame:
    """Per account ``(id, version, _id)`` of its newest valid document, ties to the smaller ``_id``."""
    keys = accounts.filter(F.col("esDocument").isNotNull()).select("_id", F.col("accountId").alias("id"), "version")
    return outcomes.batch_winners(keys).select("id", F.col("win_version").alias("version"),
                                               F.col("win_key").alias("_id"))


def with_bodies(winners: DataFrame, accounts: DataFrame) -> DataFrame:
    """``winners`` plus the indexed form of each row's document as ``body``."""
    return winners.join(accounts.select("_id", indexed_body(accounts).alias("body")), "_id")


def rebuild_index(accounts: DataFrame, stored: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """A fresh snapshot from every account's newest valid document.

    The only thing taken over from ``stored`` is a vector whose document has
    the same id and version; stored documents without a source are left behind.
    """
    vectors = stored.select("id", "version", F.col("body")[VECTOR].alias("vector"))
    fresh = with_bodies(source_winners(accounts), accounts).join(vectors, ["id", "version"], "left")
    return fresh.select("id", "version", F.col("body").withField(VECTOR, F.col("vector")).alias("body"),
                        _now(now).alias("indexed_at"))


# ---- deleted accounts --------------------------------------------------------------


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """``(id, deleted_at)`` of accounts whose last event is a delete, whatever its version or arrival.

    Redelivered events are equal in every column, so the maximum needs no de-duplication.
    """
    last = F.max(F.struct("cluster_time", "change_id", "op"))
    return (changes.groupBy(F.col("accountId").alias("id")).agg(last.alias("last"))
            .filter(F.col("last.op") == "delete").select("id", F.col("last.cluster_time").alias("deleted_at")))


def purgeable_documents(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored documents of deleted accounts: ``(id, version, deleted_at)``."""
    return stored.select("id", "version").join(deleted_accounts(changes), "id")


# ---- restore from an export and the feed -------------------------------------------


def restore_candidates(exported: DataFrame, changes: DataFrame) -> DataFrame:
    """Per account the newest document's keys: ``(id, version, origin, _id, change_id)``.

    The highest version wins; ties go to an event before an exported document,
    to the later event and to the smaller store id.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("accountId").isNotNull() & (F.col("version") >= 0) & F.col("esDocument").isNotNull())

    from_export = usable(exported).groupBy("accountId").agg(
        F.min(F.struct((-F.col("version")).alias("neg"), "_id")).alias("w"))
    from_export = from_export.select("accountId", F.struct(
        (-F.col("w.neg")).alias("version"), F.lit(False).alias("event"), F.lit(None).cast("timestamp").alias("at"),
        F.lit(None).cast("bigint").alias("change_id"), F.col("w._id").alias("_id")).alias("c"))
    from_feed = usable(changes).filter(F.col("op") != "delete").select("accountId", F.struct(
        "version", F.lit(True).alias("event"), F.col("cluster_time").alias("at"), "change_id",
        F.lit(None).cast("string").alias("_id")).alias("c"))
    best = from_feed.unionByName(from_export).groupBy("accountId").agg(F.max("c").alias("w"))
    return best.select(F.col("accountId").alias("id"), "w.version",
                       F.when(F.col("w.event"), F.lit(FEED)).otherwise(F.lit(EXPORT)).alias("origin"),
                       "w._id", "w.change_id")


def restored_documents(kept: DataFrame, exported: DataFrame, changes: DataFrame,
                       now: dt.datetime | None = None) -> DataFrame:
    """The documents that ``kept`` candidates name: ``(id, version, origin, body, indexed_at)``."""
    from_export = kept.filter(F.col("origin") == EXPORT).select("id", "version", "origin", "_id").join(
        exported.select("_id", indexed_body(exported).alias("body")), "_id").drop("_id")
    from_feed = kept.filter(F.col("origin") == FEED).select("id", "version", "origin", "change_id").join(
        changes.select("change_id", indexed_body(changes).alias("body")), "change_id") \
        .dropDuplicates(["change_id"]).drop("change_id")
    return from_export.unionByName(from_feed).withColumn("indexed_at", _now(now))


# ---- failed bulk writes --------------------------------------------------------------


def last_failures(replies: DataFrame) -> DataFrame:
    """Documents whose last bulk attempt failed: ``(id, last_status, error_type, reason)``.

    Attempts are ordered by time, call and position; a missing status is a failure.
    """
    items = replies.select("sent_at", "call_id", F.posexplode("items").alias("pos", "item"))
    last = F.max(F.struct("sent_at", "call_id", "pos", F.col("item.status").alias("status"),
                          F.col("item.error_type").alias("error_type"), F.col("item.reason").alias("reason")))
    per_id = items.filter(F.col("item._id").isNotNull()).groupBy(F.col("item._id").alias("id")).agg(last.alias("last"))
    fine = F.coalesce(F.col("last.status").isin(200, 201, 409), F.lit(False))
    return per_id.filter(~fine).select("id", F.col("last.status").alias("last_status"), "last.error_type",
                                       "last.reason")


def resend_plan(failures: DataFrame, accounts: DataFrame, stored: DataFrame) -> DataFrame:
    """What becomes of each failed document: ``(id, last_status, version, result, _id)``.

    A lasting failure is a ``dead letter``.  The others are written at their
    newest valid source version: ``indexed``, ``conflict`` when the stored
    version is not lower, or ``no source``.
    """
    passing = F.coalesce(F.col("last_status").isin(*RETRYABLE), F.lit(False))
    source = source_winners(accounts).withColumnRenamed("version", "source_version")
    current = stored.select("id", F.col("version").alias("stored_version"))
    joined = failures.select("id", "last_status").join(source, "id", "left").join(current, "id", "left")
    newer = F.col("stored_version").isNull() | (F.col("stored_version") < F.col("source_version"))
    result = (F.when(~passing, F.lit(DEAD_LETTER)).when(F.col("source_version").isNull(), F.lit(NO_SOURCE))
              .when(newer, F.lit(outcomes.INDEXED)).otherwise(F.lit(outcomes.CONFLICT)))
    return joined.select("id", "last_status", F.when(passing, F.col("source_version")).alias("version"),
                         result.alias("result"), "_id")


# ---- content check --------------------------------------------------------------------


def content_drift(accounts: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored documents that differ from the source document of the same id and version.

    ``fields`` lists the differing body fields in order.  Values are equal only
    if they agree throughout; a null equals a null and nothing else.
    """
    body = stored.schema["body"].dataType
    source = accounts.schema["esDocument"].dataType
    kept = [f.name for f in source.fields if f.name not in UNINDEXED_FIELDS]
    keys = accounts.filter(F.col("esDocument").isNotNull()).select("_id", F.col("accountId").alias("id"), "version")
    matched = keys.join(stored.select("id", "version"), ["id", "version"], "left_semi") \
        .groupBy("id", "version").agg(F.min("_id").alias("_id"))
    pairs = matched.join(accounts.select("_id", F.col("esDocument").alias("source")), "_id") \
        .join(stored.select("id", "body"), "id")
    held = {f.name: f.dataType for f in body.fields}

    def differs(name: str) -> Column:
        wanted = source[name].dataType
        value = conform(F.col("body")[name], held[name], wanted) if name in held else F.lit(None).cast(wanted)
        return F.when(~F.col("source")[name].eqNullSafe(value), F.lit(name))

    fields = F.array_compact(F.array(*[differs(n) for n in sorted(kept)]))
    return pairs.select("id", "version", "_id", fields.alias("fields")).filter(F.size("fields") > 0)
