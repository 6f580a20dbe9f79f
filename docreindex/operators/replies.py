"""Replies of the model endpoint and of the bulk-write endpoint, as tables.

Model replies are JSON arrays with one vector per requested id.  A reply is
usable when its status is 200 and the body parses as an array of number
arrays, as long as the request, with no null vector or null number.
Bulk replies carry one item per action; statuses 200/201 index, 409 is a
version conflict and anything else a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docreindex.functions.columns import utc_day

USABLE, MALFORMED, SHORT, LONG, ERROR = "usable", "malformed", "short", "long", "error"
RETRYABLE = (429, 500, 503)


def parsed_vectors() -> Column:
    return F.from_json("body", "array<array<double>>")


def _well_formed(parsed: Column) -> Column:
    return parsed.isNotNull() & ~F.exists(parsed, lambda v: v.isNull() | F.exists(v, lambda x: x.isNull()))


def reply_kind(parsed: Column) -> Column:
    n = F.size("request_ids")
    return (F.when(F.col("status") != 200, F.lit(ERROR))
            .when(~_well_formed(parsed), F.lit(MALFORMED))
            .when(F.size(parsed) < n, F.lit(SHORT))
            .when(F.size(parsed) > n, F.lit(LONG))
            .otherwise(F.lit(USABLE)))


def classify_replies(replies: DataFrame) -> DataFrame:
    """Every model reply with its ``kind``: usable, malformed, short, long or error."""
    return replies.withColumn("vectors", parsed_vectors()).withColumn("kind", reply_kind(F.col("vectors")))


def decode_responses(replies: DataFrame) -> DataFrame:
    """One row per position of each usable reply: the requested id and its vector."""
    usable = classify_replies(replies).filter(F.col("kind") == USABLE)
    return usable.select("reply_id", "request_ids", "received_at", F.posexplode("vectors").alias("pos", "v")) \
        .select("reply_id", "pos", F.get("request_ids", F.col("pos")).alias("accountId"),
                F.col("v").cast("array<float>").alias("vector"), "received_at")


def unusable_replies(replies: DataFrame) -> DataFrame:
    """Replies that yield no vectors, with the reason."""
    return classify_replies(replies).filter(F.col("kind") != USABLE).select(
        "reply_id", "status", F.col("kind").alias("reason"))


def reply_health(replies: DataFrame) -> DataFrame:
    """Replies, requested ids and mean latency per status and kind."""
    return classify_replies(replies).groupBy("status", "kind").agg(
        F.count(F.lit(1)).alias("replies"), F.sum(F.size("request_ids")).cast("bigint").alias("requests"),
        F.avg("latency_ms").cast("double").alias("avg_latency_ms"))


def latest_vectors(decoded: DataFrame) -> DataFrame:
    """Per account, the vector of the latest usable reply (then larger reply, then later position)."""
    best = F.max(F.struct("received_at", "reply_id", "pos", "vector"))
    return decoded.filter(F.col("accountId").isNotNull()).groupBy("accountId").agg(best.alias("w")) \
        .select("accountId", F.col("w.vector").alias("resumeVector"))


# ---- bulk replies --------------------------------------------------------------


def item_outcome(status: Column) -> Column:
    return (F.when(status.isin(200, 201), F.lit("indexed")).when(status == 409, F.lit("conflict"))
            .otherwise(F.lit("failed")))


def bulk_items(replies: DataFrame) -> DataFrame:
    """One row per bulk item with its call, position and outcome."""
    return replies.select("call_id", "index_name", "sent_at", F.posexplode("items").alias("pos", "item")).select(
        "call_id", "index_name", "sent_at", "pos", F.col("item._id").alias("id"), F.col("item.status").alias("status"),
        F.col("item.version").alias("version"), item_outcome(F.col("item.status")).alias("outcome"))


def bulk_outcome_totals(replies: DataFrame) -> DataFrame:
    """Indexed, conflicting and failed items per index and UTC day of the call."""
    return bulk_items(replies).groupBy("index_name", utc_day(F.col("sent_at")).alias("day")).agg(
        F.count_if(F.col("outcome") == "indexed").alias("indexed"),
        F.count_if(F.col("outcome") == "conflict").alias("conflict"),
        F.count_if(F.col("outcome") == "failed").alias("failed"))


def bulk_retry_candidates(replies: DataFrame) -> DataFrame:
    """Ids whose last attempt failed with a retryable status."""
    last = F.max(F.struct("sent_at", "call_id", "pos", "status"))
    per_id = bulk_items(replies).filter(F.col("id").isNotNull()).groupBy("id").agg(
        last.alias("last"), F.count(F.lit(1)).alias("attempts"))
    return per_id.filter(F.col("last.status").isin(*RETRYABLE)).select(
        "id", F.col("last.status").alias("last_status"), F.col("last.sent_at").alias("last_sent_at"), "attempts")


def indexed_versions_from_bulk(replies: DataFrame) -> DataFrame:
    """The version each id should hold according to its successful bulk items."""
    ok = bulk_items(replies).filter(F.col("status").isin(200, 201) & F.col("id").isNotNull()
                                    & F.col("version").isNotNull())
    return ok.groupBy("id").agg(F.max(F.struct("version", "sent_at")).alias("w"),
                                F.count_distinct("call_id").alias("calls")) \
        .select("id", "w.version", F.col("w.sent_at").alias("last_sent_at"), "calls")


def embedding_retry_candidates(replies: DataFrame) -> DataFrame:
    """Accounts whose latest model call failed with a retryable status, to embed again.

    Calls are ordered by ``received_at`` then ``reply_id``; an account asked
    for twice in one call counts as one attempt of that call.
    """
    asked = replies.select("reply_id", "status", "received_at", F.explode("request_ids").alias("accountId")) \
        .filter(F.col("accountId").isNotNull()).dropDuplicates(["reply_id", "accountId"])
    last = F.max(F.struct("received_at", "reply_id", "status"))
    per_account = asked.groupBy("accountId").agg(last.alias("last"), F.count(F.lit(1)).alias("attempts"))
    return per_account.filter(F.col("last.status").isin(*RETRYABLE)).select(
        "accountId", F.col("last.status").alias("last_status"), F.col("last.received_at").alias("last_received_at"),
        "attempts")
