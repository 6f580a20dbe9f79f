"""Jobs over the replies of the model and bulk-write endpoints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from docreindex.jobs import common
from docreindex.operators import replies

log = logging.getLogger("docreindex")


def _encoder_replies(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.table(spark, table_dir, "encoder_replies")


def _bulk(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.table(spark, table_dir, "bulk_replies")


def decode_responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vectors of usable model replies, paired with the requested ids by position."""
    raw = _encoder_replies(spark, table_dir)
    for row in replies.unusable_replies(raw).groupBy("reason").count().collect():
        log.info("unusable model replies (%s): %d", row["reason"], row["count"])
    return replies.decode_responses(raw).drop("received_at")


def encoder_reply_health(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model replies per status and kind (usable, malformed, short, long, error)."""
    return replies.reply_health(_encoder_replies(spark, table_dir))


def attach_vector(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each account document's vector from the latest usable model reply (null when none)."""
    vectors = replies.latest_vectors(replies.decode_responses(_encoder_replies(spark, table_dir)))
    docs = common.accounts(spark, table_dir).select("_id", "accountId")
    return docs.join(vectors, "accountId", "left").select("_id", "resumeVector")


def bulk_reply_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """One outcome per item of every bulk reply."""
    return replies.bulk_items(_bulk(spark, table_dir)).select("call_id", "pos", "id", "status", "outcome")


def bulk_outcome_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Indexed, conflicting and failed bulk items per index and UTC day."""
    return replies.bulk_outcome_totals(_bulk(spark, table_dir))


def bulk_retry_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids whose last bulk attempt failed with a retryable status."""
    return replies.bulk_retry_candidates(_bulk(spark, table_dir))


def indexed_versions_from_bulk(spark: SparkSession, table_dir: str) -> DataFrame:
    """The version each id should hold according to its successful bulk items."""
    return replies.indexed_versions_from_bulk(_bulk(spark, table_dir))


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------

_ITEMS = """(SELECT call_id, index_name, sent_at, unnest(range(len(items))) AS pos, unnest(items) AS it
   FROM bulk_replies)"""
_OUTCOME = "CASE WHEN it.status IN (200, 201) THEN 'indexed' WHEN it.status = 409 THEN 'conflict' ELSE 'failed' END"
BULK_REPLY_OUTCOMES_SQL = f"SELECT call_id, pos, it._id AS id, it.status AS status, {_OUTCOME} AS outcome FROM {_ITEMS}"
BULK_OUTCOME_TOTALS_SQL = f"""SELECT index_name, (to_timestamp(epoch_us(sent_at) // 86400000000 * 86400))::DATE AS day,
  count(*) FILTER (WHERE {_OUTCOME} = 'indexed') AS indexed, count(*) FILTER (WHERE {_OUTCOME} = 'conflict') AS conflict,
  count(*) FILTER (WHERE {_OUTCOME} = 'failed') AS failed FROM {_ITEMS} GROUP BY ALL"""
BULK_RETRY_CANDIDATES_SQL = f"""SELECT id, last_status, last_sent_at, attempts FROM (
  SELECT it._id AS id, it.status AS last_status, sent_at AS last_sent_at,
         count(*) OVER (PARTITION BY it._id) AS attempts,
         row_number() OVER (PARTITION BY it._id ORDER BY sent_at DESC, call_id DESC, pos DESC) AS rn
  FROM {_ITEMS} WHERE it._id IS NOT NULL) WHERE rn = 1 AND last_status IN (429, 500, 503)"""
INDEXED_VERSIONS_FROM_BULK_SQL = f"""WITH ok AS (SELECT call_id, sent_at, it._id AS id, it.version AS version FROM {_ITEMS}
  WHERE it.status IN (200, 201) AND it._id IS NOT NULL AND it.version IS NOT NULL),
top AS (SELECT id, max(version) AS version, count(DISTINCT call_id) AS calls FROM ok GROUP BY id)
SELECT t.id, t.version, max(o.sent_at) AS last_sent_at, t.calls
FROM top t JOIN ok o ON o.id = t.id AND o.version = t.version GROUP BY t.id, t.version, t.calls"""


def embedding_retry_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accounts whose latest model call failed with a retryable status (429, 500, 503)."""
    return replies.embedding_retry_candidates(_encoder_replies(spark, table_dir))
