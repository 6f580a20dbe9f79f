"""Jobs that prepare model requests: batch numbering and request bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.functions import payload
from docreindex.functions.columns import json_text
from docreindex.jobs import common
from docreindex.operators import batches, documents

MODEL_BATCH = 100
BUCKETS = 4


def _batched(spark: SparkSession, table_dir: str) -> DataFrame:
    keys = common.accounts(spark, table_dir).select("_id", "accountId")
    return batches.assign_batches(keys, MODEL_BATCH, batches.account_bucket(BUCKETS), ["_id"])


def assign_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number each document's model batch (100 per batch, four id buckets, ordered by store id)."""
    return _batched(spark, table_dir).select("_id", "bucket", "batch")


def encode_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """One model request body per batch: the batch's payloads in order under ``resumes``."""
    doc = F.col("esDocument")
    payloads = common.accounts(spark, table_dir).select(
        "_id", F.col("esDocument.accountId").alias("request_id"),
        F.when(doc.isNotNull(), json_text(payload.resume_payload(doc))).alias("payload"))
    batched = _batched(spark, table_dir).select("_id", "bucket", "batch").join(payloads, "_id")
    return batches.encode_requests(batched, "payload", "request_id", "_id")


def request_body_sizes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Size in bytes of each model request body, to check batches against the endpoint's limit."""
    return encode_requests(spark, table_dir).select(
        "bucket", "batch", F.size("ids").alias("requests"), F.octet_length("body").cast("bigint").alias("body_bytes"))


def bulk_call_plan(spark: SparkSession, table_dir: str) -> DataFrame:
    """How each task would cut its index actions into bulk calls of at most 1,000 entries and 5 MB."""
    df = common.accounts(spark, table_dir)
    actions = df.select("_id", F.col("accountId").alias("id"), "version",
                        json_text(documents.indexed_body(df)).alias("source"))
    planned = batches.plan_bulk_calls(actions)
    return planned.select("_id", "id", "part", "call", "bytes")


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------

ASSIGN_BATCHES_SQL = """SELECT _id, bucket, (row_number() OVER (PARTITION BY bucket ORDER BY _id) - 1) // 100 AS batch
FROM (SELECT _id, CASE WHEN accountId IS NULL THEN -1 ELSE ((accountId % 4) + 4) % 4 END AS bucket FROM accounts)"""
