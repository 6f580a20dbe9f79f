"""Jobs that keep the stored index complete, current and free of deleted people's data."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.functions.columns import json_text
from docreindex.jobs import common
from docreindex.operators import filters, merges, upkeep
from docreindex.operators.embed import Encoder
from docreindex.plans import upkeep as plans
from docreindex.session import materialize
from docreindex.sources import drift, export

log = logging.getLogger("docreindex")


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.table(spark, table_dir, "index_docs")


def _changes(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.table(spark, table_dir, "account_changes")


def rebuild_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """A fresh index from the whole collection, reusing vectors of unchanged documents."""
    accounts = common.accounts(spark, table_dir)
    invalid = materialize(upkeep.invalid_sources(accounts), "invalid-sources")
    for row in invalid.groupBy("reason").count().collect():
        log.info("rebuild left out %d source row(s): %s", row["count"], row["reason"])
    return merges.snapshot_view(merges.write_snapshot(upkeep.rebuild_index(accounts, _stored(spark, table_dir)),
                                                      "index-rebuilt"))


def purge_deleted_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove stored documents of deleted accounts; the removed documents."""
    removed, _ = plans.purge_deleted(_stored(spark, table_dir), _changes(spark, table_dir))
    return removed.select("id", "version", "deleted_at")


def restore_index_from_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rebuild the index from the last export and the change feed, without the source database."""
    load = export.load_export(common.table(spark, table_dir, "export_lines"))
    snapshot, deleted = plans.restore(load.documents, _changes(spark, table_dir))
    log.info("restore: %d export line(s) quarantined, %d account(s) left out as deleted", load.quarantined, deleted)
    return snapshot.select("id", "version", "origin", json_text(F.col("body")).alias("body"))


def resend_failed_writes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write documents again whose last bulk write failed for a passing reason; what became of each."""
    plan, letters, _ = plans.resend_failed(common.table(spark, table_dir, "bulk_replies"),
                                           common.accounts(spark, table_dir), _stored(spark, table_dir))
    log.info("resend: %d dead letter(s) set aside", letters.count())
    return plan.select("id", "last_status", "version", "result")


def backfill(spark: SparkSession, table_dir: str, encoder_factory: Callable[[], Encoder], backoff_s: float = 1.0) -> DataFrame:
    """Embed stored documents that lack a usable vector; one row for each."""
    embedded, _ = plans.backfill_vectors(_stored(spark, table_dir), encoder_factory, backoff_s=backoff_s)
    return embedded.select("id", "version", (~F.col("embed_error")).alias("embedded"), merges.VECTOR)


def index_content_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored documents whose content differs from the source document of the same version."""
    return upkeep.content_drift(common.accounts(spark, table_dir), _stored(spark, table_dir))


def export_schema_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every field path and value type in the export, and whether the fixed schema expects it."""
    return drift.schema_drift(common.table(spark, table_dir, "export_lines"))


def entry_point_differences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents that only one of the two entry points selects for US and CA, and why."""
    return filters.entry_point_differences(
        common.accounts(spark, table_dir), common.FLAT_STATES, common.FLAT_COUNTRIES, common.STANDARD_FROM_MS,
        common.STANDARD_TO_MS, common.FLAT_FROM, common.FLAT_TO)


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------

_LAST_EVENTS = """(SELECT DISTINCT ON (accountId) accountId, op, cluster_time FROM account_changes
  ORDER BY accountId, cluster_time DESC, change_id DESC)"""
PURGE_DELETED_ACCOUNTS_SQL = f"""SELECT s.id, s.version, e.cluster_time AS deleted_at
FROM index_docs s JOIN {_LAST_EVENTS} e ON e.accountId = s.id WHERE e.op = 'delete'"""

_NEWEST_SOURCES = """(SELECT DISTINCT ON (accountId) accountId, version, _id FROM accounts
  WHERE accountId IS NOT NULL AND esDocument IS NOT NULL AND version >= 0 ORDER BY accountId, version DESC, _id)"""
RESEND_FAILED_WRITES_SQL = f"""WITH items AS (
  SELECT call_id, sent_at, unnest(range(len(items))) AS pos, unnest(items) AS it FROM bulk_replies),
last AS (SELECT DISTINCT ON (it._id) it._id AS id, it.status AS last_status FROM items WHERE it._id IS NOT NULL
  ORDER BY it._id, sent_at DESC, call_id DESC, pos DESC),
failed AS (SELECT *, coalesce(last_status IN (429, 500, 503), false) AS passing FROM last
  WHERE last_status IS NULL OR last_status NOT IN (200, 201, 409))
SELECT f.id, f.last_status, CASE WHEN passing THEN a.version END AS version,
  CASE WHEN NOT passing THEN 'dead letter' WHEN a.version IS NULL THEN 'no source'
       WHEN s.version IS NULL OR s.version < a.version THEN 'indexed' ELSE 'conflict' END AS result
FROM failed f LEFT JOIN {_NEWEST_SOURCES} a ON a.accountId = f.id LEFT JOIN index_docs s ON s.id = f.id"""

_COMPARED = ("accountId", "allAttrs", "anycompany", "additionalInfo", "country", "jsLastAppliedDate", "lastModified",
             "locale", "state", "summary")
_DIFFERING = ", ".join(f"CASE WHEN a.esDocument.{c} IS DISTINCT FROM s.body.{c} THEN '{c}' END" for c in _COMPARED)
INDEX_CONTENT_DRIFT_SQL = f"""SELECT * FROM (
  SELECT s.id, s.version, a._id, list_sort(list_filter([{_DIFFERING}], lambda x: x IS NOT NULL)) AS fields
  FROM index_docs s JOIN (SELECT DISTINCT ON (accountId, version) * FROM accounts WHERE esDocument IS NOT NULL
                          ORDER BY accountId, version, _id) a ON a.accountId = s.id AND a.version = s.version)
WHERE len(fields) > 0"""

ENTRY_POINT_DIFFERENCES_SQL = """WITH c AS (SELECT _id, accountId,
  coalesce(esDocument.state IN ('PUBLISHED', 'SEARCHABLE'), false) AS s1,
  coalesce(esDocument.country IN ('US', 'CA'), false) AS c1,
  coalesce((esDocument.lastModified >= 1609459200000 OR esDocument.jsLastAppliedDate >= 1609459200000)
    AND (esDocument.lastModified < 1704067200000 OR esDocument.jsLastAppliedDate < 1704067200000), false) AS d1,
  coalesce(state IN ('PUBLISHED', 'SEARCHABLE'), false) AS s2, coalesce(country IN ('US', 'CA'), false) AS c2,
  coalesce(lastModifiedDate BETWEEN '2021-01-01 00:00:00+00' AND '2023-12-31 23:59:59+00', false) AS d2 FROM accounts)
SELECT _id, accountId, CASE WHEN s1 AND c1 AND d1 THEN 'first' ELSE 'second' END AS selected_by,
  s1 <> s2 AS state_differs, c1 <> c2 AS country_differs, d1 <> d2 AS date_differs
FROM c WHERE (s1 AND c1 AND d1) <> (s2 AND c2 AND d2)"""
