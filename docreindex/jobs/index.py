"""Jobs comparing the source collection with the stored index, and document profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.jobs import common
from docreindex.operators import index_checks, sketches


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.table(spark, table_dir, "index_docs")


def stale_index_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored documents older than their account's newest valid source version."""
    return index_checks.stale_index_documents(common.accounts(spark, table_dir), _stored(spark, table_dir))


def index_orphans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored documents whose account is gone from the source."""
    return index_checks.index_orphans(common.accounts(spark, table_dir), _stored(spark, table_dir))


def missing_from_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Source accounts with no stored document."""
    return index_checks.missing_from_index(common.accounts(spark, table_dir), _stored(spark, table_dir))


def duplicate_account_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accounts stored as more than one source document."""
    return index_checks.duplicate_account_documents(common.accounts(spark, table_dir))


def account_id_mismatches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents whose outer and body account ids differ (the two write paths key on different ones)."""
    return index_checks.account_id_mismatches(common.accounts(spark, table_dir))


def upsert_version_regressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored documents an upsert would overwrite with a lower version."""
    return index_checks.upsert_version_regressions(common.accounts(spark, table_dir), _stored(spark, table_dir))


def embedding_backfill_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored documents whose vector is missing or unusable."""
    return index_checks.embedding_backfill_candidates(_stored(spark, table_dir))


def document_quality_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null and empty counts per body field, sizing the defaults the payload fills in."""
    return index_checks.document_quality_profile(common.accounts(spark, table_dir))


def skill_frequencies(spark: SparkSession, table_dir: str) -> DataFrame:
    """The twenty most common skills by accounts, ignoring case and surrounding spaces."""
    return index_checks.skill_frequencies(common.accounts(spark, table_dir), 20)


def approx_distinct_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate distinct accounts per nested state and country."""
    docs = common.accounts(spark, table_dir).select(
        F.col("esDocument.state").alias("state"), F.col("esDocument.country").alias("country"), "accountId")
    return sketches.approx_distinct(docs, ["state", "country"], "accountId", 0.01) \
        .withColumnRenamed("estimate", "accounts_est")


def approx_summary_length_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of summary lengths."""
    lengths = common.accounts(spark, table_dir).select(F.char_length("esDocument.summary").alias("n")) \
        .filter(F.col("n").isNotNull())
    return sketches.approx_quantiles(lengths, "n", [0.5, 0.9, 0.99]).withColumnRenamed("estimate", "length_est")


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------

STALE_INDEX_DOCUMENTS_SQL = """SELECT s.id, s.version AS stored_version, a.source_version FROM index_docs s
JOIN (SELECT accountId, max(version) AS source_version FROM accounts
      WHERE accountId IS NOT NULL AND version >= 0 GROUP BY accountId) a ON a.accountId = s.id
WHERE a.source_version > s.version"""
INDEX_ORPHANS_SQL = """SELECT id, version, indexed_at FROM index_docs
WHERE id NOT IN (SELECT accountId FROM accounts WHERE accountId IS NOT NULL)"""
MISSING_FROM_INDEX_SQL = """SELECT accountId, count(*) AS documents, max(version) AS max_version FROM accounts
WHERE accountId IS NOT NULL AND accountId NOT IN (SELECT id FROM index_docs) GROUP BY accountId"""
DUPLICATE_ACCOUNT_DOCUMENTS_SQL = """SELECT accountId, count(*) AS documents,
  list(version ORDER BY version NULLS FIRST) AS versions, list(_id ORDER BY _id) AS ids
FROM accounts WHERE accountId IS NOT NULL GROUP BY accountId HAVING count(*) >= 2"""
ACCOUNT_ID_MISMATCHES_SQL = """SELECT _id, accountId, esDocument.accountId AS inner_accountId FROM accounts
WHERE accountId IS DISTINCT FROM esDocument.accountId"""
UPSERT_VERSION_REGRESSIONS_SQL = """WITH incoming AS (
  SELECT accountId AS id, arg_max(version, _id) AS incoming_version, max(_id) AS _id
  FROM accounts WHERE accountId IS NOT NULL GROUP BY accountId)
SELECT s.id, s.version AS stored_version, i.incoming_version, i._id FROM index_docs s JOIN incoming i ON i.id = s.id
WHERE i.incoming_version < s.version"""
EMBEDDING_BACKFILL_CANDIDATES_SQL = """SELECT id, version, reason FROM (
  SELECT id, version, CASE WHEN body.resumeVector IS NULL OR len(body.resumeVector) = 0 THEN 'missing'
    WHEN len(body.resumeVector) <> 64
      OR len(list_filter(body.resumeVector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'invalid' END AS reason
  FROM index_docs) WHERE reason IS NOT NULL"""


def _profile_sql(field: str, empty: str) -> str:
    return (f"SELECT '{field}' AS field, count(*) FILTER (WHERE esDocument.{field} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {empty}) AS empties, count(*) AS rows FROM accounts")


DOCUMENT_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    [_profile_sql(f, f"trim(esDocument.{f}, ' ') = ''") for f in ("summary", "additionalInfo", "state", "country")]
    + [_profile_sql(f, f"len(esDocument.{f}) = 0") for f in ("allJobDescs", "allNormalizedJobTitles", "anycompany")]
    + [_profile_sql(f, "FALSE") for f in ("allAttrs", "lastModified", "jsLastAppliedDate")])
SKILL_FREQUENCIES_SQL = """WITH s AS (
  SELECT coalesce(CAST(accountId AS VARCHAR), 'doc:' || _id) AS account,
         lower(trim(unnest(esDocument.allAttrs.skills).label, ' ')) AS label FROM accounts),
c AS (SELECT label, count(DISTINCT account) AS accounts FROM s WHERE label IS NOT NULL AND label <> '' GROUP BY label)
SELECT row_number() OVER (ORDER BY accounts DESC, label) AS rank, label, accounts FROM c
ORDER BY accounts DESC, label LIMIT 20"""
