"""Write jobs: outcomes, merges, reindex runs, embedding and sinks.

A strict write that would not be complete raises and writes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docreindex.functions import payload
from docreindex.functions.columns import json_text
from docreindex.functions.encoders import PayloadShapeEncoder, account_divisible_by
from docreindex.jobs import common
from docreindex.operators import documents, index_checks, merges, outcomes, sinks
from docreindex.operators.embed import Encoder
from docreindex.operators.embed import embed_lenient as embed_lenient_op
from docreindex.operators.embed import embed_strict as embed_strict_op
from docreindex.plans import reindex as plans
from docreindex.session import materialize, new_table_path

log = logging.getLogger("docreindex")


def _doc():
    return F.col("esDocument")

# Sections the shape encoder describes, in vector order.
FULL_SHAPE = ("experiences", "skills", "educations", "occupationNames", "certificationsTitles", "summary")
SKILLS_EDUCATIONS = ("skills", "educations")
STRUCTURED_SHAPE = ("experiences", "skills", "educations")


def _structured_shape_encoder() -> PayloadShapeEncoder:
    """Shape encoder over the structured payload; payloads of accounts divisible by 97 fail."""
    return PayloadShapeEncoder(STRUCTURED_SHAPE, account_divisible_by(97, null_fails=False))


def _skills_educations_encoder() -> PayloadShapeEncoder:
    """Shape encoder over skills and educations; payloads without an account or divisible by 97 fail."""
    return PayloadShapeEncoder(SKILLS_EDUCATIONS, account_divisible_by(97, null_fails=True))


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    return common.table(spark, table_dir, "index_docs")


def _all_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    return plans.versioned_actions(common.accounts(spark, table_dir))


def _labelled(spark: SparkSession, table_dir: str) -> DataFrame:
    return outcomes.classify_outcomes(_all_actions(spark, table_dir),
                                      _stored(spark, table_dir).select("id", "version"))


def classify_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's versioned write outcome against the stored index, with its reason."""
    return _labelled(spark, table_dir).select("_id", "id", "version", "outcome", "reason")


def outcome_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Totals of a versioned write of every document."""
    return outcomes.outcome_counts(_labelled(spark, table_dir))


def rejected_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents a versioned write of every document would reject, with the reason."""
    return outcomes.rejected_documents(_labelled(spark, table_dir)).select(
        "_id", "id", "version", "outcome", "reason")


def merge_versioned(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply every account document as a versioned action; the next snapshot, written anew."""
    _, snapshot = merges.merge_versioned(_stored(spark, table_dir), _all_actions(spark, table_dir))
    return merges.snapshot_view(merges.write_snapshot(snapshot))


def merge_strict(spark: SparkSession, table_dir: str) -> DataFrame:
    """All-or-nothing write keyed by the body's account id; raises ``StrictWriteAborted`` and writes nothing if any fails."""
    actions = plans.fragile_actions(common.accounts(spark, table_dir))
    _, snapshot = merges.merge_strict(_stored(spark, table_dir), actions)
    return merges.snapshot_view(snapshot).drop(merges.VECTOR)


def merge_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert every account document by outer id; null ids are rejected and reported."""
    actions = _all_actions(spark, table_dir)
    log.info("upsert rejected %d row(s) with a null id", merges.upsert_rejects(actions).count())
    snapshot = merges.write_snapshot(merges.merge_upsert(_stored(spark, table_dir), actions))
    return merges.snapshot_view(snapshot)


def _report(result: plans.ReindexResult) -> None:
    """Log the totals; the rejected ids stay queryable in ``result.outcomes``."""
    log.info("reindex %s: selected %d, totals %s", result.mode, result.selected, result.totals)


def reindex_versioned(spark: SparkSession, table_dir: str) -> DataFrame:
    """The standard default reindex; one outcome row per selected document."""
    result = plans.reindex(common.accounts(spark, table_dir), _stored(spark, table_dir),
                           common.standard_selection(), mode="default")
    _report(result)
    return result.outcomes.select("_id", "id", "version", "outcome")


def reindex_fragile(spark: SparkSession, table_dir: str) -> DataFrame:
    """The standard strict reindex; the written actions.  Raises ``StrictWriteAborted`` if any action fails."""
    result = plans.reindex(common.accounts(spark, table_dir), _stored(spark, table_dir),
                           common.standard_selection(), mode="fragile")
    _report(result)
    return result.outcomes.select("_id", "id", "version")


def reindex_with_embedding(spark: SparkSession, table_dir: str) -> DataFrame:
    """The standard default reindex with a vector per selected document (shape encoder)."""
    result = plans.reindex(common.accounts(spark, table_dir), _stored(spark, table_dir),
                           common.standard_selection(), mode="default", index_mode=plans.WITH_EMBEDDING,
                           encoder_factory=lambda: PayloadShapeEncoder(FULL_SHAPE), model_batch_size=100)
    _report(result)
    vectors = result.actions.select("_id", F.col("body")[merges.VECTOR].alias("vector"))
    return result.outcomes.join(vectors, "_id").select("_id", "id", "version", "outcome", "vector")


def _upsert(spark: SparkSession, table_dir: str, encoder_factory=None, model_batch_size: int = 1):
    result = plans.reindex_upsert(common.accounts(spark, table_dir), _stored(spark, table_dir),
                                  common.FLAT_STATES, common.FLAT_COUNTRIES, common.FLAT_FROM, common.FLAT_TO,
                                  encoder_factory=encoder_factory, model_batch_size=model_batch_size)
    log.info("upsert: %d winner(s), %d rejected null-id row(s)", result.selected, result.rejected_count)
    return result


def reindex_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """The second entry point's upsert reindex; the next index snapshot."""
    return merges.snapshot_view(_upsert(spark, table_dir).snapshot)


def reindex_upsert_with_embedding(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert reindex whose winners are embedded one per batch; failed batches keep stored vectors."""
    result = _upsert(spark, table_dir, _structured_shape_encoder, 1)
    return (result.winners.select("id", "embed_error")
            .join(result.snapshot.select("id", "version", F.col("body")[merges.VECTOR].alias("vector")), "id")
            .select("id", "version", "embed_error", "vector"))


def _embeddable(spark: SparkSession, table_dir: str, shape) -> DataFrame:
    return (common.accounts(spark, table_dir).filter(_doc().isNotNull())
            .select("_id", json_text(shape(_doc())).alias("payload")))


def embed_strict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Embed every document in batches of at most 100; any encoder error fails the job."""
    embedded = embed_strict_op(_embeddable(spark, table_dir, payload.resume_payload),
                               lambda: PayloadShapeEncoder(FULL_SHAPE), batch_size=100)
    return materialize(embedded.select("_id", "resumeVector"), "embedded")


def embed_lenient(spark: SparkSession, table_dir: str) -> DataFrame:
    """Embed one document per batch; failed batches are marked and the job continues."""
    embedded = embed_lenient_op(_embeddable(spark, table_dir, payload.resume_payload), _skills_educations_encoder,
                                batch_size=1)
    result = materialize(embedded.select("_id", "resumeVector", "embed_error"), "embedded-lenient")
    log.info("embedding failed for %d document(s)", result.filter("embed_error").count())
    return result


def sink_connector(spark: SparkSession, table_dir: str) -> DataFrame:
    """Append upsert records to a fresh folder through the Parquet connector and read them back."""
    envelope = documents.upsert_envelope(common.accounts(spark, table_dir))
    target = new_table_path(spark, "connector-sink")
    sinks.sink_connector(envelope, target, "parquet")
    return spark.read.parquet(target).select("accountId", "version", json_text(F.col("doc")).alias("doc"))


def deliver_all(spark: SparkSession, table_dir: str, client_factory: Callable[[], sinks.BulkClient]) -> DataFrame:
    """Send every document as an index action in bulk calls of 500 and keep each status."""
    df = common.accounts(spark, table_dir)
    keyed = df.select("_id", F.col("accountId").alias("id"), "version",
                      json_text(documents.indexed_body(df)).alias("source"))
    statuses = sinks.sink_bulk(keyed, client_factory, batch_size=500, retries=3)
    return materialize(statuses.select("_id", "id", "status", "error"), "bulk-statuses")


def deliver_selection(spark: SparkSession, table_dir: str, client_factory: Callable[[], sinks.BulkClient],
                      encoder_factory: Callable[[], Encoder], backoff_s: float = 1.0) -> DataFrame:
    """Embed the standard selection and deliver it to a live index; one outcome per selected document."""
    result = plans.reindex_live(common.accounts(spark, table_dir), common.standard_selection(), client_factory,
                                encoder_factory, backoff_s=backoff_s)
    _report(result)
    vectors = result.actions.select("_id", "version", F.col("body")[merges.VECTOR].alias("vector"))
    return result.outcomes.join(vectors, "_id").select("_id", "id", "version", "vector", "attempts", "status",
                                                       "outcome")


# ---- the result stated in SQL (DuckDB, tables as views under their names) -----------


def _outcomes_sql(where: str = "TRUE") -> str:
    return f"""WITH a AS (SELECT _id, accountId AS id, version FROM accounts WHERE {where}),
w AS (SELECT id, _id AS win FROM (
        SELECT id, _id, row_number() OVER (PARTITION BY id ORDER BY version DESC, _id) AS rn
        FROM a WHERE id IS NOT NULL AND version IS NOT NULL AND version >= 0) WHERE rn = 1)
SELECT a._id, a.id, a.version,
  CASE WHEN a.id IS NULL OR a.version IS NULL OR a.version < 0 THEN 'failed'
       WHEN a._id <> w.win THEN 'conflict'
       WHEN s.version IS NULL OR a.version > s.version THEN 'indexed' ELSE 'conflict' END AS outcome,
  CASE WHEN a.id IS NULL THEN 'missing id'
       WHEN a.version IS NULL OR a.version < 0 THEN 'invalid version'
       WHEN a._id <> w.win THEN 'superseded in batch'
       WHEN s.version IS NULL OR a.version > s.version THEN NULL ELSE 'not newer' END AS reason
FROM a LEFT JOIN w ON a.id = w.id LEFT JOIN index_docs s ON a.id = s.id"""


CLASSIFY_OUTCOMES_SQL = _outcomes_sql()
OUTCOME_COUNTS_SQL = f"""SELECT count(*) FILTER (WHERE outcome = 'indexed') AS indexed,
  count(*) FILTER (WHERE outcome = 'conflict') AS conflict, count(*) FILTER (WHERE outcome = 'failed') AS failed,
  count(*) AS total FROM ({CLASSIFY_OUTCOMES_SQL})"""
REJECTED_DOCUMENTS_SQL = f"SELECT * FROM ({CLASSIFY_OUTCOMES_SQL}) WHERE outcome <> 'indexed'"
REINDEX_VERSIONED_SQL = "SELECT _id, id, version, outcome FROM (" + _outcomes_sql(
    """esDocument.state IN ('PUBLISHED', 'SEARCHABLE')
  AND esDocument.country IS NOT NULL AND esDocument.country <> 'US'
  AND (esDocument.lastModified >= 1609459200000 OR esDocument.jsLastAppliedDate >= 1609459200000)
  AND (esDocument.lastModified < 1704067200000 OR esDocument.jsLastAppliedDate < 1704067200000)""") + ")"



def index_snapshot_diff(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the standard versioned reindex changes in the stored index: inserted and replaced ids."""
    stored = _stored(spark, table_dir)
    result = plans.reindex(common.accounts(spark, table_dir), stored, common.standard_selection(), mode="default")
    return index_checks.snapshot_diff(stored.select("id", "version", "body"),
                                      result.snapshot.select("id", "version", "body"))
