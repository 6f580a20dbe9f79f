"""Upkeep runs that write the next index snapshot; the stored index stays as it is."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.functions import payload
from docreindex.functions.columns import json_text
from docreindex.operators import merges, outcomes, upkeep
from docreindex.operators.embed import Encoder, embed_lenient
from docreindex.operators.index_checks import vector_problem
from docreindex.session import materialize


def purge_deleted(stored: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the documents of deleted accounts; ``(removed documents, next snapshot)``."""
    removed = materialize(upkeep.purgeable_documents(stored, changes), "purged")
    return removed, merges.write_snapshot(stored.join(removed.select("id"), "id", "left_anti"), "index-purged")


def restore(exported: DataFrame, changes: DataFrame) -> tuple[DataFrame, int]:
    """Build an index from an export and the feed; ``(snapshot with origin, accounts left out as deleted)``."""
    candidates = upkeep.restore_candidates(exported, changes) \
        .join(upkeep.deleted_accounts(changes), "id", "left")
    candidates = materialize(candidates, "restore-candidates")
    kept = candidates.filter(F.col("deleted_at").isNull())
    snapshot = merges.write_snapshot(upkeep.restored_documents(kept, exported, changes), "index-restored")
    return snapshot, candidates.filter(F.col("deleted_at").isNotNull()).count()


def resend_failed(replies: DataFrame, accounts: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write failed documents again; ``(what became of each, dead letters, next snapshot)``."""
    failures = materialize(upkeep.last_failures(replies), "failed-writes")
    plan = materialize(upkeep.resend_plan(failures, accounts, stored), "resend-plan")
    letters = materialize(failures.join(plan.filter(F.col("result") == upkeep.DEAD_LETTER).select("id"), "id",
                                        "left_semi"), "dead-letters")
    again = plan.filter(F.col("result") == outcomes.INDEXED).select("id", "version", "_id")
    snapshot = merges.apply_versioned(stored, upkeep.with_bodies(again, accounts).drop("_id"))
    return plan, letters, merges.write_snapshot(snapshot, "index-resent")


def backfill_vectors(stored: DataFrame, encoder_factory: Callable[[], Encoder], model_batch_size: int = 100,
                     concurrency: int = 1, retries: int = 3, backoff_s: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Embed the stored documents without a usable vector; ``(embedded documents, next snapshot)``.

    A payload that the encoder refuses is set apart from its batch and stays without a vector.
    """
    body = F.col("body")
    lacking = stored.filter(vector_problem(body[merges.VECTOR]).isNotNull()).select(
        "id", "version", json_text(payload.resume_payload_structured(body)).alias("payload"))
    embedded = materialize(embed_lenient(lacking, encoder_factory, model_batch_size, concurrency=concurrency,
                                         retries=retries, backoff_s=backoff_s, isolate=True).drop("payload"),
                           "backfilled")
    new = embedded.filter(~F.col("embed_error")).select("id", F.col(merges.VECTOR).alias("new_vector"))
    filled = stored.join(new, "id", "left").withColumn(
        "body", body.withField(merges.VECTOR, F.coalesce("new_vector", body[merges.VECTOR]))).drop("new_vector")
    return embedded, merges.write_snapshot(filled, "index-backfilled")
