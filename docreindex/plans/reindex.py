"""Reindex runs: scan, select, shape, (embed,) write and report.

Two entry points are supported:

* :func:`reindex` — the first entry point.  Modes ``dry`` (count only),
  ``fragile`` (strict write keyed by the body's account id, all or nothing) and
  ``default`` (external-versioned write keyed by the outer account id, with
  per-document outcomes).  ``index_mode='WITH_EMBEDDING'`` adds a vector to
  each body in the default mode only.
* :func:`reindex_upsert` — the second entry point: flat state, country and
  timestamp selection, then an upsert by account id without version checks,
  optionally embedding with per-batch failure tolerance.

Outcomes and snapshots are written once to tables in the shared folder, and
every total is derived from what was written, so nothing (and no encoder call)
runs twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.functions import payload
from docreindex.functions.columns import json_text
from docreindex.operators import documents, filters, merges, outcomes
from docreindex.operators.batches import MAX_CALL_ENTRIES
from docreindex.operators.embed import Encoder, embed_lenient, embed_strict
from docreindex.operators.replies import item_outcome
from docreindex.operators.sinks import BulkClient, sink_bulk, sink_dry_run
from docreindex.session import materialize, materialize_observed

MODES = ("dry", "fragile", "default")
WITH_EMBEDDING = "WITH_EMBEDDING"


class UnknownMode(ValueError):
    """The run's mode is not one of ``dry``, ``fragile`` or ``default``."""


@dataclass
class ReindexResult:
    """What a run did: ``outcomes`` per action key, the written ``snapshot``, the
    ``actions`` with their bodies (vectors included when embedded) and ``totals``."""

    mode: str
    selected: int
    outcomes: DataFrame | None = None
    snapshot: DataFrame | None = None
    totals: dict = field(default_factory=dict)
    actions: DataFrame | None = None


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise UnknownMode(f"unknown mode {mode!r}; expected one of {', '.join(MODES)}")
    return mode


def versioned_actions(selected: DataFrame, id_column: str = "accountId", column: str = "esDocument",
                      keep_all_fields: bool = False) -> DataFrame:
    """``(_id, id, version, body)`` actions; the body drops the unindexed fields unless told not to."""
    body = F.col(column) if keep_all_fields else documents.indexed_body(selected, column)
    return selected.select("_id", F.col(id_column).alias("id"), "version", body.alias("body"))


def fragile_actions(selected: DataFrame) -> DataFrame:
    """Strict-path actions: flattened rows keyed by the body's own account id, all fields kept."""
    return versioned_actions(selected, id_column="esDocument.accountId", keep_all_fields=True)


def embedded_actions(selected: DataFrame, encoder_factory: Callable[[], Encoder], model_batch_size: int,
                     concurrency: int, retries: int, backoff_s: float = 1.0) -> DataFrame:
    """Versioned actions whose bodies carry the document's vector, written once after the encoder.

    Only the actions are written: the payloads and the unindexed fields they are made of are not.
    """
    shaped = selected.select("_id", F.col("accountId").alias("id"), "version",
                             documents.indexed_body(selected).alias("body"),
                             json_text(payload.resume_payload(F.col("esDocument"))).alias("payload"))
    embedded = embed_strict(shaped, encoder_factory, model_batch_size, vector_col="vector", concurrency=concurrency,
                            retries=retries, backoff_s=backoff_s)
    return materialize(documents.attach_vector(embedded, F.col("vector"), "body").drop("payload", "vector"),
                       "embedded")


def reindex(accounts: DataFrame, stored: DataFrame | None, selection: filters.Selection,
            mode: str = "default", index_mode: str = "DEFAULT",
            encoder_factory: Callable[[], Encoder] | None = None, model_batch_size: int = 100,
            now: dt.datetime | None = None, concurrency: int = 1, retries: int = 0,
            connector: Callable[[DataFrame], None] | None = None) -> ReindexResult:
    """Run one reindex of the first entry point and return its outcome.

    The mode is checked before anything is read.  ``dry`` and ``fragile`` never
    call the encoder, whatever ``index_mode`` says.  ``concurrency`` and
    ``retries`` apply to the encoder calls of each task.

    In ``fragile`` mode ``connector`` delivers the documents to a live index: once all actions have passed
    the check it gets one frame of flattened bodies with their ``version``, keyed by ``accountId``.  It is called
    once or not at all, and a snapshot is written only after it has returned.
    """
    check_mode(mode)
    if connector is not None and mode != "fragile":
        raise ValueError("only strict runs deliver through a connector")
    selected = filters.select_documents(accounts, selection)
    if mode == "dry":
        return ReindexResult(mode, sink_dry_run(selected))
    if mode == "fragile":
        actions = fragile_actions(selected)
        labelled = merges.check_strict(stored, actions)
        if connector is not None:
            connector(documents.flatten_document(selected))
        snapshot = merges.write_snapshot(merges.apply_versioned(stored, actions, now), "index-strict")
        counts = outcomes.totals(labelled)
        return ReindexResult(mode, counts["total"], outcomes=labelled, snapshot=snapshot, totals=counts,
                             actions=actions)
    if stored is None:
        raise merges.MissingTarget("a versioned reindex needs a stored index (possibly empty)")
    if index_mode == WITH_EMBEDDING:
        if encoder_factory is None:
            raise ValueError("index_mode WITH_EMBEDDING needs an encoder factory")
        actions = embedded_actions(selected, encoder_factory, model_batch_size, concurrency, retries)
    else:
        actions = versioned_actions(selected)
    labelled, counts = materialize_observed(merges.classify_keys(actions, stored), "outcomes",
                                            outcomes.outcome_metrics())
    snapshot = merges.write_snapshot(
        merges.apply_versioned(stored, merges.indexed_actions(actions, labelled), now), "index-versioned")
    counts = {k: int(v) for k, v in counts.items()}
    return ReindexResult(mode, counts["total"], outcomes=labelled, snapshot=snapshot, totals=counts,
                         actions=actions)


def reindex_live(accounts: DataFrame, selection: filters.Selection, client_factory: Callable[[], BulkClient],
                 encoder_factory: Callable[[], Encoder] | None = None, model_batch_size: int = 100,
                 concurrency: int = 4, retries: int = 3, bulk_size: int = MAX_CALL_ENTRIES,
                 backoff_s: float = 1.0) -> ReindexResult:
    """A reindex that delivers to a live index and takes its outcomes from the index's replies.

    With an encoder each body carries its vector; an encoder call that finally
    fails ends the run before anything is delivered.  ``outcomes`` has one row
    per action: its last ``status``, the number of ``attempts`` and ``outcome``.
    """
    selected = filters.select_documents(accounts, selection)
    actions = versioned_actions(selected) if encoder_factory is None else embedded_actions(
        selected, encoder_factory, model_batch_size, concurrency, retries, backoff_s)
    delivered = sink_bulk(actions.select("_id", "id", "version", json_text(F.col("body")).alias("source")),
                          client_factory, bulk_size, retries, backoff_s, resends=retries)
    labelled, counts = materialize_observed(delivered.withColumn("outcome", item_outcome(F.col("status"))),
                                            "live-outcomes", outcomes.outcome_metrics())
    counts = {k: int(v) for k, v in counts.items()}
    return ReindexResult("live", counts["total"], outcomes=labelled, totals=counts, actions=actions)


def resume_reindex(accounts: DataFrame, written: DataFrame, selection: filters.Selection,
                   now: dt.datetime | None = None) -> ReindexResult:
    """Finish a default reindex that stopped part-way by running it again in full.

    ``written`` is the index as the stopped attempt left it.  External
    versioning makes the rerun safe: documents the first attempt wrote now
    report ``conflict`` (not newer), the rest are written, nothing is deleted,
    and the final snapshot equals that of one uninterrupted run.
    """
    return reindex(accounts, written, selection, mode="default", now=now)


@dataclass
class UpsertResult:
    selected: int
    rejected_count: int
    rejected: DataFrame
    winners: DataFrame
    snapshot: DataFrame


def reindex_upsert(accounts: DataFrame, stored: DataFrame, states: str, countries: str | None,
                   from_date: str | None, to_date: str | None,
                   encoder_factory: Callable[[], Encoder] | None = None, model_batch_size: int = 1,
                   now: dt.datetime | None = None, concurrency: int = 1, retries: int = 0,
                   connector: Callable[[DataFrame], None] | None = None) -> UpsertResult:
    """The second entry point: select on flat columns, pick one row per id, upsert.

    With an encoder, each winner's structured payload is embedded once; a
    failed batch leaves its rows with a null vector (``embed_error`` true) and
    the stored vector is kept for them.  ``connector`` also receives the
    upsert records ``(accountId, version, doc)``, once, for example
    ``functools.partial(sink_connector, path=..., fmt=..., options=...)``.
    """
    selected = filters.filter_modified_between(
        filters.filter_flat_state_country(accounts, states, countries), from_date, to_date)
    actions = versioned_actions(selected)
    rejected = merges.upsert_rejects(actions).select("_id", "version")
    winners = merges.upsert_winners(actions)
    if encoder_factory is not None:
        shaped = winners.withColumn("payload", json_text(payload.resume_payload_structured(F.col("body"))))
        embedded = materialize(embed_lenient(shaped, encoder_factory, model_batch_size,
                                             concurrency=concurrency, retries=retries), "embedded-lenient")
        winners = embedded.withColumn("body", F.col("body").withField(merges.VECTOR, F.col("resumeVector"))) \
            .drop("payload", "resumeVector")
    else:
        winners = winners.withColumn("embed_error", F.lit(False))
    winners, kept = materialize_observed(winners, "upsert-winners", {"rows": F.count(F.lit(1))})
    if connector is not None:
        connector(winners.select(F.col("id").alias("accountId"), "version", F.col("body").alias("doc")))
    snapshot = merges.write_snapshot(
        merges.merge_winners(stored, winners, now), "index-upsert")
    return UpsertResult(int(kept["rows"]), rejected.count(), rejected, winners, snapshot)
