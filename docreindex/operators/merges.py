"""Index snapshots and the three ways of writing actions into them.

An index snapshot is a table ``(id, version, body, indexed_at)`` with the
document vector inside ``body`` as ``resumeVector``, the layout of the stored
index.  Every write produces the next snapshot as a new table: plain Parquet
cannot be merged in place, and overwriting the path being read would delete
the input before the job reads it.  Stored documents are never removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FloatType, StructField, StructType

from docreindex.functions.columns import conform, json_text
from docreindex.operators.outcomes import INDEXED, classify_outcomes
from docreindex.session import materialize, materialize_observed, new_table_path

VECTOR = "resumeVector"
VECTOR_TYPE = ArrayType(FloatType())
#: most changed ids that are sent to every executor (8 bytes each); more are joined by a shuffle
BROADCAST_IDS = 1_000_000


class StrictWriteAborted(RuntimeError):
    """A strict write found an action that would conflict or fail; nothing was written."""

    def __init__(self, rejected: int):
        super().__init__(f"strict write aborted: {rejected} action(s) would conflict or fail")
        self.rejected = rejected


class MissingTarget(RuntimeError):
    """The target index of a strict write does not exist."""


def snapshot_body_type(stored: DataFrame, incoming: StructType) -> StructType:
    """Stored body fields first, then incoming fields the store lacks, then the vector."""
    base: StructType = stored.schema["body"].dataType
    names = {f.name for f in base.fields}
    fields = [f for f in base.fields if f.name != VECTOR]
    fields += [f for f in incoming.fields if f.name not in names and f.name != VECTOR]
    fields.append(StructField(VECTOR, VECTOR_TYPE, True))
    return StructType(fields)


def _run_time(now: dt.datetime | None) -> Column:
    return F.lit(now or dt.datetime.now(dt.timezone.utc))


def apply_versioned(stored: DataFrame, indexed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Next snapshot: each indexed action (with its body) replaces its id whole; other stored rows stay.

    ``indexed`` holds at most one action per id (the outcome rule guarantees
    it), so the result has one row per id.  Applying the same actions again
    indexes nothing and changes nothing.
    """
    body_in: StructType = indexed.schema["body"].dataType
    target = snapshot_body_type(stored, body_in)
    winners = indexed.select(
        "id", "version", conform(F.col("body"), body_in, target).alias("body"),
        _run_time(now).alias("indexed_at"))
    kept = stored.join(winners.select("id"), "id", "left_anti").select(
        "id", "version", conform(F.col("body"), stored.schema["body"].dataType, target).alias("body"),
        "indexed_at")
    return kept.unionByName(winners)


def classify_keys(actions: DataFrame, stored: DataFrame, order: str = "_id",
                  scope: tuple[str, ...] = ()) -> DataFrame:
    """Outcomes of ``actions`` computed on their keys only, so bodies never enter the shuffles."""
    return classify_outcomes(actions.select(*scope, order, "id", "version"), stored.select("id", "version"),
                             order, scope)


def indexed_actions(actions: DataFrame, labelled: DataFrame, order: str = "_id",
                    scope: tuple[str, ...] = ()) -> DataFrame:
    """The actions (with bodies) whose outcome is ``indexed``; ``order`` must be unique per action."""
    keys = labelled.filter(F.col("outcome") == INDEXED).select(*scope, order)
    return actions.join(keys, [*scope, order], "left_semi")


def merge_versioned(stored: DataFrame, actions: DataFrame, order: str = "_id",
                    now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Classify ``actions`` against ``stored`` and build the next snapshot.

    Returns ``(labelled action keys, next snapshot)``, both lazy.  Only the keys
    go through the classification; the bodies of indexed actions are brought
    back with one semi-join.
    """
    labelled = classify_keys(actions, stored, order)
    return labelled, apply_versioned(stored, indexed_actions(actions, labelled, order), now)


def write_snapshot(snapshot: DataFrame, name: str = "index-snapshot") -> DataFrame:
    """Write a snapshot to a new table in the shared folder and read it back."""
    return materialize(snapshot, name, new_table_path(snapshot.sparkSession, name))


def check_strict(stored: DataFrame | None, actions: DataFrame, order: str = "_id") -> DataFrame:
    """The outcomes of ``actions`` if a versioned write would index them all; writes nothing to the index.

    Raises :class:`MissingTarget` without a stored index and :class:`StrictWriteAborted` if an
    action would conflict or fail.
    """
    if stored is None:
        raise MissingTarget("strict writes need an existing target index")
    labelled, seen = materialize_observed(classify_keys(actions, stored, order), "strict-outcomes",
                                          {"rejected": F.count_if(F.col("outcome") != INDEXED)})
    if rejected := int(seen["rejected"]):
        raise StrictWriteAborted(rejected)
    return labelled


def merge_strict(stored: DataFrame | None, actions: DataFrame, order: str = "_id",
                 now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Versioned write that checks every action first (see :func:`check_strict`) and writes only if all are indexed.

    Returns ``(labelled actions, next snapshot)``.
    """
    labelled = check_strict(stored, actions, order)
    return labelled, write_snapshot(apply_versioned(stored, actions, now), "index-strict")


def _merge_fields(new: Column, old: Column, dtype: DataType) -> Column:
    """Field-wise upsert merge of two values of type ``dtype``.

    Non-null new values win, a null new value keeps the old one, structs merge
    field by field and arrays replace whole.
    """
    if isinstance(dtype, StructType):
        merged = F.struct(*[_merge_fields(new[f.name], old[f.name], f.dataType).alias(f.name)
                            for f in dtype.fields])
        return F.when(new.isNull(), old).when(old.isNull(), new).otherwise(merged)
    return F.coalesce(new, old)


def upsert_winners(actions: DataFrame, order: str = "_id") -> DataFrame:
    """Per non-null id, the action with the largest tie-break key (the last one written).

    ``order`` is unique per action, so winners are picked on keys and their bodies stay out of the aggregate.
    """
    latest = actions.filter(F.col("id").isNotNull()).groupBy("id").agg(F.max(order).alias(order))
    return actions.join(latest, ["id", order], "left_semi").select("id", order, "version", "body")


def merge_upsert(stored: DataFrame, actions: DataFrame, order: str = "_id",
                 now: dt.datetime | None = None) -> DataFrame:
    """Upsert without version checks: insert new ids, merge fields into stored ones.

    The last action per id is applied (see :func:`merge_winners`); rows with a null id are left
    out (see :func:`upsert_rejects`).  Returns the next snapshot; only the changed ids are counted now.
    """
    return merge_winners(stored, upsert_winners(actions, order), now)


def merge_winners(stored: DataFrame, incoming: DataFrame, now: dt.datetime | None = None,
                  broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """Merge ``incoming(id, version, body)``, one row per non-null id, into the stored index.

    Non-null incoming fields replace stored ones, structs merge field by field,
    arrays replace whole and null fields keep the stored value; the version
    becomes the incoming one even when lower (or null).

    Stored documents are split by the changed ids: those without a change pass through
    where they are read, and only the others meet the incoming bodies.  While the ids fit
    into a broadcast, no stored body of an unchanged document is shuffled.
    """
    body_in: StructType = incoming.schema["body"].dataType
    target = snapshot_body_type(stored, body_in)
    ids = incoming.select("id")
    if ids.count() <= broadcast_ids:
        ids = F.broadcast(ids)
    old = stored.select("id", "version", conform(F.col("body"), stored.schema["body"].dataType, target).alias("body"),
                        "indexed_at")
    changed = old.join(ids, "id", "left_semi").select("id", F.col("body").alias("old_body"), F.lit(True).alias("is_stored"))
    new_body = conform(F.col("body"), body_in, target)
    merged = F.when(F.col("is_stored"), _merge_fields(new_body, F.col("old_body"), target)).otherwise(new_body)
    written = incoming.select("id", "version", "body").join(changed, "id", "left").select(
        "id", "version", merged.alias("body"), _run_time(now).alias("indexed_at"))
    return old.join(ids, "id", "left_anti").unionByName(written)


def upsert_rejects(actions: DataFrame) -> DataFrame:
    """Upsert rows rejected for a null id."""
    return actions.filter(F.col("id").isNull())


def snapshot_view(snapshot: DataFrame) -> DataFrame:
    """``(id, version, body JSON, resumeVector)``: the vector as its own column."""
    body_type: StructType = snapshot.schema["body"].dataType
    without = F.struct(*[F.col("body")[f.name].alias(f.name) for f in body_type.fields if f.name != VECTOR])
    return snapshot.select(
        "id", "version",
        F.when(F.col("body").isNotNull(), json_text(without)).alias("body"),
        F.col("body")[VECTOR].alias(VECTOR),
    )
