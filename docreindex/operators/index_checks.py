"""Consistency checks between the source collection and the stored index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docreindex.functions.columns import conform, json_text

VECTOR_SIZE = 64


def source_versions(accounts: DataFrame) -> DataFrame:
    """Per outer account id, the highest non-negative version (null ids and versions ignored)."""
    return (accounts.filter(F.col("accountId").isNotNull() & (F.col("version") >= 0))
            .groupBy(F.col("accountId").alias("id")).agg(F.max("version").alias("source_version")))


def stale_index_documents(accounts: DataFrame, stored: DataFrame) -> DataFrame:
    return (stored.select("id", F.col("version").alias("stored_version"))
            .join(source_versions(accounts), "id")
            .filter(F.col("source_version") > F.col("stored_version")))


def index_orphans(accounts: DataFrame, stored: DataFrame) -> DataFrame:
    # distinct ids first (combined map-side), so a heavily repeated account is one row in the join
    live = accounts.filter(F.col("accountId").isNotNull()).select(F.col("accountId").alias("id")).distinct()
    return stored.join(live, "id", "left_anti").select("id", "version", "indexed_at")


def missing_from_index(accounts: DataFrame, stored: DataFrame) -> DataFrame:
    per_account = (accounts.filter(F.col("accountId").isNotNull()).groupBy("accountId")
                   .agg(F.count(F.lit(1)).alias("documents"), F.max("version").alias("max_version")))
    return per_account.join(stored.select(F.col("id").alias("accountId")), "accountId", "left_anti")


def duplicate_account_documents(accounts: DataFrame) -> DataFrame:
    """Accounts stored as two or more documents, with their versions and store ids.

    Duplicated accounts are found with a count first, so only their rows are
    gathered into lists.
    """
    keyed = accounts.filter(F.col("accountId").isNotNull())
    repeated = keyed.groupBy("accountId").agg(F.count(F.lit(1)).alias("documents")).filter("documents >= 2")
    rows = keyed.join(repeated.select("accountId"), "accountId", "left_semi")
    return rows.groupBy("accountId").agg(
        F.count(F.lit(1)).alias("documents"),
        F.transform(F.sort_array(F.collect_list(F.struct("version"))), lambda s: s["version"]).alias("versions"),
        F.sort_array(F.collect_list("_id")).alias("ids"))


def account_id_mismatches(accounts: DataFrame) -> DataFrame:
    inner = F.col("esDocument.accountId")
    return accounts.filter(~F.col("accountId").eqNullSafe(inner)).select(
        "_id", "accountId", inner.alias("inner_accountId"))


def upsert_version_regressions(accounts: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored documents an upsert would overwrite with a lower version."""
    incoming = (accounts.filter(F.col("accountId").isNotNull()).groupBy(F.col("accountId").alias("id"))
                .agg(F.max(F.struct("_id", "version")).alias("w"))
                .select("id", F.col("w._id").alias("_id"), F.col("w.version").alias("incoming_version")))
    return (stored.select("id", F.col("version").alias("stored_version")).join(incoming, "id")
            .filter(F.col("incoming_version") < F.col("stored_version"))
            .select("id", "stored_version", "incoming_version", "_id"))


def vector_problem(vector: Column, size: int = VECTOR_SIZE) -> Column:
    """``missing`` for a null or empty vector, ``invalid`` for a wrong size or a bad number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (F.when(vector.isNull() | (F.size(vector) == 0), F.lit("missing"))
            .when((F.size(vector) != size) | bad, F.lit("invalid")))


def embedding_backfill_candidates(stored: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    return (stored.select("id", "version", vector_problem(F.col("body.resumeVector"), size).alias("reason"))
            .filter(F.col("reason").isNotNull()))


PROFILED_TEXT = ("summary", "additionalInfo", "state", "country")
PROFILED_ARRAYS = ("allJobDescs", "allNormalizedJobTitles", "anycompany")
PROFILED_OTHER = ("allAttrs", "lastModified", "jsLastAppliedDate")
PROFILED_ORDER = ("summary", "additionalInfo", "allJobDescs", "allNormalizedJobTitles", "anycompany",
                  "allAttrs", "lastModified", "jsLastAppliedDate", "state", "country")


def document_quality_profile(accounts: DataFrame) -> DataFrame:
    """Per body field: null rows, empty values (blank text, empty arrays) and total rows, in one scan."""
    doc = F.col("esDocument")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in PROFILED_ORDER:
        value = doc[name]
        aggs.append(F.count_if(value.isNull()).alias(f"n_{name}"))
        if name in PROFILED_TEXT:
            empty = F.trim(value) == ""
        elif name in PROFILED_ARRAYS:
            empty = F.size(value) == 0
        else:
            empty = F.lit(False)
        aggs.append(F.count_if(empty).alias(f"e_{name}"))
    wide = accounts.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"n_{n}").alias("nulls"),
                                 F.col(f"e_{n}").alias("empties")) for n in PROFILED_ORDER])
    return wide.select(F.inline(entries), "rows")


def skill_frequencies(accounts: DataFrame, top: int = 20) -> DataFrame:
    """Most common skills by number of accounts, ignoring case and surrounding spaces."""
    account_key = F.coalesce(F.col("accountId").cast("string"), F.concat(F.lit("doc:"), F.col("_id")))
    labels = accounts.select(account_key.alias("account"),
                             F.explode("esDocument.allAttrs.skills").alias("skill")) \
        .select("account", F.lower(F.trim(F.col("skill.label"))).alias("label")) \
        .filter(F.col("label").isNotNull() & (F.col("label") != ""))
    counts = labels.distinct().groupBy("label").agg(F.count(F.lit(1)).alias("accounts"))
    ranked = counts.orderBy(F.desc("accounts"), F.asc("label")).limit(top)
    # the ranking window sees only the ``top`` rows left after the top-k
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("accounts"), F.asc("label"))).alias("rank"),
                         "label", "accounts")


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids that differ between two index snapshots ``(id, version, body)``.

    ``change`` is ``inserted`` (only after), ``removed`` (only before) or
    ``replaced`` (version or body differ); unchanged ids are left out.  Bodies
    are compared as JSON text over the fields of both, so a field that only one
    snapshot has counts as null in the other.
    """
    shared = before.select("body").limit(0).unionByName(after.select("body").limit(0), allowMissingColumns=True).schema["body"].dataType
    before, after = (d.withColumn("body", conform(F.col("body"), d.schema["body"].dataType, shared)) for d in (before, after))
    old = before.select("id", F.col("version").alias("old_version"), json_text(F.col("body")).alias("_old"))
    new = after.select("id", F.col("version").alias("new_version"), json_text(F.col("body")).alias("_new"))
    change = (F.when(F.col("_old").isNull() & F.col("old_version").isNull(), F.lit("inserted"))
              .when(F.col("_new").isNull() & F.col("new_version").isNull(), F.lit("removed"))
              .when(~F.col("old_version").eqNullSafe(F.col("new_version")) | ~F.col("_old").eqNullSafe(F.col("_new")),
                    F.lit("replaced")))
    return (old.join(new, "id", "full_outer").withColumn("change", change).filter(F.col("change").isNotNull())
            .select("id", "change", "old_version", "new_version"))
