"""Mix sources to target shares of words, by Pareto order sampling.

Each source has a weight.  The mix aims at a multiple of all words, shared out
by weight, while no source may exceed a multiple of its own size; what a capped
source leaves is shared among the others.  A source's target over its size is
the expected number of copies of each of its documents.  Whole copies are
certain.  The fraction left is an inclusion probability p, and Pareto sampling
settles it: documents are ranked by the odds of a random number over the
inclusion odds, and the first are taken until the source's words are met.  The
sample size is thereby fixed, not random, and a document's own weight shifts its
odds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docreindex.llm.ranking import shuffled_order, with_running_total
from docreindex.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, total_share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size, weight)``, one row a source.

    The level L solves sum(min(weight * L, cap * size)) = total_share * sum(size): sources are taken
    in the order in which a rising level caps them, and the first that the level does not reach
    fixes L (later ones would put it lower).  An empty source gets 0.
    """
    by = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    upto, everything = by.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    most = F.col("source_size") * F.lit(float(cap))
    levels = sizes.withColumn("_full_at", most / F.col("weight")).select(
        "*", F.coalesce(F.sum(most).over(upto), F.lit(0.0)).alias("_capped"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0))).alias("_open"),
        (F.sum("source_size").over(everything) * F.lit(float(total_share))).alias("_total"))
    level = (F.col("_total") - F.col("_capped")) / F.col("_open")
    levels = levels.withColumn("_level", F.max(F.when(level <= F.col("_full_at"), level)).over(everything))
    return levels.withColumn("target", F.least(most, F.coalesce(F.col("weight") * F.col("_level"), most))).drop(
        "_full_at", "_capped", "_open", "_total", "_level")


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def with_copies(docs: DataFrame, weights=cycled_weights, total_share: float = 1.5, cap: int = 2, seed: int = 23,
                odds: Column | None = None) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` has ``doc_id, text, source``.  Returns ``doc_id, row_hash`` (of id and text), ``size`` (words),
    ``source_size``, ``target`` and ``copies`` for every row.  ``weights`` adds a ``weight`` column to
    one row a source; ``odds`` is an optional positive factor on a document's inclusion odds.  A null
    source is a source; a text without words takes no room and only gets its certain copies; rows that
    repeat an id are separate documents, but equal rows are interchangeable.
    """
    rows = materialize(docs.select(
        "doc_id", "source", F.xxhash64("doc_id", "text").alias("row_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        (odds if odds is not None else F.lit(1.0)).cast("double").alias("_odds")), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(weights(sizes), total_share, cap), "mix-targets")
    targets = targets.select(F.col("source").alias("_s"), "source_size", "target",
                             F.coalesce(F.col("target") / F.expr("nullif(source_size, 0)"), F.lit(0.0)).alias("_each"))
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    # a target equal to a whole number of copies may fall short of it by rounding
    certain = F.floor(F.col("_each") + 1e-9)
    rows = rows.withColumn("_certain", certain).withColumn("_chance", F.greatest(F.col("_each") - certain, F.lit(0.0)))
    # the odds of u over the odds of p; x / (1 + x) keeps their order and lies in [0, 1)
    u = shuffled_order(seed, "row_hash")
    rank = (u / (1 - u)) / (F.col("_chance") / (1 - F.col("_chance")) * F.col("_odds"))
    rows = rows.withColumn("_rank", F.when(F.col("_chance") > 0, F.least(rank / (1 + rank), F.lit(1 - 1e-16))).otherwise(u))
    rows = with_running_total(rows, ["source"], "_rank", ["row_hash"], "size", "_upto")
    room = F.col("target") - F.col("_certain") * F.col("source_size")
    more = (F.col("_chance") > 0) & (F.col("size") > 0) & (F.col("_upto") - F.col("size") / 2 < room)
    return rows.select("doc_id", "row_hash", "size", "source_size", "target",
                       (F.col("_certain") + more.cast("int")).cast("int").alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`with_copies` takes it, columns unchanged.

    Rows equal in id and text share out the copies taken of them as evenly as possible.
    """
    copies = with_copies(docs, **options).groupBy("row_hash").agg(
        F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).filter("_copies > 0")
    kept = F.struct(*docs.columns).alias("_kept")
    rows = docs.select(kept, F.xxhash64("doc_id", "text").alias("row_hash")).join(copies.hint("merge"), "row_hash")
    number = F.row_number().over(Window.partitionBy("row_hash").orderBy("_rows"))
    times = F.expr("_copies div _rows") + (number <= F.col("_copies") % F.col("_rows")).cast("int")
    return rows.withColumn("_times", times).filter("_times > 0").select(
        "_kept.*", F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")).drop("_copy")
