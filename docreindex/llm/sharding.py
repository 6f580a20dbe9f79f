"""Shards that all match the corpus's mixture of sources, by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source.  A row's
fractional rank, its rank over its source's size, spreads every source evenly
over (0, 1); sorting all rows by it interleaves the sources in proportion, and
equal cuts of that order give shards with the same mixture and with row counts
at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.llm.ranking import shuffled_order, with_running_total
from docreindex.session import materialize

_PLACE = ["_order", "_text_crc32", "_size"]


def with_shards(docs: DataFrame, shards: int = 24, seed: int = 17, keep: list[str] | None = None) -> DataFrame:
    """Assign every row of ``docs(doc_id, text, source)`` to a shard.

    Returns the columns ``keep`` (default: ``doc_id``) with ``size`` (UTF-8 bytes of the text plus
    8; a null text has none), ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard,
    gapless from 0.  A null source is a source; repeated rows each get a slot of their own; fewer
    rows than shards leave some shards empty.  The text itself is not carried unless kept.
    """
    keep = keep or ["doc_id"]
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        F.struct(*keep).alias("_kept"), F.col("source").alias("_source"),
        (F.octet_length(text) + 8).cast("bigint").alias("_size"), F.crc32(text.cast("binary")).alias("_text_crc32"),
        shuffled_order(seed, "doc_id", text).alias("_order")), "shard-rows")
    ranked = with_running_total(rows, ["_source"], "_order", _PLACE[1:], F.lit(1), "_rank")
    counts = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_in_source")).withColumnRenamed("_source", "_s")
    ranked = ranked.join(counts, F.col("_source").eqNullSafe(F.col("_s"))).withColumn(
        "_spread", (F.col("_rank") - 0.5) / F.col("_in_source")).drop("_s")
    placed = with_running_total(materialize(ranked, "shard-ranks"), [], "_spread", _PLACE, F.lit(1), "_place")
    total = max(rows.count(), 1)
    # a shard takes the places from ceil(shard * total / shards) on
    shard = F.expr(f"(_place - 1) * {shards} div {total}")
    first = F.expr(f"(((_place - 1) * {shards} div {total}) * {total} + {shards - 1}) div {shards}")
    return placed.select(
        "_kept.*", F.col("_size").alias("size"), F.col("_text_crc32").alias("text_crc32"),
        shard.cast("int").alias("shard"), (F.col("_place") - 1 - first).alias("slot"))
