"""Exact near-duplicate groups of documents by Jaccard similarity of word shingles.

A document is the set of its distinct word shingles.  Two documents link when
the similarity of their sets reaches the threshold, and the result names for
each document the smallest document id it can reach over links.

1. Documents with equal sets collapse to one class, whatever their number.
2. Min-hash bands put classes that may link into one family.  A band key is
   shared through its smallest class, so a key held by n classes costs n rows.
   At the threshold itself a link escapes all bands with a probability below
   one in ten million; above it, sooner less.
3. The sets of each family are compared in tiles: documents are banded by set
   size, since sets of very different sizes cannot link, and large bands are cut
   into blocks, so a tile holds a bounded number of shingles.  In a tile, bit
   counts of hashed bitmaps bound each overlap from above, and pairs that may
   still reach the threshold are settled by intersecting the sorted sets.
   Documents already joined are not compared again, and a tile returns a
   spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docreindex.llm.components import connected_components
from docreindex.llm.words import mix, rows_of_words, shingles
from docreindex.session import materialize

BANDS, BAND_ROWS = 32, 4
TILE_SHINGLES = 1_000_000
_SIGNATURE = "doc_id bigint, row_hash bigint, n_shingles bigint, set_id bigint, bands array<bigint>"


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def band_keys(items: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """Keys of one set: two sets of similarity s share a given key with probability s ** rows."""
    factors = _multipliers(bands * rows)[:, None]
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    products = np.empty((bands * rows, 512), np.uint64)
    for i in range(0, len(items), 512):
        part = items[None, i:i + 512]
        np.minimum(least, np.multiply(factors, part, out=products[:, :part.shape[1]]).min(axis=1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for part in least.reshape(bands, rows).T:
        keys = mix(keys * np.uint64(31) + part)
    return keys


def _set_id(items: np.ndarray) -> np.uint64:
    with np.errstate(over="ignore"):
        return mix(np.array([mix(items).sum() + np.uint64(len(items))], np.uint64))[0]


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, counts, sets, keys = len(batch), [], [], []
            for _, words in rows_of_words(batch.column("text"), lower=True):
                items = np.unique(shingles(words, size))
                counts.append(len(items))
                sets.append(_set_id(items).view(np.int64) if len(items) else None)
                keys.append(band_keys(items).view(np.int64) if len(items) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            values = np.concatenate(keys) if n else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_hash"), pa.array(counts, pa.int64()),
                 pa.array(sets, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["doc_id", "row_hash", "n_shingles", "set_id", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingles(words, size)).tobytes()
                    for _, words in rows_of_words(batch.column("text"), lower=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("family"), batch.column("set_id"), batch.column("n_shingles"),
                 pa.array(sets, pa.binary())], ["family", "set_id", "n_shingles", "items"])
    return run


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One bitmap a set, about two bits for each item of the largest, 16,384 bits at most."""
    bits = min(1 << 14, max(256, 1 << (2 * max(map(len, sets)) - 1).bit_length()))
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for row, items in zip(maps, sets):
        flags = np.zeros(bits, np.uint8)
        flags[(items >> np.uint64(20)) & np.uint64(bits - 1)] = 1
        row[:] = np.packbits(flags)
    return maps.view(np.uint64)


def linked_forest(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join what is linked among ``sets``: a spanning forest of the graph of all links.

    ``sides`` marks the two blocks of a tile; pairs within a block are left to that block's own
    tile unless all sides are equal.
    """
    sizes = np.array([len(s) for s in sets])
    maps = _bitmaps(sets)
    left = np.argsort(sizes, kind="stable")
    across = len(np.unique(sides)) > 1
    forest = []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            u = queue.pop()
            low = np.searchsorted(sizes[left], sizes[u] * percent / 100, "left")
            high = np.searchsorted(sizes[left], sizes[u] * 100 / percent, "right")
            near = left[low:high]
            if across:
                near = near[sides[near] != sides[u]]
            total = sizes[near] + sizes[u]
            differ = np.bitwise_count(maps[near] ^ maps[u]).sum(axis=1, dtype=np.int64)
            near = near[(100 + percent) * (total - differ) >= 2 * percent * total]
            if not len(near):
                continue
            found = np.zeros(len(near), bool)
            for i in range(0, len(near), 512):
                part = near[i:i + 512]
                items = np.concatenate([sets[v] for v in part])
                at = np.minimum(np.searchsorted(sets[u], items), sizes[u] - 1)
                starts = np.cumsum(sizes[part]) - sizes[part]
                common = np.add.reduceat((sets[u][at] == items).astype(np.int64), starts)
                found[i:i + 512] = (100 + percent) * common >= percent * (sizes[part] + sizes[u])
            near = near[found]
            forest += [(u, v) for v in near]
            queue += list(near)
            left = left[~np.isin(left, near)]
    return forest


def _tile_links(percent: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("set_id")
        ids = tile["set_id"].to_numpy()
        forest = linked_forest([np.frombuffer(b, np.uint64) for b in tile["items"]],
                               tile["side"].to_numpy(), percent)
        return pd.DataFrame({"a": [ids[u] for u, _ in forest], "b": [ids[v] for _, v in forest]}, dtype="int64")
    return run


def tiled(sets: DataFrame, stats: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """Repeat each set for every tile it takes part in: columns ``tile`` (a string) and ``side``.

    A family within ``tile_shingles`` is one tile.  In a larger one, a band of sizes is a factor
    of ``100 / percent`` wide, so links stay within a band or reach the next one.
    """
    width = math.log(100 / percent)
    band = F.floor(F.log("n_shingles") / F.lit(width)).cast("int")
    blocks = F.ceil(F.col("band_shingles") / F.lit(tile_shingles / 2)).cast("int")
    per_band = stats.withColumn("band", band).groupBy("family", "band").agg(F.sum("n_shingles").alias("band_shingles"))
    whole = per_band.groupBy("family").agg(F.sum("band_shingles").alias("family_shingles"))
    large = whole.filter(F.col("family_shingles") > tile_shingles)
    cut = per_band.join(large, "family", "left_semi").withColumn("blocks", blocks).select("family", "band", "blocks")
    beside = lambda step, name: cut.select("family", (F.col("band") + step).alias("band"), F.col("blocks").alias(name))
    cut = cut.join(beside(1, "below"), ["family", "band"], "left").join(beside(-1, "above"), ["family", "band"], "left")
    placed = sets.withColumn("band", band).join(cut, ["family", "band"], "left").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.coalesce("blocks", F.lit(1))).cast("int"))
    tile = lambda low_band, i, high_band, j, side: F.struct(
        F.concat_ws("-", low_band, i, high_band, j).alias("tile"), side.cast("int").alias("side"))
    others = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    mine, b = F.col("band"), F.col("block")
    tiles = F.when(F.col("blocks").isNull(), F.array(tile(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0)))).otherwise(
        F.concat(
            F.transform(others("blocks"), lambda j: tile(mine, F.least(b, j), mine, F.greatest(b, j), b > j)),
            F.transform(others("above"), lambda j: tile(mine, b, mine + 1, j, F.lit(0))),
            F.transform(others("below"), lambda j: tile(mine - 1, j, mine, b, F.lit(1)))))
    return placed.select("family", "set_id", "items", F.explode(tiles).alias("t")).select(
        "family", "set_id", "items", "t.tile", "t.side")


def grouped(docs: DataFrame, size: int = 5, percent: int = 80, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """``doc_id, row_hash, n_shingles, set_id, group`` for every row of ``docs(doc_id, text)``.

    ``row_hash`` is a hash of id and text; rows of one ``group`` are linked.  Texts without words have
    neither ``set_id`` nor ``group``.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"))
    rows = materialize(docs.mapInArrow(_signatures(size), _SIGNATURE), "signatures")
    keys = rows.select("set_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).filter(
        "first < last").select("key", "first")
    families = connected_components(
        keys.join(shared, "key").select("first", "set_id").filter("first <> set_id"), "first", "set_id").select(
        F.col("node").alias("set_id"), F.col("component").alias("family"))

    # one row stands for all with the same set
    chosen = materialize(rows.filter("set_id is not null").groupBy("set_id", "n_shingles").agg(
        F.min("row_hash").alias("row_hash")).join(families, "set_id"), "family-members")
    # family members grow with the corpus, so they are merged with the texts at every size, never broadcast
    sets = docs.join(chosen.hint("merge"), "row_hash").select("family", "set_id", "n_shingles", "text").mapInArrow(
        _sets(size), "family bigint, set_id bigint, n_shingles bigint, items binary")
    links = tiled(sets, chosen, percent, tile_shingles).groupBy("family", "tile").applyInPandas(
        _tile_links(percent), "a bigint, b bigint")
    groups = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    return rows.drop("bands").join(groups, "set_id", "left").select(
        "doc_id", "row_hash", "n_shingles", "set_id", F.coalesce("group", "set_id").alias("group"))


def near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    A text with fewer than ``size`` words is one shingle; an empty or null text has none and links
    with nothing.  Equal texts link.  Rows that repeat a ``doc_id`` are kept and judged by their own
    text.  A null id never names a component unless all its members' ids are null.
    """
    rows = grouped(docs, **options)
    named = rows.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(named, "group", "left").select("doc_id", "n_shingles", F.when(
        F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The row of ``docs`` with the smallest id in each near-duplicate group, and all without words, columns unchanged."""
    rows = grouped(docs, **options)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash"))["row_hash"]
    kept = rows.filter("group is not null").groupBy("group").agg(first.alias("row_hash")).select(
        "row_hash", F.lit(1).alias("_most")).unionAll(
        rows.filter("group is null").groupBy("row_hash").agg(F.count(F.lit(1)).cast("int").alias("_most")))
    # rows equal in id and text share a hash, and only one of them stays
    number = F.row_number().over(Window.partitionBy("row_hash").orderBy("_most"))
    return docs.select(F.struct(*docs.columns).alias("_kept"), F.xxhash64("doc_id", "text").alias("row_hash")).join(
        kept.hint("merge"), "row_hash").withColumn("_number", number).filter("_number <= _most").select("_kept.*")
