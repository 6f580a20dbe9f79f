"""Find benchmark passages inside documents, also when they were slightly edited.

By the q-gram lemma, a passage of m bytes within k edits keeps at least
m + 1 - q - k * q of its q-grams, and their places shift by k at most.  So shared
q-grams are counted by diagonal (place in the text minus place in the passage)
in bands that overlap by half, and only regions whose band holds enough of them
are aligned, again within a band of diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.llm.words import lower_ascii, text_slices

Q = 8
_TABLE_BITS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 8 << 20


def plain(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and every kind of white space as a space."""
    data = lower_ascii(data)
    data[(data - np.uint8(9)) < 5] = 32
    return data


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of 8 bytes as one number."""
    x = data.astype(np.uint64)
    for shift in (1, 2, 4):
        x = x[:-shift] | (x[shift:] << np.uint64(8 * shift)) if len(x) > shift else x[:0]
    return x


def banded_edits(passage: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int]:
    """Least edits that turn ``passage`` into any stretch of ``text``, as ``(edits, start, end)`` of that stretch.

    ``edits`` is over ``most`` if no stretch is near enough.
    """
    # room for diagonals that leave the text: no passage has a zero byte
    spare = np.zeros(most, np.uint8)
    text = np.concatenate([spare, text, spare])
    m, width = len(passage), len(text) - len(passage) + 1
    if width < 1:
        return most + 1, 0, 0
    far = 1 << 20
    steps = np.arange(width)
    # cost[e]: edits for the passage so far against text up to that length plus e; begun[e]: where that stretch starts
    cost, begun = np.zeros(width, np.int64), steps.copy()
    for i in range(m):
        here = cost + (text[i:i + width] != passage[i])
        skipped = np.append(cost[1:], far) + 1
        take = skipped < here
        here, begun = np.where(take, skipped, here), np.where(take, np.append(begun[1:], 0), begun)
        packed = np.minimum.accumulate(((here - steps + width) << 32) | steps)
        source = packed & 0xFFFFFFFF
        cost, begun = here[source] + steps - source, begun[source]
        if cost.min() > most:
            return most + 1, 0, 0
    best = int(np.argmin(cost))
    return int(cost[best]), max(int(begun[best]) - most, 0), min(m + best, len(text) - most) - most


class PassageIndex:
    """The q-grams of a bounded block of passages."""

    def __init__(self, ids: list, texts: list[str], edit_share: float = 0.08):
        self.ids = ids
        self.passages = [plain(np.frombuffer(t.strip().encode(), np.uint8)) for t in texts]
        sizes = np.array([len(p) for p in self.passages])
        # fewer edits for a short passage, so that it must keep at least one q-gram
        self.most = np.maximum(0, np.minimum((sizes * edit_share).astype(int), (sizes - Q) // Q))
        self.least = sizes + 1 - Q - self.most * Q
        found = [grams(p) for p in self.passages]
        keys = np.concatenate([*found, np.zeros(0, np.uint64)])
        order = np.argsort(keys)
        self.item = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in found], np.zeros(0, int)])[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[(self.keys * _FACTOR) >> np.uint64(64 - _TABLE_BITS)] = True

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """``(row, passage, edits, start, end)`` in bytes: the best match of each passage in each text."""
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for first, data, offsets in text_slices(texts):
            data = plain(data)
            codes = grams(data)
            at = np.flatnonzero(self.table[(codes * _FACTOR) >> np.uint64(64 - _TABLE_BITS)])
            key = np.minimum(np.searchsorted(self.keys, codes[at]), len(self.keys) - 1) if len(self.keys) else at[:0]
            real = self.keys[key] == codes[at] if len(self.keys) else np.zeros(0, bool)
            at, key = at[:len(real)][real], key[real]
            row = np.searchsorted(offsets, at, "right") - 1
            inside = at + Q <= offsets[row + 1]
            at, key, row = at[inside], key[inside], row[inside]
            times = self.count[key]
            entry = np.repeat(self.first[key] - np.cumsum(times) + times, times) + np.arange(times.sum())
            item, row = self.item[entry], np.repeat(row, times)
            diagonal = np.repeat(at - offsets[row[np.cumsum(times) - times]] if len(at) else at, times) - self.place[entry]
            band = (diagonal + (1 << 31) // 2) // (self.most[item] + 1)
            bands, hits = np.unique(((row * len(self.ids) + item) << 32) | band, return_counts=True)
            beside = np.concatenate([np.where(np.diff(bands) == 1, hits[1:], 0), [0]]) if len(bands) else hits
            before = np.concatenate([[0], np.where(np.diff(bands) == 1, hits[:-1], 0)]) if len(bands) else hits
            which = (bands >> 32) % max(len(self.ids), 1)
            # a band with the next one, or the last band of such a pair alone
            for i in np.flatnonzero((hits + beside >= self.least[which]) | (hits + before >= self.least[which]) & (beside == 0)):
                place, p = divmod(int(bands[i]) >> 32, len(self.ids))
                most, passage = int(self.most[p]), self.passages[p]
                start = (int(bands[i]) & 0xFFFFFFFF) * (most + 1) - (1 << 31) // 2
                low = max(int(offsets[place]) + start - 2 * most - 1, int(offsets[place]))
                high = min(int(offsets[place]) + start + len(passage) + 4 * most + 3, int(offsets[place + 1]))
                region = data[low:high]
                exact = region.tobytes().find(passage.tobytes())
                edits, begin, end = (0, exact, exact + len(passage)) if exact >= 0 else banded_edits(
                    passage, region, most)
                best = (edits, low - int(offsets[place]) + begin, low - int(offsets[place]) + end)
                if edits <= most and best < found.get((first + place, p), (most + 1,)):
                    found[first + place, p] = best
        return [(row, p, *best) for (row, p), best in sorted(found.items())]


def passage_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, **options) -> Iterator[PassageIndex]:
    """Indexes over ``benchmark(item_id, text)``, each over at most about ``block_bytes`` of passages.

    A passage under 8 bytes cannot be told from chance and is left out, as is a null text.
    """
    usable = benchmark.select("item_id", "text").filter(F.octet_length(F.trim("text")) >= Q)
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    for i in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).orderBy("item_id", "text").collect()
        yield PassageIndex([r["item_id"] for r in rows], [r["text"] for r in rows], **options)


def contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``doc_id, item_id, edits, start_byte, end_byte``: each passage found in each row of ``docs(doc_id, text)``.

    A passage counts if the text has it with at most ``edit_share`` of its bytes edited, letter case of
    A-Z and the kind of white space aside.  Null and empty texts have none.  Passages repeated in the
    benchmark are reported each under its own id.
    """
    def search(index: PassageIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = index.matches(batch.column("text"))
                ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                items = pa.array([index.ids[r[1]] for r in rows], pa.int64())
                rest = [pa.array([r[i] for r in rows], pa.int64()) for i in (2, 3, 4)]
                yield pa.RecordBatch.from_arrays([ids, items, *rest], ["doc_id", "item_id", "edits", "start_byte", "end_byte"])
        return run

    schema = "doc_id bigint, item_id bigint, edits bigint, start_byte bigint, end_byte bigint"
    found = [docs.select("doc_id", "text").mapInArrow(search(i), schema) for i in passage_blocks(benchmark, **options)]
    result = found[0] if found else docs.sparkSession.createDataFrame([], schema)
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    text = docs.columns.index("text")

    def without(index: PassageIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[r[0] for r in index.matches(batch.column(text))]] = False
                yield batch.filter(pa.array(keep))
        return run

    for index in passage_blocks(benchmark, **options):
        docs = docs.mapInArrow(without(index), docs.schema)
    return docs
