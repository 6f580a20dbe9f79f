"""Group spelling variants: words one edit apart, of which one is much more frequent.

Two words are near if one code point inserted, deleted or replaced turns one into the
other.  Then their common beginning and their common end together reach at least the longer
word's length less one.  Words are compared in blocks: rows of padded code-point matrices
against rows further on, all at once.

So that only promising words meet, each word stands in a few groups, one for every
stretch of ``STRETCH`` code points in which the edit may lie.  A group's words agree in
everything before and after the stretch, so its size is bounded by the alphabet and not by
the vocabulary, and every near pair counts in one group only, that of its first difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docreindex.session import materialize

#: code points in which the words of a group may differ; longer words have an eighth of their length
STRETCH = 3
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_MOST_COUNTS = 500_000
_BLOCK_ROWS = 200_000
_NEAR = "word string, n_near bigint, near string, near_n bigint"


def word_counts(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters in ``docs(text)``, A-Z in lower case, with their occurrences.

    Shorter and rarer words are left out; a null or empty text has none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                                   ["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                # only ASCII letters change case in bytes
                text = (text.as_py() or "").encode().lower().decode()
                counts.update([w for w in _RUN.findall(text) if len(w) >= least_length])
                if len(counts) > _MOST_COUNTS:
                    yield table()
                    counts.clear()
        yield table()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def grouped(words: DataFrame) -> DataFrame:
    """Each word once for every group: its ``key``, the ``part`` in which the group's words differ, with the code point
    after it, the part's full ``size``, and whether the word is as ``long`` as the group's longest."""
    def groups(longer: int) -> Column:
        length = F.length("word") + longer  # of the longer word of a pair
        stretch = F.greatest(F.lit(STRETCH), F.ceil(length / 8)).cast("int")

        def group(i):
            before, after = i * stretch, F.greatest(length - (i + 1) * stretch, F.lit(0))
            return F.struct(
                F.xxhash64(length, i, F.substring("word", F.lit(1), before), F.right("word", after)).alias("key"),
                F.substring("word", before + 1, F.length("word") - before - after + 1).alias("part"),
                stretch.alias("size"), F.lit(not longer).alias("long"))

        return F.transform(F.sequence(F.lit(0), F.ceil(length / stretch).cast("int") - 1), group)

    return words.select("word", "n", F.inline(F.concat(groups(0), groups(1))))


def _padded(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of each part from its beginning and from its end, padded, and their number."""
    texts = parts.to_pylist()
    sizes = np.array([len(t) for t in texts], np.int64)
    width = max(int(sizes.max(initial=0)), 1)
    ahead = np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)
    back = np.array([t[::-1] for t in texts], f"U{width}").view(np.uint32).reshape(len(texts), width)
    return ahead, back, sizes


def _common(left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many columns agree from the first on, at most ``most``."""
    differ = np.column_stack([left != right, np.ones(len(left), bool)])
    return np.minimum(differ.argmax(axis=1), most)


def near_words(rows: pa.Table) -> pa.RecordBatch:
    """For rows of whole groups, sorted by key: each row's number of near words, and the most frequent one."""
    keys = rows["key"].to_numpy()
    ahead, back, sizes = _padded(rows["part"].combine_chunks())
    long, size = rows["long"].to_numpy(), rows["size"].to_numpy()
    # the best word is the most frequent, then the first by code point
    order = pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.arange(len(rows))
    count, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))
    left = np.searchsorted(keys, keys, "right") - np.arange(len(rows)) - 1  # rows of the group that follow
    one, step = np.flatnonzero(left), 1
    while len(one):
        two = one + step
        most = np.minimum(sizes[one], sizes[two])
        begin = _common(ahead[one], ahead[two], most)
        end = _common(back[one], back[two], most)
        near = ((begin + end >= np.maximum(sizes[one], sizes[two]) - 1) & (begin < size[one]) & (long[one] | long[two])
                & (size[one] == size[two]))
        for own, other in ((one[near], two[near]), (two[near], one[near])):
            count[own] += 1
            best[own] = np.minimum(best[own], rank[other])
        step += 1
        one = one[left[one] >= step]
    found = pa.array(np.flatnonzero(count))
    chosen = pa.array(order[best[found.to_numpy()]])
    return pa.RecordBatch.from_arrays(
        [rows["word"].take(found).combine_chunks(), pa.array(count[found.to_numpy()]),
         rows["word"].take(chosen).combine_chunks(), rows["n"].take(chosen).combine_chunks()], ["word", "n_near", "near", "near_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`near_words` over batches sorted by key, in blocks that hold whole groups."""
    waiting, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        ended = cut or (waiting and waiting[-1].column("key")[-1].as_py() != keys[0])
        if size + cut >= _BLOCK_ROWS and ended:
            yield near_words(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting, size, batch = [], 0, batch.slice(cut)
        waiting.append(batch)
        size += len(batch)
    if waiting:
        yield near_words(pa.Table.from_batches(waiting))


def followed(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: the end of each word's chain of forms, which has no loops.

    Every round doubles the distance covered.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left"), "spelling-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.filter("further is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The form that each word of ``words(word, n)`` is a variant of.

    Returns ``word``; ``form``, its most frequent near word (of equals the first by code point) if that is at
    least ``times`` as frequent, else null; ``root``, where following forms from the word ends; ``n``;
    ``n_near``, how many words are near; and ``form_n``.  Words must be distinct and not null.
    """
    words = materialize(words.select("word", "n"), "words")
    near = grouped(words).repartition("key").sortWithinPartitions("key").mapInArrow(_compare, _NEAR)
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best"))
    chosen = F.when(-F.col("best.n") >= times * F.col("n"), F.col("best"))
    judged = materialize(words.join(near, "word", "left").select(
        "word", chosen["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        (-chosen["n"]).alias("form_n")), "spelling-forms")
    roots = followed(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
