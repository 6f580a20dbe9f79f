"""Quality rules for documents: fixed limits, then an isolation forest over the rules' statistics.

The statistics of a text (symbols, capitals, repeated lines and passages) come from one pass over its bytes.  Random splits of
those statistics isolate an unusual document after few steps, so a short mean
path marks an anomaly.  The forest is fitted on labelled good documents, and the
path length below which a document goes is calibrated on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.llm.words import hash_words, mix, text_slices, word_bounds

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_chars")
_COUNT_TYPES = ", ".join(f"{c} bigint" for c in COUNTS)
SYMBOLS = b"#*$%&|<>"


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters)] = 1
    return table


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs twice or more, and whether it is one beyond the first of its equals."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, earlier


def count_texts(texts: pa.Array) -> np.ndarray:
    """The statistics named in ``COUNTS`` for every text, one row each."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    tables = _flags(SYMBOLS), _flags(bytes(range(65, 91)))
    for first, data, offsets in text_slices(texts):
        n = len(offsets) - 1
        rows = np.arange(n)
        starts, ends, at = word_bounds(data, offsets)
        per_row = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        whole = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        counts = np.diff(at)
        word_row = np.repeat(rows, counts)
        chars = np.bincount(word_row, whole[ends] - whole[starts], n).astype(np.int64)
        salt = mix(rows.astype(np.uint64) + np.uint64(1))
        words = hash_words(data, starts, ends)

        # a line runs from a row's start or a line feed to the next one
        feeds = np.flatnonzero(data == 10)
        line_starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
        row_of = np.searchsorted(offsets[:-1], line_starts, "right") - 1
        cuts = np.searchsorted(feeds, line_starts)
        line_ends = np.minimum(np.append(feeds, len(data))[cuts], offsets[row_of + 1])
        # a line feed at the very end of a row opens a last, empty line, which may carry the next row's number
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends, row_of = line_starts[filled], line_ends[filled], row_of[filled]
        line_starts, only = np.unique(line_starts, return_index=True)
        line_ends, row_of = line_ends[only], row_of[only]
        _, copied = _repeats(hash_words(data, line_starts, line_ends) ^ salt[row_of])

        # words inside a run of three that the text has more than once
        covered = np.zeros(len(words) + 2, bool)
        if len(words) > 2:
            triple = mix(mix(words[:-2]) * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:]
            inside = np.flatnonzero(word_row[:-2] == word_row[2:])
            again, _ = _repeats(mix(triple[inside]) ^ salt[word_row[inside]])
            for step in range(3):
                covered[inside[again] + step] = True
        symbols, capitals = (per_row(table[data]) for table in tables)
        out[first:first + n] = np.stack([
            counts, chars, symbols, np.bincount(row_of[copied], minlength=n),
            np.bincount(word_row[covered[:len(words)]], minlength=n), np.bincount(row_of, minlength=n),
            capitals, np.diff(whole[offsets])], axis=1)
    return out


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = count_texts(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T)],
                                         [batch.schema.names[0], *COUNTS])


def features(counts: pd.DataFrame) -> np.ndarray:
    """Logarithms of the rates the rules look at; they do not depend on a text's length."""
    c = counts.astype("float64")
    words = c["n_words"].clip(lower=1)
    rates = [c["n_symbols"] / words, c["n_repeat_words"] / words, c["n_dup_lines"] / c["n_lines"].clip(lower=1),
             c["n_capitals"] / c["n_chars"].clip(lower=1)]
    return np.log(np.stack(rates, axis=1) + 0.01)


class IsolationForest:
    """Random splits that set apart what lies away from ``known`` rows.

    Splits are drawn over the whole box from ``low`` to ``high``, not only where ``known`` has rows,
    so a region that known rows never reach is split off early.
    """

    def __init__(self, known: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, rows: int = 1024,
                 seed: int = 5):
        random, self.trees = np.random.default_rng(seed), []
        self.depth = int(np.ceil(np.log2(rows))) + 2
        for _ in range(trees):
            nodes: list[list[float]] = []
            self._grow(known[random.permutation(len(known))[:rows]], low, high, 0, nodes, random)
            self.trees.append(np.array(nodes))

    @staticmethod
    def _mean_path(n: int) -> float:
        """Expected steps to isolate one of ``n`` rows."""
        return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def _grow(self, data: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, nodes: list, random) -> int:
        """Append the tree over ``data`` as rows (feature, split, left, right, path length); return its root."""
        at = len(nodes)
        nodes.append([0, np.inf, at, at, depth + self._mean_path(len(data))])
        if depth < self.depth and len(data) > 1:
            feature = random.integers(len(low))
            split = random.uniform(low[feature], high[feature])
            below = data[:, feature] <= split
            upto, beyond = high.copy(), low.copy()
            upto[feature] = beyond[feature] = split
            left = self._grow(data[below], low, upto, depth + 1, nodes, random)
            right = self._grow(data[~below], beyond, high, depth + 1, nodes, random)
            nodes[at] = [feature, split, left, right, 0]
        return at

    def path_lengths(self, data: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total, rows = np.zeros(len(data)), np.arange(len(data))
        for tree in self.trees:
            at = np.zeros(len(data), int)
            for _ in range(self.depth):
                node = tree[at]
                at = np.where(data[rows, node[:, 0].astype(int)] <= node[:, 1], node[:, 2], node[:, 3]).astype(int)
            total += tree[at, 4]
        return total / len(self.trees)


def calibrated_threshold(paths: np.ndarray, good: np.ndarray, good_cost: float = 10.0) -> float:
    """The path length below which rows go: the least cost, where losing a good row costs ``good_cost`` bad ones."""
    order = np.argsort(paths)
    paths, good = paths[order], good[order]
    cost = np.concatenate([[0.0], np.cumsum(np.where(good, good_cost, -1.0))])
    edges = np.concatenate([[-np.inf], (paths[1:] + paths[:-1]) / 2, [np.inf]])
    apart = np.concatenate([[True], paths[1:] > paths[:-1], [True]])
    return float(edges[apart][np.argmin(cost[apart])])


class QualityRules:
    """Fixed limits, and a forest with its threshold if labelled good rows were there to fit one."""

    def __init__(self, min_words: int = 50, max_repeated_percent: int = 50):
        self.min_words, self.max_repeated_percent = min_words, max_repeated_percent
        self.forest: IsolationForest | None = None
        self.threshold = -np.inf

    def failed(self, counts: pd.DataFrame) -> np.ndarray:
        """Too few words, or too many of them in runs of three that repeat."""
        repeated = 100 * counts["n_repeat_words"] > self.max_repeated_percent * counts["n_words"]
        return ((counts["n_words"] < self.min_words) | repeated).to_numpy()

    def judged(self, texts: pa.Array) -> pd.DataFrame:
        """Statistics, ``base_failed``, ``path_length`` and ``kept`` of each text."""
        counts = pd.DataFrame(count_texts(texts), columns=list(COUNTS))
        failed = self.failed(counts)
        paths = self.forest.path_lengths(features(counts)) if self.forest else np.full(len(counts), np.inf)
        return counts.assign(base_failed=failed, path_length=paths, kept=~failed & (paths >= self.threshold))


def fitted_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_rows: int = 20_000,
                 **limits) -> QualityRules:
    """Fit the forest on labelled rows that pass the fixed limits; label 1 is good.

    At most ``fit_rows`` labelled ids are used, picked by a hash of the id; only their statistics
    reach the driver.  Null labels are left out; an id labelled twice counts once.
    """
    rules = QualityRules(**limits)
    known = labels.select("doc_id", F.col(label).alias("_label")).dropna().groupBy("doc_id").agg(
        F.max("_label").alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = chosen.select("_label", "text").mapInArrow(_count_batches, "_label int, " + _COUNT_TYPES).orderBy(
        F.xxhash64(*COUNTS)).limit(fit_rows).toPandas()
    sample = sample[~rules.failed(sample)]
    good = sample["_label"].to_numpy() == 1
    if good.any():
        seen = features(sample)
        rules.forest = IsolationForest(seen[good], *np.quantile(seen, [0.001, 0.999], axis=0))
        rules.threshold = calibrated_threshold(rules.forest.path_lengths(seen), good)
    return rules


def with_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``doc_id``, statistics and verdict for every row of ``docs(doc_id, text)``, each by its own text.

    A null or empty text has zero statistics and fails a lower limit on words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = pa.RecordBatch.from_pandas(rules.judged(batch.column("text")), preserve_index=False)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *judged.columns], ["doc_id", *judged.schema.names])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id bigint, {_COUNT_TYPES}, base_failed boolean, path_length double, kept boolean")


def good_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rules.judged(batch.column(text))["kept"].to_numpy()))

    return docs.mapInArrow(run, docs.schema)
