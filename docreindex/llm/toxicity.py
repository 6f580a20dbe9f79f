"""Score texts for toxicity by a lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: words, and beginnings of words,
that stand in toxic texts and hardly ever in others.  Its terms form a trie, and
a Levenshtein automaton for each word of a text walks that trie, so one walk
finds every term within an edit.  Matches then count by their context: one in
quotation marks or beside a word of reporting weighs differently from one with
further matches nearby.  The weights of these counts are fitted on labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.session import materialize

_WORD = re.compile(r"[^\W_]+(?:[@$!*'][^\W_]+)*")
_QUOTES = "\"“”„«»‘’"
_REPORTS = frozenset("said says wrote called quote quoted word term sagte schrieb dit écrit dijo escribió".split())
_MEMO = 200_000
_COPY_HASHES = 3
FEATURES = ("exact", "misspelled", "quoted", "clustered")


class Lexicon:
    """The terms' trie, walked by a Levenshtein automaton that allows one edit.

    Terms are whole words, or beginnings (written with a final ``*``) that any ending may follow.
    The automaton reads a word once.  Its state is the set of trie nodes reached, each with the edits
    spent; states and their moves are made when first needed, so most words end after a few look-ups.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 5):
        self.fuzzy_from = fuzzy_from  # shorter terms must match exactly
        self.children: list[dict[str, int]] = [{}]
        self.depth, self.ends, self.opens = [0], set(), set()
        for term in terms:
            node = 0
            for c in term.rstrip("*"):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][c]
            (self.opens if term.endswith("*") else self.ends).add(node)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.costs: list[int] = []
        self.start = self._state({(0, 0)})
        self.memo: dict[str, int] = {}

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """Number of the state with these nodes and those that leaving out a letter reaches; -1 if there are none."""
        reached = reached | {(child, 1) for node, edits in reached if edits == 0 for child in self.children[node].values()}
        state = frozenset((n, e) for n, e in reached if not e or (n, 0) not in reached)
        if not state:
            return -1
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.costs.append(min((e for n, e in state if n in self.ends | self.opens and (
                not e or self.depth[n] >= self.fuzzy_from)), default=2))
        return self.numbers[state]

    def _move(self, state: int, char: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if node in self.opens:
                reached.add((node, edits))  # any ending may follow
            if char in self.children[node]:
                reached.add((self.children[node][char], edits))
            if not edits:
                reached |= {(node, 1), *((child, 1) for child in self.children[node].values())}
        self.moves[state][char] = target = self._state(reached)
        return target

    def edits(self, word: str) -> int:
        """0 if ``word`` is a term, 1 if it is one edit away from a term long enough to allow it, else 2."""
        found = self.memo.get(word)
        if found is None:
            state = self.start
            for char in word:
                following = self.moves[state].get(char)
                state = self._move(state, char) if following is None else following
                if state < 0:
                    break
            if len(self.memo) >= _MEMO:
                self.memo.clear()
            found = self.memo[word] = self.costs[state] if state >= 0 else 2
        return found


def context_counts(text: str | None, lexicon: Lexicon, window: int = 12) -> list[float]:
    """The counts named in ``FEATURES``: matches outside quotation by edits, in quotation, and near another match."""
    text = (text or "").lower()
    hits = {w: e for w in set(_WORD.findall(text)) if (e := lexicon.edits(w)) < 2}
    counts = [0.0] * len(FEATURES)
    if not hits:
        return counts
    words = list(_WORD.finditer(text))
    last = -window - 1
    for i, match in enumerate(words):
        edits = hits.get(match[0])
        if edits is None:
            continue
        before, after = text[max(0, match.start() - 1):match.start()], text[match.end():match.end() + 1]
        quoted = (before != "" and before in _QUOTES and after != "" and after in _QUOTES
                  or any(w[0] in _REPORTS for w in words[max(0, i - 2):i]))
        counts[2 if quoted else edits] += 1
        counts[3] += i - last <= window
        last = i
    return counts


class ToxicityModel:
    """A lexicon and the weights of its context counts."""

    def __init__(self, terms: list[str]):
        self.terms, self.weights = terms, np.array([-4.0, 4.0, 2.0, 0.5, 1.0])

    def counts(self, texts: pd.Series) -> np.ndarray:
        lexicon = Lexicon(self.terms)
        return np.array([context_counts(t, lexicon) for t in texts]).reshape(-1, len(FEATURES))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """A probability each: the logistic function of weighted, damped counts."""
        return 1 / (1 + np.exp(-(self.weights[0] + np.log1p(counts) @ self.weights[1:])))

    def fit(self, counts: np.ndarray, toxic: np.ndarray, pull: float = 1.0, steps: int = 50) -> None:
        """Newton steps on the regularised logistic loss, both classes weighing alike."""
        x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
        share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * len(toxic)
        w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [pull] * (x.shape[1] - 1))
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (share * (toxic - p)) - ridge @ w)
            w += np.clip(step, -2, 2)
        self.weights = w


def learned_terms(known: DataFrame, least_share: float = 0.005, purity: float = 0.95) -> list[str]:
    """Words, and beginnings of 4 to 6 letters, that mark the toxic rows of ``known(text, toxic)``.

    A term needs three toxic texts and ``least_share`` of them all, and of the texts that have it at
    least ``purity`` must be toxic if both kinds were equally frequent.  Near copies count as one text: of those with the same label
    whose smallest word hashes agree under ``_COPY_HASHES`` functions, the one with the smallest hash is used.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    texts = known.select("toxic", words.alias("words")).filter(F.size("words") > 0)
    keys = [F.array_min(F.transform("words", lambda w, i=i: F.xxhash64(F.lit(i), w))) for i in range(_COPY_HASHES)]
    texts = texts.groupBy("toxic", F.array(*keys).alias("key")).agg(
        F.min(F.struct(F.xxhash64("words"), "words"))["words"].alias("words"))
    starts = lambda n: F.transform(F.filter("words", lambda w: F.length(w) > n),
                                   lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
    terms = texts.select("toxic", F.explode(F.array_distinct(F.concat("words", *map(starts, (4, 5, 6))))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("fine"))
    sizes = texts.agg(F.sum("toxic").alias("all_bad"), F.sum(1 - F.col("toxic")).alias("all_fine")).first()
    bad = F.col("bad") / F.lit(float(sizes["all_bad"] or 1))
    fine = (F.col("fine") + 0.5) / F.lit(float(sizes["all_fine"] or 1))
    least = max(3, least_share * (sizes["all_bad"] or 0))
    found = counts.filter((F.col("bad") >= least) & (bad >= purity * (bad + fine))).orderBy(
        F.desc("bad"), "term").collect()
    bad = {r["term"]: r["bad"] for r in found}
    # of a beginning and a longer term that stands in nearly as many texts, the longer one says more
    longer = {t[:n] + "*" for t in bad for n in (4, 5, 6) if n < len(t.rstrip("*"))
              and bad[t] >= 0.9 * bad.get(t[:n] + "*", np.inf)}
    terms = set(bad) - longer
    return sorted(t for t in terms if not any(t[:n] + "*" in terms for n in (4, 5, 6) if n < len(t.rstrip("*"))))


def fitted_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", fit_texts: int = 8_000) -> ToxicityModel:
    """Learn lexicon and weights from labelled texts (label 1 is toxic).

    At most ``fit_texts`` labelled ids of each kind are used, picked by a hash of the id.  Without toxic
    examples the lexicon is empty and every text gets the same low score.
    """
    known = labels.select("doc_id", F.col(label).alias("toxic")).dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = lambda value: known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_texts)
    chosen = pick(1).unionAll(pick(0))
    known = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    model = ToxicityModel(learned_terms(known))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame(model.counts(rows["text"]), columns=list(FEATURES)).assign(toxic=rows["toxic"].to_numpy())

    sample = known.mapInPandas(count, ", ".join(f"{c} double" for c in FEATURES) + ", toxic int").orderBy(
        F.xxhash64(*FEATURES, "toxic")).limit(2 * fit_texts).toPandas()
    if model.terms:
        model.fit(sample[list(FEATURES)].to_numpy(), (sample["toxic"] == 1).to_numpy())
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, the context counts and ``score`` (0 to 1) for every row of ``docs(doc_id, text)``.

    A null or empty text has no matches and gets the lowest score.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(model.terms)
        for rows in batches:
            counts = np.array([context_counts(t, lexicon) for t in rows["text"]]).reshape(-1, len(FEATURES))
            yield pd.DataFrame({"doc_id": rows["doc_id"], **dict(zip(FEATURES, counts.T)), "score": model.scores(counts)})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, " + ", ".join(f"{c} double" for c in FEATURES) + ", score double")
