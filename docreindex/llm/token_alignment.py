"""Align the tokens of two tokenizers over the same text, and count which tokens correspond.

Both token sequences spell the same bytes, so each is described by the byte offsets
at which its tokens end.  Where tokens of both end, a group ends; tokens of a group
are linked.  Mostly the sequences run in step, one token against one, so alignment
walks along the current index shift: it compares stretches of doubling length at once,
jumps over those that agree, and settles what lies between two such stretches token by
token, which also gives the shift of the next stretch.

How well a link fits is judged by the corpus: a pair of tokens counts by the number
of documents that link it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.session import materialize

#: most distinct token pairs whose counts are sent to every executor (about 50 bytes each); more are joined by a shuffle
BROADCAST_PAIRS = 2_000_000
_MEMO = 500_000
_LARGE_GROUP = 1 << 12
# both tokenizers treat what follows such a space independently of what stands before
_SPACE = re.compile(r"(?<=\S) ")
_DOUBLE = re.compile(r"\s ")
_LINKED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "links array<struct<a:int,b:int,times:int>>")


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in turn for those from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE (A) and a piece BPE with byte fallback (B), from their files' contents.

    A reads the text with a space before it; B adds that space itself.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = byte_of_letter()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, number in json.loads(byte_level)["model"]["vocab"].items():
            self.bytes_a[number] = bytes(letters[c] for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        if any(re.search("[^▁]▁", n) for n in names):
            raise ValueError("a piece goes on after a space, so texts can't be tokenized in parts")
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in t], np.int64) for t in (self.bytes_a, self.bytes_b))
        self.space = self.b.piece_to_id("▁")  # an empty text gets no piece, but one that ends in a space does
        self.memo: dict[str, tuple[bytes, bytes] | None] = {}

    def _learn(self, parts: list[str]) -> None:
        """Remember the tokens of each part with a space before it, or that they don't spell it.

        All parts are tokenized as one text, so only the last may end in white space.
        A part begins and ends with a group, so its groups are remembered too: every id
        is kept doubled, plus one if the token is the last of its group.
        """
        text = " ".join(parts)
        a, b = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, self.b.encode(text) or [self.space]
        if b"".join([self.bytes_a[i] for i in a]) == f" {text}".encode() == b"".join([self.bytes_b[i] for i in b]):
            cuts = np.cumsum([len(p.encode()) + 1 for p in parts])
            sides = []
            a, b = np.array(a, np.int32), np.array(b, np.int32)
            ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
            for ids, offsets, last in zip((a, b), (ends_a, ends_b), group_ends(ends_a, ends_b)):
                ends = (4 * np.searchsorted(offsets, cuts, "right")).tolist()
                ids = (2 * ids + last).tobytes()
                sides.append([ids[i:j] for i, j in zip([0, *ends], ends)])
            self.memo.update(zip(parts, zip(*sides)))
        elif len(parts) == 1:
            self.memo[text] = None
        else:
            self._learn(parts[:len(parts) // 2])
            self._learn(parts[len(parts) // 2:])

    def aligned(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of A and of B, and the number of each token's group, from 0.

        There are none for a text that is null, empty or not spelled exactly by both.
        """
        parts = (_SPACE.split(text) if text[0] == " " or _DOUBLE.search(text) else text.split(" ")) if text else []
        if len(self.memo) > _MEMO:
            self.memo.clear()
        if unknown := [p for p in set(parts) if p not in self.memo]:
            last = parts[-1]
            if last in unknown and (not last or last[-1].isspace()):
                unknown.remove(last)
                self._learn([last])
            self._learn(unknown)
        found = [self.memo[p] for p in parts]
        if None in found:
            found = []
        a, b = (np.frombuffer(b"".join(side), np.int32) for side in (zip(*found) if found else ((), ())))
        last_a, last_b = a & 1, b & 1
        return a >> 1, b >> 1, np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b


def irregular_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Groups of other than one token each: ``(first, last)`` index in A and in B.

    Both arrays rise and have the same last value.
    """
    a, b, list_a, list_b = ends_a.tobytes(), ends_b.tobytes(), ends_a.tolist(), ends_b.tolist()
    width, n, i, j, found = ends_a.itemsize, len(list_a), 0, 0, []
    while i < n:
        # lengths double until a stretch differs, then halve, which ends at the first difference
        step, rising = 1, True
        while step:
            size = step * width
            if a[i * width:i * width + size] == b[j * width:j * width + size]:
                i, j = i + step, j + step
                step = step * 2 if rising and i < n else step // 2
            else:
                step, rising = step // 2, False
        if i >= n:
            break
        first_a, first_b, x, y = i, j, list_a[i], list_b[j]
        while x != y:
            if x < y:
                i += 1
                x = list_a[i]
            else:
                j += 1
                y = list_b[j]
        found.append((first_a, i, first_b, j))
        i, j = i + 1, j + 1
    return found


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B 1 if it is the last of its group, else 0."""
    sides = [np.ones(len(ends_a), np.int32), np.ones(len(ends_b), np.int32)]
    inner = [[], []]
    for first_a, last_a, first_b, last_b in irregular_groups(ends_a, ends_b):
        inner[0].extend(range(first_a, last_a))
        inner[1].extend(range(first_b, last_b))
    for closes, within in zip(sides, inner):
        closes[within] = 0
    return tuple(sides)


def linked_pairs(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``a << 32 | b`` of all links, and how often each occurs."""
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    large = size_a * size_b > _LARGE_GROUP
    times = np.where(large, 0, size_b)[group_a]
    partner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first_b[group_a], times)
    codes = [np.repeat(a.astype(np.int64), times) << 32 | b[partner]]
    pairs, counts = np.unique(codes[0], return_counts=True)
    if large.any():  # the links of a large group are counted by distinct tokens, not listed
        codes, sums = [pairs], [counts]
        for g in np.flatnonzero(large):
            ids_a, n_a = np.unique(a[first_a[g]:first_a[g] + size_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[first_b[g]:first_b[g] + size_b[g]], return_counts=True)
            codes.append((ids_a.astype(np.int64)[:, None] << 32 | ids_b).ravel())
            sums.append(np.outer(n_a, n_b).ravel())
        pairs, where = np.unique(np.concatenate(codes), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, where, np.concatenate(sums))
    return pairs, counts


class GroupWriter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size_a: int, size_b: int):
        self.words = np.array([f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for mark in marks
                               for i in range(size)], object)
        self.size_a, self.size_b = size_a, size_b

    def text(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> str:
        if not len(a):
            return ""
        closes_a, closes_b = np.append(np.diff(group_a), 1), np.append(np.diff(group_b), 1)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + closes_a * self.size_a
        codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * self.size_a + b + closes_b * self.size_b
        return "".join(self.words[codes].tolist())[:-1]


def _aligned(byte_level: bytes, pieces: bytes, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(byte_level, pieces)
        writer = GroupWriter(len(pair.bytes_a), len(pair.bytes_b))
        for batch in batches:
            rows, pairs, times = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text in batch.column("text"):
                a, b, *groups = pair.aligned(text.as_py())
                codes, counts = linked_pairs(a, b, *groups)
                pairs.append(codes)
                times.append(counts)
                rows.append((len(a), len(b), int(groups[0][-1]) + 1 if len(a) else 0, int(counts.sum()),
                             sha256(writer.text(a, b, *groups).encode()).hexdigest() if len(a) else ""))
            ends = pa.array(np.cumsum([len(p) for p in pairs]).astype(np.int32))
            codes, times = np.concatenate(pairs), np.concatenate(times)
            links = pa.StructArray.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array(codes.astype(np.int32)),
                                                pa.array(times.astype(np.int32))], ["a", "b", "times"])
            *counts, digests = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(digests, pa.string()), pa.ListArray.from_arrays(ends, links)],
                [*columns, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
    return run


def aligned_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Alignment of both tokenizers for every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links, ``n_best`` (links
    that no other token of B beats for their token of A, by documents), ``count_sum`` (documents of each link's pair,
    summed) and ``groups_sha256`` (of the groups as :class:`GroupWriter` writes them).  A text that is null,
    empty or not spelled exactly by both tokenizers has no tokens, zeros and an empty digest.  Rows
    that repeat an id are separate documents.  The driver reads both files, which are a few MB.
    """
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        run = _aligned(a.read(), b.read(), ["doc_id"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {_LINKED}").withColumn(
        "row", F.monotonically_increasing_id()), "token-links")
    links = rows.select("row", F.inline("links"))
    counts = materialize(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")), "token-pairs")
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = counts.join(best, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    scores = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.drop("links").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("bigint").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"), "groups_sha256")
