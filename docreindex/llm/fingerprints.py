"""Short fingerprints of whole texts, from which the likeness of two texts can be told.

A text's prefix hashes, values of a polynomial in a fixed base modulo a prime, give the
hash of any span by one subtraction, so two spans of equal length can be compared
wherever they stand, and binary search finds how far two texts agree.

A fingerprint keeps the prefix hashes of a few places only.  Some stand at even steps, and
tell how far two texts agree from their beginnings on.  The others are where the spans of
``SPAN`` code points with the smallest hashes begin.  The same passage has the same such
places in any text, so they line up what two texts share, also after an insertion, and
the prefix hashes kept there tell whether all between two of them agrees.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

SPAN = 12
PLACES = 16
_PRIME = (1 << 31) - 1
_BASES = (1_103_515_243, 1_597_334_677)
_BLOCK = 1 << 20
_STEP = _PRIME + 1  # marks a place at an even step or the text's end; no span has this hash
_ENTRY = np.dtype([("at", "<u4"), ("span", "<u4"), ("hash", "<u4", 2)])


def _folded(x: np.ndarray) -> np.ndarray:
    """An equal value modulo the prime, below 2 ** 33."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


def _residue(x: np.ndarray) -> np.ndarray:
    return x % np.uint64(_PRIME)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, _residue(out * np.uint64(pow(base, len(out), _PRIME)))])
    return out[:n]


_UP = [_powers(b, _BLOCK + SPAN) for b in _BASES]
_DOWN = _powers(pow(_BASES[0], -1, _PRIME), _BLOCK + SPAN)


def code_points(text: str | None) -> np.ndarray:
    """The text's code points plus 1, so that none is 0; a null text has none."""
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


@dataclass
class Prefixes:
    """Places ``at`` of a text, in order, and the hashes of what stands before each."""

    at: np.ndarray
    hashes: np.ndarray

    def agrees(self, i: int, j: int, other: Prefixes, k: int, m: int) -> bool:
        """Whether the span between this text's places ``i`` and ``j`` equals the other's between ``k`` and ``m``."""
        if self.at[j] - self.at[i] != other.at[m] - other.at[k]:
            return False
        own, its = int(self.at[i]), int(other.at[k])
        # each hash holds its span's place as a power of the base, which the other's place makes up for
        return all((int(self.hashes[j, b]) - int(self.hashes[i, b])) * pow(base, its, _PRIME) % _PRIME
                   == (int(other.hashes[m, b]) - int(other.hashes[k, b])) * pow(base, own, _PRIME) % _PRIME
                   for b, base in enumerate(_BASES))


def all_prefixes(codes: np.ndarray) -> Prefixes:
    """Prefix hashes of every place of a text, its end included."""
    sums = [np.append(np.uint64(0), _residue(np.cumsum(_residue(codes * _powers(b, len(codes)))))) for b in _BASES]
    return Prefixes(np.arange(len(codes) + 1), np.column_stack(sums))


def common_extension(left: Prefixes, i: np.ndarray, right: Prefixes, j: np.ndarray) -> int:
    """How many of the places ``i[1:]`` and ``j[1:]`` the texts reach in agreement from ``i[0]`` and ``j[0]`` on."""
    low, high = 0, min(len(i), len(j)) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if left.agrees(i[0], i[middle], right, j[0], j[middle]):
            low = middle
        else:
            high = middle - 1
    return low


def _smallest(entries: np.ndarray, places: int) -> np.ndarray:
    """The first entries of the ``places`` smallest span hashes."""
    return entries[np.unique(entries["span"], return_index=True)[1][:places]]


def fingerprint(text: str | None, places: int = PLACES) -> str:
    """The fingerprint, as text: equal for equal texts, of bounded length; a null text counts as empty.

    Texts are read in blocks, so memory beyond the text itself is bounded.
    """
    codes = code_points(text)
    step = 1 << max(0, (len(codes) // places).bit_length())
    chosen, steps, before = np.zeros(0, _ENTRY), [], [0, 0]
    for start in range(0, len(codes), _BLOCK):
        part = codes[start:start + _BLOCK + SPAN - 1]
        sums = [np.append(np.uint64(0), np.cumsum(_folded(part * up[:len(part)]))) for up in _UP]

        def entries(at: np.ndarray, spans: np.ndarray | int) -> np.ndarray:
            found = np.zeros(len(at), _ENTRY)
            found["at"], found["span"] = at + start, spans
            for b, base in enumerate(_BASES):
                found["hash"][:, b] = _residue(_residue(sums[b][at]) * np.uint64(pow(base, start, _PRIME)) + np.uint64(before[b]))
            return found

        size, n = min(_BLOCK, len(codes) - start), len(part) - SPAN + 1
        steps.append(entries(np.arange(-start % step, size, step), _STEP))
        if n > 0:
            spans = _residue(_residue(sums[0][SPAN:] - sums[0][:n]) * _DOWN[:n])
            near, take = np.arange(n), 4 * places
            while take < n:
                near = np.flatnonzero(spans <= np.partition(spans, take)[take])
                if len(np.unique(spans[near])) >= places:
                    break
                near, take = np.arange(n), take * 16
            chosen = _smallest(np.concatenate([chosen, _smallest(entries(near, spans[near]), places)]), places)
        before = [(x + int(s[size]) * pow(base, start, _PRIME)) % _PRIME for x, s, base in zip(before, sums, _BASES)]
    end = np.array([(len(codes), _STEP, before)], _ENTRY)
    return b64encode(np.sort(np.concatenate([*steps, chosen, end]), order=["at", "span"]).tobytes()).decode()


def likeness(left: str, right: str) -> float:
    """The share of the longer text that both texts are found to have in common, from their fingerprints."""
    if left == right:
        return 1.0
    entries = [np.frombuffer(b64decode(x), _ENTRY) for x in (left, right)]
    one, two = (Prefixes(e["at"].astype(np.int64), e["hash"]) for e in entries)
    longest = int(max(one.at[-1], two.at[-1]))
    if not min(one.at[-1], two.at[-1]):
        return 0.0
    _, i, j = np.intersect1d(one.at, two.at, return_indices=True)
    common = begun = int(one.at[i[common_extension(one, i, two, j)]])
    _, i, j = np.intersect1d(entries[0]["span"], entries[1]["span"], return_indices=True)
    beyond = (entries[0]["span"][i] != _STEP) & (one.at[i] >= begun)
    i, j = i[beyond], j[beyond]
    order = np.argsort(i)
    i, j = i[order], j[order]
    k = 0
    while k < len(i):
        reached = common_extension(one, i[k:], two, j[k:])
        common += int(one.at[i[k + reached]] - one.at[i[k]])
        k += reached + 1
        # the span that begins at a shared place is shared as well
        common += min(SPAN, int(one.at[i[k]] if k < len(i) else longest) - int(one.at[i[k - 1]]))
    return min(common / longest, 1.0)


@F.pandas_udf(StringType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """Column form of :func:`fingerprint`."""
    return texts.map(fingerprint)


@F.pandas_udf(DoubleType())
def likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    """Column form of :func:`likeness`."""
    return pd.Series([likeness(a, b) for a, b in zip(left, right)], dtype=float)
