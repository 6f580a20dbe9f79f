"""Find near-duplicate passages that documents share, whatever surrounds them.

A passage is a run of ``PASSAGE`` words; two are near duplicates if their sets of five-word
shingles reach a Jaccard similarity of ``LEAST`` and they begin and end alike.

For a hash function, the shingle with the smallest hash of a passage is the same for many
passages of a text: for all that lie in a node of the Cartesian tree over its hashes.  So a
text's passages fall into few compact windows, each with the smallest shingle as its centre, and
near duplicates have windows with the same centre, with a probability equal to their
similarity.  ``FUNCTIONS`` independent functions leave under one in a hundred out, or one in
twenty where two differences lie close together in the middle of a passage.

Windows carry a code for each word.  Those with a common centre are joined interval against
interval: shingles are matched, and every passage around the centres is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docreindex.llm.words import hash_words, lower_ascii, mix, shingles, text_slices, word_bounds

SIZE = 5
PASSAGE = 51
LEAST = 0.8
FUNCTIONS = 3
_PLACES = np.uint64((1 << 24) - 1)
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_SLICE_BYTES = 1 << 20
_ITEMS = PASSAGE - SIZE + 1
#: words kept on either side of a window's centre, and of a whole window, in packs of five
_CENTRE = 60
_PACK = 5
_WIDTH = -(-(2 * _CENTRE + SIZE) // _PACK) * _PACK
#: words are told apart by a code from 1 on, of which a pack fits into 32 bits; 0 stands for no word
_CODES = 84
_POWERS = np.uint32(_CODES) ** np.arange(_PACK, dtype=np.uint32)
_CUTS = np.uint64(_CODES) ** np.arange(_PACK + 1, dtype=np.uint64)
#: near duplicates share the words beside the centre on one side at least
_BESIDE = 3
#: lengths of the passages to verify around a centre; what is longer consists of such passages
_LENGTHS = (PASSAGE, 54, 57, 60, 63, 67, 71, 75, 80, 85, 91, 97, 104, 111, 118, _WIDTH)
#: bytes of a window: its packs, and a check for each passage in it
_BYTES = _WIDTH // _PACK * 4 + _ITEMS + 1
_BLOCK_ROWS = 50_000
_BLOCK_PAIRS = 1_000
_WINDOW = "key bigint, doc_id bigint, place int, words binary"
_FOUND = "doc_id bigint, first_word bigint, last_word bigint, other_id bigint"


def sliding(least_or_most: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The minimum or maximum of every ``size`` neighbours along the last axis."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = least_or_most(values[..., :-step], values[..., step:]), done + step
    return values


def compact_windows(keys: np.ndarray, whole: np.ndarray, least: int = _ITEMS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compact windows: ``centre``, the smallest key of all stretches of ``least`` that start from ``first`` to ``last``.

    These are the nodes of the Cartesian tree over ``keys`` that are wide enough for a stretch.  ``whole`` marks the
    starts of stretches that lie in one text; there are as many as stretches fit into ``keys``.
    """
    places = np.arange(len(keys), dtype=np.uint64) & _PLACES  # they settle ties in favour of the first
    smallest = sliding(np.minimum, (keys & ~_PLACES) | places, least)
    changes = np.concatenate([[True], smallest[1:] != smallest[:-1], [True]])
    edge = np.concatenate([[False], whole, [False]])
    first = np.flatnonzero(whole & (changes[:-1] | ~edge[:-2]))
    last = np.flatnonzero(whole & (changes[1:] | ~edge[2:]))
    # a stretch holds its centre in ``least`` places from its start, which undoes the cut of long places
    return first + ((smallest[first] - first.astype(np.uint64)) & _PLACES).astype(np.int64), first, last


def packed_words(words: np.ndarray, centre: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The word codes of each window, ``_PACK`` in a number, with its centre in column ``_CENTRE`` and 0 outside it."""
    codes = np.zeros(len(words) + 2 * _WIDTH, np.uint32)
    codes[_CENTRE:_CENTRE + len(words)] = (words >> np.uint64(32)) % np.uint64(_CODES - 1) + np.uint64(1)
    packs = codes[:1 - _PACK].copy()
    for i in range(1, _PACK):
        packs += codes[i:len(packs) + i] * _POWERS[i]
    columns = np.arange(0, _WIDTH, _PACK)
    near = packs[centre[:, None] + columns].astype(np.uint64)
    upto = lambda column: near % _CUTS[np.clip(column[:, None] - columns, 0, _PACK)]
    return (upto(last - centre + _CENTRE + PASSAGE) - upto(first - centre + _CENTRE)).astype(np.uint32)


def passage_checks(words: np.ndarray) -> np.ndarray:
    """A byte from 1 on for the first and last word of every run of ``PASSAGE`` words."""
    ends = mix(words[:1 - PASSAGE] * _FACTORS[0] + words[PASSAGE - 1:])
    return (ends % np.uint64(255)).astype(np.uint8) + np.uint8(1)


def checks_of_windows(checks: np.ndarray, centre: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The checks of the passages that begin from ``first`` to ``last``; that at the centre is in column ``_ITEMS``."""
    columns = np.arange(-_ITEMS, 1)
    padded = np.pad(checks, (_ITEMS, _ITEMS))
    out = padded[(centre + _ITEMS)[:, None] + columns]
    out[(columns < (first - centre)[:, None]) | (columns > (last - centre)[:, None])] = 0
    return out


def _windows(functions: int = FUNCTIONS):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), _SLICE_BYTES):
                starts, ends, at = word_bounds(data := lower_ascii(data), offsets)
                if len(starts) < PASSAGE:
                    continue
                words = hash_words(data, starts, ends)
                row_of = np.repeat(np.arange(len(at) - 1), np.diff(at))
                whole = row_of[:len(words) - PASSAGE + 1] == row_of[PASSAGE - 1:]
                items = shingles(words, SIZE)
                checks = passage_checks(words)
                for function in range(functions):
                    keys = items * _FACTORS[function]
                    centre, first, last = compact_windows(keys, whole)
                    rows = row_of[centre]
                    near = np.hstack([packed_words(words, centre, first, last).view(np.uint8),
                                      checks_of_windows(checks, centre, first, last)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[centre].view(np.int64)), batch.column("doc_id").take(pa.array(row + rows)),
                         pa.array((centre - at[rows]).astype(np.int32)),
                         pa.Array.from_buffers(pa.binary(_BYTES), len(rows), [None, pa.py_buffer(near)]).cast(pa.binary())],
                        ["key", "doc_id", "place", "words"])
    return run


def word_shingles(words: np.ndarray) -> np.ndarray:
    """A number for each shingle of each row of word codes, 0 where the row has no such words."""
    starts = words.shape[1] - SIZE + 1
    value, whole = np.zeros((len(words), starts), np.uint32), np.ones((len(words), starts), bool)
    for i in range(SIZE):
        value = value * np.uint32(_CODES) + words[:, i:i + starts]
        whole &= words[:, i:i + starts] > 0
    return np.where(whole, value, np.uint32(0))


def shared_range(one: np.ndarray, two: np.ndarray, own: np.ndarray, its: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From and up to which column each row of ``one`` lies in passages that the same row of ``two`` has too.

    Both hold word codes with common centres; ``own`` and ``its`` are their shingles.  Without a near-duplicate
    passage the latter is 0.
    """
    n, width = one.shape
    starts = width - SIZE + 1
    pair = np.arange(n, dtype=np.uint64)[:, None] << np.uint64(39)
    has, listed = own > 0, np.sort((pair + (its.astype(np.uint64) << np.uint64(7)) + np.arange(starts, dtype=np.uint64))[its > 0])
    if not len(listed):
        return np.full(n, width), np.zeros(n, np.int64)
    sought = pair + (own.astype(np.uint64) << np.uint64(7))
    found = listed[np.minimum(np.searchsorted(listed, sought), len(listed) - 1)]
    same = has & (found >> np.uint64(7) == sought >> np.uint64(7))
    # of a shingle that occurs several times, the one in the same column counts
    at = np.where(own == its, np.arange(starts), (found & np.uint64(127)).astype(np.int64))

    # of every passage: the number of shingles in common
    sums = np.zeros((n, starts + 1), np.int16)
    np.cumsum(same, axis=1, out=sums[:, 1:])
    common = lambda sums, size: sums[:, size:] - sums[:, :-size]
    enough = lambda size: np.int16(math.ceil(2 * size * LEAST / (1 + LEAST) - 1e-9))
    rows = np.flatnonzero(sums[:, -1] >= enough(_ITEMS))
    some = np.zeros(len(rows), bool)
    for length in _LENGTHS:
        some |= (common(sums[rows], length - SIZE + 1) >= enough(length - SIZE + 1)).any(axis=1)
    rows = rows[some]
    low, high = np.full(n, width), np.zeros(n, np.int64)
    if not len(rows):
        return low, high
    one, two, same, at, sums = one[rows], two[rows], same[rows], at[rows], sums[rows]

    # a word is alike if it is in a common shingle, or if it and one beside it continue the nearest one
    alike, columns = np.zeros((len(rows), width), bool), np.arange(width)
    for i in range(SIZE):
        alike[:, i:i + starts] |= same
    beyond = ((0, 0), (0, SIZE - 1))
    before = np.maximum.accumulate(np.pad(np.where(same, columns[:starts], -1), beyond, constant_values=-1), axis=1)
    after = np.pad(np.where(same, columns[:starts], starts), beyond, constant_values=starts)
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    around, line = np.pad(two, ((0, 0), (width, width))).ravel(), np.arange(len(rows))[:, None]
    shifts = np.pad(at - columns[:starts], ((0, 0), (1, 1))).ravel()
    for nearest, none in ((before, -1), (after, starts)):
        there = line * (3 * width) + width + columns + shifts[line * (starts + 2) + 1 + nearest]
        known = (nearest != none) & (one > 0)
        for more in (-1, 0, 1):  # a word may be added or left out in between
            equal = known & (around[there + more] == one)
            both = equal[:, 1:] & equal[:, :-1]
            alike[:, 1:] |= both
            alike[:, :-1] |= both

    first, last = np.where(same, at, width).astype(np.uint8), np.where(same, at, 0).astype(np.uint8)
    for length in _LENGTHS:
        size = length - SIZE + 1
        good = (common(sums, size) >= enough(size)) & alike[:, :width - length + 1] & alike[:, length - 1:]
        some = np.flatnonzero(good.any(axis=1))
        if not len(some):
            continue
        # the other text's passage may be longer
        spread = sliding(np.maximum, last[some], size).astype(np.int16) - sliding(np.minimum, first[some], size) + np.int16(1)
        shared = common(sums[some], size)
        good = good[some] & (shared >= LEAST * (size + np.maximum(spread, _ITEMS) - shared) - 1e-9)
        some, good = some[good.any(axis=1)], good[good.any(axis=1)]
        low[rows[some]] = np.minimum(low[rows[some]], good.argmax(axis=1))
        high[rows[some]] = np.maximum(high[rows[some]], good.shape[1] - good[:, ::-1].argmax(axis=1) + length - 1)
    return low, high


def shared_stretches(keys: np.ndarray, docs: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window the columns from and up to which it is shared, and another document that shares it.

    Of windows that share nothing the document is -1.  ``docs`` are numbers from 0, and all windows of a key must be
    given.  Equal windows are judged once.  The others form groups by what stands beside their centres, and all of a
    group are compared with its first.  Around the centre each agrees with the first over some run of words, and can
    share more only with others that agree over the same run and go on like it.  So they part into groups by what
    stands beside that run.  What very many documents share, long or short, thus costs each of them a few comparisons.
    """
    content = keys.copy()
    for column in words.view(np.uint32).T:
        content = mix(content * np.uint64(31) + column.astype(np.uint64))
    order = np.lexsort((docs, content))
    opens = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    kind = np.empty(len(keys), np.int64)
    kind[order] = np.cumsum(opens) - 1
    first = np.flatnonzero(opens)
    least = docs[order][first]
    most = docs[order][np.append(first[1:], len(keys)) - 1]
    keys_of, words = keys[order[first]], words[order[first]]
    packs, checks = np.ascontiguousarray(words[:, :-_ITEMS - 1]).view(np.uint32), words[:, -_ITEMS - 1:]
    near = np.stack([(packs // p % _CODES).astype(np.uint8) for p in _POWERS], axis=2).reshape(len(first), -1)
    has = near > 0
    begin, end = has.argmax(axis=1), near.shape[1] - has[:, ::-1].argmax(axis=1)
    shared = least < most  # by equal windows
    low, high = np.where(shared, begin, near.shape[1]), np.where(shared, end, 0)
    other = np.full(len(first), -1)

    codes = word_shingles(near)

    def compare(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
        """The run around the centre over which both agree, and the range of each that is shared."""
        out = [np.zeros(len(x), np.int64) for _ in range(6)]
        for i in range(0, len(x), _BLOCK_PAIRS):
            own, its = codes[x[i:i + _BLOCK_PAIRS]], codes[y[i:i + _BLOCK_PAIRS]]
            same = (own == its) & (own > 0)
            start = _CENTRE - (~same[:, _CENTRE::-1]).argmax(axis=1) + 1
            stop = _CENTRE + (~np.pad(same[:, _CENTRE:], ((0, 0), (0, 1)))).argmax(axis=1)
            start[same[:, :_CENTRE + 1].all(axis=1)] = 0
            # shingles in common, also beyond a word added or left out
            common = sum(((p == q) & (p > 0)).sum(axis=1) for p, q in (
                (own, its), (own[:, 1:], its[:, :-1]), (own[:, :-1], its[:, 1:])))
            exact = stop - start
            out[0][i:i + len(own)], out[1][i:i + len(own)] = start, stop + SIZE - 1
            # codes may be equal by chance at the end of a run that is a word too short
            at = np.maximum(start - _CENTRE + _ITEMS, 0)
            agree = checks[x[i:i + _BLOCK_PAIRS], at] == checks[y[i:i + _BLOCK_PAIRS], at]
            plain = np.flatnonzero((common == exact) & ((exact > _ITEMS) | (exact == _ITEMS) & agree))
            for column, value in ((2, start), (3, stop + SIZE - 1), (4, start), (5, stop + SIZE - 1)):
                out[column][i + plain] = value[plain]
            # a passage with differences has most of its shingles on one side of them
            near_by = np.flatnonzero((common >= _ITEMS // 4) & ((common > exact) | (exact < _ITEMS)))
            for k, (one, two) in enumerate(((x, y), (y, x))):
                one, two = one[i + near_by], two[i + near_by]
                if len(one):
                    out[2 + 2 * k][i + near_by], out[3 + 2 * k][i + near_by] = shared_range(near[one], near[two], codes[one], codes[two])
                near_by = near_by[out[3][i + near_by] > 0]  # without a passage there is none the other way either
        return tuple(out)

    def note(rows: np.ndarray, a: np.ndarray, b: np.ndarray, partner: np.ndarray) -> None:
        np.minimum.at(low, rows, a)
        np.maximum.at(high, rows, b)
        np.maximum.at(other, rows, partner)

    padded = np.pad(near, ((0, 0), (_BESIDE, _BESIDE)))

    def beside(group: np.ndarray, rows: np.ndarray, at: np.ndarray, side: int) -> np.ndarray:
        """Keys of groups by the words before (0) or from (1) column ``at`` on."""
        out = mix(group * np.uint64(31) + (2 * at + side).astype(np.uint64))
        for i in range(_BESIDE):
            out = mix(out * np.uint64(31) + padded[rows, at + i + side * _BESIDE])
        return out

    every = np.arange(len(first))
    centre = np.full(len(first), _CENTRE)
    rows = np.concatenate([every, every])
    group = np.concatenate([beside(keys_of, every, centre, 0), beside(keys_of, every, centre + SIZE, 1)])
    while len(rows):
        order_of = np.lexsort((rows, group))
        rows, group = rows[order_of], group[order_of]
        starts = np.searchsorted(group, group)
        following = np.flatnonzero(starts < np.arange(len(group)))
        if not len(following):
            break
        x, y, group = rows[following], rows[starts[following]], group[following]
        start, stop, a, b, c, d = compare(x, y)
        hit = (b > 0) & (d > 0)
        apart = (least[x] != least[y]) | (most[x] != most[y])
        known = np.full(len(first), -1)  # for each first window, a document with which it shares a passage
        known[y[hit & apart]] = np.where(least[x] != least[y], least[x], most[x])[hit & apart]
        known = np.where(shared, most, known)
        # a document that repeats a passage shares each with those that share the first
        partner = np.where(apart, np.where(least[y] != least[x], least[y], most[y]), known[y])
        hit &= partner >= 0
        note(x[hit], a[hit], b[hit], partner[hit])
        both = hit & apart
        note(y[both], c[both], d[both], np.where(least[x] != least[y], least[x], most[x])[both])
        left, right = start > begin[x], stop < end[x]
        rows = np.concatenate([x[left], x[right]])
        group = np.concatenate([beside(group[left], x[left], start[left], 0), beside(group[right], x[right], stop[right], 1)])
    with_equal = np.where(docs == least[kind], most[kind], least[kind])
    partner = np.where(shared[kind], with_equal, other[kind])
    partner[high[kind] == 0] = -1
    return low[kind], high[kind], partner


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over windows sorted by key: those that share a passage with another document, as rows of ``_FOUND``."""
    names = pa.schema([(c.split()[0], pa.int64()) for c in _FOUND.split(", ")])

    def found(table: pa.Table) -> pa.RecordBatch:
        keys = table["key"].to_numpy()
        again = np.zeros(len(keys), bool)
        again[1:] = keys[1:] == keys[:-1]
        again[:-1] |= again[1:]
        table = table.filter(pa.array(again)).combine_chunks()
        if not len(table):
            return pa.RecordBatch.from_pylist([], names)
        # a null id is a document too
        ids, empty = table["doc_id"].fill_null(0).to_numpy(), table["doc_id"].is_null().to_numpy()
        values, docs = np.unique(ids, return_inverse=True)
        docs = np.where(empty, len(values), docs)
        words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint8).reshape(-1, _BYTES)
        low, high, other = shared_stretches(table["key"].to_numpy().view(np.uint64), docs, words)
        rows = np.flatnonzero(other >= 0)
        begin = table["place"].to_numpy()[rows].astype(np.int64) - _CENTRE
        ids = pa.array(np.append(values, 0), pa.int64(), mask=np.arange(len(values) + 1) == len(values))
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(docs[rows])), pa.array(begin + low[rows]), pa.array(begin + high[rows] - 1),
             ids.take(pa.array(other[rows]))], schema=names)

    waiting, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        ended = cut or (waiting and waiting[-1].column("key")[-1].as_py() != keys[0])
        if size + cut >= _BLOCK_ROWS and ended:
            yield found(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting, size, batch = [], 0, batch.slice(cut)
        waiting.append(batch)
        size += len(batch)
    if waiting:
        yield found(pa.Table.from_batches(waiting))


def repeated_passages(docs: DataFrame, functions: int = FUNCTIONS) -> DataFrame:
    """``doc_id, first_word, last_word, other_id``: stretches of each document that another one has too.

    They consist of near-duplicate passages as described above.  Words are told apart by codes, so about one edge in
    80 lies a word too far out; the ends of the shortest runs are checked by a further hash.  Overlapping stretches of a document are merged;
    ``other_id`` is one document found for them.  Null, empty and shorter texts have none.  Rows that repeat an id are
    one document: what they share among themselves does not count.  A passage of similarity s is missed with
    a probability near ``(1 - s) ** functions``, and an exact one never.
    """
    windows = docs.select("doc_id", "text").mapInArrow(_windows(functions), _WINDOW)
    found = windows.repartition("key").sortWithinPartitions("key").mapInArrow(_matches, _FOUND)
    by = Window.partitionBy("doc_id").orderBy("first_word", "last_word")
    ended = F.max("last_word").over(by.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_word") <= ended + 1, 0).otherwise(1)
    runs = found.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(by))
    return runs.groupBy("doc_id", "_run").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"),
        F.min("other_id").alias("other_id")).drop("_run")
