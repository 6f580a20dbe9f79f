"""Fingerprints, token alignment and spelling variants against brute force, on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from docreindex.llm import fingerprints, jobs, spelling_variants, token_alignment

# made up: characters that tokenizers and patterns treat in special ways
PIECES = ["a", "the", "The", " ", "  ", "\n", "\t", "\r\n", "é", "ß", "日本語", "　", "\xa0", "\x1c", "\x85", "<|endoftext|>",
          "<s>", "</s>", "'s", "'ll", "12", "!!", "▁", " ", "😀", "ا", "​", "x́", ".", ",", "\x0b", "zzzzqx"]


def odd_texts(n: int, seed: int) -> list[str | None]:
    chooser = random.Random(seed)
    texts = ["".join(chooser.choice(PIECES) for _ in range(chooser.randrange(1, 15))) for _ in range(n)]
    return [*texts, *texts[:5], None, "", " ", "the " * 3000, "z" * 20_000]


def test_extensions_match_brute_force():
    chooser = random.Random(2)
    for _ in range(500):
        a, b = ("".join(chooser.choice("ab") for _ in range(chooser.randrange(40))) for _ in range(2))
        b = chooser.choice([b, b[:5] + a[len(a) // 3:]])
        i, j, n = chooser.randrange(len(a) + 1), chooser.randrange(len(b) + 1), 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        one, two = (fingerprints.all_prefixes(fingerprints.code_points(t)) for t in (a, b))
        assert fingerprints.common_extension(one, np.arange(i, len(a) + 1), two, np.arange(j, len(b) + 1)) == n


def test_fingerprints_hold_prefix_hashes_whatever_the_block_size(monkeypatch):
    text = " ".join(f"w{i * i % 977}é" for i in range(900))
    whole = fingerprints.fingerprint(text)
    entries = np.frombuffer(fingerprints.b64decode(whole), fingerprints._ENTRY)
    assert (fingerprints.all_prefixes(fingerprints.code_points(text)).hashes[entries["at"]] == entries["hash"]).all()
    monkeypatch.setattr(fingerprints, "_BLOCK", 700)
    assert fingerprints.fingerprint(text) == whole


def test_likeness_follows_what_texts_share():
    chooser = random.Random(5)
    make = lambda n: "".join(chooser.choice("abcdefgh ") for _ in range(n))
    near = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    for n in (20, 300, 5000, 60_000):
        text = make(n)
        assert near(text, text) == 1 and near(text, make(n)) < 0.1 and near(text, "") == 0
        assert 0.5 < near(text, text[:n - n // 3] + make(n // 3)) < 0.75
        if n > 1000:  # what moved is found as well
            assert near(text, "x" + text) > 0.6 and near(text, text[n // 2:] + text[:n // 2]) > 0.4
            assert 0.3 < near(text, text[:n // 2]) <= 0.5
    assert near(None, "") == 1 and near("a b " * 900, "a b " * 600 + make(1200)) > 0.5


def test_versions_are_compared_row_by_row(spark):
    schema = "doc_id bigint, n_chars bigint, fingerprint string, edited string, next_fingerprint string, near_next int"
    of = fingerprints.fingerprint
    rows = [(1, 3, of("abc"), "abd", of(None), 1), (1, 3, of("abc"), "abc", of("abc"), 1), (None, 0, of(None), None, of("é"), None)]
    found = jobs.compared_versions(spark.createDataFrame(rows, schema)).collect()
    assert [(r["doc_id"], r["near_edited"], r["near_next"]) for r in found] == [(1, pytest.approx(2 / 3), 0), (1, 1, 1), (None, 1, 0)]
    assert [r["edited_sha256"] for r in found] == [sha256(t.encode()).hexdigest() for t in ("abd", "abc", "")]
    assert jobs.compared_versions(spark.createDataFrame([], schema)).isEmpty()


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_tokens(pair, text):
    """Tokens of the whole text at once, with their bytes; none if they don't spell it."""
    if not text:
        return [], []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    a, b = [(i, pair.bytes_a[i]) for i in a], [(i, pair.bytes_b[i]) for i in b]
    fits = b"".join(x for _, x in a) == (" " + text).encode() == b"".join(x for _, x in b)
    return (a, b) if fits else ([], [])


def groups_by_brute_force(a, b):
    groups, i, j = [], 0, 0
    while i < len(a):
        mine, its = [a[i]], [b[j]]
        i, j = i + 1, j + 1
        while (x := sum(len(t) for _, t in mine)) != (y := sum(len(t) for _, t in its)):
            if x < y:
                mine.append(a[i])
                i += 1
            else:
                its.append(b[j])
                j += 1
        groups.append(([t for t, _ in mine], [t for t, _ in its]))
    return groups


def test_aligned_tokens_match_brute_force(spark, tokenizer_files, monkeypatch):
    texts = odd_texts(300, 7)
    pair = token_alignment.TokenizerPair(*(open(f, "rb").read() for f in tokenizer_files))
    groups = [groups_by_brute_force(*whole_tokens(pair, t)) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    documents = Counter(p for found in links for p in found)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = Counter()
    for i, (g, found) in enumerate(zip(groups, links)):
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected[(i // 2, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
                  sum(n for p, n in found.items() if documents[p] == most[p[0]]),
                  sum(n * documents[p] for p, n in found.items()), sha256(listed.encode()).hexdigest() if g else "")] += 1
    docs = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int, row string")
    for most_pairs in (token_alignment.BROADCAST_PAIRS, 0):
        found = token_alignment.aligned_tokens(docs.repartition(3), *tokenizer_files, broadcast_pairs=most_pairs)
        assert Counter(map(tuple, found.collect())) == expected
    assert token_alignment.aligned_tokens(docs.limit(0), *tokenizer_files).isEmpty()


def test_known_words_are_not_aligned_again(tokenizer_files, monkeypatch):
    pair = token_alignment.TokenizerPair(*(open(f, "rb").read() for f in tokenizer_files))
    text = "unquestionably déjà vu, 12345"
    known = pair.aligned(text)
    monkeypatch.setattr(token_alignment, "irregular_groups", None)
    twice = pair.aligned(f"{text} {text}")
    groups = known[2][-1] + 1
    assert groups == known[3][-1] + 1 < max(len(known[0]), len(known[1]))
    for side in (0, 1):
        assert twice[side].tolist() == known[side].tolist() * 2
        assert twice[side + 2].tolist() == [*known[side + 2], *(known[side + 2] + groups)]


def test_large_groups_are_counted_like_small_ones(monkeypatch):
    chooser = np.random.default_rng(3)
    a, b = chooser.integers(0, 5, 60).astype(np.int32), chooser.integers(0, 5, 50).astype(np.int32)
    group_a, group_b = np.sort(np.append(chooser.integers(0, 4, 56), range(4))), np.sort(np.append(chooser.integers(0, 4, 46), range(4)))
    listed = token_alignment.linked_pairs(a, b, group_a, group_b)
    monkeypatch.setattr(token_alignment, "_LARGE_GROUP", 100)
    assert all((x == y).all() for x, y in zip(listed, token_alignment.linked_pairs(a, b, group_a, group_b)))


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_brute_force(counts):
    near = defaultdict(list)
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in near}
    forms = {w: v for w, v in forms.items() if counts[v] >= 10 * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, forms.get(w), root, counts[w], len(near[w]), counts[forms[w]] if w in forms else None))
    return rows


def test_spelling_variants_match_brute_force(spark):
    chooser = random.Random(4)
    words = {"".join(chooser.choice("abé") for _ in range(chooser.randrange(7, 10))) for _ in range(700)}
    long = "".join(chooser.choice("abcdef") for _ in range(90))
    words |= {long, long[:40] + long[41:], long[:89], long + "a", "z" + long, long[:3] + "ÿ" + long[4:], "a" * 50, "a" * 51, "a" * 52}
    counts = {w: chooser.choice([2, 3, 20, 30, 300, 3000, 40_000]) for w in words}
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n bigint, form string").repartition(3)
    assert set(map(tuple, spelling_variants.spelling_variants(rows).collect())) == variants_by_brute_force(counts)
    assert spelling_variants.spelling_variants(rows.limit(0)).isEmpty()


def test_blocks_hold_whole_groups(spark, monkeypatch):
    words = spark.createDataFrame([(f"letters{a}{b}", ord(a) * ord(b)) for a in "abcdefgh" for b in "abcdefgh"], "word string, n bigint")
    rows = spelling_variants.grouped(words).coalesce(1).sortWithinPartitions("key").toArrow()
    whole = spelling_variants.near_words(rows).to_pylist()
    monkeypatch.setattr(spelling_variants, "_BLOCK_ROWS", 20)
    cut = [r for batch in spelling_variants._compare(iter(rows.to_batches(max_chunksize=7))) for r in batch.to_pylist()]
    assert cut == whole and sum(r["n_near"] for r in whole) == 64 * 14


def test_words_are_counted(spark):
    texts = [t and t.replace("a", " Straßenbahn,ÉTUDIANT étudiant ") for t in odd_texts(200, 9)]
    expected = Counter()
    for t in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        expected.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 7)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    found = {r["word"]: r["n"] for r in spelling_variants.word_counts(docs).collect()}
    assert found == {w: n for w, n in expected.items() if n > 1} and len(found) > 3
