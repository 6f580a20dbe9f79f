"""Operators on words and shingles, against plain-Python statements of the same rules, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from docreindex.llm import near_duplicates, quality, repeated_passages
from docreindex.llm.words import rows_of_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, family string, row_hash string, key int"


def made_up(n: int, seed: int, vocabulary: int = 300) -> str:
    chooser = random.Random(seed)
    return " ".join(f"w{chooser.randrange(vocabulary)}é" for _ in range(n))


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Chains of near copies, exact copies, short, empty and null texts, repeated rows and null ids."""
    long, other = made_up(120, 1), made_up(90, 2)
    chain = [long]
    for i in range(8):
        chain.append(edited(chain[-1], 12 * i + 6))
    texts = [(10 + i, t) for i, t in enumerate(reversed(chain))]
    texts += [(30, other), (31, other.upper().replace("É", "é")), (32, other + "\n"), (30, other), (33, "a b"), (34, "A  b"), (35, "b a"),
              (36, ""), (37, None), (38, " \n"), (36, ""), (None, other), (None, made_up(70, 3)), (39, "x" * 50_000 + " a b"),
              (40, f"{made_up(60, 4)} {made_up(55, 8)} {made_up(60, 5)}"), (42, f"{made_up(55, 8)} {made_up(200, 9)}"), (41, made_up(3000, 6, 9))]
    return [(d, t, None if d == 30 else "s", "f", "r", 1) for d, t in texts]


def test_words_are_split_and_hashed_alike():
    texts = ["a b  c\n\td é x", "", None, "   ", "b a b", "x" * 300_000 + " a b", "a\x0bb\x0cc\rd\x1fe"]
    seen = {}
    for row, hashes in rows_of_words(pa.array(texts)):
        words = WORD.findall(texts[row] or "")
        assert len(words) == len(hashes)
        for word, value in zip(words, hashes.tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def links_by_brute_force(rows, percent=80):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc, *_) in zip(group, rows):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return Counter((doc, len(s), least.get(g)) for g, s, (doc, *_) in zip(group, sets, rows))


@pytest.mark.parametrize("tile", [near_duplicates.TILE_SHINGLES, 150])
def test_near_duplicate_groups_match_brute_force(spark, rows, tile):
    """Also when groups are cut into many tiles; columns of the same names as inner ones do no harm."""
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), tile_shingles=tile).collect()
    assert Counter(map(tuple, found)) == links_by_brute_force(rows)


def test_one_row_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids == Counter([10, 30, 33, 35, 36, 36, 37, 38, None, 39, 40, 41, 42])


def test_repeated_passages_are_found(spark, rows):
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    spans = defaultdict(list)
    for r in found:
        spans[r["doc_id"]].append((r["first_word"], r["last_word"]))
    assert set(spans) == {*range(10, 19), 30, 31, 32, None, 40, 42}
    assert spans[40] == [(60, 114)] and spans[42] == [(0, 54)]


def test_a_shorter_repeat_does_not_count(spark):
    shared = made_up(49, 7)
    rows = [(i, f"{made_up(80, 20 + i, 10_000)} {shared} {made_up(80, 40 + i, 10_000)}") for i in range(6)]
    assert repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).isEmpty()


def stretches(spark, texts, partitions=1, **options):
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id bigint, text string").repartition(partitions)
    return {(r["doc_id"], r["first_word"], r["last_word"]) for r in repeated_passages.repeated_passages(docs, **options).collect()}


@pytest.mark.parametrize("partitions", [1, 3])
def test_passages_are_compared_with_all_documents(spark, partitions):
    """A document that already shares a passage can share a further one with others."""
    words = made_up(80, 50, 10_000).split()
    texts = [" ".join(words[a:b]) for a, b in ((0, 60), (0, 80), (15, 80))]
    assert stretches(spark, texts, partitions) == {(1, 0, 59), (2, 0, 79), (3, 0, 64)}


@pytest.mark.parametrize("partitions", [1, 3])
def test_a_common_opening_does_not_hide_a_longer_repeat(spark, partitions):
    opening, further = made_up(50, 51, 10_000), made_up(10, 52, 10_000)
    texts = [f"{opening} {further if i in (7, 23) else ''} {made_up(60, 100 + i, 10_000)}" for i in range(30)]
    assert stretches(spark, texts, partitions) == {(8, 0, 59), (24, 0, 59)}


def test_passages_with_one_difference_are_found(spark):
    """One word changed, left out or added, or two parts in the other order, at every place where 80% stay alike."""
    texts, spans = [], set()
    for i, at in enumerate([*range(5, 46)] * 4):
        kind = i // 41
        words = made_up(51 + (kind == 1), 1000 + i, 10_000).split()
        other = [words[:at] + ["changed"] + words[at + 1:], words[:at] + words[at + 1:],
                 words[:at] + ["added"] + words[at:], words[at:] + words[:at]][kind]
        for n, passage in enumerate((words, other)):
            texts.append(" ".join([made_up(30, 5000 + 2 * i + n, 10_000), *passage, made_up(30, 9000 + 2 * i + n, 10_000)]))
            spans.add((len(texts), 30, 29 + len(passage)))
    found = stretches(spark, texts, 2, functions=10)  # so many that chance leaves none out
    assert {doc for doc, *_ in found} == {doc for doc, *_ in spans} and len(found) == len(spans)
    # one byte stands for a word beside a difference, so an edge can lie a word too far out
    assert all(0 <= b - first <= 1 and 0 <= last - e <= 1 for (_, first, last), (_, b, e) in zip(sorted(found), sorted(spans)))


@pytest.mark.parametrize("length, edits", [(51, []), (51, [25]), (51, [3]), (90, [44, 46]), (100, [48, 51]),
                                           (200, [48, 51, 98, 101, 148, 151])])
def test_near_duplicate_passages_are_rarely_missed(spark, length, edits):
    texts = []
    for i in range(40):
        passage = made_up(length, 20_000 + i, 10_000).split()
        changed = [f"changed{i}" if at in edits else w for at, w in enumerate(passage)]
        texts += [" ".join([made_up(70, 30_000 + 2 * i + n, 10_000), *words, made_up(70, 40_000 + 2 * i + n, 10_000)])
                  for n, words in enumerate((passage, changed))]
    found = {doc for doc, *_ in stretches(spark, texts, 2)}
    assert len(found) >= (68 if edits else 80)  # of 80; the fewest where two differences lie mid-passage


def test_many_documents_share_a_short_and_a_long_passage(spark):
    """A phrase in all documents doesn't count, a passage in half of them does, whatever surrounds it."""
    phrase, passage = made_up(30, 60_000, 10_000), made_up(60, 60_001, 10_000)
    texts = [f"{made_up(50, 61_000 + i, 10_000)} {phrase} {made_up(60, 62_000 + i, 10_000)} {passage if i % 2 else ''} "
             f"{made_up(50, 63_000 + i, 10_000)}" for i in range(400)]
    found = stretches(spark, texts, 3)
    assert sorted(doc for doc, *_ in found) == list(range(2, 401, 2))
    # words are told apart by codes, so an edge can lie a word or two too far out
    assert all(138 <= first <= 140 and 199 <= last <= 201 for _, first, last in found)


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


def test_text_statistics_match_brute_force(rows):
    texts = [r[1] for r in rows] + ["\n\n", "a\n", "a\na", "\na\na\n", "b\n b\nb", "a b c a b c", "a a a a", "#x|\r\n#x|\r\n"]
    found = quality.count_texts(pa.array(texts))[:, :5].tolist()
    assert found == [statistics(t) for t in texts]


def test_quality_rules_learn_from_labels(spark):
    good = [(i, made_up(80, i, 5000)) for i in range(200)]
    bad = [(1000 + i, " ".join(w + "$$" for w in made_up(80, 1000 + i, 5000).split())) for i in range(40)]
    docs = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in (good + bad)[::2]] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    rules = quality.fitted_rules(docs, labels)
    assert {r["doc_id"] for r in quality.good_documents(docs, rules).collect()} == set(range(200))
    without = quality.fitted_rules(docs, labels.limit(0))
    assert quality.with_quality(docs, without).filter("kept").count() == 240


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (near_duplicates.near_duplicate_groups(empty), near_duplicates.one_of_each_group(empty),
                   repeated_passages.repeated_passages(empty), quality.good_documents(empty, quality.QualityRules())):
        assert result.isEmpty()
