"""Scan texts for credentials, and tell live-looking ones from copied examples by who has them.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Random-looking tokens are candidates too, but also occur in harmless text, so
every candidate's hash is counted over the whole corpus: an example from a
manual turns up in many repositories of many owners, while a live credential
stays with the one who leaked it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docreindex.session import materialize

#: kind, pattern, group that holds the secret, least length of that group; spans cover the whole match
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
)
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
_SPANS = "array<struct<start:int,end:int,kind:string,secret:bigint>>"


def entropy(token: str) -> float:
    """Bits a character, from the token's own character counts."""
    return -sum(c / len(token) * math.log2(c / len(token)) for c in Counter(token).values())


def random_looking(token: str, least_entropy: float = 3.5) -> bool:
    """Whether a token mixes digits, capitals and small letters about evenly."""
    return (any(c.isdigit() for c in token) and any(c.isupper() for c in token) and any(c.islower() for c in token)
            and entropy(token) >= least_entropy)


def candidate_spans(text: str | None) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, secret)`` of every candidate, in code points, by start and then by kind as listed."""
    if not text:
        return []
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and ":" not in text and "=" not in text or kind == "access" and "AKIA" not in text:
            continue
        found += [(m.start(), order, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort()
    starts, reached = [f[0] for f in found], list(accumulate((f[2] for f in found), max))
    for m in _TOKEN.finditer(text):
        before = bisect_left(starts, m.end())  # of the spans that start before the token ends, one may reach into it
        if random_looking(m[0]) and not (before and reached[before - 1] > m.start()):
            found.append((m.start(), len(PATTERNS), m.end(), "random", m[0]))
    return [(start, end, kind, secret) for start, _, end, kind, secret in sorted(found)]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from xxhash import xxh64_intdigest

    for rows in batches:
        spans = [[{"start": a, "end": b, "kind": kind, "secret": xxh64_intdigest(secret.encode()) - (1 << 63)}
                  for a, b, kind, secret in candidate_spans(text)] for text in rows["text"]]
        yield rows.drop(columns="text").assign(spans=spans)


def with_credentials(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                     example_owners: int = 3) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind, live) for every row of ``docs``.

    A secret is an example, not ``live``, if at least ``example_owners`` owners and as many repositories
    have it.  Pattern matches are reported either way, random-looking tokens only if live.  A null or empty
    text has no spans; a null owner or repository counts as one.  Only hashes of secrets are stored.
    """
    rows = docs.select("doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
                       "text").mapInPandas(_scan, f"doc_id bigint, owner string, repository string, spans {_SPANS}")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "credential-spans")
    each = rows.select("row", "owner", "repository", F.posexplode("spans").alias("place", "span")).select(
        "row", "owner", "repository", "place", "span.*")
    # one row for each secret and holder first, so a secret that most documents have is counted in many tasks
    holders = lambda who: each.select("secret", F.coalesce(who, F.lit("")).alias("who")).distinct().groupBy("secret").count()
    counts = holders("owner").withColumnRenamed("count", "owners").join(
        holders("repository").withColumnRenamed("count", "repositories"), "secret")
    examples = counts.filter((F.col("owners") >= example_owners) & (F.col("repositories") >= example_owners)).select(
        "secret", F.lit(False).alias("live"))
    judged = each.join(examples, "secret", "left").withColumn("live", F.coalesce("live", F.lit(True))).filter(
        "live or kind <> 'random'")
    judged = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "start", "end", "kind", "live"))).alias("found"))
    return rows.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce(F.transform(
        "found", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "live")])),
        F.array().cast("array<struct<start:int,end:int,kind:string,live:boolean>>")).alias("spans"))
