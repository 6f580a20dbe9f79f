"""Allow or block URLs: by listed rules first, else by a model of how blocked URLs look.

A rule names a host and the beginning of a path; it holds for the host's
subdomains too, and the longest fitting rule decides.  URLs that no rule fits
are judged by gradient-boosted trees over lexical features (length, depth,
digits, entropy, parameters and how often URLs of the same host suffix are
blocked), trained on labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docreindex.session import materialize

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "suffix_blocked"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    has = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substr(url, F.instr(url, "://") + 3)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(has, host).otherwise(F.lit("")), F.when(has, path).otherwise(F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the listed ``rules`` (host and path beginning to verdict) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def with_features(urls: DataFrame, suffixes: DataFrame, prior: float) -> DataFrame:
    """Add the columns of ``FEATURES`` to ``urls(url, host, path)``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    bits = F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumn("suffix", _suffix(F.col("host"))).join(suffixes, "suffix", "left").withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, r"[^0-9]", "")) / size,
        "entropy": bits,
        "parameters": F.size(F.filter(F.split(query, "&"), lambda p: p != "")).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "suffix_blocked": F.coalesce("suffix_blocked", F.lit(float(prior)))}).drop("suffix")


class UrlModel:
    """Trees over lexical features, with the block rates of host suffixes; without trees, one verdict for all."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: DataFrame, prior: float):
        self.trees, self.suffixes, self.prior = trees, suffixes, prior

    def with_score(self, urls: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a URL of ``urls(url, host, path)`` is to be blocked."""
        if self.trees is None:
            return urls.withColumn("score", F.lit(float(self.prior)))
        rows = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(
            with_features(urls, self.suffixes, self.prior))
        return self.trees.transform(rows).withColumn("score", vector_to_array("_probability")[1]).select(*urls.columns, "score")


def fitted_model(labelled: DataFrame, fit_urls: int = 20_000, trees: int = 20, depth: int = 4, seed: int = 3) -> UrlModel:
    """Train on ``labelled(url, blocked)``.

    The block rates of host suffixes count all distinct URLs; the trees learn from at most ``fit_urls`` of them,
    picked by hash.  With a single class among the labels all URLs get it; without labels nothing is blocked.
    """
    host, path = url_parts(F.col("url"))
    urls = labelled.dropna(subset=["url", "blocked"]).groupBy("url").agg(F.max(F.col("blocked").cast("double")).alias("blocked"))
    counts = materialize(urls.groupBy(_suffix(host).alias("suffix")).agg(
        F.sum("blocked").alias("blocked"), F.count(F.lit(1)).alias("urls")), "url-suffixes")
    prior = counts.agg(F.coalesce(F.sum("blocked") / F.sum("urls"), F.lit(0.0))).first()[0]
    # rates lean towards the overall one, so a suffix seen once says little
    suffixes = counts.select("suffix", ((F.col("blocked") + 10 * prior) / (F.col("urls") + 10)).alias("suffix_blocked"))
    sample = materialize(urls.orderBy(F.xxhash64("url"), "url").limit(fit_urls).select(
        "url", "blocked", host.alias("host"), path.alias("path")), "labelled-urls")
    low, high = sample.agg(F.min("blocked"), F.max("blocked")).first()
    if low == high:
        return UrlModel(None, suffixes, prior)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(
        with_features(sample, suffixes, prior)).select("_features", "blocked")
    learner = GBTClassifier(featuresCol="_features", labelCol="blocked", predictionCol="_prediction",
                            maxIter=trees, maxDepth=depth, seed=seed)
    model = learner.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(rows)
    return UrlModel(model, suffixes, prior)


def judged_urls(pages: DataFrame, rules: dict[str, str], **options) -> DataFrame:
    """``page_id, url, host, path, rule, score, verdict`` for every row of ``pages(page_id, url)``.

    ``rules`` maps such as ``example.org/en/`` to ``allow`` or ``block``.  URLs that a rule fits are the
    model's labelled examples; the model decides where none fits, with ``score`` from 0.5 as ``block``.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    listed = F.lit(None).cast("string")
    for rule, verdict in sorted(rules.items()):
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)
    rows = rows.withColumn("_listed", listed)
    model = fitted_model(rows.filter("rule is not null").select("url", (F.col("_listed") == "block").alias("blocked")), **options)
    return model.with_score(rows).withColumn("verdict", F.coalesce(
        "_listed", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))).drop("_listed")
