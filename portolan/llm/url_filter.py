"""URL filter: explicit allow and block rules, and boosted trees for the URLs no rule covers.

The URLs that rules cover are the labelled examples. The trees see lexical features only:
length, depth, digit ratio, character entropy, number of parameters, and how often labelled
URLs with the same host suffix were allowed. That share counts every labelled URL and is joined
by suffix; only the trees learn from a sample. Everything is a native expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.text import fresh, matches, stored

#: Labelled URLs that the trees learn from, at most.
MAX_EXAMPLES = 12_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Covers a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def by_rule(rules: list[Rule], host: Column, path: Column, value: str) -> Column:
    """``value`` (name or verdict) of the longest rule that fits, else null."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*[F.when(r.fits(host, path), F.lit(getattr(r, value))) for r in longest_first], F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Bits per character; 0 for an empty text."""
    n = F.char_length(text)

    def bits(total: Column, char: Column) -> Column:
        p = (n - F.char_length(F.replace(text, char, F.lit("")))) / n
        return total - p * F.log2(p)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda a, c: F.when(c == "", a).otherwise(bits(a, c)))


def suffixes(host: Column) -> list[Column]:
    """The last label of the host, and the last two."""
    return [F.substring_index(host, ".", -1), F.substring_index(host, ".", -2)]


@dataclass(frozen=True)
class UrlModel:
    """Trees over lexical features; without trees every URL gets the verdict ``usual``.

    ``shares`` is what ``suffix_shares`` returns.
    """

    shares: DataFrame | None = None
    trees: GBTClassificationModel | None = None
    usual: str = "allow"


def suffix_shares(labelled: DataFrame) -> DataFrame:
    """suffix and share: how much of the labelled URLs under each host suffix is allowed."""
    each = labelled.select("label", F.explode(F.array_distinct(F.array(*suffixes(host_of(F.col("url")))))).alias("suffix"))
    return each.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("share"))


def with_features(df: DataFrame, shares: DataFrame) -> DataFrame:
    """Adds features to rows with a url; a suffix without labelled URLs counts as half allowed."""
    url = F.col("url")
    length = F.greatest(F.char_length(url), F.lit(1))
    found = []
    for i, suffix in enumerate(suffixes(host_of(url))):
        found.append(f"suffix_share_{i}")
        known = shares.select(F.col("suffix").alias(f"suffix_{i}"), F.col("share").alias(found[-1]))
        df = df.join(known, suffix == F.col(f"suffix_{i}"), "left").drop(f"suffix_{i}")
    features = F.array(
        F.char_length(url).cast("double"),
        matches(path_of(url), "/"),
        matches(url, "[0-9]") / length,
        entropy(url),
        matches(url, r"[?&][^?&#=]+="),
        *[F.coalesce(share, F.lit(0.5)) for share in found],
    )
    return df.withColumn("features", array_to_vector(features)).drop(*found)


def fit(urls: DataFrame, rules: list[Rule], max_rows: int = MAX_EXAMPLES) -> UrlModel:
    """Learn from the distinct URLs that some rule covers; the trees from the first ``max_rows`` by hash.

    The trees see an example with the shares of the half of the URLs that it is not in. Otherwise
    the share of a rare suffix would give away the example's own label.
    """
    url = F.col("url")
    verdict = by_rule(rules, host_of(url), path_of(url), "verdict")
    labelled = stored(
        urls.select("url", (verdict == "allow").cast("double").alias("label")).where("label is not null").distinct()
        .withColumn("half", F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))),
        "url-labels",
    )
    examples = stored(labelled.orderBy(F.xxhash64("url"), "url").limit(max_rows), "url-examples")
    seen = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(seen) < 2:
        return UrlModel(usual="block" if 0.0 in seen else "allow")
    halves = [with_features(examples.where(F.col("half") == k), suffix_shares(labelled.where(F.col("half") != k))) for k in (0, 1)]
    rows = stored(halves[0].unionByName(halves[1]).select("features", "label"), "url-features")
    return UrlModel(stored(suffix_shares(labelled), "url-suffixes"), GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(rows))


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """``pages`` with host, path, rule (null where none fits) and verdict, allow or block.

    A null URL, or one without ``://``, has an empty host and path and goes to the model.
    Columns of these names that the table already has are replaced.
    """
    row = fresh(pages, "judged_row")
    url = F.coalesce("url", F.lit(""))
    df = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias(row), url.alias("url"))
    if model.trees is None:
        df = df.withColumn("guess", F.lit(model.usual))
    else:
        df = model.trees.transform(with_features(df, model.shares))
        df = df.withColumn("guess", F.when(F.col("prediction") == 1, "allow").otherwise("block"))
    host, path = F.col("host"), F.col("path")
    new = ["host", "path", "rule", "verdict"]
    return (
        df.select(row, "guess", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("rule", by_rule(rules, host, path, "name"))
        .withColumn("verdict", F.coalesce(by_rule(rules, host, path, "verdict"), F.col("guess")))
        .select(*[F.col(row)[c].alias(c) for c in pages.columns if c.lower() not in new], *new)
    )
