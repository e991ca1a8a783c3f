"""Allow or block URLs by rules, and by a classifier where no rule fits.

Rules name a host, which covers its subdomains, and the start of a path.  URLs that rules decide
are the labelled examples from which gradient-boosted trees learn what blocked URLs look like:
length, depth, shares of digits, entropy, parameters, and how often the host's suffix is blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.sources import tables

#: Rule texts are a host, a slash and the start of the path.
Rules = dict[str, str]
FEATURES = ["n_chars", "host_labels", "depth", "digits", "entropy", "parameters", "hyphens", "suffix_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule that fits, else null."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    text = F.coalesce(url, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n)
    return {
        "n_chars": F.length(text),
        "host_labels": F.size(F.split(host, r"\.")),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digits": F.regexp_count(text, F.lit("[0-9]")) / n,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda acc, p: acc - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": F.regexp_count(text, F.lit("[?&][^?&#]")),
        "hyphens": F.regexp_count(host, F.lit("-")),
    }


def judge_urls(pages: DataFrame, rules: Rules, sample_urls: int = 20_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The classifier learns from about ``sample_urls`` URLs that rules decide, and knows how often
    rules block each top-level domain among all URLs.  If rules decide none, or all alike, it has
    nothing to tell apart and other URLs are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    said = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None))
    ruled = ruled.withColumn("said", said).withColumn("suffix", F.substring_index("host", ".", -1))
    known = ruled.where("said is not null")
    counts = known.groupBy("suffix").agg(F.count("*").alias("n"), F.count_if(F.col("said") == "block").alias("blocked"))
    counts = tables.materialize(counts, "suffix-counts")
    n_known, n_blocked = counts.agg(F.sum("n"), F.sum("blocked")).first()
    share = min(1.0, sample_urls / (n_known or 1))
    sample = known.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < share * 1_000_000)
    sample = tables.materialize(sample.withColumn("label", (F.col("said") == "block").cast("double")), "labelled-urls")
    blocked = sample.agg(F.avg("label")).first()[0]
    columns = [F.col(x) for x in ("page_id", "host", "path", "rule")]
    if blocked in (None, 0.0, 1.0):
        return ruled.select(*columns, F.coalesce("said", F.lit("allow")).alias("verdict"))
    usual = n_blocked / n_known
    rates = counts.select("suffix", ((F.col("blocked") + usual) / (F.col("n") + 1)).alias("rate"))

    def featured(urls: DataFrame) -> DataFrame:
        lexical = _lexical(F.col("url"), F.col("host"), F.col("path"))
        full = urls.join(rates, "suffix", "left").select(
            "*", *[x.cast("double").alias(k) for k, x in lexical.items()], F.coalesce("rate", F.lit(usual)).alias("suffix_blocked")
        )
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(full)

    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=11).fit(featured(sample).select("features", "label"))
    judged = trees.transform(featured(ruled))
    guess = F.when(F.col("prediction") > 0, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(*columns, F.coalesce("said", guess).alias("verdict"))
