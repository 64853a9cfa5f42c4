"""Allow or block pages by their URL: hand-written rules first, then a model.

A rule names a host and the start of a path, and covers the host's subdomains.
Where rules overlap, the longest wins.  URLs that no rule covers are judged by
gradient-boosted trees on the look of the URL (length, depth, digits, entropy,
parameters and how often its host's suffix is blocked), learned from labelled
URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.stored import stored

ALLOW, BLOCK = "allow", "block"
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "dashes", "labels", "suffix_rate", "suffix_weight"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host in lower case (A to Z only); empty for a null or a URL without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, ``rule`` (like ``net/``, null if none fits) and ``ruled`` (its verdict).

    ``rules`` are (verdict, host, path) by hand: the list is part of the plan.
    """
    pages = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        rule, verdict = F.when(fits, F.lit(host + path)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return pages.withColumn("rule", rule).withColumn("ruled", verdict)


def lexical(urls: DataFrame) -> DataFrame:
    """Add the features that a URL shows by itself, and ``suffix``, the last label of its host."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.when(c == "", 0).otherwise(F.length(url) - F.length(F.replace(url, c, F.lit("")))))
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, n: total - F.when(n > 0, n / size * F.log2(n / size)).otherwise(0.0))
    count_of = lambda chars: F.length(url) - F.length(F.translate(url, chars, ""))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "depth": (F.length("path") - F.length(F.translate("path", "/", ""))).cast("double"),
        "digits": count_of("0123456789") / size, "entropy": entropy, "parameters": count_of("=&").cast("double"), "dashes": count_of("-_").cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"), "suffix": F.substring_index("host", ".", -1)})


def judged(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None, max_rows: int = 20_000) -> DataFrame:
    """Every row of ``pages`` with host, path, rule and ``verdict``; ``blocked`` is the model's chance of a block, null where a rule decided.

    ``labelled`` has url and ``label`` (1: block); by default the pages that a
    rule covers are the labelled ones.  The trees are fitted on about
    ``max_rows`` of them, chosen by a hash of the URL.  Null and empty URLs have
    empty parts and are judged by the model like any other.  Where labels are
    missing or all alike, the model gives the only label known, or allows.
    ``pages`` needs url; columns of the result's names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "ruled", "verdict", "blocked", "suffix", "features", *FEATURES)]
    pages = with_rules(pages.select(*kept), rules)
    if labelled is None:
        labelled = pages.filter("ruled is not null").select("url", (F.col("ruled") == BLOCK).cast("double").alias("label"))
    else:
        labelled = labelled.select("url", F.col("label").cast("double").alias("label")).dropna()
    total, blocks = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if blocks in (0, total):
        open_verdict = BLOCK if total and blocks == total else ALLOW
        return pages.select(*kept, "host", "path", "rule", F.coalesce("ruled", F.lit(open_verdict)).alias("verdict"), F.lit(None).cast("double").alias("blocked"))
    share = min(1.0, max_rows / total)
    chosen = stored(lexical(with_rules(labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)), [])), "labelled-urls")
    rates = chosen.groupBy("suffix").agg(((F.sum("label") + blocks / total * 5) / (F.count("*") + 5)).alias("suffix_rate"), F.log1p(F.count("*")).alias("suffix_weight"))

    def complete(rows: DataFrame) -> DataFrame:
        rows = rows.join(F.broadcast(rates), "suffix", "left")  # from the bounded sample
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.fillna({"suffix_rate": blocks / total, "suffix_weight": 0.0}))

    # both labels weigh the same, so a URL without any sign of either is no block by default
    weight = F.when(F.col("label") > 0, total / blocks / 2).otherwise(total / (total - blocks) / 2)
    trees = (GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=5, labelCol="label", weightCol="weight")
             .fit(complete(chosen).select("features", "label", weight.alias("weight"))))
    # a rule's verdict needs no trees
    open_pages = complete(lexical(pages.filter("ruled is null")))
    from pyspark.ml.functions import vector_to_array
    scored = trees.transform(open_pages).select(*kept, "host", "path", "rule", F.when(F.col("prediction") > 0, BLOCK).otherwise(ALLOW).alias("verdict"),
                                                vector_to_array("probability")[1].alias("blocked"))
    return pages.filter("ruled is not null").select(*kept, "host", "path", "rule", F.col("ruled").alias("verdict"), F.lit(None).cast("double").alias("blocked")).union(scored)
