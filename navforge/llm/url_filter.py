"""URL filter: the longest fitting rule decides, and boosted trees where no rule fits."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise

#: Host suffixes (the last label of a host) are counted in this many groups.
SUFFIX_GROUPS = 1024
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_blocked", "suffix_share"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a url; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path``) that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        site, _, start = rule.partition("/")
        found = F.when(((host == site) | host.endswith("." + site)) & path.startswith("/" + start), F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character of a text's character frequencies."""

    def share(c: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)

    each = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c == "", 0.0).otherwise(-share(c) * F.log2(share(c))))
    return F.when(F.length(text) > 0, F.aggregate(each, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", most_urls: int = 20_000, seed: int = 3) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict), one per page; ``rules`` maps rules to allow or block.

    Where no rule fits, boosted trees decide by the url's wording: length, depth, digits,
    entropy, parameters, and how often rules block hosts with the same suffix. They learn from
    the urls that rules decide; of more than ``most_urls`` about that many are used, chosen by a
    hash of the url. Null urls and those without ``://`` have an empty host and path. Without
    examples of both verdicts, urls that no rule fits get the only one known, or allow.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"))
    host, path = url_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([x for x, verdict in rules.items() if verdict == "block"]).cast("double")
    pages = pages.withColumns({"label": blocked, "suffix": F.pmod(F.xxhash64(F.element_at(F.split("host", r"\."), -1)), F.lit(SUFFIX_GROUPS))})

    suffixes = materialise(pages.groupBy("suffix").agg(F.count("*").alias("urls"), F.count("label").alias("known"), F.sum("label").alias("blocked")), "suffixes")
    total, known, bad = suffixes.agg(F.sum("urls"), F.sum("known"), F.sum("blocked")).first()
    verdict = F.when(F.col("label") == 1, "block").otherwise("allow")
    if not bad or bad == known:
        other = F.lit("block" if bad else "allow")
        return pages.select("page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), other).otherwise(verdict).alias("verdict"))
    suffixes = suffixes.select(
        "suffix", ((F.coalesce("blocked", F.lit(0.0)) + bad / known) / (F.col("known") + 1)).alias("suffix_blocked"), (F.col("urls") / total).alias("suffix_share")
    )
    size = F.greatest(F.length("url"), F.lit(1))
    features = pages.join(F.broadcast(suffixes), "suffix").withColumns({  # SUFFIX_GROUPS rows at most
        "length": F.length("url").cast("double"),
        "depth": (F.size(F.split("path", "/")) - 1).cast("double"),
        "digits": 1 - F.length(F.translate("url", "0123456789", "")) / size,
        "entropy": entropy(F.col("url")),
        "parameters": (F.size(F.split("url", "[?&]")) - 1).cast("double"),
        "labels": F.size(F.split("host", r"\.")).cast("double"),
        "hyphens": (F.size(F.split("host", "-")) - 1).cast("double"),
    })
    features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    kept = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1 << 30)) < most_urls / known * (1 << 30)
    examples = materialise(features.where("label is not null").where(kept).select("features", "label"), "examples")
    if examples.agg(F.count_distinct("label")).first()[0] < 2:
        examples = materialise(features.where("label is not null").groupBy("label").agg(F.first("features").alias("features")), "examples")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=seed).fit(examples)
    judged = trees.transform(features.where("rule is null")).select("page_id", "host", "path", "rule", F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("verdict"))
    return pages.where("rule is not null").select("page_id", "host", "path", "rule", verdict.alias("verdict")).union(judged)
