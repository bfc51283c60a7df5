"""URL filtering: explicit host and path rules first, then association rules mined from the URLs that those rules settle.

The explicit rules label the URLs that they fit. FP-growth finds combinations of URL tokens that go with a label. Those with enough
support and confidence judge the URLs left open, found through an inverted index from token to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteforge.llm.store import stored

LABEL = "verdict="


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule's text and verdict, or nulls. A rule like ``example.com/en/`` fits the host, its subdomains and
    every path that starts with ``/en/``."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        text, verdict = F.when(fits, rule).otherwise(text), F.when(fits, decision).otherwise(verdict)
    return text, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: every host suffix, path segments by place, and parameter names."""
    labels = F.reverse(F.split(host, r"\."))
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.lit("host="), F.array_join(F.reverse(F.slice(labels, 1, n)), ".")))
    segments = F.transform(F.split(path, "/"), lambda part, k: F.concat(F.lit("path"), k.cast("string"), F.lit("="), part))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda pair: F.concat(F.lit("param="), F.substring_index(pair, "=", 1)))
    return F.when(host != "", F.array_distinct(F.filter(F.concat(suffixes, segments, names), lambda t: ~t.endswith("=")))).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations with which a verdict is no rarer than overall: ``tokens``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and ``verdict``. A rule is left out if it is no surer than the rule without one of its tokens, which
    fits every URL that it fits.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), "verdict")).alias("items"))
    # Rare tokens cannot be part of a frequent combination, so FP-growth drops page numbers and the like at once.
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(LABEL) & (F.col("lift") >= 1)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(LABEL) + 1, 99).alias("verdict"), "confidence", "support")
    rules = stored(rules, "association-rules")
    wider = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    shorter = rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token")).withColumn("fewer", F.array_remove("tokens", F.col("token")))
    needless = shorter.join(wider, "fewer").where("verdict = same and sure >= confidence").select("tokens", "verdict").distinct()
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", default: str = "allow",
               min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Allow or block every URL.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a host with a path, such as ``("block", "example.com/en/")``; the longest
    fitting one decides. URLs without one get the verdict of the surest mined rule that fits, and ``default`` if none does, as for
    null URLs. Returns ``page_id``, ``host``, ``path``, ``rule`` (the
    explicit rule or null), ``verdict`` and ``confidence`` (of the mined rule, else null), one row per input row; other columns are ignored.
    """
    page = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    host, path = url_parts(F.col("url"))
    page = page.withColumns({"host": host, "path": path})
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    page = page.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"))
    page = stored(page, "urls")
    mined = mine_rules(page.where("verdict is not null").select("tokens", "verdict"), min_support, min_confidence)
    mined = stored(mined.withColumn("rule_id", F.xxhash64("tokens", "verdict")), "mined-rules")

    # Only tokens that occur in a rule matter; pages that agree in them are judged once.
    index = mined.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("needed"))
    open_pages = page.where("verdict is null").select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("key")).distinct()
    matched = open_pages.join(index, "token").groupBy("key", "rule_id").agg(F.count("*").alias("found"), F.first("needed").alias("needed")).where("found = needed")
    surest = F.max(F.struct("confidence", "support", "needed", "verdict"))
    judged = matched.join(mined.select("rule_id", "verdict", "confidence", "support"), "rule_id").groupBy("key").agg(surest.alias("best"))
    found = ["page_id", "host", "path", "rule"]
    settled = page.where("verdict is not null").select(*found, "verdict", F.lit(None).cast("double").alias("confidence"))
    left_open = page.where("verdict is null").withColumn("key", F.xxhash64("tokens")).join(judged, "key", "left")
    return settled.unionByName(left_open.select(*found, F.coalesce("best.verdict", F.lit(default)).alias("verdict"), "best.confidence"))
