"""The operators with their production parameters over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteforge.llm.conversation_repair import repair_conversations
from siteforge.llm.decontamination import find_contamination
from siteforge.llm.language import fit_languages, identify_language
from siteforge.llm.licenses import find_licenses
from siteforge.llm.line_dedup import LineIndex
from siteforge.llm.mixing import mix_sources
from siteforge.llm.near_duplicates import near_duplicates
from siteforge.llm.periodic_runs import collapse_periodic_runs
from siteforge.llm.quality import fit_rules, text_statistics
from siteforge.llm.quality_fences import judge_by_group
from siteforge.llm.repeated_text import remove_repeated_text
from siteforge.llm.store import stored
from siteforge.llm.text import digest_groups
from siteforge.llm.url_rules import judge_urls
from siteforge.llm.vector_search import top_inner_products
from siteforge.sources.tables import read_table

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _fold(id_col: str, folds: int) -> Column:
    """A fold of a row that depends on its id alone."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches by inner product of every 20th embedding."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex(spark, min_docs=10).add(docs).clean(docs)
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether the document stands for it."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    cleaned = remove_repeated_text(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=400)
    return cleaned.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose notices every document holds, and the closeness of the best match."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.col("notices.license").alias("licenses"), F.array_max("notices.dice").alias("dice"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow every page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1, ... takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), most=3)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold."""
    measured = stored(text_statistics(read_table(spark, data_dir, "documents")), "text-statistics")
    held_out = _fold("id", 4) == 2
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("label"))
    model = fit_rules(measured.where(~held_out).join(labels, "id"))
    scored = measured.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 5) == 0
    found = identify_language(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def judge_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every document passes the quality rules for all texts and those of its language and source."""
    judged = judge_by_group(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without their repeats."""
    found = collapse_periodic_runs(docs.select("doc_id", "text"))
    # The greatest struct is the longest run; of equal ones the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("row.doc_id", "runs", longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def report_conversation_repair(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, and a digest of it after the repair. ``conversations`` lists their ``conv_id``; those without
    rows have no faults and no text."""
    fixed, report = repair_conversations(rows)
    digests = digest_groups(fixed.select("id", "place", F.concat("role", F.lit(":"), "text").alias("line"))).toDF("of", "repaired_sha256")
    report = report.join(digests, F.col("id").eqNullSafe(F.col("of")), "left")
    whole = conversations.select("conv_id").distinct().join(report, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return whole.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
