"""Turns raw documents into a training mix: language, repeated lines, near copies, benchmark text, source weights.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet and read back as the next stage's
``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteforge.llm.decontamination import find_contamination
from siteforge.llm.language import UNKNOWN, fit_languages, identify_language
from siteforge.llm.line_dedup import LineIndex
from siteforge.llm.mixing import mix_sources
from siteforge.llm.near_duplicates import near_duplicates
from siteforge.llm.store import stored
from siteforge.sources.tables import read_table


def with_keys(docs: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns) and a ``key`` of its own for every row, as ids can be missing or repeated."""
    return stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing ``lang`` becomes the predicted one.

    Where no document names its language there is nothing to learn from: then only texts without a letter are dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model).where(F.col("lang_pred") != UNKNOWN)
    named = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return found.select(named.alias("row")).select("row.*").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that ten or more documents share out of every text."""
    cleaned = LineIndex(spark, min_docs=10).add(docs).clean(docs).select("row.*", F.col("kept_text").alias("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id."""
    rows = with_keys(docs)
    groups = near_duplicates(rows.select("key", "row.text"), id_col="key").select(F.col("doc_id").alias("key"), "component_id")
    ranks = rows.select("key", F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", F.xxhash64("row.text").alias("print"), "key").alias("rank"))
    first = groups.join(ranks, "key").groupBy("component_id").agg(F.min("rank").alias("first")).select("first.key")
    return rows.join(first, "key", "left_semi").select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark text to 5 % or more."""
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).where("not contaminated").select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with the number of words that it takes from each (``taken``, repeats counted). Columns of the mix replace
    those of the same name."""
    rows = with_keys(docs)
    mix = mix_sources(rows.select("key", "row.doc_id", "row.text", "row.source"), weights=(5, 2, 1), most=3, id_col="key", shuffle_by=("doc_id", "text"))
    own = ["size", "target", "taken", "starts"]
    taken = mix.where("taken > 0").select(F.col("doc_id").alias("key"), *own)
    return rows.join(taken, "key").select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in own), *own)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
