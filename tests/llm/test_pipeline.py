import random

import corpus_pipeline
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a", 9), (2, "123 !", None, "a", 5), (3, None, None, "a", None)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_missing_and_repeated_ids_lose_and_multiply_nothing(spark):
    rng = random.Random(5)
    texts = [prose(rng, 40) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[2]), (8, texts[3]), (8, texts[4])]
    docs = spark.createDataFrame([(k, text, "xa", "a", len(text)) for k, text in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    mix = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert sorted(r.text for r in mix) == sorted(text for _, text in rows) and all(r.taken == 40 for r in mix)


def test_stages_keep_their_columns_and_take_others_with_clashing_names(spark, data_root):
    # Made-up documents: twelve share a line, and the last is benchmark text.
    folder, rng = f"{data_root}/sf0.001", random.Random(2)
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text), key=len)
    texts = [f"shared line\n{prose(rng, 60)}" for _ in range(12)] + [item]
    schema = SCHEMA + ", lang_pred string, size long, taken string, row string, text_ string"
    docs = spark.createDataFrame([(k, text, "xa" if k % 2 else None, "a", len(text), "old", -1, "old", "old", "old") for k, text in enumerate(texts)], schema)
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "mix":
            assert docs.columns == before.columns, name
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept) == list(range(12))
    assert all("shared line" not in r.text and r.lang == "xa" and r.lang_pred == "old" and r.size == r.taken == 60 for r in kept)


def test_whole_pipeline_runs_over_odd_tables(spark, data_root):
    mix = corpus_pipeline.run(spark, f"{data_root}/odd")
    ids = {r.doc_id for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id").collect()}
    found = mix.collect()
    assert 0 < len(found) and {r.doc_id for r in found} <= ids and all(r.taken > 0 for r in found)
