import random

import pytest

from siteforge.llm import language, mixing, quality
from tests.llm.rows import documents, prose


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(400)]
    texts = [rng.choice([None, "", "one"]) if k % 50 == 0 else prose(rng, rng.randrange(1, 80)) for k in range(400)] + [prose(rng, 3000), "tiny text"]
    sources += ["b", "z"]
    docs = documents(spark, texts, source=sources)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(402))
    assert all(r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    # Weights in order: a 5, b 2, c 1, z 5, null 2; the two words of z are used three times, the rest is shared anew.
    assert targets["z"] == 6 and targets["b"] / targets["c"] == pytest.approx(2)
    for source, target in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, abs=0.01 * total)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_mix_of_repeated_empty_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s")] * 3 + [(2, None, "s"), (2, None, "s"), (None, "c", None)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 6 and sum(r.taken for r in rows) == pytest.approx(7, abs=1)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert [r.taken for r in mixing.mix_sources(docs.where("text is null")).collect()] == [0, 0]


def test_small_sources_give_their_target_to_the_word(spark):
    """Slots of about 500 words, and sources far smaller than one."""
    rng = random.Random(3)
    sizes = {"a": [500] * 40, "b": [7, 3], "c": [300, 450], "d": [1], None: [90] * 5}
    docs = documents(spark, [prose(rng, n) for own in sizes.values() for n in own], source=[source for source, own in sizes.items() for _ in own])
    rows = mixing.mix_sources(docs, slots=40).collect()
    for source, own in sizes.items():
        given = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in given) - given[0].target) < 1 and all(0 <= r.taken <= 3 * r["size"] for r in given)
        assert source == "a" or sum(r.taken for r in given) == 3 * sum(own)
    assert sum(r.taken for r in rows) == sum(map(sum, sizes.values()))
    assert all(len(r.starts) == -(-r.taken // r["size"]) and all(0 <= slot < 45 for slot in r.starts) for r in rows)


def test_every_stretch_of_the_schedule_follows_the_weights(spark):
    targets = spark.createDataFrame([("a", 0, 500, 600.0), ("b", 1, 500, 300.0), ("c", 2, 500, 100.0)], "source string, place int, source_size long, target double")
    slots = [r.source for r in mixing.schedule(targets, 1000, 1, 3).orderBy("slot").collect()]
    assert len(slots) == 1000
    for start in range(0, 1000, 100):
        assert abs(slots[start:start + 100].count("a") - 60) <= 4


def test_rules_learn_a_threshold_and_score_every_text(spark):
    rng = random.Random(8)
    good = [prose(rng, rng.randrange(20, 200)) for _ in range(150)]
    bad = [prose(rng, rng.randrange(20, 200)).replace(" ", "$$ %% ") for _ in range(80)]
    texts = good + bad + [None, "", "é" * 10, prose(rng, 30_000)]
    docs = documents(spark, texts, label=[1] * 150 + [0] * 80 + [None] * 4)
    measured = quality.text_statistics(docs).join(docs.selectExpr("doc_id as id", "label"), "id")
    model = quality.fit_rules(measured.where("id % 4 <> 2"))
    scores = {r.id: r.score for r in measured.select("id", model.score().alias("score")).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.7) == (k < 150) for k in range(230) if k % 4 == 2)


def test_one_class_or_none_gives_a_constant_score(spark):
    measured = quality.text_statistics(documents(spark, ["a b", None]))
    for label, expected in (("1", 1.0), ("0", 0.0), ("null", 0.5)):
        model = quality.fit_rules(measured.selectExpr("*", f"cast({label} as int) as label"))
        assert [r.s for r in measured.select(model.score().alias("s")).collect()] == pytest.approx([expected] * 2)


def test_tree_paths_are_read_from_a_description():
    text = """Model
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 2 <= 0.25)
      Predict: 1.0
     Else (feature 2 > 0.25)
      Predict: 0.0
    Else (feature 0 > 1.5)
     Predict: 1.0
"""
    a, c = quality.STATISTICS[0], quality.STATISTICS[2]
    assert quality.tree_paths(text) == [((a, "<=", 1.5), (c, "<=", 0.25)), ((a, "<=", 1.5), (c, ">", 0.25)), ((a, ">", 1.5),)]


def test_languages_are_told_apart(spark):
    """Made-up languages with syllables of their own."""
    rng = random.Random(6)
    syllables = {"xa": ["ka", "to", "mi"], "xb": ["schü", "pf", "ein"], "xc": ["ção", "lh", "mi"]}
    texts, langs = [], []
    for _ in range(60):
        for lang, parts in syllables.items():
            texts.append(" ".join("".join(rng.choices(parts, k=rng.randrange(1, 5))) for _ in range(rng.randrange(5, 80))).title())
            langs.append(lang)
    odd = [None, "", "123 !?\n", "mi"]
    docs = documents(spark, texts + odd + ["kato " * 30_000], lang=langs + ["xa", "xb", None, None, None])
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"))
    found = language.identify_language(docs, model).orderBy("row.doc_id").collect()
    assert all(r.lang_pred == lang for r, lang in zip(found, langs)) and all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred for r in found[180:183]] == ["und"] * 3 and found[184].lang_pred == "xa"
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}
    assert language.identify_language(docs.limit(0), model).count() == 0


def test_landmarks_reproduce_the_kernel():
    texts = [b"abc abd", b"ABC abe", b"xyz"]
    rows = language.presence(texts)
    grams = [{t.lower()[k:k + n].ljust(n) for n in (1, 2, 3) for k in range(len(t))} for t in texts]
    for i, a in enumerate(grams):
        for j, b in enumerate(grams):
            assert rows[i] @ rows[j] == pytest.approx(len(a & b) / (len(a) * len(b)) ** 0.5, abs=1e-6)


def test_number_signs_are_no_letters(spark):
    rows = [(k, text, lang) for k, (text, lang) in enumerate([("the cat and the dog", "en"), ("el gato y el perro", "es")] * 20)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "½ ² 12"), (2, ""), (3, None), (4, "the dog")], "doc_id long, text string")
    assert {r.row.doc_id: r.lang_pred for r in language.identify_language(odd, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "en"}
