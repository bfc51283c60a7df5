import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteforge.llm import decontamination, licenses, url_rules, vector_search
from tests.llm.rows import documents, prose


def best_by_force(rows, k):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, q in whole:
        if i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)[:k]
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(scored, 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(4096, 16384), (7, 11)])
def test_best_matches_are_exact(spark, monkeypatch, blocks):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(60, 13))]
    rows = list(enumerate(vectors + [vectors[0]] * 30 + [None, [None] * 13, [float("nan")] * 13, [0.0] * 13, vectors[1][:4]]))
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", blocks[1])
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in [*rows, (None, vectors[2])]], "vec_id long, embedding array<double>, rank string, i int")
    found = vector_search.top_inner_products(table, F.col("vec_id") % 5 == 0, k=6)
    assert sorted(map(tuple, found.collect())) == best_by_force(rows, 6)


def test_huge_components_and_few_rows(spark):
    table = spark.createDataFrame([(0, [1e9, 1.0]), (5, [1e9, 3.0]), (7, [1e300, 0.0])], "vec_id long, embedding array<double>")
    found = vector_search.top_inner_products(table, F.col("vec_id") == 0, k=20).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 5, 2**63 - 1), (0, 2, 7, 2**63 - 1)]
    assert vector_search.top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_segment_statistics_bound_the_product():
    x, y = np.random.default_rng(2).integers(-50, 50, (2, 40, 10)).astype(float)
    for segments in (1, 3, 10):
        bound = vector_search.segment_statistics(x, segments) @ vector_search.segment_statistics(y, segments).T
        assert (bound >= x @ y.T - 1e-6).all()


def contaminated_by_force(texts, items, size):
    words = [decontamination.words_of((t or "").encode()) for t in texts]
    rows = []
    for own in words:
        hit, named = set(), set()
        for item, text in items:
            w = decontamination.words_of((text or "").encode())
            for k in range(max(1, len(w) - size + 1) if w else 0):
                window = w[k:k + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        named.add(str(item))
        rows.append((len(own), sorted(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(own)))
    return rows


@pytest.mark.parametrize("pass_bytes", [8 << 20, 100])
def test_benchmark_words_match_all_places(spark, monkeypatch, pass_bytes):
    rng = random.Random(9)
    items = [(k, prose(rng, n, 50)) for k, n in enumerate((20, 14, 13, 5, 2, 1))] + [(6, None), (7, "..."), (8, "Élan vital, DÉJÀ vu"), (11, "w1 w1 w1")]
    texts = [None, "", "?!", prose(rng, 5000, 50), items[0][1].upper().replace(" ", " -- "), "xx" + items[3][1], "élan vital dÉjÀ vu", "w1 w1 w1 w1 w1"]
    texts += [prose(rng, 30, 50) + "\n" + items[0][1][10:90] + "! " + prose(rng, 30, 50) for _ in range(3)]
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, hits int")
    found = decontamination.find_contamination(documents(spark, texts), benchmark).orderBy("row.doc_id").drop("row").collect()
    assert [tuple(r) for r in found] == contaminated_by_force(texts, items, 13)
    nothing = decontamination.find_contamination(documents(spark, texts), benchmark.limit(0))
    assert nothing.where("contaminated").count() == 0 and nothing.count() == len(texts)


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_longest_url_rule_wins(spark):
    urls = {
        "https://a.Example.COM/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.net/es/#a?b": ("x.net", "/es/", "net/es/", "block"),
        "http://x.org/?u=http://y.net/es/": ("x.org", "/", None, "allow"),
        "no-scheme.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id long, url string, host string, tokens string")
    found = url_rules.judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in found] == list(urls.values())
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rule_blocks_urls_like_the_blocked_ones(spark):
    """Nine in ten URLs with the parameter are blocked by an explicit rule; the tenth follows."""
    urls = [f"http://a{k}.net/es/{k}?ad=1" for k in range(18)] + ["http://b.net/x?ad=2"] + [f"http://c{k}.org/y" for k in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, RULES, min_support=0.1).collect()}
    assert (found[18].rule, found[18].verdict) == (None, "block") and found[18].confidence > 0.9
    assert all(found[k].verdict == "allow" for k in range(19, 39))


def test_license_notices_are_named(spark):
    texts = [None, "", "word", "Prose first. released under the  MIT license! More prose.", "Licensed under the Apache License,\nVersion 2.0.",
             "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.", "The license of the work is unclear.", "x " * 50_000]
    found = licenses.find_licenses(documents(spark, texts)).orderBy("row.doc_id").select("notices.license").collect()
    assert [r.license for r in found] == [[], [], [], ["MIT"], ["Apache-2.0"], ["CC-BY-NC-4.0", "GPL-3.0"], [], []]


def test_usual_notices_and_full_texts_are_named(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal "
           "in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
           "Software Foundation, either version 3 of the License, or (at your option) any later version.")
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    name = "Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = ["This project is licensed under the MIT License.", mit, gpl, bsd, f"{bsd}\n\n{name}", "This tool is licensed under the Acme License.",
             "The library is open to all members of the public on Sundays, free of charge."]
    found = licenses.find_licenses(documents(spark, texts)).orderBy("row.doc_id").select("notices.license").collect()
    assert [r.license for r in found] == [["MIT"], ["MIT"], ["GPL-3.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], [], []]


def test_notices_are_found_across_line_ends():
    known = licenses.TemplateSet(licenses.TEMPLATES, 0.75)
    text = "The first part of this paragraph tells what the\nprogram does and how it is built. Licensed under the Apache\nLicense, Version 2.0. The rest tells\nwhom to ask for help."
    assert known.notices(text) == {"Apache-2.0": 1.0}
    assert known.notices("# " + text.replace("\n", "\n# ")) == {"Apache-2.0": 1.0}


def test_size_bounds_skip_no_template():
    known = licenses.TemplateSet(licenses.TEMPLATES, 0.6)
    rng = random.Random(1)
    for _, text in licenses.TEMPLATES:
        for _ in range(20):
            words = text.split()
            del words[: rng.randrange(4)]
            grams = licenses.bigrams(" ".join(words))
            every = [(2 * len(grams & licenses.bigrams(t)) / max(1, len(grams) + len(licenses.bigrams(t))), n) for n, t in licenses.TEMPLATES]
            best = max(every)[0]
            found = known.best(" ".join(words))
            assert (found[1] if found else 0) == (best if best >= 0.6 else 0)


def test_mined_rules_recover_an_explicit_rule_that_is_left_out(spark):
    urls = [f"http://a{k}.{end}/{lang}/{k}" for k in range(30) for end in ("net", "com") for lang in ("es", "fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, [("allow", "com/"), ("block", "net/es/")]).where("rule is null").collect()
    assert len(found) == 30 and all(r.host.endswith(".net") and r.verdict == ("block" if r.confidence else "allow") for r in found)
    found = url_rules.judge_urls(pages.where("url not like '%com/fr%'"), [("allow", "com/"), ("block", "net/es/")]).where("rule is null").collect()
    assert len(found) == 30 and all(r.verdict == "block" and r.confidence == 1 for r in found)
