"""Licence notices in documents, found by Dice coefficients over word bigrams.

Texts are normalised to lower-case words. A document's paragraphs, lines and sentences are compared with licence templates. The
coefficient can only reach the threshold for templates of a similar number of bigrams that share one of their rarer bigrams, so the
others are never looked at.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.llm.license_templates import full_texts, wordings
from siteforge.llm.text import pieces
from siteforge.session import ship_package

#: Short notices in common use, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

_WORD = re.compile(r"[^\W_]+")
_SENTENCE = re.compile(r"(?<=[.!?])[^\S\n]+")
_WRAPPED_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def bigrams(text: str) -> set[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


def passages(text: str) -> Iterator[str]:
    """Paragraphs of several lines, sentences that go over a line end, lines, and sentences of a line."""
    for paragraph in re.split(r"\n\s*\n", text):
        lines = paragraph.split("\n")
        if len(lines) > 1:
            yield paragraph
            yield from (sentence for sentence in _WRAPPED_SENTENCE.split(paragraph) if "\n" in sentence)
        for line in lines:
            yield line
            sentences = _SENTENCE.split(line)
            if len(sentences) > 1:
                yield from sentences


class TemplateSet:
    """Templates by their rarer bigrams."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float):
        self.min_dice = min_dice
        self.templates = sorted({(name, frozenset(grams)) for name, text in templates if (grams := bigrams(text))}, key=lambda t: (t[0], sorted(t[1])))
        # 2 * min(a, b) / (a + b) bounds the coefficient of sets of sizes a and b.
        self.reach = (2 - min_dice) / min_dice
        # A match shares at least size / reach bigrams with the template, so it has one of any size - size / reach + 1.
        spread = Counter(gram for _, grams in self.templates for gram in grams)
        self.by_gram = defaultdict(list)
        for k, (_, grams) in enumerate(self.templates):
            needed = max(1, math.ceil(len(grams) / self.reach - 1e-9))
            for gram in sorted(grams, key=lambda g: (spread[g], g))[: len(grams) - needed + 1]:
                self.by_gram[gram].append(k)

    def closest(self, text: str) -> tuple[list[str], float]:
        """The licences of the closest templates at or above the threshold, by name, and their coefficient."""
        grams = bigrams(text)
        names, best = set(), 0.0
        for k in {k for gram in grams & self.by_gram.keys() for k in self.by_gram[gram]}:
            name, other = self.templates[k]
            if len(grams) <= len(other) * self.reach + 1e-9 and len(other) <= len(grams) * self.reach + 1e-9:
                dice = 2 * len(grams & other) / (len(grams) + len(other))
                if dice >= self.min_dice and dice >= best:
                    names, best = (names if dice == best else set()) | {name}, dice
        return sorted(names), best

    def best(self, text: str) -> tuple[str, float] | None:
        """The closest template at or above the threshold; the first by name on a tie."""
        names, dice = self.closest(text)
        return (names[0], dice) if names else None

    def notices(self, text: str) -> dict[str, float]:
        """The licences that a document names, each with its highest coefficient.

        Licences share passages. Such a passage counts for those of its licences that most other passages name alone; on a tie, for the first by name.
        """
        found = [(names, dice) for names, dice in map(self.closest, passages(text)) if names]
        alone = Counter(names[0] for names, _ in found if len(names) == 1)
        best: dict[str, float] = {}
        for names, dice in found:
            name = max(names, key=lambda n: alone[n])
            best[name] = max(dice, best.get(name, 0))
        return best


def _scan(templates: list[tuple[str, str]], min_dice: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TemplateSet(templates, min_dice)
        for piece in pieces(batches, "text", 16 << 20):
            notices = []
            for text in piece.column("text").to_pylist():
                notices.append([{"license": name, "dice": dice} for name, dice in sorted(known.notices(text or "").items())])
            kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64())]))
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(notices, kind)], ["row", "notices"])

    return scan


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_dice: float = 0.75, text_col: str = "text") -> DataFrame:
    """Name the licences whose notices a text holds.

    ``templates`` are pairs of a licence and a notice; without any, the notices in common use and the full licence texts count. Returns one row per input row: ``row`` (a struct of all its columns, so that no name can
    clash) and ``notices``, the licences found by name, each with its highest coefficient. Null and empty texts hold none.
    """
    ship_package(docs.sparkSession)
    templates = [*TEMPLATES, *wordings(), *full_texts()] if templates is None else list(templates)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, notices array<struct<license: string, dice: double>>"
    return rows.mapInArrow(_scan(templates, min_dice), schema)
