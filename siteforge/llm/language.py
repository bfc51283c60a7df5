"""Language identification with string kernels.

Two texts are as alike as the sets of byte 1- to 3-grams that they hold: the blended-spectrum presence kernel. Nyström
landmarks, a few texts of every language, stand in for the full kernel matrix, and one ridge regression per language is
fitted on them. The kernel is an inner product of presence vectors, so a fitted model is one matrix, and a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteforge.llm.text import as_bytes, pieces
from siteforge.session import ship_package

#: Hashed n-grams; texts of a batch.
GRAMS, BATCH = 1 << 15, 256
#: Partitions of the training sample; each sends one matrix to the driver.
PARTS = 8
UNKNOWN = "und"
#: Letters count in lower case and bytes of non-ASCII characters as they are; all else is a blank.
_SYMBOLS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def presence(texts: list[bytes]) -> np.ndarray:
    """One row of unit length per text, with equal weight on each n-gram that the text holds."""
    joined = np.frombuffer(b"  ".join(texts).translate(_SYMBOLS) + b"  ", np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    ends = np.cumsum([len(t) + 2 for t in texts])
    own = np.ones(len(joined), bool)
    own[ends - 1] = own[ends - 2] = False
    own = np.flatnonzero(own)
    rows, code = np.zeros((len(texts), GRAMS), np.float32), np.zeros(len(own), np.uint32)
    for n in range(3):
        code = code * np.uint32(257) + joined[own + n] + np.uint32(1)
        rows[owner[own], code * np.uint32(0x9E3779B1) >> np.uint32(17)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: One column per language.
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return presence(texts) @ self.weights


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        for start in range(0, piece.num_rows, BATCH):
            yield piece.slice(start, BATCH)


def _landmark_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in _batches(batches):
        grams = [np.flatnonzero(row).astype(np.int32).tobytes() for row in presence(as_bytes(piece.column("text")))]
        yield pa.RecordBatch.from_arrays([pa.array(grams, pa.binary())], ["grams"])


def _moments(basis, languages: list[str]):
    """Sums over the training texts that the ridge regressions need: features by features, and features by language."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = basis.value.shape[1]
        total = np.zeros((width, width + len(languages)))
        for piece in _batches(batches):
            features = (presence(as_bytes(piece.column("text"))) @ basis.value).astype(float)
            targets = np.array(piece.column("lang").to_pylist())[:, None] == np.array(languages)
            total += features.T @ np.concatenate([features, targets], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["moments"])

    return collect


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 20_000, landmarks: int = 256, ridge: float = 0.01) -> LanguageModel:
    """Learn the languages in ``lang_col`` from texts.

    At most about ``max_rows`` texts are used, as many of each language as there are or as its equal share allows; a hash of the text
    chooses them, and copies count once. Rows with a null text or language and texts without a letter are left out. Without any row the model knows no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def chosen(n: int):
        """Rows below their language's share of the hash range: about ``n``, spread evenly over the languages."""
        share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, n / len(languages) / counts[lang])))
        return place < share[F.col("lang")]

    # Copies of a text are chosen together, so only one of them counts; else a text in many copies would break the bound.
    sample = rows.where(chosen(max_rows)).dropDuplicates(["text", "lang"]).repartition(PARTS).persist()
    grams = sample.where(chosen(landmarks)).mapInArrow(_landmark_grams, "grams binary").collect()
    grams = grams or sample.limit(landmarks).mapInArrow(_landmark_grams, "grams binary").collect()
    marks = np.zeros((len(grams), GRAMS), np.float32)
    for row, held in zip(marks, (np.frombuffer(g.grams, np.int32) for g in grams)):
        row[held] = len(held) ** -0.5
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    strong = values > 1e-6 * values[-1]
    basis = marks.T @ (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)
    parts = sample.mapInArrow(_moments(spark.sparkContext.broadcast(basis), languages), "moments binary").collect()
    total = sum(np.frombuffer(r.moments).reshape(basis.shape[1], -1) for r in parts)
    sample.unpersist()
    n = basis.shape[1]
    weights = np.linalg.solve(total[:, :n] + ridge * np.eye(n), total[:, n:])
    return LanguageModel(languages, (basis @ weights).astype(np.float32))


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value.languages
        for piece in _batches(batches):
            texts, found, sure = piece.column("text").to_pylist(), [UNKNOWN] * piece.num_rows, np.zeros(piece.num_rows)
            known = [k for k, text in enumerate(texts) if languages and text and any(map(str.isalpha, text))]
            if known:
                scores = model.value.scores([texts[k].encode() for k in known])
                sure[known] = np.clip(scores.max(axis=1), 0, 1)
                for k, best in zip(known, scores.argmax(axis=1)):
                    found[k] = languages[best]
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(found), pa.array(sure)], ["row", "lang_pred", "score"])

    return predict


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``row`` (a struct of all its columns, so that no name can clash), ``lang_pred`` and ``score`` (0 to 1). Null texts and texts
    without a letter are ``und`` with a score of 0; on a tie the first language by name wins.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)), f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
