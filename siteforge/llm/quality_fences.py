"""Quality rules whose thresholds follow the data: what is normal for a language and a source decides, not one fixed number.

Some texts are bad anywhere: almost no words, or mostly repeated ones. The others are measured, and mergeable quantile sketches hold the
distribution of every measure for each language and source. A text is dropped when a measure lies far outside the middle half of its
group. Sketches of a group that holds much of the corpus are built where the rows are and merged after. The same merge gives
the sketches of a language and of all texts, which stand in for groups with too few rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteforge.llm.store import stored
from siteforge.llm.text import BLANKS, as_bytes, beside, pieces, word_symbols
from siteforge.session import ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: What is compared within a group, and how far from the median a text may always be.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 1.0),
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.1),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.3),
}
WINDOW = 5
_IS_SYMBOL = np.array([b in b"#*$%&|<>" for b in range(256)])
#: Bytes that begin a code point of a word: no blanks, and no later bytes of a code point.
_IS_CHAR = np.array([b not in BLANKS and b & 0xC0 != 0x80 for b in range(256)])


def in_repeated_windows(symbols: np.ndarray) -> np.ndarray:
    """Which words lie in a window of five that occurs more than once."""
    cover = np.zeros(len(symbols) + 1, np.int64)
    if len(symbols) >= WINDOW:
        number = lambda a, b: np.unique(a * (b.max() + 1) + b, return_inverse=True, return_counts=True)[1:]
        pairs, _ = number(symbols[:-1], symbols[1:])
        fours, _ = number(pairs[:-2], pairs[2:])
        fives, times = number(fours[:-1], symbols[4:])
        again = np.flatnonzero(times[fives] > 1)
        cover[again] += 1
        cover[again + WINDOW] -= 1
    return np.cumsum(cover)[:-1] > 0


def _per_text(hits: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(hits)))[first])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", 1 << 19):
        texts = as_bytes(piece.column("text"))
        _, symbols, first = word_symbols(texts)
        data, begin = np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
        n_lines = np.array([len(found) for found in lines])
        counts = [np.diff(first), _per_text(_IS_CHAR[data], begin), _per_text(_IS_SYMBOL[data], begin), n_lines,
                  n_lines - [len(set(found)) for found in lines], _per_text(in_repeated_windows(symbols), first)]
        yield pa.RecordBatch.from_arrays([piece.column("row"), *(pa.array(c, pa.int64()) for c in counts)], ["row", *COUNTS])


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of the other columns) and the counts that the rules need, of every text."""
    ship_package(docs.sparkSession)
    rows = docs.select(beside(docs, text_col), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(_measure, ", ".join([f"row {rows.schema['row'].dataType.simpleString()}", *(f"{c} long" for c in COUNTS)]))


def sketch_groups(measured: DataFrame, groups: Sequence[str], accuracy: int = 800) -> DataFrame:
    """Quantile sketches of every measure for each group. Tables of several corpora can be united; :func:`fences` merges them."""
    return measured.groupBy(*groups).agg(*(F.kll_sketch_agg_double(F.expr(value), accuracy).alias(name) for name, (value, _) in MEASURES.items()))


def fences(sketches: DataFrame, groups: Sequence[str], reach: float = 3.0, least_docs: int = 100) -> DataFrame:
    """Lowest and highest value that each group allows for each measure: the middle half and ``reach`` times its width on both sides.

    A group with fewer than ``least_docs`` texts takes the sketches of its first column's value, or else those of all texts."""
    merged = F.struct(*(F.kll_merge_agg_double(name).alias(name) for name in MEASURES))
    wider = sketches.groupBy(F.col(groups[0]).alias("of")).agg(merged.alias("wider"))
    joined = sketches.groupBy(*groups).agg(merged.alias("own")).join(wider, F.col(groups[0]).eqNullSafe(F.col("of")))
    joined = joined.withColumn("all", sketches.agg(merged).scalar())

    def allowed(name: str, slack: float) -> Column:
        enough = lambda level: F.kll_sketch_get_n_double(f"{level}.{name}") >= least_docs
        sketch = F.when(enough("own"), F.col(f"own.{name}")).when(enough("wider"), F.col(f"wider.{name}")).otherwise(F.col(f"all.{name}"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(share)) for share in (0.25, 0.5, 0.75))
        return F.struct(F.least(low - reach * (high - low), middle - slack).alias("low"), F.greatest(high + reach * (high - low), middle + slack).alias("high")).alias(name)

    return joined.select(*groups, *(allowed(name, slack) for name, (_, slack) in MEASURES.items()))


def judge_by_group(docs: DataFrame, text_col: str = "text", groups: Sequence[str] = ("lang", "source"), least_words: int = 10,
                   most_repeated: int = 20) -> DataFrame:
    """Judge every text by rules for all and by what is normal for its group.

    Returns one row per input row: ``row`` (a struct of its other columns, so that no name can clash), the counts, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` percent of them in windows of five words that the text repeats) and ``kept``.
    Null and empty texts have no words and fail. Rows whose group columns are null form groups too. Repeated rows are judged
    alike. Sketches are approximate, so a text that lies on a threshold may fall to either side in another run.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = measure(docs, text_col).select("*", *(F.col(f"row.`{g}`").alias(f"group_{i}") for i, g in enumerate(groups)), failed.alias("base_failed"))
    measured = stored(measured, "text-measures")
    keys = [f"group_{i}" for i in range(len(groups))]
    # The written size of the thresholds decides whether they are broadcast; with very many sources they are not.
    limits = stored(fences(stored(sketch_groups(measured.where(~F.col("base_failed")), keys), "quantile-sketches"), keys), "fences")
    same = [measured[k].eqNullSafe(limits[k]) for k in keys]
    inside = [F.expr(value).between(F.col(f"{name}.low"), F.col(f"{name}.high")) for name, (value, _) in MEASURES.items()]
    kept = ~F.col("base_failed")
    for rule in inside:
        kept = kept & rule
    return measured.join(limits, same, "left").select("row", *COUNTS, "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"))
