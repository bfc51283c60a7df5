"""Mixing sources to target weights with a low-discrepancy schedule, in DataFrame operations only.

Every source gives its target to the word: whole passes over its shuffled words, then the start of one more. The schedule only sets
the order. It is a row of equal slots. Slot ``i`` has a van der Corput point, and the source whose share of the cumulative weights
holds that point has the slot; so every stretch of the mix is close to the weights, not just the whole. A source's words are spread
evenly over its slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteforge.llm.store import stored

#: Rows of a chunk that running sums are taken in.
CHUNK = 1 << 16
_BITS = 40


def words_in(text: Column) -> Column:
    """Number of words, split at ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def van_der_corput(i: Column) -> Column:
    """The bits of ``i`` mirrored behind the binary point: 0, 1/2, 1/4, 3/4, 1/8, ..."""
    return F.conv(F.reverse(F.lpad(F.bin(i), _BITS, "0")), 2, 10).cast("double") / 2.0**_BITS


def running_total(rows: DataFrame, value: str, chunk: str, order: list) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the source's earlier rows. Chunks keep a large source out of a single task."""
    chunks = rows.groupBy("source", chunk).agg(F.sum(value).alias("total"))
    past = Window.partitionBy("source").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(F.col("source").alias("of_source"), F.col(chunk).alias("of_chunk"), F.coalesce(F.sum("total").over(past), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("source", chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(chunks, F.col("source").eqNullSafe(F.col("of_source")) & (F.col(chunk) == F.col("of_chunk")))
            .withColumn("before", F.col("earlier") + F.col("inside")).drop("inside", "earlier", "of_source", "of_chunk"))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Target words of every source: by weight, at most ``most`` times its size, the excess shared by weight among the others.

    Sources are ranked by name in code points, null last, and take ``weights`` in turn. A source is full when its cap by
    weight is below the level that uses up all words; sources by rising cap make that level one running sum.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumns({"weight": F.get(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights)).cast("int")), "cap": F.col("source_size") * F.lit(float(most))})
    ranked = ranked.withColumn("ratio", F.col("cap") / F.col("weight"))
    lower = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("ratio", "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    unfilled = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(lower), F.lit(0.0))
    levels = ranked.withColumn("level", unfilled / F.sum("weight").over(rest)).withColumn("open", F.col("level") <= F.col("ratio"))
    # The first source that is not full fixes the level for all after it.
    fixed = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(Window.orderBy("ratio", "place"))
    return levels.select("source", "place", "source_size", F.when(fixed.isNull(), F.col("cap")).otherwise(F.least("cap", F.col("weight") * fixed)).alias("target"))


def in_whole_words(targets: DataFrame) -> DataFrame:
    """Add ``due``: the target in whole words. The largest fractions are rounded up, as many as keep the sum."""
    every, by_fraction = Window.partitionBy(), Window.orderBy((F.col("target") - F.floor("target")).desc(), "place")
    missing = F.round(F.sum("target").over(every)) - F.sum(F.floor("target")).over(every)
    return targets.withColumn("due", F.floor("target") + (F.row_number().over(by_fraction) <= missing).cast("long"))


def schedule(targets: DataFrame, words: int, slot: int, most: int) -> DataFrame:
    """The order of the mix: ``slot``, the ``source`` that has it, and its ``turn`` among the slots of that source, from 0.

    ``words`` is the sum of all targets, ``slot`` the words of a slot. A source has no more slots than ``most`` passes over its words
    fill; slots beyond that stay empty.
    """
    by_place = Window.orderBy("place")
    shares = targets.where("target > 0").withColumns({"upto": F.sum("target").over(by_place) / words, "blocks": F.ceil(F.col("source_size") / slot)})
    shares = shares.withColumns({"low": F.lag("upto", 1, 0.0).over(by_place), "high": F.when(F.lead("place").over(by_place).isNull(), 1.0).otherwise(F.col("upto"))})
    # Cells of the unit interval turn the range join into an equal join; there are at least as many as sources.
    cells = max(1024, targets.count())
    cell = lambda x: F.least(F.floor(F.col(x) * cells), F.lit(cells - 1))
    shares = shares.withColumn("cell", F.explode(F.sequence(cell("low"), cell("high"))))
    points = targets.sparkSession.range(-(-words // slot)).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point"))
    points = points.withColumns({"chunk": F.floor(F.col("slot") / CHUNK), "cell": cell("point")})
    filled = points.join(shares, "cell").where("point >= low and point < high").select("slot", "chunk", "source", "blocks", F.lit(1).alias("one"))
    ranked = running_total(filled, "one", "chunk", ["slot"])
    return ranked.where(F.col("before") < F.col("blocks") * most).select("slot", "source", F.col("before").alias("turn"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, slots: int = 1 << 18, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", shuffle_by: Sequence[str] = ()) -> DataFrame:
    """How many words of each document go into a mix as large as all documents together, and where.

    Returns ``doc_id``, ``source``, ``size`` (words of the text; 0 for null), ``source_size``, ``target`` (words that the document's source
    should give), ``taken`` (words that the mix takes from the document, repeats counted, at most ``most`` times its size) and ``starts``
    (the slots of the mix, from 0, in which its copies start; the last copy may be cut short). A source gives its target to the
    word, rounded up or down. The mix has about ``slots`` slots, which bounds how finely the sources are interleaved. A null source is a
    source of its own, and one without words has a target of 0. Every row counts, also a repeated one. The same rows give the same
    mix whatever their order. A hash of the columns ``shuffle_by``, or of the id, shuffles a source. Other columns are ignored.
    """
    # A source's shuffled order is that of a hash; the hash's leading bits make chunks of neighbours.
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words_in(F.col(text_col)).alias("size"),
                        F.xxhash64(*(shuffle_by or [id_col]), F.lit(seed)).alias("shuffled"))
    sized = stored(sized, "sizes")
    total = sized.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    slot = max(1, -(-total["words"] // slots))
    targets = stored(in_whole_words(source_targets(sized, weights, most)), "source-targets")
    turns = stored(schedule(targets, total["words"], slot, most).select(F.col("source").alias("of_source"), F.col("turn").alias("of_turn"), "slot"), "schedule")
    owned = turns.groupBy("of_source").agg(F.count("*").alias("owned"))
    goals = targets.join(owned, F.col("source").eqNullSafe(F.col("of_source")), "left")
    goals = goals.select(F.col("source").alias("of_source"), "source_size", "target", "due", F.coalesce("owned", F.lit(0)).alias("owned"))

    chunks = max(1, total["rows"] // CHUNK)
    laid = sized.where("size > 0").withColumn("chunk", F.floor((F.col("shuffled") / 2.0**64 + 0.5) * chunks))
    laid = running_total(laid, "size", "chunk", ["shuffled", "doc_id", "size"])
    laid = laid.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    laid = laid.withColumn("taken", F.expr("due div source_size * size + greatest(0, least(size, due % source_size - before))"))
    copies = laid.withColumn("copy", F.explode(F.expr("sequence(0, greatest(1, ceil(taken / size)) - 1)")))
    # A source too small for a slot of its own is spread over all slots.
    copies = copies.withColumn("share", F.expr("(before + copy * source_size) / greatest(due, 1)"))
    copies = copies.withColumn("turn", F.least(F.floor(F.col("share") * F.col("owned")), F.col("owned") - 1))
    placed = copies.join(turns, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("turn") == F.col("of_turn")), "left")
    start = F.when(F.col("taken") > 0, F.coalesce("slot", F.floor(F.col("share") * -(-total["words"] // slot))))
    # No two documents with words start at the same word of a source.
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    taken = placed.groupBy("source", "before").agg(*(F.first(c).alias(c) for c in columns), F.array_sort(F.collect_list(start)).alias("starts"))
    empty = sized.where("size = 0").join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("of_source")))
    empty = empty.withColumns({"taken": F.lit(0).cast("long"), "starts": F.array().cast("array<long>")})
    columns = ["doc_id", "source", "size", "source_size", "target", "taken", "starts"]
    return taken.select(columns).unionByName(empty.select(columns))
