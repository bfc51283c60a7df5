"""Repair of the turn structure of conversations at the least cost.

A conversation may begin with a system turn; after that user and assistant take turns, and the assistant has the last word. Rows are kept,
given another role, deleted or inserted so that this holds. What a row is like in this respect is one letter, so a conversation is a
short word, and many conversations have the same one.

The least cost from a row to the end depends on the letters that follow and on what the grammar allows next, not on what came before. The
distinct words are therefore sorted by their endings and held as an automaton that shares them: a node stands for one ending, in however
many conversations it occurs, and its cost and best edits are worked out once for every state of the grammar.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteforge.llm.store import stored
from siteforge.session import ship_package

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a role leads to from each state; the only role that may be inserted there is in NEXT.
STEPS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "o": (None,) * 4}
NEXT = "uuau"
DELETE, INSERT, KEEP, REROLE = "DIKR"
#: Cost of an edit, and of leaving a turn whose text is cut off.
COSTS, CUT_OFF = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}, 1
_NEVER = 1 << 60
#: Rows of one conversation whose letters are gathered at a time.
SEGMENT_BITS = 12


class EndingAutomaton:
    """The path of nodes from the end of one word to its start. The next word keeps the nodes of the ending that both share."""

    def __init__(self):
        self.word = ""
        # Per node and state: the least cost to the end, and the first edit on the way.
        self.costs, self.edits = array("q", [0, _NEVER, _NEVER, 0]), bytearray(b"    ")
        self._insert(0)

    def _insert(self, node: int) -> None:
        """Let every state of a node begin with an inserted turn where that is cheaper, or as cheap and first by letter."""
        before = self.costs[4 * node : 4 * node + 4]
        for state in range(4):
            cost = COSTS[INSERT] + before[ASSISTANT if state == USER else USER]
            # A second insertion can follow: user, then assistant.
            cost = min(cost, 2 * COSTS[INSERT] + before[USER if state == USER else ASSISTANT])
            at = 4 * node + state
            if cost < before[state] or (cost == before[state] and self.edits[at] > ord(INSERT)):
                self.costs[at], self.edits[at] = cost, ord(INSERT)

    def _add(self, letter: str) -> None:
        """A node for a row before the present path. Its letter is the role, as a capital if the text is cut off, or x if the row must go."""
        after = self.costs[-4:]
        role, cut_off = letter.lower(), CUT_OFF * letter.isupper()
        for state in range(4):
            options = [(COSTS[DELETE] + after[state], DELETE)]
            if letter != "x":
                options.append((COSTS[REROLE] + cut_off + after[STEPS[NEXT[state]][state]], REROLE))
                if STEPS[role][state] is not None:
                    options.append((COSTS[KEEP] + cut_off + after[STEPS[role][state]], KEEP))
            cost, edit = min(options)
            self.costs.append(cost)
            self.edits.append(ord(edit))
        self._insert(len(self.costs) // 4 - 1)

    def repair(self, word: str) -> tuple[int, str]:
        """The least cost of a word, and its edits: D and K, ``u`` and ``a`` for a row given that role, + and - for an inserted user or
        assistant turn. Of equally cheap ones, those whose initials come first in the alphabet."""
        shared = 0
        for a, b in zip(reversed(self.word), reversed(word)):
            if a != b:
                break
            shared += 1
        del self.costs[4 * (shared + 1) :], self.edits[4 * (shared + 1) :]
        for letter in reversed(word[: len(word) - shared]):
            self._add(letter)
        self.word = word

        edits, state, node = [], START, len(word)
        while node or self.edits[state] == ord(INSERT):
            edit = chr(self.edits[4 * node + state])
            if edit == DELETE:
                edits.append(edit)
            elif edit == KEEP:
                edits.append(edit)
                state = STEPS[word[len(word) - node].lower()][state]
            else:
                role = NEXT[state]
                edits.append(("+" if role == "u" else "-") if edit == INSERT else role)
                state = STEPS[role][state]
            node -= edit != INSERT
        return self.costs[4 * len(word)], "".join(edits)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = EndingAutomaton()
    for batch in batches:
        costs, edits = zip(*(automaton.repair(word) for word in batch.column("word").to_pylist())) if batch.num_rows else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(costs, pa.int64()), pa.array(edits, pa.string())], ["word", "cost", "edits"])


def _deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every row of a conversation its own edits: insertions before it, its edit, and after the last row the rest."""
    for batch in batches:
        for segments, edits in zip(batch.column("segments").to_pylist(), batch.column("edits").to_pylist()):
            place = 0
            for segment in segments:
                own = []
                for _ in range(segment["n"]):
                    start = place
                    while edits[place] in "+-":
                        place += 1
                    place += 1
                    own.append(edits[start:place])
                if segment is segments[-1]:
                    own[-1] += edits[place:]
                yield pa.RecordBatch.from_arrays([pa.array(range(segment["first"], segment["first"] + len(own)), pa.int64()), pa.array(own, pa.string())], ["at", "own"])


def _in_order(rows: DataFrame) -> DataFrame:
    """Number the rows in the order of their conversations and turns. A long conversation is spread over many tasks."""
    keys = ["id", "turn", "role"]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "text")
    return stored(placed.withColumn("at", F.monotonically_increasing_id()), "conversation-rows")


def _with_faults(placed: DataFrame) -> DataFrame:
    """``blank``, ``duplicate`` and ``cut_off`` of every row, only the first of which holds, and the initial of its role."""
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    rows = placed.select("at", "id", "turn", "role", F.sha2("text", 256).alias("print"), F.coalesce(last, F.lit("")).alias("last"))
    seen = rows.where("last <> ''").groupBy("id", "role", "print").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    blank, duplicate, initial = F.col("last") == "", F.col("new").isNull(), F.substring("role", 1, 1)
    return rows.join(seen, "at", "left").select(
        "at", "id", "turn", blank.alias("blank"), (~blank & duplicate).alias("duplicate"), (~blank & ~duplicate & ~F.col("last").isin(*".!?")).alias("cut_off"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"))


def _summaries(faults: DataFrame) -> DataFrame:
    """One row per conversation: gaps, faults, the word that stands for its rows, and where these lie."""
    letter = F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("cut_off"), F.upper("initial")).otherwise(F.col("initial"))
    listed = F.sort_array(F.collect_list(F.struct("at", letter.alias("letter"), "initial")))
    segments = faults.groupBy("id", F.shiftright("at", SEGMENT_BITS).alias("segment")).agg(listed.alias("rows"), *(F.count_if(c).alias(c) for c in ("blank", "duplicate", "cut_off")))
    text = lambda name: F.array_join(f"rows.{name}", "")
    segments = segments.withColumn("segment", F.struct(F.array_min("rows.at").alias("first"), F.size("rows").alias("n"), text("letter").alias("letters"), text("initial").alias("initials")))
    whole = segments.groupBy("id").agg(F.sort_array(F.collect_list("segment")).alias("segments"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "cut_off")))
    initials = F.array_join("segments.initials", "")
    illegal = F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    turns = faults.where("turn is not null").groupBy("id", "turn").agg(F.lit(1)).groupBy(F.col("id").alias("of")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    return whole.join(turns, F.col("id").eqNullSafe(F.col("of")), "left").select(
        "id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", F.col("cut_off").alias("truncated"), illegal.cast("long").alias("illegal"),
        F.array_join("segments.letters", "").alias("word"), F.transform("segments", lambda s: F.struct(s["first"], s["n"])).alias("segments"))


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repair the turn structure of all conversations.

    Rows are taken by turn, nulls first; rows of one turn by role and text. Blank rows and repeats of an earlier row with the same role and
    text are always deleted; a text whose last character is none of ``.!?`` counts as cut off, and costs 1 to keep. Null ids form one
    conversation, a null text is blank, and a role that begins with none of s, u, a can only be replaced.

    Returns the repaired rows (``id``, ``place`` in the order of the table, ``edit``, ``turn``, ``role``, ``text``; other columns are left out) and one row for each
    conversation: ``id``, ``gaps`` in its turn numbers, its ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` neighbours before the repair, and ``cost``
    and ``audit``, the initials of its edits. An empty table gives two empty ones.
    """
    ship_package(rows.sparkSession)
    named = rows.select(*(F.col(f"`{old}`").alias(new) for old, new in ((id_col, "id"), (turn_col, "turn"), (role_col, "role"), (text_col, "text"))))
    placed = _in_order(named)
    found = stored(_summaries(_with_faults(placed)), "conversation-words")
    words = found.select("word").distinct().repartitionByRange(F.reverse("word")).sortWithinPartitions(F.reverse("word"))
    repaired = stored(found.join(stored(words.mapInArrow(_repair, "word string, cost long, edits string"), "repaired-words"), "word"), "repairs")

    own = placed.join(repaired.select("segments", "edits").mapInArrow(_deal_out, "at long, own string"), "at")
    steps = own.select("*", F.posexplode(F.split("own", ""))).where("col not in ('', 'D')")
    role = F.when(F.col("col").isin("u", "+"), "user").when(F.col("col").isin("a", "-"), "assistant").otherwise(F.col("role"))
    added = F.col("col").isin("+", "-")
    fixed = steps.select("id", F.struct("at", F.col("pos").alias("step")).alias("place"), _initials("col").alias("edit"), F.when(~added, F.col("turn")).alias("turn"),
                         role.alias("role"), F.when(added, "").otherwise(F.col("text")).alias("text"))
    return fixed, repaired.select("id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", _initials("edits").alias("audit"))


def _initials(edits: str) -> Column:
    return F.translate(edits, "ua+-", "RRII")
