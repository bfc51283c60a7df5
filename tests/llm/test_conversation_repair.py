"""Repairs of turn structure against a search over all edits, and defined results for odd conversations. All turns are made up."""

import hashlib
import heapq
import random
import re

from siteforge.llm.conversation_repair import EndingAutomaton, repair_conversations
from siteforge.llm.queries import report_conversation_repair

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(word):
    """Cost and initials of the cheapest edits of a word; the least initials among equals."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(word) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        options = [(2, "I", i, "u"), (2, "I", i, "a")]
        if i < len(word):
            cut = int(word[i].isupper())
            options.append((3, "D", i + 1, ""))
            if word[i] != "x":
                options += [(cut, "K", i + 1, word[i].lower()), (2 + cut, "R", i + 1, "u"), (2 + cut, "R", i + 1, "a")]
        for more, edit, after, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, audit + edit, after, roles + role))


def test_cost_and_edits_equal_a_search_over_all_edits():
    draw = random.Random(4)
    words = {"".join(draw.choice("suaoSUAOxuaua") for _ in range(draw.randint(0, 6))) for _ in range(400)}
    automaton = EndingAutomaton()
    for word in sorted(words, key=lambda w: w[::-1]):
        cost, edits = automaton.repair(word)
        assert (cost, edits.translate(str.maketrans("ua+-", "RRII"))) == cheapest(word), word


def test_words_with_one_ending_share_its_nodes():
    automaton, added = EndingAutomaton(), []
    original = automaton._add
    automaton._add = lambda letter: (added.append(letter), original(letter))
    for word in ("suaua", "uaua", "xuaua"):
        automaton.repair(word)
    assert len(added) == 6


def test_rows_are_repaired_in_order(spark):
    rows = [(1, 3, "user", "Why?"), (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Why?"),
            (1, 6, "assistant", "cut off here"), (2, 0, "assistant", "Alone.")]
    fixed, report = repair_conversations(spark.createDataFrame(rows, COLUMNS))
    lines = [(r.id, r.edit, r.turn, r.role, r.text) for r in fixed.orderBy("id", "place").collect()]
    assert lines[:5] == [(1, "K", 0, "system", "Be kind."), (1, "K", 1, "user", "Hi!"), (1, "K", 2, "assistant", "Hello."), (1, "K", 3, "user", "Why?"), (1, "K", 6, "assistant", "cut off here")]
    assert lines[5:] == [(2, "I", None, "user", ""), (2, "K", 0, "assistant", "Alone.")]
    assert [tuple(r) for r in report.orderBy("id").collect()] == [(1, 1, 0, 1, 1, 1, 4, "KKKKDK"), (2, 0, 0, 0, 0, 0, 2, "IK")]


def test_odd_conversations_have_defined_results(spark):
    rows = [(None, None, None, None), (None, None, None, None), (5, None, "tool", "Done."), (5, None, "tool", "Done."), (6, 1, "user", " \n"), (7, 2, "user", "x" * 100_000 + ".")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], COLUMNS + ", cost string")
    report = {r.conv_id: tuple(r)[1:] for r in report_conversation_repair(table, spark.createDataFrame([(i,) for i in (None, 5, 6, 7, 8)], "conv_id long")).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert report[None] == (0, 2, 0, 0, 1, 6, "DD", empty)
    assert report[5] == (0, 0, 1, 0, 1, 6, "DD", empty)
    assert report[6] == (0, 1, 0, 0, 0, 3, "D", empty)
    assert report[7][:-1] == (0, 0, 0, 0, 0, 2, "KI")
    assert report[8] == (0, 0, 0, 0, 0, 0, "", empty)
    fixed, report = repair_conversations(spark.createDataFrame([], COLUMNS))
    assert fixed.collect() == report.collect() == []


def test_a_long_conversation_is_cut_into_segments_and_put_together_again(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(20_000) if i != 9_001]
    fixed, report = repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(7))
    r = report.first()
    assert (r.gaps, r.illegal, r.cost) == (1, 1, 2) and r.audit == "K" * 9001 + "I" + "K" * 10_998
    found = fixed.orderBy("place").collect()
    assert [f.role for f in found] == ["user", "assistant"] * 10_000 and found[9001].text == "" and found[9002].text == "Line 9002."
