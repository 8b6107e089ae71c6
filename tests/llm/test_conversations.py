"""Conversations, made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from phonelog.llm.conversations import BLOCK, apply_edits, cheapest_edits, plan_repairs, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
LEGAL = re.compile(r"(s?(ua)+)?")


def all_edits(turns):
    """The least cost and initials by trying every way to edit, with up to two inserts at each place."""
    best = None
    for inserts in product(range(3), repeat=len(turns) + 1):
        choices = [[("D", "", 2)] if fault in ("blank", "duplicate") else [
            ("D", "", 2), ("K", initial, more := 5 * (fault == "truncated")), ("R", "u", 1 + more), ("R", "a", 1 + more)
        ] for initial, fault in turns]
        for chosen in product(*choices):
            for filled in product("ua", repeat=sum(inserts)):
                filled = iter(filled)
                edits, roles, cost = "", "", 5 * sum(inserts)
                for at, n in enumerate(inserts):
                    roles += "".join(next(filled) for _ in range(n))
                    edits += "I" * n
                    if at < len(chosen):
                        edits, roles, cost = edits + chosen[at][0], roles + (chosen[at][1] or "x" * (chosen[at][0] == "K")), cost + chosen[at][2]
                if LEGAL.fullmatch(roles) and (best is None or (cost, edits) < best):
                    best = cost, edits
    return best


@pytest.mark.parametrize("seed", range(6))
def test_edits_equal_trying_all(seed):
    pick = random.Random(seed)
    for size in (0, 1, 2, 3):
        turns = [(pick.choice(["s", "u", "u", "a", "a", "t", ""]), pick.choice([None, None, None, "truncated", "blank"])) for _ in range(size)]
        assert cheapest_edits(turns) == all_edits(turns), turns


def plain_search(turns):
    """Least cost and initials with whole strings in place of integers."""
    follow, paths = {"": "su", "s": "u", "u": "a", "a": "u"}, {"": (0, "")}

    def relax(now):
        now = dict(now)
        for last, new in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if last in now:
                now[new] = min(now.get(new, (1e9, "")), (now[last][0] + 5, now[last][1] + "I"))
        return now

    for initial, fault in turns:
        after = {}
        for last, (cost, edits) in relax(paths).items():
            steps = [(last, "D", 2)]
            if fault != "blank":
                more = 5 * (fault == "truncated")
                steps += [(initial, "K", more)] * (initial in tuple(follow[last])) + [(new, "R", 1 + more) for new in follow[last] if new != "s"]
            for new, edit, price in steps:
                after[new] = min(after.get(new, (1e9, "")), (cost + price, edits + edit))
        paths = after
    return min(path for last, path in relax(paths).items() if last in ("", "a"))


def test_long_conversations_equal_a_search_with_strings():
    pick = random.Random(1)
    for roles in ("u", "ua", "a", "suat"):
        for size in (BLOCK - 1, BLOCK, BLOCK + 1, 500):
            turns = [(pick.choice(roles), pick.choice([None] * 9 + ["truncated", "blank"])) for _ in range(size)]
            assert cheapest_edits(turns) == plain_search(turns)


def test_faults_and_repaired_text(spark):
    rows = [
        # A gap of two numbers, a repeated turn, a blank one and a cut one.
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi! "), (1, 5, "user", " \t"), (1, 6, "user", "And the"),
        # Only an assistant's turn: a user is written before it or it goes, and it goes.
        (2, 3, "assistant", "Yes."),
        (3, None, "user", "One."), (3, None, "user", "Two."),
        (4, 1, None, None),
    ]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as cost", "'x' as audit").repartition(3)).collect()}
    report = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report(got[1]) == (2, 1, 1, 1, 2, 6, "KKDKDD")
    assert got[1].repaired_sha256 == sha("system:Be kind.\nuser:Hello?\nassistant:Hi! ")
    assert report(got[2]) == (0, 0, 0, 0, 0, 2, "D") and got[2].repaired_sha256 == sha("")
    assert report(got[3]) == (0, 0, 0, 0, 1, 1, "KR") and got[3].repaired_sha256 == sha("user:One.\nassistant:Two.")
    assert report(got[4]) == (0, 1, 0, 0, 0, 2, "D")


def test_inserted_turns():
    turns = [("user", "Cut"), ("assistant", "Text.")]
    assert list(apply_edits("IRI", [turns[1]])) == [("I", "user", ""), ("R", "assistant", "Text."), ("I", "user", "")]


def test_odd_rows(spark):
    assert plan_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    # One long conversation, of equal turns and of different ones, and rows without an id.
    rows = [(7, i, "user", f"Turn {i}.") for i in range(5000)] + [(8, i, "user", "Same.") for i in range(3000)] + [(None, 1, "user", "a" * 3_000_000 + "."), (None, 2, "assistant", "b.")]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[7].cost, got[7].audit) == (2500, "KR" * 2500)
    assert (got[8].duplicate, got[8].cost, len(got[8].audit)) == (2999, 6000, 3000)
    assert (got[None].cost, got[None].audit) == (0, "KK")
