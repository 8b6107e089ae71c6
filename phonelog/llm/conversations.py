"""Repairing conversations so that their turns follow each other as a chat template needs.

A repaired conversation has at most one system turn, at its start, then user
and assistant in turn, the assistant last. The cheapest edits that lead there
are a shortest path: one node for each turn read and role written last, one
edge for each edit. A path's weight is a single integer. Its high digits hold
the cost, its low ones the edits' initials in order, each in a place of fixed
width and zeros behind the last. So the smallest integer is the cheapest path
and, of equally cheap ones, the one whose initials come first in ASCII.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phonelog.llm.common import _white, has_word, stored

EDITS = "DIKR"  # Delete, Insert, Keep, Rerole
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# The initials of roles that may follow a role; the first turn follows none.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# Turns after which weights are shortened, and places for their edits: two inserts can stand before each turn.
BLOCK = 64
PLACES = 3 * BLOCK + 2
COST = 3 * PLACES + 2
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _extend(path: tuple, edit: str, cost: int) -> tuple:
    weight, used, earlier = path
    return weight + (cost << COST) + (EDITS.index(edit) + 1 << 3 * (PLACES - 1 - used)), used + 1, earlier


def _keep_least(paths: dict[str, tuple], last: str, path: tuple) -> None:
    if last not in paths or path[0] < paths[last][0]:
        paths[last] = path


def _with_inserts(paths: dict[str, tuple]) -> dict[str, tuple]:
    """Any role can be reached by two inserts at most; more would lead back."""
    more = dict(paths)
    for new, before in (("u", ("", "s", "a")), ("a", ("u",))):
        for last in before:
            if last in more:
                _keep_least(more, new, _extend(more[last], "I", INSERT))
    return more


def _initials(path: tuple) -> str:
    weight, used, _ = path
    return "".join(EDITS[(weight >> 3 * (PLACES - 1 - at) & 7) - 1] for at in range(used))


def _shorten(paths: dict[str, tuple]) -> dict[str, tuple]:
    """Put the rank of each path's edits in their place, so that weights don't grow with the conversation.

    Each path ends with the edit of the same turn, so none starts with
    another whole one, and their order stays whatever follows.
    """
    low = (1 << COST) - 1
    ranked = sorted(paths, key=lambda last: paths[last][0] & low)
    return {
        last: (paths[last][0] >> COST << COST | rank << 3 * PLACES, 0, (paths[last][2], _initials(paths[last])))
        for rank, last in enumerate(ranked)
    }


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and initials of the edits for turns given by their role's initial and their fault.

    Blank and duplicate turns must be deleted. A truncated one that stays
    costs ``TRUNCATED`` more.
    """
    paths = {"": (0, 0, None)}
    for number, (initial, fault) in enumerate(turns, 1):
        after: dict[str, tuple] = {}
        more = TRUNCATED if fault == "truncated" else 0
        for last, path in _with_inserts(paths).items():
            _keep_least(after, last, _extend(path, "D", DELETE))
            if fault in ("blank", "duplicate"):
                continue
            if initial and initial in FOLLOW[last]:
                _keep_least(after, initial, _extend(path, "K", more))
            new = "a" if last == "u" else "u"
            _keep_least(after, new, _extend(path, "R", REROLE + more))
        paths = _shorten(after) if number % BLOCK == 0 else after
    ends = _with_inserts(paths)
    best = min((ends[last] for last in ("", "a") if last in ends), key=itemgetter(0))
    parts, earlier = [_initials(best)], best[2]
    while earlier:
        earlier, part = earlier
        parts.append(part)
    return best[0] >> COST, "".join(reversed(parts))


def apply_edits(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """``edit, role, text`` of every turn that the edits leave."""
    turns, last = iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            role = role if edit == "K" else ROLES["a" if last == "u" else "u"]
            last = role[0]
            yield edit, role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of some thousands, or fewer if their last column is long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1000 + len(row[-1])
        if size > 1 << 23:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _turns(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Per conversation of ``conv_id, turn, role, text``: its faults, and the cheapest edits that mend it.

    Turns are read in the order of ``turn``, nulls first, then role and text.
    A turn has one fault at most: ``blank`` (no word), ``duplicate`` (role
    and text stood earlier in the conversation) or ``truncated`` (the last
    character isn't one of ``.!?``). ``gaps`` counts numbers missing between
    the first and last turn, ``illegal`` neighbours whose roles can't follow
    each other. ``cost`` and ``audit`` are the edits' cost and initials; a
    conversation from which all is deleted is mended too. Null roles and
    texts are empty ones. Other columns are ignored.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
                seen = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "numbers"), 0)
                first = last = before = None

                def read() -> Iterator[tuple[str, str | None]]:
                    nonlocal first, last, before
                    for _, turn, initial, fault in turns:
                        if turn is not None and turn != last:
                            seen["numbers"] += 1
                            first, last = turn if first is None else first, turn
                        if fault:
                            seen[fault] += 1
                        seen["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                        before = initial
                        yield initial, fault

                cost, audit = cheapest_edits(read())
                gaps = 0 if first is None else last - first + 1 - seen["numbers"]
                yield conv_id, gaps, seen["blank"], seen["duplicate"], seen["truncated"], seen["illegal"], cost, audit

        schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in REPORT), ("audit", pa.string())])
        yield from _batches(plans(), schema)

    # One shuffle by conversation serves the search for copies and the order of turns.
    turns = _turns(rows).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    end = F.expr(f"right({_white()}, 1)")
    fault = F.when(~F.expr(has_word("text")), "blank").when(copy, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    judged = turns.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
    light = judged.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return light.mapInArrow(plan, f"conv_id long, {' long, '.join(REPORT)} long, audit string")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, edit, role, text`` of the turns left or made by the edits in ``plans``.

    The turns of a conversation follow each other in one partition, in order.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
                audit = next(turns)[1]
                for position, turn in enumerate(apply_edits(audit, (row[2:] for row in turns)), 1):
                    yield conv_id, position, *turn

        yield from _batches(repaired(), schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    both = plans.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    # The row with the edits comes first.
    both = both.sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), "turn", "role", "text")
    return both.select("conv_id", "audit", "role", "text").mapInArrow(repair, "conv_id long, position long, edit string, role string, text string")


def repair_report(rows: DataFrame) -> DataFrame:
    """The columns of :func:`plan_repairs`, and ``repaired_sha256``: the hash of the repaired ``role:text`` lines."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), itemgetter(0)):
                whole = hashlib.sha256()
                for _, position, role, text in turns:
                    whole.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
                yield conv_id, whole.hexdigest()

        yield from _batches(digests(), pa.schema([("of", pa.int64()), ("repaired_sha256", pa.string())]))

    plans = stored(plan_repairs(rows), "repair-plans")
    turns = repaired_turns(rows, plans).select("conv_id", "position", "role", "text")
    digests = turns.mapInArrow(digest, "of long, repaired_sha256 string")
    both = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return both.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
