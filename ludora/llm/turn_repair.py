"""Repairs the turn order of chat conversations at the least cost.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Turns are kept, given the other
role, deleted or inserted. The edits of one conversation form a lattice: its
nodes are the turns already dealt with and the last role written, its arcs the
edits with their costs. An auction finds the cheapest way through: a path grows
along arcs that its nodes' prices pay for, and draws back from a node whose
price must rise first. The final prices are the costs still ahead of each node,
so the arcs that they pay for exactly are those of the cheapest repairs, and
following the smallest edit letter gives the first of these in ASCII order.

Only a short description of each turn is brought together by conversation,
never its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludora.operators.common import materialize

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
WHITE_SPACE = r"\x20\x09-\x0D"

# What was written last: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# A turn that must go; other turns are known by the initial of their role, in upper case if truncated.
_GONE = "-"

_REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "steps array<struct<row:bigint,role:string>>"
)


def _arcs(turns: str, node: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next node) of every edit possible at ``node``, by edit letter; the end has the last number."""
    done, last = divmod(node, 4)
    role = "a" if last == USER else "u"
    insert = ("I", INSERT_COST, 4 * done + _AFTER[role])
    if done == len(turns):
        return [("", 0, node - last + 4), insert] if last in (NOTHING, ASSISTANT) else [insert]
    turn, following = turns[done], 4 * done + 4
    arcs = [("D", DELETE_COST, following + last), insert]
    if turn != _GONE:
        initial, fault = turn.lower(), TRUNCATED_COST if turn.isupper() else 0
        if initial == role or (initial == "s" and last == NOTHING):
            arcs.append(("K", fault, following + _AFTER[initial]))
        arcs.append(("R", REROLE_COST + fault, following + _AFTER[role]))
    return arcs


def auction_prices(turns: str) -> list[int]:
    """The least cost from every node to the end.

    Nodes take their turn as the start of the path from the last one back. A
    path that meets a node of an earlier path is complete, since prices are
    already right from there on.
    """
    end = 4 * len(turns) + 4
    price, settled = [0] * (end + 1), bytearray(end + 1)
    settled[end] = 1
    for start in range(end - 1, -1, -1):
        path = [start]
        while not settled[node := path[-1]]:
            cheapest, following = min((cost + price[to], to) for _, cost, to in _arcs(turns, node))
            if price[node] == cheapest:
                path.append(following)
            else:
                price[node] = cheapest
                if len(path) > 1:
                    path.pop()
        for node in path:
            settled[node] = 1
    return price


@lru_cache(maxsize=4096)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edit letters of the cheapest repair, the first in ASCII order if several cost the same."""
    price = auction_prices(turns)
    node, edits = 0, []
    while node < len(price) - 1:
        edit, _, node = min(arc for arc in _arcs(turns, node) if arc[1] + price[arc[2]] == price[node])
        edits.append(edit)
    return price[0], "".join(edits)


def _report(turns: list[dict]) -> tuple:
    """The ``_REPORT`` columns of one conversation's turns in order."""
    seen, code = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for t in turns:
        fault = "blank" if t["blank"] else "duplicate" if t["said"] in seen else "truncated" if t["open"] else None
        seen.add(t["said"])
        if fault:
            faults[fault] += 1
        initial = t["initial"] if t["initial"] in _AFTER else "x"
        code.append(_GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [t["initial"] for t in turns]
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = cheapest_edits("".join(code))
    steps, rest, last = [], iter(turns), None
    for edit in audit:
        t = None if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = t["initial"] if edit == "K" else "a" if last == "u" else "u"
        steps.append({"row": t and t["row"], "role": None if edit == "K" else ROLES[last]})
    return gaps, *faults.values(), illegal, cost, audit, steps


def repair_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reports, repaired turns) of ``conversations`` (conv_id, turn, role, text).

    Turns are taken by number, null first, then role and text. A blank turn or
    one whose role and text came before is deleted; a turn that doesn't end
    with ``.``, ``!`` or ``?`` is truncated and costs extra if it stays. A
    report holds the missing turn numbers (``gaps``), the turns of each fault,
    the neighbours in an illegal order, the ``cost`` and the ``audit``, a letter
    for each edit: Delete, Insert, Keep, Rerole. The repaired turns have
    conv_id, position, role and text; inserted ones are empty.

    Null roles and texts are one space, repeated rows are turns of their own,
    rows without conv_id form one conversation and other columns are ignored. A
    conversation's audit is one value, so about 100 bytes for each of its turns
    must fit into a task; texts of any length and number may.
    """
    said = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    by_turn = "row_number() over (partition by conv_id, turn order by role, text)"
    turns = materialize(
        conversations.select("conv_id", "turn", *said).select(
            "*", F.expr(by_turn).alias("place"), F.monotonically_increasing_id().alias("row")
        )
    )
    described = F.struct(
        "turn",
        "place",
        "row",
        F.substring("role", 1, 1).alias("initial"),
        F.unhex(F.sha2(F.to_json(F.array("role", "text")), 256)).alias("said"),
        (~F.col("text").rlike(f"[^{WHITE_SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{WHITE_SPACE}]*\z")).alias("open"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(described)).alias("turns"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _REPORT.split(", ")]
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct({"row": pa.int64(), "role": pa.string()}))]
        for batch in batches:
            columns = zip(*(_report(turns.as_py()) for turns in batch["turns"]), strict=True)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            if arrays:
                yield pa.RecordBatch.from_arrays([batch["conv_id"], *arrays], ["conv_id", *names])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    reports = materialize(grouped.mapInArrow(report, f"conv_id {kind}, {_REPORT}"))
    steps = reports.select("conv_id", F.posexplode("steps").alias("position", "step"))
    kept = steps.select("conv_id", "position", "step.row", F.col("step.role").alias("new_role"))
    repaired = kept.join(turns.select("row", "role", "text"), "row", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return reports.drop("steps"), repaired


def repaired_digests(conversations: DataFrame) -> DataFrame:
    """The reports of ``repair_turns``, each with the SHA-256 of its repaired ``role:text`` lines."""
    reports, repaired = repair_turns(conversations)
    line = F.concat("role", F.lit(":"), "text").alias("line")
    lines = repaired.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", line))).alias("lines"))
    whole = F.coalesce(F.array_join("lines.line", "\n"), F.lit(""))
    same = reports["conv_id"].eqNullSafe(lines["conv_id"])
    return reports.join(lines, same, "left").select(reports["*"], F.sha2(whole, 256).alias("repaired_sha256"))
