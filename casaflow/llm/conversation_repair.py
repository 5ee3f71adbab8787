"""Conversation repair: the cheapest edits that make every conversation well formed.

A conversation is well formed when it is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Turns can be at fault: blank, a duplicate of an
earlier one, or truncated (the last character ends no sentence). Edits keep a turn (K),
give it another role (R), delete it (D) or insert an empty one (I); their initials, in
order, are the conversation's audit.

A conversation's signature has one symbol per turn for its role and fault. All signatures
share one automaton, built from the end: conversations that end alike pass the same nodes.
A node holds, for every state of the turn grammar, the least cost to the end and the best
audit from there, as one edit and a link to the next node's. Signatures are sorted from
their last symbol, so a task meets each node once and keeps only the path to the end.

Defined results for odd input: a null role or text is empty; turns that share a number are
ordered by role and text, and null numbers come first; a role counts by its first letter, and
one that is none of s, u and a has to change or go; a null id is a conversation of its own.
Other columns are not read. A conversation is one row of the result, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.llm.text import ASCII_SPACE, cut_lineage

RETAG, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SIGNATURE = "struct<signature:string,illegal:long>"
EDITS = "struct<cost:long,audit:string,rows:array<int>,roles:array<string>>"
#: Grammar states: the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an edit may give to the next turn, and the state after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: The state after a kept turn, by state and first letter of the role.
KEPT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
LEGAL = {"su", "ua", "au"}
#: Symbols of a signature: s, u, a or - for a turn without fault, its capital (or _) for a truncated one.
BLANK, DUPLICATE = "b", "d"


class Plan(NamedTuple):
    """The best edits from a node to the end, for one grammar state."""

    cost: float
    edit: str
    state: int
    rest: Plan | None


def _finish(options: dict[int, Plan]) -> list[Plan]:
    """The best plan of each state when turns may also be inserted; of equal costs the first letter decides."""
    cost = {state: plan.cost for state, plan in options.items()}
    for _ in options:
        cost = {state: min(own, INSERT + cost[NEXT[state][1]]) for state, own in cost.items()}
    best = dict(options)
    for state in sorted(options, key=cost.__getitem__):  # what follows an insertion is cheaper, so it is known
        after = NEXT[state][1]
        inserted = Plan(INSERT + cost[after], "I", after, best[after])
        best[state] = min(options[state], inserted, key=lambda plan: plan[:2])
    return [best[state] for state in range(4)]


END = _finish({state: Plan(0 if state in (START, ASSISTANT) else float("inf"), "", state, None) for state in range(4)})


def node(symbol: str, after: list[Plan]) -> list[Plan]:
    """The plans of a turn, from those of the turn after it."""
    options = {}
    for state in range(4):
        plans = [Plan(DELETE + after[state].cost, "D", state, after[state])]
        if symbol not in (BLANK, DUPLICATE):
            extra = TRUNCATED if symbol.isupper() or symbol == "_" else 0
            kept, changed = KEPT.get((state, symbol.lower())), NEXT[state][1]
            if kept is not None:
                plans.append(Plan(extra + after[kept].cost, "K", kept, after[kept]))
            plans.append(Plan(RETAG + extra + after[changed].cost, "R", changed, after[changed]))
        options[state] = min(plans, key=lambda plan: plan[:2])
    return _finish(options)


def _read(plan: Plan) -> tuple[int, str, list[int], list[str | None]]:
    """The cost and audit of a plan, and for each turn of the result its row (-1: inserted) and new role, if any."""
    cost, edits, rows, roles, row = int(plan.cost), [], [], [], 0
    while plan.rest is not None:
        edits.append(plan.edit)
        if plan.edit != "D":
            rows.append(-1 if plan.edit == "I" else row)
            roles.append(None if plan.edit == "K" else "assistant" if plan.state == ASSISTANT else "user")
        row += plan.edit != "I"
        plan = plan.rest
    return cost, "".join(edits), rows, roles


def _cheapest_edits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Takes signatures written from the end, in order."""
    last, path, answer = "", [END], _read(END[START])
    for endings in batches:
        answers = []
        for ending in endings:
            if ending != last:
                del path[len(commonprefix([last, ending])) + 1 :]
                for symbol in ending[len(path) - 1 :]:
                    path.append(node(symbol, path[-1]))
                last, answer = ending, _read(path[-1][START])
            answers.append(answer)
        yield pd.DataFrame(answers, columns=["cost", "audit", "rows", "roles"])


def _signatures(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(read_signature, roles, texts), columns=["signature", "illegal"])


def read_signature(roles: list[str], texts: list[str]) -> tuple[str, int]:
    """One symbol per turn, and the number of neighbours whose roles can't follow each other."""
    symbols, seen = [], set()
    for role, text in zip(roles, texts, strict=True):
        said = text.rstrip(ASCII_SPACE)
        symbol = role[:1] if role[:1] in ("s", "u", "a") else "-"
        if not said:
            symbol = BLANK
        elif (role, text) in seen:
            symbol = DUPLICATE
        elif said[-1] not in ".!?":
            symbol = "_" if symbol == "-" else symbol.upper()
        seen.add((role, text))
        symbols.append(symbol)
    initials = [role[:1] for role in roles]
    return "".join(symbols), sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))


def repair_conversations(
    messages: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Per conversation: missing turn numbers (``gaps``), turns by fault (``blank, duplicate, truncated``), ``illegal``
    neighbours, the ``cost`` and ``audit`` of the cheapest repair, and the ``repaired`` turns (``role, text``)."""
    empty = F.lit("")
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))
    together = messages.select(F.col(conv).alias("id"), said.alias("said")).groupBy("id").agg(
        F.array_sort(F.collect_list("said")).alias("said")
    )
    signed = cut_lineage(together.withColumn("found", F.pandas_udf(_signatures, SIGNATURE)("said.role", "said.text")))
    # The id spreads conversations with the same signature over several tasks.
    ending = F.reverse(F.translate("found.signature", DUPLICATE, BLANK))
    ordered = signed.select("*", ending.alias("ending"), F.xxhash64("id").alias("spread"))
    ordered = ordered.repartitionByRange("ending", "spread").sortWithinPartitions("ending", "spread")
    planned = ordered.withColumn("plan", F.pandas_udf(_cheapest_edits, EDITS)("ending"))

    def symbols(pattern: str) -> Column:
        return F.regexp_count("found.signature", F.lit(pattern)).cast("long")

    numbers = F.filter("said.turn", lambda number: number.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    turns = F.transform(
        F.arrays_zip(F.col("plan.rows").alias("row"), F.col("plan.roles").alias("role")),
        lambda x: F.struct(
            F.coalesce(x["role"], F.get(F.col("said"), x["row"])["role"]).alias("role"),
            F.when(x["row"] >= 0, F.get(F.col("said"), x["row"])["text"]).otherwise("").alias("text"),
        ),
    )
    return planned.select(
        F.col("id").alias(conv), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), symbols(BLANK).alias("blank"),
        symbols(DUPLICATE).alias("duplicate"), symbols("[A-Z_]").alias("truncated"), "found.illegal",
        "plan.cost", "plan.audit", turns.alias("repaired"),
    )
