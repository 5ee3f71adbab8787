"""All conversations here are made up for the tests."""

import heapq
import random
import re

from casaflow.llm.conversation_repair import repair_conversations

GRAMMAR = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(turns):
    seen, out = [], []
    for role, text in turns:
        said = re.sub(r"[ \t-\r]+$", "", text)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.append((role, text))
    return out


def cheapest(turns):
    """The cheapest edits by a search over all of them, cheapest and then least audit first."""
    found = faults(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return cost, audit, [list(x) for x in out]
        if (at, state) in done:
            continue
        done.add((at, state))
        for new in ("user", "assistant"):
            if (state, new[0]) in GRAMMAR:
                heapq.heappush(queue, (cost + 3, audit + "I", at, new[0], (*out, (new, ""))))
        if at == len(turns):
            continue
        (role, text), fault = turns[at], found[at]
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, state, out))
        if fault in ("", "truncated"):
            extra = 3 if fault else 0
            if (state, role[:1]) in GRAMMAR:
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[:1], (*out, (role, text))))
            for new in ("user", "assistant"):
                if (state, new[0]) in GRAMMAR:
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, new[0], (*out, (new, text))))


def expected(rows):
    convs = {}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in convs.items():
        turns.sort()
        numbers = {t for known, t, _, _ in turns if known}
        said = [(role, text) for _, _, role, text in turns]
        found = faults(said)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
        cost, audit, repaired = cheapest(said)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv] = (
            gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, repaired,
        )
    return out


def repaired(df):
    return {r.conv_id: (*r[1:8], [[x.role, x.text] for x in r.repaired]) for r in df.collect()}


def test_random_conversations_match_a_search_over_all_edits(spark):
    random.seed(5)
    roles = ["user", "assistant", "system", "tool", "uncle", "", None]
    said = ["Yes.", "No!", "And", "", " \t", None, "Why?\n", "Élan"]
    rows = []
    for conv in range(700):
        for turn in range(random.randint(1, 9)):
            role = random.choice(roles[:2] if random.random() < 0.7 else roles)
            rows.append((conv if conv else None, random.choice([turn, turn + 1, None]), role, random.choice(said)))
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    named = messages.selectExpr("*", "1 as said", "2 as plan", "3 as ending", "4 as id")
    assert repaired(repair_conversations(named)) == expected(rows)


def test_a_very_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(30_000)]
    row = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert (row.cost, row.audit) == (6, "I" + "K" * 30_000 + "I")


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
