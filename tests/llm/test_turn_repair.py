"""Conversation repair against a plain search over all repairs, on made-up turns."""

import hashlib
import random
from functools import cache

from claimsight.llm.turn_repair import repair_digests

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}
EMPTY = hashlib.sha256().hexdigest()


def expected(turns):
    """Digest row of one conversation, whose turns ``(turn, role, text)`` are in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        visible = (text or "").rstrip(" \t\n\v\f\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, state, inserted):
        """Least ``(cost, edits, repaired turns)`` from turn ``i`` on."""
        options = []
        if i == len(turns) and state in ("", "a"):
            options.append((0, "", ()))
        if inserted < 3:
            for new in set(FOLLOWS[state]) - {"s"}:
                cost, edits, rest = best(i, new, inserted + 1)
                options.append((3 + cost, "I" + edits, (NAMES[new] + ":", *rest)))
        if i < len(turns):
            _, role, text = turns[i]
            cost, edits, rest = best(i + 1, state, 0)
            options.append((4 + cost, "D" + edits, rest))
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                for new in FOLLOWS[state]:
                    cost, edits, rest = best(i + 1, new, 0)
                    if (role or " ")[0] == new:
                        options.append((extra + cost, "K" + edits, (f"{role}:{text}", *rest)))
                    elif new != "s":
                        options.append((extra + 3 + cost, "R" + edits, (f"{NAMES[new]}:{text}", *rest)))
        return min(options, default=(10 ** 9, "", ()))

    cost, edits, repaired = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [(role or " ")[0] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), illegal, cost, edits,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def made_up_conversations():
    """Random turns in which every fault and null occurs, one long conversation among them."""
    rng = random.Random(8)
    found = {}
    for conv_id in [None, *range(60)]:
        turns = []
        for turn in range(150 if conv_id == 7 else rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None])
            text = rng.choice(["Yes.", "No?", "cut off", " \n", "", None, f"Text {rng.randrange(99)}.", f"part {turn} é "])
            turns += [(rng.choice([turn, turn, turn + 1000, None]), role, text)] * rng.choice([1, 1, 1, 2])
        found[conv_id] = sorted(turns, key=lambda t: [(x is not None, x or 0 if i == 0 else x or "") for i, x in enumerate(t)])
    return found


def test_repairs_are_the_cheapest_ones_whatever_the_chunks(spark):
    found = made_up_conversations()
    rows = [(c, *turn, "x") for c, turns in found.items() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string").repartition(3)
    ids = table.select("conv_id").unionByName(spark.createDataFrame([(-1,)], "conv_id long"))
    right = {c: expected(turns) for c, turns in found.items()} | {-1: (0, 0, 0, 0, 0, 0, "", EMPTY)}
    for chunk in (4, 1000):
        assert {r[0]: tuple(r)[1:] for r in repair_digests(table, ids, chunk).collect()} == right


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(none, none).count() == 0
