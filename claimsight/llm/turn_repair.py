"""Cheapest repair of conversations whose turns are missing, repeated, cut off or filed under the wrong role.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns in alternation.  The
cheapest edits are a shortest path over four states, found from the last turn backwards.  The turns of all conversations
form one line that is cut into chunks, so a conversation of any length is worked on by many tasks:

* every chunk starts from guessed costs of what follows it;
* chunks are run again with the costs their neighbour found, until these differ from the ones used by a constant only;
* the edits are then read off in the forward direction, chunks again starting from a guessed state.

Turns that must go anyway change no costs and are left out of the line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.operators.numbering import number_rows
from claimsight.session import checkpoint_root

BLANKS = " \t\n\v\f\r"
CHUNK = 50_000

#: Costs of the edits; a turn that is cut off costs more unless it is deleted.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3

#: States: nothing yet, and after a system, a user and an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state that a new user or assistant turn leads to, and the turns missing at the end of a conversation.
_NEXT = (USER, USER, ASSISTANT, USER)
_MISSING = (0, 2, 1, 0)
_AT_END = tuple(INSERT * n for n in _MISSING)

#: Bits of a turn's code beside its role's state: cut off, first of its conversation.
_IS_CUT, _OPENS = 4, 8

_CHUNK = "chunk long, n array<long>, codes array<int>"
_EDITS = "n long, before int, edit string, new_role string, after int"


def _options(after: tuple, code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn as ``(edit, cost until the end, next state)``, in the order of their letters."""
    yield "D", DELETE + after[state], state
    extra, role = CUT_OFF if code & _IS_CUT else 0, code & 3
    if role == _NEXT[state] or (role == SYSTEM and state == NOTHING):
        yield "K", extra + after[role], role
    yield "R", REROLE + extra + after[_NEXT[state]], _NEXT[state]


@cache
def _costs(after: tuple, code: int) -> tuple:
    """Cost until the end from every state before a turn, given those ``after`` it."""
    direct = [min(cost for _, cost, _ in _options(after, code, state)) for state in range(4)]
    return tuple(min(direct[s], INSERT + direct[_NEXT[s]], 2 * INSERT + direct[_NEXT[_NEXT[s]]]) for s in range(4))


@cache
def _relative(after: tuple, code: int) -> tuple:
    costs = _costs(after, code)
    return tuple(c - min(costs) for c in costs)


@cache
def _choose(after: tuple, code: int, state: int) -> tuple[int, str, int]:
    """Turns to insert, edit and next state of the cheapest repair whose letters come first in the alphabet."""
    costs, inserted = _costs(after, code), 0
    while True:
        for edit, cost, following in _options(after, code, state):
            if edit != "D" and costs[state] == INSERT + costs[_NEXT[state]]:
                break  # inserting comes before keeping and changing
            if cost == costs[state]:
                return inserted, edit, following
        state, inserted = _NEXT[state], inserted + 1


def _back(codes: list[int], heard: list[int]) -> Iterator[tuple]:
    """Costs after every turn of a chunk, the last one first, then those before the first."""
    after = tuple(heard) or _AT_END
    for code in reversed(codes):
        yield after
        after = _AT_END if code & _OPENS else _relative(after, code)
    yield after


def _tell_costs(row: dict) -> list[int]:
    """What the chunk before must know: the costs before the first turn, or nothing if a conversation begins there."""
    if row["codes"][0] & _OPENS:
        return []
    if row["used"] is None:
        return list([*_back(row["codes"], row["heard"])][-1])
    both = zip(_back(row["codes"], row["heard"]), _back(row["codes"], row["used"]), strict=True)
    for now, before in both:
        if now == before:  # from here on, all costs are the known ones but for a constant
            return row["told"]
    return list(now)


def _trace(row: dict, heard: list[int]) -> Iterator[tuple[int, str, int]]:
    state = heard[0]
    for code, after in zip(row["codes"], [*_back(row["codes"], row["costs"])][-2::-1], strict=True):
        inserted, edit, state = _choose(after, code, NOTHING if code & _OPENS else state)
        yield inserted, edit, state


def _tell_state(row: dict) -> list[int]:
    """What the chunk behind must know: the state after the last turn."""
    state = None
    for _, _, state in _trace(row, row["heard"]):
        pass
    return [state]


def _tell(batches: Iterator[pa.RecordBatch], tell: Callable[[dict], list[int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], "used": row["heard"], "told": tell(row)}], pa.schema(
                [("chunk", pa.int64()), ("used", pa.list_(pa.int32())), ("told", pa.list_(pa.int32()))]))


def _settle(chunks: DataFrame, tell: Callable[[dict], list[int]], neighbour: int, guess: list[int],
            edge: list[int]) -> DataFrame:
    """What each chunk hears from its ``neighbour``, after running chunks until nobody hears anything new.

    All chunks start from ``guess``; the outermost one hears ``edge``.
    """
    def numbers(values: list[int]) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast("array<int>")

    def run(rows: DataFrame) -> DataFrame:
        return rows.drop("n").mapInArrow(partial(_tell, tell=tell), "chunk long, used array<int>, told array<int>")

    nothing = F.lit(None).cast("array<int>")
    known = run(chunks.withColumns({"heard": numbers(guess), "used": nothing, "told": nothing})).checkpoint()
    while True:
        heard = known.select((F.col("chunk") - neighbour).alias("chunk"), F.col("told").alias("heard"))
        news = known.join(heard, "chunk", "left").withColumn("heard", F.coalesce("heard", numbers(edge))).filter(
            "heard <> used").checkpoint()
        if news.isEmpty():
            return known.select("chunk", F.col("used").alias("heard"))
        known = known.join(news.select("chunk"), "chunk", "left_anti").unionByName(run(chunks.join(news, "chunk"))).checkpoint()


def _read_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ends = [code & _OPENS > 0 for code in row["codes"][1:]] + [not row["costs"]]
            steps = list(_trace(row, row["heard"]))
            yield pa.record_batch([
                pa.array(row["n"], pa.int64()), pa.array([s[0] for s in steps], pa.int32()), pa.array([s[1] for s in steps]),
                pa.array([_ROLES.get(s[2]) if s[1] == "R" else None for s in steps], pa.string()),
                pa.array([_MISSING[s[2]] if end else 0 for s, end in zip(steps, ends, strict=True)], pa.int32()),
            ], names=["n", "before", "edit", "new_role", "after"])


def find_faults(conversations: DataFrame) -> DataFrame:
    """Turns in order, equal ones merged, with the first ``fault`` that applies.

    Returns ``n`` (place among all turns), the columns ``conv_id, turn, role, text``, ``copies`` and ``fault``: ``blank``,
    ``duplicate`` (role and text occurred earlier in the conversation; all further ``copies`` are duplicates too),
    ``truncated`` (the last visible character is none of ``.!?``) or null.  Turns are ordered by ``turn``, nulls first,
    then by role and text.
    """
    turns = conversations.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    numbered = number_rows(turns, ["conv_id", "turn", "role", "text"], "n")
    first = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("n").alias("n")).select(
        "n", F.lit(True).alias("first"))
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    return numbered.join(first, "n", "left").withColumn(
        "fault", F.when(last == "", "blank").when(F.col("first").isNull(), "duplicate").when(
            ~last.isin(".", "!", "?"), "truncated")).drop("first")


def repair_turns(conversations: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The cheapest edits that give every conversation a regular order of roles.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Keeping a turn is free, deleting costs 4, giving it
    the role user or assistant 3, inserting an empty turn 3, and 3 more for each turn left in that is cut off.  Blank and
    repeated turns are deleted.  Of equally cheap repairs the one whose edits ``D``, ``I``, ``K``, ``R`` come first in the
    alphabet is taken.  A role counts by its first letter; turns without a known role cannot be kept as they are.

    Returns the rows of :func:`find_faults` with ``before`` (turns to insert before this one), ``edit``, ``new_role`` (of a
    changed turn) and ``after`` (turns to insert at the end of the conversation).  Turns without a ``conv_id`` form one
    conversation.  ``chunk`` is the number of turns that one task runs through at a time.
    """
    checkpoint_root(conversations.sparkSession)
    turns = find_faults(conversations).checkpoint()
    staying = turns.filter("fault is null or fault = 'truncated'")
    opens = staying.groupBy("conv_id").agg(F.min("n").alias("n")).select("n", F.lit(_OPENS).alias("opens"))
    role = F.coalesce(*[F.when(F.left("role", F.lit(1)) == letter, state) for letter, state in _STATES.items()], F.lit(0))
    coded = staying.join(opens, "n", "left").select("n", (
        role + F.when(F.col("fault").isNotNull(), _IS_CUT).otherwise(0) + F.coalesce("opens", F.lit(0))).alias("code"))
    chunks = number_rows(coded, ["n"], "place").groupBy(F.expr(f"place div {chunk}").alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("n", "code"))).alias("turns")).select(
        "chunk", F.col("turns.n").alias("n"), F.col("turns.code").alias("codes")).checkpoint()
    costs = _settle(chunks, _tell_costs, 1, [0, 0, 0, 0], []).withColumnRenamed("heard", "costs")
    chunks = chunks.join(costs, "chunk").checkpoint()
    edits = chunks.join(_settle(chunks, _tell_state, -1, [ASSISTANT], [NOTHING]), "chunk").mapInArrow(_read_edits, _EDITS)
    return turns.join(edits, "n", "left").withColumns({
        "edit": F.coalesce("edit", F.lit("D")), "before": F.coalesce("before", F.lit(0)),
        "after": F.coalesce("after", F.lit(0))})


class _Summary:
    """Counts and digests of one conversation, whose turns arrive in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.low = self.high = self.initial = None
        self.turns = self.at_end = 0
        self.state = NOTHING
        self.audit: list[str] = []
        self.repaired, self.started = hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.repaired.update(f"{chr(10) * self.started}{role}:{text}".encode())
        self.started = True
        self.state = _STATES[role[0]]

    def _insert(self, number: int) -> None:
        for _ in range(number):
            self._write(_ROLES[_NEXT[self.state]], "")
        self.audit.append("I" * number)
        self.counts["cost"] += INSERT * number

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.high:
            self.low = row["turn"] if self.low is None else self.low
            self.high, self.turns = row["turn"], self.turns + 1
        initial, again = (row["role"] or " ")[:1], row["copies"] - 1
        self.counts["illegal"] += again + (self.initial is not None and self.initial + initial not in ("su", "ua", "au"))
        self.initial = initial
        if row["fault"]:
            self.counts[row["fault"]] += 1
        self.counts["blank" if row["fault"] == "blank" else "duplicate"] += again
        self._insert(row["before"])
        if row["edit"] == "D":
            self.counts["cost"] += DELETE
        else:
            self._write(row["new_role"] or row["role"], row["text"])
            self.counts["cost"] += REROLE * (row["edit"] == "R") + CUT_OFF * (row["fault"] == "truncated")
        self.audit.append(row["edit"] + "D" * again)
        self.counts["cost"] += DELETE * again
        self.at_end += row["after"]

    def finish(self) -> dict:
        self._insert(self.at_end)
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.audit),
                "repaired_sha256": self.repaired.hexdigest()}


_DIGESTS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = schema = None
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type)] + [
            (part.split()[0], pa.string() if part.endswith("string") else pa.int64()) for part in _DIGESTS.split(", ")])
        done = []
        for row in batch.to_pylist():
            if current is None or current.conv_id != row["conv_id"]:
                if current is not None:
                    done.append(current.finish())
                current = _Summary(row["conv_id"])
            current.add(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.finish()], schema)


def repair_digests(conversations: DataFrame, ids: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per conversation in ``ids``: its faults, and the cost, letters and digest of its repair.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring turns whose roles may not
    follow each other.  ``audit`` has one letter per edit, ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text`` lines.  A conversation without turns has zeros, an empty audit and the digest of nothing.  A task reads
    the turns of a conversation one after the other and keeps only its letters.
    """
    edits = repair_turns(conversations, chunk)
    kind = conversations.schema["conv_id"].dataType.simpleString()
    found = edits.repartition("conv_id").sortWithinPartitions("conv_id", "n").select(
        "conv_id", "turn", "role", "text", "copies", "fault", "before", "edit", "new_role", "after").mapInArrow(
        _summarise, f"conv_id {kind}, {_DIGESTS}").withColumnRenamed("conv_id", "found")
    return ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left").drop(
        "found").fillna({
            **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0), "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest()})
