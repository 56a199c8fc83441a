"""Repair of damaged conversations with the fewest and cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by turns of user and
assistant in alternation, the assistant's last.  Turns may be kept, given another role, deleted
or inserted.  The cheapest edits are found by depth-first branch and bound, and texts are only
streamed past them, so that one very long conversation doesn't fill a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.session import stored

WHITE_SPACE = " \t\n\v\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
ROWS_A_BATCH = 5_000
REMEMBERED_TURNS = 32  # plans of conversations up to this length are remembered

# What a repaired conversation may go on with, by the initial of its last turn ('' at its start).
FOLLOWERS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NEEDED = {"": "u", "s": "u", "u": "a", "a": "u"}  # what a new or changed turn must be
ROLES = {"u": "user", "a": "assistant"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PLAN = ", ".join(f"{c}: long" for c in COUNTS) + ", audit: string"
RESULT = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"


def _choices(turn: str, last: str) -> list[tuple[str, int, int, str]]:
    """Edits at a turn after ``last``: (edit, cost, turns used up, new last), by edit.

    ``turn`` is '' behind the last turn, 'x' if it must go, else its role's initial ('o' for other roles), upper case if truncated.
    """
    needed = NEEDED[last]
    found = [("I", INSERT, 0, needed)]
    if turn:
        found.insert(0, ("D", DELETE, 1, last))
    if turn and turn != "x":
        extra, role = (TRUNCATED, turn.lower()) if turn.isupper() else (0, turn)
        if role in FOLLOWERS[last]:
            found.append(("K", extra, 1, role))
        if role != needed:
            found.append(("R", REROLE + extra, 1, needed))
    return found


CHOICES = {turn: {last: _choices(turn, last) for last in NEEDED} for turn in ("", *"suaoSUAOx")}


def _bounds(turns: str) -> list[dict[str, int]]:
    """For each turn and last role, the least that the turns from there on cost if a conversation could end anywhere."""
    bounds = [dict.fromkeys(NEEDED, 0)]
    for turn in reversed(turns):
        after = bounds[-1]
        here = {last: min(cost + after[then] for _, cost, used, then in choices if used) for last, choices in CHOICES[turn].items()}
        for _ in range(2):  # more than two insertions in a row never help
            here = {last: min(least, INSERT + here[NEEDED[last]]) for last, least in here.items()}
        bounds.append(here)
    return bounds[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and its edits (D, I, K, R; the first in ASCII order among equals) for turns coded as in ``_choices``.

    Edits are tried in ASCII order.  So an edit sequence that reaches a place no cheaper than an
    earlier one loses against it, and so does one that can't get below the cost of the best whole sequence.
    """
    bounds = _bounds(turns)
    limit = bounds[0][""] + 2 * INSERT + 1  # two insertions at the end make any sequence whole
    dominance: dict[tuple[int, str], int] = {}
    trail: list[tuple[int, str]] = [(-1, "")]  # each tried edit and the place of the one before it
    best = 0
    stack = [(0, "", 0, -1, "")]
    while stack:
        place, last, cost, before, edit = stack.pop()
        if cost + bounds[place][last] >= limit or dominance.get((place, last), limit) <= cost:
            continue
        dominance[place, last] = cost
        trail.append((before, edit))
        here = len(trail) - 1
        if place == len(turns) and last in ("", "a"):
            limit, best = cost, here
            continue
        turn = turns[place] if place < len(turns) else ""
        for then, price, used, role in reversed(CHOICES[turn][last]):
            stack.append((place + used, role, cost + price, here, then))
    edits = []
    while best > 0:
        best, edit = trail[best]
        edits.append(edit)
    return limit, "".join(reversed(edits))


remembered_edits = lru_cache(maxsize=100_000)(cheapest_edits)


def describe(turns: Iterable[tuple[int | None, str, str]]) -> dict[str, int | str]:
    """Faults of a conversation's turns (turn, role, text), in order, and its cheapest edits."""
    counts = dict.fromkeys(COUNTS, 0)
    seen: set[bytes] = set()
    codes: list[str] = []
    before, first, last_turn, different = None, None, None, 0
    for turn, role, text in turns:
        if turn is not None and turn != last_turn:
            first, last_turn, different = turn if first is None else first, turn, different + 1
        initial = role[:1]
        counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        bare = text.rstrip(WHITE_SPACE)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not bare else "duplicate" if digest in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add(digest)
        if fault:
            counts[fault] += 1
        known = initial if initial in ("s", "u", "a") else "o"
        codes.append("x" if fault in ("blank", "duplicate") else known.upper() if fault else known)
    if different:
        counts["gaps"] = last_turn - first + 1 - different
    coded = "".join(codes)
    search = remembered_edits if len(coded) <= REMEMBERED_TURNS else cheapest_edits
    counts["cost"], audit = search(coded)
    return counts | {"audit": audit}


def repaired(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Turns (role, text) of the conversation after the edits."""
    last, rows = "", iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[NEEDED[last]]
        last = role[:1]
        yield role, text


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby(chain.from_iterable(part.to_pylist() for b in batches for part in _slices(b)), itemgetter("conv_id"))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, 500) for start in range(0, batch.num_rows, 500))


def _packed(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part: list[dict] = []
    for row in rows:
        part.append(row)
        if len(part) == ROWS_A_BATCH:
            yield pa.RecordBatch.from_pylist(part, schema)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema)


_PLAN_FIELDS = pa.struct([*((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
_PLAN_ROWS = pa.schema([("conv_id", pa.int64()), ("plan", _PLAN_FIELDS)])
_RESULT_ROWS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = ({"conv_id": conv_id, "plan": describe((r["turn"], r["role"], r["text"]) for r in rows if r["role"] is not None)}
             for conv_id, rows in _by_conversation(batches))
    return _packed(found, _PLAN_ROWS)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def results() -> Iterator[dict]:
        for conv_id, rows in _by_conversation(batches):
            plan = next(rows)["plan"]
            digest, gap = hashlib.sha256(), ""
            for role, text in repaired(((r["role"], r["text"]) for r in rows), plan["audit"]):
                digest.update(f"{gap}{role}:{text}".encode("utf-8", "surrogatepass"))
                gap = "\n"
            yield {"conv_id": conv_id, **plan, "repaired_sha256": digest.hexdigest()}

    return _packed(results(), _RESULT_ROWS)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and checksum of the repaired text per conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by turn (nulls first), then role and text.  A null role or text counts as empty, a null
    conv_id as one conversation.  ``conversations`` (conv_id) names more that get a row even without any turn.
    A turn's first fault counts: blank, duplicate (role and text seen before) or truncated (doesn't end with
    ``.``, ``!`` or ``?``).  Blank and duplicate turns are always deleted; a truncated one that stays adds to the cost.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    nothing = F.lit(None).cast("string")
    asked = rows
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        asked = rows.union(ids.select("conv_id", F.lit(None).cast("long"), nothing, nothing))
    order = ["conv_id", F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), "text"]
    plans = asked.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_plan, f"conv_id long, plan struct<{PLAN}>")
    plans = stored(plans, "conversation-plans")
    headed = rows.withColumn("plan", F.lit(None).cast(f"struct<{PLAN}>")).union(plans.select("conv_id", F.lit(None).cast("long"), nothing, nothing, "plan"))
    order.insert(1, F.col("plan").isNull())  # the plan comes before the turns
    return headed.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_apply, RESULT)
