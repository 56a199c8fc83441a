"""Conversation repair against an exhaustive search.  All turns here are made up, and broken on purpose."""

import hashlib
import heapq
import random

import pytest

from vidlake.llm import conversation_repair
from vidlake.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
LEGAL = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def _by_exhaustion(turns):
    """Cheapest (cost, edits) by visiting all places in order of cost and edits."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, place, last = heapq.heappop(heap)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(turns) and last in ("", "a"):
            return cost, edits
        needed = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", place, needed))
        if place < len(turns):
            heapq.heappush(heap, (cost + 3, edits + "D", place + 1, last))
            if (turn := turns[place]) != "x":
                if (last, turn.lower()) in LEGAL:
                    heapq.heappush(heap, (cost + turn.isupper(), edits + "K", place + 1, turn.lower()))
                heapq.heappush(heap, (cost + 2 + turn.isupper(), edits + "R", place + 1, needed))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(3_000):
        turns = "".join(rng.choice("suuaaUASxoO") for _ in range(rng.randrange(11)))
        assert cheapest_edits(turns) == _by_exhaustion(turns), turns


def test_long_conversations_take_time_in_proportion():
    cost, edits = cheapest_edits("s" + "ux" * 20_000 + "ua" * 10_000)
    assert cost == 20_000 * 3 + 10_000 * 2 and edits.count("D") == 20_000


def _sha(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_faults_edits_and_repaired_text(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 2, "user", "Two"), (2, 2, "user", "Two"), (2, 5, "assistant", " \t"),
        (3, None, None, None), (3, None, "assistant", "é?"),
        (None, 1, "system", "Be kind."),
        (5, 3, "tool", "Result."), (5, 4, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    asked = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, asked).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", _sha("user:Hi there.", "assistant:Hello!")),
        2: (3, 1, 1, 1, 2, 9, "KRDD", _sha("user:One.", "assistant:Two")),
        3: (0, 1, 0, 0, 1, 5, "DIK", _sha("user:", "assistant:é?")),
        None: (0, 0, 0, 0, 0, 3, "D", _sha()),
        5: (0, 0, 0, 0, 1, 2, "RK", _sha("user:Result.", "assistant:So.")),
        9: (0, 0, 0, 0, 0, 0, "", _sha()),
    }


@pytest.mark.parametrize("rows_a_batch", [1, 5_000])
def test_one_long_conversation_among_short_ones(spark, monkeypatch, rows_a_batch):
    monkeypatch.setattr(conversation_repair, "ROWS_A_BATCH", rows_a_batch)
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3_000)] + [(c, 0, "user", "Alone.") for c in range(20, 60)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()}
    assert len(found) == 41 and found[7].audit == "K" * 3_000
    assert found[7].repaired_sha256 == _sha(*(f"{role}:{text}" for _, _, role, text in rows[:3_000]))
    assert found[20].audit == "KI" and found[20].repaired_sha256 == _sha("user:Alone.", "assistant:")


def test_no_turns_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
