"""Conversation repair against a shortest-path search over single edits, on made-up turns."""

import hashlib
import heapq
import random

import pytest

from vitrine.llm.conversation_repair import STEPS, decided, repaired, summarised


def cheapest(codes):
    """Search turn by turn; whole edit strings are compared."""
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, edits, at, place = heapq.heappop(heap)
        if (at, place) in seen:
            continue
        seen.add((at, place))
        if at == len(codes) and place in (0, 3):
            return edits
        steps = [(role, to) for (start, role), to in STEPS.items() if start == place]
        for role, to in steps:
            if role != "s":
                heapq.heappush(heap, (cost + 3, edits + "I", at, to))
        if at < len(codes):
            code = codes[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, place))
            for role, to in steps if code != "-" else []:
                cut = 3 * code.isupper()
                if role == code.lower():
                    heapq.heappush(heap, (cost + cut, edits + "K", at + 1, to))
                if role != "s":
                    heapq.heappush(heap, (cost + cut + 3, edits + "R", at + 1, to))


@pytest.mark.parametrize("piece", [1, 2, 5, 16])
def test_edits_equal_a_search_over_single_edits(piece):
    rng = random.Random(piece)
    for _ in range(600):
        codes = "".join(rng.choice("suaSUAxX-") if rng.random() < 0.5 else "ua"[i % 2] for i in range(rng.randint(0, 14)))
        parts = (codes[i : i + piece] for i in range(0, len(codes), piece))
        assert "".join(decided(parts)) == cheapest(codes), codes


def test_edits_of_a_long_conversation_are_decided_as_it_is_read():
    longest = max(len(part) for part in decided("uaUauuaaua-uauas" for _ in range(2000)))
    assert longest < 100


def test_repaired_turns(spark):
    # Made-up conversations: a sound one, one with every fault, and nulls.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 2, "assistant", " "), (2, 3, "assistant", "Well"), (2, 7, "user", "Bye."),
        (3, None, None, "Odd."), (None, 1, "user", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    fixed = repaired(turns).collect()
    said = {}
    for r in fixed:
        if r.role is not None:
            said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert said == {
        1: ["system:Be kind.", "user:Hi!", "assistant:Hello."],
        2: ["user:Hi!", "assistant:Well", "user:Bye.", "assistant:"],
    }
    by_id = {r.conv_id: r for r in summarised(repaired(turns)).collect()}
    assert by_id[1].audit == "KKK" and by_id[1].cost == 0
    two = by_id[2]
    assert (two.audit, two.cost, two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == ("KDDKKI", 14, 4, 1, 1, 1, 2)
    assert two.repaired_sha256 == hashlib.sha256("\n".join(said[2]).encode()).hexdigest()
    assert (by_id[3].audit, by_id[3].cost, by_id[3].gaps) == ("D", 4, 0)
    assert (by_id[None].audit, by_id[None].blank) == ("D", 1)
    assert summarised(repaired(turns.limit(0))).count() == 0
