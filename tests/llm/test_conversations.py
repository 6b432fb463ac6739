"""Repair of conversations against trying out all edits.  All turns are made up."""

from __future__ import annotations

import random
from functools import cache

import pytest

from bizreg.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, place string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, edits) over all targets, turn by turn and letter by letter."""
    best = None
    for pairs in range(len(turns) + 2):
        for target in {"ua" * pairs, "s" * (pairs > 0) + "ua" * pairs}:

            @cache
            def rest(i: int, j: int, target: str = target) -> tuple[float, str]:
                ways = [(0.0, "")] if (i, j) == (len(turns), len(target)) else []
                if j < len(target) and target[j] != "s":
                    cost, edits = rest(i, j + 1)
                    ways.append((cost + 3, "I" + edits))
                if i < len(turns):
                    initial, state = turns[i]
                    cost, edits = rest(i + 1, j)
                    ways.append((cost + 4, "D" + edits))
                    if j < len(target) and state != "x":
                        cost, edits = rest(i + 1, j + 1)
                        cost += 3 * (state == "t")
                        if initial == target[j]:
                            ways.append((cost, "K" + edits))
                        if target[j] != "s":
                            ways.append((cost + 3, "R" + edits))
                return min(ways, default=(float("inf"), ""))

            best = min(best or rest(0, 0), rest(0, 0))
    return best


def test_alignment_equals_trying_all_targets():
    rng = random.Random(4)
    for _ in range(1500):
        turns = [(rng.choice("ssuuuuaaaax"), rng.choice("    tx")) for _ in range(rng.randrange(9))]
        found = conversations.close(conversations.align("".join(map("".join, turns)), "-"))
        assert found == cheapest(turns), turns


def made_up_turns() -> list[tuple]:
    rng = random.Random(8)
    rows = [(None, None, "user", "No id?", "x"), (None, None, "assistant", "None.", "x"), (-5, 0, None, None, "x")]
    for conv_id in range(40):
        length = 150 if conv_id in (7, 8) else rng.randrange(1, 8)
        for turn in range(length):
            role = rng.choice(["system", "user", "assistant", None]) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Yes.", "cut off", " \t", "", None]) if rng.random() < 0.3 else f"Turn {turn} of {conv_id}!"
            rows += [(conv_id, None if rng.random() < 0.05 else turn, role, text, "x")] * (2 if rng.random() < 0.1 else 1)
    return rows


@pytest.mark.parametrize("piece_turns", [1024, 5])
def test_repairs_equal_trying_all_targets(spark, monkeypatch, piece_turns):
    rows = made_up_turns()
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece_turns)
    want = {}
    for conv_id in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == conv_id),
                      key=lambda r: tuple((v is not None, v) if v is not None else (False, 0) for v in r[1:4]))
        seen, turns, faults = set(), [], []
        for _, _, role, text, _ in mine:
            blank = not (text or "").strip()
            fault = "blank" if blank else "duplicate" if (role, text) in seen else None if text[-1] in ".!?" else "truncated"
            seen.add((role, text))
            turns.append(((role or "?")[0], {"truncated": "t", None: " "}.get(fault, "x")))
            faults.append(fault)
        if len(turns) < 60:
            cost, edits = cheapest(turns)
        else:
            cost, edits = conversations.close(conversations.align("".join(map("".join, turns)), "-"))
        want[conv_id] = (cost, edits, faults)
    got: dict = {}
    for r in conversations.repair_conversations(spark.createDataFrame(rows, TURNS).repartition(3)).orderBy("place").collect():
        got.setdefault(r["conv_id"], []).append(r)
    assert {c: (sum(r["cost"] for r in e), "".join(r["edit"] for r in e), [r["fault"] for r in e if r["edit"] != "I"])
            for c, e in got.items()} == want
    for edits in got.values():
        roles = [r["role"] for r in edits if r["edit"] != "D"]
        start = roles[:1] == ["system"]
        assert roles[start:] == ["user", "assistant"] * ((len(roles) - start) // 2)
        assert all(r["text"] == "" for r in edits if r["edit"] == "I")


def test_no_turns(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
