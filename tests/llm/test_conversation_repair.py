"""Conversation repair against a search of all edits, on made-up chat turns."""

import hashlib
import itertools
import random
import re

import pytest

from payrank.llm import conversation_repair as cr

WHITE = " \t\n\x0b\f\r"


def cheapest_repair(rows):
    """(cost, audit, repaired lines) by trying every combination of edits; rows are (role, text, fault)."""
    best = None
    gaps = [""] + ["u", "a", "ua", "au"]
    for inserted in itertools.product(gaps, repeat=len(rows) + 1):
        if sum(map(len, inserted)) > 3:
            continue
        for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for _, _, f in rows]):
            initials, audit, cost, lines = "", "", 0, []
            for k, new in enumerate(inserted):
                for letter in new:
                    initials, audit, cost = initials + letter, audit + "I", cost + 3
                    lines.append(f"{cr.ROLES[letter]}:")
                if k < len(rows):
                    (role, text, fault), edit = rows[k], edits[k]
                    audit += edit[0]
                    cost += {"K": 0, "R": 3, "D": 4}[edit[0]] + 3 * (fault == "truncated" and edit != "D")
                    if edit != "D":
                        role = role if edit == "K" else cr.ROLES[edit[1]]
                        initials += role[0]
                        lines.append(f"{role}:{text}")
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, lines)
    return best


def plain_summary(turns):
    rows, seen = [], set()
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                   key=lambda r: (r[0] is not None, r))
    for _, role, text in turns:
        bare = text.rstrip(WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    faults = [f for _, _, f in rows]
    cost, audit, lines = cheapest_repair(rows)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [3, 4096])
def test_repairs_equal_the_search_of_all_edits(spark, monkeypatch, block):
    draw = random.Random(block)
    texts = ["Hi.", "Well?", "cut off", " \n", "", None, "Yes! \t", "ü."]
    chats = {k if k else None: [(draw.choice([0, 1, 2, 3, 5, None]), draw.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]),
                                 draw.choice(texts)) for _ in range(draw.randint(1, 4))] for k in range(150)}
    turns = spark.createDataFrame([(c, *t, "clash") for c, rows in chats.items() for t in rows],
                                  "conv_id long, turn int, role string, text string, number string")
    ids = spark.createDataFrame([(c,) for c in [*chats, 999, 1]], "conv_id long")
    monkeypatch.setattr(cr, "repair", lambda c, whole=cr.repair: whole(c, block))
    found = {r[0]: tuple(r)[1:] for r in cr.repair_summary(turns, ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {c: plain_summary(rows) for c, rows in chats.items()}


def test_one_conversation_over_many_blocks(spark):
    said = [("user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(5000)]
    del said[2501]  # the answer to turn 2500 is missing
    rows = [(1, k, r, t) for k, (r, t) in enumerate(said)]
    turns, facts = cr.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), block=64)
    fact = facts.first()
    assert (fact["cost"], fact["illegal"], fact["gaps"]) == (3, 1, 0)
    assert fact["audit"] == "K" * 2501 + "I" + "K" * 2498
    repaired = [(r["role"], r["text"]) for r in sorted(turns.collect(), key=lambda r: (r["block"], r["place"]))]
    assert repaired == [*said[:2501], ("assistant", ""), *said[2501:]]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cr.repair_summary(none, none).collect() == []
