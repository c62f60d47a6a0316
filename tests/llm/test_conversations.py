"""Conversation repair against a search over all short edit sequences.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from blotter.llm.conversations import (Prices, audit_repairs, cheapest_edits, conversation_digests, plan_repairs,
                                       repaired_turns)

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def exhaustive(shape: str, prices: Prices) -> tuple[int, str]:
    """The best of all repairs with at most two turns inserted at each place."""
    inserts = ["", "u", "a", "ua", "au"] if prices.insert < 5 else [""]
    options = []
    for turn in shape:
        extra = prices.truncated if turn.isupper() or turn == "=" else 0
        kept = [("K", turn.lower() if turn.isalpha() else "x", extra), ("R", "u", prices.rerole + extra), ("R", "a", prices.rerole + extra)]
        edits = [("D", "", prices.delete)] + (kept if turn != "#" else [])
        options.append([("I" * len(i) + e, i + r, c + prices.insert * len(i)) for i in inserts for e, r, c in edits])
    options.append([("I" * len(i), i, prices.insert * len(i)) for i in inserts])
    return min((sum(c for *_, c in path), "".join(e for e, *_ in path)) for path in product(*options)
               if SOUND.fullmatch("".join(r for _, r, _ in path)))


def test_cheapest_edits_equal_an_exhaustive_search():
    rng = random.Random(1)
    for length in range(6):
        for _ in range(40):
            shape = "".join(rng.choices("suaSUA-=#", k=length))
            assert cheapest_edits(shape) == exhaustive(shape, Prices())
    cheap = Prices(rerole=2, delete=2, insert=1, truncated=1)
    for length in range(4):
        for _ in range(15):
            shape = "".join(rng.choices("suaSUA-=#", k=length))
            assert cheapest_edits(shape, cheap) == exhaustive(shape, cheap)


def test_a_long_conversation_is_repaired():
    cost, audit = cheapest_edits("s" + "ua" * 1_000 + "u")
    assert (cost, len(audit)) == (2, 2_002) and audit.count("D") == 1


def test_faults_edits_and_texts(spark):
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 3, "user", "Yes!\n"), (1, 5, "assistant", "no end"),
            (2, None, None, None), (2, 4, "tool", "Result."), (2, 5, "assistant", "Done."),
            (3, 0, "user", " \t\n"), (None, 2, "user", "a."), (None, 3, "assistant", "b.")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (2, 0, 1, 1, 2, 5, "KKDRD"), 2: (0, 1, 0, 0, 2, 3, "DRK"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = repaired_turns(turns, plans)
    assert sorted((r.conv_id or 0, r.position, r.edit, r.role, r.text) for r in repaired.collect()) == [
        (0, 0, "K", "user", "a."), (0, 1, "K", "assistant", "b."), (1, 0, "K", "system", "Rules."), (1, 1, "K", "user", "Hi?"),
        (1, 2, "R", "assistant", "Yes!\n"), (2, 0, "R", "user", "Result."), (2, 1, "K", "assistant", "Done.")]
    digests = {r.conv_id: r.repaired_sha256 for r in audit_repairs(turns).collect()}
    texts = {None: "user:a.\nassistant:b.", 1: "system:Rules.\nuser:Hi?\nassistant:Yes!\n", 2: "user:Result.\nassistant:Done.", 3: ""}
    assert digests == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in texts.items()}


def test_inserted_turns_are_written(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "b."), (2, 0, "user", "x" * 300_000 + ".")], SCHEMA)
    plans = plan_repairs(turns, Prices(insert=1))
    repaired = repaired_turns(turns, plans)
    assert [(r.conv_id, r.edit, r.role, len(r.text)) for r in repaired.orderBy("conv_id", "position").collect()] == [
        (1, "I", "user", 0), (1, "K", "assistant", 2), (2, "K", "user", 300_001), (2, "I", "assistant", 0)]
    assert conversation_digests(repaired).count() == 2


def test_no_conversations(spark):
    assert audit_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
