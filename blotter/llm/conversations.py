"""Repair of damaged conversations at the least cost.

A sound conversation starts with at most one system turn and then alternates
between user and assistant.  Turns can be kept, given another role, deleted or
inserted, each at a price.  Which edits repair a conversation is a shortest path
over its turns.

A path's weight is one integer.  Its high digits are the cost; below them stand
the letters of the edits, one digit each in a fixed number of places, with
zeros after the last.  The smaller integer is thus the cheaper repair and, at
equal cost, the one whose letters come first in the alphabet, and the smallest
integer spells out the edits.

Texts never stay in memory: one pass over the turns in order finds the edits
from the turns' roles and faults, a second one applies them to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
#: Initials of the roles that may follow nothing, a system, a user and an assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Edits in the order of their letters; digit 0 is the end.
LETTERS = "-DIKR"
LEGAL_PAIRS = {"su", "ua", "au"}

PLAN = "conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN = "conv_id {key}, position long, edit string, role string, text string"


@dataclass(frozen=True)
class Prices:
    """What edits cost, and what a truncated turn costs that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@lru_cache(maxsize=1 << 16)
def cheapest_edits(shape: str, prices: Prices = Prices()) -> tuple[int, str]:
    """Cost and letters (K, R, D, I) of the best repair.

    ``shape`` has a character for each turn: the initial of its role, in upper
    case if it is truncated, ``-`` for any other role (``=`` if truncated) and
    ``#`` for a turn that must go.
    """
    places = 3 * len(shape) + 2  # at most two inserted turns before each turn and at the end
    top = 8 ** places

    def first(letter: str, cost: int, rest: int) -> int:
        """The weight of a path that starts with one more edit."""
        total, letters = divmod(rest, top)
        return (total + cost) * top + LETTERS.index(letter) * (top // 8) + letters // 8

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            best = {state: min(weights) for state, follows in FOLLOWS.items() if (weights := [
                *([best[state]] if state in best else []),
                *(first("I", prices.insert, best[role]) for role in follows if role in ROLES and role in best)])}
        return best

    best = with_inserts({state: 0 for state in COMPLETE})  # from here to the end, after a turn of each role
    for turn in reversed(shape):
        extra = prices.truncated if turn.isupper() or turn == "=" else 0
        before = {}
        for state, follows in FOLLOWS.items():
            options = [first("D", prices.delete, best[state])] if state in best else []
            for role in follows if turn != "#" else "":
                if role in best and role == turn.lower():
                    options.append(first("K", extra, best[role]))
                if role in best and role in ROLES:
                    options.append(first("R", prices.rerole + extra, best[role]))
            if options:
                before[state] = min(options)
        best = with_inserts(before)
    cost, letters = divmod(best[""], top)
    digits = f"{letters:0{places}o}".rstrip("0")
    return cost, digits.translate(str.maketrans("1234", LETTERS[1:]))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows of sorted batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_pieces(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded length and text."""
    piece, held = [], 0
    for row in rows:
        piece.append(row)
        held += len(row[-1] or "")
        if len(piece) == size or held >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*piece), schema)], schema=schema)
            piece, held = [], 0
    if piece:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*piece), schema)], schema=schema)


def _map_rows(rows: DataFrame, run, ddl: str) -> DataFrame:
    """Apply a generator over row tuples to every partition."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(ddl)
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _in_pieces(run(_groups(batches)), arrow), schema)


def _type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def plan_repairs(turns: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """One row per conversation: its faults, the cost of the best repair and its edits' letters (``audit``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation
    is ordered by ``turn``, nulls first, then role and text.  A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (its last character is no ``.``, ``!`` or ``?``); blank and
    duplicate turns must go.  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other.  A null role
    or text is taken as empty, and rows without ``conv_id`` as one conversation.

    A task holds a digest and a character for each turn of one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    last = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    ordered = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    rows = ordered.select("conv_id", "turn", F.substring("role", 1, 1), last,
                          F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        open_, current = False, None

        def finish() -> tuple:
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            cost, audit = cheapest_edits("".join(shape), prices)
            return current, gaps, *faults, illegal, cost, audit

        for conversation, turn, initial, last, digest in rows:
            if not open_ or conversation != current:
                if open_:
                    yield finish()
                open_, current, numbers, shape, seen = True, conversation, [], [], set()
                faults, illegal, before = [0, 0, 0], 0, None
            if turn is not None:
                numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            illegal += before is not None and before + initial not in LEGAL_PAIRS
            before = initial
            known = initial in ("s", "u", "a")
            if last == "" or digest in seen:
                faults[last != ""] += 1
                shape.append("#")
            elif last not in ".!?":
                faults[2] += 1
                shape.append(initial.upper() if known else "=")
            else:
                shape.append(initial if known else "-")
            seen.add(digest)
        if open_:
            yield finish()

    return _map_rows(rows, run, PLAN.format(key=_type(turns)))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are new: ``conv_id``, ``position`` from 0, ``edit``, ``role``, ``text``.

    ``plans`` are those of :func:`plan_repairs` for the same turns.  Each
    partition holds whole conversations in order.
    """
    both = (plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
            .union(turns.select("conv_id", F.lit(True), F.col("turn").cast("long"), F.coalesce("role", F.lit("")),
                                F.coalesce("text", F.lit("")))))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, audit, at, position, last = None, "", 0, 0, ""

        def inserted() -> Iterator[tuple]:
            nonlocal at, position, last
            while audit[at:at + 1] == "I":
                last = "a" if last == "u" else "u"
                yield current, position, "I", ROLES[last], ""
                at, position = at + 1, position + 1

        for conversation, is_turn, _, role, text in rows:
            if not is_turn:
                yield from inserted()
                current, audit, at, position, last = conversation, text, 0, 0, ""
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            last = role[:1] if edit == "K" else "a" if last == "u" else "u"
            yield conversation, position, edit, role if edit == "K" else ROLES[last], text
            position += 1
        yield from inserted()

    return _map_rows(ordered, run, TURN.format(key=_type(turns)))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for turns as :func:`repaired_turns` orders them."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, digest = None, None
        for conversation, position, role, text in rows:
            if position == 0:
                if digest:
                    yield current, digest.hexdigest()
                current, digest = conversation, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if digest:
            yield current, digest.hexdigest()

    return _map_rows(repaired.select("conv_id", "position", "role", "text"), run,
                     f"conv_id {_type(repaired)}, repaired_sha256 string")


def audit_repairs(turns: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """The plan of every conversation with the digest of the repaired one."""
    plans = materialize(plan_repairs(turns, prices), "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "_conv_id")
    return (plans.join(digests, plans["conv_id"].eqNullSafe(digests["_conv_id"]), "left").drop("_conv_id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest()))))
