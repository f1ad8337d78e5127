"""Repair the structure of conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns may be kept, given another role, deleted, or inserted without text. The repair grammar is
in Chomsky normal form: one symbol for every way to lead from one place in that pattern to another, each
made of two neighbouring ones or of a single turn. Spans of turns are parsed bottom-up by length;
a cell holds the cheapest edits for each symbol, the first in ASCII order among equals.

Conversations are parsed in pieces of a few turns, in order. Of what has been read only the edits that are
still undecided stay in memory, so a very long conversation needs no more than a short one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = 16
CHANGE, REMOVE = 3, 4
BLANKS = " \t\n\x0b\f\r"
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
#: Places in the pattern: before the first turn, after the system turn, after a user's, after an assistant's.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
PLACES = range(4)
#: Which turn leads from one place to the next.
STEPS = {(BEGIN, "s"): SYSTEM, **{(p, "u"): USER for p in (BEGIN, SYSTEM, ASSISTANT)}, (USER, "a"): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell, into: Cell) -> Cell:
    """Add to ``into`` what neighbouring symbols of two spans make."""
    for (a, b), (cost, edits) in left.items():
        for (c, d), (more, after) in right.items():
            if b == c:
                found = (cost + more, edits + after)
                if (a, d) not in into or found < into[a, d]:
                    into[a, d] = found
    return into


def _inserted() -> Cell:
    """The cheapest insertions that lead from one place to another."""
    one = {(a, b): (CHANGE, "I") for (a, role), b in STEPS.items() if role != "s"}
    none = {(p, p): (0, "") for p in PLACES}
    closed = none | one
    while (more := _joined(closed, none | one, dict(closed))) != closed:
        closed = more
    return closed


INSERTED = _inserted()


@lru_cache(1 << 12)
def _turn(code: str) -> Cell:
    """The cell of one turn. Its code is the role's initial, in upper case if the text is cut off, or ``-``
    if the turn must go."""
    found = {(p, p): (REMOVE, "D") for p in PLACES}
    if code != "-":
        cut = CHANGE if code.isupper() else 0
        for (a, role), b in STEPS.items():
            ways = [(cut, "K")] if role == code.lower() else []
            ways += [(CHANGE + cut, "R")] if role != "s" else []
            for way in ways:
                found[a, b] = min(found.get((a, b), way), way)
    return _joined(_joined(INSERTED, found, {}), INSERTED, {})


@lru_cache(1 << 14)
def parsed(codes: str) -> Cell:
    """The cell that covers all the turns in ``codes``, one character for each."""
    cells: dict[str, Cell] = {c: _turn(c) for c in codes}
    for length in range(2, len(codes) + 1):
        for at in range(len(codes) - length + 1):
            span = codes[at : at + length]
            if span not in cells:
                cell: Cell = {}
                for cut in range(1, length):
                    _joined(cells[span[:cut]], cells[span[cut:]], cell)
                cells[span] = cell
    return cells[codes]


#: What it costs at most to go on from one place as if from another.
_AS_IF = {(p, q): INSERTED[p, q][0] for p in PLACES for q in PLACES if (p, q) in INSERTED}
_AS_IF |= {(ASSISTANT, SYSTEM): 0, (BEGIN, SYSTEM): 0, (BEGIN, ASSISTANT): 0, (USER, SYSTEM): CHANGE}
# A system turn that could have been kept at the beginning is deleted instead.
_AS_IF |= {(ASSISTANT, BEGIN): REMOVE, (USER, BEGIN): CHANGE + REMOVE}


def decided(codes: Iterator[str]) -> Iterator[str]:
    """The edits of one conversation, given its codes in pieces; each part as soon as it is certain."""
    open_edits: dict[int, tuple[int, str]] = {BEGIN: (0, "")}
    for piece in codes:
        reached: dict[int, tuple[int, str]] = {}
        for (a, b), (more, after) in parsed(piece).items():
            if a in open_edits:
                found = (open_edits[a][0] + more, open_edits[a][1] + after)
                reached[b] = min(reached.get(b, found), found)
        open_edits = {
            q: one for q, one in reached.items()
            if not any(other[0] + _AS_IF.get((p, q), one[0]) < one[0] for p, other in reached.items() if p != q)
        }
        least = min(cost for cost, _ in open_edits.values())
        certain = commonprefix([edits for _, edits in open_edits.values()])
        open_edits = {q: (cost - least, edits[len(certain) :]) for q, (cost, edits) in open_edits.items()}
        if certain:
            yield certain
    # Insertions may still complete the last pair.
    ends = [(open_edits[p][0] + INSERTED[p, e][0], open_edits[p][1] + INSERTED[p, e][1])
            for p in open_edits for e in (BEGIN, ASSISTANT) if (p, e) in INSERTED]
    yield min(ends)[1]


def edited(rows: Iterator[dict]) -> Iterator[dict]:
    """The turns of one conversation after repair, deleted ones included, from its turns in order."""
    waiting: list[dict] = []

    def codes() -> Iterator[str]:
        while True:
            piece = [r for _, r in zip(range(PIECE), rows, strict=False)]
            if not piece:
                return
            waiting.extend(piece)
            yield "".join(r["code"] for r in piece)

    place, number = BEGIN, 0
    for part in decided(codes()):
        used = 0
        for edit in part:
            row = {"turn": None, "given_role": None, "fault": None, "text": ""}
            if edit != "I":
                row, used = waiting[used], used + 1
            cost = {"K": 0, "D": REMOVE}.get(edit, CHANGE) + (CHANGE if row["fault"] == "truncated" and edit != "D" else 0)
            role, text = None, None
            if edit != "D":
                kept = edit == "K" and row["given_role"][:1]
                place = STEPS[place, kept or ("a" if place == USER else "u")]
                role, text = row["given_role"] if kept else ROLES[place], row["text"]
            number += 1
            yield {"place": number, "edit": EDITS[edit], "cost": cost, "fault": row["fault"], "turn": row["turn"],
                   "given_role": row["given_role"], "role": role, "text": text}
        del waiting[:used]


def _rows(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[dict]:
    return (row for b in batches for at in range(0, len(b), size) for row in b.slice(at, size).to_pylist())


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 4096, most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += len(row.get("text") or "")
        if len(held) == size or length > most_bytes:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, length = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _repairer(key: pa.DataType):
    schema = pa.schema([("conv_id", key), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("fault", pa.string()),
                        ("turn", pa.int64()), ("given_role", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), lambda r: r["conv_id"])
        yield from _batches(({"conv_id": k} | row for k, rows in conversations for row in edited(rows)), schema)

    return run


def repaired(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row for each turn, deleted and inserted ones included, in order: ``conv_id``, ``place``
    (from 1), ``edit`` (keep, rerole, delete, insert), its ``cost``, the turn's first ``fault``
    (blank, duplicate of an earlier turn, truncated: no stop at the end), ``turn`` and ``given_role`` as they
    were, then ``role`` and ``text`` as repaired, null where deleted. Rows of one conversation are
    neighbours in one partition, so :func:`summarised` needs no further shuffle.

    Turns are taken by number, nulls first, then by role and text. A null role or text counts
    as one space, a null ``conv_id`` is a conversation like any other, repeated rows are duplicates, an empty
    table gives an empty one, and other columns are left out. A conversation stays in one task, which reads
    it as a stream.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("given_role"), text.alias("text"))
    said = Window.partitionBy("conv_id", "given_role", "text").orderBy(F.col("turn").asc_nulls_first())
    # The one shuffle; sorting by text and then by turn happens within it.
    rows = rows.repartition("conv_id").withColumn("_times", F.row_number().over(said))
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("_times") > 1, "duplicate").when(~last.isin(*".!?"), "truncated")
    initial = F.substring("given_role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = rows.withColumn("fault", fault).withColumn("code", code)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("given_role"), F.col("text"), F.col("_times")]
    key = turns.schema["conv_id"].dataType.simpleString()
    result = f"conv_id {key}, place long, edit string, cost long, fault string, turn long, given_role string, role string, text string"
    arrow_key = pa.string() if key == "string" else pa.int32() if key == "int" else pa.int64()
    return rows.sortWithinPartitions(*order).drop("_times").mapInArrow(_repairer(arrow_key), result)


def summary(rows: Iterator[dict]) -> dict:
    """Counts, cost, edits and digest of one repaired conversation."""
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
    digest, edits, before, turns, first, last, named = hashlib.sha256(), [], None, 0, None, None, False
    for r in rows:
        edits.append(r["edit"][0].upper())
        found["cost"] += r["cost"]
        if r["fault"]:
            found[r["fault"]] += 1
        if r["given_role"] is not None:
            initial = r["given_role"][:1]
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        if r["turn"] is not None:
            turns += r["turn"] != last
            first, last = r["turn"] if first is None else first, r["turn"]
        if r["role"] is not None:
            digest.update(("\n" * named + f"{r['role']}:{r['text']}").encode())
            named = True
    gaps = last - first + 1 - turns if turns else 0
    return {"gaps": gaps, **found, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}


def _summariser(key: pa.DataType):
    schema = pa.schema([("conv_id", key), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), lambda r: r["conv_id"])
        yield from _batches(({"conv_id": k} | summary(rows) for k, rows in conversations), schema)

    return run


def summarised(repairs: DataFrame) -> DataFrame:
    """One row for each conversation, directly from what :func:`repaired` returns, in its order.

    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (first faults), ``illegal``
    (neighbouring roles that may not follow each other), ``cost``, ``audit`` (the edits' initials) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines). No turns give no rows.
    """
    key = repairs.schema["conv_id"].dataType.simpleString()
    arrow_key = pa.string() if key == "string" else pa.int32() if key == "int" else pa.int64()
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return repairs.mapInArrow(_summariser(arrow_key), f"conv_id {key}, {counts}, audit string, repaired_sha256 string")
