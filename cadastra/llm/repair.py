"""Repairing the turn structure of damaged conversations by interval parsing.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Written as a grammar in Chomsky normal form, its
symbols are spans that lead from one state of a conversation to another:

* ``span(p, r) -> span(p, q) span(q, r)``
* ``span(p, q) -> turn``, kept, given another role or deleted
* ``span(p, q) -> nothing``, closed over every run of inserted turns

Each cell of the parse holds a symbol's cheapest edits as (cost, audit), the
audit being the edits' initials; equal costs go to the smaller audit.  Cells are
combined bottom-up, shorter spans first.  A span's cells come out alike wherever
it is cut, since the states say all that the other side needs to know; so every
span is cut once, in its middle, and a conversation of n turns takes n - 1
combinations.  For the same reason a very long conversation is parsed in
pieces, one for each partition that holds part of it, and the pieces are put
together like any other spans.

Comparing audits span by span is exact: two audits of equal cost for the same
turns are never a beginning of one another, because the longer one would only
add insertions, which cost something.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cadastra.sources.work import save_work

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = range(4)
SOUND_ENDS = (START, AFTER_ASSISTANT)
#: Which role may follow in a state, by initial, and the state that it leads to.
STEPS = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
NEW_ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = ("su", "ua", "au")

BLANKS = " \t\n\x0b\x0c\r"
#: A turn's symbol in the parse: its initial, in capitals if truncated, or this one if it must go.
MUST_GO = "-"
#: Spans up to this many turns are kept by their symbols, as most conversations share them.
SHARED_SPAN = 64

Cells = tuple  # 16 entries, [4 * from + to]: (cost, audit) or None


def _combine(a: Cells, b: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    out = []
    for p in STATES:
        for r in STATES:
            ways = [(a[4 * p + q][0] + b[4 * q + r][0], a[4 * p + q][1] + b[4 * q + r][1])
                    for q in STATES if a[4 * p + q] and b[4 * q + r]]
            out.append(min(ways, default=None))
    return tuple(out)


def _closed_insertions() -> Cells:
    """The cells of an empty span: the cheapest run of inserted turns from state to state."""
    cells = [None] * 16
    for p in STATES:
        cells[5 * p] = (0, "")
    for (p, role), q in STEPS.items():
        if role in NEW_ROLES:
            cells[4 * p + q] = (COSTS[INSERT], INSERT)
    closed = tuple(cells)
    while (more := _combine(closed, closed)) != closed:
        closed = more
    return closed


INSERTIONS = _closed_insertions()


@lru_cache(maxsize=64)
def _turn(symbol: str) -> Cells:
    """The cells of one turn, with insertions on either side."""
    cells: list = [None] * 16

    def offer(p: int, q: int, edit: str, extra: int = 0) -> None:
        way = (COSTS[edit] + extra, edit)
        cells[4 * p + q] = min(way, cells[4 * p + q] or way)

    for p in STATES:
        offer(p, p, DELETE)
    if symbol != MUST_GO:
        extra = TRUNCATED_COST if symbol.isupper() else 0
        for (p, role), q in STEPS.items():
            if role == symbol.lower():
                offer(p, q, KEEP, extra)
            if role in NEW_ROLES:
                offer(p, q, REROLE, extra)
    return _combine(_combine(INSERTIONS, tuple(cells)), INSERTIONS)


@lru_cache(maxsize=1 << 14)
def _parse_shared(symbols: str) -> Cells:
    return _parse_cut(symbols)


def _parse_cut(symbols: str) -> Cells:
    if len(symbols) == 1:
        return _turn(symbols)
    middle = len(symbols) // 2
    return _combine(parse(symbols[:middle]), parse(symbols[middle:]))


def parse(symbols: str) -> Cells:
    """The cells of a span of turns, given by their symbols."""
    if not symbols:
        return INSERTIONS
    return _parse_shared(symbols) if len(symbols) <= SHARED_SPAN else _parse_cut(symbols)


def cheapest_path(pieces: Sequence[Cells]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost of a sound conversation over consecutive pieces, and for
    each piece the state it starts in and its part of the audit."""
    best: dict[int, tuple] = {START: (0, "")}
    came: list[dict[int, int]] = []
    for cells in pieces:
        step, back = {}, {}
        for r in STATES:
            ways = [(best[q][0] + cells[4 * q + r][0], best[q][1] + cells[4 * q + r][1], q)
                    for q in best if cells[4 * q + r]]
            if ways:
                cost, audit, back[r] = min(ways)
                step[r] = (cost, audit)
        best = step
        came.append(back)
    end = min((q for q in SOUND_ENDS if q in best), key=lambda q: best[q])
    cost, path, state = best[end][0], [], end
    for cells, back in zip(reversed(pieces), reversed(came)):
        start = back[state]
        path.append((start, cells[4 * start + state][1]))
        state = start
    return cost, path[::-1]


def apply_audit(symbols: str, start: int, audit: str) -> list[tuple[int | None, str | None]]:
    """What an audit makes of a span that starts in ``start``: for each turn of
    the result its number in the span, or None if inserted, and its new role,
    or None if it keeps its own."""
    out, state, turn = [], start, 0
    for edit in audit:
        if edit == KEEP:
            role = symbols[turn].lower()
        else:
            role = "a" if state == AFTER_USER else "u"
        if edit != DELETE:
            out.append((None if edit == INSERT else turn, None if edit == KEEP else NEW_ROLES[role]))
            state = STEPS[state, role]
        turn += edit != INSERT
    return out


_CELLS = ArrayType(StructType().add("cost", "long").add("audit", "string"))
_PARTS = ArrayType(StructType().add("piece", "long").add("start", "integer").add("audit", "string"))
_JOINED = StructType().add("cost", "long").add("illegal", "long").add("parts", _PARTS)
_TURNS = ArrayType(StructType().add("position", "long").add("new_role", "string"))


@F.udf(returnType=_CELLS, useArrow=True)
def _parse_piece(symbols):
    return [cell and {"cost": cell[0], "audit": cell[1]} for cell in parse(symbols)]


@F.udf(returnType=_JOINED, useArrow=True)
def _join_pieces(pieces):
    cells = [tuple(c and (c["cost"], c["audit"]) for c in p["cells"]) for p in pieces]
    cost, path = cheapest_path(cells)
    seams = sum(a["last"] + b["first"] not in LEGAL_NEIGHBOURS for a, b in zip(pieces, pieces[1:]))
    return {"cost": cost, "illegal": seams + sum(p["illegal"] for p in pieces),
            "parts": [{"piece": p["piece"], "start": s, "audit": a} for p, (s, a) in zip(pieces, path)]}


@F.udf(returnType=_TURNS, useArrow=True)
def _apply_part(symbols, positions, start, audit):
    return [{"position": None if i is None else positions[i], "new_role": role}
            for i, role in apply_audit(symbols, start, audit)]


def _text_or_space(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(" "))


@dataclass(frozen=True)
class Repair:
    """``conversations``: per conversation ``gaps``, ``blank``, ``duplicate``,
    ``truncated``, ``illegal``, ``cost`` and ``audit``.  ``turns``: the repaired
    conversations, one row per turn, with ``piece`` and ``place`` giving the
    order within a conversation and ``edit`` what became of the turn."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation's rows are taken by turn, rows without a turn first, then by
    role, text and order of arrival.  A row's first fault counts: ``blank``,
    ``duplicate`` (role and text of an earlier row) or ``truncated`` (it doesn't
    end in a full stop, exclamation or question mark).  Blank rows and
    duplicates are deleted, truncated ones cost one more if they stay.  A null
    role or text is a single space, rows without a ``conv_id`` form one
    conversation, and further columns take no part.

    Texts travel in sorted rows and are never gathered; what is gathered for a
    conversation is one symbol for each turn, in pieces no longer than a partition.
    """
    rows = save_work(turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), _text_or_space("role").alias("role"),
                                  _text_or_space("text").alias("text"))
                     .withColumn("arrival", F.monotonically_increasing_id()), "turns").frame
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(F.struct("turn", "arrival")).alias("first"))
    first = first.select(*[F.col(c).alias(f"first_{c}") for c in ("conv_id", "role", "text")], F.col("first.arrival").alias("first_arrival"))
    ends = F.rtrim(F.col("text"), F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("x"))
    seen = rows.join(first, F.col("conv_id").eqNullSafe(F.col("first_conv_id")) & (F.col("role") == F.col("first_role"))
                     & (F.col("text") == F.col("first_text")))
    fault = (F.when(ends == "", "blank").when(F.col("arrival") != F.col("first_arrival"), "duplicate")
             .when(~F.right(ends, F.lit(1)).isin(".", "!", "?"), "truncated"))
    marked = seen.select("conv_id", "turn", "role", "text", "arrival", fault.alias("fault"), initial.alias("initial"))
    order = ["conv_id", "turn", "role", "text", "arrival"]
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    ordered = save_work(marked.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "role", "text", "fault", "initial", symbol.alias("symbol"),
        F.monotonically_increasing_id().alias("position")), "ordered-turns").frame

    # The upper bits of a position tell the partition that holds the row.
    held = F.array_sort(F.collect_list(F.struct("position", "symbol", "initial")))
    pieces = ordered.groupBy("conv_id", F.shiftright("position", 33).alias("piece")).agg(held.alias("held")).select(
        "conv_id", "piece", F.col("held.position").alias("positions"), F.array_join("held.symbol", "").alias("symbols"),
        F.col("held.initial").alias("initials"))
    pairs = F.zip_with(F.slice("initials", 1, F.size("initials") - 1), F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    pieces = save_work(pieces.withColumn("illegal", F.size(F.filter(pairs, lambda p: ~p.isin(*LEGAL_NEIGHBOURS)))), "pieces").frame
    parsed = pieces.select("conv_id", F.struct("piece", _parse_piece("symbols").alias("cells"), F.col("initials")[0].alias("first"),
                                               F.element_at("initials", -1).alias("last"), "illegal").alias("p"))
    joined = save_work(parsed.groupBy("conv_id").agg(_join_pieces(F.array_sort(F.collect_list("p"))).alias("j")).select("conv_id", "j.*"), "repairs").frame

    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    numbered = ordered.groupBy("conv_id", "turn").agg(*count.values())
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    faults = numbered.groupBy(F.col("conv_id").alias("id")).agg(gaps.alias("gaps"), *[F.sum(f).alias(f) for f in count])
    report = joined.join(faults, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", *count, "illegal", "cost", F.array_join("parts.audit", "").alias("audit"))

    parts = joined.select(F.col("conv_id").alias("id"), F.inline("parts")).withColumnRenamed("piece", "part")
    edited = pieces.join(parts, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("piece") == F.col("part"))).select(
        "conv_id", "piece", F.posexplode(_apply_part("symbols", "positions", "start", "audit")).alias("place", "t"))
    edited = edited.select("conv_id", "piece", "place", "t.*")
    kept = edited.join(ordered.select("position", "role", "text"), "position", "left")
    edit = F.when(F.col("position").isNull(), "insert").when(F.col("new_role").isNull(), "keep").otherwise("rerole")
    repaired = kept.select("conv_id", "piece", "place", F.coalesce("new_role", "role").alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), edit.alias("edit"))
    return Repair(report, repaired)


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: the digest of a conversation's
    ``role:text`` lines, which are read in order and never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        done: tuple[list, list] = ([], [])

        def finish():
            if digest is not None:
                done[0].append(current)
                done[1].append(digest.hexdigest())

        for batch in batches:
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv != current:
                    finish()
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(done[0], ids), pa.array(done[1], pa.string())], names=names)
            done = ([], [])
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(done[0], ids), pa.array(done[1], pa.string())], names=names)

    names, ids = ["conv_id", "repaired_sha256"], pa.int64()
    lines = (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
             .select(F.col("conv_id").cast("bigint").alias("conv_id"), F.concat("role", F.lit(":"), "text").alias("line")))
    return lines.mapInArrow(run, "conv_id bigint, repaired_sha256 string")


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of each conversation in ``conversations`` (a column
    ``conv_id``), with the digest of its repaired turns.  One without rows has
    zeros, an empty audit and the digest of an empty text."""
    repair = repair_conversations(turns)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = repair.conversations.withColumnRenamed("conv_id", "id")
    digests = digest_turns(repair.turns).withColumnRenamed("conv_id", "digest_id")
    out = (conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
           .join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left")
           .join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left"))
    return out.select("conv_id", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in numbers],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
