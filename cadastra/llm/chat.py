"""Formatting conversations for training, with shared beginnings written once.

Conversations that begin with the same turns form a prefix tree.  A pack is one
training sequence that holds a tree, or part of one: its turns in depth-first
order, each written once.  Every turn has a position, which counts from the
start of its conversation, and the stretches of the pack that it may attend to:
its ancestors and itself.  A conversation reads as if it stood alone.

Sorting conversations by the hashes of their turns brings shared beginnings
together in depth-first order, so each task builds packs from a run of sorted
conversations and keeps only the turns of the current path.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.sources.work import save_work

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: Strings that chat templates and tokenizers give a meaning: this template's marks all begin with the first.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Longest pack in characters, unless a single conversation is longer.
PACK_CHARS = 1 << 20

_escape = re.compile("|".join([r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)]))
_unescape = re.compile(r"([\\<\[])\\")

PACKS = ("text string, turns array<struct<start:int,text_start:int,end:int,position:int,learned:boolean,"
         "attends:array<struct<start:int,end:int>>>>, "
         "conversations array<struct<key:binary,last_turn:int>>")


def escape(text: str) -> str:
    """Break up control strings: a backslash after their first character, and
    after every backslash."""
    return _escape.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _unescape.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A formatted turn and the place at which its text begins."""
    head = f"{TURN}{escape(role)}{TEXT}"
    return f"{head}{escape(text)}{END}", len(head)


def gather(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """One row per conversation: its id and its ``turns`` in order.

    Turns with equal numbers follow in the order of role and text; turns
    without a number come last.  Null roles and texts are empty.  Rows without
    a conversation id make one conversation.
    """
    filled = F.struct(F.col(turn).isNull().alias("unnumbered"), F.col(turn).alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                                                   for c, n in ((role, "role"), (text, "text"))])
    ordered = F.array_sort(F.collect_list(filled))
    return turns.groupBy(conversation).agg(ordered.alias("turns")).select(
        conversation, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def add_keys(conversations: DataFrame) -> DataFrame:
    """Add ``key``, equal for equal turns only, and ``path``, by which
    conversations sort in depth-first order of their common prefix tree."""
    names = conversations.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, paths = [], []
            for turns in batch.column("turns").to_pylist():
                each = [f"{len(t['role'])}:{t['role']}{t['text']}".encode() for t in turns]
                digests = [blake2b(t, digest_size=32).digest() for t in each]
                keys.append(sha256(b"".join(digests)).digest())
                paths.append(b"".join([d[:8] for d in digests]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary()), pa.array(paths, pa.binary())],
                                             names=[*names, "key", "path"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in conversations.schema)
    return conversations.mapInArrow(run, f"{schema}, key binary, path binary")


@dataclass
class _Placed:
    """A turn on the current path: where its text stands and what it attends to."""

    role: str
    text: str
    index: int
    next_position: int
    attends: list[tuple[int, int]]


class Pack:
    """A training sequence under construction."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.size = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[_Placed] = []

    def add(self, key: bytes, turns: list[dict]) -> None:
        shared = 0
        while (shared < min(len(self.path), len(turns)) and self.path[shared].role == turns[shared]["role"]
               and self.path[shared].text == turns[shared]["text"]):
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            text, head = format_turn(turn["role"], turn["text"])
            before = self.path[-1] if self.path else None
            position = before.next_position if before else 0
            start, end = self.size, self.size + len(text)
            attends = list(before.attends) if before else []
            if attends and attends[-1][1] == start:  # continues its parent's stretch
                attends[-1] = (attends[-1][0], end)
            else:
                attends.append((start, end))
            self.path.append(_Placed(turn["role"], turn["text"], len(self.turns), position + len(text), attends))
            self.turns.append({"start": start, "text_start": start + head, "end": end, "position": position,
                               "learned": turn["role"] == LEARNED_ROLE,
                               "attends": [{"start": a, "end": b} for a, b in attends]})
            self.parts.append(text)
            self.size = end
        self.conversations.append({"key": key, "last_turn": self.path[-1].index if self.path else -1})

    def row(self) -> dict:
        return {"text": "".join(self.parts), "turns": self.turns, "conversations": self.conversations}


def pack_conversations(distinct: DataFrame, max_chars: int = PACK_CHARS) -> DataFrame:
    """Format distinct conversations (``key``, ``path``, ``turns``) into packs.

    A turn that several conversations of a pack begin with is written once.  A
    pack ends when it reaches ``max_chars`` or its task's run of conversations
    ends; the next one repeats the turns that lead to its first conversation.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(PACKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = Pack()
        for batch in batches:
            for key, turns in zip(batch.column("key").to_pylist(), batch.column("turns").to_pylist(), strict=True):
                if pack.size >= max_chars:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema=schema)
                    pack = Pack()
                pack.add(key, turns)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema=schema)

    return (distinct.select("key", "path", "turns").repartitionByRange("path").sortWithinPartitions("path")
            .select("key", "turns").mapInArrow(run, PACKS))


def read_conversation(text: str, turns: list[dict], last_turn: int) -> tuple[str, str, list[tuple[str, str]]]:
    """One conversation of a pack: its formatted text, the escaped text under
    the loss mask, and its roles and texts as they were.

    What it holds is what its last turn attends to.
    """
    if last_turn < 0:
        return "", "", []
    seen = turns[last_turn]["attends"]
    place = [bisect_left(turns, x, key=itemgetter("start")) for a in seen for x in (a["start"], a["end"])]
    own = [t for a, b in zip(place[::2], place[1::2], strict=True) for t in turns[a:b]]
    whole = "".join([text[a["start"]:a["end"]] for a in seen])
    learned = "".join([unescape(text[t["text_start"]:t["end"] - len(END)]) for t in own if t["learned"]])
    parts = [text[t["start"] + len(TURN):t["end"] - len(END)].split(TEXT, 1) for t in own]
    return whole, learned, [(unescape(r), unescape(t)) for r, t in parts]


def digest_packs(packs: DataFrame) -> DataFrame:
    """Read every conversation back from its pack: ``key``, ``n_turns``,
    ``turns_sha256``, ``loss_chars``, ``loss_sha256``, ``formatted_chars``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pack, rows = batch.slice(i, 1).to_pylist()[0], []
                for c in pack["conversations"]:
                    whole, learned, turns = read_conversation(pack["text"], pack["turns"], c["last_turn"])
                    rows.append({
                        "key": c["key"], "n_turns": len(turns),
                        "turns_sha256": sha256("".join([f"{r}\n{t}\n" for r, t in turns]).encode()).hexdigest(),
                        "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                        "formatted_chars": len(whole)})
                yield pa.RecordBatch.from_pylist(rows)

    return packs.mapInArrow(run, "key binary, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                 "loss_sha256 string, formatted_chars bigint")


def format_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Format all conversations of a table of turns (``conv_id``, ``turn``,
    ``role``, ``text``).

    Returns the packs and ``conv_id`` with ``key``, which finds a conversation
    in the packs.  Conversations with the same turns share one place there, so
    copies cost no text.
    """
    keyed = save_work(add_keys(gather(turns)), "conversations").frame
    return pack_conversations(keyed.dropDuplicates(["key"])), keyed.select("conv_id", "key")


def check_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its packed form."""
    packs, members = format_conversations(turns)
    # Written, so that copies of one conversation can be split over several tasks in the join.
    digests = save_work(digest_packs(packs), "conversation-digests").frame
    return members.join(digests, "key").drop("key")
