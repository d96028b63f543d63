"""Token files: documents' token ids in wavelet matrices, one per shard.

A wavelet matrix (Claude and Navarro, "The Wavelet Matrix", 2012) stores a
sequence of integers as one plane of bits per binary digit, most significant
first.  After each plane the sequence is reordered: numbers with a 0 there come
first.  With counts of the ones at regular distances, a file answers which
token stands at a place, how often a token occurs in a range, and where its
k-th occurrence is, without being decoded.

Token files are a Parquet table with one row per shard: whole documents in
ascending order of their ids, about ``SHARD_TOKENS`` tokens together.  A small
table beside it tells how many tokens come before each shard.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.batches import slices
from cadastra.llm.bpe import PLAIN, Recent, byte_symbols
from cadastra.sources.work import work_folder

SHARD_TOKENS = 1 << 22
CACHED_PIECES = 400_000
END_ID = 2
RANK_STEP = 512

def _latin(kind: str) -> str:
    """The characters of ``PLAIN`` texts that are of a Unicode kind."""
    return "".join(c for c in map(chr, range(0x180)) if regex.match(rf"\p{{{kind}}}", c))


#: How a byte-level vocabulary of this kind splits a ``PLAIN`` text before merging.
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^\\s{0}{1}]+|\\s+(?!\\S)|\\s+".format(_latin("L"), _latin("N")))
SHARD_SCHEMA = ("part int, shard int, n_tokens bigint, ids array<bigint>, ends array<bigint>, "
                "planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """A sequence of integers below ``2 ** len(planes)``.

    ``planes`` holds the packed bits of each binary digit, ``ones`` the number
    of ones before every ``RANK_STEP``-th bit.
    """

    def __init__(self, size: int, planes: Sequence[bytes], ones: Sequence[bytes]):
        self.size = size
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, dtype="<u4") for o in ones]
        self.zeros = [size - self._rank(k, size) for k in range(len(planes))]

    @classmethod
    def build(cls, values: np.ndarray, digits: int) -> WaveletMatrix:
        planes, ones = [], []
        values = values.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in reversed(range(digits)):
            bits = (values >> digit & 1).astype(bool)
            packed = np.packbits(bits)
            steps = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), RANK_STEP // 8), dtype=np.uint32) \
                if len(packed) else np.zeros(0, np.uint32)
            planes.append(packed.tobytes())
            ones.append(np.concatenate(([0], np.cumsum(steps))).astype("<u4").tobytes())
            values = np.concatenate((values.compress(~bits), values.compress(bits)))
        return cls(len(values), planes, ones)

    def _rank(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        step = end // RANK_STEP
        rest = self.planes[level][step * RANK_STEP // 8:(end + 7) // 8]
        return int(self.ones[level][step]) + int(np.unpackbits(rest)[:end - step * RANK_STEP].sum())

    def _select(self, level: int, bit: int, k: int) -> int:
        """The place of the k-th 0 or 1 of a plane, counted from 0."""
        counts = self.ones[level].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * RANK_STEP - counts
        step = int(np.searchsorted(counts[:-1], k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][step * RANK_STEP // 8:(step + 1) * RANK_STEP // 8])
        return step * RANK_STEP + int(np.flatnonzero(bits == bit)[k - counts[step]])

    def _digits(self, value: int) -> Iterator[tuple[int, int]]:
        return ((k, value >> len(self.planes) - 1 - k & 1) for k in range(len(self.planes)))

    def access(self, i: int) -> int:
        """The number at place ``i``."""
        value = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k][i >> 3]) >> (7 - (i & 7)) & 1
            before = self._rank(k, i)
            i = self.zeros[k] + before if bit else i - before
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for k, bit in self._digits(value):
            a, b = self._rank(k, start), self._rank(k, end)
            start, end = (self.zeros[k] + a, self.zeros[k] + b) if bit else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a number occurs in places ``start`` to ``end``."""
        if value >> len(self.planes):
            return 0
        a, b = self._range(value, start, self.size if end is None else end)
        return b - a

    def locate(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of a number, counted from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"{value} has no occurrence {k}")
        i = self._range(value, 0, 0)[0] + k
        for level, bit in reversed(list(self._digits(value))):
            i = self._select(level, bit, i - self.zeros[level] if bit else i)
        return i

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, dtype=kind)
        for k in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[k], count=self.size).astype(bool)
            before, values = values, np.empty_like(values)
            values[~bits] = before[:self.zeros[k]]
            values[bits] = before[self.zeros[k]:] | kind(1 << len(self.planes) - 1 - k)
        return values.astype("<u4")


class Pieces(Recent):
    """Token ids of pieces, found with the merge model when first asked for."""

    def __init__(self, size: int, model):
        super().__init__(size)
        self.tokenize, self.symbols = model.tokenize, dict(enumerate(byte_symbols()))

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece)
        if ids is None:
            symbols = piece.encode().decode("latin-1").translate(self.symbols)
            ids = array("I", [t.id for t in self.tokenize(symbols)]).tobytes()
        self[piece] = ids
        return ids


class LibraryEncoder:
    """Whole-text encoding with the tokenizers library that encodes a repeated
    word once.

    Merges never cross the pieces into which the vocabulary's pattern splits a
    text, so each distinct piece goes to the library's merge model by itself.
    Texts with special tokens or with characters outside ``PLAIN`` go to the
    library as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.known = Pieces(CACHED_PIECES, self.library.model)

    def _text(self, text: str) -> bytes:
        if "<|" not in text and PLAIN.fullmatch(text):
            return b"".join(map(self.known.__getitem__, PIECES.findall(text)))
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        self.known.make_room()
        return [self._text(t) for t in texts]


@cache
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder per worker process, so that tasks share its words."""
    return LibraryEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, id_column: str = "doc_id", text: str = "text",
                      end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text, append ``end_id`` to each document, and replace
    ``path`` with token files in ascending order of the integer ids.

    A null text is empty.  Null ids come first; equal ids follow each other in
    the order of their texts.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        digits = max(encoder.library.get_vocab_size() - 1, end_id).bit_length()
        end = end_id.to_bytes(4, "little")
        part, shard, held, ids, tokens = TaskContext.get().partitionId(), 0, 0, [], []

        def row() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(tokens), dtype="<u4")
            wavelet = WaveletMatrix.build(values, digits)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(values)], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())),
                pa.array([np.cumsum([len(t) // 4 for t in tokens])], pa.list_(pa.int64())),
                pa.array([[p.tobytes() for p in wavelet.planes]], pa.list_(pa.binary())),
                pa.array([[o.tobytes() for o in wavelet.ones]], pa.list_(pa.binary()))],
                names=["part", "shard", "n_tokens", "ids", "ends", "planes", "ones"])

        for batch in batches:
            for rows in slices(batch, "text"):
                found = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                for doc_id, own in zip(rows.column("id").to_pylist(), found, strict=True):
                    ids.append(doc_id)
                    tokens.append(own + end)
                    held += len(own) // 4 + 1
                    if held >= shard_tokens:
                        yield row()
                        shard, held, ids, tokens = shard + 1, 0, [], []
        if ids:
            yield row()

    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(build, SHARD_SCHEMA).write.mode("overwrite").parquet(f"{path}/shards"))
    # Tokens before each shard: those of earlier parts, and of earlier shards in its own part.
    shards = docs.sparkSession.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    inside = Window.partitionBy("part").orderBy("shard")
    (shards.select("part", "shard", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("inside"))
     .join(parts, "part").select("part", "shard", (F.col("inside") + F.col("earlier")).alias("before"))
     .write.mode("overwrite").parquet(f"{path}/starts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files at ``path``: ``doc_id``, ``start`` (the
    number of tokens in all documents before it), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers, the end id included."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                size, planes, ones = (row.column(c)[0].as_py() for c in ("n_tokens", "planes", "ones"))
                data = WaveletMatrix(size, planes, ones).decode().tobytes()
                ends = np.array(row.column("ends")[0].as_py())
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(ends), row.column("part")[0].as_py(), dtype=np.int32)),
                    "shard": pa.array(np.full(len(ends), row.column("shard")[0].as_py(), dtype=np.int32)),
                    "doc_id": row.column("ids")[0].values, "start": starts, "n_tokens": ends - starts,
                    "ids": pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())})

    rows = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards").mapInArrow(
        decode, "part int, shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    before = spark.read.schema("part int, shard int, before bigint").parquet(f"{path}/starts")
    return rows.join(before, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def check_token_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each
    one's place and checksum: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    path = work_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
