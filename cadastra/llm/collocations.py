"""Phrases whose words occur together far more often than chance would have it.

All runs of one to five words are counted through fingerprints, and only the
frequent ones are ever written out as text:

1. Texts are stored as packs: the distinct words of some texts in one language,
   and the word numbers in order.
2. Polynomials over the prefixes of a pack give the fingerprint of any run of
   words from two of their values.  Each pack sends its distinct fingerprints
   with their counts to the task that their upper bits name, so a phrase that
   makes up much of the corpus arrives as one entry for each pack.
3. That task adds up the counts and tells each pack which of its fingerprints
   are frequent.  A run can only be frequent if the pairs of words inside it
   are, so longer runs are sent in a second turn, and few of them are.
4. For each frequent fingerprint, one pack that holds it reads the phrase from
   its text.  Fingerprints come with a checksum from other polynomials.  Where
   checksums differ, several phrases share a fingerprint; then every pack that
   holds it reads and counts the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.batches import slices
from cadastra.sources.work import save_work

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: A longer phrase with this share of a phrase's occurrences, in per cent, takes its place.
ABSORBED_AT = 100
UNDETERMINED = "und"

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = b" \t"

#: Bytes of text that make up a pack, and fingerprints that one task adds up at a time.
PACK_BYTES = 8 << 20
BUCKET_ENTRIES = 1 << 21

#: An odd factor has an inverse modulo 2 ** 64, so powers can be divided out again.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: The same for the checksums.
CHECK_FACTOR = 0xD1342543DE82EF95
CHECK_INVERSE = pow(CHECK_FACTOR, -1, 1 << 64)
#: One random number for each byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, … modulo 2 ** 64."""
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (count - 1).bit_length()))[:count]


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(codes: np.ndarray, factor: int = FACTOR) -> np.ndarray:
    """Polynomials over the prefixes of ``codes``; that of no codes comes first."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(factor, len(codes)), dtype=np.uint64)])


def run_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray, inverse: int = INVERSE) -> np.ndarray:
    """The polynomials over runs of codes, as if each run stood at the beginning."""
    return (prefixes[ends] - prefixes[starts]) * powers(inverse, len(prefixes))[starts]


def text_hashes(texts: pa.Array) -> np.ndarray:
    """A fingerprint of each text in a large binary array without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    prefixes = prefix_hashes(BYTE_CODES[data[offsets[0]:offsets[-1]]])
    offsets = offsets - offsets[0]
    return _mix(run_hashes(prefixes, offsets[:-1], offsets[1:]) + np.diff(offsets).astype(np.uint64))


def split_words(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of lower-cased text, and the number of the piece that holds each."""
    ends_piece = np.isin(data, np.frombuffer(PIECE_ENDS, np.uint8))
    inside = ~(ends_piece | np.isin(data, np.frombuffer(WORD_ENDS, np.uint8)))
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.cumsum(ends_piece, dtype=np.int64)[starts]


PACK = "lang string, n long, dictionary binary, words binary, pieces binary"
_LOWER = bytes(range(256)).lower()


def _squeeze(data: bytes) -> bytes:
    return zstandard.compress(data, 1)


def _pack(lang: str, texts: Sequence[bytes]) -> dict:
    """One pack.  A line feed stands between texts, so no phrase runs over from one to the next."""
    data = np.frombuffer(b"\n".join(texts).translate(_LOWER), np.uint8)
    words, piece = split_words(data)
    coded = words.dictionary_encode()
    numbers = coded.indices.to_numpy().astype("<i4")
    # The bits tell which words begin a piece.
    begins = np.packbits(np.diff(piece, prepend=-1) != 0)
    listed = b" ".join(coded.dictionary.to_pylist())
    return {"lang": lang, "n": len(numbers), "dictionary": _squeeze(listed),
            "words": _squeeze(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes()),
            "pieces": _squeeze(begins.tobytes())}


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            yield pa.RecordBatch.from_pylist([_pack(lang, texts)], schema=PACK_SCHEMA)
        held.clear()

    for batch in batches:
        for part in slices(batch, "text"):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist()):
                if text:
                    held.setdefault(lang, []).append(text)
                    size += len(text)
                if size >= PACK_BYTES:
                    yield from flush()
                    size = 0
    yield from flush()


PACK_SCHEMA = pa.schema([("lang", pa.string()), ("n", pa.int64()), ("dictionary", pa.binary()), ("words", pa.binary()),
                         ("pieces", pa.binary())])


class Pack:
    """A stored pack, opened: its words, and the fingerprints of their runs."""

    def __init__(self, row: dict):
        self.n = row["n"]
        listed = zstandard.decompress(row["dictionary"])
        self.dictionary = pa.array(listed.split(b" ") if self.n else [], pa.large_binary())
        planes = np.frombuffer(zstandard.decompress(row["words"]), np.uint8)
        self.words = np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel().astype(np.int64)
        begins = np.unpackbits(np.frombuffer(zstandard.decompress(row["pieces"]), np.uint8), count=self.n)
        self.piece = np.cumsum(begins, dtype=np.int64)
        self.language = text_hashes(pa.array([row["lang"].encode()], pa.large_binary()))
        codes = text_hashes(self.dictionary)[self.words] if self.n else np.zeros(0, np.uint64)
        self.prefixes = prefix_hashes(codes)
        self.check_prefixes = prefix_hashes(_mix(codes), CHECK_FACTOR)

    def runs(self, length: int) -> np.ndarray:
        """Where runs of ``length`` words within a piece begin."""
        if length > self.n:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.piece[length - 1:] == self.piece[:self.n - length + 1])

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of runs.  The last bit tells which turn sends them, so those of two turns never mix."""
        prints = _mix(run_hashes(self.prefixes, starts, starts + length) + self.language * np.uint64(2 * length + 1))
        return prints & ~np.uint64(1) | np.uint64(length > 2)

    def checksums(self, starts: np.ndarray, length: int) -> np.ndarray:
        sums = run_hashes(self.check_prefixes, starts, starts + length, CHECK_INVERSE)
        return (_mix(sums) >> np.uint64(32)).astype("<u4")

    def phrases(self, starts: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct phrases among runs of ``length`` words, their counts, and
        where in ``starts`` each comes first."""
        key = self.words[starts]
        for i in range(1, length):
            # The phrases so far are numbered, so the next key holds just two numbers.
            _, key = np.unique(key, return_inverse=True)
            key = key * len(self.dictionary) + self.words[starts + i]
        _, where, counts = np.unique(key, return_index=True, return_counts=True)
        parts = [self.dictionary.take(pa.array(self.words[starts[where] + i])) for i in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())), counts, where


def _held(known: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``prints`` are in the sorted ``known``, and where."""
    if not len(known):
        return np.zeros(len(prints), bool), np.zeros(len(prints), np.int64)
    at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
    return known[at] == prints, at


def _candidates(pack: Pack, lengths: Sequence[int], known: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fingerprints and checksums of runs that may be frequent, for each length."""
    if known is not None:
        pair = np.zeros(pack.n + MAX_WORDS, bool)
        starts = pack.runs(2)
        pair[starts[_held(known, pack.fingerprints(starts, 2))[0]]] = True
    for n in lengths:
        starts = pack.runs(n)
        for i in range(n - 1 if known is not None else 0):
            starts = starts[pair[starts + i]]
        yield pack.fingerprints(starts, n), pack.checksums(starts, n)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {c: batch.column(c)[i].as_py() for c in batch.schema.names}


def _sent(lengths: Sequence[int], buckets: int) -> Callable:
    """From packs to rows of ``bucket``, ``pack``, ``prints``, ``checks`` and ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            known = np.sort(np.frombuffer(b"".join(row["known"]), "<u8")) if "known" in row else None
            found = list(_candidates(Pack(row), lengths, known))
            prints = np.concatenate([p for p, _ in found])
            order = np.argsort(prints)
            prints, checks = prints[order], np.concatenate([c for _, c in found])[order]
            # An entry ends where the fingerprint or, if phrases share it, the checksum changes.
            first = np.ones(len(prints), bool)
            first[1:] = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
            begins = np.flatnonzero(first)
            prints, checks, counts = prints[begins], checks[begins], np.diff(begins, append=len(prints))
            bucket = ((prints >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
            spans = list(zip(cuts, [*cuts[1:], len(prints)]))
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[cuts].astype(np.int64)), pa.array(np.full(len(cuts), row["pack"], np.int64)),
                pa.array([prints[a:b].astype("<u8").tobytes() for a, b in spans], pa.binary()),
                pa.array([checks[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([_squeeze(counts[a:b].astype("<u4").tobytes()) for a, b in spans], pa.binary()),
            ], names=["bucket", "pack", "prints", "checks", "counts"])
    return run


def _frequent(min_count: int) -> Callable[[pa.Table], pa.Table]:
    """From all rows of a bucket to what each pack is told: its frequent
    fingerprints (``known``), those whose phrases it shall read (``named``), and
    their ``totals``, 0 standing for phrases that it has to count itself."""
    def run(rows: pa.Table) -> pa.Table:
        def joined(column: str, kind: str, unpack: Callable = bytes) -> np.ndarray:
            return np.frombuffer(b"".join(unpack(b) for b in rows.column(column).to_pylist()), kind)

        prints, checks, counts = joined("prints", "<u8"), joined("checks", "<u4"), joined("counts", "<u4", zstandard.decompress)
        sizes = [len(b) // 8 for b in rows.column("prints").to_pylist()]
        source = np.repeat(np.arange(rows.num_rows), sizes)
        order = np.argsort(prints, kind="stable")
        prints, checks, counts, source = prints[order], checks[order], counts[order].astype(np.int64), source[order]
        first = np.ones(len(prints), bool)
        first[1:] = prints[1:] != prints[:-1]
        begins = np.flatnonzero(first)
        held_by = np.diff(begins, append=len(prints))
        total = np.add.reduceat(counts, begins)
        shared = np.minimum.reduceat(checks, begins) != np.maximum.reduceat(checks, begins)
        # Which pack reads a phrase is left to the fingerprint, so that all get their share.
        reader = np.zeros(len(prints), bool)
        reader[begins + (prints[begins] % held_by.astype(np.uint64)).astype(np.int64)] = True
        group = np.cumsum(first) - 1
        frequent = (total >= min_count)[group]
        named = frequent & (reader | shared[group])
        told = np.where(shared, 0, total)[group]

        def by_pack(chosen: np.ndarray, values: np.ndarray) -> list[bytes]:
            at = np.flatnonzero(chosen)
            at = at[np.argsort(source[at], kind="stable")]
            cuts = np.searchsorted(source[at], np.arange(rows.num_rows + 1))
            return [values[at[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]

        return pa.table({"pack": rows.column("pack"), "known": pa.array(by_pack(frequent, prints), pa.binary()),
                         "named": pa.array(by_pack(named, prints), pa.binary()),
                         "totals": pa.array(by_pack(named, told.astype("<i8")), pa.binary())}).filter(
                             pa.array(np.bincount(source[frequent], minlength=rows.num_rows) > 0))
    return run


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From packs to the phrases that they were told to read."""
    for row in _rows(batches):
        named, totals = np.frombuffer(b"".join(row["named"]), "<u8"), np.frombuffer(b"".join(row["totals"]), "<i8")
        named, at = np.unique(named, return_index=True)
        totals, pack = totals[at], Pack(row)
        for length in range(1, MAX_WORDS + 1):
            starts = pack.runs(length)
            prints = pack.fingerprints(starts, length)
            held, at = _held(named, prints)
            starts, prints, told = starts[held], prints[held], totals[at[held]]
            once = np.unique(prints[told > 0], return_index=True)[1]
            phrases, _, where = pack.phrases(starts[told > 0][once], length)
            shared, counts, _ = pack.phrases(starts[told == 0], length)
            for texts, numbers in ((phrases, told[told > 0][once][where]), (shared, counts)):
                if len(texts):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["lang"]] * len(texts), pa.string()), texts.cast(pa.large_string()).cast(pa.string()),
                        pa.array(np.full(len(texts), length, np.int32)), pa.array(numbers.astype(np.int64))],
                        names=["lang", "phrase", "words", "occurrences"])


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to five words per language.

    Returns the phrases that occur at least ``min_count`` times (``lang``,
    ``phrase``, ``words``, ``occurrences``) and the languages (``lang``, and
    ``n``, the number of their words).  Letters A to Z are lower-cased; a null
    text is empty and a null ``lang`` is ``und``.  Phrases don't run over
    punctuation or line ends.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col("text").cast("string").alias("text"))
    packs = save_work(texts.mapInArrow(_packs, PACK).withColumn("pack", F.monotonically_increasing_id()), "packs").frame
    languages = packs.groupBy("lang").agg(F.sum("n").alias("n"))
    # Words and pairs of words make up two entries for each word at most.
    buckets = 1 + 2 * (packs.agg(F.sum("n")).first()[0] or 0) // BUCKET_ENTRIES

    def frequent(source: DataFrame, lengths: Sequence[int]) -> DataFrame:
        sent = source.mapInArrow(_sent(lengths, buckets), "bucket long, pack long, prints binary, checks binary, counts binary")
        return save_work(sent.groupBy("bucket").applyInArrow(
            _frequent(min_count), "pack long, known binary, named binary, totals binary"), "frequent").frame

    def told(found: DataFrame, *columns: str) -> DataFrame:
        return packs.join(found.groupBy("pack").agg(*[F.collect_list(c).alias(c) for c in columns]), "pack")

    short = frequent(packs, (1, 2))
    long = frequent(told(short, "known"), range(3, MAX_WORDS + 1))
    # Lists of the same rows, collected together, keep the same order.
    named = short.unionByName(long).where(F.octet_length("named") > 0)
    phrases = told(named, "named", "totals").mapInArrow(_named, "lang string, phrase string, words int, occurrences long")
    counted = phrases.groupBy("lang", "phrase", "words").agg(F.sum("occurrences").alias("occurrences"))
    return save_work(counted.where(F.col("occurrences") >= min_count), "phrases").frame, languages


def mine_collocations(docs: DataFrame, *, min_count: int = MIN_COUNT, absorbed_at: int = ABSORBED_AT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words in each language.

    A phrase with ``a`` occurrences among ``n`` words, cut into a first part with
    ``l`` occurrences and a rest with ``r``, scores ``floor(1000 * a * n / (l * r))``;
    its weakest cut counts, the earliest of equal ones.  A phrase is left out if a
    longer one around it has ``absorbed_at`` per cent of its occurrences or more.
    Ranks go by score, occurrences and then the phrase.  Languages without such
    phrases have no rows, and neither has an empty table.
    """
    phrases, languages = count_phrases(docs, min_count)
    # A phrase is never rarer than one around it, so the next longer ones decide.
    longer = phrases.where("words > 2").select("lang", "words", "occurrences", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("occurrences").alias("around"))
    left = phrases.where("words > 1").join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < absorbed_at * F.col("occurrences"), F.lit(True)))

    cuts = left.select("lang", "phrase", F.col("occurrences").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = phrases.select("lang", "phrase", "occurrences")
    cuts = (cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(languages, "lang"))
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "n", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
