"""Byte-pair encoding that computes shared word beginnings once.

The words of a batch form a trie.  For each of its nodes one state is enough:
the last token of the encoding of that beginning.  It is the one vocabulary
entry that ends there and forms a stable pair with the last token of the
encoding before it, so a node's state follows from its ancestors' states, and a
word's whole encoding is read back from the states on its path.  The trie is
walked depth-first by going through the sorted words and keeping the states of
the current path; words that share a beginning reuse them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from cadastra.llm.batches import with_text_columns

#: Entries a worker keeps for words it has met; beyond it, it forgets those it met longest ago.
CACHED_WORDS = 200_000
#: Pairs of neighbouring tokens that a worker remembers before it starts anew.
CACHED_PAIRS = 250_000
#: Texts whose characters keep their case pair, composition and class in every
#: Unicode version: ASCII but for most control characters, and Latin letters and signs to U+017E.
PLAIN = re.compile(r"[\t-\r -~\xa0-\xff\u0100-\u012f\u0131\u0134-\u0148\u014a-\u017e\u2010-\u2027]*")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself if printable in Latin-1, else the next one from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Recent(dict):
    """A dictionary of up to about ``size`` entries that drops old ones in bulk."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.old = size, {}

    def make_room(self) -> None:
        if len(self) > self.size // 2:
            self.old.clear()
            self.old.update(self)
            self.clear()

    def lacking(self, keys: Iterable) -> list:
        """Make room, bring back what was kept of ``keys``, and return the rest."""
        self.make_room()
        missing = []
        for k in keys:
            if k not in self:
                if k in self.old:
                    self[k] = self.old[k]
                else:
                    missing.append(k)
        return missing


class TrieEncoder:
    """Encodes words with a byte-level BPE vocabulary whose words end in a suffix.

    ``path`` is a tokenizer file in the JSON format of the tokenizers library.
    Its normaliser and pre-tokeniser split texts into words; the merges are
    applied here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.library = Tokenizer.from_file(path)
        self.end = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.longest = max(map(len, self.vocab))
        self.symbols = byte_symbols()
        self.table = {b: s for b, s in enumerate(self.symbols)}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.stable: dict[tuple[str, str], bool] = {}
        self.known = Recent(CACHED_WORDS)

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a few symbols, lowest rank first, leftmost first."""
        symbols = list(symbols)
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end):
            inner = token[: -len(self.end)]
            return [*inner[:-1], inner[-1:] + self.end]
        return list(token)

    def _is_stable(self, before: str, token: str) -> bool:
        """Whether merging the two tokens' symbols gives just these two tokens
        (just ``token``, if ``before`` is empty)."""
        want = [before, token] if before else [token]
        return self.merge(self._symbols(before) + self._symbols(token)) == want

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word, given in byte symbols."""
        vocab, stable, longest = self.vocab, self.stable, self.longest
        if len(stable) > CACHED_PAIRS:
            stable.clear()
        found: dict[str, list[int]] = {}
        path, last = "", [""]  # last[i]: last token of the encoding of path[:i]
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(path), size) - 1
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, size + 1):
                beginning = word[:end] if end < size else word + self.end
                for start in range(max(0, end - longest), end):
                    token = beginning[start:]
                    if token in vocab:
                        pair = (last[start], token)
                        fits = stable.get(pair)
                        if fits is None:
                            fits = stable[pair] = self._is_stable(*pair)
                        if fits:
                            break
                else:
                    raise ValueError(f"the vocabulary cannot encode {beginning!r}")
                last.append(token)
            path, tokens, at = word, [], size
            token = last.pop()  # the one with the suffix belongs to this word alone
            at -= len(token) - len(self.end)
            tokens.append(vocab[token])
            while at:
                token = last[at]
                tokens.append(vocab[token])
                at -= len(token)
            found[word] = tokens[::-1]
        return found

    def _words(self, text: str) -> list[str]:
        """The words and special tokens of a text.  Words are normalised text
        for plain texts and byte symbols after a NUL for others."""
        out: list[str] = []
        for part in self.split_special.split(text) if self.split_special and "<|" in text else [text]:
            if part in self.special:
                out.append(part)
            elif PLAIN.fullmatch(part):
                out += self.pattern.findall(part.lower())
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                out += ["\0" + p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return out

    def _in_symbols(self, word: str) -> str:
        return word[1:] if word[0] == "\0" else word.encode().decode("latin-1").translate(self.table)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(t) for t in texts]
        new = {w: self._in_symbols(w) for w in self.known.lacking({w for s in split for w in s})
               if w not in self.special}
        ids = self.encode_words(set(new.values()))
        self.known.update({w: np.array(ids[p], dtype="<u4").tobytes() for w, p in new.items()})
        self.known.update({t: i.to_bytes(4, "little") for t, i in self.special.items()})
        return [b"".join(map(self.known.__getitem__, s)) for s in split]

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included: the vocabulary's
        entries separated by spaces, as the library gives without a decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@cache
def trie_encoder(path: str) -> TrieEncoder:
    """One encoder per worker process, so that tasks share its words."""
    return TrieEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, *, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text as little-endian unsigned
    32-bit integers.  Null and empty texts have none."""
    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(trie_encoder(tokenizer).encode([t or "" for t in texts.to_pylist()]), pa.binary())]

    return with_text_columns(docs, StructType([StructField("ids", BinaryType())]), make, text=text, keep=keep)


def encode_and_decode(docs: DataFrame, tokenizer: str, *, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``ids`` as ``encode_texts`` does, and ``decoded``, the text that they stand for."""
    def make(texts: pa.Array) -> list[pa.Array]:
        encoder = trie_encoder(tokenizer)
        ids = encoder.encode([t or "" for t in texts.to_pylist()])
        return [pa.array(ids, pa.binary()), pa.array([encoder.decode(i) for i in ids], pa.string())]

    schema = StructType([StructField("ids", BinaryType()), StructField("decoded", StringType())])
    return with_text_columns(docs, schema, make, text=text, keep=keep)


def digest_encodings(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Length and digests of each document's encoding and of the text decoded
    from it: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer, keep=["doc_id"]).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
