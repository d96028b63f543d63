"""Quality rules run as a short-circuit cascade.

Every document is measured (words, symbols, repeated lines and passages).
The rules then run one after another, each only on the documents that all
earlier ones let through.  Their order comes from a sample: the rule that
rejects most documents per second of work runs first.  A document is kept if
no rule rejects it, so the order decides the cost and never the result.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cadastra.llm.batches import with_text_columns

WINDOW = 8
SYMBOLS = re.compile(r"[#*$%&|<>]")
#: A letter or mark of a script that puts no spaces between words.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _dense(codes: np.ndarray) -> np.ndarray:
    """Equal codes to equal small integers from 0."""
    return pd.factorize(codes)[0].astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words ``[^\\x20\\x09-\\x0D]+`` of the texts in order, and for each
    word the index of its text."""
    parts = pc.ascii_split_whitespace(texts)
    owner, words = pc.list_parent_indices(parts), pc.list_flatten(parts)
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)


def repeated_words(words: pa.Array, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, how many words lie in a run of ``WINDOW`` words that occurs
    there more than once, the first occurrence included.

    Runs are compared exactly: runs of 2, 4 and 8 words are numbered in turn
    from the numbers of their halves.
    """
    if len(words) < WINDOW:
        return np.zeros(n_texts, dtype=np.int64)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    runs = _dense(codes * n_texts + owner)
    for half in (1, 2, 4):
        runs = _dense(runs[:-half] * (int(runs.max()) + 1) + runs[half:])
    inside = owner[: len(runs)] == owner[WINDOW - 1:]
    repeated = inside & (np.bincount(runs[inside], minlength=int(runs.max()) + 1)[runs] > 1)
    at = np.flatnonzero(repeated)
    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW, minlength=len(words) + 1)
    return np.bincount(owner[np.cumsum(change[:-1]) > 0], minlength=n_texts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, how many lines with a word equal an earlier line."""
    parts = pc.split_pattern(texts, "\n")
    owner, lines = pc.list_parent_indices(parts).to_numpy(zero_copy_only=False), pc.list_flatten(parts)
    real = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False)[real].astype(np.int64)
    first = np.unique(codes * len(texts) + owner[real])
    return np.bincount(owner[real], minlength=len(texts)) - np.bincount(first % len(texts), minlength=len(texts))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text; a null text has none of anything."""
    texts = pc.fill_null(texts, "")
    words, owner = split_words(texts)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    return {
        "n_words": np.bincount(owner, minlength=len(texts)),
        "word_chars": np.bincount(owner, weights=chars, minlength=len(texts)).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS.pattern).to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(words, owner, len(texts)),
    }


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """Texts too short to judge, or mostly made of repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _stutters(texts: pa.Array) -> np.ndarray:
    """Per text, how many words equal the word before them."""
    words, owner = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    same = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    return np.bincount(owner[1:][same], minlength=len(texts))


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``rejects`` is true.  It gets the texts and
    their measures, and must judge each text by itself."""

    name: str
    rejects: Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]


def _share(texts: pa.Array, pattern: str, of: np.ndarray) -> np.ndarray:
    return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False) / np.maximum(1, of)


def _odd_word_length(texts: pa.Array, m: dict[str, np.ndarray]) -> np.ndarray:
    """Texts whose words are too short or too long on average.  Texts mostly in
    scripts without spaces between words cannot have too long ones."""
    mean = m["word_chars"] / np.maximum(1, m["n_words"])
    long = np.flatnonzero(mean > 15)
    if len(long):
        own = texts.take(pa.array(long))
        letters = pc.count_substring_regex(own, r"[\p{L}\p{M}]").to_numpy(zero_copy_only=False)
        long = long[2 * pc.count_substring_regex(own, UNSPACED).to_numpy(zero_copy_only=False) <= letters]
    odd = mean < 2
    odd[long] = True
    return odd


RULES = (
    Rule("word_length", _odd_word_length),
    Rule("symbols", lambda t, m: m["n_symbols"] > 0.25 * m["n_words"]),
    Rule("repeated_lines", lambda t, m: (m["n_dup_lines"] > 2) & (m["n_dup_lines"] > 0.5 * _share(t, "\n", np.ones(len(t))))),
    Rule("capitals", lambda t, m: _share(t, r"\p{Lu}", m["word_chars"]) > 0.5),
    Rule("few_letters", lambda t, m: _share(t, r"\p{L}", m["word_chars"]) < 0.5),
    Rule("shouting", lambda t, m: _share(t, r"[!?]{2}", m["n_words"]) > 0.25),
    Rule("stutter", lambda t, m: _stutters(t) > 0.25 * m["n_words"]),
)


def _part(m: dict[str, np.ndarray], at: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[at] for k, v in m.items()}


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, *, text: str = "text",
                sample_docs: int = 200) -> list[Rule]:
    """The rules by rejections per second, highest first, as measured on up to
    ``sample_docs`` documents."""
    texts = pa.array([r[0] for r in docs.select(F.col(text).cast("string")).limit(sample_docs).collect()], pa.string())
    if not len(texts):
        return list(rules)
    texts, m = pc.fill_null(texts, ""), measure(texts)
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = int(np.sum(rule.rejects(texts, m)))
        gain[rule.name] = (rejected + 0.5) / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda r: -gain[r.name])


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] | None = None, *, text: str = "text",
                        keep: Sequence[str] | None = None) -> DataFrame:
    """Add the ``MEASURES``, ``base_failed`` and ``kept`` for each row.

    ``kept`` is false for a text that fails the base check or any rule.  Null
    and empty texts have no words and fail the base check.  ``rules`` run in
    the given order; by default ``RULES`` in the order a sample suggests.
    """
    ordered = list(order_rules(docs, text=text) if rules is None else rules)

    def judge(texts: pa.Array) -> list[np.ndarray]:
        texts, m = pc.fill_null(texts, ""), measure(texts)
        failed = base_failed(m)
        alive = np.flatnonzero(~failed)
        for rule in ordered:
            if len(alive):
                alive = alive[~rule.rejects(texts.take(pa.array(alive)), _part(m, alive))]
        kept = np.zeros(len(texts), dtype=bool)
        kept[alive] = True
        return [*(m[name].astype(np.int64) for name in MEASURES), failed, kept]

    schema = StructType([*(StructField(n, LongType()) for n in MEASURES),
                         StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])
    return with_text_columns(docs, schema, judge, text=text, keep=keep)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict per document: ``doc_id``, the measures,
    ``base_failed``, ``kept``."""
    return apply_quality_rules(docs.select("doc_id", "text"), keep=["doc_id"])
