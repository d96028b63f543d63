"""Phrase mining against counting with plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cadastra.llm import collocations
from cadastra.llm.collocations import mine_collocations


def by_hand(docs, min_count, absorbed_at, top):
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= absorbed_at * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, _, l, r = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def _docs():
    rng = random.Random(3)
    words = ["a", "b", "New", "York", "city", "é", " x", "ação", "of", "the"]
    docs = []
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n"]) for _ in range(rng.randint(1, 80)))
        docs.append((rng.choice(["en", "en", "fr", None]), text))
    return docs + [("en", None), ("en", ""), ("xx", " ., "), (None, "new york city " * 400), ("de", "one")]


@pytest.mark.parametrize("absorbed_at", [100, 60])
def test_same_as_counting_by_hand(spark, absorbed_at, monkeypatch):
    docs = _docs()
    table = spark.createDataFrame([(*d, "own", 1) for d in docs], "lang string, text string, phrase string, n int").repartition(5)
    got = mine_collocations(table, min_count=20, absorbed_at=absorbed_at, top=40)
    expected = by_hand(docs, 20, absorbed_at, 40)
    assert expected
    assert sorted(map(tuple, got.collect())) == expected


def test_phrases_of_a_pack_are_counted_by_their_text():
    rng = random.Random(4)
    text = " ".join(rng.choice("abcdefgh") for _ in range(3000))
    pack = collocations.Pack(collocations._pack("en", [text.encode()]))
    found = {}
    for n in range(1, 6):
        phrases, counts, _ = pack.phrases(pack.runs(n), n)
        found.update(zip((p.decode() for p in phrases.to_pylist()), counts.tolist()))
    words = text.split()
    assert found == Counter(" ".join(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))


def test_phrases_that_share_a_fingerprint_are_told_apart(monkeypatch):
    """With fingerprints of six bits nearly all phrases collide."""
    monkeypatch.setattr(collocations.Pack, "fingerprints", lambda self, starts, n, whole=collocations.Pack.fingerprints:
                        whole(self, starts, n) & np.uint64(0xFC00000000000001))
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(800)) for _ in range(3)]
    packs = [{"pack": i, **collocations._pack("en", [t.encode()])} for i, t in enumerate(texts)]

    def table(rows):
        return [pa.RecordBatch.from_pylist(rows)]

    def turn(lengths, rows):
        sent = pa.Table.from_batches(list(collocations._sent(lengths, 1)(table(rows))))
        return collocations._frequent(10)(sent).to_pylist()

    short = turn((1, 2), packs)
    told = [{**p, "known": [r["known"] for r in short if r["pack"] == p["pack"]]} for p in packs]
    both = short + turn((3, 4, 5), told)
    told = [{**p, **{c: [r[c] for r in both if r["pack"] == p["pack"]] for c in ("named", "totals")}} for p in packs]
    found = Counter()
    for batch in collocations._named(table(told)):
        for r in batch.to_pylist():
            found[r["phrase"]] += r["occurrences"]
    expected = Counter(" ".join(w[i:i + n]) for t in texts for w in [t.split()] for n in range(1, 6) for i in range(len(w) - n + 1))
    assert {p: a for p, a in found.items() if a >= 10} == {p: a for p, a in expected.items() if a >= 10}


def test_equal_runs_have_equal_fingerprints():
    a = collocations.Pack(collocations._pack("en", [b"x y z w", b"q x y z"]))
    prints = a.fingerprints(a.runs(3), 3)
    assert prints[0] == prints[3] and len(set(prints.tolist())) == 3
    other = collocations.Pack(collocations._pack("fr", [b"x y z w"]))
    assert not np.isin(other.fingerprints(other.runs(3), 3), prints).any()


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
