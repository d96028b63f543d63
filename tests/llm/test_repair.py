"""Conversation repair against an exhaustive search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from cadastra.llm.repair import cheapest_path, parse, repair_conversations, report_repairs

SOUND = re.compile(r"(s?(ua)+)?\Z")


def exhaustive(symbols: str) -> tuple[int, str]:
    """The least (cost, audit) among all edits with at most n + 2 insertions."""
    best = None

    def walk(i: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(symbols) and SOUND.match(roles):
            best = min(best or (cost, audit), (cost, audit))
        if i < len(symbols):
            s = symbols[i]
            walk(i + 1, roles, cost + 3, audit + "D", inserted)
            if s != "-":
                extra = s.isupper()
                walk(i + 1, roles + s.lower(), cost + extra, audit + "K", inserted)
                for role in "ua":
                    walk(i + 1, roles + role, cost + 2 + extra, audit + "R", inserted)
        if inserted < len(symbols) + 2:
            for role in "ua":
                walk(i, roles + role, cost + 2, audit + "I", inserted + 1)

    # A first bound: delete everything.
    best = (3 * len(symbols), "D" * len(symbols))
    walk(0, "", 0, "", 0)
    return best


def test_parse_finds_the_cheapest_and_smallest_audit():
    rng = random.Random(5)
    spans = ["".join(s) for n in range(3) for s in itertools.product("suaxSUA-", repeat=n)]
    spans += ["".join(rng.choices("suaxUA-", k=rng.randint(3, 5))) for _ in range(60)]
    for symbols in spans:
        cost, path = cheapest_path([parse(symbols)])
        assert (cost, path[0][1]) == exhaustive(symbols), symbols


def test_pieces_give_the_parse_of_the_whole():
    rng = random.Random(6)
    for _ in range(50):
        symbols = "".join(rng.choices("suaxUA-", k=300))
        cuts = sorted(rng.sample(range(300), 4))
        pieces = [symbols[a:b] for a, b in zip([0, *cuts], [*cuts, 300])]
        cost, path = cheapest_path([parse(p) for p in pieces])
        whole, [(start, audit)] = cheapest_path([parse(symbols)])
        assert (cost, "".join(a for _, a in path), start) == (whole, audit, 0)


def _turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string, fault string")


def test_report_names_faults_and_repairs(spark):
    rows = [(1, 0, "user", "Hello.", "own", "own"), (1, 1, "assistant", "Hi!", None, None),
            (2, 0, "system", "Be brief.", None, None), (2, 2, "assistant", "Yes.", None, None),
            (2, 2, "assistant", "Yes.", None, None), (2, 5, "user", "cut off", None, None),
            (3, None, None, None, None, None), (4, 7, "tool", " \n", None, None)]
    turns = _turns(spark, rows)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "conv_id long")
    got = {r["conv_id"]: r for r in report_repairs(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {1, 2, 3, 4, 5}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.\nassistant:Hi!"))
    # gaps: turns 0, 2 and 5 of six; illegal: sa, aa
    cost, audit = exhaustive("sa-U")
    assert tuple(got[2])[1:8] == (3, 0, 1, 1, 2, cost, audit)
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert tuple(got[4])[1:] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert tuple(got[5])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    repaired = repair_conversations(turns).turns.where("conv_id = 2").orderBy("piece", "place").collect()
    assert SOUND.match("".join(r["role"][0] for r in repaired))


def test_one_conversation_over_many_partitions(spark):
    rng = random.Random(7)
    rows = [(9, i, rng.choice(["user", "assistant", "tool"]), f"{i} {rng.choice(['a.', 'b', ''])}", None, None) for i in range(3000)]
    turns = _turns(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        r = report_repairs(turns, turns).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    symbols = "".join(("x" if role == "tool" else role[0]) if text[-1] == "." else ("x" if role == "tool" else role[0]).upper()
                      for _, _, role, text, _, _ in rows)
    cost, path = cheapest_path([parse(symbols)])
    assert (r["cost"], r["audit"]) == (cost, path[0][1])
    assert r["gaps"] == 0


def test_no_turns(spark):
    assert report_repairs(_turns(spark, []), _turns(spark, [])).collect() == []
