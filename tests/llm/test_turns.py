"""Repair of conversations and their prefix trie.  All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from roadpulse.llm import turn_repair
from roadpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, block int"


def conversations(spark, rows):
    return spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA)


def cheapest(letters: str, faults: str) -> tuple[int, str]:
    """Least cost and first cheapest edits, by trying every state at every turn."""
    follows, best = {"": "u", "s": "u", "u": "a", "a": "u"}, {"": (0, "")}

    def with_inserts(states):
        for _ in range(3):
            for last, (cost, audit) in list(states.items()):
                new = (cost + 5, audit + "I")
                states[follows[last]] = min(new, states.get(follows[last], new))
        return states

    for letter, fault in zip(letters, faults):
        after: dict = {}
        for last, (cost, audit) in with_inserts(best).items():
            ways = [(last, 2, "D")]
            if fault != "x":
                more, to = 5 * (fault == "t"), follows[last]
                ways += [(to, 1 + more, "R")] + [(letter, more, "K")] * (letter == to or (letter == "s" and last == ""))
            for to, extra, edit in ways:
                new = (cost + extra, audit + edit)
                after[to] = min(new, after.get(to, new))
        best = after
    return min(way for last, way in with_inserts(best).items() if last in ("", "a"))


@pytest.mark.parametrize("block", [3, 4096])
def test_edits_are_the_first_of_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    pick, rows, want = random.Random(4), [], {}
    for conv in range(60):
        letters, faults = "", ""
        for turn in range(pick.randrange(1, 12)):
            letters += pick.choice("uuaaso")
            faults += pick.choice("---tx")
            role = {"u": "user", "a": "assistant", "s": "system", "o": "tool"}[letters[-1]]
            rows.append((conv, turn, role, {"-": f"Turn {turn}.", "t": f"turn {turn}", "x": " \n"}[faults[-1]]))
        want[conv] = cheapest(letters, faults)
    pick.shuffle(rows)
    result, report = turn_repair.repair(conversations(spark, rows))
    assert {r.conv_id: (r.cost, r.audit) for r in report.collect()} == want
    lines: dict = {}
    for r in result.orderBy("conv_id", "depth", "part").collect():
        lines.setdefault(r.conv_id, []).append(r)
    digests = {r.conv_id: r.repaired_sha256 for r in report.collect()}
    for conv in want:
        kept = lines.get(conv, [])
        initials = "".join(r.role[0] for r in kept)
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2)
        assert digests[conv] == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in kept).encode()).hexdigest()


def test_odd_conversations(spark):
    long = "word " * 50_000 + "."
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 9, "assistant", long), (2, 0, "user", "Same?"), (None, 0, "user", "Lost.")]
    got = {r.conv_id: tuple(r)[1:8] for r in turn_repair.repair_report(conversations(spark, rows), conversations(spark, [*rows, (3, 0, "", "")])).collect()}
    assert got == {1: (3, 1, 1, 0, 2, 4, "DKDK"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 0, "")}
    assert turn_repair.repair_report(conversations(spark, []), conversations(spark, [])).count() == 0


def tree(held: dict[int, list[str]]):
    """The trie of texts, node by node, by looking at every conversation."""
    nodes = {tuple(t[:d]) for t in held.values() for d in range(len(t) + 1)}
    for node in nodes:
        inside = sorted(c for c, t in held.items() if tuple(t[:len(node)]) == node)
        below = [n for n in nodes if n[:len(node)] == node]
        sizes = {n: sum(tuple(t[:len(n)]) == n for t in held.values()) for n in below}
        ends = ",".join(str(c) for c in inside if len(held[c]) == len(node))
        above = [c for c, t in held.items() if node and tuple(t[:len(node) - 1]) == node[:-1]]
        yield (inside[0], len(node), min(above) if node else None, len(inside), sum(len(n) == len(node) + 1 for n in below),
               sum(all(m[:-1] != n for m in below) for n in below), sum((sizes[n] - 1) * len(n[-1].split()) for n in below if n),
               hashlib.sha256(ends.encode()).hexdigest())


def test_trie_of_short_long_and_equal_conversations(spark):
    pick, held = random.Random(9), {}
    for conv in range(40):
        held[conv] = ["same start"] * pick.randrange(4) + [pick.choice(["a", "b b", "c"]) for _ in range(pick.randrange(5))]
    held |= {c: ["x"] * 21 for c in (50, 5000, 90_000)} | {60: ["x"] * 19 + ["y z"], 61: []}
    rows = [(c, t, "user", text) for c, texts in held.items() for t, text in enumerate(texts)]
    pick.shuffle(rows)
    got = prefix_trie(conversations(spark, rows), conversations(spark, [(c, 0, None, None) for c in [*held, 61, None]]))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, tree(held)))


def test_tries_of_odd_tables(spark):
    ids = conversations(spark, [(1, 0, None, None)])
    root = [tuple(r)[:7] for r in prefix_trie(conversations(spark, []), ids).collect()]
    assert root == [(1, 0, None, 1, 0, 1, 0)]
    assert prefix_trie(conversations(spark, []), conversations(spark, [])).count() == 0
    nulls = prefix_trie(conversations(spark, [(1, None, None, None), (1, 0, "", ""), (None, 0, "user", "lost")]), ids)
    assert sorted(r.depth for r in nulls.collect()) == [0, 1, 2]
