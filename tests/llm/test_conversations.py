"""Repair and grouping of conversations, on small made-up chats, against plain Python."""

from __future__ import annotations

import functools
import hashlib
import random
from collections import defaultdict

import pytest

from postflow.llm import conversation_repair as repair
from postflow.llm.digests import joined_sha256
from postflow.llm.prefix_trie import conversation_trie

SPACE = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, name int, symbol string, part int"


def _key(row):
    _, turn, role, text, *_ = row
    return (turn is not None, turn or 0, (role or " ").encode(), (text or " ").encode())


def plain_repair(rows):
    """The whole report for one conversation, by trying every edit of every turn."""
    rows = [(r[1], r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in sorted(rows, key=_key)]
    faults, seen = [], set()
    for _, role, text in rows:
        seen_before, body = (role, text) in seen, text.strip(SPACE)
        seen.add((role, text))
        faults.append("blank" if not body else "duplicate" if seen_before else "truncated" if body[-1] not in ".!?" else "")
    due = {"": "u", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i: int, last: str, inserted: int):
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, ""))
        if inserted < 3:
            cost, rest = best(i, due[last], inserted + 1)
            ways.append((cost + 5, "I" + rest))
        if i < len(rows):
            cost, rest = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + rest))
            if faults[i] in ("", "truncated"):
                more, role = 5 * bool(faults[i]), rows[i][1][:1]
                cost, rest = best(i + 1, due[last], 0)
                ways.append((cost + 1 + more, "R" + rest))
                if role and (role == due[last] or role == "s" and last == ""):
                    cost, rest = best(i + 1, role, 0)
                    ways.append((cost + more, "K" + rest))
        return min(ways, default=(10**6, ""))

    cost, audit = best(0, "", 0)
    out, at, last = [], 0, ""
    for edit in audit:
        if edit == "I":
            last = due[last]
            out.append(({"u": "user", "a": "assistant"}[last], ""))
            continue
        _, role, text = rows[at]
        at += 1
        if edit == "K":
            last = role[:1]
            out.append((role, text))
        elif edit == "R":
            last = due[last]
            out.append(({"u": "user", "a": "assistant"}[last], text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


@pytest.fixture(scope="module")
def chats():
    """Made-up chats with wrong roles, blank, repeated and cut turns, nulls, equal numbers, and one long chat."""
    rng = random.Random(3)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  ", "cut of", "", " \n", None, "é", "ok."]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            text = rng.choice(texts) if rng.random() < 0.5 else f"Answer {rng.randint(0, 10**6)}" + rng.choice([".", ""])
            rows.append((conv, rng.choice([turn, turn, turn, turn * 2, None]), rng.choice(roles), text, 1, "x", 2))
    rows += [(500, i, rng.choice(["user", "assistant"]), f"Line {i}" + rng.choice("..x"), 1, "x", 2) for i in range(1800)]
    rng.shuffle(rows)
    return rows


def test_repair_equals_trying_every_edit(spark, chats):
    turns = spark.createDataFrame(chats, SCHEMA).repartition(3)
    groups = defaultdict(list)
    for row in chats:
        groups[row[0]].append(row)
    long = groups.pop(500)
    plans = repair.repair_plans(turns)
    got = {r[0]: tuple(r[1:]) for r in plans.collect()}
    assert len(got) == len(groups) + 1
    want = {conv: plain_repair(rows) for conv, rows in groups.items()}
    assert {k: got[k] for k in want} == {k: v[0] for k, v in want.items()}
    repaired = defaultdict(list)
    for r in repair.repaired_turns(turns, plans).collect():
        assert r.place == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert {k: repaired[k] for k in want} == {k: v[1] for k, v in want.items()}
    # The long chat is solved in pieces; its repair must be sound and cost what its edits cost.
    roles = "".join(role[0] for role, _ in repaired[500])
    assert roles == "ua" * (len(roles) // 2)
    text = {r[1]: r[3] for r in long}
    kept = [e for e in got[500][6] if e != "I"]
    cut = sum(e != "D" and text[i][-1] == "x" for i, e in enumerate(kept))
    assert got[500][5] == kept.count("R") + 2 * kept.count("D") + 5 * (got[500][6].count("I") + cut)


def test_long_chats_are_solved_like_short_ones(spark, chats, monkeypatch):
    rows = [r for r in chats if r[0] == 500 and r[1] < 150]
    turns = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    whole = repair.repair_plans(turns).first()
    want, _ = plain_repair(rows)
    assert tuple(whole[1:]) == want
    # The same chat, cut into pieces of 7 turns by the code that the tasks run.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert tuple(repair.repair_plans(turns).first()[1:]) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_re_pair_rules_give_the_texts_again():
    rng = random.Random(1)
    texts = [bytes(rng.choice([0, 1, 4, 4]) for _ in range(rng.randint(1, 40))) for _ in range(200)] + [b"\x04" * 99, b"\x01"]
    rules, tops = repair.re_pair(texts)

    def spelled(symbol: int) -> bytes:
        return bytes([symbol]) if symbol < repair.SYMBOLS else b"".join(map(spelled, rules[symbol - repair.SYMBOLS]))

    assert [spelled(x) for x in tops] == texts
    assert len(rules) < sum(map(len, texts)) / 3


def test_empty_table_of_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = repair.repair_plans(turns)
    assert plans.count() == 0
    assert repair.repaired_turns(turns, plans).count() == 0


def test_digests_of_joined_rows(spark):
    rows = [(None, "a"), (None, None), (1, "x"), (1, "y"), (1, "z"), (2, "")]
    got = joined_sha256(spark.createDataFrame(rows, "id int, t string").coalesce(1), "id", "t", ", ")
    want = {None: "a, ", 1: "x, y, z", 2: ""}
    assert {r.id: r.sha256 for r in got.collect()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in want.items()}


def plain_trie(chats):
    """All nodes of the tree of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [sums[x] for x in children[node]]
        sums[node] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), *sums[node], sorted(c for c in m if len(chats[c]) == len(node)))
        for node, m in members.items()
    )


@pytest.mark.parametrize("block", [1, 4, 7])
def test_trie_equals_plain_tree(spark, block):
    """Made-up chats that share beginnings of all lengths; some are equal, some have no turns or nulls."""
    rng = random.Random(block)
    chats = {}
    for conv in rng.sample(range(1000), 120):
        begin = rng.choice([*chats.values()] or [[]])
        begin = begin[: rng.randint(0, len(begin))]
        chats[conv] = begin + [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bc", "déf", None, "ghijk"])) for _ in range(rng.choice([0, 0, 1, 2, 5]))]
    chats[2000] = [("user", "x")] * 60
    chats[2001] = chats[2000][:57]
    chats[2002] = []
    rows = [(conv, i - 1 if i else None, role, text, 1, "x", 2) for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    nodes, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, block)
    ending = defaultdict(list)
    for r in ends.collect():
        ending[r.node].append(r.conv_id)
    got = [(r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, sorted(ending[r.node])) for r in nodes.collect()]
    want = plain_trie({c: [(a or "", b or "") for a, b in turns] for c, turns in chats.items()})
    assert sorted(got) == want


def test_trie_of_no_conversations(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
