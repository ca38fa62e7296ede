import hashlib
import random
from collections import defaultdict

import pytest

from lakeshift.llm.conversation_trie import conversation_trie


def brute_force_trie(talks: dict[int, tuple]) -> set[tuple]:
    """Rows of the trie, given each conversation's (role, text) turns."""
    members, children, under = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
        for d in range(len(node) + 1):
            under[node[:d]].append(node)
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  sum(not children[n] for n in under[node]),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under[node] if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations: most share a first turn, some are copies, one begins others, one has no turns."""
    rng = random.Random(3)
    lines = [(rng.choice(["user", "assistant", ""]), "é" * rng.randint(0, 5)) for _ in range(6)]
    made = {c: tuple(([lines[0]] if c % 3 else []) + [rng.choice(lines) for _ in range(rng.randint(0, 6))]) for c in range(300)}
    made |= {c: made[7] for c in range(400, 500)}
    made[70_000] = made[7]
    made[-5] = made[7] + (("user", "one more"),)
    made[600] = ()
    return made


def test_trie_equals_brute_force(spark, talks):
    turns = [(c, t, role or None, text or None, 1, "clash") for c, said in talks.items() for t, (role, text) in enumerate(said)]
    turns.append((None, 0, "user", "in no conversation", 1, "clash"))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int, last string")
    ids = spark.createDataFrame([(c,) for c in [*talks, None, 600]], "conv_id long")
    got = [tuple(r) for r in conversation_trie(frame.repartition(7), ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force_trie(talks)


def test_long_conversation_and_null_turns(spark):
    """Rows arrive in any order; a null turn comes first, and a repeated row is said twice."""
    said = [("user", str(i % 50)) for i in range(25_000)]
    turns = [(1, t if t else None, *s) for t, s in enumerate(said)] + [(2, t, *s) for t, s in enumerate(said[:20_000])]
    turns += [(3, 5, "user", "again")] * 2
    got = {tuple(r) for r in conversation_trie(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").repartition(3)).collect()}
    assert len(got) == 25_003
    saved = sum(len(text) for _, text in said[:20_000])
    assert {r[:7] for r in got if r[1] in (0, 20_000)} == {(1, 0, None, 3, 2, 2, saved), (1, 20_000, 1, 2, 1, 1, 2)}
    assert {r[:7] for r in got if r[0] == 3} == {(3, 1, 1, 1, 1, 1, 0), (3, 2, 3, 1, 0, 1, 0)}


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
