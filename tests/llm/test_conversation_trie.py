"""The conversation trie against one that is counted beginning by beginning."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tidemark.llm.conversation_trie import conversation_trie

ROWS = "conv_id bigint, turn bigint, role string, text string, box string"


def counted_trie(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, path in sorted(paths.items()):
        ends[path].append(str(c))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def leaves(path):
        return sum(map(leaves, children[path])) or 1

    def saved(path):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return own + sum(map(saved, children[path]))

    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves(p), saved(p),
                   hashlib.sha256(",".join(ends[p]).encode()).hexdigest()) for p in members)


def made_up_chats() -> list[tuple]:
    """Made-up turns: branches at every depth, many copies, a long chat, odd turn numbers, nulls and repeated rows."""
    rows = []
    for c in range(60):
        for turn in range(c % 7):
            rows.append((c, turn, "assistant" if turn % 2 else "user", f"ü{(c >> turn) % 3}" if turn else "hello", "x"))
    rows += [(c, turn, "user", f"copy {turn}", None) for c in range(100, 1300) for turn in range(2)]
    rows += [(2000 + c, turn, "user", str(turn), None) for c in range(3) for turn in range(150 + c)]
    return [*rows, (3000, None, None, None, None), (3000, 1, "user", "a", None), (3000, 1, "user", "a", None), (None, 1, "user", "lost", None),
            (3001, 1, "us", "era", None), (3001, 1, "user", "a", None)]


@pytest.mark.parametrize("most_turns", [100_000, 50, 1])
def test_containers_of_any_size_give_the_counted_trie(spark, most_turns):
    rows = made_up_chats()
    found = conversation_trie(spark.createDataFrame(rows, ROWS), most_turns)
    assert sorted(map(tuple, found.collect())) == counted_trie(rows)


def test_no_conversations_have_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], ROWS)).count() == 0
