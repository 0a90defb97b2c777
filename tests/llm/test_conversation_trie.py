"""The prefix tree of conversations against one built from all prefixes."""

import hashlib
import random
from collections import Counter, defaultdict

from codegraph.llm import conversation_trie as ct


def brute_force(conversations: dict) -> set[tuple]:
    """Nodes of a tree in which every prefix is a key."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for key, mine in members.items():
        words = len(key[-1][1].encode().split()) if key else 0
        for k in range(len(key) + 1):
            saved[key[:k]] += (len(mine) - 1) * words
            leaves[key[:k]] += not children[key]
    ends = lambda key: ",".join(str(c) for c in sorted(members[key]) if len(conversations[c]) == len(key))
    return {
        (min(mine), len(key), min(members[key[:-1]]) if key else None, len(mine), children[key], leaves[key], saved[key],
         hashlib.sha256(ends(key).encode()).hexdigest())
        for key, mine in members.items()
    }


def rows_of(conversations: dict) -> list[tuple]:
    return [(c, at, role, text, 0) for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn int, role string, text string, depth int"


def test_tree_matches_one_of_all_prefixes(spark, monkeypatch):
    # Made-up turns; few different ones, so that many conversations share beginnings.
    draw = random.Random(5)
    said = [("user", "hello there"), ("user", ""), ("", "user"), ("assistant", "a  b\tc"), ("system", "x " * 3000)]
    conversations = {c: [draw.choice(said) for _ in range(draw.randrange(7))] for c in range(9, 400)}
    conversations[7] = [said[k % 5] for k in range(ct.SEGMENT + 40)]
    conversations[8] = conversations[7][: ct.SEGMENT + 9] + [("user", "other end")]
    conversations[400] = conversations[7][: ct.SEGMENT]
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c, "x") for c in [*conversations, 9]], "conv_id long, role string")
    got = [tuple(r)[:8] for r in ct.conversation_trie(turns, ids).collect()]
    # A tree of all prefixes of the three long ones would be huge, so their nodes are checked one by one.
    want = brute_force({c: t for c, t in conversations.items() if len(t) < 10})
    deep = [r for r in got if r[1] > 6]
    assert len(deep) == ct.SEGMENT + 40 - 6 + 1
    assert max(r[1] for r in deep) == ct.SEGMENT + 40
    at = {(r[1], r[0]): r for r in deep}
    assert at[ct.SEGMENT, 7][3:6] == (3, 1, 2) and at[ct.SEGMENT + 9, 7][3:6] == (2, 2, 2)
    assert at[ct.SEGMENT, 7][7] == hashlib.sha256(b"400").hexdigest()
    short = spark.createDataFrame(rows_of({c: t for c, t in conversations.items() if len(t) < 10}), SCHEMA)
    ids = ids.filter("conv_id not in (7, 8, 400)")
    got = [tuple(r)[:8] for r in ct.conversation_trie(short, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, None, 0), (1, 5, "user", "b", 0), (2, 0, "", "", 0), (2, 1, "user", "b", 0), (2, 1, "user", "b", 0), (None, 1, "user", "b", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r)[:8] for r in ct.conversation_trie(turns).collect()}
    assert got == brute_force({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})
    assert ct.conversation_trie(turns.limit(0)).count() == 0
    only_root = ct.conversation_trie(turns.limit(0), turns.select("conv_id")).collect()
    assert [tuple(r)[:7] for r in only_root if r.conv_id is not None] == [(1, 0, None, 2, 0, 1, 0)]


def test_fat_search_finds_where_a_sequence_leaves_the_trie():
    draw = random.Random(3)
    keys = lambda word: [bytes(word[: k + 1]) for k in range(len(word))]
    trie, stored = ct.ZFastTrie(), []
    for _ in range(600):
        word = [draw.randrange(2) for _ in range(draw.randrange(1, 40))]
        if stored:
            _, depth = trie.locate(trie.tops[ct.ROOT], keys(word))
            same = lambda other: next((k for k, (a, b) in enumerate(zip(word, other)) if a != b), min(len(word), len(other)))
            assert depth == max(map(same, stored))
        trie.insert(0, ct.ROOT, keys(word), [1] * len(word), len(stored), (1, 0))
        stored.append(word)
    prefixes = Counter(bytes(w[:k]) for w in stored for k in range(1, len(w) + 1))
    assert {r[0]: r[5] for r in trie.expand() if r[2]} == prefixes
