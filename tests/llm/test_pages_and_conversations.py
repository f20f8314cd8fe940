"""Page texts, conversation repair and conversation tries against known or brute-force results, on small made-up rows."""

import hashlib
import heapq
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsift.llm import conversation_repair, page_text, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, digest string, head string, size long, path binary"


def turns_of(spark, rows):
    """Turns with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", "y", 1, b"z") for row in rows], TURNS)


LONG = "Bread needs flour, water, salt and time, and most of all it needs a baker who waits."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>cut off <a href='x", "cut off"), ("<p>seen<!-- hidden <p>text", "seen"),
    ("<p>a&nbsp;&#x41;\n\t b<b>c</b>d<br>e</p>", "a A bcd e"), ("<![odd [x> <p>kept</p>", "kept"),
    (f"<body><nav><a>Home</a></nav><article><h1>Hi</h1><p><b>{LONG}<p>So.</article><footer>&copy; me</footer>", f"Hi {LONG} So."),
    (f"<div id=topMenu><a>One</a></div><h1>Hi</h1><p>{LONG}</p><p>{LONG}</p><div class='user-comments'><p>{LONG}</p></div>", f"Hi {LONG} {LONG}"),
    (f"<div><a>x</a> <a>y</a></div><div class='text has-sidebar'><h2>Hi</h2><p>{LONG}</p><p>So.</p><p>{LONG}</p></div><div><a>z</a></div>", f"Hi {LONG} So. {LONG}"),
    (f"<main><header><h1>Hi</h1></header><aside>{LONG}</aside><p>{LONG}</p><form>Mail <input></form><script>'</p>'</script></main>", f"Hi {LONG}"),
    (f"<div class=sidebar><p>{LONG}</p></div>", LONG),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", "<p>a", "t"), (1, "u", "<p>a", "t"), (None, None, None, None), (2, "v", "<div>" * 20_000 + "deep" + "</i>" * 20_000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, page_text.extract_main_text(pages).collect()), key=str)
    assert got == sorted([(1, "u", "a"), (1, "u", "a"), (None, None, ""), (2, "v", "deep")], key=str)
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def least_repair(initials, faults):
    """The same repair by a uniform-cost search over whole strings."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(initials) and last in ("", "a"):
            return cost, audit
        fits = [c for c in "sua" if {"s": last == "", "u": last != "u", "a": last == "u"}[c]]
        turns = [c for c in fits if c != "s"]
        for c in turns:
            heapq.heappush(heap, (cost + 3, audit + "I", at, c))
        if at < len(initials):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last))
            if faults[at] in (0, 3):
                if initials[at] in fits:
                    heapq.heappush(heap, (cost + faults[at], audit + "K", at + 1, initials[at]))
                for c in turns:
                    heapq.heappush(heap, (cost + 3 + faults[at], audit + "R", at + 1, c))


def test_repairs_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(1500):
        size = rng.randrange(9)
        initials, faults = "".join(rng.choices("suax", k=size)), rng.choices([0, 0, 0, 1, 2, 3], k=size)
        assert conversation_repair.cheapest_repair(initials, faults) == least_repair(initials, faults)


def test_long_conversations_are_repaired_in_linear_time():
    initials = "s" + "uuasa" * 20_000
    cost, audit = conversation_repair.cheapest_repair(initials, [0] * len(initials))
    assert cost <= 4 * 2 * 20_000 and len(audit) >= len(initials)


def test_conversations_are_repaired(spark):
    # Made-up conversations.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 3, "assistant", "Hi. \n"), (1, 3, "assistant", "Hi. \n"), (1, 4, "user", "Bye."),
            (2, None, None, None), (2, 5, "user", ""), (None, 1, "user", "Who?"), (None, 2, "assistant", "I am"), (3, 1, "assistant", "Ends here.")]
    turns = turns_of(spark, rows)
    report = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1] == (1, 0, 1, 0, 1, 7, "KKKDKI", sha("system:Be kind.\nuser:Hello!\nassistant:Hi. \n\nuser:Bye.\nassistant:"))
    assert report[2] == (0, 2, 0, 0, 1, 8, "DD", sha(""))
    assert report[None] == (0, 0, 0, 1, 0, 3, "KK", sha("user:Who?\nassistant:I am"))
    assert report[3] == (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Ends here."))
    repaired = conversation_repair.apply_repairs(turns, conversation_repair.plan_repairs(turns))
    assert [tuple(r)[1:] for r in repaired.filter("conv_id = 3").collect()] == [(0, "user", "", "I"), (1, "assistant", "Ends here.", "K")]
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0


def brute_trie(paths):
    """(depth, least id) -> parent's least id, members, children, leaves, bytes saved; ``paths`` maps ids to tuples of texts."""
    members = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[n] for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1].encode()) if node else 0
        found[node] = (min(members[node[:-1]]) if node else None, len(members[node]), len(below), sum(b[3] for b in below) or 1, saved + sum(b[4] for b in below))
    return {(len(node), min(members[node])): values for node, values in found.items()}


def made_up_paths(seed, size, turns="abcdé"):
    rng = random.Random(seed)
    return {n: tuple(rng.choices(turns, k=rng.randrange(7))) for n in range(size)}


def test_double_array_finds_its_paths_and_no_others():
    paths = sorted({tuple(map(ord, p)) for p in made_up_paths(1, 400, "abcdefgh").values()})
    trie = prefix_trie.DoubleArray(paths)
    assert len(trie.nodes) == len(set(trie.nodes)) == len({p[:n] for p in paths for n in range(len(p) + 1)})
    assert all(len(list(trie.walk(p))) == len(p) for p in paths) and not list(trie.walk([5000])) and not list(trie.walk([1]))


@pytest.mark.parametrize("size", [1, 3, 50])
def test_shards_merge_to_the_whole_trie(size):
    paths = {n: p for n, p in made_up_paths(2, 300).items() if p}
    digest = lambda p: b"".join(hashlib.md5(t.encode()).digest() for t in p)
    rows = sorted((digest(p), [len(t.encode()) for t in p], sum(q == p for q in paths.values()), min(n for n in paths if paths[n] == p)) for p in set(paths.values()))
    parts = pd.DataFrame([node for at in range(0, len(rows), size) for node in prefix_trie.shard_nodes(rows[at:at + size])], columns=prefix_trie.NODES.names)
    merged = [prefix_trie.merge_shared(part) for _, part in parts[parts.shared].groupby("opening")]
    nodes = pd.concat([parts[~parts.shared].astype({"parent_conv_id": "Int64"}), *merged])
    assert nodes.node.is_unique
    got = {(r.depth, r.conv_id): (r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in nodes.itertuples()}
    assert got == {k: v[1:] for k, v in brute_trie(paths).items() if k[0]}


def test_trie_of_conversations(spark):
    paths = made_up_paths(3, 200) | {300: ("a",) * 60}
    rows = [(n, at, "user", text) for n, path in paths.items() for at, text in enumerate(path)] + [(None, 1, "user", "nobody's")]
    ids = spark.createDataFrame([(n,) for n in paths], "conv_id long")
    got = prefix_trie.describe_trie(turns_of(spark, rows), ids).collect()
    assert {(r.depth, r.conv_id): tuple(r)[2:7] for r in got} == brute_trie(paths) and len(got) == len(brute_trie(paths))
    ends = {(r.depth, r.conv_id): r.ends_sha256 for r in got}
    for path in set(paths.values()):
        same = ",".join(str(n) for n in paths if paths[n] == path)
        through = min(n for n in paths if paths[n][:len(path)] == path)
        assert ends[len(path), through] == hashlib.sha256(same.encode()).hexdigest()


def test_trie_of_odd_turns(spark):
    turns = turns_of(spark, [(7, None, None, None), (7, 1, "user", "x"), (7, 1, "user", "x"), (8, 0, "", "")])
    got = {(r.depth, r.conv_id): (r.n_convs, r.n_children) for r in prefix_trie.describe_trie(turns).collect()}
    assert got == {(0, 7): (2, 1), (1, 7): (2, 1), (2, 7): (1, 1), (3, 7): (1, 0)}
    assert prefix_trie.describe_trie(turns.limit(0)).count() == 0
    bare = prefix_trie.describe_trie(turns.limit(0), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in bare] == [(4, 0, None, 1, 0, 1, 0)]
