"""Sharding and benchmark decontamination on small texts made up for the tests."""

from __future__ import annotations

import collections
import random

from starledger.llm.decontamination import find_contamination
from starledger.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string, item string, row int"


def word(rng):
    return "".join(rng.choice("abcdefgh") for _ in range(4))


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [None, "", ""] + ["hot"] * 200 + [f"t{i // 3}" for i in range(150)] + [f"u{i}" for i in range(250)]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA)
    got = shard_documents(docs, shards=6).collect()
    slots = collections.defaultdict(list)
    homes = collections.defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
        assert r["size"] == len(texts[r["doc_id"]] or "") + 8
    assert len(got) == len(texts) and set(slots) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    small = [h for t, h in homes.items() if t.startswith("t")]
    assert sum(len(h) == 1 for h in small) >= 0.9 * len(small)
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_settle_although_every_document_has_copies(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id % 400) as text")
    got = shard_documents(docs).collect()
    homes = collections.defaultdict(collections.Counter)
    for r in got:
        homes[r["doc_id"] % 400][r["shard"]] += 1
    sizes = collections.Counter(r["shard"] for r in got)
    assert len(got) == 4000 and len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(max(shards.values()) for shards in homes.values()) >= 0.95 * 4000
    assert sum(len(shards) == 1 for shards in homes.values()) >= 0.9 * 400


def test_contaminated_documents_are_found_and_clean_ones_left(spark):
    rng = random.Random(4)
    items = [[word(rng) for _ in range(n)] for n in (30, 45, 60)]
    text = lambda n: [word(rng) for _ in range(n)]
    changed = list(items[1])
    changed[20] = "other"
    texts = [text(80) + items[0] + text(50), items[1], text(9) + changed, text(300), items[2][:20] + text(100),
             [], ["one"], text(10) + [w.upper() for w in items[2]]]
    rows = [(i, " ".join(t), "x", "y", 1) for i, t in enumerate(texts)] + [(None, " ".join(items[0]), "", "", 1),
                                                                          (99, None, "", "", 1)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)]
                                      + [(7, None), (8, ""), (9, "one"), (None, "a b c d e f")],
                                      "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r[0], r[1]): round(r[2], 3) for r in find_contamination(docs, benchmark).collect()}
    assert got == {(0, 0): 1.0, (1, 1): 1.0, (2, 1): round(36 / 46, 3), (7, 2): 1.0, (6, 9): 1.0}
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == 0


def test_items_are_found_wherever_the_best_window_lies(spark):
    rng = random.Random(8)
    text = lambda n: [word(rng) for _ in range(n)]
    items = [text(59), text(40), text(40)]
    swapped = items[0][30:] + items[0][:30]
    texts = [text(50) + swapped + text(70), swapped, text(20) + items[1] + items[2] + text(5), text(30) + items[1][6:],
             items[2][:20] + text(40) + items[2][20:], text(12) + items[1][3:] + items[1][:10] + text(30)]

    def shingles(words):
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    def similarity(words, item):
        have, want = shingles(words), collections.Counter(shingles(item))
        windows = [collections.Counter(have[i:i + len(item) - 4]) for i in range(len(have))]
        return max((w & want).total() / (w | want).total() for w in windows)

    expected = {(i, k): round(similarity(t, item), 6) for i, t in enumerate(texts) for k, item in enumerate(items)
                if similarity(t, item) >= 0.75}
    assert {(0, 0), (1, 0), (2, 1), (2, 2)} <= set(expected)
    docs = spark.createDataFrame([(i, " ".join(t), "x", "y", 1) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    # delivered twice, and once more under the id of another text
    docs = docs.unionByName(docs).unionByName(docs.where("doc_id = 4").selectExpr(
        "0L as doc_id", "text", "shard", "item", "row"))
    got = {(r[0], r[1]): round(r[2], 6) for r in find_contamination(docs, benchmark).collect()}
    assert got == expected


def test_templated_items_are_found_at_the_edge_of_similarity(spark):
    """Items that share their opening words; documents hold them with a few words replaced."""
    rng = random.Random(15)
    text = lambda n: [word(rng) for _ in range(n)]
    opening = text(8)
    items = [opening + text(42) for _ in range(300)]
    texts = [text(rng.randrange(60)) + opening + text(60) for _ in range(100)]
    for item in items:
        changed = list(item)
        first = rng.randrange(45)
        for at in range(first, first + rng.randrange(4)):
            changed[at] = word(rng)
        texts.append(text(rng.randrange(30)) + changed + text(rng.randrange(30)))

    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    def contains(words, item):
        want = shingles(item)
        windows = (shingles(words[i:i + len(item)]) for i in range(len(words) - 4))
        return any(4 * len(w & want) >= 3 * len(w | want) for w in windows)

    expected = {(100 + k, k) for k, item in enumerate(items) if contains(texts[100 + k], item)}
    assert len(expected) >= 200
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    got = {(r[0], r[1]) for r in find_contamination(docs, benchmark).collect()}
    assert got <= expected and len(got) >= 0.99 * len(expected)
