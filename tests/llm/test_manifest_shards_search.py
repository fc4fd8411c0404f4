"""Merkle trees, shards and ranked search against plain versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import lexical_search, merkle, sharding

VALUES = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, place string, tree int, digest string, shard int, size string"


def documents(spark, rows):
    """Rows of id, language and text, with more columns that the operators use as names too."""
    return spark.createDataFrame([(*r, "x", 1, "y", 2, "z") for r in rows], SCHEMA).repartition(3)


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes, arity, beside):
    """The top digest of ``nodes`` (digest and rows below); adds the digests beside each row's path to ``beside``."""
    while len(nodes) > 1:
        runs = [nodes[k:k + arity] for k in range(0, len(nodes), arity)]
        for run in runs:
            for k, (_, rows) in enumerate(run):
                for row in rows:
                    beside[row] += "".join(digest for j, (digest, _) in enumerate(run) if j != k)
        nodes = [(sha(*[d for d, _ in run]), [r for _, rows in run for r in rows]) for run in runs]
    return nodes[0][0]


def plain_manifest(rows, arity):
    leaves = [sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r]) for r in rows]
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaves[k]))
    beside, groups = [""] * len(rows), {}
    for k in order:
        groups.setdefault(rows[k][1], []).append(k)
    tops = []
    for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        tops.append((plain_tree([(leaves[k], [k]) for k in groups[lang]], arity, beside), groups[lang]))
    root = plain_tree(list(tops), arity, beside)
    subroot = {k: top for top, ks in tops for k in ks}
    return Counter((rows[k][0], leaves[k], subroot[k], root, sha(beside[k])) for k in range(len(rows)))


@pytest.mark.parametrize("arity", [2, 8])
def test_manifest_equals_plain_trees(spark, arity):
    rng = random.Random(arity)
    rows = [(k, rng.choice([None, "", "de", "é", "en", "en", "en"]), rng.choice([None, "", "Ä b", "c" * 999])) for k in range(90)]
    rows += [(200, "lone", "only one"), (None, "en", "no id"), (None, None, None), (7, "en", "id again"), (8, "de", "twice"), (8, "de", "twice")]
    found = merkle.manifest(documents(spark, rows), VALUES, arity=arity)
    got = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.path_digest(F.col("path"))).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got) == plain_manifest(rows, arity)
    assert {r.folded for r in got} == {got[0].root}


def test_manifest_notices_changes_and_takes_few_rows(spark):
    one = merkle.manifest(documents(spark, [(1, "en", "a")]), VALUES).collect()[0]
    assert one.root == one.subroot == one.leaf and one.path == []
    assert merkle.manifest(documents(spark, []), VALUES).collect() == []
    docs = documents(spark, [(k, "en", f"Text {k}") for k in range(20)])
    docs = docs.withColumn("copy", merkle.leaf_digest("doc_id", "lang", F.when(F.col("doc_id") == 3, "text 3").otherwise(F.col("text"))))
    found = merkle.manifest(docs, VALUES, keep=["copy"])
    assert [r.doc_id for r in found.where(merkle.fold(F.col("copy"), F.col("path")) != F.col("root")).collect()] == [3]


def plain_jump(key, shards):
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jumps_equal_plain_version_and_move_only_to_new_shards():
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 3000)
    dealt = {n: sharding.jump(keys, n) for n in (1, 2, 24, 25, 1000)}
    assert all(found.tolist() == [plain_jump(int(k) % 2**64, n) for k in keys] for n, found in dealt.items())
    moved = dealt[24] != dealt[25]
    assert set(dealt[25][moved]) == {24} and 0.02 < moved.mean() < 0.07


def test_shards_are_numbered_without_gaps(spark):
    rows = [(k, "en", "é" * (k % 5)) for k in range(500)] + [(None, "en", "a"), (None, "en", None), (9, None, "again")]
    found = sharding.assign_shards(documents(spark, rows), 7).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(rows) and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.doc_id == 9}) == len({r.shard for r in found if r.doc_id is None}) == 1
    assert all(r.grown_shard in (r.shard, 7) for r in found)
    assert sorted(r["size"] for r in found if r.doc_id is None) == [8, 9]
    assert sharding.assign_shards(documents(spark, []), 7).collect() == []


def plain_ranks(docs, items, k):
    def terms(text):
        lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return [t.translate(lower) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    held = {d: Counter(terms(t)) for d, t in docs if d is not None and terms(t)}
    length = sum(sum(c.values()) for c in held.values())
    out = set()
    for item, text in items:
        scores = {}
        for doc, counts in held.items():
            damping = 75 + 25 * sum(counts.values()) * len(held) // length
            weights = {t: int(1000 * math.log((2 * len(held) + 2) / (2 * sum(t in c for c in held.values()) + 1))) for t in set(terms(text))}
            scores[doc] = sum(weights[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * damping)) for t in terms(text) if t in counts)
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out |= {(item, n + 1, d, -s) for n, (s, d) in enumerate(best)}
    return out


def test_ranks_equal_plain_scores(spark):
    rng = random.Random(5)
    words = [f"Word{k}" for k in range(60)] + ["Ärger", "中文", "x_y", "it's"]
    docs = [(k, rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights=range(64, 0, -1), k=rng.randint(1, 60)))) for k in range(700)]
    docs += [(1000 + k, "word1 word2 word3 word63") for k in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "..."), (None, "word1 word2"), (2003, "word5 " * 30_000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for k in range(30)]
    items += [(50, "word1 WORD1 word3"), (51, "unknown"), (52, ""), (53, None), (54, "!?"), (55, "word3"), (55, "word3")]
    frame = documents(spark, [(d, "en", t) for d, t in docs])
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_ranks(docs, dict(items).items(), 5)
    assert {tuple(r) for r in lexical_search.rank_documents(frame, asked, k=5).collect()} == expected
    assert {tuple(r) for r in lexical_search.rank_documents(frame, asked, k=5, block_bytes=500).collect()} == expected
    assert lexical_search.rank_documents(frame.limit(0), asked).collect() == []
    assert lexical_search.rank_documents(frame, asked.where("item_id in (52, 53, 54)")).collect() == []


def test_groups_below_the_weakest_score_are_never_looked_at():
    """With one document far ahead of all others, the walk reaches only its branch of the tree."""
    scores = np.ones((3, 512), np.int64)
    scores[:, 100] = 50
    best = lexical_search.IntHeaps(1, 1)
    seen = []
    add = best.add
    best.add = lambda first, query, ids, found: (seen.extend(ids.tolist()), add(first, query, ids, found))
    lexical_search.search(lexical_search.item_tree([{0: 1, 2: 2}]), np.arange(512), scores, best, np.array([100]))
    assert seen == [100] and best.ids.tolist() == [[100]] and best.scores.tolist() == [[150]]
