"""Line, passage and near-duplicate removal against plain versions on small rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakeledger.llm import line_dedup, simhash, substring_dedup
from lakeledger.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, pos string, N_Lines string"


def documents(spark, rows):
    """Rows with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "kept", "old") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["É", "a", "A"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(18, 60))) for _ in range(6)]
    out = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "x " * 300), (5, "x " * 25 + "y")]
    for i in range(6, 90):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(4)]
        parts[rng.randrange(4)] = rng.choice(passages)
        out.append((i, rng.choice(["\n", " ", "\r\n"]).join(parts)))
    out += [(100 + i, out[10][1]) for i in range(20)] + [(140, " ".join(rng.choices(vocabulary, k=30_000)))]
    return out


def test_passages_equal_a_scan_in_document_order(spark, rows):
    seen, expected = set(), {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    found = substring_dedup.remove_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected
    assert sum(n for _, _, n in expected.values()) > 1000


def test_repeated_rows_are_not_copies_of_themselves(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(1, text), (1, text), (2, f"own {text}"), (2, f"own {text}"), (3, "a b"), (3, f"{text} c")]
    found = substring_dedup.remove_repeats(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [(1, 30, 0), (1, 30, 0), (2, 31, 30), (2, 31, 30), (3, 2, 2), (3, 31, 30)]


def test_lines_equal_a_plain_version_and_keep_other_columns(spark):
    rows = [(1, "Shared line here\nown"), (2, "x\n shared LINE here \r\nshared line here\n"), (3, None), (4, ""), (5, "short\nÉa shared line"), (6, "short\néa shared line"), (None, "shared line here")]
    found = line_dedup.dedup_lines(documents(spark, rows))
    assert found.columns == ["doc_id", "text", "pos", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()}
    assert got == {
        1: ("Shared line here\nown", 2, 0), 2: ("x\n", 4, 2), 3: ("", 1, 0), 4: ("", 1, 0),
        5: ("short\nÉa shared line", 2, 0), 6: ("short\néa shared line", 2, 0), None: ("shared line here", 1, 0)}


def test_groups_equal_pairwise_comparison(spark, rows):
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = simhash.near_duplicates(documents(spark, [*rows, (None, "left out")])).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints


@pytest.mark.parametrize("radius", [1, 2, 5])
def test_bit_sliced_pairs_equal_all_pairs(radius):
    import numpy as np

    rng = random.Random(radius)
    values = []
    for _ in range(150):
        values.append(rng.getrandbits(64))
        values += [values[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(rng.randint(0, 4))]
    buckets = np.sort(np.random.default_rng(1).integers(0, 4, len(values)))
    a, b = simhash.close_pairs(np.array(values, np.uint64), buckets, radius)
    expected = {(i, j) for j in range(len(values)) for i in range(j) if buckets[i] == buckets[j] and (values[i] ^ values[j]).bit_count() <= radius}
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(expected)


def test_components_of_chains_rings_and_loops(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(1, 2), (2, 3), (3, 1), (7, 7), (50, 51), (50, 51), (-4, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert roots == {**{k: 10 for k in range(11, 41)}, 2: 1, 3: 1, 51: 50, 60: -4}


def test_empty_tables(spark):
    none = documents(spark, [(1, "a")]).where(F.lit(False))
    for found in (line_dedup.dedup_lines(none), substring_dedup.remove_repeats(none), simhash.near_duplicates(none)):
        assert found.collect() == []
