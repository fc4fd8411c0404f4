"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.shared import cut, texts, words
from lakeledger.operators.components import connected_components

# Hashes whose bits are counted at a time, so that a very long text needs no more memory.
_HASHES = 1 << 16
# Comparisons (a fingerprint with 64 others) done at a time.
_COMPARISONS = 1 << 18
# Planes after which blocks beyond the radius are put aside.
_PLANES = 8


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    w = words(text.lower() if text else text)
    if not w:
        return 0
    joined = b" ".join(w)
    ends = np.cumsum([len(x) + 1 for x in w]) - 1
    last = max(1, len(w) - shingle + 1)
    starts = [0, *(ends[: last - 1] + 1).tolist()]
    stops = ends[min(shingle, len(w)) - 1 :].tolist()
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, last, _HASHES):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[k : k + _HASHES], stops[k : k + _HASHES])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in texts(batches):
            found = np.array([fingerprint(t, shingle) for t in column], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(run, "doc_id long, fingerprint long")


def _beyond(ones: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count is greater than ``radius``."""
    greater, equal = np.zeros_like(over), np.full_like(over, ~np.uint64(0))
    for k in range(len(ones) - 1, -1, -1):
        if radius >> k & 1:
            equal &= ones[k]
        else:
            greater |= equal & ones[k]
            equal &= ~ones[k]
    return over | greater


def close_pairs(values: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in the same bucket whose values differ in at most ``radius`` bits.

    ``values`` (64 bits, sorted by ``bucket``) are stored as 64 bit planes, a
    word holding one bit of 64 neighbours. A value is compared with 64 others
    at once: each plane's differences are added to carry-save counters, and
    every few planes the words in which all 64 are beyond the radius are left.
    """
    n = len(values)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[first, n])
    within = np.arange(n) - np.repeat(first, sizes)
    per = (sizes + 63) // 64
    base = np.cumsum(per) - per
    word = np.repeat(base, sizes) + within // 64
    lane = (within % 64).astype(np.uint64)
    heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if n else first
    planes = [np.bitwise_or.reduceat((values >> np.uint64(j) & np.uint64(1)) << lane, heads) for j in range(64)] if n else []
    filled = np.bitwise_or.reduceat(np.uint64(1) << lane, heads) if n else lane
    todo = np.repeat(base + per, sizes) - word  # a value meets its own word and the later ones of its bucket
    ends = np.cumsum(todo)
    left, right, start = [], [], 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _COMPARISONS, "right")))
        mine = np.repeat(np.arange(start, stop), todo[start:stop])
        other = word[mine] + np.arange(len(mine)) - np.repeat(ends[start:stop] - todo[start:stop] - (ends[start - 1] if start else 0), todo[start:stop])
        own = values[mine]
        counts, over = [np.zeros(len(mine), np.uint64) for _ in range(radius.bit_length())], np.zeros(len(mine), np.uint64)
        for j in range(64):
            carry = planes[j][other] ^ (np.uint64(0) - (own >> np.uint64(j) & np.uint64(1)))
            for c in counts:
                c ^= carry
                carry &= ~c
            over |= carry
            if j % _PLANES == _PLANES - 1:
                near = filled[other] & ~_beyond(counts, over, radius)
                if j < 63:
                    alive = np.flatnonzero(near)
                    if len(alive) < len(mine):
                        mine, other, own, over = mine[alive], other[alive], own[alive], over[alive]
                        counts = [c[alive] for c in counts]
        near &= np.where(other == word[mine], ~np.uint64(0) << lane[mine] << np.uint64(1), ~np.uint64(0))
        near[(other == word[mine]) & (lane[mine] == 63)] = 0
        some = np.flatnonzero(near)
        bits = np.unpackbits(near[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(bits)
        left.append(mine[some][row])
        right.append(heads[other[some][row]] + bit)
        start = stop
    return (np.concatenate(left), np.concatenate(right)) if left else (first, first)


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as the links a-b, at most one for each value."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    x, y, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new[root]]
        if (new == root).all():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of one sorted partition; the last bucket of a batch waits for the next batch."""
    kept = None

    def found(part: pa.Table) -> pa.RecordBatch:
        value = part["fingerprint"].to_numpy()
        a, b = close_pairs(value.view(np.uint64), part["bucket"].to_numpy(), radius)
        a, b = _stars(value[a], value[b])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        now = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch]).combine_chunks()
        if not now.num_rows:
            continue
        bucket = now["bucket"].to_numpy()
        last = int(np.searchsorted(bucket, bucket[-1]))
        if last:
            yield found(now.slice(0, last))
        kept = now.slice(last)
    if kept is not None:
        yield found(kept)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) whose SimHashes are linked.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits.

    Equal fingerprints are folded first, so thousands of copies count as one.
    The 64 bits are split in ``radius + 4`` blocks; two linked fingerprints agree in
    at least four of them, and each choice of four makes one bucket key. Some 22
    bits remain free at radius 2, which bounds a bucket whatever the data. Buckets are
    compared bit-sliced, and each one passes on a spanning star of its links.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows
    that repeat a ``doc_id`` are all returned; rows without one are left out.
    """
    prints = cut(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    blocks = radius + 4
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(blocks), 4)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])
    links = (
        distinct.select("fingerprint", F.explode(keys).alias("bucket"))
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    )
    roots = connected_components(links)
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    grouped = cut(grouped)
    component = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(component, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
