"""Find documents that contain benchmark items, also with their parts in another order."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.shared import texts

# Scripts written without spaces (Thai to Lao, Khmer, kana and ideographs) count each character as a word.
_UNSPACED = "\u0e00-\u0eff\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")
_BASE = 0x9E3779B97F4A7C15
_SCHEMA = "doc_id long, item_id long, matched_words long, item_words long, coverage double"


def tokens(text: str | None) -> list[str]:
    """Words without case or punctuation."""
    return _WORD.findall(text.lower()) if text else []


def _mixed(ids: np.ndarray) -> np.ndarray:
    x = ids.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


class Rolling:
    """Karp-Rabin hashes of a token sequence for windows of any length, from one pass of sums."""

    def __init__(self, ids: np.ndarray):
        n = len(ids)
        self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, np.uint64(pow(_BASE, -1, 1 << 64)))])
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n, np.uint64(_BASE))])
        self.sums = np.r_[np.uint64(0), np.cumsum(_mixed(ids) * powers[:-1])]

    def windows(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:n]) * self.inverse[:n]


def tile(item: np.ndarray, doc: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: disjoint common passages (item start, document start, length), longest first.

    The longest common passage of unmarked tokens is found by bisection over
    its length with rolling hashes; all passages of that length are marked, and
    the search goes on with shorter ones down to ``shortest``.
    """
    sides = [(Rolling(x), np.zeros(len(x) + 1, np.int64)) for x in (item, doc)]
    found, most = [], min(len(item), len(doc))

    def free(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for rolling, marked in sides:
            used = np.r_[0, np.cumsum(marked[:-1])]
            at = np.flatnonzero(used[length:] == used[: len(used) - length]) if len(used) > length else np.zeros(0, np.int64)
            out.append((at, rolling.windows(length)[at]))
        return out

    def common(length: int) -> bool:
        (_, a), (_, b) = free(length)
        return bool(np.isin(a, b).any())

    while most >= shortest and common(shortest):
        low, high = shortest, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        (at, a), (where, b) = free(low)
        places: dict[int, list[int]] = {}
        near = np.isin(b, a)
        for h, j in zip(b[near][::-1].tolist(), where[near][::-1].tolist()):
            places.setdefault(h, []).append(j)
        marked_item, marked_doc = sides[0][1], sides[1][1]
        end = 0
        for h, i in zip(a.tolist(), at.tolist()):
            if i < end:
                continue
            options = places.get(h)
            while options:
                j = options.pop()
                if not marked_doc[j] and not marked_doc[j + low - 1]:
                    marked_item[i : i + low] = marked_doc[j : j + low] = 1
                    found.append((i, j, low))
                    end = i + low
                    break
        most = low - 1
    return found


class Items:
    """One bounded block of benchmark items, indexed by their seeds of ``shortest`` words; those with fewer, by all their words."""

    def __init__(self, rows: list[tuple[int, str | None]], shortest: int, fewest: int):
        self.shortest = shortest
        self.vocabulary: dict[str, int] = {}
        self.items = []
        self.short: dict[int, dict[int, list[int]]] = {}  # by number of words and hash
        for item_id, text in rows:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in tokens(text)]
            if len(ids) >= shortest:
                self.items.append((item_id, np.array(ids, np.int64)))
            elif len(ids) >= fewest:
                whole = int(Rolling(np.array(ids, np.int64)).windows(len(ids))[0])
                self.short.setdefault(len(ids), {}).setdefault(whole, []).append(item_id)
        seeds = [Rolling(ids).windows(shortest) for _, ids in self.items]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds]).astype(np.int64)
        place = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else owner
        seed = np.concatenate(seeds) if seeds else owner.view(np.uint64)
        order = np.argsort(seed, kind="stable")
        self.seed, self.owner, self.place = seed[order], owner[order], place[order]

    def search(self, text: str, coverage: float) -> list[tuple[int, int, int]]:
        """Items of which the text holds at least a share of ``coverage``: (item_id, matched, all words)."""
        get = self.vocabulary.get
        doc = np.array([get(w, 0) for w in tokens(text)], np.int64)
        k = self.shortest
        whole = []
        for length, held in self.short.items():
            hashes = Rolling(doc).windows(length)
            found = np.unique(hashes[np.isin(hashes, np.array(list(held), np.uint64))])
            whole += [(item_id, length, length) for h in found.tolist() for item_id in held[h]]
        unknown = np.r_[0, np.cumsum(doc == 0)]
        known = np.flatnonzero(unknown[k:] == unknown[:-k]) if len(doc) >= k else []
        if not len(known):
            return whole
        hashes = np.unique(Rolling(doc).windows(k)[known])
        start, stop = np.searchsorted(self.seed, hashes, "left"), np.searchsorted(self.seed, hashes, "right")
        count = stop - start
        at = np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        if not len(at):
            return whole
        order = np.lexsort((self.place[at], self.owner[at]))
        owner, place = self.owner[at][order], self.place[at][order]
        step = np.r_[np.diff(place), k]
        last = np.r_[owner[1:] != owner[:-1], True]
        reach = np.where(last, k, np.minimum(step, k))
        heads = np.flatnonzero(np.r_[True, last[:-1]])
        out = whole
        for which, most in zip(owner[heads].tolist(), np.add.reduceat(reach, heads).tolist()):
            item_id, ids = self.items[which]
            if most >= coverage * len(ids):  # the seeds cover enough of it; tiles may cover less
                matched = sum(length for _, _, length in tile(ids, doc, k))
                if matched >= coverage * len(ids):
                    out.append((item_id, matched, len(ids)))
        return out


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, str | None]]]:
    """The items in blocks of about ``size`` characters, read one partition at a time."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text)
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.8, fewest: int = 3,
                 block_chars: int = 16_000_000) -> DataFrame:
    """Pairs of a document (``doc_id``, ``text``) and a benchmark item (``item_id``, ``text``) that it contains.

    An item is contained if disjoint passages of at least ``shortest`` words
    that it shares with the document make up at least ``coverage`` of its
    words, in whatever order they stand. An item of fewer than ``shortest`` words must
    stand in the document whole. Returns ``doc_id``, ``item_id``,
    ``matched_words``, ``item_words`` and ``coverage``.

    Items are sent to all tasks in blocks of ``block_chars`` characters, so
    a benchmark of any size is searched with bounded memory: one scan of the documents
    for each block, and no shuffle. Case and punctuation do not count.

    Null or empty texts match nothing, nor do items of fewer than ``fewest``
    words, which many texts hold by chance. Rows that lack an id are left out; repeated rows are all reported.
    """
    context = docs.sparkSession.sparkContext
    source = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for rows in _blocks(benchmark, block_chars):
        items = context.broadcast(Items(rows, shortest, fewest))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch, column in texts(batches):
                hits = [
                    (doc, item, matched, size, matched / size)
                    for doc, text in zip(batch.column("doc_id").to_pylist(), column)
                    for item, matched, size in items.value.search(text.decode("utf-8", "replace"), coverage)
                ]
                columns = list(zip(*hits)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "matched_words", "item_words", "coverage"])

        part = source.mapInArrow(run, _SCHEMA)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], _SCHEMA) if found is None else found
