"""The best documents for each of many items by the words they share, found with two trees of upper bounds."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.nearest import Heaps
from lakeledger.llm.shared import cut, longs, texts

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
_FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_FANOUT = 8
_CELLS = 4_000_000  # documents times terms of one document tree
# One document in so many is searched first, to know how good a score must be.
_FIRST = 64


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_FOLDED).split() if text else []


@dataclass
class ItemNode:
    """Some items: for each term, the most often that one of them holds it."""

    items: slice
    terms: np.ndarray
    most: np.ndarray
    below: list[ItemNode]


def item_tree(items: Sequence[dict[int, int]]) -> ItemNode:
    """A tree over ``items`` (the count of each term), which share a node with those next to them."""
    nodes = [ItemNode(slice(k, k + 1), np.array(list(i), np.int64), np.array(list(i.values()), np.int64), []) for k, i in enumerate(items)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), _FANOUT):
            run = nodes[k:k + _FANOUT]
            held, at = np.unique(np.concatenate([n.terms for n in run]), return_inverse=True)
            most = np.zeros(len(held), np.int64)
            np.maximum.at(most, at, np.concatenate([n.most for n in run]))
            above.append(ItemNode(slice(run[0].items.start, run[-1].items.stop), held, most, run))
        nodes = above
    return nodes[0]


def document_tree(scores: np.ndarray) -> list[np.ndarray]:
    """Levels over the columns (documents) of ``scores``, one row a term: each node holds the largest value below, term by term."""
    levels = [scores]
    while levels[-1].shape[1] > 1:
        last = levels[-1]
        levels.append(np.maximum.reduceat(last, np.arange(0, last.shape[1], _FANOUT), axis=1))
    return levels


def search(root: ItemNode, ids: np.ndarray, scores: np.ndarray, best: Heaps, floor: np.ndarray) -> None:
    """Merge the documents ``ids`` (columns of ``scores``) with the ``best`` of each item.

    Both trees are walked down together. A node of documents is left, with all
    below it, once even its largest values, counted as often as any item of the
    item node could, stay under the weakest score that all those items still take.
    """
    levels = document_tree(scores)
    stack = [(root, len(levels) - 1, np.arange(levels[-1].shape[1]))]
    while stack:
        node, level, columns = stack.pop()
        bounds = node.most @ levels[level][node.terms[:, None], columns]
        weakest = np.maximum(floor[node.items], best.scores[node.items, -1]).min()
        open_ = bounds >= max(weakest, 1)
        columns, bounds = columns[open_], bounds[open_]
        if not len(columns):
            continue
        if level == 0 and not node.below:
            best.add(node.items.start, np.zeros(len(columns), np.int64), ids[columns], bounds)
            continue
        if level:
            columns = (columns[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            columns = columns[columns < levels[level - 1].shape[1]]
        stack += [(below, max(level - 1, 0), columns) for below in node.below or [node]]


class IntHeaps(Heaps):
    """The best documents of each item, by whole numbers; no document has score -1."""

    def __init__(self, queries: int, k: int):
        super().__init__(queries, k)
        self.scores = np.full((queries, k), -1, np.int64)


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term, their number and how often it holds each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in texts(batches):
            sizes, ends, held, times = [], [0], [], []
            for text in column:
                found = terms(text)
                own = Counter(filter(None.__ne__, map(vocabulary.get, found)))
                sizes.append(len(found))
                held += own.keys()
                times += own.values()
                ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (held, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "times"])

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, size long, terms array<int>, times array<int>").where("size > 0")


def _searched(counted: DataFrame, items: Sequence[dict[int, int]], weights: np.ndarray, documents: int, length: int, k: int, floor: np.ndarray) -> DataFrame:
    """The best ``k`` documents that each task holds for each item, as ``item`` (its number), ``doc_id`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, best = item_tree(items), IntHeaps(len(items), k)
        step = max(_FANOUT, _CELLS // max(1, len(weights)))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                ends = np.diff(batch.column("terms").offsets.to_numpy())
                owner = np.repeat(np.arange(batch.num_rows), ends)
                held, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                damping = 75 + 25 * longs(batch, "size") * documents // length
                values = weights[held] * (1_000_000_000 * times // (1000 * times + 12 * damping[owner]))
                # Documents with the same strongest term stand together, so that the nodes above them bound them closely.
                strongest = np.full(batch.num_rows, -1, np.int64)
                by_value = np.argsort(values, kind="stable")
                strongest[owner[by_value]] = held[by_value]
                order = np.argsort(strongest, kind="stable")
                scores = np.zeros((len(weights), batch.num_rows), np.int64)
                scores[held, np.argsort(order)[owner]] = values
                search(root, longs(batch, "doc_id")[order], scores, best, floor)
        item, rank = np.nonzero(best.scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(best.ids[item, rank]), pa.array(best.scores[item, rank])], ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """``rank_documents`` for items (id and text) that fit in memory."""
    counts = [Counter(terms(text.encode())) for _, text in items]
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*counts)))}
    counted = cut(_counted(docs, vocabulary))
    documents, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the items
        weights[r.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
    counts = [{vocabulary[t]: n for t, n in c.items()} for c in counts]
    # Items with the same weightiest term stand together.
    order = sorted(range(len(items)), key=lambda i: max(((weights[t] * n, t) for t, n in counts[i].items()), default=(0, 0))[::-1])
    counts = [counts[i] for i in order]

    def found(rows: DataFrame, floor: np.ndarray) -> DataFrame:
        return _top(_searched(rows, counts, weights, documents, length, k, floor), k)

    floor = np.zeros(len(items), np.int64)
    first = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(_FIRST)) == 0)
    for r in found(first, floor).where(F.col("rank") == k).collect():  # a row for each item
        floor[r.item] = r.score
    ids = docs.sparkSession.createDataFrame([(n, items[i][0]) for n, i in enumerate(order)], "item long, item_id long")
    return found(counted, floor).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 1 << 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that score highest for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; ties go to the smaller ``doc_id``, and
    documents without a common term are left out. A term counts more the fewer documents hold it; more
    occurrences add less and less, and less in a long document. All is whole-number arithmetic, so results are exact.

    Items are searched in blocks of about ``block_bytes`` of text, each against all documents. A task
    builds trees over its documents as they come and keeps ``k`` of them for each item. The scores that a first
    share of documents reaches let the rest be ruled out early; they never rule out a document of the result.

    Null and empty texts hold no terms and are not counted as documents; documents without an id take no part. Items
    that repeat id and text are searched once; one id with several texts has a list for each. Rows that repeat a ``doc_id``
    are documents of their own.
    """
    asked = cut(items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct())
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    blocks = -(-size // block_bytes)
    results = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        chosen = [(r.item_id, r.text) for r in chosen.sort("item_id", "text").collect()]
        if chosen:
            results = results.union(_ranked(docs, chosen, k))
    return results
