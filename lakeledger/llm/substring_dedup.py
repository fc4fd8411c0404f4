"""Remove word passages that already occurred earlier in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.shared import longs, texts, words

_BASE = np.uint64(0x9E3779B97F4A7C15)
_ANCHORS = "part long, settled boolean, anchor long, span long, doc_id long, start int, windows int"


def _word_hashes(text: bytes | None) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words(text)], dtype=np.uint64)


def _gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit polynomial hash of every ``length`` consecutive words."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= _BASE
        out += hashes[k : k + n]
    return out ^ out >> np.uint64(32)


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Winnow a document: for each run of windows sharing their smallest half-window seed, one anchor.

    Returns the seed's hash, a hash of all words the run covers, the first
    window and the number of windows. The choice depends on nothing but a
    window's own words, so equal windows have equal anchors wherever they are.
    """
    half = window // 2
    if len(hashes) < window:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    seeds = _gram_hashes(hashes, half)
    span = window - half + 1
    chosen = np.lib.stride_tricks.sliding_window_view(seeds, span).argmin(axis=1) + np.arange(len(seeds) - span + 1)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    count = np.diff(np.r_[first, len(chosen)])
    at, last = chosen[first], first + count - 1
    tail = window - half
    ends = [seeds[first], seeds[first + tail], seeds[last], seeds[last + tail], (at - first).astype(np.uint64), count.astype(np.uint64)]
    covered = np.zeros(len(first), np.uint64)
    for part in ends:
        covered = (covered ^ part) * _BASE
        covered ^= covered >> np.uint64(29)
    return seeds[at], covered, first, count


def _earliest(*keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the keys, then position, and whether each row in that order is at the first place with its keys."""
    order = np.lexsort((start, doc, *reversed(keys)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order, (doc[order] == doc[first]) & (start[order] == start[first])


def _gathered(rows: list[tuple[np.ndarray, ...]], types: tuple) -> list[np.ndarray]:
    return [np.concatenate([r[k] for r in rows]) if rows else np.zeros(0, t) for k, t in enumerate(types)]


def _winnow(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in texts(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), column):
                seed, span, first, count = anchors(_word_hashes(text), window)
                rows.append((seed.view(np.int64), span.view(np.int64), np.full(len(first), doc, np.int64), first, count))
            seed, span, doc, first, count = _gathered(rows, (np.int64,) * 5)
            order, new = _earliest(seed, span, doc=doc, start=first)
            seed, span, doc, first, count = (x[order] for x in (seed, span, doc, first, count))
            # Later copies within the batch are known repeats: they only pass through, spread by document.
            part = np.where(new, seed, doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(~new), pa.array(seed), pa.array(span), pa.array(doc), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                ["part", "settled", "anchor", "span", "doc_id", "start", "windows"])

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read anchors in order: mark repeated spans, and ask for a closer look where one seed has several surroundings.

    Only the first row of the current span waits until the next row shows
    whether its seed occurs elsewhere, so a seed may have any number of rows.
    """
    first = (0, 0)  # where the current span stood first; a repeated row of that document is no other place
    held = None  # the last first-of-its-span row: (anchor, doc, start, windows), and whether its seed has other spans
    last = (None, None)
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        settled = batch.column("settled").to_numpy(zero_copy_only=False)
        anchor, span, doc, start, windows = (longs(batch, c) for c in ("anchor", "span", "doc_id", "start", "windows"))
        same_anchor = np.r_[last[0] == anchor[0], anchor[1:] == anchor[:-1]] & ~settled
        same_span = same_anchor & np.r_[last[1] == span[0], span[1:] == span[:-1]]
        begun = np.maximum.accumulate(np.where(same_span, -1, np.arange(n)))
        first_doc, first_start = (np.where(begun < 0, f, x[begun]) for f, x in zip(first, (doc, start)))
        repeated = settled | same_span & ((doc != first_doc) | (start != first_start))
        firsts = np.flatnonzero(~repeated)
        # A first row is unclear if the first row before or after it has the same seed.
        joined = same_anchor[firsts]
        unclear = joined | np.r_[joined[1:], False]
        out = [(doc[repeated], start[repeated], windows[repeated], np.ones(int(repeated.sum()), bool))]
        if len(firsts):
            if held is not None and (held[3] or joined[0]):
                out.append((np.array([held[0]]), np.array([held[1]]), np.array([held[2]]), np.zeros(1, bool)))
            ready = firsts[:-1][unclear[:-1]]
            out.append((doc[ready], start[ready], windows[ready], np.zeros(len(ready), bool)))
            k = firsts[-1]
            held = (doc[k], start[k], windows[k], bool(unclear[-1]))
        if not settled[-1]:
            last, first = (anchor[-1], span[-1]), (first_doc[-1], first_start[-1])
        yield _marks(out)
    if held is not None and held[3]:
        yield _marks([(np.array([held[0]]), np.array([held[1]]), np.array([held[2]]), np.zeros(1, bool))])


def _marks(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    doc, start, windows, repeated = _gathered(rows, (np.int64, np.int64, np.int64, bool))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc.astype(np.int64)), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(repeated)],
        ["doc_id", "start", "windows", "repeated"])


def _extend(window: int) -> Callable:
    """The single windows of unclear spans, each with the hashes of its two halves; earliest copies per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = window - window // 2
        for batch, column in texts(batches):
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), column, batch.column("spans").to_pylist()):
                seeds = _gram_hashes(_word_hashes(text), window // 2).view(np.int64)
                at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in spans]))
                at = at[at + tail < len(seeds)]
                rows.append((seeds[at], seeds[at + tail], np.full(len(at), doc, np.int64), at))
            head, rest, doc, at = _gathered(rows, (np.int64,) * 4)
            order, new = _earliest(head, rest, doc=doc, start=at)
            head, rest, doc, at = (x[order] for x in (head, rest, doc, at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(new, head, doc)), pa.array(~new), pa.array(head), pa.array(rest), pa.array(doc), pa.array(at.astype(np.int32)), pa.array(np.ones(len(at), np.int32))],
                ["part", "settled", "anchor", "span", "doc_id", "start", "windows"])

    return run


def _remove(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in texts(batches):
            totals, removed, kept = [], [], []
            for text, spans in zip(column, batch.column("spans").to_pylist()):
                w = words(text)
                edge = np.zeros(len(w) + 1, np.int64)
                for s in spans or ():
                    edge[min(len(w), s["start"])] += 1
                    edge[min(len(w), s["start"] + s["windows"] + window - 1)] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                totals.append(len(w))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(x for x, g in zip(w, gone.tolist()) if not g))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return run


def _ordered(anchors: DataFrame) -> DataFrame:
    return (
        anchors.repartition("part").sortWithinPartitions("settled", "anchor", "span", "doc_id", "start")
        .mapInArrow(_compare, "doc_id long, start int, windows int, repeated boolean")
    )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word of ``docs`` (``doc_id``, ``text``) inside a passage of ``window`` words that occurred before.

    "Before" means in a document with a smaller ``doc_id`` or earlier in the
    same one; passages are judged on the texts as given. Returns ``doc_id``,
    the remaining ``text`` (words joined by one space), ``n_words`` and
    ``n_removed``.

    Seeds of half a window are winnowed: equal windows choose the same seed, so
    meeting on seeds finds every repeat while only about one position in six is
    shuffled. Around equal seeds the match is extended to all windows that
    chose the seed; where copies differ at the edge of a passage, the single
    windows there are compared instead. Copies are folded in every batch before
    each shuffle, so a passage in a third of all documents sends one row per
    batch, and the comparison reads its rows as a stream.

    Null and empty texts have no words. Rows without a ``doc_id`` are left out.
    A row that repeats another is the same document, not a copy: both keep the same words. Rows with
    one ``doc_id`` and different texts lose the places that either has to lose.
    """
    source = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = _ordered(source.mapInArrow(_winnow(window), _ANCHORS))
    spans = F.collect_set(F.struct("start", "windows")).alias("spans")
    unclear = marks.where("not repeated").groupBy("doc_id").agg(spans)
    closer = _ordered(source.join(unclear, "doc_id").select("doc_id", "text", "spans").mapInArrow(_extend(window), _ANCHORS))
    repeats = marks.where("repeated").union(closer.where("repeated")).groupBy("doc_id").agg(spans)
    return source.join(repeats, "doc_id", "left").mapInArrow(_remove(window), "doc_id long, text string, n_words long, n_removed long")
