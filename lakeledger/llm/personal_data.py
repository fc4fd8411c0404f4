"""Find personal data: exact rules for the common kinds, and a semi-Markov model for the rest."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.shared import texts

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")
_KEYWORD = re.compile(r"(?i)(passw|pwd|secret|token|api|key|auth|credential)")
_CONTACT = re.compile(r"(?i)(tel|phone|mobil|call|fax|mail|contact)")

_LONGEST = 5  # tokens of one segment
_REACH = 2  # tokens on either side of a trigger that the model sees


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, each kind from the left without overlap; by kind, then position."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def islands(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens (start, end) around digits and at signs; the model looks at nothing else."""
    run, before, left = [], [], 0
    for m in _TOKEN.finditer(text):
        if _TRIGGER.search(text, m.start(), m.end()):
            run = run or before[-_REACH:]
            run.append(m.span())
            left = _REACH
        elif left:
            run.append(m.span())
            left -= 1
            if not left:
                yield run
                run = []
        before = [*before[-_REACH:], m.span()]
    if run:
        yield run


def _bare(text: str, start: int, end: int) -> tuple[int, int]:
    """A segment without the name it is assigned to, quotes and closing punctuation."""
    cut = text.rfind("=", start, end)
    if cut > start:
        start = cut + 1
    while start < end and text[start] in "\"'([<":
        start += 1
    while start < end and text[end - 1] in "\"'.,;:!?>])":
        end -= 1
    return start, end


def span_features(text: str, run: Sequence[tuple[int, int]], i: int, j: int) -> list[str]:
    """What the model knows of the segment from token ``i`` to before ``j``, taken as a whole."""
    start, end = _bare(text, run[i][0], run[j - 1][1])
    s = text[start : min(end, start + 200)]
    digits = sum(c.isdigit() for c in s)
    letters = sum(c.isalpha() for c in s)
    ascii_only = s.isascii()
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[0-9]", "9", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", s[:60]))))
    context = text[run[i - 1][0] : run[i - 1][1]][-30:] if i else ""
    context = (text[run[i - 2][0] : run[i - 2][1]][-30:] if i > 1 else "") + " " + context + " " + text[run[i][0] : start]
    kinds = (bool(re.search("[a-z]", s)), bool(re.search("[A-Z]", s)), digits > 0)
    out = [
        f"tokens={j - i}", f"digits={min(digits, 20)}", f"shape={shape[:12]}", f"length={min(len(s) // 4, 12)}",
        f"letters={4 * letters // max(1, len(s))}", f"kinds={sum(kinds)}{kinds[2]}{ascii_only}", f"start={shape[:1]}",
        f"at={min(2, s.count('@'))}{'.' in s[s.find('@'):]}", f"dots={min(4, s.count('.'))}",
    ]
    if letters and digits >= 3 and len(s) >= 16 and j - i == 1 and ascii_only and s.isalnum():
        out.append("random")
    if _KEYWORD.search(context):
        out.append("near=secret" + str(digits > 0))
    if _CONTACT.search(context):
        out.append("near=contact")
    if digits >= 12 and not letters:
        out.append(f"luhn={luhn(''.join(c for c in s if c.isdigit() and c.isascii()) or '1')}")
    return out


def _logsum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


class SegmentModel:
    """A semi-Markov conditional random field whose features describe whole segments.

    A run of tokens is cut into segments: single tokens of no kind, which score
    0, and entities of up to ``_LONGEST`` tokens. Boundaries and kinds are chosen together.
    """

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = {}

    def _segments(self, text: str, run: Sequence[tuple[int, int]]) -> list[list[tuple[int, list[str], list[float]]]]:
        """For each end, the segments that reach it: start, features, and the score of each kind."""
        get, ends = self.weights.get, [[]]
        triggers = [bool(_TRIGGER.search(text, *span)) for span in run]
        for j in range(1, len(run) + 1):
            here = []
            for i in range(max(0, j - _LONGEST), j):
                if triggers[i] and triggers[j - 1] or any(triggers[i:j]) and text[run[i][0]] in "+(":
                    f = span_features(text, run, i, j)
                    here.append((i, f, [sum(get((k, x), 0.0) for x in f) - 2.0 for k in KINDS]))
            ends.append(here)
        return ends

    def decode(self, text: str, run: Sequence[tuple[int, int]]) -> list[Span]:
        """The best segmentation's entities."""
        best, back = [0.0], [None]
        for j, here in enumerate(self._segments(text, run)):
            if not j:
                continue
            top, how = best[j - 1], None
            for i, _, scores in here:
                for k, score in enumerate(scores):
                    if best[i] + score > top:
                        top, how = best[i] + score, (i, k)
            best.append(top)
            back.append(how)
        out, j = [], len(run)
        while j:
            if back[j] is None:
                j -= 1
            else:
                i, k = back[j]
                out.append((KINDS[k], *_bare(text, run[i][0], run[j - 1][1])))
                j = i
        return out[::-1]

    def fit(self, examples: Sequence[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]], passes: int = 4, rate: float = 0.3) -> None:
        """Raise the likelihood of labelled runs: (text, tokens, entities as token from, token to, kind)."""
        squares: dict[tuple[str, str], float] = {}
        for _ in range(passes):
            for text, run, truth in examples:
                ends, n = self._segments(text, run), len(run)
                forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
                starts: list[list[tuple[int, list[float]]]] = [[] for _ in range(n + 1)]
                for j in range(1, n + 1):
                    forward[j] = _logsum([forward[j - 1], *(forward[i] + s for i, _, scores in ends[j] for s in scores)])
                    for i, _, scores in ends[j]:
                        starts[i].append((j, scores))
                for i in range(n - 1, -1, -1):
                    backward[i] = _logsum([backward[i + 1], *(backward[j] + s for j, scores in starts[i] for s in scores)])
                slope: dict[tuple[str, str], float] = {}
                for j in range(1, n + 1):
                    for i, features, scores in ends[j]:
                        for kind, s in zip(KINDS, scores):
                            gap = ((i, j, kind) in truth) - math.exp(forward[i] + s + backward[j] - forward[n])
                            if abs(gap) > 1e-3:
                                for x in features:
                                    slope[kind, x] = slope.get((kind, x), 0.0) + gap
                for key, g in slope.items():
                    squares[key] = squares.get(key, 1e-2) + g * g
                    self.weights[key] = self.weights.get(key, 0.0) + rate * g / math.sqrt(squares[key])


_SECRET = re.compile(r"(?:passw(?:or)?d|token|secret|api_?key)\s*[=:]\s*[\"']?([A-Za-z0-9+/_-]{12,})|\b(AKIA[A-Z0-9]{16})\b")


def silver_examples(text: str) -> list[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]]:
    """The runs of a text, labelled by the exact rules and by assignments to names such as ``password``."""
    spans = rule_spans(text) + [("secret", *(m.span(1) if m[1] else m.span(2))) for m in _SECRET.finditer(text)]
    out = []
    for run in islands(text):
        truth: set[tuple[int, int, str]] = set()
        for kind, start, end in spans:
            inside = [k for k, (a, b) in enumerate(run) if a < end and b > start]
            if inside and run[inside[0]][0] <= start and run[inside[-1]][1] >= end and len(inside) <= _LONGEST:
                truth.add((inside[0], inside[-1] + 1, kind))
        low, high = run[0][0], run[-1][1]
        out.append((text[low:high], [(a - low, b - low) for a, b in run], truth))
    return out


def learn(docs: DataFrame, most_texts: int = 2000, most_runs: int = 600) -> SegmentModel:
    """Fit the model to a sample of ``docs`` (``doc_id``, ``text``): runs of tokens from about ``most_texts`` texts with digits.

    The sample is bounded and chosen by a hash of the id; the driver gets at most ``most_runs`` short runs.
    """
    marked = docs.where("text rlike '[0-9]{3}|@'").select("doc_id", "text")
    count = marked.count()
    share = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < int(most_texts * 1e6 / max(count, 1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in texts(batches):
            rows = [e for t in column if t for e in silver_examples(t.decode("utf-8", "replace")) if len(e[1]) <= 40 and len(e[0]) <= 2000]
            yield pa.RecordBatch.from_pylist(
                [{"text": t, "run": [x for s in r for x in s], "truth": [f"{i}:{j}:{k}" for i, j, k in sorted(truth)]} for t, r, truth in rows],
                pa.schema([("text", pa.string()), ("run", pa.list_(pa.int32())), ("truth", pa.list_(pa.string()))]))

    rows = marked.where(share).mapInArrow(run, "text string, run array<int>, truth array<string>")
    sample = rows.orderBy(F.xxhash64("text"), "text").limit(most_runs).collect()
    model = SegmentModel()
    model.fit([
        (r.text, list(zip(r.run[::2], r.run[1::2])), {(int(i), int(j), k) for i, j, k in (t.split(":") for t in r.truth)}) for r in sample])
    return model


def find_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and those that the model adds where no rule found any."""
    if not _TRIGGER.search(text):
        return [], []
    base = rule_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    starts, ends = np.array([s for s, _ in taken]), np.maximum.accumulate(np.array([e for _, e in taken], dtype=np.int64)) if taken else None
    added = []
    for run in islands(text):
        for kind, start, end in model.decode(text, run):
            k = int(np.searchsorted(starts, end)) if taken else 0
            if start < end and not (k and ends[k - 1] > start):
                added.append((kind, start, end))
    return base, added


def personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """All personal data in ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``found``, an array of ``kind``, ``start``, ``end``, ``rule``.

    Offsets are code points, the end exclusive. Spans are ordered by kind (as in
    ``KINDS``), then start; ``rule`` tells those of the exact rules from those of the
    model. Null and empty texts have none; repeated rows are searched each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in texts(batches):
            rows = []
            for text in column:
                base, added = find_spans(text.decode("utf-8", "replace"), shared.value) if text else ([], [])
                spans = [(*s, True) for s in base] + [(*s, False) for s in added]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "end", "rule"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, found array<struct<kind: string, start: int, end: int, rule: boolean>>")
