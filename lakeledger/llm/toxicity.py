"""Score texts for toxicity: abusive terms, misspelled ones too, judged by their surroundings."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.shared import texts

_WORD = re.compile(r"[^\W_]+")
_STEMS = (3, 4, 5, 6, 7)  # lengths of the beginnings of words that may become a term
_WINDOW = 5  # words on either side of a term that say how it is meant
_QUOTES = "\"“”„«»‹›"
# Words that report what someone else said, and words that address someone.
_REPORTS = frozenset("said says wrote called calls quote quoted quotes word term insult slur reported alleged".split())
_ADDRESSES = frozenset("you your youre ur u du dich dein sie ihr tu te toi ton vous votre usted tus vosotros".split())
# What is added up for each text; the weights before any label is seen.
_PRIOR = {"always": -4.0, "direct": 2.0, "quoted": 0.5, "misspelled": 1.0, "addressed": 0.5, "density": 0.5}


class Automaton:
    """Levenshtein automata of all terms at once: an edit-distance automaton run over the lexicon's trie.

    A state is a set of trie nodes with the edits spent to reach them. States
    and steps are made when a word first needs them, so each further
    character costs one look-up. Terms of 5 letters may be off by one edit, those of 9 by
    two; a stem matches the beginning of a word, exactly.
    """

    def __init__(self, terms: dict[str, float], stems: dict[str, float], known: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[float, int] | None] = [None]
        self.stem: list[float] = [0.0]
        self.most = [0]
        self.known = known
        for lexicon, whole in ((terms, True), (stems, False)):
            for term, weight in lexicon.items():
                edits = (len(term) >= 5) + (len(term) >= 9) if whole else 0
                node = 0
                self.most[0] = max(self.most[0], edits)
                for c in term:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                        self.ends.append(None)
                        self.stem.append(0.0)
                        self.most.append(0)
                    node = self.children[node][c]
                    self.most[node] = max(self.most[node], edits)
                if whole:
                    self.ends[node] = (weight, edits)
                else:
                    self.stem[node] = weight
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.values: list[tuple[float, float, float]] = []  # weight of an exact term, of a misspelled one, of a stem
        self.dead = self._state({})
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        todo = list(reached)
        while todo:  # letters of a term that the word leaves out
            node = todo.pop()
            spent = reached[node] + 1
            for child in self.children[node].values():
                if spent <= self.most[child] and spent < reached.get(child, 99):
                    reached[child] = spent
                    todo.append(child)
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            exact = close = stem = 0.0
            for node, spent in key:
                if self.ends[node] and spent <= self.ends[node][1]:
                    if spent:
                        close = max(close, self.ends[node][0])
                    else:
                        exact = max(exact, self.ends[node][0])
                if not spent:
                    stem = max(stem, self.stem[node])
            self.values.append((exact, close, stem))
        return self.states[key]

    def _step(self, state: int, c: str) -> int:
        reached: dict[int, int] = {}
        for node, spent in self.sets[state]:
            options = [(node, spent + 1)]
            options += [(child, spent + (letter != c)) for letter, child in self.children[node].items()]
            for to, edits in options:
                if edits <= self.most[to] and edits < reached.get(to, 99):
                    reached[to] = edits
        self.steps[state][c] = out = self._state(reached)
        return out

    def match(self, word: str) -> tuple[float, bool]:
        """The weight of the term that the word is, or 0, and whether it is misspelled."""
        state, stem = self.start, 0.0
        steps, values = self.steps, self.values
        for c in word:
            to = steps[state].get(c)
            state = self._step(state, c) if to is None else to
            if state == self.dead:
                return stem, False
            if values[state][2] > stem:
                stem = values[state][2]
        exact, close, _ = self.values[state]
        exact = max(exact, stem)
        return (exact, False) if exact else (close if word not in self.known else 0.0, bool(close))


@dataclass
class Model:
    """Terms and stems with their weights, words that are correct though close to a term, and the weights of the sums."""

    terms: dict[str, float]
    stems: dict[str, float]
    known: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array(list(_PRIOR.values())))


class Scorer:
    """Scores texts with a model; remembers the words it has seen, up to ``memory`` of them."""

    def __init__(self, model: Model, memory: int = 500_000):
        self.model, self.memory = model, memory
        self.automaton = Automaton(model.terms, model.stems, model.known)
        self.harmless: set[str] = set()
        self.harmful: dict[str, tuple[float, bool]] = {}

    def sums(self, text: str | None) -> list[float]:
        """The features of a text, in the order of ``_PRIOR``."""
        text = (text or "").lower()
        found = _WORD.findall(text)
        if len(self.harmless) > self.memory:
            self.harmless.clear()
        distinct = set(found)
        for word in distinct - self.harmless:
            if word not in self.harmful:
                hit = self.automaton.match(word)
                if hit[0]:
                    self.harmful[word] = hit
                else:
                    self.harmless.add(word)
        terms = self.harmful if not self.harmful.keys().isdisjoint(distinct) else {}
        hits = [(k, *terms[word]) for k, word in enumerate(found) if word in terms] if terms else []
        direct = quoted = misspelled = addressed = 0.0
        if hits:
            spans = [m.span() for m in _WORD.finditer(text)]
            for k, weight, close in hits:
                low, high = max(0, k - _WINDOW), min(len(found), k + _WINDOW + 1)
                before, after = text[spans[low][0] : spans[k][0]], text[spans[k][1] : spans[high - 1][1] + 1]
                around = set(found[low:high])
                open_quote = sum(before.count(q) for q in _QUOTES) % 2 == 1 and any(q in after for q in _QUOTES)
                if open_quote or around & _REPORTS:
                    quoted += weight
                elif close:
                    misspelled += weight
                else:
                    direct += weight
                addressed += weight * bool(around & _ADDRESSES)
        share = 100 * len(hits) / max(20, len(found))
        return [1.0, math.log1p(direct), math.log1p(quoted), math.log1p(misspelled), math.log1p(addressed), math.log1p(share)]

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(self.model.weights @ self.sums(text))))))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of the batch each word and stem occurs; the empty term counts the texts."""
    for batch, column in texts(batches):
        counts = (Counter(), Counter())
        for text, toxic in zip(column, batch.column("toxic").to_pylist()):
            found = set(_WORD.findall((text or b"").decode("utf-8", "replace").lower()))
            counts[toxic][""] += 1
            counts[toxic].update(w for w in found if len(w) < 40)
            counts[toxic].update({w[:k] + "*" for w in found for k in _STEMS if len(w) > k})
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()), pa.array([counts[0][t] for t in terms], pa.int64())],
            ["term", "toxic", "clean"])


def fit_weights(sums: np.ndarray, toxic: np.ndarray, importance: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the prior weights by ``strength``.

    A step that would raise the loss is halved until it does not, so the weights converge from any start.
    """
    prior = np.array(list(_PRIOR.values()))

    def loss(weights: np.ndarray) -> float:
        score = sums @ weights
        return importance @ (np.logaddexp(0, score) - toxic * score) + strength / 2 * ((weights - prior) ** 2).sum()

    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(sums @ weights, -30, 30)))
        slope = sums.T @ (importance * (toxic - p)) - strength * (weights - prior)
        curve = (sums * (importance * p * (1 - p))[:, None]).T @ sums + strength * np.eye(len(prior))
        step, now = np.linalg.solve(curve, slope), loss(weights)
        while loss(weights + step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() <= 1e-9:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 6000, evidence: float = 25.0) -> Model:
    """Learn a model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most about ``most_rows`` toxic and as many clean rows are used, chosen by a hash of
    their id. Every word becomes a term if the likelihood ratio between both kinds
    of text gives ``evidence`` for it; the beginning of several such words
    becomes a stem. Copies of a text count once as evidence. The driver holds the
    terms and six numbers for each row. Without toxic rows, the model has no terms.
    """
    spark = docs.sparkSession
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Model({}, {})
    million = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1_000_000))
    chosen = labels.where(million < F.when(F.col("toxic") == 1, most_rows * 1e6 / sizes[1]).otherwise(most_rows * 1e6 / sizes[0]))
    chosen = F.broadcast(chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))  # bounded by most_rows
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")
    rows = {1: min(most_rows, sizes[1]), 0: min(most_rows, sizes[0])}

    counts = sample.select("text", "toxic").distinct().mapInArrow(_frequencies, "term string, toxic long, clean long") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.where("toxic + clean >= 3").persist()
    a, b = F.col("toxic"), F.col("clean")
    total = counts.where("term = ''").first()
    n_toxic, n_clean = (max(1, total.toxic), max(1, total.clean)) if total else (1, 1)
    share = F.lit(n_toxic / (n_toxic + n_clean))
    ratio = 2 * (a * F.log(a / ((a + b) * share)) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0.0))
    odds = F.log((a + 0.5) / (n_toxic + 1)) - F.log((b + 0.5) / (n_clean + 1))
    found = counts.where("toxic >= 3").select("term", "toxic", ratio.alias("ratio"), odds.alias("odds")) \
        .where((F.col("ratio") >= evidence) & (F.col("odds") >= 2)).orderBy("term").collect()
    terms = {r.term: (r.toxic, r.odds) for r in found if not r.term.endswith("*") and len(r.term) > 2}
    stems = {}
    for r in sorted((r for r in found if r.term.endswith("*")), key=lambda r: len(r.term)):
        stem = r.term[:-1]
        commonest = max((n for t, (n, _) in terms.items() if t.startswith(stem)), default=0)
        if r.odds >= 3 and r.toxic >= 1.5 * commonest and not any(stem.startswith(s) for s in stems):
            stems[stem] = r.odds
    model = Model({t: w for t, (_, w) in terms.items()}, stems)  # terms with a stem too, for their misspelled forms

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(model.terms, model.stems)
        for batch in batches:
            names = [t for t in batch.column("term").to_pylist() if automaton.match(t)[1]]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["term"])

    known = counts.where("clean >= 3 and term not like '%*'").select("term").mapInArrow(close, "term string").collect()
    counts.unpersist()
    model.known = frozenset(r.term for r in known)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch, column in texts(batches):
            sums = [scorer.sums((t or b"").decode("utf-8", "replace")) for t in column]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sums, pa.list_(pa.float64()))], ["toxic", "sums"])

    measured = sample.select("text", "toxic").mapInArrow(measure, "toxic int, sums array<double>").collect()
    if measured:
        toxic = np.array([r.toxic for r in measured], float)
        importance = np.where(toxic == 1, sizes[1] / rows[1], sizes[0] / rows[0])
        order = np.lexsort((*np.array([r.sums for r in measured]).T, toxic))  # the same sum whatever task ended first
        model.weights = fit_weights(np.array([r.sums for r in measured])[order], toxic[order], importance[order] / importance.mean())
    return model


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the toxicity of each ``text`` (0 to 1) in the column ``score``, which replaces one of that name.

    Null and empty texts get the score of a text without terms. Each row is
    scored by its text alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []  # one for each Python worker

    def run(column: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(Scorer(shared.value))
        return pa.array([scorers[0].score((t or b"").decode("utf-8", "replace")) for t in column.cast(pa.binary()).to_pylist()], pa.float64())

    return docs.withColumn("score", F.arrow_udf(run, "double")("text"))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The part of the data a document belongs to; part 0 is kept out of training."""
    return F.crc32(doc_id.cast("string")) % folds
