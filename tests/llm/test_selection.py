"""Toxicity, personal data, decontamination and mixing on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeledger.llm import decontamination, jobs, mixing, personal_data, toxicity


def test_terms_match_misspelled_words_but_not_known_ones():
    automaton = toxicity.Automaton({"idiot": 1.0, "scum": 2.0, "worthless": 3.0}, {"lowei": 4.0}, frozenset(["idiom"]))
    expected = {"idiot": (1.0, False), "idot": (1.0, True), "id1ot": (1.0, True), "idxxt": (0.0, False), "scun": (0.0, False),
                "wrthles": (3.0, True), "loweisch": (4.0, False), "the": (0.0, False), "": (0.0, False)}
    assert {w: automaton.match(w) for w in expected} == expected
    assert automaton.match("idiom")[0] == 0


def test_quotation_scores_lower_than_abuse():
    scorer = toxicity.Scorer(toxicity.Model({"idiot": 6.0}, {}))
    abuse, quotation = scorer.score("you are an idiot and always were"), scorer.score('the report said "idiot" twice')
    assert abuse > quotation > scorer.score("a fine day")
    assert scorer.score(None) == scorer.score("")


def test_weights_converge_on_texts_of_any_length():
    rng = np.random.default_rng(3)
    toxic = (np.arange(4000) % 3 == 0).astype(float)
    sums = rng.exponential(1.0, (4000, len(toxicity._PRIOR))) * rng.choice([0.01, 1, 300], (4000, 1)) * (0.05 + toxic[:, None])
    sums[:, 0] = 1
    weights = toxicity.fit_weights(sums, toxic, np.ones(4000))
    p = 1 / (1 + np.exp(-np.clip(sums @ weights, -30, 30)))
    slope = sums.T @ (toxic - p) - (weights - np.array(list(toxicity._PRIOR.values())))
    assert np.abs(slope).max() < 1e-3 * len(toxic)


def test_many_terms_and_copies_leave_no_term_out(spark):
    shared = " ".join(f"{k:04}" for k in range(2500))  # made-up words, in more toxic texts than the insult
    copied = " ".join(f"c{k:03}" for k in range(50))
    toxic = [f"{shared} {'idiot' if k < 30 else ''} number{k}" for k in range(40)] + [copied] * 60
    rows = [(k, t, 1) for k, t in enumerate(toxic)] + [(1000 + k, f"a fine day {k}", 0) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).terms
    assert "idiot" in terms
    assert not any(t.startswith("c") for t in terms)


def test_terms_that_share_a_stem_are_found_misspelled(spark):
    rows = [(k, f"{('idiot', 'idiots', 'idiotic')[k % 3]} {k}", 1) for k in range(90)] + [(100 + k, f"a fine day {k}", 0) for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    automaton = toxicity.Automaton(model.terms, model.stems, model.known)
    assert "idi" in model.stems
    assert automaton.match("ediot")[0] > 0 and automaton.match("ediot")[1]


def test_held_out_documents_are_judged_rightly(spark, data_root):
    found = jobs.toxic_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts.get((1, 1), 0) >= 0.85 * (counts.get((1, 1), 0) + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[(0, 0)]


def plain_rules(text):
    """The rules as plain patterns."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and personal_data.luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_rules_equal_plain_patterns_on_random_text():
    rng = random.Random(3)
    pieces = ["1", "2", ".", ".", "@", "a", "-", " ", "+", "(", "45", "255", "4111111111111111", "é", "b.c"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert personal_data.rule_spans(text) == plain_rules(text)


def test_model_adds_secrets_and_keeps_what_the_rules_found():
    rng = random.Random(1)  # made-up credentials for the test
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=30))
    texts = [f"some words password={secret()} more" if k % 2 else f"pay {k} and {k + 7} at +1 (456) 555-2186 now" for k in range(120)]
    model = personal_data.SegmentModel()
    model.fit([e for t in texts for e in personal_data.silver_examples(t)])
    hidden = secret()
    base, added = personal_data.find_spans(f"mail a@b.co, the password is {hidden} ok", model)
    assert base == [("email", 5, 11)]
    assert ("secret", 29, 59) in added
    assert personal_data.find_spans("", model) == ([], [])


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(2)
    words = [f"t{k}" for k in range(500)]
    item = rng.choices(words, k=40)
    other = rng.choices(words, k=200)
    texts = {
        1: " ".join(other + item), 2: " ".join(item[20:] + other[:30] + item[:20]).upper(), 3: " ".join(item[:20] + other), 4: " ".join(other),
        5: None, 6: "", 7: " ".join(w for pair in zip(item, other) for w in pair), 8: "t1 " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "t1 t2"), (None, "t3 " * 9)], "item_id long, text string")
    for block in (16_000_000, 1):
        found = decontamination.contaminated(docs, items, block_chars=block).collect()
        assert {(r.doc_id, r.item_id, r.matched_words) for r in found} == {(1, 1, 40), (2, 1, 40)}
    assert decontamination.contaminated(docs, items.where(F.lit(False))).collect() == []


def test_short_items_and_those_without_spaces_are_found(spark):
    question = "中国最长的河流是哪一条河它流经多少个省份和自治区请回答"
    texts = {1: f"前面的话。{question}后面的话。", 2: "the answer is forty two indeed", 3: "the answer was forty two", 4: "河流很长"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, "Answer is: forty two!"), (3, "the answer"), (4, "is forty two")], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(1, 1, 1.0), (2, 2, 1.0), (2, 4, 1.0)}


def test_targets_share_the_excess_by_weight():
    assert mixing.targets([10, 100, 890], [1, 2, 3], 1000, 3) == pytest.approx([30, 300, 670])
    assert mixing.targets([0, 5], [1, 1], 5, 3) == pytest.approx([0, 5])


def test_split_blocks_loses_none():
    quotas = mixing.split_blocks([10, 0, 7000], 13, 1)
    assert quotas.sum(axis=0).tolist() == [10, 0, 7000]
    assert max(quotas.sum(axis=1)) - min(quotas.sum(axis=1)) <= 4


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(0, 50), rng.choice(["a", "b", "b", "b", "é", None])) for k in range(400)] + [(900, None, "a"), (901, "one", "lonely")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, jobs.alternating_weights).collect()
    assert len(found) == len(rows)
    taken, target = {}, {}
    for r in found:
        words = sum(d.words for d in r.draws)
        assert words <= 3 * r["size"] and all(0 <= d.shard < 64 for d in r.draws)
        taken[r.source] = taken.get(r.source, 0) + words
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixing.mix_sources(docs.where(F.lit(False)), jobs.alternating_weights).collect() == []


def test_only_blocks_that_shards_draw_are_in_the_mix(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "some words", "a") for k in range(50)], "doc_id long, text string, source string")
    split = mixing.split_blocks
    monkeypatch.setattr(mixing, "split_blocks", lambda blocks, shards, seed: split(blocks, shards, seed) // 2)
    taken = sum(d.words for r in mixing.mix_sources(docs, jobs.alternating_weights, blocks=256).collect() for d in r.draws)
    assert 0 < taken < 80


CLASHING = ["size", "draw", "part", "shard", "place", "score", "n_lines", "n_dropped", "document", "drawn", "component_id"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A made-up folder of documents with many columns, nulls, copies and repeated rows, one stage's input and output after the other."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choices([f"w{k}" for k in range(3000)], k=n))
    item, copied = prose(30), prose(200)
    texts = [f"{prose(60)}\na line that all share\n{prose(20)}" for _ in range(60)]
    texts += [f"you idiot {prose(30)}" for _ in range(40)] + [copied.replace(" ", "\n", k) for k in (1, 2, 3)] + [f"{prose(50)} {item}", None, "", "twice", "twice"]
    ids = [*range(len(texts) - 2), 500, 500]
    rows = [(i, t, f"s{k % 3}" if k % 10 else None, *[f"{c}{k}" for c in CLASHING]) for k, (i, t) in enumerate(zip(ids, texts))] + [
        (None, "no id", "s1", *CLASHING)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int((t or "").startswith("you idiot"))) for k, t in enumerate(texts[:100])]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_does_its_work_and_keeps_other_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, source = docs.columns, {r["size"]: r for r in docs.collect()}
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus).write.parquet(f"{corpus}/{name}")
        docs = spark.read.parquet(f"{corpus}/{name}")
        assert docs.columns[:len(columns)] == columns
        kept.append(docs.collect())
        assert all(r[c] == source[r["size"]][c] for r in kept[-1] for c in ["doc_id", "source", *CLASHING])
    toxic, lines, near, leaks, mixed = kept
    assert {r.doc_id for r in toxic} == {None, 500, *range(106)} - set(range(60, 100))
    assert [r.doc_id for r in lines if "all share" in r.text] == [0] and len(lines) == len(toxic)
    assert {100, 101, 102} & {r.doc_id for r in near} == {100} and {None, 500, 0, 59, 103, 104} <= {r.doc_id for r in near}
    assert {r.doc_id for r in near} - {r.doc_id for r in leaks} == {103}
    texts = {r["size"]: r.text for r in leaks}
    assert len(mixed) > 40 and all(r.text == texts[r["size"]] for r in mixed) and docs.columns[-1] == "drawn_"


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).collect() == []


def test_mix_keeps_documents_without_id(spark):
    rows = [(k, f"text {k}", "a") for k in range(20)] + [(None, "no id", "a"), (None, "no id either", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = corpus_pipeline.mix(spark, docs, "").collect()
    assert sorted(r.text for r in found) == sorted(text for _, text, _ in rows)
