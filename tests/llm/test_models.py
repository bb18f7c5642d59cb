"""Held-out accuracy of the learned models, and exact search against brute force."""

import numpy as np
import pytest

from openrank.llm import language_id, quality, queries, top_k, toxicity


def test_languages_of_held_out_documents(spark, small_folder):
    docs = queries.table(spark, small_folder, "documents").select("doc_id", "lang")
    judged = queries.document_languages(spark, small_folder).join(docs, "doc_id").where("held_out").toPandas()
    assert (judged.lang == judged.lang_pred).mean() > 0.98


@pytest.mark.parametrize("query,label,least", [(queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.93)])
def test_labels_of_held_out_documents(spark, small_folder, query, label, least):
    judged = query(spark, small_folder).join(queries.table(spark, small_folder, "labels"), "doc_id").where("held_out").toPandas()
    assert (judged[label] == judged.predicted).mean() > least


def test_code_lengths_are_those_of_a_probability(draw):
    """Over all next bytes, the code lengths after any context make a distribution with at most the escapes lost."""
    trees = language_id.ContextTrees({"xx": ["abracadabra abra"], "yy": ["hocus pocus"]})
    for context in (b"abr", b"zzz", b"cus"):
        codes = np.array([int.from_bytes(context + bytes([c]), "big") for c in range(256)], np.uint32)
        total = np.exp2(-trees.bits(codes).astype(float)).sum(axis=0)
        assert (total <= 1.0001).all() and (total > 0.3).all()


def test_models_take_odd_rows(odd_docs, no_docs):
    model = language_id.fit(odd_docs)
    found = {r.doc_id: r for r in language_id.identify(odd_docs, model).collect()}
    assert [found[k].lang_pred for k in (0, 1, 2, 3)] == ["und", "und", "und", "en"]
    assert found[3].line == 7 and found[3].score == 1.0
    assert language_id.fit(no_docs) is None and language_id.identify(odd_docs, None).where("lang_pred <> 'und'").count() == 0
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality", "cast(doc_id % 2 as int) toxic")
    for part in (quality, toxicity):
        for learned in (labels, labels.limit(0)):
            scores = part.score(odd_docs, part.fit(odd_docs, learned)).collect()
            assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)


def test_misspelled_and_quoted_terms_weigh_less():
    """The abusive terms and sentences are made up for the test."""
    model = toxicity.ToxicityModel({"blockhead": 0.9, "twit": 0.9}, frozenset({"blackhead"}), misspelled=0.7)
    plain, near, quoted, short, ordinary, clean = model.scores(
        ["you blockheads", "you blokhead", 'they wrote "blockhead" there', "a twist", "a blackhead", "a block ahead"]
    )
    assert plain == pytest.approx(0.9) and near == pytest.approx(0.63) and quoted == pytest.approx(0.27)
    assert short == ordinary == clean == 0


def test_weight_of_misspelled_terms_is_learned(draw):
    """The abusive term and the sentences are made up for the test."""
    plain = [f"w{k}x" for k in range(300)]
    letters = "abcdefghijkl"
    terms = ["numbskull"] * 60 + [f"{c}umbskull" for c in letters]
    abusive = [" ".join([*draw.choices(plain, k=8), term, *draw.choices(plain, k=8)]) for term in terms]
    harmless = [" ".join(draw.choices(plain, k=17)) for _ in range(400)]
    model = toxicity.learn(abusive, harmless)
    assert model.misspelled == 1 and model.scores(["what a numbskxll he is", "what a nice day it is"]).round().tolist() == [1, 0]
    # The same kind of words in clean texts, each a word of its own, make a misspelling tell less.
    alike = [f"{text} n{c}mbskull" for text, c in zip(harmless, letters)]
    assert toxicity.learn(abusive, harmless + alike).misspelled < 0.7


def test_top_k_equals_brute_force(spark):
    draw = np.random.RandomState(4)
    vectors = [(k, [float(x) for x in draw.normal(0, 0.2, 8).round(1)]) for k in range(700)]
    vectors += [(900, None), (901, [1.0, float("nan")] * 4), (902, [0.5] * 3), (903, [0.25] * 3), (904, [float("inf")] * 8)]
    rows = top_k.quantised(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), "embedding", 256)
    found = top_k.search(rows, rows.where("vec_id % 50 = 0 or vec_id = 902"), 5)
    whole = {k: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for k, v in vectors[:700]}
    expected = [(902, 1, 903, 3 * 128 * 64)]
    for q in range(0, 700, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_k.search(rows.limit(0), rows.limit(0), 5).count() == 0
