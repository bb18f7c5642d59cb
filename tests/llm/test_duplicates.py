"""Repeated passages, near duplicates and fingerprints against brute force on made-up texts."""

import re

from openrank.llm import fingerprints, line_dedup, near_dedup
from openrank.llm.components import components
from tests.llm.conftest import sentence


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def edited(draw, text, share):
    return " ".join("new" + w if draw.random() < share else w for w in text.split(" "))


def test_near_duplicates_equal_brute_force(spark, draw):
    texts = [sentence(draw, draw.randint(1, 120)) for _ in range(40)]
    # A large group of near copies, each edited on its own, around the threshold.
    texts += [edited(draw, texts[0] + " " + texts[1], draw.choice([0, 0.01, 0.03, 0.06])) for _ in range(150)] + texts[:20]
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_copies_that_match_only_their_original_are_one_group(spark, draw, monkeypatch):
    words = sentence(draw, 300).split(" ")
    texts = []
    for k in range(200):
        at = set(draw.sample(range(0, 300, 4), 6))
        texts.append(" ".join(f"edit{k}" if i in at else w for i, w in enumerate(words)))
    texts.insert(100, " ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block_sets in (near_dedup.BLOCK_SETS, 40):
        monkeypatch.setattr(near_dedup, "BLOCK_SETS", block_sets)
        found = near_dedup.near_duplicates(docs, words=4).collect()
        assert len(found) == 201 and {r.component_id for r in found} == {0}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_dedup.near_duplicates(odd_docs)
    assert found.count() == odd_docs.count() and near_dedup.near_duplicates(no_docs).count() == 0
    by_id = {r.doc_id: (r.component_id, r.kept) for r in found.collect()}
    assert by_id[0] == (0, True) and by_id[5] == (4, False) and by_id[None] == (None, True)


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, 200), (300, 200)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 61)} | {100: 100, 200: 100, 300: 100}


def without_seen_passages(texts, size=50):
    """Each text without the words that lie in ``size`` equal words of an earlier text."""
    seen, out = set(), []
    for text in texts:
        pieces = re.findall(r"\s*\S+", text)
        words = [p.strip() for p in pieces]
        runs = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
        gone = {i for k, run in enumerate(runs) if run in seen for i in range(k, k + size)}
        seen.update(runs)
        out.append("".join(p for i, p in enumerate(pieces) if i not in gone) if gone else text)
    return out


def test_repeated_passages_equal_brute_force(spark, draw):
    passages = [sentence(draw, n).replace(" ", " \n", 3) for n in (49, 50, 51, 57, 80, 200, 700)]
    texts = [sentence(draw, 90), *passages[:3]]
    for _ in range(60):
        # Words of a text's own stand between the passages, so that no neighbour is equal by chance.
        parts = [f"own{draw.random()} {sentence(draw, draw.randint(50, 90))} own{draw.random()}" for _ in range(draw.randint(1, 4))]
        texts.append(" ".join(f"{own} {passage}" for own, passage in zip(parts, draw.sample(passages, len(parts)))))
    texts += texts[5:8]
    found = line_dedup.remove_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate(without_seen_passages(texts)))
    assert all(len(texts[r.doc_id].split()) - len(r.text.split()) == r.removed_words for r in found)


def test_passages_repeated_within_a_text_stay_once(spark, draw):
    passage, own = sentence(draw, 60), sentence(draw, 70)
    texts = [f"{passage} {own} {passage} end", "so " * 400]
    found = line_dedup.remove_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {0: f"{passage} {own} end", 1: " ".join(["so"] * 50)}


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    found = line_dedup.remove_repeated_runs(odd_docs)
    assert found.columns == [*odd_docs.columns, "removed_words"]
    # The long text says the same 977 words over and over; they stay once.
    cut = {r.doc_id: (r.removed_words, len(r.text.split())) for r in found.where("removed_words > 0").collect()}
    assert cut == {6: (60_000 - 977, 978)}
    others = [r for r in odd_docs.collect() if r.doc_id != 6]
    assert sorted(found.drop("removed_words").where("doc_id is null or doc_id <> 6").collect(), key=repr) == sorted(others, key=repr)
    assert line_dedup.remove_repeated_runs(no_docs).count() == 0
    clashing = odd_docs.where("length(text) < 1000").selectExpr("line as row", "source as runs", "text", "doc_id as doc", "doc_id")
    assert sorted(line_dedup.remove_repeated_runs(clashing).drop("removed_words").collect(), key=repr) == sorted(clashing.collect(), key=repr)


def test_fingerprints_follow_the_next_document(odd_docs, no_docs):
    found = fingerprints.fingerprint_edits(odd_docs).collect()
    assert len(found) == odd_docs.count() and fingerprints.fingerprint_edits(no_docs).count() == 0
    prints = {}
    for r in found:
        prints.setdefault(r.doc_id, set()).add(r.fingerprint)
    assert prints[4] == prints[5] and all(len(p) == 1 for p in prints.values())
    assert all(0 <= x <= 1 for r in found for x in (r.near_edited, r.near_next))


def test_near_pairs_are_verified(spark, draw):
    base = sentence(draw, 200)
    texts = [base, edited(draw, base, 0.01), sentence(draw, 200), base]
    pairs = fingerprints.near_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    a, b = shingles(texts[0], 5), shingles(texts[1], 5)
    assert [(r.a, r.b, round(r.similarity, 9)) for r in pairs] == [(0, 1, round(len(a & b) / len(a | b), 9))]


def test_near_pairs_of_a_large_group_equal_brute_force(spark, draw):
    words = sentence(draw, 300).split(" ")
    copies = [" ".join(f"edit{k}" if i in at else w for i, w in enumerate(words)) for k in range(60) for at in [set(draw.sample(range(0, 300, 5), 5))]]
    texts = [*copies[:30], " ".join(words), *copies[30:]]
    sets = [shingles(t, 5) for t in texts]
    likeness = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for b in range(len(texts)) for a in range(b)}
    pairs = fingerprints.near_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), similarity=0.8).collect()
    assert {(r.a, r.b) for r in pairs} == {p for p, x in likeness.items() if x >= 0.8} and len(pairs) >= 60
