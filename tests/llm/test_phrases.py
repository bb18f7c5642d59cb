"""Phrase collocations against brute force on made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from openrank.llm import phrases
from openrank.llm.phrases import CountingQuotientFilter


def brute_force(rows, max_words=3, min_count=10, share=50, top=2000):
    counts, totals, out = {}, Counter(), []
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    for lang, f in counts.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside = Counter()
        for p in often:
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    inside[p[k : k + n]] = max(inside[p[k : k + n]], f[p])
        found = []
        for p in often:
            if 100 * inside[p] < share * f[p] or not inside[p]:
                score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture()
def texts(draw):
    words = ["The", "éa", "Éa", "b", "c|", "dd", "e", "漢", "g-h", "x"]
    fixed = ["new york city", "New  York", "out of the box", "once\tupon a time"]
    rows = []
    for k in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(words) for _ in range(draw.randint(0, 40))]
        text = "".join(p + draw.choice([" ", " ", "  ", ", ", ".", "\n", "\t"]) for p in parts)
        rows.append((text, draw.choice(["en", "en", "fr", None])))
    return [*rows, rows[0], (None, "en"), ("", None), (" , ", "xx"), ("only once " * 4, "xx")]


@pytest.mark.parametrize("limits", [{}, {"max_words": 4, "min_count": 3, "share": 80, "top": 7}])
def test_collocations_equal_brute_force(spark, texts, limits, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_GRAMS", 900)
    monkeypatch.setattr(phrases, "HELD_GRAMS", 1_500)
    docs = spark.createDataFrame([(*r, 1, "mine") for r in texts], "text string, lang string, f long, word string")
    found = sorted(map(tuple, phrases.collocations(docs, **limits).collect()))
    assert found == brute_force(texts, **limits) and len(found) > 10


def test_collocations_of_odd_rows(odd_docs, no_docs):
    assert phrases.collocations(no_docs).count() == 0
    rows = [(r.text, r.lang) for r in odd_docs.collect()]
    assert sorted(map(tuple, phrases.collocations(odd_docs).collect())) == brute_force(rows)


def test_scores_are_exact_beyond_64_bits(spark):
    docs = spark.createDataFrame([("a b " * 200_000, "en")] * 3, "text string, lang string")
    top = {r.phrase: (r.a, r.l, r.r, r.score) for r in phrases.collocations(docs, max_words=2).collect()}
    a, word = 600_000 - 3, 600_000
    assert top == {"a b": (word, word, word, 10**6), "b a": (a, word, word, 10**6 * a * a // word**2)}


@pytest.mark.parametrize("size", [0, 5, 3_000, 300_000])
def test_filters_keep_every_gram_and_count(size):
    draw = np.random.RandomState(3)
    grams = draw.randint(0, 2**63, (size, 3), np.int64).astype(np.uint64)
    counts = draw.randint(1, 1000, size)
    whole = CountingQuotientFilter.of_keys(CountingQuotientFilter.permuted(grams), counts)
    parts = [CountingQuotientFilter.from_bytes(f.to_bytes()) for _, f in whole.split(7)]
    if size:
        merged = CountingQuotientFilter.merged([*parts, *parts])
        assert dict(zip(map(tuple, merged.grams().tolist()), merged.counts.tolist())) == {tuple(g): 2 * c for g, c in zip(grams.tolist(), counts.tolist())}
    else:
        assert not parts and len(CountingQuotientFilter.from_bytes(whole.to_bytes()).keys) == 0
