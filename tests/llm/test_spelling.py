"""Spelling variants against brute force on made-up words."""

import re
import zlib
from collections import Counter

import pytest

from openrank.llm import spelling


def apart_by_one(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def brute_force(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if apart_by_one(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)

    def root(word):
        return root(out[word][0]) if out[word][0] else word

    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


@pytest.fixture()
def vocabulary(draw):
    words = {"".join(draw.choices("abcé", k=draw.randint(1, 9))) for _ in range(500)}
    words |= {"starting" + x for x in "abcdefgh"} | {"x" * 3000, "x" * 3001, "x" * 2999 + "y", "ÿ", "þ"}
    return {w: draw.choice([1, 2, 3, 5, 9, 20, 41, 100]) for w in words}


@pytest.mark.parametrize("part_words", [spelling.PART_WORDS, 40])
def test_variants_equal_brute_force(spark, vocabulary, part_words):
    rows = spark.createDataFrame([*vocabulary.items(), (None, 3)], "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows, part_words=part_words).collect()}
    assert found == brute_force(vocabulary)


def test_words_lose_letters_by_checksum(odd_docs, no_docs):
    expected = Counter()
    for row in odd_docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if row.doc_id is None else row.doc_id}:{run}".encode())
            expected[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 5 == 0 else run] += 1
    assert {r.word: r.n for r in spelling.word_counts(odd_docs, flaw=5).collect()} == expected
    assert spelling.spelling_variants(spelling.word_counts(no_docs)).count() == 0
