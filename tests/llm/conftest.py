"""Small made-up documents, odd ones included."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, line int, version string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, empty, blank and very long texts, repeated rows, and columns named like working ones."""
    long_text = " ".join(f"word{k % 977}" for k in range(60_000)) + "\n" + "x" * 50_000
    texts = [None, "", "   \n\t ", "One.", "same text here", "same text here", long_text, "éß 漢字 \U0001f600 don't stop <|endoftext|>  end "]
    rows = [(k, t, "en", None, "mine", 7, "v") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id at all", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    def path(name):
        return os.path.join(os.environ["TOKENIZER_DIR"], name)

    return path


@pytest.fixture()
def draw():
    return random.Random(11)


def sentence(draw, words, syllables=("ka", "lo", "mi", "ter", "un", "vo", "shi", "dra", "pel", "os")):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))
