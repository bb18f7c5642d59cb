"""Text quality by supervised subword embeddings.

Words and the character n-grams inside them are hashed to learned vectors, and
so is how soon each word repeats, which shows text that only repeats itself. A
document is their mean, and a softmax layer gives its class. Fitting is plain
stochastic gradient descent in numpy over a bounded sample; as everything
after the mean is linear, scoring adds up one number for each feature.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.llm.batches import flat_bytes, segment_sums, text_slices
from openrank.llm.samples import labelled_sample
from openrank.llm.shingles import word_hashes

BUCKET_BITS = 18
GRAMS = (3, 4)
SIZE = 16
EPOCHS = 5
RATE = 0.3
# A word met again among so many words after it is a feature of its own.
ECHO_WORDS = 4
# Labelled documents read when fitting.
SAMPLE_ROWS = 4_000

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, repeats and each n-gram length: all buckets, and each text's offsets into them.

    An n-gram may begin or end with one blank, which marks the word's edge.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    words, offsets = word_hashes(texts)
    yield (words >> shift).astype(np.int64), offsets
    echo, place = np.zeros(len(words), np.int64), np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(ECHO_WORDS, 0, -1):
        echo[back:][(words[back:] == words[:-back]) & (place[back:] >= back)] = back
    yield echo, offsets
    data, offsets = flat_bytes(texts)
    blank = _BLANK[data]
    plain = np.where(blank, 32, data).astype(np.uint64)
    before = np.append(0, np.cumsum(blank))
    last = np.repeat(offsets[1:], np.diff(offsets))
    for n in GRAMS:
        if len(data) < n:
            continue
        size = len(data) - n + 1
        codes = np.zeros(size, np.uint64)
        for k in range(n):
            codes = (codes << np.uint64(8)) | plain[k : k + size]
        inside = (before[n - 1 : n - 1 + size] == before[1 : 1 + size]) & (np.arange(n, n + size) <= last[:size])
        at = np.flatnonzero(inside)
        buckets = (codes[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> shift
        yield buckets.astype(np.int64), np.searchsorted(at, offsets)


class SubwordClassifier:
    """Two-class model; ``weights`` holds each bucket's share in the log-odds of class 1."""

    def __init__(self, texts: list[str], classes: list[int], seed: int = 1):
        draw = np.random.RandomState(seed)
        vectors = draw.uniform(-1 / SIZE, 1 / SIZE, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
        output, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
        rows = []
        for text in texts:
            found, counts = np.unique(np.concatenate([b for b, _ in features(pa.array([text]))]), return_counts=True)
            rows.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
        steps, step = EPOCHS * len(rows), 0
        for _ in range(EPOCHS):
            for k in draw.permutation(len(rows)):
                buckets, share = rows[k]
                mean = share @ vectors[buckets]
                odds = np.exp((z := mean @ output + bias) - z.max())
                error = odds / odds.sum()
                error[classes[k]] -= 1
                rate = RATE * (1 - step / steps)
                back = output @ error
                output -= rate * np.outer(mean, error)
                bias -= rate * 0.1 * error
                if len(buckets):
                    vectors[buckets] -= rate * np.outer(share / (share @ share), back)
                step += 1
        self.weights = (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; without any feature, that of the bias."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, offsets in features(texts):
            total += segment_sums(self.weights[buckets], offsets)
            count += np.diff(offsets)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SubwordClassifier:
    """Learn from up to ``rows`` documents whose ``quality`` label is 0 or 1; without any, all texts score 0.5."""
    found = labelled_sample(docs, labels.where("quality in (0, 1)"), "quality", rows=rows)
    return SubwordClassifier([t for t, _ in found], [int(v) for _, v in found])


def score(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``doc_id, score`` of every whole text; a null text counts as empty. Repeated rows are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(shared.value.scores(batch.column("text")))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, score double")
