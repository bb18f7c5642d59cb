"""MinHash fingerprints of documents: likeness from signatures, near pairs from joined bands.

A fingerprint holds, for each of 128 universal hash permutations, 16 bits of
the least value among the text's word shingles. The share of equal places
estimates the Jaccard similarity of two texts' shingle sets.
"""

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.llm.batches import text_slices
from openrank.llm.ordered import lower_bounds, range_of
from openrank.llm.shingles import distinct_sets, minhash, shingle_hashes

PERMUTATIONS = 128
SHINGLE_WORDS = 5


def signatures(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A signature row for each text, and whether it has any shingle."""
    hashes, offsets = shingle_hashes(texts, words)
    return minhash(hashes, offsets, PERMUTATIONS), offsets[1:] > offsets[:-1]


def _encoded(rows: np.ndarray, full: np.ndarray) -> list[str]:
    return [base64.b64encode(r.tobytes()).decode() if f else "" for r, f in zip(rows, full)]


def _likeness(a: np.ndarray, a_full: np.ndarray, b: np.ndarray, b_full: np.ndarray) -> np.ndarray:
    return np.where(a_full & b_full, (a == b).mean(axis=1), (a_full == b_full).astype(float))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a version whose last third comes from the next document.

    Documents are taken in descending ``doc_id`` (null ids last, equal ids by
    text), the first follows the last. The last floor(n/3) characters of a
    text are replaced by as many from the start of the next one, or all it
    has. Null texts count as empty. Two texts without words are alike (1.0),
    one with and one without are not (0.0). Other columns are ignored.

    Texts are shuffled once, into ranges of ids; the first document of each
    range also goes to the range before it, whose last document needs it.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = lower_bounds(rows, "place")
    n = len(bounds) + 1
    firsts = sorted((r["range"], r["first"]) for r in rows.groupBy(range_of(F.col("place"), bounds).alias("range")).agg(F.max("place").alias("first")).collect())
    own = range_of(F.col("place"), bounds)
    # One entry for each range: the range above it, where its first document is the successor.
    above = {r: firsts[(k + 1) % len(firsts)][0] for k, (r, _) in enumerate(firsts)}
    also = F.element_at(F.lit([above.get(r, 0) for r in range(n)]), own + 1)
    copies = F.when(F.col("place").isin([first for _, first in firsts]), F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")), F.struct(also.alias("range"), F.lit(True).alias("guest")))).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    dealt = rows.select("place", "doc_id", "text", F.explode(copies).alias("copy")).select("copy.range", "copy.guest", "place", "doc_id", "text")
    ordered = dealt.repartitionById(n, F.col("range")).sortWithinPartitions("guest", F.desc("place"), "text")
    return ordered.mapInArrow(_fingerprint_rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one range in order, then the first row of the next range as a guest."""
    held: tuple[int | None, str] | None = None
    ended = False
    for batch in text_slices(batches):
        ids, texts = ([] if held is None else [held[0]]), ([] if held is None else [held[1]])
        for guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("guest", "doc_id", "text"))):
            if not ended:
                ids.append(doc_id)
                texts.append(text)
            ended |= guest
        held = (ids[-1], texts[-1]) if not ended else None
        if len(texts) > 1:
            yield _compared(ids[:-1], texts)
        if ended:
            break


def _compared(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Every text but the last, compared with its edited version and its successor."""
    edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(texts, texts[1:])]
    plain, full = signatures(pa.array(texts, pa.string()))
    changed, changed_full = signatures(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": pa.array(_encoded(plain[:-1], full[:-1]), pa.string()),
        "edited_fingerprint": pa.array(_encoded(changed, changed_full), pa.string()),
        "near_edited": _likeness(plain[:-1], full[:-1], changed, changed_full),
        "near_next": _likeness(plain[:-1], full[:-1], plain[1:], full[1:]),
    })


def near_pairs(docs: DataFrame, similarity: float = 0.8, band_rows: int = 4) -> DataFrame:
    """Pairs of distinct texts that share a signature band and whose shingle sets reach ``similarity``.

    Equal texts are one row here: ``a`` and ``b`` are the smallest ids of two
    texts, so copies never multiply the pairs. Texts without words have no
    pair. All texts of a band are compared with each other, so a group of n
    near copies gives up to n (n - 1) / 2 pairs. With bands of four rows, a pair
    at 0.8 shares one with a probability over 99.9999%.
    """
    texts = docs.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("doc_id").alias("id")).where(F.col("id").isNotNull())

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, full = signatures(batch.column("text"))
            ids = batch.column("id").to_numpy(zero_copy_only=False)[full]
            for k in range(0, PERMUTATIONS, band_rows):
                keys = [k.to_bytes(2, "little") + r.tobytes() for r in rows[full, k : k + band_rows]]
                yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "band": pa.array(keys, pa.binary())})

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a"):
            a, b = (distinct_sets(*shingle_hashes(batch.column(c), SHINGLE_WORDS)) for c in ("text_a", "text_b"))
            found = [jaccard(a[0][a[1][i] : a[1][i + 1]], b[0][b[1][i] : b[1][i + 1]]) for i in range(batch.num_rows)]
            keep = pa.array([x >= similarity for x in found], pa.bool_())
            yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"), "similarity": pa.array(found, pa.float64())}).filter(keep)

    banded = texts.mapInArrow(bands, "id long, band binary")
    pairs = banded.toDF("a", "band").join(banded.toDF("b", "band"), "band").where("a < b").select("a", "b").distinct()
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").mapInArrow(verified, "a long, b long, similarity double")


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets given as distinct values."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)
