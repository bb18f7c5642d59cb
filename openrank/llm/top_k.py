"""Exact top-k search by inner product over a bit-sliced index.

The index keeps, for every dimension, one bitmap over the rows for each bit
of the quantised value. Bitmap additions give all rows' scores at once, up
to a known error from the bits left out. The k-th best score is read off the
slices from the most significant one down; only rows that the error leaves
in doubt are scored exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32_768
QUERY_ROWS = 256
# Low bits of each value that the index leaves out.
DROPPED_BITS = 3


def _add(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sum of two stacks of bit-sliced numbers, one slice longer than they are; slices are the second axis."""
    out = np.empty((x.shape[0], x.shape[1] + 1, x.shape[2]), np.uint64)
    carry = np.zeros((x.shape[0], x.shape[2]), np.uint64)
    for k in range(x.shape[1]):
        a, b = x[:, k], y[:, k]
        differ = a ^ b
        out[:, k] = differ ^ carry
        carry = (a & b) | (differ & carry)
    out[:, -1] = carry
    return out


def _total(numbers: np.ndarray) -> np.ndarray:
    """Sum of a stack of bit-sliced numbers, as slices."""
    while len(numbers) > 1:
        if len(numbers) % 2:
            numbers = np.concatenate([numbers, np.zeros_like(numbers[:1])])
        numbers = _add(numbers[::2], numbers[1::2])
    return numbers[0]


class BitSlicedIndex:
    """Integer vectors of one length, held as bitmaps of their values' bits."""

    def __init__(self, vectors: np.ndarray, dropped_bits: int = DROPPED_BITS):
        self._vectors, self._dropped = vectors, dropped_bits
        self._least = vectors.min(axis=0)
        values = (vectors - self._least) >> dropped_bits
        self._bits = max(1, int(values.max()).bit_length())
        padded = np.zeros((-len(values) % 64 + len(values), values.shape[1]), np.int64)
        padded[: len(values)] = values
        slices = [np.packbits(np.ascontiguousarray(((padded >> b) & 1).astype(np.uint8).T), axis=1, bitorder="little").view(np.uint64) for b in range(self._bits)]
        self._slices = np.stack(slices, axis=1)
        self._rows = np.packbits(np.arange(len(padded)) < len(values), bitorder="little").view(np.uint64)

    def _scores(self, query: np.ndarray) -> np.ndarray:
        """Slices of the sum over dimensions of |q| times the value, or times its complement where q is negative."""
        weights, total = np.abs(query), None
        signed = np.where((query < 0)[:, None, None], ~self._slices, self._slices)
        for bit in range(int(weights.max()).bit_length() - 1, -1, -1):
            chosen = signed[(weights >> bit) & 1 == 1]
            part = _total(chosen) if len(chosen) else np.zeros((1, len(self._rows)), np.uint64)
            if total is None:
                total = part
                continue
            total = np.concatenate([np.zeros((1, len(self._rows)), np.uint64), total])
            size = max(len(total), len(part))
            total, part = (np.concatenate([x, np.zeros((size - len(x), len(self._rows)), np.uint64)]) for x in (total, part))
            total = _add(total[None], part[None])[0]
        return total if total is not None else np.zeros((1, len(self._rows)), np.uint64)

    def _kth(self, scores: np.ndarray, k: int) -> int:
        """The k-th largest of the scores, found bit by bit from the top."""
        above, level, value = 0, self._rows, 0
        for bit in range(len(scores) - 1, -1, -1):
            ones = level & scores[bit]
            count = int(np.bitwise_count(ones).sum())
            if above + count >= k:
                level, value = ones, value | 1 << bit
            else:
                above, level = above + count, level & ~scores[bit]
        return value

    def _at_least(self, scores: np.ndarray, value: int) -> np.ndarray:
        """Rows whose score reaches a value."""
        more, equal = np.zeros_like(self._rows), self._rows
        for bit in range(len(scores) - 1, -1, -1):
            if value >> bit & 1:
                equal = equal & scores[bit]
            else:
                more, equal = more | (equal & scores[bit]), equal & ~scores[bit]
        found = more | equal
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little"))

    def candidates(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold the k best exact scores, ties included, with those scores."""
        rows = np.arange(len(self._vectors))
        if len(self._vectors) > k:
            scores = self._scores(query)
            # Left-out bits move a score by less than this many units of the index.
            doubt = int(np.abs(query).sum())
            rows = self._at_least(scores, max(0, self._kth(scores, k) - doubt))
        return rows, self._vectors[rows] @ query


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's k best rows by integer inner product.

    Both sides hold ``vec_id`` and ``values``, an array of integers. Ties go to
    the smaller ``vec_id``; a row never answers a query of its own id. Only
    vectors of equal length meet. Null ids and null or empty arrays take no part.

    Rows are dealt into blocks of about ``BLOCK_ROWS`` and queries into blocks
    of ``QUERY_ROWS``; one task answers one query block from one row block.
    """
    usable = "vec_id is not null and size(values) > 0"
    rows, asked = vectors.where(usable).select("vec_id", "values"), queries.where(usable).select("vec_id", "values").dropDuplicates(["vec_id"])
    blocks, batches = -(-rows.count() // BLOCK_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1
    block, batch = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int")
    index_side = rows.select("*", F.lit(False).alias("asks"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    query_side = asked.select("*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), batch.alias("batch"))

    def answers(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(parts)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        values = table.column("values").combine_chunks()
        lengths = np.diff(values.offsets.to_numpy())
        for length in np.unique(lengths):
            mine, theirs = np.flatnonzero((lengths == length) & ~asks), np.flatnonzero((lengths == length) & asks)
            if not len(mine) or not len(theirs):
                continue
            matrix = [np.array(values.take(pa.array(x)).flatten(), np.int64).reshape(-1, length) for x in (mine, theirs)]
            index, found = BitSlicedIndex(matrix[0]), []
            for query_id, query in zip(ids[theirs], matrix[1]):
                at, scores = index.candidates(query, k + 1)
                others = ids[mine[at]] != query_id
                at, scores = mine[at[others]], scores[others]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[at[best]], scores[best]))
            columns = [np.concatenate(x) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    dealt = index_side.unionByName(query_side).repartitionById(blocks * batches, F.col("block") * batches + F.col("batch"))
    best = dealt.mapInArrow(answers, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id, values``: each component x as floor(scale * x); vectors with a null, NaN or infinite component are left out."""
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("values"))
