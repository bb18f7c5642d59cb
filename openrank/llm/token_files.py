"""Token-id files: every id in the fewest bits its vocabulary needs.

A folder holds Parquet rows, one for each block of whole documents in
ascending ``doc_id`` order. ``data`` is a little-endian bit stream in which
id i takes the bits ``i * bits`` to ``(i + 1) * bits - 1``, so any run of ids
can be unpacked without the ids before it.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openrank.llm.batches import text_slices
from openrank.llm.ordered import lower_bounds, range_of
from openrank.llm.pieces import library_encoder

BLOCK = "id_range int, ids_before long, bits int, first_doc long, last_doc long, doc_ids array<long>, counts array<long>, n_ids long, data binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a bit stream of ``bits`` bits each, filled up to a whole byte."""
    groups = -(-len(ids) // 64)
    lanes = np.zeros(groups * 64, np.uint64)
    lanes[: len(ids)] = ids
    lanes = lanes.reshape(groups, 64)
    words = np.zeros((groups, bits), np.uint64)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= lanes[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, k] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a bit stream, reading only their bytes."""
    first, last = start // 64, -(-stop // 64)
    raw = bytes(memoryview(data)[first * bits * 8 : last * bits * 8])
    words = np.frombuffer(raw.ljust((last - first) * bits * 8, b"\0"), "<u8").reshape(last - first, bits)
    lanes, mask = np.empty((last - first, 64), np.uint64), np.uint64(2**bits - 1)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        lanes[:, k] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            lanes[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    return (lanes & mask).reshape(-1)[start - first * 64 : stop - first * 64].astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write its ids, each document closed by ``end_id``, to a new folder.

    Null and empty texts hold only ``end_id``; rows with a null ``doc_id`` come
    first, repeated ids follow each other ordered by text. Only ``doc_id`` and
    ``text`` are read. Texts are shuffled once, by ranges of ids.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = lower_bounds(rows, "doc_id")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, vocabulary = library_encoder(tokenizer)
        bits, before = max(1, (max(vocabulary - 1, end_id)).bit_length()), 0
        for batch in text_slices(batches):
            ids, offsets = encoder.ids(batch.column("text"), end_id)
            doc_ids = batch.column("doc_id")
            yield pa.RecordBatch.from_pydict({
                "id_range": batch.column("id_range")[:1], "ids_before": [before], "bits": pa.array([bits], pa.int32()),
                "first_doc": doc_ids[:1], "last_doc": doc_ids[-1:],
                "doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())), "counts": pa.array([np.diff(offsets)], pa.list_(pa.int64())),
                "n_ids": pa.array([len(ids)], pa.int64()), "data": pa.array([pack(ids, bits)], pa.binary()),
            })
            before += len(ids)

    dealt = rows.withColumn("id_range", range_of(F.col("doc_id"), bounds)).repartitionById(len(bounds) + 1, F.col("id_range"))
    dealt.sortWithinPartitions("doc_id", "text").mapInArrow(blocks, BLOCK).write.parquet(folder)


def read_documents(spark: SparkSession, folder: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """Documents of a folder as ``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before.

    ``low`` and ``high`` limit the ids read; other blocks are skipped by their
    Parquet statistics and other documents in a block are never unpacked.
    """
    return _read(spark, folder, low, high, "ids array<long>", lambda ids: ids)


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_documents``, with ``ids_crc32`` (of the ids as little-endian 32-bit integers) in place of the ids."""
    return _read(spark, folder, None, None, "ids_crc32 long", zlib.crc32)


def _read(spark: SparkSession, folder: str, low: int | None, high: int | None, column: str, value) -> DataFrame:
    blocks, name = spark.read.schema(BLOCK).parquet(folder), column.split()[0]
    totals = {r["id_range"]: r["n"] for r in blocks.groupBy("id_range").agg(F.sum("n_ids").alias("n")).collect()}
    starts = np.append(0, np.cumsum([totals.get(k, 0) for k in range(max(totals, default=0) + 1)])).tolist()
    if low is not None:
        blocks = blocks.where(F.col("last_doc") >= low)
    if high is not None:
        blocks = blocks.where(F.col("first_doc") <= high)
    kind = pa.list_(pa.int64()) if "array" in column else pa.int64()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ends = np.cumsum(b["counts"])
                wanted = [k for k, d in enumerate(b["doc_ids"]) if (low is None or (d is not None and d >= low)) and (high is None or (d is not None and d <= high))]
                if not wanted:
                    continue
                first = int(ends[wanted[0]] - b["counts"][wanted[0]])
                ids = unpack(b["data"], b["bits"], first, int(ends[wanted[-1]]))
                begin = starts[b["id_range"]] + b["ids_before"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([b["doc_ids"][k] for k in wanted], pa.int64()),
                    "start": pa.array([begin + int(ends[k]) - b["counts"][k] for k in wanted], pa.int64()),
                    "n_tokens": pa.array([b["counts"][k] for k in wanted], pa.int64()),
                    name: pa.array([value(ids[int(ends[k]) - b["counts"][k] - first : int(ends[k]) - first]) for k in wanted], kind),
                })

    return blocks.mapInArrow(documents, f"doc_id long, start long, n_tokens long, {column}")
