"""Pack tokenized documents into training sequences by best-fit decreasing.

Pieces are placed from the longest to the shortest, each into the open
sequence with the least room that still holds it. A segment tree over the
amounts of room finds that sequence in logarithmic time.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from openrank.llm.batches import text_slices
from openrank.llm.pieces import library_encoder

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces packed together by one task. Each such group leaves a few sequences part-filled.
GROUP_PIECES = 100_000


class Rooms:
    """Open sequences by the room left in them, from 0 to ``capacity``."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._size)
        self._open: list[list[int]] = [[] for _ in range(self._size)]

    def put(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        node = room + self._size
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and that room."""
        node = length + self._size
        if not self._any[node]:
            while node > 1 and (node & 1 or not self._any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._size:
                node = 2 * node + (not self._any[2 * node])
        room = node - self._size
        sequence = self._open[room].pop()
        if not self._open[room]:
            self._any[node] = 0
            node >>= 1
            while node and not (self._any[2 * node] or self._any[2 * node + 1]):
                self._any[node] = 0
                node >>= 1
        return sequence, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; equal lengths are placed in the order given."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, opened = Rooms(capacity), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        found = rooms.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[k], offset[k] = found[0], capacity - found[1]
        if found[1] > length:
            rooms.put(found[1] - length, found[0])
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encode each text, close it with ``end_id`` and cut what is longer than ``capacity``.

    All pieces of a cut document have ``capacity`` ids, except that the first
    may have fewer. A null text counts as empty and gives one piece with
    ``end_id``. Repeated rows give repeated pieces. ``with_ids`` adds the ids.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = library_encoder(tokenizer)
        for batch in text_slices(batches):
            ids, offsets = encoder.ids(batch.column("text"), end_id)
            counts = np.diff(offsets)
            n = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), n)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            stop = counts[doc] - (n[doc] - 1 - number) * capacity
            start = np.maximum(0, stop - capacity)
            at = offsets[:-1][doc]
            parts = [ids[a:b] for a, b in zip(at + start, at + stop)]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(number, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(stop - start, pa.int64()), "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(parts, pa.list_(pa.int64()))} if with_ids else {}))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(pieces, PIECE + ", ids array<long>" * with_ids)


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The rows are stored once and dealt at random into groups of about
    ``group_pieces``, each packed by one task, so memory stays bounded and the
    lengths in every group are alike.
    """
    stored = pieces.drop("sequence_id", "offset", "packing_group").checkpoint()
    groups = -(-stored.count() // group_pieces) or 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            table = pa.Table.from_batches(rows)
            group = table.column("packing_group")[0].as_py()
            sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
            table = table.drop_columns(["packing_group"]).append_column("sequence_id", pa.array(sequence + (group << 40)))
            yield from table.append_column("offset", pa.array(offset)).to_batches()

    group = F.pmod(F.xxhash64(*(c for c in ("doc_id", "piece") if c in stored.columns), "length"), F.lit(groups)).cast("int")
    dealt = stored.withColumn("packing_group", group).repartitionById(groups, F.col("packing_group"))
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in stored.columns]
    schema = StructType([*stored.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.sortWithinPartitions(F.desc("length"), *order).mapInArrow(packed, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each packed sequence, from pieces that carry theirs."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
