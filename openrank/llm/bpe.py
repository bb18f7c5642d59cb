"""Byte-level BPE as a streaming transducer, and the way back from ids to text.

A list of tokens is what the merges make of a text exactly if they make each two
neighbours of it out of those two alone. So the last token of every prefix
follows from the prefixes before it, byte by byte. A later token can only begin
where the bytes since then begin some token; what the token lists up to all such
places share is final and leaves at once, also inside a word. In any case a token is
final with the sufficient lookahead beyond its end in view: the longest chain of
merges that decide about one another. So a word of any length takes constant memory.
"""

import codecs
import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.llm.batches import ranges, text_slices
from openrank.llm.pieces import PieceEncoder

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern of byte-level BPE vocabularies, with white space spelled out.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the others, in order, for those from U+0100.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Merges:
    """A merge list over token ids, and its sufficient lookahead in bytes.

    ``merges``: (left, right, merged) in rank order; ``lengths``: bytes of each token.
    """

    def __init__(self, merges: list[tuple[int, int, int]], lengths: dict[int, int]):
        self.ranks = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(merges)}
        self._lengths = lengths
        self.lookahead = self._sufficient_lookahead(merges)
        self._spelled = {t: [t] for t, length in lengths.items() if length == 1}
        for a, b, c in merges:
            self._spelled[c] = self._spelled[a] + self._spelled[b]
        # The trie of all tokens, with one entry for each node and next symbol.
        self._next, self._token = {}, {}
        for token, spelled in self._spelled.items():
            node = 0
            for symbol in spelled:
                node = self._next.setdefault(node << 32 | symbol, len(self._next) + 1)
            self._token[node] = token
        self._adjoin = lru_cache(1 << 18)(self._adjoining)

    def _sufficient_lookahead(self, merges: list[tuple[int, int, int]]) -> int:
        """Longest reach to the right of a token's end that can decide whether it stays a token.

        ``reach[t]`` covers the merges seen so far that take t as their left part:
        the bytes of the right part, and what can in turn take those away first.
        """
        last: dict[int, int] = {}
        reach: dict[int, int] = {}
        for a, b, c in merges:
            part, beyond = b, reach.get(b, 0)
            while part in last:
                part = last[part]
                beyond = max(beyond, reach.get(part, 0))
            reach[a] = max(reach.get(a, 0), self._lengths[b] + beyond)
            last.setdefault(c, b)
        return max(reach.values(), default=0)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a list of byte tokens: lowest rank first, then leftmost."""
        ranks, n = self.ranks, len(symbols)
        symbols, after, before = [*symbols], [*range(1, n + 1)], [*range(-1, n - 1)]
        queue = [(*found, k, pair) for k, pair in enumerate(zip(symbols, symbols[1:])) if (found := ranks.get(pair))]
        queue = [(rank, k, merged, pair) for rank, merged, k, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, k, merged, pair = heapq.heappop(queue)
            right = after[k]
            if right >= n or symbols[k] != pair[0] or symbols[right] != pair[1]:
                continue
            symbols[k], symbols[right], after[k] = merged, -1, after[right]
            if after[right] < n:
                before[after[right]] = k
                if found := ranks.get((merged, symbols[after[right]])):
                    heapq.heappush(queue, (found[0], k, found[1], (merged, symbols[after[right]])))
            if before[k] >= 0 and (found := ranks.get((symbols[before[k]], merged))):
                heapq.heappush(queue, (found[0], before[k], found[1], (symbols[before[k]], merged)))
        return [s for s in symbols if s >= 0]

    def _adjoining(self, left: int | None, right: int) -> bool:
        """Whether two tokens stay as they are side by side."""
        pair = [right] if left is None else [left, right]
        return self.merge([symbol for token in pair for symbol in self._spelled[token]]) == pair

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a stream of byte tokens, each emitted as soon as no further byte can change it."""
        # For each prefix since the last emitted token: its last token, and where its first one ends.
        last: list[int | None] = [None]
        first = [0]
        # Where a token that is still open may begin, and its node in the trie.
        begun = [(0, 0)]
        for symbol in symbols:
            still, found = [], None
            for start, node in begun:
                node = self._next.get(node << 32 | symbol)
                if node is None:
                    continue
                still.append((start, node))
                if found is None and (token := self._token.get(node)) is not None and self._adjoin(last[start], token):
                    found = start, token
            begun = [*still, (len(last), 0)]
            first.append(first[found[0]] or len(last))
            last.append(found[1])
            while (end := first[-1]) and (len(last) - 1 - end >= self.lookahead or all(first[start] == end for start, _ in begun)):
                yield last[end]
                last, first = last[end:], [0]
                for place in range(1, len(last)):
                    start = place - self._lengths[last[place]]
                    # A prefix whose tokens disagree with the emitted one cannot be part of the text's tokens.
                    first.append((first[start] or place) if start >= 0 else -1)
                begun = [(start - end, node) for start, node in begun if start >= end and first[start - end] >= 0]
        rest, place = [], len(last) - 1
        while place:
            rest.append(last[place])
            place -= self._lengths[last[place]]
        yield from reversed(rest)


class ByteBPE:
    """Encoder and decoder for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters, vocabulary = byte_letters(), stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        texts = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in special}
        texts |= {i: content.encode() for content, i in special.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.merges = Merges([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], {i: len(t) for i, t in texts.items()})
        self._bytes = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self._special = special
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.lengths = np.zeros(max(texts, default=0) + 1, np.int64)
        for i, t in texts.items():
            self.lengths[i] = len(t)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._flat = np.frombuffer(b"".join(texts.get(i, b"") for i in range(len(self.lengths))), np.uint8)
        self.encoder = PieceEncoder(lambda pieces: [np.fromiter(self.encode(p), "<u4").tobytes() for p in pieces], [*special])

    def encode(self, text: str) -> Iterator[int]:
        """The ids of one text; strings of special tokens give their ids."""
        for part in self._specials.splititer(text) if self._specials else [text]:
            if part in self._special:
                yield self._special[part]
                continue
            for word in SPLIT.finditer(part):
                yield from self.merges.stream(map(self._bytes.__getitem__, word[0].encode()))

    def decode(self, ids: np.ndarray, step: int = 65_536) -> Iterator[str]:
        """The text of some ids, piece by piece; a character cut by a token's end is held until it is whole.

        Bytes that are not UTF-8 give U+FFFD, as in the ``tokenizers`` library.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for k in range(0, len(ids), step):
            part = ids[k : k + step]
            yield machine.decode(self._flat[ranges(self._starts[part], self.lengths[part])].tobytes())
        yield machine.decode(b"", True)


_loaded: dict[str, ByteBPE] = {}


def load(path: str) -> ByteBPE:
    """The tokenizer of a file, built once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteBPE(path)
    return _loaded[path]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` of every text; a null or empty text has no ids. Repeated rows are kept."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, offsets = load(tokenizer).encoder.ids(batch.column("text"))
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": found})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, ids array<long>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, text`` from rows of ids; null ids give an empty text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(load(tokenizer).decode(np.array(i or [], np.int64))) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(rows, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text, decode the ids again, and digest both; no ids leave the task.

    ``ids_sha256`` is over little-endian unsigned 32-bit integers, ``decoded_sha256`` over UTF-8.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bpe = load(tokenizer)
            ids, offsets = bpe.encoder.ids(batch.column("text"))
            parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            decoded = []
            for part in parts:
                digest = hashlib.sha256()
                for text in bpe.decode(part):
                    digest.update(text.encode())
                decoded.append(digest.hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string()), "decoded_sha256": pa.array(decoded, pa.string()),
            })

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, schema)
