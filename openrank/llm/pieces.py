"""Encode texts through a tokenizer piece by piece, keeping the ids of frequent pieces.

Byte-level BPE never merges across a split of its pattern. Two of these
splits can be found from the bytes alone: before a blank that a visible
character follows, and between an ASCII letter and an ASCII character that is
neither letter nor white space. Pieces cut there repeat a lot, so each is
encoded once and looked up afterwards; the ids are those of the whole text.
"""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from openrank.llm.batches import flat_bytes, ranges, segment_sums

# Pieces kept by a Python worker; when full, it starts again. About 150 bytes each.
KEPT_PIECES = 400_000
_LONGEST_KEPT = 64
_WORDS_AT_ONCE = 200
# Stands for a blank in byte-level vocabularies.
_BLANK_LETTER = "\u0120"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SIGN = np.zeros(256, bool)
_SIGN[33:127] = True
_SIGN &= ~_LETTER
# First bytes that cannot begin a white-space character; C2, E1, E2 and E3 can.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = _VISIBLE[0xC3:0xF5] = True
_VISIBLE[0xE1:0xE4] = False


def cut(texts: pa.Array, whole: pa.Array | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All pieces of the texts, dictionary-encoded, and each text's offsets into them.

    Texts marked in ``whole`` stay in one piece.
    """
    data, offsets = flat_bytes(texts)
    begins = np.zeros(len(data), bool)
    if len(data) > 1:
        begins[:-1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        begins[1:] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
    for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)) if whole is not None else ():
        begins[offsets[k] : offsets[k + 1]] = False
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(data)).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return found.dictionary_encode(), np.searchsorted(starts, offsets)


class PieceEncoder:
    """Ids of texts, given a function that encodes a list of pieces.

    ``special`` strings are matched across pieces, so a text that holds one
    is encoded as a whole.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: list[str], cuts: bool = True):
        self._encode, self._special, self._cuts = encode, special, cuts
        self._kept: dict[str, bytes] = {}

    def ids(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as unsigned 32-bit integers, ``end_id`` after each, and each text's offsets."""
        texts = texts.fill_null("")
        whole = pa.array(np.full(len(texts), not self._cuts))
        for s in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, s))
        found, offsets = cut(texts, whole)
        pieces = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._kept.get, pieces))
        new = [k for k, x in enumerate(ids) if x is None]
        if new:
            if len(self._kept) + len(new) > KEPT_PIECES:
                self._kept = {}
            for k, x in zip(new, self._encode([pieces[k] for k in new])):
                ids[k] = x
                if len(pieces[k]) <= _LONGEST_KEPT:
                    self._kept[pieces[k]] = x
        flat = np.frombuffer(b"".join(ids), "<u4")
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        order = found.indices.to_numpy(zero_copy_only=False)
        out = flat[ranges((np.cumsum(lengths) - lengths)[order], lengths[order])] if len(order) else np.zeros(0, "<u4")
        bounds = np.append(0, np.cumsum(segment_sums(lengths[order], offsets)))
        if end_id is None:
            return out, bounds
        closed = np.full(len(out) + len(texts), end_id, "<u4")
        closed[np.arange(len(out)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = out
        return closed, bounds + np.arange(len(texts) + 1)


_SPLITS = ("'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+",)
_loaded: dict[str, tuple[PieceEncoder, int]] = {}


def library_encoder(path: str) -> tuple[PieceEncoder, int]:
    """Encoder for a ``tokenizers`` file and its vocabulary size, loaded once in each Python worker.

    Texts are cut into pieces only for tokenizers whose pattern is known to split there.
    """
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        before = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
        steps = before.get("pretokenizers", [before])
        known = any((s.get("type") == "ByteLevel" and s.get("use_regex") and not s.get("add_prefix_space")) or s.get("pattern", {}).get("Regex") in _SPLITS for s in steps)

        suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
        edge = np.zeros(tokenizer.get_vocab_size(), bool)
        edge[[i for t, i in tokenizer.get_vocab().items() if (t.endswith(suffix) if suffix else t[0] == _BLANK_LETTER)]] = True

        def each(pieces: list[str]) -> list[bytes]:
            return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        def encode(pieces: list[str]) -> list[bytes]:
            """Plain words are encoded many to a text, which costs far less, and told apart by the ids that begin or end a word."""
            plain = [k for k, p in enumerate(pieces) if p[0] == " " and p[1:].isalpha()]
            lots = [plain[k : k + _WORDS_AT_ONCE] for k in range(0, len(plain), _WORDS_AT_ONCE)] if known else []
            found: list[bytes | None] = [None] * len(pieces)
            for lot, text in zip(lots, tokenizer.encode_batch_fast(["".join(pieces[k] for k in lot) for lot in lots], add_special_tokens=False)):
                ids = np.array(text.ids, "<u4")
                at = np.flatnonzero(edge[ids])
                if len(at) == len(lot):
                    bounds = np.append(0, at + 1) if suffix else np.append(at, len(ids))
                    for k, a, b in zip(lot, bounds[:-1].tolist(), bounds[1:].tolist()):
                        found[k] = ids[a:b].tobytes()
            rest = [k for k, x in enumerate(found) if x is None]
            for k, x in zip(rest, each([pieces[k] for k in rest])):
                found[k] = x
            return found

        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        _loaded[path] = PieceEncoder(encode, special, known), tokenizer.get_vocab_size()
    return _loaded[path]
