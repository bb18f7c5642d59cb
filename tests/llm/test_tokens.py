"""Token files, BPE and packing against the tokenizers library and exact round trips."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from openrank.llm import bpe, packing, token_files
from openrank.sources.scratch import new_work_folder


def ids_of(path, texts, end=()):
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*e.ids, *end] for e in found]


@pytest.mark.parametrize("bits", [1, 3, 16, 17, 32])
def test_bits_unpack_from_any_place(bits):
    ids = np.random.RandomState(bits).randint(0, 2**bits, 1000).astype(np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == -(-1000 * bits // 8)
    for a, b in ((0, 1000), (63, 65), (500, 500), (999, 1000)):
        assert token_files.unpack(data, bits, a, b).tolist() == ids[a:b].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_every_document(spark, odd_docs, tokenizer, name):
    folder = new_work_folder(spark, "files")
    token_files.write_token_files(odd_docs, folder, tokenizer(name), 2)
    rows = odd_docs.orderBy("doc_id").collect()
    expected = ids_of(tokenizer(name), [r.text for r in rows], [2])
    found = sorted(token_files.read_documents(spark, folder).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.ids) for r in found] == [(r.doc_id, e) for r, e in zip(rows, expected)]
    assert [r.start for r in found] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [r.doc_id for r in token_files.read_documents(spark, folder, 4, 5).orderBy("doc_id").collect()] == [4, 5]
    digests = {r.start: r.ids_crc32 for r in token_files.read_digests(spark, folder).collect()}
    assert digests == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found}


def test_bpe_equals_the_library_both_ways(odd_docs, no_docs, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    rows = odd_docs.collect()
    encoded = bpe.encode(odd_docs, path)
    assert [r.ids for r in encoded.collect()] == ids_of(path, [r.text for r in rows])
    assert [r.text for r in bpe.decode(encoded, path).collect()] == [r.text or "" for r in rows]
    assert bpe.round_trip_digests(no_docs, path).count() == 0


def test_streamed_tokens_are_final_and_leave_within_the_lookahead(draw):
    for _ in range(300):
        names, lengths, merges = ["a", "b", "c"], {0: 1, 1: 1, 2: 1}, []
        for _ in range(draw.randint(1, 12)):
            left, right = draw.choice(names), draw.choice(names)
            if left + right not in names:
                merges.append((names.index(left), names.index(right), len(names)))
                lengths[len(names)] = len(left + right)
                names.append(left + right)
        table = bpe.Merges(merges, lengths)
        symbols, taken, left = draw.choices(range(3), k=60), [], 0

        def feed():
            for symbol in symbols:
                assert len(taken) - left <= table.lookahead + max(lengths.values())
                taken.append(symbol)
                yield symbol

        tokens = []
        for token in table.stream(feed()):
            tokens.append(token)
            left += lengths[token]
        assert tokens == table.merge(symbols)


def test_tokens_leave_inside_an_ordinary_word(tokenizer):
    encoder, taken = bpe.load(tokenizer("byte_bpe_50k.json")), []
    word = "counterrevolutionaries"
    tokens = encoder.merges.stream(taken.append(b) or encoder._bytes[b] for b in word.encode())
    next(tokens)
    assert len(taken) < len(word)


def test_a_broken_character_decodes_like_the_library(tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    ids = ids_of(path, ["漢字 \U0001f600"])[0]
    for cut in range(len(ids)):
        assert "".join(bpe.load(path).decode(np.array(ids[:cut], int), 1)) == Tokenizer.from_file(path).decode(ids[:cut], skip_special_tokens=False)


def test_best_fit_takes_the_tightest_room(draw):
    lengths = np.array([draw.randint(1, 50) for _ in range(400)])
    sequence, offset = packing.best_fit(lengths, 50)
    room, expected = [], []
    for k in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[k]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 50) - lengths[k])
        expected.append(50 - room[-1] - lengths[k])
    assert offset[np.argsort(-lengths, kind="stable")].tolist() == expected
    assert sequence.max() + 1 == len(room)


def test_packed_sequences_hold_every_id_once(odd_docs, no_docs, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    packed = packing.pack_pieces(packing.token_pieces(odd_docs, path, 2, 64, with_ids=True), 64, group_pieces=500)
    rows = packed.collect()
    assert sorted(i for r in packing.sequences(packed).collect() for i in r.ids) == sorted(i for e in ids_of(path, [r.text for r in odd_docs.collect()], [2]) for i in e)
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64
    assert all(r.length == 64 for r in rows if r.piece > 0)
    assert packing.pack_pieces(packing.token_pieces(no_docs, path, 2, 64), 64).count() == 0
