"""Phrase collocation mining with counting quotient filters.

A word's id is a 64-bit hash, checked to be free of collisions over all words.
The packed ids of an n-gram are permuted invertibly: the first becomes
evenly spread over all 64 bits, the others stay. The leading bits are the
quotient, everything else is the remainder and is kept in full, so a filter
loses nothing and gives back its n-grams. Each task counts its texts into
sorted filters, cut by quotient; filters of equal quotients are merged.

Longer phrases are counted after shorter ones: one is a candidate only if both
of its shorter parts are frequent. A bitmap of fixed size tells most of the
others apart beforehand; those that slip through are dropped by their counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openrank.llm.batches import flat_bytes, text_slices
from openrank.llm.shingles import mix

UNKNOWN_LANGUAGE = "und"
# Distinct n-grams that one merged filter holds at most, about.
FILTER_GRAMS = 1_000_000
# N-grams that a task gathers before it hands on its filters.
HELD_GRAMS = 1_000_000
# Bits of the map of frequent n-grams: 8 MB at any size of input.
MAP_BITS = 26

_BLANK, _BREAK = b"\t ", b".,;:!?\n\v\f\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(_BLANK)], _KIND[list(_BREAK)] = 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class CountingQuotientFilter:
    """Distinct n-grams of word ids with their counts, sorted by quotient."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts

    @staticmethod
    def permuted(grams: np.ndarray) -> np.ndarray:
        """Spread the first column by the others; a column is a place in the n-gram."""
        keys, spread = grams.copy(), np.zeros(len(grams), np.uint64)
        for column in grams.T[:0:-1]:
            spread = mix(spread + column)
        keys[:, 0] ^= spread
        return keys

    def grams(self) -> np.ndarray:
        """The n-grams; the permutation is its own inverse."""
        return self.permuted(self.keys)

    @classmethod
    def of_keys(cls, keys: np.ndarray, counts: np.ndarray) -> "CountingQuotientFilter":
        """Sort permuted n-grams and add up the counts of equal ones."""
        order = np.argsort(keys[:, 0], kind="stable")
        same = (np.diff(keys[order, 0]) == 0) & (keys[order[1:], 1:] != keys[order[:-1], 1:]).any(axis=1)
        if same.any():
            order = np.lexsort(keys.T[::-1])
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else np.zeros(0, np.int64)
        return cls(keys[first], np.add.reduceat(counts, first) if len(first) else counts)

    def split(self, parts: int) -> Iterator[tuple[int, "CountingQuotientFilter"]]:
        """The filter cut into ranges of the quotient, without empty ones."""
        part = ((self.keys[:, 0] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(part) > 0)), len(part)) if len(part) else [0]
        for x, y in zip(cuts[:-1], cuts[1:]):
            yield int(part[x]), CountingQuotientFilter(self.keys[x:y], self.counts[x:y])

    def to_bytes(self) -> bytes:
        """Slot sizes, remainders and counts; the quotient takes 0 to 2 bytes, whichever is shortest."""
        taken = int(len(self.keys) >= 2**11) + int(len(self.keys) >= 2**18)
        slots = np.bincount((self.keys[:, 0] >> np.uint64(64 - 8 * taken)).astype(np.int64), minlength=256**taken) if taken else [len(self.keys)]
        remainders = np.ascontiguousarray(self.keys.astype(">u8")).view(np.uint8).reshape(len(self.keys), 8 * self.keys.shape[1])[:, taken:]
        small, large = np.minimum(self.counts, 255).astype(np.uint8), self.counts[self.counts >= 255]
        head = np.array([taken, self.keys.shape[1], len(self.keys)], "<u4")
        return b"".join([head.tobytes(), np.asarray(slots, "<u4").tobytes(), remainders.tobytes(), small.tobytes(), large.astype("<u8").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        taken, width, size = (int(x) for x in np.frombuffer(data, "<u4", 3))
        slots = np.frombuffer(data, "<u4", 256**taken, 12)
        at, row = 12 + 4 * len(slots), 8 * width - taken
        rows = np.zeros((size, 8 * width), np.uint8)
        rows[:, taken:] = np.frombuffer(data, np.uint8, size * row, at).reshape(size, row)
        keys = rows.view(">u8").astype(np.uint64)
        if taken:
            keys[:, 0] |= np.repeat(np.arange(len(slots), dtype=np.uint64), slots) << np.uint64(64 - 8 * taken)
        counts = np.frombuffer(data, np.uint8, size, at + size * row).astype(np.int64)
        counts[counts == 255] = np.frombuffer(data, "<u8", -1, at + size * (row + 1))
        return cls(keys, counts)

    @classmethod
    def merged(cls, filters: list["CountingQuotientFilter"]) -> "CountingQuotientFilter":
        return cls.of_keys(np.concatenate([f.keys for f in filters]), np.concatenate([f.counts for f in filters]))


def piece_words(texts: pa.Array, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word its id, text number, piece number, first byte and length in the joined texts."""
    data, offsets = flat_bytes(texts)
    kind = _KIND[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    text = np.searchsorted(offsets, starts, side="right") - 1
    at = np.flatnonzero(inside)
    place = at - np.repeat(starts, lengths)
    draw = np.random.RandomState(seed)
    weight, step = (draw.randint(0, 2**63, size, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1) for size in (256, 1))
    powers = np.multiply.accumulate(np.repeat(step, int(lengths.max())))
    ids = mix(np.add.reduceat(weight[_LOWER[data[at]]] * powers[place], np.cumsum(lengths) - lengths))
    return ids, text, np.cumsum(kind == 2)[starts] + text, starts, lengths


def _languages(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")


def _word_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang, id, word, f`` of words with ``min_count`` occurrences, and a row marked ``total`` that counts all of a language."""

    def rows(seed: int):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                ids, text, _, starts, lengths = piece_words(batch.column("text"), seed)
                data = _LOWER[flat_bytes(batch.column("text"))[0]].tobytes()
                codes = batch.column("lang").dictionary_encode()
                lang = codes.indices.to_numpy()[text] if len(ids) else text
                for code, name in enumerate(codes.dictionary.to_pylist()):
                    mine = np.flatnonzero(lang == code)
                    found, at, counts = np.unique(ids[mine], return_index=True, return_counts=True)
                    words = [data[s : s + n] for s, n in zip(starts[mine[at]].tolist(), lengths[mine[at]].tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([name] * (len(words) + 1), pa.string()), "id": pa.array([*found.view(np.int64).tolist(), 0], pa.int64()),
                        "word": pa.array([*words, None], pa.binary()), "f": pa.array([*counts.tolist(), len(mine)], pa.int64()),
                    })

        return counted

    for seed in range(100):
        parts = _languages(docs).mapInArrow(rows(seed), "lang string, id long, word binary, f long")
        totals = parts.groupBy("lang", "id", F.col("word").isNull().alias("total")).agg(F.sum("f").alias("f"), F.min("word").alias("word"), F.max("word").alias("other"))
        counts = totals.where((F.col("f") >= min_count) | F.col("total") | (F.col("word") != F.col("other"))).checkpoint()
        if counts.where("word <> other").isEmpty():
            return counts.select("lang", "id", F.col("word").cast("string").alias("word"), "f", "total", F.lit(seed).alias("seed"))
    raise RuntimeError("no seed keeps the hashes of all words apart")


def _marked(spread: DataFrame) -> np.ndarray:
    """Bitmap with the leading ``MAP_BITS`` bits of every value in column ``key`` set."""
    place = F.shiftrightunsigned("key", 64 - MAP_BITS)
    blocks = spread.groupBy(F.shiftright(place, 6).alias("block")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(2 ** (MAP_BITS - 6), np.int64)
    found[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy()
    return found.view(np.uint64)


def _frequent(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - MAP_BITS)
    return (marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _gram_counts(docs: DataFrame, size: int, marks: np.ndarray, seed: int, parts: int, min_count: int) -> DataFrame:
    """``lang, gram, key, f`` of phrases of ``size`` words with ``min_count`` occurrences within pieces.

    ``marks`` is the bitmap of frequent phrases that are one word shorter.
    """

    def filters(held: list, names: list[str]) -> Iterator[pa.RecordBatch]:
        lang, grams = (np.concatenate(x) for x in zip(*held))
        for code in np.unique(lang):
            keys = CountingQuotientFilter.permuted(grams[lang == code])
            found = CountingQuotientFilter.of_keys(keys, np.ones(len(keys), np.int64))
            cut = [(part, f.to_bytes()) for part, f in found.split(parts)]
            for k in range(0, len(cut), 1000):
                rows = cut[k : k + 1000]
                yield pa.RecordBatch.from_pydict({"lang": [names[code]] * len(rows), "part": pa.array([p for p, _ in rows], pa.int64()), "filter": pa.array([f for _, f in rows], pa.binary())})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size_held, names = [], 0, {}
        for batch in text_slices(batches):
            ids, text, piece, _, _ = piece_words(batch.column("text"), seed)
            if len(ids) < size:
                continue
            whole = len(ids) - size + 1
            shorter = np.stack([ids[k : len(ids) - size + 2 + k] for k in range(size - 1)], axis=1)
            known = _frequent(marks, CountingQuotientFilter.permuted(shorter)[:, 0])
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[:whole] == piece[size - 1 :]))
            codes = batch.column("lang").dictionary_encode()
            own = np.array([names.setdefault(x, len(names)) for x in codes.dictionary.to_pylist()])
            held.append((own[codes.indices.to_numpy()[text[at]]], np.stack([ids[at + k] for k in range(size)], axis=1)))
            size_held += len(at)
            if size_held >= HELD_GRAMS:
                yield from filters(held, list(names))
                held, size_held = [], 0
        if size_held:
            yield from filters(held, list(names))

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        found = CountingQuotientFilter.merged([CountingQuotientFilter.from_bytes(f) for f in table.column("filter").to_pylist()])
        often = CountingQuotientFilter(found.keys[found.counts >= min_count], found.counts[found.counts >= min_count])
        grams = pa.ListArray.from_arrays(pa.array(np.arange(0, size * len(often.keys) + 1, size), pa.int32()), pa.array(often.grams().ravel().view(np.int64)))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(grams), pa.string()), "gram": grams, "key": pa.array(often.keys[:, 0].copy().view(np.int64)), "f": pa.array(often.counts, pa.int64())})

    shards = _languages(docs).mapInArrow(counted, "lang string, part long, filter binary")
    return shards.groupBy("lang", "part").applyInArrow(merged, "lang string, gram array<long>, key long, f long")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's ``top`` phrases of 2 to ``max_words`` words.

    Texts end phrases at punctuation and line ends; only A-Z is lower-cased. A
    phrase found ``a >= min_count`` times is cut where
    ``floor(1000000 a^2 / (l r))`` is least, ``l`` and ``r`` being the counts of
    the two parts (ties: the shortest first part); ``n`` counts the language's words. Phrases inside a
    longer one that makes up at least ``share`` percent of them are left out.
    Ties go to the larger ``a``, then to the phrase in byte order. A null
    ``lang`` is ``und``, a null text is empty; other columns are ignored and repeated rows count each time.
    """
    words = _word_counts(docs, min_count)
    totals = words.where("total").select("lang", F.col("f").alias("n"))
    size = totals.agg(F.sum("n"), F.count("n")).first()
    known = words.where("not total")
    seed = (words.select("seed").first() or [0])[0]
    parts = -(-(size[0] or 0) // FILTER_GRAMS) or 1
    counts = known.select("lang", F.array("id").alias("gram"), F.col("id").alias("key"), "f")
    shorter = counts
    for n in range(2, max_words + 1):
        shorter = _gram_counts(docs, n, _marked(shorter), seed, parts, min_count).checkpoint()
        counts = counts.union(shorter)

    phrases = counts.where(F.size("gram") > 1).select("lang", "gram", F.col("f").alias("a"))
    inner = F.expr("flatten(transform(sequence(2, size(gram) - 1), w -> transform(sequence(1, size(gram) - w + 1), i -> slice(gram, i, w))))")
    longer = phrases.where(F.size("gram") > 2).select("lang", F.explode(inner).alias("gram"), "a").groupBy("lang", "gram").agg(F.max("a").alias("longer"))
    own = phrases.join(longer, ["lang", "gram"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))).drop("longer")

    cut = own.select("*", F.explode(F.expr("sequence(1, size(gram) - 1)")).alias("k"))
    cut = cut.select("*", F.expr("slice(gram, 1, k)").alias("head"), F.expr("slice(gram, k + 1, size(gram))").alias("tail"))
    parts_of = counts.select("lang", "gram", "f")
    cut = cut.join(parts_of.toDF("lang", "head", "l"), ["lang", "head"]).join(parts_of.toDF("lang", "tail", "r"), ["lang", "tail"])
    square, product = "cast(a as decimal(16,0)) * cast(a as decimal(16,0))", "cast(l as decimal(16,0)) * cast(r as decimal(16,0))"
    score = F.expr(f"({square} * 1000000BD) div ({product})")
    scored = cut.withColumn("score", score).groupBy("lang", "gram", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "gram", "a", "cut.l", "cut.r", "cut.score")

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place").checkpoint()
    spelled = best.select("lang", "gram", F.posexplode("gram").alias("at", "id")).join(known.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "gram").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    rank = F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    ranked = best.join(spelled, ["lang", "gram"]).join(totals, "lang").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
