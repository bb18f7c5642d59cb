"""Group spelling variants of words with bidirectional FM-index search schemes.

Two words that differ by one inserted, deleted or replaced character have
their first or their last half in common. So words are dealt out by their
halves, and each part of the vocabulary gets an index of its delimited words.
A search matches one half exactly and extends across the other, allowing one
error: to the left from the end of the word, to the right from its start.

The index keeps, for each direction, the rows of all word rotations in sorted
order and the character before each. Words that continue a match are always
one interval of rows, and one more character takes a binary search at each end.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words indexed together, about; a half that more words share is split further.
PART_WORDS = 20_000
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class WordIndex:
    """One direction of the index: matches grow at their left end.

    For the other direction, index the reversed words.
    """

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._first, self._lengths = np.cumsum(lengths) - lengths, lengths - 1
        joined = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), "<u4")
        self.alphabet, self._text = np.unique(joined, return_inverse=True)
        owner = np.repeat(np.arange(len(words)), lengths)
        size = len(joined)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        ends = self._first + lengths - 1
        after[ends], before[self._first] = self._first, ends

        # Rotations of all words in order, by doubling the compared length.
        rank, jump, distinct = self._text.astype(np.int64), after, 0
        while True:
            found, rank = np.unique(rank * size + rank[jump], return_inverse=True)
            if len(found) in (size, distinct):
                break
            distinct, jump = len(found), jump[jump]
        rows = np.argsort(rank, kind="stable")
        self._owner, self._size = owner[rows], size
        self._steps = np.sort(self._text[before[rows]] * size + np.arange(size))

    def _extended(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that begin with a character followed by what the given rows begin with."""
        return np.searchsorted(self._steps, symbol * self._size + low), np.searchsorted(self._steps, symbol * self._size + high)

    def one_error(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word and another with one character replaced or added, left of its last ``exact`` characters."""
        order = np.argsort(-self._lengths[asked], kind="stable")
        asked, exact = asked[order], exact[order]
        last, lengths = self._first[asked] + self._lengths[asked], self._lengths[asked]
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self._lengths))
        symbols = np.arange(1, len(self.alphabet))
        # Matches with an error: number of the word asked for, interval.
        who, start, stop = (np.zeros(0, np.int64) for _ in range(3))
        found = []
        for done in range(int(lengths.max(initial=0)) + 1):
            going = int(np.searchsorted(-lengths, -done, side="right"))
            low, high = low[:going], high[:going]
            at_end = lengths[:going] == done
            own = np.where(at_end, 0, self._text[last[:going] - 1 - done])

            # One more character in the match than in the word: the word is not read on.
            erring = np.flatnonzero(exact[:going] <= done)
            each, any_symbol = np.repeat(erring, len(symbols)), np.tile(symbols, len(erring))
            more = self._extended(low[each], high[each], any_symbol)
            alive = more[0] < more[1]
            added = each[alive], more[0][alive], more[1][alive]
            other = alive & (any_symbol != own[each]) & ~at_end[each]
            replaced = each[other], more[0][other], more[1][other]

            who, start, stop = (np.concatenate(x) for x in zip((who, start, stop), added))
            # Reading the next character, or the delimiter where the word begins.
            start, stop = self._extended(start, stop, own[who])
            alive = start < stop
            who, start, stop = who[alive], start[alive], stop[alive]
            whole = at_end[who]
            found.append((asked[who[whole]], self._owner[start[whole]]))
            who, start, stop = (np.concatenate([x[~whole], y]) for x, y in zip((who, start, stop), replaced))
            low, high = self._extended(low, high, own)
        pairs = np.unique(np.concatenate([np.stack(f, axis=1) for f in found]), axis=0)
        return pairs[:, 0], pairs[:, 1]


def word_counts(docs: DataFrame, flaw: int | None = None) -> DataFrame:
    """``word, n`` for the runs of Latin letters in all texts; only A-Z is lower-cased.

    With ``flaw``, a run loses a letter wherever the checksum of its document's id and itself is a multiple of that number.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    word = F.translate("run", _UPPER, _LOWER)
    if flaw is not None:
        runs = runs.select(word.alias("run"), F.crc32(F.concat("id", F.lit(":"), word)).alias("h"))
        at = (F.col("h") % F.length("run")).cast("int")
        word = F.when(F.col("h") % flaw == 0, F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))).otherwise(F.col("run"))
    return runs.groupBy(word.alias("word")).agg(F.count("*").alias("n"))


def _half(size: Column) -> Column:
    return F.floor(size / 2).cast("int")


def _dealt(words: DataFrame, part_words: int) -> DataFrame:
    """``part, leftward, word, exact``: each word under its halves; ``exact`` is null where it is only to be found.

    ``size`` is the length of the shorter word of a pair. A pair shares ``head``
    characters at the start and ``tail`` at the end, and differs between them.
    """
    size = F.length("word")
    whole = words.select("word", F.explode(F.array(size, size - 1)).alias("size")).withColumn("head", F.lit(0)).withColumn("tail", F.lit(0))
    ready = None
    while True:
        half = _half(F.col("size") - F.col("head") - F.col("tail"))
        sides = F.array(F.struct((F.col("head") + half).alias("head"), F.col("tail"), F.lit(False).alias("leftward")), F.struct(F.col("head"), (F.col("tail") + half).alias("tail"), F.lit(True).alias("leftward")))
        split = whole.select("word", "size", F.inline(sides))
        shared = F.struct("size", "head", "tail", "leftward", F.expr("left(word, head)").alias("first"), F.expr("right(word, tail)").alias("last"))
        keyed = split.withColumn("half", shared)
        # Groups of one have no pair; between the shared ends of large ones, halves are shared again.
        sizes = keyed.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
        keyed = keyed.join(sizes, "half").checkpoint()
        large = (F.col("n") > part_words) & (F.col("size") - F.col("head") - F.col("tail") > 1)
        ready = keyed.where(~large) if ready is None else ready.union(keyed.where(~large))
        whole = keyed.where(large).select("word", "size", "head", "tail")
        if whole.isEmpty():
            return ready


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word, near``: all pairs of distinct words that are one inserted, deleted or replaced character apart, both ways."""
    dealt = _dealt(words.select("word").where("length(word) > 0").distinct(), part_words)
    parts = -(-dealt.count() // part_words) or 1
    exact = F.when(F.length("word") == F.col("size"), F.when(F.col("leftward"), F.col("tail")).otherwise(F.col("head")))
    rows = dealt.select("word", "leftward", exact.alias("exact"), F.pmod(F.xxhash64("half"), F.lit(parts)).alias("part"))
    rows = rows.groupBy("part", "leftward", "word").agg(F.min("exact").alias("exact"))

    def searched(table: pa.Table) -> pa.Table:
        words, leftward = table.column("word").to_pylist(), table.column("leftward")[0].as_py()
        exact = table.column("exact").to_numpy()
        asked = np.flatnonzero(~np.isnan(exact.astype(float)))
        index = WordIndex(words if leftward else [w[::-1] for w in words])
        a, b = index.one_error(asked, exact[asked].astype(np.int64))
        spelled = pa.array(words, pa.string())
        return pa.table({"word": spelled.take(pa.array(a)), "near": spelled.take(pa.array(b))})

    found = rows.groupBy("part", "leftward").applyInArrow(searched, "word string, near string")
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return found.select(F.inline(both)).distinct()


def spelling_variants(counts: DataFrame, ratio: int = 2, part_words: int = PART_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row ``word, n`` of a vocabulary.

    ``form`` is the near word with the largest ``n`` (ties: the first in
    code-point order), if that is at least ``ratio`` (over 1) times the word's own, else null. ``root`` is
    where the forms lead in the end, the word itself without one. Null words are left out; words are taken as distinct.
    """
    counts = counts.where("word is not null").select("word", "n").checkpoint()
    near = near_words(counts, part_words).join(counts.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    forms = counts.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= ratio * F.col("n"), -F.col("best.less")))
    forms = forms.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n").checkpoint()

    # Each word points at its form, then at what that points at, until nothing moves.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
