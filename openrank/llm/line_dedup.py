"""Remove passages that an earlier document, or an earlier part of the same one, already has.

Winnowing over short lines: as passages stand in running text, not only on
lines of their own, a line of ``LINE_WORDS`` words is taken to begin at every
word. Of all lines inside any ``min_words`` words, one is an anchor, chosen by
the words alone, so equal passages of that length share an anchor. Anchors with
equal hashes are matched with the first place that has them, joined where all
words up to the next anchor are equal too, and then extended word by word in
both directions. What reaches ``min_words`` is removed. As each anchor is held
against one place only, a few words at the edge of a passage can stay where
another document shares more of it than the first one.

Words are hashed and compared in numpy, as array expressions over every word cost
too much time; matching and joining are DataFrame operations. Anchors are about
one word in twenty; each document's text moves once.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openrank.llm.batches import text_slices
from openrank.llm.shingles import mix, word_hashes
from openrank.operators.sizing import BROADCAST_ROW_LIMIT
from openrank.sources.scratch import new_work_folder

MIN_WORDS = 50
LINE_WORDS = 16

# Low bits of a word's rank hold its place, so that the least rank also tells where it stands.
_PLACE = np.uint64((1 << 31) - 1)
# The hash of a stretch of words is the sum of each word's times a power of the factor.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+")
# A document here is its id and the hash of its text, so that repeated rows count once.
_DOC = ["doc", "version"]
_ORIGIN = ["origin_doc", "origin_version", "origin_start", "origin_end"]


def _key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("version")]


def _anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """``at, next, line, link``: each anchor's place, that of the next one, and hashes of its line and of all words through the next line."""
    span = min_words - LINE_WORDS + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = word_hashes(batch.column("text"), exact=True)
            least, reach = (words & ~_PLACE) | np.arange(len(words), dtype=np.uint64), 1
            while reach < span and len(least) > reach:
                # What is known of two neighbouring stretches gives one twice as long.
                step = min(reach, span - reach)
                least, reach = np.minimum(least[:-step], least[step:]), reach + step
            begins = np.arange(len(least))
            begins = begins[begins + min_words <= np.repeat(offsets[1:], np.diff(offsets))[: len(begins)]]
            at = np.unique(least[begins] & _PLACE).astype(np.int64)
            text = np.searchsorted(offsets, at, side="right") - 1
            after = np.append(at[1:], 0)
            last = np.append(text[1:] != text[:-1], True)[: len(at)]
            after = after[: len(at)]

            powers = np.multiply.accumulate(np.full(len(words) + 1, _FACTOR))
            back = np.multiply.accumulate(np.full(len(words) + 1, _INVERSE))
            sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64))

            def hashed(end: np.ndarray) -> np.ndarray:
                return mix((sums[end] - sums[at]) * back[at]).view(np.int64)

            begin = offsets[text]
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc").take(pa.array(text)), "version": batch.column("version").take(pa.array(text)), "at": pa.array(at - begin, pa.int32()),
                "next": pa.array(after - begin, pa.int32(), mask=last), "line": pa.array(hashed(at + LINE_WORDS)),
                "link": pa.array(hashed(np.where(last, at, after) + LINE_WORDS), mask=last),
            })

    return docs.where("text is not null").select(*_key(), "text").mapInArrow(rows, "doc long, version long, at int, next int, line long, link long")


def _joined(rows: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` with ``firsts``, which has each key once, so that no key fills a task of its own.

    Keys of over a thousandth of all rows, under a thousand of them, are broadcast.
    """
    key = F.xxhash64(*keys)
    found = rows.select(key.alias("key")).stat.freqItems(["key"], 0.001).first()
    often = key.isin((found[0] if found else None) or [])
    return rows.where(~often).join(firsts.where(~often), keys).unionByName(rows.where(often).join(F.broadcast(firsts.where(often)), keys))


def _matched_runs(anchors: DataFrame) -> DataFrame:
    """``start, end`` of equal words around later anchors, and the same for the first place that has them."""
    place = F.struct(*_DOC, "at")
    firsts = anchors.groupBy("line").agg(F.min(F.struct(*_DOC, "at", "next", "link")).alias("first"), F.max(place).alias("last"))
    firsts = firsts.where(F.struct("first.doc", "first.version", "first.at") < F.col("last")).drop("last")
    matches = _joined(anchors, firsts, ["line"])
    later = matches.where(place > F.struct("first.doc", "first.version", "first.at"))
    own = (F.col("doc") == F.col("first.doc")) & (F.col("version") == F.col("first.version"))
    later = later.select(
        *_DOC, "at", F.col("first.doc").alias("origin_doc"), F.col("first.version").alias("origin_version"), F.col("first.at").alias("origin_at"),
        # A text that says the same over and over matches its own start at ever greater distances, as one run.
        F.when(~own, F.col("at") - F.col("first.at")).alias("shift"), F.when(F.col("link") == F.col("first.link"), F.col("next")).alias("reaches"),
    )
    along = Window.partitionBy(*_DOC, "origin_doc", "origin_version", "shift").orderBy("at")
    opens = later.withColumn("opens", F.coalesce(F.lag("reaches").over(along) != F.col("at"), F.lit(True)).cast("int"))
    runs = opens.withColumn("number", F.sum("opens").over(along)).groupBy(*_DOC, "origin_doc", "origin_version", "shift", "number")
    ends = runs.agg(F.min(F.struct("at", "origin_at")).alias("low"), F.max(F.struct("at", "origin_at")).alias("high"))
    return ends.select(
        *_DOC, F.col("low.at").alias("start"), (F.col("high.at") + LINE_WORDS).alias("end"), "origin_doc", "origin_version",
        F.col("low.origin_at").alias("origin_start"), (F.col("high.origin_at") + LINE_WORDS).alias("origin_end"),
    )


def _surroundings(docs: DataFrame, runs: DataFrame, reach: int) -> DataFrame:
    """Hashes of up to ``reach`` words ``before``, nearest first, and ``after`` each first place of a run."""
    places = runs.select(*_ORIGIN).distinct()
    few = places.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    wanted = places.groupBy("origin_doc", "origin_version").agg(F.collect_list(F.struct("origin_start", "origin_end")).alias("places"))
    texts = docs.select(*_key(), "text").toDF("origin_doc", "origin_version", "text")
    found = texts.join(F.broadcast(wanted) if few else wanted, ["origin_doc", "origin_version"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = _short_hashes(batch.column("text"))
            out = []
            for doc, version, places, a, b in zip(*(batch.column(c).to_pylist() for c in ("origin_doc", "origin_version", "places")), offsets[:-1], offsets[1:]):
                own = words[a:b]
                for p in places:
                    start, end = p["origin_start"], p["origin_end"]
                    out.append((doc, version, start, end, own[max(0, start - reach) : start][::-1].tobytes(), own[end : end + reach].tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    schema = pa.schema([(c, t) for c, t in zip([*_ORIGIN, "before", "after"], [pa.int64()] * 2 + [pa.int32()] * 2 + [pa.binary()] * 2)])
    return found.mapInArrow(rows, "origin_doc long, origin_version long, origin_start int, origin_end int, before binary, after binary").dropDuplicates(_ORIGIN)


def _short_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(texts, exact=True)
    return (words >> np.uint64(32)).astype(np.uint32), offsets


def _equal(words: np.ndarray, others: bytes) -> int:
    """How many leading words of two lists are equal."""
    found = np.frombuffer(others, np.uint32)
    count = min(len(words), len(found))
    differs = np.flatnonzero(words[:count] != found[:count])
    return int(differs[0]) if len(differs) else count


def _passages(words: np.ndarray, runs: list[dict], min_words: int) -> list[list[int]]:
    """Sorted, disjoint ranges of words to remove: the runs, extended, that reach ``min_words``."""
    reach, found = min_words, []
    for run in runs:
        start = run["start"] - _equal(words[max(0, run["start"] - reach) : run["start"]][::-1], run["before"])
        end = run["end"] + _equal(words[run["end"] : run["end"] + reach], run["after"])
        if end - start >= min_words:
            # Where a text repeats itself at once, the first ``min_words`` stay.
            found.append((max(start, start - run["shift"] + min_words), end))
    merged: list[list[int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        elif start < end:
            merged.append([start, end])
    return merged


def _without(text: str, cuts: list[list[int]]) -> str:
    """``text`` without the words in ``cuts``; each word goes with the white space before it."""
    ends = [0, *(m.end() for m in _WORD.finditer(text))]
    kept = zip([0, *(end for _, end in cuts)], [*(start for start, _ in cuts), len(ends) - 1])
    return "".join(text[ends[a] : ends[b]] for a, b in kept)


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of passages cut from ``text``, and ``removed_words``, the number of words cut.

    Earlier means a smaller ``doc_id`` (null ids first), or a smaller place in
    the same document. The first copy stays. A text that repeats as a whole
    becomes empty; null and empty texts stay as they are. Equal rows are one
    document and get equal results. An input column called ``removed_words`` is
    replaced. ``min_words`` must exceed ``LINE_WORDS``.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "repeated-passages")
    _anchors(docs, min_words).write.parquet(f"{folder}/anchors")
    _matched_runs(spark.read.parquet(f"{folder}/anchors")).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    _surroundings(docs, runs, min_words).write.parquet(f"{folder}/surroundings")
    around = _joined(runs, spark.read.parquet(f"{folder}/surroundings"), _ORIGIN)
    own = (F.col("doc") == F.col("origin_doc")) & (F.col("version") == F.col("origin_version"))
    shift = F.when(own, F.col("start") - F.col("origin_start")).otherwise(F.lit(min_words)).alias("shift")
    found = around.groupBy(*_DOC).agg(F.collect_list(F.struct("start", "end", shift, "before", "after")).alias("runs"))

    columns = [c for c in docs.columns if c != "removed_words"]
    others = F.struct(*(c for c in columns if c != "text")).alias("others")
    joined = docs.select(others, F.col("text").cast("string").alias("text"), *_key()).join(found, _DOC, "left").select("others", "text", "runs")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, removed = batch.column("text"), np.zeros(batch.num_rows, np.int32)
            matched = np.flatnonzero(batch.column("runs").is_valid().to_numpy(zero_copy_only=False))
            if len(matched):
                words, offsets = _short_hashes(texts.take(pa.array(matched)))
                changed = texts.to_pylist()
                for k, a, b in zip(matched, offsets[:-1], offsets[1:]):
                    cuts = _passages(words[a:b], batch.column("runs")[int(k)].as_py(), min_words)
                    if cuts:
                        changed[k], removed[k] = _without(changed[k], cuts), sum(end - start for start, end in cuts)
                texts = pa.array(changed, texts.type)
            yield pa.RecordBatch.from_arrays([batch.column("others"), texts, pa.array(removed)], ["others", "text", "removed_words"])

    schema = joined.select("others", "text", F.lit(0).alias("removed_words")).schema
    result = joined.mapInArrow(rows, schema)
    return result.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns), "removed_words")
