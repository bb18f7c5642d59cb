"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. Each of several independent trees sends
a document down a path of minwise tokens: two sets of Jaccard similarity s
agree on a token with probability s. Nodes with few documents are compared
exhaustively. In larger ones, documents are first compared with the node's
first one. While this leaves many apart, the node branches on further tokens,
which parts texts that only share a passage; then all that are still apart are
compared with the whole node. Every link is confirmed on the full sets.

A pair at a threshold of 0.8 stays together over all five tokens of a path with
probability 0.33, so 16 trees find over 99.8% of such pairs, and more of those
that are more alike. Paths end early where a token hardly parts a node.

Equal word sequences are one set from the start. Pairs that only confirm what
other links have already joined are not checked, so a group of thousands of
near copies costs about one check for each of its documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.llm.batches import text_slices
from openrank.llm.components import components
from openrank.llm.fingerprints import jaccard
from openrank.llm.shingles import distinct_sets, minhash, mix, shingle_hashes, word_hashes
from openrank.operators.sizing import broadcast_if_small

TREES = 16
# Minwise tokens of a set. Tree t takes them from token 8 t on, and around.
TOKENS = 128
# Nodes with at most so many sets are compared exhaustively.
NODE_SETS = 16
# Of larger nodes, at most so many sets are compared with as many others in one piece of work.
BLOCK_SETS = 1024
# Nodes that hold more sets apart than this branch on a further token, so many times at most.
APART_SETS, LEVELS = 64, 4
# A pair whose tokens agree this much less often than the threshold asks is not checked:
# more than four standard deviations, a chance of about 1 in 100,000 to miss a link.
MARGIN = 0.15

_SETS = "doc_id long, version long, n_shingles long, sequence binary, paths array<long>, tokens binary"


def _described(docs: DataFrame, words: int) -> DataFrame:
    """For each document its set size, a 128-bit key of its word sequence, and its tokens."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            hashes, offsets = word_hashes(texts)
            place = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
            keys = np.zeros((batch.num_rows, 2), np.uint64)
            full = np.flatnonzero(offsets[1:] > offsets[:-1])
            for k in range(2 if len(full) else 0):
                keys[full, k] = np.add.reduceat(mix(hashes + mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(k + 1))), offsets[:-1][full])
            hashes, offsets = distinct_sets(*shingle_hashes(texts, words))
            tokens = minhash(hashes, offsets, TOKENS)
            firsts = np.zeros((batch.num_rows, TREES), np.int64)
            for t in range(TREES if len(full) else 0):
                firsts[full, t] = np.minimum.reduceat(mix(hashes + np.uint64(1000 + t)), offsets[:-1][full]).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "version": batch.column("version"), "n_shingles": pa.array(np.diff(offsets), pa.int64()),
                "sequence": pa.array([k.tobytes() for k in keys], pa.binary()),
                "paths": pa.array(list(firsts), pa.list_(pa.int64())), "tokens": pa.array([t.tobytes() for t in tokens], pa.binary()),
            })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text").mapInArrow(rows, _SETS)


def _nodes(live: DataFrame) -> DataFrame:
    """``live`` without sets that are alone in their node, with the node's size and first set."""
    sizes = live.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("head")).where("n > 1")
    return live.join(sizes, "node").checkpoint()


def _candidates(placed: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of sets that meet in a small node of any tree, or with the first set of a large one."""
    small = placed.where(F.col("n") <= NODE_SETS).select("node", "id")
    met = small.toDF("node", "a").join(small.toDF("node", "b"), "node").where("a < b").select("a", "b")
    return met.union(placed.where(F.col("n") > NODE_SETS).where("head < id").select(F.col("head").alias("a"), F.col("id").alias("b"))).distinct()


def _blocks(large: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, label, node, i, j, apart``: the sets of large nodes, dealt into blocks to compare.

    ``groups`` labels the sets that are linked already. Those outside a node's
    most common label are ``apart``: each of them meets every set of the node in
    one block. While many are, the node branches, unless the last token did not halve it.
    """
    live = large.select("id", "tree", "node", F.lit(None).cast("long").alias("parent"))
    dealt, level = None, 0
    while True:
        labelled = live.join(groups, "id").checkpoint()
        shares = labelled.groupBy("node", "label").agg(F.count("*").alias("n"), F.min("parent").alias("parent"))
        nodes = shares.groupBy("node").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main"), F.min("parent").alias("parent"))
        nodes = nodes.select("node", "n", F.col("main.label").alias("main"), (F.col("n") - F.col("main.n")).alias("others"), "parent").where("others > 0")
        splits = (F.col("others") > APART_SETS) & F.coalesce(2 * F.col("n") <= F.col("parent"), F.lit(True)) & F.lit(level < LEVELS)
        placed = labelled.drop("parent").join(nodes.select("node", "n", "main", "others", splits.alias("splits")), "node").checkpoint()

        rows, columns = (F.ceil(F.col(c) / BLOCK_SETS).cast("int") for c in ("others", "n"))
        ready, own = placed.where("not splits"), F.xxhash64("id", F.lit(level))
        across = ready.where("label <> main").select("id", "label", "node", F.pmod(own, rows).cast("int").alias("i"), F.explode(F.sequence(F.lit(0), columns - 1)).alias("j"), F.lit(True).alias("apart"))
        down = ready.select("id", "label", "node", F.explode(F.sequence(F.lit(0), rows - 1)).alias("i"), F.pmod(own, columns).cast("int").alias("j"), F.lit(False).alias("apart"))
        dealt = across.union(down) if dealt is None else dealt.union(across).union(down)

        wide = placed.where("splits")
        if wide.isEmpty():
            return dealt
        place = F.col("tree") * (TOKENS // TREES) + level
        further = wide.select("id", "tree", "node", F.col("n").alias("parent")).join(sets.select("id", "tokens"), "id")
        live = further.select("id", "tree", F.xxhash64("node", F.col("tokens").substr(place * 2 + 1, F.lit(2))).alias("node"), "parent")
        level += 1


def _linked_in_blocks(blocks: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Pairs of labels that links within the blocks join; each pair of sets is compared in full."""
    percent = round(similarity * 100)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, offsets = distinct_sets(*shingle_hashes(batch.column("text"), words))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "hashes": pa.array([hashes[x:y].tobytes() for x, y in zip(offsets[:-1], offsets[1:])], pa.binary())})

    def compared(block: pa.Table) -> pa.Table:
        apart = block.column("apart").to_numpy()
        labels = block.column("label").to_numpy()
        linked = 100 * similarities([np.frombuffer(h, np.uint64) for h in block.column("hashes").to_pylist()], apart) >= percent - 1e-9
        across, down = labels[apart], labels[~apart]
        while True:
            # The least label passes along links until every linked pair has the same.
            least = np.minimum(across, np.where(linked, down, across[:, None]).min(axis=1, initial=np.iinfo(np.int64).max))
            passed = np.minimum(down, np.where(linked, least[:, None], down).min(axis=0, initial=np.iinfo(np.int64).max))
            if (least == across).all() and (passed == down).all():
                break
            across, down = least, passed
        found = np.unique(np.stack([np.append(across, down), np.append(labels[apart], labels[~apart])], axis=1), axis=0)
        found = found[found[:, 0] != found[:, 1]]
        return pa.table({"a": pa.array(found[:, 0], pa.int64()), "b": pa.array(found[:, 1], pa.int64())})

    full = texts.mapInArrow(shingled, "id long, hashes binary")
    return blocks.join(full, "id").groupBy("node", "i", "j").applyInArrow(compared, "a long, b long")


def _promising(blocks: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``blocks`` without sets whose tokens are far below the threshold with every set of another label there."""

    def compared(block: pa.Table) -> pa.Table:
        apart, labels = block.column("apart").to_numpy(), block.column("label").to_numpy()
        tokens = np.frombuffer(b"".join(block.column("tokens").to_pylist()), np.uint16).reshape(-1, TOKENS)
        rows, columns = np.flatnonzero(apart), np.flatnonzero(~apart)
        keep = np.zeros(len(apart), bool)
        for row in rows:
            near = columns[((tokens[columns] == tokens[row]).mean(axis=1) >= similarity - MARGIN) & (labels[columns] != labels[row])]
            keep[near] = True
            keep[row] = len(near) > 0
        return block.drop_columns(["tokens"]).filter(pa.array(keep))

    described = blocks.join(sets.select("id", "tokens"), "id").groupBy("node", "i", "j")
    return described.applyInArrow(compared, "id long, label long, node long, i int, j int, apart boolean")


def similarities(sets: list[np.ndarray], apart: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each set marked ``apart`` with each of the others, from products of their incidence matrices."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), counts > 1
    keep = shared[value]
    column, owner = (np.cumsum(shared) - 1)[value[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((int(apart.sum()), int((~apart).sum())), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        x, y = np.searchsorted(column, [start, start + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[x:y], column[x:y] - start] = 1
        common += holds[apart] @ holds[~apart].T
    return common / (sizes[apart][:, None] + sizes[~apart] - common.astype(np.float64))


def _likely(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs with the share of equal tokens, without those far below the threshold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, TOKENS) for c in ("tokens_a", "tokens_b"))
            alike = (a == b).mean(axis=1)
            found = pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"), "alike": pa.array(alike)})
            yield found.filter(pa.array(alike >= similarity - MARGIN))

    tokens = sets.select("id", "tokens")
    return pairs.join(tokens.toDF("a", "tokens_a"), "a").join(tokens.toDF("b", "tokens_b"), "b").mapInArrow(rows, "a long, b long, alike double")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    percent = round(similarity * 100)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a"):
            (a, at_a), (b, at_b) = (distinct_sets(*shingle_hashes(batch.column(c), words)) for c in ("text_a", "text_b"))
            keep = [100 * jaccard(a[at_a[i] : at_a[i + 1]], b[at_b[i] : at_b[i + 1]]) >= percent - 1e-9 for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(keep, pa.bool_()))

    both = pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(rows, "a long, b long")


def _relabelled(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """``groups`` with each label replaced by its component in ``joined``, if it has one."""
    return groups.join(joined.toDF("label", "further"), "label", "left").select("sequence", "id", F.coalesce("further", "label").alias("label"))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents with at least ``similarity`` are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks that document.
    A text with fewer than ``words`` words is one shingle. Null, empty and
    blank texts have no shingle and no link. Rows without ``doc_id`` are kept
    with a null component. Different texts under one id are linked each on its own.
    """
    described = _described(docs, words).checkpoint()
    linked = described.where("n_shingles > 0 and doc_id is not null")
    sets = linked.groupBy("sequence").agg(F.min(F.struct("doc_id", "version", "paths", "tokens")).alias("first")).select("sequence", F.xxhash64("sequence").alias("id"), "first.*").checkpoint()
    placed = _nodes(sets.select("id", F.posexplode("paths").alias("tree", "path")).select("id", "tree", F.xxhash64("tree", "path").alias("node")))
    likely = _likely(_candidates(placed), sets, similarity).checkpoint()

    large = placed.where(F.col("n") > NODE_SETS)
    met = likely.select("a").union(likely.select("b")).union(large.select("id")).distinct().toDF("id")
    met = met.join(sets.select("id", "doc_id", "version"), "id")
    versions = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    texts = versions.join(broadcast_if_small(met), ["doc_id", "version"]).groupBy("id").agg(F.min("text").alias("text")).checkpoint()

    # First each set with its likeliest partner, then only pairs that are still apart.
    ways = likely.union(likely.select("b", "a", "alike"))
    best = ways.groupBy("a").agg(F.max(F.struct("alike", -F.col("b"))).alias("best")).select("a", (-F.col("best.col2")).alias("b"))
    links = _confirmed(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts, words, similarity).checkpoint()
    joined = components(links)
    apart = likely.join(joined.toDF("a", "of_a"), "a", "left").join(joined.toDF("b", "of_b"), "b", "left")
    apart = apart.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    across = _confirmed(apart, texts, words, similarity).join(apart, ["a", "b"]).select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).checkpoint()
    groups = _relabelled(sets.select("sequence", "id", F.col("id").alias("label")), joined)
    groups = _relabelled(groups, components(across) if not across.isEmpty() else joined.limit(0)).checkpoint()

    # What is still apart in large nodes is compared with all of the node.
    blocks = _promising(_blocks(large, sets, groups.select("id", "label")), sets, similarity).checkpoint()
    rest = _linked_in_blocks(blocks, texts, words, similarity).checkpoint()
    groups = _relabelled(groups, components(rest) if not rest.isEmpty() else joined.limit(0))
    groups = groups.join(sets.select("id", "doc_id"), "id").checkpoint()
    found = groups.join(groups.groupBy("label").agg(F.min("doc_id").alias("component")), "label").select("sequence", "component")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    result = described.select("doc_id", "n_shingles", "sequence").join(found, "sequence", "left").withColumn("component", F.when(F.col("doc_id").isNotNull(), component))
    return result.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"))
