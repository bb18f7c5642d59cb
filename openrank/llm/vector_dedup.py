"""Near-duplicate embeddings by PCA-ordered tiled comparison.

Unit vectors are turned so that their leading dimensions hold most of every
inner product. Rows of one label are laid out along the first dimension and cut
into tiles; tiles further apart there than two linked vectors can be are
never compared. Within a pair of tiles, products grow by a few dimensions at a
time. What the rest can add is at most the product of the lengths of both
rests, so a pair is given up once it cannot reach the threshold.

Equal vectors are one row throughout, with their number. A comparison gives
the number of links of each row, and links that join the same rows as all of
those found; so groups of any size come out in proportion to their rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.llm.components import components

# Rows of a tile, about; each task holds two tiles.
TILE_ROWS = 8_192
# Rows compared at once, and dimensions added at a time.
BLOCK_ROWS, STEP = 1_024, 16
# Room for rounding in the bounds; links are decided by full products.
SLACK = 1e-9


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _main_directions(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal directions of ``size`` dimensions, those with the largest share of the products first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column("unit"))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"row": pa.array(np.arange(size)), "products": pa.array(list(total), pa.list_(pa.float64()))})

    sums = vectors.where(F.size("unit") == size).select("unit").mapInArrow(products, "row long, products array<double>")
    sums = sums.select("row", F.posexplode("products").alias("column", "product")).groupBy("row", "column").agg(F.sum("product").alias("product")).toArrow()
    matrix = np.zeros((size, size))
    matrix[sums.column("row").to_numpy(), sums.column("column").to_numpy()] = sums.column("product").to_numpy()
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1]


def linked(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all rows of ``a`` and ``b`` whose product is at least ``least``."""
    products = np.zeros((len(a), len(b)))
    size = a.shape[1]
    for start in range(0, size, STEP):
        stop = min(start + STEP, size)
        products += a[:, start:stop] @ b[:, start:stop].T
        rests = [np.sqrt((x[:, stop:] ** 2).sum(axis=1)) for x in (a, b)]
        i, j = np.nonzero(products + np.outer(*rests) >= least - SLACK)
        if not len(i) or stop == size:
            break
        if len(i) * 20 < products.size:
            # Few pairs are left: only theirs are completed.
            rest = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536], stop:], b[j[k : k + 65536], stop:]) for k in range(0, len(i), 65536)])
            keep = products[i, j] + rest >= least
            return i[keep], j[keep]
    keep = products[i, j] >= least
    return i[keep], j[keep]


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give rows that are linked the same label, the least of theirs; labels are row numbers."""
    while True:
        apart = labels[a] != labels[b]
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _compared(least: float):
    """Links between two tiles, or within one: each row's number of linked vectors, and one row that it is joined with."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("second")
        second = table.column("second").to_numpy()
        ids, copies, rows = table.column("id").to_numpy(), table.column("copies").to_numpy(), _matrix(table.column("turned"))
        split = int((~second).sum())
        one_tile = split == len(ids)
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for x in range(0, split, BLOCK_ROWS):
            for y in range(x if one_tile else split, len(ids), BLOCK_ROWS):
                i, j = linked(rows[x : min(x + BLOCK_ROWS, split)], rows[y : y + BLOCK_ROWS], least)
                i, j = i + x, j + y
                if x == y:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
                labels = _joined(labels, i, j)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "joined": ids[labels[found]]})

    return compare


def near_vectors(vectors: DataFrame, column: str = "embedding", cosine: float = 0.93, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id``, ``label`` and a vector column.

    Vectors of equal label and length link when their cosine is at least
    ``cosine`` (over 0). ``component_id`` is the smallest ``vec_id`` reachable over links and
    ``kept`` marks that row. Null labels, null, empty and zero vectors, and those with null, NaN or
    infinite components link with nothing. ``vec_id`` must be distinct; rows without one
    are returned as kept, with a null component, and take no part. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform(column, lambda x: x.cast("double")).alias("vector"))
    largest = F.array_max(F.transform("vector", F.abs))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)) & (largest > 0) & (largest < float("inf"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    # Dividing by the largest component first keeps squares of very large or small ones in range.
    scaled = classes.select("*", F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs))).alias("scaled"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    unit = scaled.withColumn("length", length).select("id", "label", "copies", F.transform("scaled", lambda x: x / F.col("length")).alias("unit")).checkpoint()

    common = unit.groupBy(F.size("unit").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size, total = common["size"], unit.count()
    directions = _main_directions(unit, size)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit")
            # Vectors of a rarer length stay as they are: bounds hold in any directions.
            flat = [_matrix(units) @ directions] if batch.num_rows and set(np.diff(units.offsets)) == {size} else [np.array(u) @ directions if len(u) == size else np.array(u) for u in units.to_pylist()]
            out = [row for part in flat for row in (part if part.ndim == 2 else [part])]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "label": batch.column("label").cast(pa.string()), "copies": batch.column("copies"), "turned": pa.array(out, pa.list_(pa.float64()))})

    laid = unit.select("id", F.col("label").cast("string").alias("label"), "copies", "unit").mapInArrow(turned, "id long, label string, copies long, turned array<double>")
    laid = laid.select("*", F.size("turned").alias("size"), F.get("turned", F.lit(0)).alias("lead"))
    laid = laid.repartitionByRange(-(-total // tile_rows), "label", "size", "lead", "id").withColumn("tile", F.spark_partition_id()).checkpoint()

    # Tiles of one label as far apart along the first direction as linked vectors can be, found by shared cells of that width.
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    group = ["label", "size"]
    tiles = laid.groupBy(*group, "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    cell = {c: F.floor(F.col(c) / reach) for c in ("low", "high")}
    first = tiles.select(*group, F.col("tile").alias("a"), F.col("high").alias("end"), F.explode(F.sequence(cell["low"], cell["high"] + 1)).alias("cell"))
    other = tiles.select(*group, F.col("tile").alias("b"), F.col("low").alias("begin"), F.explode(F.sequence(cell["low"], cell["high"])).alias("cell"))
    pairs = first.join(other, [*group, "cell"]).where((F.col("a") <= F.col("b")) & (F.col("begin") - F.col("end") <= reach)).select(*group, "a", "b").distinct()
    sides = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("tile"), F.lit(False).alias("second")))).otherwise(
        F.array(F.struct(F.col("a").alias("tile"), F.lit(False).alias("second")), F.struct(F.col("b").alias("tile"), F.lit(True).alias("second")))
    )
    dealt = pairs.select(*group, "a", "b", F.inline(sides)).join(laid, [*group, "tile"])
    found = dealt.select(*group, "a", "b", "second", "id", "copies", "turned").groupBy(*group, "a", "b").applyInArrow(_compared(cosine), "id long, links long, joined long").checkpoint()

    joined = components(found.select(F.col("id").alias("a"), F.col("joined").alias("b"))).toDF("id", "component")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(joined, "id", "left")
    described = usable.join(classes.join(links, "id", "left"), ["label", "vector"])
    described = described.select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = rows.select("vec_id").join(described, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
