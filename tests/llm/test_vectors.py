"""Near-duplicate vectors against brute force on made-up vectors."""

import math
import random

import pytest

from openrank.llm.vector_dedup import near_vectors


def cosine(a, b):
    return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)


def brute_force(rows, least):
    usable = [r for r in rows if r[1] is not None and r[2] and all(x is not None and math.isfinite(x) for x in r[2]) and any(r[2])]
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for i, (a, label, u) in enumerate(usable):
        for b, other, v in usable[:i]:
            if label == other and len(u) == len(v) and cosine(u, v) >= least:
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (links[k], group[k], group[k] == k) for k in links}


def made_up(draw, size=24):
    centres = [[draw.gauss(0, 1) / (k + 1) for k in range(size)] for _ in range(12)]
    rows = []
    for k in range(400):
        noise = draw.choice([0, 0.02, 0.05, 0.1])
        rows.append((k * 7 % 401, draw.choice([1, 1, 1, 2]), [x + draw.gauss(0, noise) for x in draw.choice(centres)]))
    odd = [None, [], [0.0] * size, [None] * size, [math.nan, *centres[0][1:]], [math.inf, *centres[0][1:]], centres[0][:5], centres[0][:5]]
    rows += [(1000 + k, 1, v) for k, v in enumerate(odd)]
    return [*rows, (2000, None, centres[0]), (2001, None, centres[0]), (2002, 1, [x * 1e-200 for x in centres[0]]), (2003, 1, [x * 1e200 for x in centres[0]])]


@pytest.mark.parametrize("tile_rows", [8_192, 50])
def test_near_vectors_equal_brute_force(spark, tile_rows):
    rows = made_up(random.Random(5))
    vectors = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, label int, embedding array<double>, copies string")
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors(vectors, tile_rows=tile_rows).collect()}
    expected = brute_force(rows, 0.93)
    assert found == expected and max(n for n, _, _ in expected.values()) > 10


def test_near_vectors_of_odd_tables(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert near_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 1, [1.0, 0.0]), (1, 1, None), (2, None, [1.0, 0.0])]
    assert sorted(map(tuple, near_vectors(spark.createDataFrame(rows, schema)).collect()), key=str) == [(1, 0, 1, True), (2, 0, 2, True), (None, 0, None, True)]
    single = [*rows, (3, 1, [1.0, 0.1]), (4, 1, [1.0, 0.1])]
    assert {r.vec_id: r.component_id for r in near_vectors(spark.createDataFrame(single, schema)).collect()} == {None: None, 1: 1, 2: 2, 3: 3, 4: 3}
