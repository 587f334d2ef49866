"""Vector operators against brute-force versions on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm.hard_negatives import AnchorTree, mine_hard_negatives
from shelfwise.llm.neighbours import top_k_by_product
from shelfwise.llm.vector_copies import near_duplicate_vectors


def noisy_groups(seed: int, alone: int, groups: list[tuple[int, float]], width: int = 12) -> np.ndarray:
    """Random directions, and groups of near copies as (size, noise)."""
    rng = np.random.default_rng(seed)
    parts = [rng.normal(size=(alone, width))]
    parts += [rng.normal(size=width) + noise * rng.normal(size=(size, width)) for size, noise in groups]
    return np.concatenate(parts)


def linked_by_brute_force(ids: list[int], vectors: np.ndarray, cosine: float) -> dict[int, tuple[int, int, bool]]:
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    group = np.array(ids)
    while True:
        least = np.minimum(group, np.where(near, group, np.iinfo(np.int64).max).min(axis=1))
        if (least == group).all():
            return {i: (int(n), int(g), i == g) for i, n, g in zip(ids, near.sum(axis=1), group, strict=True)}
        group = least


@pytest.mark.parametrize(("cell_rows", "slice_rows"), [(10_000, 16384), (40, 50), (15, 300)])
def test_near_duplicate_vectors(spark, cell_rows, slice_rows):
    vectors = noisy_groups(3, 300, [(150, 0.05), (40, 0.3), (40, 0.45), (3, 0.1), (2, 0.0)])
    ids = [int(i) for i in np.random.default_rng(1).permutation(len(vectors)) * 3 + 1]
    rows = [(i, v.tolist(), "row", 1) for i, v in zip(ids, vectors, strict=True)]
    nan, inf = float("nan"), float("inf")
    odd = [(9001, None), (9002, []), (9003, [0.0] * 12), (9004, [nan] + [1.0] * 11), (9005, [inf] + [1.0] * 11), (9006, [None] + [1.0] * 11)]
    table = spark.createDataFrame(rows + [(i, v, "row", 1) for i, v in odd], "vec_id long, embedding array<double>, home string, cell int")
    found = near_duplicate_vectors(table.repartition(5), cell_rows=cell_rows, slice_rows=slice_rows)
    expected = linked_by_brute_force(ids, vectors, 0.9) | {i: (0, i, True) for i, _ in odd}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == expected
    assert max(n for n, _, _ in expected.values()) >= 149


def test_near_duplicate_vectors_of_odd_tables(spark):
    def run(rows):
        return sorted(map(tuple, near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()))

    assert run([]) == []
    assert run([(4, None)]) == [(4, 0, 4, True)]
    assert run([(1, [1.0]), (2, [2.0, 0.0]), (3, [-1.0])]) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert run([(5, [1.0, 1.0]), (5, [1.0, 1.0]), (7, [1.0, 1.1])]) == [(5, 2, 5, True), (5, 2, 5, True), (7, 2, 5, False)]
    assert run([(1, [3e38, 0.0]), (2, [1e-30, 0.0])])[1][2] == 1


def grouped_integers(seed: int, rows: int, groups: int, width: int = 8) -> np.ndarray:
    """Vectors of whole numbers around a few directions, with many equal scores."""
    rng = np.random.default_rng(seed)
    return rng.integers(-9, 10, (groups, width))[rng.integers(0, groups, rows)] + rng.integers(-2, 3, (rows, width))


def negatives_by_brute_force(rows: list[tuple], anchors: list[tuple], percents: tuple[int, int]) -> set[tuple]:
    out = set()
    for anchor, label, vector in anchors:
        scored = sorted((-int(np.dot(v, vector)), i, other) for i, other, v in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -m) for m, i, other in scored if other != label and percents[0] * -minus <= -100 * m <= percents[1] * -minus]
            out |= {(anchor, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize(("slice_rows", "percents"), [(16384, (50, 95)), (60, (50, 95)), (200, (90, 100)), (200, (-40, 30))])
def test_hard_negatives(spark, slice_rows, percents):
    vectors = grouped_integers(4, 900, 12)
    labels = np.random.default_rng(2).choice(4, 900, p=[0.7, 0.2, 0.09, 0.01])
    rows = [(i * 2, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    schema = "id long, label int, vector array<long>"
    odd = [(None, 1, [1] * 8), (5001, None, [1] * 8), (5003, 1, None)]
    table = spark.createDataFrame(rows + odd, schema).selectExpr("*", "1 AS place", "'x' AS cell").repartition(4)
    found = mine_hard_negatives(
        table, table.where("id % 14 = 0 OR id > 5000").union(table.where("id = 14")),
        slice_rows=slice_rows, least_percent=percents[0], most_percent=percents[1],
    ).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == negatives_by_brute_force(rows, [r for r in rows if r[0] % 14 == 0], percents)


def test_hard_negatives_of_small_tables(spark):
    table = spark.createDataFrame([(1, 1, [2]), (2, 1, [3]), (3, 2, [2, 5]), (4, 3, [])], "id long, label int, vector array<long>")
    assert list(map(tuple, mine_hard_negatives(table, table.where("id = 1")).collect())) == [(1, 2, 1, 3, 6, 4)]
    assert mine_hard_negatives(table, table.where("id = 1"), most_percent=60).count() == 0
    assert mine_hard_negatives(table.limit(0), table).count() == mine_hard_negatives(table, table.limit(0)).count() == 0


def test_bounds_skip_what_lies_outside():
    anchors, rows = grouped_integers(1, 60, 3) * 100, grouped_integers(2, 500, 3) * 100
    true = anchors @ rows.T
    low, high = np.quantile(true, 0.97, axis=1), np.full(60, np.inf)
    scores, exact = AnchorTree(anchors).scores(rows, low, high)
    assert (scores[exact] == true[exact]).all()
    assert exact[true >= low[:, None]].all()
    assert exact.mean() < 0.9


def test_top_k_in_many_parts_with_repeated_ids(spark):
    vectors = grouped_integers(6, 400, 5)
    ids = [7 if i % 10 == 0 else i for i in range(400)]  # id 7 stands on 41 different vectors
    table = spark.createDataFrame(list(zip(ids, vectors.tolist(), strict=True)), "id long, vector array<long>")
    asked = {i: vectors[i] for i in range(400) if i % 10 in (3, 7)}
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in asked.items()], "id long, vector array<long>")
    got = {}
    for r in top_k_by_product(table, queries, 3, slice_rows=30, query_rows=9).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.match_id))
    assert got == {q: sorted((-int(v @ w), i) for i, w in zip(ids, vectors, strict=True) if i != q)[:3] for q, v in asked.items()}
    alone = spark.createDataFrame([(7, [i]) for i in range(41)] + [(1, [1]), (2, [2]), (3, [0])], "id long, vector array<long>")
    found = top_k_by_product(alone, alone.where("id = 7").limit(1), 3, slice_rows=5)
    assert found.count() == 3
