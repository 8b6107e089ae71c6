from __future__ import annotations

import numpy as np
import pytest

from phonelog.llm.components import connected_components
from phonelog.llm.embedding_duplicates import near_duplicate_vectors, sorted_passes

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("exact", [False, True])
def test_links_and_groups_equal_all_pairs(spark, exact):
    random = np.random.default_rng(5)
    centres = random.standard_normal((30, 16))
    # Wide groups, whose ends are not linked with each other, and tight ones.
    vectors = [c + random.standard_normal(16) * (0.05 + 0.1 * (i % 3)) for i, c in enumerate(centres) for _ in range(12)]
    vectors += [vectors[0]] * 40 + [3 * vectors[0]]
    rows = [(i, np.float32(v).tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), exact=exact).collect()}

    unit = np.array([r[1] for r in rows[: len(vectors)]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    while (next_ := np.where(linked, group, len(unit)).min(axis=1)).tolist() != group.tolist():
        group = next_
    assert [got[i].n_links for i in range(len(unit))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(unit))] == group.tolist()
    assert all((got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) == (0, 1000 + i, True) for i in range(len(odd)))


@pytest.mark.parametrize(("exact", "recall"), [(False, 0.99), (True, 1)])
def test_links_in_a_crowd_are_found(spark, exact, recall):
    """Pairs with a cosine of 0.955 among 20,000 vectors that all have one near 0.8 with each other."""
    random = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    middle = unit(random.standard_normal(64))
    aside = lambda n: unit((x := random.standard_normal((n, 64))) - np.outer(x @ middle, middle))
    first, turn = aside(10_000), aside(10_000)
    turn = unit(turn - (turn * first).sum(axis=1, keepdims=True) * first)
    second = 0.775 * first + np.sqrt(1 - 0.775**2) * turn
    vectors = np.sqrt(0.8) * middle + np.sqrt(0.2) * np.stack([first, second], axis=1).reshape(-1, 64)
    rows = [(i, v, 0) for i, v in enumerate(np.float32(vectors).tolist())]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), exact=exact).toPandas().set_index("vec_id").sort_index()
    assert (got.n_links >= 1).mean() >= recall
    assert (got.component_id.to_numpy()[::2] == got.component_id.to_numpy()[1::2]).mean() >= recall


def test_windows_reach_over_partition_borders(spark):
    """One pass over vectors that are all similar: a single group, though every partition sees only a part."""
    random = np.random.default_rng(7)
    rows = [(i, (1 + 0.01 * random.standard_normal(8)).tolist()) for i in range(400)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").repartition(4)
    roots = connected_components(sorted_passes(vectors, 0.95, passes=1, window=8))
    assert {r.component for r in roots.collect()} == {0}
    assert roots.count() == 399


def test_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
