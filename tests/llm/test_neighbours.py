from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from curbflow.llm.neighbours import CONFIDENCE, build_index, estimate_cosines, search
from tests.comparing import assert_same_rows


def make_vector_df(spark, rows):
    ids, vectors = zip(*rows)
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors, "code": ids, "score": ids})
    )


def test_recall_and_error_bounds_across_blocks(spark):
    vectors = (
        np.random.default_rng(0).normal(0.5, size=(3000, 100))
        * np.geomspace(1, 1000, 3000)[:, None]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    vectors_df = make_vector_df(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df)
    neighbours = search(
        index, vectors_df.filter("vec_id % 5 = 0"), block_values=40_000
    ).collect()
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 5)
        for vec_id in np.argsort(-cosines[query_id])[1:6]
    }
    assert len(neighbours) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.98 * len(expected)
    assert all(
        math.isclose(row.score, cosines[row.query_id, row.vec_id], abs_tol=1e-14)
        for row in neighbours
    )

    index_table = index.rows.orderBy("vec_id").toArrow()
    codes = np.frombuffer(b"".join(index_table["code"].to_pylist()), np.uint64).reshape(
        3000, 2
    )
    scalars = np.array(
        [index_table[name].to_numpy() for name in ("scale", "shift", "spread")]
    )
    estimates, deviations = estimate_cosines(
        codes, scalars, unit_vectors[:200], index.quantizer
    )
    z_scores = (estimates - cosines[:200]) / deviations
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.7 < z_scores.std() < 1.1
        and (z_scores < -CONFIDENCE).mean() < 0.01
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [3e300, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (1, [-1.0, 0.0]),
    ]
    vectors_df = make_vector_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(neighbours_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)])


def test_search_handles_all_identical_vectors(spark):
    vectors_df = make_vector_df(spark, [(n, [0.1, 0.2, 0.3]) for n in range(500)])
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 2"), 3, block_values=300
    )
    assert_same_rows(neighbours_df, [(2, 1, 0, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 1.0)])
