"""Tests for nearest-neighbour search, using brute-force search as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from jobmill.models.points import split_rows_and_points, materialize_rows_and_points
from jobmill.queries import sql_fragments as sql
from jobmill.queries.prediction import approx_nearest_jobs
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.samples import make_padded_vector, make_released_jobs, write_parquet

ONE_BLOCK, MANY_CELLS = 10_000, 64


def make_points_df(spark, points: np.ndarray):
    row_ids = range(len(points))
    return spark.createDataFrame(
        pa.table(
            {
                "row_id": row_ids,
                "at": list(points),
                "month": [row_id % 3 for row_id in row_ids],
            }
        )
    )


def euclidean_distances(train: np.ndarray, query: np.ndarray) -> np.ndarray:
    lossless_dtype = np.float64 if train.dtype.kind == "f" else np.int64
    return np.sqrt(
        (
            (train.astype(lossless_dtype) - query.astype(lossless_dtype)).astype(
                np.float64
            )
            ** 2
        ).sum(axis=1)
    )


def make_clustered_points(num_points: int, dimensions: int, seed: int) -> np.ndarray:
    """Generate points around 12 fixed centres, with every third point equal to the first centre."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(12, dimensions))
    points = centres[rng.integers(12, size=num_points)] + rng.normal(
        scale=0.5, size=(num_points, dimensions)
    )
    points[::3] = centres[0]
    return points.astype(np.float32)


def make_grid_points(num_points: int, offset: int, seed: int) -> np.ndarray:
    """Generate integer grid points with many distance ties and one distant outlier."""
    points = np.random.default_rng(seed).integers(9, size=(num_points, 3))
    points[-1] = 10**6
    return points + offset


POINT_DATASETS = {
    "vectors": (
        make_clustered_points(600, 16, seed=1),
        make_clustered_points(200, 16, seed=2),
    ),
    "long vectors": (
        make_clustered_points(600, 64, seed=1),
        make_clustered_points(200, 64, seed=2),
    ),
    "ties": (make_grid_points(600, 0, seed=1), make_grid_points(200, 0, seed=2)),
    "huge numbers": (
        make_grid_points(600, 2**60, seed=1),
        make_grid_points(200, 2**60, seed=2),
    ),
}


@pytest.mark.parametrize("remembered", [1000, 2])
def test_single_pass_materialization_matches_split_rows_and_points(
    spark, workspace, monkeypatch, configure, remembered
):
    monkeypatch.setattr("jobmill.models.points._MOST_REMEMBERED_KEYS", remembered)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    vector_expr = "if(id % 11 = 0, NULL, array(float(nullif(id % 7, 3)), float(id % 2 - 0.5) * 0F)) AS at"
    df = spark.range(100, numPartitions=3).selectExpr(
        "nullif(id % 40, 5) AS job", vector_expr
    )
    keyed_df, points_df = materialize_rows_and_points(df, "at", ["job"], workspace)
    expected_keyed_df, expected_points_df = split_rows_and_points(df, "at")
    assert_same_rows(
        keyed_df.select("key.*", "job"), expected_keyed_df.select("key.*", "job")
    )
    assert_same_rows(
        *(
            points.selectExpr("key.*", "string(point) AS point")
            for points in (points_df, expected_points_df)
        )
    )


def test_approximate_query_is_close_to_brute_force(spark, data_dir):
    train, test = (
        run_sql(f"FROM {split_sql}", data_dir).to_pandas()
        for split_sql in (sql.TRAIN, sql.TEST)
    )
    train_vectors = np.stack(train.embedding)
    index_by_id = dict(zip(train.row_id, train.index))
    exact_distances = {
        row_id: euclidean_distances(train_vectors, vector)
        for row_id, vector in zip(test.row_id, test.embedding)
    }
    pairs = collect_rows(approx_nearest_jobs(spark, data_dir))
    assert [pair[:2] for pair in pairs] == [
        (row_id, rank) for row_id in sorted(exact_distances) for rank in range(1, 6)
    ]
    np.testing.assert_allclose(
        [pair[3] for pair in pairs],
        [
            exact_distances[row_id][index_by_id[neighbour_id]]
            for row_id, _, neighbour_id, _ in pairs
        ],
    )
    assert (
        np.mean(
            [
                distance <= 1.1 * np.sort(exact_distances[row_id])[4]
                for row_id, _, _, distance in pairs
            ]
        )
        >= 0.9
    )


def test_fewer_training_rows_than_neighbours(spark, tmp_path):
    held_out = {"file_name": "23_06.parquet", "embedding": make_padded_vector()}
    invalid_job = {"nnuma": 0, "embedding": make_padded_vector()}
    jobs = [
        held_out,
        {"embedding": make_padded_vector(3, 4)},
        {"embedding": make_padded_vector(1)},
        {"embedding": make_padded_vector(1)},
        invalid_job,
    ]
    write_parquet(tmp_path / "job_archive.parquet", make_released_jobs(*jobs))
    assert collect_rows(approx_nearest_jobs(spark, str(tmp_path))) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
    ]
