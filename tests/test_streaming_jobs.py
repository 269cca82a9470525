"""Check that streaming jobs give exact results on shuffled micro-batches after a restart and a batch replay."""

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from broadloom.cluster import BROADCAST_LIMIT_KEY
from broadloom.sources.stored import load_axes
from broadloom.sources.tables import Table
from broadloom.streaming import arrivals, learning, requests
from broadloom.streaming.feeds import Pace
from tests.brute_force import (
    DEFAULT_GENES,
    to_long_form,
    predicted,
    principal_components,
)
from tests.small_study import write_table
from tests.support import assert_rows_equal, column


@pytest.fixture
def replay(spark, data_dir, tmp_path):
    def write_batches(table_names: list[str], batch_ids: range) -> None:
        for seed, name in enumerate(table_names):
            table = pq.read_table(Path(data_dir) / f"{name}.parquet")
            # The first file has a single row, which is not enough to fit a model or produce a join match.
            batch_indices = np.split(
                np.random.default_rng(seed).permutation(len(table)),
                [1, len(table) // 2],
            )
            (tmp_path / "feed" / name).mkdir(parents=True, exist_ok=True)
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(batch_indices[batch_id]),
                    tmp_path / "feed" / name / f"{batch_id}.parquet",
                )

    def run_with_replay(job, *table_names: str, **options):
        def run_job():
            return job(
                spark,
                data_dir,
                str(tmp_path / "feed"),
                str(tmp_path / "out"),
                pace=Pace(1),
                **options,
            )

        write_batches(table_names, range(2))
        run_job()
        # Delete the last batch's commit file so Spark treats it as incomplete and replays it on restart.
        commit_files = list((tmp_path / "out").glob("**/checkpoints/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        write_batches(table_names, range(2, 3))
        return run_job()

    return run_with_replay


def test_ingest_arrivals(spark, truth, replay, tmp_path):
    actual_df = replay(arrivals.ingest_arrivals, "cell_arrivals")
    clean = truth.clean("cell_arrivals")
    well_formed_ids = set(truth.well_formed("cell_arrivals").keys)
    nnz_by_id = dict(zip(clean.keys, np.count_nonzero(clean.values, axis=1)))
    expected = [
        {
            "arrival_id": (key := row["arrival_id"]),
            "cell_id": row["cell_id"],
            "received_day": row["received_at"].date(),
            "status": (
                "stored"
                if key in nnz_by_id
                else "non_finite" if key in well_formed_ids else "malformed"
            ),
            "nnz": nnz_by_id.get(key),
        }
        for row in truth.rows("cell_arrivals")
    ]
    assert_rows_equal(actual_df, pd.DataFrame(expected), ["arrival_id"])
    ingested_df = spark.read.parquet(f"{tmp_path}/out/ingested_arrivals/rows")
    stored = ingested_df.where("area = 'matrix'").toArrow().sort_by("arrival_id")
    np.testing.assert_array_equal(
        np.concatenate(stored["vals"].to_pylist()), clean.values[clean.values != 0]
    )
    np.testing.assert_array_equal(
        np.concatenate(stored["indices"].to_pylist()), np.nonzero(clean.values)[1]
    )


def test_predict_arrivals(spark, truth, replay, tmp_path):
    clean = truth.clean("cell_arrivals")
    predictions = predicted(
        truth.features("cell_arrivals"), truth.weights[:, DEFAULT_GENES]
    )
    expected = to_long_form(
        "arrival_id",
        clean.keys,
        "target_index",
        DEFAULT_GENES,
        cell_id=clean.label("cell_id"),
        prediction=predictions,
    )
    assert_rows_equal(
        replay(arrivals.predict_arrivals, "cell_arrivals"),
        expected,
        ["arrival_id", "target_index"],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/arrival_predictions/rejects")
    assert rejected_df.count() == len(truth.rows("cell_arrivals")) - len(clean.keys)


def test_upsert_features(spark, truth, replay, tmp_path):
    labels = truth.clean("cell_arrivals").labels
    features = truth.features("cell_arrivals")
    sorted_labels = labels.dropna(subset="cell_id").sort_values(
        ["measured_at", "arrival_id"], na_position="first"
    )
    latest = sorted_labels.groupby("cell_id").tail(1)
    measures = {
        "arrival_id": latest.arrival_id.to_numpy()[:, None],
        "value": features[latest.index],
    }
    expected = to_long_form(
        "cell_id", latest.cell_id, "feature_index", range(features.shape[1]), **measures
    )
    assert_rows_equal(
        replay(arrivals.upsert_features, "cell_arrivals", buckets=5),
        expected,
        ["cell_id", "feature_index"],
    )
    assert Table(
        spark, f"{tmp_path}/out/current_features/features"
    ).read().count() == len(latest)


def test_daily_feature_drift(truth, replay, setting):
    days = truth.clean("cell_arrivals").labels.measured_at.dt.date
    by_day = pd.DataFrame(truth.features("cell_arrivals")).groupby(days)
    train_features = truth.features("train_inputs")
    means = by_day.mean().to_numpy()
    shifts = (means - train_features.mean(axis=0)) / train_features.std(axis=0, ddof=1)
    measures = {
        "n_rows": by_day.size().to_numpy()[:, None],
        "mean_value": means,
        "shift": shifts,
    }
    expected = to_long_form(
        "day", by_day.size().index, "feature_index", range(means.shape[1]), **measures
    )
    with setting("spark.sql.session.timeZone", "Asia/Tokyo"):
        assert_rows_equal(
            replay(arrivals.watch_drift, "cell_arrivals"),
            expected,
            ["day", "feature_index"],
        )


def test_track_block_axes(truth, replay):
    clean = truth.clean("train_targets")
    model = truth.model("train_targets")
    mean_scores = model.scores(clean.values.mean(axis=0)[None]).reshape(-1, 25)
    measures = {
        "n_rows": len(clean.keys),
        "eigenvalue": model.eigenvalues,
        "mean_score": mean_scores,
    }
    expected = to_long_form(
        "block_id", range(len(model.spans)), "component", range(25), **measures
    )
    assert_rows_equal(
        replay(learning.track_block_axes, "train_targets"),
        expected,
        ["block_id", "component"],
    )


def test_track_global_axes(spark, truth, replay, tmp_path):
    actual_df = replay(learning.track_global_axes, "train_inputs")
    values = truth.clean("train_inputs").values
    axes_df = (
        load_axes(Table(spark, f"{tmp_path}/out/global_axes/train_inputs/axes"))
        .leading(8)
        .table
    )
    axes = column(axes_df, "loadings", "component")
    np.testing.assert_allclose(axes @ axes.T, np.eye(8), atol=1e-9)
    assert set(column(axes_df, "n_rows", "component")) == {len(values)}
    variances = np.sort((values @ axes.T).var(axis=0, ddof=1))[::-1]
    expected = {
        "component": range(8),
        "n_rows": len(values),
        "variance": variances,
        "kept_variance": variances.sum(),
    }
    assert_rows_equal(actual_df, pd.DataFrame(expected), ["component"])
    assert variances.sum() >= 0.98 * principal_components(values, 8)[0].sum()


def test_track_gene_models(spark, truth, replay, tmp_path):
    weights = truth.weights[:, DEFAULT_GENES]
    measures = {"n_rows": len(truth.pair_keys), "coefficient": weights.T}
    expected = to_long_form(
        "target_index", DEFAULT_GENES, "term", range(-1, len(weights) - 1), **measures
    )
    assert_rows_equal(
        replay(learning.track_gene_models, "train_inputs", "train_targets"),
        expected,
        ["target_index", "term"],
    )
    unmatched_keys = np.setxor1d(
        truth.clean("train_inputs").keys, truth.clean("train_targets").keys
    )
    np.testing.assert_array_equal(
        column(
            Table(spark, f"{tmp_path}/out/tracked_models/waiting").read(), "row_index"
        ),
        unmatched_keys,
    )


def test_answer_requests(truth, replay, setting):
    gene_index_by_id = {
        label: i
        for i, label in reversed(list(enumerate(truth.labels("genes"))))
        if label is not None
    }
    arrivals_by_cell = defaultdict(list)
    for row in (
        truth.clean("cell_arrivals")
        .labels.dropna(subset=["cell_id", "measured_at"])
        .itertuples()
    ):
        arrivals_by_cell[row.cell_id].append(row)
    expected = [
        (
            request["request_id"],
            row.arrival_id,
            gene_index,
            predicted(
                truth.features("cell_arrivals")[row.Index], truth.weights[:, gene_index]
            ),
        )
        for request in truth.rows("prediction_requests")
        if request["requested_at"]
        and (gene_index := gene_index_by_id.get(request["gene_id"])) is not None
        for row in arrivals_by_cell[request["cell_id"]]
        if request["requested_at"] - timedelta(hours=24)
        <= row.measured_at
        <= request["requested_at"]
    ]
    columns = ["request_id", "arrival_id", "target_index", "prediction"]
    # This time zone enters DST within the input's date range, which must not change the length of the join window.
    with setting("spark.sql.session.timeZone", "America/New_York"):
        actual_df = replay(
            requests.answer_requests, "prediction_requests", "cell_arrivals"
        )
    assert_rows_equal(actual_df, pd.DataFrame(expected, columns=columns), columns[:2])


def test_handles_late_data_and_models_over_broadcast_limit(spark, setting, tmp_path):
    start_time = datetime(2024, 3, 1)
    static_dir = tmp_path / "data"
    stream_dir = tmp_path / "feed"
    for directory in (
        static_dir,
        stream_dir / "cell_arrivals",
        stream_dir / "prediction_requests",
    ):
        directory.mkdir(parents=True)
    write_table(
        static_dir / "peaks.parquet",
        [{"col_index": i, "coordinate": None} for i in range(2)],
    )
    write_table(static_dir / "genes.parquet", [{"col_index": 0, "gene_id": "G"}])
    for name, slope in (("train_inputs", 1), ("train_targets", 3)):
        write_table(
            static_dir / f"{name}.parquet",
            [{"row_index": i, "indices": [0], "vals": [slope * i]} for i in range(4)],
        )

    def run_batch(day: int, request_offsets: dict[int, timedelta]):
        arrival = {
            "arrival_id": day,
            "cell_id": "c",
            "measured_at": start_time + timedelta(day),
            "indices": [0],
            "vals": [day],
        }
        write_table(stream_dir / "cell_arrivals" / f"{day}.parquet", [arrival])
        request_rows = [
            {
                "request_id": key,
                "cell_id": "c",
                "gene_id": "G",
                "requested_at": start_time + offset,
            }
            for key, offset in request_offsets.items()
        ]
        write_table(stream_dir / "prediction_requests" / f"{day}.parquet", request_rows)
        result_df = requests.answer_requests(
            spark, str(static_dir), str(stream_dir), f"{tmp_path}/out", block_width=1
        )
        return sorted(
            (row.request_id, row.arrival_id, round(row.prediction, 9))
            for row in result_df.collect()
        )

    with setting(BROADCAST_LIMIT_KEY, 30):
        boundary_offsets = {
            1: timedelta(1),
            2: timedelta(2),
            3: timedelta(2, microseconds=1),
            4: timedelta(1, microseconds=-1),
        }
        assert run_batch(1, boundary_offsets) == [(1, 1, 3), (2, 1, 3)]
        run_batch(20, {5: timedelta(20)})
        responses = run_batch(22, {1: timedelta(1), 6: timedelta(1), 7: timedelta(21)})
    assert responses == [(1, 1, 3), (2, 1, 3), (5, 20, 60), (6, 1, 3), (7, 20, 60)]
    assert Table(spark, f"{tmp_path}/out/request_answers/seen").read().count() == 3 + 7
