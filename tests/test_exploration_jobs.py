"""Tests for the search, clustering, sketching and sampling jobs, using dense NumPy references or invariant checks."""

import numpy as np
import pandas as pd
import pytest

from broadloom.plans import audit, explore, export, sample
from broadloom.sources.stored import load_matrix
from broadloom.sources.tables import Table
from tests.brute_force import DEFAULT_GENES, to_long_form
from tests.support import assert_rows_equal, column, collect_dense


def test_peak_gene_correlation(spark, data_dir, truth):
    x = truth.clean("train_inputs").values[truth.is_paired("train_inputs")]
    y = truth.y[:, DEFAULT_GENES]
    varying_cols = np.flatnonzero(np.ptp(x, axis=0))
    correlations = (
        (((y - y.mean(axis=0)) / y.std(axis=0)).T @ x)[:, varying_cols]
        / x.std(axis=0)[varying_cols]
        / len(x)
    )
    top_indices = np.argsort(-np.abs(correlations).round(9), axis=1, kind="stable")[
        :, :20
    ]
    measures = {
        "col_index": varying_cols[top_indices],
        "coordinate": truth.labels("peaks")[varying_cols[top_indices]],
        "correlation": np.take_along_axis(correlations, top_indices, 1),
    }
    expected = to_long_form(
        "target_index", DEFAULT_GENES, "rank", range(1, 21), **measures
    )
    assert_rows_equal(
        explore.peak_gene_correlation(spark, data_dir),
        expected,
        ["target_index", "rank"],
    )


def test_nearest_train_cells_meets_recall_target(spark, data_dir, truth):
    actual = (
        explore.nearest_train_cells(spark, data_dir)
        .toPandas()
        .sort_values(["row_index", "rank"])
    )
    assert actual.equals(
        actual.sort_values(["row_index", "distance", "train_row_index"])
    )
    assert (
        actual.row_index.unique().tolist() == truth.clean("test_inputs").keys.tolist()
    )
    is_true_neighbour = []
    for features, (_, rows) in zip(
        truth.features("test_inputs"), actual.groupby("row_index")
    ):
        distances = np.linalg.norm(truth.x - features, axis=1)
        positions = np.searchsorted(truth.pair_keys, rows.train_row_index)
        assert (
            rows["rank"].tolist() == list(range(1, 16))
            and rows.train_row_index.is_unique
        )
        is_true_neighbour.extend(rows.distance <= np.sort(distances)[14] + 1e-9)
        np.testing.assert_allclose(rows.distance, distances[positions], atol=1e-9)
        np.testing.assert_array_equal(rows.target, truth.y[positions, 17302])
    assert np.mean(is_true_neighbour) >= 0.97


def test_clustering_converges_and_is_deterministic(spark, data_dir, truth, tmp_path):
    actual_df = explore.cluster_cells(spark, data_dir, str(tmp_path))
    x = truth.features("train_inputs")
    clusters = column(explore.cluster_cells(spark, data_dir), "cluster")
    assert pd.unique(clusters).tolist() == list(range(10))
    centroids = np.array(
        [x[clusters == cluster_id].mean(axis=0) for cluster_id in range(10)]
    )
    squared_distances = ((x - centroids[clusters]) ** 2).sum(axis=1)
    expected = {
        "row_index": truth.clean("train_inputs").keys,
        "cluster": clusters,
        "cluster_rows": np.bincount(clusters)[clusters],
        "squared_distance": squared_distances,
    }
    assert_rows_equal(actual_df, pd.DataFrame(expected), ["row_index"])
    assert ((x[:, None] - centroids) ** 2).sum(axis=2).min(
        axis=1
    ).sum() > 0.99 * squared_distances.sum()
    assert squared_distances.sum() <= 0.75 * len(x) * x.var(axis=0).sum()
    np.testing.assert_allclose(
        column(Table(spark, f"{tmp_path}/clusters/means").read(), "mean", "cluster"),
        centroids,
        atol=1e-9,
    )


def test_value_quantiles_rank_error_is_within_half_percent(spark, data_dir, truth):
    actual = audit.value_quantiles(spark, data_dir).toPandas().sort_values("percent")
    assert len(actual) == 2 * 5 * len(truth.model("train_inputs").spans)
    for (dataset, block_id), rows in actual.groupby(["dataset", "block_id"]):
        values = truth.clean(dataset).values[:, block_id * 4000 : (block_id + 1) * 4000]
        values = values[values != 0]
        assert (
            rows.percent.tolist() == [1, 25, 50, 75, 99]
            and rows.value.is_monotonic_increasing
        )
        for row in rows.itertuples():
            assert row.nnz == len(values) and row.value in values
            assert (values <= row.value).sum() >= np.floor(
                row.nnz * (row.percent - 0.5) / 100
            )
            assert (values < row.value).sum() <= np.ceil(
                row.nnz * (row.percent + 0.5) / 100
            )


@pytest.mark.parametrize(
    "job, name, axis, label_list, n_cols",
    [
        (
            export.export_input_subset,
            "train_inputs",
            "peaks",
            "genomic_coordinates",
            200,
        ),
        (export.export_target_subset, "train_targets", "genes", "genes", 50),
    ],
)
def test_subset_export_matches_sampled_submatrix(
    spark, data_dir, truth, tmp_path, job, name, axis, label_list, n_cols
):
    (record,) = job(spark, data_dir, str(tmp_path)).collect()
    source = truth.well_formed(name)
    assert record.num_rows == len(set(record.source_rows)) == 100
    assert record.num_cols == len(set(record.source_cols)) == n_cols
    assert record.source_rows == sorted(set(record.source_rows) & set(source.keys))
    assert record.source_cols == sorted(record.source_cols)
    positions = np.searchsorted(source.keys, record.source_rows)
    submatrix = source.values[np.ix_(positions, record.source_cols)]
    columns, rows = np.nonzero(submatrix.T)
    assert record.col_ptrs == np.searchsorted(columns, range(n_cols + 1)).tolist()
    assert record.row_indices == rows.tolist()
    np.testing.assert_array_equal(record["values"], submatrix[rows, columns])
    assert record.cell_ids == source.labels.cell_id[positions].tolist()
    assert record[label_list] == truth.labels(axis)[record.source_cols].tolist()
    output_names = {path.name for path in tmp_path.glob("*/*")}
    assert output_names == {
        f"sparse_matrix({name})",
        "rows(cell_ids)",
        f"columns({label_list})",
    }
    with pytest.raises(FileExistsError):
        job(spark, data_dir, str(tmp_path))


@pytest.mark.parametrize(
    "sizes", [{"n_rows": 10**6, "n_cols": 2}, {"n_rows": 2, "n_cols": 20000}]
)
def test_rejects_oversized_subset_before_writing(spark, data_dir, tmp_path, sizes):
    with pytest.raises(ValueError, match="there are fewer"):
        export.export_target_subset(spark, data_dir, str(tmp_path), **sizes)
    assert not list(tmp_path.iterdir())


def test_sample_rows(spark, data_dir, truth):
    actual = sample.sample_rows(spark, data_dir).toPandas().sort_values("new_position")
    source = truth.well_formed("train_inputs")
    assert actual.new_position.tolist() == list(range(100))
    assert actual.row_index.is_unique and not actual.row_index.is_monotonic_increasing
    for _, row in actual.iterrows():
        (dense,) = source.values[source.keys == row["row_index"]]
        assert (
            row["size"] == len(dense)
            and list(row["indices"]) == np.flatnonzero(dense).tolist()
        )
        np.testing.assert_array_equal(row["values"], dense[dense != 0])


def test_paired_sample_aligns_inputs_and_targets(spark, data_dir, truth, tmp_path):
    actual = (
        sample.sample_paired_cells(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_index")
    )
    assert actual.new_row.tolist() == list(range(-(-len(truth.pair_keys) // 10)))
    assert set(actual.n_pairs) == {len(truth.pair_keys)} and actual.row_index.is_unique
    for name, nnz in (
        ("train_targets", actual.target_nnz),
        ("train_inputs", actual.input_nnz),
    ):
        is_sampled = np.isin(truth.clean(name).keys, actual.row_index)
        stored = collect_dense(
            load_matrix(Table(spark, f"{tmp_path}/paired_sample/{name}")), "new_row"
        )
        np.testing.assert_array_equal(stored, truth.clean(name).values[is_sampled])
        np.testing.assert_array_equal(nnz, np.count_nonzero(stored, axis=1))
    assert (
        actual.cell_id.tolist()
        == truth.clean("train_inputs").labels.cell_id[is_sampled].tolist()
    )


def test_sample_per_donor(spark, data_dir, truth, tmp_path):
    actual = (
        sample.sample_rows_per_donor(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_index")
    )
    source = truth.clean("train_inputs")
    assert set(actual.donor_id) == set(source.labels.donor_id.dropna())
    for donor, rows in actual.groupby("donor_id"):
        donor_labels = source.labels[source.labels.donor_id == donor]
        assert rows.draw.tolist() == list(range(min(20, len(donor_labels)))) and set(
            rows.donor_rows
        ) == {len(donor_labels)}
        assert (
            rows.cell_id.tolist()
            == donor_labels[
                donor_labels.row_index.isin(rows.row_index)
            ].cell_id.tolist()
        )
    stored = collect_dense(
        load_matrix(Table(spark, f"{tmp_path}/donor_sample/train_inputs"))
    )
    np.testing.assert_array_equal(
        stored, source.values[np.isin(source.keys, actual.row_index)]
    )


def test_marker_genes_match_dense_rank_sums(spark, data_dir, truth):
    donors = truth.donors[~pd.isna(truth.donors)]
    y = truth.y[~pd.isna(truth.donors)]
    ranks = pd.DataFrame(y).rank().to_numpy()
    expected = []
    for donor in np.unique(donors):
        donor_mask = donors == donor
        n = (donors == donor).sum()
        auc = (ranks[donor_mask].sum(axis=0) - n * (n + 1) / 2) / (n * (len(y) - n))
        top_indices = np.argsort(-auc, kind="stable")[:20]
        genes = {
            "rank": range(1, 21),
            "target_index": top_indices,
            "gene_id": truth.labels("genes")[top_indices],
        }
        means = {
            "mean_value": y[:, top_indices][donor_mask].mean(axis=0),
            "other_mean": y[:, top_indices][~donor_mask].mean(axis=0),
        }
        expected.append(
            pd.DataFrame(
                {
                    "donor_id": int(donor),
                    **genes,
                    "n_rows": n,
                    "auc": auc[top_indices],
                    **means,
                }
            )
        )
    assert_rows_equal(
        explore.donor_marker_genes(spark, data_dir),
        pd.concat(expected),
        ["donor_id", "rank"],
    )
