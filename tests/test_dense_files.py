"""Tests for reading ranges of dense arrays and ingesting them as input tables."""

import importlib.util
import sys

import numpy as np
import pytest

from broadloom.plans import ingest, reduce
from broadloom.sources import dense_files
from broadloom.sources.dense_files import DenseArray
from tests.brute_force import BlockModel
from tests.support import column, collect_dense, sparse_normal

DENSE = sparse_normal(1, 23, 10, 0.5).astype(np.float32)
ROW_LABELS = [f"célula {i}" for i in range(23)]
COLUMN_LABELS = [f"chr1:{i}" for i in range(10)]


@pytest.fixture
def folder(tmp_path):
    """Write three unevenly sized value files (one empty), row labels as bytes and column labels as strings."""
    raw_dir = tmp_path / "raw 100%"
    raw_dir.mkdir()
    for i, chunk in enumerate(np.split(DENSE, [9, 9])):
        np.save(raw_dir / f"values-{i}.npy", chunk)
    np.save(raw_dir / "rows.npy", np.array([label.encode() for label in ROW_LABELS]))
    np.save(raw_dir / "columns.npy", np.array(COLUMN_LABELS))
    return raw_dir


@pytest.mark.parametrize(
    "sparse, tile", [(True, None), (True, (4, 3)), (False, (5, 2))]
)
def test_reads_clamped_ranges_regardless_of_tile_size(spark, folder, sparse, tile):
    submatrix = DenseArray.open(spark, f"{folder}/values-*.npy").matrix(
        (7, 99), (3, 99), sparse=sparse, tile=tile
    )
    assert column(submatrix.rows, "row_index").tolist() == list(range(7, 23))
    np.testing.assert_array_equal(
        collect_dense(submatrix.well_formed().compact()), DENSE[7:, 3:]
    )


def test_reads_narrow_column_range_from_wide_array(spark, tmp_path):
    wide = sparse_normal(2, 5, 40000).astype(np.float32)
    np.save(tmp_path / "wide.npy", wide)
    submatrix = DenseArray.open(spark, f"{tmp_path}/wide.npy").matrix(
        (1, 4), (39000, 41000)
    )
    np.testing.assert_array_equal(
        collect_dense(submatrix.well_formed()), wide[1:4, 39000:]
    )


def test_ingested_tables_are_valid_job_inputs(spark, folder, tmp_path):
    paths = [f"{folder}/{name}.npy" for name in ("values-*", "rows", "columns")]
    tables_dir = f"{tmp_path}/tables"
    assert (
        column(ingest.ingest_npy(spark, *paths, tables_dir), "cell_id").tolist()
        == ROW_LABELS
    )
    actual = (
        reduce.reduce_train_inputs(spark, tables_dir, block_width=4)
        .toPandas()
        .sort_values(["row_index", "feature_index"])
    )
    np.testing.assert_allclose(
        actual.value,
        BlockModel(DENSE.astype(float), 4, 1).scores(DENSE).ravel(),
        atol=1e-9,
    )
    np.save(folder / "columns.npy", np.array(COLUMN_LABELS[::-1]))
    with pytest.raises(ValueError, match="differ from the stored peaks"):
        ingest.ingest_npy(spark, *paths, tables_dir, name="test_inputs")


def test_rejects_label_count_mismatch(spark, folder):
    with pytest.raises(ValueError, match="do not fit a matrix"):
        ingest.ingest_npy(
            spark,
            f"{folder}/values-0.npy",
            f"{folder}/rows.npy",
            f"{folder}/columns.npy",
        )


HDF5_DATASETS = {
    "inputs/block0_values": DENSE,
    "inputs/axis1": np.array([label.encode() for label in ROW_LABELS]),
    "inputs/block0_items": np.array(COLUMN_LABELS, "S"),
}
HAS_H5PY = importlib.util.find_spec("h5py") is not None


def assert_group_loads(spark, path):
    loaded = (
        ingest.ingest_hdf5(spark, str(path), "inputs").toArrow().sort_by("row_index")
    )
    assert loaded["cell_id"].to_pylist() == ROW_LABELS
    np.testing.assert_array_equal(
        np.concatenate(loaded["vals"].to_pylist()), DENSE[DENSE != 0]
    )


@pytest.mark.skipif(not HAS_H5PY, reason="h5py is not installed")
def test_ingests_compressed_hdf5(spark, tmp_path):
    with importlib.import_module("h5py").File(tmp_path / "inputs.h5", "w") as file:
        for name, array in HDF5_DATASETS.items():
            file.create_dataset(name, data=array, compression="gzip")
    assert_group_loads(spark, tmp_path / "inputs.h5")


@pytest.mark.skipif(HAS_H5PY, reason="the real format is tested instead")
def test_ingests_named_datasets_with_h5py_stub(spark, tmp_path):
    """Exercise the HDF5 ingestion path with a stub h5py module that opens a NumPy archive instead."""
    (tmp_path / "h5py.py").write_text(
        "import numpy\n\n\ndef File(file, mode):\n    return numpy.load(file)\n"
    )
    spark.sparkContext.addPyFile(str(tmp_path / "h5py.py"))
    np.savez_compressed(tmp_path / "inputs.npz", **HDF5_DATASETS)
    assert_group_loads(spark, tmp_path / "inputs.npz")


def test_missing_h5py_raises_descriptive_import_error(folder, monkeypatch):
    monkeypatch.setitem(sys.modules, "h5py", None)
    with pytest.raises(
        ImportError, match="needs the h5py package"
    ), dense_files._open_array(f"file:{folder}/rows.npy", "x"):
        pass


def test_ingests_ranges_and_rejects_overwriting_shared_labels(spark, folder, tmp_path):
    paths = [f"{folder}/{name}.npy" for name in ("values-*", "rows", "columns")]
    tables_dir = f"{tmp_path}/tables"
    subset_df = ingest.ingest_npy(
        spark, *paths, tables_dir, rows=(2, 5), columns=(3, 999), sparse=False
    )
    np.testing.assert_array_equal(column(subset_df, "vals"), DENSE[2:5, 3:])
    assert column(subset_df, "cell_id").tolist() == ROW_LABELS[2:5]
    assert (
        column(
            spark.read.parquet(f"{tables_dir}/peaks"), "coordinate", "col_index"
        ).tolist()
        == COLUMN_LABELS[3:]
    )
    with pytest.raises(ValueError, match="which train_inputs uses"):
        ingest.ingest_npy(
            spark, *paths, tables_dir, name="test_inputs", mode="overwrite"
        )


def test_float64_values_require_doubles_or_explicit_rounding(spark, tmp_path):
    values = np.array([[1e-50, 16777217, np.nan]])
    np.save(tmp_path / "values.npy", values)
    array = DenseArray.open(spark, f"{tmp_path}/values.npy")
    np.testing.assert_array_equal(
        column(array.matrix(doubles=True).rows, "vals"), values
    )
    np.testing.assert_array_equal(
        column(array.matrix(rounding=True).rows, "vals"), [[16777216, np.nan]]
    )
    with pytest.raises(Exception, match="do not fit float32"):
        array.matrix().rows.collect()
