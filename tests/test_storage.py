"""Test that writes are atomic and that storage layouts support partial reads."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors

from broadloom.cluster import CHECKPOINT_DIR_KEY, TASK_BYTES_KEY, create_scratch_dir
from broadloom.operators import csc, layout
from broadloom.plans import audit, ingest, reshape
from broadloom.sources import csc_files, row_batches, tables
from broadloom.sources.stored import (
    as_mllib,
    assemble_block_scores,
    read_features,
    store_block_scores,
)
from broadloom.sources.tables import Output, Table
from tests.support import (
    assert_rows_equal,
    column,
    make_features,
    make_matrix,
    get_physical_plan,
    sparse_normal,
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_write_modes(spark, tmp_path):
    output_dir = f"{tmp_path}/odd [name] (1)*"
    assert ids(Output(spark, output_dir).store("table", spark.range(1))) == [0]
    with pytest.raises(FileExistsError):
        Output(spark, output_dir).store("table", spark.range(2))
    assert ids(Output(spark, output_dir, "resume").store("table", spark.range(2))) == [
        0
    ]
    with pytest.raises(ValueError, match="other parameters"):
        Output(spark, output_dir, "resume").store("table", spark.range(2), {"width": 3})
    assert ids(
        Output(spark, output_dir, "overwrite").store("table", spark.range(3))
    ) == [0, 1, 2]
    assert len(Output(spark, output_dir).table("table").superseded()) == 1
    assert len(list(Path(output_dir, "table").iterdir())) == 2


def test_resume_recomputes_when_upstream_table_is_replaced(spark, tmp_path):
    output = Output(spark, str(tmp_path), "resume")
    output.write("axes", spark.range(1))
    output.after("axes").write("features", spark.range(1))
    assert ids(output.after("axes").store("features", spark.range(2))) == [0]
    output.table("axes").write(spark.range(1))
    assert ids(output.after("axes").store("features", spark.range(2))) == [0, 1]


def test_resume_recomputes_when_parameters_change(spark, tmp_path):
    output = Output(spark, str(tmp_path), "resume")
    output.given(seed=1).write("sample", spark.range(1))
    assert ids(output.given(seed=1).store("sample", spark.range(2))) == [0]
    assert ids(output.given(seed=2).store("sample", spark.range(2))) == [0, 1]


@pytest.mark.parametrize("table", ["features", "rejects/train_inputs"])
def test_job_fails_fast_when_output_exists(spark, tmp_path, table):
    Output.of(spark, str(tmp_path), "job").write(table, spark.range(1))
    with pytest.raises(FileExistsError, match="holds finished output"):
        Output.of(spark, str(tmp_path), "job")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write(spark.range(100).where("assert_true(id < 99, 'stopped') IS NULL"))
    assert ids(table.read()) == [0, 1]


def test_numbered_writes_are_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in (0, 1, 1, 0):
        table.write(spark.range(version, version + 1), number=version, append=True)
    assert ids(table.read()) == [0, 1]


def test_writer_cleans_up_only_its_own_versions(spark, tmp_path):
    Table(spark, str(tmp_path)).write(spark.range(1))
    table = Table(spark, str(tmp_path))
    for n_rows in (2, 3, 4):
        table.write(spark.range(n_rows))
    assert sorted(int(path.name[-15:-9]) for path in tmp_path.iterdir()) == [0, 2, 3]


def test_plain_parquet_read_returns_only_current_version(spark, tmp_path):
    for n_rows in (5, 2):
        Table(spark, str(tmp_path)).write(spark.range(n_rows))
    assert ids(spark.read.parquet(str(tmp_path))) == [0, 1]


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_ADDITIONS", 3)
    table = Table(spark, str(tmp_path))
    for version in range(10):
        table.write(spark.range(version, version + 1), number=version, append=True)
    assert ids(table.read()) == list(range(10))
    assert len(table.folders()) == len(list(tmp_path.iterdir())) == 2


def test_overwrites_only_specified_buckets(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = spark.range(9).selectExpr("id", "id % 3 - 1 AS bucket")
    table.write(df.where("id < 6"), number=0, buckets={-1, 0, 1})
    unchanged_dir = table.folders()[0]
    table.write(df.where("id = 7"), number=1, buckets={0, 1})
    assert ids(table.read()) == [0, 3, 7] and table.folders()[0] == unchanged_dir
    assert ids(table.read(buckets={0})) == [7] and ids(table.read(buckets={1})) == []


def test_lineage_includes_parameters_and_upstream_tables(spark, tmp_path):
    output = Output(spark, str(tmp_path), "resume")
    output.write("axes", spark.range(1))
    output.given(seed=1).after("axes").write("model", spark.range(1))
    assert ids(output.given(seed=2).after("axes").store("model", spark.range(2))) == [
        0,
        1,
    ]


def test_row_batches_resume_with_different_core_count(spark, tmp_path, monkeypatch):
    output = Output(spark, str(tmp_path), "resume")
    matrix = make_matrix(spark, sparse_normal(1, 9, 4))
    row_batches.write_row_batches(output, "rows", matrix, 2)
    version = output.table("rows").version
    monkeypatch.setattr(row_batches, "full_size_tasks", lambda df: 7)
    assert (
        row_batches.write_row_batches(output, "rows", matrix, 2).count() == 9
        and output.table("rows").version == version
    )


def test_scratch_dir_is_created_under_checkpoint_dir(spark, setting, tmp_path):
    with setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"), setting(
        CHECKPOINT_DIR_KEY, tmp_path
    ):
        assert create_scratch_dir(spark).startswith(f"file:{tmp_path}/")


@pytest.mark.parametrize("folder_per_batch", [False, True])
def test_batch_and_column_reads_use_partition_pruning_and_pushdown(
    spark, tmp_path, folder_per_batch
):
    dense = sparse_normal(1, 45, 2500, 0.1)
    output = Output(spark, str(tmp_path))
    row_batches.write_row_batches(
        output, "rows", make_matrix(spark, dense), 4, folder_per_batch
    )
    batch_df = row_batches.read_row_batch(output.table("rows"), 17)
    assert [(row.row_index, row.dataset_row_index) for row in batch_df.collect()] == [
        (16, 0),
        (17, 1),
        (18, 2),
        (19, 3),
    ]
    csc_files.write_columns(
        output, "columns", csc.build_column_segments(make_matrix(spark, dense), 100)
    )
    gene_df = csc_files.read_column(output.table("columns"), 2222)
    assert gene_df.first().row_indices == np.flatnonzero(dense[:, 2222]).tolist()
    assert "EqualTo(subset,17)" in get_physical_plan(
        batch_df
    ) and "EqualTo(col_index,2222)" in get_physical_plan(gene_df)
    assert all(
        "PartitionFilters: [isnotnull(shelf" in get_physical_plan(df)
        for df in (batch_df, gene_df)
    )


def test_read_features_accepts_mllib_vectors_and_rejects_ragged_arrays(spark, tmp_path):
    dense = sparse_normal(2, 5, 3)
    as_mllib(make_features(spark, dense)).toDF("rowIndex", "features").write.parquet(
        f"{tmp_path}/vectors"
    )
    np.testing.assert_array_equal(
        column(
            read_features(spark, f"{tmp_path}/vectors", key="rowIndex").rows, "features"
        ),
        dense,
    )
    spark.range(2).selectExpr(
        "id AS row_index", "sequence(0, id) AS features"
    ).write.parquet(f"{tmp_path}/ragged")
    with pytest.raises(ValueError, match="lengths from 1 to 2"):
        read_features(spark, f"{tmp_path}/ragged")


def write_batch(batch_dir: Path, *rows: tuple) -> None:
    column_types = {
        "dataset_row_index": pa.int64(),
        "size": pa.int32(),
        "indices": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
    }
    batch_dir.mkdir(parents=True)
    pq.write_table(
        pa.table(dict(zip(column_types, zip(*rows))), pa.schema(column_types)),
        batch_dir / "rows.parquet",
    )


def test_compact_batches_derives_row_offsets_from_directory_names(spark, tmp_path):
    root = tmp_path / "subset_99"
    write_batch(root / "subset_1", (0, 5, [1, 3], [2.0, 0.0]), (2, 5, [], []))
    write_batch(root / "subset_11" / "deeper", (1, 5, [4], [-1.0]))
    merged_rows = (
        ingest.compact_batches(spark, str(root)).orderBy("row_index").collect()
    )
    assert [tuple(row) for row in merged_rows] == [
        (0, 5, [1], [2]),
        (2, 5, [], []),
        (11, 5, [4], [-1]),
    ]
    write_batch(root / "subset_12", (0, 5, [], []))
    with pytest.raises(ValueError, match="claim position 11"):
        ingest.compact_batches(spark, str(root))


def test_compact_batches_reads_mllib_vectors(spark, tmp_path):
    rows = [(0, Vectors.sparse(3, [2], [4.0])), (1, Vectors.dense(1, 0, 2))]
    spark.createDataFrame(rows, ["dataset_row_index", "features"]).write.parquet(
        f"{tmp_path}/subset_11/cells/sparse_matrix(x)"
    )
    write_batch(tmp_path / "subset_11" / "other", (0, 9, [], []))
    merged_df = ingest.compact_batches(
        spark, str(tmp_path), inside="cells/sparse_matrix(x)", mllib_vectors=True
    )
    assert sorted(tuple(row) for row in merged_df.collect()) == [
        (10, 3, [2], [4]),
        (11, 3, [0, 2], [1, 2]),
    ]


def test_quarantine_keeps_rows_unchanged_and_strict_mode_fails(
    spark, data_dir, tmp_path
):
    with pytest.raises(ValueError, match="rows are unusable"):
        audit.validate_matrices(spark, data_dir, str(tmp_path), strict=True)
    rejected_df = (
        Table(spark, f"{tmp_path}/quarantine/test_inputs").read().drop("reason")
    )
    assert (
        rejected_df.count()
        and rejected_df.exceptAll(
            spark.read.parquet(f"{data_dir}/test_inputs.parquet")
        ).isEmpty()
    )


def test_rejects_table_with_schema_mismatch(spark, data_dir, tmp_path):
    input_dir = shutil.copytree(
        data_dir, tmp_path / "data", ignore=shutil.ignore_patterns("genes.parquet")
    )
    pq.write_table(pa.table({"col_index": ["0"]}), input_dir / "genes.parquet")
    with pytest.raises(
        ValueError,
        match="genes: col_index is string, expected bigint; gene_id is missing",
    ):
        audit.validate_matrices(spark, str(input_dir))


def test_merge_arrivals_is_idempotent(spark, data_dir, tmp_path):
    first_result = reshape.merge_arrivals(spark, data_dir, str(tmp_path)).toArrow()
    assert_rows_equal(
        reshape.merge_arrivals(spark, data_dir, str(tmp_path)),
        first_result,
        ["row_index"],
        tolerance=0,
    )
    reasons = {
        row.reason
        for row in Table(spark, f"{tmp_path}/merged_inputs/rejects/cell_arrivals")
        .read()
        .collect()
    }
    assert {"null", "non_finite", "unlabelled"} <= reasons


def test_large_block_scores_are_written_without_repartitioning(
    spark, tmp_path, setting
):
    dense = sparse_normal(8, 30, 4)
    output = Output.of(spark, str(tmp_path))
    features = make_features(spark, dense)
    scores = layout.split_scores(features.with_rows(features.rows.repartition(3)), 2)
    with setting(TASK_BYTES_KEY, 1):
        store_block_scores(output, "scores", scores, 2, 2)
    assert len(list(tmp_path.glob("scores/*/block_number=1/*.parquet"))) == 3
    np.testing.assert_array_equal(
        column(assemble_block_scores(output.table("scores")).rows, "features"), dense
    )
