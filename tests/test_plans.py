"""Test the CLI and the query plan properties that affect performance at scale."""

import re

import pytest

from broadloom import cli
from broadloom.plans import audit, diagnose, evaluate, reshape, train
from tests.support import get_physical_plan


def test_row_range_filter_is_pushed_down(spark, data_dir, setting):
    with setting("spark.sql.maxMetadataStringLength", 1000):
        plan = get_physical_plan(
            reshape.matrix_scan_rows(spark, data_dir, start=10, end=20)
        )
    assert "GreaterThanOrEqual(row_index,10), LessThan(row_index,20)" in plan
    assert "Exchange" not in plan and "donor_id" not in plan


def test_row_alignment_audit_prunes_values_column(spark, data_dir):
    assert "vals" not in get_physical_plan(audit.row_alignment_audit(spark, data_dir))


@pytest.mark.parametrize(
    "job, scans",
    [
        (diagnose.block_width_sweep, 1),
        (evaluate.holdout_gene_errors, 2),
        (train.fit_genes_per_donor, 2),
    ],
)
def test_job_scans_each_matrix_once(spark, data_dir, job, scans):
    plan = get_physical_plan(job(spark, data_dir))
    assert plan.count("FileScan") == scans
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_cli_exposes_jobs_as_commands():
    assert {"reduce_all_matrices", "ingest_hdf5", "answer_requests"} <= set(
        cli.discover_jobs()
    )
    args = cli.build_parser().parse_args(
        [
            "predict_arrivals",
            "data",
            "feed",
            "out",
            "--genes",
            "1",
            "2",
            "--interval",
            "1 minute",
        ]
    )
    assert (args.feed_dir, args.genes, args.interval) == ("feed", [1, 2], "1 minute")


def test_cli_runs_batch_job(spark, data_dir, tmp_path):
    cli.main(
        [
            "matrix_scan_rows",
            data_dir,
            "--start",
            "1",
            "--end",
            "4",
            "--result",
            f"{tmp_path}/rows",
        ]
    )
    assert sorted(
        row.local_index for row in spark.read.parquet(f"{tmp_path}/rows").collect()
    ) == [0, 1, 2]


def test_cli_runs_streaming_job_and_restores_session_config(
    spark, data_dir, truth, tmp_path
):
    spark.read.parquet(f"{data_dir}/cell_arrivals.parquet").write.parquet(
        f"{tmp_path}/feed/cell_arrivals"
    )
    original_conf = spark.conf.getAll
    paths = [data_dir, f"{tmp_path}/feed", f"{tmp_path}/out"]
    cli.main(
        [
            "ingest_arrivals",
            *paths,
            "--partitions",
            "2",
            "--result",
            f"{tmp_path}/statuses",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/statuses").count() == len(
        truth.rows("cell_arrivals")
    )
    assert spark.conf.getAll == original_conf
