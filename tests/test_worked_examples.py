"""Check job output against hand-computed results on a small dataset. The invalid rows are synthetic test cases."""

from datetime import datetime
from math import nan, sqrt

import pytest

from broadloom.plans import audit, explore, export, reshape
from tests.small_study import write_table

INPUT_COLUMNS = ("row_index", "cell_id", "donor_id", "indices", "vals")
TABLES = {
    "peaks": (
        ("col_index", "coordinate"),
        [(0, "chr1:1-2"), (1, "chr10:1-2"), (2, "chr1:1-2"), (3, None)],
    ),
    "genes": (("col_index", "gene_id"), [(0, "G"), (1, "g"), (2, "")]),
    "train_inputs": (
        INPUT_COLUMNS,
        [
            (0, "a", 1, [0, 2], [3, 4]),
            (1, "b", 2, None, [0, 1, -2, 2]),
            (2, "a", 1, [1, 2], [0, 5]),
            (4, None, 2, [2, 1], [1, 1]),
            (5, "e", None, [], []),
            (6, "f", 3, [3], [nan]),
        ],
    ),
    "train_targets": (
        ("row_index", "cell_id", "indices", "vals"),
        [
            (0, "a", [0], [2]),
            (1, "a", [0, 2], [2, -1]),
            (2, "b", [], []),
            (3, "d", [1], [9]),
            (4, "x", [0], [1]),
        ],
    ),
    "test_inputs": (
        INPUT_COLUMNS,
        [
            (0, "t", 1, [0, 1, 2, 3], [1, 1, 1, 1]),
            (1, "u", 9, [3], [6]),
            (7, "v", 9, [4], [1]),
        ],
    ),
    "cell_arrivals": (
        ("arrival_id", "cell_id", "measured_at", "indices", "vals"),
        [
            (1, "t", datetime(2024, 3, 2), [0], [7]),
            (2, "t", datetime(2024, 3, 1), [0], [8]),
            (3, "v", None, [1, 2], [1, 2]),
            (4, None, None, [0], [1]),
            (5, "u", None, [0], [nan]),
        ],
    ),
}

EXPECTED = {
    audit.matrix_shape: [
        ("train_inputs", 7, 6, 4, 5, 7, 1, 7 / 20),
        ("train_targets", 5, 5, 3, 5, 5, 1, 5 / 15),
        ("test_inputs", 8, 3, 4, 2, 5, 0, 5 / 8),
    ],
    audit.axis_labels: [
        *(
            ("peaks", *row)
            for row in [
                (0, "chr1:1-2", 2, 0),
                (1, "chr10:1-2", 1, 1),
                (2, "chr1:1-2", 2, 0),
            ]
        ),
        ("peaks", 3, None, None, None),
        *(("genes", *row) for row in [(0, "G", 1, 0), (1, "g", 1, 1), (2, "", 1, 2)]),
        *(
            ("train_inputs", *row)
            for row in [
                (0, "a", 2, 0),
                (1, "b", 1, 1),
                (2, "a", 2, 0),
                (4, None, None, None),
            ]
        ),
        *(("train_inputs", *row) for row in [(5, "e", 1, 5), (6, "f", 1, 6)]),
        *(
            ("train_targets", *row)
            for row in [(0, "a", 2, 0), (1, "a", 2, 0), (2, "b", 1, 2), (3, "d", 1, 3)]
        ),
        ("train_targets", 4, "x", 1, 4),
        *(
            ("test_inputs", *row)
            for row in [(0, "t", 1, 0), (1, "u", 1, 1), (7, "v", 1, 7)]
        ),
    ],
    audit.row_alignment_audit: [
        (1, "label_mismatch", "b", "a", 2),
        (2, "label_mismatch", "a", "b", 0),
        (3, "missing_input", None, "d", None),
        (4, "null_label", None, "x", None),
        (5, "missing_target", "e", None, None),
        (6, "missing_target", "f", None, None),
    ],
    audit.row_statistics: [
        ("train_inputs", 0, 2, 7, 5, 2),
        ("train_inputs", 1, 3, 1, 3, 3),
        ("train_inputs", 2, 1, 5, 5, 2),
        ("train_inputs", 5, 0, 0, 0, None),
        ("test_inputs", 0, 4, 4, sqrt(4), 2),
        ("test_inputs", 1, 1, 6, 6, 1),
    ],
    reshape.submatrix_by_label: [
        (0, 0, "a", 2, [0, 1], [3, 4]),
        (1, 2, "a", 2, [1], [5]),
    ],
    reshape.stack_matrices: [
        (0, "train_inputs", 0, "a", 2),
        (1, "train_inputs", 1, "b", 3),
        (2, "train_inputs", 2, "a", 1),
        (3, "train_inputs", 5, "e", 0),
        (4, "test_inputs", 0, "t", 4),
        (5, "test_inputs", 1, "u", 1),
    ],
    reshape.prune_matrix: [
        (0, 0, 1, [0], [4]),
        (1, 1, 1, [0], [-2]),
        (2, 2, 1, [0], [5]),
    ],
    reshape.merge_arrivals: [
        (0, "t", "updated", 1, 1, 7),
        (1, "u", "kept", None, 1, 6),
        (8, "v", "inserted", 3, 2, 3),
    ],
    export.export_mllib_vectors: [
        (0, 4, [0, 2], [3, 4]),
        (1, 4, [1, 2, 3], [1, -2, 2]),
        (2, 4, [2], [5]),
        (5, 4, [], []),
    ],
    explore.donor_marker_genes: [
        (1, 1, 2, "", 2, 1, 0, -1),
        (1, 2, 1, "g", 2, 0.5, 0, 0),
        (1, 3, 0, "G", 2, 0.25, 1, 2),
        (2, 1, 0, "G", 1, 0.75, 2, 1),
        (2, 2, 1, "g", 1, 0.5, 0, 0),
        (2, 3, 2, "", 1, 0, -1, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by_hand")
    for name, (columns, rows) in TABLES.items():
        write_table(path / f"{name}.parquet", [dict(zip(columns, row)) for row in rows])
    return str(path)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, folder, job):
    actual = list(map(tuple, job(spark, folder).collect()))
    assert sorted(actual, key=lambda row: row[:2]) == sorted(
        EXPECTED[job], key=lambda row: row[:2]
    )
