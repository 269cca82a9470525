"""Synthetic test dataset with distinct cell types and a range of malformed and edge-case rows."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

PEAKS, GENES = 12100, 17420
CELL_TYPES = 12
NAN, INF = float("nan"), float("inf")

COLUMN_TYPES = {
    "row_index": pa.int64(),
    "arrival_id": pa.int64(),
    "request_id": pa.int64(),
    "col_index": pa.int64(),
    "cell_id": pa.string(),
    "coordinate": pa.string(),
    "gene_id": pa.string(),
    "donor_id": pa.int64(),
    "measured_at": pa.timestamp("us"),
    "received_at": pa.timestamp("us"),
    "requested_at": pa.timestamp("us"),
    "indices": pa.list_(pa.int32()),
    "vals": pa.list_(pa.float32()),
}

# Deliberately malformed or unusual (indices, vals) pairs.
EDGE_CASE_LISTS = [
    ([1], None),
    (None, None),
    ([1, None], [1.0, 2.0]),
    ([1, 2], [NAN, None]),
    ([1, 2], [1.0]),
    (None, [1.0, 2.0]),
    ([-1, 2], [1.0, 2.0]),
    ([10**6, 5], [1.0, 2.0]),
    ([7, 3], [1.0, NAN]),
    ([3, 3], [1.0, 2.0]),
    ([3, 9], [NAN, 2.0]),
    ([3, 4100], [1.0, -INF]),
    ([], []),
    ([2, 4, 8, 9], [0.0, -0.0, -1.5, 2.0]),
    ([5], [0.0]),
]
EDGE_CASE_LABELS = [None, "", " cell-1", "CELL-1", "céll", "céll", "x" * 300, None]


def write_table(path: Path, rows: list[dict], columns: tuple[str, ...] = ()) -> None:
    schema = pa.schema(
        [
            (name, COLUMN_TYPES[name])
            for name in COLUMN_TYPES
            if name in (columns or rows[0])
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=200)


class _AssaySimulator:
    """Generates random sparse rows with marker columns specific to each cell type."""

    def __init__(
        self, rng: np.random.Generator, width: int, shared: tuple[int, ...] = ()
    ):
        self.random = rng
        self.width = width
        self.shared = np.array(shared, int)
        self.background = rng.choice(width, 2500, replace=False)
        marker_centres = rng.uniform(0, width, CELL_TYPES)
        self.markers = [
            rng.normal(centre, width / 8, 30 + 2 * i).astype(int) % width
            for i, centre in enumerate(marker_centres)
        ]
        self.shared_chance = rng.choice([0.03, 0.95], (CELL_TYPES, len(shared)))

    def row(self, cell_type: int, dense: bool = False) -> dict:
        rng = self.random
        markers = self.markers[cell_type][
            rng.random(len(self.markers[cell_type])) < 0.8
        ]
        shared = self.shared[
            rng.random(len(self.shared)) < self.shared_chance[cell_type]
        ]
        indices = np.unique(np.r_[markers, shared, rng.choice(self.background, 25)])
        vals = rng.uniform(1, 4, len(indices))
        if dense:
            return {
                "indices": None,
                "vals": np.bincount(indices, vals, self.width).tolist(),
            }
        return {"indices": indices.tolist(), "vals": vals.tolist()}


def _make_matrix_rows(
    assay: _AssaySimulator, cell_types: np.ndarray, prefix: str, edge_case_start: int
) -> list[dict]:
    rows = [
        {"cell_id": f"{prefix}-{i}", **assay.row(cell_type, dense=i % 97 == 5)}
        for i, cell_type in enumerate(cell_types)
    ]
    for row, (indices, vals) in zip(rows[edge_case_start::2], EDGE_CASE_LISTS):
        row.update(indices=indices, vals=vals)
    for row, label in zip(rows[edge_case_start + 1 :: 3], EDGE_CASE_LABELS):
        row["cell_id"] = label
    rows[-1] = dict(rows[2])
    return rows


def _with_donors(rows: list[dict]) -> list[dict]:
    """Add skewed donor IDs: one donor has a third of the rows, one has only a few, and some IDs are null."""
    donor_ids = (
        None if i % 41 == 0 else 7 if i % 3 == 0 else 99 if i < 8 else 10 + i % 5
        for i in range(len(rows))
    )
    return [{**row, "donor_id": donor_id} for row, donor_id in zip(rows, donor_ids)]


def _assign_row_indices(
    rng: np.random.Generator, rows: list[dict], missing_indices: set[int]
) -> list[dict]:
    """Add ``row_index``, drop the rows at ``missing_indices`` and return the rest in random order."""
    return [
        {**rows[i], "row_index": int(i)}
        for i in rng.permutation(len(rows))
        if i not in missing_indices
    ]


def _make_feeds(
    rng: np.random.Generator, peak_assay: _AssaySimulator, gene_ids: list
) -> tuple[list[dict], list[dict]]:
    start = datetime(2024, 3, 9)
    arrivals = _with_donors(
        _make_matrix_rows(peak_assay, rng.integers(0, CELL_TYPES, 90), "new", 10)
    )
    for i, row in enumerate(arrivals):
        measured_at = start + timedelta(hours=i // 2 * 3 - (60 if i % 11 == 0 else 0))
        row.update(
            arrival_id=i * 10**9 - 5, measured_at=None if i % 13 == 4 else measured_at
        )
        row["received_at"] = start + timedelta(hours=2 * i)
        if i >= 45:
            row["cell_id"] = "new-0" if i % 3 else f"test-{i % 7}"
    requests = [
        {
            "request_id": i,
            "cell_id": rng.choice(
                [
                    None,
                    "unknown",
                    "new-0",
                    f"new-{i % 45}",
                    f"test-{i % 70}",
                    "test-2",
                    "",
                ]
            ),
            "gene_id": rng.choice(
                [
                    None,
                    "unknown",
                    gene_ids[17302],
                    gene_ids[17304],
                    gene_ids[i * 29 % GENES],
                ]
            ),
            "requested_at": (
                None
                if i % 37 == 0
                else start + timedelta(hours=int(rng.integers(0, 160)))
            ),
        }
        for i in range(600)
    ]
    return arrivals + arrivals[:40:3], requests + requests[::9]


def write(folder: Path) -> str:
    rng = np.random.default_rng(7)
    peak_assay = _AssaySimulator(rng, PEAKS)
    gene_assay = _AssaySimulator(rng, GENES, tuple(range(17302, 17307)))
    cell_types = rng.integers(0, CELL_TYPES, 1100)
    coordinates = [
        f"chr{1 + i // 1000}:{i * 900}-{i * 900 + 600}" for i in range(PEAKS)
    ]
    coordinates[3:8] = [None, " chr1:1-2", "CHR1:1-2", coordinates[0], ""]
    gene_ids = [f"GEN{i:08d}" for i in range(GENES)]
    gene_ids[17303], gene_ids[17400] = None, gene_ids[17304]
    targets = _make_matrix_rows(gene_assay, cell_types, "cell", 200)
    targets[300]["cell_id"], targets[301]["cell_id"] = "cell-301", "cell-300"
    arrivals, requests = _make_feeds(rng, peak_assay, gene_ids)
    tables = {
        "train_inputs": _assign_row_indices(
            rng,
            _with_donors(_make_matrix_rows(peak_assay, cell_types, "cell", 600)),
            {0, 50, 51},
        ),
        "train_targets": _assign_row_indices(rng, targets, {51, 60}),
        "test_inputs": _assign_row_indices(
            rng,
            _with_donors(_make_matrix_rows(peak_assay, cell_types[:70], "test", 20)),
            {9},
        ),
        "peaks": [
            {"col_index": i, "coordinate": label} for i, label in enumerate(coordinates)
        ],
        "genes": [
            {"col_index": i, "gene_id": label} for i, label in enumerate(gene_ids)
        ],
        "cell_arrivals": arrivals,
        "prediction_requests": requests,
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", rows)
    return str(folder)
