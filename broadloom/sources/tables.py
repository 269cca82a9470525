"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=...`` directory under the table path and is committed by publishing a small
manifest. A job that fails midway therefore leaves the previous version current, and overwriting a table never deletes
data from an earlier run. Batch jobs hide the versions they replace, so plain Spark can read the table by path.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from broadloom.cluster import create_scratch_dir
from broadloom.files import FileSystem, escaped

MANIFEST = "_MANIFEST.json"
WRITE_MODES = ("error", "overwrite", "resume")
SHOWN, HIDDEN = "version=", "_replaced-"
# Compact this many fragments of one tier into one of the next, so the directory count grows logarithmically.
FOLD_ADDITIONS = 8


def parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding for floating-point arrays.

    Their values rarely repeat, and attempting the encoding can cost more than the rest of the write.
    """
    array_cols = (
        column for column in rows.schema if isinstance(column.dataType, ArrayType)
    )
    names = (
        column.name
        for column in array_cols
        if isinstance(column.dataType.elementType, FloatType | DoubleType)
    )
    return {f"parquet.enable.dictionary#{name}.list.element": "false" for name in names}


def collect_bucket_ids(rows: DataFrame) -> set[int]:
    """Collect the distinct values of the ``bucket`` column."""
    return {row.bucket for row in rows.select("bucket").distinct().collect()}


class TableFragment(NamedTuple):
    """A directory containing part of a table: a whole version, or one bucket of it."""

    version: str
    bucket: int | None
    tier: int


class Table:
    """A versioned Parquet table. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._written_here: set[str] = set()

    def _versions(self) -> dict[int, str]:
        names = (
            path.split("/")[-2]
            for path in self._files.glob(f"{escaped(self.path)}/*/{MANIFEST}")
        )
        return {int(re.search(r"\d+", name)[0]): name for name in names}

    @property
    def version(self) -> str | None:
        """The name of the latest committed version."""
        return max(self._versions().items(), default=(0, None))[1]

    @property
    def finished(self) -> bool:
        return self.version is not None

    def _manifest(self) -> dict:
        if (version := self.version) is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        manifest = json.loads(
            self._files.read_text(f"{self.path}/{version}/{MANIFEST}")
        )
        return manifest | {
            "pieces": [
                TableFragment(*entry)
                for entry in manifest.get("pieces", [(version, None, 0)])
            ]
        }

    @property
    def properties(self) -> dict:
        """The metadata stored with the latest version, such as a matrix's width."""
        return self._manifest()["properties"]

    @property
    def source(self) -> dict | None:
        """The lineage recorded for the latest version: inputs, parameters and upstream table versions."""
        return self._manifest()["source"]

    def _folder(self, frag: TableFragment) -> str:
        return f"{self.path}/{frag.version}" + (
            "" if frag.bucket is None else f"/shelf={frag.bucket}"
        )

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot."""
        return (
            list(map(self._folder, self._manifest()["pieces"])) if self.finished else []
        )

    def superseded(self) -> list[str]:
        """Return the directories of replaced versions, which the table's owner may delete once no reader uses them."""
        live_versions = {
            self.version,
            *(frag.version for frag in self._manifest()["pieces"]),
        }
        return [
            f"{self.path}/{name}"
            for name in self._versions().values()
            if name not in live_versions
        ]

    def _read(self, pieces: list[TableFragment], schema: StructType) -> DataFrame:
        if not pieces:
            return self.spark.range(0).select(
                *(lit(None).cast(c.dataType).alias(c.name) for c in schema.toNullable())
            )
        paths = (escaped(self._folder(frag)) for frag in pieces)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def read(
        self, schema_ddl: str | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, or only the given ``buckets``, using ``schema_ddl`` if set or else the stored schema."""
        manifest = self._manifest()
        schema = (
            StructType.fromDDL(schema_ddl)
            if schema_ddl
            else StructType.fromJson(manifest["schema"])
        )
        return self._read(
            [
                frag
                for frag in manifest["pieces"]
                if buckets is None or frag.bucket in buckets
            ],
            schema,
        )

    def read_or_empty(
        self, schema_ddl: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if nothing has been committed yet."""
        return (
            self.read(schema_ddl, buckets)
            if self.finished
            else self._read([], StructType.fromDDL(schema_ddl))
        )

    def check_properties(self, properties: dict) -> None:
        """Raise if the stored properties differ, to prevent resuming a job with different parameters."""
        if self.finished and self.properties != json.loads(json.dumps(properties)):
            raise ValueError(
                f"cannot continue {self.path}: it was written with other parameters"
            )

    def includes(self, number: int) -> bool:
        """Return whether the write with this number, such as a streaming batch ID, has already been committed."""
        return number <= max(self._versions(), default=-1)

    def write(
        self,
        rows: DataFrame,
        *,
        number: int | None = None,
        append: bool = False,
        buckets: Collection[int] | None = None,
        partition_by: Sequence[str] = (),
        properties: dict | None = None,
        source: dict | None = None,
        options: dict | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, or ``append`` them. Writes with a ``number`` are idempotent.

        If ``buckets`` is set, only those buckets are modified. It must include every ``bucket`` value in ``rows``.
        """
        if partition_by and (append or buckets is not None):
            raise ValueError("only whole tables can be partitioned")
        if number is not None and self.includes(number):
            return
        next_number = (
            max(self._versions(), default=-1) + 1 if number is None else number
        )
        version = f"{SHOWN}{next_number:06d}-{uuid.uuid4().hex[:8]}"
        existing = self._manifest()["pieces"] if self.finished else []
        written, replaced = [], []
        for bucket in [None] if buckets is None else sorted(buckets):
            bucket_fragments, tier = [
                frag for frag in existing if buckets is None or frag.bucket == bucket
            ], 0
            while (
                append
                and sum(frag.tier == tier for frag in bucket_fragments)
                >= FOLD_ADDITIONS - 1
            ):
                tier += 1
            replaced += [
                frag for frag in bucket_fragments if frag.tier < tier or not append
            ]
            written.append(TableFragment(version, bucket, tier))

        df = (
            rows.unionByName(self._read(replaced, rows.schema))
            if append and replaced
            else rows
        )
        if buckets is not None:
            df = df.hint("rebalance", "bucket").withColumn("shelf", col("bucket"))
            partition_by = ["shelf"]
        writer = df.write.options(**parquet_options(rows), **(options or {}))
        writer.parquet(f"{self.path}/{version}", partitionBy=list(partition_by) or None)
        fragments = [frag for frag in existing if frag not in replaced]
        fragments += [
            frag for frag in written if self._files.exists(self._folder(frag))
        ]
        manifest = {
            "schema": rows.schema.jsonValue(),
            "properties": properties or {},
            "source": source,
            "pieces": fragments,
        }
        self._files.publish_text(
            f"{self.path}/{version}/{MANIFEST}", json.dumps(manifest)
        )

        self._discard_own_except({frag.version for frag in existing + fragments})
        self._written_here.add(version)
        if number is None:
            self._hide_all_except({version, *(frag.version for frag in fragments)})

    def _discard_own_except(self, retained_versions: set[str]) -> None:
        """Delete this writer's versions except ``retained_versions``, so long-running jobs do not accumulate them.

        The most recently replaced snapshot is retained for in-flight readers.
        """
        for version in self._written_here - retained_versions:
            for name in (version, version.replace(SHOWN, HIDDEN)):
                self._files.discard(f"{self.path}/{name}")
        self._written_here &= retained_versions

    def _hide_all_except(self, retained_versions: set[str]) -> None:
        visible_versions = {
            path.rsplit("/", 1)[1]
            for path in self._files.glob(f"{escaped(self.path)}/{SHOWN}*")
        }
        for version in visible_versions - retained_versions:
            self._files.move(
                f"{self.path}/{version}",
                f"{self.path}/{version.replace(SHOWN, HIDDEN)}",
            )


@dataclass(frozen=True)
class Output:
    """A job's output directory and the write mode for tables already committed in it.

    Mode ``error`` raises and ``overwrite`` replaces them. Mode ``resume`` reuses tables whose lineage matches
    ``source`` and replaces the rest.
    """

    spark: SparkSession
    folder: str
    mode: str = "error"
    source: dict = field(default_factory=dict)
    is_scratch: bool = False

    def __post_init__(self):
        if self.mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {self.mode!r}")

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        out_dir: str | None,
        name: str = "",
        mode: str = "error",
    ) -> Output:
        """Create an output for ``name`` under ``out_dir``, or under a new scratch directory if ``out_dir`` is unset."""
        return cls(
            spark,
            (out_dir or create_scratch_dir(spark)).rstrip("/"),
            mode,
            is_scratch=not out_dir,
        ).child(name)

    def child(self, name: str) -> Output:
        """Return the output for a job's subdirectory. In ``error`` mode, fail fast if it has committed tables."""
        folder = f"{self.folder}/{name}".rstrip("/")
        if name and self.mode == "error":
            if FileSystem(self.spark, folder).glob(
                f"{escaped(folder)}/{{*,*/*}}/*/{MANIFEST}"
            ):
                raise FileExistsError(
                    f"{folder} holds finished output; use mode 'overwrite' or 'resume'"
                )
        return replace(self, folder=folder)

    def given(self, **parameters) -> Output:
        """Return a copy with ``parameters`` added to its lineage."""
        return replace(
            self,
            source=self.source
            | json.loads(json.dumps(parameters, default=_to_json_value)),
        )

    def after(self, *names: str) -> Output:
        """Return a copy whose lineage includes the current versions of the named tables in this directory."""
        return self.given(
            **{f"table {name}": self.table(name).version for name in names}
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def keeps(self, name: str, properties: dict | None = None) -> bool:
        """Return whether a committed table can be reused. Raises if it can be neither reused nor overwritten."""
        table = self.table(name)
        if self.mode == "overwrite" or not table.finished:
            return False
        if self.mode == "error":
            raise FileExistsError(
                f"{table.path} is finished; use mode 'overwrite' or 'resume'"
            )
        if (table.source or {}) != self.source:
            return False
        table.check_properties(properties or {})
        return True

    def write(
        self, name: str, rows: DataFrame, properties: dict | None = None, **write_kwargs
    ) -> None:
        """Write ``rows`` to the table ``name``, subject to the write mode. See ``Table.write`` for ``write_kwargs``."""
        if not self.keeps(name, properties):
            self.table(name).write(
                rows, properties=properties, source=self.source, **write_kwargs
            )

    def store(
        self, name: str, rows: DataFrame, properties: dict | None = None, **write_kwargs
    ) -> DataFrame:
        """Write the table and read it back, which also truncates the DataFrame's lineage."""
        self.write(name, rows, properties, **write_kwargs)
        return self.table(name).read()


def _to_json_value(value):
    """Convert NumPy values and ranges to JSON-serializable types."""
    return value.tolist() if hasattr(value, "tolist") else list(value)
