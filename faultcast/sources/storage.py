"""Crash-safe output directories with atomic commits.

Output is written to a hidden staging directory and committed with a single rename. Any visible
output is therefore complete, reruns can skip it, and nothing is overwritten. Like a streaming
checkpoint, this requires a file system with atomic directory renames and one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultcast.functions.numbers import quoted
from faultcast.runtime import in_parallel, get_checkpoint_dir

_SUCCESS_MARKER = "_SUCCESS"
_ORIGIN_FILE = "_origin"
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system; ``path / name`` returns a child path."""

    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        path: str | None,
        *inputs: DataFrame,
        settings: object = None,
    ) -> Folder:
        """Return the output directory at ``path``, or a new one under the checkpoint directory.

        A job reuses previously committed tables, which is only valid if they were built from the
        same ``inputs`` and ``settings``. The first run therefore stores a fingerprint of both, and
        a later run with a different fingerprint raises ``FileExistsError``.
        """
        if path is None:
            return cls(spark, f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}")
        output = cls(spark, path)
        if inputs:
            fingerprint = {
                "inputs": [_compute_fingerprint(df) for df in inputs],
                "settings": repr(settings),
            }
            if not (output / _ORIGIN_FILE).exists():
                with (output / _ORIGIN_FILE).publishing() as staging_dir:
                    (staging_dir / "origin.json").write_json(fingerprint)
            elif (output / _ORIGIN_FILE / "origin.json").read_json() != fingerprint:
                raise FileExistsError(
                    f"{path} holds results of other input or settings"
                )
        return output

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        file_system, path = self._resolved()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolved()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        file_system, path = self._resolved()
        return file_system.isFile(path)

    def is_finished(self) -> bool:
        """Return whether this directory has a ``_SUCCESS`` marker from a completed write."""
        return (self / _SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        file_system, path = self._resolved()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a hidden staging directory and atomically rename it to this path on success."""
        self._require_vacant()
        file_system, path = self._resolved()
        parent = Folder(
            self.spark, file_system.makeQualified(path).getParent().toString()
        )
        staging_root = parent / f"_draft-{uuid.uuid4().hex}"
        staging_dir = staging_root / path.getName()
        try:
            yield staging_dir
            file_system.createNewFile((staging_dir / _SUCCESS_MARKER)._resolved()[1])
            self._require_vacant()
            if not file_system.rename(staging_dir._resolved()[1], path):
                raise OSError(f"Could not publish {self.path}")
        finally:
            file_system.delete(staging_root._resolved()[1], True)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Atomically write a Parquet table to this path and read it back."""
        with self.publishing() as staging_dir:
            df.write.partitionBy(*partition_by).parquet(staging_dir.path)
            (staging_dir / _SCHEMA_FILE).write_json(df.schema.jsonValue())
        return self.read()

    def read(self) -> DataFrame:
        """Read the Parquet table at this path."""
        schema = self.table_schema()
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(quoted, schema.names))
        )

    def table_schema(self) -> StructType:
        """Return the table's stored schema, which is available even if the table is empty."""
        return StructType.fromJson((self / _SCHEMA_FILE).read_json())

    def table(
        self, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table at this path, building and writing it first if it is not committed."""
        return self.read() if self.is_finished() else self.write(build(), partition_by)

    def tables(self, **builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Call :meth:`table` in parallel for each named table under this directory."""
        tasks = [
            partial((self / name).table, build) for name, build in builders.items()
        ]
        return in_parallel(self.spark, *tasks)

    def write_tables(self, **dfs: DataFrame) -> list[DataFrame]:
        """Call :meth:`write` in parallel for each named table under this directory."""
        tasks = [partial((self / name).write, df) for name, df in dfs.items()]
        return in_parallel(self.spark, *tasks)

    def write_json(self, value: Any) -> None:
        """Create a small JSON file at this path."""
        file_system, path = self._resolved()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read and parse the small JSON file at this path."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        file_system, path = self._resolved()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _require_vacant(self) -> None:
        if self.exists():
            raise FileExistsError(
                f"{self.path} already exists; choose another output folder"
            )

    def _resolved(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class BatchDirectories:
    """The numbered subdirectories ``<kind>=0``, ``<kind>=1``, ... of an incremental output."""

    folder: Folder
    kind: str = "batch"

    def __getitem__(self, batch_id: int) -> Folder:
        return self.folder / f"{self.kind}={batch_id}"

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        matches = (
            re.fullmatch(rf"{self.kind}=(\d+)", name) for name in self.folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def next_number(self) -> int:
        """Return the next batch ID, or 0 if no batch has been committed."""
        return max(self.numbers(), default=-1) + 1

    def read(self, table_name: str) -> DataFrame:
        """Read the named table from all batches into a single DataFrame."""
        table_dirs = [self[batch_id] / table_name for batch_id in self.numbers()]
        if not table_dirs:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        reader = self.folder.spark.read.schema(table_dirs[0].table_schema())
        return reader.parquet(*[table_dir.path for table_dir in table_dirs])


def _compute_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of the schema, row count and an order-independent content checksum."""
    hashable_columns = [
        f"to_json({quoted(name)})" if "map<" in dtype else quoted(name)
        for name, dtype in df.dtypes
    ]
    checksum_expr = f"sum(cast(xxhash64({', '.join(hashable_columns)}) as decimal(38)))"
    n_rows, checksum = df.selectExpr("count(*)", checksum_expr).first()
    return f"{df.schema.simpleString()}, {n_rows} rows, checksum {checksum}"
