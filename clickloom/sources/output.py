"""Versioned job output.

Each result is a directory of numbered versions, and a version is committed only once its metadata file is written.
A rerun adds a new version that supersedes the previous one. As a result, a crash never exposes partial output,
reruns never duplicate rows, and existing data is never deleted.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.functions.literals import quoted
from clickloom.plans.storage import Location, new_scratch_path

logger = logging.getLogger(__name__)

_METADATA_FILE = "_NOTE.json"


@dataclass(frozen=True)
class Version:
    """A committed write: its directory (``folder``) and the metadata recorded by the writer (``note``)."""

    folder: Location
    note: dict


def _list_version_numbers(base_dir: Location) -> list[int]:
    return sorted(
        int(name[1:]) for name in base_dir.names() if re.fullmatch(r"v[0-9]{6,}", name)
    )


def iter_versions(base_dir: Location) -> Iterator[Version]:
    """Yield the committed versions in a directory, newest first."""
    for version_number in reversed(_list_version_numbers(base_dir)):
        version_dir = base_dir / f"v{version_number:06d}"
        metadata_path = version_dir / _METADATA_FILE
        if metadata_path.exists():
            yield Version(version_dir, json.loads(metadata_path.read()))


def get_latest_version(base_dir: Location) -> Version | None:
    return next(iter_versions(base_dir), None)


def require_latest_version(base_dir: Location) -> Version:
    version = get_latest_version(base_dir)
    if version is None:
        raise FileNotFoundError(f"nothing has been saved in {base_dir.path}")
    return version


@contextmanager
def new_version(
    base_dir: Location, metadata: Mapping, only: bool = False
) -> Iterator[Location]:
    """Yield a new version directory and commit it on success. With ``only``, fail if a committed version exists."""
    if only and get_latest_version(base_dir):
        raise FileExistsError(f"{base_dir.path} is already taken")
    version_dir = (
        base_dir / f"v{max(_list_version_numbers(base_dir), default=0) + 1:06d}"
    )
    yield version_dir
    (version_dir / _METADATA_FILE).create(json.dumps(metadata).encode())


class Output:
    """A job's output directory, containing named tables and reports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Output:
        """Create a job output at a new path under the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose).path)

    def within(self, name: str) -> Output:
        return Output(self.spark, (self.folder / name).path)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        with new_version(
            self.folder / name, {"schema": df.schema.jsonValue()}
        ) as version_dir:
            df.write.partitionBy(list(partition_by)).parquet(version_dir.path)
        return self._scan(version_dir, df.schema, "parquet", {})

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table, using the format it was written in."""
        version = require_latest_version(self.folder / name)
        metadata = {"format": "parquet", "options": {}} | version.note
        return self._scan(
            version.folder,
            StructType.fromJson(metadata["schema"]),
            metadata["format"],
            metadata["options"],
        )

    def path(self, name: str) -> str:
        """Return the directory of a result's latest version, for external readers."""
        return require_latest_version(self.folder / name).folder.path

    def report(self, name: str, rows: DataFrame | Iterable[Mapping]) -> list[dict]:
        """Log a summary with one row per split, field, epoch or trial, and write it as JSON lines."""
        rows = (
            [row.asDict() for row in rows.collect()]
            if isinstance(rows, DataFrame)
            else [dict(r) for r in rows]
        )
        json_lines = "".join(json.dumps(row, ensure_ascii=False) + "\n" for row in rows)
        with new_version(self.folder / name, {}) as version_dir:
            (version_dir / "report.json").create(json_lines.encode())
        logger.info("%s\n%s", name, json_lines.rstrip())
        return rows

    def read_report(self, name: str) -> list[dict]:
        content = (
            require_latest_version(self.folder / name).folder / "report.json"
        ).read()
        return [json.loads(line) for line in content.splitlines()]

    def _scan(
        self,
        version_dir: Location,
        schema: StructType,
        file_format: str,
        options: Mapping,
    ) -> DataFrame:
        return self.spark.read.load(
            version_dir.path, file_format, schema, **options
        ).select(*map(quoted, schema.names))
