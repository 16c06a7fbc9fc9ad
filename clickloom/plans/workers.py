"""Setup utilities for the Python workers that run NumPy code."""

from __future__ import annotations

import gc
import io
import uuid
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
from pyspark.sql import SparkSession

from clickloom.plans.storage import new_scratch_path

_PACKAGE = __name__.partition(".")[0]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it so that Python workers can import it. Runs once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_sources(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    zip_path = new_scratch_path(spark, "code") / f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
    zip_path.create(buffer.getvalue())
    sc.addPyFile(zip_path.path)
    _shipped_app_ids.add(sc.applicationId)


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def settle_worker() -> None:
    """Reduce GC and allocation overhead, which can rival the compute time of a short task. Runs once per process."""
    # A full garbage collection runs after every task; freezing stops it from rescanning the loaded modules.
    gc.freeze()
    # Freeing a block this large raises glibc's mmap threshold, so smaller arrays reuse memory instead of mapping pages.
    np.empty(31 << 20, np.uint8)
