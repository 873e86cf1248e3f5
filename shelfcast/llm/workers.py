"""Python code on the executors: the package travels with the job."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import shelfcast
from shelfcast.llm.tokens import encoder

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    top = Path(shelfcast.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="shelfcast-"), "shelfcast-package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(top.rglob("*.py")):
            out.write(file, file.relative_to(top.parent))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def release_memory() -> None:
    """Return freed memory to the system. Allocators keep it otherwise, and idle workers would add up."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
        trim(0)


def map_arrow(df: DataFrame, function: Callable, schema, encodes: bool = False) -> DataFrame:
    """``df.mapInArrow`` whose function may use this package.

    Python workers are used again by later tasks. Words that one remembers from encoding would take
    up memory there, so every task that doesn't encode forgets them first, and each task returns what it has freed.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator) -> Iterator:
        if not encodes and encoder.cache_info().currsize:
            encoder.cache_clear()
            release_memory()
        try:
            yield from function(batches)
        finally:
            release_memory()

    return df.mapInArrow(run, schema)
