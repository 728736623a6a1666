"""Distribute this package to the executors for the few operators that run Python there."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import SparkSession

from appvitals.storage import write_bytes
from appvitals.workspace import create_scratch_folder

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("appvitals"), "appvitals"):
            archive.writestr(name, source)
    zip_path = f"{create_scratch_folder(spark, 'code')}/appvitals-{uuid4().hex}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
