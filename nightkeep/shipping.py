"""Distribute this package so that the executors' Python workers can import it."""

import io
import threading
import uuid
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from nightkeep.sources.folders import Folder
from nightkeep.sources.scratch import new_scratch_path

_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to all current and future executors, once per application.

    Call this before defining executor-side Python code that references them.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        folder = Folder(spark, new_scratch_path(spark, "modules"))
        archive_name = f"{__package__}-{uuid.uuid4().hex}.zip"
        folder.create_file(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
        _shipped_contexts.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
