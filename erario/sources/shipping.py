"""Make this library importable in the executors' Python workers."""

from __future__ import annotations

import io
import posixpath
import threading
import zipfile
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from erario.sources import files
from erario.sources.workspace import shared_folder

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> None:
    """Ship this package to current and future executors once per application, as ``--py-files``."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, package_files("erario"), "erario")
        folder = files.create_application_folder(
            spark, shared_folder(spark), "erario-code"
        )
        path = f"{folder}/{posixpath.basename(folder)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
