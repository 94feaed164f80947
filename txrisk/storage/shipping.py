"""Distribute this package so Python workers can import it on nodes where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from txrisk.storage.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to the executors, once per application.

    Skipped if the package was imported from an archive, since Spark already distributes it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        archive_path = (
            get_shared_folder(spark).session_child("txrisk-code")
            / f"{_PACKAGE_DIR.name}.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.uri)
        _shipped_app_ids.add(sc.applicationId)
