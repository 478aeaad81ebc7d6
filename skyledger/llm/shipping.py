"""Make this library importable in the executors' Python workers without installing it there."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from skyledger.session import scratch_folder
from skyledger.sources.files import HadoopFiles

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors through the shared scratch directory, once per session.

    Does nothing if the package was already imported from an archive.
    """
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_folder(spark, _PACKAGE_DIR.name)}.zip"
    HadoopFiles(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
