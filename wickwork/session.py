"""Create a Spark session and distribute this package to its executors."""

from __future__ import annotations

import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8000 bytes. A stage that evaluates a whole rule table
# would be interpreted, and run several times slower, unless Spark splits the generated code.
CODE_SIZE_LIMIT = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the call site of every Column operation makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With ICU, the first upper() or lower() stalls each executor for seconds to build tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    **CODE_SIZE_LIMIT,
}

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. Jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("wickwork").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the executors run in the driver JVM and therefore share its memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks without installing it on the executors."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            spark.sparkContext.addPyFile(_zip_package())
            _shipped_contexts.add(spark.sparkContext)


def _zip_package() -> str:
    """Zip the package under the SparkFiles root, so Spark can serve it to new executors."""
    path = Path(
        SparkFiles.getRootDirectory(),
        uuid.uuid4().hex,
        f"{_PACKAGE_DIR.name}-tasks.zip",
    )
    path.parent.mkdir(parents=True)
    with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return str(path)
