"""SparkSession construction for local runs and command-line use."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "panelcraft",
                  memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution, UTC time and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python inside tasks call this. The package is zipped on the driver's
    own disk; ``addPyFile`` has Spark carry it to the executors.
    """
    with _SHIPPING:  # fits that run side by side may all come first
        app = spark.sparkContext.applicationId
        if app in _SHIPPED:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        folder = os.path.realpath(tempfile.mkdtemp(prefix="panelcraft-"))
        archive = shutil.make_archive(os.path.join(folder, "panelcraft"), "zip", os.path.dirname(package),
                                      os.path.basename(package))
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(app)
