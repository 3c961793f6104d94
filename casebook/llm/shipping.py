"""Gives the executors this package, so that jobs run where it isn't installed on them."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import casebook

_SHIPPED = "casebook.shipped.to"


def ship_package(spark: SparkSession) -> SparkSession:
    """Send the package's source to the session's Python workers, once for each application."""
    application = spark.sparkContext.applicationId
    if spark.conf.get(_SHIPPED, None) != application:
        package = Path(casebook.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='casebook-')}/casebook", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        spark.conf.set(_SHIPPED, application)
    return spark
