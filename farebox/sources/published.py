"""Reports published in versions, so that a new one replaces the old at once.

A published report is a folder of versions, `version=0`, `version=1` and so
on. Readers take the newest finished one. A new version is written beside the
old, and counts only when its last file, the marker of success, is there: a
job that dies halfway leaves the earlier report in place, on object stores too.
A stream may write version 0; the log it keeps marks what it has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.report_csv import write_report_csv
from farebox.sources.tables import path_exists

FINISHED = ("_SUCCESS", "_spark_metadata")


def version_path(root: str, version: int) -> str:
    """Folder of one version of the report published at `root`."""
    return f"{root.rstrip('/')}/version={version}"


def _versions(spark: SparkSession, root: str) -> list[int]:
    if not path_exists(spark, root):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    names = [s.getPath().getName() for s in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
    return sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest finished version, or None before there is one."""
    for version in reversed(_versions(spark, root)):
        path = version_path(root, version)
        if any(path_exists(spark, f"{path}/{mark}") for mark in FINISHED):
            return path
    return None


def publish(report: DataFrame, root: str) -> str:
    """Write `report` as the next version at `root`; returns its folder."""
    path = version_path(root, max(_versions(report.sparkSession, root), default=-1) + 1)
    write_report_csv(report, path)
    return path
