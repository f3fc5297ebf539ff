"""Versions of saved artifacts under one root, of which one is served.

Every save goes to a new folder, and readers load the version that the newest
promotion names.  A promotion creates one empty file whose name holds its
number and the version:

    ROOT/versions/<version>/...           the artifacts, complete before they are promoted
    ROOT/promotions/00000003-<version>    the third promotion

Creating a file is atomic on every file system Spark can use, so readers see
either the old artifacts or the new ones, never some of each, and a save that
was stopped half-way is never served.  Old versions stay for a way back:
promoting one again serves it.
"""
from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """A path's file system, whatever kind Spark has for it, and the path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none if it doesn't exist."""
    files, place = hadoop_folder(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(place)) if files.exists(place) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, whose name is all that it tells; fails if it exists."""
    files, place = hadoop_folder(spark, path)
    files.create(place, False).close()


def new_version() -> str:
    """A name for a version to be saved."""
    return uuid.uuid4().hex


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def serving_version(spark: SparkSession, root: str) -> str | None:
    """The version that readers load now, or None before the first promotion."""
    promotions = file_names(spark, f"{root.rstrip('/')}/promotions")
    return promotions[-1].split("-", 1)[1] if promotions else None


def promote(spark: SparkSession, root: str, version: str) -> None:
    """Serve a completely saved version from now on."""
    promotions = file_names(spark, f"{root.rstrip('/')}/promotions")
    number = int(promotions[-1].split("-", 1)[0]) + 1 if promotions else 1
    create_marker(spark, f"{root.rstrip('/')}/promotions/{number:08d}-{version}")
