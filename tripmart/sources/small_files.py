"""Small files on the file system that a path names, local or shared by the cluster."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The file system of a path, and the path for it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder in order; none if it doesn't exist."""
    fs, place = _open(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(place)) if fs.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, place = _open(spark, path)
    stream = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that readers see whole or not at all."""
    unseen = f"{path}.{uuid.uuid4().hex}.writing"
    fs, source = _open(spark, unseen)
    out = fs.create(source, False)
    out.write(bytearray(text.encode()))
    out.close()
    move(spark, unseen, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file a name that no file has yet."""
    fs, place = _open(spark, target)
    if fs.exists(place) or not fs.rename(_open(spark, source)[1], place):
        raise FileExistsError(target)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, place = _open(spark, path)
    fs.mkdirs(place)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; of all who try at once, one succeeds."""
    fs, place = _open(spark, path)
    fs.mkdirs(place.getParent())
    jvm = spark.sparkContext._jvm
    try:
        if fs.getUri().getScheme() == "file":
            no_attributes = spark.sparkContext._gateway.new_array(
                jvm.java.nio.file.attribute.FileAttribute, 0)
            jvm.java.nio.file.Files.createFile(
                jvm.java.io.File(place.toUri().getPath()).toPath(), no_attributes)
        else:
            fs.create(place, False).close()
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def age_seconds(spark: SparkSession, path: str) -> float:
    """Seconds since a file was written, by this machine's clock."""
    fs, place = _open(spark, path)
    return (spark.sparkContext._jvm.java.lang.System.currentTimeMillis()
            - fs.getFileStatus(place).getModificationTime()) / 1000
