"""Small file-system calls through Hadoop's file APIs, valid for any
storage the cluster mounts (HDFS, object stores, local disk)."""

from __future__ import annotations

import errno
import json
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

#: Files moved at a time. Moves are calls to the storage, not copies.
MOVERS = 16


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """The path with scheme and host, as Spark names files."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it, or None on a storage that is not mounted."""
    fs, p = _fs_and_path(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders right in a folder."""
    fs, p = _fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def first_name(spark: SparkSession, path: str) -> str:
    """Name of any file or folder right in a folder that readers see, or an empty text."""
    fs, p = _fs_and_path(spark, path)
    entries = fs.listStatusIterator(p)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if name[0] not in "_.":
            return name
    return ""


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files below ``path`` (recursively), skipping metadata folders."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        if name.endswith(".parquet") and "/_spark_metadata" not in name:
            out.append(name)
    return out


def _rename(spark: SparkSession, source, target, overwrite: bool = False) -> None:
    """Rename a file or folder; unlike the older call it never moves a folder into one of the same name."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    choice = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(choice, 1)
    options[0] = choice.OVERWRITE if overwrite else choice.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(source, target, options)


def replace_files(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> None:
    """Put each (new, old) file in the place of the old one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    with ThreadPoolExecutor(MOVERS) as pool:
        list(pool.map(lambda pair: _rename(spark, path(pair[0]), path(pair[1]), overwrite=True), pairs))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _fs_and_path(spark, source)
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, p, fs, place, False, spark.sparkContext._jsc.hadoopConfiguration())


def _merge_mounted(source: str, target: str, renamed: Callable[[str], str]) -> bool:
    """``merge_folders`` by calls to the operating system; Hadoop starts processes for each move between mounted folders."""

    def move(entry: os.DirEntry, place: str) -> None:
        try:
            os.rename(entry.path, place)
        except OSError as error:  # A folder only takes the place of an empty one.
            if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                raise
            for child in os.scandir(entry.path):
                move(child, f"{place}/{child.name}")

    top = [entry for entry in os.scandir(source) if entry.name[0] not in "_."] if os.path.exists(source) else []
    for entry in top:
        place = f"{target}/{renamed(entry.name)}"
        os.makedirs(os.path.dirname(place), exist_ok=True)
        move(entry, place)
    return bool(top)


def merge_folders(spark: SparkSession, source: str, target: str, renamed: Callable[[str], str] = str) -> bool:
    """Move all that ``source`` holds into ``target``, next to what is there.

    ``renamed`` gives the new name of a folder at the top. Names that start with ``_`` or ``.``
    stay behind. Stopped midway and called again, it moves the rest. Returns whether there was anything.
    """
    mounted = mounted_path(spark, source), mounted_path(spark, target)
    if None not in mounted:
        return _merge_mounted(*mounted, renamed)
    fs, root = _fs_and_path(spark, source)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(status, place) -> None:
        if status.isDirectory() and fs.exists(place):
            for child in fs.listStatus(status.getPath()):
                move(child, path(place, child.getPath().getName()))
        else:
            fs.mkdirs(place.getParent())
            _rename(spark, status.getPath(), place)

    top = [s for s in fs.listStatus(root) if s.getPath().getName()[0] not in "_."] if fs.exists(root) else []
    with ThreadPoolExecutor(MOVERS) as pool:
        list(pool.map(lambda s: move(s, path(f"{target}/{renamed(s.getPath().getName())}")), top))
    return bool(top)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file in one step: readers see the old or the new content, never a part."""
    fs, p = _fs_and_path(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    _rename(spark, draft, p, overwrite=True)


def read_note(spark: SparkSession, path: str) -> Any:
    """The content of a JSON file, or None if there is none."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
