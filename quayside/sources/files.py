"""Helpers to list, move and preview files on any file system in the session's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from quayside.session import make_unique_path

# Commit marker for a fully written directory. Spark ignores files whose names start with an underscore.
COMMITTED = "_COMMITTED"

_CHUNK_BYTES = 2048


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` in a form that ``open`` accepts, or None if it isn't on the local file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def move(spark: SparkSession, path: str, target: str) -> None:
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if not file_system.exists(target_path.getParent()):
        file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, path)[1], target_path):
        raise OSError(f"couldn't move {path} to {target}")


class ScratchDirectory:
    """A unique temporary directory under the shared directory, which the caller can delete with ``remove``."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.path = make_unique_path(spark, label)

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a string that changes on every overwrite of or append to ``folder``, as Spark never reuses file names."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/part-*")
    part_files = file_system.globStatus(pattern)
    return (
        f"{len(part_files)} {part_files[0].getPath().getName()}" if part_files else ""
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the matching paths, fetched from the JVM as a single string because there may be millions."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def _glob_with_counts(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int]]:
    """Yield each match as a glob-escaped path with its entry count (1 for a file).

    A pattern with no matches is yielded unchanged, so that the reader reports it as missing.
    """
    if not (matches := _glob_paths(spark, pattern)):
        yield pattern, 1
    file_system = _resolve_hadoop_path(spark, pattern)[0]
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    # As in a shell, a trailing "/." restricts a wildcard to directories. Hadoop would strip an unescaped dot.
    directories = set(_glob_paths(spark, rf"{pattern}/\."))
    for path in matches:
        entry_count = (
            len(file_system.listStatus(path_cls(path))) if path in directories else 1
        )
        yield re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path), entry_count


def glob_in_batches(
    spark: SparkSession, patterns: Iterable[str], size: int
) -> Iterator[list[str]]:
    """Yield the matching paths in batches of at most ``size`` files. A larger directory gets its own batch."""
    batch, batch_file_count = [], 0
    for pattern in patterns:
        for match, entry_count in _glob_with_counts(spark, pattern):
            if batch and batch_file_count + entry_count > size:
                yield batch
                batch, batch_file_count = [], 0
            batch.append(match)
            batch_file_count += entry_count
    yield batch


def _pieces(file_system: JavaObject, hadoop_path: JavaObject) -> list[JavaObject]:
    """List a directory's part files in order, or just the path itself if it is a single file."""
    paths = [status.getPath() for status in file_system.listStatus(hadoop_path)]
    paths_by_name = {path.getName(): path for path in paths}
    sorted_names = sorted(paths_by_name, key=lambda name: (len(name), name))
    return [
        paths_by_name[name] for name in sorted_names if not name.startswith(("_", "."))
    ]


def first_lines(spark: SparkSession, path: str, count: int) -> list[bytes]:
    """Return the first ``count`` lines of a file or a directory of part files, without reading the rest.

    An empty file counts as one empty line, so there is always a header.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    buffer = b""
    for part_file in _pieces(file_system, hadoop_path):
        if buffer.count(b"\n") >= count:
            break
        stream = file_system.open(part_file)
        try:
            while buffer.count(b"\n") < count and (
                chunk := stream.readNBytes(_CHUNK_BYTES)
            ):
                buffer += chunk
        finally:
            stream.close()
    return buffer.removesuffix(b"\n").split(b"\n")[:count]
