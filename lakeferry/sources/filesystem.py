"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve(spark, uri)
    return filesystem.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    """Return whether the URI points to an existing file."""
    filesystem, path = _resolve(spark, uri)
    return filesystem.isFile(path)


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified form of a URI."""
    filesystem, path = _resolve(spark, uri)
    return filesystem.makeQualified(path).toString()


def is_within(spark: SparkSession, uri: str, folder: str) -> bool:
    """Return whether ``uri`` is ``folder`` or a descendant, comparing fully qualified URIs."""
    return f"{qualify_uri(spark, uri)}/".startswith(f"{qualify_uri(spark, folder)}/")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it doesn't exist."""
    filesystem, path = _resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    names = (status.getPath().getName() for status in filesystem.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _resolve(spark, uri)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_end(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the end of a file."""
    filesystem, path = _resolve(spark, uri)
    stream = filesystem.open(path)
    try:
        stream.seek(max(filesystem.getFileStatus(path).getLen() - size, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    filesystem, path = _resolve(spark, uri)
    stream = filesystem.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, uri, text.encode())


def write_text_atomically(spark: SparkSession, uri: str, text: str) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    folder, name = uri.rsplit("/", 1)
    temp_uri = f"{folder}/_{name}.draft"
    write_text(spark, temp_uri, text)
    filesystem, path = _resolve(spark, uri)
    if filesystem.exists(path) or not filesystem.rename(
        _resolve(spark, temp_uri)[1], path
    ):
        raise FileExistsError(
            f"{uri} was already written; is another job writing here?"
        )


def create_folder(spark: SparkSession, uri: str) -> None:
    """Create a folder if it doesn't exist."""
    filesystem, path = _resolve(spark, uri)
    filesystem.mkdirs(path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    uri = f"{parent}/lakeferry-{uuid.uuid4().hex}"
    filesystem, path = _resolve(spark, uri)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return uri


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Like ``create_temporary_folder``, but delete the folder when the context exits."""
    uri = create_temporary_folder(spark, parent)
    try:
        yield uri
    finally:
        filesystem, path = _resolve(spark, uri)
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)
