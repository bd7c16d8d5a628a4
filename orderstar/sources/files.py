"""Helpers for small files and directories on any Hadoop-compatible file system."""

from pyspark import SparkContext


def resolve(sc: SparkContext, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualified(sc: SparkContext, path: str) -> str:
    """Return the fully qualified absolute `path`, including its file system scheme."""
    file_system, hadoop_path = resolve(sc, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_text(sc: SparkContext, path: str, text: str) -> None:
    """Write a new text file atomically."""
    write_bytes(sc, path, text.encode())


def write_bytes(sc: SparkContext, path: str, content: bytes) -> None:
    """Write a new file atomically by writing to a temporary path and renaming it."""
    file_system, target_path = resolve(sc, path)
    temp_path = target_path.suffix(".draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not write {path}")


def read_texts(sc: SparkContext, pattern: str) -> dict[str, str]:
    """Return the text of each file matching a glob pattern, keyed by path."""
    file_system, glob_path = resolve(sc, pattern)
    text_by_path = {}
    for status in file_system.globStatus(glob_path) or ():
        stream = file_system.open(status.getPath())
        try:
            text_by_path[status.getPath().toString()] = stream.readAllBytes().decode()
        finally:
            stream.close()
    return text_by_path
