"""File utilities that work on any Hadoop-compatible file system, resolved from the path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of ``path`` relative to the file system root."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def enqueue_files(spark: SparkSession, paths: list[str], target_dir: str) -> None:
    """Move files into a new ``target_dir``, numbered sequentially and with increasing modification times."""
    create_directory(spark, target_dir)
    mtimes = []
    for index, path in enumerate(paths):
        fs, hadoop_path = _resolve_path(spark, f"{target_dir}/{index:09}")
        rename(spark, path, hadoop_path.toString())
        fs.setTimes(hadoop_path, 1_000 * (index + 1), -1)
        mtimes.append(fs.getFileStatus(hadoop_path).getModificationTime())
    if mtimes != sorted(mtimes):
        raise OSError(
            f"the file system of {target_dir} neither sets modification times nor renews them on a rename"
        )


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_directory(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. The path must not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def release_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by ``create_temp_directory`` immediately. No-op for any other path."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-hidden file found at or under ``path``, which may be a glob."""
    fs, hadoop_path = _resolve_path(spark, path)

    def find_file(status) -> str | None:
        if status.isFile():
            return status.getPath().toString()
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(("_", ".")) and (
                file_path := find_file(child)
            ):
                return file_path
        return None

    return next(filter(None, map(find_file, fs.globStatus(hadoop_path) or ())), None)


def starts_and_ends_with(spark: SparkSession, path: str, magic_bytes: bytes) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    file_size = fs.getFileStatus(hadoop_path).getLen()
    if file_size < 2 * len(magic_bytes):
        return False
    stream = fs.open(hadoop_path)
    try:
        header = stream.readNBytes(len(magic_bytes))
        stream.seek(file_size - len(magic_bytes))
        return header == stream.readNBytes(len(magic_bytes)) == magic_bytes
    finally:
        stream.close()


def write_flag(spark: SparkSession, path: str, is_set: bool) -> None:
    """Persist a boolean as a marker file: non-empty for true, empty for false."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        if is_set:
            stream.write(1)
    finally:
        stream.close()


def is_flag_set(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0
