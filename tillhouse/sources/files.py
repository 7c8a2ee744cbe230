"""Helpers for small marker and metadata files on any file system Spark is configured to use."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, independent of the working directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so readers cannot see a partial write."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.create(jvm_path, True).close()


def publish_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staging directory to its final path, which must not already exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if file_system.exists(jvm_path):
        raise FileExistsError(f"{path} is in the way, and is not a complete batch")
    if not file_system.rename(hadoop_path(spark, staging_path)[1], jvm_path):
        raise OSError(f"Could not rename {staging_path} to {path}")


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return sorted names of the direct subdirectories of ``parent`` containing ``file_name``."""
    file_system, pattern = hadoop_path(spark, f"{parent}/*/{file_name}")
    statuses = file_system.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def list_replaceable_names(
    spark: SparkSession, folder: str, prefixes: tuple[str, ...]
) -> set[str]:
    """Return the entry names in a directory that is about to be overwritten.

    Raises ``FileExistsError`` unless every entry is hidden or starts with one of the writer's
    output ``prefixes``, so that a mistyped path cannot cause data loss.
    """
    file_system, jvm_path = hadoop_path(spark, folder)
    statuses = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    names = {status.getPath().getName() for status in statuses}
    unexpected_names = sorted(
        name for name in names if not name.startswith((*prefixes, "_", "."))
    )
    if unexpected_names:
        raise FileExistsError(
            f"Will not write over {folder}, which holds {unexpected_names[0]}"
        )
    return names


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a short text file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
