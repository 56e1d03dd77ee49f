"""File-system moves through Hadoop's FileSystem API, so they work the same
on local disk, HDFS and object stores the cluster is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src, jvm = _fs(spark, source)
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly inside ``folder``."""
    fs, p, _ = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder``."""
    fs, p, _ = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of one small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def resolve(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """The full address of the folder ``path``, made if missing, with default
    file system and mounts resolved, and the session's file-system settings.
    Executors without Hadoop's classes need both to write there."""
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)
    settings = spark.sparkContext._jsc.hadoopConfiguration().getPropsWithPrefix("fs.")
    return fs.resolvePath(p).toString(), {f"fs.{k}": v for k, v in settings.items()}
