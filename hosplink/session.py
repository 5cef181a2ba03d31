"""Where jobs put intermediate tables: the shared folder the session names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; where unset, one on the default file system.

    The default file system of a cluster is its shared store (HDFS, an object store), so every
    executor sees what another one wrote; in local mode it is the local disk. A cluster whose default
    is each machine's own disk has to name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs = hadoop.FileSystem.get(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file" and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return fs.makeQualified(hadoop.Path("/tmp/hosplink")).toString()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no earlier call has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path with ``*`` in it, sorted."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or ())


def written(df: DataFrame, name: str = "table", compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and go on from the files.

    This cuts the lineage: what reads the result neither repeats the work nor depends on the
    executors that did it, and sees the rows as they were at the time of the call.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
