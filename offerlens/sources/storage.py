"""Where jobs write their tables and how they cut lineage.

Jobs never pick a machine-local folder.  Every written table goes below the
shared folder the session names in ``spark.checkpoint.dir`` (or the folder the
caller passes), in a fresh sub-folder per run, so a rerun never overwrites or
duplicates rows that an earlier run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the cluster, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "offerlens writes its tables below spark.checkpoint.dir; "
            "set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job``."""
    root = (base or shared_root(spark)).rstrip("/")
    return f"{root}/offerlens/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a path no earlier run used and read it back.

    Reading back returns a DataFrame whose lineage starts at the written files,
    so later steps neither recompute the job nor depend on lost executors.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame, job: str = "lineage") -> DataFrame:
    """Materialise ``df`` as a table in the shared folder and read it back.

    One pass writes the rows (``Dataset.checkpoint`` would compute an
    unpersisted plan twice), later steps start from the files, so a lost
    executor costs a re-read rather than a recomputation, and AQE plans the
    next steps with the table's real size.
    """
    return write_table(df, new_run_dir(df.sparkSession, job))


def _file(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; it gets its name when it is complete."""
    (draft, fs), (target, _) = _file(spark, f"{path}.draft-{uuid.uuid4().hex}"), _file(spark, path)
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, target):
        raise OSError(f"cannot rename {draft} to {path}")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders at ``path``, in order; none if it does not exist."""
    p, fs = _file(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end at ``path``."""
    return exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """The table at ``path``, written first unless an earlier run did so.

    Rows go to a folder of their own that gets its final name when it is
    complete, so a run that was stopped leaves nothing that a rerun stumbles on.
    """
    spark = df.sparkSession
    if not complete(spark, path):
        draft = f"{path}.draft-{uuid.uuid4().hex}"
        write_table(df, draft, partition_by)
        (source, fs), (target, _) = _file(spark, draft), _file(spark, path)
        if not fs.rename(source, target):
            raise OSError(f"cannot rename {draft} to {path}")
    return spark.read.parquet(path)
