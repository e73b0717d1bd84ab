"""Where jobs write: a folder per run under the cluster's shared checkpoint folder.

Written output must live on storage every executor can reach, so the root is
the session's ``spark.checkpoint.dir`` (or the folder set with
``SparkContext.setCheckpointDir``).  Only a session running in local mode with
neither set gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from the session's checkpoint setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster; "
                "written tables go there"
            )
        root = tempfile.mkdtemp(prefix="marquee-")
    if sc.getCheckpointDir() is None:
        # A setting made after the context started is not yet used by checkpoint().
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    The copy cuts the lineage, so plans that read ``df`` twice (a table joined
    with an aggregate of itself) scan and shuffle the upstream data once, and a
    lost executor does not trigger recomputation from the raw input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; it outlives the DataFrames read from it."""
    return f"{shared_root(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once and stored as Parquet in a fresh run folder.

    For large tables: the copy takes a fraction of the space that ``materialised`` needs.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that ``path`` names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)
