"""Where jobs put the tables they write.

Jobs that publish or stage tables write them below the shared folder that the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage that every executor and the driver can reach; a machine-local
folder would lose written tables together with the executor that wrote them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` or from a checkpoint folder
    set on the SparkContext.  Only a local-mode session without either (tests,
    a laptop) gets a fresh folder of its own; a cluster session without one is
    an error, because a local folder does not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if not ctx_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(local)
        spark.conf.set("spark.checkpoint.dir", local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write tables"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors (for Pandas UDFs and streaming callbacks).

    Zips the package on the driver once per SparkContext and registers it with
    ``addPyFile``, which copies it to every executor as ``--py-files`` would
    at submit time.
    """
    import shutil
    from pathlib import Path

    if getattr(spark.sparkContext, "_tillroll_shipped", False):
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="tillroll-lib-")
    archive = shutil.make_archive(f"{folder}/tillroll", "zip", root_dir=package.parent, base_dir=package.name)
    spark.sparkContext.addPyFile(archive)
    spark.sparkContext._tillroll_shipped = True


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and return the checkpointed frame.

    Used for small intermediate tables that several branches of a plan read
    (per-product totals, distinct dimension rows): they are computed once,
    every branch sees the same rows, and a lost executor re-reads them instead
    of recomputing the facts behind them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
