"""Checkpoint and stage intermediate results in the cluster's shared storage."""

import atexit
import shutil
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shopstream.sinks.files import Files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_staged: WeakKeyDictionary[DataFrame, tuple[Files, str]] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        checkpoint_dir = _get_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def fresh_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/shopstream-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table, which is faster to read repeatedly than a checkpoint.

    Iterative self-joins need this instead of ``materialize``. A checkpoint inherits its plan's size
    estimate, and estimates multiply at every join, so after a dozen iterations Spark would spend
    minutes computing them. A Parquet table reports its actual size.
    """
    path = fresh_folder(df.sparkSession)
    fs = Files(df.sparkSession, path)
    fs.claim(path)
    df.write.parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged[staged_df] = fs, path
    return staged_df


def unstage(*tables: DataFrame) -> None:
    """Delete the files of any ``tables`` created by ``stage``. They must no longer be in use."""
    for table in tables:
        if table in _staged:
            fs, path = _staged.pop(table)
            fs.discard(path)


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shopstream-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
