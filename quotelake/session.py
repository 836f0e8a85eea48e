"""Session settings and the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: UTC session clock, adaptive execution with
# partition coalescing and skew-join splitting, Arrow for the few pandas steps, and
# RocksDB stream state (off-heap, spills to disk, changelog checkpoints) so per-key
# state such as the seen-message set can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quotelake", **conf: str) -> SparkSession:
    """A session with the settings above; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: stream checkpoints and written tables must
    survive the loss of any executor, so they go to shared storage. Only a local
    session without the setting gets a fresh folder of its own, which is then set
    as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
    root = tempfile.mkdtemp(prefix="quotelake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def saved(frame: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever storage it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def written(frame: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in a new folder of the shared checkpoint root.

    For rows that several branches of one plan need: they are computed once, and a lost
    executor costs no more than reading them again.
    """
    path = f"{run_folder(frame.sparkSession, name)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


_SHIPPED_FLAG = "spark.quotelake.libraryShipped"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, once per session.

    Steps that run Python on executors (grouped pandas functions, stream state) refer
    to functions of this package by name. Unless the package is installed on every
    executor, a zip of it is shipped with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="quotelake-lib-")
    archive = shutil.make_archive(
        os.path.join(staging, "quotelake"), "zip", root_dir=os.path.dirname(package_dir), base_dir="quotelake"
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
