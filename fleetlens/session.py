"""Session helpers: a configured local session and the shared work folder.

Jobs that write tables, models or stream checkpoints put them under the work
folder.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the session setting is always read first.  Only a
local session with no setting gets a fresh private folder, so tests and
laptop runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fleetlens") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_value = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if conf_value:
        sc.setCheckpointDir(conf_value)
        return sc.getCheckpointDir() or conf_value
    return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and models.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a private folder is made and registered as the
    checkpoint directory.  A cluster session without the setting is an error,
    because a machine-local folder is not visible to every executor.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="fleetlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return (spark.sparkContext.getCheckpointDir() or folder).rstrip("/")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used folder under the work folder for one job run."""
    return f"{work_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, kind: str, key: str) -> str:
    """A folder that is the same for the same key in every application.

    Used for artefacts that later jobs look up again, such as saved models.
    It lies in the folder that ``spark.checkpoint.dir`` names itself: the work folder is a
    new one inside it for each application.  Without the setting, a local session
    has only its own work folder.
    """
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in key)
    setting = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    return f"{(setting or work_dir(spark)).rstrip('/')}/{kind}/{safe}"


def local_path(path: str) -> str:
    """Plain local path of a ``file:`` URI, for local-only helpers."""
    return os.path.abspath(_strip_scheme(path))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetlens`` importable in local Python workers (once per application).

    Jobs that run Python on executors (pandas state functions) need the
    package there.  On a cluster, ship it the usual way (``spark-submit
    --py-files fleetlens.zip`` or an installed package); a local session gets
    the package folder zipped and added with ``addPyFile``.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="fleetlens-code-")
    archive = shutil.make_archive(
        os.path.join(staging, "fleetlens"), "zip", root_dir=os.path.dirname(package_dir), base_dir="fleetlens"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """A query that is built and run inside removes its shuffle files when it ends, not when Spark's driver next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and return it read back.

    Used where a result feeds several later steps (so its lineage would run
    again for each) or where its rows must not change between uses.  The
    data lives in the shared checkpoint folder, so it survives lost
    executors, unlike a cache.
    """
    work_dir(df.sparkSession)
    with _shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def stored(df, kind: str):
    """Compute ``df`` once into a Parquet folder under the work folder and return it read back.

    Like ``materialize``, for results of which later steps read only some columns.
    """
    folder = new_output_dir(df.sparkSession, kind)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
