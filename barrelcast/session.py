"""Session helpers: time zone pinning and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Listing many small files takes this many tasks at most. By default each path has one of its own, up to 10,000.
LISTING_TASKS = 64
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(app_name: str = "barrelcast", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE, skew-join handling."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        LISTING_SETTING: str(LISTING_TASKS),
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_settings(spark: SparkSession) -> None:
    """Settings that results depend on.

    Event times are UTC; day and hour boundaries must not follow the host's zone. Of the values of a
    repeated key in a JSON object, the last counts, as JSON parsers usually have it.
    """
    for key, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def limit_listing_tasks(spark: SparkSession) -> None:
    """Folders of many small files, and each batch of a file stream, are listed by a few dozen tasks."""
    if int(spark.conf.get(LISTING_SETTING)) > LISTING_TASKS:
        spark.conf.set(LISTING_SETTING, LISTING_TASKS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent in a local session, a fresh folder is made and
    registered as the session's checkpoint directory. On a cluster a machine-local
    folder would not survive executor loss, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="barrelcast-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/barrelcast/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
