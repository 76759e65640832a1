"""Session helpers: building a session and shared work folders."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("tidemark")


def build_session(master: str | None = None, app_name: str = "tidemark", settings: dict[str, str] | None = None,
                  **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``settings`` maps exact configuration keys to values; keyword entries are
    a shorthand with underscores for dots, e.g. ``spark_sql_shuffle_partitions="8"``.
    Both override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update({k.replace("_", "."): v for k, v in conf.items()})
    defaults.update(settings or {})
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only
    when it is unset (a local run or a test) is a fresh local folder made and
    registered as the checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
        log.info("spark.checkpoint.dir was unset; using %s", root)
    return root.rstrip("/")


def database_dir(spark: SparkSession, db: str) -> str:
    """A fresh folder in the warehouse for a database that the catalog does not know yet."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{db}-{uuid.uuid4().hex[:12]}.db"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"

