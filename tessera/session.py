"""Session settings and the shared output folder used by every job."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on.  UTC makes dates and clock
# hours independent of the machine; adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Names the folder of published tables.
OUTPUT_SETTING = "spark.tessera.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster the master, memory and ``spark.checkpoint.dir`` come from the
    submit command; this helper is meant for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Jobs read and write UTC instants; pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so that they
    survive the loss of an executor and cut long lineages.  When the setting
    is missing in a local run (or a test) a fresh folder is created and set as
    the checkpoint directory; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir appends a per-application folder; keep it.
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach; "
                         "a machine-local folder would not survive the loss of an executor")
    local = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a published table, e.g. ``output_path(spark, "curated", "clicks")``.

    Published tables live in the folder that the setting ``OUTPUT_SETTING``
    names, where a later session finds them again.  Without it they share the
    life of this application's checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_SETTING, None) or f"{shared_dir(spark)}/tables"
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts)


def dataset_path(spark: SparkSession, name: str, data_dir: str, *parts: str) -> str:
    """The default home of a data set a job maintains for the input folder ``data_dir``.

    Reruns over the same input find the same folder (so partition
    overwrites make them idempotent), while jobs over different inputs never
    mix their partitions.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return output_path(spark, name, f"input={tag}", *parts)


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A path no earlier run has used, for outputs that must never overwrite their input."""
    return output_path(spark, *parts, uuid.uuid4().hex)
