"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing small shuffle
# partitions, splitting skewed ones), UTC wall clock, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to the checkpointed data any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "grist",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return the session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, creating a private one only for local sessions.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one (a test, a laptop run) gets a fresh folder of its own.
    """
    if has_checkpoint_dir(spark):
        return checkpoint_root(spark)
    if not spark.sparkContext.master.startswith("local"):
        return checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="grist-checkpoints-"))
    return checkpoint_root(spark)


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, and read from there on.

    Later stages see exactly the written rows, even where the plan would give
    others on a second run (sampled range boundaries, row ids), and lost
    executors cost a re-read. A cluster session that names no
    ``spark.checkpoint.dir`` fails here with a message that says so. Spark
    deletes the files when the result is no longer referenced, provided the
    session was built with :data:`DEFAULT_CONF`.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep streaming progress, lineage cuts and staged outputs below it,
    so the setting must stay the same across restarts of a job. It must be a
    shared file system path on a cluster; callers set it when the cluster
    does not.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example with --conf spark.checkpoint.dir=...)"
    )

