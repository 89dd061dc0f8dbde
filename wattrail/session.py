"""Session settings and the shared storage folder that jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORAGE_KEY = "spark.checkpoint.dir"
LOCAL_STORAGE_KEY = "wattrail.local.storage.dir"


def build_session(master: str | None = None, app_name: str = "wattrail", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured the way every job here expects.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It comes from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder; on a cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(STORAGE_KEY, None) or spark.conf.get(STORAGE_KEY, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {STORAGE_KEY} to a folder every executor can reach")
    root = spark.conf.get(LOCAL_STORAGE_KEY, None)
    if not root:
        root = tempfile.mkdtemp(prefix="wattrail-")
        spark.conf.set(LOCAL_STORAGE_KEY, root)
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def materialize(df):
    """Cut the lineage of a DataFrame that several later steps read.

    A reliable checkpoint in the shared storage folder: the rows are computed once,
    and a lost executor recomputes nothing upstream of this point.
    """
    storage_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, root: str, job: str) -> str:
    """Default output folder of a job reading the tables under ``root``: one per job and input."""
    import hashlib
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{storage_dir(spark)}/{job}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
