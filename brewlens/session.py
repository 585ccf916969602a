"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "brewlens") -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session from the cluster's own settings instead; every job
    in this package only needs a SparkSession.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Clusters name a folder every executor can reach. Only a local session without the
    setting gets a private temporary folder; elsewhere a missing setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            current = None
        if current:
            root = current
        elif spark.conf.get("spark.master", "").startswith("local"):
            root = tempfile.mkdtemp(prefix="brewlens-")
        else:
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}brewlens-{label}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's FileSystem, so it works for any cluster store. A path
    without a scheme lies in the cluster's default store, as it does for Spark's writers."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(spark: SparkSession, df):
    """Write ``df`` once to the shared checkpoint folder and continue from the stored copy.

    Used where a plan is read by several jobs (for example, to size buckets and then
    to use them), so the upstream work runs once and lineage stays short if an
    executor is lost.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)
