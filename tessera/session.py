"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that must cut lineage or publish intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``; nothing here falls back
to a machine-local temporary folder.  Only :func:`local_session` (tests and
command-line runs on one machine) sets a checkpoint folder itself, and only
when none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local session with settings suited to small test tables."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    When none is set, a single-machine (``local``) session gets a private
    folder; any other session must be given a folder shared by all executors.
    """
    current = checkpoint_root(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="tessera-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return checkpoint_root(spark) or path


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: adopt the configured folder, or set a private one
    only when the session names none (a single-machine run)."""
    root = ensure_checkpoint_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


class Materializer:
    """Cuts lineage by writing intermediate tables under the shared checkpoint folder.

    Each ``save`` writes one Parquet table (a single job, unlike
    ``DataFrame.checkpoint`` which computes its input a second time to write
    it) and returns a DataFrame reading it back.  Tables this object wrote
    in this run can be dropped once a later round no longer reads them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = work_dir(spark, name)
        self._n = 0
        self._written: list[str] = []

    def save(self, df):
        self._n += 1
        path = f"{self.base}/t{self._n:05d}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        return self.spark.read.parquet(path)

    def drop_before_last(self, keep: int = 1) -> None:
        """Remove the tables this object wrote, except the last ``keep``."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._written[:-keep]:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self._written = self._written[-keep:]
