"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Time parts and hour boundaries are UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "hammerprice",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make hour, day and weekday extraction happen in UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Spark sizes tasks by compressed bytes. Market rows compress about tenfold, and listings are grouped by keys that hardly
# repeat, so a task of Spark's usual size would take gigabytes once the tables are large.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# Spark joins small tasks after a shuffle but never splits large ones, so a shuffle must start with enough of them.
SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STORED_BYTES_PER_SHUFFLE_TASK = 4 << 20


def use_small_tasks(spark: SparkSession, stored: int = 0) -> None:
    """Bound what a task over market tables reads, so that its memory does not grow with them. Sizes already set stay.

    ``stored`` is the size in bytes of a table to be read; shuffles start with more tasks the larger it is, never with fewer than before.
    """
    for key, size in SMALL_TASKS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    tasks = -(-stored // STORED_BYTES_PER_SHUFFLE_TASK)
    if tasks > int(spark.conf.get(SHUFFLE_TASKS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_TASKS, tasks)


_local_roots: dict[str, str] = {}  # temporary folders of local sessions, by application


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and saved models below
    it, so on a cluster it must be storage every executor can reach (HDFS, an
    object store) and must be configured. Only a local-mode session, whose
    executors share one machine, gets a temporary folder when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _local_roots.get(spark.sparkContext.applicationId)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        root = tempfile.mkdtemp(prefix="hammerprice-work-")
        _local_roots[spark.sparkContext.applicationId] = root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage that ``path`` names."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder, in the storage that ``path`` names."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(file).getLength()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the work root (not created here)."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
