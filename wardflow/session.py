"""Session settings and the shared work folder.

All timestamps are UTC instants; the library's date and hour helpers do not depend on
the session time zone, but a UTC session keeps displayed values and string casts honest.

Jobs that write intermediate tables (landing folders, streaming checkpoints, snapshots)
put them under the folder the cluster names in ``spark.checkpoint.dir``: a shared,
fault-tolerant location that every executor can reach.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_CHECKPOINT_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def build_session(master: str = "local[*]", app: str = "wardflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names it. Only a session that runs in one process (``local[...]``) may leave it
    unset; it then gets a fresh temporary folder, which later jobs of the session share.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/wardflow/{purpose}-{uuid.uuid4().hex[:12]}"


def stream_session(spark: SparkSession, path: str, partitions: int | None = None) -> SparkSession:
    """A session for streams that keep checkpoints under ``path``, with the settings of ``spark`` at this moment.

    On a local or mounted disk, Spark's default checkpoint writer starts several shell commands for each file, and a
    micro-batch writes a file per state partition. There the writer over Hadoop's FileSystem takes its place,
    unless ``spark`` names one. ``partitions`` sets how many state partitions a new stream gets.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) and session.conf.get(key, None) != value:
            session.conf.set(key, value)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    scheme = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    if scheme == "file" and not spark.conf.get(CHECKPOINT_WRITER, None):
        session.conf.set(CHECKPOINT_WRITER, LOCAL_CHECKPOINT_WRITER)
    if partitions:
        session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def materialize(df):
    """Write ``df`` once to the checkpoint folder and cut its lineage (reliable checkpoint).

    Jobs that read one input in several passes (audits, model fitting) call this so the
    upstream windows and joins run once; the copy lives in the shared checkpoint folder,
    so a lost executor does not force a recomputation.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/wardflow/rdd-checkpoints")
    return df.checkpoint(eager=True)


def stored_once(df, purpose: str):
    """Write ``df`` to a fresh folder as Parquet and read it back; later passes read only the columns they need."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """``work`` for every item at the same time, so that small Spark jobs share the cores; results in the order of ``items``.

    All work ends before the first failure is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
    return [r.result() for r in running]
