"""Session helpers: a tuned local session for development, and the shared work folder.

Jobs that write files (reports, exports, saved models, stream state) put them under one
work folder.  On a cluster that folder is the shared location named by
``spark.checkpoint.dir``; the helpers read it from the running session and only fall back
to a fresh folder of their own when the session has none, which is the case in local
development and tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Work folder of each running application, so that it never moves between calls.
_ROOTS: dict[str, str] = {}


def local_session(cores: int = 8, app_name: str = "civitas") -> SparkSession:
    """A local session sized for development: few shuffle partitions, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder of this session, the same on every call.

    It is the folder named by ``spark.checkpoint.dir``, else the one the caller gave to
    ``setCheckpointDir``.  A session on this machine alone that has neither gets a private
    temporary folder.  A cluster without a shared folder is an error: files written to one
    machine's disk could not be read by the others.
    """
    context = spark.sparkContext
    root = _ROOTS.get(context.applicationId)
    if root is None:
        root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="civitas-checkpoints-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        _ROOTS[context.applicationId] = root
    return root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder, lineage cut.

    Later reads come from the saved copy, so a lost executor does not force the whole
    plan to be recomputed, and a result used twice is computed once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's shared work folder, e.g. ``work_path(spark, 'reports', 'class')``."""
    return os.path.join(checkpoint_root(spark), "civitas", *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def saved_copy(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written to a new path under the work folder and read back.

    Beyond what ``materialize`` does, the planner then knows the copy's real size.  A loop should
    save its tables this way: sizes guessed from sizes guessed before soon lose all bounds.
    """
    path = fresh_work_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def result_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The path of a result that each run over ``data_dir`` replaces, and no other folder's run."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}")
