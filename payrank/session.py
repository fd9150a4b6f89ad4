"""Session helpers: a local session for tests and scripts, and reliable scratch paths.

Lineage is cut with ``DataFrame.checkpoint`` (never a local checkpoint), so every
iterative job needs a checkpoint folder that all executors can reach.  The folder
comes from the session: the SparkContext's checkpoint dir, else the
``spark.checkpoint.dir`` setting.  Only a local-mode session with neither may get
a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "payrank") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Pages can be hundreds of KB; keep Arrow batches for the HTML pass small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster; "
                "iterative jobs cut their lineage there"
            )
        configured = tempfile.mkdtemp(prefix="payrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _shared_folder(spark: SparkSession) -> str:
    root = checkpoint_root(spark).rstrip("/")
    return os.path.dirname(root) if _is_context_subdir(root) else root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path beside the checkpoints, for tables a job writes."""
    return f"{_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def state_path(spark: SparkSession, name: str, *keys: object) -> str:
    """The folder beside the checkpoints that keeps a job's state for these keys: the
    same one on every call, so that a later call continues from it or replaces it."""
    return f"{_shared_folder(spark)}/{name}-{hashlib.sha256(repr(keys).encode()).hexdigest()[:16]}"


def _is_context_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder; write beside it.
    last = path.rstrip("/").split("/")[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False


_SHIPPED_KEY = "payrank.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers (once per session).

    Jobs that run Python on the executors (the HTML link pass) need the package on
    the workers, whatever folder the driver was started from.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="payrank-pyfiles-")
    archive = shutil.make_archive(os.path.join(archive_dir, "payrank"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="payrank")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
