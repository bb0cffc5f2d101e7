"""Spark session settings and the shared work folder.

Jobs that write (refreshes, repairs, streams) put their output under a folder given by the
caller or, when none is given, under a fresh run folder inside the session's
``spark.checkpoint.dir`` — the shared location the cluster names for lineage cuts and
stream progress. The library never invents a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "stockstar", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution (runtime join and partition choices, skew split)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. A cluster session must name one; a
    single-machine (``local``) session without one gets a fresh folder of its own."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="stockstar-")
        sc.setCheckpointDir(root)
        root = sc._jsc.sc().getCheckpointDir().get()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/stockstar-{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by the Python-side state
    functions) by adding a zip of it to the context, once per context. Deployments that
    install the package on every node, or pass it with ``--py-files``, need not call it."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import os
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="stockstar-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "stockstar"), "zip", os.path.dirname(pkg_dir), os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
