"""Session helpers: where jobs keep the tables they write.

Jobs write their outputs under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach. The setting is read from the running session; the library never
invents a machine-local folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raise if the session has none."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when the session names none."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        sc.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
    return checkpoint_root(spark)


def workspace(spark: SparkSession, source: str, *parts: str) -> str:
    """Output folder for tables derived from the input folder ``source``.

    Outputs of different inputs share no folder, whose name carries a digest of the source path,
    unless the session names a store in ``spark.uptake.store``: then exports of all folders are
    merged into the tables of that store.
    """
    store = spark.conf.get("spark.uptake.store", "")
    folder = f"store-{store}" if store else hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "uptake", folder, *parts])
