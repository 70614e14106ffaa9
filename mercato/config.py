"""Where jobs keep what they write.

Written tables, snapshots and streaming checkpoints live under one shared store
folder. It is read from the session: ``mercato.store.dir`` when set, otherwise a
``mercato`` folder inside ``spark.checkpoint.dir``, the shared folder the
cluster names for checkpoints. Nothing here falls back to a machine-local path.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

STORE_CONF = "mercato.store.dir"

# Bumped whenever the layout of written tables changes, so that stores written
# by an older layout are never read back as if they were current.
LAYOUT_VERSION = "4"


def store_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint_dir:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or mercato.store.dir"
        )
    return checkpoint_dir.rstrip("/") + "/mercato"


def store_for(spark: SparkSession, source_root: str) -> str:
    """The store folder that belongs to one set of input tables.

    Jobs over different inputs never share written tables; reruns over the same
    input find and replace their own earlier results.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:16]
    return f"{store_root(spark)}/v{LAYOUT_VERSION}/{digest}"
