"""Where jobs put what they write: datasets, models, metric records.

A cluster names a shared, fault-tolerant folder in ``spark.checkpoint.dir``.
Jobs read it from the session; lineage cuts (``DataFrame.checkpoint``) and
job outputs both live below it unless ``spark.tradelens.outputRoot`` points
elsewhere.  Only a local-mode session without the setting gets a private
temporary folder, so nothing on a cluster lands on one machine's disk.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.tradelens.outputRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared checkpoint folder"
            )
        configured = tempfile.mkdtemp(prefix="tradelens-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for datasets and models written by the jobs."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tradelens-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def files_digest(spark: SparkSession, paths: Iterable[str]) -> str:
    """Digest of the names, sizes and change times of all files at or below ``paths``.

    It changes whenever the data does, so results stored under it
    are never taken for those of other data.  Files are listed through
    Spark's file systems, hence in any store that Spark reads.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for name in paths:
        path = jvm.org.apache.hadoop.fs.Path(name)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                status = files.next()
                seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]
