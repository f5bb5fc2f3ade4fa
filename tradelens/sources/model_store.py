"""Fitted models on disk, singly or as numbered versions of a family.

Saving a model writes many files.  A folder therefore counts as a model only
once its marker file exists, which is written last: what an interrupted save
leaves behind is never loaded, and a later save replaces it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


def _open(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop, fs = _open(spark, path)
    return fs.exists(hadoop)


def _create(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if it was there, so that only one of several jobs gets it."""
    hadoop, fs = _open(spark, path)
    return fs.createNewFile(hadoop)


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{MARKER}")


def save(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a model, replacing what is there, and mark it as complete."""
    model.write().overwrite().save(path)
    _create(spark, f"{path}/{MARKER}")


def settings_digest(*estimators) -> str:
    """Digest of the kinds and settings of estimators, so that a model is never taken for one with other settings."""
    seen = []
    for estimator in estimators:
        for stage in estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]:
            values = {p.name: str(v).replace(stage.uid, "") for p, v in stage.extractParamMap().items()}
            seen.append((type(stage).__name__, sorted(values.items())))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:12]


class ModelVersions:
    """Versions 1, 2, ... of each model family below ``root``; earlier ones stay."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, family: str, version: int, *parts: str) -> str:
        return "/".join([self.root, family, f"version={version:06d}", *parts])

    def _started(self, family: str) -> list[int]:
        hadoop, fs = _open(self.spark, f"{self.root}/{family}")
        names = [s.getPath().getName() for s in fs.listStatus(hadoop)] if fs.exists(hadoop) else []
        return sorted(int(n.partition("=")[2]) for n in names if n.startswith("version="))

    def versions(self, family: str) -> list[int]:
        """Finished versions, oldest first."""
        return [v for v in self._started(family) if is_complete(self.spark, self.path(family, v))]

    def publish(self, family: str, parts: Mapping[str, MLWritable | DataFrame]) -> int:
        """Write models and tables as the next version, which others see once all of it is written."""
        version = max(self._started(family), default=0) + 1
        while not _create(self.spark, self.path(family, version, "_STARTED")):
            version += 1
        for name, part in parts.items():
            path = self.path(family, version, name)
            part.write.parquet(path) if isinstance(part, DataFrame) else part.write().save(path)
        _create(self.spark, self.path(family, version, MARKER))
        return version

    def latest(self, family: str, name: str) -> str:
        """Path of a model or table of the newest finished version."""
        finished = self.versions(family)
        if not finished:
            raise LookupError(f"no finished version of {family!r} under {self.root}")
        return self.path(family, finished[-1], name)
