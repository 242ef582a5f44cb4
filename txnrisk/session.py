"""Session helpers: a shared working folder for job outputs and fitted state."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import __version__


def _configured_dir(spark: SparkSession) -> str | None:
    """The configured shared folder: the ``spark.checkpoint.dir`` setting itself (stable across
    applications), else the folder given to ``setCheckpointDir`` (whose last level Spark names
    per application)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, fitted models and stream checkpoints below it, so
    every executor (and a restarted job) sees the same files. On a local master
    with no folder configured, a fresh private folder is created and registered
    as the checkpoint folder; on a cluster the setting is required.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="txnrisk-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of one job over one data folder.

    Outputs of different input folders never collide: the folder name carries a
    digest of the input location. The library version is part of the path, so
    saved state and stream checkpoints of one version are never resumed by another.
    """
    location = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "txnrisk", f"v{__version__}", digest, *parts])


def run_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new folder for one run of a job, so that a later run never replaces what an earlier one returned."""
    return job_dir(spark, data_dir, *parts, f"run-{uuid.uuid4().hex[:12]}")


def fingerprint(df: DataFrame, *settings) -> str:
    """Digest of what a fit depends on: the files of ``df`` with sizes and times of change, settings, and the release."""
    file = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    files = df.select(*file).distinct().agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    key = json.dumps([[str(x) for x in files], settings, __version__])
    return hashlib.sha1(key.encode()).hexdigest()[:16]
