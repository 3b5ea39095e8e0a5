"""Checkpoints and scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, struct

from issuemill.sources import folders


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    Afterwards the session's checkpoint directory is set in any case.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(
            configured_dir
            or _new_folder(spark, f"file://{tempfile.gettempdir()}", "checkpoints")
        )
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    return _new_folder(spark, shared_folder(spark), purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint to avoid recomputing it on reuse or iteration."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics from the same pass. Structs are returned as dicts."""
    observation = Observation()
    metrics_struct = struct(*(metric.alias(name) for name, metric in metrics.items()))
    checkpointed = materialize(
        rows.observe(observation, metrics_struct.alias("figures"))
    )
    return checkpointed, observation.get["figures"].asDict(recursive=True)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    checkpointed, metrics = materialize_with_metrics(rows, total=count("*"))
    return checkpointed, metrics["total"]


def _new_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = f"{parent.rstrip('/')}/issuemill-{purpose}-{uuid.uuid4().hex}"
    folders.create_temp_folder(spark, folder)
    return folder
