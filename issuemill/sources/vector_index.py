"""A persisted index of issue vectors, partitioned by cell so that a search reads only the cells it probes.

Each version of the index folder (see ``folders``) contains::

    centres/            each cell's centroid
    entries/            each issue's cell and distance from its centroid, without the vector
    vectors/cell=7/     the unit vectors of one cell
    added/NAME/         incrementally added entries and vectors, sorted by cell

Additions do not update centroids or reassign entries. Rebuilding the index publishes a new version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from issuemill.functions.arrays import flatten_lists
from issuemill.functions.vectors import EMBEDDING_SIZE
from issuemill.session import run_in_parallel
from issuemill.sources import folders

_ENTRY_SCHEMA = "issue_id bigint, cell int, squared_distance double"
_VECTOR_SCHEMA = "issue_id bigint, vector array<double>, cell int"


@dataclass(frozen=True)
class VectorIndex:
    """An index's ascending cell IDs (``cells``), their centroids (``centres``), and the path to its remaining data."""

    spark: SparkSession
    path: str
    cells: np.ndarray
    centres: np.ndarray

    @classmethod
    def save(cls, centroids: DataFrame, assignments: DataFrame, folder: str) -> str:
        """Publish the centroids and cell assignments as a new version and return its path."""
        with folders.new_version(assignments.sparkSession, folder) as path:
            vector_writer = (
                assignments.drop("squared_distance")
                .hint("rebalance", "cell")
                .write.partitionBy("cell")
            )
            writers = {
                "centres": centroids.write,
                "entries": assignments.drop("vector").write,
                "vectors": vector_writer,
            }
            run_in_parallel(
                assignments.sparkSession,
                lambda name: writers[name].parquet(f"{path}/{name}"),
                writers,
            )
        return path

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex | None:
        """Load the latest published index from a folder, or return None if there is none."""
        path = folders.current_version(spark, folder)
        if path is None:
            return None
        # Safe to collect to the driver: even a billion issues produce only about 30,000 cells.
        centroids = (
            spark.read.schema("cell int, centre array<double>")
            .parquet(f"{path}/centres")
            .toArrow()
            .sort_by("cell")
        )
        return cls(
            spark,
            path,
            centroids["cell"].to_numpy(),
            flatten_lists(centroids["centre"])[1].reshape(-1, EMBEDDING_SIZE),
        )

    def entries(self) -> DataFrame:
        """Return ``issue_id``, ``cell`` and ``squared_distance`` for every indexed issue."""
        return self._with_additions(
            self.spark.read.schema(_ENTRY_SCHEMA).parquet(f"{self.path}/entries")
        )

    def vectors(self, cells: Sequence[int]) -> DataFrame:
        """Return ``issue_id``, unit ``vector`` and ``cell`` for the issues in the given cells."""
        reader = self.spark.read.schema(_VECTOR_SCHEMA).option(
            "basePath", f"{self.path}/vectors"
        )
        base_df = reader.parquet(
            *(f"{self.path}/vectors/cell={cell}" for cell in cells)
        )
        return self._with_additions(base_df).filter(col("cell").isin(list(cells)))

    def add(self, batch_name: str, assignments: DataFrame) -> bool:
        """Atomically add issues to existing cells. Return False if a batch with this name was already added."""
        sorted_df = assignments.hint("rebalance", "cell").sortWithinPartitions("cell")
        return folders.write_once(
            self.spark,
            f"{self.path}/added/issues_{batch_name}",
            sorted_df.write.parquet,
        )

    def _with_additions(self, base_df: DataFrame) -> DataFrame:
        added_paths = list(
            folders.glob_paths(self.spark, f"{self.path}/added/issues_*")
        )
        return (
            base_df.union(self.spark.read.schema(base_df.schema).parquet(*added_paths))
            if added_paths
            else base_df
        )
