"""Helpers for feeding streams one file at a time and injecting failures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from issuemill.sources.store import Store
from issuemill.sources.tables import Tables
from tests import awkward
from tests.builders import write_table

NUM_CHUNKS = 3


class LandingFolder:
    """A streaming source directory where input files arrive one at a time."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.tables = Tables(spark, str(folder))
        self.arrivals = 0

    def receive(self, table, rows):
        self.arrivals += 1
        path = self.folder / f"{table}.parquet" / f"{self.arrivals}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        write_table(path, table, rows)
        os.utime(path, (self.arrivals, self.arrivals))

    def receive_piece(self, table, chunk_index):
        """Write one chunk of an edge-case table. Only the webhook log is ordered, so other tables have many late rows."""
        rows = sorted(awkward.tables()[table], key=lambda row: row.get("seq", 0))
        self.receive(
            table,
            rows[
                chunk_index
                * len(rows)
                // NUM_CHUNKS : (chunk_index + 1)
                * len(rows)
                // NUM_CHUNKS
            ],
        )

    def stream(self, table):
        return self.tables.stream(table, files_per_batch=1)


@contextmanager
def dying_after_a_commit() -> Iterator[None]:
    """Inject and expect a stream failure after the next store commit, before Spark marks the batch complete."""
    original_commit = Store.commit

    def commit_then_fail(store, *args):
        original_commit(store, *args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        yield
