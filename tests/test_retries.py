"""Results are unaffected by task retries or the loss of executor storage."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from issuemill.jobs.rewards import settle_rewards
from issuemill.operators import sampling
from issuemill.plans import enrollments, enrollments_sql, rewards_sql
from issuemill.sources.store import Store
from issuemill.sources.tables import Tables
from tests.comparison import assert_same_rows, run_sql


class FlakyTables(Tables):
    """Tables whose read tasks fail on their first attempt, after emitting all their rows."""

    def read(self, table):
        def fail_once(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("failure made up for the test")

        df = super().read(table)
        return df.mapInArrow(fail_once, df.schema)


@pytest.fixture
def flaky(spark, awkward_dir):
    return FlakyTables(spark, awkward_dir)


def test_task_retries_do_not_duplicate_rewards(spark, flaky, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path), flaky)
    settled_df = settle_rewards(store, flaky.read("app_requests")).rows
    assert_same_rows(settled_df, run_sql(awkward_dir, rewards_sql.SETTLE_REWARDS))
    assert_same_rows(
        store.read("reward_events"), run_sql(awkward_dir, rewards_sql.REWARD_EVENTS)
    )
    ledger_df = store.read("points_log")
    assert ledger_df.count() == ledger_df.select("id").distinct().count()


def test_shuffle_positions_are_deterministic_across_task_retries(flaky, store):
    retried_df, baseline_df = (
        sampling.with_shuffle_positions(tables.read("labeled_issues"), "row_no")
        for tables in (flaky, store)
    )
    assert_same_rows(retried_df, baseline_df)


def test_query_leaves_no_persisted_rdds(spark, awkward_dir, tiny_slices):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    lifecycle_df = enrollments.enrollment_lifecycle(spark, awkward_dir)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    assert_same_rows(
        lifecycle_df, run_sql(awkward_dir, enrollments_sql.ENROLLMENT_LIFECYCLE)
    )
