"""Test that results stay correct when simulated executor loss repeatedly removes shuffle output and cached blocks."""

import random
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tallyhouse.cli import JOBS
from tests.support import assert_matches_sql, get_reference_sql

MAX_LOSSES = 40


def simulate_executor_loss(spark, rng: random.Random) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    java_context = spark.sparkContext._jsc
    map_output_tracker = spark_env.mapOutputTracker()
    block_manager = spark_env.blockManager()
    next_shuffle_id = java_context.sc().newShuffleId()
    for shuffle_id in range(next_shuffle_id - 20, next_shuffle_id):
        if (
            status := map_output_tracker.shuffleStatuses().get(shuffle_id)
        ).isDefined() and rng.random() < 0.5:
            if n_outputs := status.get().numAvailableMapOutputs():
                status.get().removeMapOutput(
                    rng.randrange(n_outputs), block_manager.shuffleServerId()
                )
    for rdd_id in list(java_context.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, False)


@pytest.mark.parametrize(
    "name",
    [
        "sort_store_lines",
        "pair_customer_order_lines",
        "active_user_revenue_share",
        "merge_user_versions",
    ],
)
def test_job_recovers_from_executor_loss(spark, odd_source, as_if_large, name):
    rng = random.Random(name)
    with ThreadPoolExecutor(1) as pool:
        comparison = pool.submit(
            lambda: assert_matches_sql(
                JOBS[name](spark, odd_source), get_reference_sql(name), odd_source
            )
        )
        for _ in range(MAX_LOSSES):
            if wait([comparison], timeout=0.15).done:
                break
            simulate_executor_loss(spark, rng)
        comparison.result()
