"""Tests for which data is recomputed after executor loss."""

from __future__ import annotations

from pyspark import RDD

from shelfcast.session import cached
from shelfcast.sources.scratch import checkpoint


def test_executor_loss_recomputes_cached_and_shuffled_data_but_not_checkpoints(
    spark, lose_executors_after
):
    rows_computed = spark.sparkContext.accumulator(0)
    rdd = (
        spark.sparkContext.range(10, numSlices=2)
        .map(lambda n: rows_computed.add(1) or (n,))
        .repartition(2)
    )
    checkpointed_df = checkpoint(rdd.toDF("n long"))
    lose_executors_after(RDD, "collect")
    with cached(rdd):
        assert (
            sorted(rdd.collect()) == [(n,) for n in range(10)]
            and rows_computed.value == 10
        )
        assert checkpointed_df.count() == 10 and rows_computed.value == 10
        assert (
            sorted(rdd.collect()) == sorted(checkpointed_df.collect())
            and rows_computed.value == 20
        )
