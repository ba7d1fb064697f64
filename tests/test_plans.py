"""Physical plan checks: pruned scans, pushed filters, no Python in the hot path."""

from __future__ import annotations

from stormtally.plans import batch, streams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_view_scans_one_incident_column_and_pushes_station(spark, sf0001):
    plan = _plan(batch.yearly_view(spark, sf0001))
    assert "ReadSchema: struct<date:string>" in plan
    assert "EqualTo(station,990417)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_incidents_are_counted_per_day_before_the_join(spark, sf0001):
    plan = _plan(batch.yearly_view(spark, sf0001))
    assert plan.index("partial_count") > 0


def test_stream_queries_stay_in_the_jvm(spark, sf0001):
    for df in (streams.stream_counts_consistent(spark, sf0001), streams.enrich_asof_arrival(spark, sf0001)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_spread_only_repartitions_under_split_scans(spark, scratch_dir):
    import os
    from stormtally.sources.tables import spread
    many, one = os.path.join(scratch_dir, "many"), os.path.join(scratch_dir, "one")
    cores = spark.sparkContext.defaultParallelism
    spark.range(10_000).repartition(cores * 2).write.parquet(many)
    spark.range(10_000).coalesce(1).write.parquet(one)
    split = spark.read.parquet(many)
    assert split.rdd.getNumPartitions() >= cores
    assert "RoundRobinPartitioning" not in _plan(spread(split))
    assert "RoundRobinPartitioning" in _plan(spread(spark.read.parquet(one)))
