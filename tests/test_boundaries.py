"""Values and paths at the edge of what the jobs accept."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stormtally.functions.cells import rate_text
from stormtally.functions.dates import strict_day
from stormtally.functions.text import hashed_id
from stormtally.sources.tables import read_if_present


def test_rates_are_exact_for_many_days(spark):
    rows = [(5000, 1000001, "0.00"), (5000, 1000000, "0.01"), (7, 3, "2.33"), (9_000_000_000_000_000_000, 1,
            "9000000000000000000.00"), (999_995, 1_000_000, "1.00"), (1, 0, " - "), (None, 4, " - ")]
    table = spark.createDataFrame(rows, "n bigint, d bigint, want string")
    assert table.where(~rate_text(F.col("n"), F.col("d")).eqNullSafe(F.col("want"))).collect() == []


def test_a_trailing_newline_is_no_date(spark):
    table = spark.createDataFrame([("2024-01-02T03:04:05.006",), ("2024-01-02T03:04:05.006\n",)], "date string")
    assert [r[0] is None for r in table.select(strict_day("date")).collect()] == [False, True]


def test_an_empty_id_counts_as_one(spark):
    table = spark.createDataFrame([("",), ("a",), ("b",), ("a",), (None,)], "id string")
    assert table.select(F.hll_sketch_estimate(F.hll_sketch_agg(hashed_id()))).first()[0] == 3


def test_tables_are_found_by_uri(spark, scratch_dir):
    assert read_if_present(spark, f"file://{scratch_dir}/none") is None
    spark.range(3).write.parquet(f"file://{scratch_dir}/some")
    assert read_if_present(spark, f"file://{scratch_dir}/some").count() == 3
    with pytest.raises(AnalysisException):
        read_if_present(spark, f"file://{scratch_dir}/some", "id bigint, id bigint").collect()
