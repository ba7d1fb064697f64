"""The batch stages as catalog tables."""

from __future__ import annotations

from conftest import normalize_rows
from stormtally.plans import batch, stages


def test_stages_are_stored_replaced_and_audited(spark, sf0001):
    spark.sql("CREATE DATABASE stage_test")
    try:
        for _ in range(2):  # the second run replaces the contents of the first
            stages.store_batch_stages(spark, sf0001, "stage_test")
            assert normalize_rows(stages.audit_stored_stages(spark, "stage_test").collect()) == \
                normalize_rows(stages.audit_batch_stages(spark, sf0001).collect())
        assert {t.name for t in spark.catalog.listTables("stage_test")} == set(stages.STAGES)
        assert "orc" in spark.sql("DESCRIBE EXTENDED stage_test.weather").where("col_name = 'Provider'").first().data_type
        for name, query in (("incidents", batch.load_typed_incidents), ("weather", batch.classify_observations),
                            ("weather_by_year", batch.exposure_by_year), ("incidents_by_year", batch.yearly_view)):
            assert normalize_rows(spark.table(f"stage_test.{name}").collect()) == normalize_rows(query(spark, sf0001).collect()), name
        assert spark.table("stage_test.incidents_weather").count() == batch.joined_row_count(spark, sf0001).first()[0]
    finally:
        spark.sql("DROP DATABASE stage_test CASCADE")
