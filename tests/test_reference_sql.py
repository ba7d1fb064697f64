"""Every query with reference SQL returns exactly what DuckDB returns for it."""

from __future__ import annotations

import os

import pytest

from conftest import duck_run, normalize_rows, tables_root
from stormtally.plans import analysis, batch, feed, influence, published, quality, reference_sql, stages, streams

QUERIES = {}
for module in (batch, analysis, influence, published, quality, stages, streams, feed):
    for name in reference_sql.ALL:
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_query_matches_reference_sql(spark, name, folder):
    tables = os.path.join(tables_root(), folder)
    got = normalize_rows(QUERIES[name](spark, tables).collect())
    want = normalize_rows(duck_run(tables, reference_sql.ALL[name]))
    assert got == want
