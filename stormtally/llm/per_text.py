"""Columns that a function of one text adds to a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns(docs: DataFrame, schema: str, function: Callable[[str], tuple],
                 columns: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns of ``schema``, filled by ``function`` from each text (null: empty).

    ``columns`` are the columns of ``docs`` to return (all by default); one named
    like an added column gives way to it.
    """
    added = StructType.fromDDL(schema)
    carried = [c for c in (columns or docs.columns) if c.lower() not in {n.lower() for n in added.names}]
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried], F.lit(0).alias("_")).alias("doc"), "text")
    types = [field.type for field in to_arrow_schema(added)]

    def mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = zip(*[function(t.as_py() or "") for t in batch.column(1)])
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, made, types)], names=["doc", *added.names])

    kind = given.schema["doc"].dataType.simpleString()
    return given.mapInArrow(mapped, f"doc {kind}, {schema}").select(
        *[F.col(f"doc.`{c}`") for c in carried], *[F.col(f"`{n}`") for n in added.names])
