"""Vectorised Python functions as column expressions, over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


def text_bytes(name: str = "text") -> Column:
    """The column's UTF-8 bytes; a null text is an empty one."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def per_row(fn: Callable, schema: str, *inputs: Column) -> Column:
    """A column of ``fn(*values)`` for each row; with several fields in ``schema``, ``fn`` returns a tuple of them."""
    kind = to_arrow_type(DataType.fromDDL(schema))

    def batch(*arrays: pa.Array) -> pa.Array:
        rows = [fn(*values) for values in zip(*(a.to_pylist() for a in arrays))]
        if not pa.types.is_struct(kind):
            return pa.array(rows, kind)
        columns = zip(*rows) if rows else ([] for _ in kind)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))

    return F.arrow_udf(batch, DataType.fromDDL(schema))(*inputs)


def partial_rows(df: DataFrame, fn: Callable[[Iterable], Iterable[dict]], schema: str) -> DataFrame:
    """``fn`` reads a partition's rows as tuples of Python values and yields dictionaries of column lists."""
    kind = to_arrow_type(StructType.fromDDL(schema))

    def run(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for columns in fn(rows):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in kind], schema=pa.schema(list(kind)))

    return df.mapInArrow(run, schema)
