"""Delimited text lines to typed tables under a declared schema.

Lines are split on a literal delimiter with no quoting (a double quote is an
ordinary character) and every field is kept, empty ones as ''.  Extra fields
are ignored.  A line with too few fields, or with an integer field that is not
a plain integer of the declared width, fails the job: the check is part of
every output column, so it holds whichever columns a query keeps.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.text import field, split_keep_all, strict_int, strict_long

_PY_TYPES = {int: T.IntegerType(), str: T.StringType(), float: T.DoubleType(), bool: T.BooleanType()}


def schema_from_record(record: type, int_type: T.DataType = T.IntegerType()) -> T.StructType:
    """A StructType with a record class's fields, in declaration order."""
    hints = typing.get_type_hints(record)
    fields = []
    for f in dataclasses.fields(record):
        py = hints[f.name]
        spark_type = int_type if py is int else _PY_TYPES[py]
        fields.append(T.StructField(f.name, spark_type, True))
    return T.StructType(fields)


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.IntegerType):
        return strict_int(text)
    if isinstance(data_type, T.LongType):
        return strict_long(text)
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def parse_delimited(lines: DataFrame, delimiter: str, schema: T.StructType, value: str = "value") -> DataFrame:
    """One typed row per line; a malformed line raises an error when read."""
    parts = split_keep_all(F.col(value), delimiter)
    typed = [_typed(field(parts, i), f.dataType) for i, f in enumerate(schema.fields)]
    bad = F.size(parts) < len(schema.fields)
    for f, t in zip(schema.fields, typed):
        if not isinstance(f.dataType, T.StringType):
            bad = bad | t.isNull()
    message = F.concat(F.lit(f"malformed {delimiter!r}-separated line: "), F.col(value))
    columns = [F.when(bad, F.raise_error(message).cast(f.dataType)).otherwise(t).alias(f.name)
               for f, t in zip(schema.fields, typed)]
    return lines.select(*columns)
