"""Access struct fields by position, since Spark's name resolution is case-insensitive."""

from pyspark.sql import Column
from pyspark.sql.types import StructField, StructType


def field_values(value: Column, schema: StructType) -> list[Column]:
    """Return a column for each struct field, even when field names differ only in case."""
    if len({name.lower() for name in schema.names}) == len(schema):
        return [value[name] for name in schema.names]
    positional = StructType(
        [StructField(f"_{i}", f.dataType) for i, f in enumerate(schema)]
    )
    return [value.cast(positional)[name] for name in positional.names]
