"""Control how often Spark evaluates an expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column so that it is evaluated once per row.

    Spark would otherwise inline the expression into every filter on the column, parsing each
    message several times. It never pushes a filter below the generator that produces its input.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode_outer(F.array(name)))
