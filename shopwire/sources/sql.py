"""Typed rows from SQL: run a query and bind its text columns to business types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructType, TimestampType

from ..functions.text import strict_bigint
from ..operators.dimensions import typed_decimal, typed_timestamp_utc


def query_rows(spark: SparkSession, query: str, schema: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` and return its columns named in ``schema``, converted exactly.

    ``frames`` are DataFrames the query refers to as ``{name}``.  Columns are
    bound by name.  Text converts only when it is exactly a value of the
    type: plain integers for BIGINT, plain decimals that fit for DECIMAL,
    ``yyyy-MM-dd HH:mm:ss`` read in UTC for TIMESTAMP.  Anything else
    becomes NULL; errors in the query itself are raised, not hidden.
    """
    df = spark.sql(query, **frames)
    target = StructType.fromDDL(schema)
    cols = []
    for f in target.fields:
        c = F.col(f.name).cast("string")
        if isinstance(f.dataType, LongType):
            cols.append(strict_bigint(c).alias(f.name))
        elif isinstance(f.dataType, DecimalType):
            cols.append(typed_decimal(c, f.dataType.precision, f.dataType.scale).alias(f.name))
        elif isinstance(f.dataType, TimestampType):
            cols.append(typed_timestamp_utc(c).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)
