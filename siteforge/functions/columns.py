"""Column helpers shared by the operators: missing values, type checks and long (unpivoted) form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(dtype_of(df, name), FLOATING)


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(dtype_of(df, name), T.NumericType)


def clean_double(name: str) -> Column:
    """The column as a double with NaN turned into null."""
    c = F.col(name).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating column."""
    c = F.col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by null in the given (default: all floating) columns, keeping column order."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING)}
    return df.select(
        [
            (F.when(F.isnan(F.col(c)), F.lit(None).cast(dtype_of(df, c))).otherwise(F.col(c)).alias(c) if c in targets else F.col(c))
            for c in df.columns
        ]
    )


def require_columns(df: DataFrame, names, what: str = "column") -> None:
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise ValueError(f"missing {what}(s): {absent}; table has {df.columns}")


def to_long(df: DataFrame, keys, features, feature_col: str = "feature", value_col: str = "value", drop_missing: bool = True) -> DataFrame:
    """Unpivot feature columns into (keys..., feature, position, value) with values as doubles, NaN as null."""
    wide = df.select(list(keys) + [clean_double(c).alias(c) for c in features])
    long = wide.unpivot(list(keys), list(features), feature_col, value_col)
    positions = F.create_map(*[x for i, c in enumerate(features) for x in (F.lit(c), F.lit(i))])
    long = long.withColumn("position", positions[F.col(feature_col)])
    if drop_missing:
        long = long.filter(F.col(value_col).isNotNull())
    return long
