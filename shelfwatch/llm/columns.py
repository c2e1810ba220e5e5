"""Column helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def count_bounds_below(value: Column, bounds: Sequence, data_type: DataType) -> Column:
    """Count the ascending ``bounds`` less than ``value`` by binary search. Returns 0 for null."""
    bounds_array = F.lit(list(bounds)).cast(ArrayType(data_type))
    strides = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def search_step(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), search_step)
