"""Conform exports with schema drift to a declared schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from firmpanel.functions.parsing import parse_code, parse_decimal, parse_iso_date
from firmpanel.schemas import (
    CORE_FIRM_MONTH,
    DATE,
    DOUBLE,
    INT,
    STRING,
    require_columns,
)

_TEXT_PARSERS = {DATE: parse_iso_date, DOUBLE: parse_decimal, INT: parse_code}


def select_core_columns(
    table: DataFrame, schema: StructType = CORE_FIRM_MONTH
) -> DataFrame:
    """Select the columns of ``schema`` in schema order, raising if any are missing."""
    require_columns(table, schema.names)
    return table.select(*schema.names)


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` to ``target_type``, returning null if the cast is ambiguous or lossy."""
    if source_type == STRING and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](value)
    converted = value.try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(converted == value, converted)
    return converted


def cast_to_schema(table: DataFrame, schema: StructType = CORE_FIRM_MONTH) -> DataFrame:
    """Cast the columns of ``schema`` to their declared types, leaving other columns unchanged.

    A value that cannot be cast fails the job with an error naming the column and the value. It is
    never silently set to null, even when ANSI mode is disabled.
    """
    casts = {}
    for actual, expected in zip(select_core_columns(table, schema).schema, schema):
        if actual.dataType != expected.dataType:
            value = F.col(expected.name)
            message = f"cannot convert {expected.name} '%s' to {expected.dataType.simpleString()}"
            error = F.raise_error(F.format_string(message, value.cast("string")))
            casts[expected.name] = F.coalesce(
                safe_cast(value, actual.dataType, expected.dataType),
                F.when(value.isNotNull(), error),
            )
    return table.withColumns(casts)


def conform(table: DataFrame, schema: StructType = CORE_FIRM_MONTH) -> DataFrame:
    """Select and cast columns so that the result matches ``schema`` exactly."""
    return cast_to_schema(select_core_columns(table, schema), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches with :func:`union_by_name`, prepending each row's source as ``batch``."""
    return union_by_name(
        df.select(F.lit(name).alias("batch"), "*") for name, df in batches.items()
    )
