"""Conform loosely typed data to a target schema without dropping rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from tonearm.functions.casts import safe_cast
from tonearm.functions.names import column

FAILED_VALUES = "failed_values"
RESCUED_COLUMNS = "rescued_columns"
RESCUED_DATA = "rescued_data"


def conform_to_schema(
    df: DataFrame, target_schema: StructType, allow_truncation: bool = True
) -> DataFrame:
    """Cast ``df`` to ``target_schema`` and add a per-row count of failed casts."""
    converted_cols = _convert_columns(df, target_schema, allow_truncation)
    failure_flags = [
        failed.cast("int")
        for failed in _flag_failed_conversions(df, converted_cols).values()
    ]
    return df.select(
        *_alias_columns(converted_cols),
        sum(failure_flags, F.lit(0)).alias(FAILED_VALUES),
    )


def rescue(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast ``df`` to ``target_schema``, preserving nonconforming values as rescued data.

    ``rescued_data`` is a JSON object of the values that failed to cast and the non-null values of
    unexpected columns; ``rescued_columns`` lists its keys. Both are null if the row conforms.
    """
    converted_cols = _convert_columns(df, target_schema, truncate=False)
    unexpected_flags = {
        name: column(name).isNotNull()
        for name in df.columns
        if name not in converted_cols
    }
    rescue_flags = sorted(
        (_flag_failed_conversions(df, converted_cols) | unexpected_flags).items(),
        key=lambda item: item[0],
    )
    rescued_names = F.concat_ws(
        ",", *(F.when(flag, name) for name, flag in rescue_flags)
    )
    rescued_values = F.struct(
        *(F.when(flag, column(name)).alias(name) for name, flag in rescue_flags)
    )
    conformed_df = df.select(
        *_alias_columns(converted_cols),
        F.nullif(rescued_names, F.lit("")).alias(RESCUED_COLUMNS),
        rescued_values.alias(RESCUED_DATA),
    )
    rescued_json = F.to_json(RESCUED_DATA, {"ignoreNullFields": "true"})
    return conformed_df.withColumn(
        RESCUED_DATA, F.when(F.col(RESCUED_COLUMNS).isNotNull(), rescued_json)
    )


def _convert_columns(
    df: DataFrame, target_schema: StructType, truncate: bool
) -> dict[str, Column]:
    source_cols = {
        field.name: (column(field.name), field.dataType) for field in df.schema
    }
    null_default = (F.lit(None), NullType())
    return {
        field.name: safe_cast(
            *source_cols.get(field.name, null_default), field.dataType, truncate
        )
        for field in target_schema
    }


def _flag_failed_conversions(
    df: DataFrame, converted_cols: dict[str, Column]
) -> dict[str, Column]:
    """Map each expected column in ``df`` to a flag that is true where its cast failed."""
    return {
        name: column(name).isNotNull() & converted_cols[name].isNull()
        for name in df.columns
        if name in converted_cols
    }


def _alias_columns(cols_by_name: dict[str, Column]) -> list[Column]:
    return [col.alias(name) for name, col in cols_by_name.items()]
