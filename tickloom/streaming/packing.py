"""JSON row serialization for keyed state. Converting to pandas would turn null doubles into NaN and round bigints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import StructType

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def serialize_row() -> Column:
    """Serialize all columns into a JSON string column named ``row``."""
    return to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("row")


def deserialize_rows(
    df: DataFrame, schema: StructType | str, *extra_columns: Column
) -> DataFrame:
    """Parse the ``row`` column produced by `serialize_row` into its original columns, followed by ``extra_columns``."""
    return df.withColumn(
        "row", from_json("row", schema, _LOSSLESS_JSON_OPTIONS)
    ).select("row.*", *extra_columns)
