"""Declared schemas and readers of the raw input tables.

Each reader selects the declared columns with their declared types, so the
Parquet scan prunes everything else, and turns NaN into NULL so that later
aggregates never see NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "localities": T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("zone", T.StringType()),
    ]),
    "map_elements": T.StructType([
        T.StructField("element_type", T.StringType()),
        T.StructField("element_id", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("visible", T.BooleanType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    ]),
    "rated_places": T.StructType([
        T.StructField("place_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("user_ratings_total", T.LongType()),
        T.StructField("business_status", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "site_rates": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("reckoner_rate", T.LongType()),
    ]),
    "zone_rates": T.StructType([
        T.StructField("zone", T.StringType()),
        T.StructField("reckoner_rate", T.LongType()),
    ]),
    "scenarios": T.StructType([
        T.StructField("scenario_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "site_pairs": T.StructType([
        T.StructField("pair_id", T.LongType()),
        T.StructField("site_a", T.LongType()),
        T.StructField("site_b", T.LongType()),
    ]),
    "name_queries": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
    ]),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def clean_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.when(F.isnan(f.name), None).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(source_dir, name))
    return clean_nan(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))


def wide_supply_schema(types=None) -> T.StructType:
    """Schema of the wide per-site supply export: site_id, then {type}_{measure} columns."""
    from .. import config as C
    types = C.BUSINESS_TYPES if types is None else types
    fields = [T.StructField("site_id", T.LongType())]
    for bt in types:
        fields += [T.StructField(f"{bt}_count", T.LongType()), T.StructField(f"{bt}_rating", T.DoubleType()),
                   T.StructField(f"{bt}_viability", T.DoubleType()),
                   T.StructField(f"{bt}_viability_norm", T.DoubleType())]
    return T.StructType(fields)


# Quotes are doubled inside quoted text, blanks stay, and null is nothing where empty text is "".
TEXT_FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n", "nullValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for empty text while a file is parsed; Unicode keeps this code point out of texts.
EMPTY = "\uFFFF"


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table as headed comma-separated text that ``read_csv`` gives back unchanged."""
    table.write.mode("overwrite").options(**TEXT_FORMAT, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed comma-separated table with a declared schema (no inference).

    Text may hold quotes, commas and line breaks. So each file is read by one
    task; large tables should be many files, as ``write_csv`` makes them.
    """
    options = {**TEXT_FORMAT, "multiLine": True, "mode": "FAILFAST", "emptyValue": EMPTY, "enforceSchema": False}
    table = spark.read.schema(schema).options(**options).csv(path)
    return table.select(*[F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                          if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])
