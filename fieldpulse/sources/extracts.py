"""Planning and outcome extracts, holidays and ZIP boundaries.

The planning and outcome extracts arrive as CSV files (or as Parquet copies
of them) whose timestamps are text in two layouts. The readers select
columns by header name, apply a declared schema and parse the text leniently:
text in neither layout becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.functions.columns import parse_text_timestamp, stripped
from fieldpulse.schemas import ACTUALS_RAW, HOLIDAY, PLANNING_RAW, ZIP_BOUNDARY


def _read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV (with header) or Parquet extract and keep the schema's columns.

    CSV columns are matched by header name, so extra columns and any column
    order are accepted; every CSV value is read as text and cast afterwards,
    so a malformed number becomes null instead of shifting the row.
    """
    if path.lower().endswith(".csv") or path.lower().endswith(".csv/"):
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("enforceSchema", False)
            .csv(path)
        )
        # Header names are matched without regard to case.
        by_lower = {c.lower(): c for c in raw.columns}
        cols = []
        for field in schema.fields:
            source = by_lower.get(field.name.lower())
            value = F.col(f"`{source}`") if source is not None else F.lit(None)
            if isinstance(field.dataType, T.StringType):
                cols.append(value.cast("string").alias(field.name))
            else:
                cols.append(stripped(value.cast("string")).try_cast(field.dataType).alias(field.name))
        return raw.select(*cols)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def parse_planning(raw: DataFrame) -> DataFrame:
    """Parse the release and due text of planning rows into timestamps."""
    return raw.select(
        "callid",
        "district",
        parse_text_timestamp("earlystart").alias("earlystart"),
        parse_text_timestamp("duedate").alias("duedate"),
        "duration",
        "job_type",
        "priority",
    )


def parse_actuals(raw: DataFrame) -> DataFrame:
    """Parse the actual start text of outcome rows into timestamps."""
    return raw.select(
        "callid",
        "district",
        "status",
        parse_text_timestamp("scheduledstart").alias("scheduledstart"),
        "actual_duration",
    )


def read_planning(spark: SparkSession, path: str) -> DataFrame:
    """Planned jobs: one row per extract row, repeated rows kept."""
    return parse_planning(_read_extract(spark, path, PLANNING_RAW))


def read_actuals(spark: SparkSession, path: str) -> DataFrame:
    """Job outcomes: one row per extract row, status text as written."""
    return parse_actuals(_read_extract(spark, path, ACTUALS_RAW))


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Holiday dates (Parquet with ``holiday_date``, ``holiday_name``, or a CSV)."""
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).csv(path)
        return raw.select(
            F.to_date(stripped("holiday_date")).alias("holiday_date"),
            F.col("holiday_name").cast("string"),
        )
    return spark.read.schema(HOLIDAY).parquet(path)


def zip_boundaries_from_features(features: DataFrame) -> DataFrame:
    """One row per boundary feature: ``feature_id, zip5, geometry_type, geometry``.

    ``zip5`` is the feature's five-digit ZCTA code as written; the geometry
    stays GeoJSON text, since matching is by ZIP and not spatial.
    """
    return features.select(
        "feature_id",
        F.col("properties.zcta5ce10").alias("zip5"),
        "geometry_type",
        "geometry",
    )


_GEOJSON = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([
            T.StructField("ZCTA5CE10", T.StringType()),
            T.StructField("GEOID10", T.StringType()),
            T.StructField("ALAND10", T.LongType()),
            T.StructField("AWATER10", T.LongType()),
        ])),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ]))),
])


def read_zip_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """ZIP boundaries from the boundary table (Parquet) or a GeoJSON file.

    A GeoJSON FeatureCollection is exploded into one row per feature, with
    ``feature_id`` numbering the features in file order within each file.
    """
    if path.lower().endswith((".json", ".geojson")):
        doc = spark.read.schema(_GEOJSON).option("multiLine", True).json(path)
        features = doc.select(F.posexplode("features").alias("pos", "f")).select(
            (F.col("pos") + 1).cast("long").alias("feature_id"),
            F.col("f.type").alias("feature_type"),
            F.struct(
                F.col("f.properties.ZCTA5CE10").alias("zcta5ce10"),
                F.col("f.properties.GEOID10").alias("geoid10"),
                F.col("f.properties.ALAND10").alias("aland10"),
                F.col("f.properties.AWATER10").alias("awater10"),
            ).alias("properties"),
            F.col("f.geometry.type").alias("geometry_type"),
            # The reader hands back the coordinate array as JSON text because
            # the schema declares a string; the geometry object is rebuilt as text.
            F.format_string(
                '{"type": "%s", "coordinates": %s}',
                F.col("f.geometry.type"), F.col("f.geometry.coordinates"),
            ).alias("geometry"),
        )
        return zip_boundaries_from_features(features)
    return zip_boundaries_from_features(spark.read.schema(ZIP_BOUNDARY).parquet(path))


_FEATURE = T.MapType(T.StringType(), T.VariantType())


def read_map_features(spark: SparkSession, path: str) -> DataFrame:
    """The Features of a GeoJSON file, one row each: ``feature`` maps the name
    of every member to its JSON value, so nothing of a Feature is lost.

    A FeatureCollection is one JSON document and is read by one task. Files
    ending in ``.geojsonl`` hold one Feature per line and are split at will.
    """
    if path.lower().endswith(".geojsonl"):
        return spark.read.text(path).select(F.from_json("value", _FEATURE).alias("feature"))
    collection = T.StructType([T.StructField("features", T.ArrayType(_FEATURE))])
    return spark.read.schema(collection).option("multiLine", True).json(path).select(F.explode("features").alias("feature"))
