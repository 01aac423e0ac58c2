"""ZIP utilization matched to ZIP boundary geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zip_utilization_geo(zip_util: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Inner equi-join on ``zip5``; a ZIP in two features gives two rows.

    Geometry texts can be large whatever their number, so no side is forced:
    the planner broadcasts one only below its threshold in bytes.
    """
    shapes = boundaries.select("zip5", "feature_id", "geometry_type", "geometry")
    return zip_util.join(shapes, "zip5", "inner").select(
        "zip5", "feature_id", "daily_util_pct", "total_worked", "total_jobs", "geometry_type", "geometry",
    )


#: Figures that the map layer adds to a Feature's properties.
LAYER_FIGURES = ("daily_util_pct", "total_worked", "total_jobs")


def zip_map_layer(zip_util: DataFrame, features: DataFrame) -> DataFrame:
    """Every Feature with its ZIP's utilization: ``feature_id, zip5``, the
    figures, and ``feature``, the Feature as GeoJSON text.

    ``features`` has one column ``feature``, a map of each member's name to its
    JSON value. The figures join its properties, in place of any of their names;
    all other values stay as they are. A Feature whose ZIP has no utilization
    gets null figures, and so does one without a ZIP.
    """
    own = F.map_filter(
        F.expr("coalesce(try_variant_get(feature['properties'], '$', 'map<string,variant>'), map())"),
        lambda name, _: ~name.isin(*LAYER_FIGURES),
    )
    shapes = features.select(
        F.expr("try_variant_get(feature['id'], '$', 'bigint')").alias("feature_id"),
        F.expr("try_variant_get(feature['properties'], '$.ZCTA5CE10', 'string')").alias("zip5"),
        F.map_filter("feature", lambda name, _: name != "properties").alias("members"),
        own.alias("own"),
    )
    figures = F.create_map(*(x for c in LAYER_FIGURES for x in (F.lit(c), F.coalesce(F.col(c).cast("variant"), F.parse_json(F.lit("null"))))))
    properties = F.to_variant_object(F.map_concat("own", figures))
    return shapes.join(zip_util, "zip5", "left").select(
        "feature_id",
        "zip5",
        *LAYER_FIGURES,
        F.to_json(F.map_concat("members", F.create_map(F.lit("properties"), properties))).alias("feature"),
    )
