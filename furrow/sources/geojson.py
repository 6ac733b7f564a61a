"""Read and write line-delimited GeoJSON, which is splittable and supported by GIS tools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from furrow.functions.geometry import map_vertices
from furrow.sources import files


def to_geojson_geometry(shape_col: str) -> Column:
    """Serialise a shape column to a GeoJSON MultiPolygon string. Null shapes stay null."""
    geometry = struct(
        lit("MultiPolygon").alias("type"),
        map_vertices(shape_col, "array(v.x, v.y)").alias("coordinates"),
    )
    return when(isnotnull(shape_col), to_json(geometry))


def write_features(df: DataFrame, path: str, properties: Sequence[str]) -> None:
    """Write one GeoJSON feature per row, overwriting any previous output.

    ``df`` must have the property columns and a ``geometry`` column from :func:`to_geojson_geometry`.
    This lets each shape be serialised once, before it is joined to the many rows that share it.
    """
    feature = concat(
        lit('{"type":"Feature","properties":'),
        to_json(struct(*properties), {"ignoreNullFields": "false"}),
        lit(',"geometry":'),
        coalesce("geometry", lit("null")),
        lit("}"),
    )
    df.select(feature).write.mode("overwrite").text(
        files.validate_overwrite_path(df.sparkSession, path)
    )


def read_features(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Read Polygon and MultiPolygon features into property columns and a ``shape`` column.

    Missing or unsupported geometries produce a null shape. Malformed lines fail the read, because
    silently dropping a county would assign its stations incorrectly.
    """
    schema = f"properties STRUCT<{properties_schema}>, geometry STRUCT<type: STRING, coordinates: STRING>"
    features = spark.read.json(path, schema=schema, mode="FAILFAST")
    polygons = features.selectExpr(
        "properties.*",
        """from_json(CASE geometry.type
                         WHEN 'MultiPolygon' THEN geometry.coordinates
                         WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']') END,
                     'ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>', map('mode', 'FAILFAST')) AS shape""",
    )
    return polygons.withColumn(
        "shape", map_vertices("shape", "struct(v[0] AS x, v[1] AS y)")
    )
