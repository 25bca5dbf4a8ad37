"""Read and write GeoJSON, as feature collections or newline-delimited features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairstop.functions.geometry import signed_area_sql
from fairstop.functions.values import evaluate_once
from fairstop.sources.files import check_replaceable, escape_glob
from fairstop.sources.records import ParsedRecords

# The properties read from the published boundary files.
BOROUGH_PROPERTIES = {"feature_id": "bigint", "boroname": "string"}
NTA_PROPERTIES = {"nta_code": "string", "nta_name": "string"}
TRACT_PROPERTIES = {"tract_id": "string"}

_FEATURE_SCHEMA = "properties string, geometry string"
_JSON_OBJECT_PATTERN = r"(?s)^[\s\x1e]*\{.*\}\s*$"


def read_features(
    spark: SparkSession,
    path: str,
    properties: Mapping[str, str],
    key: str | None = None,
) -> ParsedRecords:
    """Read one row per feature: its `properties` (name to type), then `attributes` and `geometry` as JSON strings.

    The format is detected per file from all of its lines, so a directory may mix formats. Files with one feature or
    collection per line are split across tasks, which suits large layers. A multiline document is parsed by a single
    task, falling back to line-by-line parsing if it is malformed. Lines that are not features, and features missing
    the `key` property, are reported as unreadable; all other records are kept.
    """
    lines = (
        spark.read.text(path)
        .selectExpr("_metadata.file_path AS file", "value AS text")
        .filter(r"text RLIKE r'\S'")
    )
    # Within a single JSON value, a line that ends with a brace is never followed by one that starts with a brace.
    line_counts = lines.groupBy("file").agg(
        F.count("*").alias("lines"),
        F.count_if(F.rlike("text", F.lit(_JSON_OBJECT_PATTERN))).alias("whole"),
    )
    multiline_files = (
        line_counts.filter("whole < lines AND whole <= lines - whole + 1")
        .agg(F.collect_list("file"))
        .first()[0]
    )
    parsed = _parse_features(lines.filter(~F.col("file").isin(multiline_files)))
    if multiline_files:
        raw_docs = spark.read.text(
            [escape_glob(unquote(file)) for file in multiline_files], wholetext=True
        )
        parsed_docs = _parse_features(
            raw_docs.selectExpr("_metadata.file_path AS file", "value AS text")
        )
        fallback_lines = parsed_docs.filter("features IS NULL").selectExpr(
            "file", r"explode(split(text, r'[\r\n]+')) AS text"
        )
        parsed = parsed.union(parsed_docs.filter("features IS NOT NULL")).union(
            _parse_features(fallback_lines.filter(r"text RLIKE r'\S'"))
        )
    features = parsed.selectExpr(
        "file",
        "if(features IS NULL, text, NULL) AS broken",
        "inline(coalesce(features, array(NULL)))",
    )
    properties_schema = ", ".join(f"`{name}` string" for name in properties)
    with_properties = evaluate_once(
        features, "given", F.from_json("properties", properties_schema)
    )
    cast_exprs = {
        name: f"try_cast(given.`{name}` AS {data_type})"
        for name, data_type in properties.items()
    }
    error_expr = f"""CASE WHEN broken IS NOT NULL OR {cast_exprs[key] if key else 'true'} IS NULL THEN named_struct(
        'file', file,
        'reason', if(broken IS NULL, 'no_key', 'not_a_feature'),
        'record', coalesce(broken, properties)) END AS _problem"""
    columns = (f"{expr} AS `{name}`" for name, expr in cast_exprs.items())
    return ParsedRecords.split(
        with_properties.selectExpr(
            *columns, "properties AS attributes", "geometry", error_expr
        ),
        path,
    )


def write_features(df: DataFrame, path: str, properties: Sequence[str]) -> None:
    """Overwrite `path` with newline-delimited features, using `point` as the geometry if present, else `shape`."""
    if "point" in df.columns:
        geometry = (
            "named_struct('type', 'Point', 'coordinates', array(point.lon, point.lat))"
        )
    else:
        # RFC 7946 requires counterclockwise exterior rings and clockwise holes.
        orient_ring = f"(ring, place) -> if(({signed_area_sql('ring')} > 0) = (place = 0), reverse(ring), ring)"
        polygons = f"transform(shape, piece -> transform(piece, {orient_ring}))"
        geometry = f"named_struct('type', 'MultiPolygon', 'coordinates', {polygons})"
    features = df.select(
        F.lit("Feature").alias("type"),
        F.struct(*properties).alias("properties"),
        F.expr(geometry).alias("geometry"),
    )
    check_replaceable(df.sparkSession, path)
    features.write.json(path, mode="overwrite", ignoreNullFields=False)


def _parse_features(df: DataFrame) -> DataFrame:
    """Parse `text` into `features`, null unless it is a single feature or collection (trailing comma allowed)."""
    # Spark's parser ignores trailing content, so wrap the text in an envelope to verify that all of it was consumed.
    envelope = F.concat(
        F.lit('{"value":'),
        F.btrim("text", F.lit("\ufeff\x1e, \t\r\n")),
        F.lit(',"closed":true}'),
    )
    schema = f"value struct<type string, {_FEATURE_SCHEMA}, features array<struct<{_FEATURE_SCHEMA}>>>, closed boolean"
    features_expr = """CASE WHEN json.closed IS NULL THEN NULL
                       WHEN json.value.features IS NOT NULL THEN json.value.features
                       WHEN json.value.type = 'Feature' OR json.value.geometry IS NOT NULL
                       THEN array(struct(json.value.properties, json.value.geometry)) END AS features"""
    return evaluate_once(df, "json", F.from_json(envelope, schema)).selectExpr(
        "file", "text", features_expr
    )
