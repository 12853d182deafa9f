"""Column names, keys and declared schemas of the tables that the jobs read and write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Features are computed per file, but counts are aggregated across files with the same `name`.
RECORDING_KEY = ("source_file",)
ROW_KEY = ("source_file", "row_seq")
TRACK_KEY = ("source_file", "object_id")
OBJECT_KEY = ("name", "object_id")
RUN_MODEL_KEY = ("run_id", "model_version")

MEASUREMENTS = ("centroids_x", "centroids_y", "aspect_ratio", "area", "scores")

# Model input columns. The order must match the feature indices in saved forests.
FEATURES = (
    "centroids_x",
    "centroids_y",
    "aspect_ratio",
    "area",
    "frames",
    "scores",
    "velocity",
    "mean_velocity_fps",
    "std_area",
    "adj_std_area",
    "dist_between_apps",
    "adjusted_frames",
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of other schemas, followed by the given columns."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The nine columns of a tracker CSV file, by position.
TRACKER_LINE_SCHEMA = build_schema(
    object_id=BIGINT,
    centroids_x=DOUBLE,
    centroids_y=DOUBLE,
    aspect_ratio=DOUBLE,
    area=DOUBLE,
    frames=BIGINT,
    scores=DOUBLE,
    counted=STRING,
    ground_truth=STRING,
)
DETECTIONS_SCHEMA = build_schema(
    build_schema(source_file=STRING, row_seq=BIGINT), TRACKER_LINE_SCHEMA
)
FEATURE_KEYS_SCHEMA = build_schema(
    source_file=STRING,
    row_seq=BIGINT,
    name=STRING,
    object_id=BIGINT,
    ground_truth=BOOLEAN,
)
MODEL_INPUT_SCHEMA = build_schema(**dict.fromkeys(FEATURES, DOUBLE))
FEATURE_ROWS_SCHEMA = build_schema(FEATURE_KEYS_SCHEMA, MODEL_INPUT_SCHEMA)
FOLDER_LISTING_SCHEMA = build_schema(
    file_name=STRING, folder=STRING, arrived_at=TIMESTAMP, size_bytes=BIGINT
)
CSV_UPLOADS_SCHEMA = build_schema(
    upload_id=BIGINT, file_name=STRING, modified_at=TIMESTAMP, content=STRING
)
MODEL_VERSIONS_SCHEMA = build_schema(
    model_version=BIGINT, model_alias=STRING, created_at=TIMESTAMP
)
TREE_NODES_SCHEMA = build_schema(
    tree_no=BIGINT,
    node_no=BIGINT,
    feature_no=INT,
    threshold=DOUBLE,
    left_no=BIGINT,
    right_no=BIGINT,
    p_true=DOUBLE,
)
FOREST_NODES_SCHEMA = build_schema(
    build_schema(model_version=BIGINT), TREE_NODES_SCHEMA
)
TRACKING_RUNS_SCHEMA = build_schema(
    run_id=BIGINT,
    run_kind=STRING,
    started_at=TIMESTAMP,
    run_status=STRING,
    production_version=BIGINT,
    challenger_version=BIGINT,
)
RUN_PREDICTIONS_SCHEMA = build_schema(
    run_id=BIGINT,
    model_version=BIGINT,
    name=STRING,
    object_id=BIGINT,
    y=BOOLEAN,
    y_pred=BOOLEAN,
)

INPUT_TABLE_SCHEMAS = {
    "history_detections": DETECTIONS_SCHEMA,
    "pending_detections": DETECTIONS_SCHEMA,
    "folder_listing": FOLDER_LISTING_SCHEMA,
    "csv_uploads": CSV_UPLOADS_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "forest_nodes": FOREST_NODES_SCHEMA,
    "tracking_runs": TRACKING_RUNS_SCHEMA,
    "run_predictions": RUN_PREDICTIONS_SCHEMA,
}

# Lossless (actual, expected) casts, for writers that use a different type than the declared one.
_ALLOWED_CASTS = {(INT, BIGINT), (FloatType(), DOUBLE), (TimestampType(), TIMESTAMP)}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(df: DataFrame, schema: StructType, input_name: str) -> None:
    """Validate `df` against `schema`; raise `SchemaError` listing missing or mistyped columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif (
            actual not in (expected, NullType())
            and (actual, expected) not in _ALLOWED_CASTS
        ):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType, input_name: str) -> DataFrame:
    """Validate `df` against `schema`, then select and cast the schema's columns in order."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    require_columns(df, schema, input_name)
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
