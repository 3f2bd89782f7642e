"""The shop's source tables, each stored as one Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

EVENTS_SCHEMA = (
    "row_key STRING, u_id STRING, p_id STRING, c_id STRING, loaded_at TIMESTAMP_NTZ"
)
RECORDED_LINES_SCHEMA = (
    "line_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ, line STRING"
)
RECO_REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, user_id BIGINT, n_wanted INT, "
    "current_items ARRAY<STRING>"
)
SIMILAR_REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, product STRING"
)
REBUILD_REQUESTS_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, max_sims INT, pair_support DOUBLE"
)

SCHEMAS = {
    "product_views": EVENTS_SCHEMA,
    "cart_adds": EVENTS_SCHEMA,
    "event_log": RECORDED_LINES_SCHEMA,
    "view_load_lines": RECORDED_LINES_SCHEMA,
    "reco_requests": RECO_REQUESTS_SCHEMA,
    "similar_requests": SIMILAR_REQUESTS_SCHEMA,
    "rebuild_requests": REBUILD_REQUESTS_SCHEMA,
    "user_vectors": "user_id BIGINT, features ARRAY<FLOAT>",
    "product_vectors": "product STRING, features ARRAY<FLOAT>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
