"""Batch and streaming readers for the shop's Parquet tables, using explicit schemas.

``seq`` is a row's arrival sequence number within its table; it is unique and never null. ``ts`` is
event time. In the typed event tables, every column except ``seq`` is nullable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstream.sinks.files import Files

SCHEMAS = {
    "behavior_events": (
        "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts TIMESTAMP"
    ),
    "access_log": (
        "seq BIGINT, ip STRING, user_id STRING, http_method STRING, url STRING, ts TIMESTAMP"
    ),
    "ad_clicks": (
        "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts TIMESTAMP"
    ),
    "marketing_events": "seq BIGINT, user_id BIGINT, behavior STRING, channel STRING, ts TIMESTAMP",
    "logins": "seq BIGINT, user_id BIGINT, ip STRING, login_state STRING, ts TIMESTAMP",
    "order_events": "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, ts TIMESTAMP",
    "receipts": "seq BIGINT, tx_id STRING, pay_channel STRING, ts TIMESTAMP",
    "feed_lines": "seq BIGINT, feed STRING, line STRING",
    "behavior_topic": "msg_offset BIGINT, partition_id BIGINT, payload BINARY, broker_ts TIMESTAMP",
    "fraud_labels": "user_id BIGINT, is_fraud BOOLEAN",
}

# Maps each log feed to its event table.
FEED_TO_TABLE = {
    "behavior": "behavior_events",
    "access": "access_log",
    "ad": "ad_clicks",
    "login": "logins",
    "order": "order_events",
    "receipt": "receipts",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return read_files(spark, get_table_path(data_dir, table_name), SCHEMAS[table_name])


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with ``schema``, dropping extra columns added by partition discovery."""
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory, a glob or a single file, reading each file once."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Files(spark, path).is_file(path):
        # Spark streams only directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default Spark skips a file that is a week older than the newest one it has seen.
    return (
        reader.option("maxFileAge", "36500d")
        .load(path)
        .select(StructType.fromDDL(schema).names)
    )
