"""Declared schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# One row per data line of a listing snapshot file, plus the file's name and arrival time.
LISTING_COLUMNS = (
    "id bigint, name string, host_id bigint, host_name string, neighbourhood_group string, neighbourhood string, "
    "latitude double, longitude double, room_type string, price bigint, minimum_nights bigint, "
    "number_of_reviews bigint, last_review string, reviews_per_month double, "
    "calculated_host_listings_count bigint, availability_365 bigint"
)
RAW_LISTINGS = LISTING_COLUMNS + ", file_name string, file_time timestamp_ntz"

SCHEMAS = {
    "raw_listings": RAW_LISTINGS,
    "file_ledger": "file_name string",
    "genres": "genre_id bigint, genre_name string",
    "authors": "author_id bigint, name string",
    "books": "book_id bigint, title string, published_date date, author_id bigint, genre_id bigint, price decimal(10,2)",
    "bookstore_customers": "customer_id bigint, first_name string, last_name string, email string, join_date date",
    "bookstore_sales": "sale_id bigint, book_id bigint, customer_id bigint, quantity bigint, sale_date date",
    "customer_edits": (
        "edit_id bigint, customer_id bigint, first_name string, last_name string, email string, "
        "changed_at timestamp_ntz, changed_by string"
    ),
    "transactions": (
        "transaction_id string, user_id string, product_id string, quantity bigint, price double, ts timestamp_ntz"
    ),
    "passengers": (
        "passenger_id bigint, survived bigint, pclass bigint, sex string, age double, fare double, "
        "cabin string, embarked string"
    ),
    "matrix_cells": "matrix_id bigint, row_idx bigint, col_idx bigint, value double",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` under its declared schema (columns matched by name)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read earlier output under a declared schema; a missing folder gives an empty frame (first run)."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], struct)
    return spark.read.schema(struct).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast columns to exactly the names, order and types of a DDL column list."""
    from pyspark.sql import functions as F

    fields = StructType.fromDDL(ddl).fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
