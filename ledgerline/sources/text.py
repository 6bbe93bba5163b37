"""Delimited text sources and caller-held rows.

Three ways of reading text files, matching how the raw files are delivered:

* match files carry a header and their column types are inferred;
* the six retail files have no header and are bound to declared schemas by
  position;
* daily bar files carry a header that is skipped, bound by position to a
  declared schema, and the spaced ``Adj Close`` name is replaced.

No read sets a failing parse mode: a field that does not parse becomes NULL
(Spark's PERMISSIVE mode), so one bad field never stops a large load.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


# Keep spaces around values: names and streets carry meaningful stray spaces.
TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Reading: an empty field is NULL but a quoted empty field ("") is an empty
# string. Spark maps a field equal to ``nullValue`` to NULL; with the default
# "" that would swallow empty strings too, so the marker is a character that
# never occurs in the files, and only truly empty fields map to it.
READ_OPTIONS = {**TEXT_OPTIONS, "nullValue": "\u0000"}


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Declared schemas of the six retail files, in file column order.
RETAIL_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", LongType()), ("customer_fname", StringType()),
        ("customer_lname", StringType()), ("customer_email", StringType()),
        ("customer_password", StringType()), ("customer_street", StringType()),
        ("customer_city", StringType()), ("customer_state", StringType()),
        ("customer_zipcode", StringType())),
    "products": _schema(
        ("product_id", LongType()), ("product_category_id", LongType()),
        ("product_name", StringType()), ("product_description", StringType()),
        ("product_price", FloatType()), ("product_image", StringType())),
    "categories": _schema(
        ("category_id", LongType()), ("category_department_id", LongType()),
        ("category_name", StringType())),
    "retail_orders": _schema(
        ("order_id", LongType()), ("order_date", StringType()),
        ("order_customer_id", LongType()), ("order_status", StringType())),
    "departments": _schema(
        ("department_id", LongType()), ("department_name", StringType())),
    "order_items": _schema(
        ("order_item_id", LongType()), ("order_item_order_id", LongType()),
        ("order_item_product_id", LongType()), ("order_item_quantity", IntegerType()),
        ("order_item_subtotal", FloatType()), ("order_item_product_price", FloatType())),
}

# Daily bar files: header names in file order, and the declared types.
PRICE_FILE_SCHEMA = _schema(
    ("Symbol", StringType()), ("Date", DateType()), ("Open", DoubleType()),
    ("High", DoubleType()), ("Low", DoubleType()), ("Close", DoubleType()),
    ("Adj Close", DoubleType()), ("Volume", LongType()))

# Match file header names and the canonical column each one becomes.
MATCH_FILE_COLUMNS = {
    "Div": "division", "Season": "season", "Date": "match_date",
    "HomeTeam": "home_team", "AwayTeam": "away_team",
    "FTHG": "home_goals", "FTAG": "away_goals", "FTR": "result",
}
MATCH_TYPES = {"division": "string", "season": "int", "match_date": "date",
               "home_team": "string", "away_team": "string",
               "home_goals": "int", "away_goals": "int", "result": "string"}


def read_headerless(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headerless delimited files bound to ``schema`` by column position.

    An empty field is NULL and a quoted empty field an empty string; a field
    that does not parse as its declared type is NULL too.
    """
    return (spark.read
            .schema(schema)
            .options(**READ_OPTIONS)
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_retail_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """All six retail files, each by its declared schema.

    ``paths`` maps a table name of :data:`RETAIL_SCHEMAS` to its files.
    """
    return {name: read_headerless(spark, paths[name], schema)
            for name, schema in RETAIL_SCHEMAS.items()}


def load_retail_tables(spark: SparkSession, paths: dict[str, str],
                       out_dir: str) -> dict[str, DataFrame]:
    """Load the six retail files into typed Parquet tables under ``out_dir``."""
    loaded = {}
    for name, rows in read_retail_tables(spark, paths).items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
        loaded[name] = spark.read.parquet(f"{out_dir}/{name}.parquet")
    return loaded


def read_matches(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Match files with a header row, column types inferred from the data.

    Inference reads the files once before the load; lower
    ``sampling_ratio`` to infer from a sample of very large inputs. The
    header names are mapped to the canonical match columns, and the inferred
    types are aligned with the canonical ones (a no-op when inference found
    them).
    """
    raw = (spark.read
           .options(**READ_OPTIONS)
           .option("header", "true")
           .option("inferSchema", "true")
           .option("samplingRatio", sampling_ratio)
           .option("dateFormat", "yyyy-MM-dd")
           .csv(path))
    return raw.select(*[F.col(f"`{src}`").try_cast(MATCH_TYPES[dst]).alias(dst)
                        for src, dst in MATCH_FILE_COLUMNS.items()])


def read_price_bars(spark: SparkSession, path: str) -> DataFrame:
    """Daily bar files: header skipped, columns bound by position.

    The columns become ``symbol, trade_date, open, high, low, close,
    adj_close, volume``; the spaced ``Adj Close`` name is replaced.
    """
    raw = (spark.read
           .schema(PRICE_FILE_SCHEMA)
           .options(**READ_OPTIONS)
           .option("header", "true")
           .option("enforceSchema", "true")
           .option("dateFormat", "yyyy-MM-dd")
           .csv(path))
    return raw.withColumnsRenamed({
        "Symbol": "symbol", "Date": "trade_date", "Open": "open", "High": "high",
        "Low": "low", "Close": "close", "Adj Close": "adj_close", "Volume": "volume"})


def rows_to_frame(spark: SparkSession, rows: Iterable[Sequence],
                  columns: Sequence[str]) -> DataFrame:
    """A table from rows held by the caller, with types inferred from values.

    Meant for small, hand-written inputs such as a menu or a fixture; the
    rows travel from the driver, so large data should be read from files.
    """
    return spark.createDataFrame(list(rows), list(columns))
