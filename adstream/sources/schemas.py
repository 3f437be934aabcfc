"""Schemas of the stored tables and landed messages."""

from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

AD_EVENT = StructType([
    StructField("ad_id", IntegerType()),
    StructField("timestamp", TimestampType()),
    StructField("uuid", StringType()),
])

# The broker envelope of a landed message (Kafka source layout).
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# The parts of a search response that the listing flow reads: data.ads[], each
# with type, detail.{code,title,year,mileage} and price.price.  Text fields
# keep JSON strings as sent and numbers as their JSON text.
PAGE_AD = StructType([
    StructField("type", StringType()),
    StructField("detail", StructType([
        StructField("code", StringType()), StructField("title", StringType()),
        StructField("year", StringType()), StructField("mileage", StringType())])),
    StructField("price", StructType([StructField("price", StringType())])),
])
PAGE_BODY = StructType([
    StructField("data", StructType([StructField("ads", ArrayType(PAGE_AD))])),
])

# Strict JSON: single-quoted text and NaN/Infinity are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

SEARCH_PAGE = StructType([
    StructField("feed_id", StringType()),
    StructField("poll_seq", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

LISTING_TEXT_FIELDS = ["code", "car_name", "car_brand", "year", "time", "price", "mileage"]

STORED_LISTING = StructType([
    StructField("code", StringType()),
    StructField("car_name", StringType()),
    StructField("car_brand", StringType()),
    StructField("year", StringType()),
    StructField("time", TimestampType()),
    StructField("price", StringType()),
    StructField("mileage", StringType()),
])

MESSAGE_ID = ["topic", "partition", "offset"]
POLL_ID = ["feed_id", "poll_seq"]
