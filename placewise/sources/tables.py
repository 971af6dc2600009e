"""Declared schemas of the address tables and readers that enforce them.

Reading with a declared schema keeps file footers from silently changing column
types under a job; ``read_table`` also compares the files' own schema with the
declaration and rejects a mismatch before any job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADDRESS_FEED = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("addr_text", T.StringType()),
        T.StructField("country_hint", T.StringType()),
        T.StructField("declared_value", T.DoubleType()),
        T.StructField("parcel_count", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PARTNER_SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("partner_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("addr_text", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

ABBREVIATIONS = T.StructType(
    [
        T.StructField("abbreviation", T.StringType()),
        T.StructField("expansion", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

LABELLED_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
)

LABELLED_TOKENS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("token", T.StringType()),
        T.StructField("comma_after", T.BooleanType()),
        T.StructField("label", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "address_feed": ADDRESS_FEED,
    "accounts": ACCOUNTS,
    "partner_sites": PARTNER_SITES,
    "abbreviations": ABBREVIATIONS,
    "labelled_docs": LABELLED_DOCS,
    "labelled_tokens": LABELLED_TOKENS,
    "labelled_docs_more": LABELLED_DOCS,
    "labelled_tokens_more": LABELLED_TOKENS,
}


class SchemaMismatch(ValueError):
    """The files of a table do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    missing = [f for f in _shape(declared) if f not in _shape(found)]
    if missing:
        raise SchemaMismatch(
            f"{name}: declared columns {missing} not found with those types; "
            f"files have {_shape(found)}"
        )


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = True
) -> DataFrame:
    """Read one table with its declared schema.

    With ``verify`` the Parquet footer schema (metadata only, no data scan) is
    compared with the declaration first, so a renamed or retyped column fails
    fast with a clear message instead of deep inside a job.
    """
    path = table_path(data_dir, name)
    declared = SCHEMAS[name]
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int = 1):
    """Open a Parquet folder as a stream with the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )
