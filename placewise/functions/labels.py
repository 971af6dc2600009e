"""The address component label vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 20 component labels an address is tagged with, in the conventional order
# from the most specific part (a named house) to the most general (world region).
LABELS: tuple[str, ...] = (
    "house",
    "category",
    "near",
    "house_number",
    "road",
    "unit",
    "level",
    "staircase",
    "entrance",
    "po_box",
    "postcode",
    "suburb",
    "city_district",
    "city",
    "island",
    "state_district",
    "state",
    "country_region",
    "country",
    "world_region",
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField(
            "label",
            T.StringType(),
            nullable=False,
            metadata={"comment": "address component label"},
        )
    ]
)


def address_labels(spark: SparkSession) -> DataFrame:
    """The vocabulary as a one-column DataFrame (20 rows, unique, non-null)."""
    return spark.createDataFrame([(x,) for x in LABELS], LABEL_SCHEMA)
