"""Declared shape of a delivered feed and of its keyed bronze table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, _, kind = item.strip().partition(" ")
        kind = kind.strip() or "string"
        dtype = {
            "string": StringType(),
            "double": DoubleType(),
            "date": DateType(),
            "timestamp": TimestampType(),
            "boolean": BooleanType(),
            "int": IntegerType(),
            "long": LongType(),
        }[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


@dataclass(frozen=True)
class FeedSpec:
    """One delivered dataset: its name, business key and declared schema.

    ``schema`` holds the business columns only, every one nullable.  A feed
    table adds ``source_file`` (the delivered file) and ``received_at`` (the
    arrival time of that file); a batch is all rows sharing one
    ``received_at``.
    """

    name: str
    key: str
    schema: StructType
    feed_table: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def feed_schema(self) -> StructType:
        return StructType(
            list(self.schema.fields)
            + [
                StructField("source_file", StringType(), True),
                StructField("received_at", TimestampType(), True),
            ]
        )

    @property
    def bronze_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + list(LINEAGE_SCHEMA.fields))

    @property
    def bronze_columns(self) -> list[str]:
        return self.columns + LINEAGE_COLUMNS


# Lineage appended to every bronze row, in this order.
LINEAGE_SCHEMA = schema_of("source_file, record_hash, ingested_at timestamp, record_source")
LINEAGE_COLUMNS = [f.name for f in LINEAGE_SCHEMA.fields]
