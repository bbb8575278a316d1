"""Change-data-capture topics encoded in Avro with a schema-registry wire header.

Each value is one magic byte (0), a 4-byte big-endian schema id and the Avro
binary body. The header is split off with column expressions; the body is
decoded with Spark's ``from_avro`` against the writer schema (JSON text), which
needs the ``spark-avro`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_BYTES = 5


def schema_id(value: Column | str) -> Column:
    """The registry schema id of a framed value; null when the magic byte is not 0."""
    v = F.col(value) if isinstance(value, str) else value
    magic = F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int")
    sid = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long")
    return F.when(magic == 0, sid)


def body(value: Column | str) -> Column:
    """The Avro body of a framed value (the bytes after the 5-byte header)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.substr(v, F.lit(HEADER_BYTES + 1))


def decode_avro_values(records: DataFrame, writer_schema_json: str, value_column: str = "value") -> DataFrame:
    """Add ``schema_id`` and ``payload`` (the decoded Avro record) to framed records.

    Raises ImportError when the Avro connector is not installed."""
    from pyspark.sql.avro.functions import from_avro

    return records.withColumn("schema_id", schema_id(value_column)).withColumn(
        "payload", from_avro(body(value_column), writer_schema_json, {"mode": "PERMISSIVE"})
    )
