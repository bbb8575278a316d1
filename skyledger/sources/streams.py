"""The JSON booking streams of the streaming layer.

Three topics carry JSON keys and values with upper-case field names:
``air-clients`` (key ``{"ID"}``, value ``{"FIRSTNAME","LASTNAME","EMAIL","OP"}``),
``air-flights`` (key ``{"ID"}``, value ``{"DEPARTURE": epoch ms,"OP"}``) and
``air-bookings`` (key ``{"FLIGHT_ID","CLIENT_ID"}``, value ``{"SEAT_NUMBER","OP"}``).
A partial update sends nulls for unchanged fields and a delete sends nulls; both
are kept as sent. The decoder is stateless, so it serves batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STREAM_TOPICS = {"air-clients": "clients", "air-flights": "flights", "air-bookings": "bookings"}

KEY_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType()), T.StructField("FLIGHT_ID", T.LongType()), T.StructField("CLIENT_ID", T.LongType())]
)
VALUE_SCHEMA = T.StructType(
    [
        T.StructField("FIRSTNAME", T.StringType()),
        T.StructField("LASTNAME", T.StringType()),
        T.StructField("EMAIL", T.StringType()),
        T.StructField("DEPARTURE", T.LongType()),
        T.StructField("SEAT_NUMBER", T.IntegerType()),
        T.StructField("OP", T.StringType()),
    ]
)

STREAM_COLUMNS = (
    "stream", "op", "rowtime", "partition", "offset", "id", "flight_id", "client_id",
    "firstname", "lastname", "email", "departure", "seat_number",
)


def decode_streams(records: DataFrame, time_column: str = "rowtime") -> DataFrame:
    """One typed row per record of the three streams; other topics are left out."""
    stream = None
    for topic, name in STREAM_TOPICS.items():
        cond = F.col("topic") == topic
        stream = F.when(cond, F.lit(name)) if stream is None else stream.when(cond, F.lit(name))
    k = F.from_json("key", KEY_SCHEMA)
    v = F.from_json("value", VALUE_SCHEMA)
    df = records.where(F.col("topic").isin(*STREAM_TOPICS)).select(
        stream.alias("stream"), F.col(time_column).alias("rowtime"), "partition", "offset",
        k.alias("_k"), v.alias("_v"),
    )
    s = F.col("stream")
    return df.select(
        "stream",
        F.col("_v.OP").alias("op"),
        "rowtime",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.when(s.isin("clients", "flights"), F.col("_k.ID")).alias("id"),
        F.when(s == "bookings", F.col("_k.FLIGHT_ID")).alias("flight_id"),
        F.when(s == "bookings", F.col("_k.CLIENT_ID")).alias("client_id"),
        F.when(s == "clients", F.col("_v.FIRSTNAME")).alias("firstname"),
        F.when(s == "clients", F.col("_v.LASTNAME")).alias("lastname"),
        F.when(s == "clients", F.col("_v.EMAIL")).alias("email"),
        F.when(s == "flights", F.timestamp_millis(F.col("_v.DEPARTURE"))).alias("departure"),
        F.when(s == "bookings", F.col("_v.SEAT_NUMBER")).alias("seat_number"),
    )
