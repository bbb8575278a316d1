"""Shortening the change log without losing any later state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.ordering import latest_per_key
from skyledger.plans.changelog import CDC_LOG_CTE, CUTOFF_MS, change_log
from skyledger.schemas import ENTITY_KEYS, IMAGE_COLUMNS, LOG_COLUMNS
from skyledger.session import new_run_dir
from skyledger.sources.cdc import EVENT_ORDER

_KEYS = ["entity", *dict.fromkeys(k for keys in ENTITY_KEYS.values() for k in keys)]


def compact(log: DataFrame, moment_ms: int) -> DataFrame:
    """The typed ``log`` with all events before the moment replaced by one create per row that
    was live then; it keeps the time and place of the event it comes from.

    Any state at the moment or later is the same from both logs."""
    later = F.col("event_ts") >= F.timestamp_millis(F.lit(moment_ms))
    others = [c for c in (*EVENT_ORDER, "op", *IMAGE_COLUMNS) if c not in _KEYS]
    last = latest_per_key(log.where(~later), _KEYS, EVENT_ORDER, others).where("op != 'd'").withColumn("op", F.lit("c"))
    return log.where(later).select(*LOG_COLUMNS).unionByName(last.select(*LOG_COLUMNS))


def compact_change_log(spark: SparkSession, base_dir: str, moment_ms: int = CUTOFF_MS, target: str | None = None) -> DataFrame:
    """Write the compacted change log to the new folder ``target``, by entity, and return it."""
    path = target or new_run_dir(spark, "compact_change_log")
    short = compact(change_log(spark, base_dir), moment_ms)
    short.write.partitionBy("entity").parquet(path)
    return spark.read.schema(short.schema).parquet(path).select(*LOG_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COLUMNS = ", ".join(f'"{c}"' for c in LOG_COLUMNS)
COMPACT_CHANGE_LOG_SQL = "WITH " + CDC_LOG_CTE + f"""
, parts AS (SELECT *, event_ts >= TIMESTAMPTZ '2021-07-01 00:00:00+00' AS later FROM log),
ranked AS (SELECT *, row_number() OVER (PARTITION BY later, entity, id, iata_code, flight_id, client_id
                                        ORDER BY event_ts DESC, "partition" DESC, "offset" DESC) AS rn FROM parts)
SELECT {_COLUMNS} FROM (
  SELECT * REPLACE (CASE WHEN later THEN op ELSE 'c' END AS op) FROM ranked WHERE later OR (rn = 1 AND op <> 'd'))
"""
