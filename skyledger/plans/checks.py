"""Constraint checks over the live tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import constraints as K
from skyledger.sources.tables import read_table


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.check_unique(read_table(spark, base_dir, "booking_snapshot"), read_table(spark, base_dir, "client_snapshot"))


def duplicate_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who are registered more than once, as far as their names tell: case, accents
    and trailing spaces do not matter."""
    return K.duplicate_clients(read_table(spark, base_dir, "client_snapshot"))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    return K.check_foreign_keys(t("flight_snapshot"), t("booking_snapshot"), t("client_snapshot"), t("airport"), t("aircraft"))


def check_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    return K.check_rows(t("client_snapshot"), t("flight_snapshot"), t("booking_snapshot"))


def insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-client requests of the command batch, accepted when their id is new."""
    requests = read_table(spark, base_dir, "command_batch").where(
        (F.col("command") == "create_client") & F.col("client_id").isNotNull()
    ).select("cmd_seq", "client_id")
    live = read_table(spark, base_dir, "client_snapshot").select(F.col("id").alias("client_id"))
    return K.insert_if_absent(requests, live, "client_id", "cmd_seq")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECK_UNIQUE_SQL = """
SELECT DISTINCT 'booking_seat' AS "constraint", flight_id || '#' || client_id AS row_key,
       flight_id || '#' || seat_number AS value
FROM booking_snapshot b
WHERE flight_id IS NOT NULL AND seat_number IS NOT NULL
  AND (SELECT count(*) FROM booking_snapshot o WHERE o.flight_id = b.flight_id AND o.seat_number = b.seat_number) > 1
UNION
SELECT DISTINCT 'client_email', id::VARCHAR, email FROM client_snapshot c
WHERE email IS NOT NULL AND (SELECT count(*) FROM client_snapshot o WHERE o.email = c.email) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'flight_departure' AS relation, id::VARCHAR AS row_key, departure_iata_code AS missing FROM flight_snapshot
WHERE departure_iata_code IS NOT NULL AND departure_iata_code NOT IN (SELECT iata_code FROM airport WHERE iata_code IS NOT NULL)
UNION
SELECT DISTINCT 'flight_arrival', id::VARCHAR, arrival_iata_code FROM flight_snapshot
WHERE arrival_iata_code IS NOT NULL AND arrival_iata_code NOT IN (SELECT iata_code FROM airport WHERE iata_code IS NOT NULL)
UNION
SELECT DISTINCT 'flight_aircraft', id::VARCHAR, aircraft_id::VARCHAR FROM flight_snapshot
WHERE aircraft_id IS NOT NULL AND aircraft_id NOT IN (SELECT id FROM aircraft WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'booking_flight', concat_ws('#', flight_id, client_id), flight_id::VARCHAR FROM booking_snapshot
WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT id FROM flight_snapshot WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'booking_client', concat_ws('#', flight_id, client_id), client_id::VARCHAR FROM booking_snapshot
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client_snapshot WHERE id IS NOT NULL)
"""

CHECK_ROWS_SQL = """
WITH c AS (
  SELECT id::VARCHAR AS row_key, [
    CASE WHEN id IS NULL THEN 'null_id' END, CASE WHEN firstname IS NULL THEN 'null_firstname' END,
    CASE WHEN lastname IS NULL THEN 'null_lastname' END, CASE WHEN email IS NULL THEN 'null_email' END,
    CASE WHEN length(firstname) > 45 THEN 'too_long_firstname' END,
    CASE WHEN length(lastname) > 45 THEN 'too_long_lastname' END,
    CASE WHEN length(email) > 45 THEN 'too_long_email' END] AS r FROM client_snapshot),
f AS (
  SELECT id::VARCHAR AS row_key, [
    CASE WHEN id IS NULL THEN 'null_id' END, CASE WHEN datetime IS NULL THEN 'null_datetime' END,
    CASE WHEN departure_iata_code IS NULL THEN 'null_departure_iata_code' END,
    CASE WHEN arrival_iata_code IS NULL THEN 'null_arrival_iata_code' END,
    CASE WHEN aircraft_id IS NULL THEN 'null_aircraft_id' END,
    CASE WHEN length(departure_iata_code) <> 3 THEN 'bad_code_departure_iata_code' END,
    CASE WHEN length(arrival_iata_code) <> 3 THEN 'bad_code_arrival_iata_code' END,
    CASE WHEN departure_iata_code = arrival_iata_code THEN 'same_airports' END] AS r FROM flight_snapshot),
b AS (
  SELECT concat_ws('#', flight_id, client_id) AS row_key, [
    CASE WHEN flight_id IS NULL THEN 'null_flight_id' END, CASE WHEN client_id IS NULL THEN 'null_client_id' END,
    CASE WHEN seat_number IS NULL THEN 'null_seat_number' END, CASE WHEN state IS NULL THEN 'null_state' END,
    CASE WHEN length(state) > 45 THEN 'too_long_state' END] AS r FROM booking_snapshot)
SELECT DISTINCT table_name, row_key, reason FROM (
  SELECT 'client' AS table_name, row_key, unnest(r) AS reason FROM c
  UNION ALL SELECT 'flight', row_key, unnest(r) FROM f
  UNION ALL SELECT 'booking', row_key, unnest(r) FROM b) WHERE reason IS NOT NULL
"""

INSERT_IF_ABSENT_SQL = """
WITH r AS (SELECT cmd_seq, client_id FROM command_batch WHERE command = 'create_client' AND client_id IS NOT NULL),
f AS (SELECT client_id, min(cmd_seq) AS first_seq FROM r GROUP BY client_id)
SELECT r.cmd_seq, r.client_id,
  (r.cmd_seq = f.first_seq AND r.client_id NOT IN (SELECT id FROM client_snapshot WHERE id IS NOT NULL)) AS accepted
FROM r JOIN f USING (client_id)
"""

DUPLICATE_CLIENTS_SQL = """
WITH named AS (SELECT *, lower(strip_accents(rtrim(firstname, ' '))) AS f, lower(strip_accents(rtrim(lastname, ' '))) AS l FROM client_snapshot),
counted AS (SELECT *, min(id) OVER (PARTITION BY f, l) AS first_id, count(*) OVER (PARTITION BY f, l) AS clients FROM named)
SELECT id, firstname, lastname, first_id, clients FROM counted WHERE clients > 1 AND f IS NOT NULL AND l IS NOT NULL
"""
