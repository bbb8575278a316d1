"""Queries of the library paired with their reference SQL, for the oracle tests."""

from __future__ import annotations

from skyledger.plans import booking_curve, changelog, checks, commands, compaction, history_store, ingest, live_tables, log_audit, notices
from skyledger.streaming import changelog as stream_changelog
from skyledger.streaming import monitors, replay, tables

# name -> (job taking (spark, base_dir), DuckDB statement stating its result)
WITH_SQL = {
    "cdc_ingest": (changelog.cdc_ingest, changelog.CDC_INGEST_SQL),
    "cdc_quarantine": (changelog.cdc_quarantine, changelog.CDC_QUARANTINE_SQL),
    "cdc_merge_current_tables": (changelog.cdc_merge_current_tables, changelog.CDC_MERGE_CURRENT_TABLES_SQL),
    "rebuild_from_attribute_histories": (
        history_store.rebuild_from_attribute_histories, history_store.REBUILD_FROM_ATTRIBUTE_HISTORIES_SQL),
    "compact_change_log": (compaction.compact_change_log, compaction.COMPACT_CHANGE_LOG_SQL),
    "daily_booking_curve": (booking_curve.daily_booking_curve, booking_curve.DAILY_BOOKING_CURVE_SQL),
    "duplicate_clients": (checks.duplicate_clients, checks.DUPLICATE_CLIENTS_SQL),
    "reschedule_notices": (notices.reschedule_notices, notices.RESCHEDULE_NOTICES_SQL),
    "publish_change_log": (ingest.publish_change_log, changelog.PUBLISH_CHANGE_LOG_SQL),
    "verify_published_log": (log_audit.verify_published_log, log_audit.VERIFY_PUBLISHED_LOG_SQL),
    "restore_database_as_of": (changelog.restore_database_as_of, changelog.RESTORE_DATABASE_AS_OF_SQL),
    "latest_client_state": (changelog.latest_client_state, changelog.LATEST_CLIENT_STATE_SQL),
    "latest_flight_state": (changelog.latest_flight_state, changelog.LATEST_FLIGHT_STATE_SQL),
    "latest_booking_state": (changelog.latest_booking_state, changelog.LATEST_BOOKING_STATE_SQL),
    "client_version_history": (changelog.client_version_history, changelog.CLIENT_VERSION_HISTORY_SQL),
    "client_history": (changelog.client_history, changelog.CLIENT_HISTORY_SQL),
    "flight_version_history": (changelog.flight_version_history, changelog.FLIGHT_VERSION_HISTORY_SQL),
    "flight_history": (changelog.flight_history, changelog.FLIGHT_HISTORY_SQL),
    "booking_version_history": (changelog.booking_version_history, changelog.BOOKING_VERSION_HISTORY_SQL),
    "booking_history": (changelog.booking_history, changelog.BOOKING_HISTORY_SQL),
    "booking_state_history_report": (changelog.booking_state_history_report, changelog.BOOKING_STATE_HISTORY_REPORT_SQL),
    "current_clients": (changelog.current_clients, changelog.CURRENT_CLIENTS_SQL),
    "current_flights": (changelog.current_flights, changelog.CURRENT_FLIGHTS_SQL),
    "airport_state_from_log": (changelog.airport_state_from_log, changelog.AIRPORT_STATE_FROM_LOG_SQL),
    "aircraft_state_from_log": (changelog.aircraft_state_from_log, changelog.AIRCRAFT_STATE_FROM_LOG_SQL),
    "seat_occupancy_history": (changelog.seat_occupancy_history, changelog.SEAT_OCCUPANCY_HISTORY_SQL),
    "client_change_bursts_log": (changelog.client_change_bursts_log, changelog.CLIENT_CHANGE_BURSTS_LOG_SQL),
    "top_occupancy_from_log": (changelog.top_occupancy_from_log, changelog.TOP_OCCUPANCY_FROM_LOG_SQL),
    "client_lookup": (changelog.client_lookup, changelog.CLIENT_LOOKUP_SQL),
    "flight_lookup": (changelog.flight_lookup, changelog.FLIGHT_LOOKUP_SQL),
    "seat_of_client": (changelog.seat_of_client, changelog.SEAT_OF_CLIENT_SQL),
    "reconcile_client_status": (changelog.reconcile_client_status, changelog.RECONCILE_CLIENT_STATUS_SQL),
    "seat_occupant": (changelog.seat_occupant, changelog.SEAT_OCCUPANT_SQL),
    "snapshot_to_changes": (changelog.snapshot_to_changes, changelog.SNAPSHOT_TO_CHANGES_SQL),
    "pre_departure_updates_log": (changelog.pre_departure_updates_log, changelog.PRE_DEPARTURE_UPDATES_LOG_SQL),
    "merge_changes_into_state": (commands.merge_changes_into_state, changelog.MERGE_CHANGES_INTO_STATE_SQL),
    "snapshot_log_drift": (changelog.snapshot_log_drift, changelog.SNAPSHOT_LOG_DRIFT_SQL),
    "split_attribute_history": (changelog.split_attribute_history, changelog.SPLIT_ATTRIBUTE_HISTORY_SQL),
    "booking_attribute_split": (changelog.booking_attribute_split, changelog.BOOKING_ATTRIBUTE_SPLIT_SQL),
    "attribute_change_times": (changelog.attribute_change_times, changelog.ATTRIBUTE_CHANGE_TIMES_SQL),
    "flight_attribute_split": (changelog.flight_attribute_split, changelog.FLIGHT_ATTRIBUTE_SPLIT_SQL),
    "update_client_emails": (commands.update_client_emails, commands.UPDATE_CLIENT_EMAILS_SQL),
    "reschedule_flights": (commands.reschedule_flights, commands.RESCHEDULE_FLIGHTS_SQL),
    "delete_flights_cascade": (commands.delete_flights_cascade, commands.DELETE_FLIGHTS_CASCADE_SQL),
    "assign_free_seats": (commands.assign_free_seats, commands.ASSIGN_FREE_SEATS_SQL),
    "ledger_ingest": (ingest.ledger_ingest, ingest.LEDGER_INGEST_SQL),
    "ledger_encode": (ingest.ledger_encode, ingest.LEDGER_ENCODE_SQL),
    "json_stream_ingest": (ingest.json_stream_ingest, ingest.JSON_STREAM_INGEST_SQL),
    "airport_csv_import": (ingest.airport_csv_import, ingest.AIRPORT_CSV_IMPORT_SQL),
    "brand_list_import": (ingest.brand_list_import, ingest.BRAND_LIST_IMPORT_SQL),
    "client_csv_import": (ingest.client_csv_import, ingest.CLIENT_CSV_IMPORT_SQL),
    "check_unique": (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    "check_rows": (checks.check_rows, checks.CHECK_ROWS_SQL),
    "insert_if_absent": (checks.insert_if_absent, checks.INSERT_IF_ABSENT_SQL),
    "list_airports": (live_tables.list_airports, live_tables.LIST_AIRPORTS_SQL),
    "list_aircraft": (live_tables.list_aircraft, live_tables.LIST_AIRCRAFT_SQL),
    "aircraft_lookup": (live_tables.aircraft_lookup, live_tables.AIRCRAFT_LOOKUP_SQL),
    "client_emails": (live_tables.client_emails, live_tables.CLIENT_EMAILS_SQL),
    "flight_capacity": (live_tables.flight_capacity, live_tables.FLIGHT_CAPACITY_SQL),
    "client_flights": (live_tables.client_flights, live_tables.CLIENT_FLIGHTS_SQL),
    "distinct_brands": (live_tables.distinct_brands, live_tables.DISTINCT_BRANDS_SQL),
    "flights_per_brand": (live_tables.flights_per_brand, live_tables.FLIGHTS_PER_BRAND_SQL),
    "avg_aircraft_seats": (live_tables.avg_aircraft_seats, live_tables.AVG_AIRCRAFT_SEATS_SQL),
    "flight_occupancies": (live_tables.flight_occupancies, live_tables.FLIGHT_OCCUPANCIES_SQL),
    "flight_occupancy_lookup": (live_tables.flight_occupancy_lookup, live_tables.FLIGHT_OCCUPANCY_LOOKUP_SQL),
    "bookings_and_capacity": (live_tables.bookings_and_capacity, live_tables.BOOKINGS_AND_CAPACITY_SQL),
    "top_occupancy": (live_tables.top_occupancy, live_tables.TOP_OCCUPANCY_SQL),
    "occupancy_from_history": (live_tables.occupancy_from_history, live_tables.OCCUPANCY_FROM_HISTORY_SQL),
    "airport_departures": (live_tables.airport_departures, live_tables.AIRPORT_DEPARTURES_SQL),
    "airport_arrivals": (live_tables.airport_arrivals, live_tables.AIRPORT_ARRIVALS_SQL),
    "available_seats": (live_tables.available_seats, live_tables.AVAILABLE_SEATS_SQL),
    "latest_booking_seat": (live_tables.latest_booking_seat, live_tables.LATEST_BOOKING_SEAT_SQL),
    "latest_client_email": (live_tables.latest_client_email, live_tables.LATEST_CLIENT_EMAIL_SQL),
    "log_replay": (replay.log_replay, replay.LOG_REPLAY_SQL),
    "cdc_stream_ingest": (stream_changelog.cdc_stream_ingest, changelog.CDC_INGEST_SQL),
    "stream_history": (stream_changelog.stream_history, changelog.BOOKING_VERSION_HISTORY_SQL),
    "stream_latest_table": (tables.stream_latest_table, tables.STREAM_LATEST_TABLE_SQL),
    "materialized_lookup": (tables.materialized_lookup, tables.MATERIALIZED_LOOKUP_SQL),
    "stream_key_filter": (tables.stream_key_filter, tables.STREAM_KEY_FILTER_SQL),
    "stream_prefix_filter": (tables.stream_prefix_filter, tables.STREAM_PREFIX_FILTER_SQL),
    "client_change_bursts": (monitors.client_change_bursts, monitors.CLIENT_CHANGE_BURSTS_SQL),
    "seat_change_bursts": (monitors.seat_change_bursts, monitors.SEAT_CHANGE_BURSTS_SQL),
    "pre_departure_updates": (monitors.pre_departure_updates, monitors.PRE_DEPARTURE_UPDATES_SQL),
}
