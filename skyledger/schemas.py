"""The booking model: entities, their key and value columns, and Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

# Entity names as they appear in change-data-capture schema names.
ENTITIES = ("Client", "Flight", "Booking", "Aircraft", "Airport")

# Columns of each entity in table order (the order the delimited log uses).
ENTITY_COLUMNS = {
    "Client": ("id", "firstname", "lastname", "email"),
    "Flight": ("id", "datetime", "departure_iata_code", "arrival_iata_code", "aircraft_id"),
    "Booking": ("flight_id", "client_id", "seat_number", "state"),
    "Aircraft": ("id", "brand", "seats"),
    "Airport": ("iata_code", "name"),
}

ENTITY_KEYS = {
    "Client": ("id",),
    "Flight": ("id",),
    "Booking": ("flight_id", "client_id"),
    "Aircraft": ("id",),
    "Airport": ("iata_code",),
}

# Every image column any entity has, with its Spark type in the typed log.
IMAGE_TYPES = {
    "id": T.LongType(),
    "iata_code": T.StringType(),
    "flight_id": T.LongType(),
    "client_id": T.LongType(),
    "firstname": T.StringType(),
    "lastname": T.StringType(),
    "email": T.StringType(),
    "datetime": T.TimestampNTZType(),
    "departure_iata_code": T.StringType(),
    "arrival_iata_code": T.StringType(),
    "aircraft_id": T.LongType(),
    "seat_number": T.IntegerType(),
    "state": T.StringType(),
    "brand": T.StringType(),
    "seats": T.IntegerType(),
    "name": T.StringType(),
}
IMAGE_COLUMNS = tuple(IMAGE_TYPES)

# Column order of the typed change log shared by every decoder.
LOG_COLUMNS = ("entity", "op", "event_ts", "partition", "offset") + IMAGE_COLUMNS

# Widest string a name, email or state may hold; airport names may hold 100.
MAX_TEXT = 45
MAX_AIRPORT_NAME = 100

STATUS_PRESENT = "PRESENT"
STATUS_DELETED = "DELETED"
STATUS_NEVER_PRESENT = "NEVER_PRESENT"
