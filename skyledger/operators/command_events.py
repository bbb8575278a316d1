"""Change events of a decided command batch, with the rows before and after each command.

The events are complete: applied in order they bring any copy of the old tables up to
date, and inverted they take the changes back. A key's events are numbered, and the
value of an attribute is the one set last up to an event, found with running maxima
over bounded buckets, so a key that most commands name is not handled by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.commands import merge_changes
from skyledger.operators.ordering import number_within_key, running_max_within_key, with_previous
from skyledger.schemas import ENTITY_COLUMNS, ENTITY_KEYS, IMAGE_COLUMNS, IMAGE_TYPES

#: Attributes that updates can change, with the command that does.
_UPDATES = {
    "Client": {"firstname": "update_client_firstname", "lastname": "update_client_lastname", "email": "update_client_email"},
    "Flight": {"datetime": "update_flight_datetime"},
    "Booking": {"seat_number": "update_booking_seat", "state": "update_booking_state"},
}
OLD_COLUMNS = tuple(c for changed in _UPDATES.values() for c in changed)
EVENT_COLUMNS = ("cmd_seq", "entity", "op", *IMAGE_COLUMNS, *[f"old_{c}" for c in OLD_COLUMNS])
_BEFORE = -1  # place of the old tables' rows before all commands


def _shaped(events: DataFrame, entity: str) -> DataFrame:
    """All event columns; those that do not belong to the entity are null."""
    missing = lambda c: F.lit(None).cast(IMAGE_TYPES[c.removeprefix("old_")]).alias(c)
    columns = [F.lit(entity).alias(c) if c == "entity" else F.col(c) if c in events.columns else missing(c) for c in EVENT_COLUMNS]
    return events.select(*columns)


def _entity_events(accepted: DataFrame, table: DataFrame, entity: str) -> DataFrame:
    name, keys, columns, updates = entity.lower(), list(ENTITY_KEYS[entity]), list(ENTITY_COLUMNS[entity]), _UPDATES[entity]
    own = accepted if entity == "Booking" else accepted.withColumn("id", F.col(f"{name}_id"))
    doing = F.col("command")
    op = F.when(doing == f"create_{name}", "c").when(doing == f"delete_{name}", "d").when(doing.isin(*updates.values()), "u")
    asked = own.withColumn("op", op).where("op is not null").select("cmd_seq", "command", "op", *columns)
    scope = keys
    if entity == "Booking":  # deleting a flight deletes every booking that it has at that moment
        gone = accepted.where(doing == "delete_flight").select("cmd_seq", "flight_id")
        known = table.select(*keys).unionByName(asked.where("op = 'c'").select(*keys)).distinct()
        cascade = known.join(gone, "flight_id").select("cmd_seq", F.lit("delete_flight").alias("command"), F.lit("d").alias("op"), *[
            F.col(c) if c in keys else F.lit(None).cast(IMAGE_TYPES[c]).alias(c) for c in columns])
        asked, scope = asked.unionByName(cascade), ["flight_id"]
    old = table.join(asked.select(*scope).distinct(), scope, "left_semi").dropDuplicates(keys)
    start = old.select(F.lit(_BEFORE).cast("long").alias("cmd_seq"), F.lit("").alias("command"), F.lit("c").alias("op"), *columns)
    rows = number_within_key(start.unionByName(asked), keys, ["cmd_seq"], "version")
    values = [c for c in columns if c not in keys]
    ran = running_max_within_key(rows.withColumnsRenamed({c: f"_{c}" for c in values}), keys, "version", {
        c: F.when((F.col("op") == "c") | (F.col("command") == updates.get(c, "-")), F.struct("version", F.col(f"_{c}").alias("value"))) for c in values})
    rows = with_previous(ran.select("cmd_seq", "op", "version", *keys, *[F.col(c)["value"].alias(c) for c in values]), keys, "version", ["op", *updates])
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in updates])
    # A delete of a row that is not there comes from the cascade; an update to the same value is no change.
    real = (F.col("cmd_seq") != _BEFORE) & ((F.col("op") == "c") | (F.col("prev_op") != "d") & ((F.col("op") == "d") | changed))
    before = [F.when(F.col("op") == "u", F.col(f"prev_{c}")).alias(f"old_{c}") for c in updates]
    return _shaped(rows.where(real).select("cmd_seq", "op", *columns, *before), entity)


def command_events(accepted: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table row that the ``accepted`` commands create (c), change (u) or delete (d).

    ``tables`` are the live tables before the batch. The image columns hold the row after the
    command, for d the row before it; for u the ``old_`` columns hold what it was before."""
    parts = [_entity_events(accepted, tables[entity.lower()], entity) for entity in _UPDATES]
    for entity, key in (("Aircraft", "aircraft_id"), ("Airport", "iata_code")):
        created = accepted.where(F.col("command") == f"create_{entity.lower()}").withColumn(ENTITY_KEYS[entity][0], F.col(key))
        parts.append(_shaped(created.select("cmd_seq", F.lit("c").alias("op"), *ENTITY_COLUMNS[entity]), entity))
    return reduce(DataFrame.unionByName, parts)


def inverted(events: DataFrame) -> DataFrame:
    """The events that take ``events`` back, to be applied in the opposite order of commands."""
    op = F.when(F.col("op") == "c", "d").when(F.col("op") == "d", "c").otherwise(F.col("op"))
    values = {c: F.when(F.col("op") == "u", F.col(f"old_{c}")).otherwise(F.col(c)) for c in OLD_COLUMNS}
    # An update of one entity has no old values for the columns of another, nor any new ones.
    return events.withColumns({**values, "op": op, "cmd_seq": -F.col("cmd_seq")})


def apply_events(tables: dict[str, DataFrame], events: DataFrame) -> dict[str, DataFrame]:
    """``tables`` after ``events``, applied in ``cmd_seq`` order."""
    done = {}
    for entity, columns in ENTITY_COLUMNS.items():
        keys = list(ENTITY_KEYS[entity])
        values = [c for c in columns if c not in keys]
        own = events.where(F.col("entity") == entity)
        done[entity.lower()] = merge_changes(tables[entity.lower()].select(*columns), own, keys, values, ["cmd_seq"])
    return done
