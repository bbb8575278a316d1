"""Applying a mixed batch of commands in order, with every constraint checked.

A command sees the state left by all earlier accepted commands: a booking needs
its flight live and its client known at that moment, a flight needs its
airports and aircraft, an email or a seat must not be held by someone else at
that moment, and deleting a flight deletes its live bookings. The batch is
therefore a sequential fold, but it is not run as one: the decision of a
command depends only on the decisions of earlier commands, so deciding all
commands at once from the previous round's decisions (each round a set of
aggregates and as-of joins keyed by client, flight, booking, email and seat)
reaches the sequential result after at most (longest chain of dependent
commands + 1) rounds, and a round that changes nothing proves it.

State "as of" a command is the newest earlier event of the same key (as-of
join), where the live tables count as events before the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.asof import asof_latest
from skyledger.operators.command_events import apply_events, command_events
from skyledger.schemas import MAX_AIRPORT_NAME, MAX_TEXT
from skyledger.session import work_root

KNOWN_COMMANDS = {
    "create_client": ("client_id", "firstname", "lastname", "email"),
    "update_client_firstname": ("client_id", "firstname"),
    "update_client_lastname": ("client_id", "lastname"),
    "update_client_email": ("client_id", "email"),
    "create_flight": ("flight_id", "datetime", "departure_iata_code", "arrival_iata_code", "aircraft_id"),
    "update_flight_datetime": ("flight_id", "datetime"),
    "delete_flight": ("flight_id",),
    "create_booking": ("flight_id", "client_id", "seat_number", "state"),
    "update_booking_seat": ("flight_id", "client_id", "seat_number"),
    "update_booking_state": ("flight_id", "client_id", "state"),
    "delete_booking": ("flight_id", "client_id"),
    "create_aircraft": ("aircraft_id", "brand", "seats"),
    "create_airport": ("iata_code", "name"),
}
TEXT_ARGS = ("firstname", "lastname", "email", "state", "departure_iata_code", "arrival_iata_code", "brand",
             "iata_code", "name")
BEFORE_BATCH = -1  # sequence number given to rows of the live tables


def _is(*names: str) -> Column:
    return F.col("command").isin(*names)


def local_reason(cmd: DataFrame) -> DataFrame:
    """Add ``local_reason``: checks that need no state (name, arguments, text rules)."""
    reason = F.when(~_is(*KNOWN_COMMANDS), F.lit("unknown_command"))
    for name, args in KNOWN_COMMANDS.items():
        missing = None
        for a in args:
            m = F.col(a).isNull()
            missing = m if missing is None else missing | m
        reason = reason.when((F.col("command") == name) & missing, F.lit("missing_argument"))
    bad = None
    for a in TEXT_ARGS:
        limit = MAX_AIRPORT_NAME if a == "name" else MAX_TEXT
        used = F.lit(False)
        for name, args in KNOWN_COMMANDS.items():
            if a in args:
                used = used | (F.col("command") == name)
        b = used & F.coalesce((F.char_length(a) > limit) | F.col(a).contains("#"), F.lit(False))
        bad = b if bad is None else bad | b
    reason = reason.when(bad, F.lit("bad_text"))
    return cmd.withColumn("local_reason", reason)


def _frozen(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


class _State:
    """Event tables of the current guess, all keyed and ordered by cmd_seq."""

    def __init__(self, cmd: DataFrame, accepted: DataFrame, tables: dict[str, DataFrame]):
        acc = _frozen(cmd.join(accepted.where("accepted").select("cmd_seq"), "cmd_seq", "left_semi"))
        self.acc = acc
        seq0 = F.lit(BEFORE_BATCH).cast("long")
        # Known-since tables: first moment a key exists (live tables exist before the batch).
        self.client_since = (
            tables["client"].select(F.col("id").alias("client_id"), seq0.alias("since"))
            .unionByName(acc.where(_is("create_client")).select("client_id", F.col("cmd_seq").alias("since")))
            .groupBy("client_id").agg(F.min("since").alias("client_since"))
        )
        self.aircraft_since = (
            tables["aircraft"].select(F.col("id").alias("aircraft_id"), seq0.alias("since"))
            .unionByName(acc.where(_is("create_aircraft")).select("aircraft_id", F.col("cmd_seq").alias("since")))
            .groupBy("aircraft_id").agg(F.min("since").alias("aircraft_since"))
        )
        self.airport_since = (
            tables["airport"].select("iata_code", seq0.alias("since"))
            .unionByName(acc.where(_is("create_airport")).select("iata_code", F.col("cmd_seq").alias("since")))
            .groupBy("iata_code").agg(F.min("since").alias("since"))
        )
        # Flight lifecycle: live rows, creates (live) and deletes (dead).
        self.flight_events = (
            tables["flight"].select(F.col("id").alias("_k"), seq0.alias("seq"), F.lit(True).alias("live"))
            .unionByName(acc.where(_is("create_flight")).select(
                F.col("flight_id").alias("_k"), F.col("cmd_seq").alias("seq"), F.lit(True).alias("live")))
            .unionByName(acc.where(_is("delete_flight")).select(
                F.col("flight_id").alias("_k"), F.col("cmd_seq").alias("seq"), F.lit(False).alias("live")))
        )
        self.flight_deletes = self.flight_events.where(~F.col("live")).select("_k", "seq", F.lit(True).alias("dead"))
        bkey = F.struct("flight_id", "client_id")
        self.booking_events = (
            tables["booking"].select(bkey.alias("_k"), seq0.alias("seq"), F.lit(True).alias("live"))
            .unionByName(acc.where(_is("create_booking")).select(
                bkey.alias("_k"), F.col("cmd_seq").alias("seq"), F.lit(True).alias("live")))
            .unionByName(acc.where(_is("delete_booking")).select(
                bkey.alias("_k"), F.col("cmd_seq").alias("seq"), F.lit(False).alias("live")))
        )
        # Seats set per booking, keyed by booking and by (flight, seat).
        seat_sets = (
            tables["booking"].select("flight_id", "client_id", "seat_number", seq0.alias("seq"))
            .unionByName(acc.where(_is("create_booking", "update_booking_seat")).select(
                "flight_id", "client_id", "seat_number", F.col("cmd_seq").alias("seq")))
        )
        self.seat_by_booking = seat_sets.select(bkey.alias("_k"), "seq", "seat_number")
        self.seat_by_place = seat_sets.select(F.struct("flight_id", "seat_number").alias("_k"), "seq", "client_id")
        email_sets = (
            tables["client"].select(F.col("id").alias("client_id"), "email", seq0.alias("seq"))
            .unionByName(acc.where(_is("create_client", "update_client_email")).select(
                "client_id", "email", F.col("cmd_seq").alias("seq")))
        )
        self.email_by_client = email_sets.select(F.col("client_id").alias("_k"), "seq", "email")
        self.email_by_value = email_sets.select(F.col("email").alias("_k"), "seq", "client_id")



def _asof(left: DataFrame, key: Column, right: DataFrame, carry: list[str], prefix: str) -> DataFrame:
    """Add ``prefix<c>`` from the newest ``right`` event of the same key before the row's cmd_seq."""
    lk = left.withColumn("_k", key).withColumn("seq", F.col("cmd_seq"))
    out = asof_latest(lk, right, key="_k", order=["seq"], carry=carry, inclusive=False)
    return out.select(*left.columns, *[F.col(f"_asof_{c}").alias(prefix + c) for c in carry])


def _booking_live_at(left: DataFrame, state: _State, flight: str, client: str, prefix: str) -> DataFrame:
    """Add ``<prefix>live``: the booking (flight, client) is live just before the row's cmd_seq."""
    probe = left.select("cmd_seq", F.col(flight).alias("_f"), F.col(client).alias("_c")).where(
        F.col("_f").isNotNull() & F.col("_c").isNotNull()
    ).withColumnRenamed("cmd_seq", "seq")
    b = probe.withColumn("_k", F.struct(F.col("_f").alias("flight_id"), F.col("_c").alias("client_id")))
    b = _frozen(asof_latest(b, state.booking_events, key="_k", order=["seq"], carry=["seq", "live"]))
    b = b.withColumnRenamed("_asof_seq", "_bseq").withColumnRenamed("_asof_live", "_blive").drop("_k")
    b = b.withColumn("_k", F.col("_f"))
    b = asof_latest(b, state.flight_deletes, key="_k", order=["seq"], carry=["seq"])
    live = F.coalesce(F.col("_blive"), F.lit(False)) & (
        F.col("_asof_seq").isNull() | (F.col("_asof_seq") < F.col("_bseq"))
    )
    res = b.select(F.col("seq").alias("cmd_seq"), F.col("_f").alias(flight), F.col("_c").alias(client),
                   live.alias(prefix + "live"))
    return left.join(res, ["cmd_seq", flight, client], "left")


def decide(cmd: DataFrame, accepted: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One round: decide every command from the previous round's accepted commands.

    ``cmd`` carries ``local_reason``; returns (cmd_seq, accepted, reason)."""
    st = _State(cmd, accepted, tables)
    c = cmd.join(st.client_since, "client_id", "left").join(st.aircraft_since, "aircraft_id", "left")
    dep = st.airport_since.select(F.col("iata_code").alias("departure_iata_code"), F.col("since").alias("dep_since"))
    arr = st.airport_since.select(F.col("iata_code").alias("arrival_iata_code"), F.col("since").alias("arr_since"))
    own = st.airport_since.select("iata_code", F.col("since").alias("own_since"))
    c = c.join(dep, "departure_iata_code", "left").join(arr, "arrival_iata_code", "left").join(own, "iata_code", "left")
    seq = F.col("cmd_seq")
    c = c.withColumn("client_known", F.coalesce(F.col("client_since") < seq, F.lit(False)))
    c = c.withColumn("aircraft_known", F.coalesce(F.col("aircraft_since") < seq, F.lit(False)))
    c = c.withColumn("airports_known", F.coalesce((F.col("dep_since") < seq) & (F.col("arr_since") < seq), F.lit(False)))
    c = c.withColumn("airport_known", F.coalesce(F.col("own_since") < seq, F.lit(False)))
    c = _frozen(c)
    # Flight live just before the command.
    c = _frozen(_asof(c, F.col("flight_id"), st.flight_events, ["live"], "flight_"))
    c = c.withColumn("flight_live", F.coalesce(F.col("flight_live"), F.lit(False)))
    # Booking (flight, client) live just before the command.
    c = _frozen(_booking_live_at(c, st, "flight_id", "client_id", "booking_"))
    c = c.withColumn("booking_live", F.coalesce(F.col("booking_live"), F.lit(False)))
    # Email held by another client just before the command.
    c = _frozen(_asof(c, F.col("email"), st.email_by_value, ["client_id", "seq"], "holder_"))
    c = c.withColumn("_hk", F.col("holder_client_id"))
    h = c.select("cmd_seq", "_hk").where(F.col("_hk").isNotNull())
    h = _frozen(_asof(h, F.col("_hk"), st.email_by_client, ["email"], "holder_now_"))
    c = _frozen(c.join(h.select("cmd_seq", "holder_now_email"), "cmd_seq", "left"))
    email_taken = (
        F.col("holder_client_id").isNotNull() & (F.col("holder_client_id") != F.col("client_id"))
        & F.coalesce(F.col("holder_now_email") == F.col("email"), F.lit(False))
    )
    # Seat held by another live booking of the flight just before the command.
    c = _frozen(_asof(c, F.struct("flight_id", "seat_number"), st.seat_by_place, ["client_id"], "seat_holder_"))
    sh = c.select("cmd_seq", "flight_id", F.col("seat_holder_client_id").alias("holder")).where(
        F.col("holder").isNotNull()
    )
    sh = _frozen(_booking_live_at(sh, st, "flight_id", "holder", "holder_"))
    sh = _frozen(_asof(sh, F.struct("flight_id", F.col("holder").alias("client_id")), st.seat_by_booking,
                       ["seat_number"], "holder_"))
    c = c.join(sh.select("cmd_seq", "holder_live", "holder_seat_number"), "cmd_seq", "left")
    seat_taken = (
        F.col("seat_holder_client_id").isNotNull() & (F.col("seat_holder_client_id") != F.col("client_id"))
        & F.coalesce(F.col("holder_live"), F.lit(False))
        & F.coalesce(F.col("holder_seat_number") == F.col("seat_number"), F.lit(False))
    )
    reason = (
        F.when(F.col("local_reason").isNotNull(), F.col("local_reason"))
        .when(_is("create_client") & F.col("client_known"), F.lit("exists"))
        .when(_is("update_client_firstname", "update_client_lastname", "update_client_email") & ~F.col("client_known"),
              F.lit("missing"))
        .when(_is("create_client", "update_client_email") & email_taken, F.lit("email_taken"))
        .when(_is("create_flight") & F.col("flight_live"), F.lit("exists"))
        .when(_is("update_flight_datetime", "delete_flight") & ~F.col("flight_live"), F.lit("missing"))
        .when(_is("create_flight") & ~F.col("airports_known"), F.lit("unknown_airport"))
        .when(_is("create_flight") & (F.col("departure_iata_code") == F.col("arrival_iata_code")), F.lit("same_airports"))
        .when(_is("create_flight") & ~F.col("aircraft_known"), F.lit("unknown_aircraft"))
        .when(_is("create_booking") & F.col("booking_live"), F.lit("exists"))
        .when(_is("update_booking_seat", "update_booking_state", "delete_booking") & ~F.col("booking_live"),
              F.lit("missing"))
        .when(_is("create_booking") & ~F.col("flight_live"), F.lit("missing_flight"))
        .when(_is("create_booking") & ~F.col("client_known"), F.lit("missing_client"))
        .when(_is("create_booking", "update_booking_seat") & seat_taken, F.lit("seat_taken"))
        .when(_is("create_aircraft") & F.col("aircraft_known"), F.lit("exists"))
        .when(_is("create_airport") & F.col("airport_known"), F.lit("exists"))
    )
    return c.select("cmd_seq", reason.isNull().alias("accepted"), reason.alias("reason"))


def _touched(cmd: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The live rows that a decision can depend on: clients that the batch names or whose email
    it asks for, and the flights it names with all their bookings."""
    def named(column: str, alias: str) -> DataFrame:
        return cmd.where(F.col(column).isNotNull()).select(F.col(column).alias(alias)).distinct()

    clients = tables["client"].select("id", "email")
    by_id = clients.join(named("client_id", "id"), "id", "left_semi")
    by_email = clients.join(named("email", "email"), "email", "left_semi").select("id", "email")
    return {
        **tables,
        "client": _frozen(by_id.unionByName(by_email).distinct()),
        "flight": _frozen(tables["flight"].join(named("flight_id", "id"), "id", "left_semi")),
        "booking": _frozen(tables["booking"].join(named("flight_id", "flight_id"), "flight_id", "left_semi")),
    }


def apply_in_order(commands: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Decide every command of ``commands`` as the sequential, in-order application would.

    ``tables`` holds the live tables: client, flight, booking, aircraft, airport.
    Returns (cmd_seq, accepted, reason)."""
    cmd = _frozen(local_reason(commands))
    tables = _touched(cmd, tables)
    guess = _frozen(cmd.select("cmd_seq", F.col("local_reason").isNull().alias("accepted")))
    # Round r settles every command whose chain of earlier dependencies is shorter
    # than r, so more rounds than commands would mean a decision depends on itself.
    bound = cmd.count() + 1
    for _ in range(bound + 1):
        decided = _frozen(decide(cmd, guess, tables))
        changed = decided.join(guess.withColumnRenamed("accepted", "_before"), "cmd_seq").where(
            F.col("accepted") != F.col("_before")
        )
        if changed.isEmpty():
            return decided
        guess = decided.select("cmd_seq", "accepted")
    raise RuntimeError("command decisions did not settle; a decision depends on itself")


def outputs(commands: DataFrame, decided: DataFrame, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The new live tables and the change events of a decided batch."""
    accepted = _frozen(commands.join(decided.where("accepted").select("cmd_seq"), "cmd_seq", "left_semi"))
    events = _frozen(command_events(accepted, tables))
    return apply_events(tables, events), events
