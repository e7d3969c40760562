"""Hotel bookings: validation, pricing, reports and changes that cascade over several tables.

Dimension tables (rooms, room types, services) are small, but guests and bookings grow with the
business, so no join here is hinted to broadcast: adaptive execution turns a sort-merge join into
a broadcast join at run time when the measured side is below the broadcast threshold. Reports
aggregate the large side on its join key first, so only one row per key crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.logtext import strip_ws
from quarry.operators.matching import nearest_words
from quarry.operators.ordering import with_global_index
from quarry.session import ensure_checkpoint_dir

MONEY = "decimal(18,2)"
NAME_LIMIT = 100
EMAIL_LIMIT = 200
PHONE_LIMIT = 50
ROOM_NUMBER_LIMIT = 20
# An email shaped x@y.z with no white space anywhere (the guest form's rule).
EMAIL_RE = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


# ---------------------------------------------------------------- simple reads


def lookup(table: DataFrame, key: str, ids: Sequence, condition: Column | None = None) -> DataFrame:
    """Rows whose ``key`` is one of ``ids`` or that satisfy ``condition``, each row once."""
    pred = F.col(key).isin(list(ids)) if ids else F.lit(False)
    if condition is not None:
        # A null condition drops the row as false does; left bare so the filter reaches the scan.
        pred = pred | condition
    return table.where(pred)


def select_rows(table: DataFrame, condition: str, **values) -> DataFrame:
    """Rows that satisfy a condition written in SQL, with ``:name`` for each of ``values``.

    Values are bound as typed literals and never become part of the text, so nothing in them is read as SQL.
    """
    text = condition.replace("{", "{{").replace("}", "}}")
    return table.sparkSession.sql(f"SELECT * FROM {{rows}} WHERE {text}", args=values, rows=table)


def suggest_emails(searches: DataFrame, guests: DataFrame) -> DataFrame:
    """For each search (guest_id, typed) the stored address that differs by at most two letters, the nearest first.

    Addresses count without white space around them and in lower case; of equally near ones the first in binary order
    is suggested. Searches without one keep a null suggestion.
    """
    known = guests.select(F.lower(strip_ws(F.col("email"))).alias("word"), F.lit(0).alias("rank")).where("word <> ''")
    found = nearest_words(searches.select(F.col("typed").alias("word")), known).withColumnRenamed("word", "typed")
    return searches.join(found, "typed", "left").select("guest_id", "typed", "suggestion", "distance")


def room_catalog(rooms: DataFrame, room_types: DataFrame) -> DataFrame:
    """Each room whose type exists, with the type's name and base price."""
    types = room_types.select("room_type_id", F.col("name").alias("type_name"), "base_price")
    return rooms.join(types, "room_type_id").select("room_id", "room_number", "room_type_id", "type_name", "base_price")


def guest_bookings(bookings: DataFrame, guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Bookings whose guest and room exist, with guest name, email and room number."""
    g = guests.select("guest_id", "first_name", "last_name", "email")
    r = rooms.select("room_id", "room_number")
    return bookings.join(g, "guest_id").join(r, "room_id").select(
        "booking_id", "first_name", "last_name", "email", "room_number", "check_in", "check_out", "total_price"
    )


def booking_details(
    bookings: DataFrame, lines: DataFrame, guests: DataFrame, rooms: DataFrame, services: DataFrame
) -> DataFrame:
    """Each booking with display names and its service lines (ordered by line_id) nested in an array.

    A failed lookup shows 'ID: <id>'. Lines are gathered per booking, a group bounded by the
    services of one stay.
    """
    svc = services.select("service_id", F.col("name").alias("__svc_name"))
    named = lines.join(svc, "service_id", "left").select(
        "booking_id",
        F.struct(
            F.col("line_id"),
            F.coalesce(F.col("__svc_name"), F.concat(F.lit("ID: "), F.col("service_id").cast("string"))).alias(
                "service_name"
            ),
            F.col("service_date"),
            F.col("sub_total"),
        ).alias("line"),
    )
    nested = named.groupBy("booking_id").agg(F.sort_array(F.collect_list("line")).alias("services"))
    g = guests.select("guest_id", F.concat_ws(" ", "first_name", "last_name").alias("__guest"))
    r = rooms.select("room_id", F.col("room_number").alias("__room"))
    empty = F.array().cast("array<struct<line_id:bigint,service_name:string,service_date:date,sub_total:decimal(18,2)>>")
    return (
        bookings.join(g, "guest_id", "left")
        .join(r, "room_id", "left")
        .join(nested, "booking_id", "left")
        .select(
            "booking_id",
            F.coalesce("__guest", F.concat(F.lit("ID: "), F.col("guest_id").cast("string"))).alias("guest_name"),
            F.coalesce("__room", F.concat(F.lit("ID: "), F.col("room_id").cast("string"))).alias("room_number"),
            "check_in",
            "check_out",
            "total_price",
            F.coalesce("services", empty).alias("services"),
        )
    )


# ---------------------------------------------------------------- reports


def revenue_by_room_type(room_types: DataFrame, rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booking count and revenue per room type name; types with rooms but no bookings show zeros."""
    per_room = bookings.groupBy("room_id").agg(
        F.count("booking_id").alias("__n"), F.sum("total_price").alias("__rev")
    )
    typed = rooms.select("room_id", "room_type_id").join(room_types.select("room_type_id", "name"), "room_type_id")
    return (
        typed.join(per_room, "room_id", "left")
        .groupBy(F.col("name").alias("room_type"))
        .agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("booking_count"),
            F.coalesce(F.sum("__rev"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        )
    )


def service_usage(services: DataFrame, lines: DataFrame) -> DataFrame:
    """Usage count and revenue per service; unused services show zeros, unknown services are ignored."""
    per_service = lines.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("sub_total").alias("__rev")
    )
    return services.join(per_service, "service_id", "left").select(
        "service_id",
        F.col("name").alias("service_name"),
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("usage_count"),
        F.coalesce("__rev", F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
    )


def stay_nights(check_in: Column, check_out: Column) -> Column:
    """Nights charged for a stay: whole days between the two, at least 1."""
    return F.greatest(F.lit(1), F.datediff(check_out, check_in))


def guest_spend(guests: DataFrame, bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per guest with bookings: count, nights, money spent on stays and on services, last check-in.

    Lines are summed per booking before they meet the bookings, and bookings are summed per guest
    with partial aggregation, so a corporate guest with a huge share of bookings costs no more
    than any other key.
    """
    line_sums = lines.groupBy("booking_id").agg(F.sum("sub_total").alias("__svc"))
    known = bookings.join(guests.select("guest_id"), "guest_id", "left_semi")
    return (
        known.join(line_sums, "booking_id", "left")
        .groupBy("guest_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum(stay_nights(F.col("check_in"), F.col("check_out"))).cast("bigint").alias("nights"),
            F.sum("total_price").cast("decimal(28,2)").alias("total_spent"),
            F.coalesce(F.sum("__svc"), F.lit(0)).cast("decimal(28,2)").alias("service_spent"),
            F.max("check_in").alias("last_check_in"),
        )
    )


# ---------------------------------------------------------------- validation


def validate_guests(rows: DataFrame, strict: bool = False, as_of=None) -> DataFrame:
    """Add ``reject_reason`` (the first failing rule, or null) and ``valid``.

    Rules: first and last name not blank; names at most 100 characters, email 200 and phone 50;
    in strict mode also an email shaped x@y.z and a birth date before ``as_of``.
    """
    blank = r"(?U)^\s*\z"
    too_long = (
        (F.length("first_name") > NAME_LIMIT)
        | (F.length("last_name") > NAME_LIMIT)
        | (F.coalesce(F.length("email"), F.lit(0)) > EMAIL_LIMIT)
        | (F.coalesce(F.length("phone"), F.lit(0)) > PHONE_LIMIT)
    )
    reason = (
        F.when(F.col("first_name").isNull() | F.col("first_name").rlike(blank), F.lit("first_name"))
        .when(F.col("last_name").isNull() | F.col("last_name").rlike(blank), F.lit("last_name"))
        .when(too_long, F.lit("too_long"))
    )
    if strict:
        day = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
        reason = reason.when(~F.coalesce(F.col("email").rlike(EMAIL_RE), F.lit(False)), F.lit("email")).when(
            ~F.coalesce(F.col("date_of_birth") < day, F.lit(False)), F.lit("birth_date")
        )
    return rows.withColumn("reject_reason", reason).withColumn("valid", F.col("reject_reason").isNull())


def validate_rooms(batch: DataFrame, rooms: DataFrame, room_types: DataFrame) -> DataFrame:
    """Check a batch of new or edited rooms; adds ``reject_reason`` and ``valid``.

    A row with a null ``room_id`` is new; any other row edits that room and may keep its own
    number. Checks in order: number not blank ('room_number'), at most 20 characters
    ('too_long'), not used by another room of the table ('number_taken') or of the batch
    ('duplicate_in_batch'), type id positive and existing ('room_type').
    """
    taken = rooms.select(F.col("room_number").alias("__taken"), F.col("room_id").alias("__owner"))
    keys = batch.select("room_id", "room_number").distinct()
    clash = (
        keys.join(taken, keys["room_number"] == taken["__taken"])
        .where(keys["room_id"].isNull() | (keys["room_id"] != taken["__owner"]))
        .select(F.col("room_id").alias("__cid"), F.col("room_number").alias("__cnum"))
        .distinct()
        .withColumn("__clash", F.lit(True))
    )
    in_batch = batch.groupBy("room_number").agg(F.count(F.lit(1)).alias("__dups"))
    types = room_types.select("room_type_id").distinct().withColumn("__type_ok", F.lit(True))
    hit = batch["room_id"].eqNullSafe(clash["__cid"]) & batch["room_number"].eqNullSafe(clash["__cnum"])
    checked = batch.join(clash, hit, "left").drop("__cid", "__cnum").join(in_batch, "room_number", "left").join(
        types, "room_type_id", "left"
    )
    reason = (
        F.when(F.col("room_number").isNull() | F.col("room_number").rlike(r"(?U)^\s*\z"), F.lit("room_number"))
        .when(F.length("room_number") > ROOM_NUMBER_LIMIT, F.lit("too_long"))
        .when(F.col("__clash").isNotNull(), F.lit("number_taken"))
        .when(F.col("__dups") > 1, F.lit("duplicate_in_batch"))
        .when((F.col("room_type_id") <= 0) | F.col("__type_ok").isNull(), F.lit("room_type"))
    )
    return (
        checked.withColumn("reject_reason", reason)
        .withColumn("valid", F.col("reject_reason").isNull())
        .drop("__clash", "__dups", "__type_ok")
    )


def _bad_service_requests(requests: DataFrame, services: DataFrame) -> DataFrame:
    asked = requests.select("request_id", F.explode("service_ids").alias("service_id"))
    return (
        asked.join(services.select("service_id"), "service_id", "left_anti")
        .select("request_id")
        .distinct()
        .withColumn("__bad_service", F.lit(True))
    )


def validate_bookings(requests: DataFrame, guests: DataFrame, rooms: DataFrame, services: DataFrame) -> DataFrame:
    """Add ``reject_reason`` ('dates', 'room', 'guest', 'service' or null) and ``valid`` to requests."""
    room_ok = rooms.select("room_id").distinct().withColumn("__room_ok", F.lit(True))
    guest_ok = guests.select("guest_id").distinct().withColumn("__guest_ok", F.lit(True))
    checked = (
        requests.join(room_ok, "room_id", "left")
        .join(guest_ok, "guest_id", "left")
        .join(_bad_service_requests(requests, services), "request_id", "left")
    )
    reason = (
        F.when(~F.coalesce(F.col("check_in") < F.col("check_out"), F.lit(False)), F.lit("dates"))
        .when(F.col("__room_ok").isNull(), F.lit("room"))
        .when(F.col("__guest_ok").isNull(), F.lit("guest"))
        .when(F.col("__bad_service").isNotNull(), F.lit("service"))
    )
    return (
        checked.withColumn("reject_reason", reason)
        .withColumn("valid", F.col("reject_reason").isNull())
        .drop("__room_ok", "__guest_ok", "__bad_service")
    )


# ---------------------------------------------------------------- pricing


def request_nights(check_in: Column, check_out: Column) -> Column:
    """Whole 24-hour days between two timestamps, at least 1 (15:00 on the 1st to 10:00 on the 4th is 2)."""
    return F.greatest(F.lit(1), F.timestamp_diff("DAY", check_in, check_out)).cast("int")


def service_lines(requests: DataFrame, services: DataFrame) -> DataFrame:
    """One line per element of ``service_ids`` (repeats kept), priced at today's service price.

    Columns: request_id, pos (0-based place in the list), service_id, service_date, sub_total.
    """
    asked = requests.select(
        "request_id", F.to_date("check_in").alias("service_date"), F.posexplode("service_ids").alias("pos", "service_id")
    )
    return asked.join(services.select("service_id", F.col("price").alias("sub_total")), "service_id").select(
        "request_id", "pos", "service_id", "service_date", "sub_total"
    )


def price_bookings(valid: DataFrame, rooms: DataFrame, room_types: DataFrame, services: DataFrame) -> DataFrame:
    """Price valid requests: base price per night plus every requested service at its current price."""
    room_price = rooms.select("room_id", "room_type_id").join(room_types.select("room_type_id", "base_price"), "room_type_id")
    svc_total = service_lines(valid, services).groupBy("request_id").agg(F.sum("sub_total").alias("__svc"))
    nights = request_nights(F.col("check_in"), F.col("check_out"))
    priced = (
        valid.join(room_price.select("room_id", "base_price"), "room_id")
        .join(svc_total, "request_id", "left")
        .withColumn("nights", nights)
        .withColumn("room_total", (F.col("base_price") * F.col("nights")).cast(MONEY))
        .withColumn("services_total", F.coalesce(F.col("__svc"), _zero()).cast(MONEY))
        .withColumn("total_price", (F.col("room_total") + F.col("services_total")).cast(MONEY))
    )
    return priced.drop("__svc", "base_price")


# ---------------------------------------------------------------- table changes


def latest_per_key(changes: DataFrame, key: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split changes into the winner per key (greatest ``order``) and the superseded rest.

    ``max_by`` over a struct keeps the aggregation partial, so a hot key is reduced on the map
    side instead of gathered in one task.
    """
    rank = F.struct(*[F.col(c) for c in order])
    winners = changes.groupBy(key).agg(F.max_by(F.struct(*changes.columns), rank).alias("__w")).select("__w.*")
    losers = changes.join(winners.select(*order, key), [key, *order], "left_anti")
    return winners, losers


def upsert_rows(table: DataFrame, changes: DataFrame, key: str, order: Sequence[str], next_id: int) -> dict[str, DataFrame]:
    """Insert or replace rows, the last change per key winning.

    A change with a null ``key`` inserts a new row, numbered from ``next_id`` in ``order``; any
    other change replaces the whole row of that key, and a change to an unknown key is rejected.
    Returns the new table, the applied changes and the rejected or superseded ones with a reason.
    """
    cols = table.columns
    updates = changes.where(F.col(key).isNotNull())
    inserts = changes.where(F.col(key).isNull())
    winners, superseded = latest_per_key(updates, key, order)
    known = winners.join(table.select(key), key, "left_semi")
    unknown = winners.join(table.select(key), key, "left_anti")
    numbered = with_global_index(inserts.drop(key), list(order), col=key, start=next_id)
    new_table = table.join(known.select(key), key, "left_anti").unionByName(known.select(*cols)).unionByName(
        numbered.select(*cols)
    )
    rejected = unknown.withColumn("reason", F.lit("unknown_key")).unionByName(
        superseded.withColumn("reason", F.lit("superseded"))
    )
    return {"table": new_table, "applied": known.unionByName(numbered.select(*known.columns)), "rejected": rejected}


def cascade_delete(guests: DataFrame, bookings: DataFrame, lines: DataFrame, doomed_guests: DataFrame) -> dict[str, DataFrame]:
    """Delete guests, their bookings and those bookings' lines.

    Returns the three new tables and ``deleted`` (table_name, id) listing every removed row.
    """
    gone_g = doomed_guests.select("guest_id").distinct()
    gone_b = bookings.join(gone_g, "guest_id", "left_semi").select("booking_id")
    gone_l = lines.join(gone_b, "booking_id", "left_semi").select("line_id")
    deleted = (
        guests.join(gone_g, "guest_id", "left_semi").select(F.lit("guests").alias("table_name"), F.col("guest_id").alias("id"))
        .unionByName(gone_b.select(F.lit("bookings").alias("table_name"), F.col("booking_id").alias("id")))
        .unionByName(gone_l.select(F.lit("booking_lines").alias("table_name"), F.col("line_id").alias("id")))
    )
    return {
        "guests": guests.join(gone_g, "guest_id", "left_anti"),
        "bookings": bookings.join(gone_g, "guest_id", "left_anti"),
        "booking_lines": lines.join(gone_b, "booking_id", "left_anti"),
        "deleted": deleted,
    }


def restrict_delete(rooms: DataFrame, bookings: DataFrame, keys: DataFrame) -> dict[str, DataFrame]:
    """Delete rooms that no booking refers to; every key gets 'deleted', 'in_use' or 'not_found'."""
    k = keys.select("room_id").distinct()
    exists = rooms.select("room_id").withColumn("__exists", F.lit(True))
    used = bookings.select("room_id").distinct().withColumn("__used", F.lit(True))
    status = k.join(exists, "room_id", "left").join(used, "room_id", "left").select(
        "room_id",
        F.when(F.col("__exists").isNull(), F.lit("not_found"))
        .when(F.col("__used").isNotNull(), F.lit("in_use"))
        .otherwise(F.lit("deleted"))
        .alias("status"),
    )
    removed = status.where(F.col("status") == "deleted").select("room_id")
    return {"status": status, "rooms": rooms.join(removed, "room_id", "left_anti")}


def create_bookings(
    requests: DataFrame,
    bookings: DataFrame,
    lines: DataFrame,
    guests: DataFrame,
    rooms: DataFrame,
    room_types: DataFrame,
    services: DataFrame,
) -> dict[str, DataFrame]:
    """Validate and price new booking requests (null booking_id) and build the new tables.

    New booking ids are ``max existing id + request_id``: unique, above every stored id, and
    computed without numbering rows. New line ids follow the same rule per (request, place).
    """
    new = requests.where(F.col("booking_id").isNull())
    checked = validate_bookings(new, guests, rooms, services)
    valid = checked.where("valid")
    priced = price_bookings(valid, rooms, room_types, services)
    top = bookings.agg(F.coalesce(F.max("booking_id"), F.lit(0)).alias("__top_b"))
    line_top = lines.agg(F.coalesce(F.max("line_id"), F.lit(0)).alias("__top_l"))
    widest = new.agg(F.coalesce(F.max(F.size("service_ids")), F.lit(0)).alias("__wide"))
    consts = top.crossJoin(line_top).crossJoin(widest)
    created = priced.crossJoin(F.broadcast(consts)).select(
        "request_id",
        (F.col("__top_b") + F.col("request_id")).alias("booking_id"),
        "guest_id",
        "room_id",
        F.to_date("check_in").alias("check_in"),
        F.to_date("check_out").alias("check_out"),
        "total_price",
        F.coalesce(F.size("service_ids"), F.lit(0)).cast("int").alias("n_lines"),
        "__top_l",
        "__wide",
    )
    # size() of a null list is -1 when legacy sizeOfNull is set; clamp for safety.
    created = created.withColumn("n_lines", F.greatest(F.col("n_lines"), F.lit(0)))
    new_lines = service_lines(valid, services).join(
        created.select("request_id", "booking_id", "__top_l", "__wide"), "request_id"
    ).select(
        (F.col("__top_l") + (F.col("request_id") - 1) * F.greatest(F.col("__wide"), F.lit(1)) + F.col("pos") + 1).alias(
            "line_id"
        ),
        "booking_id",
        "service_id",
        "service_date",
        "sub_total",
    )
    booking_cols = ["booking_id", "guest_id", "room_id", "check_in", "check_out", "total_price"]
    return {
        "created": created.drop("__top_l", "__wide"),
        "bookings": bookings.unionByName(created.select(*booking_cols)),
        "booking_lines": lines.unionByName(new_lines),
        "rejected": checked.where(~F.col("valid")).select("request_id", F.col("reject_reason").alias("reason")),
    }


def update_bookings(
    requests: DataFrame,
    bookings: DataFrame,
    lines: DataFrame,
    guests: DataFrame,
    rooms: DataFrame,
    room_types: DataFrame,
    services: DataFrame,
) -> dict[str, DataFrame]:
    """Apply change requests: the latest request per booking replaces guest, room, dates and lines.

    The winner (latest submitted_at, then highest request_id) applies when the booking exists and
    the request passes validation; its total is repriced at today's prices and all old lines are
    replaced. Superseded, unknown and invalid requests are listed with a reason.
    """
    changes = requests.where(F.col("booking_id").isNotNull())
    winners, superseded = latest_per_key(changes, "booking_id", ["submitted_at", "request_id"])
    known = winners.join(bookings.select("booking_id"), "booking_id", "left_semi")
    unknown = winners.join(bookings.select("booking_id"), "booking_id", "left_anti")
    checked = validate_bookings(known, guests, rooms, services)
    valid = checked.where("valid")
    priced = price_bookings(valid, rooms, room_types, services)
    applied = priced.select(
        "booking_id",
        "request_id",
        "guest_id",
        "room_id",
        F.to_date("check_in").alias("check_in"),
        F.to_date("check_out").alias("check_out"),
        "total_price",
        F.greatest(F.coalesce(F.size("service_ids"), F.lit(0)), F.lit(0)).cast("int").alias("n_lines"),
    )
    line_top = lines.agg(F.coalesce(F.max("line_id"), F.lit(0)).alias("__top_l"))
    widest = changes.agg(F.coalesce(F.max(F.size("service_ids")), F.lit(0)).alias("__wide"))
    consts = F.broadcast(line_top.crossJoin(widest))
    new_lines = (
        service_lines(valid, services)
        .join(applied.select("request_id", "booking_id"), "request_id")
        .crossJoin(consts)
        .select(
            (F.col("__top_l") + (F.col("request_id") - 1) * F.greatest(F.col("__wide"), F.lit(1)) + F.col("pos") + 1).alias(
                "line_id"
            ),
            "booking_id",
            "service_id",
            "service_date",
            "sub_total",
        )
    )
    booking_cols = ["booking_id", "guest_id", "room_id", "check_in", "check_out", "total_price"]
    touched = applied.select("booking_id")
    rejected = (
        superseded.select("request_id", F.lit("superseded").alias("reason"))
        .unionByName(unknown.select("request_id", F.lit("unknown_booking").alias("reason")))
        .unionByName(checked.where(~F.col("valid")).select("request_id", F.col("reject_reason").alias("reason")))
    )
    return {
        "applied": applied,
        "bookings": bookings.join(touched, "booking_id", "left_anti").unionByName(applied.select(*booking_cols)),
        "booking_lines": lines.join(touched, "booking_id", "left_anti").unionByName(new_lines),
        "rejected": rejected,
    }


def reprice_upcoming(
    bookings: DataFrame, lines: DataFrame, rooms: DataFrame, room_types: DataFrame, services: DataFrame, as_of: str
) -> dict[str, DataFrame]:
    """Reprice the bookings that begin on or after ``as_of`` at today's prices.

    Every line gets its service's price; the total is the price of the room's type for each night, one at least, and
    that of the lines. Returns the ``bookings`` and ``booking_lines`` that change, whole and with their new prices,
    ``changed`` (booking_id, old_total, new_total, lines_changed), and ``unpriced`` (booking_id, reason): bookings that stay as
    they are because their room, its type or a service doesn't exist.
    """
    upcoming = bookings.where(F.col("check_in") >= F.lit(as_of).cast("date"))
    priced_lines = lines.join(upcoming.select("booking_id"), "booking_id", "left_semi").join(
        services.select("service_id", F.col("price").cast(MONEY).alias("price")), "service_id", "left"
    )
    differs = ~F.col("sub_total").eqNullSafe(F.col("price"))
    by_booking = priced_lines.groupBy("booking_id").agg(
        F.sum("price").alias("services_total"), F.count_if(differs).alias("lines_changed"), F.bool_or(F.col("price").isNull()).alias("no_service")
    )
    nights = F.greatest(F.lit(1), F.datediff("check_out", "check_in"))
    reason = (
        F.when(F.col("room_type_id").isNull(), "unknown_room").when(F.col("base_price").isNull(), "unknown_room_type").when(F.col("no_service"), "unknown_service")
    )
    checked = (
        upcoming.join(rooms.select("room_id", "room_type_id"), "room_id", "left")
        .join(room_types.select("room_type_id", "base_price"), "room_type_id", "left")
        .join(by_booking, "booking_id", "left")
        .withColumns({"reason": reason, "new_total": (F.col("base_price") * nights + F.coalesce("services_total", _zero())).cast(MONEY)})
        .withColumn("lines_changed", F.coalesce("lines_changed", F.lit(0)))
    )
    changed = checked.where(F.col("reason").isNull() & (~F.col("new_total").eqNullSafe(F.col("total_price")) | (F.col("lines_changed") > 0)))
    new_lines = priced_lines.where(differs).join(changed.select("booking_id"), "booking_id", "left_semi").withColumn("sub_total", F.col("price"))
    return {
        "bookings": changed.withColumn("total_price", F.col("new_total")).select(bookings.columns),
        "booking_lines": new_lines.select(lines.columns),
        "changed": changed.select("booking_id", F.col("total_price").alias("old_total"), "new_total", "lines_changed"),
        "unpriced": checked.where(F.col("reason").isNotNull()).select("booking_id", "reason"),
    }


def import_records(table: DataFrame, batch: DataFrame, checked: DataFrame, next_id: int, key: str, order: Sequence[str]):
    """All-or-nothing import: returns (report, new table or None, rejected rows).

    ``checked`` is the batch with ``valid`` and ``reject_reason``; one invalid row rejects the whole
    batch. Accepted rows are appended with new ids from ``next_id`` in ``order``.
    """
    counts = checked.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("invalid_rows")
    ).first()
    rows, invalid = int(counts["rows"]), int(counts["invalid_rows"])
    accepted = invalid == 0
    rejected = checked.where(~F.col("valid"))
    new_table = None
    if accepted and rows > 0:
        numbered = with_global_index(batch.drop(key), list(order), col=key, start=next_id)
        new_table = table.unionByName(numbered.select(*table.columns))
    report = {"accepted": accepted, "rows": rows, "invalid_rows": invalid, "imported": rows if accepted else 0}
    return report, new_table, rejected


def import_room_batches(batches: DataFrame, rooms: DataFrame, room_types: DataFrame) -> dict[str, DataFrame]:
    """Import batches of rooms one after another in the order of their names, each whole or not at all.

    ``batches`` has batch, room_number and room_type_id. A row is invalid if its number is blank, too long,
    used by a room (of ``rooms`` or of a batch accepted before) or by another row of its batch, or if its
    type is unknown. Returns the new ``rooms``, the ``invalid`` rows with a reason, and a ``report`` per batch.

    Batches that are valid by themselves only compete for numbers. In each pass, those that come first for
    all their numbers are accepted and every other one that wants such a number is refused, so the
    passes follow the longest chain of competing batches, not their number.
    """
    ensure_checkpoint_dir(batches.sparkSession)
    marked = lambda rows, name: rows.distinct().withColumn(name, F.lit(True))
    twice = batches.groupBy("batch", "room_number").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    checked = (
        batches.join(marked(rooms.select("room_number"), "taken"), "room_number", "left")
        .join(marked(twice, "twice"), ["batch", "room_number"], "left")
        .join(marked(room_types.select("room_type_id"), "known"), "room_type_id", "left")
    )
    reason = (
        F.when(F.col("room_number").isNull() | F.col("room_number").rlike(r"(?U)^\s*\z"), "room_number")
        .when(F.length("room_number") > ROOM_NUMBER_LIMIT, "too_long")
        .when(F.col("taken"), "number_taken")
        .when(F.col("twice"), "duplicate_in_batch")
        .when(F.col("known").isNull() | (F.col("room_type_id") <= 0), "room_type")
    )
    checked = checked.select(*batches.columns, reason.alias("reason")).checkpoint()

    refused = checked.where("reason IS NOT NULL").select("batch").distinct()
    open_ = checked.join(refused, "batch", "left_anti").select("batch", "room_number").checkpoint()
    accepted = open_.limit(0)
    while not open_.isEmpty():
        first = open_.groupBy("room_number").agg(F.min("batch").alias("first"))
        won = open_.join(first, "room_number").groupBy("batch").agg(F.every(F.col("batch") == F.col("first")).alias("won")).where("won")
        numbers = open_.join(won, "batch", "left_semi").checkpoint()
        accepted = accepted.unionByName(numbers).checkpoint()
        decided = open_.join(numbers.select("room_number"), "room_number", "left_semi").select("batch").distinct()
        open_ = open_.join(decided, "batch", "left_anti").checkpoint()

    owner = accepted.select("room_number", F.col("batch").alias("owner"))
    late = F.when(F.col("owner") < F.col("batch"), "number_taken")
    checked = checked.join(owner, "room_number", "left").withColumn("reason", F.coalesce("reason", late))
    report = checked.groupBy("batch").agg(F.count("*").alias("rows"), F.count("reason").alias("invalid_rows"))
    report = report.withColumn("accepted", F.col("invalid_rows") == 0).withColumn("imported", F.when(F.col("accepted"), F.col("rows")).otherwise(0))
    new = batches.join(accepted.select("batch").distinct(), "batch", "left_semi")
    top = rooms.agg(F.coalesce(F.max("room_id"), F.lit(0))).first()[0]
    new = with_global_index(new.drop("room_id"), ["batch", "room_number"], col="room_id", start=int(top) + 1)
    return {
        "rooms": rooms.unionByName(new.select(*rooms.columns)),
        "invalid": checked.where("reason IS NOT NULL").select("batch", "room_number", "room_type_id", "reason"),
        "report": report,
    }


def merge_duplicate_guests(guests: DataFrame, bookings: DataFrame) -> dict[str, DataFrame]:
    """Merge guests who are the same person into the one with the lowest id, and move their bookings there.

    The same person has the same first name, last name and email apart from case and outer white space; a
    guest who lacks one of them is merged with nobody. Returns the new ``guests`` and ``bookings``, and
    ``merged``: each removed guest with the id that stays and how many bookings moved.
    """
    person = ["first_name", "last_name", "email"]
    keyed = guests.select("guest_id", *[strip_ws(F.lower(c)).alias(c) for c in person])
    keyed = keyed.where(" AND ".join(f"{c} <> ''" for c in person))
    kept = keyed.groupBy(person).agg(F.min("guest_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    moves = keyed.join(kept, person).where("guest_id <> kept_id").select("guest_id", "kept_id")
    counts = bookings.groupBy("guest_id").agg(F.count("*").alias("bookings"))
    return {
        "guests": guests.join(moves, "guest_id", "left_anti"),
        "bookings": bookings.join(moves, "guest_id", "left").withColumn("guest_id", F.coalesce("kept_id", "guest_id")).select(*bookings.columns),
        "merged": moves.join(counts, "guest_id", "left").select("guest_id", "kept_id", F.coalesce("bookings", F.lit(0)).alias("bookings")),
    }


def nightly_occupancy(rooms: DataFrame, room_types: DataFrame, bookings: DataFrame) -> DataFrame:
    """Occupied and double-booked rooms of each type on every night on which any room is occupied.

    A stay takes the nights from check-in to the day before check-out, one at least. Rooms of unknown
    types are left out.
    """
    typed = rooms.join(room_types.select("room_type_id"), "room_type_id", "left_semi").select("room_id", "room_type_id")
    last = F.greatest("check_in", F.date_sub("check_out", 1))
    stays = bookings.join(typed, "room_id").select("room_type_id", "room_id", F.explode(F.sequence("check_in", last)).alias("night"))
    by_room = stays.groupBy("room_type_id", "night", "room_id").agg(F.count("*").alias("stays"))
    by_type = by_room.groupBy("room_type_id", "night").agg(F.count("*").alias("occupied"), F.count_if(F.col("stays") > 1).alias("double_booked"))
    types = typed.groupBy("room_type_id").agg(F.count("*").alias("rooms")).join(room_types.select("room_type_id", F.col("name").alias("room_type")), "room_type_id")
    # The report has a row for every night and type, also where none of the type is occupied.
    calendar = by_type.select("night").distinct().crossJoin(types)
    filled = calendar.join(by_type, ["room_type_id", "night"], "left").fillna(0, ["occupied", "double_booked"])
    return filled.select(
        "night", "room_type_id", "room_type", "rooms", "occupied", "double_booked",
        (F.lit(100.0) * F.col("occupied") / F.col("rooms")).alias("occupancy_pct"),
    )
