"""Booking jobs over a folder of tables: each function takes (spark, tables_dir) and returns a DataFrame.

Jobs that change tables publish their new snapshots together under a fresh folder of the shared
checkpoint directory (see ``quarry.sources.snapshots``) and return their report rows. The SQL
constants state, for DuckDB over the same tables, what the matching job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import bookings as B
from quarry.session import job_dir
from quarry.sources import snapshots as S
from quarry.sources.store import TableStore
from quarry.sources.tables import SCHEMAS, Tables

AS_OF = "2026-03-30"
REPRICED_FROM = "2026-03-16"
LOOKUP_IDS = [1, 2, 3, 999999999999]
LOOKUP_LAST_NAME = "Müller-Lüdenscheidt"


def room_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.room_catalog(t.rooms, t.room_types)


ROOM_CATALOG_SQL = """
SELECT r.room_id, r.room_number, r.room_type_id, t.name AS type_name, t.base_price
FROM rooms r JOIN room_types t ON r.room_type_id = t.room_type_id
"""


def guest_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.guest_bookings(t.bookings, t.guests, t.rooms)


GUEST_BOOKINGS_SQL = """
SELECT b.booking_id, g.first_name, g.last_name, g.email, r.room_number, b.check_in, b.check_out, b.total_price
FROM bookings b JOIN guests g ON b.guest_id = g.guest_id JOIN rooms r ON b.room_id = r.room_id
"""


def booking_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.booking_details(t.bookings, t.booking_lines, t.guests, t.rooms, t.services)


BOOKING_DETAILS_SQL = """
WITH l AS (
  SELECT l.booking_id,
         list({'line_id': l.line_id, 'service_name': coalesce(s.name, 'ID: ' || l.service_id::VARCHAR),
               'service_date': l.service_date, 'sub_total': l.sub_total} ORDER BY l.line_id) AS services
  FROM booking_lines l LEFT JOIN services s ON s.service_id = l.service_id
  GROUP BY l.booking_id)
SELECT b.booking_id,
       coalesce(g.first_name || ' ' || g.last_name, 'ID: ' || b.guest_id::VARCHAR) AS guest_name,
       coalesce(r.room_number, 'ID: ' || b.room_id::VARCHAR) AS room_number,
       b.check_in, b.check_out, b.total_price, coalesce(l.services, []) AS services
FROM bookings b LEFT JOIN guests g ON g.guest_id = b.guest_id LEFT JOIN rooms r ON r.room_id = b.room_id
LEFT JOIN l ON l.booking_id = b.booking_id
"""


def revenue_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.revenue_by_room_type(t.room_types, t.rooms, t.bookings)


REVENUE_BY_ROOM_TYPE_SQL = """
SELECT t.name AS room_type, count(b.booking_id)::BIGINT AS booking_count,
       coalesce(sum(b.total_price), 0)::DECIMAL(28,2) AS total_revenue
FROM room_types t JOIN rooms r ON r.room_type_id = t.room_type_id
LEFT JOIN bookings b ON b.room_id = r.room_id
GROUP BY t.name
"""


def service_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.service_usage(t.services, t.booking_lines)


SERVICE_USAGE_SQL = """
SELECT s.service_id, s.name AS service_name, count(l.line_id)::BIGINT AS usage_count,
       coalesce(sum(l.sub_total), 0)::DECIMAL(28,2) AS total_revenue
FROM services s LEFT JOIN booking_lines l ON l.service_id = s.service_id
GROUP BY s.service_id, s.name
"""


def guest_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.guest_spend(t.guests, t.bookings, t.booking_lines)


GUEST_SPEND_SQL = """
WITH ls AS (SELECT booking_id, sum(sub_total) AS svc FROM booking_lines GROUP BY booking_id)
SELECT b.guest_id, count(*)::BIGINT AS bookings,
       sum(greatest(1, b.check_out - b.check_in))::BIGINT AS nights,
       sum(b.total_price)::DECIMAL(28,2) AS total_spent,
       coalesce(sum(ls.svc), 0)::DECIMAL(28,2) AS service_spent,
       max(b.check_in) AS last_check_in
FROM bookings b LEFT JOIN ls ON ls.booking_id = b.booking_id
WHERE b.guest_id IN (SELECT guest_id FROM guests)
GROUP BY b.guest_id
"""


def validate_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.validate_guests(t.guests, strict=True, as_of=AS_OF).select("guest_id", "valid", "reject_reason")


VALIDATE_GUESTS_SQL = """
WITH r AS (
  SELECT guest_id, CASE
    WHEN first_name IS NULL OR regexp_matches(first_name, '^\\s*$') THEN 'first_name'
    WHEN last_name IS NULL OR regexp_matches(last_name, '^\\s*$') THEN 'last_name'
    WHEN length(first_name) > 100 OR length(last_name) > 100 OR coalesce(length(email), 0) > 200
         OR coalesce(length(phone), 0) > 50 THEN 'too_long'
    WHEN NOT coalesce(regexp_matches(email, '^[^\\s@]+@[^\\s@]+\\.[^\\s@]+$'), false) THEN 'email'
    WHEN NOT coalesce(date_of_birth < DATE '2026-03-30', false) THEN 'birth_date'
  END AS reject_reason
  FROM guests)
SELECT guest_id, reject_reason IS NULL AS valid, reject_reason FROM r
"""


def lookup_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.lookup(t.guests, "guest_id", LOOKUP_IDS, F.col("last_name") == F.lit(LOOKUP_LAST_NAME))


LOOKUP_GUESTS_SQL = """
SELECT * FROM guests WHERE guest_id IN (1, 2, 3, 999999999999) OR last_name = 'Müller-Lüdenscheidt'
"""


def validate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.validate_bookings(t.booking_requests, t.guests, t.rooms, t.services).select(
        "request_id", "valid", "reject_reason"
    )


VALIDATE_BOOKINGS_SQL = """
WITH bad AS (
  SELECT DISTINCT request_id FROM (SELECT request_id, unnest(service_ids) AS service_id FROM booking_requests) x
  WHERE service_id NOT IN (SELECT service_id FROM services)),
r AS (
  SELECT q.request_id, CASE
    WHEN NOT coalesce(q.check_in < q.check_out, false) THEN 'dates'
    WHEN q.room_id NOT IN (SELECT room_id FROM rooms) THEN 'room'
    WHEN q.guest_id NOT IN (SELECT guest_id FROM guests) THEN 'guest'
    WHEN q.request_id IN (SELECT request_id FROM bad) THEN 'service'
  END AS reject_reason
  FROM booking_requests q)
SELECT request_id, reject_reason IS NULL AS valid, reject_reason FROM r
"""


def _valid_requests(t: Tables) -> DataFrame:
    return B.validate_bookings(t.booking_requests, t.guests, t.rooms, t.services).where("valid")


def price_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.price_bookings(_valid_requests(t), t.rooms, t.room_types, t.services).select(
        "request_id", "nights", "room_total", "services_total", "total_price"
    )


PRICE_BOOKINGS_SQL = """
WITH v AS ({validate}),
q AS (SELECT r.* FROM booking_requests r JOIN v ON v.request_id = r.request_id WHERE v.valid),
s AS (SELECT x.request_id, sum(sv.price) AS svc
      FROM (SELECT request_id, unnest(service_ids) AS service_id FROM q) x
      JOIN services sv ON sv.service_id = x.service_id GROUP BY x.request_id),
p AS (SELECT q.request_id,
        greatest(1, floor((epoch(q.check_out) - epoch(q.check_in)) / 86400))::INTEGER AS nights,
        t.base_price, coalesce(s.svc, 0) AS svc
      FROM q JOIN rooms r ON r.room_id = q.room_id JOIN room_types t ON t.room_type_id = r.room_type_id
      LEFT JOIN s ON s.request_id = q.request_id)
SELECT request_id, nights, (base_price * nights)::DECIMAL(18,2) AS room_total,
       svc::DECIMAL(18,2) AS services_total, (base_price * nights + svc)::DECIMAL(18,2) AS total_price
FROM p
""".replace("{validate}", VALIDATE_BOOKINGS_SQL)


def booking_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create bookings from new requests and publish the new bookings and lines together."""
    t = Tables(spark, tables_dir)
    out = B.create_bookings(
        t.booking_requests, t.bookings, t.booking_lines, t.guests, t.rooms, t.room_types, t.services
    )
    root = S.new_snapshot(spark, "booking-create")
    S.publish(
        spark,
        root,
        {"bookings": out["bookings"], "booking_lines": out["booking_lines"], "rejected": out["rejected"],
         "created": out["created"]},
    )
    return spark.read.parquet(f"{root}/created")


def booking_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply change requests to stored bookings and publish the new bookings and lines together."""
    t = Tables(spark, tables_dir)
    out = B.update_bookings(
        t.booking_requests, t.bookings, t.booking_lines, t.guests, t.rooms, t.room_types, t.services
    )
    root = S.new_snapshot(spark, "booking-update")
    S.publish(
        spark,
        root,
        {"bookings": out["bookings"], "booking_lines": out["booking_lines"], "rejected": out["rejected"],
         "applied": out["applied"]},
    )
    return spark.read.parquet(f"{root}/applied")


BOOKING_UPDATE_SQL = """
WITH c AS (SELECT * FROM booking_requests WHERE booking_id IS NOT NULL),
w AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY booking_id ORDER BY submitted_at DESC, request_id DESC) AS rn FROM c) WHERE rn = 1),
k AS (SELECT w.* FROM w WHERE booking_id IN (SELECT booking_id FROM bookings)),
v AS (SELECT request_id FROM ({validate}) WHERE valid),
q AS (SELECT k.* FROM k WHERE request_id IN (SELECT request_id FROM v)),
s AS (SELECT x.request_id, sum(sv.price) AS svc
      FROM (SELECT request_id, unnest(service_ids) AS service_id FROM q) x
      JOIN services sv ON sv.service_id = x.service_id GROUP BY x.request_id)
SELECT q.booking_id, q.request_id, q.guest_id, q.room_id, q.check_in::DATE AS check_in, q.check_out::DATE AS check_out,
       (t.base_price * greatest(1, floor((epoch(q.check_out) - epoch(q.check_in)) / 86400)) + coalesce(s.svc, 0))::DECIMAL(18,2) AS total_price,
       coalesce(len(q.service_ids), 0)::INTEGER AS n_lines
FROM q JOIN rooms r ON r.room_id = q.room_id JOIN room_types t ON t.room_type_id = r.room_type_id
LEFT JOIN s ON s.request_id = q.request_id
""".replace("{validate}", VALIDATE_BOOKINGS_SQL)


def booking_versions(spark: SparkSession, root: str) -> TableStore:
    """A store of bookings and their lines in which a change adds a newer version of a row and leaves all files as they are."""
    versioned = lambda name: T.StructType([*SCHEMAS[name], T.StructField("version", T.IntegerType())])
    unpriced = T.StructType.fromDDL("booking_id long, reason string, version int")
    return TableStore(spark, root, {"bookings": versioned("bookings"), "booking_lines": versioned("booking_lines"), "unpriced": unpriced})


def newest_versions(rows: DataFrame, key: str) -> DataFrame:
    """The latest version of each row."""
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "version").alias("row"))
    return latest.select("row.*").drop("version")


def reprice_stored(store: TableStore, rooms: DataFrame, room_types: DataFrame, services: DataFrame, as_of: str) -> DataFrame:
    """Reprice the upcoming bookings of a store; only changed rows are written, bookings and lines in one commit."""
    batch = store.next_batch()
    bookings, lines = newest_versions(store.read("bookings"), "booking_id"), newest_versions(store.read("booking_lines"), "line_id")
    out = B.reprice_upcoming(bookings, lines, rooms, room_types, services, as_of)
    changed = out.pop("changed").checkpoint()
    store.write_batch(batch, {name: rows.withColumn("version", F.lit(batch)) for name, rows in out.items()}, {})
    return changed


def reprice_upcoming(spark: SparkSession, tables_dir: str, as_of: str = REPRICED_FROM) -> DataFrame:
    """Store the bookings, then reprice those that haven't begun; returns what changed."""
    t = Tables(spark, tables_dir)
    store = booking_versions(spark, job_dir(spark, "booking-versions"))
    first = {name: getattr(t, name).withColumn("version", F.lit(0)) for name in ("bookings", "booking_lines")}
    store.write_batch(0, first, {})
    return reprice_stored(store, t.rooms, t.room_types, t.services, as_of)


REPRICE_UPCOMING_SQL = """
WITH l AS (
  SELECT booking_id, sum(price) AS total, count(*) FILTER (sub_total IS DISTINCT FROM price) AS n, bool_or(price IS NULL) AS missing
  FROM booking_lines LEFT JOIN services USING (service_id) GROUP BY booking_id),
b AS (
  SELECT booking_id, total_price AS old_total, coalesce(n, 0) AS lines_changed,
    base_price * greatest(1, check_out - check_in) + coalesce(total, 0) AS new_total
  FROM bookings JOIN rooms USING (room_id) JOIN room_types USING (room_type_id) LEFT JOIN l USING (booking_id)
  WHERE check_in >= DATE '2026-03-16' AND NOT coalesce(missing, false))
SELECT booking_id, old_total, new_total, lines_changed FROM b WHERE new_total <> old_total OR lines_changed > 0
"""


def guest_cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete inactive guests with their bookings and lines; publish the three new tables together."""
    t = Tables(spark, tables_dir)
    guests = t.guests
    out = B.cascade_delete(guests, t.bookings, t.booking_lines, guests.where(~F.col("is_active")))
    root = S.new_snapshot(spark, "guest-delete")
    S.publish(
        spark,
        root,
        {k: out[k] for k in ("guests", "bookings", "booking_lines", "deleted")},
    )
    return spark.read.parquet(f"{root}/deleted")


GUEST_CASCADE_DELETE_SQL = """
WITH g AS (SELECT guest_id FROM guests WHERE NOT is_active),
b AS (SELECT booking_id FROM bookings WHERE guest_id IN (SELECT guest_id FROM g)),
l AS (SELECT line_id FROM booking_lines WHERE booking_id IN (SELECT booking_id FROM b))
SELECT 'guests' AS table_name, guest_id AS id FROM g
UNION ALL SELECT 'bookings', booking_id FROM b
UNION ALL SELECT 'booking_lines', line_id FROM l
"""


def room_restrict_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete every room numbered by a multiple of 25 (plus ids 0 and 601) unless a booking uses it."""
    t = Tables(spark, tables_dir)
    rooms = t.rooms
    extra = spark.createDataFrame([(0,), (601,)], "room_id bigint")
    keys = rooms.where(F.col("room_id") % 25 == 0).select("room_id").unionByName(extra)
    out = B.restrict_delete(rooms, t.bookings, keys)
    root = S.new_snapshot(spark, "room-delete")
    S.publish(spark, root, {"rooms": out["rooms"], "status": out["status"]})
    return spark.read.parquet(f"{root}/status")


ROOM_RESTRICT_DELETE_SQL = """
WITH k AS (SELECT room_id FROM rooms WHERE room_id % 25 = 0 UNION SELECT 0 UNION SELECT 601)
SELECT k.room_id, CASE
  WHEN k.room_id NOT IN (SELECT room_id FROM rooms) THEN 'not_found'
  WHEN k.room_id IN (SELECT room_id FROM bookings) THEN 'in_use'
  ELSE 'deleted' END AS status
FROM k
"""


def validate_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-validate every stored room as an edit of itself against the table and the room types.

    Each room may keep its own number, so only rows that break the numbering or type rules fail.
    """
    t = Tables(spark, tables_dir)
    rooms = t.rooms
    return B.validate_rooms(rooms, rooms, t.room_types).select(
        "room_id", "room_number", "room_type_id", "valid", "reject_reason"
    )


def guest_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the guest table as one batch, all or nothing; publish a new guest table if accepted."""
    t = Tables(spark, tables_dir)
    guests = t.guests
    batch = guests.withColumn("import_pos", F.col("guest_id")).withColumn("is_active", F.lit(True))
    checked = B.validate_guests(batch, strict=False)
    top = guests.agg(F.coalesce(F.max("guest_id"), F.lit(0))).first()[0]
    report, new_table, rejected = B.import_records(
        guests, batch, checked, next_id=int(top) + 1, key="guest_id", order=["import_pos"]
    )
    root = S.new_snapshot(spark, "guest-import")
    tables = {"rejected": rejected.select("guest_id", "reject_reason")}
    if new_table is not None:
        tables["guests"] = new_table
    S.publish(spark, root, tables)
    return S.one_row(spark, **report).select(
        F.col("accepted").cast("boolean"),
        F.col("rows").cast("bigint"),
        F.col("invalid_rows").cast("bigint"),
        F.col("imported").cast("bigint"),
    )


GUEST_IMPORT_SQL = """
WITH r AS (
  SELECT CASE
    WHEN first_name IS NULL OR regexp_matches(first_name, '^\\s*$') THEN 'first_name'
    WHEN last_name IS NULL OR regexp_matches(last_name, '^\\s*$') THEN 'last_name'
    WHEN length(first_name) > 100 OR length(last_name) > 100 OR coalesce(length(email), 0) > 200
         OR coalesce(length(phone), 0) > 50 THEN 'too_long'
  END AS reason FROM guests)
SELECT count_if(reason IS NOT NULL) = 0 AS accepted, count(*)::BIGINT AS rows,
       count_if(reason IS NOT NULL)::BIGINT AS invalid_rows,
       (CASE WHEN count_if(reason IS NOT NULL) = 0 THEN count(*) ELSE 0 END)::BIGINT AS imported
FROM r
"""


def merge_duplicate_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge guests registered several times; publish the new guests and bookings together."""
    t = Tables(spark, tables_dir)
    root = S.new_snapshot(spark, "guest-merge")
    S.publish(spark, root, B.merge_duplicate_guests(t.guests, t.bookings))
    return spark.read.parquet(f"{root}/merged")


_PERSON_SQL = ", ".join(f"lower(regexp_replace({c}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS {c}" for c in ("first_name", "last_name", "email"))
MERGE_DUPLICATE_GUESTS_SQL = f"""
WITH p AS (SELECT guest_id, {_PERSON_SQL} FROM guests),
k AS (SELECT guest_id, min(guest_id) OVER (PARTITION BY first_name, last_name, email) AS kept_id
      FROM p WHERE first_name <> '' AND last_name <> '' AND email <> '')
SELECT guest_id, kept_id, (SELECT count(*) FROM bookings b WHERE b.guest_id = k.guest_id)::BIGINT AS bookings
FROM k WHERE guest_id <> kept_id
"""


def nightly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each room type is, night by night."""
    t = Tables(spark, tables_dir)
    return B.nightly_occupancy(t.rooms, t.room_types, t.bookings)


NIGHTLY_OCCUPANCY_SQL = """
WITH r AS (SELECT room_id, room_type_id, name FROM rooms JOIN room_types USING (room_type_id)),
s AS (SELECT booking_id, room_id, room_type_id,
             unnest(generate_series(check_in, greatest(check_in, check_out - 1), INTERVAL 1 DAY))::DATE AS night
      FROM bookings JOIN r USING (room_id)),
n AS (SELECT night, room_type_id, room_id, count(*) AS stays FROM s GROUP BY ALL),
t AS (SELECT room_type_id, name, count(*) AS rooms FROM r GROUP BY ALL)
SELECT d.night, t.room_type_id, t.name AS room_type, t.rooms, count(n.room_id) AS occupied,
       count(*) FILTER (WHERE n.stays > 1) AS double_booked, 100.0::DOUBLE * count(n.room_id) / t.rooms AS occupancy_pct
FROM (SELECT DISTINCT night FROM n) d CROSS JOIN t
LEFT JOIN n ON n.night = d.night AND n.room_type_id = t.room_type_id
GROUP BY d.night, t.room_type_id, t.name, t.rooms
"""
