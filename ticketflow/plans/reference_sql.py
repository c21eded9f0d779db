"""DuckDB SQL that states the result of each ready-made job, for testing the jobs.

The SQL reads the tables as views named after them (``booking_events`` and so on) and
uses the same parameters as the jobs' defaults. Rounding is done in integers
(half up), because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

LOG_COLS = (
    "booking_id, customer_id, movie_id, booking_date, status, ticket_count, ticket_price, "
    "total_amount, created_at, updated_at, change_action, is_update, change_timestamp, change_seq"
)
BOOKING_COLS = (
    "booking_id, customer_id, movie_id, booking_date, status, ticket_count, ticket_price, "
    "total_amount, created_at, updated_at"
)
ENRICHED_COLS = (
    LOG_COLS + ", booking_status_category, booking_size_category, price_category, "
    "booking_date_only, booking_hour, day_of_week, active_revenue, lost_revenue, is_valid_booking"
)
REPORT_AS_OF = "TIMESTAMP '2026-03-31 00:00:00'"


def pct(part: str, whole: str) -> str:
    """``100 * part / whole`` rounded half up to 2 places, for non-negative integers."""
    return (
        f"CAST(CAST((20000 * ({part}) + ({whole})) // nullif(2 * ({whole}), 0) AS DECIMAL(20,0)) * 0.01 "
        "AS DECIMAL(5,2))"
    )


def money_avg(total: str, n: str) -> str:
    """``total / n`` rounded half up to cents, for a non-negative money total."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return f"CAST(CAST((2 * {cents} + ({n})) // nullif(2 * ({n}), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"


def enriched(source: str = "booking_events", as_of: str = REPORT_AS_OF) -> str:
    """Enriched (silver) rows of ``source`` at the clock ``as_of``."""
    return f"""
SELECT {LOG_COLS},
  CASE WHEN status = 'BOOKED' THEN 'ACTIVE' WHEN status = 'CANCELLED' THEN 'INACTIVE'
       ELSE 'UNKNOWN' END AS booking_status_category,
  CASE WHEN ticket_count = 1 THEN 'SINGLE' WHEN ticket_count BETWEEN 2 AND 4 THEN 'GROUP'
       WHEN ticket_count >= 5 THEN 'LARGE_GROUP' ELSE 'UNKNOWN' END AS booking_size_category,
  CASE WHEN ticket_price < 10 THEN 'BUDGET' WHEN ticket_price BETWEEN 10 AND 20 THEN 'STANDARD'
       WHEN ticket_price > 20 THEN 'PREMIUM' ELSE 'UNKNOWN' END AS price_category,
  CAST(booking_date AS DATE) AS booking_date_only,
  CAST(hour(booking_date) AS BIGINT) AS booking_hour,
  CAST(dayofweek(booking_date) AS BIGINT) AS day_of_week,
  CAST(CASE WHEN status = 'BOOKED' THEN total_amount ELSE 0 END AS DECIMAL(10,2)) AS active_revenue,
  CAST(CASE WHEN status = 'CANCELLED' THEN total_amount ELSE 0 END AS DECIMAL(10,2)) AS lost_revenue,
  CASE WHEN booking_date > {as_of} THEN FALSE ELSE TRUE END AS is_valid_booking
FROM {source}
WHERE booking_id IS NOT NULL AND customer_id IS NOT NULL AND movie_id IS NOT NULL
  AND ticket_count > 0 AND ticket_price > 0
"""


def enriched_stored(source: str = "booking_events") -> str:
    """The stored enriched table: enriched rows without the clock-dependent flag."""
    return f"SELECT * EXCLUDE (is_valid_booking) FROM ({enriched(source)}) e"


def insights(valid_source: str, as_of: str = REPORT_AS_OF, keys: str = "movie_id", where: str = "TRUE") -> str:
    """Per-movie insights over the valid enriched rows in ``valid_source``."""
    return f"""
SELECT {keys},
  COUNT(booking_id) AS total_bookings,
  COUNT(*) FILTER (WHERE is_valid_booking) AS valid_bookings,
  COUNT(*) FILTER (WHERE NOT is_valid_booking) AS invalid_bookings,
  CAST(SUM(active_revenue) AS DECIMAL(20,2)) AS total_active_revenue,
  CAST(SUM(lost_revenue) AS DECIMAL(20,2)) AS total_lost_revenue,
  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_gross_revenue,
  COUNT(*) FILTER (WHERE booking_status_category = 'ACTIVE') AS active_bookings,
  COUNT(*) FILTER (WHERE booking_status_category = 'INACTIVE') AS cancelled_bookings,
  COUNT(*) FILTER (WHERE booking_size_category = 'SINGLE') AS single_bookings,
  COUNT(*) FILTER (WHERE booking_size_category = 'GROUP') AS group_bookings,
  COUNT(*) FILTER (WHERE booking_size_category = 'LARGE_GROUP') AS large_group_bookings,
  COUNT(*) FILTER (WHERE price_category = 'BUDGET') AS budget_bookings,
  COUNT(*) FILTER (WHERE price_category = 'STANDARD') AS standard_bookings,
  COUNT(*) FILTER (WHERE price_category = 'PREMIUM') AS premium_bookings,
  COUNT(*) FILTER (WHERE change_action = 'INSERT') AS new_bookings,
  COUNT(*) FILTER (WHERE change_action = 'UPDATE' AND is_update) AS status_changes,
  COUNT(*) FILTER (WHERE change_action = 'DELETE') AS deleted_bookings,
  {pct("COUNT(*) FILTER (WHERE booking_status_category = 'INACTIVE')", "COUNT(booking_id)")} AS cancellation_rate_percent,
  {pct("COUNT(*) FILTER (WHERE booking_status_category = 'ACTIVE')", "COUNT(booking_id)")} AS active_rate_percent,
  {money_avg("SUM(active_revenue)", "COUNT(*) FILTER (WHERE booking_status_category = 'ACTIVE')")}
    AS avg_revenue_per_active_booking,
  COUNT(DISTINCT booking_date_only) AS booking_days,
  COUNT(DISTINCT booking_hour) AS active_hours,
  {pct("COUNT(*) FILTER (WHERE is_valid_booking)", "COUNT(booking_id)")} AS data_quality_score,
  {as_of} AS refresh_timestamp
FROM {valid_source}
WHERE is_valid_booking AND {where}
GROUP BY {keys}
"""


def current_state(source: str = "booking_events") -> str:
    """The latest version of each booking rebuilt from the log rows in ``source``."""
    return f"""
SELECT {LOG_COLS} FROM (
  SELECT r.*, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST,
      booking_id DESC NULLS LAST, customer_id DESC NULLS LAST, movie_id DESC NULLS LAST,
      booking_date DESC NULLS LAST, status DESC NULLS LAST, ticket_count DESC NULLS LAST,
      ticket_price DESC NULLS LAST, total_amount DESC NULLS LAST, created_at DESC NULLS LAST,
      change_action DESC NULLS LAST, is_update DESC NULLS LAST,
      change_timestamp DESC NULLS LAST) AS rn
  FROM (
    SELECT * FROM (SELECT DISTINCT {LOG_COLS} FROM {source} WHERE booking_id IS NOT NULL) d
    WHERE NOT coalesce(change_action = 'DELETE' AND is_update, FALSE)
      AND change_seq = (SELECT max(change_seq) FROM {source} x
                        WHERE x.booking_id = d.booking_id
                          AND NOT coalesce(x.change_action = 'DELETE' AND x.is_update, FALSE))
  ) r
  WHERE coalesce(change_action <> 'DELETE', TRUE)
) ranked WHERE rn = 1
"""


# The state each capture left a booking in (``c``), and the versions with their validity (``h``).
_ROWS = f"""
r AS (SELECT DISTINCT {LOG_COLS} FROM booking_events
      WHERE booking_id IS NOT NULL AND NOT (change_action = 'DELETE' AND is_update)),
c AS (SELECT booking_id, change_seq, bool_or(change_action <> 'DELETE') AS present, min(change_timestamp) AS valid_from
      FROM r GROUP BY ALL),
w AS (SELECT * FROM r WHERE change_action <> 'DELETE' QUALIFY row_number() OVER (PARTITION BY booking_id, change_seq
      ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, movie_id DESC NULLS LAST,
        booking_date DESC NULLS LAST, status DESC NULLS LAST, ticket_count DESC NULLS LAST,
        ticket_price DESC NULLS LAST, total_amount DESC NULLS LAST, created_at DESC NULLS LAST) = 1)
"""
BOOKING_HISTORY_SQL = f"""
WITH {_ROWS},
e AS (SELECT *, lead(valid_from) OVER (PARTITION BY booking_id ORDER BY change_seq) AS valid_to FROM c)
SELECT {", ".join("w." + c for c in BOOKING_COLS.split(", "))}, change_seq, valid_from, valid_to
FROM e JOIN w USING (booking_id, change_seq)
"""
REVENUE_BRIDGE_SQL = f"""
WITH {_ROWS},
v AS (SELECT c.booking_id, change_seq, CAST(valid_from AS DATE) AS day, present, w.status,
        CASE WHEN customer_id IS NOT NULL AND movie_id IS NOT NULL AND ticket_count > 0 AND ticket_price > 0
               AND w.status = 'BOOKED' THEN coalesce(total_amount, 0) ELSE 0 END AS value
      FROM c LEFT JOIN w USING (booking_id, change_seq)),
m AS (SELECT *, value - lag(value, 1, 0) OVER o AS move, coalesce(lag(present) OVER o, FALSE) AS before FROM v
      WINDOW o AS (PARTITION BY booking_id ORDER BY change_seq)),
d AS (SELECT day, sum(move) AS total, coalesce(sum(move) FILTER (WHERE present AND NOT before), 0) AS new_revenue,
        coalesce(sum(move) FILTER (WHERE present AND before AND status = 'CANCELLED'), 0) AS cancelled_revenue,
        coalesce(sum(move) FILTER (WHERE present AND before AND status IS DISTINCT FROM 'CANCELLED'), 0) AS changed_revenue,
        coalesce(sum(move) FILTER (WHERE NOT present), 0) AS deleted_revenue FROM m GROUP BY day)
SELECT day AS change_date, sum(total) OVER (ORDER BY day) - total AS opening_revenue,
  new_revenue, cancelled_revenue, changed_revenue, deleted_revenue, sum(total) OVER (ORDER BY day) AS closing_revenue
FROM d
"""
REBOOKING_SQL = f"""
WITH h AS ({BOOKING_HISTORY_SQL}),
s AS (SELECT *, row_number() OVER o AS version, lag(status) OVER o AS before FROM h
      WINDOW o AS (PARTITION BY booking_id ORDER BY change_seq)),
n AS (SELECT * FROM s WHERE version = 1 AND status = 'BOOKED'),
x AS (SELECT * FROM s WHERE version > 1 AND status = 'CANCELLED' AND before IS DISTINCT FROM 'CANCELLED'
        AND customer_id IS NOT NULL)
SELECT x.booking_id, x.change_seq, x.customer_id, x.movie_id, x.updated_at AS cancelled_at,
  x.total_amount AS cancelled_amount, n.booking_id AS rebooking_id, n.movie_id AS rebooked_movie_id,
  n.created_at AS rebooked_at, n.total_amount AS rebooked_amount
FROM x LEFT JOIN n ON n.customer_id = x.customer_id AND n.booking_id <> x.booking_id AND n.created_at > x.updated_at
QUALIFY row_number() OVER (PARTITION BY x.booking_id, x.change_seq ORDER BY n.created_at NULLS LAST, n.booking_id) = 1
"""


def bag_diff(pair: bool) -> str:
    """Snapshot difference of ``bookings_prev`` and ``bookings_next``, as change rows."""
    single_keys = """
  keys AS (
    SELECT booking_id FROM counts WHERE booking_id IS NOT NULL
    GROUP BY booking_id HAVING sum(nb) = 1 AND sum(na) = 1)"""
    body = f"""
WITH tagged AS (
    SELECT {BOOKING_COLS}, 1 AS b, 0 AS a FROM bookings_prev
    UNION ALL SELECT {BOOKING_COLS}, 0 AS b, 1 AS a FROM bookings_next),
  counts AS (
    SELECT {BOOKING_COLS}, sum(b) AS nb, sum(a) AS na FROM tagged GROUP BY ALL),
  {single_keys.strip()},
  changed AS (
    SELECT c.*, k.booking_id IS NOT NULL AS upd,
      CASE WHEN nb > na THEN 'DELETE' ELSE 'INSERT' END AS act, abs(nb - na) AS n
    FROM counts c LEFT JOIN keys k ON c.booking_id = k.booking_id
    WHERE nb <> na),
  rows AS (SELECT * FROM changed, range(CAST(n AS BIGINT)) t(i))
"""
    if pair:
        return body + f"SELECT {BOOKING_COLS}, act AS change_action, upd AS is_update FROM rows"
    return body + (
        f"SELECT {BOOKING_COLS}, CASE WHEN upd THEN 'UPDATE' ELSE act END AS change_action,"
        " upd AS is_update FROM rows WHERE NOT (upd AND act = 'DELETE')"
    )


def audit_trail() -> str:
    return f"""
WITH d AS (
  SELECT DISTINCT {LOG_COLS} FROM booking_events
  WHERE booking_id IS NOT NULL AND NOT coalesce(change_action = 'DELETE' AND is_update, FALSE)),
w AS (
  SELECT *, row_number() OVER o AS version, lag(status) OVER o AS previous_status FROM d
  WINDOW o AS (PARTITION BY booking_id ORDER BY change_seq, updated_at ASC NULLS FIRST,
    change_action ASC NULLS FIRST, customer_id ASC NULLS FIRST, movie_id ASC NULLS FIRST,
    booking_date ASC NULLS FIRST, status ASC NULLS FIRST, ticket_count ASC NULLS FIRST,
    ticket_price ASC NULLS FIRST, total_amount ASC NULLS FIRST, created_at ASC NULLS FIRST,
    is_update ASC NULLS FIRST, change_timestamp ASC NULLS FIRST))
SELECT booking_id, CAST(version AS BIGINT) AS version, change_seq, change_timestamp,
  CASE WHEN is_update THEN 'UPDATE' ELSE change_action END AS change_action,
  status, previous_status, ticket_count, total_amount, updated_at
FROM w
"""


DEFAULT_VIEW = f"""
SELECT * FROM ({enriched()}) e
WHERE booking_date >= TIMESTAMP '2026-03-01 00:00:00' AND booking_date <= TIMESTAMP '2026-03-31 00:00:00'
"""


def _by(key: str, source: str, where: str = "TRUE") -> str:
    return f"""
SELECT {key}, COUNT(*) AS bookings, CAST(SUM(active_revenue) AS DECIMAL(20,2)) AS active_revenue,
  CAST(SUM(lost_revenue) AS DECIMAL(20,2)) AS lost_revenue
FROM ({source}) e WHERE {where} GROUP BY {key}
"""


def _metrics(source: str) -> str:
    return f"""
SELECT COUNT(*) AS total_bookings,
  CAST(coalesce(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
  CAST(coalesce(SUM(active_revenue), 0) AS DECIMAL(20,2)) AS active_revenue,
  CAST(coalesce(SUM(lost_revenue), 0) AS DECIMAL(20,2)) AS lost_revenue
FROM ({source}) e
"""


def _money_text(col: str) -> str:
    return f"'$' || format('{{:,.2f}}', CAST({col} AS DOUBLE))"


MOVIE_PERFORMANCE_SQL = f"""
SELECT movie_id, COUNT(*) AS bookings, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
  CAST(SUM(ticket_count) AS BIGINT) AS tickets
FROM ({DEFAULT_VIEW}) v GROUP BY movie_id
"""

MOVIE_INSIGHTS_SQL = insights(f"({enriched()})")

LOG_ORDER_REST = [
    "customer_id", "movie_id", "booking_date", "status", "ticket_count", "ticket_price",
    "total_amount", "created_at", "updated_at", "is_update",
]


def _queries() -> dict[str, str]:
    e = enriched()
    q: dict[str, str] = {}
    q["enrich_bookings"] = e
    q["movie_insights"] = MOVIE_INSIGHTS_SQL
    q["movie_daily_insights"] = insights(
        f"({e})", keys="movie_id, booking_date_only", where="booking_date_only IS NOT NULL"
    )
    q["movie_insights_current"] = insights(f"({enriched('(' + current_state() + ')')})")
    single = (
        f"SELECT * REPLACE (CASE WHEN change_action = 'INSERT' AND is_update THEN 'UPDATE' "
        f"ELSE change_action END AS change_action) FROM booking_events "
        f"WHERE NOT coalesce(change_action = 'DELETE' AND is_update, FALSE)"
    )
    q["movie_insights_single"] = insights(f"({enriched('(' + single + ')')})")
    at21 = "TIMESTAMP '2026-03-21 20:00:00'"
    q["insights_at_capture"] = insights(
        f"({enriched('(SELECT * FROM booking_events WHERE change_seq <= 30000)', at21)})", at21
    )
    q["future_bookings_admitted"] = f"""
SELECT movie_id, COUNT(*) AS newly_valid_rows,
  CAST(SUM(active_revenue) AS DECIMAL(20,2)) AS added_active_revenue,
  CAST(SUM(lost_revenue) AS DECIMAL(20,2)) AS added_lost_revenue,
  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS added_gross_revenue
FROM ({e}) x
WHERE booking_date > TIMESTAMP '2026-03-31 00:00:00' AND booking_date <= TIMESTAMP '2026-04-07 00:00:00'
GROUP BY movie_id
"""
    fails = {
        "missing_booking_id": "booking_id IS NULL",
        "missing_customer_id": "customer_id IS NULL",
        "missing_movie_id": "movie_id IS NULL",
        "bad_ticket_count": "coalesce(ticket_count <= 0, TRUE)",
        "bad_ticket_price": "coalesce(ticket_price <= 0, TRUE)",
        "future_booking_date": f"coalesce(booking_date > {REPORT_AS_OF}, FALSE)",
    }
    any_fail = " OR ".join(f"({v})" for v in fails.values())
    q["quality_report"] = f"""
SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE NOT ({any_fail})) AS valid_rows,
  {pct(f"COUNT(*) FILTER (WHERE NOT ({any_fail}))", "COUNT(*)")} AS valid_percent,
  {", ".join(f"COUNT(*) FILTER (WHERE {v}) AS {k}" for k, v in fails.items())}
FROM booking_events
"""
    reasons = list(fails.items())[:5]
    case = " ".join(f"WHEN {v} THEN '{k}'" for k, v in reasons)
    q["quarantine_malformed"] = f"""
SELECT * FROM (SELECT {LOG_COLS}, CASE {case} END AS reject_reason FROM booking_events) x
WHERE reject_reason IS NOT NULL
"""
    q["bookings_by_hour"] = _by("booking_hour", e, "booking_hour IS NOT NULL")
    q["bookings_by_weekday"] = _by("day_of_week", e, "day_of_week IS NOT NULL")
    q["weekday_hour_grid"] = _by("day_of_week, booking_hour", e, "booking_date IS NOT NULL")
    q["revenue_by_category"] = " UNION ALL ".join(
        f"SELECT '{kind}' AS category_type, {col} AS category, COUNT(*) AS bookings, "
        f"CAST(SUM(active_revenue) AS DECIMAL(20,2)) AS active_revenue, "
        f"CAST(SUM(lost_revenue) AS DECIMAL(20,2)) AS lost_revenue FROM ({e}) x GROUP BY {col}"
        for kind, col in [
            ("status", "booking_status_category"),
            ("size", "booking_size_category"),
            ("price", "price_category"),
        ]
    )
    q["top_time_slots"] = f"""
SELECT movie_id, slot_rank, booking_hour, active_revenue, bookings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id
      ORDER BY active_revenue DESC NULLS LAST, booking_hour) AS BIGINT) AS slot_rank
  FROM (SELECT movie_id, booking_hour, CAST(SUM(active_revenue) AS DECIMAL(20,2)) AS active_revenue,
          COUNT(*) AS bookings
        FROM ({e}) x WHERE is_valid_booking AND booking_hour IS NOT NULL
        GROUP BY movie_id, booking_hour) h) r
WHERE slot_rank <= 3
"""
    q["customer_patterns"] = f"""
SELECT customer_id, COUNT(*) AS bookings, CAST(SUM(ticket_count) AS BIGINT) AS tickets,
  CAST(SUM(active_revenue) AS DECIMAL(20,2)) AS spend,
  COUNT(DISTINCT movie_id) AS distinct_movies,
  {pct("COUNT(*) FILTER (WHERE status = 'CANCELLED')", "COUNT(*)")} AS cancellation_rate_percent
FROM ({e}) x GROUP BY customer_id
"""
    q["daily_trend"] = f"""
SELECT booking_date_only, COUNT(*) AS bookings,
  CAST(SUM(active_revenue) AS DECIMAL(20,2)) AS active_revenue,
  CAST(SUM(lost_revenue) AS DECIMAL(20,2)) AS lost_revenue,
  {pct("COUNT(*) FILTER (WHERE status = 'CANCELLED')", "COUNT(*)")} AS cancellation_rate_percent
FROM ({e}) x WHERE booking_date_only IS NOT NULL GROUP BY booking_date_only
"""
    q["recent_enriched"] = f"""
SELECT booking_id, status, booking_status_category, booking_size_category, price_category,
  active_revenue, lost_revenue
FROM ({e}) x ORDER BY change_timestamp DESC NULLS LAST, change_seq DESC NULLS LAST,
  booking_id NULLS LAST, status NULLS LAST, booking_status_category NULLS LAST, booking_size_category NULLS LAST,
  price_category NULLS LAST, active_revenue NULLS LAST, lost_revenue NULLS LAST
"""
    q["filtered_bookings"] = f"""
SELECT * FROM ({e}) x
WHERE booking_date >= TIMESTAMP '2026-03-10 00:00:00' AND booking_date <= TIMESTAMP '2026-03-20 00:00:00'
  AND status = 'CANCELLED' AND movie_id = 'M0107'
"""
    q["export_filtered_csv"] = DEFAULT_VIEW
    q["key_metrics"] = _metrics(DEFAULT_VIEW)
    q["key_metrics_text"] = f"""
SELECT total_bookings, {_money_text("total_revenue")} AS total_revenue_text,
  {_money_text("active_revenue")} AS active_revenue_text,
  {_money_text("lost_revenue")} AS lost_revenue_text,
  '2026-03-31 00:00:00' AS last_updated
FROM ({_metrics(DEFAULT_VIEW)}) m
"""
    q["revenue_by_status"] = f"""
SELECT status, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM ({DEFAULT_VIEW}) v WHERE status IS NOT NULL GROUP BY status
"""
    q["status_distribution"] = f"""
SELECT status, bookings, {pct("bookings", "SUM(bookings) OVER ()")} AS share_percent FROM (
  SELECT status, COUNT(*) AS bookings FROM ({DEFAULT_VIEW}) v WHERE status IS NOT NULL GROUP BY status) s
ORDER BY bookings DESC, status
"""
    q["movie_performance"] = MOVIE_PERFORMANCE_SQL
    q["movies_by_revenue"] = f"SELECT * FROM ({MOVIE_PERFORMANCE_SQL}) p ORDER BY revenue DESC NULLS LAST, movie_id"
    q["movie_list"] = f"SELECT DISTINCT movie_id FROM ({MOVIE_INSIGHTS_SQL}) g"
    q["insights_leaderboard"] = f"""
SELECT movie_id, total_bookings, total_active_revenue, active_bookings, cancelled_bookings,
  cancellation_rate_percent
FROM ({MOVIE_INSIGHTS_SQL}) g ORDER BY total_active_revenue DESC NULLS LAST, movie_id
"""
    q["current_state"] = current_state()
    q["state_at_time"] = current_state(
        "(SELECT * FROM booking_events WHERE change_timestamp <= TIMESTAMP '2026-03-15 12:00:00')"
    )
    q["key_metrics_current"] = _metrics(enriched("(" + current_state() + ")"))
    q["audit_trail"] = audit_trail()
    q["status_transitions"] = f"""
SELECT previous_status AS from_status, status AS to_status, change_action, COUNT(*) AS transitions
FROM ({audit_trail()}) t WHERE version > 1 GROUP BY ALL
"""
    q["dedupe_change_log"] = f"SELECT DISTINCT {LOG_COLS} FROM booking_events"
    q["duplicate_change_rows"] = (
        f"SELECT {LOG_COLS}, COUNT(*) AS copies FROM booking_events GROUP BY ALL HAVING COUNT(*) >= 2"
    )
    q["pending_changes"] = (
        "SELECT * FROM booking_changes WHERE change_seq NOT IN (SELECT change_seq FROM booking_events)"
    )
    q["pending_change_count"] = (
        "SELECT COUNT(*) AS pending_changes FROM booking_changes "
        "WHERE change_seq NOT IN (SELECT change_seq FROM booking_events)"
    )
    rest = ", ".join(f"{c} ASC NULLS LAST" for c in LOG_ORDER_REST)
    q["latest_changes"] = f"""
SELECT {LOG_COLS} FROM booking_events
ORDER BY change_timestamp DESC NULLS LAST, change_seq DESC NULLS LAST, booking_id ASC NULLS LAST,
  change_action ASC NULLS LAST, {rest} LIMIT 10
"""
    q["preview_rows"] = f"""
SELECT {LOG_COLS} FROM booking_events
ORDER BY change_seq ASC NULLS LAST, booking_id ASC NULLS LAST, change_action ASC NULLS LAST, {rest},
  change_timestamp ASC NULLS LAST LIMIT 10
"""
    q["change_volume_by_capture"] = """
SELECT change_seq, min(change_timestamp) AS change_timestamp, COUNT(*) AS change_rows,
  COUNT(*) FILTER (WHERE change_action = 'INSERT') AS inserts, COUNT(*) FILTER (WHERE change_action = 'DELETE') AS deletes,
  COUNT(*) FILTER (WHERE change_action = 'UPDATE') AS updates, COUNT(*) FILTER (WHERE is_update) AS update_rows
FROM booking_events GROUP BY change_seq
"""
    q["change_latency"] = """
SELECT change_seq, COUNT(*) AS measured_rows,
  max((epoch_us(change_timestamp) - epoch_us(updated_at)) / 1000000.0) AS max_latency_seconds,
  avg((epoch_us(change_timestamp) - epoch_us(updated_at)) / 1000000.0) AS mean_latency_seconds
FROM booking_events
WHERE change_action IN ('INSERT', 'UPDATE') AND updated_at IS NOT NULL
GROUP BY change_seq
"""
    q["ingest_gaps"] = """
WITH s AS (SELECT change_seq, min(change_timestamp) AS f, max(change_timestamp) AS l
           FROM booking_events GROUP BY change_seq),
n AS (SELECT change_seq AS p, l, lead(change_seq) OVER (ORDER BY change_seq) AS q,
        lead(f) OVER (ORDER BY change_seq) AS f2 FROM s)
SELECT p AS last_seq_before, q AS first_seq_after, q - p - 1 AS missing_captures,
  l AS last_change_before, f2 AS first_change_after
FROM n WHERE q - p > 1
"""
    q["capture_changes"] = bag_diff(pair=True)
    q["capture_changes_single"] = bag_diff(pair=False)
    q["net_changes_between_captures"] = bag_diff(pair=True).replace(
        "FROM bookings_prev",
        f"FROM ({current_state('(SELECT * FROM booking_events WHERE change_seq <= 40000)')}) sa",
    ).replace(
        "FROM bookings_next",
        f"FROM ({current_state('(SELECT * FROM booking_events WHERE change_seq <= 43110)')}) sb",
    )
    cols10 = BOOKING_COLS.split(", ")
    diff = " || ".join(
        f"CASE WHEN s.{c} IS NOT DISTINCT FROM l.{c} THEN '' ELSE ',{c}' END" for c in cols10
    )
    q["reconcile_log_with_snapshot"] = f"""
WITH l AS ({current_state()}),
s0 AS (SELECT DISTINCT {BOOKING_COLS} FROM bookings_prev WHERE booking_id IS NOT NULL),
dup AS (SELECT booking_id FROM s0 GROUP BY booking_id HAVING COUNT(*) >= 2),
s AS (SELECT * FROM s0 WHERE booking_id NOT IN (SELECT booking_id FROM dup)),
j AS (
  SELECT coalesce(s.booking_id, l.booking_id) AS booking_id,
    CASE WHEN s.booking_id IS NULL THEN 'missing_in_snapshot'
         WHEN l.booking_id IS NULL THEN 'missing_in_log'
         WHEN ({diff}) <> '' THEN 'different' END AS issue,
    CASE WHEN s.booking_id IS NOT NULL AND l.booking_id IS NOT NULL AND ({diff}) <> ''
         THEN substr({diff}, 2) END AS differing_columns
  FROM s FULL OUTER JOIN l ON s.booking_id = l.booking_id
  WHERE coalesce(s.booking_id, l.booking_id) NOT IN (SELECT booking_id FROM dup))
SELECT * FROM j WHERE issue IS NOT NULL
UNION ALL
SELECT booking_id, 'duplicate_in_snapshot', CAST(NULL AS VARCHAR) FROM dup
"""
    q["insert_bookings"] = f"""
SELECT {BOOKING_COLS} FROM bookings_prev
UNION ALL
SELECT booking_id, customer_id, movie_id, booking_date, status, ticket_count, ticket_price,
  CAST(ticket_count * ticket_price AS DECIMAL(10,2)) AS total_amount,
  {REPORT_AS_OF} AS created_at, {REPORT_AS_OF} AS updated_at
FROM booking_changes WHERE change_action = 'INSERT' AND is_update = FALSE
"""
    hit = "coalesce(movie_id = 'M0107' AND CAST(booking_date AS DATE) = DATE '2026-03-20', FALSE)"
    q["cancel_bookings"] = f"""
SELECT booking_id, customer_id, movie_id, booking_date,
  CASE WHEN {hit} THEN 'CANCELLED' ELSE status END AS status,
  ticket_count, ticket_price, total_amount, created_at,
  CASE WHEN {hit} THEN {REPORT_AS_OF} ELSE updated_at END AS updated_at
FROM bookings_prev
"""
    q["delete_bookings"] = f"""
SELECT {BOOKING_COLS} FROM bookings_prev
WHERE NOT coalesce(status = 'CANCELLED' AND booking_date < TIMESTAMP '2026-03-15 00:00:00', FALSE)
"""
    q["customer_spend"] = """
SELECT customer_key, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount_paid_so_far,
  CAST(CASE WHEN COUNT(amount) = 0 THEN NULL
       ELSE (CASE WHEN SUM(amount) >= 0
              THEN (2 * CAST(SUM(amount) * 100 AS HUGEINT) * 10000 + COUNT(amount)) // (2 * COUNT(amount))
              ELSE -((-2 * CAST(SUM(amount) * 100 AS HUGEINT) * 10000 + COUNT(amount)) // (2 * COUNT(amount)))
             END) END AS DECIMAL(38,0)) * 0.000001 AS average_amount_paid_so_dar
FROM rentals_fact GROUP BY customer_key
"""
    q["ingest_history"] = """
SELECT * FROM task_runs WHERE name = 'ingest_changes'
ORDER BY scheduled_time DESC NULLS LAST, run_id DESC NULLS LAST LIMIT 10
"""
    q["refresh_history"] = """
SELECT * FROM task_runs WHERE name = 'refresh_enriched'
ORDER BY refresh_start_time DESC NULLS LAST, run_id DESC NULLS LAST LIMIT 5
"""
    q["run_failure_summary"] = f"""
SELECT name, CAST(scheduled_time AS DATE) AS run_date, COUNT(*) AS runs,
  COUNT(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded, COUNT(*) FILTER (WHERE state = 'FAILED') AS failed,
  COUNT(*) FILTER (WHERE state = 'SKIPPED') AS skipped, COUNT(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
  {pct("COUNT(*) FILTER (WHERE state = 'FAILED')", "COUNT(*)")} AS failure_rate_percent
FROM (SELECT DISTINCT * FROM task_runs) t GROUP BY ALL
"""
    q["job_freshness"] = f"""
WITH r AS (SELECT DISTINCT * FROM task_runs WHERE scheduled_time <= {REPORT_AS_OF}),
s AS (SELECT name, max(refresh_start_time) FILTER (WHERE state = 'SUCCEEDED') AS last_success_start,
        max(scheduled_time) FILTER (WHERE state = 'SUCCEEDED') AS ls,
        arg_max(state, (scheduled_time, run_id)) AS last_state
      FROM r GROUP BY name)
SELECT s.name, last_success_start,
  CAST(floor((epoch_us({REPORT_AS_OF}) - epoch_us(last_success_start)) / 60000000.0) AS BIGINT)
    AS minutes_since_success,
  (SELECT COUNT(*) FROM r WHERE r.name = s.name AND r.state = 'FAILED'
     AND (s.ls IS NULL OR r.scheduled_time > s.ls)) AS failures_since_success,
  last_state
FROM s
"""
    q["cancellation_lead_time"] = f"""
WITH s AS (SELECT DISTINCT {LOG_COLS} FROM booking_events
           WHERE booking_id IS NOT NULL AND NOT coalesce(change_action = 'DELETE' AND is_update, FALSE)),
v AS (SELECT *, lag(status) OVER (PARTITION BY booking_id ORDER BY change_seq, updated_at NULLS FIRST,
        change_action NULLS FIRST, customer_id NULLS FIRST, movie_id NULLS FIRST, booking_date NULLS FIRST,
        status NULLS FIRST, ticket_count NULLS FIRST) AS before FROM s),
c AS (SELECT movie_id, (epoch_us(booking_date) - epoch_us(updated_at)) / 3600000000.0 AS lead FROM v
      WHERE (change_action = 'UPDATE' OR is_update) AND status = 'CANCELLED'
        AND before IS DISTINCT FROM 'CANCELLED' AND movie_id IS NOT NULL AND booking_date IS NOT NULL
        AND updated_at IS NOT NULL)
SELECT movie_id, COUNT(*) AS cancellations, avg(lead) AS mean_lead_hours,
  COUNT(*) FILTER (WHERE lead < 24) AS late_cancellations,
  {pct("COUNT(*) FILTER (WHERE lead < 24)", "COUNT(*)")} AS late_share_percent
FROM c GROUP BY movie_id
"""
    q["customer_retention"] = f"""
SELECT customer_id, COUNT(*) AS bookings, min(CAST(booking_date AS DATE)) AS first_show_date,
  max(CAST(booking_date AS DATE)) AS latest_show_date,
  COUNT(*) FILTER (WHERE status IS DISTINCT FROM 'CANCELLED') AS kept_bookings,
  {pct("COUNT(*) FILTER (WHERE status IS DISTINCT FROM 'CANCELLED')", "COUNT(*)")} AS kept_percent
FROM ({enriched("(" + current_state() + ")")}) c GROUP BY customer_id
"""
    q["capture_volume_alerts"] = f"""
WITH d AS (SELECT change_seq, COUNT(*) AS n FROM (SELECT DISTINCT {LOG_COLS} FROM booking_events) r GROUP BY change_seq),
v AS (SELECT change_seq, COUNT(*) AS n FROM booking_events GROUP BY change_seq),
b AS (SELECT *, sum(n) OVER w AS total, sum(n * n) OVER w AS squares, COUNT(*) OVER w AS k FROM v
      WINDOW w AS (ORDER BY change_seq RANGE BETWEEN 1439 PRECEDING AND CURRENT ROW)),
p AS (SELECT change_seq, n, lag(change_seq) OVER o AS p, lag(squares) OVER o AS squares,
        lag(total) OVER o AS total, lag(k) OVER o AS k FROM b WINDOW o AS (ORDER BY change_seq))
SELECT p.change_seq, p.n AS change_rows, CASE WHEN p.n * k > total THEN 'HIGH' ELSE 'LOW' END AS direction,
  CAST(round(CAST(total AS DECIMAL(20,6)) / k, 2) AS DECIMAL(20,2)) AS trailing_mean,
  p.change_seq - p - 1 AS missing_captures, p.n - d.n AS repeated_rows
FROM p JOIN d USING (change_seq) 
WHERE (p.n * k - total) * (p.n * k - total) > 9 * greatest(k * squares - total * total, k * total)
"""
    latest = ", ".join(f"{c} DESC NULLS LAST" for c in ["updated_at", *BOOKING_COLS.split(", ")])
    stamp = f"{REPORT_AS_OF} AS change_timestamp, (SELECT coalesce(max(change_seq), 0) + 1 FROM booking_events) AS change_seq"
    q["resync_change_log"] = f"""
WITH l AS (SELECT {BOOKING_COLS} FROM ({current_state()}) c),
s AS (SELECT {BOOKING_COLS} FROM bookings_next WHERE booking_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY {latest}) = 1),
gone AS (SELECT * FROM l EXCEPT SELECT * FROM s), come AS (SELECT * FROM s EXCEPT SELECT * FROM l)
SELECT *, 'DELETE' AS change_action, booking_id IN (SELECT booking_id FROM come) AS is_update, {stamp} FROM gone
UNION ALL
SELECT *, 'INSERT', booking_id IN (SELECT booking_id FROM gone), {stamp} FROM come
"""
    q["movies_booked_together"] = f"""
WITH c AS (SELECT DISTINCT customer_id, movie_id FROM ({enriched("(" + current_state() + ")")}) e),
m AS (SELECT movie_id, COUNT(*) AS n FROM c GROUP BY movie_id),
p AS (SELECT a.movie_id AS x, b.movie_id AS y, COUNT(*) AS n FROM c a JOIN c b USING (customer_id)
      WHERE a.movie_id < b.movie_id GROUP BY ALL)
SELECT x AS movie_id, y AS other_movie_id, p.n AS common_customers, a.n AS movie_customers, b.n AS other_movie_customers,
  p.n * (SELECT COUNT(DISTINCT customer_id) FROM c) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM p JOIN m a ON a.movie_id = x JOIN m b ON b.movie_id = y
"""
    q["change_to_insights_delay"] = f"""
WITH c AS (SELECT DISTINCT {LOG_COLS} FROM booking_events
           WHERE change_action IN ('INSERT', 'UPDATE') AND updated_at IS NOT NULL),
r AS (SELECT DISTINCT refresh_start_time AS start FROM task_runs
      WHERE name = 'refresh_insights' AND state = 'SUCCEEDED' AND refresh_start_time IS NOT NULL),
d AS (SELECT CAST(updated_at AS DATE) AS change_date, (epoch_us(start) - epoch_us(updated_at)) / 1000000.0 AS delay
      FROM c ASOF LEFT JOIN r ON change_timestamp <= start)
SELECT change_date, COUNT(*) AS changes, COUNT(*) - COUNT(delay) AS not_refreshed, max(delay) AS max_delay_seconds,
  avg(delay) AS mean_delay_seconds, {pct("COUNT(*) FILTER (WHERE delay <= 180)", "COUNT(*)")} AS on_time_percent
FROM d GROUP BY change_date
"""
    q["booking_history"] = BOOKING_HISTORY_SQL
    q["revenue_bridge"] = REVENUE_BRIDGE_SQL
    q["rebooking_after_cancellation"] = REBOOKING_SQL
    q["refresh_enriched"] = enriched_stored()
    q["refresh_cycle"] = MOVIE_INSIGHTS_SQL
    q["refresh_insights"] = MOVIE_INSIGHTS_SQL
    q["stream_key_metrics"] = _metrics(e)
    q["stream_change_counts"] = (
        "SELECT change_action, is_update, COUNT(*) AS change_rows FROM booking_events GROUP BY ALL"
    )
    q["stream_daily_trend"] = q["daily_trend"]
    q["stream_quality_report"] = q["quality_report"]
    capture = (
        f"SELECT {BOOKING_COLS}, change_action, is_update, {REPORT_AS_OF} AS change_timestamp, "
        f"(SELECT max(change_seq) + 1 FROM booking_events) AS change_seq FROM ({bag_diff(pair=True)}) c"
    )
    both = f"(SELECT {LOG_COLS} FROM booking_events UNION ALL SELECT {LOG_COLS} FROM ({capture}) c2)"
    q["snapshot_to_insights"] = insights(f"({enriched(both)})")
    cycles = []
    for time, last in (("2026-03-30 23:00:00", 43140), ("2026-03-30 23:30:00", 43170), ("2026-03-31 00:00:00", 43200)):
        taken = (
            f"SELECT {BOOKING_COLS}, change_action, is_update, NULL AS change_timestamp, change_seq FROM booking_changes "
            f"WHERE change_action IS NOT NULL AND change_seq <= {last} "
            "AND change_seq > (SELECT max(change_seq) FROM booking_events)"
        )
        clock, rows = f"TIMESTAMP '{time}'", f"(SELECT {LOG_COLS} FROM booking_events UNION ALL {taken})"
        cycles.append(insights(f"({enriched(rows, clock)})", clock))
    q["scheduled_refreshes"] = " UNION ALL ".join(f"({c})" for c in cycles)
    return q


def job_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return _queries()
