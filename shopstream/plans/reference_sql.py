"""Reference SQL for the jobs, written independently for DuckDB.

Each constant is a complete query over the raw tables registered as views
(``shop_messages``, ``late_messages``, ``product_catalog``).  It re-derives
Bronze, the cleaned events, Silver and staging in SQL, so comparing a job's
Spark result with its reference query checks the whole pipeline, not only the
last step.  Queries whose output holds processing times (ingest or refresh
time) have no reference here.
"""

from __future__ import annotations

import re

_TIME_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"

_TEXT_FIELDS = ["event_type", "event_id", "user_id", "timestamp", "product_id", "product_name",
                "category", "session_id", "order_id", "payment_method", "status"]


def _text(field: str) -> str:
    path = f"'$.\"{field}\"'"
    return (f"CASE json_type(j, {path}) WHEN 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, {path}) AS VARCHAR) END")


def _int(field: str) -> str:
    path = f"'$.\"{field}\"'"
    return (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, {path}) AS INTEGER) END")


def _double(field: str) -> str:
    path = f"'$.\"{field}\"'"
    return (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END")


def _bronze(source: str) -> str:
    fields = ",\n        ".join(
        [f"{_text(f)} AS \"{f}\"" for f in _TEXT_FIELDS]
        + [f"{_int('quantity')} AS quantity", f"{_double('price')} AS price",
           f"{_double('total_amount')} AS total_amount"])
    return f"""
msg AS (
    SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS kafka_timestamp,
           value, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw
    FROM {source}
),
obj AS (
    SELECT *, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS j
    FROM msg
),
parsed AS (
    SELECT "partition", "offset", kafka_timestamp, value, raw,
        {fields}
    FROM obj
),
bronze AS (
    SELECT *,
        CASE WHEN regexp_matches("timestamp", '{_TIME_RE}') THEN
            TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\\d{{2}}:\\d{{2}})$')
                          THEN "timestamp" ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)
            AT TIME ZONE 'UTC' END AS event_timestamp
    FROM parsed
)"""


def layers_sql(source: str = "shop_messages") -> str:
    """The WITH clause deriving bronze, cleaned, staging and fct_orders from ``source``."""
    return _layers(source)


def _layers(source: str = "shop_messages") -> str:
    return "WITH " + _bronze(source) + """,
valid AS (
    SELECT * FROM bronze
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
      AND event_timestamp IS NOT NULL
),
cleaned AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY event_id
                               ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
),
stg_page_views AS (
    SELECT event_id, user_id, session_id, product_id, product_name, category,
           event_timestamp AS viewed_at, CAST(event_timestamp AS DATE) AS view_date
    FROM cleaned WHERE event_type = 'page_view'
),
stg_cart_events AS (
    SELECT event_id, user_id, product_id, product_name, category, quantity, price,
           CAST(ROUND(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(30,12)), 2) AS DOUBLE)
               AS line_total,
           event_timestamp AS added_at, CAST(event_timestamp AS DATE) AS cart_date
    FROM cleaned
    WHERE event_type = 'add_to_cart' AND quantity IS NOT NULL AND price IS NOT NULL
),
stg_orders AS (
    SELECT event_id, order_id, user_id, product_id, product_name, category, quantity, price,
           total_amount, payment_method, status, coalesce(status = 'failed', false) AS is_failed,
           event_timestamp AS ordered_at, CAST(event_timestamp AS DATE) AS order_date
    FROM cleaned
    WHERE event_type = 'order_placed' AND order_id IS NOT NULL AND total_amount IS NOT NULL
),
fct_orders AS (
    SELECT order_id, user_id, product_id, product_name, category, quantity, price, total_amount,
           payment_method, status, is_failed,
           CASE WHEN NOT is_failed THEN total_amount ELSE 0.0 END AS revenue,
           CASE WHEN NOT is_failed THEN 1 ELSE 0 END AS successful_order_flag,
           ordered_at, order_date
    FROM stg_orders
)
"""


def _money(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(18,2))) AS DOUBLE)"


def _rate(n: str, d: str) -> str:
    return (f"CASE WHEN ({d}) = 0 THEN NULL ELSE "
            f"CAST(((coalesce({n}, 0) * 20000 + ({d})) // (2 * ({d}))) AS DOUBLE) / 100 END")


_FUNNEL_BODY = f"""
, v AS (SELECT view_date AS event_date, count(DISTINCT user_id) AS users_who_viewed
        FROM stg_page_views GROUP BY 1),
c AS (SELECT cart_date AS event_date, count(DISTINCT user_id) AS users_who_carted
      FROM stg_cart_events GROUP BY 1),
o AS (SELECT order_date AS event_date, count(DISTINCT user_id) AS users_who_ordered,
             count(*) AS total_orders, {_money('revenue')} AS total_revenue
      FROM fct_orders GROUP BY 1),
funnel AS (
    SELECT v.event_date, v.users_who_viewed,
           coalesce(c.users_who_carted, 0) AS users_who_carted,
           coalesce(o.users_who_ordered, 0) AS users_who_ordered,
           coalesce(o.total_orders, 0) AS total_orders,
           coalesce(o.total_revenue, 0.0) AS total_revenue,
           {_rate('c.users_who_carted', 'v.users_who_viewed')} AS view_to_cart_rate,
           {_rate('o.users_who_ordered', 'v.users_who_viewed')} AS view_to_order_rate
    FROM v LEFT JOIN c USING (event_date) LEFT JOIN o USING (event_date)
)
"""

_PRODUCT_BODY = f"""
, pv AS (SELECT product_id, product_name, category, count(*) AS total_views,
                count(DISTINCT user_id) AS unique_viewers
         FROM stg_page_views GROUP BY 1, 2, 3),
pc AS (SELECT product_id, count(*) AS total_cart_adds, CAST(sum(quantity) AS BIGINT) AS total_units_carted
       FROM stg_cart_events GROUP BY 1),
po AS (SELECT product_id, count(*) AS total_orders,
              CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold,
              {_money('revenue')} AS total_revenue,
              {_money('total_amount')} / count(total_amount) AS avg_order_value
       FROM fct_orders GROUP BY 1),
products AS (
    SELECT pv.product_id, pv.product_name, pv.category, pv.total_views, pv.unique_viewers,
           coalesce(pc.total_cart_adds, 0) AS total_cart_adds,
           coalesce(po.total_orders, 0) AS total_orders,
           coalesce(po.total_units_sold, 0) AS total_units_sold,
           coalesce(po.total_revenue, 0.0) AS total_revenue,
           coalesce(po.avg_order_value, 0.0) AS avg_order_value,
           {_rate('po.total_orders', 'pv.total_views')} AS product_conversion_rate
    FROM pv LEFT JOIN pc ON pv.product_id = pc.product_id
            LEFT JOIN po ON pv.product_id = po.product_id
)
"""

LAYERS = _layers()

CLEANING_AUDIT_SQL = LAYERS + """
SELECT (SELECT count(*) FROM bronze) AS total_bronze,
       (SELECT count(*) FROM cleaned) AS total_cleaned,
       (SELECT count(*) FROM bronze) - (SELECT count(*) FROM cleaned) AS dropped
"""

STG_PAGE_VIEWS_SQL = LAYERS + "SELECT * FROM stg_page_views"
STG_CART_EVENTS_SQL = LAYERS + "SELECT * FROM stg_cart_events"
STG_ORDERS_SQL = LAYERS + "SELECT * FROM stg_orders"
ORDER_FACT_SQL = LAYERS + "SELECT * FROM fct_orders"

DAILY_VIEWERS_SQL = LAYERS + """
SELECT view_date AS event_date, count(DISTINCT user_id) AS users_who_viewed
FROM stg_page_views GROUP BY 1"""

DAILY_CARTERS_SQL = LAYERS + """
SELECT cart_date AS event_date, count(DISTINCT user_id) AS users_who_carted
FROM stg_cart_events GROUP BY 1"""

DAILY_ORDERS_SQL = LAYERS + f"""
SELECT order_date AS event_date, count(DISTINCT user_id) AS users_who_ordered,
       count(*) AS total_orders, {_money('revenue')} AS total_revenue
FROM fct_orders GROUP BY 1"""

PRODUCT_VIEWS_SQL = LAYERS + """
SELECT product_id, product_name, category, count(*) AS total_views,
       count(DISTINCT user_id) AS unique_viewers
FROM stg_page_views GROUP BY 1, 2, 3"""

PRODUCT_CARTS_SQL = LAYERS + """
SELECT product_id, count(*) AS total_cart_adds, CAST(sum(quantity) AS BIGINT) AS total_units_carted
FROM stg_cart_events GROUP BY 1"""

PRODUCT_ORDERS_SQL = LAYERS + f"""
SELECT product_id, count(*) AS total_orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units_sold,
       {_money('revenue')} AS total_revenue,
       {_money('total_amount')} / count(total_amount) AS avg_order_value
FROM fct_orders GROUP BY 1"""

CONVERSION_FUNNEL_SQL = LAYERS + _FUNNEL_BODY + "SELECT * FROM funnel ORDER BY event_date DESC"

PRODUCT_PERFORMANCE_SQL = LAYERS + _PRODUCT_BODY + """
SELECT * FROM products ORDER BY total_revenue DESC, product_id, product_name, category"""

DUPLICATE_ORDER_IDS_SQL = LAYERS + """
SELECT order_id AS unique_field, count(*) AS n_records
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_SUITE_SQL = LAYERS + """
, checks AS (
    SELECT 'stg_orders' AS model, 'order_id' AS column_name, 'not_null' AS check_name,
           (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) AS failures
    UNION ALL SELECT 'stg_orders', 'order_id', 'unique',
           (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_orders', 'user_id', 'not_null',
           (SELECT count(*) FROM stg_orders WHERE user_id IS NULL)
    UNION ALL SELECT 'stg_orders', 'total_amount', 'not_null',
           (SELECT count(*) FROM stg_orders WHERE total_amount IS NULL)
    UNION ALL SELECT 'stg_page_views', 'event_id', 'not_null',
           (SELECT count(*) FROM stg_page_views WHERE event_id IS NULL)
    UNION ALL SELECT 'stg_page_views', 'event_id', 'unique',
           (SELECT count(*) FROM (SELECT event_id FROM stg_page_views WHERE event_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_cart_events', 'event_id', 'not_null',
           (SELECT count(*) FROM stg_cart_events WHERE event_id IS NULL)
    UNION ALL SELECT 'stg_cart_events', 'event_id', 'unique',
           (SELECT count(*) FROM (SELECT event_id FROM stg_cart_events WHERE event_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       failures > 0 AS should_warn, failures > 0 AS should_error
FROM checks"""

TOTAL_REVENUE_TREND_SQL = LAYERS + f"""
, d AS (SELECT order_date, SUM(CAST(revenue AS DECIMAL(18,2))) AS r FROM fct_orders GROUP BY 1)
SELECT order_date, CAST(r AS DOUBLE) AS revenue, CAST(SUM(r) OVER () AS DOUBLE) AS total_revenue
FROM d"""

REVENUE_BY_CATEGORY_SQL = LAYERS + f"""
SELECT category, {_money('revenue')} AS revenue FROM fct_orders GROUP BY 1
ORDER BY revenue DESC"""

FUNNEL_STAGES_SQL = LAYERS + _FUNNEL_BODY + """
, s AS (SELECT CAST(sum(users_who_viewed) AS BIGINT) AS v, CAST(sum(users_who_carted) AS BIGINT) AS c,
               CAST(sum(users_who_ordered) AS BIGINT) AS o FROM funnel)
SELECT 1 AS stage_order, 'view' AS stage, v AS users, CAST(NULL AS BIGINT) AS drop_off FROM s
UNION ALL SELECT 2, 'cart', c, v - c FROM s
UNION ALL SELECT 3, 'order', o, c - o FROM s"""

PRODUCT_RANKING_SQL = LAYERS + _PRODUCT_BODY + """
SELECT product_id, product_name, category, total_revenue, total_views, total_orders,
       total_units_sold, product_conversion_rate,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM products"""

CATEGORY_DAILY_REVENUE_SQL = LAYERS + f"""
SELECT order_date, category, count(*) AS n_orders, count(*) FILTER (WHERE is_failed) AS n_failed,
       {_money('revenue')} AS revenue
FROM fct_orders GROUP BY 1, 2"""

PRODUCT_DAILY_SALES_SQL = LAYERS + f"""
SELECT order_date, product_id, count(*) AS n_orders, count(*) FILTER (WHERE is_failed) AS n_failed,
       CAST(coalesce(sum(quantity) FILTER (WHERE NOT is_failed), 0) AS BIGINT) AS units_sold,
       {_money('revenue')} AS revenue
FROM fct_orders GROUP BY 1, 2"""

TOP_PRODUCTS_PER_CATEGORY_SQL = LAYERS + """
, p AS (SELECT category, product_id, SUM(CAST(revenue AS DECIMAL(18,2))) AS r
        FROM fct_orders GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY r DESC) AS rk FROM p)
SELECT category, product_id, CAST(r AS DOUBLE) AS revenue, CAST(rk AS INTEGER) AS revenue_rank
FROM ranked WHERE rk <= 3"""

REVENUE_RUNNING_TOTAL_SQL = LAYERS + """
, d AS (SELECT order_date, SUM(CAST(revenue AS DECIMAL(18,2))) AS r FROM fct_orders GROUP BY 1)
SELECT order_date, CAST(r AS DOUBLE) AS daily_revenue,
       CAST(SUM(r) OVER (ORDER BY order_date) AS DOUBLE) AS cumulative_revenue
FROM d"""

ROLLING_ACTIVE_USERS_SQL = LAYERS + """
, a AS (SELECT DISTINCT user_id, d FROM (
        SELECT user_id, view_date AS d FROM stg_page_views
        UNION ALL SELECT user_id, cart_date FROM stg_cart_events
        UNION ALL SELECT user_id, order_date FROM stg_orders)),
days AS (SELECT DISTINCT d FROM a)
SELECT days.d AS event_date,
       count(DISTINCT a.user_id) FILTER (WHERE a.d = days.d) AS active_users_1d,
       count(DISTINCT a.user_id) AS active_users_7d
FROM days JOIN a ON a.d BETWEEN days.d - INTERVAL 6 DAY AND days.d
GROUP BY 1"""

HOURLY_TRAFFIC_SQL = LAYERS + """
SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day, event_type, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users
FROM cleaned GROUP BY 1, 2"""

PAYMENT_METHOD_OUTCOMES_SQL = LAYERS + f"""
SELECT payment_method, count(*) AS n_orders, count(*) FILTER (WHERE is_failed) AS n_failed,
       {_rate('count(*) FILTER (WHERE is_failed)', 'count(*)')} AS failure_rate,
       {_money('revenue')} AS revenue
FROM fct_orders GROUP BY 1"""

REPEAT_CUSTOMERS_SQL = LAYERS + f"""
SELECT user_id, count(*) AS n_orders, count(*) FILTER (WHERE NOT is_failed) AS n_successful,
       min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
       {_money('revenue')} AS revenue,
       count(*) FILTER (WHERE NOT is_failed) >= 2 AS is_repeat
FROM fct_orders GROUP BY 1"""

USER_DAILY_ACTIVITY_SQL = LAYERS + """
, r AS (SELECT user_id, view_date AS d, 1 AS v, 0 AS c, 0 AS o, NULL::DECIMAL(18,2) AS rev
        FROM stg_page_views
        UNION ALL SELECT user_id, cart_date, 0, 1, 0, NULL FROM stg_cart_events
        UNION ALL SELECT user_id, order_date, 0, 0, 1, CAST(revenue AS DECIMAL(18,2)) FROM fct_orders)
SELECT user_id, d AS event_date, CAST(sum(v) AS BIGINT) AS n_views,
       CAST(sum(c) AS BIGINT) AS n_cart_adds, CAST(sum(o) AS BIGINT) AS n_orders,
       coalesce(CAST(sum(rev) AS DOUBLE), 0.0) AS revenue
FROM r GROUP BY 1, 2"""

FUNNEL_BY_CATEGORY_SQL = LAYERS + f"""
, v AS (SELECT view_date AS d, category, count(DISTINCT user_id) AS n FROM stg_page_views GROUP BY 1, 2),
c AS (SELECT cart_date AS d, category, count(DISTINCT user_id) AS n FROM stg_cart_events GROUP BY 1, 2),
o AS (SELECT order_date AS d, category, count(DISTINCT user_id) AS n, {_money('revenue')} AS r
      FROM fct_orders GROUP BY 1, 2)
SELECT v.d AS event_date, v.category, v.n AS users_who_viewed,
       coalesce(c.n, 0) AS users_who_carted, coalesce(o.n, 0) AS users_who_ordered,
       coalesce(o.r, 0.0) AS total_revenue, {_rate('o.n', 'v.n')} AS view_to_order_rate
FROM v LEFT JOIN c ON v.d = c.d AND v.category IS NOT DISTINCT FROM c.category
       LEFT JOIN o ON v.d = o.d AND v.category IS NOT DISTINCT FROM o.category"""

SEQUENTIAL_FUNNEL_SQL = LAYERS + """
, vc AS (SELECT DISTINCT v.user_id, v.view_date AS d, c.product_id, c.added_at
         FROM stg_page_views v JOIN stg_cart_events c
           ON v.user_id = c.user_id AND v.product_id = c.product_id AND v.view_date = c.cart_date
          AND c.added_at >= v.viewed_at),
vco AS (SELECT DISTINCT vc.user_id, vc.d FROM vc JOIN fct_orders o
          ON vc.user_id = o.user_id AND vc.product_id = o.product_id AND vc.d = o.order_date
         AND o.ordered_at >= vc.added_at),
viewers AS (SELECT view_date AS d, count(DISTINCT user_id) AS n FROM stg_page_views GROUP BY 1),
a AS (SELECT d, count(DISTINCT user_id) AS n FROM vc GROUP BY 1),
b AS (SELECT d, count(*) AS n FROM vco GROUP BY 1)
SELECT viewers.d AS event_date, viewers.n AS viewers, coalesce(a.n, 0) AS viewed_then_carted,
       coalesce(b.n, 0) AS carted_then_ordered
FROM viewers LEFT JOIN a USING (d) LEFT JOIN b USING (d)"""

FULL_CATALOG_SQL = LAYERS + f"""
, v AS (SELECT product_id, count(*) AS n, count(DISTINCT user_id) AS u FROM stg_page_views GROUP BY 1),
c AS (SELECT product_id, count(*) AS n FROM stg_cart_events GROUP BY 1),
o AS (SELECT product_id, count(*) AS n, {_money('revenue')} AS r FROM fct_orders GROUP BY 1)
SELECT p.product_id, p.product_name, p.category, coalesce(v.n, 0) AS total_views,
       coalesce(v.u, 0) AS unique_viewers, coalesce(c.n, 0) AS total_cart_adds,
       coalesce(o.n, 0) AS total_orders, coalesce(o.r, 0.0) AS total_revenue
FROM product_catalog p LEFT JOIN v USING (product_id) LEFT JOIN c USING (product_id)
     LEFT JOIN o USING (product_id)"""

USER_SESSIONS_SQL = LAYERS + """
, e AS (SELECT user_id, viewed_at AS ts, 'v' AS k FROM stg_page_views
        UNION ALL SELECT user_id, added_at, 'c' FROM stg_cart_events
        UNION ALL SELECT user_id, ordered_at, 'o' FROM stg_orders),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s FROM e),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE k = 'v') AS n_views, count(*) FILTER (WHERE k = 'c') AS n_cart_adds,
       count(*) FILTER (WHERE k = 'o') AS n_orders
FROM n GROUP BY user_id, sid"""

ORDER_OUTCOME_COUNTS_SQL = LAYERS + """
SELECT count(*) FILTER (WHERE NOT is_failed) AS successful_orders,
       count(*) FILTER (WHERE is_failed) AS failed_orders
FROM stg_orders"""

REVENUE_SNAPSHOT_SQL = LAYERS + """
SELECT coalesce(CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE NOT is_failed), 2)
                     AS DOUBLE), 0.0) AS total_revenue
FROM stg_orders"""

SILVER_ROW_COUNTS_SQL = LAYERS + """
SELECT 'page_views' AS table_name, count(*) AS n_rows FROM stg_page_views
UNION ALL SELECT 'cart_events', count(*) FROM stg_cart_events
UNION ALL SELECT 'orders', count(*) FROM stg_orders"""

ORDER_TOTAL_MISMATCH_SQL = LAYERS + """
, m AS (SELECT event_id, order_id, quantity, price, total_amount,
               ROUND(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(30,12)), 2) AS e
        FROM stg_orders WHERE quantity IS NOT NULL AND price IS NOT NULL)
SELECT event_id, order_id, quantity, price, total_amount, CAST(e AS DOUBLE) AS expected_total,
       CAST(CAST(total_amount AS DECIMAL(30,12)) - e AS DOUBLE) AS difference
FROM m WHERE ROUND(CAST(total_amount AS DECIMAL(30,12)), 2) <> e"""

_ROUTED = """
, routed AS (SELECT 'page_view' AS event_type, product_id, product_name, category, user_id,
                    viewed_at AS ts, NULL::DOUBLE AS price FROM stg_page_views
             UNION ALL SELECT 'add_to_cart', product_id, product_name, category, user_id, added_at,
                    price FROM stg_cart_events
             UNION ALL SELECT 'order_placed', product_id, product_name, category, user_id,
                    ordered_at, price FROM stg_orders)
"""

UNKNOWN_PRODUCT_EVENTS_SQL = LAYERS + _ROUTED + """
SELECT event_type, product_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM routed r
WHERE r.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = r.product_id)
GROUP BY 1, 2"""

CATALOG_PRICE_DEVIATION_SQL = LAYERS + _ROUTED + """
, m AS (SELECT r.product_id, p.list_price, r.price FROM routed r
        JOIN product_catalog p ON r.product_id = p.product_id
        WHERE r.event_type <> 'page_view' AND r.price IS NOT NULL AND p.list_price IS NOT NULL)
SELECT product_id, list_price, count(*) AS n_rows,
       count(*) FILTER (WHERE price <> list_price) AS n_deviating,
       min(price) AS min_price, max(price) AS max_price
FROM m GROUP BY 1, 2 HAVING count(*) FILTER (WHERE price <> list_price) > 0"""

PRODUCT_ATTRIBUTE_VARIANTS_SQL = LAYERS + _ROUTED + """
SELECT product_id, count(DISTINCT product_name) AS n_names, count(DISTINCT category) AS n_categories,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM routed WHERE product_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1"""

UNROUTED_EVENT_TYPES_SQL = LAYERS + """
SELECT event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM cleaned WHERE event_type NOT IN ('page_view', 'add_to_cart', 'order_placed') GROUP BY 1"""

QUARANTINE_SQL = LAYERS + """
SELECT "partition", "offset", kafka_timestamp,
       CASE WHEN raw IS NULL OR NOT json_valid(raw) OR json_type(raw) <> 'OBJECT'
                 THEN 'unparseable_payload'
            WHEN event_id IS NULL OR user_id IS NULL OR event_type IS NULL THEN 'missing_required'
            ELSE 'bad_event_time' END AS reason,
       raw AS raw_value
FROM bronze
WHERE event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL"""

DUPLICATE_DELIVERY_SQL = LAYERS + """
SELECT event_id, count(*) AS n_copies, count(DISTINCT coalesce(sha256(raw), '<null>')) AS n_distinct_payloads,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       count(DISTINCT coalesce(sha256(raw), '<null>')) > 1 AS conflicting
FROM bronze WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) - count(DISTINCT "offset") AS n_repeated,
       min("timestamp") AT TIME ZONE 'UTC' AS first_seen,
       max("timestamp") AT TIME ZONE 'UTC' AS last_seen
FROM shop_messages GROUP BY 1, 2"""

INGEST_LAG_SQL = LAYERS + """
, l AS (SELECT CAST(kafka_timestamp AS DATE) AS broker_date,
               (epoch_us(kafka_timestamp) - epoch_us(event_timestamp)) AS lag
        FROM bronze WHERE event_timestamp IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY broker_date ORDER BY lag) AS rk,
             count(*) OVER (PARTITION BY broker_date) AS n FROM l)
SELECT broker_date, count(*) AS n_rows, count(*) FILTER (WHERE lag > 3600000000) AS n_late,
       count(*) FILTER (WHERE lag < 0) AS n_future, max(lag) / 1e6 AS max_lag_seconds,
       max(lag) FILTER (WHERE rk = (n + 1) // 2) / 1e6 AS median_lag_seconds
FROM r GROUP BY 1"""

SCHEMA_DRIFT_SQL = """
WITH m AS (SELECT "timestamp" AT TIME ZONE 'UTC' AS ts,
                  CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw
           FROM (SELECT * FROM shop_messages UNION ALL SELECT * FROM late_messages)),
o AS (SELECT ts, raw FROM m WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'),
k AS (SELECT ts, UNNEST(list_distinct(json_keys(raw))) AS field_name FROM o)
SELECT field_name, count(*) AS n_messages, min(ts) AS first_seen, max(ts) AS last_seen
FROM k
WHERE field_name NOT IN ('event_type', 'event_id', 'user_id', 'timestamp', 'product_id',
                         'product_name', 'category', 'session_id', 'quantity', 'price',
                         'order_id', 'total_amount', 'payment_method', 'status')
GROUP BY 1"""

APPROX_TOP_VIEWED_SQL = LAYERS + """
SELECT product_id, count(*) AS est_views FROM stg_page_views WHERE product_id IS NOT NULL
GROUP BY 1 ORDER BY est_views DESC, product_id LIMIT 20"""

BOTH_TABLES = "(SELECT * FROM shop_messages UNION ALL SELECT * FROM late_messages)"
_BOTH = _layers(BOTH_TABLES)


def _funnel_of(layers_sql: str, name: str) -> str:
    body = layers_sql[len("WITH "):] + _FUNNEL_BODY
    return body.replace("funnel AS (", f"{name} AS (")


def _namespaced(sql: str, prefix: str) -> str:
    names = ["msg", "obj", "parsed", "bronze", "valid", "cleaned", "stg_page_views",
             "stg_cart_events", "stg_orders", "fct_orders", "v", "c", "o"]
    for n in names:
        sql = re.sub(rf"(?<![\w.\"']){n}(?![\w\"'])", f"{prefix}_{n}", sql)
    return sql


LATE_RESTATEMENT_SQL = (
    "WITH " + _namespaced(_funnel_of(LAYERS, "before_f"), "b") + ", "
    + _namespaced(_funnel_of(_BOTH, "after_f"), "a") + """
SELECT coalesce(b.event_date, a.event_date) AS event_date,
       b.users_who_viewed AS users_who_viewed_before, a.users_who_viewed AS users_who_viewed_after,
       b.total_orders AS total_orders_before, a.total_orders AS total_orders_after,
       b.total_revenue AS total_revenue_before, a.total_revenue AS total_revenue_after
FROM before_f b FULL OUTER JOIN after_f a ON b.event_date = a.event_date
WHERE b.event_date IS NULL OR a.event_date IS NULL
   OR (b.users_who_viewed, b.users_who_carted, b.users_who_ordered, b.total_orders,
       b.total_revenue, b.view_to_cart_rate, b.view_to_order_rate)
      IS DISTINCT FROM
      (a.users_who_viewed, a.users_who_carted, a.users_who_ordered, a.total_orders,
       a.total_revenue, a.view_to_cart_rate, a.view_to_order_rate)""")

INCREMENTAL_FUNNEL_SQL = _BOTH + _FUNNEL_BODY + "SELECT * FROM funnel"

GOLD_BUILD_SQL = LAYERS + _FUNNEL_BODY + _PRODUCT_BODY + """
SELECT 'fct_orders' AS table_name, count(*) AS n_rows FROM fct_orders
UNION ALL SELECT 'fct_conversion_funnel', count(*) FROM funnel
UNION ALL SELECT 'dim_product_performance', count(*) FROM products"""


ABANDONED_CARTS_SQL = LAYERS + """
SELECT event_id, user_id, product_id, product_name, quantity, line_total, added_at
FROM stg_cart_events c
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.user_id = c.user_id AND o.product_id = c.product_id
                  AND o.ordered_at >= c.added_at)"""


def _latest_step(step: str, table: str, at: str) -> str:
    return f"""
{step} AS (
    SELECT o.event_id AS order_event, s.event_id AS step_event, epoch_us(o.ordered_at) - epoch_us(s.{at}) AS us
    FROM stg_orders o JOIN {table} s
      ON o.user_id = s.user_id AND o.product_id = s.product_id AND s.{at} <= o.ordered_at
    QUALIFY row_number() OVER (PARTITION BY o.event_id ORDER BY s.{at} DESC, s.event_id DESC) = 1
)"""


ORDER_JOURNEYS_SQL = (LAYERS + "," + _latest_step("last_view", "stg_page_views", "viewed_at") + ","
                      + _latest_step("last_cart", "stg_cart_events", "added_at") + """
SELECT o.event_id, o.order_id, o.user_id, o.product_id, o.ordered_at, v.step_event, c.step_event, v.us / 1e6, c.us / 1e6
FROM stg_orders o LEFT JOIN last_view v ON v.order_event = o.event_id
                  LEFT JOIN last_cart c ON c.order_event = o.event_id""")

WEEKLY_COHORT_RETENTION_SQL = LAYERS + f""",
activity AS (
    SELECT user_id, view_date AS day FROM stg_page_views
    UNION ALL SELECT user_id, cart_date FROM stg_cart_events
    UNION ALL SELECT user_id, order_date FROM stg_orders
),
cohort AS (SELECT user_id, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week FROM activity GROUP BY 1),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1),
active AS (
    SELECT cohort_week, CAST(date_diff('day', cohort_week, CAST(date_trunc('week', day) AS DATE)) // 7 AS INTEGER) AS weeks_since,
           count(DISTINCT user_id) AS active_users
    FROM activity JOIN cohort USING (user_id) GROUP BY 1, 2
)
SELECT cohort_week, weeks_since, cohort_size, active_users, {_rate('active_users', 'cohort_size')}
FROM active JOIN size USING (cohort_week)"""

MESSAGE_FATES_SQL = LAYERS + """,
survivors AS (SELECT *, row_number() OVER (PARTITION BY event_id
                  ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS copy_rank FROM valid),
fates AS (
    SELECT kafka_timestamp, 'quarantined' AS fate FROM bronze
    WHERE event_id IS NULL OR user_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL
    UNION ALL
    SELECT kafka_timestamp, CASE
        WHEN copy_rank > 1 THEN 'superseded'
        WHEN event_type = 'page_view' THEN 'page_views'
        WHEN event_type = 'add_to_cart' THEN CASE WHEN quantity IS NULL OR price IS NULL THEN 'incomplete' ELSE 'cart_events' END
        WHEN event_type = 'order_placed' THEN CASE WHEN order_id IS NULL OR total_amount IS NULL THEN 'incomplete' ELSE 'orders' END
        ELSE 'unrouted' END
    FROM survivors
)
SELECT CAST(kafka_timestamp AS DATE), fate, count(*) FROM fates GROUP BY 1, 2"""

DASHBOARD_POINTS_SQL = f"""
SELECT 'dash_total_revenue', CAST(order_date AS VARCHAR), revenue FROM ({TOTAL_REVENUE_TREND_SQL})
UNION ALL SELECT 'dash_revenue_by_category', category, revenue FROM ({REVENUE_BY_CATEGORY_SQL})
UNION ALL SELECT 'dash_funnel_stages', stage, CAST(users AS DOUBLE) FROM ({FUNNEL_STAGES_SQL})
UNION ALL SELECT 'dash_product_ranking', product_id, total_revenue FROM ({PRODUCT_RANKING_SQL})"""


def _gold_totals(layers: str, step: int) -> str:
    return layers + _FUNNEL_BODY + _PRODUCT_BODY + f"""
SELECT {step} AS gold_step, 'fct_orders' AS table_name, count(*) AS n_rows, coalesce({_money('revenue')}, 0.0) AS total_revenue
FROM fct_orders
UNION ALL SELECT {step}, 'fct_conversion_funnel', count(*), coalesce({_money('total_revenue')}, 0.0) FROM funnel
UNION ALL SELECT {step}, 'dim_product_performance', count(*), coalesce({_money('total_revenue')}, 0.0) FROM products"""


STEPWISE_REFRESH_SQL = f"SELECT * FROM ({_gold_totals(LAYERS, 1)}) UNION ALL SELECT * FROM ({_gold_totals(_BOTH, 2)})"

SILVER_REPLAY_SQL = LAYERS + """
SELECT 'page_view' AS event_type, event_id, user_id, session_id, product_id, product_name, category, NULL AS quantity,
       NULL AS price, NULL AS line_total, NULL AS order_id, NULL AS total_amount, NULL AS payment_method, NULL AS status,
       NULL AS is_failed, viewed_at AS event_timestamp
FROM stg_page_views
UNION ALL
SELECT 'add_to_cart', event_id, user_id, NULL, product_id, product_name, category, quantity, price, line_total,
       NULL, NULL, NULL, NULL, NULL, added_at
FROM stg_cart_events
UNION ALL
SELECT 'order_placed', event_id, user_id, NULL, product_id, product_name, category, quantity, price, NULL,
       order_id, total_amount, payment_method, status, is_failed, ordered_at
FROM stg_orders"""


# Job name -> reference query.
BY_JOB = {
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "stg_page_views": STG_PAGE_VIEWS_SQL,
    "stg_cart_events": STG_CART_EVENTS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "fct_orders": ORDER_FACT_SQL,
    "daily_viewers": DAILY_VIEWERS_SQL,
    "daily_carters": DAILY_CARTERS_SQL,
    "daily_orders": DAILY_ORDERS_SQL,
    "product_views": PRODUCT_VIEWS_SQL,
    "product_carts": PRODUCT_CARTS_SQL,
    "product_orders": PRODUCT_ORDERS_SQL,
    "fct_conversion_funnel": CONVERSION_FUNNEL_SQL,
    "dim_product_performance": PRODUCT_PERFORMANCE_SQL,
    "duplicate_order_ids": DUPLICATE_ORDER_IDS_SQL,
    "quality_check_suite": CHECK_SUITE_SQL,
    "dash_total_revenue": TOTAL_REVENUE_TREND_SQL,
    "dash_revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "dash_funnel_stages": FUNNEL_STAGES_SQL,
    "dash_product_ranking": PRODUCT_RANKING_SQL,
    "category_daily_revenue": CATEGORY_DAILY_REVENUE_SQL,
    "product_daily_sales": PRODUCT_DAILY_SALES_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "revenue_running_total": REVENUE_RUNNING_TOTAL_SQL,
    "rolling_7day_active_users": ROLLING_ACTIVE_USERS_SQL,
    "hourly_traffic_profile": HOURLY_TRAFFIC_SQL,
    "payment_method_outcomes": PAYMENT_METHOD_OUTCOMES_SQL,
    "repeat_customer_stats": REPEAT_CUSTOMERS_SQL,
    "user_daily_activity": USER_DAILY_ACTIVITY_SQL,
    "funnel_by_category": FUNNEL_BY_CATEGORY_SQL,
    "user_sequential_funnel": SEQUENTIAL_FUNNEL_SQL,
    "product_performance_full_catalog": FULL_CATALOG_SQL,
    "user_sessions": USER_SESSIONS_SQL,
    "order_outcome_counts": ORDER_OUTCOME_COUNTS_SQL,
    "revenue_snapshot": REVENUE_SNAPSHOT_SQL,
    "silver_row_counts": SILVER_ROW_COUNTS_SQL,
    "silver_refresh": SILVER_ROW_COUNTS_SQL,
    "order_total_mismatch": ORDER_TOTAL_MISMATCH_SQL,
    "unknown_product_events": UNKNOWN_PRODUCT_EVENTS_SQL,
    "catalog_price_deviation": CATALOG_PRICE_DEVIATION_SQL,
    "product_attribute_variants": PRODUCT_ATTRIBUTE_VARIANTS_SQL,
    "unrouted_event_types": UNROUTED_EVENT_TYPES_SQL,
    "malformed_message_quarantine": QUARANTINE_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_SQL,
    "partition_offset_audit": PARTITION_OFFSET_AUDIT_SQL,
    "ingest_lag_profile": INGEST_LAG_SQL,
    "schema_drift_fields": SCHEMA_DRIFT_SQL,
    "approx_top_viewed_products": APPROX_TOP_VIEWED_SQL,
    "late_event_restatement": LATE_RESTATEMENT_SQL,
    "incremental_gold_by_day": INCREMENTAL_FUNNEL_SQL,
    "gold_build": GOLD_BUILD_SQL,
    "abandoned_carts": ABANDONED_CARTS_SQL,
    "order_journeys": ORDER_JOURNEYS_SQL,
    "weekly_cohort_retention": WEEKLY_COHORT_RETENTION_SQL,
    "message_fate_audit": MESSAGE_FATES_SQL,
    "dashboard_publish": DASHBOARD_POINTS_SQL,
    "stepwise_refresh": STEPWISE_REFRESH_SQL,
    "silver_replay_rebuild": SILVER_REPLAY_SQL,
}
