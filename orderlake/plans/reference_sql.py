'''Reference SQL (DuckDB dialect) for the batch jobs, used as independent
oracles in tests.

Each constant is one query over the input tables registered as views under
their own names (``topic_messages``, ``menu``, ``store_master``,
``archive_lines``).  The payload rules are restated in SQL: UTF-8 text,
one JSON-string layer removed only when the text starts with a quote and
is exactly one JSON string, fields parsed from one JSON object, integers
only when written as integers that fit 32 bits, numbers kept as written for
text fields.  Timestamps are compared as instants (UTC).
'''

# Typed orders: one row per 'orders' record with its position and time.
SILVER_ORDERS_CTE = """
order_text AS (
  SELECT "partition", "offset", timestamp, try(decode(value)) AS t
  FROM topic_messages WHERE topic = 'orders'
), order_unwrapped AS (
  SELECT *, CASE WHEN starts_with(t, '"') THEN
      CASE WHEN json_valid(t) THEN
        CASE WHEN json_type(t::JSON) = 'VARCHAR' THEN json_extract_string(t::JSON, '$') END END
    ELSE t END AS u
  FROM order_text
), order_objects AS (
  SELECT *, CASE WHEN json_valid(u) THEN json_type(u::JSON) = 'OBJECT' ELSE false END AS is_obj
  FROM order_unwrapped
), silver_orders AS (
  SELECT "partition", "offset", timestamp,
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."OrderID"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."OrderID"')
         WHEN json_type(json_extract(u::JSON, '$."OrderID"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."OrderID"') AS VARCHAR) END AS "OrderID",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."OrderDate"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."OrderDate"')
         WHEN json_type(json_extract(u::JSON, '$."OrderDate"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."OrderDate"') AS VARCHAR) END AS "OrderDate",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."StoreID"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."StoreID"')
         WHEN json_type(json_extract(u::JSON, '$."StoreID"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."StoreID"') AS VARCHAR) END AS "StoreID",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."GlobalID"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."GlobalID"')
         WHEN json_type(json_extract(u::JSON, '$."GlobalID"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."GlobalID"') AS VARCHAR) END AS "GlobalID",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."Country"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."Country"')
         WHEN json_type(json_extract(u::JSON, '$."Country"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."Country"') AS VARCHAR) END AS "Country",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."PaymentMethod"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."PaymentMethod"')
         WHEN json_type(json_extract(u::JSON, '$."PaymentMethod"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."PaymentMethod"') AS VARCHAR) END AS "PaymentMethod",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."TotalAmount"')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(CAST(json_extract(u::JSON, '$."TotalAmount"') AS VARCHAR) AS DOUBLE) END AS "TotalAmount"
  FROM order_objects
)"""

# Typed order lines: one row per 'orderitems' record with position and time.
SILVER_ORDER_ITEMS_CTE = """
item_text AS (
  SELECT "partition", "offset", timestamp, try(decode(value)) AS t
  FROM topic_messages WHERE topic = 'orderitems'
), item_unwrapped AS (
  SELECT *, CASE WHEN starts_with(t, '"') THEN
      CASE WHEN json_valid(t) THEN
        CASE WHEN json_type(t::JSON) = 'VARCHAR' THEN json_extract_string(t::JSON, '$') END END
    ELSE t END AS u
  FROM item_text
), item_objects AS (
  SELECT *, CASE WHEN json_valid(u) THEN json_type(u::JSON) = 'OBJECT' ELSE false END AS is_obj
  FROM item_unwrapped
), silver_items AS (
  SELECT "partition", "offset", timestamp,
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."OrderItemID"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."OrderItemID"')
         WHEN json_type(json_extract(u::JSON, '$."OrderItemID"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."OrderItemID"') AS VARCHAR) END AS "OrderItemID",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."OrderID"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."OrderID"')
         WHEN json_type(json_extract(u::JSON, '$."OrderID"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."OrderID"') AS VARCHAR) END AS "OrderID",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."ItemID"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."ItemID"')
         WHEN json_type(json_extract(u::JSON, '$."ItemID"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."ItemID"') AS VARCHAR) END AS "ItemID",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."ItemName"')) = 'VARCHAR' THEN json_extract_string(u::JSON, '$."ItemName"')
         WHEN json_type(json_extract(u::JSON, '$."ItemName"')) = 'NULL' THEN NULL
         ELSE CAST(json_extract(u::JSON, '$."ItemName"') AS VARCHAR) END AS "ItemName",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."Quantity"')) IN ('UBIGINT', 'BIGINT')
          AND TRY_CAST(CAST(json_extract(u::JSON, '$."Quantity"') AS VARCHAR) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(CAST(json_extract(u::JSON, '$."Quantity"') AS VARCHAR) AS INTEGER) END AS "Quantity",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."UnitPrice"')) IN ('UBIGINT', 'BIGINT')
          AND TRY_CAST(CAST(json_extract(u::JSON, '$."UnitPrice"') AS VARCHAR) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(CAST(json_extract(u::JSON, '$."UnitPrice"') AS VARCHAR) AS INTEGER) END AS "UnitPrice",
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(json_extract(u::JSON, '$."TotalPrice"')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(CAST(json_extract(u::JSON, '$."TotalPrice"') AS VARCHAR) AS DOUBLE) END AS "TotalPrice"
  FROM item_objects
)"""

# Distinct orders with an OrderID, distinct lines with an OrderItemID, and
# orders with a parseable order time (UTC) and its day.
SHARED_CTE = """
orders AS (
  SELECT DISTINCT "OrderID", "OrderDate", "StoreID", "GlobalID", "Country", "PaymentMethod", "TotalAmount"
  FROM silver_orders WHERE "OrderID" IS NOT NULL
), lines AS (
  SELECT DISTINCT "OrderItemID", "OrderID", "ItemID", "ItemName", "Quantity", "UnitPrice", "TotalPrice"
  FROM silver_items WHERE "OrderItemID" IS NOT NULL
), timed_orders AS (
  SELECT *, CAST(order_time AS DATE) AS day FROM (
    SELECT *, CASE WHEN regexp_full_match("OrderDate", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime("OrderDate", '%Y-%m-%d %H:%M:%S') END AS order_time
    FROM orders) WHERE order_time IS NOT NULL
), menu_typed AS (
  SELECT CASE WHEN regexp_full_match("Id", '[+-]?[0-9]+') THEN TRY_CAST("Id" AS INTEGER) END AS "Id",
         "Item",
         CASE WHEN regexp_full_match("Price", '[+-]?[0-9]+') THEN TRY_CAST("Price" AS INTEGER) END AS "Price"
  FROM menu
), menu_by_id AS (
  SELECT "Id", min("Item") AS menu_item, min("Price") AS menu_price FROM menu_typed WHERE "Id" IS NOT NULL GROUP BY "Id"
)"""

WITH_ALL = "WITH " + SILVER_ORDERS_CTE + "," + SILVER_ORDER_ITEMS_CTE + "," + SHARED_CTE + "\n"

SILVER_ORDERS = WITH_ALL + """
SELECT "OrderID", "OrderDate", "StoreID", "GlobalID", "Country", "PaymentMethod", "TotalAmount" FROM silver_orders"""

SILVER_ORDER_ITEMS = WITH_ALL + """
SELECT "OrderItemID", "OrderID", "ItemID", "ItemName", "Quantity", "UnitPrice", "TotalPrice" FROM silver_items"""

CLEAN_ORDERS = WITH_ALL + "SELECT * FROM orders"

CLEAN_ORDER_ITEMS = WITH_ALL + "SELECT * FROM lines"

COUNTRY_REVENUE = WITH_ALL + """
SELECT "Country", count(*) AS orders, sum("TotalAmount") AS revenue FROM orders GROUP BY "Country" """

SALES_BY_COUNTRY = WITH_ALL + """
SELECT "Country", count(*) AS orders, sum("TotalAmount") AS revenue, avg("TotalAmount") AS avg_order_value
FROM orders GROUP BY "Country" """

SALES_BY_STORE = WITH_ALL + """
SELECT "Country", "StoreID", count(*) AS orders, sum("TotalAmount") AS revenue, avg("TotalAmount") AS avg_order_value
FROM orders GROUP BY "Country", "StoreID" """

DAILY_ORDER_VOLUME = WITH_ALL + """
SELECT "Country", day, count(*) AS orders FROM timed_orders GROUP BY "Country", day"""

STORE_DAILY_REVENUE = WITH_ALL + """
SELECT "Country", "StoreID", day, count(*) AS orders, sum("TotalAmount") AS revenue
FROM timed_orders GROUP BY "Country", "StoreID", day"""

REVENUE_ROLLUP = WITH_ALL + """
SELECT CASE GROUPING("Country", "StoreID", day) WHEN 0 THEN 'store_day' WHEN 1 THEN 'store'
            WHEN 3 THEN 'country' ELSE 'all' END AS level,
       "Country", "StoreID", day, count(*) AS orders, sum("TotalAmount") AS revenue
FROM timed_orders GROUP BY ROLLUP ("Country", "StoreID", day)"""

WEEKLY_REVENUE_GROWTH = WITH_ALL + """
, weekly AS (
  SELECT "Country", CAST(date_trunc('week', day) AS DATE) AS week_start,
         coalesce(sum("TotalAmount"), 0.0) AS revenue
  FROM timed_orders GROUP BY ALL
)
SELECT w."Country", w.week_start, w.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN (w.revenue - p.revenue) / p.revenue END AS growth
FROM weekly w LEFT JOIN weekly p
  ON w."Country" IS NOT DISTINCT FROM p."Country" AND p.week_start = w.week_start - INTERVAL 7 DAY"""

CUMULATIVE_STORE_REVENUE = WITH_ALL + """
, store_days AS (
  SELECT "Country", "StoreID", day, coalesce(sum("TotalAmount"), 0.0) AS day_revenue
  FROM timed_orders GROUP BY ALL
)
SELECT "Country", "StoreID", day, day_revenue,
       sum(day_revenue) OVER (PARTITION BY "Country", "StoreID" ORDER BY day) AS cumulative_revenue
FROM store_days"""

STORE_LEADERBOARD = WITH_ALL + """
, stores AS (
  SELECT "Country", "StoreID", sum("TotalAmount") AS revenue FROM orders GROUP BY ALL
)
SELECT * FROM (
  SELECT "Country", "StoreID", revenue,
         CAST(rank() OVER (PARTITION BY "Country" ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM stores WHERE revenue IS NOT NULL) WHERE rank <= 10"""

PAYMENT_MIX = WITH_ALL + """
SELECT "Country", "PaymentMethod", count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY "Country") AS share
FROM orders GROUP BY "Country", "PaymentMethod" """

WEEKLY_HOUR_HEATMAP = WITH_ALL + """
SELECT "Country", CAST(isodow(order_time) AS INTEGER) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
       count(*) AS orders
FROM timed_orders GROUP BY ALL"""

STORE_REVENUE_ANOMALIES = WITH_ALL + """
, store_days AS (
  SELECT "Country", "StoreID", day, coalesce(sum("TotalAmount"), 0.0) AS revenue
  FROM timed_orders GROUP BY ALL
), stats AS (
  SELECT *, avg(revenue) OVER w AS mean, stddev_pop(revenue) OVER w AS stddev, count(*) OVER w AS n
  FROM store_days WINDOW w AS (PARTITION BY "Country", "StoreID")
)
SELECT "Country", "StoreID", day, revenue, mean, stddev, (revenue - mean) / stddev AS z
FROM stats WHERE n >= 7 AND stddev > 0 AND abs(revenue - mean) > 3 * stddev"""

ORDER_COUNTRY_ITEMS_CTE = """
, order_countries AS (SELECT DISTINCT "OrderID", "Country" FROM orders),
country_items AS (
  SELECT c."Country", l."ItemID", coalesce(sum(l."Quantity"), 0) AS units,
         coalesce(sum(l."TotalPrice"), 0.0) AS revenue, min(l."ItemName") AS item_name
  FROM lines l JOIN order_countries c ON l."OrderID" = c."OrderID"
  WHERE l."ItemID" IS NOT NULL GROUP BY c."Country", l."ItemID"
)"""

TOP_ITEMS_BY_COUNTRY = WITH_ALL + ORDER_COUNTRY_ITEMS_CTE + """
SELECT "Country", rank, "ItemID", item_name, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY "Country"
            ORDER BY units DESC, item_name ASC NULLS LAST, "ItemID" ASC) AS INTEGER) AS rank
  FROM country_items) WHERE rank <= 5"""

ITEM_REVENUE_SHARE = WITH_ALL + ORDER_COUNTRY_ITEMS_CTE + """
SELECT "Country", "ItemID", revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY "Country") <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY "Country") END AS share
FROM country_items"""

BASKET_SIZE = WITH_ALL + """
, per_order AS (
  SELECT "OrderID", count(*) AS n_lines, coalesce(sum("Quantity"), 0) AS n_units
  FROM lines WHERE "OrderID" IS NOT NULL GROUP BY "OrderID"
)
SELECT o."Country", count(*) AS orders, sum(coalesce(p.n_lines, 0)) / count(*) AS avg_lines,
       sum(coalesce(p.n_units, 0)) / count(*) AS avg_units
FROM orders o LEFT JOIN per_order p ON o."OrderID" = p."OrderID" GROUP BY o."Country" """

ORDER_VALUE_PERCENTILES = WITH_ALL + """
, ranked AS (
  SELECT "Country", "TotalAmount", count(*) OVER (PARTITION BY "Country") AS n,
         row_number() OVER (PARTITION BY "Country" ORDER BY "TotalAmount") AS rn
  FROM orders WHERE "TotalAmount" IS NOT NULL
)
SELECT "Country", any_value(n) AS orders,
       max(CASE WHEN rn = (n + 1) // 2 THEN "TotalAmount" END) AS p50,
       max(CASE WHEN rn = (9 * n + 9) // 10 THEN "TotalAmount" END) AS p90,
       max(CASE WHEN rn = (99 * n + 99) // 100 THEN "TotalAmount" END) AS p99
FROM ranked GROUP BY "Country" """

ORDER_TOTAL_RECONCILE = WITH_ALL + """
, per_order AS (
  SELECT "OrderID", count(*) AS line_count, sum("TotalPrice") AS lines_total
  FROM lines WHERE "OrderID" IS NOT NULL GROUP BY "OrderID"
)
SELECT o."OrderID", o."OrderDate", o."GlobalID", o."TotalAmount",
       coalesce(p.line_count, 0) AS line_count, p.lines_total,
       CASE WHEN coalesce(p.line_count, 0) = 0 THEN 'no_lines'
            WHEN o."TotalAmount" IS NULL THEN 'no_total'
            WHEN p.lines_total = o."TotalAmount" THEN 'match' ELSE 'mismatch' END AS status
FROM orders o LEFT JOIN per_order p ON o."OrderID" = p."OrderID" """

ORPHAN_ORDER_ITEMS = WITH_ALL + """
SELECT l."OrderID", count(*) AS lines, coalesce(sum(l."Quantity"), 0) AS units, sum(l."TotalPrice") AS value
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o."OrderID" = l."OrderID")
GROUP BY l."OrderID" """

ORDERS_WITHOUT_ITEMS = WITH_ALL + """
SELECT o.* FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_items s WHERE s."OrderID" = o."OrderID")"""

REUSED_ORDER_IDS = WITH_ALL + """
, variants AS (
  SELECT "OrderID", count(*) AS variants, count(DISTINCT "Country") AS countries
  FROM orders GROUP BY "OrderID" HAVING count(*) >= 2
), recs AS (
  SELECT "OrderID", count(*) AS records FROM (
    SELECT DISTINCT "partition", "offset", "OrderID" FROM silver_orders WHERE "OrderID" IS NOT NULL)
  GROUP BY "OrderID"
)
SELECT v."OrderID", v.variants, coalesce(r.records, 0) AS records, v.countries
FROM variants v LEFT JOIN recs r ON v."OrderID" = r."OrderID" """

STORE_GLOBAL_ID_CHECK = WITH_ALL + """
SELECT "Country", "StoreID", "GlobalID", substr("Country", 1, 3) || '-' || "StoreID" AS expected_global_id,
       "GlobalID" = substr("Country", 1, 3) || '-' || "StoreID" AS consistent, count(*) AS orders
FROM orders GROUP BY "Country", "StoreID", "GlobalID" """

ORDER_TIME_PARSE = WITH_ALL + """
, recs AS (SELECT DISTINCT "partition", "offset", timestamp, "OrderID", "OrderDate" FROM silver_orders)
SELECT "partition", "offset", "OrderID", "OrderDate", order_time AT TIME ZONE 'UTC' AS order_time,
       timestamp AS producer_timestamp,
       CAST(floor((epoch_us(order_time AT TIME ZONE 'UTC') - epoch_us(timestamp)) / 1000000.0) AS BIGINT) AS lead_seconds
FROM (SELECT *, CASE WHEN regexp_full_match("OrderDate", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime("OrderDate", '%Y-%m-%d %H:%M:%S') END AS order_time FROM recs)"""

ORDER_LINE_ENRICHMENT = WITH_ALL + """
SELECT l."OrderItemID", l."OrderID", l."ItemID", l."ItemName", l."Quantity", l."TotalPrice",
       o."Country", o."StoreID", o."OrderDate", o."PaymentMethod"
FROM lines l JOIN orders o ON l."OrderID" = o."OrderID" """

UNKNOWN_MENU_ITEMS = WITH_ALL + """
SELECT l."ItemID", count(*) AS lines, coalesce(sum(l."Quantity"), 0) AS units,
       list_sort(list_distinct(list(l."ItemName"))) AS item_names
FROM lines l LEFT JOIN menu_by_id m
  ON m."Id" = CASE WHEN regexp_full_match(l."ItemID", '[+-]?[0-9]+') THEN TRY_CAST(l."ItemID" AS INTEGER) END
WHERE l."ItemID" IS NOT NULL AND m."Id" IS NULL GROUP BY l."ItemID" """

PRICE_CHANGE_AUDIT = WITH_ALL + """
, recs AS (SELECT DISTINCT "partition", "offset", timestamp, "ItemID", "UnitPrice" FROM silver_items
           WHERE "ItemID" IS NOT NULL AND "UnitPrice" IS NOT NULL)
SELECT r."ItemID", r."UnitPrice", count(*) AS records, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       any_value(m.menu_price) AS menu_price, r."UnitPrice" = any_value(m.menu_price) AS is_current
FROM recs r LEFT JOIN menu_by_id m
  ON m."Id" = CASE WHEN regexp_full_match(r."ItemID", '[+-]?[0-9]+') THEN TRY_CAST(r."ItemID" AS INTEGER) END
GROUP BY r."ItemID", r."UnitPrice" """

MENU_CATALOG = WITH_ALL + "SELECT * FROM menu_typed"

MENU_MAX_ID = WITH_ALL + """
SELECT max("Id") AS max_id, count(DISTINCT "Id") AS items,
       coalesce(min("Id") = 1 AND count(DISTINCT "Id") = max("Id"), false) AS dense
FROM menu_typed WHERE "Id" IS NOT NULL"""

PARTITION_PROGRESS = """
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n, max(timestamp) AS ts
  FROM topic_messages GROUP BY ALL
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, sum(n) - count(*) AS repeated_rows,
       max(ts) AS latest_timestamp
FROM per_offset GROUP BY topic, "partition" """

TOPIC_THROUGHPUT_PER_MINUTE = """
WITH recs AS (
  SELECT topic, "partition", "offset", any_value(timestamp) AS ts, any_value(octet_length(value)) AS bytes
  FROM topic_messages GROUP BY ALL
)
SELECT topic, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute, count(*) AS records,
       coalesce(sum(bytes), 0) AS payload_bytes
FROM recs GROUP BY ALL"""

LATE_RECORDS = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", timestamp FROM topic_messages
), marked AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM recs
)
SELECT topic, "partition", "offset", timestamp, high_water,
       (epoch_us(high_water) - epoch_us(timestamp)) / 1000000.0 AS lateness_seconds
FROM marked WHERE (epoch_us(high_water) - epoch_us(timestamp)) / 1000000.0 > 3600"""

STORE_MASTER_EXTRACT = "SELECT * FROM store_master"

STORE_DIMENSION = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, store_id ORDER BY opened_on DESC NULLS LAST, store_key DESC) AS rn,
         count(*) OVER (PARTITION BY country, store_id) AS sites
  FROM store_master
)
SELECT country, store_id, store_key, global_id, store_name,
       regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS city, closed_on IS NULL AS is_open, sites
FROM ranked WHERE rn = 1"""

SALES_BY_STORE_NAMED = WITH_ALL + """
, dim AS (
  SELECT country, store_id, store_name, regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS city FROM (
    SELECT *, row_number() OVER (PARTITION BY country, store_id
                                 ORDER BY opened_on DESC NULLS LAST, store_key DESC) AS rn
    FROM store_master) WHERE rn = 1
), sales AS (
  SELECT "Country", "StoreID", count(*) AS orders, sum("TotalAmount") AS revenue FROM orders GROUP BY ALL
)
SELECT s."Country", s."StoreID", d.store_name, d.city, s.orders, s.revenue
FROM sales s LEFT JOIN dim d ON d.country = s."Country"
 AND d.store_id = CASE WHEN regexp_full_match(s."StoreID", '[+-]?[0-9]+') THEN TRY_CAST(s."StoreID" AS INTEGER) END"""

WINDOWED_ORDER_COUNTS = WITH_ALL + """
SELECT "Country", to_timestamp(floor(epoch(order_time) / 900) * 900) AS window_start,
       to_timestamp(floor(epoch(order_time) / 900) * 900 + 900) AS window_end,
       count(*) AS orders, sum("TotalAmount") AS revenue
FROM timed_orders GROUP BY ALL"""

SLIDING_REVENUE = WITH_ALL + """
, expanded AS (
  SELECT *, floor(epoch(order_time) / 900) * 900 - k * 900 AS s FROM timed_orders, range(0, 4) r(k)
)
SELECT "Country", to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end,
       count(*) AS orders, sum("TotalAmount") AS revenue
FROM expanded GROUP BY ALL"""

HOT_STORE_ALERTS = WITH_ALL + """
SELECT "Country", "StoreID", to_timestamp(floor(epoch(order_time) / 300) * 300) AS window_start, count(*) AS orders
FROM timed_orders GROUP BY ALL HAVING count(*) > 6"""

STORE_HOURLY = WITH_ALL + """
SELECT "Country", "StoreID", to_timestamp(floor(epoch(order_time) / 3600) * 3600) AS hour,
       count(*) AS orders, sum("TotalAmount") AS revenue
FROM timed_orders GROUP BY ALL"""

STORE_SESSIONS = WITH_ALL + """
, gaps AS (
  SELECT *, CASE WHEN lag(order_time) OVER w IS NULL
                   OR order_time - lag(order_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM timed_orders WINDOW w AS (PARTITION BY "Country", "StoreID" ORDER BY order_time)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY "Country", "StoreID" ORDER BY order_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps
)
SELECT "Country", "StoreID", min(order_time) AT TIME ZONE 'UTC' AS session_start,
       (max(order_time) + INTERVAL 30 MINUTE) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS orders, sum("TotalAmount") AS revenue
FROM numbered GROUP BY "Country", "StoreID", session"""

SILVER_ORDERS_UPSERT = WITH_ALL + """
SELECT "OrderID", "OrderDate", "StoreID", "GlobalID", "Country", "PaymentMethod", "TotalAmount",
       timestamp AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY "OrderID" ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM silver_orders WHERE "OrderID" IS NOT NULL) WHERE rn = 1"""

LINE_PRICING = WITH_ALL + """
SELECT s."OrderItemID", s."OrderID", s."ItemID", s."Quantity", s."UnitPrice", m.menu_item, m.menu_price,
       round_even(CAST(s."Quantity" AS DOUBLE) * m.menu_price, 2) AS priced_total,
       s."UnitPrice" = m.menu_price AS price_matches
FROM silver_items s LEFT JOIN menu_by_id m
  ON m."Id" = CASE WHEN regexp_full_match(s."ItemID", '[+-]?[0-9]+') THEN TRY_CAST(s."ItemID" AS INTEGER) END
WHERE s."OrderItemID" IS NOT NULL"""

ORDER_LINE_JOIN = WITH_ALL + """
, timed_o AS (
  SELECT "OrderID", "OrderDate", "StoreID", "GlobalID", "Country", "PaymentMethod", "TotalAmount",
         min(timestamp) AS order_ts FROM silver_orders WHERE "OrderID" IS NOT NULL GROUP BY ALL
), timed_l AS (
  SELECT "OrderItemID", "OrderID", "ItemID", "ItemName", "Quantity", "UnitPrice", "TotalPrice",
         min(timestamp) AS line_ts FROM silver_items WHERE "OrderItemID" IS NOT NULL GROUP BY ALL
)
SELECT o."OrderID", l."OrderItemID", o."Country", o."StoreID", l."ItemID", l."Quantity", l."TotalPrice",
       o.order_ts, l.line_ts
FROM timed_o o JOIN timed_l l ON o."OrderID" = l."OrderID"
 AND abs(epoch_us(l.line_ts) - epoch_us(o.order_ts)) <= 3600000000"""

ORDER_QUALITY_VIOLATIONS = WITH_ALL + """
, checked AS (
  SELECT "OrderID",
    "OrderID" IS NULL AS no_id,
    coalesce(NOT (regexp_full_match("StoreID", '[+-]?[0-9]+')
                  AND TRY_CAST("StoreID" AS INTEGER) BETWEEN 1 AND 50), true) AS store_range,
    coalesce("PaymentMethod" NOT IN ('Credit Card', 'Cash', 'Mobile Payment'), true) AS payment,
    coalesce("Country" NOT IN ('India', 'USA', 'UK'), true) AS country,
    coalesce("GlobalID" <> substr("Country", 1, 3) || '-' || "StoreID", true) AS global_id,
    (CASE WHEN regexp_full_match("OrderDate", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN try_strptime("OrderDate", '%Y-%m-%d %H:%M:%S') END) IS NULL AS order_date,
    coalesce("TotalAmount" < 0, true) AS amount
  FROM (SELECT DISTINCT "OrderID", "OrderDate", "StoreID", "GlobalID", "Country", "PaymentMethod", "TotalAmount"
        FROM silver_orders) o
  WHERE NOT ("OrderID" IS NULL AND "OrderDate" IS NULL AND "StoreID" IS NULL AND "GlobalID" IS NULL
             AND "Country" IS NULL AND "PaymentMethod" IS NULL AND "TotalAmount" IS NULL)
)
SELECT 'no_id' AS rule, count_if(no_id) AS violations, min("OrderID") FILTER (WHERE no_id) AS sample_order_id FROM checked
UNION ALL SELECT 'store_range', count_if(store_range), min("OrderID") FILTER (WHERE store_range) FROM checked
UNION ALL SELECT 'payment', count_if(payment), min("OrderID") FILTER (WHERE payment) FROM checked
UNION ALL SELECT 'country', count_if(country), min("OrderID") FILTER (WHERE country) FROM checked
UNION ALL SELECT 'global_id', count_if(global_id), min("OrderID") FILTER (WHERE global_id) FROM checked
UNION ALL SELECT 'order_date', count_if(order_date), min("OrderID") FILTER (WHERE order_date) FROM checked
UNION ALL SELECT 'amount', count_if(amount), min("OrderID") FILTER (WHERE amount) FROM checked"""

ORDER_ITEM_QUALITY_VIOLATIONS = WITH_ALL + """
, distinct_lines AS (
  SELECT DISTINCT "OrderItemID", "OrderID", "ItemID", "ItemName", "Quantity", "UnitPrice", "TotalPrice"
  FROM silver_items
  WHERE NOT ("OrderItemID" IS NULL AND "OrderID" IS NULL AND "ItemID" IS NULL AND "ItemName" IS NULL
             AND "Quantity" IS NULL AND "UnitPrice" IS NULL AND "TotalPrice" IS NULL)
), checked AS (
  SELECT l."OrderItemID",
    l."OrderItemID" IS NULL AS no_id,
    l."OrderID" IS NULL AS no_order_id,
    coalesce(NOT l."Quantity" BETWEEN 1 AND 3, true) AS quantity,
    coalesce(l."UnitPrice" <= 0, true) AS unit_price,
    l."TotalPrice" IS NULL OR coalesce(l."TotalPrice" <> l."Quantity" * l."UnitPrice", false) AS line_total,
    m."Id" IS NULL AS unknown_item,
    m."Id" IS NOT NULL AND coalesce(rtrim(l."ItemName", ' ') <> rtrim(m.menu_item, ' '), true) AS item_name
  FROM distinct_lines l LEFT JOIN menu_by_id m
    ON m."Id" = CASE WHEN regexp_full_match(l."ItemID", '[+-]?[0-9]+') THEN TRY_CAST(l."ItemID" AS INTEGER) END
)
SELECT 'no_id' AS rule, count_if(no_id) AS violations, min("OrderItemID") FILTER (WHERE no_id) AS sample_item_id FROM checked
UNION ALL SELECT 'no_order_id', count_if(no_order_id), min("OrderItemID") FILTER (WHERE no_order_id) FROM checked
UNION ALL SELECT 'quantity', count_if(quantity), min("OrderItemID") FILTER (WHERE quantity) FROM checked
UNION ALL SELECT 'unit_price', count_if(unit_price), min("OrderItemID") FILTER (WHERE unit_price) FROM checked
UNION ALL SELECT 'line_total', count_if(line_total), min("OrderItemID") FILTER (WHERE line_total) FROM checked
UNION ALL SELECT 'unknown_item', count_if(unknown_item), min("OrderItemID") FILTER (WHERE unknown_item) FROM checked
UNION ALL SELECT 'item_name', count_if(item_name), min("OrderItemID") FILTER (WHERE item_name) FROM checked"""
