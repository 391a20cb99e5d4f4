"""Reference DuckDB SQL for the expected results of the mart queries."""

from tillhouse.datasets import (
    AISLES,
    CLIENTS,
    DEPARTMENTS,
    LOCATION_AREAS,
    PRODUCTS,
    STORE_TYPES,
    STORES,
)
from tillhouse.queries.inputs_sql import deduplicate_by_key, total

_LINES = "lines AS (SELECT DISTINCT *, order_date::DATE AS order_day FROM shop_orders)"

_BASKETS = """baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_orders
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
)"""

_STOCKOUT_DAYS = """outs AS (
    SELECT DISTINCT product_id, date::DATE AS out_day FROM out_of_stock
    WHERE product_id IS NOT NULL AND date IS NOT NULL
)"""

ENRICHED_PRODUCTS = f"""
    SELECT product_id, product_name, aisle_id, department_id, aisle, department
    FROM {deduplicate_by_key(PRODUCTS)}
    LEFT JOIN {deduplicate_by_key(AISLES)} USING (aisle_id)
    LEFT JOIN {deduplicate_by_key(DEPARTMENTS)} USING (department_id)
"""

DENORMALIZED_ORDER_LINES = f"""
    SELECT o.*, aisle, department, type AS store_type, store_areas.area AS store_area, client_areas.area AS client_area
    FROM (SELECT DISTINCT * FROM shop_orders) o
    LEFT JOIN {deduplicate_by_key(PRODUCTS)} USING (product_id)
    LEFT JOIN {deduplicate_by_key(AISLES)} USING (aisle_id)
    LEFT JOIN {deduplicate_by_key(DEPARTMENTS)} USING (department_id)
    LEFT JOIN {deduplicate_by_key(STORES)} stores USING (store_id)
    LEFT JOIN {deduplicate_by_key(STORE_TYPES)} USING (store_type_id)
    LEFT JOIN {deduplicate_by_key(LOCATION_AREAS)} store_areas ON store_areas.area_id = stores.location_area_id
    LEFT JOIN {deduplicate_by_key(CLIENTS)} clients ON clients.id = o.client_id
    LEFT JOIN {deduplicate_by_key(LOCATION_AREAS)} client_areas ON client_areas.area_id = clients.location_area_id
"""

CLIENT_IDENTITIES = r"""
    WITH RECURSIVE aliases AS (
        SELECT DISTINCT id, lower(trim(regexp_replace(fullname, '[ \t\r\n]+', ' ', 'g'), ' ')) AS name, location_area_id
        FROM shop_clients WHERE id IS NOT NULL
    ),
    ties AS (
        SELECT id, min(id) OVER (PARTITION BY name, location_area_id) AS other
        FROM aliases WHERE name != '' AND location_area_id IS NOT NULL
    ),
    links AS (FROM ties UNION SELECT other, id FROM ties),
    reached (origin, id) AS (
        SELECT id, id FROM aliases WHERE id NOT IN (SELECT id FROM ties WHERE other < id)
        UNION SELECT origin, other FROM reached JOIN links USING (id) WHERE other > origin
    )
    SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY id
"""

DAILY_STORE_SALES = f"""
    WITH {_LINES}
    SELECT store_id, order_day, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        count(DISTINCT client_id) AS client_count, {total("greatest(quantity, 0)")} AS units_sold,
        -{total("least(quantity, 0)")} AS units_returned
    FROM lines GROUP BY store_id, order_day
"""

MONTHLY_ROLLUP = f"""
    WITH {_LINES},
    placed AS (
        SELECT *, date_trunc('month', order_day)::DATE AS month_start
        FROM lines LEFT JOIN {deduplicate_by_key(PRODUCTS)} USING (product_id) WHERE order_date IS NOT NULL
    )
    SELECT ['aisle', 'department', 'month', 'total'][1 + bit_count(grouping(month_start, department_id, aisle_id))]
        AS grain, month_start, department_id, aisle_id,
        count(*) AS line_count, count(DISTINCT order_id) AS order_count, {total("quantity")} AS units
    FROM placed GROUP BY ROLLUP (month_start, department_id, aisle_id) HAVING count(*) > 0
"""

HISTORIC_DEPARTMENT_SALES = f"""
    WITH {_LINES},
    dated AS (
        SELECT *, (SELECT max(ds) FROM (SELECT DISTINCT ds FROM product_snapshots) WHERE ds <= order_day) AS ds
        FROM lines WHERE order_date IS NOT NULL
    )
    SELECT order_day, listing.product_id IS NOT NULL AS listed, department_id,
        count(*) AS line_count, {total("quantity")} AS units
    FROM dated LEFT JOIN {deduplicate_by_key(PRODUCTS, "product_snapshots", "ds")} listing USING (ds, product_id)
    GROUP BY order_day, listed, department_id
"""

BEST_SELLERS = f"""
    WITH {_LINES},
    sold AS (
        SELECT location_area_id, product_id, {total("quantity")} AS units
        FROM lines
        JOIN (SELECT store_id, min(location_area_id) AS location_area_id FROM shop_stores GROUP BY store_id)
            USING (store_id)
        WHERE product_id IS NOT NULL AND quantity > 0 AND location_area_id IS NOT NULL
        GROUP BY location_area_id, product_id
    )
    SELECT location_area_id, (row_number() OVER (area ORDER BY units DESC, product_id))::INTEGER AS place,
        product_id, units, units / sum(units) OVER area AS unit_share
    FROM sold WINDOW area AS (PARTITION BY location_area_id) QUALIFY place <= 10
"""

CLIENT_SUMMARIES = f"""
    WITH {_LINES},
    volumes AS (
        SELECT client_id, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
            {total("quantity")} AS units, min(order_day) AS first_day, max(order_day) AS last_day
        FROM (SELECT DISTINCT id AS client_id FROM shop_clients WHERE id IS NOT NULL) LEFT JOIN lines USING (client_id)
        GROUP BY client_id
    ),
    gaps AS (
        SELECT client_id, max(gap)::INTEGER AS longest_gap
        FROM (
            SELECT client_id, order_day - lag(order_day) OVER (PARTITION BY client_id ORDER BY order_day) AS gap
            FROM (SELECT DISTINCT client_id, order_day FROM lines)
        )
        GROUP BY client_id
    ),
    usual_stores AS (
        SELECT client_id, store_id AS usual_store_id FROM lines WHERE store_id IS NOT NULL GROUP BY client_id, store_id
        QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, store_id) = 1
    )
    SELECT * FROM volumes LEFT JOIN gaps USING (client_id) LEFT JOIN usual_stores USING (client_id)
"""

ROLLING_DEMAND = f"""
    WITH {_LINES},
    daily AS (
        SELECT product_id, order_day, {total("quantity")} AS units FROM lines
        WHERE product_id IS NOT NULL AND order_day IS NOT NULL AND quantity > 0 GROUP BY product_id, order_day
    )
    SELECT *, (sum(units) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS units_7d,
        (sum(units) OVER (days RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS units_28d,
        (sum(units) OVER days)::BIGINT AS units_to_date
    FROM daily WINDOW days AS (PARTITION BY product_id ORDER BY order_day)
"""

PRODUCT_PAIRS = f"""
    WITH {_BASKETS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM baskets)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
        a.holders AS baskets_a, b.holders AS baskets_b, count(*) / a.holders AS confidence,
        count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holders::DOUBLE * b.holders) AS lift
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY product_a, product_b, a.holders, b.holders HAVING count(*) >= 3
"""

PRODUCT_SETS = f"""
    WITH RECURSIVE {_BASKETS},
    all_baskets AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
    threshold AS (SELECT greatest(5, n / 1000) FROM all_baskets),
    singles AS (FROM baskets QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM threshold)),
    holdings (order_id, products) AS (
        SELECT order_id, [product_id] FROM singles
        UNION ALL
        SELECT order_id, list_append(products, product_id) FROM holdings JOIN singles USING (order_id)
        WHERE product_id > products[-1] QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (FROM threshold)
    )
    SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
        count(*) AS basket_count, count(*) / (FROM all_baskets) AS support
    FROM holdings GROUP BY products
"""

STOCKOUT_PERIODS = f"""
    WITH {_STOCKOUT_DAYS},
    starts AS (FROM outs EXCEPT SELECT product_id, out_day + 1 FROM outs),
    ends AS (FROM outs EXCEPT SELECT product_id, out_day - 1 FROM outs),
    spells AS (
        SELECT starts.product_id, starts.out_day AS first_day, ends.out_day AS last_day
        FROM starts ASOF JOIN ends ON starts.product_id = ends.product_id AND starts.out_day <= ends.out_day
    )
    SELECT *, (last_day - first_day + 1)::INTEGER AS out_days,
        (first_day - lag(last_day) OVER (PARTITION BY product_id ORDER BY first_day) - 1)::INTEGER
            AS days_since_previous,
        last_day = max(last_day) OVER () AS is_open
    FROM spells
"""

WEEKLY_STOCKOUT_RATES = f"""
    WITH {_STOCKOUT_DAYS},
    products AS {deduplicate_by_key(PRODUCTS)},
    weeks AS (SELECT generate_series(date_trunc('week', min(date)), max(date), INTERVAL 7 DAYS) FROM out_of_stock),
    ranges AS (
        SELECT department_id, unnest((FROM weeks))::DATE AS week_start, count(*) AS product_count
        FROM products GROUP BY department_id
    )
    SELECT ranges.*, count(out_day) AS out_days, count(DISTINCT product_id) AS out_products,
        count(out_day) / (7 * product_count) AS out_rate
    FROM ranges LEFT JOIN (FROM outs JOIN products USING (product_id)) reported
        ON reported.department_id IS NOT DISTINCT FROM ranges.department_id AND date_trunc('week', out_day) = week_start
    GROUP BY ranges.department_id, week_start, product_count
"""

LOST_SALES = f"""
    WITH {_LINES}, {_STOCKOUT_DAYS},
    period AS (
        SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS out_day FROM lines
    ),
    days AS (
        SELECT product_id, count(*)::INTEGER AS out_days,
            ((SELECT count(*) FROM period) - count(*))::INTEGER AS stocked_days
        FROM outs SEMI JOIN period USING (out_day) GROUP BY product_id
    ),
    sales AS (
        SELECT lines.product_id, quantity, out_day IS NOT NULL AS was_out
        FROM lines LEFT JOIN outs ON outs.product_id = lines.product_id AND out_day = order_day
        WHERE order_day IS NOT NULL AND quantity > 0
    )
    SELECT days.*, {total("CASE WHEN was_out THEN quantity END")} AS units_out,
        {total("CASE WHEN NOT was_out THEN quantity END")} AS units_stocked,
        greatest(0, units_stocked * out_days - units_out * stocked_days) / nullif(stocked_days, 0) AS lost_units
    FROM days LEFT JOIN sales USING (product_id) GROUP BY days.product_id, out_days, stocked_days
"""
