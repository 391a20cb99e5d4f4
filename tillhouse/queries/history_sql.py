"""Reference DuckDB SQL for the expected results of the history queries."""

from tillhouse.datasets import CLIENTS, PRODUCTS
from tillhouse.queries.inputs_sql import CSV_RECORDS, STOCK_ANSWERS, deduplicate_by_key

_PRODUCTS_BY_DATE = f"""
    calendar AS (
        SELECT ds, lead(ds) OVER (ORDER BY ds) AS next_ds, row_number() OVER (ORDER BY ds) AS snapshot_no
        FROM (SELECT DISTINCT ds FROM product_snapshots)
    ),
    products AS (FROM {deduplicate_by_key(PRODUCTS, "product_snapshots", "ds")} JOIN calendar USING (ds))
"""

PRODUCT_CHANGES = f"""
    WITH {_PRODUCTS_BY_DATE}
    SELECT coalesce(n.ds, o.next_ds) AS ds, coalesce(n.product_id, o.product_id) AS product_id,
        CASE WHEN o.ds IS NULL THEN 'insert' WHEN n.ds IS NULL THEN 'delete' ELSE 'update' END AS change_type,
        o.product_name AS old_name, o.aisle_id AS old_aisle_id, o.department_id AS old_department_id,
        n.product_name AS new_name, n.aisle_id AS new_aisle_id, n.department_id AS new_department_id
    FROM (FROM products WHERE next_ds IS NOT NULL) o
    FULL JOIN (FROM products WHERE snapshot_no > 1) n ON n.ds = o.next_ds AND n.product_id = o.product_id
    WHERE o.ds IS NULL OR n.ds IS NULL OR o.product_name IS DISTINCT FROM n.product_name
        OR o.aisle_id IS DISTINCT FROM n.aisle_id OR o.department_id IS DISTINCT FROM n.department_id
"""

PRODUCT_VERSIONS = f"""
    WITH {_PRODUCTS_BY_DATE},
    runs AS (
        SELECT product_id, product_name, aisle_id, department_id, min(ds) AS valid_from, max(ds) AS ds
        FROM (
            SELECT *, snapshot_no - row_number() OVER (
                PARTITION BY product_id, product_name, aisle_id, department_id ORDER BY ds
            ) AS run
            FROM products
        )
        GROUP BY product_id, product_name, aisle_id, department_id, run
    )
    SELECT product_id, product_name, aisle_id, department_id,
        valid_from, next_ds AS valid_to, next_ds IS NULL AS is_current
    FROM runs JOIN calendar USING (ds)
"""

MERGED_CLIENTS = f"""
    WITH {CSV_RECORDS}
    SELECT id, fullname, location_area_id, min(ds) OVER (PARTITION BY id) AS first_ds, ds AS last_ds,
        ds < (SELECT max(ds) FROM files WHERE dataset = 'clients' AND verdict = 'ok') AS is_deleted
    FROM {deduplicate_by_key(CLIENTS, "silver_clients", "ds")}
    QUALIFY ds = max(ds) OVER (PARTITION BY id)
"""

ORDER_CHANGES = f"""
    WITH {CSV_RECORDS},
    calendar AS (
        SELECT ds, lead(ds) OVER (ORDER BY ds) AS next_ds
        FROM (SELECT DISTINCT ds FROM files WHERE dataset = 'orders' AND verdict = 'ok')
    ),
    night_before AS (
        SELECT silver_orders.* REPLACE (next_ds AS ds)
        FROM silver_orders JOIN calendar USING (ds) WHERE next_ds IS NOT NULL
    )
    SELECT ds, 'insert' AS change_type, * EXCLUDE (ds) FROM (FROM silver_orders EXCEPT FROM night_before)
    UNION ALL SELECT ds, 'delete', * EXCLUDE (ds) FROM (FROM night_before EXCEPT FROM silver_orders)
"""

STOCK_HISTORY = f"""
    WITH {STOCK_ANSWERS}
    SELECT product_id, date::DATE AS out_day, min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT ds) AS run_dates
    FROM silver_out_of_stock WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY product_id, out_day
"""

# Excludes member_no because its ordering within a date is unspecified.
STAR_MEMBERS = f"""
    WITH {CSV_RECORDS},
    pointers AS (
        SELECT unnest(['products', 'clients', 'stores']) AS dimension,
            unnest([product_id, client_id, store_id]) AS source_id, ds, quantity,
            ds = (SELECT max(ds) FROM files WHERE dataset = 'orders' AND verdict = 'ok') AS is_fact
        FROM silver_orders
    )
    SELECT dimension, source_id, min(ds) AS first_ds, min(ds) FILTER (is_fact IS NULL) AS listed_ds,
        count(*) FILTER (is_fact) AS fact_rows, coalesce(sum(quantity) FILTER (is_fact), 0)::BIGINT AS units
    FROM (
        FROM pointers
        UNION ALL SELECT 'products', product_id, ds, NULL, NULL FROM silver_products
        UNION ALL SELECT 'clients', id, ds, NULL, NULL FROM silver_clients
        UNION ALL SELECT 'stores', store_id, ds, NULL, NULL FROM silver_stores
    )
    WHERE source_id IS NOT NULL GROUP BY dimension, source_id
"""
