"""DuckDB SQL for the expected results of the silver queries."""

from tillhouse.queries.inputs import FIRST_RUN_DATE
from tillhouse.queries.inputs_sql import (
    CSV_RECORDS,
    DATASET_NAMES,
    STOCK_ANSWERS,
    TYPED_ROWS,
    total,
)

READY_DATES = """(
    SELECT ds FROM files WHERE verdict = 'ok' GROUP BY ds HAVING count(DISTINCT dataset) = 8
    INTERSECT SELECT ds FROM answers WHERE verdict = 'accepted'
)"""

LOAD_COUNTS = f"""
    WITH {TYPED_ROWS},
    arrived AS (
        SELECT dataset, count(ds) AS typed_rows, count(reason) AS malformed_rows
        FROM {DATASET_NAMES} LEFT JOIN (FROM typed_rows WHERE ds = '{FIRST_RUN_DATE}') USING (dataset) GROUP BY dataset
    ),
    kept AS (
        SELECT dataset, count(ds) AS silver_rows,
            {total("null_cells")} AS null_cells, {total("text_chars")} AS text_chars
        FROM {DATASET_NAMES} LEFT JOIN (FROM distinct_typed_rows WHERE ds = '{FIRST_RUN_DATE}') USING (dataset)
        GROUP BY dataset
    )
    SELECT * FROM arrived JOIN kept USING (dataset) WHERE DATE '{FIRST_RUN_DATE}' IN {READY_DATES}
"""

EXPECTED_BACKFILL_OUTCOMES = f"""
    WITH {TYPED_ROWS},
    expected AS (
        SELECT ds, unnest((SELECT list(dataset) FROM {DATASET_NAMES})) AS dataset, ds IN {READY_DATES} AS is_ready
        FROM (SELECT DISTINCT ds FROM landed_csv)
    )
    SELECT ds, dataset, CASE WHEN is_ready THEN 'loaded' ELSE 'skipped' END AS outcome,
        CASE WHEN is_ready THEN count(null_cells) END AS silver_rows
    FROM expected LEFT JOIN distinct_typed_rows USING (ds, dataset) GROUP BY ds, dataset, is_ready
"""

TYPED_ORDERS = f"WITH {CSV_RECORDS} SELECT * FROM silver_orders"
TYPED_PRODUCTS = f"WITH {CSV_RECORDS} SELECT * FROM silver_products"
TYPED_CLIENTS = f"WITH {CSV_RECORDS} SELECT * FROM silver_clients"
TYPED_STOCK_REPORTS = f"WITH {STOCK_ANSWERS} SELECT * FROM silver_out_of_stock"

TYPED_LOOKUPS = f"""
    WITH {CSV_RECORDS}
    SELECT 'stores' AS dataset, ds, store_id AS id, NULL::VARCHAR AS name, location_area_id, store_type_id
    FROM silver_stores
    UNION ALL SELECT 'aisles', *, NULL, NULL FROM silver_aisles
    UNION ALL SELECT 'departments', *, NULL, NULL FROM silver_departments
    UNION ALL SELECT 'location_areas', *, NULL, NULL FROM silver_location_areas
    UNION ALL SELECT 'store_types', *, NULL, NULL FROM silver_store_types
"""

PRODUCTS_AS_OF_NEW_YEAR = """
    SELECT DISTINCT * FROM product_snapshots WHERE ds = (SELECT max(ds) FROM product_snapshots WHERE ds <= '2022-01-01')
"""
