"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from tillhouse.datasets import PRODUCTS
from tillhouse.queries.inputs_sql import (
    SILVER_UNION,
    STOCK_ANSWERS,
    TYPED_ROWS,
    deduplicate_by_key,
    total,
)
from tillhouse.queries.silver_sql import READY_DATES

SNAPSHOT_METRICS = f"""
    WITH {TYPED_ROWS}
    SELECT dataset, ds, count(*) AS silver_rows,
        {total("null_cells")} AS null_cells, {total("text_chars")} AS text_chars
    FROM distinct_typed_rows WHERE dataset != 'out_of_stock' GROUP BY dataset, ds
"""

LATEST_READY_ROWS = f"""
    WITH {TYPED_ROWS} SELECT * FROM ({SILVER_UNION}) WHERE ds = (SELECT max(ds) FROM {READY_DATES})
"""

DISTINCT_STOCK_REPORTS = (
    f"WITH {STOCK_ANSWERS} SELECT DISTINCT product_id, date FROM silver_out_of_stock"
)

LATEST_PRODUCTS = f"""
    SELECT *, min(ds) OVER (PARTITION BY product_id) AS first_ds FROM {deduplicate_by_key(PRODUCTS, "product_snapshots", "ds")}
    QUALIFY ds = max(ds) OVER (PARTITION BY product_id)
"""

HOURLY_SALES = f"""
    SELECT store_id, date_trunc('hour', order_date) AS hour_start, count(*) AS line_count, {total("quantity")} AS units
    FROM (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL) GROUP BY store_id, hour_start
"""

LINES_SOLD_DURING_STOCKOUT = """
    SELECT DISTINCT *, order_date::DATE AS out_day FROM shop_orders line
    WHERE quantity > 0
        AND EXISTS (FROM out_of_stock WHERE product_id = line.product_id AND date::DATE = order_date::DATE)
"""
