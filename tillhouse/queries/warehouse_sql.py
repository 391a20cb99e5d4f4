"""DuckDB SQL for the expected results of the warehouse queries."""

from tillhouse.datasets import ALL_DATASETS, OUT_OF_STOCK, SHOP_DATASETS, Dataset
from tillhouse.queries.inputs import FIRST_RUN_DATE
from tillhouse.queries.inputs_sql import STOCK_ANSWERS, size_aggregates, union_all


def _layer_counts(dataset: Dataset, bronze_table: str) -> str:
    return f"""
        SELECT '{dataset.name}' AS dataset, (SELECT count(*) FROM {bronze_table}) AS bronze_rows,
            count(*) AS silver_rows, count(*) AS warehouse_rows, {size_aggregates(dataset)}
        FROM (SELECT DISTINCT * FROM {bronze_table})"""


ROWS_PER_LAYER = f"""
    WITH {STOCK_ANSWERS},
    pulled AS (SELECT product_id, date FROM checked_out_of_stock WHERE ds = '{FIRST_RUN_DATE}')
    SELECT * FROM (
        {union_all(_layer_counts(dataset, dataset.source_table) for dataset in SHOP_DATASETS)}
        UNION ALL {_layer_counts(OUT_OF_STOCK, "pulled")}
    )
    WHERE EXISTS (FROM answers WHERE verdict = 'accepted' AND ds = '{FIRST_RUN_DATE}')
"""

DISTINCT_ORDERS = "SELECT DISTINCT * FROM shop_orders"
DISTINCT_EVENTS = "SELECT DISTINCT * FROM events"

TABLE_METRICS = union_all(
    f"""SELECT '{dataset.name}' AS dataset, count(*) AS row_count, {size_aggregates(dataset)},
        min({dataset.columns[0]}) AS min_id, max({dataset.columns[0]}) AS max_id
    FROM (SELECT DISTINCT * FROM {dataset.source_table})"""
    for dataset in ALL_DATASETS
)

VERIFIED_TABLES = union_all(
    f"""SELECT '{dataset.name}' AS dataset, count(*) AS silver_rows, count(*) AS warehouse_rows, true AS is_equal
    FROM (SELECT DISTINCT * FROM {dataset.source_table})"""
    for dataset in ALL_DATASETS
)

LATEST_PRODUCT_SNAPSHOT = "SELECT DISTINCT * FROM product_snapshots WHERE ds = (SELECT max(ds) FROM product_snapshots)"
