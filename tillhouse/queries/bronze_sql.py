"""Expected results of the bronze queries, in DuckDB SQL."""

from tillhouse.datasets import ORDERS, SHOP_DATASETS
from tillhouse.queries.inputs import FIRST_RUN_DATE
from tillhouse.queries.inputs_sql import (
    STOCK_ANSWERS,
    size_aggregates,
    total,
    union_all,
)

LANDED_DOCUMENTS = f"""
    WITH {STOCK_ANSWERS}
    SELECT response_id, ds, body FROM answers WHERE verdict = 'accepted' AND ds = '{FIRST_RUN_DATE}'
"""

PULL_OUTCOMES = f"""
    WITH {STOCK_ANSWERS},
    calendar AS (
        SELECT unnest(generate_series(DATE '{FIRST_RUN_DATE}', max(ds), INTERVAL 1 DAY))::DATE AS ds
        FROM stock_responses
    )
    SELECT *, CASE
        WHEN responses = 0 THEN 'missing' WHEN landed = 0 THEN 'failed' WHEN elements = 0 THEN 'empty' ELSE 'landed'
    END AS outcome
    FROM (
        SELECT ds, count(response_id) AS responses, count(items) AS landed, {total("len(items)")} AS elements,
            {total("CASE WHEN verdict = 'accepted' THEN length(body) END")} AS body_chars
        FROM calendar LEFT JOIN answers USING (ds) GROUP BY ds
    )
"""

EXPORT_METRICS = union_all(
    f"""SELECT '{dataset.name}' AS dataset, '{",".join(dataset.columns)}' AS header,
        count(*) AS row_count, {size_aggregates(dataset)}
    FROM {dataset.source_table}""" for dataset in SHOP_DATASETS
)

ORDERS_AS_TEXT = f"SELECT {', '.join(f'{name}::VARCHAR AS {name}' for name in ORDERS.columns)} FROM shop_orders"

CLIENT_RECORDS = r"""
    SELECT id, concat(id, ',', CASE
        WHEN fullname = '' OR regexp_matches(fullname, '[,"\r\n]') THEN '"' || replace(fullname, '"', '""') || '"'
        ELSE fullname
    END, ',', location_area_id) AS raw_text
    FROM shop_clients
"""

PRODUCT_SNAPSHOTS = "SELECT product_id, product_name, aisle_id, department_id, ds FROM product_snapshots"
