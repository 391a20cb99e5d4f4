"""Reference DuckDB SQL for the expected results of the data quality queries."""

from pyspark.sql.types import StructField

from tillhouse.datasets import (
    ALL_DATASETS,
    FOREIGN_KEYS,
    SHOP_DATASETS,
    TEXT,
    TIME,
    Dataset,
)
from tillhouse.queries.inputs_sql import (
    CSV_RECORDS,
    DATASET_NAMES,
    STOCK_ANSWERS,
    TYPED_ROWS,
    total,
    union_all,
)


def _conflicting_keys_sql(dataset: Dataset) -> str:
    key = ", ".join(dataset.key)
    conflict_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in dataset.columns
    )
    return f"""
        SELECT '{dataset.name}' AS dataset, concat_ws(',', {key}) AS key_text, count(DISTINCT whole_row) AS versions,
            count(*) AS row_count, concat_ws(',', {conflict_exprs}) AS differing_columns
        FROM {dataset.source_table} whole_row WHERE {" AND ".join(f"{name} IS NOT NULL" for name in dataset.key)}
        GROUP BY {key} HAVING versions > 1"""


def _column_profile_sql(dataset: Dataset, field: StructField) -> str:
    numeric_expr = field.name if field.dataType not in (TEXT, TIME) else "NULL"
    time_expr, text_expr = (
        field.name if field.dataType == data_type else "NULL"
        for data_type in (TIME, TEXT)
    )
    return f"""
        SELECT '{dataset.name}' AS dataset, '{field.name}' AS column_name, count(*) AS row_count,
            count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_values,
            min({numeric_expr}::BIGINT) AS min_number, max({numeric_expr}::BIGINT) AS max_number,
            min({time_expr}::TIMESTAMP) AS min_time, max({time_expr}::TIMESTAMP) AS max_time,
            max(length({text_expr}::VARCHAR))::INTEGER AS max_length
        FROM {dataset.source_table}"""


HEADER_VERDICTS = f"WITH {CSV_RECORDS} SELECT * FROM files"

_CHECKED_RECORDS = union_all(
    f"SELECT file_id, record_no, dataset, ds, reason, bad_column, raw_text FROM checked_{dataset.name}"
    for dataset in SHOP_DATASETS
)

INVALID_RECORDS = f"""
    WITH {CSV_RECORDS}
    SELECT * REPLACE (CASE WHEN reason = 'bad_value' THEN bad_column END AS bad_column)
    FROM ({_CHECKED_RECORDS}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_id, record_no, dataset, ds, 'bad_header', NULL, raw_text FROM data_records WHERE verdict != 'ok'
"""

REALIGNED_RECORDS = f"""
    WITH {CSV_RECORDS},
    found AS (
        SELECT dataset, ds, file_id, len(fields) AS width, lower(unnest(fields)) AS name,
            generate_subscripts(fields, 1) AS found_at
        FROM records JOIN files USING (dataset, ds, file_id) WHERE record_no = 0 AND verdict != 'ok'
    ),
    bindings AS (
        SELECT dataset, ds, file_id, width, list(found_at ORDER BY list_position(names, name)) AS positions
        FROM found JOIN declared USING (dataset) WHERE list_contains(names, name)
        GROUP BY dataset, ds, file_id, width, names HAVING list(name ORDER BY name) = list_sort(names)
    )
    SELECT file_id, dataset, ds, record_no, array_to_string(list_select(as_written, positions), ',') AS raw_text
    FROM records JOIN bindings USING (dataset, ds, file_id) WHERE len(fields) = width
"""

RESPONSE_VERDICTS = f"WITH {STOCK_ANSWERS} SELECT response_id, ds, verdict, len(items) AS elements FROM answers"

INVALID_ELEMENTS = f"""
    WITH {STOCK_ANSWERS}
    SELECT response_id, element_no, ds, reason, coalesce(element::VARCHAR, 'null') AS element
    FROM elements WHERE reason IS NOT NULL
"""

JSON_FIELD_PROFILES = f"""
    WITH {STOCK_ANSWERS},
    members AS (
        SELECT ds, member.key AS field_name, CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type
        FROM checked_out_of_stock, LATERAL json_each(element) member
    )
    SELECT field_name, json_type, count(*) AS elements, min(ds) AS first_ds, max(ds) AS last_ds,
        count(DISTINCT ds) AS run_dates,
        (field_name, json_type) IN (('product_id', 'number'), ('date', 'string')) AS declared
    FROM members GROUP BY field_name, json_type
"""

INPUT_STATES = f"""
    WITH {CSV_RECORDS}, {STOCK_ANSWERS},
    expected AS (
        SELECT ds, unnest((SELECT list(dataset) FROM {DATASET_NAMES})) AS dataset
        FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM landed_csv)
    ),
    arrived AS (
        SELECT ds, dataset, verdict = 'ok' AS usable, data_records FROM files
        UNION ALL SELECT ds, 'out_of_stock', verdict = 'accepted', len(items) FROM answers
    ),
    counted AS (
        SELECT ds, dataset, count(usable) AS inputs, count(*) FILTER (usable) AS usable_inputs,
            {total("CASE WHEN usable THEN data_records END")} AS data_rows,
            CASE
                WHEN inputs = 0 THEN 'missing' WHEN usable_inputs = 0 THEN 'unusable'
                WHEN data_rows = 0 THEN 'empty' ELSE 'ready'
            END AS state
        FROM expected LEFT JOIN arrived USING (ds, dataset) GROUP BY ds, dataset
    )
    SELECT *, bool_and(state IN ('empty', 'ready')) OVER (PARTITION BY ds) AS date_ready FROM counted
"""

ROW_COUNT_AUDIT = f"""
    WITH {TYPED_ROWS},
    exports AS (
        SELECT dataset, ds, {total("data_records")} AS data_records,
            {total("CASE WHEN verdict != 'ok' THEN data_records END")} AS refused
        FROM files GROUP BY dataset, ds
    ),
    typed AS (SELECT dataset, ds, count(*) AS typed FROM typed_rows GROUP BY dataset, ds),
    kept AS (SELECT dataset, ds, count(*) AS kept FROM distinct_typed_rows GROUP BY dataset, ds)
    SELECT exports.*, coalesce(typed - kept, 0) AS repeats, coalesce(kept, 0) AS silver_rows,
        silver_rows - lag(silver_rows) OVER (PARTITION BY dataset ORDER BY ds) AS row_change
    FROM exports LEFT JOIN typed USING (dataset, ds) LEFT JOIN kept USING (dataset, ds)
"""

DUPLICATE_ORDER_LINES = """
    SELECT *, (copies - 1) * quantity AS excess_units
    FROM (SELECT *, count(*) AS copies FROM shop_orders GROUP BY ALL) WHERE copies > 1
"""

CONFLICTING_KEYS = union_all(map(_conflicting_keys_sql, SHOP_DATASETS))

ORPHAN_KEYS = union_all(
    f"""SELECT '{child.name}.{column}' AS reference_name, child.{column} AS missing_id, count(*) AS child_rows
    FROM (SELECT DISTINCT * FROM {child.source_table} WHERE {column} IS NOT NULL) child
    ANTI JOIN {parent.source_table} parent ON parent.{parent.columns[0]} = child.{column}
    GROUP BY missing_id"""
    for child, column, parent in FOREIGN_KEYS
)

LATE_ORDERS = f"""
    WITH {CSV_RECORDS},
    first_seen AS (
        SELECT order_id, min(order_date)::DATE AS order_day, ds AS first_ds, count(*) AS line_count
        FROM (FROM silver_orders WHERE order_id IS NOT NULL QUALIFY ds = min(ds) OVER (PARTITION BY order_id))
        GROUP BY order_id, ds
    )
    SELECT *, (first_ds - order_day)::INTEGER AS days_late FROM first_seen
    WHERE EXISTS (FROM files WHERE dataset = 'orders' AND verdict = 'ok' AND ds >= order_day AND ds < first_ds)
"""

DAILY_ORDER_DRIFT = f"""
    WITH {CSV_RECORDS},
    latest AS (SELECT max(ds) FROM files WHERE dataset = 'orders' AND verdict = 'ok'),
    landed AS (SELECT * EXCLUDE (ds) FROM silver_orders WHERE ds = (FROM latest)),
    sides AS (
        SELECT *, 0 AS side FROM (FROM landed INTERSECT FROM shop_orders)
        UNION ALL SELECT *, -1 FROM (FROM landed EXCEPT FROM shop_orders)
        UNION ALL SELECT *, 1 FROM (FROM shop_orders EXCEPT FROM landed)
    )
    SELECT *, CASE
        WHEN only_landed + only_source = 0 THEN 'equal' WHEN order_day > (FROM latest) THEN 'pending' ELSE 'drifted'
    END AS state
    FROM (
        SELECT order_date::DATE AS order_day, count(*) FILTER (side = 0) AS matched,
            count(*) FILTER (side = -1) AS only_landed, count(*) FILTER (side = 1) AS only_source,
            {total("side * quantity::BIGINT")} AS unit_gap
        FROM sides WHERE (FROM latest) IS NOT NULL GROUP BY order_day
    )
"""

DAILY_STOCK_DRIFT = f"""
    WITH {STOCK_ANSWERS},
    pulled AS (SELECT DISTINCT product_id, date::DATE AS out_day, true AS is_pulled FROM silver_out_of_stock),
    standing AS (SELECT DISTINCT product_id, date::DATE AS out_day, true AS stands FROM out_of_stock)
    SELECT out_day, count(*) FILTER (is_pulled AND stands) AS matched,
        count(*) FILTER (is_pulled IS NULL) AS missed, count(*) FILTER (stands IS NULL) AS withdrawn
    FROM pulled FULL JOIN standing USING (product_id, out_day)
    WHERE product_id IS NOT NULL AND out_day IS NOT NULL GROUP BY out_day
"""

COLUMN_PROFILES = union_all(
    _column_profile_sql(dataset, field)
    for dataset in ALL_DATASETS
    for field in dataset.schema
)
