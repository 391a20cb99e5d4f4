"""Shared DuckDB SQL helpers and common table expressions (CTEs) that parse and validate the raw inputs."""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.datasets import ALL_DATASETS, SHOP_DATASETS, TEXT, TIME, Dataset


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def null_cells(dataset: Dataset) -> str:
    return " + ".join(f"({column} IS NULL)::INTEGER" for column in dataset.columns)


def text_chars(dataset: Dataset) -> str:
    lengths = (
        f"coalesce(length({field.name}), 0)"
        for field in dataset.schema
        if field.dataType == TEXT
    )
    return " + ".join(["0", *lengths])


def total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def size_aggregates(dataset: Dataset) -> str:
    """Build the ``null_cells`` and ``text_chars`` aggregate expressions for a dataset."""
    return f"{total(null_cells(dataset))} AS null_cells, {total(text_chars(dataset))} AS text_chars"


def deduplicate_by_key(
    dataset: Dataset, table: str | None = None, *extra_keys: str
) -> str:
    """Build a subquery keeping the first row per non-null id and ``extra_keys``, ordered by all columns, nulls last."""
    key = dataset.columns[0]
    order_by = ", ".join(f"{column} NULLS LAST" for column in dataset.columns)
    return f"""(
        SELECT * FROM {table or dataset.source_table} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {", ".join([key, *extra_keys])} ORDER BY {order_by}) = 1
    )"""


def parse_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def _parse_timestamp(expr: str) -> str:
    local_pattern = (
        r"\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?"
    )
    offset_pattern = r"[ T].*([+-])(\d\d)(?::(\d\d))?$"
    sign, hours, minutes = (
        f"regexp_extract({expr}, '{offset_pattern}', {group})" for group in (1, 2, 3)
    )
    return rf"""CASE WHEN regexp_full_match({expr}, '{local_pattern}(Z|[+-]\d\d(:\d\d)?)?')
            AND length({expr}) NOT BETWEEN 11 AND 18 AND {expr} NOT LIKE '0000%'
        THEN try_cast(regexp_extract({expr}, '{local_pattern}') AS TIMESTAMP)
            - to_minutes(({sign} || '1')::INTEGER * (('0' || {hours})::INTEGER * 60 + ('0' || {minutes})::INTEGER))
    END"""


def _typed_records(dataset: Dataset) -> str:
    select_exprs, error_cases = [], []
    for position, field in enumerate(dataset.schema, start=1):
        raw = f"fields[{position}]"
        parsed = {TEXT: raw, TIME: _parse_timestamp(raw)}.get(
            field.dataType
        ) or parse_integer(raw, field.dataType.simpleString())
        select_exprs.append(f"{parsed} AS {field.name}")
        error_cases.append(
            f"WHEN {raw} IS NOT NULL AND {field.name} IS NULL THEN '{field.name}'"
        )
    return f"""
    checked_{dataset.name} AS (
        SELECT *, CASE {" ".join(error_cases)} END AS bad_column, CASE
            WHEN len(fields) < {len(select_exprs)} THEN 'too_few_fields'
            WHEN len(fields) > {len(select_exprs)} THEN 'too_many_fields'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
        END AS reason
        FROM (SELECT *, {", ".join(select_exprs)} FROM data_records WHERE dataset = '{dataset.name}' AND verdict = 'ok')
    ),
    silver_{dataset.name} AS (SELECT DISTINCT ds, {", ".join(dataset.columns)} FROM checked_{dataset.name})"""


DATASET_NAMES = (
    f"(SELECT unnest({[dataset.name for dataset in ALL_DATASETS]}) AS dataset)"
)

# Defines the CTEs files and data_records, plus checked_<name> and silver_<name> for each CSV dataset.
CSV_RECORDS = f"""
    declared (dataset, names) AS (VALUES {", ".join(f"('{dataset.name}', {dataset.columns})" for dataset in SHOP_DATASETS)}),
    records AS (
        SELECT *, record_no > 0 AND replace(raw_text, ' ', '') != '' AS is_data,
            regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS as_written,
            list_transform(
                as_written,
                lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
            ) AS fields
        FROM landed_csv
    ),
    files AS (
        SELECT dataset, ds, file_id, CASE
            WHEN names IS NULL THEN 'unknown_dataset'
            WHEN header IS NULL THEN 'no_header'
            WHEN found = names THEN 'ok'
            WHEN len(found) != len(names) THEN 'column_count'
            WHEN list_sort(found) = list_sort(names) THEN 'reordered'
            ELSE 'wrong_names'
        END AS verdict, header, data_records
        FROM (
            SELECT dataset, ds, file_id, count(*) FILTER (is_data) AS data_records,
                any_value(raw_text) FILTER (record_no = 0) AS header,
                list_transform(any_value(fields) FILTER (record_no = 0), lambda field: lower(field)) AS found
            FROM records GROUP BY dataset, ds, file_id
        ) LEFT JOIN declared USING (dataset)
    ),
    data_records AS (SELECT records.*, verdict FROM records JOIN files USING (dataset, ds, file_id) WHERE is_data),
    {",".join(map(_typed_records, SHOP_DATASETS))}
"""

# Defines the CTEs answers, elements, checked_out_of_stock and silver_out_of_stock.
STOCK_ANSWERS = rf"""
    answers AS (
        SELECT *, CASE
            WHEN status IS NULL THEN 'no_answer'
            WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'broken_json'
            WHEN json_type(body) != 'ARRAY' THEN 'not_array'
            ELSE 'accepted'
        END AS verdict, json_extract(CASE WHEN verdict = 'accepted' THEN body END, '$[*]') AS items
        FROM stock_responses
    ),
    elements AS (
        SELECT *, CASE
            WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(element, '$.product_id') != 'NULL' AND product_id IS NULL THEN 'bad_product_id'
            WHEN json_type(element, '$.date') != 'NULL' AND date IS NULL THEN 'bad_date'
        END AS reason
        FROM (
            SELECT *, {parse_integer("(element -> '$.product_id')::VARCHAR", "BIGINT")} AS product_id,
                {_parse_timestamp("(element ->> '$.date')")} AS date
            FROM (
                SELECT response_id, ds, unnest(range(len(items)))::INTEGER AS element_no, unnest(items) AS element
                FROM answers
            )
        )
    ),
    checked_out_of_stock AS (FROM elements WHERE reason IS DISTINCT FROM 'not_object'),
    silver_out_of_stock AS (SELECT DISTINCT ds, product_id, date FROM checked_out_of_stock)
"""

_ALL_CHECKED = union_all(
    f"SELECT '{dataset.name}' AS dataset, ds, reason FROM checked_{dataset.name}"
    for dataset in ALL_DATASETS
)
_ALL_SILVER = union_all(
    f"SELECT '{dataset.name}', ds, {null_cells(dataset)}, {text_chars(dataset)} FROM silver_{dataset.name}"
    for dataset in ALL_DATASETS
)

# Defines all the CTEs above, plus typed_rows and distinct_typed_rows across all nine datasets.
TYPED_ROWS = f"""
    {CSV_RECORDS}, {STOCK_ANSWERS},
    typed_rows AS ({_ALL_CHECKED}),
    distinct_typed_rows (dataset, ds, null_cells, text_chars) AS ({_ALL_SILVER})
"""


def _select_unified_columns(dataset: Dataset) -> str:
    column_by_type = {field.dataType: field.name for field in dataset.schema}
    integer_columns = (
        field.name for field in dataset.schema if field.dataType not in (TEXT, TIME)
    )
    return f"""
        SELECT '{dataset.name}' AS dataset, ds, concat({", ',', ".join(integer_columns)}) AS numbers,
            {column_by_type.get(TEXT, "NULL")}::VARCHAR AS name, {column_by_type.get(TIME, "NULL")}::TIMESTAMP AS moment
        FROM silver_{dataset.name}"""


# Union of the silver rows of all nine datasets in a common schema. Requires the CTEs in TYPED_ROWS.
SILVER_UNION = union_all(map(_select_unified_columns, ALL_DATASETS))
