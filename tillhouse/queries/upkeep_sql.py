"""DuckDB SQL for the expected results of the maintenance queries."""

from tillhouse.queries.inputs_sql import CSV_RECORDS, parse_integer

ERASED_AND_REMAINING = f"""
    WITH {CSV_RECORDS},
    erased AS (
        SELECT id AS client, true AS is_erased
        FROM (SELECT id FROM silver_clients WHERE id IS NOT NULL EXCEPT SELECT id FROM shop_clients)
    ),
    personal AS (
        SELECT *, coalesce(
            min(list_position(list_transform(fields, lambda field: lower(field)), heading)) FILTER (record_no = 0)
                OVER (PARTITION BY dataset, ds, file_id),
            usual
        ) AS place
        FROM records JOIN (VALUES ('clients', 'id', 1), ('orders', 'client_id', 3)) _ (dataset, heading, usual)
        USING (dataset)
    ),
    raw AS (
        SELECT dataset, ds, count(DISTINCT client) FILTER (is_erased) AS erased_clients,
            count(is_erased) AS records_removed, count(*) FILTER (is_data AND is_erased IS NULL) AS records_left
        FROM (SELECT *, {parse_integer("fields[place]", "BIGINT")} AS client FROM personal) LEFT JOIN erased USING (client)
        GROUP BY dataset, ds
    ),
    typed AS (
        SELECT dataset, ds, count(is_erased) AS gone, count(*) - gone AS kept
        FROM (
            SELECT 'clients' AS dataset, ds, id AS client FROM silver_clients
            UNION ALL SELECT 'orders', ds, client_id FROM silver_orders
        ) LEFT JOIN erased USING (client)
        GROUP BY dataset, ds
    )
    SELECT dataset, ds, erased_clients, records_removed, coalesce(gone, 0) AS rows_removed, records_left,
        coalesce(kept, 0) AS rows_left
    FROM raw LEFT JOIN typed USING (dataset, ds)
"""
