"""Test that star schema loads keep surrogate keys stable and populate late-arriving dimension members."""

from tests.support import (
    FRIDAY,
    SATURDAY,
    SUNDAY,
    assert_matches_sql,
    to_multiset,
    make_landed_feed,
    run_duckdb_query,
)
from tillhouse.plans.star import (
    FACT_TABLE,
    STAR_DATASETS,
    dimension_table,
    load_star_schema,
)
from tillhouse.queries import history, history_sql
from tillhouse.session import map_concurrently
from tillhouse.storage.stored_warehouse import FileWarehouse


def test_dimension_members_match_facts_and_surrogate_keys_follow_arrival_order(
    spark, sample_tables, awkward_tables, empty_tables
):
    out_of_sequence_keys_sql = """
        FROM members QUALIFY member_no != row_number() OVER (PARTITION BY dimension ORDER BY first_ds, member_no)
    """

    def check_members(data_dir):
        members_df = history.star_schema_load(spark, data_dir)
        assert_matches_sql(
            members_df.drop("member_no"), history_sql.STAR_MEMBERS, data_dir
        )
        assert (
            run_duckdb_query(out_of_sequence_keys_sql, data_dir, members=members_df)
            == []
        )

    map_concurrently(
        spark, check_members, [sample_tables, awkward_tables, empty_tables]
    )


def test_late_arriving_member_keeps_surrogate_key_and_rerun_is_idempotent(spark, lake):
    exports = {
        "orders": {FRIDAY: ["1,,9,,2,", "2,,,,3,"]},
        "clients": {SATURDAY: ["3,Ann,1", "9,Bo,1"], SUNDAY: ["9,Zoe,"]},
    }
    feeds = {
        dataset.name: make_landed_feed(spark, dataset, exports.get(dataset.name, {}))
        for dataset in STAR_DATASETS
    }
    warehouse = FileWarehouse(lake.warehouse_folder())
    load_star_schema(warehouse, feeds, [FRIDAY])
    assert to_multiset(warehouse.read(dimension_table("clients"))) == to_multiset(
        [(1, 9, FRIDAY, None, None, None, None)]
    )

    expected_clients = [
        (1, 9, FRIDAY, SATURDAY, SUNDAY, "Zoe", None),
        (2, 3, SATURDAY, SATURDAY, SATURDAY, "Ann", 1),
    ]
    for run_dates in ([SATURDAY, SUNDAY], [SUNDAY]):
        load_star_schema(warehouse, feeds, run_dates)
        assert to_multiset(warehouse.read(dimension_table("clients"))) == to_multiset(
            expected_clients
        )
        assert to_multiset(warehouse.read(FACT_TABLE)) == to_multiset(
            [(1, 0, 1, 0, 2, None), (2, 0, 0, 0, 3, None)]
        )
