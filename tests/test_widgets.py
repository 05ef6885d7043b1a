import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.plans import widgets as W
from quarry.sources import catalog
from quarry.sources.schemas import WIDGETS
from tests.sqlcheck import assert_matches

CASES = [
    (W.widget_scan, W.WIDGET_SCAN_SQL),
    (W.widgets_by_name, W.WIDGETS_BY_NAME_SQL),
    (W.widgets_name_like, W.WIDGETS_NAME_LIKE_SQL),
    (W.widget_identity_assign, W.WIDGET_IDENTITY_ASSIGN_SQL),
    (W.widget_constraint_check, W.WIDGET_CONSTRAINT_CHECK_SQL),
    (W.widget_update_where, W.WIDGET_UPDATE_WHERE_SQL),
    (W.widget_update_increment, W.WIDGET_UPDATE_INCREMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_matches(job(spark, data_dir), sql, data_dir)
    print(job.__name__, folder, n)


def _rows(spark, rows):
    return spark.createDataFrame(rows, WIDGETS)


def test_recreate_and_insert_with_default(spark, scratch_dir):
    name = "widgets_ddl_test"
    catalog.recreate_table(spark, name, WIDGETS, location=f"{scratch_dir}/t")
    now = dt.datetime(2024, 5, 1, 12, 0)
    seed = spark.createDataFrame(
        [(1, "dbo.Widgets", "Standard Gear", 100), (2, "dbo.Widgets", "Flux Capacitor", None)],
        "widget_id bigint, table_name string, widget_name string, quantity int",
    )
    explicit = spark.createDataFrame(
        [(3, "dbo.Widgets", "Hyper Spanner", 50, None)],
        "widget_id bigint, table_name string, widget_name string, quantity int, last_updated timestamp_ntz",
    )
    catalog.insert_rows(spark, name, seed, {"last_updated": F.lit(now)})
    got = catalog.insert_rows(spark, name, explicit, {"last_updated": F.lit(now)})
    rows = {r.widget_id: r for r in got.collect()}
    assert rows[1].last_updated == now and rows[2].quantity is None
    assert rows[3].last_updated is None
    assert got.columns == [f.name for f in WIDGETS.fields]


def test_rebuilt_table_holds_every_widget_once(spark, odd, scratch_dir):
    exported = W.widgets(spark, odd)
    fits = F.coalesce(F.length("widget_name") <= 100, F.lit(True))
    expected = [(r.widget_name, r.quantity) for r in exported.where(fits).orderBy("widget_id").collect()]
    for _ in range(2):
        rebuilt = W.widget_table_rebuild(spark, odd, table="rebuilt_for_test", output_root=scratch_dir)
        assert rebuilt.dtypes == [("WidgetID", "int"), ("WidgetName", "string"), ("Quantity", "int"), ("LastUpdated", "timestamp_ntz")]
        found = rebuilt.orderBy("WidgetID").collect()
        assert [r.WidgetID for r in found] == list(range(1, len(expected) + 1))
        assert sorted(map(repr, [(r.WidgetName, r.Quantity) for r in found])) == sorted(map(repr, expected))
        assert len({r.LastUpdated for r in found}) == 1 and found[0].LastUpdated is not None
    unique_ids = exported.select("widget_id").distinct().count() == exported.count()
    assert not unique_ids or [(r.WidgetName, r.Quantity) for r in found] == expected
    assert exported.where(~fits).count() * 2 == spark.read.parquet(f"{scratch_dir}/quarantine").count()


def test_inserted_ids_go_on_after_the_greatest(spark, scratch_dir):
    catalog.recreate_table(spark, "ids_for_test", W.WIDGETS_TABLE, scratch_dir)
    for names in (["b", "a"], ["c"]):
        rows = spark.createDataFrame(list(enumerate(names)), "place int, WidgetName string")
        table = catalog.insert_rows(spark, "ids_for_test", rows, identity="WidgetID", order="place")
    assert [tuple(r)[:3] for r in table.orderBy("WidgetID").collect()] == [(1, "b", None), (2, "a", None), (3, "c", None)]
