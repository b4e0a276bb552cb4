"""Imports into tables that already hold rows, run twice, and names that cannot be resolved."""

import pytest

from foreman.operators import equipment, sync
from foreman.plans import imports
from foreman.sources import schemas


def _orders(spark, rows):
    """Made-up scheduler orders: key columns first, then the values an import may change."""
    names = [*imports.ORDER_KEYS, "MidBatchQuantity"]
    kinds = {f.name: f.dataType for f in schemas.SCHEDULE_ORDERS.fields}
    frame = spark.createDataFrame([tuple(map(str, r)) for r in rows], ", ".join(f"{n} string" for n in names))
    empty = spark.createDataFrame([], schemas.SCHEDULE_ORDERS)
    return empty.unionByName(frame.select(*[frame[n].cast(kinds[n]) for n in names]), allowMissingColumns=True)


def _values(orders):
    return sorted((*[r[k] for k in imports.ORDER_KEYS], r.MidBatchQuantity) for r in orders.collect())


def test_orders_import_updates_adds_and_keeps(spark, monkeypatch):
    monkeypatch.setattr(imports, "order_fields", lambda feed: feed)
    old = _orders(spark, [(1, "A", "drill", 10, 5.0), (2, "B", "gone from the feed", 10, 7.0)])
    feed = _orders(spark, [(1, "A", "drill", 10, 6.0), (1, "A", "mill", 20, 8.0)])
    once = imports.import_orders(old, feed)
    assert _values(once) == [(1, "A", "drill", 10, 6.0), (1, "A", "mill", 20, 8.0), (2, "B", "gone from the feed", 10, 7.0)]
    assert _values(imports.import_orders(once, feed)) == _values(once)


def test_order_resources_lose_stale_links(spark):
    orders = spark.createDataFrame([("A", 1, "drill"), ("B", 2, "mill")], "OrderNo string, OpNo int, OperationName string")
    rates = spark.createDataFrame([("drill", "M1", 4.0), ("drill", "M2", 5.0), ("paint", "M3", 6.0)],
                                  "OperationName string, Equipment string, UnitsPerHour double")
    kinds = "OrderNo string, OpNo int, Resource string, AutomaticSequencing int, ResourceRatePerHour double"
    links = spark.createDataFrame([("A", 1, "M1", 1, 1.0), ("A", 1, "old", 1, 1.0), ("Z", 9, "M1", 1, 1.0)], kinds)
    for _ in range(2):
        links = imports.import_order_resources(links, orders, rates)
        found = sorted((r.OrderNo, r.OpNo, r.Resource, r.ResourceRatePerHour) for r in links.collect())
        assert found == [("A", 1, "M1", 4.0), ("A", 1, "M2", 5.0)]


@pytest.mark.parametrize("clear, expected", [
    (True, [("g1", "new", 2)]), (False, [("g1", "new", 2), ("g1", "old", 1), ("lost", "old", 1)])])
def test_matrix_clears_old_links_only_when_asked(spark, clear, expected):
    kinds = "parent string, child string, value int"
    links = spark.createDataFrame([("g1", "old", 1), ("lost", "old", 1)], kinds)
    source = spark.createDataFrame([("g1", "new", 2), ("unknown", "new", 2)], kinds)
    parents = spark.createDataFrame([("g1",), ("g2",)], "parent string")
    for _ in range(2):
        links = sync.sync_matrix(links, source, parents, ["parent"], ["child"], clear=clear)
        assert sorted(map(tuple, links.collect())) == expected


def test_unknown_machine_fails_the_job(spark):
    machines = spark.createDataFrame([(1, "M1")], "equip_pk long, equip_name string")
    samples = spark.createDataFrame([(1,), (2,)], "equipment_id long")
    assert equipment.resolve_equipment(samples.where("equipment_id = 1"), machines).collect() == [(1, "M1")]
    with pytest.raises(Exception, match="unknown equipment id 2"):
        equipment.resolve_equipment(samples, machines).collect()


def test_ambiguous_resource_name_fails_the_job(spark):
    resources = spark.createDataFrame([(1, "M1"), (2, "M2"), (3, "M2"), (4, None)], "Id long, Name string")
    names = spark.createDataFrame([("M1",), ("m1",), (None,), ("M2",)], "ResourceName string")
    single = equipment.resolve_resource(names.where("ResourceName IS NULL OR ResourceName <> 'M2'"), resources)
    assert {(r.ResourceName, r.ResourceId) for r in single.collect()} == {("M1", 1), ("m1", None), (None, None)}
    with pytest.raises(Exception, match="several resources: M2"):
        equipment.resolve_resource(names, resources).collect()
