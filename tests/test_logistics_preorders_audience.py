"""Warehouse, pre-order and email audience shaping over rows built here (made up for the tests)."""

import datetime as dt
import json


from storelens.plans import email as K
from storelens.plans import logistics as L
from storelens.plans import preorders as P

D = dt.date(2025, 3, 3)


def _json_rows(spark, rows, schema=None):
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(spark.sparkContext.parallelize([json.dumps(r) for r in rows]))


RETURN_DDL = (
    "id long, status string, shippingLabel struct<carrier:string,trackingCode:string,trackingStatus:string>, "
    "sourceAddress struct<state:string,country:string>, returnItems array<struct<identifier:string,"
    "expectedQuantity:bigint,inspectedItems:array<struct<receivedCondition:string,finalCondition:string,disposition:string>>>>"
)


def test_catalog_sizes_and_inventory_gaps(spark):
    cat_rows = _json_rows(spark, [
        {"logisticsSku": "L1", "merchantSku": "M1", "dimsLocked": True,
         "dimensions": {"weight": 1.0, "weightUnit": "lb", "length": 10.0, "width": 5.0, "height": 2.0, "lengthUnit": "cm"}},
    ])
    known = L.catalog(cat_rows)
    r = known.collect()[0]
    assert (r.weight_oz, r.length_in, r.dims_locked) == (16.0, 3.937, True)
    levels = spark.createDataFrame([("L1", 5, 6, 1, 0), ("L2", 1, 1, 0, None), ("L3", 0, 0, 0, 3)],
                                   "logisticsSku string, available long, onHand long, unavailable long, unitsPerPack long")
    extra = L.catalog(_json_rows(spark, [{"logisticsSku": "L2", "merchantSku": "M2"}]))
    stock, gaps, cat = L.inventory(levels, known, extra, "2025-03-03")
    assert sorted(r.logistics_sku for r in gaps.collect()) == ["L2", "L3"]
    got = {r.logistics_sku: (r.merchant_sku, r.units_per_pack, r.snapshot_date) for r in stock.collect()}
    assert got == {"L1": ("M1", 1, D), "L2": ("M2", 1, D), "L3": (None, 3, D)}


def test_returns_first_inspection(spark):
    rows = _json_rows(spark, [{"id": 7, "status": "INSPECTED", "shippingLabel": {"carrier": ""},
                               "sourceAddress": {"state": "CA", "country": "US"},
                               "returnItems": [{"identifier": "S1", "expectedQuantity": 2, "inspectedItems": [
                                   {"receivedCondition": "GOOD", "disposition": "RESTOCK"},
                                   {"receivedCondition": "DAMAGED", "disposition": "DISPOSE"}]},
                                   {"identifier": "S2", "expectedQuantity": 1, "inspectedItems": []}]}], RETURN_DDL)
    header, lines = L.returns(rows)
    assert L.RETURN_SCHEMA.startswith("id string")
    h = header.collect()[0]
    assert (h.id, h.carrier, h.n_lines, h.source_country) == ("7", None, 2, "US")
    assert "name" not in header.columns and "city" not in header.columns
    got = [(r.line_no, r.identifier, r.n_inspected, r.received_condition, r.disposition) for r in lines.orderBy("line_no").collect()]
    assert got == [(0, "S1", 2, "GOOD", "RESTOCK"), (1, "S2", 0, None, None)]


def test_inbound_headers_sum_lines_and_children_replaced(spark):
    rows = _json_rows(spark, [{"id": 1, "items": [
        {"shipmentItemId": 11, "merchantSku": "M1", "counts": {"expected": 5, "sellable": 4, "damaged": 1}},
        {"shipmentItemId": 12, "merchantSku": "M2", "counts": {"expected": 3}}]}], L.INBOUND_SCHEMA)
    header, lines = L.inbound_shipments(rows)
    h = header.collect()[0]
    assert (h.expected_units, h.sellable_units, h.damaged_units, h.n_lines) == (8, 4, 1, 2)
    stored = spark.createDataFrame([("1", "10"), ("2", "20")], "inbound_id string, shipment_item_id string")
    merged = L.load_inbound_lines(stored, header, lines.select("inbound_id", "shipment_item_id"))
    assert sorted((r.inbound_id, r.shipment_item_id) for r in merged.collect()) == [("1", "11"), ("1", "12"), ("2", "20")]


def test_preorders_and_demand(spark):
    rows = _json_rows(spark, [
        {"id": "p1", "currency": "USD", "created_at": "2025-03-01T00:00:00Z", "total_price": "100", "total_refunded": "10",
         "line_items": [{"id": "l1", "quantity": 2, "total": "80", "cancelled": False},
                        {"id": "l2", "quantity": 1, "total": "20", "cancelled": True}, {"quantity": 5}],
         "exported_orders": [{"id": 555, "order_number": "#1001", "created_at": "2025-03-03T12:00:00Z", "line_items": ["a"]}]},
        {"id": "p2", "currency": "USD", "created_at": "2025-03-02T00:00:00Z", "total_price": "50",
         "line_items": [{"id": "l3", "quantity": 1, "total": "50"}], "exported_orders": []},
        {"id": "p3", "currency": "JPY", "created_at": "2025-03-02T00:00:00Z", "cancelled_at": "2025-03-04T00:00:00Z",
         "total_price": "5000", "line_items": [{"id": "l4", "quantity": 1, "total": "5000"}]},
    ], P.PREORDER_SCHEMA)
    bookings, lines, exports = P.preorders(rows)
    b = {r.preorder_id: (r.n_lines, r.n_units, r.shopify_order_id, r.n_exported) for r in bookings.collect()}
    assert b == {"p1": (3, 8, "555", 1), "p2": (1, 1, None, 0), "p3": (1, 1, None, 0)}
    assert sorted(r.line_id for r in lines.collect()) == ["l1", "l2", "l3", "l4"]
    assert [(r.shopify_order_id, r.export_no, r.shopify_order_number) for r in exports.collect()] == [("555", 0, "#1001")]
    got = {r.currency: r for r in P.preorder_demand(bookings, lines, exports).collect()}
    assert set(got) == {"USD"}
    usd = got["USD"]
    assert (usd.bookings, usd.units, float(usd.net_revenue), usd.exported_share, usd.median_lag_days) == (2, 3, 140.0, 0.5, 2.5)


def test_waitlists_snapshot_and_sell_through(spark):
    def rows(committed):
        return _json_rows(spark, [
            {"id": "w1", "state": "LIVE", "availability": {"product": {"product_id": "pr"}, "variants": [
                {"variant_id": 1, "sku": "S", "buy_size": 10, "committed": committed, "available": 10 - committed}]}},
            {"id": "w2", "state": "paused", "availability": {"variants": [{"variant_id": 2, "buy_size": 5, "committed": 1}]}},
        ], P.WAITLIST_SCHEMA)
    state, day1 = P.waitlists(rows(2), "2025-03-01")
    assert state.count() == 2 and day1.count() == 1
    _, day2 = P.waitlists(rows(5), "2025-03-02")
    st = {str(r.snapshot_date): (r.sell_through, r.change) for r in P.sell_through(day1.unionByName(day2)).collect()}
    assert st == {"2025-03-01": (0.2, None), "2025-03-02": (0.5, 0.3)}
    _, everything = P.waitlists(rows(2), "2025-03-01", all_states=True)
    assert everything.count() == 2


def test_audience_growth_and_attributed(spark):
    series = spark.createDataFrame(
        [("s1", ["2025-01-01T00:00:00", "2025-02-01T00:00:00", "2025-03-01T00:00:00"], [0, 10, 12], [0, 10, 3], [0, 0, 1], [0]),
         ("", ["2025-01-01T00:00:00"], [1], [1], [1], [1])],
        "segment_id string, date_times array<string>, total_members array<long>, members_added array<long>, "
        "members_removed array<long>, net_members_changed array<long>")
    names = spark.createDataFrame([("s1", "VIP")], "segment_id string, name string")
    got = [(str(r.month_start), r.total_members, r.net_members_changed, r.name) for r in
           K.audience_growth(series, names).orderBy("month_start").collect()]
    assert got == [("2025-02-01", 10, None, "VIP"), ("2025-03-01", 12, None, "VIP")]
    groups = spark.createDataFrame(
        [("$email_channel", ["2025-03-01T00:00:00", "2025-03-02T00:00:00"], [2, 0], [1], [10.123456, 0.0]),
         ("", ["2025-03-01T00:00:00"], [1], [1], [5.0])],
        "dimension_id string, dates array<string>, count array<long>, unique array<long>, sum_value array<double>")
    ch = sorted((r.dimension_name, str(r.date), r.conversions, r.conversion_uniques, r.revenue)
                for r in K.attributed_daily(groups, "channel").collect())
    assert ch == [("email", "2025-03-01", 2, 1, 10.1235), ("unattributed", "2025-03-01", 1, 1, 5.0)]
    flows = spark.createDataFrame([("$email_channel", "Welcome")], "flow_id string, name string")
    fl = sorted((r.dimension_id, r.dimension_name) for r in K.attributed_daily(groups, "flow", flows).collect())
    assert fl == [("", "campaign/unattributed"), ("$email_channel", "Welcome")]


def test_attributed_groups_from_response(spark):
    resp = _json_rows(spark, [{"dates": ["2025-03-01T00:00:00", "2025-03-02T00:00:00"], "data": [
        {"dimensions": ["$email_channel"], "measurements": {"count": [0, 3], "unique": [0, 2], "sum_value": [0, 12.5]}},
        {"dimensions": [""], "measurements": {"count": [1], "unique": [1], "sum_value": [5.0]}}]}],
        "dates array<string>, data array<struct<dimensions:array<string>, measurements:struct<count:array<bigint>,"
        "unique:array<bigint>, sum_value:array<double>>>>")
    got = sorted((r.dimension_name, str(r.date), r.conversions) for r in
                 K.attributed_daily(K.attributed_groups(resp), "channel").collect())
    assert got == [("email", "2025-03-02", 3), ("unattributed", "2025-03-01", 1)]


def test_waitlist_variant_without_id_is_dropped(spark):
    rows = _json_rows(spark, [{"id": "w", "state": "live", "availability": {"variants": [
        {"variant_id": 1, "buy_size": 5, "committed": 1}, {"sku": "no-id", "buy_size": 5}]}}], P.WAITLIST_SCHEMA)
    _, snap = P.waitlists(rows, "2025-03-01")
    assert [r.variant_id for r in snap.collect()] == ["1"]
