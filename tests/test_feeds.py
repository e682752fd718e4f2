import pytest

from storelens.plans import email, inventory, search_terms, settlements
from tests.oracle import assert_matches

CASES = [
    ("settlements", settlements.settlements_job, settlements.SETTLEMENTS_SQL, ["id"]),
    ("settlement_take_rate", settlements.settlement_take_rate_job, settlements.SETTLEMENT_TAKE_RATE_SQL, ["currency"]),
    ("settlement_components", settlements.settlement_components_job, settlements.SETTLEMENT_COMPONENTS_SQL,
     ["statement_id", "field"]),
    ("settlement_orders", settlements.settlement_orders_job, settlements.SETTLEMENT_ORDERS_SQL,
     ["statement_id", "order_id"]),
    ("fees_per_sku", settlements.fees_per_sku_job, settlements.FEES_PER_SKU_SQL, ["sku"]),
    ("email_campaigns", email.email_campaigns_job, email.EMAIL_CAMPAIGNS_SQL, ["campaign_id"]),
    ("email_flows", email.email_flows_job, email.EMAIL_FLOWS_SQL, ["flow_id", "channel", "month_start"]),
    ("inventory_snapshot", inventory.inventory_snapshot_job, inventory.INVENTORY_SNAPSHOT_SQL, ["snapshot_date", "sku"]),
    ("stock_by_pool", inventory.stock_by_pool_job, inventory.STOCK_BY_POOL_SQL, ["snapshot_date", "fn_sku"]),
    ("search_terms", search_terms.search_terms_job, search_terms.SEARCH_TERMS_SQL, search_terms.TERM_KEY),
    ("paid_organic", search_terms.paid_organic_job, search_terms.PAID_ORGANIC_SQL, search_terms.TERM_KEY),
    ("search_term_audit", search_terms.search_term_audit_job, search_terms.SEARCH_TERM_AUDIT_SQL, ["search_term"]),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder_name, name, job, sql, key):
    folder = request.getfixturevalue(folder_name)
    assert_matches(job(spark, folder), folder, sql, key)


def test_fees_and_take_rate(spark):
    st = spark.createDataFrame(
        [("s1", 1735689600, None, "PAID", "USD", "100", "80", "-20", "0", "0", "60"),
         ("s2", 1735689600, None, "PAID", "USD", "0", "0", "0", "0", "0", "0")],
        "statement_id string, statement_time long, payment_time long, payment_status string, currency string, "
        "revenue_amount string, net_sales_amount string, fee_amount string, shipping_cost_amount string, "
        "adjustment_amount string, settlement_amount string",
    )
    row = settlements.take_rate(st).collect()[0]
    assert row.take_rate == pytest.approx(0.2)
    cols = ["transaction_id", "statement_id", "order_id", "order_create_time", "currency", "revenue_amount",
            "gross_sales_amount", *settlements.FEE_FIELDS, *settlements.NON_FEE_FIELDS]
    base = dict.fromkeys(cols)
    t1 = {**base, "transaction_id": "t1", "statement_id": "s1", "order_id": "o1", "order_create_time": 1,
          "currency": "USD", "revenue_amount": "100", "gross_sales_amount": "100", "referral_fee_amount": "-6",
          "tax_amount": "-2"}
    t2 = {**base, "transaction_id": "t2", "statement_id": "s1", "order_id": None, "currency": "USD",
          "revenue_amount": "0", "gross_sales_amount": "0", "shipping_fee_amount": "-1"}
    schema = ", ".join(f"{c} {'long' if c == 'order_create_time' else 'string'}" for c in cols)
    tx = spark.createDataFrame([tuple(t[c] for c in cols) for c in [t1, t2] for t in [c]], schema)
    comps = {r.field: (r.is_fee, float(r.amount)) for r in settlements.settlement_components(st, tx).collect()}
    assert comps == {"referral_fee_amount": (True, -6.0), "tax_amount": (False, -2.0), "shipping_fee_amount": (True, -1.0)}
    orders = settlements.settlement_orders(st, tx).collect()
    assert [(o.order_id, float(o.referral_fee_amount)) for o in orders] == [("o1", -6.0)]


def test_alias_skus_count_a_pool_once(spark):
    snap = spark.createDataFrame(
        [("2025-01-01", "A", "F1", 5, 1, 6), ("2025-01-01", "A-alias", "F1", 5, 1, 6), ("2025-01-01", "B", "F2", 2, 0, 2)],
        "snapshot_date string, sku string, fn_sku string, fulfillable long, unfulfillable long, total long",
    )
    got = {r.fn_sku: (r.skus, r.total) for r in inventory.stock_by_pool(snap).collect()}
    assert got == {"F1": (2, 6), "F2": (1, 2)}
