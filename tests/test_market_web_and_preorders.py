"""Search-term, coverage, web analytics, pre-order and waitlist jobs against reference SQL."""

import pytest

from storelens.plans import marketplace, preorders, web_analytics
from storelens.streaming import incremental
from tests.oracle import assert_matches

CASES = [
    (marketplace.market_search_term_filter_job, marketplace.MARKET_SEARCH_TERM_FILTER_SQL,
     ["week_start", "department", "search_term", "click_share_rank"]),
    (incremental.query_coverage_pending_job, incremental.QUERY_COVERAGE_PENDING_SQL, ["week_start", "asin"]),
    (web_analytics.web_analytics_job, web_analytics.WEB_ANALYTICS_SQL, ["report", "property_id", "date", "dimension", "visitor_type"]),
    (web_analytics.new_visitor_share_job, web_analytics.NEW_VISITOR_SHARE_SQL, ["property_id", "campaign_name"]),
    (preorders.preorders_job, preorders.PREORDERS_SQL, ["preorder_id"]),
    (preorders.sell_through_job, preorders.SELL_THROUGH_SQL, ["snapshot_date", "waitlist_id", "variant_id"]),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder_name, job, sql, key):
    folder = request.getfixturevalue(folder_name)
    assert_matches(job(spark, folder), folder, sql, key)


def test_demand_leaves_out_cancelled_lines_and_nets_refunds(spark, tmp_path):
    line = "named_struct('line_id', '{0}', 'sku', 's', 'waitlist_id', 'w', 'quantity', {1}L, 'total', '{2}', 'cancelled', {3})"
    exports = "array(named_struct('order_id', 'b', 'exported_at', timestamp'2025-01-09'), named_struct('order_id', 'a', 'exported_at', timestamp'2025-01-03'))"
    spark.sql(f"""
        SELECT 1L record_id, 'p' preorder_id, timestamp'2025-01-01' created_at, timestamp'2025-01-02' updated_at,
               cast(null as timestamp) cancelled_at, 'USD' currency, '30.00' total_price, '5.00' total_refunded,
               array({line.format("x", 2, "20.00", "false")}, {line.format("y", 1, "10.00", "true")}) line_items, {exports} exports
    """).write.parquet(f"{tmp_path}/preorder_records.parquet")
    row = preorders.preorder_demand_job(spark, str(tmp_path)).first()
    assert (row.units, float(row.line_total), float(row.net_revenue), row.median_lag_days) == (2, 20.0, 25.0, 2.0)
