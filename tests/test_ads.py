import pytest

from storelens.plans import ads, google_ads
from tests.oracle import assert_matches

CASES = [
    ("ad_metrics", ads.ad_metrics_job, ads.AD_METRICS_SQL, ads.AD_KEY, ()),
    ("spend_summary", ads.spend_summary_job, ads.SPEND_SUMMARY_SQL, ["platform"], ()),
    ("top_campaigns", ads.top_campaigns_job, ads.TOP_CAMPAIGNS_SQL, ["platform", "campaign_id"], ("campaign_name",)),
    ("auction_diagnostics", ads.auction_diagnostics_job, ads.AUCTION_DIAGNOSTICS_SQL, ["account_id", "campaign_id"], ()),
    ("ad_weekly_rollup", ads.ad_weekly_rollup_job, ads.AD_WEEKLY_ROLLUP_SQL,
     ["platform", "account_id", "campaign_id", "currency", "week_start"], ()),
    ("ad_missing_windows", ads.ad_missing_windows_job, ads.AD_MISSING_WINDOWS_SQL, ["platform", "window_start"], ()),
    ("ad_latest_available_week", ads.ad_latest_available_week_job, ads.AD_LATEST_AVAILABLE_WEEK_SQL, ["platform"], ()),
    ("ad_settled_days", ads.ad_settled_days_job, ads.AD_SETTLED_DAYS_SQL, ads.AD_KEY, ()),
    ("conversion_audit", google_ads.conversion_audit_job, google_ads.CONVERSION_AUDIT_SQL,
     ["account_id", "campaign_id", "date"], ()),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,key,ignore", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder_name, name, job, sql, key, ignore):
    folder = request.getfixturevalue(folder_name)
    assert_matches(job(spark, folder), folder, sql, key, ignore=ignore)


def test_meta_actions_take_first_present_type(spark):
    # Made-up Meta report rows covering overlap, present zeros and repeats.
    rows = spark.createDataFrame(
        [
            (1, [("omni_purchase", "4"), ("purchase", "4")]),
            (2, [("omni_purchase", "0"), ("purchase", "4")]),
            (3, [("purchase", "2"), ("purchase", "5"), ("offsite_conversion.fb_pixel_purchase", "9")]),
            (4, [("link_click", "3")]),
            (5, []),
        ],
        "id int, actions array<struct<action_type:string,value:string>>",
    )
    got = dict(
        rows.select("id", ads.first_present_action("actions", ads.META_PURCHASE_TYPES).alias("v")).collect()
    )
    assert got == {1: "4", 2: "0", 3: "5", 4: "0", 5: "0"}


def test_restated_day_keeps_latest_pull(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/ad_report_rows.parquet")
    facts = ads.ad_metrics(rows)
    assert facts.count() == facts.select(*ads.AD_KEY).distinct().count()
    # Shuffling the input changes nothing: the winner is chosen by pull order.
    again = ads.ad_metrics(rows.repartition(13))
    assert facts.exceptAll(again).count() == 0


def test_date_range_is_pushed_to_the_scan(spark, sf001):
    plan = ads.spend_summary_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "report_date" in plan and "PushedFilters" in plan
    assert "GreaterThanOrEqual(report_date" in plan
