import pytest

from storelens.plans import access
from storelens.sources.landed import LANDED_TABLES, landed_path


@pytest.fixture(scope="module")
def guarded(spark, sf001):
    tables = {t: landed_path(sf001, t) for t in LANDED_TABLES}
    return access.restricted_session(spark, tables, [("marketplace_orders", "user_id"), ("storefront_orders", "customer_gid")])


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT user_id FROM marketplace_orders",
        "SELECT m.user_id FROM marketplace_orders AS m",
        "WITH x AS (SELECT * FROM marketplace_orders) SELECT user_id FROM x",
        "SELECT u FROM (SELECT user_id AS u FROM marketplace_orders) t",
        "SELECT count(DISTINCT customer_gid) FROM storefront_orders",
    ],
)
def test_denied_columns_unreadable(guarded, sql):
    with pytest.raises(access.QueryRejected):
        access.run_sql(guarded, sql)


def test_other_columns_still_aggregate(guarded):
    rows, cols, truncated = access.run_sql(guarded, "SELECT platform, count(*) AS n FROM marketplace_orders GROUP BY platform")
    assert cols == ["platform", "n"] and not truncated and sum(r.n for r in rows) > 0


@pytest.mark.parametrize("sql", ["DELETE FROM sync_runs", "WITH x AS (SELECT 1) INSERT INTO t SELECT * FROM x",
                                 "SELECT 1; SELECT 2", "DROP TABLE sync_runs"])
def test_only_read_only_queries(guarded, sql):
    with pytest.raises(access.QueryRejected):
        access.run_sql(guarded, sql)


def test_row_cap_flags_truncation(guarded):
    rows, _, truncated = access.run_sql(guarded, "SELECT * FROM sync_runs", max_rows=5)
    assert len(rows) == 5 and truncated
    rows, _, truncated = access.run_sql(guarded, "SELECT * FROM sync_runs LIMIT 5", max_rows=5)
    assert len(rows) == 5 and not truncated


def test_list_tables_and_dedup_view(spark, sf001):
    session = spark.newSession()
    access.register_landed(session, sf001, ["sync_runs", "settlement_statements"])
    widgets = session.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], "id int, name string, v int")
    access.dedup_view(widgets, ["id"], ["v"], "widgets_latest")
    names = [r.name for r in access.list_tables(session, "SYNC").collect()]
    assert names == ["sync_runs"]
    assert [r.name for r in access.list_tables(session, "widgets%").collect()] == ["widgets_latest"]
    assert sorted(tuple(r) for r in session.table("widgets_latest").collect()) == [(1, "b", 2), (2, "c", 1)]


def test_restricted_job_runs(spark, sf001):
    out = access.restricted_column_access_job(spark, sf001)
    assert "user_id" not in out.columns and out.count() > 0
