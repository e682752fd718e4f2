"""Marketplace reports: ad detail, sales rank, returns, fee and storage
reports, shipments, weekly unit economics, traffic, search query funnels,
the market search-term report, market basket, repeat purchase, customer voice
and the list of items to request reports for.

Report payloads are read with :mod:`storelens.sources.files` (JSON reports
and JSON Lines keep their camel-case field names; tab reports and CSV exports
arrive as a ``fields`` map keyed by normalised header). Each function here
shapes one report into its table with column expressions and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.cleaning import clean_number, date_from, fraction_to_percent, middle_token
from storelens.functions.choose import latest_per_key
from storelens.functions.values import MONEY, monday_of, round_double, safe_ratio
from storelens.operators.maintenance import replace_scope
from storelens.sources.files import pick_field
from storelens.sources.landed import read_landed

#: Search-frequency rank at or under which a market search term is kept.
DEFAULT_RANK_MAX = 2500
#: Brand names that the search-term job looks for: the shop's own and a competitor's.
WATCHED_BRANDS = ("velmora", "widgetco")

#: Items requested per run when the caller gives no priority list (0 = all).
DEFAULT_TARGET_CAP = 0


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _zero(name: str, kind: str = "double") -> Column:
    return F.coalesce(_c(name).cast(kind), F.lit(0).cast(kind))


# ---------------------------------------------------------------------------
# Ad detail


def ad_detail(rows: DataFrame, grain: str, account_id: str | None = None) -> DataFrame:
    """Daily Sponsored Products results per advertised product, target or search term.

    Missing measures are 0; a missing grain key is ``''`` (it is part of the key).
    """
    grains = {
        "product": [F.coalesce(_c("advertisedAsin"), F.lit("")).alias("asin"), _c("advertisedSku").alias("sku")],
        "target": [F.coalesce(_c("targeting"), F.lit("")).alias("targeting"), _c("matchType").alias("match_type")],
        "search_term": [F.coalesce(_c("searchTerm"), F.lit("")).alias("search_term")],
    }
    if grain not in grains:
        raise ValueError(f"unknown ad detail grain {grain!r}")
    extra = [_zero("unitsSoldClicks14d", "bigint").alias("units")] if grain == "product" else []
    acct = F.lit(account_id) if account_id is not None else _c("account_id")
    return rows.select(
        acct.alias("account_id"), date_from("date").alias("date"),
        _c("campaignId").cast("string").alias("campaign_id"), _c("adGroupId").cast("string").alias("ad_group_id"),
        *grains[grain], _c("campaignName").alias("campaign_name"),
        _zero("impressions", "bigint").alias("impressions"), _zero("clicks", "bigint").alias("clicks"),
        _zero("cost").cast(MONEY).alias("spend"), _zero("purchases14d").alias("purchases"),
        _zero("sales14d").cast(MONEY).alias("sales"), *extra,
    )


# ---------------------------------------------------------------------------
# Catalog sales rank


def sales_rank(items: DataFrame, marketplace: str, day) -> DataFrame:
    """Lowest display-group rank and lowest category rank with their titles.

    Only rank entries for ``marketplace`` (or without a marketplace) count.
    Ties keep the first entry; items without ranks get NULLs.
    """
    entries = F.filter(
        F.coalesce(_c("salesRanks"), F.array()),
        lambda s: s["marketplaceId"].isNull() | (s["marketplaceId"] == marketplace),
    )

    def best(field: str):
        flat = F.flatten(F.transform(entries, lambda s: F.coalesce(s[field], F.array())))
        ranked = F.transform(flat, lambda d, i: F.struct(
            d["rank"].alias("rank"), i.alias("pos"), d["title"].alias("title")))
        return F.array_min(F.filter(ranked, lambda d: d["rank"].isNotNull()))

    picked = items.select(
        _c("asin").alias("asin"), best("displayGroupRanks").alias("_d"), best("classificationRanks").alias("_k")
    )
    return picked.select(
        F.lit(day).cast("date").alias("snapshot_date"), "asin",
        F.col("_d.rank").cast("bigint").alias("display_rank"), F.col("_d.title").alias("display_title"),
        F.col("_k.rank").cast("bigint").alias("category_rank"), F.col("_k.title").alias("category_title"),
    )


# ---------------------------------------------------------------------------
# Tab-separated seller reports (rows from read_flat_report without a mapping)


def _f(*aliases: str) -> Column:
    return pick_field(F.col("fields"), list(aliases), export_nulls=False)


def _num(*aliases: str, integer: bool = False) -> Column:
    return clean_number(_f(*aliases), "flat", integer=integer)


def returns(rows: DataFrame) -> DataFrame:
    """Returned units with reason and disposition; needs an order id and a SKU.

    The licence plate number (``''`` when absent) is part of the key, so two
    returns of one SKU on one order stay apart.
    """
    out = rows.select(
        _f("return-date").alias("return_date"),
        _f("order-id", "amazon-order-id").alias("order_id"), _f("sku", "seller-sku").alias("sku"),
        _f("asin").alias("asin"), _f("fnsku").alias("fnsku"), _f("product-name").alias("product_name"),
        _num("quantity", integer=True).alias("quantity"),
        _f("fulfillment-center-id", "fulfillment-center").alias("fulfillment_center"),
        _f("detailed-disposition", "disposition").alias("disposition"), _f("reason").alias("reason"),
        _f("status").alias("status"),
        F.coalesce(_f("license-plate-number"), F.lit("")).alias("license_plate_number"),
        _f("customer-comments").alias("customer_comments"),
    )
    return out.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull())


def fee_report(rows: DataFrame, kind: str, snapshot_date=None) -> DataFrame:
    """Fee preview, monthly storage fees, reimbursements or promotions, by ``kind``.

    Required fields: SKU (fee preview), FNSKU and month of charge (storage),
    reimbursement id (reimbursements), shipment item and promotion id
    (promotions). Currency defaults to USD; numbers use the flat-report rule
    (junk is 0). The fee preview is a snapshot stamped with ``snapshot_date``.
    """
    def cur(*names):
        return F.coalesce(_f(*names), F.lit("USD")).alias("currency")

    if kind == "fee_preview":
        out = rows.select(
            F.lit(snapshot_date).cast("date").alias("snapshot_date"), _f("sku", "seller-sku").alias("sku"),
            _f("fnsku").alias("fnsku"), _f("asin").alias("asin"), _f("product-name").alias("product_name"),
            _num("your-price").alias("your_price"), _num("sales-price").alias("sales_price"),
            _num("estimated-fee-total").alias("estimated_fee_total"),
            _num("estimated-referral-fee-per-unit").alias("estimated_referral_fee_per_unit"),
            _num("expected-fulfillment-fee-per-unit").alias("expected_fulfillment_fee_per_unit"), cur("currency"),
        )
        return out.where(F.col("sku").isNotNull())
    if kind == "storage":
        out = rows.select(
            _f("month_of_charge", "month-of-charge").alias("month_of_charge"), _f("fnsku").alias("fnsku"),
            _f("fulfillment_center", "fulfillment-center").alias("fulfillment_center"), _f("asin").alias("asin"),
            _f("product_name", "product-name").alias("product_name"),
            _num("average_quantity_on_hand", "average-quantity-on-hand").alias("avg_qty_on_hand"),
            _num("estimated_monthly_storage_fee", "estimated-monthly-storage-fee").alias("estimated_monthly_storage_fee"),
            cur("currency"),
        )
        return out.where(F.col("fnsku").isNotNull() & F.col("month_of_charge").isNotNull())
    if kind == "reimbursements":
        out = rows.select(
            _f("reimbursement-id").alias("reimbursement_id"), _f("sku").alias("sku"),
            _f("amazon-order-id").alias("amazon_order_id"), _f("approval-date").alias("approval_date"),
            _f("reason").alias("reason"), _f("fnsku").alias("fnsku"), _f("asin").alias("asin"),
            _num("amount-total").alias("amount_total"),
            _num("quantity-reimbursed-total", integer=True).alias("quantity_total"), cur("currency-unit", "currency"),
        )
        return out.where(F.col("reimbursement_id").isNotNull())
    if kind == "promotions":
        out = rows.select(
            _f("shipment-item-id").alias("shipment_item_id"), _f("item-promotion-id").alias("item_promotion_id"),
            _f("shipment-date").alias("shipment_date"), _f("amazon-order-id").alias("amazon_order_id"),
            _f("shipment-id").alias("shipment_id"), _f("description").alias("description"),
            _num("item-promotion-discount").alias("item_promotion_discount"), cur("currency"),
        )
        return out.where(F.col("shipment_item_id").isNotNull() & F.col("item_promotion_id").isNotNull())
    raise ValueError(f"unknown fee report {kind!r}")


def shipments(rows: DataFrame) -> DataFrame:
    """Shipped items with price, promotions, sales channel and the storefront order name.

    Orders the marketplace fulfils for the storefront carry a merchant order id
    of three words (shop, order name, order id); the middle one is the
    storefront order name, which joins these rows to storefront orders. A
    plain id gives NULL. Rows need a shipment item id.
    """
    return rows.select(
        _f("shipment-item-id").alias("shipment_item_id"), _f("shipment-date").alias("shipment_date"),
        _f("purchase-date").alias("purchase_date"), _f("amazon-order-id").alias("amazon_order_id"),
        _f("shipment-id").alias("shipment_id"), _f("sku").alias("sku"),
        _num("quantity-shipped", "quantity", integer=True).alias("quantity"),
        _num("item-price").alias("item_price"), _num("item-promotion-discount").alias("item_promo_discount"),
        _num("ship-promotion-discount").alias("shipment_promo_discount"),
        F.coalesce(_f("currency"), F.lit("USD")).alias("currency"), _f("sales-channel").alias("sales_channel"),
        middle_token(_f("merchant-order-id")).alias("shopify_order_name"),
    ).where(F.col("shipment_item_id").isNotNull())


def cross_channel_fulfilment(shipped: DataFrame, storefront_orders: DataFrame) -> DataFrame:
    """Storefront orders shipped by the marketplace, joined on the order name.

    ``storefront_orders`` is the order-line fact (one row per order and SKU);
    it is reduced to one row per order before the join.
    """
    orders = storefront_orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.sum("total").cast(MONEY).alias("order_total"),
        F.first("currency").alias("order_currency"),
    )
    mcf = shipped.where(F.col("shopify_order_name").isNotNull())
    return mcf.join(orders, mcf["shopify_order_name"] == orders["order_id"], "inner").select(
        "shopify_order_name", "amazon_order_id", "shipment_item_id", "sku", "quantity", "shipment_date",
        "order_date", "order_total", "order_currency",
    )


# ---------------------------------------------------------------------------
# Weekly unit economics

_MONEY_T = "struct<amount:string,currencyCode:string>"
_CHARGES_T = (
    f"array<struct<charge:struct<aggregatedDetail:struct<totalAmount:{_MONEY_T}>,"
    f"totalAmount:{_MONEY_T},components:array<struct<name:string>>>>>"
)


def _charges(c: Column) -> Column:
    """Fee or ad charges as a list, whether the day carries an object or a list."""
    text = F.trim(c if isinstance(c, Column) else _c(c))
    as_list = F.when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return F.coalesce(F.from_json(as_list, _CHARGES_T), F.array())


def _amount(c: Column) -> Column:
    return F.coalesce(c.getField("amount").try_cast("double"), F.lit(0.0))


def _charge_total(charges: Column) -> Column:
    """Fees carry ``aggregatedDetail.totalAmount``, ads ``totalAmount`` directly."""
    return F.aggregate(
        charges, F.lit(0.0),
        lambda acc, x: acc + F.when(
            x["charge"]["aggregatedDetail"].isNotNull(), _amount(x["charge"]["aggregatedDetail"]["totalAmount"])
        ).otherwise(_amount(x["charge"]["totalAmount"])),
    )


def weekly_economics(days: DataFrame) -> DataFrame:
    """Daily per-product economics folded to Monday weeks per child ASIN.

    ``days`` has ``date``, ``childAsin``, identity fields, ``sales``,
    ``netProceeds`` and ``cost`` structs and ``fees``/``ads`` charges as JSON
    text (an object or a list). Sums sales, units, fees, ads, proceeds and
    cost; identity fields take the latest non-empty value; fee names are a
    sorted set. Both per-unit figures divide by units ordered (0 without).
    """
    def m(path):
        return _amount(F.col(path))

    def as_text(name):
        # a reader without a schema may have parsed the charges already; turn them back into JSON
        if name not in days.columns:
            return F.lit(None).cast("string")
        is_text = days.schema[name].dataType.typeName() == "string"
        return F.col(name) if is_text else F.to_json(F.col(name))

    fees = _charges(as_text("fees"))
    ads = _charges(as_text("ads"))
    d = days.where(F.coalesce(_c("childAsin"), F.lit("")) != "").select(
        monday_of(date_from("date")).alias("week_start"), date_from("date").alias("day"),
        _c("childAsin").alias("asin"), "parentAsin", "msku", "fnsku", "marketplaceId",
        F.coalesce(F.col("sales.orderedProductSales.currencyCode"), F.col("netProceeds.total.currencyCode"))
        .alias("currency"),
        m("sales.orderedProductSales").alias("ops"), m("sales.netProductSales").alias("nps"),
        F.coalesce(F.col("sales.netUnitsSold").cast("bigint"), F.lit(0)).alias("net_units"),
        F.coalesce(F.col("sales.unitsOrdered").cast("bigint"), F.lit(0)).alias("units_ordered"),
        F.coalesce(F.col("sales.unitsRefunded").cast("bigint"), F.lit(0)).alias("units_refunded"),
        _charge_total(fees).alias("fees"), _charge_total(ads).alias("ads"),
        m("netProceeds.total").alias("np_total"), m("cost.costOfGoodsSold").alias("cogs"),
        F.flatten(F.transform(fees, lambda x: F.coalesce(
            F.transform(x["charge"]["components"], lambda k: k["name"]), F.array()))).alias("fee_names"),
    )

    def latest(c):
        return F.max_by(F.col(c), F.when(F.coalesce(F.col(c), F.lit("")) != "", F.col("day")))

    w = d.groupBy("week_start", "asin").agg(
        latest("parentAsin").alias("parent_asin"), latest("msku").alias("msku"), latest("fnsku").alias("fnsku"),
        latest("marketplaceId").alias("marketplace_id"), latest("currency").alias("currency"),
        *[F.sum(c).alias(c) for c in ["ops", "nps", "fees", "ads", "np_total", "cogs"]],
        *[F.sum(c).alias(c) for c in ["net_units", "units_ordered", "units_refunded"]],
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.filter("fee_names", lambda x: x != "")))))
        .alias("fee_names"),
    )

    def r2(c):
        return round_double(c, 2)

    return w.select(
        "week_start", "asin", "parent_asin", "msku", "fnsku", "marketplace_id",
        F.col("week_start").alias("range_start"), F.date_add("week_start", 6).alias("range_end"),
        r2(F.col("ops")).alias("ordered_product_sales"), r2(F.col("nps")).alias("net_product_sales"),
        F.col("net_units").alias("net_units_sold"), "units_ordered", "units_refunded",
        r2(safe_ratio("ops", "units_ordered")).alias("avg_selling_price"),
        r2(F.col("fees")).alias("total_fees"), F.to_json("fee_names").alias("fee_components"),
        r2(F.col("ads")).alias("ads_charge"), r2(F.col("np_total")).alias("net_proceeds_total"),
        r2(safe_ratio("np_total", "units_ordered")).alias("net_proceeds_per_unit"),
        r2(F.col("cogs")).alias("cogs"), "currency",
    )


# ---------------------------------------------------------------------------
# Traffic


def traffic_by_asin(reports: DataFrame, period_start, grain: str = "week") -> DataFrame:
    """Per-ASIN sessions, page views and sales for a week or month.

    ``period_start`` is a column of ``reports``, or the requested period's
    first day; it is named ``week_start`` or ``month`` by ``grain``.
    """
    if isinstance(period_start, Column):
        start = period_start
    elif isinstance(period_start, str) and period_start in reports.columns:
        start = F.col(period_start)
    else:
        start = F.lit(str(period_start))
    rows = reports.select(start.cast("date").alias("_start"), F.inline_outer(_c("salesAndTrafficByAsin")))
    return rows.where(F.col("childAsin").isNotNull()).select(
        F.col("_start").alias("week_start" if grain == "week" else "month"),
        F.col("childAsin").alias("asin"), F.col("parentAsin").alias("parent_asin"),
        F.coalesce(F.col("trafficByAsin.sessions").cast("bigint"), F.lit(0)).alias("sessions"),
        F.coalesce(F.col("trafficByAsin.pageViews").cast("bigint"), F.lit(0)).alias("page_views"),
        F.coalesce(F.col("salesByAsin.unitsOrdered").cast("bigint"), F.lit(0)).alias("units_ordered"),
        F.coalesce(F.col("trafficByAsin.buyBoxPercentage").cast("double"), F.lit(0.0)).alias("buy_box_pct"),
        _amount(F.col("salesByAsin.orderedProductSales")).alias("ordered_sales"),
    )


def traffic_by_date(reports: DataFrame) -> DataFrame:
    """Account-level days."""
    rows = reports.select(F.inline_outer(_c("salesAndTrafficByDate")))
    return rows.where(F.col("date").isNotNull()).select(
        date_from("date").alias("date"),
        F.coalesce(F.col("trafficByDate.sessions").cast("bigint"), F.lit(0)).alias("sessions"),
        F.coalesce(F.col("trafficByDate.pageViews").cast("bigint"), F.lit(0)).alias("page_views"),
        F.coalesce(F.col("salesByDate.unitsOrdered").cast("bigint"), F.lit(0)).alias("units_ordered"),
        # the vendor's order total counts order items; the column keeps its reporting name
        F.coalesce(F.col("salesByDate.totalOrderItems").cast("bigint"), F.lit(0)).alias("total_orders"),
        _amount(F.col("salesByDate.orderedProductSales")).alias("ordered_sales"),
    )


def traffic_month(reports: DataFrame, month_col: str = "month") -> DataFrame:
    """Days summed into one account row per report month; an empty report gives zeros."""
    rows = reports.select(F.col(month_col).cast("date").alias("month"),
                          F.explode_outer(_c("salesAndTrafficByDate")).alias("d"))
    measures = {
        "sessions": "d.trafficByDate.sessions", "page_views": "d.trafficByDate.pageViews",
        "units_ordered": "d.salesByDate.unitsOrdered", "total_orders": "d.salesByDate.totalOrderItems",
    }
    return rows.groupBy("month").agg(
        *[F.coalesce(F.sum(F.col(p).cast("bigint")), F.lit(0)).alias(n) for n, p in measures.items()],
        F.coalesce(F.sum(_amount(F.col("d.salesByDate.orderedProductSales"))), F.lit(0.0)).alias("ordered_sales"),
    )


# ---------------------------------------------------------------------------
# Search funnels and market reports


def query_performance(records: DataFrame, week_start) -> DataFrame:
    """Search query × item funnel beside market totals for a week.

    Shares are already percentages; NULL counts, shares and prices are 0.
    Rows need an item and a query.
    """
    def i(p):
        return F.coalesce(F.col(p).cast("bigint"), F.lit(0).cast("bigint"))

    def d(p):
        return F.coalesce(F.col(p).cast("double"), F.lit(0.0))

    def money(block, name):
        return _block_amount(records, block, name)

    asin = F.coalesce(F.nullif(_c("asin"), F.lit("")), F.nullif(F.col("impressionData.asin"), F.lit("")))
    query = F.nullif(F.col("searchQueryData.searchQuery"), F.lit(""))
    return records.select(
        F.lit(week_start).cast("date").alias("week_start"), asin.alias("asin"), query.alias("search_query"),
        i("searchQueryData.searchQueryScore").alias("query_score"),
        i("searchQueryData.searchQueryVolume").alias("query_volume"),
        i("impressionData.totalQueryImpressionCount").alias("impressions_total"),
        i("impressionData.asinImpressionCount").alias("impressions_asin"),
        d("impressionData.asinImpressionShare").alias("impression_share"),
        i("clickData.totalClickCount").alias("clicks_total"), i("clickData.asinClickCount").alias("clicks_asin"),
        d("clickData.asinClickShare").alias("click_share"),
        money("clickData", "totalMedianClickPrice").alias("median_click_price_total"),
        money("clickData", "asinMedianClickPrice").alias("median_click_price_asin"),
        i("cartAddData.totalCartAddCount").alias("cart_adds_total"),
        i("cartAddData.asinCartAddCount").alias("cart_adds_asin"),
        d("cartAddData.asinCartAddShare").alias("cart_add_share") if "asinCartAddShare" in _in_block(
            records, "cartAddData", "asinCartAddShare") else F.lit(0.0).alias("cart_add_share"),
        i("purchaseData.totalPurchaseCount").alias("purchases_total"),
        i("purchaseData.asinPurchaseCount").alias("purchases_asin"),
        d("purchaseData.asinPurchaseShare").alias("purchase_share"),
    ).where(F.col("asin").isNotNull() & F.col("search_query").isNotNull())


def _alias(present, *names: str) -> Column:
    """First non-empty field among the camel-case and snake-case spellings present."""
    names = [n for n in names if n in present]
    if not names:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.nullif(F.trim(_c(n).cast("string")), F.lit("")) for n in names])


def _in_block(df: DataFrame, block: str, *names: str) -> list[str]:
    """The names among ``names`` that the ``block`` struct of ``df`` carries."""
    if block not in df.columns or not isinstance(df.schema[block].dataType, T.StructType):
        return []
    have = set(df.schema[block].dataType.fieldNames())
    return [n for n in names if n in have]


def _block_value(df: DataFrame, block: str, *names: str) -> Column:
    """First non-empty field of a nested block among its spellings, as text."""
    names = _in_block(df, block, *names)
    if not names:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.nullif(F.trim(F.col(block).getField(n).cast("string")), F.lit("")) for n in names])


def _block_amount(df: DataFrame, block: str, *names: str) -> Column:
    """A money field of a nested block (an ``{amount, currencyCode}`` object or a number); missing is 0."""
    parts = []
    for n in _in_block(df, block, *names):
        f = F.col(block).getField(n)
        is_obj = isinstance(df.schema[block].dataType[n].dataType, T.StructType)
        parts.append((f.getField("amount") if is_obj else f).cast("string").try_cast("double"))
    return F.coalesce(*parts, F.lit(0.0)) if parts else F.lit(0.0)


def _percent(text: Column) -> Column:
    """A fraction as a percent with 4 places; missing stays NULL."""
    return fraction_to_percent(text.try_cast("double"))


def search_catalog(rows: DataFrame, week_start) -> DataFrame:
    """Per-item search funnel for a week from the impression, click, cart-add
    and purchase blocks; rates go from fractions to percent, counts and money
    missing are 0. Rows need an item id (``asin``, else ``childAsin``)."""
    present = set(rows.columns)

    def count(block, *names):
        return F.coalesce(_block_value(rows, block, *names).try_cast("bigint"), F.lit(0).cast("bigint"))

    return rows.select(
        F.lit(week_start).cast("date").alias("week_start"), _alias(present, "asin", "childAsin").alias("asin"),
        count("impressionData", "impressionCount", "count").alias("impressions"),
        _block_amount(rows, "impressionData", "impressionMedianPrice", "medianPrice").alias("impression_median_price"),
        count("clickData", "clickCount", "count").alias("clicks"),
        _percent(_block_value(rows, "clickData", "clickRate", "rate")).alias("click_rate_pct"),
        _block_amount(rows, "clickData", "clickedMedianPrice", "clickMedianPrice", "medianPrice")
        .alias("click_median_price"),
        count("cartAddData", "cartAddCount", "count").alias("cart_adds"),
        count("purchaseData", "purchaseCount", "count").alias("purchases"),
        _block_amount(rows, "purchaseData", "searchTrafficSales", "sales").alias("search_sales"),
        _percent(_block_value(rows, "purchaseData", "conversionRate", "rate")).alias("conversion_rate_pct"),
        _block_amount(rows, "purchaseData", "purchaseMedianPrice", "medianPrice").alias("purchase_median_price"),
    ).where(F.col("asin").isNotNull())


def _watch_pattern(watchlist: Sequence[str]) -> str | None:
    """One whole-word pattern for the lower-cased watch list, longest phrase first."""
    terms = sorted({t.strip().lower() for t in watchlist if t and t.strip()}, key=len, reverse=True)
    if not terms:
        return None
    # (?U) makes word boundaries Unicode-aware, so accented brand names match as whole words
    return r"(?U)\b(?:" + "|".join(r"\Q" + t + r"\E" for t in terms) + r")\b"


def market_search_terms(
    rows: DataFrame, own_items: DataFrame, watchlist: Sequence[str], week=None, rank_max: int = DEFAULT_RANK_MAX,
) -> DataFrame:
    """Filter the market-wide search-term report to the terms worth keeping.

    Reason priority: ``ours`` (any row of that department and term clicked one
    of our items, so all its rows stay), ``brand`` (the term mentions a watched
    brand as a whole word), ``rank`` (search-frequency rank at or under
    ``rank_max``). Other rows and empty terms are dropped.

    ``week`` names the report's week; without it, ``rows`` hold several weeks
    and name their own in ``week_start``.

    ``own_items`` (column ``asin``) is the shop's catalog. It meets the market
    report through an ordinary join, so adaptive execution broadcasts it only
    when it proves small; the terms it marks are reduced to distinct keys
    before they are joined back.
    """
    present = set(rows.columns)

    def _a(*names):
        return _alias(present, *names)

    shaped = rows.select(
        (F.col("week_start") if week is None else F.lit(week)).cast("date").alias("week_start"),
        F.coalesce(_a("departmentName", "department"), F.lit("")).alias("department"),
        F.coalesce(_a("searchTerm", "search_term"), F.lit("")).alias("search_term"),
        _a("searchFrequencyRank", "search_frequency_rank").try_cast("bigint").alias("search_frequency_rank"),
        _a("clickedAsin", "clicked_asin").alias("clicked_asin"),
        _a("clickedItemName", "clicked_item_name").alias("clicked_item_name"),
        _a("clickShareRank", "click_share_rank").try_cast("bigint").alias("click_share_rank"),
        _percent(_a("clickShare", "click_share")).alias("click_share_pct"),
        _percent(_a("conversionShare", "conversion_share")).alias("conversion_share_pct"),
    ).where(F.col("search_term") != "")
    key = ["week_start", "department", "search_term"]
    own = own_items.select(F.col("asin").alias("clicked_asin")).distinct()
    ours = shaped.join(own, "clicked_asin", "left_semi").select(*key).distinct().withColumn("_ours", F.lit(True))
    flagged = shaped.join(ours, key, "left")
    pattern = _watch_pattern(watchlist)
    brand = F.lower(F.col("search_term")).rlike(pattern) if pattern else F.lit(False)
    reason = (
        F.when(F.col("_ours"), F.lit("ours"))
        .when(brand, F.lit("brand"))
        .when(F.col("search_frequency_rank") <= rank_max, F.lit("rank"))
    )
    return flagged.select(*shaped.columns, reason.alias("match_reason")).where(F.col("match_reason").isNotNull())


def market_search_term_filter_job(
    spark: SparkSession, landing: str, watchlist: Sequence[str] = WATCHED_BRANDS, rank_max: int = DEFAULT_RANK_MAX,
) -> DataFrame:
    """Market-wide search terms worth keeping, of each week's latest pull.

    A week that is pulled again replaces the earlier pull as a whole, since the
    new one may list other terms. The shop's items are those it ever had in stock.
    """
    rows = read_landed(spark, landing, "market_search_terms")
    pulls = rows.groupBy("week_start").agg(F.max("pulled_at").alias("pulled_at"))
    latest = rows.join(pulls, ["week_start", "pulled_at"], "left_semi")
    latest = latest_per_key(latest, ["week_start", "department", "search_term", "click_share_rank"], ["record_id"])
    return market_search_terms(latest, read_landed(spark, landing, "inventory_snapshots"), watchlist, rank_max=rank_max)


def market_basket(rows: DataFrame, own_items: DataFrame, week) -> DataFrame:
    """Co-purchase pairs with rank and percent; ``is_ours`` flags pairs whose partner is one of our items."""
    present = set(rows.columns)

    def _a(*names):
        return _alias(present, *names)

    shaped = rows.select(
        F.lit(week).cast("date").alias("week_start"), _a("asin").alias("asin"),
        _a("purchasedWithAsin", "purchased_with_asin").alias("purchased_with_asin"),
        F.coalesce(_a("purchasedWithRank", "purchased_with_rank", "rank").try_cast("bigint"), F.lit(0).cast("bigint"))
        .alias("purchased_with_rank"),
        _percent(_a("combination", "combinationPct", "combinationPercentage", "purchasedWithCombinationPercentage"))
        .alias("combination_pct"),
    ).where(F.col("asin").isNotNull() & F.col("purchased_with_asin").isNotNull())
    own = own_items.select(F.col("asin").alias("purchased_with_asin"), F.lit(True).alias("_own")).distinct()
    return shaped.join(own, "purchased_with_asin", "left").select(
        "week_start", "asin", "purchased_with_asin", "purchased_with_rank", "combination_pct",
        F.coalesce("_own", F.lit(False)).alias("is_ours"),
    )


def repeat_purchase(rows: DataFrame, month) -> DataFrame:
    """Monthly orders, customers, repeat-customer share and repeat revenue per item.

    Shares arrive as fractions and are stored as percent; missing counts and
    revenue are 0.
    """
    present = set(rows.columns)

    def a(*names):
        return _alias(present, *names)

    if "repeatPurchaseRevenue" in present and isinstance(rows.schema["repeatPurchaseRevenue"].dataType, T.StructType):
        revenue = F.col("repeatPurchaseRevenue.amount").cast("string").try_cast("double")
    else:
        revenue = a("repeatPurchaseRevenue", "repeat_purchase_revenue").try_cast("double")
    start = F.lit(str(month)).cast("date")
    return rows.select(
        start.alias("period_start"), F.last_day(start).alias("period_end"), F.lit("MONTH").alias("period_type"),
        a("asin").alias("asin"),
        F.coalesce(a("orders", "orderCount").try_cast("bigint"), F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce(a("uniqueCustomers", "unique_customers").try_cast("bigint"), F.lit(0).cast("bigint"))
        .alias("unique_customers"),
        _percent(a("repeatCustomersPctTotal", "repeatCustomerPercentage")).alias("repeat_customers_pct"),
        F.coalesce(revenue, F.lit(0.0)).alias("repeat_revenue"),
        _percent(a("repeatPurchaseRevenuePctTotal", "repeatPurchaseRevenuePercentage")).alias("repeat_revenue_pct"),
    ).where(F.col("asin").isNotNull())


#: Header spellings of the customer-voice export, by field (normalised headers).
VOICE_ALIASES = {
    "sku": ["sku", "seller_sku", "msku"],
    "asin": ["asin", "child_asin"],
    "product_name": ["product_name", "item_name", "title", "product_title"],
    "cx_health": ["cx_health", "customer_experience_health", "cx_health_status"],
    "ncx_rate": ["ncx_rate", "negative_customer_experience_rate", "ncx_rate_percentage"],
    "ncx_orders": ["ncx_orders", "ncx", "negative_customer_experiences", "ncx_order_count"],
    "total_orders": ["total_orders", "orders", "order_count"],
    "top_ncx_reason": ["top_ncx_reason", "top_reason", "top_negative_reason", "ncx_top_reason"],
}


def customer_voice(rows: DataFrame, day=None) -> DataFrame:
    """Complaint health per SKU from customer-voice exports.

    ``rows`` come from :func:`storelens.sources.files.read_drifting_csv`
    without a mapping. ASIN stands in for a missing SKU; rows with neither are
    dropped. The snapshot day is ``day``, else the file's UTC modification day.
    """
    def f(field):
        return pick_field(F.col("fields"), VOICE_ALIASES[field])

    snap = F.lit(day).cast("date") if day is not None else F.to_date(F.col("modified_at"))
    out = rows.select(
        snap.alias("snapshot_date"), F.coalesce(f("sku"), f("asin")).alias("sku"), f("asin").alias("asin"),
        f("product_name").alias("product_name"), f("cx_health").alias("cx_health"),
        clean_number(f("ncx_rate"), "export").alias("ncx_rate"),
        clean_number(f("ncx_orders"), "export", integer=True).alias("ncx_orders"),
        clean_number(f("total_orders"), "export", integer=True).alias("total_orders"),
        f("top_ncx_reason").alias("top_ncx_reason"), F.col("source_file"),
    )
    return out.where(F.col("sku").isNotNull())


def target_items(explicit: DataFrame | None, shipments_df: DataFrame, cap: int = DEFAULT_TARGET_CAP) -> DataFrame:
    """Items to request reports for: the caller's priority list, else distinct
    non-empty shipped SKUs, capped at ``cap`` (0 takes all).

    The cap is the feature (the vendor limits requests per run); the order is
    deterministic (priority, then SKU).
    """
    if explicit is not None:
        items = explicit.select(F.col("item"), F.col("priority").cast("int"))
    else:
        items = shipments_df.select(F.trim("sku").alias("item")).where(F.col("item") != "").distinct() \
            .select("item", F.lit(0).alias("priority"))
    items = items.orderBy("priority", "item")
    return items.limit(cap) if cap else items


#: Schema of a daily economics line, for :func:`storelens.sources.files.read_jsonl`.
ECONOMICS_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("childAsin", T.StringType()),
    T.StructField("parentAsin", T.StringType()), T.StructField("msku", T.StringType()),
    T.StructField("fnsku", T.StringType()), T.StructField("marketplaceId", T.StringType()),
    T.StructField("sales", T.StructType([
        T.StructField("orderedProductSales", T.StructType([T.StructField("amount", T.StringType()),
                                                           T.StructField("currencyCode", T.StringType())])),
        T.StructField("netProductSales", T.StructType([T.StructField("amount", T.StringType()),
                                                       T.StructField("currencyCode", T.StringType())])),
        T.StructField("netUnitsSold", T.LongType()), T.StructField("unitsOrdered", T.LongType()),
        T.StructField("unitsRefunded", T.LongType()),
    ])),
    T.StructField("netProceeds", T.StructType([
        T.StructField("total", T.StructType([T.StructField("amount", T.StringType()),
                                             T.StructField("currencyCode", T.StringType())])),
    ])),
    T.StructField("cost", T.StructType([
        T.StructField("costOfGoodsSold", T.StructType([T.StructField("amount", T.StringType()),
                                                       T.StructField("currencyCode", T.StringType())])),
    ])),
    T.StructField("fees", T.StringType()), T.StructField("ads", T.StringType()),
])


def load_week(stored: DataFrame | None, batch: DataFrame, week, week_col: str = "week", synced_at=None) -> DataFrame:
    """Replace one requested week of a weekly market report with a new pull.

    The whole requested week is cleared first, so a term or pair that left the
    report disappears and an empty pull empties the week. The scope is one row.
    """
    scope = batch.sparkSession.createDataFrame([(str(week),)], f"{week_col} string") \
        .select(F.col(week_col).cast("date").alias(week_col))
    return replace_scope(stored, batch, scope, synced_at)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used to check the jobs.

MARKET_SEARCH_TERM_FILTER_SQL = r"""
WITH latest AS (
  SELECT * REPLACE (coalesce(department, '') AS department) FROM market_search_terms
  WHERE search_term <> ''
  QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY week_start)
    AND row_number() OVER (PARTITION BY week_start, department, search_term, click_share_rank, pulled_at ORDER BY record_id DESC) = 1
), flagged AS (
  SELECT *, bool_or(clicked_asin IN (SELECT asin FROM inventory_snapshots WHERE asin IS NOT NULL))
      OVER (PARTITION BY week_start, department, search_term) AS ours
  FROM latest
)
SELECT week_start, department, search_term, search_frequency_rank, clicked_asin, clicked_item_name, click_share_rank,
  click_share * 100 AS click_share_pct, conversion_share * 100 AS conversion_share_pct,
  CASE WHEN ours THEN 'ours' WHEN regexp_matches(lower(search_term), '\b(velmora|widgetco)\b') THEN 'brand'
       WHEN search_frequency_rank <= 2500 THEN 'rank' END AS match_reason
FROM flagged WHERE match_reason IS NOT NULL
"""
