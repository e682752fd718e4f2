"""Outsourced warehouse catalog, daily stock, inbound shipments and returns.

Headers and their child lines are folded in one pass with array functions
(``aggregate``, ``inline``), so a header and its lines come from the same
record without a shuffle. Child tables are replaced per parent on every
re-pull (:func:`storelens.operators.maintenance.replace_children`), so a line
the warehouse withdrew disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.cleaning import ensure_columns, to_inches, to_ounces
from storelens.operators.maintenance import add_snapshot, replace_children, upsert


#: Payload schemas to read the warehouse's records with (fields it omits read as NULL).
RETURN_SCHEMA = (
    "id string, status string, rma string, externalReturnId string, fulfillmentOrderId string, "
    "shippingLabel struct<carrier:string,trackingCode:string,trackingStatus:string>, "
    "sourceAddress struct<state:string,country:string>, shippedAt string, receivedAt string, inspectedAt string, "
    "returnItems array<struct<identifier:string,expectedQuantity:bigint,"
    "inspectedItems:array<struct<receivedCondition:string,finalCondition:string,disposition:string>>>>"
)
INBOUND_SCHEMA = (
    "id string, receivingId string, status string, shippingPlanId string, shippingPlanName string, "
    "arrivedAt string, completedAt string, packages array<string>, "
    "items array<struct<shipmentItemId:string,merchantSku:string,logisticsSku:string,packOfDsku:string,"
    "lineItemId:string,counts:struct<expected:bigint,sellable:bigint,damaged:bigint>>>"
)


def _id(c: str):
    return F.nullif(F.col(c).cast("string"), F.lit(""))


def catalog(rows: DataFrame) -> DataFrame:
    """Logistics SKU ↔ merchant SKU with size in ounces and inches; ``dims_locked`` may be NULL."""
    rows = ensure_columns(rows, {
        "merchantSku": "string", "name": "string", "barcodes": "array<string>", "createdAt": "string",
        "updatedAt": "string", "dimsLocked": "boolean",
        "dimensions": "struct<weight:double,weightUnit:string,length:double,width:double,height:double,lengthUnit:string>",
    })
    d = "dimensions"
    return rows.select(
        F.coalesce(F.col("logisticsSku"), F.lit("")).alias("logistics_sku"), F.col("merchantSku").alias("merchant_sku"),
        "name", F.array_join(F.coalesce("barcodes", F.array()), ",").alias("barcodes"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"),
        to_ounces(F.col(f"{d}.weight"), F.col(f"{d}.weightUnit")).alias("weight_oz"),
        *[to_inches(F.col(f"{d}.{x}"), F.col(f"{d}.lengthUnit")).alias(f"{x}_in") for x in ["length", "width", "height"]],
        F.col("dimsLocked").cast("boolean").alias("dims_locked"),
    )


def inventory(levels: DataFrame, known: DataFrame | None, extra: DataFrame | None, day) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Daily stock per logistics SKU with the merchant SKU, and the catalog gaps.

    SKUs in ``levels`` missing from the stored catalog ``known`` are the gaps;
    ``extra`` (single-product lookups, shaped like the catalog) fills them. The
    merchant SKU stays NULL when neither knows it. A missing or zero pack
    size reads as 1. Returns ``(stock, gaps, catalog)``.
    """
    lv = levels.select(
        F.coalesce(F.col("logisticsSku"), F.lit("")).alias("logistics_sku"),
        F.coalesce(F.col("available").cast("bigint"), F.lit(0)).alias("available"),
        F.coalesce(F.col("onHand").cast("bigint"), F.lit(0)).alias("on_hand"),
        F.coalesce(F.col("unavailable").cast("bigint"), F.lit(0)).alias("unavailable"),
        F.coalesce(F.nullif(F.col("unitsPerPack").cast("bigint"), F.lit(0)), F.lit(1)).alias("units_per_pack"),
    )
    cat = known
    gaps = lv.where(F.col("logistics_sku") != "").select("logistics_sku").distinct()
    if cat is not None:
        gaps = gaps.join(cat.select("logistics_sku"), "logistics_sku", "left_anti")
    if extra is not None:
        fills = extra.join(gaps, "logistics_sku", "left_semi")
        cat = upsert(cat, fills, ["logistics_sku"]) if cat is not None else fills
    stock = lv
    if cat is not None:
        skus = cat.select("logistics_sku", "merchant_sku").dropDuplicates(["logistics_sku"])
        stock = lv.join(skus, "logistics_sku", "left")
    else:
        stock = lv.withColumn("merchant_sku", F.lit(None).cast("string"))
    stock = add_snapshot(None, stock.select("logistics_sku", "merchant_sku", "available", "on_hand", "unavailable",
                                            "units_per_pack"), ["logistics_sku"], day)
    return stock, gaps, cat


def returns(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return headers and zero-based lines with the inspection count and the
    first inspection's conditions and disposition.

    Contact details of the sender are not kept; the state and country are.
    """
    rows = ensure_columns(rows, {
        "rma": "string", "externalReturnId": "string", "fulfillmentOrderId": "string",
        "shippingLabel": "struct<carrier:string,trackingCode:string,trackingStatus:string>",
        "sourceAddress": "struct<state:string,country:string>",
        "shippedAt": "string", "receivedAt": "string", "inspectedAt": "string",
        "returnItems": "array<struct<identifier:string,expectedQuantity:bigint,inspectedItems:"
                       "array<struct<receivedCondition:string,finalCondition:string,disposition:string>>>>",
    })
    header = rows.select(
        F.col("id").cast("string").alias("id"), "status", "rma",
        F.col("externalReturnId").alias("external_return_id"), F.col("fulfillmentOrderId").alias("fulfillment_order_id"),
        F.nullif(F.col("shippingLabel.carrier"), F.lit("")).alias("carrier"),
        F.col("shippingLabel.trackingCode").alias("tracking_code"),
        F.col("shippingLabel.trackingStatus").alias("tracking_status"),
        F.col("sourceAddress.state").alias("source_state"), F.col("sourceAddress.country").alias("source_country"),
        F.col("shippedAt").alias("shipped_at"), F.col("receivedAt").alias("received_at"),
        F.col("inspectedAt").alias("inspected_at"), F.coalesce(F.size("returnItems"), F.lit(0)).alias("n_lines"),
    )
    lines = rows.select(F.col("id").cast("string").alias("return_id"),
                        F.posexplode("returnItems").alias("line_no", "it")).select(
        "return_id", "line_no", F.col("it.identifier").alias("identifier"),
        F.col("it.expectedQuantity").cast("bigint").alias("expected_quantity"),
        F.coalesce(F.size("it.inspectedItems"), F.lit(0)).alias("n_inspected"),
        F.nullif(F.get(F.col("it.inspectedItems"), 0)["receivedCondition"], F.lit("")).alias("received_condition"),
        F.nullif(F.get(F.col("it.inspectedItems"), 0)["finalCondition"], F.lit("")).alias("final_condition"),
        F.nullif(F.get(F.col("it.inspectedItems"), 0)["disposition"], F.lit("")).alias("disposition"),
    )
    return header, lines


def inbound_shipments(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inbound shipment lines, and headers summing expected, sellable and damaged units."""
    rows = ensure_columns(rows, {
        "receivingId": "string", "status": "string", "shippingPlanId": "string", "shippingPlanName": "string",
        "arrivedAt": "string", "completedAt": "string", "packages": "array<string>",
        "items": "array<struct<shipmentItemId:string,merchantSku:string,logisticsSku:string,packOfDsku:string,"
                 "lineItemId:string,counts:struct<expected:bigint,sellable:bigint,damaged:bigint>>>",
    })

    def total(field):
        return F.aggregate(F.coalesce("items", F.array()), F.lit(0).cast("bigint"),
                           lambda acc, it: acc + F.coalesce(it["counts"][field].cast("bigint"), F.lit(0).cast("bigint")))

    header = rows.select(
        F.col("id").cast("string").alias("id"), F.col("receivingId").alias("receiving_id"), "status",
        _id("shippingPlanId").alias("shipping_plan_id"), F.col("shippingPlanName").alias("shipping_plan_name"),
        F.col("arrivedAt").alias("arrived_at"), F.col("completedAt").alias("completed_at"),
        F.coalesce(F.size("items"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("packages"), F.lit(0)).alias("n_packages"),
        total("expected").alias("expected_units"), total("sellable").alias("sellable_units"),
        total("damaged").alias("damaged_units"),
    )
    lines = rows.select(F.col("id").cast("string").alias("inbound_id"), F.inline("items")).select(
        "inbound_id", F.coalesce(F.col("shipmentItemId").cast("string"), F.lit("")).alias("shipment_item_id"),
        F.col("merchantSku").alias("merchant_sku"), F.col("logisticsSku").alias("logistics_sku"),
        F.col("packOfDsku").alias("pack_of_dsku"), _id("lineItemId").alias("line_item_id"),
        *[F.coalesce(F.col(f"counts.{f}").cast("bigint"), F.lit(0)).alias(f) for f in ["expected", "sellable", "damaged"]],
    )
    return header, lines


def load_inbound_lines(stored: DataFrame | None, header: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace every re-pulled shipment's lines, including shipments that now have none."""
    return replace_children(stored, header.select(F.col("id").alias("inbound_id")), lines, "inbound_id")
