"""Registry of the stored tables: schema, key, partition column and column defaults.

Stored tables evolve by adding columns only. :func:`conform_table` brings
rows written under an older or partial schema to the current one, so old
partitions and new batches union by name without surprises.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from storelens.operators.maintenance import conform


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


_MONEY = "decimal(20,6)"

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "ad_metrics",
            f"platform string, account_id string, campaign_id string, campaign_name string, date date, "
            f"campaign_type string, currency string, impressions bigint, clicks bigint, spend {_MONEY}, "
            f"conversions {_MONEY}, revenue {_MONEY}, all_conversions {_MONEY}, add_to_carts {_MONEY}, "
            f"checkouts {_MONEY}, search_impression_share double, search_budget_lost_impression_share double, "
            f"search_rank_lost_impression_share double, synced_at timestamp",
            ("platform", "account_id", "campaign_id", "date"),
            ("date",),
            {"impressions": 0, "clicks": 0},
        ),
        TableSpec(
            "orders",
            f"platform string, order_id string, sku string, order_date date, status string, product_name string, "
            f"quantity bigint, total {_MONEY}, original_total {_MONEY}, currency string, is_sample boolean, "
            f"creator string, synced_at timestamp",
            ("platform", "order_id", "sku"),
            ("order_date",),
            {"sku": "", "quantity": 0, "is_sample": False},
        ),
        TableSpec(
            "shopify_order_discounts",
            f"order_id string, sku string, order_date date, kind string, code string, allocation_method string, "
            f"target_selection string, amount {_MONEY}, synced_at timestamp",
            ("order_id", "sku", "kind", "code"),
            ("order_date",),
        ),
        TableSpec(
            "shopify_order_customers",
            "order_id string, customer_id string, order_date date, synced_at timestamp",
            ("order_id",),
            ("order_date",),
        ),
        TableSpec(
            "sync_log",
            "id bigint, platform string, started_at timestamp, finished_at timestamp, status string, "
            "rows_written bigint, message string",
            ("id",),
        ),
        TableSpec(
            "shopify_customers",
            f"customer_id string, state string, created_at timestamp, updated_at timestamp, tags array<string>, "
            f"email_consent string, email_consent_at timestamp, sms_consent string, sms_consent_at timestamp, "
            f"number_of_orders bigint, amount_spent {_MONEY}, currency string, synced_at timestamp",
            ("customer_id",),
        ),
        TableSpec(
            "google_search_terms",
            f"account_id string, date date, campaign_id string, campaign_name string, ad_group_id string, "
            f"ad_group_name string, search_term string, status string, impressions bigint, clicks bigint, "
            f"spend {_MONEY}, conversions {_MONEY}, revenue {_MONEY}, synced_at timestamp",
            ("account_id", "date", "campaign_id", "ad_group_id", "search_term"),
            ("date",),
        ),
        TableSpec(
            "flexport_order_costs",
            f"order_id bigint, external_order_id string, cost {_MONEY}, currency string, internal_status string, "
            f"fulfillment_status string, created_at timestamp, shipped_at timestamp, delivered_at timestamp, "
            f"units bigint, n_shipments int, n_packages int, total_weight_oz double, carriers array<string>, "
            f"shipping_methods array<string>, is_international boolean, synced_at timestamp",
            ("order_id",),
        ),
        TableSpec(
            "amazon_inventory",
            "snapshot_date date, sku string, asin string, fn_sku string, condition string, fulfillable bigint, "
            "inbound_working bigint, inbound_shipped bigint, inbound_receiving bigint, reserved_orders bigint, "
            "reserved_transfer bigint, reserved_processing bigint, unfulfillable bigint, researching bigint, "
            "total bigint, synced_at timestamp",
            ("snapshot_date", "sku"),
            ("snapshot_date",),
        ),
        TableSpec(
            "tiktok_settlements",
            f"id string, statement_time timestamp, payment_time timestamp, payment_status string, currency string, "
            f"revenue_amount {_MONEY}, net_sales_amount {_MONEY}, fee_amount {_MONEY}, "
            f"shipping_cost_amount {_MONEY}, adjustment_amount {_MONEY}, settlement_amount {_MONEY}, "
            f"synced_at timestamp",
            ("id",),
        ),
    ]
}


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Bring rows of a stored table to its current schema, with the table's defaults."""
    spec = TABLES[table]
    return conform(df, spec.schema, spec.defaults)
