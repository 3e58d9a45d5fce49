"""Declared schemas of the stored tables and request logs.

Every table is read with one of these schemas, never inferred, so a file whose
types drift fails loudly instead of silently changing query results.  Times are
``timestamp_ntz`` holding UTC and money is ``decimal(15,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "tenants": (
        "tenant_code string, id bigint, company_name string, contact_person string, "
        "email string, phone string, city string, state string, plan string, "
        "max_users int, max_products int, active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "products": (
        "tenant_code string, id bigint, sku string, name string, description string, "
        "category string, brand string, cost_price decimal(15,2), "
        "selling_price decimal(15,2), current_stock int, min_stock_threshold int, "
        "max_stock_threshold int, unit_of_measure string, active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "buyers": (
        "tenant_code string, id bigint, client_code string, business_name string, "
        "contact_person string, email string, phone string, whatsapp string, "
        "address string, city string, state string, client_type string, tax_id string, "
        "credit_limit decimal(15,2), payment_terms int, active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "invoices": (
        "tenant_code string, id bigint, sale_number string, client_id bigint, "
        "sale_date timestamp_ntz, due_date date, subtotal decimal(15,2), "
        "tax_amount decimal(15,2), discount_amount decimal(15,2), "
        "total_amount decimal(15,2), payment_status string, payment_method string, "
        "notes string, cancelled boolean, cancelled_reason string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "invoice_lines": (
        "tenant_code string, id bigint, sale_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(15,2), discount_amount decimal(15,2), "
        "line_total decimal(15,2), created_at timestamp_ntz"
    ),
    "inventory_movements": (
        "tenant_code string, id bigint, product_id bigint, movement_type string, "
        "quantity int, previous_stock int, new_stock int, cost_per_unit decimal(15,2), "
        "reference_type string, reference_id bigint, notes string, "
        "created_at timestamp_ntz"
    ),
    "insights": (
        "tenant_code string, id bigint, insight_id string, triggered_by string, "
        "type string, category string, priority string, title string, "
        "description string, recommendation string, business_impact string, "
        "confidence decimal(3,2), channels array<string>, status string, data string, "
        "expires_at timestamp_ntz, is_active boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "order_requests": (
        "tenant_code string, seq bigint, received_at timestamp_ntz, sale_number string, "
        "client_id bigint, sale_date timestamp_ntz, due_date date, "
        "payment_status string, payment_method string, notes string, "
        "tax_amount decimal(15,2), discount_amount decimal(15,2), "
        "details array<struct<product_id:bigint,quantity:int,unit_price:decimal(15,2)>>"
    ),
    "movement_requests": (
        "tenant_code string, seq bigint, received_at timestamp_ntz, product_id bigint, "
        "movement_type string, quantity int, cost_per_unit decimal(15,2), "
        "reference_type string, reference_id bigint, notes string"
    ),
    "receipt_requests": (
        "tenant_code string, seq bigint, received_at timestamp_ntz, "
        "reference_type string, reference_id bigint, notes string, "
        "items array<struct<product_id:bigint,quantity:int,cost_per_unit:decimal(15,2)>>"
    ),
    "stock_counts": (
        "tenant_code string, seq bigint, counted_at timestamp_ntz, product_id bigint, "
        "external_stock int, cost_price decimal(15,2), notes string"
    ),
    "change_requests": (
        "tenant_code string, seq bigint, received_at timestamp_ntz, entity string, "
        "action string, target_id bigint, "
        "changes array<struct<field:string,value:string>>, reason string"
    ),
    "create_requests": (
        "tenant_code string, seq bigint, received_at timestamp_ntz, entity string, "
        "fields array<struct<field:string,value:string>>"
    ),
    "insight_edits": (
        "tenant_code string, seq bigint, received_at timestamp_ntz, target_id bigint, "
        "action string, changes array<struct<field:string,value:string>>"
    ),
}

# Stored business tables keyed by (tenant_code, id); request logs by (tenant_code, seq).
STORED_TABLES = (
    "products",
    "buyers",
    "invoices",
    "invoice_lines",
    "inventory_movements",
    "insights",
)
REQUEST_LOGS = (
    "order_requests",
    "movement_requests",
    "receipt_requests",
    "stock_counts",
    "change_requests",
)
# Logs that only their own jobs read; a snapshot of the raw tables leaves them out.
RECORD_LOGS = ("create_requests", "insight_edits")
ALL_TABLES = ("tenants",) + STORED_TABLES + REQUEST_LOGS

# Tables whose rows are promised unique per key; the others may hold exact copies
# (export overlaps, retried requests) and are de-duplicated on their key.
KEY_UNIQUE = ("tenants", "products", "buyers", "invoices", "insights")


def ddl(name: str) -> str:
    """DDL string of a table's declared schema."""
    return _DDL[name]


def schema(name: str) -> StructType:
    """StructType of a table's declared schema."""
    return StructType.fromDDL(_DDL[name])


def key_of(name: str) -> list[str]:
    """Natural key of a table: (tenant_code, seq) for logs, else (tenant_code, id)."""
    if name == "tenants":
        return ["tenant_code"]
    return ["tenant_code", "seq"] if name in REQUEST_LOGS + RECORD_LOGS else ["tenant_code", "id"]
