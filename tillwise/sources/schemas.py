"""Schemas for all inputs. Columns are resolved by name, never by position."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(18,2)"
# For goods sold by weight or length: fits any 64-bit integer part plus six decimal places.
FRACTIONAL_TYPE = "decimal(25,6)"

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "till_lines": {
        "sales_code": "bigint",
        "sale_date": "timestamp_ntz",
        "store_id": "string",
        "product_id": "string",
        "quantity": "bigint",
        "received_at": "timestamp_ntz",
    },
    "products": {
        "product_id": "string",
        "product_name": "string",
        "unit_price": MONEY_TYPE,
    },
    "stores": {"store_id": "string", "store_name": "string"},
    "recipients": {
        "source_row": "bigint",
        "store_id": "string",
        "manager": "string",
        "email": "string",
    },
    "source_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "till_feed": {
        "feed_id": "bigint",
        "received_at": "timestamp_ntz",
        "raw_text": "string",
    },
    "sale_corrections": {
        "correction_id": "bigint",
        "sales_code": "bigint",
        "store_id": "string",
        "sale_date": "timestamp_ntz",
        "corrected_at": "timestamp_ntz",
        "new_lines": "array<struct<product_id:string,quantity:bigint>>",
    },
    "price_edits": {
        "edit_id": "bigint",
        "product_id": "string",
        "effective_at": "timestamp_ntz",
        "product_name": "string",
        "unit_price": MONEY_TYPE,
        "withdrawn": "boolean",
    },
    "mail_log": {
        "attempt_id": "bigint",
        "logged_at": "timestamp_ntz",
        "report_date": "date",
        "store_id": "string",
        "email": "string",
        "outcome": "string",
        "error_text": "string",
    },
    "store_targets": {
        "target_id": "bigint",
        "store_id": "string",
        "period": "string",
        "kpi": "string",
        "target": MONEY_TYPE,
        "valid_from": "date",
    },
}

# The business columns of a sales line, excluding its ingestion timestamp.
LINE_COLUMNS = ("sales_code", "sale_date", "store_id", "product_id", "quantity")

# Sales codes are not unique across stores, so a sale needs a composite key.
SALE_KEY = ("store_id", "sales_code")

SALES_FILE = "sales.xlsx"
PRODUCTS_FILE = "products.xlsx"
RECIPIENTS_FILE = "emails.xlsx"
STORES_FILE = "stores.csv"

# Schemas of the four files that a franchise submits, using normalised header names.
FILE_SCHEMAS: Mapping[str, Schema] = {
    SALES_FILE: {
        "sales_code": "bigint",
        "date": "timestamp_ntz",
        "store_id": "string",
        "product_id": "string",
        "quantity": "bigint",
    },
    PRODUCTS_FILE: TABLE_SCHEMAS["products"],
    RECIPIENTS_FILE: {"store_id": "string", "manager": "string", "email": "string"},
    STORES_FILE: TABLE_SCHEMAS["stores"],
}


def resolve_line_schema(source_schema: Schema) -> Schema:
    """Return the ``till_lines`` schema, widened for string codes or fractional quantities."""
    schema = dict(TABLE_SCHEMAS["till_lines"])
    quantity_type = source_schema.get("quantity", "")
    if source_schema.get("sales_code") == "string":
        schema["sales_code"] = "string"
    if quantity_type in ("float", "double"):
        schema["quantity"] = FRACTIONAL_TYPE
    elif quantity_type.startswith("decimal") and not quantity_type.endswith(",0)"):
        schema["quantity"] = quantity_type
    return schema


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
