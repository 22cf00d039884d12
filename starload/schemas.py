"""Schemas of the extracts and of the three stored target tables.

Extract columns keep the text form the order system hands over (amounts and dates
as text); ids, batch numbers, quantities and flags are typed.  The target tables are
bags: no key, so whole-row duplicates are removed by the staging run.
"""

from __future__ import annotations

from dataclasses import dataclass

# Extract columns and their types, by extract.
ORDER_HEADER = {
    "sales_order_id": "bigint",
    "batch_no": "int",
    "revision_number": "int",
    "order_date": "string",
    "due_date": "string",
    "ship_date": "string",
    "status": "int",
    "online_order_flag": "boolean",
    "sales_order_number": "string",
    "purchase_order_number": "string",
    "account_number": "string",
    "customer_id": "bigint",
    "ship_to_address_id": "bigint",
    "bill_to_address_id": "bigint",
    "ship_method": "string",
    "credit_card_approval_code": "string",
    "sub_total": "string",
    "tax_amt": "string",
    "freight": "string",
    "total_due": "string",
    "comment": "string",
    "rowguid": "string",
    "modified_date": "string",
}

ORDER_DETAIL = {
    "sales_order_id": "bigint",
    "batch_no": "int",
    "sales_order_detail_id": "bigint",
    "order_qty": "int",
    "product_id": "bigint",
    "unit_price": "string",
    "unit_price_discount": "string",
    "modified_date": "string",
}

CUSTOMER_SNAPSHOT = {
    "customer_id": "bigint",
    "name_style": "boolean",
    "title": "string",
    "first_name": "string",
    "middle_name": "string",
    "last_name": "string",
    "suffix": "string",
    "company_name": "string",
    "sales_person": "string",
    "email_address": "string",
    "phone": "string",
    "modified_date": "string",
}

PRODUCT_MASTER = {
    "product_id": "bigint",
    "name": "string",
    "product_number": "string",
    "color": "string",
    "standard_cost": "string",
    "list_price": "string",
    "size": "string",
    "weight": "string",
    "product_category_id": "bigint",
    "product_model_id": "bigint",
    "sell_start_date": "string",
    "sell_end_date": "string",
    "discontinued_date": "string",
    "rowguid": "string",
    "modified_date": "string",
}

PRODUCT_CATEGORY = {
    "product_category_id": "bigint",
    "parent_product_category_id": "bigint",
    "name": "string",
    "rowguid": "string",
    "modified_date": "string",
}

EXTRACTS = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "customer_snapshot": CUSTOMER_SNAPSHOT,
    "product_master": PRODUCT_MASTER,
    "product_category": PRODUCT_CATEGORY,
}


@dataclass(frozen=True)
class Field:
    """One column of a stored table with the rules a load must check."""

    name: str
    dtype: str
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class TargetTable:
    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def ddl(self) -> str:
        """Column list as Spark DDL; VARCHAR(n) keeps the length rule in the catalog."""
        parts = []
        for f in self.fields:
            dtype = f"varchar({f.max_length})" if f.max_length else f.dtype
            parts.append(f"{f.name} {dtype}{'' if f.nullable else ' NOT NULL'}")
        return ", ".join(parts)


SALES_ORDER = TargetTable(
    "sales_order",
    (
        Field("sales_order_id", "bigint", nullable=False),
        Field("order_date", "timestamp_ntz"),
        Field("customer_id", "bigint", nullable=False),
        Field("product_id", "bigint", nullable=False),
        Field("unit_price", "decimal(19,4)", nullable=False),
        Field("order_qty", "smallint", nullable=False),
        Field("tax_amt", "decimal(19,4)"),
        Field("total_amount", "decimal(19,4)", nullable=False),
    ),
)

CUSTOMER = TargetTable(
    "customer",
    (
        Field("customer_id", "bigint", nullable=False),
        Field("company_name", "string", nullable=False, max_length=200),
        Field("sales_person", "string", nullable=False, max_length=300),
    ),
)

PRODUCT = TargetTable(
    "product",
    (
        Field("product_id", "bigint", nullable=False),
        Field("product_category_id", "bigint", nullable=False),
        Field("product_name", "string", nullable=False, max_length=50),
        Field("product_category_name", "string", max_length=50),
    ),
)

TARGETS = {t.name: t for t in (SALES_ORDER, CUSTOMER, PRODUCT)}

FACT_COLUMNS = SALES_ORDER.columns
