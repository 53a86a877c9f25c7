"""The source manifest: which raw extracts exist and how to type them.

Each entry names a logical table, the stem of its raw and landed files, and
its known columns in file order with their types. Ids and postal prefixes
are strings so leading zeros survive; timestamps carry no zone; money is a
double with two decimals, summed later as exact cents.
"""

from __future__ import annotations

from dataclasses import dataclass

TS = "timestamp_ntz"

# File streams skip files dated long before the newest one unless told
# otherwise; an extract may be delivered late with its old date.
ANY_FILE_AGE = "36500d"


@dataclass(frozen=True)
class SourceTable:
    name: str
    stem: str
    columns: tuple[tuple[str, str], ...] = ()
    # Free text may hold quoted line breaks, which needs multi-line parsing;
    # that is slower than plain splitting, so only such tables use it.
    free_text: bool = False

    @property
    def timestamp_cols(self) -> tuple[str, ...]:
        return tuple(c for c, t in self.columns if t == TS)

    @property
    def types(self) -> dict[str, str]:
        return {c: t for c, t in self.columns if t != TS}


SOURCES: dict[str, SourceTable] = {
    t.name: t for t in [
        SourceTable("buyers", "buyers", (
            ("customer_id", "string"), ("customer_unique_id", "string"),
            ("customer_zip_code_prefix", "string"), ("customer_city", "string"),
            ("customer_state", "string")), free_text=True),
        SourceTable("sellers", "sellers", (
            ("seller_id", "string"), ("seller_zip_code_prefix", "string"),
            ("seller_city", "string"), ("seller_state", "string")), free_text=True),
        SourceTable("products", "products", (
            ("product_id", "string"), ("product_category_name", "string"),
            ("product_weight_g", "double"), ("product_length_cm", "double"),
            ("product_height_cm", "double"), ("product_width_cm", "double")), free_text=True),
        SourceTable("category_names", "category_names", (
            ("product_category_name", "string"), ("product_category_name_english", "string")), free_text=True),
        SourceTable("shop_orders", "shop_orders", (
            ("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
            ("order_purchase_timestamp", TS), ("order_approved_at", TS),
            ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
            ("order_estimated_delivery_date", TS))),
        SourceTable("order_lines", "order_lines", (
            ("order_id", "string"), ("order_item_id", "bigint"), ("product_id", "string"),
            ("seller_id", "string"), ("shipping_limit_date", TS), ("price", "double"),
            ("freight_value", "double"))),
        SourceTable("order_payments", "order_payments", (
            ("order_id", "string"), ("payment_sequential", "bigint"), ("payment_type", "string"),
            ("payment_installments", "bigint"), ("payment_value", "double"))),
        SourceTable("order_reviews", "order_reviews", (
            ("review_id", "string"), ("order_id", "string"), ("review_score", "bigint"),
            ("review_comment_title", "string"), ("review_comment_message", "string"),
            ("review_creation_date", TS), ("review_answer_timestamp", TS)), free_text=True),
    ]
}

# Tables landed when present; the reconciliation models do without them. Where
# no columns are known they are kept as text and parsed multi-line.
OPTIONAL_SOURCES: dict[str, SourceTable] = {
    "receipts": SourceTable("receipts", "receipts", (
        ("receipt_id", "bigint"), ("received_at", TS), ("reference", "string"), ("amount", "double")), free_text=True),
    "geolocation": SourceTable("geolocation", "geolocation", free_text=True),
}


def source(name: str) -> SourceTable:
    """Look up a manifest entry; an unknown name is an error."""
    known = {**SOURCES, **OPTIONAL_SOURCES}
    try:
        return known[name]
    except KeyError:
        raise KeyError(f"unknown source {name!r}; known: {sorted(known)}") from None
