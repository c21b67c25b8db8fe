"""Declared schemas of the landed inputs and the stored tables (Spark DDL).

Times hold UTC without a zone (``timestamp_ntz``); money is ``decimal(18,2)``.
"""

LANDED = {
    "order_pages": "seller_id bigint, run_id bigint, slice int, page_offset int, "
    "fetched_at timestamp_ntz, http_status int, body string",
    "order_details": "order_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "seller_profiles": "seller_ref string, run_id bigint, fetched_at timestamp_ntz, body string",
    "period_lists": "seller_id bigint, billing_group string, document_type string, "
    "fetched_at timestamp_ntz, body string",
    "report_files": "path string, seller_id bigint, billing_group string, document_type string, "
    "period_key string, file_id string, report_format string, content_type string, "
    "fetched_at timestamp_ntz, content binary",
    "token_grants": "seller_ref string, seq bigint, granted_at timestamp_ntz, has_access boolean, "
    "has_refresh boolean, token_type string, scope string, expires_at_epoch string, expires_in bigint",
    "issued_keys": "state string, issued_at timestamp_ntz, requester string",
    "attempts": "attempt_id bigint, state_hash string, ts timestamp_ntz",
}

ORDERS = (
    "order_id bigint, seller_id bigint, pack_id bigint, buyer_id bigint, shipping_id bigint, "
    "status string, status_detail string, order_type string, currency_id string, "
    "total_amount decimal(18,2), paid_amount decimal(18,2), date_created timestamp_ntz, "
    "date_closed timestamp_ntz, last_updated timestamp_ntz, raw_json string, synced_at timestamp_ntz"
)
ORDER_ITEMS = (
    "order_id bigint, item_id string, variation_id bigint, title string, sku string, quantity int, "
    "currency_id string, unit_price decimal(18,2), full_unit_price decimal(18,2), "
    "sale_fee decimal(18,2), raw_json string, synced_at timestamp_ntz"
)
SELLERS = (
    "seller_id bigint, nickname string, site_id string, email string, first_name string, "
    "last_name string, country_id string, raw_json string, updated_at timestamp_ntz"
)
TOKEN_LEDGER = (
    "seller_id bigint, has_access boolean, has_refresh boolean, token_type string, scope string, "
    "obtained_at timestamp_ntz, expires_at timestamp_ntz, last_refresh_at timestamp_ntz, "
    "revoked_at timestamp_ntz"
)
STATE_LEDGER = "state_hash string, expires_at timestamp_ntz, requester string, used_at timestamp_ntz"

STORED = {
    "synced_orders": ORDERS,
    "synced_order_items": ORDER_ITEMS,
    "token_ledger": TOKEN_LEDGER,
    "state_ledger": STATE_LEDGER,
}

ALL = {**LANDED, **STORED}



def column_names(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return names


ORDER_COLUMNS = column_names(ORDERS)
ITEM_COLUMNS = column_names(ORDER_ITEMS)
SELLER_COLUMNS = column_names(SELLERS)
TOKEN_COLUMNS = column_names(TOKEN_LEDGER)
STATE_COLUMNS = column_names(STATE_LEDGER)

# Arrival order of an order element: run, time slice, page offset, position.
ARRIVAL = ["run_id", "slice", "page_offset", "pos"]
