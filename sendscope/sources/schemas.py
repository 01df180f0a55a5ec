"""The declared schema of every input table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()
ID = LongType()

SENDS = "email_send_events"
LEADS = "leads"
SENDERS = "sender_accounts"
FEED = "send_sync_feed"
DELIVERIES = "lead_deliveries"
INTERNAL_RECIPIENTS = "internal_recipients"
SEND_COSTS = "send_costs"
LEAD_COSTS = "lead_costs"
INDUSTRY_REVIEWS = "industry_reviews"
QUOTAS = "sending_quotas"

# Join keys from sends to leads and sender accounts.
SEND_REFERENCES = ("lead_id", "sender_account_id")

# Added to the send log later, so older files may lack them.
OPTIONAL_COLUMNS = frozenset({"copy_variant"})

_SEND_COLUMNS = {
    "send_id": TEXT,
    "lead_id": TEXT,
    "campaign_id": TEXT,
    "sender_account_id": TEXT,
    "recipient_email": TEXT,
    "recipient_mx_provider": TEXT,
    "send_date": DAY,
    "send_status": TEXT,
    "has_human_reply": FLAG,
    "has_auto_reply": FLAG,
    "has_opportunity": FLAG,
    "is_bounced": FLAG,
    "is_warmup": FLAG,
    "is_internal_test": FLAG,
    "copy_variant": TEXT,
}
_LEAD_COLUMNS = {"lead_id": TEXT, "lead_source_raw": TEXT, "industry_raw": TEXT}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    SENDS: _build_schema(**_SEND_COLUMNS),
    LEADS: _build_schema(**_LEAD_COLUMNS, cohort_flag=TEXT, created_at=TIME),
    SENDERS: _build_schema(
        sender_account_id=TEXT, sender_esp=TEXT, sender_domain=TEXT, is_active=FLAG
    ),
    FEED: _build_schema(feed_row_id=ID, batch_id=ID, synced_at=TIME, **_SEND_COLUMNS),
    DELIVERIES: _build_schema(
        delivery_row_id=ID, delivery_id=ID, delivered_at=TIME, **_LEAD_COLUMNS
    ),
    INTERNAL_RECIPIENTS: _build_schema(entry_text=TEXT, entry_kind=TEXT),
    SEND_COSTS: _build_schema(sender_esp=TEXT, cost_per_send=DecimalType(12, 6)),
    LEAD_COSTS: _build_schema(lead_source_raw=TEXT, cost_per_lead=DecimalType(12, 4)),
    INDUSTRY_REVIEWS: _build_schema(
        industry_raw=TEXT, reviewed_industry=TEXT, reviewed_on=DAY
    ),
    QUOTAS: _build_schema(
        quota_id=ID,
        sender_account_id=TEXT,
        daily_sends=IntegerType(),
        valid_from=DAY,
        valid_to=DAY,
    ),
}


class SchemaError(ValueError):
    """Raised when a table is missing a required column or a column has the wrong type."""


def verify_schema(table: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing all schema mismatches, if any. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            if field.name not in OPTIONAL_COLUMNS:
                errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"Table {table} does not match its schema: {'; '.join(errors)}"
        )
