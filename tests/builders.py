"""Row and DataFrame builders for tests. All ids, addresses and vendor texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sendscope.operators.metrics import with_metrics
from sendscope.sources.schemas import DELIVERIES, FEED, LEADS, SCHEMAS, SENDERS, SENDS

Values = Mapping[str, object]

MONDAY = date(2025, 5, 12)
NOON = datetime(2025, 6, 2, 12)

CUBE_COLUMNS = (
    "send_week date, cohort_type string, sender_esp string, recipient_class string,"
    " lead_source string, industry string, sends bigint, human_replies bigint,"
    " auto_replies bigint, opportunities bigint, bounces bigint"
)


def week(number: int) -> date:
    """Return the Monday `number` weeks after `MONDAY`."""
    return MONDAY + timedelta(weeks=number)


def hour(number: float) -> datetime:
    """Return the timestamp `number` hours after `NOON`."""
    return NOON + timedelta(hours=number)


def send(send_id: str | None = "s", **changes: object) -> Values:
    """Build an eligible send row with no outcomes, using the default lead and sender account."""
    return {
        "send_id": send_id,
        "lead_id": "lead",
        "campaign_id": "campaign",
        "sender_account_id": "account",
        "recipient_email": "someone@firm.example",
        "recipient_mx_provider": "other",
        "send_date": MONDAY,
        "send_status": "sent",
        "has_human_reply": False,
        "has_auto_reply": False,
        "has_opportunity": False,
        "is_bounced": False,
        "is_warmup": False,
        "is_internal_test": False,
        **changes,
    }


def lead(
    lead_id: str = "lead", source: str | None = "intent_vendor_a", **changes: object
) -> Values:
    return {
        "lead_id": lead_id,
        "lead_source_raw": source,
        "industry_raw": "saas",
        "cohort_flag": "intent",
        "created_at": datetime(2025, 5, 1),
        **changes,
    }


def account(
    account_id: str = "account", esp: str | None = "platform_a", **changes: object
) -> Values:
    return {
        "sender_account_id": account_id,
        "sender_esp": esp,
        "sender_domain": "mail.example",
        "is_active": True,
        **changes,
    }


def version(
    row_id: int, send_id: str | None, at: float = 0, **changes: object
) -> Values:
    """Build a sync feed row, synced `at` hours after `NOON`."""
    return {
        "feed_row_id": row_id,
        "batch_id": 1,
        "synced_at": hour(at),
        **send(send_id, **changes),
    }


def make_delivery(
    row_id: int,
    lead_id: str | None,
    at: float = 0,
    source: str | None = "intent_vendor_a",
) -> Values:
    """Build a lead delivery row, delivered `at` hours after `NOON`."""
    return {
        "delivery_row_id": row_id,
        "delivery_id": 1,
        "delivered_at": hour(at),
        "lead_id": lead_id,
        "lead_source_raw": source,
        "industry_raw": "saas",
    }


def make_cube_row(
    sends: int = 100, replies: int = 0, opps: int = 0, **changes: object
) -> Values:
    return {
        "send_week": MONDAY,
        "cohort_type": "intent",
        "sender_esp": "platform_a",
        "recipient_class": "business",
        "lead_source": "intent_vendor_a",
        "industry": "tech_it",
        "sends": sends,
        "human_replies": replies,
        "auto_replies": 0,
        "opportunities": opps,
        "bounces": 0,
        **changes,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[Values | tuple]) -> pa.Table:
    records = [
        dict(zip(schema.names, row, strict=True)) if isinstance(row, tuple) else row
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_table(path: Path, table: str, rows: Iterable[Values | tuple]) -> None:
    """Write `rows` as one Parquet file with the schema of `table`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), path)


class DataFrameFactory:
    """Create test DataFrames from rows."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def of(self, schema: StructType | str, rows: Iterable[Values | tuple]) -> DataFrame:
        """Create a DataFrame from `rows`. `schema` is a table name, DDL string or StructType."""
        if isinstance(schema, str):
            schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
        return self.spark.createDataFrame(_to_arrow_table(schema, rows), schema)

    def sends(self, *rows: Values) -> DataFrame:
        return self.of(SENDS, rows)

    def leads(self, *rows: Values) -> DataFrame:
        return self.of(LEADS, rows)

    def senders(self, *rows: Values) -> DataFrame:
        return self.of(SENDERS, rows)

    def feed(self, *rows: Values) -> DataFrame:
        return self.of(FEED, rows)

    def deliveries(self, *rows: Values) -> DataFrame:
        return self.of(DELIVERIES, rows)

    def cube(self, *rows: Values) -> DataFrame:
        return with_metrics(self.of(CUBE_COLUMNS, rows))

    def star(self, *sends: Values) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return `sends` as a fact table, along with the default lead and sender dimensions."""
        return self.sends(*sends), self.leads(lead()), self.senders(account())
