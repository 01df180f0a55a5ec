"""Generate tables with as many edge cases as the schemas allow.

All ids, addresses and texts are synthetic, and many are deliberately malformed. The data is
skewed: a third of the sends belong to one lead, and one send is duplicated hundreds of times.
Any other column can be null.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from sendscope.analyses.experiments import FULL_FACTORIAL
from sendscope.sources import schemas
from tests.builders import Values, write_table

SOURCES = (
    ["intent_vendor_a"] * 5
    + ["prospecting_platform_a"] * 8
    + ["Intent_Vendor_A", "", "é'"]
)
INDUSTRIES = [
    "saas",
    "clinic",
    "clinic",
    "legal",
    "SaaS",
    "",
    "dental\nclinic",
    "x" * 3000,
]
DOMAINS = ["firm.example"] * 8 + [
    "gmail.com",
    "GMAIL.example",
    "aol.com",
    "aol.com ",
    "mail.gmail.com",
    "outloo\N{KELVIN SIGN}.com",
    "qa.example",
    "b@ÜBER.example",
    "",
]
LEAD_IDS = ["", *(f"lead-{number}" for number in range(900))]
LATE_LEAD_IDS = [f"late-{number}" for number in range(40)]
ACCOUNTS = {"a": "platform_a", "b": "platform_b", "c": "platform_c", "": None}

FIRST_DAY = date(2025, 3, 3)
CLEAN_FROM = date(2025, 5, 12)
FEED_START = datetime(2025, 6, 2)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    def random_flag(probability: float) -> bool | None:
        return maybe_null(rng.random() < probability)

    def make_send(
        send_id: str | None, day: date | None, lead_ids: list, accounts: list
    ) -> Values:
        address = f"{rng.choice('uU')}{rng.randrange(6000)}@{rng.choice(DOMAINS)}"
        return {
            "send_id": send_id,
            "lead_id": "lead-7" if rng.random() < 1 / 3 else rng.choice(lead_ids),
            "campaign_id": maybe_null(rng.choice(["spring", "spring", "summer"])),
            "sender_account_id": rng.choice(["a"] * 4 + accounts),
            "recipient_email": maybe_null(
                rng.choice([address] * 60 + [" ", "gmail.com"])
            ),
            "recipient_mx_provider": maybe_null(
                rng.choice(["google", "other", "Google"])
            ),
            "send_date": day,
            "send_status": maybe_null(rng.choice(["sent"] * 15 + ["Sent", "queued"])),
            "has_human_reply": random_flag(0.25),
            "has_auto_reply": random_flag(0.15),
            "has_opportunity": random_flag(0.08),
            "is_bounced": random_flag(0.05),
            "is_warmup": random_flag(0.08),
            "is_internal_test": random_flag(0.02),
            "copy_variant": maybe_null(rng.choice([*FULL_FACTORIAL, "s1b1c1"])),
        }

    def make_stored_send(number: int) -> Values:
        day = maybe_null(FIRST_DAY + timedelta(days=rng.randrange(91)))
        if day and day >= CLEAN_FROM:
            return make_send(f"send-{number}", day, LEAD_IDS, list(ACCOUNTS))
        send_id = (
            f"replay-{rng.randrange(50)}" if number % 40 == 0 else f"send-{number}"
        )
        return make_send(
            send_id, day, [*LEAD_IDS, *LATE_LEAD_IDS, None], [*ACCOUNTS, "gone", None]
        )

    def make_feed_row(number: int) -> Values:
        send_id = rng.choice(
            [f"send-{rng.randrange(5900, 6300)}"] * 30 + ["", "replay-3"]
        )
        day = maybe_null(date(2025, 5, 5) + timedelta(days=rng.randrange(42)))
        orphan_ids = (
            [] if day and day >= date(2025, 5, 26) else ["never-delivered", None]
        )
        return {
            "feed_row_id": number,
            "batch_id": number // 20,
            "synced_at": FEED_START + timedelta(minutes=30 * rng.randrange(660)),
            **make_send(
                maybe_null(send_id),
                day,
                LEAD_IDS[:60] + LATE_LEAD_IDS + orphan_ids,
                [*ACCOUNTS],
            ),
        }

    def random_vendor_fields() -> Values:
        return {
            "lead_source_raw": maybe_null(rng.choice(SOURCES)),
            "industry_raw": maybe_null(rng.choice(INDUSTRIES)),
        }

    sends = [make_stored_send(number) for number in range(6000)]
    eligible_fields = {
        "send_status": "sent",
        "is_warmup": False,
        "is_internal_test": False,
    }
    sends += [
        make_send("copied", date(2024, 12, 31), ["lead-7"], []) | eligible_fields
    ] * 600
    for day in (date.min, date.max):
        sends += [
            make_send(f"placeholder-{day}", day, ["lead-1"], []) | eligible_fields
        ]
        sends += [
            make_send(f"orphan-{day}", day, ["late-1"], []) | {"send_status": "queued"}
        ]
    feed = [make_feed_row(number) for number in range(900)]
    feed += rng.sample(feed, 60)
    leads = [
        {
            "lead_id": lead_id,
            **random_vendor_fields(),
            "cohort_flag": maybe_null(rng.choice(["intent", "prospecting", "Intent"])),
            "created_at": maybe_null(FEED_START - timedelta(hours=rng.randrange(3000))),
        }
        for lead_id in [*LEAD_IDS, *(f"unmailed-{number}" for number in range(300))]
    ]
    deliveries = [
        {
            "delivery_row_id": number,
            "delivery_id": number // 10,
            "delivered_at": FEED_START + timedelta(days=rng.randrange(14)),
            "lead_id": lead_id,
            **random_vendor_fields(),
        }
        for number, lead_id in enumerate(3 * [*LATE_LEAD_IDS, *LEAD_IDS[:10], None])
    ]
    tables = {
        schemas.SENDS: sends,
        schemas.LEADS: leads,
        schemas.FEED: feed,
        schemas.DELIVERIES: deliveries,
        schemas.SENDERS: [
            (
                account,
                esp,
                esp and "mail.example",
                {"b": False, "c": None}.get(account, True),
            )
            for account, esp in ACCOUNTS.items()
        ],
        schemas.INTERNAL_RECIPIENTS: [
            (" QA.example ", "domain"),
            ("qa.example", "domain"),
            ("über.example", "domain"),
            ("gmail.com", "address"),
            ("", "domain"),
            ("aol.com", None),
        ],
        schemas.SEND_COSTS: [("platform_a", Decimal("0.001")), ("platform_b", None)],
        schemas.LEAD_COSTS: [
            ("intent_vendor_a", Decimal("1.5")),
            ("", Decimal("0.02")),
        ],
        schemas.INDUSTRY_REVIEWS: [
            ("dental surgery", "healthcare", date(2025, 2, 3)),
            ("florist", "other", date(2025, 2, 3)),
            ("bakery", "Other", date(2025, 2, 3)),
            ("day clinic", "healthcare", date(2025, 5, 5)),
            ("undated", "tech_it", None),
        ],
        schemas.QUOTAS: [
            (1, "a", 3, None, None),
            (2, "a", 5, date(2025, 5, 14), date(2025, 5, 20)),
            (3, "b", 4, date(2025, 5, 1), date(9999, 12, 31)),
            (4, "c", 2, date(2025, 5, 20), date(2025, 5, 14)),
            (5, "c", None, None, None),
            (6, None, 5, None, None),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir / f"{name}.parquet", name, rows)
