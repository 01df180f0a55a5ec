"""Business settings for classifying leads and recipients."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace

from sendscope.dimensions import OTHER_INDUSTRY

# Vendors whose leads have shown buying intent, and the known sources of cold lists.
INTENT_SOURCES = ("intent_vendor_a", "intent_vendor_b", "intent_vendor_c")
PROSPECTING_SOURCES = (
    "prospecting_platform_a",
    "prospecting_platform_b",
    "prospecting_platform_c",
)

# Maps each vertical to its raw vendor industry labels, which are matched exactly.
INDUSTRIES = {
    "tech_it": ("software", "saas", "tech", "information technology"),
    "manufacturing": ("manufacturing", "industrial", "factories"),
    "healthcare": ("healthcare", "medical", "clinic", "pharma"),
    "b2c_trades": ("construction", "contracting", "trades_b2c"),
    "b2b_pro_services": ("consulting", "legal", "accounting", "b2b_services"),
    "transport_logistics": ("logistics", "transport", "shipping", "trucking"),
}

# Consumer mailbox providers. Anonymised extracts use the `.example` top-level domain.
CONSUMER_PROVIDERS = ("yahoo", "aol", "hotmail", "outlook", "icloud", "protonmail")
TOP_LEVEL_DOMAINS = ("com", "example")
GMAIL_DOMAINS = tuple(f"gmail.{tld}" for tld in TOP_LEVEL_DOMAINS)
CONSUMER_DOMAINS = tuple(
    f"{provider}.{tld}" for provider in CONSUMER_PROVIDERS for tld in TOP_LEVEL_DOMAINS
)


@dataclass(frozen=True)
class Settings:
    """Classification settings to update as vendors and markets change.

    Attributes:
        intent_sources: Lead sources in the intent cohort. All others default to prospecting.
        prospecting_sources: Known prospecting sources. Sources in neither list are reported.
        industries: Raw vendor industry labels for each vertical, matched exactly.
        gmail_domains: Email domains of personal Gmail mailboxes, without the `@`.
        consumer_domains: Email domains of the other consumer providers.
        max_other_share: Maximum share of sends allowed outside the known verticals.
    """

    intent_sources: Sequence[str] = INTENT_SOURCES
    prospecting_sources: Sequence[str] = PROSPECTING_SOURCES
    industries: Mapping[str, Sequence[str]] = field(default_factory=INDUSTRIES.copy)
    gmail_domains: Sequence[str] = GMAIL_DOMAINS
    consumer_domains: Sequence[str] = CONSUMER_DOMAINS
    max_other_share: float = 0.30

    def __post_init__(self) -> None:
        _require_disjoint("lead source", self.intent_sources, self.prospecting_sources)
        _require_disjoint("industry text", *self.industries.values())
        _require_disjoint("consumer domain", self.gmail_domains, self.consumer_domains)

    @property
    def known_sources(self) -> tuple[str, ...]:
        return (*self.intent_sources, *self.prospecting_sources)

    @property
    def verticals(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys([*self.industries, OTHER_INDUSTRY]))

    @property
    def vertical_of_text(self) -> dict[str, str]:
        return {
            label: vertical
            for vertical, labels in self.industries.items()
            for label in labels
        }

    def with_intent_sources(self, *sources: str) -> Settings:
        """Return a copy with `sources` moved or added to the intent cohort."""
        prospecting = (
            source for source in self.prospecting_sources if source not in sources
        )
        return replace(
            self,
            intent_sources=tuple(dict.fromkeys([*self.intent_sources, *sources])),
            prospecting_sources=tuple(prospecting),
        )

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object. Omitted fields keep their defaults."""
        values = json.loads(text)
        unknown_keys = sorted(
            set(values) - {attribute.name for attribute in fields(cls)}
        )
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        return cls(**values)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)


def _require_disjoint(setting_name: str, *lists: Sequence[str]) -> None:
    if any(isinstance(values, str) for values in lists):
        raise ValueError(
            f"Each {setting_name} setting must be a list, not a single text"
        )
    counts = Counter(value for values in lists for value in set(values))
    duplicates = sorted(value for value, count in counts.items() if count > 1)
    if duplicates:
        raise ValueError(
            f"A {setting_name} may be in only one list: {', '.join(duplicates)}"
        )


DEFAULT_SETTINGS = Settings()
