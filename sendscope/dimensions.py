"""Constants shared by all jobs: the cube's column names and dimension values."""

INTENT = "intent"
PROSPECTING = "prospecting"
COHORTS = (INTENT, PROSPECTING)

RECIPIENT_CLASSES = (
    "gmail_personal",
    "personal",
    "gmail_workspace_business",
    "ms_m365_business",
    "business",
)

# Fallback vertical for industry text that is not in the vocabulary.
OTHER_INDUSTRY = "other"

# The grain of the cube.
DIMENSIONS = (
    "send_week",
    "cohort_type",
    "sender_esp",
    "recipient_class",
    "lead_source",
    "industry",
)

# A cell is the grain at which sending decisions are made. It excludes week and industry.
CELL = ("cohort_type", "sender_esp", "recipient_class", "lead_source")

# Other grouping keys shared by several jobs.
CELL_WEEK = (*CELL, "send_week")
COHORT_WEEK = ("cohort_type", "send_week")
PLATFORM = ("cohort_type", "sender_esp")
SOURCE = ("cohort_type", "lead_source")

# Maps each outcome count in the cube to the flag column it counts on the enriched sends.
OUTCOME_COUNTS = {
    "human_replies": "human_reply",
    "auto_replies": "auto_reply",
    "opportunities": "opportunity",
    "bounces": "bounced",
}

# Counts are additive across all dimensions. Metrics are not, so they are derived from summed counts.
COUNTS = ("sends", *OUTCOME_COUNTS)
METRICS = (
    "hrr_pct",
    "auto_rr_pct",
    "opp_rate_pct",
    "bounce_rate_pct",
    "emails_per_opp",
)
