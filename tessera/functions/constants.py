"""Fixed vocabularies of the customer analytics domain.

These lists define the data model: event types, trailing windows, bandit arms
and features, and segment names.  They are plain values so that users can pass
their own variants to the operators that accept them.
"""

from __future__ import annotations

from datetime import datetime, timezone

# The six accepted event types (the five behavioural types plus unsubscribes).
EVENT_TYPES = (
    "page_viewed",
    "email_opened",
    "link_clicked",
    "cart_abandoned",
    "purchase_made",
    "unsubscribed",
)

# Enum symbols of the binary event record, in enum index order.
AVRO_EVENT_TYPE_SYMBOLS = (
    "email_opened",
    "link_clicked",
    "purchase_made",
    "page_viewed",
    "cart_abandoned",
)

# Trailing windows: name and length in milliseconds.  An event is inside a
# window when 0 <= as_of - event time <= length.
WINDOWS = (
    ("1h", 3_600_000),
    ("24h", 86_400_000),
    ("3d", 3 * 86_400_000),
    ("7d", 7 * 86_400_000),
    ("30d", 30 * 86_400_000),
)
LONGEST_WINDOW_MS = max(ms for _, ms in WINDOWS)

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Bandit arms in their fixed order.
ARMS = (
    "email_no_offer",
    "email_10pct_discount",
    "email_free_shipping",
    "sms_nudge",
    "no_send",
)
DISCOUNT_ARMS = ("email_10pct_discount", "email_free_shipping")
SENDABLE_ARMS = ARMS[:4]

# Policy feature order: the bandit's weight vectors follow this order.
POLICY_FEATURES = (
    "email_open_rate_7d",
    "email_open_rate_30d",
    "purchase_count_30d",
    "days_since_last_purchase",
    "avg_order_value",
    "cart_abandon_rate_30d",
    "churn_risk_score",
    "discount_sensitivity",
)

# Offset and scale a pre-trained policy expects, per policy feature.
NORMALIZE_OFFSET = (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -0.7, 0.0)
NORMALIZE_SCALE = (1.0, 1.0, 6.0, 1000.0, 500.0, 12.0, 1.0, 1.0)

# The twelve fields of an exported feature vector, with their defaults.
FEATURE_FIELDS = (
    ("email_open_rate_7d", "double", 0.0),
    ("email_open_rate_30d", "double", 0.0),
    ("purchase_count_30d", "int", 0),
    ("days_since_last_purchase", "int", 999),
    ("avg_order_value", "double", 0.0),
    ("cart_abandon_rate_30d", "double", 0.0),
    ("preferred_send_hour", "int", 12),
    ("lifecycle_state", "string", "new"),
    ("clv_tier", "string", "low"),
    ("churn_risk_score", "double", 0.0),
    ("discount_sensitivity", "double", 0.0),
    ("updated_at", "bigint", 0),
)

# Days-since-purchase value meaning "never bought"; real recency is capped one below.
NEVER_PURCHASED = 999
MAX_RECENCY_DAYS = 998

# Value tiers and their numeric codes in the counter table.
CLV_TIER_CODES = (("low", 1), ("medium", 2), ("high", 3), ("vip", 4))

# Scores written back to the counter table; not derived from events.
WRITTEN_BACK_METRICS = (
    "clv_tier",
    "days_since_last_purchase",
    "discount_sensitivity",
    "churn_risk_score",
)

# Segment rule names in evaluation order.
SEGMENTS = (
    "high_engagers",
    "recent_purchasers",
    "at_risk",
    "active_browsers",
    "cart_abandoners",
    "vip_lapsed",
    "discount_sensitive",
)

# Default target segments per campaign objective.
OBJECTIVE_TARGETS = (
    ("win_back", ("at_risk", "vip_lapsed")),
    ("retention", ("at_risk",)),
    ("cart_recovery", ("cart_abandoners",)),
)

# Reward of a decision by outcome, highest priority first.
REWARD_UNSUBSCRIBE = -0.5
REWARD_PURCHASE = 1.0
REWARD_OPEN = 0.1
REWARD_NONE = 0.0
REWARD_WINDOW_MS = 72 * HOUR_MS

# Feature vectors expire this long after they are computed.
FEATURE_TTL_MS = 48 * HOUR_MS

# Account metric names, in report order.
ACCOUNT_METRICS = ("events_per_hour", "sends_today", "active_customers_7d", "revenue_7d")

# Default evaluation time of the bundled sample tables.
SAMPLE_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)

# Secret the bundled sample webhooks are signed with (test data only).
SAMPLE_WEBHOOK_SECRET = "whsec_synthetic_7f3e91c2"
