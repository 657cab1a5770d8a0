"""Frozen configuration: the snapshot day, event vocabulary, score steps and bins.

Values here define the meaning of the metrics; they are plain data so that the
operators can serve another subscription product by passing other values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Snapshot day of all jobs; N-day windows and idle days are measured against it.
AS_OF_DATE = dt.date(2025, 8, 1)

# Idle days given to an account that has no event at all.
NO_ACTIVITY_DAYS = 999

LOGIN = "login"
CANCELLED = "subscription_cancelled"
FEATURE_ADOPTED = "feature_adopted"
TRAINING_ATTENDED = "training_attended"
REPORT_GENERATED = "report_generated"
RENT_PAYMENT = "rent_payment_received"

# The six core actions, in their display order.
CORE_ACTIONS = (
    "property_added",
    "tenant_added",
    "lease_signed",
    "rent_payment_received",
    "maintenance_request_created",
    "report_generated",
)

# Core actions whose sum drives the core-usage score.
CORE_USAGE_ACTIONS = ("property_added", "tenant_added", "lease_signed")

# The four explicit product features named in feature_adopted events.
EXPLICIT_FEATURES = ("analytics_dashboard", "auto_pay", "maintenance_module", "mobile_app")

# The twelve known event types.
EVENT_TYPES = (
    "login",
    "property_added",
    "tenant_added",
    "lease_signed",
    "rent_payment_received",
    "maintenance_request_created",
    "report_generated",
    "feature_adopted",
    "training_attended",
    "support_ticket_created",
    "nps_response_submitted",
    "subscription_cancelled",
)

# Plan scores of the business-value component; other plan values score 0.
PLAN_SCORES = {"premium": 100.0, "pro": 65.0, "starter": 35.0}

# Display order of plans; other values sort after these.
PLAN_ORDER = {"premium": 1, "pro": 2, "starter": 3}

HEALTH_WEIGHTS = {"usage": 0.40, "business_value": 0.30, "sentiment": 0.20, "engagement": 0.10}

# Health tiers: Red below 60, Yellow below 80, otherwise Green.
HEALTH_RED_BELOW = 60.0
HEALTH_YELLOW_BELOW = 80.0
HEALTH_TIERS = ("Red", "Yellow", "Green")

RENEWAL_RISK_DAYS = 90

# Labels of the adoption breadth score (0..4, then 5+).
BREADTH_LABELS = ("0", "1", "2", "3", "4", "5+")


@dataclass(frozen=True)
class Steps:
    """A step function on a number: the first ``(upper, score)`` with x <= upper wins.

    ``closed`` is ``"right"`` for ``x <= upper`` and ``"left"`` for ``x < upper``.
    Values above every edge get ``otherwise``.
    """

    edges: tuple
    otherwise: float
    closed: str = "right"


@dataclass(frozen=True)
class Profile:
    """Which of the three formula families to apply.

    ``documented`` is the written specification and the default; ``dashboard``
    reproduces the scores of the interactive application; ``warehouse`` follows
    the SQL-file form (with its sign error of idle days fixed).
    """

    name: str
    # "since": ts >= as_of - N days; "floor": floor(elapsed days) <= N.
    window: str
    # "calendar": date difference; "floor": floor of elapsed time in days.
    idle: str
    idle_without_events: int
    core_usage: Steps
    recency: Steps
    support: Steps
    business_weights: dict = field(default_factory=dict)
    clip: bool = True
    # Rule-churn factors used (subset of idle, usage, trend, renewal, types).
    churn_factors: tuple = ("idle", "usage", "trend", "renewal", "types")
    churn_tier_closed: str = "left"
    # Null renewal days become 0 before scoring (the application's zero fill).
    zero_fill_renewal: bool = False


DOCUMENTED = Profile(
    name="documented",
    window="since",
    idle="calendar",
    idle_without_events=NO_ACTIVITY_DAYS,
    # core actions 0 -> 0, 1 -> 25, 2-5 -> 50, 6-10 -> 75, 11+ -> 100
    core_usage=Steps(((0, 0.0), (1, 25.0), (5, 50.0), (10, 75.0)), 100.0),
    # idle days <= 7 -> 100, <= 14 -> 80, <= 30 -> 60, <= 60 -> 40, <= 90 -> 20, else 0
    recency=Steps(((7, 100.0), (14, 80.0), (30, 60.0), (60, 40.0), (90, 20.0)), 0.0),
    # tickets 0 -> 100, 1-2 -> 80, 3-5 -> 60, 6-10 -> 40, 11-20 -> 20, 21+ -> 0
    support=Steps(((0, 100.0), (2, 80.0), (5, 60.0), (10, 40.0), (20, 20.0)), 0.0),
    business_weights={"arr": 0.4, "portfolio": 0.3, "plan": 0.3},
)

DASHBOARD = Profile(
    name="dashboard",
    window="floor",
    idle="floor",
    idle_without_events=0,
    # core actions 0 -> 25, 1-4 -> 50, 5-9 -> 75, 10+ -> 100
    core_usage=Steps(((0, 25.0), (4, 50.0), (9, 75.0)), 100.0),
    # idle days < 7 -> 100, < 14 -> 80, < 30 -> 60, < 60 -> 40, < 90 -> 20, else 0
    recency=Steps(((7, 100.0), (14, 80.0), (30, 60.0), (60, 40.0), (90, 20.0)), 0.0, "left"),
    # tickets 0-1 -> 80, 2-4 -> 60, 5-9 -> 40, 10-19 -> 20, 20+ -> 0
    support=Steps(((1, 80.0), (4, 60.0), (9, 40.0), (19, 20.0)), 0.0),
    business_weights={"arr": 0.4, "portfolio": 0.3, "plan": 0.3},
    churn_factors=("idle", "renewal"),
    churn_tier_closed="right",
    zero_fill_renewal=True,
)

WAREHOUSE = Profile(
    name="warehouse",
    window="since",
    idle="calendar",
    idle_without_events=NO_ACTIVITY_DAYS,
    core_usage=Steps(((0, 25.0), (4, 50.0), (9, 75.0)), 100.0),
    recency=DOCUMENTED.recency,
    support=DOCUMENTED.support,
    business_weights={"arr": 0.4, "portfolio": 0.3, "plan": 0.2, "payments": 0.1},
    clip=False,
)

PROFILES = {p.name: p for p in (DOCUMENTED, DASHBOARD, WAREHOUSE)}


def profile(name_or_profile="documented") -> Profile:
    """Resolve a profile by name, or pass a :class:`Profile` through."""
    if isinstance(name_or_profile, Profile):
        return name_or_profile
    try:
        return PROFILES[name_or_profile]
    except KeyError:
        raise ValueError(f"unknown profile {name_or_profile!r}; choose one of {sorted(PROFILES)}")


# Segment bins.  Each is (label, lower, upper) with the interval (lower, upper];
# None means unbounded.  Values outside every bin get a null label.
PORTFOLIO_GROUPS = (
    ("1 unit", None, 1),  # 0 and 1 are both called "1 unit"
    ("2-5 units", 1, 5),
    ("6-10 units", 5, 10),
    ("10+ units", 10, None),
)
PORTFOLIO_GROUP_MIN = 0

ENGAGEMENT_LEVELS = (
    ("Low (<15 events)", None, 15),
    ("Medium (15-30 events)", 15, 30),
    ("High (30+ events)", 30, None),
)

TICKET_RANGES = (
    ("0 tickets", None, 0),
    ("1 ticket", 0, 1),
    ("2-4 tickets", 1, 4),
    ("5-10 tickets", 4, 10),
    ("11+ tickets", 10, None),
)

ARR_GROUPS = (
    ("Low ARR (<$5k)", 0, 5000),
    ("Mid ARR ($5k-$15k)", 5000, 15000),
    ("High ARR ($15k+)", 15000, None),
)

EVENT_DIVERSITY_GROUPS = (
    ("0-4 events", None, 4),
    ("5-7 events", 4, 7),
    ("7+ events", 7, None),
)

ARR_BUCKETS = (
    ("<$1K", 0, 1000),
    ("$1-5K", 1000, 5000),
    ("$5-10K", 5000, 10000),
    ("$10-25K", 10000, 25000),
    ("$25-50K", 25000, 50000),
    ("$50-100K", 50000, 100000),
    (">$100K", 100000, None),
)

PORTFOLIO_CATEGORIES = (
    ("1-5", 0, 5),
    ("6-10", 5, 10),
    ("11-20", 10, 20),
    ("20+", 20, None),
)

INACTIVE_ARR_LABEL = "Inactive (No ARR)"
UNKNOWN_LABEL = "Unknown"
