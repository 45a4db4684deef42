"""Constants of the signal rules: thresholds, category lists, event-kind order and the
action table.  All are plain values so a team can review them in one place and pass a
modified :class:`RuleConfig` to the pattern detector."""

from __future__ import annotations

from dataclasses import dataclass, field

# Topic names, as the message log calls them.
CDC_TOPICS = (
    "transactions",
    "app_events",
    "accounts",
    "crm_profiles",
    "loans",
    "cards",
    "customers",
    "market_data",
)
BASELINE_TOPIC = "baselines"
ALL_TOPICS = CDC_TOPICS + (BASELINE_TOPIC,)

# Tie-break order of timeline rows that share a timestamp (side updates first, then app
# events, then transactions).  Baselines are joined, not ordered, so rank 5 is unused.
KIND_RANK = {
    "ACCOUNT": 0,
    "CUSTOMER": 1,
    "CRM": 2,
    "LOAN": 3,
    "CARD": 4,
    "BASELINE": 5,
    "APP": 6,
    "TRANSACTION": 7,
}

# Channels that count as wire transfers.
WIRE_CHANNELS = ("wire", "instant")

# Merchant categories that make any transaction significant.
SENSITIVE_CATEGORIES = ("real_estate", "legal_services", "crypto_exchange", "salary_advance", "investment")

# Categories excluded from the category rules (I-07, I-09, I-10, I-12).
EXCLUDED_CATEGORIES = ("internal_transfer", "salary_income", "b2b_transfer", "investment")

# Screen-name fragments for intent views (case-sensitive substrings).
MORTGAGE_SCREENS = ("mutui", "simulazione")
INVESTMENT_SCREENS = ("investimenti", "fondi")

# Feature categories of app events counted by the narrowing test.
FEATURE_CATEGORIES = ("essential", "exploratory", "commercial")

# Urgency and next action per pattern code (the text before the first ':').
ACTION_TABLE = {
    "P-02-PHASE2": ("HIGH", "ESCALATE_RISK"),
    "P-01": ("HIGH", "NOTIFY_BANKER"),
    "P-04": ("HIGH", "NOTIFY_BANKER"),
    "I-17": ("HIGH", "SEND_PUSH_CLIENT"),
    "P-02-PHASE1": ("MEDIUM", "NOTIFY_BANKER"),
    "P-05": ("MEDIUM", "NOTIFY_BANKER"),
    "I-04": ("MEDIUM", "NOTIFY_BANKER"),
    "I-16": ("MEDIUM", "NOTIFY_BANKER"),
    "P-03-PHASE1": ("MEDIUM", "SEND_PUSH_CLIENT"),
    "I-12": ("MEDIUM", "SEND_PUSH_CLIENT"),
    "I-01": ("LOW", "NOTIFY_BANKER"),
    "I-03": ("LOW", "NOTIFY_BANKER"),
    "I-14": ("LOW", "SEND_PUSH_CLIENT"),
    "I-02": ("LOW", "SILENT"),
    "I-07": ("LOW", "SILENT"),
    "I-09": ("LOW", "SILENT"),
    "I-10": ("LOW", "SILENT"),
    "I-13": ("LOW", "SILENT"),
    "I-18": ("LOW", "SILENT"),
}
# Orders used to pick the strongest decision, lowest first.
URGENCY_ORDER = ("SILENT", "LOW", "MEDIUM", "HIGH")
ACTION_ORDER = ("SILENT", "SEND_PUSH_CLIENT", "NOTIFY_BANKER", "ESCALATE_RISK")

MS_PER_DAY = 86_400_000
EPOCH_MS = 7 * MS_PER_DAY


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the pattern rules.  Percentages are written as in the rule text."""

    p01_min_mortgage_views: int = 2
    p01_min_balance_delta: float = 20.0
    p02_min_usage_pct: float = 70.0
    p02_phase2_min_days_past_due: int = 1
    p02_phase2_min_avg_delay: int = 10
    p03_min_push_streak: int = 3
    p03_max_session_delta: float = -30.0
    p03_min_signals: int = 2
    p04_min_investment_views: int = 2
    p04_min_balance_delta: float = 40.0
    p05_min_wire_count: int = 3
    p05_min_share: float = 0.80
    p05_app_gap_s: int = 30
    i07_increase_pct: float = 20.0
    i09_above_pct: float = 15.0
    i10_below_pct: float = 15.0
    category_min_count: int = 3
    i12_min_income_pct: float = 30.0
    i16_min_usage_pct: float = 80.0
    i17_max_days: float = 4.0
    i18_outflow_factor: float = 1.5
    i01_higher_pct: float = 20.0
    i02_lower_pct: float = 20.0
    i03_higher_pct: float = 20.0
    i04_lower_pct: float = 20.0
    counterpart_min_payments: int = 6
    i13_min_payments: int = 3
    i13_window_days: int = 180
    i14_min_payments: int = 3
    i14_increase_pct: float = 15.0
    significant_factor: float = 2.0
    significant_keep: int = 10
    weeks_per_month: float = 4.33
    excluded_categories: tuple = field(default=EXCLUDED_CATEGORIES)
    sensitive_categories: tuple = field(default=SENSITIVE_CATEGORIES)


DEFAULT_RULES = RuleConfig()
