"""Names and constants of the snapshot layout.

A snapshot is one wide row per customer: profile columns, then 28 behaviour
families (7 channels x 4 measures) and one balance family, each held as six
monthly columns ``m1_*`` (newest) to ``m6_*`` (oldest).
"""

from __future__ import annotations

import datetime as _dt

ID = "ID"
LABEL = "liquidity_stress_next_30d"
ANSWER_LABEL = "TargetRAUC"
SCORE_LOGLOSS = "TargetLogLoss"
SCORE_RAUC = "TargetRAUC"

# The five text profile columns of a snapshot.
CATEGORICAL = ["gender", "region", "smartphone", "segment", "earning_pattern"]

# Channels with their flow direction and the name of their distinct-counterparty column,
# in snapshot column order.
CHANNELS = [
    ("paybill", "out", "companies"),
    ("merchantpay", "out", "merchants"),
    ("transfer_from_bank", "in", "banks"),
    ("mm_send", "out", "recipients"),
    ("received", "in", "senders"),
    ("deposit", "in", "agents"),
    ("withdraw", "out", "agents"),
]
CHANNEL_NAMES = [c for c, _, _ in CHANNELS]
INFLOW_CHANNELS = [c for c, d, _ in CHANNELS if d == "in"]
OUTFLOW_CHANNELS = [c for c, d, _ in CHANNELS if d == "out"]
COUNTERPARTY = {c: q for c, _, q in CHANNELS}

# Per channel and month: count, total, largest amount, then distinct counterparties.
MEASURES = ["volume", "total_value", "highest_amount", "counterparties"]

PERIODS = [1, 2, 3, 4, 5, 6]

# The snapshot is taken on this date; period k is the k-th calendar month before it.
SNAPSHOT_DATE = _dt.date(2026, 7, 1)
ACTIVITY_DAYS = 90

# Flow series derived per period, in the order the full job builds their statistics.
FLOW_SERIES = [
    "net_total_value",
    "net_volume",
    "inflow_to_outflow_value_ratio",
    "inflow_to_outflow_volume_ratio",
]

# The nine trend statistics of a family, in output order.
TREND_STATS = [
    "mean6",
    "std6",
    "min6",
    "max6",
    "m1_m6_diff",
    "recent3_mean",
    "old3_mean",
    "recent_old_gap",
    "recent_old_ratio",
]


def channel_column(period: int, channel: str, measure: str) -> str:
    """Snapshot column of one channel measure in one period."""
    suffix = COUNTERPARTY[channel] if measure == "counterparties" else measure
    return f"m{period}_{channel}_{suffix}"


def behaviour_columns() -> list[str]:
    """The 168 period-channel columns, channel by channel, month inside channel."""
    out = []
    for channel in CHANNEL_NAMES:
        for k in PERIODS:
            for measure in MEASURES:
                out.append(channel_column(k, channel, measure))
    return out


def balance_columns() -> list[str]:
    return [f"m{k}_daily_avg_bal" for k in PERIODS]


def profile_columns() -> list[str]:
    """Profile columns in snapshot order, after the ID."""
    return ["arpu", "age", *CATEGORICAL, "x_90_d_activity_rate"]


def snapshot_feature_columns() -> list[str]:
    """The 182 snapshot columns after the ID, without the label."""
    return profile_columns() + behaviour_columns() + balance_columns()
