"""Business constants of the fleet warehouse, in one place.

Each job takes these as parameters with the values below as defaults, so a
team can change a threshold without touching the logic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class BusinessRules:
    # A shipment is late (breaches the SLA) when it arrives more than this many minutes after schedule.
    sla_limit_minutes: float = 119.0
    # Runtime efficiency compares actual hours with the hours a trip would take at this speed.
    reference_speed_mph: float = 50.0
    # A customer billing more than this share of company revenue is a concentration risk.
    concentration_share: float = 0.15
    # A ready truck owned more than this many days ...
    underutilized_min_days_owned: int = 30
    # ... that has driven fewer than this many trip miles is underutilized.
    underutilized_max_miles: float = 2000.0
    # Status text of a truck that is available for dispatch.
    ready_status: str = "Ready"
    # SLA compliance at or above this share shows green on the dashboard.
    sla_green_share: float = 0.95
    sla_green_color: str = "#28A745"
    sla_red_color: str = "#DC3545"
    # Tolerance of the money identities checked by the quality suite.
    money_tolerance: float = 0.05
    # Delivery scan type that marks arrival at the destination facility.
    arrival_event_type: str = "Arrival"
    # Calendar span of the date dimension and of the monthly trend tables.
    calendar_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date = dt.date(2024, 12, 31)
    # Repairs costing at least this much per hour of downtime go on the asset watchlist.
    costly_repair_per_downtime_hour: float = 500.0


RULES = BusinessRules()

# Placeholder members that missing IDs resolve to.
UNKNOWN_DRIVER = "UNKNOWN_DRIVER"
UNKNOWN_TRUCK = "UNKNOWN_TRUCK"
UNKNOWN_TRAILER = "UNKNOWN_TRAILER"

# The two delay causes that are not incident categories.
NO_DELAY = "No Delay"
UNKNOWN_DELAY = "Unknown / Unreported Delay"

# Concentration risk tiers of the customer dimension.
HIGH_RISK_TIER = "High Risk (>15%)"
NORMAL_TIER = "Normal"
