"""Thresholds, labels and status sets of the analyses, in one frozen settings object.

Every operator takes a ``Policy``; its values are compiled into the plan as
literals, so changing a threshold never changes the code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# The date the ledger extract was taken; "today" for every age and day count.
EXTRACT_DATE = date(2026, 1, 1)


@dataclass(frozen=True)
class Policy:
    # Statuses that leave an invoice open (unpaid and not written off).
    open_statuses: tuple[str, ...] = ("Pending", "Overdue", "Outstanding")
    # Statuses the ledger schema allows.
    invoice_statuses: tuple[str, ...] = ("Pending", "Paid", "Overdue", "Partial", "Cancelled")
    project_statuses: tuple[str, ...] = ("Active", "Completed", "On Hold", "Cancelled")
    # Aging buckets of days overdue: right-closed upper edges and their labels.
    aging_edges: tuple[int, ...] = (30, 60, 90)
    aging_labels: tuple[str, ...] = ("Current (0-30)", "31-60 Days", "61-90 Days", "90+ Days (Toxic)")
    toxic_days: int = 90
    dso_period_days: int = 30
    # Client grades by mean payment variance in days: right-closed upper edges.
    grade_edges: tuple[int, ...] = (10, 20, 40, 60)
    grade_letters: tuple[str, ...] = ("A", "B", "C", "D", "F")
    # Description of each grade, as the grading reports print it.
    grade_descriptions: dict = field(default_factory=lambda: {
        "A": "Pays within ten days of the agreed term",
        "B": "Pays up to twenty days after term",
        "C": "Pays weeks after term; follow new invoices",
        "D": "Pays more than forty days after term; talk to the client's management",
        "F": "Pays more than two months after term, if at all; collect",
    })
    # Portfolio points per grade; any other grade counts as 2.
    grade_points: dict = field(default_factory=lambda: {"A": 0, "B": 1, "C": 2, "D": 3, "F": 4})
    other_grade_points: float = 2.0
    portfolio_edges: tuple[float, ...] = (0.5, 1.5, 2.5, 3.5)
    # Payment variance categories: right-closed upper edges and labels.
    variance_edges: tuple[int, ...] = (0, 10, 30, 60)
    variance_labels: tuple[str, ...] = ("Early/On-Time", "Slightly Late", "Late", "Very Late", "Severely Late")
    # Unbilled work.
    stale_days: int = 60
    leakage_levels: tuple[tuple[float, str], ...] = ((0.25, "Critical"), (0.15, "Warning"), (0.05, "Monitor"))
    leakage_action_level: float = 0.15
    # Without invoices, invoiced value is taken as this multiple of unbilled value.
    no_invoice_ratio: float = 5.0
    # Forecasts and trends.
    moving_window: int = 3
    band_scale: float = 0.95
    quarterly_horizon: int = 4
    quarterly_widening: float = 0.10
    monthly_horizon: int = 6
    monthly_widening: float = 0.05
    # At-risk scoring.
    recent_days: int = 90
    late_threshold_days: int = 30
    trend_threshold: float = 15.0
    # Cohorts by mean payment variance.
    cohort_edges: tuple[int, ...] = (0, 10, 30)
    cohort_labels: tuple[str, ...] = ("Early Payer", "On-Time Payer", "Slow Payer", "Problem Payer")
    # Relative error of approximate quantiles (rank error = count / accuracy).
    quantile_accuracy: int = 10_000


DEFAULT_POLICY = Policy()
