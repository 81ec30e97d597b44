"""Server consolidation planning on Spark: reconcile inventories, classify servers, size orders."""

from fleetfold.operators.capacity import Target
from fleetfold.operators.rules import Rule
from fleetfold.plans.reconcile import Fleet
from fleetfold.policy import STANDARD_POLICY, ImportSettings, Policy
from fleetfold.sources.tables import Estate

__all__ = [
    "STANDARD_POLICY",
    "Estate",
    "Fleet",
    "ImportSettings",
    "Policy",
    "Rule",
    "Target",
]
