"""Meterhouse: a utility-billing warehouse on Spark, from raw report files to dashboards."""

from meterhouse.rules import BillingCalendar, BillingRules

__all__ = ["BillingCalendar", "BillingRules"]
__version__ = "0.1.0"
