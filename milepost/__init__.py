"""Milepost: regional indicators and scenario comparisons from transport model outputs, on Spark."""

from milepost.settings import ReportSettings, TransverseMercator

__all__ = ["ReportSettings", "TransverseMercator"]
