"""Cleaning, reporting and market analytics for used-vehicle listings on Apache Spark."""

from forecourt.plans.city_report import city_band_report
from forecourt.plans.cleaning import clean_listings
from forecourt.plans.model_report import model_stats

__all__ = ["city_band_report", "clean_listings", "model_stats"]
