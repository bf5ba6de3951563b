"""Spark ML models: listener cohorts, the profile classifier and the fraud random forest."""
