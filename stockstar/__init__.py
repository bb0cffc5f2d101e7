"""Spark-native sales and inventory warehouse for a business that sells through distributors.

The package turns raw deliveries (all-text staging tables) into a typed core layer, a star
schema and reports, with quality checks, reconciliation and repeatable anomaly repair. Every
job is a DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
