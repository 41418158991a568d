"""PySpark jobs for business reports, data loads and audits, using exact peso arithmetic."""

__version__ = "0.1.0"
