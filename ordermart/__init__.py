"""A retail data mart on Spark: from raw order lines to a validated star schema and reports.

Every job takes a Spark session and a source and returns a DataFrame. ``ordermart.jobs`` lists
them all, and ``python -m ordermart`` runs them from the command line.
"""

__version__ = "0.1.0"
