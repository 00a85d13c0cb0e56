"""Standard business reports on the star schema.

Monetary sums and string comparisons are exact. Top-N reports break ties by name, so results are
deterministic.
"""
