"""The mart's reporting layer: the performance view, parameterized reports and dashboard data."""
