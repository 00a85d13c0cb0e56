"""Models for order line loss prediction, sales forecasting and customer segmentation.

Each model is trained on aggregates of the full fact table and writes its own evaluation report.
"""
