"""Models trained on sales data: forecasts, risk scores, peer groups and recommendations.

All models are deterministic: the same data gives the same result regardless of row order.
"""
