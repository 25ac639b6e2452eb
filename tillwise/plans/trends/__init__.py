"""KPI trends over time.

Sales lines are always aggregated to daily grain first. Each store's window partition is bounded
by the number of calendar days, so it stays small regardless of sales volume.
"""
