"""Scalability tests: per-job and per-task work must stay bounded as sales volume grows."""
