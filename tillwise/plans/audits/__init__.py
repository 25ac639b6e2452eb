"""Audits of the daily report's inputs, revenue and email delivery."""
