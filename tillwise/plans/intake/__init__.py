"""Ingestion of franchise files and till feeds: validate, cast and quarantine invalid data."""
