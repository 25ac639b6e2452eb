"""Approximate queries that use sketches and samples to avoid shuffling every line."""
