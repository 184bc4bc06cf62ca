"""Structured Streaming versions of the integrity rules and live reports."""
