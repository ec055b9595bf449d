"""Reporting queries for dashboards and market overviews."""
