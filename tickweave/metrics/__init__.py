"""Metrics for comparing trading pairs: price indices, volatility, beta, risk and technical indicators."""
