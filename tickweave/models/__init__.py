"""Models fitted to daily returns: co-movement, factors, clusters, regimes and volatility forecasts."""
