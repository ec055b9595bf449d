"""Request plans that tell the fetcher which candles to request from the exchange."""
