"""Cleaned price series: candle and snapshot deduplication, resampling and currency conversion."""
