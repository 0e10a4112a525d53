"""Incremental maintenance of the clean prices table from a stream of raw rows."""

from pitfolio.streaming.ingest import (
    current_market,
    current_prices,
    raw_price_stream,
    start_price_ingest,
)

__all__ = ["current_market", "current_prices", "raw_price_stream", "start_price_ingest"]
