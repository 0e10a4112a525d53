"""Readers with declared schemas, and the Parquet table store."""

from pitfolio.sources.raw import (
    RATIO_COLUMNS,
    RAW_PRICES_SCHEMA,
    RAW_RATIOS_SCHEMA,
    TARGET_WEIGHTS_SCHEMA,
    TRIALS_SCHEMA,
    read_raw_prices,
    read_raw_ratios,
    read_table,
    read_target_weights,
    read_trials,
)
from pitfolio.sources.store import read_store, table_path, workspace, write_store

__all__ = [
    "RATIO_COLUMNS",
    "RAW_PRICES_SCHEMA",
    "RAW_RATIOS_SCHEMA",
    "TARGET_WEIGHTS_SCHEMA",
    "TRIALS_SCHEMA",
    "read_raw_prices",
    "read_raw_ratios",
    "read_store",
    "read_table",
    "read_target_weights",
    "read_trials",
    "table_path",
    "workspace",
    "write_store",
]
