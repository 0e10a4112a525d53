"""Builders of small raw tables for tests.  All values are made up for the tests."""

import datetime
import os
import tempfile

import pandas as pd

from pitfolio.sources.raw import RATIO_COLUMNS

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def month_text(year: int, month: int, day: int | None = None) -> str:
    last = (datetime.date(year + month // 12, month % 12 + 1, 1) - datetime.timedelta(days=1)).day
    return f"{day or last:02d}{MONTHS[month - 1]}{year}"


def write_raw(prices: list[tuple], ratios: list[tuple], weights: list[tuple] | None = None, trials: list[tuple] | None = None) -> str:
    """Write raw tables to a fresh folder.

    ``prices``: (permno, year, month, ret_text, sic2); ``ratios``: (permno, year, month, value).
    """
    folder = tempfile.mkdtemp(prefix="pitfolio-test-data-")
    prow = []
    for i, (permno, y, m, ret, sic2) in enumerate(prices):
        prow.append(
            dict(
                permno=permno, date=month_text(y, m), ret=ret, sic2=sic2, year=y, month=m, ticker=f"T{permno}",
                comnam=f"CO {permno}", prc=10.0, shrout=100, vol=1.0,
                loaded_at=pd.Timestamp(datetime.datetime(y, m, 1) + datetime.timedelta(days=40, seconds=i)),
            )
        )
    p = pd.DataFrame(prow).astype({"sic2": "Int32", "year": "int32", "month": "int32", "loaded_at": "datetime64[us]"})
    p.to_parquet(os.path.join(folder, "raw_prices.parquet"), index=False)
    rrow = []
    for permno, y, m, v in ratios:
        row = dict(permno=permno, public_date=month_text(y, m), adate=None, qdate=None)
        row.update({c: float(v) for c in RATIO_COLUMNS})
        rrow.append(row)
    pd.DataFrame(rrow).to_parquet(os.path.join(folder, "raw_ratios.parquet"), index=False)
    w = pd.DataFrame(weights or [], columns=["strategy", "buy_date", "permno", "weight"])
    w["buy_date"] = pd.to_datetime(w["buy_date"]).dt.date
    w.to_parquet(os.path.join(folder, "target_weights.parquet"), index=False)
    t = pd.DataFrame(trials or [(1, 1, 1, 0.5, 1)], columns=["trial_id", "n", "f", "v", "k"]).astype(
        {"trial_id": "int32", "n": "int32", "f": "int32", "k": "int32"}
    )
    t.to_parquet(os.path.join(folder, "trials.parquet"), index=False)
    return folder
