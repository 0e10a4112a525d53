"""Loading the raw tables and building the clean panel once per job."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pitfolio.operators import cleaning
from pitfolio.operators.calendar import trading_calendar
from pitfolio.sources.raw import RATIO_COLUMNS, read_raw_prices, read_raw_ratios, read_target_weights, read_trials


def table_file(data_dir: str, name: str) -> str:
    """Path of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass
class Panel:
    """Clean prices and ratios of one data folder, built lazily.

    Only :attr:`profile` runs a Spark job (the null profile that fixes the
    ratio columns, taken once on the uncut data); everything else is a lazy
    plan that Spark optimises together with the query that uses it.
    """

    spark: SparkSession
    data_dir: str
    max_time: str | None = cleaning.DEFAULT_MAX_TIME
    max_na: int = cleaning.DEFAULT_MAX_NA
    #: Also read the rows of assets that the vendor added later (``backfill_prices``, ``backfill_ratios``).
    backfill: bool = False
    _profile: cleaning.RatioProfile | None = field(default=None, repr=False)
    memo: dict = field(default_factory=dict, repr=False)

    @cached_property
    def raw_prices(self) -> DataFrame:
        rows = read_raw_prices(self.spark, table_file(self.data_dir, "raw_prices"))
        if self.backfill:
            rows = rows.unionByName(read_raw_prices(self.spark, table_file(self.data_dir, "backfill_prices")))
        return rows

    @cached_property
    def raw_ratios(self) -> DataFrame:
        rows = read_raw_ratios(self.spark, table_file(self.data_dir, "raw_ratios"))
        if self.backfill:
            rows = rows.unionByName(read_raw_ratios(self.spark, table_file(self.data_dir, "backfill_ratios")))
        return rows

    @cached_property
    def target_weights(self) -> DataFrame:
        return read_target_weights(self.spark, table_file(self.data_dir, "target_weights"))

    @cached_property
    def trials(self) -> DataFrame:
        return read_trials(self.spark, table_file(self.data_dir, "trials"))

    @property
    def profile(self) -> cleaning.RatioProfile:
        if self._profile is None:
            self._profile = cleaning.profile_ratios(self.raw_ratios)
        return self._profile

    @property
    def kept(self) -> list[str]:
        """Ratio columns kept under the missing-value limit, in table order."""
        return self.profile.kept(self.max_na)

    @property
    def months(self) -> int:
        """Upper bound on the calendar length: distinct valid ratio months."""
        return self.profile.months

    @cached_property
    def prices(self) -> DataFrame:
        """Clean returns ``permno, date, ret``, persisted: every later step of a job reads this one copy."""
        return cleaning.clean_returns(self.raw_prices, self.max_time).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def prices_full(self) -> DataFrame:
        """The whole clean prices table (all carried columns), for jobs that publish it."""
        return cleaning.clean_prices(self.raw_prices, self.max_time)

    @cached_property
    def ratios(self) -> DataFrame:
        """Clean ratios, persisted like :attr:`prices`."""
        return cleaning.clean_ratios(self.raw_ratios, self.raw_prices, self.kept, self.max_time).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """The decision calendar (one row per month), persisted."""
        return trading_calendar(self.ratios).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def price_dates(self) -> DataFrame:
        """Distinct clean price dates (one row per month), persisted."""
        return self.prices.select("date").distinct().persist(StorageLevel.MEMORY_AND_DISK)

    def cut(self, max_time: str) -> "Panel":
        """The same data with a training cutoff; the ratio columns stay those of the uncut data."""
        return Panel(self.spark, self.data_dir, max_time, self.max_na, self.backfill, self.profile)


def load_panel(
    spark: SparkSession,
    data_dir: str,
    max_time: str | None = cleaning.DEFAULT_MAX_TIME,
    max_na: int = cleaning.DEFAULT_MAX_NA,
    backfill: bool = False,
) -> Panel:
    """The clean panel of the raw tables in ``data_dir``."""
    return Panel(spark, data_dir, max_time, max_na, backfill)


class StoredPanel(Panel):
    """A panel opened from stored clean tables, for any number of backtests without cleaning again.

    It never reads raw files, so rows that arrive later change nothing until the tables are stored anew.
    """

    def __init__(self, prices: DataFrame, ratios: DataFrame):
        super().__init__(prices.sparkSession, data_dir="")
        self._stored_prices, self._stored_ratios = prices, ratios

    @cached_property
    def prices(self) -> DataFrame:
        return self._stored_prices.select("permno", "date", "ret")

    @cached_property
    def ratios(self) -> DataFrame:
        return self._stored_ratios.select("permno", "date", *self.kept, "sic2")

    @property
    def kept(self) -> list[str]:
        return [c for c in self._stored_ratios.columns if c in RATIO_COLUMNS]

    @cached_property
    def months(self) -> int:
        return self.calendar.count()
