"""Read market data tables from the landing zone by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from spreadloom import schemas
from spreadloom.files import Folder
from spreadloom.functions.spreads import is_valid_quote
from spreadloom.operators.joins import broadcast_if_small, union_all
from spreadloom.ranges import TimeRange
from spreadloom.sources import series
from spreadloom.sources.columns import empty_dataframe, has_quote_columns, to_dataframe
from spreadloom.sources.feeds import PRIMARY_TICKS, PUBLIC_BARS, Feed
from spreadloom.sources.layouts import read_by_layout

Instruments = DataFrame | Iterable[tuple[str, float]]

STORE_FOLDER = "spread_bars"
_CSV_OPTIONS = {
    "header": True,
    # Fail if a file's header differs from the first file's, instead of silently misreading its columns.
    "enforceSchema": False,
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}


def instrument_table(spark: SparkSession, instruments: Instruments) -> DataFrame:
    """Return the symbols to process and their contract sizes, given a DataFrame or (symbol, contract) pairs."""
    if isinstance(instruments, DataFrame):
        return instruments.select("symbol", "contract")
    pairs = [(symbol, float(contract)) for symbol, contract in instruments]
    if len(dict(pairs)) < len(pairs):
        raise ValueError("a symbol is listed twice among the instruments")
    return broadcast_if_small(to_dataframe(spark, pairs, schemas.INSTRUMENTS))


class LandingZone:
    """Reader for ``<folder>/<table>.parquet`` and, for feeds, ``<folder>/<table>.csv``.

    Each path may be a file or a directory, with the symbol as a column or in ``symbol=`` partitions.
    Column names, order and types may vary across a feed's Parquet files.
    A missing feed or store is treated as empty; a corrupt file or any other missing table raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._scans: dict[Feed, list[DataFrame]] = {}
        if not self.folder.exists():
            raise FileNotFoundError(f"no landing folder at {folder}")

    def location(self, feed: Feed) -> Folder | None:
        """Return the location of the feed's files, or None if it does not exist."""
        return self._first_present(f"{feed.name}.parquet", f"{feed.name}.csv")

    def landed(self, feed: Feed, absent_volume: float | None = None) -> DataFrame:
        """Read the feed's raw rows in its declared schema. A missing volume column defaults to ``absent_volume``."""
        # Offset each layout so that seq values generated from row order do not collide.
        dfs = [
            feed.conform(df, absent_volume, first_seq=index << 54)
            for index, df in enumerate(self._layouts(feed))
        ]
        return union_all(dfs or [empty_dataframe(self.spark, feed.schema)])

    def discarded_symbols(self, feed: Feed) -> DataFrame | None:
        """Return the symbols in fallback feed files that lack ``bid`` or ``ask``, or None if no such file exists."""
        discarded_dfs = [
            df.select("symbol")
            for df in self._layouts(feed)
            if not has_quote_columns(df)
        ]
        return union_all(discarded_dfs).distinct() if discarded_dfs else None

    def rows(
        self, feed: Feed, span: TimeRange | None = None, keep_unreadable: bool = False
    ) -> DataFrame:
        """Return the feed's standardized bars or ticks, including duplicates and invalid prices."""
        return feed.standardize(self.landed(feed), span, keep_unreadable)

    def unreadable(self, *feeds: Feed) -> DataFrame:
        """Return rows with invalid timestamps as JSON in ``landed_row``, with occurrence counts in ``copies``."""
        df = union_all(
            self.rows(feed, keep_unreadable=True).withColumn("feed", lit(feed.name))
            for feed in feeds
        )
        return (
            df.where("time IS NULL")
            .groupBy("feed", "symbol", "landed_row")
            .agg(expr("count(*) AS copies"))
        )

    def bars(self, feed: Feed = PUBLIC_BARS) -> DataFrame:
        """Return the latest bar per symbol and minute, if it is valid."""
        return series.latest_valid_bars(self.rows(feed))

    def quotes(self, feed: Feed = PRIMARY_TICKS) -> DataFrame:
        """Return valid quotes. Duplicates are kept, since each analysis can deduplicate cheaply in its own shuffle."""
        return self.rows(feed).where(is_valid_quote())

    def stored_bars(self) -> DataFrame:
        """Read unvalidated rows from ``stored_bars.parquet``, falling back to this folder's spread-bar store."""
        location = self._first_present("stored_bars.parquet", STORE_FOLDER)
        if location is None:
            return empty_dataframe(self.spark, schemas.SPREAD_BARS)
        return self._parquet(location, schemas.SPREAD_BARS)

    def spread_bars(self) -> DataFrame:
        """Return the latest valid stored spread bar per symbol and minute."""
        return series.latest_valid_spread_bars(self.stored_bars())

    def instruments(self) -> DataFrame:
        return self._parquet(self.folder / "instruments.parquet", schemas.INSTRUMENTS)

    def downloads(self) -> DataFrame:
        return self._parquet(self.folder / "downloads.parquet", schemas.DOWNLOADS)

    def backfill_requests(self) -> DataFrame:
        return self._parquet(
            self.folder / "backfill_requests.parquet", schemas.BACKFILL_REQUESTS
        )

    def _first_present(self, *names: str) -> Folder | None:
        candidates = (self.folder / name for name in names)
        return next((candidate for candidate in candidates if candidate.exists()), None)

    def _parquet(self, location: Folder, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(location.path).select(*schema.names)
        )

    def _layouts(self, feed: Feed) -> list[DataFrame]:
        """Return one DataFrame per file schema, with its original columns. The file listing is cached on first use."""
        if feed not in self._scans:
            location = self.location(feed)
            if location is None:
                return []
            self._scans[feed] = (
                read_by_layout(location)
                if location.path.endswith(".parquet")
                else self._csv(location)
            )
        return self._scans[feed]

    def _csv(self, location: Folder) -> list[DataFrame]:
        """Read CSV files that share one header. Use ``sources.downloads`` for files with differing headers."""
        columns = (
            self.spark.read.csv(location.path, **_CSV_OPTIONS).columns
            if location.data_names()
            else []
        )
        if set(columns) <= {"symbol"}:
            return []
        # Declare every column as a string so that a partition such as symbol=007 is not inferred as numeric.
        string_schema = ", ".join(f"`{name}` string" for name in columns)
        return [
            self.spark.read.csv(location.path, schema=string_schema, **_CSV_OPTIONS)
        ]
