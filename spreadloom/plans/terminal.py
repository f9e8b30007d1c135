"""The terminal job: build spread bars from a trading terminal's own bars and ticks.

Terminal data is trusted as is: every bar is kept, including duplicates, and its volume is passed through.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_utc_timestamp,
    lit,
    to_timestamp,
    unix_seconds,
)

from spreadloom.files import Folder
from spreadloom.operators import joins
from spreadloom.operators.chunks import get_chunk_start, time_chunks
from spreadloom.operators.minutes import minute_summary
from spreadloom.ranges import DEFAULT_CHUNK_DAYS, TimeRange
from spreadloom.schemas import MINUTE_KEY, SPREAD_BARS
from spreadloom.session import run_concurrently
from spreadloom.sources.feeds import TERMINAL_BARS, TERMINAL_TICKS
from spreadloom.sources.landing import Instruments, LandingZone, instrument_table
from spreadloom.store.catalog import create_table_from_dataset, table_name_for
from spreadloom.store.datasets import read_dataset, write_report
from spreadloom.store.tables import Table, by_symbol, overwrite_partitions


@dataclass(frozen=True)
class TerminalResult:
    """The ``dataset`` after the run, and the catalog ``table`` holding its snapshot from the first run."""

    dataset: DataFrame
    table: DataFrame


def minute_spreads(ticks: DataFrame) -> DataFrame:
    return minute_summary(ticks).select(*MINUTE_KEY, "spread_tick")


def spread_bars(
    bars: DataFrame, spreads: DataFrame, instruments: DataFrame, zone: str | None = None
) -> DataFrame:
    """Build one spread bar for every bar of a listed symbol, using ``spreads`` from :func:`minute_spreads`.

    If ``zone`` is given, ``time`` is converted to local time and a ``utc_offset_minutes`` column is appended to
    disambiguate bars in the hour that repeats when daylight saving time ends.
    """
    enriched = joins.join_contracts(joins.join_bars_ticks(bars, spreads), instruments)
    if zone is None:
        return joins.project_spread_bars(enriched, col("tick_volume"))
    local_time = from_utc_timestamp("time", zone)
    offset_minutes = ((unix_seconds(local_time) - unix_seconds("time")) / 60).cast(
        "int"
    )
    localized = enriched.withColumns(
        {"time": local_time, "utc_offset_minutes": offset_minutes}
    )
    return joins.project_spread_bars(
        localized, col("tick_volume"), "utc_offset_minutes"
    )


def landed_spread_bars(
    landing: LandingZone,
    span: TimeRange,
    instruments: DataFrame,
    zone: str | None = None,
) -> DataFrame:
    ticks = landing.rows(TERMINAL_TICKS, span.whole_minutes())
    return spread_bars(
        landing.rows(TERMINAL_BARS, span), minute_spreads(ticks), instruments, zone
    )


def find_empty_chunks(
    bars: DataFrame, span: TimeRange, instruments: DataFrame, chunk_days: int
) -> DataFrame:
    """Return the chunks of the time range that have no terminal bars, per listed symbol."""
    symbol_ranges = instruments.select(
        "symbol", lit(span.start).alias("start"), lit(span.end).alias("end")
    )
    chunks = time_chunks(symbol_ranges, "start", "end", lit(chunk_days)).select(
        "symbol", "chunk_start", "chunk_end"
    )
    non_empty_chunks = bars.select(
        "symbol", get_chunk_start("time", span, chunk_days).alias("chunk_start")
    ).distinct()
    return chunks.join(non_empty_chunks, ["symbol", "chunk_start"], "left_anti")


def open_dataset(spark: SparkSession, output: str, zone: str | None = None) -> Table:
    """Open the dataset for ``zone``. Each time zone has its own, so a dataset never mixes time zones."""
    if zone is None:
        return Table(
            spark, f"{output}/terminal_spread_bars", SPREAD_BARS, by_symbol("time")
        )
    path = f"{output}/terminal_spread_bars_{zone.replace('/', '_').replace(':', '')}"
    return Table(
        spark, path, f"{SPREAD_BARS.toDDL()}, utc_offset_minutes int", by_symbol("time")
    )


def ensure_snapshot(dataset: Table, table_name: str | None = None) -> DataFrame:
    """Return the dataset's snapshot table from the catalog, creating it if it does not exist."""
    return create_table_from_dataset(
        dataset,
        table_name or table_name_for("terminal_spread_bars", dataset.path),
        f"{dataset.path}_table",
    )


def run_terminal_job(
    spark: SparkSession,
    data_dir: str,
    output: str,
    span: TimeRange,
    instruments: Instruments,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
    table_name: str | None = None,
    zone: str | None = None,
) -> TerminalResult:
    """Overwrite the data of every listed symbol that has bars in the time range, leaving other symbols unchanged.

    All chunks are computed in one pass, so ``chunk_days`` only sets the granularity of the gap report
    in ``<output>/reports/empty_chunks``. Use :class:`Backfill` to process chunk by chunk.
    If a ``zone`` such as Europe/Berlin is given, bars are written in local time; ``span`` is still in UTC.
    """
    if not span.chunks(chunk_days):
        raise ValueError("the range must end after it starts")
    landing = LandingZone(spark, data_dir)
    instruments_df = instrument_table(spark, instruments)
    dataset = open_dataset(spark, output, zone)

    def write_bars() -> DataFrame:
        dataset.overwrite(landed_spread_bars(landing, span, instruments_df, zone))
        return ensure_snapshot(dataset, table_name)

    def report_gaps() -> None:
        gaps = find_empty_chunks(
            landing.rows(TERMINAL_BARS, span), span, instruments_df, chunk_days
        )
        write_report(gaps, f"{output}/reports/empty_chunks")

    snapshot, _ = run_concurrently(spark, write_bars, report_gaps)
    return TerminalResult(dataset.read(), snapshot)


class Backfill:
    """A resumable terminal run, split into chunks so that an interruption loses only the chunks in progress.

    Each chunk is written to its own partition and gets a completion marker in ``<output>/finished``.
    A chunk without a marker is reprocessed, overwriting any partial output from an interrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        span: TimeRange,
        chunk_days: int = DEFAULT_CHUNK_DAYS,
    ):
        self.spark = spark
        self.span = span
        self.chunk_days = chunk_days
        self.chunks = span.chunks(chunk_days)
        self.data = Folder(spark, f"{output}/chunks")
        self.ledger = Folder(spark, f"{output}/finished")

    def pending(self) -> list[TimeRange]:
        markers = set(self.ledger.names())
        return [chunk for chunk in self.chunks if _marker_name(chunk) not in markers]

    def run(
        self,
        data_dir: str,
        instruments: Instruments,
        max_chunks: int | None = None,
        max_workers: int = 4,
    ) -> list[TimeRange]:
        """Write up to ``max_chunks`` pending chunks, oldest first, and return the chunks written."""
        instruments_df = instrument_table(self.spark, instruments)
        self._claim_folder(instruments_df)
        landing = LandingZone(self.spark, data_dir)
        bars = landing.landed(TERMINAL_BARS)
        ticks = landing.landed(TERMINAL_TICKS)

        def write_chunk(chunk: TimeRange) -> None:
            spreads = minute_spreads(
                TERMINAL_TICKS.standardize(ticks, chunk.whole_minutes())
            )
            df = spread_bars(
                TERMINAL_BARS.standardize(bars, chunk), spreads, instruments_df
            )
            overwrite_partitions(
                df.withColumn("chunk", lit(_format_timestamp(chunk.start))),
                self.data.path,
                "chunk",
            )
            self.ledger.mark(_marker_name(chunk))

        chunks = self.pending()[:max_chunks]
        run_concurrently(
            self.spark,
            *[partial(write_chunk, chunk) for chunk in chunks],
            at_once=max_workers,
        )
        return chunks

    def read(self) -> DataFrame:
        """Read all spread bars written so far."""
        return read_dataset(self.spark, self.data.path, SPREAD_BARS)

    def summary(self) -> DataFrame:
        """Summarize the written bars per symbol and chunk."""
        self.data.create()
        written_bars = self.spark.read.schema(
            f"{SPREAD_BARS.toDDL()}, chunk string"
        ).parquet(self.data.path)
        totals = written_bars.groupBy("symbol", "chunk").agg(
            expr("count(*) AS bars"),
            expr("min(time) AS first_time"),
            expr("max(time) AS last_time"),
            expr("sum(tick_volume) AS volume"),
            expr("max(spread) AS max_spread"),
        )
        chunk_start = to_timestamp("chunk", "yyyyMMdd'T'HHmmss.SSSSSSX")
        return totals.withColumn("chunk", chunk_start).withColumnRenamed(
            "chunk", "chunk_start"
        )

    def _claim_folder(self, instruments: DataFrame) -> None:
        """Record this backfill's plan, raising if the output directory belongs to a different plan.

        Different chunks would overlap those already written, and different instruments would be missing from them.
        """
        digest = instruments.selectExpr(
            "hex(zeroifnull(bit_xor(xxhash64(symbol, double(contract)))))"
        ).first()[0]
        plan_marker = (
            f"plan-{_format_timestamp(self.span.start)}-{self.chunk_days}d-{digest}"
        )
        conflicts = [
            name
            for name in self.ledger.names()
            if name.startswith("plan-") and name != plan_marker
        ]
        if conflicts:
            raise ValueError(
                f"{self.ledger.path} belongs to a backfill with other chunks or instruments ({conflicts[0]})"
            )
        self.ledger.mark(plan_marker)


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y%m%dT%H%M%S.%fZ")


def _marker_name(chunk: TimeRange) -> str:
    """Return the marker name. It includes the end time so that extending the range reruns a truncated last chunk."""
    return f"chunk-{_format_timestamp(chunk.start)}-{_format_timestamp(chunk.end)}"
