"""A small synthetic market dataset with a high rate of edge cases and data quality problems.

It includes unusual symbols, every kind of invalid price and timestamp, rows on every boundary of the default range
and at DST transitions, a heavily skewed minute, and one series long enough to span several pages and blocks.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

from tests.support import (
    INF,
    NAN,
    timestamp_at,
    write_landing_tables,
    epoch_millis,
    epoch_seconds,
)

LONG_SYMBOL = "AAAQUL"
PAIRS = [
    LONG_SYMBOL,
    "BBBQUL",
    "AAABBB",
    "QULCCC",
    "BBBCCC",
    "CCCDDD",
    "EEEFFF",
    "GGGGGG",
]
ODD_SYMBOLS = ["aaaqul", "", "007", "a/b=c, #d.%20", "円" + "X" * 300]
UNLISTED_SYMBOLS = {"aaaqul", "EEEFFF"}
SYMBOLS_WITHOUT_PRIMARY = {"QULCCC", "007"}
SYMBOLS_WITHOUT_SECONDARY = {"007", LONG_SYMBOL}

_MINUTES_PER_DAY = 1440
# Start minutes of the intervals with data: around the range start, a chunk boundary, both DST
# transitions, the New York close, the rerun day, the range end and the end of its last month.
INTERVAL_STARTS = [
    -20,
    30 * _MINUTES_PER_DAY - 20,
    69 * _MINUTES_PER_DAY + 320,
    70 * _MINUTES_PER_DAY + 1240,
    307 * _MINUTES_PER_DAY + 250,
    365 * _MINUTES_PER_DAY - 20,
    396 * _MINUTES_PER_DAY - 20,
    397 * _MINUTES_PER_DAY - 20,
]
INTERVAL_MINUTES = 40
LONG_INTERVAL = range(8 * _MINUTES_PER_DAY, 8 * _MINUTES_PER_DAY + 4500)
FROZEN_INTERVAL = range(8 * _MINUTES_PER_DAY + 1500, 8 * _MINUTES_PER_DAY + 2900)
BAD_PRICES = [None, NAN, 0.0, -1.0, INF]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01",
    "2024-01-01 00:00:00\n",
    "2024-01-01 00:00:00+0530",
]


def land_edge_case_market(folder: Path) -> str:
    market = _MarketGenerator(random.Random(11))
    for symbol in PAIRS + ODD_SYMBOLS:
        market.add_symbol(symbol)
    market.add_flood(PAIRS[1], minute=7)
    listed_symbols = [
        symbol
        for symbol in PAIRS + ODD_SYMBOLS + ["NODATA"]
        if symbol not in UNLISTED_SYMBOLS
    ]
    return write_landing_tables(
        folder,
        instruments=[
            (symbol, 10.0 ** (index % 4)) for index, symbol in enumerate(listed_symbols)
        ],
        downloads=_make_downloads(),
        backfill_requests=_make_requests(market.random),
        **market.tables(),
    )


class _MarketGenerator:
    def __init__(self, rng: random.Random):
        self.random = rng
        self.feeds = {
            name: []
            for name in (
                "public_bars",
                "primary_ticks",
                "secondary_ticks",
                "terminal_bars",
                "terminal_ticks",
            )
        }
        self.stored = []
        self.common_moves = {}

    def tables(self) -> dict[str, list[tuple]]:
        """Assign sequence numbers in arrival order, simulating very late rows and duplicate tick deliveries."""
        tables = {
            "stored_bars": self.stored
            + [("TIMELESS", None, 1.0, 1.0, 1.0, 1.0, 1, 1.0)]
        }
        for name, rows in self.feeds.items():
            arrivals = sorted(
                rows,
                key=lambda row: row[0]
                + self.random.choice([0] * 12 + [0.5, 3, 400 * _MINUTES_PER_DAY]),
            )
            numbered = [(7 * index, *row[1:]) for index, row in enumerate(arrivals)]
            duplicates = (
                self.random.sample(numbered, 100) + numbered[50:51] * 500
                if name.endswith("ticks")
                else []
            )
            tables[name] = self.random.sample(
                numbered + duplicates, len(numbered + duplicates)
            )
        return tables

    def add_symbol(self, symbol: str) -> None:
        minutes = [
            start + offset
            for start in INTERVAL_STARTS
            for offset in range(INTERVAL_MINUTES)
            if not self.chance(0.06)
        ]
        price = self.random.choice([0.5, 1.25, 80.0])
        for minute in sorted(
            minutes + list(LONG_INTERVAL if symbol == LONG_SYMBOL else ())
        ):
            common_move = (
                self.common_moves.setdefault(minute, self.random.gauss(0, 1))
                if symbol in PAIRS[:3]
                else 0
            )
            is_frozen = minute in FROZEN_INTERVAL or (
                symbol == "CCCDDD" and minute % _MINUTES_PER_DAY not in range(10, 1430)
            )
            close = (
                price
                if is_frozen
                else round(
                    price
                    * math.exp(0.0006 * common_move + self.random.gauss(0, 0.0002)),
                    5,
                )
            )
            wick = 0 if is_frozen else round(price * self.random.random() * 0.0002, 5)
            self.add_bars(
                symbol,
                minute,
                [price, max(price, close) + wick, min(price, close) - wick, close],
            )
            self.add_ticks(symbol, minute, price, is_frozen)
            price = close

    def add_bars(self, symbol: str, minute: int, prices: list[float]) -> None:
        for version in range(self.random.choice([1] * 10 + [2, 3])):
            second = 30 if self.chance(0.03) else 0
            is_correction = (
                version and minute not in FROZEN_INTERVAL and self.chance(0.5)
            )
            ohlc = [price * 1.001 for price in prices] if is_correction else prices
            volume = self.random.choice([None, 0, -1, 5, 8, 13, 21, 34])
            time_ms = None if self.chance(0.01) else epoch_millis(minute, second)
            self.feeds["public_bars"].append(
                (minute, symbol, time_ms, *self.spoil(ohlc), volume)
            )
            if minute not in LONG_INTERVAL or self.chance(0.05):
                clock_skew = 120 if symbol == "BBBQUL" else 0
                terminal_prices = [
                    NAN if price is None else price for price in self.spoil(ohlc)
                ]
                self.feeds["terminal_bars"].append(
                    (
                        minute,
                        symbol,
                        epoch_seconds(minute + clock_skew, second),
                        *terminal_prices,
                        volume or 0,
                    )
                )
            if (
                self.chance(0.97 if minute in LONG_INTERVAL else 0.7)
                and symbol != "BBBCCC"
            ):
                time_str = self.random.choice(
                    [timestamp_at(minute, second).strftime("%Y.%m.%d %H:%M:%S")] * 200
                    + [None, "2024.02.30 00:00:00"]
                )
                base_spread = (
                    9.0
                    if minute % _MINUTES_PER_DAY not in range(3, 1437)
                    else self.random.choice([1.0, 1.25, 1.5, 1.5, 4.0, 0.0])
                )
                *stored_prices, spread = self.spoil([*ohlc, base_spread])
                self.stored += [
                    (symbol, time_str, *stored_prices, volume, spread)
                ] * self.random.choice([1] * 20 + [2])

    def add_ticks(
        self, symbol: str, minute: int, price: float, is_frozen: bool
    ) -> None:
        for _ in range(
            self.random.choice(
                [0, 0, 1] if minute in LONG_INTERVAL else [0, 1, 2, 3, 4]
            )
        ):
            second = self.random.choice(
                [0, 0, 59.999, 30, self.random.randrange(60_000) / 1000]
            )
            bid = (
                price
                if is_frozen
                else round(
                    price
                    * self.random.choice(
                        [1] * 20 + [1.0001, 0.9999] * 10 + [1.05, 0.95]
                    ),
                    5,
                )
            )
            relative_spread = (
                0.0001
                if is_frozen
                else self.random.choice([0.0001, 0.0002, 0.0004, 0.002, 0, -0.0001])
            )
            quote = [bid, round(bid * (1 + relative_spread), 5)]
            arrival_time = minute + second / 60
            if symbol not in SYMBOLS_WITHOUT_PRIMARY or minute < 0:
                time_ms = None if self.chance(0.01) else epoch_millis(minute, second)
                self.feeds["primary_ticks"].append(
                    (
                        arrival_time,
                        symbol,
                        time_ms,
                        *self.spoil(quote),
                        self.random.choice([None, 0.0, 1.5, 2.0, NAN]),
                    )
                )
            if symbol not in SYMBOLS_WITHOUT_SECONDARY and self.chance(0.6):
                self.feeds["secondary_ticks"].append(
                    (
                        arrival_time,
                        symbol,
                        self.iso(timestamp_at(minute + self.chance(0.3), second)),
                        *self.spoil(quote),
                    )
                )
            if self.chance(0.6):
                terminal_prices = [
                    NAN if price is None else price for price in self.spoil(quote)
                ]
                self.feeds["terminal_ticks"].append(
                    (
                        arrival_time,
                        symbol,
                        epoch_seconds(minute, second),
                        *terminal_prices,
                    )
                )

    def add_flood(self, symbol: str, minute: int) -> None:
        """Create a hot key: thousands of deliveries of one bar, and as many ticks within one millisecond."""
        price = 1.0
        for index in range(4000):
            price = self.random.choice([1.0, 1.5]) if self.chance(0.1) else price
            arrival_time = minute + index / 4000
            self.feeds["public_bars"].append(
                (
                    arrival_time,
                    symbol,
                    epoch_millis(minute),
                    price,
                    price,
                    price,
                    price,
                    1,
                )
            )
            self.feeds["primary_ticks"].append(
                (
                    arrival_time,
                    symbol,
                    epoch_millis(minute, 1),
                    price,
                    price + 0.125,
                    1.0,
                )
            )
            self.feeds["secondary_ticks"].append(
                (
                    arrival_time,
                    symbol,
                    self.iso(timestamp_at(minute, 1)),
                    price,
                    price + 0.25,
                )
            )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def spoil(self, prices: list[float]) -> list[float | None]:
        return [
            self.random.choice(BAD_PRICES) if self.chance(0.012) else price
            for price in prices
        ]

    def iso(self, timestamp: datetime) -> str | None:
        if self.chance(0.04):
            return self.random.choice(BAD_TIMES)
        tz = timezone(timedelta(minutes=self.random.choice([0, 0, 330, -300, -30])))
        time_str = timestamp.astimezone(tz).isoformat(self.random.choice(" T"))
        return time_str.replace("+00:00", self.random.choice(["", "Z", "+00:00"]))


def _make_downloads() -> list[tuple]:
    """Build synthetic vendor files with deliberately malformed content."""
    time_ms = epoch_millis(5)
    numbers = [
        "1.5",
        " 2 ",
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e3",
        "1E-2",
        "1e999",
        "-3.7",
        "+.5",
        "5.",
        "1d",
        "0x10",
        "1e30",
        "\t7",
    ]
    epoch_times = [
        time_ms,
        f" {time_ms} ",
        "",
        "-5",
        "1" * 15,
        "1" * 14,
        "0",
        f"{time_ms}.0",
        "datetime",
        "١٢٣",
    ]
    iso_times = [text for text in BAD_TIMES if text] + [
        "2024-03-10T02:30:00.1234567891-03:30",
        " 2024-01-01 00:00:00Z ",
    ]
    files = {
        "bars": [
            "DateTime,Open,High,Low,Close,Vol\n"
            + "\n".join(f"{time_ms},1,2,0.5,{number},{number}" for number in numbers),
            " close , OPEN,low,high,datetime,close\r\n"
            + "".join(f"9,1,0.5,2,{text},1.5\r\n" for text in epoch_times)
            + "\r\n  \r\n1,2\r\n",
            f"datetime,open,close\n{time_ms},1,2\n",
            "datetime,open,high,low,close\n  \r\n\n ",
        ],
        "primary": [
            "ASK,BID,DATETIME,VOL,note\n"
            + "".join(f"{number},1,{time_ms},{number},遅延\n" for number in numbers)
            + f"1,1,{time_ms},1,a,b\n",
            "datetime,bid,ask\n"
            + "".join(f"{text},1,2\n" for text in epoch_times)
            + f"{time_ms},1,2\r",
            "datetime,bid,ask\n\r",
            "datetime,bid,ask",
        ],
        "secondary": [
            "stamp,ask,bid\n" + "".join(f"{text},2,1\n" for text in iso_times),
            "DateTime,bid,ask,datetime,bid\r\n"
            + "".join(f"junk,9,2,{text},1\r\n" for text in iso_times),
            "datetime,Bid,Ask\n2024-01-01 00:00:00,1,2\n",
        ],
        "other": ["time,bid,ask\n1,2,3\n"],
    }
    ids = count(1)
    return [
        (next(ids), feed, symbol, month, timestamp_at(days=index % 2), text)
        for feed, texts in files.items()
        for symbol, month in [
            (LONG_SYMBOL, "2024-01"),
            ("", "2025-01"),
            (ODD_SYMBOLS[-1], "2024-06"),
            (LONG_SYMBOL, "2023-12"),
        ]
        for index, text in enumerate(texts + [None, "", "<html>busy</html>"])
    ] + [(next(ids), "bars", "BBBQUL", "2024-02", timestamp_at(), None)]


def _make_requests(rng: random.Random) -> list[tuple]:
    time_ranges = [
        (timestamp_at(), timestamp_at(days=30)),
        (timestamp_at(days=30), timestamp_at(days=60)),
        (timestamp_at(), timestamp_at(days=30)),
        (timestamp_at(0, 0.5), timestamp_at(10, 0.5)),
        (timestamp_at(5), timestamp_at(5)),
        (timestamp_at(9), timestamp_at(1)),
    ]
    for _ in range(60):
        start = timestamp_at(
            rng.choice(INTERVAL_STARTS) + rng.randrange(40), days=-rng.choice([0, 1, 7])
        )
        time_ranges.append(
            (
                start,
                start
                + timedelta(
                    days=rng.choice([0, 1, 7, 45]), minutes=rng.choice([0, 10])
                ),
            )
        )
    return [
        (
            index,
            (
                LONG_SYMBOL
                if index < 6
                else rng.choice([LONG_SYMBOL, "aaaqul", "", "NODATA"])
            ),
            *time_range,
            rng.choice([None, 30, 7, 1, 0, -30]),
        )
        for index, time_range in enumerate(time_ranges)
    ]
