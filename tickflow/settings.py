"""Window settings shared by the batch means, the stream and the read queries.

One object holds the window length, the slide and the watermark delay, so that
the means job and the "last closed window" lookup can never disagree on the
slide.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WindowSettings:
    """Sliding event-time windows, in whole seconds.

    ``duration`` must be a multiple of ``slide``; windows start at epoch
    multiples of ``slide`` and are half-open ``[start, start + duration)``.
    """

    duration: int = 300
    slide: int = 30
    watermark: int = 300

    def __post_init__(self) -> None:
        if self.slide <= 0 or self.duration <= 0:
            raise ValueError("duration and slide must be positive")
        if self.duration % self.slide:
            raise ValueError("duration must be a multiple of slide")

    @property
    def panes(self) -> int:
        """Number of slide-long panes in one window (windows per tick)."""
        return self.duration // self.slide

    def spark_duration(self) -> str:
        return f"{self.duration} seconds"

    def spark_slide(self) -> str:
        return f"{self.slide} seconds"

    def spark_watermark(self) -> str:
        return f"{self.watermark} seconds"


DEFAULT_WINDOWS = WindowSettings()

# Period of the chart page's refresh, in seconds.
CHART_STEP_SECONDS = 10

# Required keys of an asset inside a snapshot's data.coins array, in the order
# the quarantine list reports them.
REQUIRED_COIN_KEYS = (
    "name", "symbol", "id", "uuid", "numberOfMarkets",
    "volume", "marketCap", "totalSupply", "price", "change",
)

# The eleven fields of a wire tick, in wire order.
TICK_FIELDS = (
    "name_coin", "symbol_coin", "id", "uuid", "number_of_markets", "volume",
    "market_cap", "total_supply", "price", "percent_change_24hr", "timestamp",
)
