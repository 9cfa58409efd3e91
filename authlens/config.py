"""Run parameters shared by every stage."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal


def _default_fx() -> dict[str, Decimal]:
    # Units of each currency per one unit of the reporting currency.  The
    # reporting currency passes through; BRL uses a fixed proxy rate.
    return {"USD": Decimal("1"), "BRL": Decimal("5.50")}


@dataclass(frozen=True)
class Config:
    """Parameters of a build.

    ``salt_buckets`` splits any single content hash across that many tasks
    when numbering repeated rows, so one hot group of copies cannot land in
    one task.  ``broadcast_max_rows`` is the checked upper bound for
    broadcasting a lookup table; above it the lookup joins by shuffle.
    ``broadcast_max_copies`` is the checked upper bound on repeated rows
    whose (row id, occurrence) pairs are broadcast back onto the feed; above
    it they join by shuffle.  ``broadcast_max_flagged`` bounds the rows
    carrying a group flag that are broadcast at once; a build with more
    flags its rows in several parts.  ``broadcast_max_groups`` bounds the
    flagged groups whose hashes are broadcast to find their rows; above it all
    rows are shuffled by group.  ``store_buckets`` is the number of buckets of a stored fact, fixed at
    its first merge; choose it so that a bucket of the expected history fits a task.
    """

    reporting_currency: str = "USD"
    fx_per_reporting_unit: dict[str, Decimal] = field(default_factory=_default_fx)
    creator_share: Decimal = Decimal("0.80")
    reporting_period: date = date(2026, 7, 1)
    spine_start: date = date(2026, 1, 1)
    spine_end: date = date(2027, 1, 1)
    shared_ip_min_countries: int = 5
    market_min_attempts: int = 30
    like_for_like_accounts: tuple[str, str] = ("fp_core_us", "fp_latam")
    salt_buckets: int = 64
    broadcast_max_rows: int = 200_000
    broadcast_max_copies: int = 2_000_000
    broadcast_max_flagged: int = 1_000_000
    broadcast_max_groups: int = 4_000_000
    store_buckets: int = 32

    def __hash__(self) -> int:
        return hash(repr(self))


DEFAULT = Config()
