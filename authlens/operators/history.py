"""What happened to an attempt's fan and IP address shortly before it.

Attempts of one fan or address are looked at in stretches as long as the longest look back.
Each attempt stands in its own stretch and, as history only, in the next, so an address behind
a tenth of all attempts is spread over as many tasks as there are stretches.  Many fans or
addresses share a task, on one time line that leaves room between them.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

HOUR = 3_600_000_000
FAN_HOURS, ADDRESS_HOURS = 30 * 24, 24
ROWS_AT_ONCE = 100_000


def earlier_counts(at: np.ndarray, weight: np.ndarray, window: int) -> np.ndarray:
    """Sum of ``weight`` over the strictly earlier times within ``window``; times are sorted."""
    total = np.append(0, np.cumsum(weight))
    return total[np.searchsorted(at, at, "left")] - total[np.searchsorted(at, at - window, "left")]


def earlier_kinds(at: np.ndarray, kinds: np.ndarray, window: int) -> np.ndarray:
    """How many different non-null ``kinds`` the strictly earlier times within ``window`` have."""
    first, last = np.searchsorted(at, at - window, "left"), np.searchsorted(at, at, "left")
    seen, out, a, b = Counter(), np.zeros(len(at), np.int64), 0, 0
    known = pd.notna(kinds)
    for i in range(len(at)):
        while b < last[i]:
            if known[b]:
                seen[kinds[b]] += 1
            b += 1
        while a < first[i]:
            if known[a]:
                seen[kinds[a]] -= 1
                if not seen[kinds[a]]:
                    del seen[kinds[a]]
            a += 1
        out[i] = len(seen)
    return out


def _in_stretches(attempts: DataFrame, key: str, hours: int, parts: int) -> GroupedData:
    """Attempts with a ``key`` by stretches of ``hours``; ``own``: not only there as history."""
    stretch = F.floor(F.col("at") / (hours * HOUR))
    placed = F.explode(F.array(F.struct(stretch.alias("stretch"), F.lit(True).alias("own")), F.struct((stretch + 1).alias("stretch"), F.lit(False).alias("own"))))
    part = F.pmod(F.xxhash64(key), F.lit(parts)).alias("part")
    return attempts.where(F.col(key).isNotNull()).select("*", part, placed.alias("x")).select(*attempts.columns, "part", "x.*").groupBy("part", "stretch")


def _on_one_line(part: pd.DataFrame, key: str, hours: int) -> pd.DataFrame:
    """Rows in order of time, one ``key`` after another, too far apart for any look back."""
    at = part["at"] - part["at"].min() + pd.factorize(part[key])[0] * np.int64(3 * hours * HOUR)
    return part.assign(at=at).sort_values("at", kind="stable")


def attempt_history(attempts: DataFrame) -> DataFrame:
    """Each attempt with four counts over strictly earlier attempts.

    ``attempts`` has ``record_hash`` (unique), ``attempted_at``, ``fan_email_token, fan_ip,
    card_bin`` and ``is_approved``.  ``fan_attempts_24h``, ``fan_declines_7d`` (not approved) and
    ``fan_cards_30d`` (different cards) are those of the same fan, null without one;
    ``ip_fans_1h`` counts the different fans of the same address, null without one.
    """
    rows = attempts.select("record_hash", "fan_email_token", "fan_ip", "card_bin", "is_approved", F.unix_micros("attempted_at").alias("at"))

    def of_fan(part: pd.DataFrame) -> pd.DataFrame:
        part = _on_one_line(part, "fan_email_token", FAN_HOURS)
        at = part["at"].to_numpy()
        found = pd.DataFrame({
            "record_hash": part["record_hash"],
            "fan_attempts_24h": earlier_counts(at, np.ones(len(at), np.int64), 24 * HOUR),
            "fan_declines_7d": earlier_counts(at, ~part["is_approved"].to_numpy(bool), 7 * 24 * HOUR),
            "fan_cards_30d": earlier_kinds(at, part["card_bin"].to_numpy(), 30 * 24 * HOUR),
        })
        return found[part["own"].to_numpy(bool)]

    def of_address(part: pd.DataFrame) -> pd.DataFrame:
        part = _on_one_line(part, "fan_ip", ADDRESS_HOURS)
        found = pd.DataFrame({"record_hash": part["record_hash"], "ip_fans_1h": earlier_kinds(part["at"].to_numpy(), part["fan_email_token"].to_numpy(), HOUR)})
        return found[part["own"].to_numpy(bool)]

    parts = max(1, ceil(rows.count() / ROWS_AT_ONCE))
    fans = _in_stretches(rows, "fan_email_token", FAN_HOURS, parts).applyInPandas(
        of_fan, "record_hash string, fan_attempts_24h long, fan_declines_7d long, fan_cards_30d long")
    addresses = _in_stretches(rows, "fan_ip", ADDRESS_HOURS, parts).applyInPandas(of_address, "record_hash string, ip_fans_1h long")
    return attempts.select("record_hash", "attempted_at").join(fans, "record_hash", "left").join(addresses, "record_hash", "left")
