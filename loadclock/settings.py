"""Run settings for the turnaround jobs.

A run is described by one frozen :class:`Settings` value.  Only ``as_of`` is
required; every other field defaults to the behaviour of the deployment the
logs come from (drive-letter alias of the file share, the processing functions
whose output is repaired, the look-back windows, the default target).

Settings can also be taken from a Spark session, so that a scheduled job is
configured with ``--conf loadclock.as_of=2025-02-01`` and friends.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Drive-letter alias of the shared file store and the network share it stands
# for; both spellings occur in the logs and are made equal before matching.
DEFAULT_PATH_PREFIXES: tuple[tuple[str, str], ...] = (
    ("Y:\\", "\\\\fs01.retail.invalid\\dfs\\"),
)
# Processing functions that sometimes fail to log their output file, as a
# comma-separated list (items are not trimmed).
DEFAULT_REPAIR_FUNCTIONS = "Decompress-File,Copy-File"
# Name of the stored procedure whose presence marks a tenant as ready.
DEFAULT_PROCEDURE_NAME = "usp_build_turnaround"
# The reporting run the bundled jobs describe when no as_of is configured:
# run on the first of January 2025, it reports December 2024.
DEFAULT_AS_OF = dt.date(2025, 1, 1)

CONF_PREFIX = "loadclock."


def previous_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last calendar day of the month before ``as_of``."""
    first_this = as_of.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), last_prev


def period_label(as_of: dt.date) -> str:
    """The reported month spelled out, such as ``January 2025``."""
    start, _ = previous_month(as_of)
    return start.strftime("%B %Y")


def add_months(day: dt.date, months: int) -> dt.date:
    """The first of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class Settings:
    """Everything a monthly run needs besides its input tables."""

    as_of: dt.date
    path_prefixes: tuple[tuple[str, str], ...] = DEFAULT_PATH_PREFIXES
    repair_functions: str = DEFAULT_REPAIR_FUNCTIONS
    inventory_lookback_days: int = 5
    step_lookback_days: int = 5
    job_lookback_days: int = 15
    landing_tolerance_days: int = 5
    excluded_load_token: str = "sunset"
    excluded_step_function: str = "Inventory-FTP"
    excluded_job_function: str = "SSIS Package"
    fixed_token: str = "_fixed.txt"
    default_ola_days: int = 5
    # Include loads started after 00:00 on the last day of the month.
    full_last_day: bool = False
    # "step" measures from the input of the last step, "root" from the first
    # file of the processing chain.
    origin: str = "step"
    # Remove ".Map.xml" from load-side map names that hold a folder as well.
    symmetric_map_keys: bool = False
    procedure_name: str = DEFAULT_PROCEDURE_NAME
    frequencies: tuple[str, ...] = field(
        default=("Adhoc", "BiWeekly", "Daily", "Monthly", "Quarterly", "Weekly")
    )

    @property
    def period_start(self) -> dt.date:
        return previous_month(self.as_of)[0]

    @property
    def period_end(self) -> dt.date:
        return previous_month(self.as_of)[1]

    @property
    def period_label(self) -> str:
        return period_label(self.as_of)

    @property
    def repair_function_list(self) -> list[str]:
        return self.repair_functions.split(",")

    def start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.period_start, dt.time())

    def end_ts(self) -> dt.datetime:
        """Upper bound of the period: 00:00 of the last day, or its very end."""
        if self.full_last_day:
            return dt.datetime.combine(self.period_end, dt.time(23, 59, 59, 999999))
        return dt.datetime.combine(self.period_end, dt.time())

    def lookback_ts(self, days: int) -> dt.datetime:
        return self.start_ts() - dt.timedelta(days=days)

    def with_as_of(self, as_of: dt.date) -> "Settings":
        return dataclasses.replace(self, as_of=as_of)

    def replace(self, **changes) -> "Settings":
        return dataclasses.replace(self, **changes)

    @classmethod
    def from_session(cls, spark: SparkSession, as_of: dt.date | None = None) -> "Settings":
        """Settings from ``loadclock.*`` Spark configuration, with defaults."""
        conf = spark.conf

        def get(name: str, default: str | None = None) -> str | None:
            return conf.get(CONF_PREFIX + name, default)

        if as_of is None:
            raw = get("as_of")
            as_of = dt.date.fromisoformat(raw) if raw else DEFAULT_AS_OF
        prefixes = DEFAULT_PATH_PREFIXES
        raw_prefixes = get("path_prefixes")
        if raw_prefixes:
            # "old=>new;old2=>new2"
            prefixes = tuple(
                tuple(item.split("=>", 1)) for item in raw_prefixes.split(";") if item
            )
        return cls(
            as_of=as_of,
            path_prefixes=prefixes,
            repair_functions=get("repair_functions", DEFAULT_REPAIR_FUNCTIONS),
            procedure_name=get("procedure_name", DEFAULT_PROCEDURE_NAME),
            full_last_day=(get("full_last_day", "false").lower() == "true"),
        )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as given.  Only a local-mode session without one gets a fresh folder of its
    own, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="loadclock-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder on shared storage"
    )
