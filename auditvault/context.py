"""The run context: who is auditing, with which versions, flags and clock."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of a logged run event and the suffixes added for the two modes, in order.
EVENT_NAME = "model run"
NON_DESTRUCTIVE_SUFFIX = ":NON_DESTRUCTIVE"
FULL_REFRESH_SUFFIX = ":FULL_REFRESH"

# Schema that holds the audit tables themselves; audits skip it.
METRICS_SCHEMA = "analytics_metrics"


def yes_no(flag: bool) -> str:
    return "Y" if flag else "N"


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal (UTC wall-clock, no zone)."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


@dataclass(frozen=True)
class RunContext:
    """Everything an audit row records about the run that wrote it.

    The clock is passed in rather than read, so a run's rows are reproducible
    and two audits of one table in one run share their event time.
    """

    invocation_id: str
    engine_version: str
    project_name: str
    project_version: str
    package_name: str
    package_version: str
    event_timestamp: dt.datetime
    strict_mode: bool = False
    non_destructive: bool = False
    full_refresh: bool = False

    @property
    def event_name(self) -> str:
        name = EVENT_NAME
        if self.non_destructive:
            name += NON_DESTRUCTIVE_SUFFIX
        if self.full_refresh:
            name += FULL_REFRESH_SUFFIX
        return name

    def columns(self) -> dict[str, Column]:
        """The context values as literal columns, typed as in the stage."""
        return {
            "invocation_id": F.lit(self.invocation_id).cast("string"),
            "engine_version": F.lit(self.engine_version).cast("string"),
            "project_name": F.lit(self.project_name).cast("string"),
            "project_version": F.lit(self.project_version).cast("string"),
            "package_name": F.lit(self.package_name).cast("string"),
            "package_version": F.lit(self.package_version).cast("string"),
            "event_timestamp": ntz(self.event_timestamp),
            "flag_strict_mode": F.lit(yes_no(self.strict_mode)),
            "flag_non_destructive": F.lit(yes_no(self.non_destructive)),
            "flag_full_refresh": F.lit(yes_no(self.full_refresh)),
        }
