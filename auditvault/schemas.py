"""Column lists and types of the stage and vault tables."""

from __future__ import annotations

from pyspark.sql import types as T

STAGE_KEY_COLUMNS = [
    "invocation_id",
    "engine_version",
    "project_name",
    "project_version",
    "package_name",
    "package_version",
    "event_timestamp",
    "model_schema",
    "model_name",
]
FLAG_COLUMNS = ["flag_strict_mode", "flag_non_destructive", "flag_full_refresh"]
COUNT_COLUMNS = ["initial_row_count", "invocation_row_count", "final_row_count"]

# The logged event: the invocation stage without its arrival time.
EVENT_COLUMNS = STAGE_KEY_COLUMNS + FLAG_COLUMNS + COUNT_COLUMNS
INVOCATION_STAGE_COLUMNS = EVENT_COLUMNS + ["staged_at"]

_TYPES = {
    "event_timestamp": T.TimestampNTZType(),
    "staged_at": T.TimestampNTZType(),
    "load_dte": T.TimestampNTZType(),
    "initial_row_count": T.LongType(),
    "invocation_row_count": T.LongType(),
    "final_row_count": T.LongType(),
    "empty_row_count": T.LongType(),
    "unique_value_count": T.LongType(),
}


def typed(columns: list[str]) -> T.StructType:
    """A schema of these columns; those without a type of their own are text."""
    return T.StructType([T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in columns])


INVOCATION_STAGE = typed(INVOCATION_STAGE_COLUMNS)
INVOCATION_EVENT = typed(EVENT_COLUMNS)
COLUMN_STAGE_COLUMNS = STAGE_KEY_COLUMNS + ["column_name", "data_type_name", "empty_row_count", "unique_value_count"]
COLUMN_STAGE = typed(COLUMN_STAGE_COLUMNS)

VAULT_COLUMNS = {
    "h_invocation": ["invocation_hsh", "invocation_id", "load_dte"],
    "h_model": ["model_hsh", "model_schema", "model_name", "load_dte", "invocation_id"],
    "h_project": ["project_hsh", "project_name", "load_dte", "invocation_id"],
    "l_invocation_history": [
        "invocation_history_hsh",
        "invocation_hsh",
        "model_hsh",
        "project_hsh",
        "package_hsh",
        "initial_row_count",
        "invocation_row_count",
        "final_row_count",
        "load_dte",
        "invocation_id",
    ],
    "s_invocation_details": [
        "invocation_hsh",
        "flag_strict_mode",
        "flag_non_destructive",
        "flag_full_refresh",
        "engine_version",
        "diff_hsh",
        "load_dte",
        "invocation_id",
    ],
    "s_project_details": ["project_hsh", "project_version", "diff_hsh", "load_dte", "invocation_id"],
}
VAULT_TABLES = tuple(VAULT_COLUMNS)
VAULT_SCHEMAS = {name: typed(cols) for name, cols in VAULT_COLUMNS.items()}
