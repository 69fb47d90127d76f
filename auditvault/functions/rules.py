"""Validation rules of staged audit rows, as one column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditvault.schemas import FLAG_COLUMNS

FLAG_VALUES = ("Y", "N")


def stage_reject_reason(prefix: str = "") -> Column:
    """The first rule a staged row breaks, or NULL when it is accepted.

    * ``missing_key``: run id, model schema or model name is NULL;
    * ``bad_flag``: a flag is not exactly 'Y' or 'N' (NULL fails);
    * ``bad_counts``: the final count is NULL or negative, or the other two
      counts are neither both NULL with final 0 (an empty table) nor both
      non-negative and adding up to the final count.
    """

    def c(name: str) -> Column:
        return F.col(prefix + name)

    missing_key = c("invocation_id").isNull() | c("model_schema").isNull() | c("model_name").isNull()
    bad_flag = F.lit(False)
    for flag in FLAG_COLUMNS:
        bad_flag = bad_flag | ~F.coalesce(c(flag).isin(*FLAG_VALUES), F.lit(False))
    initial, inserted, final = c("initial_row_count"), c("invocation_row_count"), c("final_row_count")
    empty_table = initial.isNull() & inserted.isNull() & (final == 0)
    consistent = (
        initial.isNotNull()
        & inserted.isNotNull()
        & (initial >= 0)
        & (inserted >= 0)
        & ((initial + inserted) == final)
    )
    counts_ok = final.isNotNull() & (final >= 0) & F.coalesce(empty_table | consistent, F.lit(False))
    return (
        F.when(missing_key, F.lit("missing_key"))
        .when(bad_flag, F.lit("bad_flag"))
        .when(~counts_ok, F.lit("bad_counts"))
        .otherwise(F.lit(None).cast("string"))
    )
