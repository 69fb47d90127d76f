"""Reports over the staged audit log: runs, versions, drift, arrival and growth.

All reports read the stage (and the model catalog where named) and are built
from aggregates and skew-safe sequence operators, so a hot model or project
does not concentrate work in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditvault.context import METRICS_SCHEMA, ntz
from auditvault.functions.rules import stage_reject_reason
from auditvault.functions.timing import days_between, seconds_between
from auditvault.operators import sequence
from auditvault.functions.hashing import hash_key
from auditvault.operators.satellites import condense, first_sightings, one_state_per_time
from auditvault.plans.vault_jobs import store_for
from auditvault.schemas import EVENT_COLUMNS, INVOCATION_STAGE_COLUMNS
from auditvault.session import saved
from auditvault.sources.tables import read_table

MODEL_KEYS = ["model_schema", "model_name"]
TREND_ORIGIN = dt.datetime(2026, 1, 5)
STALE_AS_OF = dt.datetime(2026, 3, 30)
STALE_DAYS = 7
TOP_MODELS = 20


def _stage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invocation_stage")


def distinct_events(stage: DataFrame) -> DataFrame:
    """Logged events once each: stage rows made distinct over all columns but ``staged_at``."""
    return stage.select(*EVENT_COLUMNS).distinct()


def _model() -> F.Column:
    return F.struct(*[F.col(c) for c in MODEL_KEYS])


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run: start and end, events, models, rows inserted, whether it fully refreshed."""
    ev = distinct_events(_stage(spark, folder)).where(F.col("invocation_id").isNotNull())
    return ev.groupBy("invocation_id").agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_model()).alias("models"),
        F.coalesce(F.sum("invocation_row_count"), F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.coalesce(F.max(F.col("flag_full_refresh") == "Y"), F.lit(False)).alias("full_refresh"),
    )


def row_count_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Events where a model's row count fell below half of its previous logged count."""
    ev = distinct_events(_stage(spark, folder)).where(F.col("final_row_count").isNotNull())
    marked = sequence.with_previous(
        ev, MODEL_KEYS, "event_timestamp", ["final_row_count"], tiebreak=["invocation_id", "final_row_count"], name="prev"
    )
    prev = F.col("prev.final_row_count")
    return marked.where(prev.isNotNull() & (F.col("final_row_count") * 2 < prev)).select(
        *MODEL_KEYS,
        "event_timestamp",
        "invocation_id",
        prev.alias("previous_final_row_count"),
        "final_row_count",
    )


def stale_models(
    spark: SparkSession, folder: str, as_of: dt.datetime = STALE_AS_OF, days: int = STALE_DAYS
) -> DataFrame:
    """Built models (outside the audit's own schema) not audited in the last ``days`` days."""
    catalog = read_table(spark, folder, "model_catalog").where(F.col("model_schema") != METRICS_SCHEMA)
    cutoff = F.timestamp_add("DAY", F.lit(-days), ntz(as_of))
    last = _stage(spark, folder).groupBy(*MODEL_KEYS).agg(
        F.max("event_timestamp").alias("last_logged"),
        F.max(F.col("event_timestamp") >= cutoff).alias("__recent"),
    )
    return (
        catalog.join(last, MODEL_KEYS, "left")
        .where(~F.coalesce(F.col("__recent"), F.lit(False)))
        .select(*MODEL_KEYS, "owner_name", "last_logged")
    )


def version_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Per project version: first and last sighting, runs and models that used it."""
    return _stage(spark, folder).groupBy("project_name", "project_version").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count_distinct("invocation_id").alias("runs"),
        F.count_distinct(_model()).alias("models"),
    )


def value_timeline(df: DataFrame, keys: list[str], value: str, time_col: str = "event_timestamp") -> DataFrame:
    """Each change of ``value`` per key over time, reverts included.

    Per key and instant the greatest value is kept; then a row is output when
    its value differs from the previous instant's.
    """
    per_instant = df.groupBy(*keys, time_col).agg(F.max(value).alias(value))
    return sequence.changes(per_instant, keys, time_col, value).select(*keys, value, F.col(time_col).alias("valid_from"))


def package_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The package versions each project used: one row per change, rollbacks included."""
    st = _stage(spark, folder).where(
        F.col("package_name").isNotNull()
        & F.col("package_version").isNotNull()
        & (F.col("package_name") != F.col("project_name"))
    )
    return value_timeline(st, ["project_name", "package_name"], "package_version")


def engine_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each project moved between engine versions, downgrades included."""
    st = _stage(spark, folder).where(F.col("engine_version").isNotNull())
    return value_timeline(st, ["project_name"], "engine_version")


def column_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift: each change of a column's logged type, reverts included."""
    cs = read_table(spark, folder, "column_stage").where(F.col("data_type_name").isNotNull())
    return value_timeline(cs, [*MODEL_KEYS, "column_name"], "data_type_name")


def current_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latest profile of every column of every audited model."""
    cs = read_table(spark, folder, "column_stage")
    return sequence.latest(
        cs,
        [*MODEL_KEYS, "column_name"],
        ["event_timestamp", "empty_row_count", "unique_value_count", "data_type_name"],
        ["data_type_name", "empty_row_count", "unique_value_count", "event_timestamp"],
    ).withColumnRenamed("event_timestamp", "profiled_at")


def daily_flag_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: runs that logged anything and runs in strict, non-destructive or full-refresh mode."""
    st = _stage(spark, folder)

    def runs_with(flag: str) -> F.Column:
        return F.count_distinct(F.when(F.col(flag) == "Y", F.col("invocation_id")))

    return st.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count_distinct("invocation_id").alias("runs"),
        runs_with("flag_strict_mode").alias("strict_runs"),
        runs_with("flag_non_destructive").alias("non_destructive_runs"),
        runs_with("flag_full_refresh").alias("full_refresh_runs"),
    )


def distinct_models_daily_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact logged events and an approximate count of distinct models (HyperLogLog++)."""
    return _stage(spark, folder).groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(_model(), rsd).alias("models_approx"),
    )


def largest_models(spark: SparkSession, folder: str, top: int = TOP_MODELS) -> DataFrame:
    """The models with the most rows at their latest audit (a top-k report)."""
    st = _stage(spark, folder).where(F.col("final_row_count").isNotNull())
    latest = sequence.latest(
        st, MODEL_KEYS, ["event_timestamp", "final_row_count"], ["final_row_count", "event_timestamp"]
    ).withColumnRenamed("event_timestamp", "logged_at")
    order = [F.desc("final_row_count"), F.asc_nulls_first("model_schema"), F.asc_nulls_first("model_name")]
    topk = latest.orderBy(*order).limit(top)
    return topk.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *MODEL_KEYS,
        "final_row_count",
        "logged_at",
    )


def duplicate_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Logged events staged more than once, with copies and first and last staging time."""
    return (
        _stage(spark, folder)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("staged_at").alias("first_staged_at"),
            F.max("staged_at").alias("last_staged_at"),
        )
        .where(F.col("copies") > 1)
    )


def stage_arrival_lag(spark: SparkSession, folder: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per staging day: rows, rows staged more than an hour after their event, and the worst lag."""
    lag = seconds_between("event_timestamp", "staged_at")
    return _stage(spark, folder).groupBy(F.to_date("staged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_seconds).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )


def run_duration_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile run duration per project."""
    runs = (
        _stage(spark, folder)
        .where(F.col("invocation_id").isNotNull())
        .groupBy("invocation_id")
        .agg(
            seconds_between(F.min("event_timestamp"), F.max("event_timestamp")).alias("seconds"),
            F.min("project_name").alias("project_name"),
        )
    )
    return runs.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("__p"),
    ).select("project_name", "runs", F.col("__p")[0].alias("p50_seconds"), F.col("__p")[1].alias("p90_seconds"))


def growth_points(stage: DataFrame, origin: dt.datetime = TREND_ORIGIN) -> DataFrame:
    """Each logged row count once per model and time: ``x`` in days since ``origin`` and ``y`` in rows."""
    logged = stage.where(F.col("final_row_count").isNotNull()).select(*MODEL_KEYS, "event_timestamp", "final_row_count").distinct()
    return logged.withColumns({"x": days_between(ntz(origin), F.col("event_timestamp")), "y": F.col("final_row_count").cast("double")})


def growth_lines(points: DataFrame) -> DataFrame:
    """Least-squares line per model, for models with three points or more at two times or more."""
    fit = points.groupBy(*MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("x").alias("__xs"),
        F.regr_slope("y", "x").alias("slope_rows_per_day"),
        F.regr_intercept("y", "x").alias("intercept_rows"),
        F.regr_r2("y", "x").alias("__r2"),
        F.var_pop("y").alias("__vy"),
    )
    return fit.where((F.col("points") >= 3) & (F.col("__xs") >= 2)).select(
        *MODEL_KEYS,
        "points",
        "slope_rows_per_day",
        "intercept_rows",
        F.when(F.col("__vy") > 0, F.col("__r2")).alias("r2"),
    )


def model_growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares row-count trend per model: slope per day, intercept and fit quality."""
    return growth_lines(growth_points(_stage(spark, folder)))


def _same_model(left: str, right: str) -> F.Column:
    """Equal model keys, a NULL schema being a value."""
    return F.col(f"{left}.model_schema").eqNullSafe(F.col(f"{right}.model_schema")) & F.col(f"{left}.model_name").eqNullSafe(F.col(f"{right}.model_name"))


def row_count_anomalies(spark: SparkSession, folder: str, limit: float = 3.0) -> DataFrame:
    """Logged row counts further from their model's trend than ``limit`` times its usual spread, and than a row.

    The spread comes from the residuals themselves: the closed form over sums
    would lose all digits for models that grow almost exactly along a line.
    """
    points = growth_points(_stage(spark, folder))
    expected = F.col("l.slope_rows_per_day") * F.col("p.x") + F.col("l.intercept_rows")
    placed = points.alias("p").join(growth_lines(points).alias("l"), _same_model("p", "l")).select("p.*", expected.alias("expected_rows"))
    off = F.col("y") - F.col("expected_rows")
    spread = placed.groupBy(*MODEL_KEYS).agg(F.sqrt(F.avg(off * off)).alias("spread"))
    found = placed.alias("p").join(spread.alias("s"), _same_model("p", "s")).select("p.*", "spread")
    return found.where((F.abs(off) > limit * F.col("spread")) & (F.abs(off) >= 1)).select(
        *MODEL_KEYS, "event_timestamp", "final_row_count", "expected_rows", (off / F.col("spread")).alias("deviation")
    )


def model_build_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long each model takes to build: the time since the run's previous event, as models are logged once built.

    Events at a run's first instant have no build time; events at one instant
    each get the whole gap before it.
    """
    events = _stage(spark, folder).where(F.col("invocation_id").isNotNull()).select("invocation_id", *MODEL_KEYS, "event_timestamp").distinct()
    instants = events.select("invocation_id", "event_timestamp").distinct()
    gaps = sequence.with_previous(instants, ["invocation_id"], "event_timestamp", ["event_timestamp"], name="before").where("before is not null")
    gaps = gaps.select("invocation_id", "event_timestamp", seconds_between("before.event_timestamp", "event_timestamp").alias("seconds"))
    return events.join(gaps, ["invocation_id", "event_timestamp"]).groupBy(*MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("builds"),
        F.sum("seconds").alias("total_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def peak_concurrent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per project and day, the most runs active at one instant, and the first such instant.

    A run is active from its first to its last event, both included.  Runs are
    cut at full hours and counted hour by hour, so that a busy project spreads
    over many tasks.
    """
    epoch = ntz(dt.datetime(1970, 1, 1))
    hour = lambda t: F.floor(seconds_between(epoch, F.col(t)) / 3600)
    runs = _stage(spark, folder).where(F.col("invocation_id").isNotNull()).groupBy("invocation_id").agg(
        F.min("project_name").alias("project_name"), F.min("event_timestamp").alias("start"), F.max("event_timestamp").alias("end")
    )
    hours = runs.select("project_name", "start", "end", F.explode(F.sequence(hour("start"), hour("end"))).alias("hour"))
    hours = hours.withColumn("opens", F.timestamp_add("HOUR", F.col("hour"), epoch))
    # a run that goes on into the next hour leaves none in this one
    begins = F.struct(F.greatest("start", "opens").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = F.when(F.col("hour") == hour("end"), F.array(begins, ends)).otherwise(F.array(begins))
    steps = hours.select("project_name", "hour", F.explode(changes).alias("step")).groupBy("project_name", "hour", "step.at", "step.change").agg(F.count(F.lit(1)).alias("runs"))
    # at one instant, runs that begin count before others end
    so_far = Window.partitionBy("project_name", "hour").orderBy("at", F.desc("change")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = steps.withColumn("active", F.sum(F.col("change") * F.col("runs")).over(so_far)).where("change = 1")
    first_most = F.max_by("at", F.struct("active", -seconds_between(epoch, F.col("at")))).alias("peak_at")
    return active.groupBy("project_name", F.col("at").cast("date").alias("day")).agg(F.max("active").alias("peak_runs"), first_most)


def project_version_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First time each (name, version) pair was seen as a project or as a package."""
    seen = first_sightings(
        _stage(spark, folder),
        [["project_name", "project_version"], ["package_name", "package_version"]],
        ["name", "version"],
        "event_timestamp",
    )
    return seen.withColumnRenamed("event_timestamp", "first_seen")


def validated_stage(stage: DataFrame) -> DataFrame:
    """Distinct staged rows with how often each occurs and the first rule it breaks."""
    return (
        stage.groupBy(*INVOCATION_STAGE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("reason", stage_reject_reason())
    )


def stage_validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate staged rows once each; accepted rows to a clean table, the rest to a quarantine."""
    store = store_for(spark, "stage_validate_quarantine")
    checked = saved(validated_stage(_stage(spark, folder)))
    store.overwrite("stage_clean", checked.where(F.col("reason").isNull()).drop("reason"))
    store.overwrite("stage_quarantine", checked.where(F.col("reason").isNotNull()))
    clean = store.read("stage_clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(store.read("stage_quarantine"))


PROFILE_PAYLOAD = ["data_type_name", "empty_row_count", "unique_value_count"]


def column_profile_states(column_stage: DataFrame) -> DataFrame:
    """Column-profile rows keyed for a satellite: hash of (schema, model, column), fingerprint of the profile."""
    keyed = column_stage.select(
        hash_key(*MODEL_KEYS, "column_name").alias("column_hsh"),
        *MODEL_KEYS,
        "column_name",
        *PROFILE_PAYLOAD,
        hash_key(*PROFILE_PAYLOAD).alias("diff_hsh"),
        F.col("event_timestamp").alias("load_dte"),
    )
    return one_state_per_time(keyed, "column_hsh", "load_dte", "diff_hsh", [*MODEL_KEYS, "column_name", *PROFILE_PAYLOAD])


def s_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Satellite of column profiles: each change of a column's type, empty count or distinct count."""
    states = column_profile_states(read_table(spark, folder, "column_stage"))
    return condense(states, "column_hsh", "load_dte", "diff_hsh").select(
        "column_hsh", *MODEL_KEYS, "column_name", *PROFILE_PAYLOAD, "diff_hsh", "load_dte"
    )


def unaudited_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that wrote rows to built models but logged no audit event, with the rows they wrote per model."""
    rows = read_table(spark, folder, "model_rows").where(F.col("invocation_id").isNotNull())
    logged = _stage(spark, folder).where(F.col("invocation_id").isNotNull()).select("invocation_id").distinct()
    written = rows.groupBy("invocation_id", *MODEL_KEYS).agg(F.count(F.lit(1)).alias("rows_written"))
    return written.join(logged, "invocation_id", "left_anti")


def column_profile_drift(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Column profiles whose empty or distinct count moved by more than ``factor`` since the previous audit.

    Per model and column, audits are ordered by time (then by the profile, for
    a deterministic order at equal times); an audit is output when either count
    is more than ``factor`` times, or less than 1/``factor`` of, the previous
    audit's count, a zero on one side counting as a jump when the other side is
    not zero.  Audits with a NULL count are skipped.
    """
    cs = read_table(spark, folder, "column_stage").where(
        F.col("empty_row_count").isNotNull() & F.col("unique_value_count").isNotNull()
    )
    keys = [*MODEL_KEYS, "column_name"]
    marked = sequence.with_previous(
        cs,
        keys,
        "event_timestamp",
        ["empty_row_count", "unique_value_count"],
        tiebreak=["empty_row_count", "unique_value_count", "data_type_name", "invocation_id"],
        name="prev",
    )

    def jumped(col: str) -> F.Column:
        now, before = F.col(col), F.col(f"prev.{col}")
        return (now > before * factor) | (now * factor < before)

    return marked.where(
        F.col("prev").isNotNull() & (jumped("empty_row_count") | jumped("unique_value_count"))
    ).select(
        *keys,
        "event_timestamp",
        F.col("prev.empty_row_count").alias("previous_empty_row_count"),
        "empty_row_count",
        F.col("prev.unique_value_count").alias("previous_unique_value_count"),
        "unique_value_count",
    )


def run_model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: how many built models its project owns, how many of those it audited, how many it skipped.

    A run's project is the least project_name among its rows; a project owns
    the catalog models (outside the audit's own schema) whose owner_name is the
    project's name.  Models compare exactly by schema and name.
    """
    catalog = read_table(spark, folder, "model_catalog").where(F.col("model_schema") != METRICS_SCHEMA)
    owned = catalog.groupBy("owner_name").agg(F.count_distinct(_model()).alias("owned_models"))
    stage = _stage(spark, folder).where(F.col("invocation_id").isNotNull())
    runs = stage.groupBy("invocation_id").agg(F.min("project_name").alias("project_name"))
    logged = stage.select("invocation_id", *MODEL_KEYS).distinct().join(runs, "invocation_id")
    audited = (
        logged.join(catalog.select(*MODEL_KEYS, "owner_name"), MODEL_KEYS)
        .where(F.col("owner_name") == F.col("project_name"))
        .groupBy("invocation_id")
        .agg(F.count_distinct(_model()).alias("audited_models"))
    )
    return (
        runs.join(owned, runs["project_name"] == owned["owner_name"], "left")
        .join(audited, "invocation_id", "left")
        .select(
            "invocation_id",
            "project_name",
            F.coalesce("owned_models", F.lit(0)).cast("bigint").alias("owned_models"),
            F.coalesce("audited_models", F.lit(0)).cast("bigint").alias("audited_models"),
            (F.coalesce("owned_models", F.lit(0)) - F.coalesce("audited_models", F.lit(0))).cast("bigint").alias("skipped_models"),
        )
    )


def release_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's row count before and after every release of the project or package that it belongs to.

    Events are reduced to the first and last of each model and release before a model's releases meet.
    """
    events = _stage(spark, folder).where("package_name is not null")
    versions = events.where("package_version is not null").groupBy("package_name", "event_timestamp").agg(F.max("package_version").alias("package_version"))
    versions = sequence.with_previous(versions, ["package_name"], "event_timestamp", ["package_version"])
    versions = versions.where("prev is null or prev.package_version <> package_version").select(
        "package_name", F.col("event_timestamp").alias("released_at"), F.col("prev.package_version").alias("previous_version"), "package_version"
    )
    release = ["released_at", "previous_version", "package_version"]
    events = events.select("package_name", "model_schema", "model_name", "event_timestamp", "final_row_count")
    events = sequence.as_of(events, versions, ["package_name"], "event_timestamp", "released_at", release, name="release")
    model = ["package_name", "model_schema", "model_name"]
    spans = events.groupBy(*model, "release").agg(
        F.min(F.struct("event_timestamp", -F.col("final_row_count"))).alias("first"),
        F.max_by("final_row_count", F.struct("event_timestamp", "final_row_count")).alias("last"),
    )
    before = F.lag("last").over(Window.partitionBy(*model).orderBy(F.col("release.released_at").asc_nulls_first()))
    spans = spans.withColumns({"rows_before": before, "rows_after": -F.col("first").getField("col2")})
    spans = spans.where("release.previous_version is not null and rows_before is not null")
    return spans.select("package_name", "release.*", "model_schema", "model_name", "rows_before", "rows_after")
