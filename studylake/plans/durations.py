"""Trial duration and timeline analyses. Every public function takes the Silver study table.

Studies are pre-aggregated by day or month, so each window partition holds at most one row per day or month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.operators.joins import lookup_join
from studylake.operators.quantiles import histogram, quantile
from studylake.scratch import materialize

ALL_PHASES = "all phases"


def trial_duration(silver: DataFrame) -> DataFrame:
    """Summarize durations in days per phase label and overall. Missing and negative spans are counted separately."""
    spans = histogram(silver, [trials.phase_label()], trials.span_days())
    # Add a zero-frequency placeholder so the overall row exists even when there are no studies.
    placeholder = silver.sparkSession.range(1).select(
        F.lit(ALL_PHASES), F.lit(None), F.lit(0)
    )
    spans = spans.withColumn(
        "phase_label", F.explode(F.array("phase_label", F.lit(ALL_PHASES)))
    ).union(placeholder)
    span = F.col("span_days")
    days = F.when(span >= 0, span)

    def count_studies(predicate: Column) -> Column:
        return F.sum(F.when(predicate, F.col("frequency")).otherwise(0))

    return spans.groupBy("phase_label").agg(
        count_studies(span >= 0).alias("n_measured"),
        count_studies(span.isNull()).alias("n_missing"),
        count_studies(span < 0).alias("n_negative"),
        F.try_divide(F.sum(days * F.col("frequency")), count_studies(span >= 0)).alias(
            "mean_days"
        ),
        F.min(days).alias("min_days"),
        quantile(days, 0.25).alias("q1_days"),
        quantile(days, 0.5).alias("median_days"),
        quantile(days, 0.75).alias("q3_days"),
        F.max(days).alias("max_days"),
    )


def find_duration_outliers(silver: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find studies whose duration is more than `iqr_multiplier` interquartile ranges outside their phase's quartiles."""
    studies = materialize(
        silver.select("nct_id", trials.phase_label(), trials.duration_days())
    ).dropna()
    q1 = quantile("duration_days", 0.25)
    q3 = quantile("duration_days", 0.75)
    fences = (
        histogram(studies, ["phase_label"], "duration_days")
        .groupBy("phase_label")
        .agg(
            (q1 - iqr_multiplier * (q3 - q1)).alias("low_fence"),
            (q3 + iqr_multiplier * (q3 - q1)).alias("high_fence"),
        )
    )
    return (
        lookup_join(studies, fences, ["phase_label"])
        .filter(
            ~F.col("duration_days").between(F.col("low_fence"), F.col("high_fence"))
        )
        .select("nct_id", "phase_label", "duration_days", "low_fence", "high_fence")
    )


def estimate_duration_survival(silver: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve per phase label. Active studies are censored at their last update."""
    has_ended = trials.has_status(*trials.ENDED_STATUSES)
    observation_end = F.when(has_ended, F.col("completion_date")).when(
        trials.is_active(), F.col("last_update_date")
    )
    days = F.datediff(observation_end, "start_date")
    per_day = silver.groupBy(
        trials.phase_label(), F.when(days >= 0, days).alias("days")
    ).agg(F.count("*").alias("n_leaving"), F.count_if(has_ended).alias("n_ended"))
    phase_window = Window.partitionBy("phase_label").orderBy("days")
    return (
        per_day.withColumn(
            "n_at_risk", F.sum("n_leaving").over(phase_window.orderBy(F.desc("days")))
        )
        .filter(F.col("days").isNotNull() & (F.col("n_ended") > 0))
        .withColumn(
            "survival",
            F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(phase_window),
        )
        .select("phase_label", "days", "n_at_risk", "n_ended", "survival")
    )


def _explode_period_events(start: Column, end: Column) -> Column:
    """Explode a period into start and end event rows of (`at`, `is_start`)."""
    events = [
        F.struct(boundary.alias("at"), F.lit(boundary is start).alias("is_start"))
        for boundary in (start, end)
    ]
    return F.inline(F.array(*events))


def _count_period_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """Count starts and ends per group and event time, with running totals of starts through it and ends before it."""
    time_window = Window.partitionBy(*keys).orderBy("at")
    counts = events.groupBy(*keys, "at").agg(
        F.count_if("is_start").alias("n_started"),
        F.count_if(~F.col("is_start")).alias("n_ended"),
    )
    return counts.withColumns(
        {
            "n_begun": F.sum("n_started").over(time_window),
            "n_over": F.sum("n_ended").over(time_window) - F.col("n_ended"),
            "next_at": F.lead("at").over(time_window),
        }
    )


def count_running_trials_by_month(silver: DataFrame) -> DataFrame:
    """Count started, ended and running studies per phase label and month, filling in months with no events."""
    start_month, end_month = (
        F.year(name) * 12 + F.month(name) - 1
        for name in ("start_date", "completion_date")
    )
    periods = silver.filter(trials.span_days() >= 0).select(
        trials.phase_label(), "start_date", "completion_date"
    )
    counts = _count_period_events(
        periods.select("phase_label", _explode_period_events(start_month, end_month)),
        ["phase_label"],
    )

    month = F.col("month")
    is_gap_month = month > F.col("at")
    n_running = (
        F.col("n_begun")
        - F.col("n_over")
        - F.when(is_gap_month, F.col("n_ended")).otherwise(0)
    )
    return counts.withColumn(
        "month", F.explode(F.sequence("at", F.coalesce(F.col("next_at") - 1, "at")))
    ).select(
        "phase_label",
        F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias(
            "month"
        ),
        *[
            F.when(is_gap_month, 0).otherwise(F.col(name)).alias(name)
            for name in ("n_started", "n_ended")
        ],
        n_running.alias("n_running"),
    )


def count_competing_trials(silver: DataFrame) -> DataFrame:
    """For each active study, condition and country, count the other active studies with an overlapping period.

    Avoids a pairwise self-join by counting the studies started by its completion date, minus those that ended
    before its start date, minus the study itself.
    """
    group_keys = ["condition", "country"]
    studies = silver.filter(trials.is_active()).select(
        "nct_id",
        "start_date",
        "completion_date",
        trials.distinct_conditions(),
        trials.countries(),
    )
    exploded = (
        materialize(studies)
        .filter(trials.span_days() >= 0)
        .withColumn("condition", F.explode("conditions"))
        .withColumn("country", F.explode("countries"))
    )
    events = exploded.select(
        *group_keys,
        _explode_period_events(F.col("start_date"), F.col("completion_date")),
    )
    counts = materialize(_count_period_events(events, group_keys))
    for date_col, total_col, event_count_col in (
        ("completion_date", "n_begun", "n_ended"),
        ("start_date", "n_over", "n_started"),
    ):
        totals_by_date = counts.filter(F.col(event_count_col) > 0).select(
            *group_keys, F.col("at").alias(date_col), total_col
        )
        exploded = lookup_join(
            exploded, totals_by_date, [*group_keys, date_col], "left"
        )
    return exploded.select(
        "nct_id",
        *group_keys,
        (F.col("n_begun") - F.col("n_over") - 1).alias("n_competitors"),
    )


def forecast_trial_starts(silver: DataFrame, year: int, n_years: int = 10) -> DataFrame:
    """Forecast trial starts in `year` per condition, using a least-squares trend over the preceding `n_years`.

    Years with no starts count as 0. The fit depends on only two sums, so those years need no explicit rows.
    """
    mean_year = year - (n_years + 1) / 2
    sum_of_squares = n_years * (n_years**2 - 1) / 12
    starts = silver.select(
        F.year("start_date").alias("year"), trials.distinct_conditions()
    )
    starts = starts.filter(F.col("year").between(year - n_years, year - 1))
    n_studies = F.count("*")
    slope = F.sum(F.col("year") - mean_year) / sum_of_squares
    forecast = F.greatest(n_studies / n_years + slope * (year - mean_year), F.lit(0.0))
    return (
        starts.select("year", F.explode("conditions").alias("condition"))
        .groupBy("condition")
        .agg(
            n_studies.alias("n_studies"),
            F.round(slope, 6).alias("slope"),
            F.round(forecast, 6).alias("forecast"),
        )
    )
