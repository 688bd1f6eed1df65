"""Queries on trial durations and timelines."""

from pyspark.sql import DataFrame, SparkSession

from studylake.plans import durations, sketches
from studylake.queries import inputs
from studylake.queries.sql import STORED_CTES


def trial_duration(spark: SparkSession, data: str) -> DataFrame:
    """Summarize study durations, overall and by phase."""
    silver = inputs.silver(spark, data, "start_date", "completion_date", "phases")
    return durations.trial_duration(silver)


TRIAL_DURATION_SQL = f"""WITH {STORED_CTES}
SELECT coalesce(silver.phase_label, 'all phases') AS phase_label, count(duration_days) AS n_measured,
    count(*) FILTER (span_days IS NULL) AS n_missing, count(*) FILTER (span_days < 0) AS n_negative,
    avg(duration_days) AS mean_days, min(duration_days) AS min_days, quantile_cont(duration_days, 0.25) AS q1_days,
    quantile_cont(duration_days, 0.5) AS median_days, quantile_cont(duration_days, 0.75) AS q3_days,
    max(duration_days) AS max_days
FROM silver GROUP BY ROLLUP (silver.phase_label)"""


def duration_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Find the studies whose duration is an outlier for their phase."""
    silver = inputs.silver(spark, data, "start_date", "completion_date", "phases")
    return durations.find_duration_outliers(silver)


DURATION_OUTLIERS_SQL = f"""WITH {STORED_CTES},
quartiles AS (
    SELECT phase_label, quantile_cont(duration_days, 0.25) AS q1, quantile_cont(duration_days, 0.75) AS q3
    FROM silver GROUP BY 1
)
SELECT nct_id, phase_label, duration_days, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM silver JOIN quartiles USING (phase_label) WHERE duration_days NOT BETWEEN low_fence AND high_fence"""


def duration_survival(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of study duration per phase, treating active studies as censored."""
    silver = inputs.silver(
        spark, data, "overall_status", "start_date", "completion_date", "phases"
    )
    return durations.estimate_duration_survival(silver)


DURATION_SURVIVAL_SQL = f"""WITH {STORED_CTES},
followed AS (
    SELECT phase_label, duration_days AS days, true AS ended FROM silver
    WHERE overall_status IN ('COMPLETED', 'TERMINATED') AND duration_days IS NOT NULL
    UNION ALL
    SELECT phase_label, (update_date - start_date)::INT, false FROM silver WHERE is_active AND start_date <= update_date
),
steps AS (
    SELECT phase_label, days,
        (SELECT count(*) FROM followed o WHERE o.phase_label = f.phase_label AND o.days >= f.days) AS n_at_risk,
        count(*) AS n_ended
    FROM followed f WHERE ended GROUP BY phase_label, days
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY phase_label ORDER BY days) AS survival FROM steps"""


def running_trials_by_month(spark: SparkSession, data: str) -> DataFrame:
    """Count the started, ended and running studies per phase and month."""
    silver = inputs.silver(spark, data, "start_date", "completion_date", "phases")
    return durations.count_running_trials_by_month(silver)


RUNNING_TRIALS_BY_MONTH_SQL = f"""WITH {STORED_CTES},
periods AS (
    SELECT phase_label, date_trunc('month', start_date) AS opens, date_trunc('month', completion_date) AS closes
    FROM silver WHERE duration_days IS NOT NULL
),
months AS (
    SELECT phase_label, unnest(generate_series(min(opens), max(closes), INTERVAL 1 MONTH))::DATE AS month
    FROM periods GROUP BY phase_label
)
SELECT phase_label, month, count(*) FILTER (opens = month) AS n_started, count(*) FILTER (closes = month) AS n_ended,
    count(*) FILTER (month BETWEEN opens AND closes) AS n_running
FROM months JOIN periods USING (phase_label) GROUP BY ALL"""


def competing_trials(spark: SparkSession, data: str) -> DataFrame:
    """Count, per active study, the other active studies with the same condition and country and overlapping dates."""
    silver = inputs.silver(
        spark,
        data,
        "overall_status",
        "start_date",
        "completion_date",
        "conditions",
        "locations",
    )
    return durations.count_competing_trials(silver)


COMPETING_TRIALS_SQL = f"""WITH {STORED_CTES},
entries AS (
    SELECT nct_id, start_date, completion_date, condition, country
    FROM silver, unnest(condition_set) c(condition), unnest(country_set) l(country)
    WHERE is_active AND duration_days IS NOT NULL
)
SELECT a.nct_id, condition, country, count(*) - 1 AS n_competitors
FROM entries a JOIN entries b USING (condition, country)
WHERE a.start_date <= b.completion_date AND b.start_date <= a.completion_date GROUP BY ALL"""


def trial_start_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Fit a ten-year linear trend of study starts per condition and forecast this year's starts."""
    silver = inputs.silver(spark, data, "start_date", "conditions")
    return durations.forecast_trial_starts(silver, inputs.AS_OF.year, 10)


TRIAL_START_FORECAST_SQL = f"""WITH {STORED_CTES},
starts AS (SELECT unnest(condition_set) AS condition, year(start_date) AS started FROM silver),
yearly AS (
    SELECT condition, y, count(*) FILTER (started = y) AS n FROM starts, range(2016, 2026) years(y)
    WHERE started BETWEEN 2016 AND 2025 GROUP BY ALL
)
SELECT condition, sum(n)::BIGINT AS n_studies, round(regr_slope(n, y), 6) + 0 AS slope,
    round(greatest(regr_intercept(n, y - 2026), 0), 6) AS forecast
FROM yearly GROUP BY condition"""


def approx_duration_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate study duration percentiles per host country."""
    silver = inputs.silver(spark, data, "start_date", "completion_date", "locations")
    return sketches.estimate_duration_quantiles(silver)
