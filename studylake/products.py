"""Data products: groups of tables derived from a lake's Bronze and Silver, each refreshed on its own schedule.

Every function overwrites the tables of its product. `as_of` is the reference date for ages and due dates.
"""

from collections.abc import Callable
from datetime import date

from studylake.jobs.gold import (
    build_dashboard,
    build_star_schema,
    publish_tables,
    publish_imaging_subset,
    update_coverage,
)
from studylake.jobs.repair import restore_missing_modules
from studylake.lake import Lake
from studylake.models import predictors, topics
from studylake.plans import (
    changes,
    durations,
    history,
    monitoring,
    network,
    portfolio,
    quality,
    questions,
    sketches,
    standardize,
    structure,
)
from studylake.scratch import scratch_scope
from studylake.sources.published import publish


def publish_product(name: str, lake: Lake, as_of: date) -> None:
    """Build one of the `PRODUCTS` and clean up its intermediate tables."""
    with scratch_scope(lake.spark):
        PRODUCTS[name](lake, as_of)


def _publish_dashboard(lake: Lake, as_of: date) -> None:
    """Publish the recurring reports and the aggregates behind the dashboard's filters to gold/."""
    build_dashboard(lake.silver.studies(), lake.path("gold"), as_of)


def _publish_star_schema(lake: Lake, _: date) -> None:
    """Publish the study fact table, the sponsor and country dimensions, and the bridge table to star/."""
    build_star_schema(lake.silver.studies(), lake.path("star"))


def _publish_imaging_subset(lake: Lake, _: date) -> None:
    """Publish the lymphoma studies that involve imaging, with their full payloads, to exports/."""
    publish_imaging_subset(lake.bronze.read(), lake.path("exports/lymphoma_imaging"))


def _publish_repaired_studies(lake: Lake, _: date) -> None:
    """Restore modules dropped by a faulty load; publish the current studies and a missing-module log to repaired/."""
    restore_missing_modules(lake.bronze.read(), lake.path("repaired"))


def _publish_history(lake: Lake, _: date) -> None:
    """Publish the versions of each study and the changes between them to history/."""
    bronze = lake.bronze.read()
    tables = {
        "versions": history.build_version_history(bronze),
        "status_transitions": history.count_status_transitions(bronze),
        "completion_slippage": history.compute_completion_slippage(bronze),
        "site_changes": history.site_changes(bronze),
        "payload_change_paths": history.payload_change_paths(bronze),
        "recruiting_by_run": history.count_recruiting_by_run(bronze),
    }
    publish_tables(tables, lake.path("history"))


def _publish_monitoring(lake: Lake, as_of: date) -> None:
    """Publish load freshness, volume, completeness, churn and schema drift metrics to monitoring/."""
    bronze = lake.bronze.read()
    tables = {
        "freshness": monitoring.freshness_report(bronze, as_of),
        "completeness": monitoring.compute_run_completeness(bronze),
        "volume": monitoring.run_volume_anomalies(bronze),
        "churn": changes.run_churn(bronze),
        "ingestion_lag": history.ingestion_lag(bronze),
        "schema_drift": structure.detect_schema_drift(bronze),
        "coverage": update_coverage(bronze, lake.path("monitoring/sketches")),
    }
    publish_tables(tables, lake.path("monitoring"))


def _publish_suspect_studies(lake: Lake, as_of: date) -> None:
    """Publish data quality violations, anomalous studies and a sample for manual review to quality/."""
    silver = lake.silver.studies()
    tables = {
        "violations": quality.find_quality_violations(silver, as_of),
        "duplicate_registrations": quality.find_duplicate_registrations(silver),
        "id_variants": quality.find_id_variants(lake.bronze.read()),
        "overdue_results": questions.find_overdue_results(silver, as_of),
        "duration_outliers": durations.find_duration_outliers(silver),
        "sample": quality.draw_stratified_sample(silver),
    }
    publish_tables(tables, lake.path("quality"))


def _publish_standard_names(lake: Lake, _: date) -> None:
    """Publish the standard name for every sponsor and condition spelling to silver/."""
    silver = lake.silver.studies()
    condition_names = publish(
        standardize.standardize_condition_names(silver),
        lake.path("silver/condition_names"),
    )
    tables = {
        "sponsor_names": standardize.cluster_sponsor_names(silver),
        "standard_conditions": standardize.join_standard_conditions(
            silver, condition_names
        ),
    }
    publish_tables(tables, lake.path("silver"))


def _publish_landscape(lake: Lake, as_of: date) -> None:
    """Publish sponsor, intervention, geography, trend and duration analyses to landscape/."""
    silver = lake.silver.studies()
    tables = {
        "sponsor_portfolio": portfolio.sponsor_portfolio(silver),
        "top_interventions": portfolio.get_top_interventions_by_condition(silver),
        "intervention_combinations": portfolio.intervention_combinations(silver),
        "country_pairs": portfolio.compute_country_overlap(silver),
        "frequent_facilities": sketches.estimate_frequent_facilities(silver),
        "imaging_trends": questions.compute_imaging_trends(silver),
        "competing_trials": durations.count_competing_trials(silver),
        "running_trials": durations.count_running_trials_by_month(silver),
        "survival": durations.estimate_duration_survival(silver),
        "duration_quantiles": sketches.estimate_duration_quantiles(silver),
        "start_forecast": durations.forecast_trial_starts(silver, as_of.year),
    }
    publish_tables(tables, lake.path("landscape"))


def _publish_network(lake: Lake, _: date) -> None:
    """Publish collaboration graph metrics and similar studies to network/."""
    silver = lake.silver.studies()
    graph = network.build_collaboration_graph(silver)
    tables = {
        "components": network.find_collaboration_components(graph),
        "rank": network.rank_organizations(graph),
        "distance": network.collaboration_distance(graph),
        "similar_trials": network.find_similar_trials(silver),
    }
    publish_tables(tables, lake.path("network"))


def _publish_models(lake: Lake, _: date) -> None:
    """Retrain the early-stop risk, duration, phase imputation and topic models and publish the results to models/."""
    silver = lake.silver.studies()
    predictors.early_stop_risk(silver, lake.path("models/early_stop"))
    predictors.duration_prediction(silver, lake.path("models/duration"))
    predictors.phase_imputation(silver, lake.path("models/phase"))
    publish(
        topics.trial_topics(silver, lake.path("models/topics/summary")),
        lake.path("models/topics/scores"),
    )


PRODUCTS: dict[str, Callable[[Lake, date], None]] = {
    "dashboard": _publish_dashboard,
    "star": _publish_star_schema,
    "imaging-subset": _publish_imaging_subset,
    "repaired": _publish_repaired_studies,
    "history": _publish_history,
    "monitoring": _publish_monitoring,
    "suspect-studies": _publish_suspect_studies,
    "standard-names": _publish_standard_names,
    "landscape": _publish_landscape,
    "network": _publish_network,
    "models": _publish_models,
}
