"""Queries over sponsor portfolios, interventions, study locations and collaboration networks."""

from pyspark.sql import DataFrame, SparkSession

from studylake.plans import network, portfolio, sketches
from studylake.queries import inputs
from studylake.queries.sql import STORED_CTES


def sponsor_portfolio(spark: SparkSession, data: str) -> DataFrame:
    """Summarize activity, early stops, posted results, countries, conditions and median duration by lead sponsor."""
    outcome_fields = ("overall_status", "has_results", "start_date", "completion_date")
    silver = inputs.silver(
        spark, data, "lead_sponsor_name", "conditions", "locations", *outcome_fields
    )
    return portfolio.sponsor_portfolio(silver)


SPONSOR_PORTFOLIO_SQL = f"""WITH {STORED_CTES}
SELECT lead_sponsor_name AS sponsor, count(*) AS n_studies, count(*) FILTER (is_active) AS n_active,
    count(*) FILTER (overall_status = 'COMPLETED') AS n_completed,
    count(*) FILTER (overall_status IN ('TERMINATED', 'WITHDRAWN')) AS n_stopped,
    len(list_distinct(flatten(list(country_set)))) AS n_countries,
    len(list_distinct(flatten(list(condition_set)))) AS n_conditions,
    count(*) FILTER (overall_status = 'COMPLETED' AND has_results) / nullif(n_completed, 0) AS results_share,
    quantile_cont(duration_days, 0.5) AS median_days
FROM silver WHERE sponsor IS NOT NULL GROUP BY sponsor"""


def top_interventions_by_condition(spark: SparkSession, data: str) -> DataFrame:
    """Return the top five interventions by study count for each condition."""
    silver = inputs.silver(spark, data, "conditions", "interventions")
    return portfolio.get_top_interventions_by_condition(silver, 5)


TOP_INTERVENTIONS_BY_CONDITION_SQL = f"""WITH {STORED_CTES},
studied AS (SELECT unnest(condition_set) AS condition, intervention_set FROM silver),
totals AS (SELECT condition, count(*) AS total FROM studied GROUP BY 1)
SELECT condition, intervention, count(*) AS n_studies, count(*) / total AS share,
    row_number() OVER (PARTITION BY condition ORDER BY n_studies DESC, intervention)::INT AS rank
FROM (SELECT condition, unnest(intervention_set) AS intervention FROM studied) JOIN totals USING (condition)
GROUP BY condition, intervention, total QUALIFY rank <= 5"""


def intervention_combinations(spark: SparkSession, data: str) -> DataFrame:
    """Find sets of interventions that frequently co-occur in studies."""
    silver = inputs.silver(spark, data, "interventions")
    return portfolio.intervention_combinations(silver)


def country_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Compute the shared study count and Jaccard similarity for each pair of countries with a study in common."""
    silver = inputs.silver(spark, data, "locations")
    return portfolio.compute_country_overlap(silver)


COUNTRY_PAIRS_SQL = f"""WITH {STORED_CTES},
hosts AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS n FROM (SELECT nct_id, unnest(country_set) AS country FROM silver)
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS overlap
FROM hosts a JOIN hosts b USING (nct_id) WHERE a.country < b.country GROUP BY a.country, b.country, a.n, b.n"""


def approx_frequent_facilities(spark: SparkSession, data: str) -> DataFrame:
    """Find the facilities that host a large share of all studies, with approximate counts."""
    silver = inputs.silver(spark, data, "locations")
    return sketches.estimate_frequent_facilities(silver)


def collaboration_components(spark: SparkSession, data: str) -> DataFrame:
    """Find connected components in the graph of sponsors and collaborators linked by shared studies."""
    silver = inputs.silver(spark, data, "lead_sponsor_name", "collaborators")
    return network.find_collaboration_components(
        network.build_collaboration_graph(silver)
    )


def organization_rank(spark: SparkSession, data: str) -> DataFrame:
    """Rank organizations by centrality in the collaboration graph."""
    silver = inputs.silver(spark, data, "lead_sponsor_name", "collaborators")
    return network.rank_organizations(network.build_collaboration_graph(silver))


def collaboration_distance(spark: SparkSession, data: str) -> DataFrame:
    """Compute the shortest path and hop count from the top sponsor to each organization in the collaboration graph."""
    silver = inputs.silver(spark, data, "lead_sponsor_name", "collaborators")
    return network.collaboration_distance(network.build_collaboration_graph(silver))


def similar_trials(spark: SparkSession, data: str) -> DataFrame:
    """Find up to five similar studies for each study, based on shared conditions, keywords and interventions."""
    silver = inputs.silver(spark, data, "conditions", "keywords", "interventions")
    return network.find_similar_trials(silver)
