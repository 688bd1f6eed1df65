"""Test each analysis on a few synthetic studies against hand-calculated results."""

from datetime import date, timedelta

from studylake.plans import (
    durations,
    gold,
    history,
    inspection,
    loading,
    monitoring,
    network,
    portfolio,
    quality,
    questions,
    structure,
)
from studylake.plans.pages import explode_studies, extract_study_members
from studylake.schema import (
    BRONZE_SCHEMA,
    FEED_SCHEMA,
    MODULES,
    PAGE_SCHEMA,
    WATCH_SCHEMA,
)
from tests.support.compare import assert_rows
from tests.support.tables import (
    START,
    make_bronze_row,
    make_delivery_row,
    make_page_row,
    make_sites,
    studies,
    study,
)

TODAY = date(2026, 1, 15)


def make_duration_fields(days: int, **fields) -> dict:
    start = date(2020, 1, 1)
    return {
        "start_date": str(start),
        "completion_date": str(start + timedelta(days)),
    } | fields


def timestamp_for_day(day_offset: int):
    return START + timedelta(days=day_offset)


def make_bronze_study_history(spark, *versions: dict):
    """Build a Bronze DataFrame with one load per day for a single study. Record IDs and days start at 1."""
    rows = [
        make_bronze_row(record_id, f"r{record_id}", nct_id="A", **fields)
        for record_id, fields in enumerate(versions, start=1)
    ]
    return spark.createDataFrame(
        [(*row[:3], timestamp_for_day(row[0]), *row[4:]) for row in rows], BRONZE_SCHEMA
    )


def test_recruiting_count_matches_conditions_and_keywords_but_not_titles(spark):
    df = studies(
        spark,
        {
            "overall_status": " recruiting",
            "conditions": ["Hodgkin LYMPHOMA", "Lymphoma"],
        },
        {"overall_status": "NOT_YET_RECRUITING", "keywords": [None, "lymphoma"]},
        {
            "overall_status": "RECRUITING",
            "brief_title": "Lymphoma",
            "conditions": ["lymph", "oma"],
        },
    )
    assert_rows(questions.recruiting_count(df), [(3, 2, 1)])


def test_active_study_is_counted_once_per_country(spark):
    df = studies(
        spark,
        {
            "overall_status": "RECRUITING",
            "locations": make_sites("Borea", " Borea", "Arland", None),
        },
        {
            "overall_status": "ACTIVE_NOT_RECRUITING",
            "locations": make_sites("Borea", "Celia"),
        },
        {"overall_status": "COMPLETED", "locations": make_sites("Celia")},
    )
    assert_rows(
        questions.active_countries(df, k=2), [("Borea", 2, 1), ("Arland", 1, 2)]
    )


def test_study_is_stale_only_after_more_than_a_year(spark):
    df = studies(
        spark,
        *[
            {"last_update_date": text}
            for text in ("2025-01-15", "2025-01-14", "2027", "soon")
        ],
    )
    stale_df = questions.find_stale_trials(df, TODAY).select(
        "nct_id", "reason", "age_days"
    )
    assert_rows(stale_df, [("S1x", "stale", 366), ("S3x", "unknown", None)])


def test_duration_stats_exclude_missing_and_negative_durations(spark):
    df = studies(
        spark,
        make_duration_fields(0),
        make_duration_fields(10),
        make_duration_fields(10),
        make_duration_fields(100),
        make_duration_fields(-1),
        {},
    )
    stats = (4, 1, 1, 30.0, 0, 7.5, 10.0, 32.5, 100)
    assert_rows(
        durations.trial_duration(df), [("UNSPECIFIED", *stats), ("all phases", *stats)]
    )


def test_survival_curve_censors_active_study_at_last_update(spark):
    completed = [
        make_duration_fields(days, overall_status="COMPLETED") for days in (10, 30, 40)
    ]
    df = studies(
        spark,
        *completed,
        make_duration_fields(
            900, overall_status="RECRUITING", last_update_date="2020-01-21"
        ),
    )
    survival_df = durations.estimate_duration_survival(df).drop("phase_label")
    assert_rows(survival_df, [(10, 4, 1, 0.75), (30, 2, 1, 0.375), (40, 1, 1, 0.0)])


def test_studies_overlapping_by_one_day_are_competitors(spark):
    base_fields = {
        "overall_status": "RECRUITING",
        "conditions": ["Glioma"],
        "locations": make_sites("Borea"),
    }
    periods = [
        ("2020-01-01", "2020-06-01"),
        ("2020-06-01", "2020-12-31"),
        ("2020-06-02", "2021"),
    ]
    df = studies(
        spark,
        *[
            base_fields | {"start_date": start, "completion_date": end}
            for start, end in periods
        ],
    )
    competitors_df = durations.count_competing_trials(df).select(
        "nct_id", "n_competitors"
    )
    assert_rows(competitors_df, [("S0x", 1), ("S1x", 2), ("S2x", 1)])


def test_dashboard_counts_study_once_when_country_is_rolled_up(spark):
    df = studies(
        spark,
        {"lead_sponsor_name": "Cove", "locations": make_sites("Arland", "Borea")},
        {},
    )
    totals_df = (
        gold.dashboard_totals(df)
        .filter("level >= 6")
        .select("level", "country", "n_studies", "n_sponsors")
    )
    assert_rows(
        totals_df,
        [(6, "Arland", 1, 1), (6, "Borea", 1, 1), (6, None, 1, 0), (7, None, 2, 1)],
    )


def test_duplicate_detection_ignores_case_and_order_but_not_inner_whitespace(spark):
    trial = {
        "brief_title": "A trial",
        "lead_sponsor_name": "Cove",
        "conditions": ["x", "y"],
    }
    duplicate = {
        "brief_title": " A TRIAL",
        "lead_sponsor_name": "cove",
        "conditions": ["Y", "x", "x"],
    }
    df = studies(spark, trial, duplicate, trial | {"brief_title": "A  trial"}, {}, {})
    assert_rows(
        quality.find_duplicate_registrations(df), [("S0x", "S0x", 2), ("S1x", "S0x", 2)]
    )


def test_collaborators_are_linked_to_lead_sponsor_but_not_to_each_other(spark):
    def make_sponsor_fields(sponsor: str, *collaborators: str) -> dict:
        return {
            "lead_sponsor_name": sponsor,
            "collaborators": [{"name": name} for name in collaborators],
        }

    edges_df = network.build_collaboration_graph(
        studies(
            spark,
            make_sponsor_fields("B"),
            make_sponsor_fields("B"),
            make_sponsor_fields("A", "B", "C"),
            make_sponsor_fields("D"),
        )
    )
    expected = [("B", 0, None), ("A", 1, "B"), ("C", 2, "A"), ("D", None, None)]
    assert_rows(network.collaboration_distance(edges_df), expected)


def test_reverting_to_earlier_payload_creates_new_version(spark):
    recruiting = {"overall_status": "RECRUITING"}
    suspended = {"overall_status": "SUSPENDED"}
    versions_df = history.build_version_history(
        make_bronze_study_history(spark, recruiting, recruiting, suspended, recruiting)
    )
    expected = [
        (1, timestamp_for_day(1), timestamp_for_day(3), 2),
        (2, timestamp_for_day(3), timestamp_for_day(4), 1),
        (3, timestamp_for_day(4), None, 1),
    ]
    assert_rows(
        versions_df.select("version", "valid_from", "valid_to", "n_rows"), expected
    )


def test_late_arriving_old_version_does_not_change_results(spark):
    old = {
        "last_update_date": "2025-01",
        "overall_status": "RECRUITING",
        "completion_date": "2026-03",
    }
    new = {
        "last_update_date": "2025-02",
        "overall_status": "COMPLETED",
        "completion_date": "2026-03-11",
    }
    bronze_df = make_bronze_study_history(spark, old, new, old)
    assert_rows(
        history.count_status_transitions(bronze_df),
        [("RECRUITING", "COMPLETED", 1, 1, 31.0)],
    )
    assert_rows(
        history.compute_completion_slippage(bronze_df),
        [("A", 1, 1, date(2026, 3, 1), date(2026, 3, 11), 10)],
    )

    watches_df = spark.createDataFrame(
        [(day, "A", timestamp_for_day(day)) for day in (0, 1, 3)], WATCH_SCHEMA
    )
    as_of_df = history.lookup_versions_as_of(watches_df, bronze_df).select(
        "watch_id", "status_then", "record_id_now"
    )
    assert_rows(as_of_df, [(0, None, 2), (1, "RECRUITING", 2), (3, "COMPLETED", 2)])


def test_load_is_stale_if_latest_update_is_old_or_missing(spark):
    bronze_df = make_bronze_study_history(
        spark,
        {"last_update_date": "2025-12-15"},
        {"last_update_date": "2025-12-16"},
        {},
    )
    report_df = monitoring.freshness_report(bronze_df, TODAY).select(
        "ingestion_run_id", "age_days", "is_stale"
    )
    assert_rows(report_df, [("r1", 31, True), ("r2", 30, False), ("r3", None, True)])


def test_profile_counts_null_elements_and_preserves_raw_values(spark):
    payload = study(
        nct_id="A",
        overall_status=" open",
        phases=["P2", None, "P1"],
        keywords=[None],
        has_results=False,
    )
    df = extract_study_members(
        spark.createDataFrame([make_page_row(1, payload, None)], PAGE_SCHEMA),
        *inspection.PROFILE_MEMBERS,
    )
    profile_df = inspection.study_profile(df).select(
        "overall_status", "phases", "n_keywords", "has_results"
    )
    assert_rows(profile_df, [(" open", "P2|P1", 1, False), (None, "", 0, None)])


def test_samples_and_record_ids_follow_order_of_valid_pages(spark):
    a, b, c = (study(nct_id=nct_id) for nct_id in "ABC")
    df = extract_study_members(
        spark.createDataFrame(
            [
                make_page_row(10, c),
                make_page_row(2, a, status=500),
                make_page_row(9, {}, b),
            ],
            PAGE_SCHEMA,
        )
    )
    assert_rows(inspection.get_first_studies(df, 2), [(1, 9, 1, None), (2, 9, 2, "B")])
    numbered_df = loading.record_ids(
        df.dropna(), loading.count_studies_per_page(df), start=100
    )
    assert_rows(numbered_df.select("nct_id", "record_id"), [("B", 102), ("C", 103)])


def test_empty_or_mistyped_module_counts_as_missing(spark):
    payloads = [study(design=design) for design in ({"x": None}, {}, None, "text", [1])]
    presence_df = structure.module_presence(
        explode_studies(
            spark.createDataFrame([make_page_row(1, *payloads, None)], PAGE_SCHEMA)
        )
    )
    assert_rows(
        presence_df,
        [
            (module, *((1, 5) if module == "designModule" else (0, 6)))
            for module in MODULES
        ],
    )


def test_load_report_deduplicates_redeliveries(spark):
    rows = [
        make_delivery_row(i, "r1", nct_id=nct_id)
        for i, nct_id in enumerate(["A", "B", "B", "", None])
    ]
    feed_df = spark.createDataFrame(
        [*rows, *rows, make_delivery_row(9, "r2", nct_id="A")], FEED_SCHEMA
    )
    report_df = loading.load_report(
        loading.to_bronze_rows(feed_df), make_bronze_study_history(spark, {})
    )
    assert_rows(report_df, [("r1", 5, 1, 4, 2, 2), ("r2", 1, 1, 0, 0, 0)])


def test_phase_sponsor_intervention_and_trend_aggregates(spark):
    drug = {"type": "drug"}
    df = studies(
        spark,
        {
            "phases": ["PHASE2", "phase1 "],
            "lead_sponsor_name": "b",
            "interventions": [drug] * 2,
            "start_date": "2020",
        },
        {
            "phases": ["PHASE1", "PHASE2", "PHASE1"],
            "lead_sponsor_name": " b",
            "interventions": [drug, None],
        },
        {"phases": [None], "lead_sponsor_name": "a", "start_date": "2020-12-31"},
        {
            "phases": ["PHASE3"],
            "lead_sponsor_name": "B",
            "start_date": "2020-13",
            "overall_status": "completed",
        },
    )
    expected_phases = [
        ("PHASE1/PHASE2", 2, 0.5),
        ("UNSPECIFIED", 1, 0.25),
        ("PHASE3", 1, 0.25),
    ]
    assert_rows(questions.compute_phase_distribution(df), expected_phases)
    assert_rows(questions.get_top_sponsors(df, k=2), [("b", 2, 1), ("B", 1, 2)])
    assert_rows(questions.count_intervention_types(df), [("DRUG", 2, 3), (None, 1, 1)])
    assert_rows(
        questions.compute_trial_trends(df),
        [(2020, None, 2), (None, None, 1), (None, "COMPLETED", 1)],
    )


def test_imaging_trend_window_spans_three_calendar_years_not_three_rows(spark):
    years_and_titles = [
        ("2018", "MRI"),
        ("2020", "x"),
        ("2021", "mri"),
        ("2021", "x"),
        ("2021", "x"),
    ]
    df = studies(
        spark,
        *[
            {"start_date": year, "brief_title": title}
            for year, title in years_and_titles
        ],
    )
    trend_df = (
        questions.compute_imaging_trends(df)
        .filter("modality = 'MRI'")
        .select("start_year", "share", "share_3y")
    )
    assert_rows(trend_df, [(2018, 1.0, 1.0), (2020, 0.0, 0.5), (2021, 1 / 3, 0.25)])


def test_array_fields_do_not_inflate_portfolio_metrics(spark):
    sponsor = {"lead_sponsor_name": "Cove"}
    df = studies(
        spark,
        make_duration_fields(
            10,
            overall_status="COMPLETED",
            has_results=True,
            locations=make_sites("X", "Y", "X"),
            **sponsor,
        ),
        make_duration_fields(
            21,
            overall_status="COMPLETED",
            conditions=["Flu", "flu ", "Gout"],
            locations=make_sites("X"),
            **sponsor,
        ),
        {"overall_status": "WITHDRAWN"} | sponsor,
        {"overall_status": "RECRUITING"},
    )
    assert_rows(
        portfolio.sponsor_portfolio(df), [("Cove", 3, 0, 2, 1, 2, 2, 0.5, 15.5)]
    )


def test_site_changes_ignore_reordering(spark):
    bronze_df = make_bronze_study_history(
        spark,
        *[{"locations": make_sites(*countries)} for countries in ("XY", "YXX", "YZ")],
    )
    changes_df = history.site_changes(bronze_df).select(
        "record_id", "country", "change"
    )
    assert_rows(changes_df, [(3, "Z", "added"), (3, "X", "removed")])


def test_run_with_missing_module_is_flagged_as_completeness_drop(spark):
    bronze_df = make_bronze_study_history(spark, {"phases": []}, {}, {"phases": []})
    design_df = monitoring.compute_run_completeness(bronze_df).filter(
        "module = 'designModule'"
    )
    assert_rows(
        design_df.select("share", "earlier_share", "is_drop"),
        [(1, None, False), (0, 1, True), (1, 0.5, False)],
    )


def test_blank_ids_are_variants_of_each_other(spark):
    rows = [
        make_bronze_row(i, "r1", nct_id=nct_id)
        for i, nct_id in enumerate([" ", "  ", "  ", "A"])
    ]
    variants_df = quality.find_id_variants(spark.createDataFrame(rows, BRONZE_SCHEMA))
    assert_rows(variants_df.select("nct_id", "usual_id"), [(" ", "  "), ("  ", "  ")])
