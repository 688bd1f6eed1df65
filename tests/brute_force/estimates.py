"""Check sketches against their error bounds and ML models against their baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

from tests.support.compare import assert_rows
from tests.support.plain import Study, group_by


def check_approx_coverage_by_run(result, data):
    rows = result.collect()
    assert sorted(row.ingestion_run_id for row in rows) == sorted(
        {row.ingestion_run_id for row in data.stored}
    )
    for run_id, n_rows, *estimates in rows:
        seen = [row for row in data.stored if row.ingestion_run_id <= run_id]
        facilities = {facility for study in seen for facility in study.facilities}
        distinct = [
            {study.nct_id for study in seen},
            {study.sponsor for study in seen} - {None},
            facilities,
        ]
        assert n_rows == len(seen)
        assert all(
            abs(n - len(exact)) <= max(2, 0.05 * len(exact))
            for n, exact in zip(estimates, distinct)
        )


def check_approx_duration_quantiles(result, data):
    durations = defaultdict(list)
    for study in sorted(
        (s for s in data.current.values() if s.duration is not None),
        key=lambda s: s.duration,
    ):
        for country in set(study.countries):
            durations[country].append(study.duration)
    rows = sorted(result.collect())
    assert_rows(
        [row[:3] for row in rows],
        [(c, p, len(durations[c])) for c in durations for p in (25, 50, 75, 95)],
    )
    for country, percentile, n, value in rows:
        low_rank = bisect_left(durations[country], value)
        high_rank = bisect_right(durations[country], value)
        assert (
            low_rank < high_rank
            and 100 * low_rank <= (percentile + 1) * n
            and 100 * high_rank >= (percentile - 1) * n
        )
    assert all(
        a.duration_days <= b.duration_days
        for a, b in pairwise(rows)
        if a.country == b.country
    )


def check_approx_frequent_facilities(result, data):
    counts = Counter(
        facility for study in data.current.values() for facility in study.facilities
    )
    total, rows = counts.total(), result.collect()
    assert {name for name, n in counts.items() if 500 * n >= total} <= {
        row.facility for row in rows
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total and 1000 * counts[name] >= total >= 1000 * abs(
            estimate - counts[name]
        )


def _is_held_out(study: Study) -> bool:
    return study.nct_id.endswith(("0", "5"))


def check_early_stop_risk(result, data):
    labels = {"TERMINATED": 1, "WITHDRAWN": 1, "COMPLETED": 0}
    rows = result.collect()
    expected = [
        (s.nct_id, labels.get(s.status), _is_held_out(s)) for s in data.current.values()
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.risk <= 1 for row in rows)
    completed, stopped = (
        [row.risk for row in rows if row.held_out and row.label == label]
        for label in (0, 1)
    )
    if (n_held_out := len(completed) + len(stopped)) >= 50:
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in stopped for neg in completed
        )
        assert u_statistic / len(stopped) / len(completed) >= (
            0.70 if n_held_out >= 500 else 0.55
        )


def check_duration_prediction(result, data):
    rows = result.collect()
    studies = data.current.values()
    expected = [
        (s.nct_id, s.duration if s.status == "COMPLETED" else None, _is_held_out(s))
        for s in studies
    ]
    assert_rows([row[:3] for row in rows], expected)
    labeled = group_by(
        (row for row in rows if row.actual_days is not None), lambda row: row.held_out
    )
    assert all(
        (
            0 <= row.predicted_days < math.inf
            if labeled[False]
            else row.predicted_days is None
        )
        for row in rows
    )
    if len(labeled[True]) >= 300:
        median = sorted(row.actual_days for row in labeled[False])[
            len(labeled[False]) // 2
        ]
        error = sum(abs(row.actual_days - row.predicted_days) for row in labeled[True])
        assert error <= 0.9 * sum(
            abs(row.actual_days - median) for row in labeled[True]
        )


def check_phase_imputation(result, data):
    rows = result.collect()
    studies = [s for s in data.current.values() if s.study_type == "INTERVENTIONAL"]
    expected = [
        (s.nct_id, None if s.phase == "UNSPECIFIED" else s.phase, _is_held_out(s))
        for s in studies
    ]
    assert_rows([row[:3] for row in rows], expected)
    train_counts = Counter(
        row.known_phase for row in rows if row.known_phase and not row.held_out
    )
    assert {row.predicted_phase for row in rows} <= (set(train_counts) or {None})
    if (
        len(held_out := [row for row in rows if row.known_phase and row.held_out])
        >= 100
    ):
        majority = train_counts.most_common(1)[0][0]
        gain = sum(
            (row.known_phase == row.predicted_phase) - (row.known_phase == majority)
            for row in held_out
        )
        assert gain / len(held_out) >= 0.10


def check_trial_topics(result, data):
    def squared_distances(ids: list[str]) -> dict[str, float]:
        centroid = Counter()
        for nct_id in ids:
            centroid.update(
                dict.fromkeys(terms[nct_id], len(terms[nct_id]) ** -0.5 / len(ids))
            )
        return {
            i: sum(
                (x - (t in terms[i]) * len(terms[i]) ** -0.5) ** 2
                for t, x in centroid.items()
            )
            for i in ids
        }

    doc_freq = Counter(
        term
        for study in data.current.values()
        for term in study.conditions | study.keywords
    )
    terms = {
        i: frozenset(t for t in s.conditions | s.keywords if doc_freq[t] >= 3)
        for i, s in data.current.items()
    }
    rows = result.collect()
    assert_rows(
        [row[:2] for row in rows],
        [(nct_id, len(term_set)) for nct_id, term_set in terms.items() if term_set],
    )
    assert len({(terms[row.nct_id], row.topic) for row in rows}) == len(
        {terms[row.nct_id] for row in rows}
    )
    for topic, members in group_by(rows, lambda row: row.topic).items():
        expected = squared_distances([row.nct_id for row in members])
        assert 0 <= topic < 12 and all(
            abs(row.distance - expected[row.nct_id]) < 1e-9 for row in members
        )
    assert sum(row.distance for row in rows) <= 0.9 * sum(
        squared_distances([row.nct_id for row in rows]).values()
    )
