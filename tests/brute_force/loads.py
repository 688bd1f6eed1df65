"""Brute-force checks for data loads, downstream tables and study version history."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby, pairwise

from tests.support.compare import assert_rows, json_key, normalize_json_columns
from tests.support.plain import (
    INVALID_JSON,
    Study,
    Tables,
    deduplicate_by,
    group_by,
    json_type,
)

RUN_TIME = datetime(2026, 1, 15, tzinfo=UTC)
RUN_ID = "20260115T000000Z"


def _payload_key(study: Study) -> str:
    return (
        f"!{study.source_payload}"
        if study.payload is INVALID_JSON
        else json_key(study.payload)
    )


def _classify_change(study: Study, known: Study | None) -> str:
    if known is None:
        return "new"
    if study.age < known.age:
        return "outdated"
    return (
        "unchanged"
        if study.age == known.age and _payload_key(study) == _payload_key(known)
        else "updated"
    )


def _filter_with_nct_id(studies: list[Study]) -> list[Study]:
    return [study for study in studies if study.nct_id]


def _get_new_study_versions(data: Tables) -> list[Study]:
    stored = {row.pair for row in data.stored}
    return [
        study
        for study in deduplicate_by(
            _filter_with_nct_id(data.delivered), lambda study: study.pair
        )
        if study.pair not in stored
    ]


def check_bronze_load(result, data):
    rows = sorted(normalize_json_columns(result, "source_payload"))
    loaded = deduplicate_by(
        _filter_with_nct_id(data.fetched), lambda study: study.nct_id
    )
    assert [row[1] for row in rows] == [study.nct_id for study in loaded]
    assert all(
        prev_id < next_id
        for prev_id, next_id in pairwise([0, *[row[0] for row in rows]])
    )
    expected = [
        (s.nct_id, json_key(s.payload), RUN_TIME, s.source_updated_at, RUN_ID)
        for s in loaded
    ]
    assert_rows([row[1:] for row in rows], expected)


def check_stream_page_ingest(result, data):
    rows = normalize_json_columns(result, "source_payload")
    assert len({row[0] for row in rows if row[0] > 0}) == len(rows)
    expected = [
        (
            s.nct_id,
            json_key(s.payload),
            s.fetched_at,
            s.source_updated_at,
            f"{s.fetched_at:%Y%m%d}T000000Z",
        )
        for s in deduplicate_by(
            _filter_with_nct_id(data.fetched),
            lambda study: (study.nct_id, study.fetched_at.date()),
        )
    ]
    assert_rows([row[1:] for row in rows], expected)


def check_bronze_database_load(result, data):
    run_ids = {study.ingestion_run_id for study in data.delivered}
    existing_rows = [
        row for row in data.rows("raw_studies") if row["ingestion_run_id"] in run_ids
    ]
    rows = sorted(result.collect())
    assert len({row.record_id for row in rows}) == len(rows)
    assert_rows(rows[: len(existing_rows)], [row.values() for row in existing_rows])
    expected = [
        (s.nct_id, s.study, RUN_TIME, s.source_updated_at, s.ingestion_run_id)
        for s in _get_new_study_versions(data)
    ]
    assert_rows([row[1:] for row in rows[len(existing_rows) :]], expected)


def check_shared_database_load(result, data):
    fetched = {
        (s.nct_id, RUN_ID): s
        for s in deduplicate_by(
            _filter_with_nct_id(data.fetched), lambda study: study.nct_id
        )
    }
    loaded = {
        s.pair: s
        for s in deduplicate_by(
            _filter_with_nct_id(data.delivered), lambda study: study.pair
        )
    } | fetched
    rows = sorted(normalize_json_columns(result, "source_payload"))
    expected = [
        (nct_id, json_key(s.payload), s.source_updated_at, run_id)
        for (nct_id, run_id), s in loaded.items()
    ]
    assert_rows([(*row[1:3], *row[4:]) for row in rows], expected)
    assert all(
        prev_id < next_id
        for prev_id, next_id in pairwise([0, *[row[0] for row in rows]])
    )
    assert {(row[1], row[5]) for row in rows[: len(fetched)]} == fetched.keys()
    assert (
        len({row[3] for row in rows[: len(fetched)]})
        == len({row[3] for row in rows[len(fetched) :]})
        == 1
    )


def check_incremental_changes(result, data):
    expected = []
    for study in _filter_with_nct_id(data.delivered):
        existing = data.current.get(study.nct_id)
        stored_id = existing and existing.record_id
        expected.append(
            (
                study.delivery_id,
                study.nct_id,
                _classify_change(study, existing),
                study.updated,
                stored_id,
            )
        )
    assert_rows(result, expected)


def check_incremental_load(result, data):
    current, expected = dict(data.current), []
    for study in sorted(
        _get_new_study_versions(data), key=lambda study: study.ingestion_run_id
    ):
        if (change := _classify_change(study, current.get(study.nct_id))) in (
            "new",
            "updated",
        ):
            current[study.nct_id] = study
            expected.append(
                (*study.pair, study.delivery_id, change, study.source_updated_at)
            )
    assert_rows(result, expected)


def check_end_to_end_refresh(result, data):
    current = dict(data.current)
    for study in deduplicate_by(
        _filter_with_nct_id(data.fetched), lambda study: study.nct_id
    ):
        if study.age >= current.get(study.nct_id, study).age:
            current[study.nct_id] = study
    expected = [
        (
            *key,
            len(group),
            sum(study.is_lymphoma for study in group),
            sum(study.has_imaging for study in group),
            sum(hasattr(study, "page_id") for study in group),
        )
        for key, group in group_by(
            current.values(), lambda study: (study.status, study.phase)
        ).items()
    ]
    assert_rows(result, expected)


def check_gold_star_build(result, data):
    rows = result.collect()
    for value_col, key_col in (
        ("country", "country_key"),
        ("lead_sponsor_name", "sponsor_key"),
    ):
        pairs = {(row[value_col], row[key_col]) for row in rows}
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
        assert all(
            (value is None) == (surrogate_key is None) for value, surrogate_key in pairs
        )
    expected = [
        (
            s.nct_id,
            country,
            n_sites,
            s.sponsor,
            s.status,
            s.phase,
            s.start and s.start.year,
            s.duration,
        )
        for s in data.current.values()
        for country, n_sites in (Counter(s.countries) or {None: 0}).items()
    ]
    assert_rows([row[:2] + row[3:5] + row[6:] for row in rows], expected)


def check_study_version_history(result, data):
    expected = []
    for nct_id, rows in data.histories.items():
        versions = [list(group) for _, group in groupby(rows, _payload_key)]
        end_times = [version[0].extracted_at for version in versions[1:]] + [None]
        for number, ((first, *rest), end) in enumerate(
            zip(versions, end_times), start=1
        ):
            expected.append(
                (
                    nct_id,
                    number,
                    first.record_id,
                    first.extracted_at,
                    end,
                    len(rest) + 1,
                    first.status,
                )
            )
    assert_rows(result, expected)


def check_run_churn(result, data):
    by_run = defaultdict(Counter)
    for rows in data.histories.values():
        for index, row in enumerate(rows):
            existing = max(
                rows[:index], key=lambda row: (row.age, row.record_id), default=None
            )
            by_run[row.ingestion_run_id][_classify_change(row, existing)] += 1
    changes = ("new", "outdated", "unchanged", "updated")
    assert_rows(
        result,
        [
            (run, counts.total(), *[counts[name] for name in changes])
            for run, counts in by_run.items()
        ],
    )


def check_payload_change_paths(result, data):
    def diff_payloads(old: dict, new: dict, prefix: str) -> Iterator[tuple[str, str]]:
        yield from ((prefix + name, "added") for name in new if name not in old)
        yield from ((prefix + name, "removed") for name in old if name not in new)
        for name in old.keys() & new.keys():
            if json_type(old[name]) == json_type(new[name]) == "object":
                yield from diff_payloads(old[name], new[name], f"{prefix}{name}.")
            elif json_key(old[name]) != json_key(new[name]):
                yield prefix + name, "changed"

    ids_by_change = defaultdict(list)
    for nct_id, rows in data.histories.items():
        for old, new in pairwise(
            row.payload if isinstance(row.payload, dict) else {} for row in rows
        ):
            for key in set(diff_payloads(old, new, "")):
                ids_by_change[key].append(nct_id)
    assert_rows(
        result, [(*key, len(ids), len(set(ids))) for key, ids in ids_by_change.items()]
    )
