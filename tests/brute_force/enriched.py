"""Brute-force checks for study enrichment: missing-module backfill, disease mapping and facility linkage."""

from collections import defaultdict
from statistics import median

from tests.brute_force.fetched import MODULES
from tests.support.compare import assert_rows, json_key, normalize_json_columns
from tests.support.plain import Study, clean
from tests.support.tables import DISEASE_ID_BY_CONDITION, FACILITY_ID_BY_SITE


def check_lost_module_repair(result, data):
    def has_module(row: Study, module: str) -> bool:
        return isinstance(row.member(module), dict) and bool(row.member(module))

    expected = []
    for nct_id, current in data.current.items():
        for module in (module for module in MODULES if not has_module(current, module)):
            candidates = [
                row for row in data.histories[nct_id] if has_module(row, module)
            ]
            source = max(
                candidates, key=lambda row: (row.age, row.record_id), default=None
            )
            is_restored = source and source.age == current.age > 0
            outcome = (
                "restored" if is_restored else "unconfirmed" if source else "never_seen"
            )
            content = json_key(source.member(module)) if is_restored else None
            expected.append(
                (
                    nct_id,
                    module,
                    current.record_id,
                    source and source.record_id,
                    outcome,
                    content,
                )
            )
    assert_rows(normalize_json_columns(result, "content"), expected)


def _is_synthetic(data) -> bool:
    """Return whether `data` is synthetic. Ground-truth diseases and facilities exist only for generated tables."""
    return all(
        study.conditions <= DISEASE_ID_BY_CONDITION.keys()
        for study in data.current.values()
    )


def check_condition_standardization(result, data):
    rows = result.collect()
    names = {row["disease_id"]: row["name"] for row in data.rows("disease_vocabulary")}
    assert_rows(
        [row[:2] for row in rows],
        [(s.nct_id, text) for s in data.current.values() for text in s.conditions],
    )
    assert all(
        row.standard_name
        and row.standard_name == names.get(row.disease_id, row.standard_name)
        for row in rows
    )
    assert len({row[1:] for row in rows}) == len({row.condition for row in rows})
    if _is_synthetic(data):
        assert all(
            row.disease_id == DISEASE_ID_BY_CONDITION[row.condition] for row in rows
        )


def check_disease_rollup(result, data):
    vocabulary = {row["disease_id"]: row for row in data.rows("disease_vocabulary")}
    rows = {row.disease_id: row for row in result.collect()}
    parents = {
        key: parent
        for key in rows
        if (parent := vocabulary[key]["parent_id"]) in vocabulary
    }
    assert all(
        rows[parent].n_studies >= rows[child].n_studies
        for child, parent in parents.items()
    )
    if not _is_synthetic(data):
        return

    studies_by_disease = defaultdict(list)
    for study in data.current.values():
        direct_ids = {
            DISEASE_ID_BY_CONDITION[condition] for condition in study.conditions
        } - {None}
        rollup_ids = list(direct_ids)
        for disease_id in rollup_ids:
            rollup_ids += {
                vocabulary[disease_id]["parent_id"]
            } & vocabulary.keys() - set(rollup_ids)
            studies_by_disease[disease_id].append((study, disease_id in direct_ids))
    expected = []
    for disease_id, members in studies_by_disease.items():
        flags = [
            (1, is_direct, study.status == "RECRUITING", study.has_imaging)
            for study, is_direct in members
        ]
        durations = [
            study.duration for study, _ in members if study.duration is not None
        ]
        counts = map(sum, zip(*flags))
        expected.append(
            (
                disease_id,
                vocabulary[disease_id]["name"],
                *counts,
                median(durations) if durations else None,
            )
        )
    assert_rows(rows.values(), expected)


def check_second_source_integration(result, data):
    rows = {row.nct_id: row for row in result.collect()}
    assert rows.keys() == data.current.keys()
    assert all(
        r.n_sites >= r.n_linked_sites >= r.n_facilities >= r.n_teaching_facilities
        for r in rows.values()
    )
    for study in data.current.values() if _is_synthetic(data) else ():
        sites = zip(
            *(
                study.texts("contactsLocationsModule.locations", name)
                for name in ("facility", "country")
            )
        )
        linked = [
            FACILITY_ID_BY_SITE.get(tuple((clean(text) or "").lower() for text in site))
            for site in sites
        ]
        linked = list(filter(None, linked))
        assert (rows[study.nct_id].n_linked_sites, rows[study.nct_id].n_facilities) == (
            len(linked),
            len(set(linked)),
        )
