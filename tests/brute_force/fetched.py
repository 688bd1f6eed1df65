"""Brute-force checks for raw API responses, the studies they contain and their JSON structure."""

from collections import defaultdict
from collections.abc import Iterator

from tests.support.compare import assert_rows, json_key, normalize_json_columns
from tests.support.plain import (
    INVALID_JSON,
    Study,
    Tables,
    as_text,
    get_at_path,
    json_type,
)

_DATED = {"date": str}
MODULES = {
    "identificationModule": {"nctId": str, "briefTitle": str},
    "statusModule": {
        "overallStatus": str,
        "statusVerifiedDate": str,
        "startDateStruct": _DATED,
        "primaryCompletionDateStruct": _DATED,
        "completionDateStruct": _DATED,
        "lastUpdatePostDateStruct": _DATED,
    },
    "sponsorCollaboratorsModule": {
        "leadSponsor": {"name": str, "class": str},
        "collaborators": [{"name": str, "class": str}],
    },
    "conditionsModule": {"conditions": [str], "keywords": [str]},
    "designModule": {"studyType": str, "phases": [str]},
    "armsInterventionsModule": {"interventions": [{"type": str, "name": str}]},
    "contactsLocationsModule": {"locations": [{"facility": str, "country": str}]},
}


def check_raw_archive(result, data):
    expected = [
        (row["page_id"], row["http_status"], json_key(row["page"]))
        for row in data.good_pages
    ]
    assert_rows(normalize_json_columns(result, "body"), expected)


def check_study_explode(result, data):
    assert_rows(
        normalize_json_columns(result, "study"),
        [(s.page_id, s.position, json_key(s.payload)) for s in data.fetched],
    )


def check_bronze_rows(result, data):
    expected = [
        (s.page_id, s.position, s.nct_id, s.source_updated_at, json_key(s.payload))
        for s in data.fetched
    ]
    assert_rows(normalize_json_columns(result, "source_payload"), expected)


def _expected_design(study: Study) -> str:
    return json_key(
        design if isinstance(design := study.member("designModule"), dict) else {}
    )


def check_study_design(result, data):
    assert_rows(
        normalize_json_columns(result, "design"),
        [(s.page_id, s.position, s.nct_id, _expected_design(s)) for s in data.fetched],
    )


def check_nested_value_inspection(result, data):
    def extract_values(study: Study) -> Iterator:
        def get_first_text(path: str, field: str) -> str | None:
            return next(iter(study.texts(path, field)), None)

        yield from (
            study.page_id,
            study.position,
            study.nct_id,
            study.text("identificationModule.briefTitle"),
        )
        for name, schema in MODULES["statusModule"].items():
            yield study.text(
                f"statusModule.{name}" + (".date" if schema is _DATED else "")
            )
        yield from (
            study.text(f"sponsorCollaboratorsModule.leadSponsor.{name}")
            for name in ("name", "class")
        )
        yield get_first_text("sponsorCollaboratorsModule.collaborators", "name")
        for name in ("conditions", "keywords"):
            yield "|".join(
                text
                for text in study.texts(f"conditionsModule.{name}")
                if text is not None
            )
        yield _expected_design(study)
        yield from (
            get_first_text("armsInterventionsModule.interventions", name)
            for name in ("type", "name")
        )
        yield from (
            get_first_text("contactsLocationsModule.locations", name)
            for name in ("facility", "country")
        )

    assert_rows(
        normalize_json_columns(result, "design"), map(extract_values, data.fetched)
    )


def check_nested_object_inspection(result, data):
    def extract_objects(study: Study) -> Iterator:
        yield from (
            study.member(f"statusModule.{name}")
            for name in MODULES["statusModule"]
            if "Struct" in name
        )
        yield study.member("sponsorCollaboratorsModule.leadSponsor")
        for module in (
            "sponsorCollaboratorsModule",
            "armsInterventionsModule",
            "contactsLocationsModule",
        ):
            elements = study.member(f"{module}.{list(MODULES[module])[-1]}")
            yield elements[0] if isinstance(elements, list) and elements else None

    expected = [
        (s.page_id, s.position, s.nct_id, s.text("identificationModule.briefTitle"))
        + tuple(
            None if value is None else json_key(value) for value in extract_objects(s)
        )
        for s in data.fetched
    ]
    assert_rows(normalize_json_columns(result, *result.columns[4:]), expected)


def check_study_structure_detail(result, data):
    def describe_fields(study: Study) -> Iterator[tuple]:
        parents = {
            "study": study.payload,
            "protocolSection": get_at_path(study.payload, "protocolSection"),
        }
        for parent, members in (
            parents | {module: study.member(module) for module in MODULES}
        ).items():
            members = members if isinstance(members, dict) else {}
            if parent in MODULES and not members:
                yield parent, None, "unavailable", None, None, None
            for field, value in members.items():
                value_type = json_type(value)
                size = len(value) if value_type in ("object", "array") else None
                text = (
                    as_text(value)
                    if value_type in ("string", "integer", "boolean")
                    else None
                )
                yield parent, field, value_type, size, text, (
                    float(value) if value_type == "float" else None
                )

    assert_rows(
        result,
        [
            (s.page_id, s.position, s.nct_id, *row)
            for s in data.fetched
            for row in describe_fields(s)
        ],
    )


def _expected_structure(data: Tables, parent_names: list[str]) -> list[tuple]:
    parents = [("page", row["page"]) for row in data.good_pages]
    for study in data.fetched:
        parents += [
            ("study", study.payload),
            ("protocolSection", get_at_path(study.payload, "protocolSection")),
        ]
        parents += [(module, study.member(module)) for module in MODULES]
    field_values = defaultdict(list)
    for parent, value in parents:
        for field, member in (
            value.items() if isinstance(value, dict) and parent in parent_names else ()
        ):
            field_values[parent, field, json_type(member)].append(member)
    rows = []
    for key, members in field_values.items():
        sizes = [len(member) for member in members if isinstance(member, dict | list)]
        min_string = min(members) if key[2] == "string" else None
        rows.append(
            (
                *key,
                len(members),
                min(sizes, default=None),
                max(sizes, default=None),
                min_string,
            )
        )
    return rows


def check_envelope_shape(result, data):
    assert_rows(result, _expected_structure(data, ["page"]))


def check_study_shape(result, data):
    assert_rows(result, _expected_structure(data, ["study", "protocolSection"]))


def check_module_fields(result, data):
    assert_rows(result, _expected_structure(data, list(MODULES)))


def check_structure_inspection(result, data):
    assert_rows(
        result,
        _expected_structure(data, ["page", "study", "protocolSection", *MODULES]),
    )


def check_schema_drift(result, data):
    def walk_paths(value, path: str) -> Iterator[tuple[str, str]]:
        children = (
            [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
        )
        children += (
            [(f"{path}.{name}", item) for name, item in value.items()]
            if isinstance(value, dict)
            else []
        )
        for child_path, child in children:
            yield child_path[1:], json_type(child)
            yield from walk_paths(child, child_path)

    path_runs = defaultdict(list)
    for row in data.stored:
        for key in (
            set(walk_paths(row.payload, "")) if isinstance(row.payload, dict) else ()
        ):
            path_runs[key].append(row.ingestion_run_id)
    assert_rows(
        result,
        [
            (*key, len(runs), len(set(runs)), min(runs), max(runs))
            for key, runs in path_runs.items()
        ],
    )


def check_payload_type_violations(result, data):
    def find_violations(value, schema, path: str) -> Iterator[tuple[str, str, str]]:
        expected_type = json_type(schema() if isinstance(schema, type) else schema)
        actual_type = "unreadable" if value is INVALID_JSON else json_type(value)
        if actual_type != expected_type:
            yield from (
                [(path or "$", actual_type, expected_type)]
                if value is not None or not path
                else []
            )
        elif actual_type == "object":
            for name, field_schema in schema.items():
                yield from find_violations(
                    value.get(name), field_schema, f"{path}.{name}" if path else name
                )
        elif actual_type == "array":
            for element in value:
                yield from find_violations(element, schema[0], f"{path}[]")

    schema = {"protocolSection": MODULES, "hasResults": bool}
    expected = {
        (s.delivery_id, *row)
        for s in data.delivered
        for row in find_violations(s.payload, schema, "")
    }
    assert_rows(result, expected)
