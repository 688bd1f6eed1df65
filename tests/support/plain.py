"""Pure-Python input table readers for the brute-force reference checks. No studylake code is used."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from decimal import Decimal
from functools import cache, cached_property

import pyarrow.parquet as pq

INVALID_JSON = object()
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    float: "float",
    type(None): "null",
}
_MODALITY_PATTERN = r"\bpet\s*[-/ ]\s*ct\b|\b(pet|mri|ct|spect)\b|positron emission|magnetic resonance|computed tomography"


class ExactFloat(float):
    """A JSON number with a fraction or exponent that retains its exact decimal value in `exact`."""

    def __init__(self, spelling: str):
        self.exact = Decimal(spelling)


def parse_json(text: str | None):
    try:
        return json.loads(text or "", parse_constant=int, parse_float=ExactFloat)
    except ValueError:
        return INVALID_JSON


def json_type(value) -> str:
    python_type = float if isinstance(value, ExactFloat) else type(value)
    return _JSON_TYPE_NAMES.get(python_type) or (
        "integer" if -(2**63) <= value < 2**63 else "float"
    )


def get_at_path(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def as_text(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def clean(value) -> str | None:
    return (as_text(value) or "").strip(" \t\r\n") or None


def parse_date(value) -> date | None:
    text = clean(value) or ""
    try:
        return (
            date.fromisoformat((text + "-01-01")[:10])
            if re.fullmatch(r"\d{4}(-\d\d){0,2}", text, re.A)
            else None
        )
    except ValueError:
        return None


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def deduplicate_by(items: Iterable, key: Callable) -> list:
    return [group[0] for group in group_by(items, key).values()]


class Study:
    """One version of a study, with the columns of its source row as attributes."""

    def __init__(self, payload, **columns):
        self.payload = payload
        self.nct_id = self.text("identificationModule.nctId")
        self.source_updated_at = self.text("statusModule.lastUpdatePostDateStruct.date")
        self.__dict__.update(columns)
        self.updated = parse_date(self.source_updated_at)
        self.age = self.updated.toordinal() if self.updated else 0
        self.title = clean(self.text("identificationModule.briefTitle"))
        self.status = (
            clean(self.text("statusModule.overallStatus")) or ""
        ).upper() or None
        self.study_type = (clean(self.text("designModule.studyType")) or "").upper()
        self.sponsor = clean(self.text("sponsorCollaboratorsModule.leadSponsor.name"))
        self.collaborators = set(
            self.cleaned("sponsorCollaboratorsModule.collaborators", "name")
        )
        self.phase = (
            "/".join(
                sorted({phase.upper() for phase in self.cleaned("designModule.phases")})
            )
            or "UNSPECIFIED"
        )
        self.conditions = {
            text.lower() for text in self.cleaned("conditionsModule.conditions")
        }
        self.keywords = {
            text.lower() for text in self.cleaned("conditionsModule.keywords")
        }
        self.drugs = {
            text.lower()
            for text in self.cleaned("armsInterventionsModule.interventions", "name")
        }
        self.countries = self.cleaned("contactsLocationsModule.locations", "country")
        self.facilities = set(
            self.cleaned("contactsLocationsModule.locations", "facility")
        )
        self.start = parse_date(self.text("statusModule.startDateStruct.date"))
        end = parse_date(self.text("statusModule.completionDateStruct.date"))
        self.duration = (
            (end - self.start).days
            if self.start and end and end >= self.start
            else None
        )

    @property
    def pair(self) -> tuple[str, str]:
        return self.nct_id, self.ingestion_run_id

    @property
    def is_lymphoma(self) -> bool:
        return any("lymphoma" in text for text in self.conditions | self.keywords)

    @property
    def has_imaging(self) -> bool:
        texts = [(self.title or "").lower(), *self.keywords, *self.drugs]
        return any(
            re.search(f"{_MODALITY_PATTERN}|ultraso(und|nograph)", text, re.A)
            for text in texts
        )

    def member(self, path: str):
        return get_at_path(self.payload, f"protocolSection.{path}")

    def text(self, path: str) -> str | None:
        return as_text(self.member(path))

    def texts(self, path: str, field: str | None = None) -> list[str | None]:
        items = self.member(path)
        return (
            [as_text(get_at_path(item, field) if field else item) for item in items]
            if isinstance(items, list)
            else []
        )

    def cleaned(self, path: str, field: str | None = None) -> list[str]:
        return list(filter(None, map(clean, self.texts(path, field))))


class Tables:
    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, name: str) -> list[dict]:
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    @cached_property
    def stored(self) -> list[Study]:
        """The Bronze rows, sorted by record ID."""
        return [
            Study(parse_json(row["source_payload"]), **row)
            for row in self.rows("raw_studies")
        ]

    @cached_property
    def histories(self) -> dict[str, list[Study]]:
        return dict(group_by(self.stored, lambda row: row.nct_id))

    @cached_property
    def current(self) -> dict[str, Study]:
        return {
            key: max(rows, key=lambda row: (row.age, row.record_id))
            for key, rows in self.histories.items()
        }

    @cached_property
    def good_pages(self) -> list[dict]:
        parsed = [
            row | {"page": parse_json(row["body"])}
            for row in self.rows("api_pages")
            if row["http_status"] < 400
        ]
        return [row for row in parsed if isinstance(row["page"], dict)]

    @cached_property
    def fetched(self) -> list[Study]:
        """The studies from valid API pages, in input order."""
        return [
            Study(
                payload,
                page_id=row["page_id"],
                position=position,
                fetched_at=row["fetched_at"],
            )
            for row in self.good_pages
            if isinstance(row["page"].get("studies"), list)
            for position, payload in enumerate(row["page"]["studies"], start=1)
        ]

    @cached_property
    def delivered(self) -> list[Study]:
        """The feed deliveries, deduplicated and sorted by delivery ID."""
        rows = deduplicate_by(self.rows("study_feed"), lambda row: row["delivery_id"])
        return [
            Study(parse_json(row["study"]), source_payload=row["study"], **row)
            for row in rows
        ]


@cache
def load(folder: str) -> Tables:
    return Tables(folder)
