"""Input table builders for the tests. All studies, names and malformed text are synthetic."""

import copy
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from studylake.plans.silver import to_silver_studies
from studylake.schema import BRONZE_SCHEMA, MEMBER_PATHS
from studylake.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 10, 1, 2, 30, tzinfo=UTC)
HOT_ID = "NCT00000001"
_ARROW_TYPES = {
    "ARRAY<STRING>": pa.list_(pa.string()),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

_IDS = [f"NCT{number:08d}" for number in range(1, 71)] + [
    "NCT00000001 ",
    "nct00000001",
    " ",
    "Ünï😀",
]
_DATES = [
    "2016",
    "2018-03",
    "2018-03-01",
    " 2020-02-29\t",
    "2021-07-15",
    "2023-12-31",
    "2025-01-15",
    "2026-01-15",
]
_EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "2021-02-30",
    "2020-1-1",
    "0000",
    "1900-01-01",
    "2099-12",
    "2020-01-01 est.",
    "２０２０",
    2019,
]
_LAST_UPDATE_DATES = [
    "2025-01-14",
    "2025-01-15",
    "2025-09",
    "2025-09-01",
    "2025-10-20",
    "2025-12-16",
    "2026-03-01",
    None,
    "soon",
]
_STATUSES = [
    "RECRUITING",
    " recruiting\n",
    "NOT_YET_RECRUITING",
    "COMPLETED",
    "Completed",
    "TERMINATED",
    "WITHDRAWN",
]
_TITLES = [
    "Study of PET/CT",
    "study of pet/ct ",
    "Étude MRI",
    "Prospective",
    "éct pet",
    "ct_score",
    " ",
    None,
]
_ORGANIZATION_NAMES = [
    "Alda Labs",
    "alda labs",
    "Alda Lab",
    " Ulda Lab",
    "Bërn Trust",
    "Bern Trust",
    "Cove",
    "Dunn Fund",
    "😀",
    "ﬁ",
]
_CONDITIONS = [
    "Lymphoma",
    " LYMPHOMA ",
    "Hodgkin lymphoma",
    "Leucémie",
    "Glioma",
    "50% t_cell",
    "",
    None,
]
_KEYWORDS = [
    "pet",
    "CT",
    "FDG-PET - CT",
    "ultrasonography",
    "SPECT",
    "lymphoma",
    "marrow",
    "CD20+",
    None,
]
_DRUGS = [
    "Abamab",
    "abamab ",
    "Bexinib",
    "Cyclo + Dexa",
    "Magnetic Resonance",
    "Placebo",
    None,
]
_COUNTRIES = [
    "Arland",
    " Arland",
    "arland",
    "Borea",
    "Çelia",
    "Dorne, Republic of",
    "",
    None,
]
_INVALID_PAYLOADS = [
    "",
    "null",
    "[]",
    '"text"',
    "7",
    '{"protocolSection": {',
    "{} {}",
    "<html>",
]

# Covers a parent chain that ends in a cycle, an unknown parent, and a synonym shared by two diseases.
_DISEASES = [
    (1, "Lymphoma", [None, " "], 4),
    (2, "Lymphoma, Hodgkin", None, 1),
    (3, "Leukemia", ["Leucémie", "Leucémie"], 4),
    (4, "Blood Cancer", ["Lymphoma"], 5),
    (5, "Cancer", [], 4),
    (6, "Astrocytoma", ["Glioma"], 99),
    (7, "Ependymoma", ["Glioma"], 7),
]
DISEASE_ID_BY_CONDITION = {
    "lymphoma": 1,
    "hodgkin lymphoma": 2,
    "leucémie": 3,
    "glioma": None,
    "50% t_cell": None,
}
# Covers a typo, a missing accent, a country code, and a duplicate facility.
_FACILITIES = [
    (1, "NORTH", "Arland ", 100, True),
    (2, "Souh", "Arland", None, None),
    (3, "North", "Celia", 0, False),
    (4, "South", "DOR", 5, True),
    (5, "North", "Borea", 7, False),
    (6, "north", "BOREA", 7, False),
    (7, None, None, None, None),
]
FACILITY_ID_BY_SITE = {
    ("north", "arland"): 1,
    ("south", "arland"): 2,
    ("north", "çelia"): 3,
    ("south", "dorne, republic of"): 4,
}


def study(**fields) -> dict:
    """Build a nested study payload from fields keyed by Silver column name."""
    root: dict = {}
    for name, value in fields.items():
        *parents, leaf = MEMBER_PATHS[name].split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return root


def make_bronze_row(record_id: int, run_id: str, **fields) -> tuple:
    return (
        record_id,
        fields["nct_id"],
        json.dumps(study(**fields)),
        START,
        fields.get("last_update_date"),
        run_id,
    )


def studies(spark: SparkSession, *study_fields: dict) -> DataFrame:
    """Build a Silver DataFrame with one study per dict of fields. IDs default to S0x, S1x and so on."""
    rows = [
        make_bronze_row(i, "r1", **{"nct_id": f"S{i}x"} | fields)
        for i, fields in enumerate(study_fields)
    ]
    return to_silver_studies(spark.createDataFrame(rows, BRONZE_SCHEMA))


def make_sites(*countries: str | None) -> list[dict]:
    return [{"facility": "Site", "country": country} for country in countries]


def make_page_row(
    page_id: int, *studies: dict | None, status: int = 200, at: datetime = START
) -> tuple:
    return (
        page_id,
        at,
        "lymphoma",
        status,
        json.dumps({"studies": studies}, indent=2, ensure_ascii=False),
    )


def make_delivery_row(
    delivery_id: int, run_id: str, at: datetime = START, **fields
) -> tuple:
    return delivery_id, run_id, at, json.dumps(study(**fields))


def write(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Tables not in `rows` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, ddl.split(","))
        )
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _random_study_fields(rng: random.Random) -> dict:
    def random_list(make_item, max_length: int) -> list:
        return [
            None if rng.random() < 0.05 else make_item()
            for _ in range(rng.randint(0, max_length))
        ]

    def random_date() -> str | None:
        return rng.choice(_DATES if rng.random() < 0.8 else _EDGE_CASE_DATES)

    pick = rng.choice
    return {
        "brief_title": pick(_TITLES),
        "overall_status": pick([*_STATUSES, "", None]),
        "status_verified_date": random_date(),
        "start_date": pick([random_date(), pick(_DATES[:4])]),
        "primary_completion_date": random_date(),
        "completion_date": random_date(),
        "last_update_date": pick(_LAST_UPDATE_DATES),
        "lead_sponsor_name": pick(
            [
                *_ORGANIZATION_NAMES,
                f"Partner {rng.randrange(30):x}{rng.randrange(2) * 'zz'}",
                "",
                None,
            ]
        ),
        "lead_sponsor_class": pick(["INDUSTRY", "other ", None]),
        "collaborators": random_list(
            lambda: {
                "name": f"Partner {rng.randrange(200):x}",
                "class": pick(["nih", None]),
            },
            2,
        ),
        "conditions": random_list(lambda: pick(_CONDITIONS), 3),
        "keywords": random_list(lambda: pick(_KEYWORDS), 2),
        "study_type": pick(
            ["INTERVENTIONAL", " interventional", "OBSERVATIONAL", None]
        ),
        "phases": random_list(lambda: pick(["PHASE1", "phase2 ", "PHASE2", ""]), 2),
        "interventions": random_list(
            lambda: {
                "type": pick(["DRUG", "drug", "DEVICE", None]),
                "name": pick(_DRUGS),
            },
            5,
        ),
        "locations": random_list(
            lambda: {
                "facility": pick(["North", "South ", 7, None]),
                "country": pick(_COUNTRIES),
            },
            4,
        ),
        "has_results": pick([True, False, None, "true", 1]),
    }


def _inject_schema_drift(rng: random.Random, payload: dict) -> None:
    """Change the type of one module or field, or add an undeclared field."""
    section = payload["protocolSection"]
    module = rng.choice([name for name in section if name != "identificationModule"])
    invalid_value = rng.choice([None, {}, [], "text", 0])
    if rng.random() < 0.3:
        section[module] = invalid_value
    elif rng.random() < 0.5:
        section[module][rng.choice(list(section[module]))] = invalid_value
    else:
        section[module]["extra"] = rng.choice(
            [1, 1.0, True, 1.5, 2**63, 1e-7, [[1], [None]], {"a.b": {"c": [1]}}]
        )


def make_edge_case_tables(seed: int, hot_share: float = 0.0) -> dict[str, list[tuple]]:
    """Generate small tables from a limited set of edge-case values, so ties, duplicates and nulls are common."""
    rng = random.Random(seed)
    fields_by_id = {nct_id: _random_study_fields(rng) for nct_id in _IDS}
    for duplicate_id in _IDS[10:19]:
        fields_by_id[duplicate_id] = {
            **fields_by_id[_IDS[9]],
            "brief_title": "Twin",
            "lead_sponsor_name": "Cove",
            "keywords": list("abc"),
        }

    def random_id(*extra_ids: str | None) -> str | None:
        return HOT_ID if rng.random() < hot_share else rng.choice([*_IDS, *extra_ids])

    def make_version(nct_id: str | None) -> tuple[dict, str | None]:
        fields = fields_by_id.setdefault(nct_id, _random_study_fields(rng))
        if rng.random() < 0.6 and nct_id not in _IDS[10:19]:
            new_fields = _random_study_fields(rng)
            changed = rng.sample(
                ["last_update_date", "overall_status", "completion_date", "locations"],
                2,
            )
            fields.update({name: new_fields[name] for name in changed})
        payload = copy.deepcopy(study(nct_id=nct_id, **fields))
        if rng.random() < 0.2:
            _inject_schema_drift(rng, payload)
        return payload, fields["last_update_date"]

    def serialize_or_corrupt(value) -> str:
        if rng.random() < 0.06:
            return rng.choice(_INVALID_PAYLOADS)
        json_options = {
            "sort_keys": rng.random() < 0.5,
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps(value, indent=rng.choice([None, 1]), **json_options)

    def make_run(week: int) -> tuple[datetime, str]:
        timestamp = START + timedelta(weeks=week)
        return (
            timestamp + timedelta(hours=rng.choice([0, 0, 23])),
            f"{timestamp:%Y%m%dT%H%M%SZ}",
        )

    bronze, seen_keys = [], set()
    for record_id in rng.sample(range(1, 5000), 320):
        nct_id, (timestamp, run_id) = random_id(), make_run(
            rng.choice([0, 0, 0, *range(12)])
        )
        if (nct_id, run_id) not in seen_keys or (hot_share and nct_id == HOT_ID):
            seen_keys.add((nct_id, run_id))
            payload, updated_at = make_version(nct_id)
            bronze.append(
                (
                    record_id,
                    nct_id,
                    serialize_or_corrupt(payload),
                    timestamp,
                    updated_at,
                    run_id,
                )
            )

    new_ids = [f"NCT9000000{digit}" for digit in range(8)] + [None, ""] * 3
    pages = []
    for page_id in range(10, 500, 10):
        studies = [
            make_version(random_id(*new_ids))[0] for _ in range(rng.randint(0, 5))
        ]
        studies += rng.choice([[], [], [None], [{}], ["text"]])
        body = {
            "studies": studies if rng.random() < 0.9 else rng.choice([None, {}, 3]),
            "totalCount": page_id,
        }
        timestamp = START + timedelta(
            minutes=15 * rng.randrange(200), microseconds=rng.choice([0, -1])
        )
        status = rng.choice([200] * 8 + [399, 400, 503])
        condition = rng.choice(["lymphoma", " Lymphoma", "", None])
        pages.append(
            (
                page_id,
                timestamp,
                condition,
                status,
                None if page_id == 70 else serialize_or_corrupt(body),
            )
        )

    feed = []
    for delivery_id in range(1, 600, 3):
        timestamp, run_id = make_run(rng.randrange(10, 15))
        stored_payload = rng.choice(bronze)[2]
        body = (
            stored_payload + " "
            if rng.random() < 0.3
            else serialize_or_corrupt(make_version(random_id(*new_ids))[0])
        )
        timestamp += timedelta(
            hours=rng.choice([0, 1, 49, 75]), microseconds=rng.choice([0, 1])
        )
        feed += [
            (delivery_id, run_id, timestamp, None if delivery_id == 7 else body)
        ] * rng.choice([1, 1, 1, 2, 3])

    start_times = [
        None,
        *[row[2] for row in feed[:30]],
        *[row[3] for row in bronze[:20]],
        START - timedelta(days=1),
    ]
    terms = [
        "lymphoma",
        " LYMPHOMA",
        "leucémie",
        "leucemie",
        "50%",
        "t_cell",
        "l.mphoma",
        "cd20+",
        "t",
        "",
        " ",
        None,
    ]
    return {
        "raw_studies": bronze,
        "api_pages": rng.sample(pages, len(pages)),
        "study_feed": rng.sample(feed, len(feed)),
        "study_watches": [
            (watch_id, random_id(*new_ids), rng.choice(start_times))
            for watch_id in range(120)
        ],
        "search_terms": list(enumerate(terms)),
        "facility_directory": _FACILITIES,
        "disease_vocabulary": _DISEASES,
    }
