"""Fuzz-test the study parser against Python's JSON parser on thousands of randomly corrupted synthetic studies."""

import json
import random

from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from studylake.functions.study import with_members
from studylake.plans.pages import explode_studies, extract_study_members
from studylake.plans.silver import MEMBERS
from studylake.schema import MEMBER_PATHS, PAGE_SCHEMA, get_declared_type
from tests.support import plain
from tests.support.tables import START, make_sites, study

VALID_STUDY = study(
    nct_id="A",
    brief_title="Title",
    start_date="2020",
    lead_sponsor_name="Cove",
    conditions=["x", "y"],
    phases=["PHASE1"],
    interventions=[{"type": "DRUG", "name": "Abamab"}],
    locations=make_sites("Arland", "Borea"),
    has_results=True,
)
MISTYPED_VALUES = [
    None,
    0,
    1.5,
    True,
    "",
    "text",
    "{}",
    [],
    [[1], {"name": "n"}],
    {},
    {"date": [None]},
]
CORRUPTION_TOKENS = ["", '"', ",", "}", "]", "{", "[", ":", "\\", "\0", "1", "'"]


def inject_type_errors(rng: random.Random, value):
    if rng.random() < 0.04:
        return rng.choice(MISTYPED_VALUES)
    if isinstance(value, dict):
        return {key: inject_type_errors(rng, child) for key, child in value.items()}
    return (
        [inject_type_errors(rng, element) for element in value]
        if isinstance(value, list)
        else value
    )


def make_corrupted_texts(value, n_samples: int) -> list[str]:
    rng, texts = random.Random(0), []
    for _ in range(n_samples):
        text = json.dumps(inject_type_errors(rng, value))
        if rng.random() < 0.3:
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(CORRUPTION_TOKENS)
                + text[offset + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def coerce_to_type(value, data_type: DataType):
    if isinstance(data_type, StructType):
        is_object = isinstance(value, dict)
        return (
            tuple(
                coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            )
            if is_object
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [coerce_to_type(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if isinstance(data_type, BooleanType):
        return value if isinstance(value, bool) else None
    return plain.as_text(value)


def members_of(payload) -> tuple:
    paths = [MEMBER_PATHS[member] for member in MEMBERS]
    return tuple(
        coerce_to_type(plain.get_at_path(payload, path), get_declared_type(path))
        for path in paths
    )


def test_study_parsing_matches_reference_parser(spark):
    texts = make_corrupted_texts(VALID_STUDY, 3000)
    rows = with_members(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        *MEMBERS
    ).collect()
    assert [tuple(row) for row in rows] == [
        (text, *members_of(plain.parse_json(text))) for text in texts
    ]


def test_page_parsing_matches_reference_parser(spark):
    bodies = make_corrupted_texts({"studies": [VALID_STUDY] * 3}, 1000)
    studies_per_page = [
        plain.get_at_path(plain.parse_json(body), "studies") for body in bodies
    ]
    expected = [
        payload
        for studies in studies_per_page
        if isinstance(studies, list)
        for payload in studies
    ]
    pages_df = spark.createDataFrame(
        [(i, START, None, 200, body) for i, body in enumerate(bodies)], PAGE_SCHEMA
    )
    assert [
        json.loads(row.study) for row in explode_studies(pages_df).collect()
    ] == expected
    assert [
        row[3:] for row in extract_study_members(pages_df, *MEMBERS).collect()
    ] == list(map(members_of, expected))
