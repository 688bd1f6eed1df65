"""Explicit schemas for the study payload and the input tables. Schemas are never inferred from JSON."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _string_struct_type(*names: str) -> StructType:
    return _struct_type(**dict.fromkeys(names, StringType()))


def _column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


_STRING_TYPE = StringType()

STUDY_SCHEMA = _struct_type(
    protocolSection=_struct_type(
        identificationModule=_string_struct_type("nctId", "briefTitle"),
        statusModule=_struct_type(
            overallStatus=_STRING_TYPE,
            statusVerifiedDate=_STRING_TYPE,
            startDateStruct=_string_struct_type("date"),
            primaryCompletionDateStruct=_string_struct_type("date"),
            completionDateStruct=_string_struct_type("date"),
            lastUpdatePostDateStruct=_string_struct_type("date"),
        ),
        sponsorCollaboratorsModule=_struct_type(
            leadSponsor=_string_struct_type("name", "class"),
            collaborators=ArrayType(_string_struct_type("name", "class")),
        ),
        conditionsModule=_struct_type(
            conditions=ArrayType(_STRING_TYPE), keywords=ArrayType(_STRING_TYPE)
        ),
        designModule=_struct_type(
            studyType=_STRING_TYPE, phases=ArrayType(_STRING_TYPE)
        ),
        armsInterventionsModule=_struct_type(
            interventions=ArrayType(_string_struct_type("type", "name"))
        ),
        contactsLocationsModule=_struct_type(
            locations=ArrayType(_string_struct_type("facility", "country"))
        ),
    ),
    hasResults=BooleanType(),
)

MODULES = tuple(STUDY_SCHEMA["protocolSection"].dataType.names)

# Maps each output column to its field path in the study payload.
MEMBER_PATHS = {
    "nct_id": "protocolSection.identificationModule.nctId",
    "brief_title": "protocolSection.identificationModule.briefTitle",
    "overall_status": "protocolSection.statusModule.overallStatus",
    "status_verified_date": "protocolSection.statusModule.statusVerifiedDate",
    "start_date": "protocolSection.statusModule.startDateStruct.date",
    "primary_completion_date": "protocolSection.statusModule.primaryCompletionDateStruct.date",
    "completion_date": "protocolSection.statusModule.completionDateStruct.date",
    "last_update_date": "protocolSection.statusModule.lastUpdatePostDateStruct.date",
    "lead_sponsor_name": "protocolSection.sponsorCollaboratorsModule.leadSponsor.name",
    "lead_sponsor_class": "protocolSection.sponsorCollaboratorsModule.leadSponsor.class",
    "collaborators": "protocolSection.sponsorCollaboratorsModule.collaborators",
    "conditions": "protocolSection.conditionsModule.conditions",
    "keywords": "protocolSection.conditionsModule.keywords",
    "design": "protocolSection.designModule",
    "study_type": "protocolSection.designModule.studyType",
    "phases": "protocolSection.designModule.phases",
    "interventions": "protocolSection.armsInterventionsModule.interventions",
    "locations": "protocolSection.contactsLocationsModule.locations",
    "has_results": "hasResults",
}

# Fields extracted verbatim as raw JSON strings. Each path is a sequence of object keys and array indices.
RAW_JSON_PATHS = {
    "design": ("protocolSection", "designModule"),
    "start_date_struct": ("protocolSection", "statusModule", "startDateStruct"),
    "primary_completion_date_struct": (
        "protocolSection",
        "statusModule",
        "primaryCompletionDateStruct",
    ),
    "completion_date_struct": (
        "protocolSection",
        "statusModule",
        "completionDateStruct",
    ),
    "last_update_post_date_struct": (
        "protocolSection",
        "statusModule",
        "lastUpdatePostDateStruct",
    ),
    "lead_sponsor": ("protocolSection", "sponsorCollaboratorsModule", "leadSponsor"),
    "first_collaborator": (
        "protocolSection",
        "sponsorCollaboratorsModule",
        "collaborators",
        0,
    ),
    "first_intervention": (
        "protocolSection",
        "armsInterventionsModule",
        "interventions",
        0,
    ),
    "first_location": ("protocolSection", "contactsLocationsModule", "locations", 0),
}

BRONZE_SCHEMA = (
    "record_id BIGINT, nct_id STRING, source_payload STRING, extracted_at TIMESTAMP, "
    "source_updated_at STRING, ingestion_run_id STRING"
)
BRONZE_COLUMNS = _column_names(BRONZE_SCHEMA)
BRONZE_REQUIRED_COLUMNS = [
    column for column in BRONZE_COLUMNS if column != "source_updated_at"
]
BRONZE_KEY = ["nct_id", "ingestion_run_id"]

PAGE_SCHEMA = "page_id BIGINT, fetched_at TIMESTAMP, query_cond STRING, http_status INT, body STRING"
PAGE_COLUMNS = _column_names(PAGE_SCHEMA)
FEED_SCHEMA = (
    "delivery_id BIGINT, ingestion_run_id STRING, fetched_at TIMESTAMP, study STRING"
)
WATCH_SCHEMA = "watch_id BIGINT, nct_id STRING, watched_since TIMESTAMP"
SEARCH_SCHEMA = "term_id BIGINT, term STRING"
FACILITY_SCHEMA = (
    "facility_id BIGINT, name STRING, country STRING, beds INT, is_teaching BOOLEAN"
)
DISEASE_SCHEMA = (
    "disease_id BIGINT, name STRING, synonyms ARRAY<STRING>, parent_id BIGINT"
)


def get_declared_type(path: str) -> DataType:
    """Return the data type that `STUDY_SCHEMA` declares for a dot-separated field path."""
    data_type: DataType = STUDY_SCHEMA
    for name in path.split("."):
        data_type = data_type[name].dataType
    return data_type


def build_nested_schema(types_by_path: Mapping[str, DataType]) -> StructType:
    """Build a nested schema containing only the given dot-separated field paths and their data types."""
    root = StructType()
    for path, data_type in types_by_path.items():
        *parents, leaf = path.split(".")
        struct = root
        for parent in parents:
            if parent not in struct.names:
                struct.add(parent, StructType())
            struct = struct[parent].dataType
        struct.add(leaf, data_type)
    return root
