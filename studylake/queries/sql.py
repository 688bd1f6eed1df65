"""Common table expressions (CTEs) shared by the `<NAME>_SQL` queries."""


def _clean_sql(text: str) -> str:
    return f"nullif(trim({text}, ' ' || chr(9) || chr(10) || chr(13)), '')"


def _clean_upper_sql(text: str) -> str:
    return f"upper({_clean_sql(text)})"


def clean_lower_sql(text: str) -> str:
    """Build a SQL expression that trims and lowercases `text`, converting blank strings to NULL."""
    return f"lower({_clean_sql(text)})"


def _parse_date_sql(text: str) -> str:
    text = _clean_sql(text)
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}') AND {text} NOT LIKE '0000%'
        THEN try_cast(left({text} || '-01-01', 10) AS DATE) END"""


def _extract_list_sql(path: str, element_expr: str) -> str:
    return f"[{element_expr} FOR e IN coalesce(json_extract(doc, '$.protocolSection.{path}[*]'), [])]"


def _extract_text_sql(path: str) -> str:
    return f"(doc ->> '$.protocolSection.{path}')"


def _extract_members_sql(json_col: str) -> str:
    """Build a SELECT list that extracts the raw (`raw_*`) and cleaned fields from `json_col`."""
    date_fields = {
        "status_verified_date": "statusVerifiedDate",
        "start_date": "startDateStruct.date",
        "primary_completion_date": "primaryCompletionDateStruct.date",
        "completion_date": "completionDateStruct.date",
    }
    scalar_fields = {
        "brief_title": ("identificationModule.briefTitle", _clean_sql),
        "overall_status": ("statusModule.overallStatus", _clean_upper_sql),
        "study_type": ("designModule.studyType", _clean_upper_sql),
        "lead_sponsor_name": (
            "sponsorCollaboratorsModule.leadSponsor.name",
            _clean_sql,
        ),
        "lead_sponsor_class": (
            "sponsorCollaboratorsModule.leadSponsor.class",
            _clean_upper_sql,
        ),
        **{
            name: (f"statusModule.{path}", _parse_date_sql)
            for name, path in date_fields.items()
        },
    }
    array_fields = {
        "phases": ("designModule.phases", "$", _clean_upper_sql),
        "conditions": ("conditionsModule.conditions", "$", _clean_sql),
        "keywords": ("conditionsModule.keywords", "$", _clean_sql),
        "collaborator_names": (
            "sponsorCollaboratorsModule.collaborators",
            "$.name",
            _clean_sql,
        ),
        "collaborator_classes": (
            "sponsorCollaboratorsModule.collaborators",
            "$.class",
            _clean_upper_sql,
        ),
        "intervention_types": (
            "armsInterventionsModule.interventions",
            "$.type",
            _clean_upper_sql,
        ),
        "intervention_names": (
            "armsInterventionsModule.interventions",
            "$.name",
            _clean_sql,
        ),
        "facilities": ("contactsLocationsModule.locations", "$.facility", _clean_sql),
        "countries": ("contactsLocationsModule.locations", "$.country", _clean_sql),
    }
    columns = [f"CASE WHEN json_valid({json_col}) THEN {json_col} END::JSON AS doc"]
    for name, (path, clean_fn) in scalar_fields.items():
        columns += [
            f"{_extract_text_sql(path)} AS raw_{name}",
            f"{clean_fn('raw_' + name)} AS {name}",
        ]
    for name, (path, element_path, clean_fn) in array_fields.items():
        element_expr = f"(e ->> '{element_path}')"
        columns += [
            f"{_extract_list_sql(path, element_expr)} AS raw_{name}",
            f"{_extract_list_sql(path, clean_fn(element_expr))} AS {name}",
        ]
    columns.append(
        "CASE WHEN json_type(doc, '$.hasResults') = 'BOOLEAN' THEN (doc ->> '$.hasResults') = 'true' END"
    )
    return ",\n".join(columns) + " AS has_results"


_KEY_COLUMNS_SQL = f"""{_extract_text_sql("identificationModule.nctId")} AS nct_id,
    {_extract_text_sql("statusModule.lastUpdatePostDateStruct.date")} AS source_updated_at,
    {_parse_date_sql("source_updated_at")} AS update_date"""

MODULES_CTE = """modules(module) AS (VALUES ('identificationModule'), ('statusModule'), ('sponsorCollaboratorsModule'),
    ('conditionsModule'), ('designModule'), ('armsInterventionsModule'), ('contactsLocationsModule'))"""

# `checked` labels each API page with its outcome; `fetched` explodes valid pages into one row per study.
FETCHED_CTES = f"""
bodies AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END::JSON AS page FROM api_pages
),
study_lists AS (
    SELECT page_id, arg_max(m.value, m.id) AS studies FROM bodies, json_each(page) m
    WHERE m.key = 'studies' GROUP BY page_id
),
checked AS (
    SELECT page_id, fetched_at, {clean_lower_sql("query_cond")} AS condition,
        CASE WHEN json_type(page) = 'OBJECT' THEN coalesce(json_extract(studies, '$[*]'), []) END AS elements,
        len(elements)::INT AS n_studies,
        CASE WHEN http_status >= 400 THEN 'http_error' WHEN n_studies IS NULL THEN 'malformed'
            WHEN n_studies = 0 THEN 'empty' ELSE 'ok' END AS outcome
    FROM bodies LEFT JOIN study_lists USING (page_id)
),
fetched AS (
    SELECT page_id, position::INT AS position, {_extract_members_sql("study")}, {_KEY_COLUMNS_SQL}
    FROM (SELECT page_id, unnest(elements) AS study, generate_subscripts(elements, 1) AS position FROM checked)
)"""

# `delivered` deduplicates the feed; `keyed` filters it to deliveries with a study ID.
DELIVERED_CTES = f"""
delivered AS (SELECT *, {_extract_members_sql("study")}, {_KEY_COLUMNS_SQL} FROM (SELECT DISTINCT * FROM study_feed)),
keyed AS (SELECT * FROM delivered WHERE nct_id <> '')"""

# `stored` adds cleaned fields and derived columns to every Bronze row; `silver` keeps the latest row per study.
STORED_CTES = rf"""
cleaned AS (SELECT *, {_parse_date_sql("source_updated_at")} AS update_date, {_extract_members_sql("source_payload")} FROM raw_studies),
modalities(modality, pattern) AS (VALUES
    ('PET_CT', '\bpet\s*[-/ ]\s*ct\b'), ('PET', '\bpet\b|positron emission'), ('MRI', '\bmri\b|magnetic resonance'),
    ('CT', '\bct\b|computed tomography'), ('SPECT', '\bspect\b'), ('ULTRASOUND', 'ultraso(und|nograph)')
),
stored AS (
    SELECT *,
        (extracted_at AT TIME ZONE 'UTC')::DATE AS load_date,
        len([t FOR t IN [raw_status_verified_date, raw_start_date, raw_primary_completion_date, raw_completion_date,
            source_updated_at] IF {_clean_sql("t")} IS NOT NULL AND {_parse_date_sql("t")} IS NULL])::INT AS n_bad_dates,
        coalesce(overall_status, '') IN
            ('RECRUITING', 'NOT_YET_RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING') AS is_active,
        list_distinct([lower(t) FOR t IN conditions || keywords]) AS terms,
        len([t FOR t IN conditions || keywords IF contains(lower(t), 'lymphoma')]) > 0 AS is_lymphoma,
        coalesce(nullif(array_to_string(list_sort(list_distinct(phases)), '/'), ''), 'UNSPECIFIED') AS phase_label,
        (completion_date - start_date)::INT AS span_days,
        CASE WHEN span_days >= 0 THEN span_days END AS duration_days,
        list_distinct(countries) AS country_set,
        list_distinct([lower(t) FOR t IN conditions]) AS condition_set,
        list_distinct([lower(t) FOR t IN intervention_names]) AS intervention_set
    FROM cleaned
),
silver AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY update_date DESC NULLS LAST, record_id DESC) = 1
),
mentions AS (
    SELECT DISTINCT nct_id, modality
    FROM (SELECT nct_id, lower(unnest([brief_title] || keywords || intervention_names)) AS t FROM silver), modalities
    WHERE regexp_matches(if(modality = 'PET_CT', t, regexp_replace(t, '\bpet\s*[-/ ]\s*ct\b', ' ', 'g')), pattern)
)"""
