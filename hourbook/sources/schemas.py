"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
HOURS = DecimalType(12, 2)
TOTAL_HOURS = DecimalType(28, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base_schema: StructType, **columns: DataType) -> StructType:
    """Return the base schema with the given columns appended."""
    return StructType([*base_schema.fields, *schema(**columns).fields])


TIME_ENTRIES = schema(
    entry_id=LONG,
    staff_id=LONG,
    project_id=LONG,
    date_key=INT,
    hours=HOURS,
    scenario=TEXT,
    recorded_at=TimestampNTZType(),
)
PROJECTS = schema(
    project_id=LONG,
    client=TEXT,
    project_name=TEXT,
    status=TEXT,
    contract_hours=HOURS,
    kind=TEXT,
    modality=TEXT,
)
STAFF = schema(staff_id=LONG, staff_code=TEXT)
TEAM_CODES = schema(doc_id=LONG, staff_code=TEXT)
ANALYST_MAP = schema(staff_code=TEXT, analyst_id=TEXT)
CLIENT_RULES = schema(client=TEXT, name_contains=TEXT, required_status=TEXT)
CLIENT_REGISTRY = schema(
    pos=LONG,
    client_id=TEXT,
    name=TEXT,
    client_type=TEXT,
    avg_hours=DOUBLE,
    monthly_hours=DOUBLE,
    contract_hours=DOUBLE,
    auto_added=BooleanType(),
    added_date=DATE,
    extra=TEXT,
)
MONTH_SNAPSHOTS = schema(month_key=TEXT, snapshot_date=DATE)
STORED_PROGRESS = schema(month_key=TEXT, client_id=TEXT, analyst_id=TEXT, hours=DOUBLE)
STATE_DOCUMENTS = schema(doc_id=LONG, doc_version=LONG, body=TEXT)
JOB_RUNS = schema(run_id=LONG, job=TEXT, started_by=TEXT, started_at=TimestampNTZType())

INPUTS = {
    "time_entries": TIME_ENTRIES,
    "projects": PROJECTS,
    "staff": STAFF,
    "team_codes": TEAM_CODES,
    "analyst_map": ANALYST_MAP,
    "client_rules": CLIENT_RULES,
    "client_registry": CLIENT_REGISTRY,
    "month_snapshots": MONTH_SNAPSHOTS,
    "stored_progress": STORED_PROGRESS,
    "state_documents": STATE_DOCUMENTS,
    "job_runs": JOB_RUNS,
}
