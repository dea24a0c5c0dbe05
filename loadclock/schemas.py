"""Declared schemas of the input tables and of the turnaround fact.

Every source is read with these types rather than inferred ones, so a change
in a producer's file layout fails at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, L, B, T, D = StringType(), IntegerType(), LongType(), BooleanType(), TimestampNTZType(), DateType()

TENANTS = _schema(("tenant", S), ("server_name", S), ("database_name", S), ("active", B))
OLA = _schema(("frequency", S), ("days", I))
ROUTINES = _schema(("tenant", S), ("routine_name", S), ("routine_type", S))
DATASETS = _schema(("tenant", S), ("dataset_id", I), ("schedule", S), ("dataset_name", S))
DATASET_DETAILS = _schema(
    ("tenant", S), ("detail_id", I), ("dataset_id", I), ("detail_name", S),
    ("file_pattern", S), ("file_ext", S),
)
MAPS = _schema(
    ("tenant", S), ("map_id", I), ("detail_id", I), ("map_name", S), ("map_folder", S),
    ("server_name", S), ("database_name", S), ("table_name", S), ("adv_tracking", B),
    ("active", B),
)
INVENTORY = _schema(
    ("auto_id", L), ("tenant", S), ("stage", S), ("path", S), ("folder", S),
    ("file_name", S), ("file_ext", S), ("created_at", T), ("modified_at", T),
    ("file_size", L), ("file_master_id", L), ("recorded_at", T),
)
STEP_LOG = _schema(
    ("tenant", S), ("dataset_id", I), ("function_name", S), ("in_folder", S),
    ("in_file_name", S), ("out_folder", S), ("out_file_name", S), ("in_created_at", T),
    ("in_file_size", L), ("started_at", T),
)
JOB_LOG = _schema(
    ("tenant", S), ("dataset_id", I), ("function_name", S), ("folder", S),
    ("file_name", S), ("started_at", T),
)
LOAD_LOG = _schema(
    ("load_id", L), ("tenant", S), ("file_name", S), ("source_name", S), ("file_size", L),
    ("map_name", S), ("records_written", L), ("load_start", T), ("load_end", T),
)
RELAY_LOG = STEP_LOG
LATE_LOADS = StructType([*LOAD_LOG.fields, StructField("delivered_at", T)])
LOAD_EXTRACTS = _schema(
    ("extract_id", L), ("tenant", S), ("file_name", S), ("encoding", S), ("content", BinaryType()), ("delivered_at", T),
)
EXPORT_FILES = _schema(("export_id", L), ("folder", S), ("file_name", S), ("body", S))

SOURCES: dict[str, StructType] = {
    "tenants": TENANTS,
    "ola": OLA,
    "routines": ROUTINES,
    "datasets": DATASETS,
    "dataset_details": DATASET_DETAILS,
    "maps": MAPS,
    "inventory": INVENTORY,
    "step_log": STEP_LOG,
    "job_log": JOB_LOG,
    "load_log": LOAD_LOG,
    "relay_log": RELAY_LOG,
    "late_loads": LATE_LOADS,
    "load_extracts": LOAD_EXTRACTS,
    "export_files": EXPORT_FILES,
}

# The four per-tenant logs, which grow with the data.
LOG_TABLES = ("inventory", "step_log", "job_log", "load_log")

# One row per collapsed load, multiplied by any join fan-out.
FACT = _schema(
    ("tenant", S), ("tat_hours", L), ("frequency", S), ("file_path", S), ("map_name", S),
    ("in_path", S), ("origin_created_at", T), ("raw_created_at", T),
    ("split_created_at", T), ("ftp_landed_at", T), ("load_end", T),
)
FACT_COLUMNS = [f.name for f in FACT.fields]

LINEAGE_EDGE_COLUMNS = [
    "tenant", "dataset_id", "function_name", "in_file_name", "in_path", "out_path",
    "in_created_at", "in_file_size",
]
LINEAGE_COLUMNS = LINEAGE_EDGE_COLUMNS + ["level", "root_name", "root_path"]
