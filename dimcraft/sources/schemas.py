"""Declared schemas of the change logs and side tables.

Reading with a declared schema (instead of inferring it) fixes column types
for every run and fails fast when a landed file drifts.
"""

from pyspark.sql import types as T

EMPLOYEE_EVENTS = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("salary", T.LongType()),
    T.StructField("_de_source_operation", T.StringType()),
    T.StructField("_de_source_datetime", T.TimestampType()),
    T.StructField("_de_ingested_datetime", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("_de_batch_id", T.LongType()),
])

EMPLOYEE_EVENTS_SPARSE = T.StructType([f for f in EMPLOYEE_EVENTS.fields if f.name != "_de_batch_id"])

POSITION_EVENTS = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("position_id", T.LongType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("fte", T.DoubleType()),
    T.StructField("_de_source_operation", T.StringType()),
    T.StructField("_de_source_datetime", T.TimestampType()),
    T.StructField("_de_ingested_datetime", T.TimestampType()),
])

RAW_PAYLOADS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("source_team", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ENVELOPE_CONFIGS = T.StructType([
    T.StructField("source_team", T.StringType()),
    T.StructField("envelope_version", T.StringType()),
    T.StructField("payload_path", T.StringType()),
    T.StructField("dynamic_parent", T.StringType()),
    T.StructField("reserved_keys", T.ArrayType(T.StringType())),
    T.StructField("key_field", T.StringType()),
    T.StructField("op_field", T.StringType()),
    T.StructField("ts_field", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])

REFERENCE_CODES = T.StructType([
    T.StructField("code_type", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()),
])

SOURCE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("salary", T.LongType()),
    T.StructField("status", T.StringType()),
])

PAYROLL_FACTS = T.StructType([
    T.StructField("payroll_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("payroll_ts", T.TimestampType()),
    T.StructField("pay_run", T.StringType()),
    T.StructField("gross_cents", T.LongType()),
    T.StructField("currency", T.StringType()),
])

BATCH_MANIFESTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("declared_salary_total", T.LongType()),
    T.StructField("declared_employees", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
])

BATCH_CHECKSUMS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_checksum", T.LongType()),
])

QUERY_HISTORY = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query_tag", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("elapsed_ms", T.LongType()),
    T.StructField("bytes_scanned", T.LongType()),
    T.StructField("credits_used", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

PERSON_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

DECLARED = {
    "employee_events": EMPLOYEE_EVENTS,
    "employee_events_sparse": EMPLOYEE_EVENTS_SPARSE,
    "position_events": POSITION_EVENTS,
    "raw_payloads": RAW_PAYLOADS,
    "envelope_configs": ENVELOPE_CONFIGS,
    "reference_codes": REFERENCE_CODES,
    "source_snapshots": SOURCE_SNAPSHOTS,
    "payroll_facts": PAYROLL_FACTS,
    "batch_manifests": BATCH_MANIFESTS,
    "batch_checksums": BATCH_CHECKSUMS,
    "query_history": QUERY_HISTORY,
    "person_records": PERSON_RECORDS,
}
