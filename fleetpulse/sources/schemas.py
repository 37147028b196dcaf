"""Declared schemas of the landed telemetry tables. Tables are always read with these; no inference."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS, D, BIN = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                          T.TimestampType(), T.DoubleType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


_KEY = (("server_name", S), ("check_date", TS))

SCHEMAS: dict[str, T.StructType] = {
    "server_snapshots": _schema(
        *_KEY, ("start_time", TS), ("product_version", S), ("edition", S), ("engine_edition", L),
        ("cpu_count", L), ("scheduler_count", L), ("cpu_ticks", L), ("ms_ticks", L),
        ("total_physical_memory_kb", L), ("available_physical_memory_kb", L),
        ("is_physical_memory_low", B), ("is_virtual_memory_low", B), ("is_clustered", B),
        ("is_hadr_enabled", B), ("configured_name", S), ("host_name", S), ("host_boot_time", TS),
        ("virtual_machine_type", S)),
    "wait_samples": _schema(
        *_KEY, ("wait_type", S), ("waiting_tasks_count", L), ("wait_time_ms", L),
        ("signal_wait_time_ms", L), ("max_wait_time_ms", L), ("landed_at", TS)),
    "counter_samples": _schema(
        *_KEY, ("object_name", S), ("counter_name", S), ("instance_name", S), ("cntr_value", L),
        ("cntr_type", I), ("landed_at", TS)),
    "file_samples": _schema(
        *_KEY, ("database_id", L), ("file_id", L), ("database_name", S), ("file_logical_name", S),
        ("type", I), ("type_desc", S), ("physical_name", S), ("size", L), ("space_used", L),
        ("max_size", L), ("growth", L), ("is_percent_growth", B), ("size_on_disk_bytes", L),
        ("num_of_reads", L), ("bytes_read", L), ("io_stall_read_ms", L), ("num_of_writes", L),
        ("bytes_written", L), ("io_stall_write_ms", L), ("landed_at", TS)),
    "query_stat_samples": _schema(
        *_KEY, ("sql_handle", BIN), ("plan_handle", BIN), ("statement_start_offset", L),
        ("statement_end_offset", L), ("plan_generation_num", L), ("database_id", L), ("query_hash", BIN),
        ("creation_time", TS), ("last_execution_time", TS), ("execution_count", L),
        ("total_worker_time", L), ("total_elapsed_time", L), ("total_clr_time", L),
        ("total_logical_reads", L), ("total_logical_writes", L), ("total_physical_reads", L),
        ("batch_text", S), ("query_plan", S)),
    "cpu_ring_records": _schema(*_KEY, ("ring_buffer_type", S), ("timestamp", L), ("record", S)),
    "database_states": _schema(
        *_KEY, ("database_id", L), ("name", S), ("create_date", TS), ("state", I), ("recovery_model", I),
        ("source_database_id", L), ("compatibility_level", I), ("collation_name", S), ("owner_name", S),
        ("page_verify_option", I), ("mirroring_role", I), ("last_good_check_date", TS),
        ("is_in_standby", B), ("is_read_only", B), ("is_auto_close_on", B), ("is_auto_shrink_on", B),
        ("is_auto_create_stats_on", B), ("is_auto_update_stats_on", B),
        ("is_auto_update_stats_async_on", B), ("is_date_correlation_on", B), ("is_encrypted", B),
        ("is_trustworthy_on", B), ("is_read_committed_snapshot_on", B), ("is_parameterization_forced", B),
        ("snapshot_isolation_state", I), ("target_recovery_time_in_seconds", I), ("delayed_durability", I),
        ("is_cdc_enabled", B), ("is_change_tracking_on", B), ("is_query_store_on", B)),
    "backup_history": _schema(
        *_KEY, ("backup_set_id", L), ("database_name", S), ("type", S), ("backup_start_date", TS),
        ("backup_finish_date", TS), ("backup_size", L), ("compressed_backup_size", L), ("media_set_id", L),
        ("physical_device_name", S), ("is_copy_only", B), ("encryptor_thumbprint", BIN)),
    "trace_events": _schema(
        *_KEY, ("event_sequence", L), ("event_class", I), ("event_subclass", I), ("severity", I),
        ("error", I), ("text_data", S), ("database_name", S), ("object_name", S), ("start_time", TS),
        ("end_time", TS), ("duration", L), ("spid", I), ("nt_user_name", S), ("login_name", S),
        ("host_name", S), ("application_name", S)),
    "config_values": _schema(
        *_KEY, ("configuration_id", L), ("name", S), ("value", L), ("value_in_use", L), ("minimum", L),
        ("maximum", L)),
    "active_requests": _schema(
        *_KEY, ("session_id", I), ("request_id", I), ("status", S), ("command", S), ("database_id", L),
        ("login_name", S), ("nt_user_name", S), ("program_name", S), ("host_name", S), ("start_time", TS),
        ("last_request_start_time", TS), ("last_request_end_time", TS), ("open_transaction_count", L),
        ("percent_complete", D), ("wait_type", S), ("wait_duration_ms", L), ("blocking_session_id", I),
        ("sql_handle", BIN), ("transaction_name", S), ("transaction_type", I), ("holds_workspace_lock", B),
        ("lock_count", L), ("granted_memory_kb", L), ("grant_queue_id", I), ("grant_request_time", TS)),
    "log_segments": _schema(
        *_KEY, ("database_name", S), ("file_id", L), ("fseq_no", L), ("start_offset", L), ("file_size", L),
        ("status", I)),
}

TABLES = tuple(SCHEMAS)

# The finding row shared by every rule family.
FINDING_FIELDS = [
    ("server_name", S), ("check_date", TS), ("check_id", I), ("priority", I), ("findings_group", S),
    ("finding", S), ("database_name", S), ("subject", S), ("details", S), ("details_int", L),
]
FINDING_SCHEMA = _schema(*FINDING_FIELDS)
FINDING_COLUMNS = [name for name, _ in FINDING_FIELDS]
SUITED_FINDING_COLUMNS = FINDING_COLUMNS + ["suite"]
SUITED_FINDING_SCHEMA = _schema(*FINDING_FIELDS, ("suite", S))
