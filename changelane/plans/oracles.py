"""DuckDB statements of what some jobs return, kept beside the jobs as .sql files.

Each file is named for what it computes and reads the tables as views named
after them (``change_log``, ``key_rules``, ...).  Tests run both sides and
compare.  The key for a file is the job it states.
"""

from __future__ import annotations

from importlib import resources

# job name -> SQL file under changelane/plans/sql
ORACLE_FILES = {
    "assign_keys": "event_keys.sql",
    "entity_key": "rule_keys.sql",
    "default_key": "default_keys.sql",
    "position_key": "position_keys.sql",
    "content_key": "content_keys.sql",
    "replay_dedup": "first_copy_per_position.sql",
    "compacted_latest": "last_event_per_key.sql",
    "filter_captured_tables": "captured_or_nameless.sql",
    "filter_tables_by_pattern": "pattern_listed_or_nameless.sql",
    "changes_after_mark": "after_start_mark.sql",
    "parse_envelope": "envelope_fields.sql",
    "message_trace": "trace_per_event.sql",
    "anomaly_report": "flagged_events.sql",
    "hot_keys_top": "top_keys.sql",
    "replay_report": "repeated_positions.sql",
    "schema_drift": "image_members.sql",
    "per_key_order_audit": "order_inversions_per_key.sql",
    "parent_moves": "child_parent_moves.sql",
    "landed_log_collector": "collected_landed_log.sql",
    "late_arrivals": "landed_behind_greater_positions.sql",
    "archive_by_table_date": "rows_per_table_day.sql",
    "exactly_once_sink": "event_keys.sql",
    "collector_fan_out": "event_keys.sql",
    "best_effort_sink": "keyed_payloads.sql",
    "stream_replay_dedup": "first_copy_per_position.sql",
    "stream_anomaly_tap": "flagged_events.sql",
    "stream_key_counts": "events_per_key.sql",
    "stream_trace_totals": "payload_totals_per_table.sql",
    "stream_capture_lag": "lag_per_table_hour.sql",
    "payload_fingerprint": "payload_fingerprints.sql",
    "order_change_counts": "changes_per_order.sql",
    "message_trace_totals": "payload_totals_per_table.sql",
    "table_op_mix": "events_per_table_op.sql",
    "anomaly_counts": "daily_anomalies.sql",
    "key_kind_summary": "keys_per_table_and_kind.sql",
}


def _read(name: str) -> str:
    return (resources.files("changelane.plans") / "sql" / name).read_text()


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL; ``{keyed_events}`` expands to the shared keyed-events statement."""
    keyed = _read("keyed_events.sql").rstrip().rstrip(";")
    return {job: _read(f).replace("{keyed_events}", keyed) for job, f in ORACLE_FILES.items()}
