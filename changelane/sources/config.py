"""Configuration tables: keying rules, the capture allow-list and decimal scales.

These tables are small by nature (one row per captured table or decimal
column).  They are read into plain Python values so that the per-event logic
becomes literal column expressions inside one narrow projection, with no join.
Each loader enforces a size bound so that an oversized table fails loudly
instead of flooding the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

MAX_CONFIG_ROWS = 10_000


@dataclass(frozen=True)
class KeyRule:
    """Key events of ``table`` as ``prefix`` + the row image's ``column``."""

    table: str
    prefix: str
    column: str
    role: str = "root"


# The twelve keying rules of the education CRM: table, key prefix, key column
# and role.  Child tables take their parent entity's key.
CRM_KEY_RULES = (
    KeyRule("crm_student", "student_", "id", "root"),
    KeyRule("crm_clue_extend", "student_", "clue_id", "child"),
    KeyRule("crm_follow", "student_", "student_id", "child"),
    KeyRule("crm_qw_retailcode_user", "qw_user_", "id", "root"),
    KeyRule("crm_qw_friend_info", "qw_friend_info_", "id", "root"),
    KeyRule("crm_qw_friend_mobiles", "qw_friend_info_", "qw_friend_info_id", "child"),
    KeyRule("crm_order", "order_", "trade_no", "root"),
    KeyRule("crm_service_details", "serve_record_", "serve_record_id", "child"),
    KeyRule("serve_record", "serve_record_", "id", "root"),
    KeyRule("crm_qw_groupchat", "groupchat_", "id", "root"),
    KeyRule("crm_qw_groupchat_tag", "groupchat_", "groupchat_id", "child"),
    KeyRule("crm_admin", "admin_", "id", "root"),
)


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a configuration table")
    return rows


def load_key_rules(df: DataFrame) -> tuple[KeyRule, ...]:
    """Rules from a table with columns table_name, prefix, key_column, role."""
    rows = _bounded_rows(df.select("table_name", "prefix", "key_column", "role"), "key_rules")
    return tuple(KeyRule(r.table_name, r.prefix, r.key_column, r.role) for r in rows)


def load_capture_list(df: DataFrame) -> tuple[str, ...]:
    """Allow-list entries ``db.table`` from a table with an ``entry`` column."""
    return tuple(r.entry for r in _bounded_rows(df.select("entry"), "capture_list"))


@dataclass(frozen=True)
class ColumnScale:
    db: str
    table: str
    column: str
    precision: int
    scale: int


def load_column_scales(df: DataFrame) -> tuple[ColumnScale, ...]:
    rows = _bounded_rows(df.select("db", "table_name", "column_name", "precision", "scale"), "column_scales")
    return tuple(ColumnScale(r.db, r.table_name, r.column_name, r.precision, r.scale) for r in rows)
