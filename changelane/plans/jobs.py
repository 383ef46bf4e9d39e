"""Jobs over a folder of tables, one function per report or pipeline.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that write (sinks,
collectors) do their writing under a fresh folder of the cluster's
checkpoint directory and return what a reader sees afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.functions.normalize import BUSINESS, normalize, to_json_text
from changelane.operators import envelopes as EN
from changelane.operators.arrivals import late_arrivals
from changelane.operators import history as H
from changelane.operators import inspect as I
from changelane.operators import keys as K
from changelane.operators import monitor as M
from changelane.operators import ordering as O
from changelane.operators import sales
from changelane.operators import state as S
from changelane.operators.erasure import forget_deleted
from changelane.operators.upgrade import upgrade_envelopes
from changelane.functions import events as E
from changelane.plans.collectors import TYPED_COLUMNS, collect_landed, write_ordered
from changelane.session import apply_defaults, new_work_dir
from changelane.sinks.archive import archive
from changelane.sinks.kafka import kafka_records
from changelane.sinks.replica import merge_batch, read_replica
from changelane.sinks.tables import append_with_retry, read_committed, write_batch
from changelane.streaming import collector as SC
from changelane.streaming import reports as SR
from changelane.streaming.replays import recent_replay_batches
from changelane.streaming.totals import order_total_batches, read_totals
from changelane.sources import filters as FL
from changelane.sources.config import KeyRule, load_capture_list, load_column_scales, load_key_rules
from changelane.sources.tables import (
    read_change_log,
    read_change_log_stream,
    read_data_table,
    read_table,
    read_typed_changes_stream,
    stream_path,
    table_path,
)

# Settings of the scheduled reports.
TOPIC = "crm_changes"
TOPIC_PARTITIONS = 12
START_MARK = (21, 0, 0)  # file number, pos, row
PATTERN_DATABASE = "crm"
TABLE_PATTERNS = ("crm.crm_qw_.*", "crm.(crm_student|crm_follow)")


def change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_defaults(spark)
    return read_change_log(spark, table_path(base_dir, "change_log"))


def rules(spark: SparkSession, base_dir: str):
    return load_key_rules(read_table(spark, base_dir, "key_rules"))


def capture_entries(spark: SparkSession, base_dir: str):
    return load_capture_list(read_table(spark, base_dir, "capture_list"))


# --- reading, filtering, parsing -------------------------------------------

def read_change_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed change log exactly as stored (declared schema, malformed rows kept)."""
    apply_defaults(spark)
    return read_change_log(spark, table_path(base_dir, "change_log"), min_partitions=1)


def changes_after_mark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skip history: events positioned after the configured start mark, plus unpositioned events."""
    return FL.changes_after_mark(change_log(spark, base_dir), FL.position_mark(*START_MARK))


def filter_captured_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of allow-listed db.table entries; events without a table name pass."""
    return FL.filter_captured_tables(change_log(spark, base_dir), capture_entries(spark, base_dir))


def filter_tables_by_pattern_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose db.table fully matches an allow-list pattern in the configured database."""
    return FL.filter_tables_by_pattern(change_log(spark, base_dir), PATTERN_DATABASE, TABLE_PATTERNS)


def parse_envelope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope fields of every event (op, ts_ms, source position, which images exist)."""
    return I.parse_envelope(change_log(spark, base_dir))


def row_image_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chosen row image of every event (after, else before) as a text map."""
    return I.row_image(change_log(spark, base_dir))


def payload_fingerprint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16-hex-digit SHA-256 fingerprint of every payload, used by fallback keys."""
    return I.payload_fingerprints(change_log(spark, base_dir))


def opaque_passthrough_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value forwarded as text ('null' for SQL NULL), flagged when it is a change envelope."""
    return I.opaque_passthrough(change_log(spark, base_dir))


# --- business keys -----------------------------------------------------------

def assign_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with its business key and key kind, value unchanged."""
    out = K.assign_keys(change_log(spark, base_dir), rules(spark, base_dir))
    return out.select("seq", "key", "key_kind", "value")


def _keys_of_kind(spark: SparkSession, base_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    keyed = K.with_keys(change_log(spark, base_dir), rules(spark, base_dir))
    return keyed.where(F.col("key_kind").isin(list(kinds)))


def entity_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events keyed by their table's rule (children take the parent's key)."""
    k = _keys_of_kind(spark, base_dir, ("rule",))
    return k.select("seq", E.source_table().alias("table_name"), "key")


def default_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with a row image but no rule for their table, keyed <table>_<id>."""
    k = _keys_of_kind(spark, base_dir, ("default",))
    return k.select("seq", E.source_table().alias("table_name"), "key")


def position_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image-less events keyed by their log position."""
    return _keys_of_kind(spark, base_dir, ("position",)).select("seq", "key")


def content_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image-less events without any position, keyed by payload fingerprint."""
    return _keys_of_kind(spark, base_dir, ("content",)).select("seq", "key")


def error_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable events, keyed by payload fingerprint so they are still delivered."""
    return _keys_of_kind(spark, base_dir, ("error",)).select("seq", "key")


def key_kind_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct keys per source table and key kind: how much of the log falls back."""
    return M.key_kind_summary(change_log(spark, base_dir), rules(spark, base_dir))


def parent_moves_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child-row updates that move the row to another parent key."""
    return S.parent_moves(change_log(spark, base_dir), rules(spark, base_dir))


# --- monitoring ----------------------------------------------------------------

def debug_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debug records {key, value} of every event."""
    return M.debug_json(change_log(spark, base_dir), rules(spark, base_dir))


def message_trace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, source table and UTF-8 payload size of every event."""
    return M.message_trace(change_log(spark, base_dir), rules(spark, base_dir))


def message_trace_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source table: events, payload bytes and the largest payload."""
    return M.message_trace_totals(change_log(spark, base_dir))


def anomaly_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that are unreadable, lack a source or lack a row image (still delivered)."""
    return M.anomaly_report(change_log(spark, base_dir), rules(spark, base_dir))


def anomaly_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of landed events and of each anomaly kind, for alerting."""
    return M.anomaly_counts(change_log(spark, base_dir))


def hot_keys_top_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty busiest business keys and their share of the log (ordered-delivery skew)."""
    stored = read_change_log(spark, table_path(base_dir, "change_log"), min_partitions=1)
    return M.hot_keys_top(change_log(spark, base_dir), rules(spark, base_dir), 20, count_from=stored)


def table_op_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable events by source database, table and operation."""
    return M.table_op_mix(change_log(spark, base_dir))


def capture_lag_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 and exact min/max capture lag per source table."""
    return M.capture_lag_quantiles(change_log(spark, base_dir))


def approx_distinct_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct keys per source table and landing day (HLL sketches)."""
    return M.approx_distinct_keys(change_log(spark, base_dir), rules(spark, base_dir))


def late_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that landed after a greater position of their database, and how far behind."""
    return late_arrivals(change_log(spark, base_dir))


def replay_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full positions delivered more than once, with how their copies differ."""
    return O.replay_report(change_log(spark, base_dir))


def schema_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-image members seen per table, with first and last binlog time."""
    return M.schema_drift(change_log(spark, base_dir))


def per_key_order_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose events landed out of log order, with inversion counts."""
    return O.per_key_order_audit(change_log(spark, base_dir), rules(spark, base_dir))


def partition_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, keys, bytes and hot-key share per topic partition under the default partitioner."""
    return O.partition_balance(change_log(spark, base_dir), rules(spark, base_dir), TOPIC_PARTITIONS)


# --- ordering, dedup, state -----------------------------------------------------

def key_ordered_partitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event laid out by topic partition with dense offsets, each key whole and in log order."""
    return O.key_ordered_partitions(change_log(spark, base_dir), rules(spark, base_dir), TOPIC_PARTITIONS)


def replay_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log without replays: first copy per full position and op; unpositioned events all kept."""
    keyed = K.with_keys(change_log(spark, base_dir), rules(spark, base_dir))
    return O.drop_replays(keyed, ("seq", "key", "value"))


def compacted_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last event of every key in log order, with the key's event count (a compacted topic)."""
    return S.compacted_latest(change_log(spark, base_dir), rules(spark, base_dir))


def entity_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's change history as ordered rows (key, ordinal, events, seq, table_name, op, file, pos, row)."""
    return S.entity_history(change_log(spark, base_dir), rules(spark, base_dir))


def replica_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the log into a stored replica and return its rows."""
    replica = f"{new_work_dir(spark, 'replica_upsert')}/replica"
    merge_batch(S.replica_changes(change_log(spark, base_dir), rules(spark, base_dir)), replica, 0)
    return S.replica_view(read_replica(spark, replica))


def stream_replica_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep a stored replica up to date from the streamed log, batch by batch; return its rows."""
    apply_defaults(spark)
    work = new_work_dir(spark, "stream_replica_upsert")
    SC.run_stream(spark, stream_path(base_dir, "change_log"), f"{work}/checkpoint", SC.replica_batches(rules(spark, base_dir), f"{work}/replica"))
    return S.replica_view(read_replica(spark, f"{work}/replica"))


def entity_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business entity's main row as it stands, and how many child rows each table holds for it."""
    r = rules(spark, base_dir)
    return S.entity_profile(S.merge_replica(None, S.replica_changes(change_log(spark, base_dir), r)), r)


def row_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of each captured row, with the time from which and until which it held."""
    return H.row_versions(change_log(spark, base_dir), rules(spark, base_dir))


def lost_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places where a row's next change does not start from the state that its last one left."""
    return H.lost_changes(change_log(spark, base_dir), rules(spark, base_dir))


def net_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One change per captured row and day, from its state before to its state after."""
    return H.net_changes(change_log(spark, base_dir), rules(spark, base_dir))


def student_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The students' current rows as a typed table that lists values which did not fit."""
    return sales.student_table(change_log(spark, base_dir), rules(spark, base_dir))


def channel_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students, follow-ups, buyers, orders and payments per acquisition channel."""
    return sales.channel_funnel(change_log(spark, base_dir), rules(spark, base_dir))


def order_status_flow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders went from one status to another, and the median time that took."""
    return sales.order_status_flow(change_log(spark, base_dir), rules(spark, base_dir))


def orders_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order change with the student as they stood at that moment."""
    return sales.orders_as_of(change_log(spark, base_dir), rules(spark, base_dir))


def forget_students_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the log without deleted students; return each event's fate, and its value where it stays."""
    work = new_work_dir(spark, "forget_students")
    written = forget_deleted(change_log(spark, base_dir), rules(spark, base_dir), f"{work}/log")
    return written.select("seq", "fate", F.when(F.col("fate") == "keep", F.col("value")).alias("value"))


def stream_order_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid totals per day and payment channel, kept up to date from the streamed log."""
    apply_defaults(spark)
    work = new_work_dir(spark, "stream_order_totals")
    SC.run_stream(spark, stream_path(base_dir, "change_log"), f"{work}/checkpoint", order_total_batches(rules(spark, base_dir), work))
    return read_totals(spark, work)


def raw_log_upgrade_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The connector-format log as keyed business envelopes, so that consumers read one format."""
    apply_defaults(spark)
    raw = read_change_log(spark, table_path(base_dir, "raw_change_log"))
    return upgrade_envelopes(raw, rules(spark, base_dir), load_column_scales(read_table(spark, base_dir, "column_scales")))


# --- typed change records and envelopes ------------------------------------

TYPED_TABLES = ("student_changes", "clue_extend_changes", "order_changes")


def typed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_data_table(spark, base_dir, name)


def _union_typed(spark: SparkSession, base_dir: str, build, names=TYPED_TABLES) -> DataFrame:
    out = None
    for name in names:
        part = build(typed(spark, base_dir, name), name)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def op_code_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operation code of every typed change record ('unknown' when missing)."""
    return _union_typed(
        spark, base_dir,
        lambda df, n: df.select(F.lit(n).alias("input"), *EN.position_columns(), EN.op_code(df).alias("op")),
    )


def promote_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source database and table of every typed change record as top-level columns."""
    def build(df, n):
        db, table = EN.promoted_source(df)
        return df.select(F.lit(n).alias("input"), *EN.position_columns(), db.alias("database"), table.alias("table_name"))

    return _union_typed(spark, base_dir, build)


def business_envelope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-envelope JSON of every typed change record."""
    return _union_typed(spark, base_dir, EN.business_envelope)


def raw_envelope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connector-format JSON of every typed change record."""
    return _union_typed(spark, base_dir, EN.raw_envelope)


def decimal_plain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student decimals rendered as plain text with their declared scale."""
    df = typed(spark, base_dir, "student_changes")
    cols = {"deposit": "deposit", "commission_rate": "commission_rate", "lifetime_value": "lifetime_value"}
    return EN.after_image_columns(df, cols)


def binary_base64_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student binary columns rendered as base64 without line breaks."""
    df = typed(spark, base_dir, "student_changes")
    return EN.after_image_columns(df, {"avatar_md5": "avatar_md5", "id_card_scan": "id_card_scan"})


def struct_normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student address structs rendered as JSON with nested decimals as text."""
    df = typed(spark, base_dir, "student_changes")
    return EN.after_image_columns(df, {"address": "address"}, as_json=True)


def map_normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student map columns rendered as JSON objects with string keys."""
    df = typed(spark, base_dir, "student_changes")
    return EN.after_image_columns(df, {"coupon_balance": "coupon_balance", "ext": "ext"}, as_json=True)


def array_normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student score/tag arrays and order line arrays rendered as JSON arrays."""
    students = EN.after_image_columns(
        typed(spark, base_dir, "student_changes"), {"scores": "exam_scores", "tags": "tags"}, as_json=True
    ).select(F.lit("student_changes").alias("input"), "file", "pos", "scores", "tags")
    orders = EN.after_image_columns(
        typed(spark, base_dir, "order_changes"), {"scores": "sku_lines"}, as_json=True
    ).select(F.lit("order_changes").alias("input"), "file", "pos", "scores", F.lit(None).cast("string").alias("tags"))
    return students.unionByName(orders)


def json_encode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole clue row images rendered as business JSON."""
    return EN.image_json(typed(spark, base_dir, "clue_extend_changes"), "after")


def decimal_decode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode connector-format decimals of the raw log using the configured scales."""
    apply_defaults(spark)
    raw = read_change_log(spark, table_path(base_dir, "raw_change_log"))
    return EN.decode_decimal_members(raw, load_column_scales(read_table(spark, base_dir, "column_scales")))


def raw_business_key_agreement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business and connector envelopes of the same typed change keyed alike, row by row."""
    r = rules(spark, base_dir)

    def build(df, n):
        return df.select(
            F.lit(n).alias("input"), *EN.position_columns(),
            EN.business_envelope_text(df).alias("bvalue"), EN.raw_envelope_text(df).alias("rvalue"),
        )

    both = _union_typed(spark, base_dir, build, ("student_changes", "clue_extend_changes"))
    kb = K.with_keys(both, r, "bvalue").withColumnRenamed("key", "business_key").drop("key_kind", E.EVENT)
    kr = K.with_keys(kb, r, "rvalue").withColumnRenamed("key", "raw_key").drop("key_kind", E.EVENT)
    return kr.select(
        "input", "file", "pos", "business_key", "raw_key", (F.col("business_key") == F.col("raw_key")).alias("agree")
    )


# Keying of the order slice: each order and line item keys to its order.
ORDER_RULES = (KeyRule("orders", "order_", "o_orderkey"), KeyRule("lineitem", "order_", "l_orderkey"))


def insert_events(df: DataFrame, table: str) -> DataFrame:
    """Wrap every row of a table as an insert event (business envelope text)."""
    after = F.struct(*[F.col(c) for c in df.columns])
    after_t = df.select(after.alias("a")).schema["a"].dataType
    ev = F.struct(
        F.lit("c").alias("op"),
        F.struct(F.lit(table).alias("table")).alias("source"),
        normalize(after, after_t, BUSINESS).alias("after"),
    )
    return df.select(to_json_text(ev, BUSINESS).alias("value"))


def order_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per order key straight from the typed tables, without building events.

    Every row would be an insert whose after image is the row itself, so its key is
    the rule applied to the typed row; counts combine map-side.
    """
    apply_defaults(spark)
    keys = None
    for rule in ORDER_RULES:
        t = read_data_table(spark, base_dir, rule.table)
        part = t.select(K.typed_rule_key(F.struct(F.col(rule.column)), rule).alias("key"))
        keys = part if keys is None else keys.unionByName(part)
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("events"))


def order_change_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes per order key: every order and line item becomes an insert event, which is then keyed."""
    apply_defaults(spark)
    events = insert_events(read_data_table(spark, base_dir, "orders"), "orders").unionByName(
        insert_events(read_data_table(spark, base_dir, "lineitem"), "lineitem")
    )
    keyed = K.with_keys(events, ORDER_RULES)
    return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("events"))


# --- sinks, collectors and streams ------------------------------------------

# Schemas of partitioned outputs, for reading back batches that may be empty.
ORDERED_SCHEMA = "partition int, seq bigint, key string, key_kind string, value string"
ORDERED_TYPED_SCHEMA = "partition int, input string, file string, pos bigint, key string, key_kind string, value string"
ARCHIVE_SCHEMA = "seq bigint, key string, key_kind string, value string, table_part string, date_part string"

def _work(spark: SparkSession, job: str) -> str:
    return new_work_dir(spark, job)


def _stream_change_log(base_dir: str) -> str:
    """What to stream for the change-log table of ``base_dir``."""
    return stream_path(base_dir, "change_log")


def kafka_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed events as Kafka records for the change topic (UTF-8 key and value)."""
    return kafka_records(K.assign_keys(change_log(spark, base_dir), rules(spark, base_dir)), TOPIC)


def exactly_once_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the log into a committed-batch table; return what a reader sees."""
    apply_defaults(spark)
    work = _work(spark, "exactly_once_sink")
    r = rules(spark, base_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(K.assign_keys(df, r).select("seq", "key", "key_kind", "value"), f"{work}/table", batch_id)

    path = _stream_change_log(base_dir)
    SC.run_stream(spark, path, f"{work}/checkpoint", batch)
    return read_committed(spark, f"{work}/table").select("seq", "key", "key_kind", "value")


def best_effort_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append keyed events with retries (at least once); return the table as read back."""
    work = _work(spark, "best_effort_sink")
    keyed = K.assign_keys(change_log(spark, base_dir), rules(spark, base_dir)).select("seq", "key", "value")
    append_with_retry(keyed, f"{work}/table")
    return spark.read.parquet(f"{work}/table")


def landed_log_collector_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow-list, keys, replay removal, then a key-ordered exactly-once table write."""
    work = _work(spark, "landed_log_collector")
    out = collect_landed(change_log(spark, base_dir), rules(spark, base_dir), capture_entries(spark, base_dir))
    write_ordered(out, f"{work}/table", 0, TOPIC_PARTITIONS)
    return read_committed(spark, f"{work}/table", ORDERED_SCHEMA).select("seq", "key", "key_kind", "value")


def business_collector_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed changes of captured tables as keyed business envelopes, streamed exactly once.

    The typed tables are read as streams; each micro-batch is written in key
    order to a committed-batch table, with a raw tap of the envelopes and a
    keyed debug view.  A restart on the same checkpoint resumes after the
    last committed batch.
    """
    apply_defaults(spark)
    work = _work(spark, "business_collector")
    sources = [(n, read_typed_changes_stream(spark, base_dir, n)) for n in TYPED_TABLES]
    SC.run_typed_collector(spark, sources, rules(spark, base_dir), capture_entries(spark, base_dir),
                           work, f"{work}/checkpoint", TOPIC_PARTITIONS)
    return read_committed(spark, f"{work}/table", ORDERED_TYPED_SCHEMA).select(*TYPED_COLUMNS)


RAW_CAPTURE = ("crm.crm_student", "crm.crm_clue_extend")


def raw_collector_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two typed tables as keyed connector-format envelopes, streamed and appended without transactions."""
    apply_defaults(spark)
    work = _work(spark, "raw_collector")
    names = ("student_changes", "clue_extend_changes")
    sources = [(n, read_typed_changes_stream(spark, base_dir, n)) for n in names]
    SC.run_typed_collector(spark, sources, rules(spark, base_dir), RAW_CAPTURE, work, f"{work}/checkpoint",
                           TOPIC_PARTITIONS, raw=True)
    return spark.read.parquet(f"{work}/table").select(*TYPED_COLUMNS)


def archive_by_table_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the keyed log into table/date folders; return row counts per folder as written."""
    work = _work(spark, "archive_by_table_date")
    archive(K.with_keys(change_log(spark, base_dir), rules(spark, base_dir)), f"{work}/archive")
    written = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{work}/archive")
    return written.groupBy("table_part", "date_part").agg(F.count(F.lit(1)).alias("rows"))


def collector_fan_out_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One streamed read feeds a raw tap, the keyed sink and a debug view."""
    work = _work(spark, "collector_fan_out")
    path = _stream_change_log(base_dir)
    SC.run_stream(spark, path, f"{work}/checkpoint", SC.fan_out_batch(rules(spark, base_dir), work))
    return read_committed(spark, f"{work}/keyed").select("seq", "key", "key_kind", "value")


def stream_replay_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming replay removal with a 24-hour horizon on landing time."""
    work = _work(spark, "stream_replay_dedup")
    path = _stream_change_log(base_dir)
    SC.run_stream(spark, path, f"{work}/checkpoint", recent_replay_batches(rules(spark, base_dir), work))
    return read_committed(spark, f"{work}/sink").select("seq", "key", "value")


def stream_ordered_batches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every micro-batch laid out by topic partition with offsets, keys whole and in order."""
    work = _work(spark, "stream_ordered_batches")
    path = _stream_change_log(base_dir)
    SC.run_stream(spark, path, f"{work}/checkpoint",
                  SC.ordered_batches(rules(spark, base_dir), f"{work}/table", TOPIC_PARTITIONS))
    out = read_committed(spark, f"{work}/table")
    return out.select("batch_id", F.col("partition").cast("int"), "offset", "key", "seq", "value")


def stream_anomaly_tap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side table of anomalous events written next to the streaming keyed sink."""
    work = _work(spark, "stream_anomaly_tap")
    path = _stream_change_log(base_dir)
    SC.run_stream(spark, path, f"{work}/checkpoint", SC.anomaly_tap_batch(rules(spark, base_dir), work))
    return read_committed(spark, f"{work}/anomalies").select("seq", "key", "unreadable", "no_source", "no_image")


def _running(spark: SparkSession, base_dir: str, job: str, build, group: list[str]) -> DataFrame:
    apply_defaults(spark)
    work = _work(spark, job)
    path = _stream_change_log(base_dir)
    stream = read_change_log_stream(spark, path)
    SR.run_update_stream(spark, build(stream), f"{work}/table", f"{work}/checkpoint")
    return SR.read_latest(spark, f"{work}/table", group)


def stream_key_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running event count per business key over the streamed log."""
    r = rules(spark, base_dir)
    return _running(spark, base_dir, "stream_key_counts", lambda s: SR.key_counts(s, r), ["key"])


def stream_trace_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-table events and payload bytes over the streamed log."""
    return _running(spark, base_dir, "stream_trace_totals", SR.trace_totals, ["table_name"])


def stream_capture_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running capture lag per source table and landing hour over the streamed log."""
    return _running(spark, base_dir, "stream_capture_lag", SR.capture_lag, ["table_name", "hour"])
