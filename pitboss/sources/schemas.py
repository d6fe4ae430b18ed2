"""Table schema definitions and validation."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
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
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

FEED_TABLES = {"slot": "slot_actions", "live": "live_bets"}
EVALUATION_LOG = ("rule_ticks", "rule_samples")

# Label columns that identify a series within an alert rule.
LABELS = (
    "game_id",
    "game_name",
    "game_type",
    "window_label",
    "threshold_pct",
    "lifecycle",
    "feed_type",
    "field",
)


class SchemaError(ValueError):
    """Raised when a table or rule result is missing a column or has a column of the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


FEED = _build_schema(
    mongo_id=STRING,
    created_at=TIMESTAMP,
    game_id=STRING,
    wl_id=STRING,
    wl_user_id=STRING,
    country=STRING,
    currency=STRING,
    bet_size=AMOUNT,
    converted_bet=AMOUNT,
    converted_win=AMOUNT,
    status=STRING,
    free_spins=STRING,
    row_version=LONG,
    synced_at=TIMESTAMP,
)

# Schemas of the stored tables that the rules read.
LANDED_FEED = _build_schema(
    feed=STRING,
    event_day=DateType(),
    **{column.name: column.dataType for column in FEED},
)
ROLLUP_CELLS = _build_schema(
    minute_start=TIMESTAMP,
    feed=STRING,
    game_id=STRING,
    wl_id=STRING,
    arrived_by=TIMESTAMP,
    bet_sketch=BinaryType(),
    bets=LONG,
    merged_rows=LONG,
    generation=LONG,
    rollup_day=DateType(),
)
ROLLUP_SUMMARIES = _build_schema(
    quarters=INT,
    first_quarter=LONG,
    feed=STRING,
    game_id=STRING,
    bets=LONG,
    bet_sketch=BinaryType(),
    left_out=LONG,
    rollup_day=DateType(),
)
SLOT_TOTALS = _build_schema(
    bucket_start=TIMESTAMP,
    game_id=STRING,
    wl_id=STRING,
    wl_user_id=STRING,
    bet_eur=TOTAL,
    win_eur=TOTAL,
    actions=LONG,
    bet_hour=LONG,
)
DAILY_COUNTS = _build_schema(
    bet_day=DateType(), game_id=STRING, is_test=BOOLEAN, bets=LONG
)

SCHEMAS = {
    "slot_actions": FEED,
    "live_bets": FEED,
    "slot_ggr": _build_schema(
        bucket_start=TIMESTAMP,
        game_id=STRING,
        wl_id=STRING,
        wl_user_id=STRING,
        bet_eur=AMOUNT,
        win_eur=AMOUNT,
        actions=LONG,
    ),
    "daily_bets": _build_schema(
        settle_day=DateType(),
        game_id=STRING,
        feed=STRING,
        is_test=BOOLEAN,
        is_promo=BOOLEAN,
        bet_count=LONG,
        bet_eur=AMOUNT,
        win_eur=AMOUNT,
    ),
    "casinos": _build_schema(
        wl_id=STRING, is_test=BOOLEAN, is_deleted=BOOLEAN, row_version=LONG
    ),
    "currencies": _build_schema(
        symbol=STRING, is_fun=BOOLEAN, is_deleted=BOOLEAN, row_version=LONG
    ),
    "games": _build_schema(
        game_id=STRING,
        added_at=TIMESTAMP,
        target_rtp_pct=DOUBLE,
        is_deleted=BOOLEAN,
        row_version=LONG,
    ),
    "game_modes": _build_schema(
        mode_id=LONG,
        game_id=STRING,
        game_mode=STRING,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        is_deleted=BOOLEAN,
        row_version=LONG,
    ),
    "game_names": _build_schema(game_id=STRING, game_name=STRING),
    "alert_rules": _build_schema(
        rule_id=LONG,
        title=STRING,
        interval_s=INT,
        pending_s=INT,
        threshold=DOUBLE,
        receiver=STRING,
        team=STRING,
        severity=STRING,
        summary_template=STRING,
        description_template=STRING,
        rule_url=STRING,
        silence_url=STRING,
        dashboard_url=STRING,
    ),
    "rule_ticks": _build_schema(rule_id=LONG, eval_ts=TIMESTAMP, failed=BOOLEAN),
    "rule_samples": _build_schema(
        rule_id=LONG,
        eval_ts=TIMESTAMP,
        sample_no=INT,
        **dict.fromkeys(LABELS, STRING),
        sample_value=DOUBLE,
    ),
    "known_incidents": _build_schema(
        incident_id=LONG,
        kind=STRING,
        game_id=STRING,
        wl_id=STRING,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        is_deleted=BOOLEAN,
        row_version=LONG,
    ),
}


def merge_schemas(*tables: str) -> StructType:
    """Return a schema with the union of the given tables' columns."""
    return _build_schema(
        **{
            column.name: column.dataType
            for table in tables
            for column in SCHEMAS[table]
        }
    )


def check_columns(
    name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` unless ``actual_schema`` has every expected column with the expected type.

    Extra columns are allowed. Timestamps stored without a time zone are read as UTC.
    """
    actual_types = {
        field.name: field.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
