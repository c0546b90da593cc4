"""Names and declared schemas of the input tables."""

PRINTS = "prints"
TAPS = "taps"
PAYS = "pays"
LOGS = (PRINTS, TAPS, PAYS)

LANDING_LINES = "landing_lines"

# Maps each log to the table that archives all of its bronze loads.
LOAD_TABLES = {PRINTS: "print_loads", TAPS: "tap_loads", PAYS: "pay_loads"}

EVENT_DATA_TYPE = "struct<position: bigint, value_prop: string>"
SCREEN_EVENT_SCHEMA = f"day string, event_data {EVENT_DATA_TYPE}, user_id bigint"
SCREEN_EVENT_TEXT_SCHEMA = "day string, event_data string, user_id bigint"
PAYMENT_SCHEMA = (
    "pay_date string, total decimal(18,2), user_id bigint, value_prop string"
)
_LINEAGE_SCHEMA = "source_file string, load_timestamp timestamp_ntz"

ERASURE_AUDIT_SCHEMA = f"log_name string, {_LINEAGE_SCHEMA}, erased_rows bigint, erased_users bigint, kept_rows bigint"

SCHEMAS = {
    PRINTS: SCREEN_EVENT_SCHEMA,
    TAPS: SCREEN_EVENT_SCHEMA,
    PAYS: PAYMENT_SCHEMA,
    LOAD_TABLES[PRINTS]: f"{SCREEN_EVENT_TEXT_SCHEMA}, {_LINEAGE_SCHEMA}",
    LOAD_TABLES[TAPS]: f"{SCREEN_EVENT_TEXT_SCHEMA}, {_LINEAGE_SCHEMA}",
    LOAD_TABLES[PAYS]: f"{PAYMENT_SCHEMA}, {_LINEAGE_SCHEMA}",
    LANDING_LINES: "delivery string, file_name string, line_no bigint, line_text string",
}
