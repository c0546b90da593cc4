"""Small synthetic test tables with far more dirty data than real inputs.

The logs end in the first days of 2021, so their history spans ISO week 53 of 2020. Low user and
offer cardinality produces frequent duplicate keys.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tests.support import event, make_landing_lines, load, payment

USERS = [1, 1, 1, 2, 3, -4, 5_000_000_000, None]
OFFERS = [
    "point",
    "point",
    "Point",
    "point ",
    "",
    'a, "b"',
    "it's",
    "back\\slash",
    "乗🎁",
    None,
]
POSITIONS = [0, 0, 1, 2, -1, None]
TOTALS = ["10.00", "10.00", "5.50", "0.00", "-0.50", "9999999999999999.99", None]
BAD_DATES = [
    None,
    "",
    "2020-11-31",
    "2020-12-1",
    " 2020-12-01",
    "2020-12-01T00:00",
    "0000-01-01",
]

FIRST_DAY = date(2020, 11, 1)
DAYS = 67


def generate_edge_case_tables(seed=7):
    """Generate edge-case rows for every input table."""
    draw = random.Random(seed)
    daily_user_events = [event(f"2020-12-{day}", 8, "point") for day in range(20, 30)]
    # The second date does not exist in Java's legacy hybrid Julian-Gregorian calendar.
    outlier_payments = [
        payment("2020-12-20", 6, "unshown", None),
        payment("1582-10-10", 1, "point", 1),
    ]
    return {
        "prints": [_random_event(draw) for _ in range(900)]
        + [event("2020-01-07", 1, "point")]
        + daily_user_events,
        "taps": [_random_event(draw, days_ahead=20) for _ in range(500)]
        + daily_user_events[::2],
        "pays": [_random_payment(draw) for _ in range(500)] + outlier_payments,
        "print_loads": _random_load_rows(draw, _random_text_event),
        "tap_loads": _random_load_rows(draw, _random_text_event),
        "pay_loads": _random_load_rows(draw, _random_payment)
        + load("stray", "2020-11-25", outlier_payments),
        "landing_lines": _random_landing_lines(draw),
    }


def _random_day(draw, days_ahead=0, around=None):
    if draw.random() < 0.08:
        return draw.choice(BAD_DATES)
    if around:
        return str(around - timedelta(draw.choice([0, 0, 1, 2, 9, -1])))
    return str(FIRST_DAY + timedelta(draw.randrange(DAYS + days_ahead)))


def _random_event(draw, days_ahead=0, around=None):
    day, event_data, user_id = event(
        _random_day(draw, days_ahead, around),
        *map(draw.choice, (USERS, OFFERS, POSITIONS)),
    )
    return day, None if draw.random() < 0.04 else event_data, user_id


def _random_payment(draw, around=None):
    return payment(
        _random_day(draw, 20, around), *map(draw.choice, (USERS, OFFERS, TOTALS))
    )


def _random_text_event(draw, around):
    day, event_data, user_id = _random_event(draw, around=around)
    if event_data is None:
        return day, None, user_id
    payload_variants = [
        *[event_data] * 6,
        {"seen": True, "badge": None, **event_data, "tags": ["a", 1.5]},
        {**event_data, "came_from": {"value_prop": "inner"}},
        {"came_from": {"value_prop": "inner"}},
        repr(event_data)[:-4],
        "dict(position=1)",
    ]
    return day, draw.choice(payload_variants), user_id


def _random_load_rows(draw, make_row):
    rows = []
    for offset in range(0, 35, 2):
        day = FIRST_DAY + timedelta(offset)
        file_rows = [make_row(draw, around=day) for _ in range(25)]
        load_timestamp = datetime.combine(day, datetime.min.time())
        for _ in range(draw.choice([1, 2, 3])):
            load_timestamp += timedelta(hours=draw.choice([12, 24, 36, 84, 240]))
            rows += load(f"file-{day}", str(load_timestamp), file_rows)
            file_rows = draw.sample(file_rows, 18) + [
                make_row(draw, around=day) for _ in range(5)
            ]
    return rows


def _random_landing_lines(draw):
    lines = []
    headers = [
        ["pay_date", "total", "user_id", "value_prop"],
        ["value_prop", "user_id", "pay_date"],
    ]
    for delivery, header in zip(["week 1", "week+2%"], headers):
        lines += make_landing_lines(
            delivery, "prints.json", [_random_json_line(draw) for _ in range(300)]
        )
        lines += make_landing_lines(
            delivery, "taps.json", [_random_json_line(draw) for _ in range(100)]
        )
        records = [_random_csv_line(draw, header) for _ in range(100)]
        lines += make_landing_lines(delivery, "pays.csv", [",".join(header), *records])
    other_files = {
        "offers.csv": ["name,cap", '"a, b",1', "c,2.5", "too,many,cells"],
        "offers.json": [
            '{"name": "d", "rule": {"age": {"over": {"years": 17}}, "tags": []}}'
        ],
        "refunds.csv": ["refund_date,total"],
        "prints.csv": ["day,user_id", "2020-12-01,1"],
        "TAPS.JSON": ['{"day": "2020-12-01"}'],
        "old/prints.json": ['{"day": "2021-06-01"}'],
        "notes.txt": ["Nothing to load."],
    }
    for file_name, file_lines in other_files.items():
        lines += make_landing_lines("extras", file_name, file_lines)
    return lines


def _random_json_line(draw):
    day, event_data, user_id = _random_event(draw)
    record = {"user_id": user_id, "event_data": event_data, "day": day}
    text = json.dumps(record, ensure_ascii=draw.random() < 0.5)
    overrides = [
        {"user_id": "guest"},
        {"user_id": 1.5},
        {"user_id": ""},
        {"event_data": "plain"},
        {"event_data": {"position": "top"}},
        {"app": {"version": 7.5}},
    ]
    malformed_lines = ["", "  ", text[:-3], text + text, f"[{text}]", "plain text"]
    return draw.choice(
        [text] * 24
        + malformed_lines
        + [json.dumps(record | override) for override in overrides]
    )


def _random_csv_line(draw, header):
    fields = dict(
        zip(["pay_date", "total", "user_id", "value_prop"], _random_payment(draw))
    )
    fields |= draw.choice(
        [{}] * 8 + [{"total": "1.005"}, {"total": "due"}, {"user_id": "1.0"}]
    )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields[name] for name in header)
    text = buffer.getvalue()
    return draw.choice([text] * 16 + ["", text + ",extra", ",".join(header), text[:5]])
