"""Edge-case and boundary-value test data. All rows, including the malformed text, are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    make_arrow_table,
    at,
    make_message,
    make_review,
    make_transaction,
    sample_dir,
)
from tillwatch.schemas import TRANSACTION_COLUMNS
from tillwatch.sources.tables import TABLE_SCHEMAS

HEADER = ",".join(TRANSACTION_COLUMNS)
EDGE_CASE_TEXTS = [
    *["", " ", ' a, "b" ', '"', '""', "\\", '\\"', "null", "#x"],
    *["a\nb", "a\r\nb", "a\rb", "Cafe\N{COMBINING ACUTE ACCENT}", "\N{GRINNING FACE}"],
]

_FEED_DAY = 185
_HIGH_VALUE_RETURN = {"transaction_amount": 9000.0, "return_reason": "Empty Box"}

TRANSACTIONS = [
    dict.fromkeys(TRANSACTION_COLUMNS),
    dict.fromkeys(TRANSACTION_COLUMNS),
    *[
        make_transaction(
            **{"transaction_id": f"no {column}", **_HIGH_VALUE_RETURN, column: None}
        )
        for column in TRANSACTION_COLUMNS
    ],
    *[make_transaction(transaction_id="copied", **_HIGH_VALUE_RETURN)] * 3,
    *[
        make_transaction(transaction_id="shared", transaction_amount=amount)
        for amount in (0.0, -5.5, 8000.0)
    ],
    *[
        make_transaction(
            transaction_id=f"flag {flag}", fraud_flag=flag, **_HIGH_VALUE_RETURN
        )
        for flag in (2, -1)
    ],
    *[
        make_transaction(
            transaction_id=text,
            product_name=text,
            store_location=text,
            **_HIGH_VALUE_RETURN,
        )
        for text in EDGE_CASE_TEXTS
    ],
    *[
        make_transaction(transaction_id=f"as {text}", product_category=text)
        for text in ("toys", "a.b", "`", "x=y", "")
    ],
    *[
        make_transaction(
            transaction_id=f"edge {s}", product_id=2, timestamp=at(days=30, seconds=s)
        )
        for s in (-0.1, 0, 0.9, 1)
    ],
    make_transaction(
        transaction_id="edge start",
        product_id=2,
        timestamp=at(seconds=0.5),
        return_reason="Damaged",
    ),
    *[
        make_transaction(
            transaction_id=f"epoch {s}",
            product_id=-3,
            timestamp=at(days=-19723, seconds=s),
        )
        for s in (-0.5, 0.5)
    ],
    # Daily counts of 0, 1 and 2 damaged returns give this product a threshold of exactly 4.
    make_transaction(transaction_id="limit", product_id=4),
    *[
        make_transaction(product_id=4, timestamp=at(days=day), return_reason="Damaged")
        for day in (1, 2, 2)
    ],
]


def _make_message(
    number: int, received_hours: float, event_hours: float | None = 0, **overrides
) -> dict:
    timestamp = None if event_hours is None else at(days=_FEED_DAY, hours=event_hours)
    return make_message(
        -number,
        at(days=_FEED_DAY, hours=received_hours),
        **{"timestamp": timestamp, **overrides},
    )


MESSAGES = [
    _make_message(1, 0, transaction_id=None, **_HIGH_VALUE_RETURN),
    _make_message(2, 0, None, product_id=None, store_location=None),
    _make_message(3, 1, None, transaction_id="no product_name"),
    _make_message(4, 1, transaction_id="no timestamp"),
    _make_message(5, 2, transaction_id="copied", product_id=2, timestamp=at(days=-1)),
    _make_message(6, 2, transaction_id="epoch -0.5"),
    _make_message(7, 3, transaction_id="tie", transaction_amount=1.0),
    _make_message(8, 3, transaction_id="tie", **_HIGH_VALUE_RETURN),
    _make_message(9, 4, transaction_id="withdrawn", **_HIGH_VALUE_RETURN),
    _make_message(10, 240, transaction_id="withdrawn"),
    _make_message(13, -500_000, transaction_id="received before 1970"),
    _make_message(11, 72, product_id=5),
    _make_message(12, 71.999, product_id=5),
    *[
        _make_message(20 + i, 40 * i, product_id=4, return_reason="Damaged")
        for i in range(6)
    ],
    # The last message merges two short sessions of returns spaced exactly a day apart; one return just exceeds the gap.
    *[
        _make_message(
            30 + i,
            40 * i,
            hours,
            product_id=6,
            return_reason="Wrong Size",
            transaction_amount=None,
        )
        for i, hours in enumerate([0, 24, 72, 96, 120.001, 48])
    ],
    *[
        _make_message(40 + i, 10, transaction_id=f"deadline {i}", **_HIGH_VALUE_RETURN)
        for i in range(4)
    ],
]

REVIEWS = [
    *[make_review(-1, "copied", at(days=1), "fraud", note="twice")] * 2,
    make_review(-2, "shared", at(days=2), "fraud"),
    make_review(-3, "shared", at(days=2), "not_fraud"),
    make_review(-4, "flag 2", at(days=-1), "fraud"),
    make_review(-5, "flag 2", at(days=3), None),
    make_review(-6, "no timestamp", at(days=3), "Fraud"),
    make_review(-7, "unknown", at(days=3), "fraud"),
    *[
        make_review(-10 - i, text, at(days=4), "not_fraud", note=text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[
        make_review(-40 - i, f"deadline {i}", at(days=_FEED_DAY, hours=h))
        for i, h in enumerate([9.999, 10, 82, 82.001])
    ],
]

AUDITS = [
    *[
        make_transaction(transaction_id="shared", anomaly_type=label)
        for label in (None, None, None, "b", "B")
    ],
    *[
        make_transaction(transaction_id="copied", anomaly_type=label)
        for label in ("z", "z", "a")
    ],
    make_transaction(
        transaction_id=None,
        product_id=None,
        store_location=None,
        anomaly_type="Return goFraud",
    ),
    make_transaction(transaction_id="unknown", anomaly_type="Return goFraud "),
]

_SHARED_SETTING_FIELDS = {
    "store_location": "North",
    "valid_from": at(days=30),
    "anomaly_score_limit": 9,
}
SETTINGS = [
    {"setting_id": -i, "fraud_prob_limit": limit, **_SHARED_SETTING_FIELDS}
    for i, limit in enumerate([0.0, 0.9], 1)
]

VALID_LINES = [
    "T1,1,Kettle,Home,North,10.50,No Return,2024-02-29 23:59:59.123456,0",
    "T1,1,Kettle,Home,North,10.50,No Return,2024-02-29 23:59:59.123456,0",
    '"T2","-007","a, ""b"""," Home ","","-3","""","2024-01-01 00:00:00.5","1"',
    ",,,,,,,,",
    "T3,9223372036854775807,\\,\t, ,0,null,1969-12-31 23:59:59,-2147483648",
]
MALFORMED_LINES = [
    " ",
    "T1,1",
    ",,,,,,,,,",
    'T"1,,,,,,,,',
    '"T1,,,,,,,,',
    '"T1"x,,,,,,,,',
    ' "T1",,,,,,,,',
    '""",,,,,,,,',
]
INVALID_VALUE_LINES = [
    HEADER,
    *[
        f",{product},,,,,,,"
        for product in ("+1", " 1", "1.0", "\N{ARABIC-INDIC DIGIT ONE}", 2**63)
    ],
    *[f",,,,,{amount},,," for amount in ("n/a", "1e3", "NaN", ".5", "5.", "1d")],
    *[
        f",,,,,,,2024-{time},"
        for time in ("02-30 00:00:00", "01-01", "01-01T00:00:00", "01-01 24:00:00")
    ],
    *[
        f",,,,,,,2024-01-01 {time},"
        for time in ("00:00:60", "00:00:00.", "00:00:00.1234567", "00:00:00Z")
    ],
    ",,,,,,,,2147483648",
]
CSV_FILES = {
    "header only.csv": [HEADER],
    "a+b%20 ü.csv": [HEADER, *VALID_LINES],
    "faults.csv": [HEADER, VALID_LINES[0], "", *MALFORMED_LINES, *INVALID_VALUE_LINES],
}


def build_tables() -> dict[str, pa.Table]:
    """Return the tables of the smallest sample dataset with the edge-case rows appended."""
    edge_case_rows = {
        "retail_transactions": TRANSACTIONS,
        "transaction_feed": MESSAGES,
        "alert_reviews": REVIEWS,
        "labeled_transactions": AUDITS,
        "alert_thresholds": SETTINGS,
        "return_profiles": [{}, {}],
        "transaction_csv_lines": [
            {"file_name": name, "line_no": line_no, "line": line}
            for name, lines in CSV_FILES.items()
            for line_no, line in enumerate(lines, 1)
        ],
    }
    combined = {}
    for table, schema in TABLE_SCHEMAS.items():
        edge_cases = make_arrow_table(edge_case_rows.get(table, []), schema)
        sample = pq.read_table(f"{sample_dir('sf0.001')}/{table}.parquet")
        combined[table] = pa.concat_tables([sample.cast(edge_cases.schema), edge_cases])
    return combined
