"""Small synthetic test datasets covering the edge cases that the table schemas allow.

Values are sampled from short lists, so ties, duplicates and boundary values are common. Keys are
skewed: one member id, one caller and one request each account for a third of their table. Files,
request bodies and numbers are deliberately malformed.
"""

import csv
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ratemill.schemas import RAW_HEADER
from tests.helpers import HEADER, DEFAULT_FEATURES, SMALL_MODEL_JSON, at, csv_record

TEXTS = [None, "", " ", "a, b", 'say "hi"', "two\nlines", "cr\r\nlf", "back\\", "#x"]
TEXTS += ["\xa0é😀", "\uffff"]
RATES = [
    None,
    *map(Decimal, ["0", "0.114", "7.5", "11.123456789", "12.5", "17", "24.25", "31"]),
]
VALUES = {
    "term": [None, "", "\t", "\u2003", " 36 months", "0 months", ".5", "120 months"]
    + ["36 months", "60 months"] * 6,
    "annual_inc": [
        None,
        "0",
        "-0.001",
        "-1",
        "NaN",
        "52,000",
        "7.5e4",
        " 48000 ",
        "9400000",
    ]
    + ["24000", "24001", "24002.5", "65000", "300000"] * 2,
    "loan_amnt": [None, "", "n/a", "١٢", "1e4", "-500", "5000."]
    + ["9000", "17600", "112500"] * 3,
    "sub_grade": [
        None,
        "",
        "A",
        "b2",
        "C10",
        "E٣",
        "G3",
        "A1",
        "B3",
        "C4",
        "D2",
        "E5",
        "F2",
    ],
    "home_ownership": [None, "", "rent", "OWN ", "MORTGAGE", "RENT", "OWN"],
    "purpose": [
        None,
        " ",
        "debt",
        "debt_consolidation",
        "credit_card",
        "car",
        "home",
        "moving",
    ],
    "int_rate": RATES,
}
OTHER_VALUES = {
    "grade": [None, "", "A", "B", "all"],
    "addr_state": [None, "NY", "ny", "CA", "CA"],
    "zip_code": [None, "", "100xx", "100xx", "941xx", "606xx"],
    "issue_d": [
        None,
        "mar-2021",
        " Mar-2021",
        "Mar-1899",
        "Mar-2021\n",
        "Feb-2019",
        "Dec-2019",
    ]
    + ["Jan-2020", "Feb-2020", "Dec-2020", "Jan-2021", "Feb-2021", "Jun-2023"],
    "loan_status": [
        None,
        "Current",
        "Charged Off",
        "charged off",
        "Fully Paid",
        "Fully Paid",
    ],
    "earliest_cr_line": [None, "", "Jan-2001"],
    "installment": ["1", "12"],
    "revol_bal": ["23", "3"],
    "emp_title": TEXTS,
    "loan_desc": TEXTS,
    "settlement_term": [None, None, "12"],
}
TABLES = (
    "loan_1",
    "loan_2",
    "loan_csv_records",
    "loan_changes",
    "rate_requests",
    "booked_rates",
)


def write_edge_case_data(output_dir, sample_dir):
    rng = random.Random(11)
    loans = _with_duplicates(rng, [_random_loan(rng) for _ in range(420)])
    tables = (
        loans[:280],
        loans[280:],
        _random_records(rng),
        _random_changes(rng),
        _random_requests(rng),
        _random_bookings(rng),
    )
    models = pq.read_table(f"{sample_dir}/rate_models.parquet").to_pylist()
    for name, model_json in (
        ("small", json.dumps(SMALL_MODEL_JSON)),
        ("truncated", '{"trees": ['),
    ):
        models.append(
            {"model_name": name, "model_json": model_json, "serving_from": at(3600)}
        )
    for model in models:
        if model["model_name"] in ("live", "previous"):
            model["serving_from"] = at(120)
    return _write(output_dir, sample_dir, dict(zip(TABLES, tables), rate_models=models))


def write_empty_data(output_dir, sample_dir):
    models = pq.read_table(f"{sample_dir}/rate_models.parquet").to_pylist()
    return _write(
        output_dir, sample_dir, dict.fromkeys(TABLES, ()) | {"rate_models": models}
    )


def _write(output_dir, sample_dir, tables):
    for name, rows in tables.items():
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_values(rng, choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_member_id(rng):
    return rng.choice(
        ["hot", rng.choice(["", "HOT", "007", "😀"]), f"m{rng.randrange(150)}"]
    )


def _random_loan(rng):
    member_id = rng.choice(
        [None, *[_random_member_id(rng)] * 6, *[f"m{rng.randrange(400)}"] * 3]
    )
    url = (
        None if member_id == "hot" else rng.choice([None, "", f"u{rng.randrange(60)}"])
    )
    return _random_values(rng, VALUES | OTHER_VALUES) | {
        "member_id": member_id,
        "url": url,
    }


def _random_changes(rng):
    states = [_random_values(rng, VALUES) for _ in range(2)] + [dict.fromkeys(VALUES)]
    rows = []
    for change_id in rng.sample(range(1000), 400):
        is_deleted = rng.random() < 0.25
        day = rng.choice([-2, 0, 0, 1, 4, 6, 8])
        second = rng.randrange(-2, 14) * 150
        change = {
            "change_id": change_id,
            "member_id": _random_member_id(rng),
            "is_deleted": is_deleted,
            "changed_at": at(86400 * day + second),
            "logged_at": at(rng.randrange(10**6)),
        }
        rows.append(
            change
            | ({} if is_deleted else rng.choice([*states, _random_values(rng, VALUES)]))
        )
    return _with_duplicates(rng, rows)


def _random_body(rng):
    feature_choices = {
        "term": [36, 60, 5, 0, None],
        "cc_rating": [100, 220, 510, 615, 800, None],
        "debt_inc_ratio": [0.18, 0.13, 18, None],
        "home_own": [0, 0, 1],
    }
    body = json.dumps(DEFAULT_FEATURES | _random_values(rng, feature_choices))
    edge_cases = [
        None,
        "",
        "{}",
        body[:-9],
        f"[{body}]",
        body.replace('"', "'"),
        body.upper(),
        f"{body}x",
    ]
    edge_cases += [
        body.replace("17600", '"1"'),
        f'{{"term": "x", {body[1:]}',
        f" {body}\n",
    ]
    return rng.choice([body, body, body, rng.choice(edge_cases)])


def _random_requests(rng):
    bodies = [_random_body(rng) for _ in range(2)]
    rows = []
    for request_id in rng.sample(range(500), 500):
        offset_seconds = rng.choice([30 * rng.randrange(120), 900 * rng.randrange(150)])
        offset_seconds += rng.choice([0, 0, 0, 1e-6])
        rows.append(
            {
                "request_id": request_id,
                "caller_id": rng.choice([1, 1, None, 2, 3, rng.randrange(20)]),
                "body": rng.choice([*bodies, _random_body(rng), _random_body(rng)]),
                "received_at": at(offset_seconds),
                "logged_at": at(
                    offset_seconds + rng.choice([0, 600, 601, 20_000, 300_000, 10**7])
                ),
            }
        )
    rows.append(rows[0] | {"request_id": 500, "body": json.dumps(DEFAULT_FEATURES)})
    return _with_duplicates(rng, rows)


def _random_bookings(rng):
    rows = [
        {
            "booking_id": booking_id,
            "request_id": rng.choice([500, 500, None, *rng.sample(range(550), 3)]),
            "int_rate": rng.choice(RATES),
            "booked_at": at(
                900 * rng.randrange(150) + rng.choice([0, 86400, 168 * 3600])
            ),
            "logged_at": at(rng.randrange(-1000, 500_000)),
        }
        for booking_id in range(400)
    ]
    return _with_duplicates(rng, rows)


def _random_records(rng):
    def make_record(**overrides):
        text_choices = {
            "id": [None, " ", *map(str, range(25))],
            "emp_title": TEXTS,
            "loan_desc": TEXTS,
        }
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        return csv_record(
            quoting, **_random_values(rng, VALUES | text_choices) | overrides
        )

    def make_records(count=8):
        return [make_record() for _ in range(count)]

    renamed_header = [
        '" ID "',
        "",
        '"a,""b"""',
        "term",
        "funded_amnt",
        "İ",
        *RAW_HEADER[6:],
    ]
    files = {
        "source_1/a/loans.csv": [
            HEADER,
            *make_records(60),
            "",
            make_record(int_rate=" 1e1\t"),
        ],
        "source_1/a b/c+d %41 [1]*.csv": ["", HEADER, *make_records()],
        "source_1/_hidden/.é:x.csv": [HEADER, *make_records()],
        "source_1/ragged.csv": [
            HEADER,
            *make_records(),
            "7,,900",
            f"{make_record()},x",
            " ",
            "# done",
            '""',
        ],
        "source_1/bad_rate.csv": [
            HEADER,
            *make_records(),
            make_record(int_rate="11.4%"),
        ],
        "source_2/narrow.csv": [",".join(RAW_HEADER[:137]), *make_records(2)],
        "source_2/wide.csv": [
            f"{HEADER},branch",
            *[f"{text},1" for text in make_records(2)],
        ],
        "source_2/renamed.csv": [",".join(renamed_header), *make_records()],
        "source_2/header_again.csv": [HEADER, *make_records(2), HEADER],
        "source_2/header_only.csv": [HEADER],
        "source_2/nothing.csv": ["", ""],
        "source_2/x.csv/inner.txt": [HEADER, *make_records(1)],
        "source_2/OLD.CSV": [HEADER, *make_records(1)],
        "source_2/loans.csv.bak": [HEADER, *make_records(1)],
        "source_2/_SUCCESS": [""],
        "../outside.csv": [HEADER, *make_records()],
    }
    return [
        {
            "file_path": path,
            "record_no": record_no,
            "record_text": text,
            "landed_at": landed_at,
        }
        for path, texts in files.items()
        for landed_at in [at(rng.choice([-1, 0, 0, 86400, 200_000]))]
        for record_no, text in enumerate(texts, start=1)
    ]
