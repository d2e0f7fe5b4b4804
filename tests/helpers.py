"""Test data builders, Python reference implementations of the scoring rules, and assertions."""

import csv
import datetime
import io
import json
import math
from decimal import ROUND_HALF_UP, Decimal, localcontext
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ratemill.models.ensemble import Ensemble
from ratemill.plans.sql import load_statement
from ratemill.schemas import (
    CHANGE_SCHEMA,
    FEATURES,
    LOAN_COLUMNS,
    LOAN_SCHEMA,
    RAW_COLUMNS,
    RAW_HEADER,
)

HEADER = ",".join(RAW_HEADER)
START = datetime.datetime(2024, 3, 1, tzinfo=datetime.UTC)

DEFAULT_LOAN = {
    "member_id": "a",
    "loan_amnt": "17600",
    "term": "60 months",
    "annual_inc": "20000.0",
    "sub_grade": "F2",
    "home_ownership": "RENT",
    "purpose": "other",
    "int_rate": Decimal(25),
}
DEFAULT_FEATURES = dict.fromkeys(FEATURES, 0) | {
    "loan_amnt": 17600,
    "term": 60,
    "annual_inc": 20000.0,
    "debt_inc_ratio": 0.18,
    "cc_rating": 220,
    "home_rent": 1,
}


def make_tree(spec, nodeid=0):
    """Build a JSON tree from a leaf value or a (feature, threshold, missing branch, yes, no) tuple."""
    if not isinstance(spec, tuple):
        return {"nodeid": nodeid, "leaf": spec, "cover": nodeid + 1}
    feature, threshold, missing, yes, no = spec
    child_ids = {"yes": 2 * nodeid + 1, "no": 2 * nodeid + 2}
    children = [make_tree(no, child_ids["no"]), make_tree(yes, child_ids["yes"])]
    split = {
        "split": feature,
        "split_condition": threshold,
        "missing": child_ids[missing],
        **child_ids,
    }
    cover = sum(child["cover"] for child in children)
    return {"nodeid": nodeid, "cover": cover, "children": children, **split}


SMALL_MODEL_JSON = {
    "base_score": 0.5,
    "trees": [
        make_tree(
            (
                "cc_rating",
                510,
                "yes",
                ("cc_rating", 310, "no", 24.0, 17.5),
                ("cc_rating", 710, "yes", 11.25, 6.5),
            )
        ),
        make_tree(("term", 60, "yes", -0.25, ("home_rent", 0.5, "yes", 1.0, 1.5))),
        make_tree(
            ("debt_inc_ratio", 0.13, "no", ("purpose_car", 0.5, "yes", 0.0, -0.5), 0.75)
        ),
    ],
}
SMALL_MODEL = Ensemble.from_json(json.dumps(SMALL_MODEL_JSON))


def exact_ratio(amount, months, income):
    def divide(a, b):
        return (
            (a / b).quantize(Decimal("1e-9"), ROUND_HALF_UP)
            if a is not None and b
            else None
        )

    with localcontext(prec=80):
        ratio = divide(divide(amount, divide(months, 12)), income + Decimal("0.001"))
        return None if ratio is None else ratio.quantize(Decimal("0.01"), ROUND_HALF_UP)


def load_model_json(data_dir, name="live"):
    models = pq.read_table(f"{data_dir}/rate_models.parquet").to_pylist()
    return next(
        json.loads(row["model_json"]) for row in models if row["model_name"] == name
    )


def select_child(node, features):
    """Return the child of a JSON split node that the given features select."""
    value = features[node["split"]]
    if value is None or math.isnan(value):
        branch = "missing"
    else:
        branch = (
            "yes" if np.float32(value) < np.float32(node["split_condition"]) else "no"
        )
    return next(child for child in node["children"] if child["nodeid"] == node[branch])


def find_leaf(node, features):
    return node if "leaf" in node else find_leaf(select_child(node, features), features)


def predict(model_json, features):
    total = np.float32(model_json["base_score"])
    for root in model_json["trees"]:
        total += np.float32(find_leaf(root, features)["leaf"])
    return float(total)


def loans_frame(spark, *overrides):
    """Build a `LOAN_SCHEMA` DataFrame with one row per mapping of overrides to the default loan."""
    rows = [dict.fromkeys(LOAN_COLUMNS) | DEFAULT_LOAN | values for values in overrides]
    return spark.createDataFrame(rows, LOAN_SCHEMA)


def changes_frame(spark, *overrides):
    """Build one change event for the default loan per mapping of overrides, with ids from 0."""
    defaults = DEFAULT_LOAN | {
        "is_deleted": False,
        "changed_at": START,
        "logged_at": START,
    }
    rows = [
        defaults | {"change_id": change_id} | values
        for change_id, values in enumerate(overrides)
    ]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def csv_record(quoting=csv.QUOTE_MINIMAL, **overrides):
    """Build a raw 145-field CSV record from the default loan and the given overrides."""
    fields = {"id": "1"} | DEFAULT_LOAN | overrides
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        fields.get(name) for name in RAW_COLUMNS
    )
    return buffer.getvalue().removesuffix("\r\n")


def write_files(folder, files):
    """Write each list of records to its relative path, and return `folder` as a string."""
    for name, records in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{record}\n" for record in records).encode())
    return str(folder)


def make_data_folder(data_dir, folder, **replaced):
    """Symlink the datasets in `data_dir` into `folder`, replacing some with the given Arrow tables."""
    folder.mkdir(exist_ok=True)
    for file in Path(data_dir).glob("*.parquet"):
        if file.stem in replaced:
            pq.write_table(replaced[file.stem], folder / file.name)
        else:
            (folder / file.name).symlink_to(file)
    return str(folder)


def at(seconds):
    return START + datetime.timedelta(seconds=seconds)


def run_reference_sql(name, data_dir, select="*"):
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    return run_duckdb(f"SELECT {select} FROM ({load_statement(name)})", data_dir)


def run_duckdb(sql, data_dir):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def to_dicts(rows):
    """Convert a DataFrame or Arrow table to a list of dictionaries."""
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def to_sorted_tuples(rows):
    """Convert a DataFrame, Arrow table or list of rows to tuples in a deterministic order."""

    def sort_key(row):
        keys = [
            (
                isinstance(value, float),
                repr(round(value, 5) if isinstance(value, float) else value),
            )
            for value in row
        ]
        return sorted(keys, key=lambda key: key[0])

    def to_utc(value):
        return (
            value.astimezone(datetime.UTC)
            if isinstance(value, datetime.datetime)
            else value
        )

    row_values = (
        rows if isinstance(rows, list) else [row.values() for row in to_dicts(rows)]
    )
    return sorted((tuple(map(to_utc, row)) for row in row_values), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"
