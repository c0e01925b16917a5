"""Build a synthetic warehouse with skewed keys, infinities, nulls and edge-case strings."""

import gzip
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayscore.layout import FEATURE_COLUMNS
from stayscore.runtime.frames import create_local_dataframe
from stayscore.sources.tables import SCHEMAS

UPLOADED_AT = datetime(2025, 7, 30)

_EDGE_CASE_STRINGS = [
    "it's",
    "back\\slash",
    "${env:HOME}",
    "\U0001f600",
    "\uff5e",
    "\N{EM SPACE}x\x85",
    "`",
]
_EDGE_CASE_CHARGES = [
    "inf",
    "-Infinity",
    "1e999",
    "-0.0",
    ".5",
    "5.",
    "+1E2",
    "NaN",
    "1f",
    "\u0663",
    "7\n",
]

RAW_FILES = {
    "data/raw/odd/empty.csv": b"",
    "data/raw/odd/header.csv": b"OnlyHere,Churn\r\n",
    "data/raw/odd/mark.csv": "\ufeffChurn,Town,Tenure,a.b\nYes,Zo\xeb,x,1\n\nNo,,y, 2 \n".encode(),
    "data/raw/odd/latin.csv.gz": gzip.compress(
        "Town,Churn\ncaf\xe9,no\r\n".encode("latin-1")
    ),
    "data/raw/odd/upper.CSV.GZ": gzip.compress(b"Town,Churn\nA,No\n"),
    "data/raw/odd/quotes.csv": (
        b'CustomerID,"PlanName",Churn,Big,Flag\n1,"x ""y"", z",Yes,9223372036854775808,TRUE\n'
        b'2,"two\r\n\r\nlines","No",1,false\n3,"NA"\n4,a,No,1,true,extra\n""\n \n5,"",,,'
    ),
    "data/raw/odd/long.csv": b"tenure,Churn\n" + b"3,Yes\n4,No\n5,No\n" * 400,
}


def _build_encoded_files() -> dict[str, bytes]:
    feature_names = [f"f{n}" for n in range(24)]
    header = ",".join([*feature_names, "label"])
    zeros = ",0" * 23
    f0_values = [
        "1e-3",
        ".5",
        "+2.",
        '"3"',
        "1e999",
        "1d",
        "0x1p3",
        "1.2.3",
        "-",
        "",
        "inf",
    ]
    lines = [f"{value}{zeros},1" for value in f0_values]
    lines += [
        f"1{zeros},{label}" for label in ["0.0", "1e0", "-0", "0.5", "", "1,1", "yes"]
    ]
    return {
        "data/processed/train/odd.csv": "\n".join([header, *lines]).encode(),
        "data/processed/val/empty.csv": b"",
        "data/processed/val/lacking.csv": b"f3,f1,other,label\n1,2,x,0\n1,x,x,0\n",
        "data/processed/test/reversed.csv": f"label,{','.join(feature_names[::-1])}\n1,7{zeros}".encode(),
        "artifacts/batch/a.out": b' Proba,PRED\t\r\n\r\n1e-1,1\n"0.5,1\n0.5,1 \n1.,0\n-0,0\n2,1',
        "artifacts/batch/b.out": b"\n\r\n",
    }


def create_file_table(spark, bodies: dict[str, bytes]):
    """Create a DataFrame with the raw_files schema from a mapping of object key to file body."""
    rows = [(key, UPLOADED_AT, body) for key, body in bodies.items()]
    return create_local_dataframe(spark, rows, SCHEMAS["raw_files"])


def write_edge_case_warehouse(source: str, target: Path) -> str:
    """Copy a warehouse, injecting edge cases that still satisfy each table's data contract."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        _TABLE_MUTATORS.get(name, lambda *_: None)(rows, rng)
        rng.shuffle(rows)
        write_parts(
            target / f"{name}.parquet",
            [rows[0::3], rows[1::3], rows[2::3]],
            table.schema,
        )
    return str(target)


def write_parts(table_dir: Path, parts: list[list[dict]], schema: pa.Schema) -> None:
    """Append one Parquet part file per list of rows to a table directory."""
    table_dir.mkdir(exist_ok=True)
    for part_index, rows in enumerate(parts, len(list(table_dir.iterdir()))):
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"part{part_index}.parquet"
        )


def _inject_feature_edge_cases(rows, rng) -> None:
    for row in rng.sample(rows, len(rows) // 8):
        row[rng.choice(["town", "plan_name", "contract"])] = rng.choice(
            _EDGE_CASE_STRINGS
        )
        row["total_charges"] = rng.choice(_EDGE_CASE_CHARGES)
        row["monthly_charges"] = rng.choice(
            [math.inf, -math.inf, math.nan, -0.0, 0.0, 900.0]
        )
        row[rng.choice(FEATURE_COLUMNS)] = None


def _mutate_subscribers(rows, rng) -> None:
    _inject_feature_edge_cases(rows, rng)
    for row in rows:
        row.update(
            household=None, paperless="Yes", senior_citizen=rng.choice([1, None])
        )


def _mutate_requests(rows, rng) -> None:
    rows[:] = {row["request_id"]: row for row in rows}.values()
    _inject_feature_edge_cases(rows, rng)
    for row in rng.sample(rows, len(rows) // 3):
        row["customer_id"] = "BUSY"
        row["requested_at"] = rng.choice(
            [row["requested_at"], datetime(2025, 4, 23, 22, 50, 28)]
        )
    rows += [rows[5]] * (len(rows) // 2) + rng.sample(rows, 50)


def _mutate_outcomes(rows, rng) -> None:
    rows[:] = {row["outcome_id"]: row for row in rows}.values()
    for row in rng.sample(rows, len(rows) // 2):
        row["customer_id"] = rng.choice(["BUSY", "BUSY", None])
        row["observed_at"] = rng.choice(
            [row["observed_at"], datetime(2025, 4, 23, 22, 50, 28)]
        )
    rows += [rows[3]] * 100


def _mutate_scores(rows, rng) -> None:
    score_generators = {
        "crowded": lambda label: 0.5 + (rng.random() + 0.4 * label) * 1e-9,
        "constant": lambda label: 0.25,
        "../edges": lambda label: rng.choice(
            [0.0, -0.0, 1.0, 5e-324, 1 - 2**-53, 0.05, 0.15]
        ),
    }
    for job, score_fn in score_generators.items():
        for label in rng.choices([0, 1], k=300):
            rows.append(
                rng.choice(rows)
                | {"job_name": job, "label": label, "proba": score_fn(label)}
            )
    rows.append(rows[0] | {"job_name": "only positive", "label": 1, "proba": 0.9})


def _make_file_appender(bodies: dict[str, bytes]):
    file_rows = [
        {"object_key": key, "modified_at": UPLOADED_AT, "body": bodies[key]}
        for key in bodies
    ]
    return lambda rows, _: rows.extend(file_rows)


_TABLE_MUTATORS = {
    "subscribers": _mutate_subscribers,
    "score_requests": _mutate_requests,
    "churn_outcomes": _mutate_outcomes,
    "scored_examples": _mutate_scores,
    "raw_files": _make_file_appender(RAW_FILES),
    "processed_files": _make_file_appender(_build_encoded_files()),
}
