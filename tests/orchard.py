"""Synthetic recordings, uploads, models and runs for tests, including invalid data."""

import math
import random
from datetime import datetime, timedelta

from tracktally.operators.forest import Forest
from tracktally.schemas import (
    DETECTIONS_SCHEMA,
    FEATURES,
    TRACKER_LINE_SCHEMA,
    TREE_NODES_SCHEMA,
)
from tracktally.sources.tables import from_records

HEADER = "id,x,y,ratio,area,frame,score,counted,label"
JUNE = datetime(2024, 6, 1)

_INVALID_VALUES = {
    "object_id": [None],
    "centroids_x": [None, math.nan, math.inf],
    "centroids_y": [None, math.nan],
    "aspect_ratio": [math.inf, -math.inf],
    "area": [None, math.nan],
    "frames": [None, 3],
    "scores": [None],
    "counted": [None, "yes", " True", "tRuE", "1.0", "0"],
    "ground_truth": [
        None,
        "",
        "0",
        "0.0",
        "1",
        "false positive",
        'unsure, "look" again ',
    ],
}


def recording(
    name: str, n_tracks: int = 9, faults: float = 0.0, seed: int = 0
) -> list[dict]:
    """Generate detections in file order.

    Every third track is a false positive with small bounding boxes and low scores.
    """
    rng = random.Random(f"{name}/{seed}")
    direction = rng.choice([1, -1])
    rows = []
    for track_id in range(n_tracks):
        is_real = track_id % 3 != 1
        frame = 4 * track_id + rng.randint(0, 6)
        x = 900.0
        speed = rng.uniform(20, 40)
        for _ in range(rng.randint(4, 8)):
            step = rng.choice([1, 1, 2])
            frame = frame + step
            x = x + round(direction * speed * step + rng.gauss(0, 3))
            row = {
                "object_id": track_id,
                "centroids_x": x,
                "centroids_y": float(rng.randint(380, 420)),
                "aspect_ratio": rng.uniform(0.2, 0.3),
                "area": float(
                    rng.randint(9000, 12000) if is_real else rng.randint(1000, 2000)
                ),
                "frames": frame,
                "scores": (
                    rng.randint(70, 95) / 100 if is_real else rng.randint(30, 60) / 100
                ),
                "counted": "True" if rng.random() < 0.9 else "False",
                "ground_truth": "True Positive" if is_real else "False Positive",
            }
            rows.append(row)
    rows.sort(key=lambda row: row["frames"])
    for row in list(rows):
        if rng.random() < faults:
            column = rng.choice(list(_INVALID_VALUES))
            row[column] = rng.choice(_INVALID_VALUES[column])
        if rng.random() < faults / 5:
            rows.insert(rng.randrange(len(rows)), dict(row))
    return number_lines(name, rows)


def number_lines(name: str, lines) -> list[dict]:
    """Add `source_file` and `row_seq` to lines given as dicts or sequences of nine values."""
    columns = TRACKER_LINE_SCHEMA.names
    rows = (
        line if isinstance(line, dict) else dict(zip(columns, line)) for line in lines
    )
    return [
        row | {"source_file": name, "row_seq": row_seq}
        for row_seq, row in enumerate(rows, 1)
    ]


def generate_recordings(names, **options) -> list[dict]:
    return [row for name in names for row in recording(name, **options)]


def changed(rows, **overrides) -> list[dict]:
    return [row | overrides for row in rows]


def detections(spark, rows):
    return from_records(spark, rows, DETECTIONS_SCHEMA)


def to_csv(rows, newline: str = "\n") -> str:
    def format_field(value) -> str:
        if value is None or value in (math.inf, -math.inf):
            return ""
        if isinstance(value, str) and ("," in value or '"' in value):
            return '"' + value.replace('"', '""') + '"'
        return "NaN" if value != value else str(value)

    lines = [
        ",".join(format_field(row[name]) for name in TRACKER_LINE_SCHEMA.names)
        for row in rows
    ]
    return newline.join([HEADER, *lines, ""])


def listing(names, folder: str = "pending", hours_apart: float = 1) -> list[dict]:
    interval = timedelta(hours=hours_apart)
    return [
        {"file_name": name, "folder": folder, "arrived_at": JUNE + i * interval}
        for i, name in enumerate(names)
    ]


def make_stump(
    feature: str,
    threshold: float,
    left_value: float,
    right_value: float,
    tree_no: int = 0,
):
    """Return the nodes of a decision tree with a single split."""
    nodes = [
        (0, FEATURES.index(feature), threshold, 1, 2, 0.5),
        (1, -1, 0.0, -1, -1, left_value),
        (2, -1, 0.0, -1, -1, right_value),
    ]
    return [dict(zip(TREE_NODES_SCHEMA.names, (tree_no, *node))) for node in nodes]


GOOD_MODEL = make_stump("area", -0.50013, 0.0, 1.0)
ACCEPT_ALL = make_stump("area", 0.00013, 1.0, 1.0)
REJECT_ALL = make_stump("area", 0.00013, 0.0, 0.0)
NOISY_MODEL = [
    *make_stump("centroids_y", 0.10013, 0.25, 0.75, tree_no=7),
    *make_stump("scores", -0.30013, 0.25, 0.75, tree_no=2),
    *make_stump("velocity", 0.20013, 0.5, 0.375, tree_no=40),
    *make_stump("frames", -0.10013, 0.5, 0.625, tree_no=41),
]


def forest(spark, nodes) -> Forest:
    return Forest(from_records(spark, nodes, TREE_NODES_SCHEMA))


def make_model_tables(models: dict, production: int | None) -> dict:
    """Build the two model registry tables from a mapping of versions to tree nodes."""
    aliases = {production: "production"}
    return {
        "model_versions": [
            {
                "model_version": version,
                "model_alias": aliases.get(version),
                "created_at": JUNE,
            }
            for version in models
        ],
        "forest_nodes": [
            node | {"model_version": version}
            for version, nodes in models.items()
            for node in nodes
        ],
    }


def make_edge_case_files() -> dict[str, str]:
    """Return CSV contents by file name, covering unusual valid formats and malformed files."""
    valid_line = "1,2.5,3,0.25,1e3,7,0.9,True,1"
    long_note = 'said ""no"", ' * 5000
    return {
        "plain.csv": to_csv(recording("plain", 14, faults=0.2)),
        "north slope+50%.1.csv": to_csv(recording("north", faults=0.2), "\r\n"),
        "north slope+50%.2.csv": "\ufeff"
        + to_csv(recording("slope")).replace("\n", "\n\r\n\n"),
        "林地.csv": '\n\n"a",b,c,d,e,f,g,h,"i,j"\n"12.0",+1.,-.5,"NaN",2E-2,NaN,"",""" 1", x ',
        "long note.csv": f'{HEADER}\n1,2,3,4,5,6,7,True,"{long_note}"\n,,,,,,,,\n',
        "largest id.csv": f"{HEADER}\n9223372036854775807.0,1,1,1,1,-9223372036854775808,1,1,\\\n",
        "empty.csv": "",
        "blank.csv": "\n\r\n",
        "header only.csv": "too,short\n",
        "short header.csv": f"a,b\n{valid_line}\n",
        "eight.csv": f"{HEADER}\n{valid_line}\nx,2,3,4,5,6,7,True,1\n1,2,3,4,5,6,7,True\n",
        "ten.csv": f"{HEADER}\n{valid_line},extra\n",
        "semicolons.csv": f"{HEADER}\n{valid_line.replace(',', ';')}\n",
        "cut off.csv": f'{HEADER}\n{valid_line}\n1,2,3,4,5,6,7,True,"True Pos',
        "stray quote.csv": f'{HEADER}\n1,2,3,4,5,6,7,"True"x,1\n',
        "second header.csv": f"{HEADER}\n{valid_line}\n{HEADER}\n{valid_line}\n",
        "padded.csv": f"{HEADER}\n1, 2,3,4,5,6,7,True,1\n",
        "infinite.csv": f"{HEADER}\n1,2,3,Infinity,5,6,7,True,1\n",
        "suffix.csv": f"{HEADER}\n1,2d,3,4,5,6,7,True,1\n",
        "half id.csv": f"{HEADER}\n1.5,2,3,4,5,6,7,True,1\n",
        "huge frame.csv": f"{HEADER}\n{valid_line}\n1,2,3,4,5,9223372036854775808,7,True,1\n",
        "upper.CSV": f"{HEADER}\n{valid_line}\n",
        "old.csv.bak": f"{HEADER}\n{valid_line}\n",
        "set=aside/nested.csv": f"{HEADER}\n{valid_line}\n",
    }


def make_edge_case_uploads() -> list[dict]:
    """Return uploads for `make_edge_case_files`, plus re-uploaded files.

    Re-uploads cover corrections, corrupt content, tied timestamps and late arrivals.
    """
    original_csv = to_csv(recording("again"))
    revised_csv = to_csv(recording("again", 5, seed=1))
    uploads = [(name, 0, text) for name, text in make_edge_case_files().items()] + [
        ("null.csv", 0, None),
        ("corrected.csv", 1, original_csv),
        ("corrected.csv", 2, revised_csv),
        ("broken later.csv", 1, original_csv),
        ("broken later.csv", 2, original_csv + "1,2\n"),
        ("mended.csv", 1, "a,b\n1,2\n"),
        ("mended.csv", 2, original_csv),
        ("emptied.csv", 1, original_csv),
        ("emptied.csv", 2, None),
        ("same time.csv", 1, original_csv),
        ("same time.csv", 1, revised_csv),
        ("late.csv", 5, original_csv),
        ("late.csv", 4, revised_csv),
    ]
    return [
        {
            "upload_id": i,
            "file_name": name,
            "modified_at": JUNE + timedelta(day),
            "content": text,
        }
        for i, (name, day, text) in enumerate(uploads)
    ]


def make_edge_case_runs() -> dict:
    """Build runs with ties, infinite and null errors, missing predictions and an orphan run ID."""
    rng = random.Random(3)
    runs = [
        (1, "baseline", "finished", 1, None),
        (2, "monitoring", "finished", 1, None),
        (3, "monitoring", "finished", 1, None),
        (4, "retraining", "finished", 1, 2),
        (5, "monitoring", "failed", 2, None),
        (6, "monitoring", "finished", 2, None),
        (7, "monitoring", "finished", 2, None),
        (8, "monitoring", "finished", 2, None),
        (9, "retraining", "finished", 2, 2),
        (10, "retraining", "finished", 2, None),
        (11, "retraining", "failed", 2, 10),
    ]
    error_rates = {
        (1, 1): 0.1,
        (2, 1): 0.4,
        (3, 1): 0.6,
        (3, 2): 0.0,
        (4, 1): 0.5,
        (4, 2): 0.1,
    }
    error_rates |= {
        (5, 2): 0.2,
        (6, 2): 0.3,
        (7, 2): 0.0,
        (9, 2): 0.2,
        (11, 10): 0.2,
        (99, 1): 0.3,
    }
    predictions = []
    for (run_id, version), rate in error_rates.items():
        for name in ["a", "A", "a ", "é", "z", "𝒜", "none real"]:
            for object_id in rng.sample(range(7), 6):
                is_real = name != "none real" and object_id % 3 != 1
                is_misclassified = rng.random() < rate or (name, object_id) == ("z", 0)
                for _ in range(rng.randint(1, 4)):
                    y = is_real and rng.random() >= rate / 3
                    y_pred = (is_real != is_misclassified) != (rng.random() < rate / 3)
                    row = (run_id, version, name, object_id, y, y_pred)
                    columns = (
                        "run_id",
                        "model_version",
                        "name",
                        "object_id",
                        "y",
                        "y_pred",
                    )
                    predictions.append(dict(zip(columns, row)))
    columns = (
        "run_id",
        "run_kind",
        "run_status",
        "production_version",
        "challenger_version",
    )
    tracking_runs = [
        dict(zip(columns, run), started_at=JUNE + timedelta(run[0] // 2))
        for run in runs
    ]
    return {"tracking_runs": tracking_runs, "run_predictions": predictions}


def make_edge_case_tables() -> dict:
    """Build a small version of every input table, populated with edge cases."""
    extreme_ids = [-(2**63), -5, 0, 2, 10, 2**40, 2**63 - 1]
    history = [
        *generate_recordings(
            ["x.1.csv", "x.2.csv", "no dot", "fixed.csv", "voided.csv"], faults=0.25
        ),
        *recording("long.csv", 40, faults=0.1),
        *(
            row | {"object_id": extreme_ids[row["object_id"]]}
            for row in recording("far ids.csv", 7)
        ),
        *changed(recording("stuck.csv"), object_id=4),
        *changed(recording("uncounted.csv", 2), counted="False"),
        *changed(recording("no ids.csv", 2), object_id=None),
        *changed(recording("constant.csv", 3), scores=0.5, area=700.0),
        *changed(recording("no scores.csv", 2), scores=None),
        *recording("one row.csv")[:1],
    ]
    incoming_files = [
        "x.3.csv",
        *(f"p{n}.csv" for n in range(26)),
        "fixed.csv",
        "p1.b.csv",
        "Fixed.csv",
    ]
    pending = [
        *generate_recordings(
            [*incoming_files, "unlisted.csv"], n_tracks=4, faults=0.15, seed=1
        ),
        *changed(recording("voided.csv", 2), counted="0"),
    ]
    listed_files = [
        "voided.csv",
        "no rows.csv",
        ".hidden.csv",
        "upper.CSV",
        "notes.txt",
        *incoming_files,
    ]
    models = {
        1: REJECT_ALL,
        2: NOISY_MODEL,
        3: REJECT_ALL,
        10: GOOD_MODEL + NOISY_MODEL,
    }
    return {
        "history_detections": history,
        "pending_detections": pending,
        "folder_listing": listing(listed_files, hours_apart=13)
        + listing(["fixed.csv"], "history"),
        "csv_uploads": make_edge_case_uploads(),
        **make_model_tables(models, production=2),
        **make_edge_case_runs(),
    }
