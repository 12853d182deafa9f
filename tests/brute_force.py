"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

import math
from collections import defaultdict
from statistics import fmean

from tracktally.schemas import FEATURES


def group_by_key(rows, *key_cols) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols)
        ].append(row)
    return groups


def p_true(nodes, row) -> float:
    leaf_probs = []
    for tree in group_by_key(nodes, "tree_no").values():
        nodes_by_number = {node["node_no"]: node for node in tree}
        node = nodes_by_number[0]
        while node["feature_no"] != -1:
            goes_left = row[FEATURES[node["feature_no"]]] <= node["threshold"]
            node = nodes_by_number[node["left_no" if goes_left else "right_no"]]
        leaf_probs.append(node["p_true"])
    return fmean(leaf_probs)


def predictions(nodes, features) -> list[dict]:
    return [
        row | {"y": row["ground_truth"], "y_pred": p_true(nodes, row) > 0.5}
        for row in features
    ]


def build_count_report(prediction_rows) -> list[dict]:
    report = []
    for name, rows in group_by_key(prediction_rows, "name").items():
        objects = group_by_key(rows, "object_id").values()
        y = sum(fmean(row["y"] for row in rows) for rows in objects)
        y_pred = float(
            sum(fmean(row["y_pred"] for row in rows) > 0.5 for rows in objects)
        )
        error = 100 * abs(y - y_pred) / y if y else math.inf if y_pred else None
        report.append({"name": name, "y": y, "y_pred": y_pred, "error": error})
    return report


def mean_error(prediction_rows) -> float | None:
    errors = [
        row["error"]
        for row in build_count_report(prediction_rows)
        if row["error"] is not None
    ]
    return sum(errors) / len(errors) if errors else None


def expand_copies(rows) -> list[dict]:
    return [row for row in rows for _ in range(row["copies"])]
