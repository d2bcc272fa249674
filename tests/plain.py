"""Row-by-row Python reference implementations of the business rules, used to verify the Spark jobs."""

import math
import re
from datetime import datetime
from itertools import combinations

import numpy as np

from deskwatch.schema import HOURS_COLUMN
from tests.builders import MODEL_INPUTS, read_rows


def is_number(value) -> bool:
    return value is not None and math.isfinite(value)


def parse_timestamp(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)", text or "", re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def read_dated_tickets(data_dir: str) -> list[dict]:
    return [
        row | {"created": created}
        for row in read_rows(data_dir, "tickets")
        if (created := parse_timestamp(row["created_at"]))
    ]


def escalated(row: dict) -> int:
    is_dissatisfied = row["csat_score"] is not None and row["csat_score"] <= 2
    is_negative = row["customer_sentiment"] in ("negative", "very_negative")
    return int(
        is_negative
        and is_dissatisfied
        and row["status"] in ("closed_no_action", "open", "on_hold")
    )


def text(row: dict) -> str:
    summary = (
        "unresolved" if row["resolution_summary"] is None else row["resolution_summary"]
    )
    combined_text = (
        f"{row['initial_message'] or ''} {row['agent_first_reply'] or ''} {summary}"
    )
    # Exclude the four information separators: Python treats them as whitespace, but Unicode does not.
    whitespace = "".join(
        character
        for character in set(combined_text)
        if character.isspace() and character not in "\x1c\x1d\x1e\x1f"
    )
    return combined_text.strip(whitespace) or "no text available"


def extract_raw_features(row: dict) -> dict:
    created = parse_timestamp(row["created_at"])
    return {
        "customer_segment": row["customer_segment"],
        "product_area": row["product_area"],
        "issue_type": row["issue_type"],
        "priority": {"low": 1, "high": 3, "urgent": 4}.get(row["priority"], 2),
        "sla_plan": row["sla_plan"],
        HOURS_COLUMN: row[HOURS_COLUMN] if is_number(row[HOURS_COLUMN]) else -1,
        "reopened": row["reopened"] or 0,
        "has_attachment": row["has_attachment"] or 0,
        "is_unresolved": int(not is_number(row[HOURS_COLUMN])),
        "created_year": created.year,
        "created_month": created.month,
        "weekday_num": created.weekday(),
    }


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_concordance = np.searchsorted(
        negatives, positives, "left"
    ) + np.searchsorted(negatives, positives, "right")
    return float(doubled_concordance.sum() / (2 * len(positives) * len(negatives)))


def compute_expected_leaf_value(
    nodes: list[dict], known_features: dict, node_index: int = 0
) -> float:
    """Return a tree's expected output, following splits on known features and taking a cover-weighted average at other splits."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    if node["feature"] in known_features:
        return compute_expected_leaf_value(
            nodes,
            known_features,
            children[known_features[node["feature"]] > node["threshold"]],
        )
    return (
        sum(
            compute_expected_leaf_value(nodes, known_features, child)
            * nodes[child]["cover"]
            for child in children
        )
        / node["cover"]
    )


def compute_shapley_values(trees: list[list[dict]], features: dict) -> list[float]:
    """Compute exact Shapley values by enumerating every coalition of the features each tree uses."""
    shapley_values = dict.fromkeys(features, 0.0)
    for nodes in trees:
        used_features = sorted({node["feature"] for node in nodes} - {None})
        coalitions = [
            frozenset(coalition)
            for size in range(len(used_features) + 1)
            for coalition in combinations(used_features, size)
        ]
        coalition_values = {
            coalition: compute_expected_leaf_value(
                nodes, {name: features[name] for name in coalition}
            )
            for coalition in coalitions
        }
        for coalition in coalitions:
            for name in coalition:
                weight = 1 / (
                    len(used_features)
                    * math.comb(len(used_features) - 1, len(coalition) - 1)
                )
                shapley_values[name] += weight * (
                    coalition_values[coalition] - coalition_values[coalition - {name}]
                )
    return list(shapley_values.values())


def select_reasons(contributions: list[float]) -> list[dict]:
    top_contributions = sorted(
        zip(MODEL_INPUTS, contributions), key=lambda pair: -abs(pair[1])
    )[:5]
    reasons = [
        {
            "rank": rank,
            "feature": name,
            "contribution": value,
            "impact": f"{value:+.3f}" if value else "0.000",
            "direction": "increases risk" if value > 0 else "decreases risk",
        }
        for rank, (name, value) in enumerate(top_contributions, 1)
    ]
    return [
        reason for reason in reasons if not reason["feature"].startswith("emb_")
    ] or reasons


class StoredModel:
    def __init__(self, data_dir: str, run_name: str):
        (self.run,) = (
            run
            for run in read_rows(data_dir, "model_runs")
            if run["run_name"] == run_name
        )
        self.trees = [
            tree["nodes"]
            for tree in read_rows(data_dir, "model_trees")
            if tree["run_name"] == run_name
        ]
        self.vectors = {
            row["token"]: row["embedding"]
            for row in read_rows(data_dir, "token_vectors")
        }

    def inputs(self, row: dict) -> dict:
        values = []
        for feature_params, value in zip(
            self.run["features"], extract_raw_features(row).values()
        ):
            if feature_params["classes"] is not None:
                value = (
                    feature_params["classes"].index(str(value))
                    if str(value) in feature_params["classes"]
                    else 0
                )
            values.append(
                value
                if feature_params["mean"] is None
                else (value - feature_params["mean"]) / (feature_params["std"] or 1)
            )
        tokens = [
            token.lower() for token in re.findall("[A-Za-z0-9]+", text(row))[:128]
        ]
        embeddings = [self.vectors[token] for token in tokens if token in self.vectors]
        return dict(
            zip(
                MODEL_INPUTS,
                values + np.mean(embeddings or [[0.0] * 16], axis=0).tolist(),
            )
        )

    def margin(self, known_features: dict) -> float:
        return self.run["base_margin"] + sum(
            compute_expected_leaf_value(nodes, known_features) for nodes in self.trees
        )


def compute_drift(
    reference: list, current: list, categorical: bool = False
) -> tuple[str, float | None, bool]:
    """Compare the reference and current samples and return the method, statistic and drift flag."""
    values = sorted({*reference, *current})
    method = "wasserstein" if len(values) > 5 and not categorical else "jensenshannon"
    if not reference or not current:
        return method, None, False
    reference_probs, current_probs = (
        np.array([sample.count(value) / len(sample) for value in values])
        for sample in (reference, current)
    )
    if method == "wasserstein":
        distance = (
            np.abs(reference_probs.cumsum() - current_probs.cumsum())[:-1]
            * np.diff(values)
        ).sum()
        statistic = float(distance / max(np.std(reference), 0.001))
    else:
        kl_terms = [
            p * math.log(2 * p / (p + q))
            for a, b in zip(reference_probs, current_probs)
            for p, q in ((a, b), (b, a))
            if p
        ]
        statistic = math.sqrt(max(sum(kl_terms) / 2, 0))
    return method, statistic, statistic >= 0.1
