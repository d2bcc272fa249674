"""Tests for batch inference with stored tree models."""

import numpy as np

from deskwatch.functions import trees
from deskwatch.functions.arrays import from_matrix
from deskwatch.functions.trees import Forest, Node


def make_stump(feature_index: int, threshold: float, right_value: float) -> list[Node]:
    return [
        Node(feature_index, threshold, 1, 2, None, 2),
        *(Node(None, None, None, None, value, 1) for value in (0.0, right_value)),
    ]


def test_split_shared_across_trees_is_evaluated_once_per_batch(monkeypatch):
    stumps = [
        make_stump(0, 1.0, 1.0),
        make_stump(1, 1.0, 2.0),
        make_stump(0, 2.0, 4.0),
        make_stump(0, 1.0, 8.0),
    ]
    forest = Forest(("first", "second"), 0.0, stumps, [1, 2, 3, 4])
    calls = []
    original_goes_left = trees._goes_left
    monkeypatch.setattr(
        trees,
        "_goes_left",
        lambda *args: calls.append(args) or original_goes_left(*args),
    )
    features = np.array([[1.0, 2.0], [2.0, 1.0], [3.0, 3.0]])
    staged_margins = [
        margin.tolist()
        for margin in trees.predict_staged_margins(forest, from_matrix(features))
    ]
    assert staged_margins == [[0, 0, 0], [0, 1, 1], [2, 1, 3], [2, 1, 7], [2, 9, 15]]
    assert len(calls) == 3
    assert trees.predict_margins(forest, from_matrix(features[::-1])).tolist() == [
        15,
        9,
        2,
    ]
