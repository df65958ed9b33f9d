"""Tests for connected components and the linear solver, on both single-task and distributed inputs."""

import random
from pathlib import Path

import numpy as np
import pytest

from batchwell.operators.components import connected_components
from batchwell.operators.linear import solve_symmetric
from batchwell.scratch import get_checkpoint_folder
from tests.support import assert_rows, groups_of, collect_rows


@pytest.mark.parametrize("edges_at_once", [1, 50, 10_000])
def test_labels_chains_hubs_and_pairs_with_minimum_node_id(frame, edges_at_once):
    chain = random.Random(4).sample(range(2**60, 2**60 + 1000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, spoke) for spoke in range(100)),
        (500, 501),
        (501, 500),
        (502, 503),
    ]
    edges_df = frame("a long, b long", [*edges, (7000, 7000), (500, None), (None, 502)])
    expected = [(node, min(group)) for node, group in groups_of(edges).items()]
    assert_rows(connected_components(edges_df, edges_at_once), expected)


def test_supports_string_node_ids(frame):
    edges_df = frame("a string, b string", [("b", "é"), ("é", ""), ("B ", "B")])
    assert_rows(
        connected_components(edges_df),
        [("b", ""), ("é", ""), ("", ""), ("B ", "B"), ("B", "B")],
    )


@pytest.mark.parametrize("entries_per_task", [10, 1000])
def test_solution_matches_dense_solver(spark, frame, entries_per_task):
    matrix = 2 * np.eye(9)
    for a, b, weight in [
        (0, 1, 3),
        (1, 2, 40),
        (2, 3, 1),
        (3, 4, 7),
        (4, 5, 2),
        (0, 2, 5),
        (6, 7, 9),
    ]:
        matrix[[a, b], [a, b]] += weight
        matrix[[a, b], [b, a]] -= weight
    constants = np.linspace(-3, 5, 9)
    entries = [
        (a, b, matrix[a, b], constants[a] if a == b else None)
        for a, b in np.argwhere(matrix).tolist()
    ]
    entries_df = frame(
        "unknown long, term long, coefficient double, constant double", entries
    )
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    solution = sorted(
        collect_rows(solve_symmetric(entries_df, entries_per_task=entries_per_task))
    )
    assert [value for _, value in solution] == pytest.approx(
        np.linalg.solve(matrix, constants), abs=1e-11
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) <= 2
