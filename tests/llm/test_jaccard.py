import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from deskwatch.llm import jaccard
from deskwatch.llm.components import connected_components
from deskwatch.llm.jaccard import (
    drop_near_duplicates,
    similarity_groups,
    similarity_join,
)
from deskwatch.llm.jobs import near_copy_groups
from deskwatch.llm.shingles import Similarity, bitmap
from deskwatch.operators import joins
from deskwatch.operators.frames import create_local_dataframe
from tests.llm import plain
from tests.llm.builders import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_words,
    read_sample_rows,
    with_conflicting_columns,
)


def assert_groups(actual_df, texts, width, threshold):
    groups = plain.find_similarity_groups(texts, width, threshold)
    expected = [
        (doc_id, len(plain.compute_shingles(text, width)), groups[doc_id])
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual_df.collect()) == sorted(expected)


def make_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate clusters of texts by randomly editing earlier ones, so that many pairs fall near any threshold."""
    texts = []
    for length in (4, 9, 16, 19, 40, 66, 70, 130, 260):
        variants = [make_random_words(rng, length)]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 40)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randint(0, 2)] = make_random_words(
                    rng, rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9])
def test_signatures_have_no_false_negatives_at_threshold(threshold):
    similarity = Similarity(threshold=threshold)
    rng = np.random.default_rng(0)
    for _ in range(2000):
        union = rng.integers(0, 2**64, int(2 ** rng.uniform(2, 9)), np.uint64)
        n_differing = len(union) - similarity.smallest_partner(len(union))
        split_index = rng.integers(0, n_differing + 1)
        first, second = np.sort(union[split_index:]), np.sort(
            np.delete(union, range(split_index, n_differing))
        )
        keys = [
            similarity.band_keys(shingles, shingles % 3 > 0)
            for shingles in (first, second)
        ]
        assert similarity.holds(first, second) and (
            not n_differing or len(np.intersect1d(*keys))
        )
        assert (
            int.from_bytes(bitmap(first)) ^ int.from_bytes(bitmap(second))
        ).bit_count() <= n_differing
        assert not similarity.holds(first, second[second != union[-1]])


@pytest.mark.parametrize(
    "width, threshold, tile_rows", [(3, 0.9, 256), (5, 0.8, 3), (1, 0.5, 8)]
)
def test_similarity_groups_match_brute_force(
    sliced_spark, monkeypatch, width, threshold, tile_rows
):
    if tile_rows == 3:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(jaccard, "_FEW_PAIRS_PER_MEMBER", 0)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "two  words",
                *make_near_duplicate_texts(random.Random(width)),
            ]
        )
    )
    groups_df = similarity_groups(
        make_documents(sliced_spark, texts.items()),
        Similarity(width, threshold),
        tile_rows,
    )
    assert_groups(groups_df, texts, width, threshold)


def test_similarity_join_matches_brute_force(sliced_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_texts(random.Random(4)),
    ]
    shingles = [plain.compute_shingles(text, 5) for text in texts]
    canonical_ids = [*map(shingles.index, shingles)]
    expected_pairs = []
    link_counts = Counter()
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingles[a] & shingles[b])
        n_union = len(shingles[a] | shingles[b])
        if n_shared and 5 * n_shared >= 4 * n_union:
            link_counts.update((a, b))
            if (canonical_ids[a], canonical_ids[b]) == (a, b):
                expected_pairs.append((a, b, n_shared, n_shared / n_union))

    joined = similarity_join(
        with_conflicting_columns(make_documents(sliced_spark, texts)), tile_rows=3
    )

    assert len(expected_pairs) > 100
    assert (
        sorted(
            joined.pairs.select("a.doc_id", "b.doc_id", "n_shared", "jaccard").collect()
        )
        == expected_pairs
    )
    rows = sorted(
        joined.link_counts().select("doc_id", "n_links", "class_key").collect()
    )
    assert [row[:2] for row in rows] == [
        (doc_id, link_counts[doc_id]) for doc_id in range(len(texts))
    ]
    keys = [row.class_key for row in rows]
    assert [*map(keys.index, keys)] == canonical_ids


def test_similarity_join_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = " ".join(make_random_words(random.Random(5), 60))
    joined = similarity_join(
        make_documents(
            spark,
            [(None, f"{text} more"), (3, text), (3, text), (3, "other"), (4, None)],
        )
    )
    assert joined.pairs.select(
        "a.doc_id", "a.class_size", "b.doc_id", "n_shared"
    ).collect() == [(3, 2, None, 56)]
    counts = sorted(joined.link_counts().select("doc_id", "n_links").collect(), key=str)
    assert counts == [(3, 0), (3, 2), (3, 2), (4, 0), (None, 2)]
    assert similarity_join(make_documents(spark, [])).link_counts().collect() == []


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert_groups(near_copy_groups(spark, sample_dir), texts, 3, 0.9)


def test_groups_large_near_duplicate_cluster_without_enumerating_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_links = jaccard._links
    pair_counts = []
    words = make_random_words(rng, 150)
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + 1 :]])
        for i in range(1500)
    ]
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_links(pairs, *args),
    )
    groups_df = similarity_groups(make_documents(spark, texts), tile_rows=32).select(
        "component_id", "group_size"
    )
    assert groups_df.distinct().collect() == [(0, 1500)] and sum(pair_counts) < 3 * len(
        texts
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(2)
    first, second, third = (" ".join(make_random_words(rng, 60)) for _ in range(3))
    rows = [
        (3, first),
        (3, first),
        (None, f"{first} more"),
        (5, first.upper()),
        (3, second),
        (None, third),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, (8, None), (9, ""), (9, "")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, first), (3, second), (None, third), (8, None), (9, ""), (9, "")]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        ((*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected), key=str
    )
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_contracts_chains_and_stars_over_multiple_iterations(
    spark,
):
    rng = random.Random(3)
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(500, i) for i in range(501, 600)]
        + [(900, 900)]
    )
    edges += [(rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(50)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), 60
    ).collect():
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    actual = {
        node: min(nodes) for nodes in nodes_by_component.values() for node in nodes
    }
    assert actual == plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
