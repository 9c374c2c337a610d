"""Test SetSketch, connected components, and near-duplicate groups (against all-pairs comparison). The texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from ratingshift.llm import statements
from ratingshift.llm.batches import splitmix64
from ratingshift.llm.dedup import (
    Similarity,
    drop_near_duplicates,
    linking,
    near_duplicate_groups,
)
from ratingshift.llm.dedup.components import connected_components
from ratingshift.llm.dedup.setsketch import JointLikelihood, merge, compute_sketch
from ratingshift.llm.queries import near_duplicate_components
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.tables import (
    assert_clashing_columns_preserved,
    collect_column,
    make_documents,
    random_words,
    with_clashing_columns,
)


def make_hashed_elements(start: int, end: int) -> np.ndarray:
    return splitmix64(np.arange(start, end, dtype=np.uint64))


def reference_connected_components(edges) -> dict:
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(texts: list[str], percent: int) -> list[int]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(texts)), 2)
    component_ids = reference_connected_components(
        (i, j)
        for i, j in pairs
        if 100 * len(shingles[i] & shingles[j])
        >= percent * len(shingles[i] | shingles[j])
    )
    return [component_ids.get(node, node) for node in range(len(texts))]


@pytest.mark.parametrize("size", [1, 7, 300, 20_000])
def test_merged_sketches_equal_sketch_of_union(size):
    left = compute_sketch(make_hashed_elements(0, size), 128)
    right = compute_sketch(make_hashed_elements(size // 2, 3 * size), 128)
    assert (
        merge(left, right)
        == compute_sketch(make_hashed_elements(0, 3 * size)[::-1], 128)
    ).all()
    assert not compute_sketch(make_hashed_elements(0, 0), 128).any()


@pytest.mark.parametrize(
    ("only_left", "both", "only_right"),
    [(10, 170, 20), (0, 17, 3), (300, 100, 100), (5, 0, 5)],
)
def test_joint_estimate_maximises_likelihood_and_is_no_noisier_than_register_match_rate(
    only_left, both, only_right
):
    union_size = only_left + both + only_right
    grid = np.linspace(0, 1, 2001)
    estimates, match_rates = [], []
    for start in range(0, 300 * union_size, union_size):
        left = make_hashed_elements(start, start + only_left + both)
        right = make_hashed_elements(start + only_left, start + union_size)
        joint = JointLikelihood(
            compute_sketch(left, 180),
            len(left),
            compute_sketch(right, 180)[None],
            np.array([len(right)]),
        )
        feasible = grid[grid <= min(len(left), len(right)) / max(len(left), len(right))]
        assert joint.estimate()[0] == pytest.approx(
            feasible[joint.log_likelihood(feasible).argmax()], abs=0.002
        )
        assert joint.allows(0.85, 1e-6)[0] == (both / union_size >= 0.85)
        estimates.append(joint.estimate()[0])
        match_rates.append(
            np.mean(compute_sketch(left, 180) == compute_sketch(right, 180))
        )
    assert [np.mean(estimates), np.mean(match_rates)] == pytest.approx(
        [both / union_size] * 2, abs=0.006
    )
    assert np.std(estimates) <= 1.01 * np.std(match_rates)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(13)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 900)),
    ] * 2
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    edges_df = spark.createDataFrame(
        [*edges, (5000, 5000)], "node BIGINT, other BIGINT"
    )
    assert_same_rows(
        connected_components(edges_df), reference_connected_components(edges).items()
    )


@pytest.fixture(scope="module")
def hard_texts():
    """Return a large cluster of edited copies, chained overlaps, texts sharing a passage or template, and small clusters."""
    rng = random.Random(14)

    def apply_edits(words: list[str], num_edits: int) -> list[str]:
        replacements = dict(
            zip(
                rng.sample(range(len(words)), num_edits),
                rng.choices("xyz", k=num_edits),
                strict=True,
            )
        )
        return [replacements.get(i, word) for i, word in enumerate(words)]

    original, chain_words, passage, template = (
        random_words(rng, length) for length in (150, 300, 70, 120)
    )
    texts = [apply_edits(original, rng.randrange(6)) for _ in range(150)]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 6)]
    texts += [passage + random_words(rng, rng.randrange(3, 40)) for _ in range(60)]
    texts += [template + random_words(rng, 16) for _ in range(40)]
    texts += [
        apply_edits(words, n)
        for words in [random_words(rng, 90) for _ in range(10)]
        for n in (0, 0, 1, 2)
    ]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(("percent", "block_sets"), [(85, 1000), (85, 12), (80, 25)])
def test_groups_match_brute_force_across_block_sizes(
    spark, request, monkeypatch, hard_texts, percent, block_sets
):
    if percent == 80:
        request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(linking, "BLOCK_SETS", block_sets)
    groups_df = near_duplicate_groups(
        make_documents(spark, hard_texts), Similarity(percent)
    )
    assert collect_column(groups_df, "component_id") == brute_force_components(
        hard_texts, percent
    )


def test_handles_threshold_boundary_nulls_duplicates_and_extreme_lengths(spark):
    numbers = list(map(str, range(250_000)))
    cases = {
        (1, " ".join(numbers[:24])): (20, 1),
        (2, " ".join(numbers[:20])): (16, 1),
        (3, " ".join(numbers[5:24])): (15, 3),
        (4, "Two  WORDS\n"): (1, 4),
        (5, "two words"): (1, 4),
        (None, "two\twords"): (1, 4),
        (5, "two wörds"): (1, 5),
        (6, "two WÖRDS"): (1, 6),
        (None, "nameless"): (1, None),
        (7, " ".join(numbers)): (249_996, 7),
        (8, " ".join(numbers[9000:])): (240_996, 7),
        (9, " ".join(numbers[:125_000])): (124_996, 9),
        **{
            (doc_id, text): (0, doc_id)
            for doc_id, text in enumerate([None, None, "", " \n"], 10)
        },
    }
    docs = with_clashing_columns(
        spark.createDataFrame(list(cases) * 2, "doc_id BIGINT, text STRING")
    )
    expected_groups = [
        (doc_id, n_shingles, group, doc_id == group)
        for (doc_id, _), (n_shingles, group) in cases.items()
    ]
    assert_same_rows(near_duplicate_groups(docs), expected_groups * 2)

    deduplicated_df = drop_near_duplicates(docs)
    expected_rows = [
        row
        for row, (n_shingles, group) in cases.items()
        if row[0] == group
        for _ in range(1 if n_shingles else 2)
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected_rows)
    assert_clashing_columns_preserved(deduplicated_df)


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="out of range"):
        Similarity(percent=0)


def test_near_duplicate_components_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        near_duplicate_components(spark, data_dir),
        data_dir,
        statements.NEAR_DUPLICATE_COMPONENTS,
    )
