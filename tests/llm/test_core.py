import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import reference_components, jaccard
from tillroll.errors import SettingsError
from tillroll.llm.core import minhash, sequences
from tillroll.llm.core.buckets import find_bucket_components
from tillroll.llm.core.collisions import FIRST, LATER, find_collisions, entries
from tillroll.llm.core.sequences import Sequences
from tillroll.llm.core.union_find import connected_components
from tillroll.sources.tables import create_small_table

MEMBERS_SCHEMA = (
    "bucket bigint, node bigint, is_probe boolean, bytes int, payload bigint"
)


def groups(components_df):
    nodes_by_component = {}
    for row in components_df.collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)
    return sorted(map(sorted, nodes_by_component.values()))


def make_within_one_verifier(comparison_counter=None):
    """Build a verifier that matches payloads differing by at most one and optionally counts comparisons."""

    def verifier(payloads):
        def make_tile_predicate(tile):
            def is_near(probe, candidates):
                if comparison_counter is not None:
                    comparison_counter.add(len(candidates))
                return abs(values[candidates] - values[probe]) <= 1

            values = payloads[tile].to_numpy()
            return is_near

        return make_tile_predicate

    return verifier


@given(st.lists(st.text("ab é\n\x00\xa0", max_size=12), min_size=1, max_size=6))
def test_word_ngram_hashes_match_iff_words_match(texts):
    hashes = sequences.hash_ngrams(sequences.words(pa.array(texts)), 2)
    bigrams = [
        list(zip(words, words[1:]))
        for words in (text.encode().split() for text in texts)
    ]
    assert hashes.lengths.tolist() == list(map(len, bigrams))
    all_bigrams = sum(bigrams, [])
    assert (
        len(set(all_bigrams))
        == len(set(hashes.values))
        == len(set(zip(all_bigrams, hashes.values)))
    )


@given(
    st.lists(st.text("aé日旦\U0001f600\x00", max_size=14), min_size=1, max_size=6),
    st.sampled_from([1, 3, 8, 11]),
)
def test_character_shingle_hashes_match_iff_characters_match(texts, size):
    hashes = sequences.hash_character_shingles(pa.array(texts), size)
    shingles = [
        text[start : start + size]
        for text in texts
        for start in range(max(1, len(text) - size + 1))
    ]
    assert (
        len(set(shingles))
        == len(set(hashes.values))
        == len(set(zip(shingles, hashes.values, strict=True)))
    )


def test_tune_bands_meets_target_recall():
    banding = minhash.tune_bands(0.8, 0.999)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.2) < 0.002
    assert minhash.tune_bands(0.01, 0.999).recall(0.01) >= 0.999
    with pytest.raises(SettingsError):
        minhash.tune_bands(0, 0.9)


@pytest.mark.parametrize("union", [10, 50, 1000])
def test_sets_at_jaccard_threshold_collide_at_expected_rate(union):
    num_pairs, set_size = 3000, union * 9 // 10
    elements = sequences.splitmix64(np.arange(num_pairs * union)).reshape(
        num_pairs, union
    )
    overlapping_sets = elements[:, :set_size], elements[:, -set_size:]
    left, right = (
        Sequences(part.ravel(), np.arange(num_pairs + 1) * set_size)
        for part in overlapping_sets
    )
    assert (
        minhash.compute_signatures(left, 138) == minhash.compute_signatures(right, 138)
    ).mean() == pytest.approx(0.8, abs=0.005)
    banding = minhash.tune_bands(0.8, 0.999)
    assert (
        minhash.compute_band_keys(left, banding)
        == minhash.compute_band_keys(right, banding)
    ).any(axis=1).mean() >= 0.997


def test_bitmap_filter_preserves_exact_jaccard_results():
    rng = random.Random(1)
    sets = [
        set(range(90)) ^ set(rng.sample(range(200), rng.randrange(20)))
        for _ in range(60)
    ]
    values = sequences.splitmix64(
        np.array([element for elements in sets for element in elements])
    )
    rows = Sequences(
        values, sequences.lengths_to_offsets(np.array(list(map(len, sets))))
    )
    is_near = minhash.make_jaccard_predicate(rows, 0.8)(slice(10, 60))
    for probe, probe_set in enumerate(sets[10:]):
        assert is_near(probe, np.arange(50)).tolist() == [
            jaccard(probe_set, other) >= 0.8 for other in sets[10:]
        ]


def test_union_find_merges_sorted_chain_star_and_pair_across_tasks(spark, tiny_tasks):
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, node) for node in range(1000, 1300)]
    edges_df = create_small_table(
        spark,
        [*chain, *star, (2000, 2001), (2001, 2000)],
        "source bigint, target bigint",
    )
    assert groups(connected_components(edges_df)) == [
        [-1, *range(1000, 1300)],
        list(range(301)),
        [2000, 2001],
    ]


def test_hot_key_has_one_first_occurrence_and_unshared_keys_do_not_collide(
    spark, tiny_tasks
):
    rows = (
        [(7, holder) for holder in range(2000)]
        + [(8, 5000)] * 900
        + [(9, 5001), (7, 0)]
    )
    keys_df = create_small_table(spark, rows, "key bigint, holder bigint").repartition(
        3
    )
    collisions_df = find_collisions(
        keys_df,
        lambda batch: [
            entries(batch["key"].to_numpy(), holder=batch["holder"].to_numpy())
        ],
        len(rows),
        ["holder"],
        lambda collisions: collisions["state"],
    )
    assert dict(collisions_df.collect()) == {
        0: [FIRST],
        **{holder: [LATER] for holder in range(1, 2000)},
    }


def test_splitting_a_bucket_preserves_components(spark, tiny_tasks):
    values = random.Random(1).sample(range(200), 110)
    members_df = create_small_table(
        spark, [(1, value, True, 40, value) for value in values], MEMBERS_SCHEMA
    )
    roots = reference_components(values, lambda left, right: abs(left - right) <= 1)
    expected = [
        sorted(v for v, root in zip(values, roots) if root == component)
        for component in set(roots)
    ]
    assert groups(
        find_bucket_components(members_df, make_within_one_verifier())
    ) == sorted(g for g in expected if len(g) > 1)


def test_comparisons_are_linear_in_near_duplicate_cluster_size(
    spark, tiny_tasks, configure
):
    configure("spark.tillroll.llm.forestLinks", 100_000)
    comparison_counter = spark.sparkContext.accumulator(0)
    cluster_size = 3000
    rows = [
        (bucket, node, True, 40, 0)
        for bucket in range(3)
        for node in range(cluster_size)
    ]
    components_df = find_bucket_components(
        create_small_table(spark, [*rows, (0, -1, True, 40, 99)], MEMBERS_SCHEMA),
        make_within_one_verifier(comparison_counter),
    )
    assert groups(components_df) == [list(range(cluster_size))]
    assert comparison_counter.value < 5 * cluster_size
