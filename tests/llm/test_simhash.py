import random

import pytest
import xxhash

from tests.llm.texts import (
    documents,
    reference_components,
    keeps_extra_columns,
    make_text,
    add_typos,
)
from tillroll.llm import queries, simhash
from tillroll.sources.tables import create_small_table


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_sample_groups_match_brute_force(spark, sample_shop):
    ids, texts = zip(
        *sorted(
            spark.read.parquet(f"{sample_shop}/documents.parquet")[
                "doc_id", "text"
            ].collect()
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    roots = reference_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 3
    )
    expected = [
        (doc_id, f"{bits:016x}", ids[root])
        for doc_id, bits, root in zip(ids, fingerprints, roots)
    ]
    assert sorted(queries.simhash_groups(spark, sample_shop).collect()) == expected


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_linked_fingerprints_match_brute_force_components(
    spark, tiny_tasks, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(250):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints[:12]) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = sorted({bits - 2**63 for bits in fingerprints})

    components_df = simhash.link_fingerprints(
        create_small_table(spark, zip(nodes), "node bigint"), max_distance
    )
    actual = [
        dict(rows).get(node, node)
        for rows in [components_df.collect()]
        for node in nodes
    ]
    expected = reference_components(
        nodes, lambda left, right: hamming_distance(left, right) <= max_distance
    )
    assert [actual.index(component) for component in actual] == expected


def test_fingerprint_has_two_home_anchors_and_at_most_32_replicas(spark):
    nodes_df = spark.range(50).selectExpr("xxhash64(id) AS node")
    anchors_by_node = (
        simhash.explode_anchors(nodes_df, 3)
        .selectExpr("node", "int(is_home) AS home")
        .groupBy("node")
    )
    assert {
        tuple(row[1:]) for row in anchors_by_node.agg({"home": "sum"}).collect()
    } == {(2,)}
    assert max(row["count"] for row in anchors_by_node.count().collect()) == 32


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = make_text(70_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two WORDS"),
        (5, "two\twords"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
    ]
    rows += [
        (9, add_typos(long_text, 3, 1)),
        (10, make_text(30, 2)),
        (10, make_text(30, 2)),
        (None, "É"),
        (None, "alone"),
    ]
    docs_df = documents(spark, rows)

    actual = simhash.find_near_duplicate_groups(docs_df).collect()
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 7),
        (8, 8),
        (9, 8),
        (10, 10),
        (10, 10),
    ]
    pairs = [(row.doc_id, row.component_id) for row in actual]
    assert sorted(pairs, key=repr) == sorted(
        [*expected, (None, 6), (None, None)], key=repr
    )
    fingerprints = {row.doc_id: row.fingerprint % 2**64 for row in actual}
    assert (fingerprints[1], fingerprints[4], fingerprints[8]) == (
        0,
        plain_fingerprint("two words"),
        plain_fingerprint(long_text),
    )

    deduplicated = simhash.drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 1, 4, 6, 7, 8, 10]
    assert all(map(keeps_extra_columns, deduplicated))


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
