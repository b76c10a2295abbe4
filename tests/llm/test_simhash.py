import random
import re

import pytest
import xxhash

from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tillstream.llm import queries
from tillstream.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from tillstream.session import create_small_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


def test_fingerprints_match_reference(spark):
    texts = [
        "A",
        "a  B",
        "a b c",
        "a b c d",
        "É é",
        "a b c " * 9,
        "a b\x1cc\x85d",
        generate_text(70_000),
        "",
        None,
    ]
    expected = [
        (doc_id, signed(reference_fingerprint(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        compute_fingerprints(make_docs_df(spark, texts)),
        expected,
        "key.doc_id",
        "fingerprint",
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 256), (3, 8), (1, 4), (0, 4)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, bucket_size):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(50)}
    centre, variable_bits = rng.getrandbits(64), [0, 63, *rng.sample(range(1, 63), 22)]
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 9)))
        for _ in range(500)
    }
    for _ in range(40):
        centre ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([3, 3, 3, 4]))
        )
        fingerprints.add(centre)
    fingerprints = set(map(signed, fingerprints))
    edges_df = find_near_duplicate_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        bucket_size,
    )
    assert reference_components(
        fingerprints, collect_tuples(edges_df)
    ) == reference_components(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


def test_groups_edge_case_rows(spark):
    expected = [
        (doc_id, signed(fingerprint), *group)
        for doc_id, fingerprint, *group in expected_groups(make_edge_case_rows())
    ]
    assert_rows(find_near_duplicate_groups(make_edge_case_df(spark)), expected)


def test_keeps_one_row_per_group_even_with_exact_duplicates(spark):
    docs_df = make_edge_case_df(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df, [1, 4, 5, 6, 6, None, 7, -(2**63)], "doc_id")


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, sample_archive):
    rows = read_rows(sample_archive, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", *group)
        for doc_id, fingerprint, *group in expected_groups(rows)
    ]
    assert_rows(queries.simhash_groups(spark, sample_archive), expected)
