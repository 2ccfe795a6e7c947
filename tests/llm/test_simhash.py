import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    words,
)
from trackform.llm import queries
from trackform.llm.components import connected_components
from trackform.llm.simhash import Ring, drop_near_duplicates, near_duplicate_groups
from trackform.sources.tables import create_small_dataframe


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def brute_force_groups(rows, max_distance=4):
    fingerprints = [reference_simhash(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    groups = reference_components(range(len(rows)), edges).values()
    group_doc_ids = [{rows[n][0] for n in group} - {None} for group in groups]
    return [
        (row[0], fingerprint, min(doc_ids, default=None))
        for row, fingerprint, doc_ids in zip(rows, fingerprints, group_doc_ids)
    ]


def make_near_duplicate_chains(seed):
    """Return shuffled rows forming chains in which consecutive texts differ by one word."""
    rng, texts = random.Random(seed), []
    for chain_length in (150, 40, 5, 2, 1):
        tokens = words(rng, 200)
        for _ in range(chain_length):
            tokens[rng.randrange(len(tokens))] = random_text(rng, 1)
            texts.append(" ".join(tokens))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 1024), (4, 2), (7, 16), (0, 1024)]
)
def test_groups_match_brute_force(spark, max_distance, block_size):
    rows = make_near_duplicate_chains(1) + list(enumerate(EDGE_CASE_TEXTS, -20))
    rows += [
        rows[3],
        (None, rows[4][1]),
        (None, "only under a null id"),
        (5, "same id, other text"),
    ]
    docs = make_documents_df(spark, rows, extra=("fingerprint", "first", "text_hash"))
    actual = near_duplicate_groups(
        docs, max_distance=max_distance, block_size=block_size
    ).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ]
    assert sort_rows(unsigned) == sort_rows(brute_force_groups(rows, max_distance))


@pytest.mark.parametrize("segments", range(5, 11))
def test_near_duplicate_pairs_share_a_key_and_pass_chain_filter(segments):
    ring = Ring(segments, 4)
    rng = random.Random(segments)
    keys, chains = ring.keys(), ring.chains()

    def is_candidate_pair(n_bits, use_chains=True):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), n_bits))
        return any(
            not diff_bits & int(mask)
            and all(
                (diff_bits & int(masks[start])).bit_count() <= limit
                for masks, limit in chains * use_chains
            )
            for start, mask in keys
        )

    assert all(is_candidate_pair(rng.randint(0, 4)) for _ in range(3000))
    assert sum(is_candidate_pair(8) for _ in range(2000)) < sum(
        is_candidate_pair(8, False) for _ in range(2000)
    )


def test_larger_tables_get_longer_keys():
    segment_counts = [Ring.for_size(10**power, 4).segments for power in (3, 7, 9, 11)]
    assert segment_counts == [6, 6, 7, 8]


def test_connected_components_span_multiple_blocks(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(120)] + [(-(2**63), n) for n in range(200, 300)]
    edges += [(rng.randrange(400, 520), rng.randrange(400, 520)) for _ in range(70)]
    edges = [(a, b) for a, b in edges if a != b]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long"), block_links=60
    )
    labels = dict(components_df.collect())
    for node, component in reference_components(
        {node for edge in edges for node in edge}, edges
    ).items():
        assert {other for other in labels if labels[other] == labels[node]} == component


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b = (random_text(random.Random(seed), 80) for seed in (3, 4))
    rows = [
        (9, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (7, None),
        (8, ""),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows, extra=("_spare0", "a.b"))
    )
    expected = [(2, text_a), (None, text_b), (7, None)]
    assert sort_rows(deduped_df.collect()) == sort_rows(
        row + ("mine", "mine") for row in expected
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    rows = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force_groups(rows)
    ]
    assert sort_rows(queries.simhash_groups(spark, small_data).collect()) == sort_rows(
        expected
    )
