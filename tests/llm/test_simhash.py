import random
import re
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import to_multiset, configured, get_data_dir, create_df
from tillhouse.llm import queries
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_groups(fingerprints, max_distance=3):
    unvisited, groups = set(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                other
                for other in unvisited
                if (other ^ member).bit_count() <= max_distance
            }
            group += neighbours
            unvisited -= neighbours
        groups.append(frozenset(group))
    return groups


def reference_group_rows(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for group in reference_groups(fingerprint for _, fingerprint in doc_fingerprints):
        members = [row for row in doc_fingerprints if row[1] in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, component_id) for member in members)


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(3, 512), (3, 40), (1, 512), (6, 512)]
)
def test_index_has_no_false_negatives_or_false_positives(
    spark, max_distance, cell_size
):
    rng, fingerprints = random.Random(5), set()
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(fingerprint)
            byte_positions = rng.sample(range(8), max_distance + rng.randint(0, 1))
            fingerprint ^= sum(
                1 << 8 * position + rng.randrange(8) for position in byte_positions
            )
    cluster_bits = rng.sample(range(64), 28)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(cluster_bits, 3)) ^ 2**63 for _ in range(200)
    }

    signed_df = create_df(
        spark, "fingerprint bigint", [(fp - 2 * (fp & 2**63),) for fp in fingerprints]
    )
    components = defaultdict(set)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        for row in find_fingerprint_components(
            signed_df, max_distance, cell_size
        ).collect():
            components[row.component].add(row.fingerprint % 2**64)
    expected = {
        group
        for group in reference_groups(fingerprints, max_distance)
        if len(group) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_edge_case_groups_match_reference(spark):
    groups = find_near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ]
    assert to_multiset(unsigned_rows) == to_multiset(
        reference_group_rows(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3_000)
    near_duplicates = [(100 + i, f"{long_text} extra{i % 5}") for i in range(40)]
    docs = documents(spark, EDGE_CASE_ROWS + near_duplicates)
    expected = [
        EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 6, 7, 8, 10, 11, 14)
    ] + near_duplicates[:1]
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(documents(spark, expected))


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_groups_query_matches_all_pairs_comparison(spark):
    data_dir = get_data_dir("sf0.01")
    expected = reference_group_rows(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
