"""Test SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from hypocaust.llm import queries
from hypocaust.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_data_dir,
    connected_components,
)

pytestmark = pytest.mark.side_by_side


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = ("01"[2 * votes.count("1") > len(hashes)] for votes in zip(*hashes))
    return int("0" + "".join(bits), 2)


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def test_sample_corpus_matches_reference(spark):
    docs = queries.read_table(spark, sample_data_dir(), "documents").collect()
    fingerprints = {doc.doc_id: fingerprint(doc.text) for doc in docs}
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(fingerprints, 4).items()
    }
    assert set(queries.simhash_groups(spark, sample_data_dir()).collect()) == expected


def test_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 100_000),
        random_text(1, 99_990).upper(),
        "a b c d e",
    ]
    rows = sorted(group_near_duplicates(documents(spark, texts)).collect())
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == list(fingerprints.values())
    assert [row.component_id for row in rows] == list(
        brute_force_components(fingerprints, 4).values()
    )
    assert rows[-2].component_id == rows[-3].doc_id


@pytest.mark.parametrize(
    ("ring", "block_rows"),
    [
        (SegmentRing(4), 1000),
        (SegmentRing(4, indexed=1), 5),
        (SegmentRing(7, indexed=2), 9),
    ],
)
def test_bucket_splitting_preserves_connected_components(spark, ring, block_rows):
    rng, fingerprints = random.Random(3), []
    for size in [40] + [2] * 300:
        group = [rng.getrandbits(64)]
        while len(group) < size:
            flipped_bits = rng.sample(
                range(64), ring.max_distance + (rng.random() < 0.3)
            )
            group.append(rng.choice(group[:3]) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints += group
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in enumerate(fingerprints)
    ]
    df = spark.createDataFrame(signed_rows, "id long, fingerprint long")
    actual = group_fingerprints(df, ring, block_rows).select("id", "component_id")
    assert dict(actual.collect()) == brute_force_components(
        dict(enumerate(fingerprints)), ring.max_distance
    )


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    text_a, text_b, text_c = (random_text(seed, 30) for seed in range(3))
    rows = [(2, text_a, 9, 9), (2, text_a, 9, 9), (3, text_a, 3, 3)]
    rows += [(None, text_b, 1, None), (4, text_c, 0, 0)]
    docs = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, component_id int, row int")
    groups = group_near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(groups, key=str) == [(2, 2), (2, 2), (3, 2), (4, 4), (None, None)]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.collect(), key=str) == [rows[0], rows[4], rows[3]]


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
