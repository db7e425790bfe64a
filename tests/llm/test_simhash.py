import random
import re

import pyarrow as pa
import pytest
import xxhash

from liftwise.llm import simhash
from liftwise.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    corpus,
    make_edge_case_corpus,
    prose,
    simulate_large_tables,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    component_by_node = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                distances = {
                    i: (fingerprints[i] ^ fingerprints[node]).bit_count()
                    for i in fingerprints
                }
                stack += [i for i in fingerprints if distances[i] <= max_distance]
    return component_by_node


def assert_matches_brute_force(rows, texts: dict[int, str]) -> None:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    assert sorted((row.doc_id, row.fingerprint % 2**64) for row in rows) == sorted(
        fingerprints.items()
    )
    assert {row.doc_id: row.component_id for row in rows} == brute_force_components(
        fingerprints
    )


def test_groups_near_duplicates(spark):
    rng = random.Random(1)
    originals = [prose(rng, 900) for _ in range(10)]
    texts = originals + [f"{text} {prose(rng, 2)}" for text in originals * 3]
    texts += ["One TWO", "one\ttwo ", "ÉCOLE", "école", "a b c", "x y z x y z"]
    rows = simhash.mark_near_duplicates(corpus(spark, texts)).collect()
    assert_matches_brute_force(rows, dict(enumerate(texts)))
    assert len({row.component_id for row in rows}) < 20


@pytest.mark.parametrize(
    "distance, segments, cell_limit", [(3, 2, 60), (4, 2, 1024), (3, 4, 1024)]
)
def test_hamming_components_match_brute_force(spark, distance, segments, cell_limit):
    rng = random.Random(2)
    # A third of the fingerprints share their upper 32 bits, which creates a skewed bucket.
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    fingerprints += [0xFEDCBA98 << 32 | rng.getrandbits(32) for _ in range(150)]
    for _ in range(260):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = pa.array(fingerprints, pa.uint64()).view(pa.int64())
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(len(fingerprints)), "fingerprint": signed_fingerprints}
        )
    )
    rows = simhash.hamming_components(
        fingerprints_df, distance, segments, cell_limit
    ).collect()
    expected = brute_force_components(dict(enumerate(fingerprints)), distance)
    assert sorted((row.doc_id, row.component_id) for row in rows) == sorted(
        expected.items()
    )


def test_connected_components_handles_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((leaf, 1500) for leaf in range(1000, 2000))]
    links_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["node", "parent"])
    ).repartition(8)
    with simulate_large_tables(spark):
        actual = sorted(connected_components(links_df).collect())
    assert actual == [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in range(1001, 2000)
    ]


def test_handles_edge_case_rows(spark):
    rows = simhash.mark_near_duplicates(
        make_edge_case_corpus(spark, "fingerprint", "component_id")
    ).collect()
    assert_matches_brute_force(rows, EDGE_CASE_TEXTS)
    assert_extra_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert simhash.mark_near_duplicates(corpus(spark, [])).collect() == []
