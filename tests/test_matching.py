"""Test similarity search, connected components and digests against brute-force references."""

import hashlib
import math
import random
from itertools import combinations

import pytest

from ferrylane.operators.components import find_connected_components
from ferrylane.operators.digests import find_digest_mismatches
from ferrylane.operators.similarity import generate_candidate_pairs, find_similar_pairs
from tests.support import to_multiset


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "max_bucket_pairs"), [(1, 4096), (2, 4096), (2, 60)]
)
def test_similar_pairs_match_brute_force(frame, max_edits, max_bucket_pairs):
    rng = random.Random(max_bucket_pairs)

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", *"ab é😀"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    rows = [
        (n, n % 5 // 4, add_typos(rng.choice(["", "ab", "abéba"])), add_typos("a😀 ab"))
        for n in range(300)
    ]
    expected = []
    for a, b in combinations(rows, 2):
        distances = edit_distance(a[2], b[2]), edit_distance(a[3], b[3])
        if a[1] == b[1] and sum(distances) <= max_edits:
            expected.append((a[0], b[0], *distances))

    df = frame("id bigint, place int, name string, street string", *rows)
    pairs_df = find_similar_pairs(
        df, "id", ["place"], ["name", "street"], max_edits, max_bucket_pairs
    )
    assert to_multiset(
        pairs_df.select("a.id", "b.id", "name_distance", "street_distance")
    ) == to_multiset(expected)


def test_candidate_generation_stays_selective_with_long_common_suffix(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "0 AS block",
        "concat(left(md5(string(id)), 12), ' on the same long street') AS rest",
    )
    assert generate_candidate_pairs(df, max_edits=2).count() < math.comb(3000, 2) / 100


def test_connected_components_handle_long_chains_and_large_star_graphs(frame):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 10_000), 1500)
    chain_links = [(f"c{n // 2}", f"c{(n + 1) // 2}") for n in range(500)]
    star_links = [
        ("shared", rng.choice([None, f"r{rng.randrange(9000)}"])) for _ in range(500)
    ]
    random_links = [
        (f"r{rng.randrange(600)}", f"r{rng.randrange(600)}") for _ in range(490)
    ]
    null_links = [(None, None)] * 10
    rows = [
        (key, *links)
        for key, links in zip(ids, chain_links + star_links + random_links + null_links)
    ]

    components = {key: {key} for key in ids}
    for a, b in combinations(rows, 2):
        has_edge = any(x is not None and x == y for x, y in zip(a[1:], b[1:]))
        if has_edge and components[a[0]] is not components[b[0]]:
            merged = components[a[0]] | components[b[0]]
            components.update(dict.fromkeys(merged, merged))

    result_df = find_connected_components(
        frame("id bigint, x string, y string", *rows), "id", {"x": "x", "y": "y"}
    )
    assert to_multiset(result_df) == to_multiset(
        [(key, min(members), len(members)) for key, members in components.items()]
    )


@pytest.mark.parametrize("max_collected_bytes", [0, 100, 10**6])
def test_collected_and_streamed_digests_match(frame, max_collected_bytes):
    large_group = [f"é{n}" for n in range(25_000)]
    old = {
        "same": ["a"],
        "gone": [""],
        "swapped": ["a", "b"],
        "alike": ["a,b"],
        "large": large_group,
    }
    new = {
        "same": ["a"],
        "new": ["a"],
        "swapped": ["b", "a"],
        "alike": [*"ab"],
        "large": large_group[1:],
    }

    def build_lines_df(groups):
        rows = [
            (key, n, line)
            for key, group in groups.items()
            for n, line in enumerate(group)
        ]
        return frame("key string, position bigint, line string", *reversed(rows))

    def compute_digest(groups, key):
        return (
            hashlib.md5(",".join(groups[key]).encode()).hexdigest()
            if key in groups
            else None
        )

    expected = [
        (k, compute_digest(old, k), compute_digest(new, k))
        for k in ("gone", "new", "swapped", "large")
    ]
    assert to_multiset(
        find_digest_mismatches(
            build_lines_df(old), build_lines_df(new), max_collected_bytes
        )
    ) == to_multiset(expected)
