from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import near_duplicates
from lotwise.llm.components import merge_connected_labels
from lotwise.llm.minhash import SimilarityConfig, prune_candidates
from lotwise.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from lotwise.llm.workspace import workspace
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_df,
    make_edge_case_rows,
    assert_rows_preserved,
    make_text,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def assert_matches_all_pairs(spark, rows, **options):
    shingle_sets, components = {row: shingles(row[1]) for row in rows}, {
        row: {row} for row in rows
    }
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    result_rows = assert_rows_preserved(
        group_near_duplicates(documents(spark, rows), **options), rows
    )
    for row in result_rows:
        key = (row.doc_id, row.text)
        min_doc_id = min(
            (doc_id for doc_id, _ in components[key] if doc_id is not None),
            default=None,
        )
        assert (row.n_shingles, row.component_id) == (
            len(shingle_sets[key]),
            min_doc_id,
        )
        assert row.kept == (row.doc_id == min_doc_id)
    return {row.doc_id: row.component_id for row in result_rows}


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_grouping_handles_edge_cases_thresholds_chains_and_long_texts(spark):
    long_text = make_text("long", 80_000)
    rows = [
        *make_edge_case_rows(),
        (20, make_numbered_words(0, 104)),
        (21, make_numbered_words(0, 79)),
        (22, make_numbered_words(0, 104, "v")),
        (23, make_numbered_words(0, 78, "v")),
        (24, "ONE\n"),
        (25, "one one"),
        (26, long_text),
        (27, apply_random_edits(long_text, 27, 100)),
        (28, f"{long_text[: len(long_text) // 2]} {make_text('other half', 40_000)}"),
        *((60 - n, make_numbered_words(10 * n, 10 * n + 100, "c")) for n in range(25)),
    ]
    component_ids = assert_matches_all_pairs(spark, rows)
    assert [component_ids[n] for n in (21, 23, 24, 25, 27, 28, 60)] == [
        20,
        23,
        4,
        25,
        26,
        28,
        36,
    ]


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the node count of each tile, with one list per candidate search pass."""
    sizes = []
    original_links = near_duplicates._CandidateSearch._links

    def record_tile_sizes(search, tiles):
        sizes.append([row[1] for row in tiles.groupBy("tile").count().collect()])
        return original_links(search, tiles)

    monkeypatch.setattr(near_duplicates._CandidateSearch, "_links", record_tile_sizes)
    return sizes


def test_large_buckets_are_tiled_without_losing_edges(spark, tile_sizes):
    base_text = make_text("base", 120)
    rows = [(n, apply_random_edits(base_text, n, 1 + n % 4)) for n in range(150)]
    rows += [
        (200 + n, apply_random_edits(rows[4 * n + 3][1], f"again{n}", 1))
        for n in range(10)
    ]
    rows += [(300 + n, make_text("copy", 50)) for n in range(80)]
    component_ids = assert_matches_all_pairs(spark, rows, block_nodes=12)
    assert 5 < len(set(component_ids.values())) < 100
    assert all(len(sizes) > 10 and max(sizes) < 48 for sizes in tile_sizes)


@pytest.mark.parametrize(
    "own_words", [[20] * 240, [2, 16, 17, 31, 32] + [18, 25, 30, 50] * 60]
)
def test_templated_documents_avoid_all_pairs_comparison(spark, tile_sizes, own_words):
    template = make_numbered_words(0, 104)
    rows = [
        (n, f"{template} {make_numbered_words(0, k, f'p{n}w')}")
        for n, k in enumerate(own_words)
    ]
    assert_matches_all_pairs(spark, rows, block_nodes=8)
    assert sum(tile_sizes[1]) < 12 * len(rows)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = make_text("text", 100)
    rows = [
        (2, text, "b"),
        (2, text, "a"),
        (2, apply_random_edits(text, 1, 1), "c"),
        (3, text, "d"),
    ]
    rows += [
        (4, None, "e"),
        (4, None, "e"),
        (5, "", "f"),
        (None, make_text("own", 9), None),
    ]
    docs = make_df(spark, rows, "doc_id LONG, text STRING, row STRING")
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert sorted(str(row.doc_id) for row in deduplicated_rows) == [
        "2",
        "4",
        "5",
        "None",
    ]
    assert set(deduplicated_rows) <= set(rows)
    assert set(drop_near_duplicates(docs.orderBy("row")).collect()) == set(
        deduplicated_rows
    )


def test_pruning_bounds_match_beta_posterior():
    config = SimilarityConfig(miss_probability=1e-3)
    grid = (np.arange(200_000) + 0.5) / 200_000

    def posterior(matches, n):
        density = np.exp(matches * np.log(grid) + (n - matches) * np.log1p(-grid))
        return density[grid >= 0.75].sum() / density.sum()

    bounds = config.looks()
    for n, min_matches in bounds:
        assert (
            posterior(min_matches - 1, n)
            < 1e-3 / len(bounds)
            <= posterior(min_matches, n)
        )


@pytest.mark.parametrize("n_shared, survive", [(150, True), (80, False)])
def test_signatures_estimate_jaccard_and_prune_only_dissimilar_pairs(n_shared, survive):
    config = SimilarityConfig()
    texts = [
        make_numbered_words(0, n + 4, f"p{pair}w")
        for pair in range(200)
        for n in (200, n_shared)
    ]
    signature_bytes = config.sketch(pa.array(texts))["signature"]
    signatures = np.frombuffer(b"".join(signature_bytes), "<u2").reshape(len(texts), -1)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    jaccard = n_shared / 200
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.std() == pytest.approx(
        math.sqrt(jaccard * (1 - jaccard) / 240), rel=0.2
    )
    bounds = config.looks()
    for row in range(0, len(texts), 2):
        assert (
            len(prune_candidates(signatures, row, np.array([row + 1]), bounds))
            == survive
        )


def test_labels_merge_along_long_paths(spark):
    nodes = random.Random(0).sample(range(1000), 81)
    paths = nodes[:50], nodes[50:80], nodes[80:]
    edges_df = make_df(
        spark,
        [edge for path in paths for edge in zip(path, path[1:])],
        "a LONG, b LONG",
    )
    nodes_df = make_df(spark, zip(nodes, nodes), "node LONG, label LONG")
    with workspace(spark) as work:
        labels = {
            row.node: row.label
            for row in merge_connected_labels(nodes_df, edges_df, work).collect()
        }
    for path in paths:
        assert len({labels[node] for node in path}) == 1 and labels[path[0]] in path
