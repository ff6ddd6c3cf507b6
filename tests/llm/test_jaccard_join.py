import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from nightledger.llm import queries, verification
from nightledger.llm.components import find_connected_components
from nightledger.llm.jaccard_join import JaccardJoin, choose_size_boundary
from nightledger.runtime import stage
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    components_of,
    documents,
    apply_random_edits,
    generate_text,
    build_shingles,
    meets_jaccard_threshold,
    add_conflicting_columns,
)


def generate_edge_case_texts() -> dict[int, str | None]:
    chain_words = generate_text("chain", 400).split()
    long_text = generate_text("long", 30_000)
    threshold_text = generate_text("edge", 104)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            apply_random_edits(generate_text("crowd", 150), seed, seed % 7)
            for seed in range(90)
        ),
        *(generate_text(seed, 5 + seed % 14, vocabulary=2) for seed in range(150)),
        *(
            f"{generate_text('footer', 30)} {generate_text(seed, 40)}"
            for seed in range(30)
        ),
        *(long_text, apply_random_edits(long_text, 0, 100)),
        *(
            threshold_text.upper(),
            threshold_text.rsplit(" ", 20)[0],
            threshold_text.split(" ", 21)[-1],
        ),
    ]
    doc_ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    return dict(zip(doc_ids, texts))


def brute_force_similar_pairs(texts: dict, percent: int = 80) -> tuple[dict, list]:
    shingles = {doc_id: build_shingles(text) for doc_id, text in sorted(texts.items())}
    return shingles, [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b], percent)
    ]


def expected_groups(texts: dict) -> list[tuple]:
    shingles, similar_pairs = brute_force_similar_pairs(texts)
    return [
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in components_of(shingles, similar_pairs).items()
    ]


@pytest.mark.parametrize("boundary", [None, 100])
def test_groups_match_brute_force_with_small_blocks(spark, at_scale, boundary):
    texts = generate_edge_case_texts()
    groups_df = JaccardJoin(boundary=boundary, block_sets=8).groups(
        documents(spark, texts.items())
    )
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(texts)


@pytest.mark.parametrize("percent, boundary", [(80, 0), (80, 90), (55, 8)])
def test_finds_all_pairs_on_both_sides_of_size_boundary(spark, percent, boundary):
    texts = generate_edge_case_texts()
    shingles, similar_pairs = brute_force_similar_pairs(texts, percent)
    join = JaccardJoin(percent, boundary=boundary, block_sets=16)
    pairs_df, members_df = join.pairs(documents(spark, texts.items()))
    representatives = dict(
        collect_sorted_tuples(members_df, "doc_id", "representative_id")
    )
    assert all(
        shingles[doc_id] == shingles[representatives[doc_id]] for doc_id in texts
    )
    assert collect_sorted_tuples(pairs_df) == [
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in similar_pairs
        if (representatives[a], representatives[b]) == (a, b)
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(sample_texts)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (None, text),
        (2, text),
        (2, text),
        (3, apply_random_edits(text, 0, 1)),
    ]
    rows += [(1, text), (1, other_text), (4, None), (5, None)]
    docs_df = add_conflicting_columns(documents(spark, rows), "component_id")
    deduped_df = JaccardJoin().drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id") == [
        (None,),
        (None,),
        (1,),
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert_conflicting_columns_preserved(deduped_df.collect())


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(documents(spark, [])).count() == 0


def test_size_boundary_is_chosen_by_cost():
    assert choose_size_boundary({}, 80) == 0
    assert choose_size_boundary({10: (5, 1), 100: (50, 1)}, 80) == 0
    assert choose_size_boundary({10: (1, 5), 100: (50, 1)}, 80) == 12
    assert choose_size_boundary({10: (1, 5), 100: (1, 50)}, 80) == 125


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    original_tiles = verification._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(verification, "_tiles", tiles_spy)
    near_duplicates = [
        (doc_id, apply_random_edits(generate_text("crowd", 200), doc_id, 1))
        for doc_id in range(400)
    ]
    groups_df = JaccardJoin(block_sets=8).groups(documents(spark, near_duplicates))
    assert collect_sorted_tuples(groups_df.select("component_id").distinct()) == [(0,)]
    assert sum(tile_row_counts) < len(near_duplicates)


def test_connected_components_of_long_chain_and_star_graphs(spark, at_scale):
    chain = random.Random(1).sample(range(10, 10**6), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2 * 10**6, -leaf) for leaf in range(200)),
        (5, 5),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), stage
    )
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.count_distinct("node"), F.count("*"))
        .toDF(*"abc")
    )
    assert collect_sorted_tuples(sizes_df) == [(-199, 200, 200), (min(chain), 59, 59)]


def test_hot_key_is_deduplicated_before_shuffle_and_deterministically(spark):
    text = generate_text("hot", 30)
    rows = [
        *((1, text, f"source {n % 7}") for n in range(300)),
        *[(None, text, "no id")] * 3,
    ]
    deduped_df = JaccardJoin().drop_near_duplicates(documents(spark, rows))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "row_number(), 1, Partial" in plan
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(None,)] * 3 + [(1,)]
    reordered_df = JaccardJoin().drop_near_duplicates(documents(spark, rows[::-1], 5))
    assert collect_sorted_tuples(reordered_df) == collect_sorted_tuples(deduped_df)
