import random
from fractions import Fraction

import numpy as np
import pytest

from tablegate.llm.components import find_connected_components
from tablegate.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tablegate.llm.kernels.incidence import Block, count_overlaps
from tablegate.llm.queries import near_duplicate_classes
from tests.helpers import assert_matches_sql, make_df, collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_words,
    replaced,
    read_sql_file,
    text,
    with_conflicting_columns,
)


def brute_force_jaccard_clusters(
    texts: list[str | None], length: int, threshold: str
) -> list[tuple]:
    tokenized_docs = [(body or "").encode().lower().split() for body in texts]
    shingle_sets = [
        (
            {
                tuple(w[start : start + length])
                for start in range(max(len(w) - length + 1, 1))
            }
            if w
            else set()
        )
        for w in tokenized_docs
    ]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= Fraction(threshold) * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "length, threshold, block_weight",
    [(5, "0.8", 1 << 17), (4, "0.85", 1500), (1, "0.3", 4000)],
)
def test_clusters_match_brute_force(any_size, length, threshold, block_weight):
    rng = random.Random(length)
    texts = [None, "", " \n", "Two words", "two WORDS", "words two", "one"]
    for group_id in range(12):
        words = generate_words(group_id, rng.choice([12, 60, 200]))
        for _ in range(80 if group_id == 0 else rng.randint(1, 12)):
            variant = replaced(
                words, *rng.sample(range(len(words)), rng.randint(0, 3))
            )[rng.randint(0, 1) :]
            texts.append(" ".join(variant + generate_words(99, 9) * rng.randint(0, 1)))
            words = variant if group_id % 2 and len(variant) > 6 else words
    clusters_df = cluster_near_duplicates(
        documents(any_size, texts), length, float(threshold), block_weight
    )
    assert collect_sorted_rows(clusters_df) == brute_force_jaccard_clusters(
        texts, length, threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    first = generate_words(1, 103)
    second = generate_words(2, 103)
    texts = [" ".join(words) for words in (first, first[:88], second, second[:87])]
    clusters_df = cluster_near_duplicates(documents(spark, texts), 4, 0.85)
    assert collect_sorted_rows(clusters_df) == [
        (0, 100, 0, 1),
        (1, 85, 0, 1),
        (2, 100, 2, 0),
        (3, 84, 3, 0),
    ]


def test_sample_corpus_clusters_match_reference_sql(spark, regular_data):
    assert_matches_sql(
        near_duplicate_classes(spark, regular_data),
        read_sql_file("near_duplicate_classes"),
        regular_data,
    )


def test_count_overlaps_sums_sparse_and_dense_columns():
    incidence_matrix = np.random.default_rng(0).random((500, 300)) < np.linspace(
        0, 0.2, 300
    )
    left = incidence_matrix[:200]
    right = incidence_matrix[200:]
    actual = count_overlaps(
        Block(200, *np.nonzero(left)), Block(300, *np.nonzero(right)), 300
    )
    assert (actual == left.astype(int) @ right.T.astype(int)).all()


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(200, 300)), (7, 7)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 300), 500]
    ]
    assert (
        collect_sorted_rows(
            find_connected_components(make_df(spark, "a bigint, b bigint", *edges))
        )
        == expected
    )


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    duplicate_text = text(1, 40)
    long_doc_words = generate_words(2, 200_000)
    texts = [
        duplicate_text,
        duplicate_text,
        duplicate_text,
        text(3, 40),
        " ".join(long_doc_words),
        " ".join(replaced(long_doc_words, 5)),
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None, 4, 4, None, 5, 6, 7, 8])
    )
    actual = collect_sorted_rows(
        cluster_near_duplicates(docs_df), "doc_id", "component_id", "n_links"
    )
    assert actual == [
        (None, None, 0),
        (None, 4, 2),
        (4, 4, 2),
        (4, 4, 2),
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 0),
        (8, 8, 0),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns,
        collect_sorted_rows(deduplicated_df, "doc_id"),
    ) == (docs_df.columns, [(None,), (4,), (5,), (7,), (8,)])
    assert cluster_near_duplicates(docs_df.limit(0)).isEmpty()
