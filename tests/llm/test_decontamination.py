import random
from itertools import combinations
from unittest import mock

import pytest

from tablegate.llm import decontamination
from tablegate.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_words,
    replaced,
    text,
    with_conflicting_columns,
)


def benchmark(spark, *items: tuple):
    return make_df(spark, "item_id bigint, text string", *items)


def brute_force_contamination(words: list[str], items: list[list[str]]) -> tuple:
    matched_item_ids, covered_positions = set(), set()
    for item_id, item in enumerate(items):
        width, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 1)
        for doc_start in range(len(words) - width + 1):
            for item_start in range(len(item) - width + 1):
                if (
                    width >= 8
                    and sum(
                        a != b
                        for a, b in zip(
                            words[doc_start : doc_start + width], item[item_start:]
                        )
                    )
                    <= max_mismatches
                ):
                    matched_item_ids.add(item_id)
                    covered_positions.update(range(doc_start, doc_start + width))
    return bool(matched_item_ids), sorted(matched_item_ids), len(covered_positions)


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_contamination_matches_brute_force_for_any_filter_size(any_size, filter_cells):
    rng = random.Random(0)
    items = [
        generate_words(n, size) for n, size in enumerate([5, 7, 8, 12, 13, 14, 30, 50])
    ] + [generate_words(7, 20)]
    tokenized_docs = []
    for doc_id in range(150):
        item = rng.choice(items)
        excerpt = replaced(
            item, *rng.sample(range(len(item)), rng.randint(0, len(item) // 3))
        )[rng.randint(0, 1) :]
        tokenized_docs.append(
            generate_words(100 + doc_id, rng.randint(0, 3))
            + excerpt
            + generate_words(300 + doc_id, rng.randint(0, 3))
        )
    with mock.patch.object(decontamination, "MAX_FILTER_CELLS", filter_cells):
        docs_df = documents(any_size, [" ".join(words) for words in tokenized_docs])
        result_df = find_contamination(
            docs_df, benchmark(any_size, *enumerate(map(" ".join, items)))
        )
    assert collect_sorted_rows(result_df) == [
        (doc_id, *brute_force_contamination(words, items))
        for doc_id, words in enumerate(tokenized_docs)
    ]


def test_matches_with_two_word_substitutions_but_not_three(spark):
    item = generate_words(0, 13)
    texts = [
        " ".join(replaced(item, *positions))
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, (1, " ".join(item)))
    )
    assert collect_sorted_rows(result_df.where("contaminated"), "doc_id") == [
        (doc_id,) for doc_id in range(78)
    ]


def test_short_item_matches_with_one_word_substitution_but_not_two(spark):
    items = [generate_words(size, size) for size in range(8, 13)]
    # The substituted words are synthetic test data.
    edits = [
        (item, positions)
        for count in (1, 2)
        for item in items
        for positions in combinations(range(len(item)), count)
    ]
    docs_df = documents(
        spark, [" ".join(replaced(item, *positions)) for item, positions in edits]
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, *enumerate(map(" ".join, items)))
    )
    assert collect_sorted_rows(result_df.where("contaminated"), "doc_id") == [
        (doc_id,) for doc_id in range(50)
    ]


def test_reports_items_below_minimum_length(spark, caplog):
    items_df = benchmark(spark, (1, text(1, 7)), (2, text(2, 8)), (3, None))
    find_contamination(documents(spark, ["clean"]), items_df)
    assert "2 benchmark items have fewer than 8 words" in caplog.text
    assert collect_sorted_rows(decontamination.find_skipped_items(items_df)) == [
        (1, 7),
        (3, 0),
    ]


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("#######",))


def test_handles_case_punctuation_null_and_duplicate_ids_long_texts_and_conflicting_columns(
    spark,
):
    item, null_id_item = text(1, 20), text(2, 20)
    items_df = with_conflicting_columns(
        benchmark(spark, (1, item), (1, item), (None, null_id_item), (2, None), (3, ""))
    )
    texts = [
        item.upper().replace(" ", ", "),
        null_id_item,
        null_id_item,
        f"{text(3, 200_000)} {item}",
        None,
        "",
        "clean",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None, 1, 1, 2, 3, 4, 1])
    )
    assert collect_sorted_rows(
        find_contamination(docs_df, items_df).where("contaminated"),
        "doc_id",
        "item_ids",
    ) == [
        (None, [1]),
        (1, []),
        (1, []),
        (2, [1]),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        [(1, "clean"), (3, None), (4, "")],
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 7
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
