import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablegate.llm import passage_dedup
from tablegate.llm.corpus import BATCH_LIMIT
from tablegate.llm.kernels import chaining, seeds
from tablegate.llm.kernels.chaining import find_collinear_chains
from tablegate.llm.passage_dedup import remove_repeated_passages, find_repeated_passages
from tablegate.sources.datasets import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_words,
    replaced,
    text,
    with_conflicting_columns,
)


def collect_passages(spark, *texts: list[str]) -> list[list[tuple]]:
    found = find_repeated_passages(
        documents(spark, [" ".join(words) for words in texts])
    ).orderBy("doc_id")
    return [[passage[:4] for passage in row.passages] for row in found.collect()]


@given(
    st.sets(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=25)
)
def test_first_chain_has_the_best_score_of_the_quadratic_recurrence(anchors):
    best = {}
    for x, y in sorted(anchors):
        best[x, y] = 40 + max(
            [
                0,
                *(
                    score - (x - a) - (y - b)
                    for (a, b), score in best.items()
                    if a < x and b < y
                ),
            ]
        )
    chains = list(find_collinear_chains(list(anchors), 40))
    assert 40 * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        best.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)


@given(st.lists(st.lists(st.integers(-1, 1), max_size=25), min_size=2, max_size=5))
def test_equal_stretches_cover_all_that_any_source_has(texts):
    target, *sources = texts
    starts = np.arange(len(target) - 3)
    arrays = [np.array(words, np.int32) for words in texts]
    with mock.patch.object(seeds, "WORDS_AT_ONCE", 20):
        found = seeds.find_matching_segments(arrays[0], starts, arrays[1:], 4)
    known = [words[at : at + 4] for words in sources for at in range(len(words))]
    assert all(
        target[x : x + 4] == sources[source][y : y + 4] for x, source, y in found
    )
    expected = {
        x + step for x in starts if target[x : x + 4] in known for step in range(4)
    }
    assert {x + step for x, _, _ in found for step in range(4)} == expected


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 11)), min_size=1, max_size=60
    ),
    st.integers(1, 20),
)
def test_passages_are_those_of_aligning_in_full_from_each_anchor_to_the_next(
    steps, spacing
):
    target, source, anchors = [], [], []
    for word, edit in steps:
        anchors += [(len(target), len(source))] * (edit < 9)
        target += {9: [-1], 10: [], 11: [-1, word]}.get(edit, [word])
        source.append(word)

    def in_full(target, source, anchors):
        pieces = (
            (target[x:a], source[y:b], x, y)
            for (x, y), (a, b) in zip(anchors, anchors[1:])
        )
        return [block for piece in pieces for block in chaining.common_blocks(*piece)]

    arguments = target, source, anchors[::spacing] or [(0, 0)], 12, 0.8, 10
    with mock.patch.multiple(chaining, FEW_ANCHORS=0, _blocks_along=in_full):
        expected = list(chaining.find_aligned_passages(*arguments))
    assert list(chaining.find_aligned_passages(*arguments)) == expected


def test_only_the_ends_of_an_unedited_passage_need_aligning():
    words = list(range(1000))
    anchors = [(at, at) for at in range(10, 990, 5)]
    with mock.patch.object(
        chaining, "common_blocks", wraps=chaining.common_blocks
    ) as aligned:
        assert list(
            chaining.find_aligned_passages(words, words, anchors, 66, 0.8, 50)
        ) == [(0, 1000, 0, 1.0)]
    assert aligned.call_count <= 2


def test_texts_that_repeat_a_line_look_up_fewer_keys_than_they_have_words(spark):
    refrain = generate_words(0, 12) * 200
    with_first = passage_dedup._with_first
    counts = []

    def counting(rows):
        counts.append(rows.count())
        return with_first(rows)

    with mock.patch.object(passage_dedup, "_with_first", counting):
        found = find_repeated_passages(documents(spark, [" ".join(refrain)] * 2))
    assert collect_sorted_rows(found, "doc_id", "n_removed_words") == [
        (0, 0),
        (1, len(refrain)),
    ]
    assert sum(counts) < 2 * len(refrain)


def test_seeds_meet_across_many_stripes_and_the_batch_limit_is_put_back(spark):
    session = spark.newSession()
    passage = generate_words(0, 60)
    session.conf.set(BATCH_LIMIT, "4096")
    with mock.patch.object(passage_dedup, "STRIPE_BYTES", 50):
        found = collect_passages(session, *[passage] * 40)
    assert found == [[]] + [[(0, 0, 60, 0)]] * 39
    assert session.conf.get(BATCH_LIMIT) == "4096"


def test_fifty_words_are_a_passage_and_forty_nine_are_not(any_size):
    source = generate_words(0, 400)
    quotes = [
        generate_words(n, 30) + source[n : n + 49 + n % 2] + generate_words(100 + n, 30)
        for n in range(1, 41)
    ]
    expected = [[(0, 30, 80, n)] if n % 2 else [] for n in range(1, 41)]
    assert collect_passages(any_size, source, *quotes) == [[], *expected]


def test_edited_and_reordered_passages_are_found_to_their_ends(spark):
    source = generate_words(0, 400)
    edited = (
        replaced(source[:60], 12, 30, 47)
        + ["an", "insertion"]
        + source[60:100]
        + source[103:150]
    )
    swapped = source[300:400] + generate_words(2, 20) + source[200:280]
    found = collect_passages(
        spark, source, generate_words(1, 25) + edited + generate_words(3, 25), swapped
    )
    assert found == [[], [(0, 25, 174, 0)], [(0, 0, 100, 300), (0, 120, 200, 200)]]


def test_most_passages_with_a_word_in_twenty_changed_are_found(spark):
    draw = random.Random(5)
    sources = [generate_words(n, 120) for n in range(50)]
    found = collect_passages(
        spark,
        *sources,
        *(replaced(words, *draw.sample(range(120), 6)) for words in sources),
    )
    assert (
        sum(stop - start for passages in found for _, start, stop, _ in passages)
        > 0.95 * 50 * 120
    )


def test_short_passages_are_found_although_edits_leave_seeds_in_one_part_only(spark):
    # The edits are made up for the test. Only the first 21 words hold six unchanged ones in a row.
    sources = [generate_words(n, 56) for n in range(30)]
    found = collect_passages(
        spark, *sources, *(replaced(words, *range(21, 52, 5)) for words in sources)
    )
    assert [
        [(source, start) for source, start, _, _ in copy] for copy in found[30:]
    ] == [[(n, 0)] for n in range(30)]


def test_fifty_words_are_a_passage_with_ten_edits_and_not_with_eleven(spark):
    # The edits are made up for the test, and crowd at both ends.
    first = generate_words(0, 50)
    second = generate_words(1, 50)
    edits = (1, 3, 5, 7, 9, 40, 42, 44, 46, 48)
    found = collect_passages(
        spark, first, second, replaced(first, *edits), replaced(second, 11, *edits)
    )
    assert found == [[], [], [(0, 0, 50, 0)], []]


def test_a_passage_is_found_although_all_its_seeds_came_earlier_in_scraps(spark):
    passage = generate_words(0, 60)
    scraps = [passage[start : start + 30] for start in range(0, 31, 5)]
    assert collect_passages(spark, *scraps, passage, passage) == [[]] * 8 + [
        [(7, 0, 60, 0)]
    ]


@pytest.mark.parametrize(
    "edit", [["other"], ["two", "others"], []], ids=["replaced", "inserted", "deleted"]
)
def test_an_edited_copy_is_found_although_all_its_seeds_came_earlier_in_scraps(
    spark, edit
):
    passage = generate_words(0, 60)
    scraps = [passage[start : start + 30] for start in range(0, 31, 5)]
    # The edit is made up for the test, and lies in every seed's context.
    copy = passage[:30] + edit + passage[31:]
    assert collect_passages(spark, *scraps, passage, copy) == [[]] * 8 + [
        [(7, 0, len(copy), 0)]
    ]


def test_a_passage_is_found_although_all_but_one_of_its_words_came_earlier(any_size):
    texts, expected = [], []
    for n in range(20):
        passage = generate_words(n, 50)
        quotes = [passage[:-1], passage[1:], passage, passage]
        texts += [
            generate_words(100 + 4 * n + k, 20)
            + quote
            + generate_words(200 + 4 * n + k, 20)
            for k, quote in enumerate(quotes)
        ]
        expected += [[], [], [], [(4 * n + 2, 20, 70, 20)]]
    assert collect_passages(any_size, *texts) == expected


def test_a_run_of_one_word_goes_whole_although_the_earlier_run_is_shorter(spark):
    texts = [
        f"{text(n, 9)} {'echo ' * run}{text(10 + n, 9)}"
        for n, run in enumerate([49, 50, 333, 49])
    ]
    found = collect_sorted_rows(
        find_repeated_passages(documents(spark, texts)), "doc_id", "n_removed_words"
    )
    assert found == [(0, 0), (1, 0), (2, 333), (3, 0)]


def test_no_exact_repeat_is_left_in_texts_patched_from_scraps_and_periodic_runs(spark):
    draw = random.Random(11)
    stock = [generate_words(n, 150) for n in range(12)] + [
        generate_words(50 + n, n) * 150 for n in (1, 2, 3, 5, 9, 17)
    ]
    stock += [draw.choices("ab", [12, 1], k=150) for _ in range(4)]

    def scrap() -> list[str]:
        start = draw.randrange(80)
        return draw.choice(stock)[
            start : start + draw.randint(30, 62)
        ] + generate_words(draw.getrandbits(30), draw.randrange(3))

    texts = [
        [word for _ in range(draw.randint(1, 4)) for word in scrap()]
        for _ in range(400)
    ]
    first = {}
    for number, (words, passages) in enumerate(
        zip(texts, collect_passages(spark, *texts))
    ):
        removed = {
            place for _, start, stop, _ in passages for place in range(start, stop)
        }
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), number) < number:
                assert removed.issuperset(range(at, at + 50)), (number, at)
        assert all(
            source < number and words[x] == texts[source][y]
            for source, x, _, y in passages
        )


def test_cuts_keep_own_text_and_its_layout(spark):
    shared = text(0, 60)
    own = text(1, 12).replace(" ", "  ")
    texts = [
        f"{shared}\n{shared}",
        f"Intro.\n{shared.title()}\n{own}\n{shared}\n",
        "echo " * 300,
        "echo " * 300,
    ]
    found = collect_sorted_rows(
        find_repeated_passages(documents(spark, texts)),
        "doc_id",
        "n_removed_words",
        "text",
    )
    assert found == [
        (0, 0, texts[0]),
        (1, 120, f"Intro.\n{own}"),
        (2, 0, texts[2]),
        (3, 300, ""),
    ]


def test_every_exact_repeat_in_the_sample_corpus_is_removed_and_little_else(
    spark, regular_data
):
    docs = read_table(spark, regular_data, "documents")
    first, repeated = {}, {5: set(), 50: set()}
    for number, body in collect_sorted_rows(docs, "doc_id", "text"):
        words = body.encode().lower().split()
        for length, covered in repeated.items():
            for at in range(len(words) - length + 1):
                if (
                    first.setdefault(hash(tuple(words[at : at + length])), number)
                    < number
                ):
                    covered.update((number, place) for place in range(at, at + length))
    spans = collect_sorted_rows(
        find_repeated_passages(docs).selectExpr("doc_id", "inline(passages)"),
        "doc_id",
        "start",
        "stop",
    )
    removed = {
        (number, place) for number, start, stop in spans for place in range(start, stop)
    }
    assert repeated[50] <= removed
    assert len(removed - repeated[5]) < 0.03 * len(removed)


def test_odd_ids_long_texts_and_clashing_columns(spark):
    first, long = text(1, 60), text(2, 200_000)
    texts = [first, first, first + " end", None, "", long, "start " + long, first]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[3, 3, None, 4, 5, 6, 7, 8])
    )
    left = remove_repeated_passages(docs)
    assert left.columns == docs.columns
    expected = [
        (None, "end"),
        (3, first),
        (3, first),
        (4, None),
        (5, ""),
        (6, long),
        (7, "start"),
    ]
    assert collect_sorted_rows(left, "doc_id", "text") == expected
    assert find_repeated_passages(docs.limit(0)).isEmpty()
