import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablegate.llm.kernels.automata import compile_template
from tablegate.llm.kernels.words import PUNCTUATION_TABLE, split_words
from tablegate.llm.license_scan import scan_licenses
from tablegate.llm.queries import license_labels
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.texts import documents, read_sql_file, text, with_conflicting_columns

ISC_LICENSE_TEXT = """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies."""
# Maps templates over single-letter words to equivalent character-level regular expressions.
TEMPLATE_TO_REGEX = {
    "a [b] c": "ab?c",
    "[a] (b|c a) {gap 0-2} c": "a?(b|ca).{0,2}c",
    "a {name 1-3} b [c [a|b b]]": "a.{1,3}b(c(a|bb)?)?",
    "a a": "aa",
}


@given(
    st.sampled_from(list(TEMPLATE_TO_REGEX)),
    st.lists(st.text("abc", max_size=12), min_size=1, max_size=3),
)
def test_compiled_template_matches_equivalent_regex(template, texts):
    concatenated = "".join(texts)
    end_offsets = [sum(map(len, texts[: n + 1])) for n in range(len(texts))]
    spans = [
        (start, stop)
        for start in range(len(concatenated))
        for stop in range(start + 1, min(end for end in end_offsets if end > start) + 1)
        if re.fullmatch(TEMPLATE_TO_REGEX[template], concatenated[start:stop])
    ]
    maximal_spans = [
        (a, b)
        for a, b in spans
        if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in spans)
    ]
    words = split_words([" ".join(body).encode() for body in texts], PUNCTUATION_TABLE)
    assert list(zip(*compile_template(template).matches(words))) == maximal_spans


@pytest.mark.parametrize(
    "template", ["", "[a]", "{name 1-2} a", "a [b", "a (b]", "a | b", "a {name}"]
)
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError):
        compile_template(template)


def test_license_match_requires_exact_mandatory_wording(spark):
    expected = {
        "Released under the MIT License.": ["mit"],
        "Released without the MIT License.": [],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "GNU General Public License as published by the Free Software Foundation, either version 3": [
            "gpl-3.0",
            "gpl",
        ],
        "the GNU Lesser General Public License v2.1": ["lgpl-2.1", "gpl"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        ISC_LICENSE_TEXT: ["isc"],
        ISC_LICENSE_TEXT.replace("and dis", "and/or dis").upper(): ["isc"],
        ISC_LICENSE_TEXT.replace("any purpose", "any noncommercial purpose"): [],
    }
    result_df = scan_licenses(documents(spark, list(expected))).select(
        "doc_id", "matches.label"
    )
    assert [labels for _, labels in collect_sorted_rows(result_df)] == list(
        expected.values()
    )


def test_sample_corpus_license_mentions_match_reference_sql(spark, regular_data):
    result_df = license_labels(spark, regular_data)
    assert_matches_sql(
        result_df.drop("labels", "score"),
        read_sql_file("license_mentions"),
        regular_data,
    )
    assert result_df.where(
        "score NOT BETWEEN 0 AND 1 OR (score > 0) != (labels != '')"
    ).isEmpty()


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    texts = [
        None,
        "",
        "cc by cc BY",
        "cc by cc BY",
        text(1, 200_000) + " All rights reserved.",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, ids=[None, 1, 2, 2, 3]))
    assert collect_sorted_rows(
        scan_licenses(docs_df).select(
            "doc_id", "n_words", "matches.start", "n_matched_words"
        )
    ) == [
        (None, 0, [], 0),
        (1, 0, [], 0),
        (2, 4, [0, 2], 4),
        (2, 4, [0, 2], 4),
        (3, 200_003, [200_000], 3),
    ]
    assert scan_licenses(docs_df.limit(0)).isEmpty()
