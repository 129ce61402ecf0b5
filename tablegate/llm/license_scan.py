"""Detect license texts and notices by exact template matching.

Changing one word can change a license's meaning, so there is no fuzzy matching. A template marks which wording
is optional or replaceable, and everything else must match word for word.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.corpus import doc_id, text_bytes
from tablegate.llm.kernels.arrays import slice_batches, with_columns
from tablegate.llm.kernels.automata import Automaton, compile_template
from tablegate.llm.kernels.spans import merged
from tablegate.llm.kernels.words import PUNCTUATION_TABLE, split_words
from tablegate.llm.license_templates import TEMPLATES

MATCHES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "label": pa.string()})
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, license ``matches`` and the ``n_matched_words`` they cover.

    ``templates`` holds ``(label, markup)`` pairs. Each match is a label and a zero-based word range, where words
    are split on non-alphanumeric ASCII characters. Matches from different templates may overlap or coincide;
    all are returned, sorted by position and label.

    Null or empty text has no words. Long texts are scanned in full, in a single pass with no shuffle. IDs are
    passed through unchanged, so null IDs and duplicate rows are allowed. Other columns are ignored, and empty
    input produces empty output.
    """
    automata = [(label, compile_template(markup)) for label, markup in templates]
    schema = """
        doc_id bigint, n_words bigint, matches array<struct<start: bigint, stop: bigint, label: string>>,
        n_matched_words bigint
    """
    return docs.select(doc_id(), text_bytes()).mapInArrow(
        partial(_match_templates, automata=automata), schema
    )


def _match_templates(
    batches: Iterable[pa.RecordBatch], automata: list[tuple[str, Automaton]]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"].to_pylist(), PUNCTUATION_TABLE)
        matches = [set() for _ in range(len(batch))]
        for label, automaton in automata:
            starts, stops = automaton.matches(words)
            doc_offsets = words.offsets[words.text[starts]]
            for doc_index, start, stop in zip(
                words.text[starts],
                (starts - doc_offsets).tolist(),
                (stops - doc_offsets).tolist(),
            ):
                matches[doc_index].add((start, stop, label))
        matched_word_counts = [
            sum(
                stop - start
                for start, stop in merged(match[:2] for match in doc_matches)
            )
            for doc_matches in matches
        ]
        yield with_columns(
            batch.select(["doc_id"]),
            n_words=words.counts,
            matches=pa.array(map(sorted, matches), MATCHES_TYPE),
            n_matched_words=pa.array(matched_word_counts, pa.int64()),
        )
