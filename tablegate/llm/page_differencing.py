"""Extract the main text of web pages by diffing each against its nearest neighbor on the same site.

Pages with similar URLs share a template, so lines that appear in both in the same order are treated as template
lines. This needs no site-specific rules, but it misses menus and ads that vary between pages, and it misclassifies
paragraphs shared by two articles. The HTML markup handles both cases: lines marked as boilerplate are removed
even if they are not shared, and shared lines are kept if they are among the article's own paragraphs.

Pairing and aligning pages shuffles only line hashes, and sorting is range-partitioned to handle sites of any size.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    regexp_extract,
    struct,
)
from xxhash import xxh3_64_intdigest

from tablegate.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    extract_host,
    bloom_filter_join,
    doc_key_columns,
    stored,
    text_bytes,
)
from tablegate.llm.kernels.alignment import common_blocks, common_prefix_length
from tablegate.llm.kernels.arrays import slice_batches, with_columns
from tablegate.llm.kernels.html_lines import BODY, CERTAIN, Page, parse_page
from tablegate.operators.ordering import with_row_number
from tablegate.sources.workspace import materialize

# A neighbor with the same title is a near-duplicate if less than this fraction of the text differs.
NEAR_DUPLICATE_RATIO = 0.1

INT64_LIST_TYPE = pa.list_(pa.int64())
OUTLINE_TYPE = pa.struct(
    {
        "title": pa.int64(),
        "marked": pa.bool_(),
        "lines": INT64_LIST_TYPE,
        "sizes": INT64_LIST_TYPE,
        "boxes": INT64_LIST_TYPE,
    }
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and the ``n_template_lines`` removed by diffing.

    Each article block becomes one line, with character references decoded and whitespace collapsed. Pages are
    sorted by path within each host, and each is diffed against the adjacent page with the longer common path
    prefix, or the previous page on a tie. Near-duplicates of the same article are skipped as neighbors.

    A page with no neighbor, such as one with a null URL, is cleaned using only its markup. Null or empty HTML
    produces empty text, and long pages are parsed in full. IDs may be null, and duplicate rows produce identical
    results. Other columns are ignored, and empty input produces empty output.
    """
    columns = [col("page_id").cast("long"), col("url").cast("string")]
    keyed_df = pages.select(
        *doc_key_columns("page_id", ["url", "html"]), *columns, text_bytes("html")
    )
    joined_df = bloom_filter_join(keyed_df, _find_template_lines(keyed_df), "left")
    return joined_df.mapInArrow(
        _render_main_text,
        "page_id bigint, url string, text string, n_template_lines bigint",
    )


@stored
def _find_template_lines(pages: DataFrame) -> DataFrame:
    """Return one row per page that has template lines, with their indices in the ``deleted`` column."""
    path = regexp_extract("url", r"^(?:[^/?#]*//)?[^/?#]*([^#]*)", 1).cast("binary")
    with_host_df = pages.select(
        *DOC_KEY, extract_host(col("url")).alias("host"), path.alias("path"), "html"
    ).dropna(subset="host")
    schema = f"""
        {DOC_KEY_SCHEMA}, host string, path binary,
        outline struct<title: bigint, marked: boolean, lines: array<bigint>, sizes: array<bigint>, boxes: array<bigint>>
    """
    outlines_df = materialize(
        with_host_df.mapInArrow(_extract_outlines, schema).dropDuplicates(DOC_KEY)
    )
    ranked_df = materialize(
        with_row_number(outlines_df, ["host"], ["path", *DOC_KEY], "rank")
    )

    rank_offset = col("step")
    neighbors_df = (
        ranked_df.withColumn("step", explode(lit([-1, 1])))
        .groupBy("host", (col("rank") - rank_offset).alias("rank"))
        .agg(
            collect_list(
                struct(rank_offset, "path", "outline.title", "outline.lines")
            ).alias("neighbours")
        )
    )
    paired_df = ranked_df.join(neighbors_df, ["host", "rank"]).select(
        *DOC_KEY, "path", "outline", "neighbours"
    )
    return paired_df.mapInArrow(_diff_pages, f"{DOC_KEY_SCHEMA}, deleted array<bigint>")


def _parse_pages(batch: pa.RecordBatch) -> list[Page]:
    return [
        parse_page(html.decode(errors="replace")) for html in batch["html"].to_pylist()
    ]


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _render_main_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def render_page(page: Page, deleted: set[int]) -> str:
        return "\n".join(
            line.text
            for i, line in enumerate(page.lines)
            if not line.is_furniture and i not in deleted
        )

    for batch in slice_batches(batches, "html"):
        deleted = [
            set(line_indices or ()) for line_indices in batch["deleted"].to_pylist()
        ]
        yield with_columns(
            batch.select(["page_id", "url"]),
            text=pa.array(map(render_page, _parse_pages(batch), deleted), pa.string()),
            n_template_lines=pa.array(map(len, deleted), pa.int64()),
        )


def _extract_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the page features needed for diffing. Boilerplate lines are included in alignment but have size 0."""

    def build_outline(page: Page) -> tuple:
        hashes = [_hash(f"{line.tag} {line.text}") for line in page.lines]
        sizes = [0 if line.is_furniture else len(line.text) for line in page.lines]
        return (
            _hash(page.title),
            page.marks_article,
            hashes,
            sizes,
            [line.box for line in page.lines],
        )

    for batch in slice_batches(batches, "html"):
        yield with_columns(
            batch.drop_columns("html"),
            outline=pa.array(map(build_outline, _parse_pages(batch)), OUTLINE_TYPE),
        )


def _diff_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["path"], batch["outline"], batch["neighbours"])
        deleted = [
            _find_lines_to_delete(*(value.as_py() for value in row)) for row in rows
        ]
        result_batch = with_columns(
            batch.select(DOC_KEY), deleted=pa.array(deleted, INT64_LIST_TYPE)
        )
        yield result_batch.filter(pa.array(map(bool, deleted), pa.bool_()))


def _find_lines_to_delete(
    path: bytes, outline: dict, neighbors: list[dict]
) -> list[int]:
    for neighbor in sorted(
        neighbors,
        key=lambda candidate: (
            -common_prefix_length(path, candidate["path"]),
            candidate["step"],
        ),
    ):
        shared_mask = [False] * len(outline["lines"])
        for start, _, size in common_blocks(outline["lines"], neighbor["lines"]):
            shared_mask[start : start + size] = [True] * size
        lines, unshared_sizes = (
            list(zip(outline["boxes"], outline["sizes"], shared_mask)),
            Counter(),
        )
        for container, size, is_shared in lines:
            if size and not is_shared:
                unshared_sizes[container] += size
        if unshared_sizes and (
            outline["title"] != neighbor["title"]
            or unshared_sizes.total() >= NEAR_DUPLICATE_RATIO * sum(outline["sizes"])
        ):
            article_containers = {
                CERTAIN,
                *(
                    unshared_sizes
                    if outline["marked"]
                    else [max(unshared_sizes, key=unshared_sizes.get)]
                ),
            } - {BODY}
            return [
                i
                for i, (container, size, is_shared) in enumerate(lines)
                if is_shared and size and container not in article_containers
            ]
    return []
