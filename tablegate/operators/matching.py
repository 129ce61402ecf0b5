"""Match many prefixes or patterns against many keys using equi-joins instead of a cross join.

As in any join, duplicate input rows produce duplicate matches.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_like,
    right,
    size,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from tablegate.functions.paths import key_dirname, parent_folder
from tablegate.functions.patterns import (
    PatternLiterals,
    extract_wildcard_literals,
    wildcard_to_regex,
)
from tablegate.functions.values import prevent_inlining
from tablegate.operators.joins import join_lookup, can_prefilter, spread_join
from tablegate.sources.workspace import is_small, materialize, materialize_if_large

# Number of possible checksum values. Bounds each folder's checksum set regardless of its pattern count.
CHECKSUM_VALUES = 1024


def prefix_join(objects: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each object to the rows of ``prefixes`` in the same ``bucket`` whose ``prefix`` its key starts with.

    Non-matching pairs are never generated. For each ancestor folder of a key, look up the lengths of the
    prefixes that end in that folder, truncate the key to those lengths, and equi-join on the result.
    The number of lengths per folder is bounded by the length of the longest name in it.
    """
    object_key = col("object_key")
    prefixes = materialize_if_large(
        prefixes.withColumn("_anchor", key_dirname(col("prefix")))
    )
    prefix_lengths = prefixes.groupBy("bucket", "_anchor").agg(
        collect_set(length("prefix")).alias("_lengths")
    )
    probes = (
        ancestor_join(objects, object_key, prefix_lengths, "_anchor", ["bucket"])
        .withColumn("_length", explode("_lengths"))
        .where(col("_length") <= length(object_key))
        .select(
            *objects.columns,
            "_anchor",
            left(object_key, col("_length")).alias("prefix")
        )
    )
    return spread_join(probes, prefixes, ["bucket", "_anchor", "prefix"]).drop(
        "_anchor"
    )


def wildcard_join(
    objects: DataFrame,
    patterns: DataFrame,
    on: Sequence[str] = ("bucket",),
    text: str = "object_key",
) -> DataFrame:
    """Join each object to the rows of ``patterns`` whose wildcard ``pattern`` fully matches its ``text`` column."""
    pattern = col("pattern")
    return regex_join(
        objects,
        patterns,
        on,
        col(text),
        wildcard_to_regex(pattern),
        extract_wildcard_literals(pattern),
    )


def regex_join(
    rows: DataFrame,
    patterns: DataFrame,
    on: Sequence[str],
    text: Column,
    regex: Column,
    literals: PatternLiterals,
) -> DataFrame:
    """Join rows to the patterns that have the same ``on`` keys and whose regex matches ``text``.

    Works like :func:`prefix_join`, but joins on three substrings instead of one. The regex runs only on
    pairs that already match on the pattern's literal prefix (head), literal suffix (tail) and rarest
    middle literal, so even ``*2025-03-04*.csv`` is tested only against that day's CSV files. Patterns
    whose literals have the same shape share probe rows, so the number of probes per key does not grow
    with the number of patterns.

    Most probes match no pattern's literals. Each key therefore also looks up the checksums of those
    literals, and probes with any other checksum are filtered out before the shuffle.
    """
    literal_cols = ["_head", "_middle", "_tail"]
    checksum = pmod(xxhash64(*literal_cols), CHECKSUM_VALUES).cast("short")
    patterns = _index_patterns(patterns, on, regex, literals).withColumn(
        "_anchor", key_dirname(col("_head"))
    )
    # Extract only the substrings that start with the middle literal's first character.
    middle_regex = format_string(
        r"(?s)(?=(\Q%s\E.{%d}))", substring("_middle", 1, 1), length("_middle") - 1
    )
    shape = struct(
        length("_head").alias("_head_width"),
        when(col("_middle") != "", middle_regex).alias("_middle_finder"),
        length("_tail").alias("_tail_width"),
        substring("_tail", -1, 1).alias("_last_character"),
    )
    summary = [
        collect_set(shape).alias("_shapes"),
        collect_set(checksum).alias("_checksums"),
    ]

    middle_substrings = array_distinct(
        regexp_extract_all(text, col("_middle_finder"), 1)
    )
    head_width = col("_head_width")
    tail_width = col("_tail_width")
    probes = (
        _anchor_join(rows, text, patterns, on, summary)
        .select("*", inline("_shapes"))
        .where(
            text.endswith(col("_last_character"))
            & (head_width + tail_width <= length(text))
        )
        .where(head_width >= length("_anchor"))
        .withColumns(
            {"_head": left(text, head_width), "_tail": right(text, tail_width)}
        )
        .withColumn("_middle", explode(coalesce(middle_substrings, lit([""]))))
        .where(array_contains("_checksums", checksum))
        .select(*rows.columns, "_anchor", *literal_cols)
    )
    candidates = spread_join(probes, patterns, [*on, "_anchor", *literal_cols])
    return candidates.where(regexp_like(text, col("_regex"))).drop(
        "_anchor", "_regex", *literal_cols
    )


def _anchor_join(
    rows: DataFrame,
    text: Column,
    patterns: DataFrame,
    on: Sequence[str],
    summary: Sequence[Column],
) -> DataFrame:
    """Join each row to every ``_anchor`` folder that prefixes its text, with the ``summary`` aggregates of its patterns.

    If the anchors are too large to broadcast, :func:`ancestor_join` shuffles each row once per ancestor
    folder. In that case the lookup is done once per parent folder, so each row is shuffled only once.
    """
    anchors = materialize_if_large(patterns.groupBy(*on, "_anchor").agg(*summary))
    if is_small(rows) or can_prefilter(anchors, [*on, "_anchor"]):
        return ancestor_join(rows, text, anchors, "_anchor", on)

    anchor = col("_anchor")
    parent = col("_parent")
    # Safe to collect: the list is bounded by the longest anchor's length. Spark pushes the filter below the join.
    anchor_widths = anchors.agg(collect_set(length(anchor))).first()[0]
    has_anchor_width = length(anchor).isin(anchor_widths)
    if len(anchor_widths) <= 1:
        # At most one ancestor per row passes the filter, so a per-parent lookup would save nothing.
        return ancestor_join(rows, text, anchors, "_anchor", on).where(has_anchor_width)

    # Make the join key non-nullable, or Spark would recompute it for each null check.
    with_parent = rows.withColumn("_parent", coalesce(parent_folder(text), lit("")))
    parents = with_parent.select(*on, parent).distinct()
    ancestor_anchors = ancestor_join(parents, parent, anchors, "_anchor", on).where(
        has_anchor_width & (anchor != parent)
    )
    parent_anchors = anchors.withColumn("_parent", anchor)
    # A text ending in a slash can itself be the anchor of patterns that have no further literals.
    # Aggregate these anchors per parent, or each row would be joined to all of its siblings.
    anchor_only_patterns = patterns.where(
        (anchor != "") & (concat("_head", "_middle", "_tail") == anchor)
    )
    self_anchors = anchor_only_patterns.groupBy(
        *on, parent_folder(anchor).alias("_parent")
    ).agg(*summary)
    anchors_by_parent = ancestor_anchors.unionByName(parent_anchors).unionByName(
        self_anchors, allowMissingColumns=True
    )
    joined = spread_join(with_parent, anchors_by_parent, [*on, "_parent"])
    return joined.withColumn("_anchor", coalesce(anchor, text)).drop("_parent")


def _index_patterns(
    patterns: DataFrame, on: Sequence[str], regex: Column, literals: PatternLiterals
) -> DataFrame:
    """Add each pattern's regex, head, tail and the middle literal that is rarest among patterns with that head and tail."""
    index_cols = {
        "_head": literals.head,
        "_middles": literals.middles,
        "_tail": literals.tail,
        "_regex": regex,
    }
    compiled = prevent_inlining(
        struct(*(value.alias(name) for name, value in index_cols.items()))
    )
    has_multiple_middles = size("_middles") > 1
    observation = Observation()
    compiled_patterns = materialize(
        patterns.withColumn("_compiled", compiled)
        .select(*patterns.columns, "_compiled.*")
        .observe(observation, count_if(has_multiple_middles).alias("choices"))
    )
    default_middle = coalesce(get("_middles", 0), lit(""))
    if not observation.get["choices"]:
        return compiled_patterns.withColumn("_middle", default_middle).drop("_middles")

    group_keys = [*on, "_head", "_tail"]
    candidates = compiled_patterns.select(
        *group_keys, "_middles", explode("_middles").alias("_middle")
    )
    with_counts = spread_join(
        candidates.where(has_multiple_middles),
        candidates.groupBy(*group_keys, "_middle").count(),
        [*group_keys, "_middle"],
    )
    rarest_middle = F.min(struct("count", -length("_middle"), "_middle"))["_middle"]
    selected_middles = with_counts.groupBy(*group_keys, "_middles").agg(
        rarest_middle.alias("_middle")
    )
    joined = spread_join(
        compiled_patterns, selected_middles, [*group_keys, "_middles"], "left"
    )
    return materialize(
        joined.withColumn("_middle", coalesce("_middle", default_middle)).drop(
            "_middles"
        )
    )


def explode_ancestors(
    rows: DataFrame, path: Column, name: str, delimiter: str = "/"
) -> DataFrame:
    """Explode each row into one row per ancestor folder of ``path``, including the empty root, in column ``name``."""
    with_segments = rows.withColumn("_names", split(path, re.escape(delimiter)))
    levels = with_segments.select("*", posexplode("_names").alias("_level", "_name"))
    folder = concat_ws(delimiter, F.slice("_names", 1, col("_level")), lit(""))
    return levels.select(*rows.columns, folder.alias(name))


def ancestor_join(
    rows: DataFrame,
    path: Column,
    folders: DataFrame,
    folder: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the rows of ``folders`` that have the same ``on`` keys and whose ``folder`` is an ancestor of ``path``."""
    return join_lookup(explode_ancestors(rows, path, folder), folders, [*on, folder])
