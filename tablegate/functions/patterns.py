"""Convert columns of shell wildcards and path globs to regular expressions and join keys.

``*`` matches any text, ``?`` matches one code point, and ``[abc]``, ``[a-c]`` and ``[!abc]`` match one code point
in or outside a character class. Everything else, including an unclosed ``[``, is literal. Matching is case-sensitive.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from tablegate.functions.paths import strip_prefix

# A leading "]" in a character class is a literal member. In a glob, a class cannot span path segments.
_WILDCARD_CHAR_CLASS = r"\[!?+\]?+[^\]]*+\]"
_GLOB_CHAR_CLASS = r"\[!?+\]?+[^\]/]*+\]"


class PatternLiterals(NamedTuple):
    """Literal substrings present in every match of a pattern. Parts the pattern lacks are empty."""

    head: Column
    middles: Column
    tail: Column


def wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard to a regex that matches the entire string. ``*`` also matches ``/``."""
    return concat(lit(r"(?s)\A"), _translate_to_regex(pattern, any_char=".", end=r"\z"))


def glob_to_regex(pattern: Column, recursive: Column) -> Column:
    """Convert a glob to a regex that matches ``key + "/"`` when the glob matches the key or an ancestor folder.

    Each segment matches one non-empty name. Hidden names only match segments that start with a dot.
    When ``recursive`` is true, a ``**`` segment matches any number of non-hidden names.
    """

    def segment_to_regex(segment: Column) -> Column:
        guard = when(segment.startswith("."), "").otherwise("(?![./])")
        name_regex = concat(
            guard, _translate_to_regex(segment, any_char="[^/]", end="/")
        )
        return when(recursive & (segment == "**"), "(?:[^./][^/]*+/)*").otherwise(
            name_regex
        )

    return concat(
        lit(r"\A"), array_join(transform(split(pattern, "/"), segment_to_regex), "")
    )


def extract_wildcard_literals(pattern: Column) -> PatternLiterals:
    """Extract the literal prefix, inner substrings and suffix shared by every match of a wildcard."""
    return _extract_literals(regexp_replace(pattern, _WILDCARD_CHAR_CLASS, "?"))


def extract_glob_literals(pattern: Column) -> PatternLiterals:
    """Extract the literals shared by every string that :func:`glob_to_regex` matches. Matches may have any suffix."""
    simplified_pattern = concat(
        regexp_replace(pattern, _GLOB_CHAR_CLASS, "?"), lit("/*")
    )
    # "**" can match zero segments, so its trailing slash is not a required literal.
    return _extract_literals(replace(simplified_pattern, lit("**/"), lit("*")))


def _extract_literals(simplified_pattern: Column) -> PatternLiterals:
    star_pattern = replace(simplified_pattern, lit("?"), lit("*"))
    prefix = substring_index(star_pattern, "*", 1)
    remainder = strip_prefix(star_pattern, prefix)
    inner_literals = regexp_extract_all(remainder, lit(r"[^*]++(?=\*)"), 0)
    return PatternLiterals(
        prefix, array_distinct(inner_literals), substring_index(remainder, "*", -1)
    )


def _translate_to_regex(pattern: Column, any_char: str, end: str) -> Column:
    # Each star opens an atomic group that extends to the next star. The earliest match of each group
    # is always sufficient, so patterns with many stars cannot cause catastrophic backtracking.
    def token_to_regex(token: Column) -> Column:
        return (
            when(token.startswith("*"), f")(?>{any_char}*?")
            .when(token == "?", any_char)
            .when(
                token.startswith("[") & (token != "["),
                concat(_char_class_lookahead(token), lit(any_char)),
            )
            .otherwise(_escape_regex(token))
        )

    tokens = regexp_extract_all(
        pattern, lit(rf"\*++|{_WILDCARD_CHAR_CLASS}|[^*?\[]++|[?\[]"), 0
    )
    return concat(
        lit("(?>"), array_join(transform(tokens, token_to_regex), ""), lit(f"{end})")
    )


def _char_class_lookahead(token: Column) -> Column:
    """Build a lookahead asserting that the next code point matches a character class."""

    def to_alternative(member: Column) -> Column:
        low = substring(member, 1, 1)
        high = substring(member, -1, 1)
        return when(
            low <= high,
            format_string("|[%s-%s]", _escape_regex(low), _escape_regex(high)),
        )

    members = regexp_extract_all(
        regexp_extract(token, r"(?s)\[!?(.*)\]", 1), lit("(?s).-.|."), 0
    )
    group_start = when(token.startswith("[!"), "(?!").otherwise("(?=")
    # "(?!)" never matches, so a class containing only reversed ranges is treated as empty.
    return concat(
        group_start,
        lit("(?!)"),
        array_join(transform(members, to_alternative), ""),
        lit(")"),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
