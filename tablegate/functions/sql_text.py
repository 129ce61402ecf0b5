"""Extract table names from SQL text using the keywords that precede them.

This uses regexes, not a full parser. Comments, string literals and quoted identifiers are masked first, then
parentheses are flattened from the inside out so that no pattern has to handle nesting. Strings use single or
double quotes, and identifiers use backticks. Views, procedures and dynamic SQL are not resolved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    element_at,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

_IDENTIFIER = r"[\w$][\w$-]*+(?:\s*+\.\s*+[\w$][\w$-]*+)*+"
_QUOTED_IDENTIFIER = r"`[^`]*+`"
_COMMENT_OR_STRING = (
    r"""--[^\n]*+|#[^\n]*+|/\*.*?\*/|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
)
_UNTERMINATED_TOKEN = r"""(?:['"`]|/\*).*+"""
# Placeholders for a quoted identifier (followed by its bytes in hex), a parenthesized group and an unterminated token.
_ESCAPE, _GROUP, _BROKEN = "$$", "§", "¤"

_IF_EXISTS = r"(?:\s++IF(?:\s++NOT)?\s++EXISTS)?"
_WRITE_KEYWORDS = (
    r"(?:INSERT(?:\s++INTO|\s++OVERWRITE)?(?:\s++TABLE)?|MERGE(?:\s++INTO)?|DELETE(?:\s++FROM)?|UPDATE"
    r"|(?:TRUNCATE|ALTER|DROP|CREATE(?:\s++OR\s++REPLACE)?)(?:\s++TEMP(?:ORARY)?|\s++MATERIALIZED|\s++EXTERNAL)?"
    rf"\s++(?:TABLE|VIEW){_IF_EXISTS})"
)
_WRITE_TARGET = (
    rf"(?isU)\A\s*+(?:WITH\b.*?{_GROUP}\s*+)??{_WRITE_KEYWORDS}\s++({_IDENTIFIER})"
)
_SUPPORTED_STATEMENT = rf"(?iU)\A\s*+(?:{_GROUP}|(?:SELECT|WITH|DECLARE|SET|BEGIN\s++TRANSACTION|COMMIT|ROLLBACK)\b|{_WRITE_KEYWORDS}\s)"
_INCOMPLETE_STATEMENT = rf"(?iU)[(){_BROKEN}]|(?:[,.]|\b(?:SELECT|FROM|JOIN|USING|INTO|TABLE|WHERE|AS|ON))\s*+\Z"

_FROM_WITHOUT_TABLE = r"(?iU)\b(?:IS(?:\s++NOT)?\s++DISTINCT|DELETE)\s++FROM\b"
_FROM_CLAUSE_TERMINATORS = r"WHERE|GROUP|HAVING|QUALIFY|WINDOW|ORDER|LIMIT|UNION|INTERSECT|EXCEPT|SET|WHEN\s++(?:NOT\s++)?MATCHED"
# A FROM outside a query, as in EXTRACT or TRIM, does not reference a table. Joins may be parenthesized on their own.
_QUERY_KEYWORD = r"(?iU)(?<!\.)\b(?:SELECT|UPDATE|MERGE|DELETE)\b"
_JOIN_KEYWORD = r"(?iU)(?<!\.)\bJOIN\b"
_FROM_CLAUSE = rf"(?isU)(?<!\.)\b(?:FROM|USING)\b(.*?)(?=(?<!\.)\b(?:{_FROM_CLAUSE_TERMINATORS})\b(?!\.)|\z)"
_TABLE_SEPARATOR = r"(?iU),|(?<!\.)\bJOIN\b"
_TABLE_REFERENCE = rf"(?U)\A\s*+({_IDENTIFIER})(?!\s*+{_GROUP})"
_TABLE_ALIAS = rf"(?iU)\A\s*+(?:{_IDENTIFIER})?+\s*+{_GROUP}?+\s*+(?:AS\s++)?([\w$]++)"


def split_statements(sql: Column) -> Column:
    """Split a script into statements, masking comments and string literals and hex-encoding quoted identifiers."""

    def mask_token(token: Column) -> Column:
        escaped = concat(lit(f" {_ESCAPE}"), F.hex(btrim(token, lit("`"))), lit(" "))
        return (
            when(token.rlike(rf"\A{_QUOTED_IDENTIFIER}\z"), escaped)
            .when(
                token.rlike(rf"(?s)\A(?:{_COMMENT_OR_STRING})\z"),
                when(token.rlike(r"""\A['"]"""), " ? ").otherwise(" "),
            )
            .when(token.rlike(rf"\A{_UNTERMINATED_TOKEN}"), _BROKEN)
            .otherwise(token)
        )

    tokens = regexp_extract_all(
        sql,
        lit(
            rf"""(?s){_QUOTED_IDENTIFIER}|{_COMMENT_OR_STRING}|{_UNTERMINATED_TOKEN}|[^-#/'"`]++|."""
        ),
        0,
    )
    return F.filter(
        split(array_join(transform(tokens, mask_token), ""), ";"),
        lambda text: text.rlike(r"\S"),
    )


def scopes(statement: Column) -> Column:
    """Flatten a statement into an array of scopes: one per pair of parentheses, with the outermost scope last."""
    innermost_pattern = r"\(([^()]*+)\)"

    def extract_innermost(acc: Column, _: Column) -> Column:
        text, extracted = acc["text"], acc["found"]
        inner = regexp_extract_all(text, lit(innermost_pattern), 1)
        remainder = regexp_replace(text, innermost_pattern, f" {_GROUP} ")
        return (
            when(text.isNull(), acc)
            .when(
                text.rlike(innermost_pattern),
                struct(
                    remainder.alias("text"), concat(extracted, inner).alias("found")
                ),
            )
            .otherwise(
                struct(
                    lit(None).cast("string").alias("text"),
                    array_append(extracted, text).alias("found"),
                )
            )
        )

    initial = struct(statement, array()).cast(
        "struct<text: string, found: array<string>>"
    )
    return aggregate(
        sequence(lit(0), regexp_count(statement, lit(r"\("))),
        initial,
        extract_innermost,
    )["found"]


def is_parseable(statement_scopes: Column) -> Column:
    """Check whether the output of :func:`scopes` represents a complete statement of a supported type."""
    return _outermost_scope(statement_scopes).rlike(
        _SUPPORTED_STATEMENT
    ) & ~_outermost_scope(statement_scopes).rlike(_INCOMPLETE_STATEMENT)


def extract_target_table(statement_scopes: Column) -> Column:
    """Return the table created or modified in a statement's :func:`scopes`, as written but unquoted; null if none."""
    return _unquote_identifier(
        nullif(
            regexp_extract(_outermost_scope(statement_scopes), _WRITE_TARGET, 1),
            lit(""),
        )
    )


def extract_source_tables(statement_scopes: Column) -> Column:
    """Return the distinct tables read in a statement's :func:`scopes`, as written but unquoted.

    CTE names and paths qualified by a table alias are excluded. Both are matched case-insensitively.
    """

    def extract_from_clauses(scope: Column) -> Column:
        from_clauses = regexp_extract_all(
            regexp_replace(scope, _FROM_WITHOUT_TABLE, " "), lit(_FROM_CLAUSE), 1
        )
        return when(scope.rlike(_QUERY_KEYWORD), array_join(from_clauses, ",")).when(
            scope.rlike(_JOIN_KEYWORD), scope
        )

    def parse_table_ref(text: Column) -> Column:
        name, alias = (
            _unquote_identifier(regexp_extract(text, pattern, 1))
            for pattern in (_TABLE_REFERENCE, _TABLE_ALIAS)
        )
        return struct(name.alias("name"), lower(alias).alias("alias"))

    def resolve_tables(symbols: Column) -> Column:
        def is_table(ref: Column) -> Column:
            first_part = lower(substring_index(ref["name"], ".", 1))
            is_alias_path = array_contains(symbols["entries"]["alias"], first_part) & (
                first_part != ref["alias"]
            )
            is_local = when(ref["name"].contains("."), is_alias_path).otherwise(
                array_contains(symbols["own"], first_part)
            )
            return (ref["name"] != "") & ~is_local

        return array_distinct(F.filter(symbols["entries"], is_table)["name"])

    cte_pattern = rf"(?iU)(?:\bWITH(?:\s++RECURSIVE)?\s|,)\s*+([\w$]++)\s*+{_GROUP}?\s*+AS\s*+{_GROUP}"
    cte_names = regexp_extract_all(
        array_join(statement_scopes, ";"), lit(cte_pattern), 1
    )
    from_items = split(
        array_join(transform(statement_scopes, extract_from_clauses), ","),
        _TABLE_SEPARATOR,
    )
    symbols = struct(
        transform(from_items, parse_table_ref).alias("entries"),
        transform(cte_names, lambda name: lower(_unquote_identifier(name))).alias(
            "own"
        ),
    )
    # Wrap the lookups in a single-element array so they are evaluated once rather than once per table reference.
    return transform(array(symbols), resolve_tables)[0]


def qualify_table_name(name: Column, project: Column, dataset: Column) -> Column:
    """Qualify a table name as ``project.dataset.table``, as far as the given defaults allow."""
    num_parts = size(split(name, r"\."))
    dataset_qualified = when(num_parts == 2, name).when(
        num_parts == 1, concat(dataset, lit("."), name)
    )
    return coalesce(
        concat(project, lit("."), dataset_qualified), dataset_qualified, name
    )


def _outermost_scope(statement_scopes: Column) -> Column:
    return element_at(statement_scopes, -1)


def _unquote_identifier(name: Column) -> Column:
    def decode_part(part: Column) -> Column:
        decoded = unhex(substr(part, lit(len(_ESCAPE) + 1))).cast("string")
        return when(part.startswith(_ESCAPE), decoded).otherwise(part)

    return array_join(transform(split(name, r"\s*\.\s*"), decode_part), ".")
