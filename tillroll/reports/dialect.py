"""Translate PostgreSQL to Spark SQL, rejecting constructs that would produce incorrect results.

Translation is purely textual; Spark parses and analyses the result and fails on any syntax it does not support.
This module handles constructs that Spark accepts with different semantics, plus the most common unsupported
ones. Strings sort by code point, as under the C collation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame

SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.session.timeZone": "UTC",
}

# PostgreSQL type name patterns mapped to Spark types.
TYPE_MAPPINGS = {
    "NUMERIC|DECIMAL": "DECIMAL(38,12)",
    r"TEXT|VARCHAR|CHARACTER\s+VARYING": "STRING",
    r"DOUBLE\s+PRECISION|FLOAT8?": "DOUBLE",
    "FLOAT4": "REAL",
    "INT2": "SMALLINT",
    "INT4": "INT",
    "INT8": "BIGINT",
}

# PostgreSQL operator and syntax patterns mapped to their replacements.
SYNTAX_REWRITES = {
    r"!~": " NOT ~",
    r"~\*": "~ '(?i)' || ",
    r"~": " RLIKE ",
    r"\bEXTRACT\s*\(\s*(EPOCH|DOW|ISODOW)\s+FROM\b": r"\1(",
    r"\bAVG\s*\(\s*DISTINCT\b": "avg_distinct(",
    r";": "",
}

# to_char format tokens mapped to Spark datetime patterns, ordered so that no replacement corrupts a later one.
DATETIME_FORMAT_MAPPINGS = {
    "YYYY": "yyyy",
    "YY": "yy",
    "MM": "MM",
    "DD": "dd",
    "HH24": "HH",
    "MI": "mm",
    "SS": "ss",
    "Mon": "MMM",
    "Dy": "EEE",
}

# Total seconds of an interval, or Unix epoch seconds of a timestamp. Adding a zero interval ensures that
# either type has all the fields extracted here.
_EPOCH = (
    "(CASE WHEN typeof({0}) LIKE 'interval%' THEN extract(DAY FROM {0}) ELSE unix_date(date(left(string({0}), 10))) END"
    " * 86400L + extract(HOUR FROM {0}) * 3600L + extract(MINUTE FROM {0}) * 60L + extract(SECOND FROM {0}))"
    "::DECIMAL(18,6)"
).format("(({0}) + INTERVAL '0 0:0:0' DAY TO SECOND)")

# Spark SQL templates keyed by function name and argument count (None matches any count).
FUNCTION_TEMPLATES = {
    # Spark rounds a decimal average to the input scale + 4, so a later ROUND would cause double rounding.
    ("avg", 1): "mean(({0}) * 1.000000000000)",
    ("avg_distinct", 1): "mean(DISTINCT ({0}) * 1.000000000000)",
    ("concat", None): "concat_ws('', {all})",
    ("dow", 1): "(dayofweek({0}) - 1BD)",
    ("isodow", 1): "(weekday({0}) + 1BD)",
    ("epoch", 1): _EPOCH,
    ("log", 1): "log10({0})",
    ("ltrim", 2): "trim(LEADING {1} FROM {0})",
    ("rtrim", 2): "trim(TRAILING {1} FROM {0})",
    ("regexp_replace", 4): "replace_matches({all})",
    ("to_char", 2): "format_time({all})",
}

# Syntax that Spark would interpret differently or reject with an unclear error.
UNSUPPORTED_SYNTAX = {
    r"\^": "the operator ^; use power(a, b)",
    r"\[": "array brackets",
    r"\bDISTINCT\s+ON\b": "DISTINCT ON; filter on row_number() instead",
    r"\bregexp_replace\s*\(": "regexp_replace without the flag 'g'",
    r"\barray_agg\s*\(": "array_agg, which would lose nulls; use string_agg",
    r"\bto_(date|timestamp|number)\s*\(": "to_date, to_timestamp and to_number; use a cast",
    r"(::|\bAS\b)\s*(CHAR|CHARACTER|VARCHAR)\b": "casts to text of a fixed length; use left()",
}

_QUOTED_OR_COMMENT = re.compile(
    r"""date_part\s*\(\s*'(\w+)'\s*,|('(?:[^']|'')*'|"[^"]*")|--[^\n]*|/\*.*?\*/""",
    re.I | re.S,
)
_LIST_DELIMITER = re.compile(
    r"[(),]|\b(?:LIMIT|OFFSET|FETCH|(?:ROWS|RANGE)\s+(?:BETWEEN|UNBOUNDED|CURRENT|INTERVAL|\d+))\b|\Z",
    re.I,
)
_INTEGER_TYPES = {"byte", "short", "integer", "long"}


class DialectError(ValueError):
    """Raised when a statement uses a construct that cannot run on Spark with PostgreSQL semantics."""

    def __init__(self, construct: str):
        super().__init__(f"Not supported in statements that run on Spark: {construct}")


def helper_function_ddl() -> list[str]:
    """Return the DDL for the temporary SQL functions that ``FUNCTION_TEMPLATES`` depends on."""
    pattern = "format"
    for pg_token, spark_token in DATETIME_FORMAT_MAPPINGS.items():
        pattern = f"replace({pattern}, '{pg_token}', '{spark_token}')"
    return [
        f"""CREATE TEMPORARY FUNCTION format_time(time TIMESTAMP, format STRING) RETURN CASE
            WHEN format NOT RLIKE '^(({"|".join(DATETIME_FORMAT_MAPPINGS)})(?!\\\\2)|[- /:.,])*$'
            THEN raise_error('to_char does not support the format ' || format) ELSE date_format(time, {pattern}) END""",
        r"""CREATE TEMPORARY FUNCTION replace_matches(text STRING, pattern STRING, new STRING, flags STRING) RETURN CASE
            WHEN flags <> 'g' OR new RLIKE r'[\\$]'
            THEN raise_error('regexp_replace supports only the flag g and plain replacements')
            ELSE regexp_replace(text, pattern, new) END""",
    ]


def to_spark_sql(statement: str) -> str:
    """Translate a PostgreSQL statement to Spark SQL and strip its comments.

    Quoted text is preserved, with backslashes in string literals escaped so that Spark reads them literally.
    """
    quoted_tokens: list[str] = []

    def mask_token(match: re.Match[str]) -> str:
        if not match[2]:
            return f"extract({match[1]} FROM " if match[1] else " "
        quoted_tokens.append(
            match[2].replace("\\", "\\\\") if match[2].startswith("'") else match[2]
        )
        return f"\0{len(quoted_tokens) - 1}\0"

    sql = _QUOTED_OR_COMMENT.sub(mask_token, statement)
    if re.search("~|regexp_", sql, re.I) and re.search(
        r"\[:\w+:\]|\\[bmMyY]", " ".join(quoted_tokens)
    ):
        raise DialectError("named classes and word boundaries in regular expressions")
    for pg_type, spark_type in TYPE_MAPPINGS.items():
        sql = re.sub(
            rf"::\s*(?:{pg_type})\b(?!\s*\()", f"::{spark_type}", sql, flags=re.I
        )
        sql = re.sub(
            rf"\bAS\s+(?:{pg_type})\s*\)", f"AS {spark_type})", sql, flags=re.I
        )
    for pg_syntax, replacement in SYNTAX_REWRITES.items():
        sql = re.sub(pg_syntax, replacement, sql, flags=re.I)
    sql = _add_null_ordering(_rewrite_function_calls(sql))
    for pattern, construct in UNSUPPORTED_SYNTAX.items():
        if re.search(pattern, sql, re.I):
            raise DialectError(construct)
    return re.sub("\0(\\d+)\0", lambda match: quoted_tokens[int(match[1])], sql)


def validate_arithmetic(df: DataFrame) -> None:
    """Raise ``DialectError`` for type-dependent dialect differences, which are only visible in the analysed plan."""
    for expression in _walk_tree(df._jdf.queryExecution().analyzed()):
        match expression.nodeName():
            case "Divide" if all(
                map(_is_implicit_integer_cast, _seq_to_list(expression.children()))
            ):
                raise DialectError(
                    "/ between integers; use div(a, b), or cast one side to numeric"
                )
            case (
                "Cast"
            ) if expression.dataType().typeName() in _INTEGER_TYPES and _may_have_fraction(
                expression.child()
            ):
                raise DialectError(
                    "casting a fraction to an integer; apply round, floor or ceil first"
                )
            case "SubtractDates":
                raise DialectError(
                    "subtracting dates; use extract(epoch from a::timestamp - b::timestamp) / 86400"
                )


def _rewrite_function_calls(sql: str) -> str:
    """Apply ``FUNCTION_TEMPLATES`` from right to left, so nested calls are rewritten before their enclosing calls."""
    for call in reversed(list(re.finditer(r"\b(\w+)\s*\(", sql))):
        arguments, end = _parse_list_items(sql, call.end())
        if template := FUNCTION_TEMPLATES.get(
            (call[1].lower(), len(arguments))
        ) or FUNCTION_TEMPLATES.get((call[1].lower(), None)):
            sql = (
                sql[: call.start()]
                + template.format(*arguments, all=",".join(arguments))
                + sql[end + 1 :]
            )
    return sql


def _add_null_ordering(sql: str) -> str:
    """Add explicit null ordering to ORDER BY keys, as PostgreSQL sorts nulls as largest and Spark as smallest."""

    def with_null_ordering(sort_key: str) -> str:
        if re.search(r"\bNULLS\s+(FIRST|LAST)\s*$", sort_key, re.I):
            return sort_key
        return (
            f"{sort_key} NULLS FIRST "
            if re.search(r"\bDESC\s*$", sort_key, re.I)
            else f"{sort_key} NULLS LAST "
        )

    for clause in reversed(list(re.finditer(r"\bORDER\s+BY\b", sql, re.I))):
        sort_keys, end = _parse_list_items(sql, clause.end())
        sql = (
            sql[: clause.end()]
            + ",".join(map(with_null_ordering, sort_keys))
            + sql[end:]
        )
    return sql


def _parse_list_items(sql: str, start: int) -> tuple[list[str], int]:
    """Split the comma-separated list from ``start`` to its closing parenthesis or the end of the clause.

    Returns the items and the offset at which the list ends.
    """
    items, depth = [], 0
    for delimiter in _LIST_DELIMITER.finditer(sql, start):
        if depth == 0 and delimiter[0] != "(":
            items.append(sql[start : delimiter.start()])
            if delimiter[0] != ",":
                return items, delimiter.start()
            start = delimiter.end()
        depth += (delimiter[0] == "(") - (delimiter[0] == ")")
    raise DialectError("a bracket that is not closed")


def _walk_tree(node: Any) -> Iterator[Any]:
    """Yield a plan or expression node and its descendants, including subqueries but not view definitions."""
    yield node
    if node.nodeName() != "View":
        plan_subtrees = (
            [node.expressions(), node.subqueries()]
            if ".plans." in node.getClass().getName()
            else []
        )
        for child in chain.from_iterable(
            map(_seq_to_list, [node.children(), *plan_subtrees])
        ):
            yield from _walk_tree(child)


def _seq_to_list(nodes: Any) -> list[Any]:
    return [nodes.apply(index) for index in range(nodes.size())]


def _is_implicit_integer_cast(operand: Any) -> bool:
    """Return whether ``operand`` is a cast from an integer type that Spark inserted implicitly."""
    is_integer_cast = (
        operand.nodeName() == "Cast"
        and operand.child().dataType().typeName() in _INTEGER_TYPES
    )
    return (
        is_integer_cast and operand.getTagValue(operand.USER_SPECIFIED_CAST()).isEmpty()
    )


def _may_have_fraction(expr: Any) -> bool:
    is_rounded = expr.nodeName() == "Round" and expr.scale().sql() == "0"
    return not is_rounded and bool(
        re.fullmatch(
            r"float|double|decimal\(\d+,[1-9]\d*\)", expr.dataType().typeName()
        )
    )
