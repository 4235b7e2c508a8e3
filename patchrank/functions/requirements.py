"""Expressions for parsing Python requirements files: logical lines, includes and PEP 508 requirements."""

from patchrank.functions.arrays import indexes_where
from patchrank.functions.expressions import let, sql_literal
from patchrank.functions.text import (
    canonicalize_package_name,
    lines,
    is_full_match,
    strip,
    regex_replace,
    anchor_pattern,
)
from patchrank.functions.versions import DEV, EPOCH, LOCAL, POST, PRE, RELEASE

_CONTINUATION = r"(?U)\\\s*\z"
_HASH_OPTION = r"(?U)(?<!\s)\s++--hash[=\s]\S+"
_INCLUDE = r"(?U)(?:-r|-c|--requirement|--constraint)(?:\s+|=)(\S+)"

# Variables allowed in environment markers, including their legacy aliases.
_MARKER_VARIABLES = (
    "python_version|python_full_version|os[._]name|sys[._]platform|platform_release|platform_system"
    "|platform[._]version|platform[._]machine|platform[._]python_implementation|python_implementation"
    "|implementation_name|implementation_version|extras?|dependency_groups"
)

_OPTIONAL_WHITESPACE = r"[ \t]*+"
_NAME = r"[A-Za-z0-9][A-Za-z0-9._-]*+(?<![._-])"
_EXTRAS = rf"\[{_OPTIONAL_WHITESPACE}(?:{_NAME}(?:{_OPTIONAL_WHITESPACE},{_OPTIONAL_WHITESPACE}{_NAME})*+)?{_OPTIONAL_WHITESPACE}\]"
_SUFFIXES = PRE + POST + DEV
_CLAUSE = (
    rf"(?i:===\s*[^\s;),]*"
    rf"|[=!]=\s*{EPOCH}{RELEASE}(?:\.\*|{_SUFFIXES}{LOCAL})"
    rf"|~=\s*{EPOCH}\d+\.{RELEASE}{_SUFFIXES}"
    rf"|[<>]=?\s*{EPOCH}{RELEASE}{_SUFFIXES})"
)
_CLAUSES = (
    rf"(?:{_CLAUSE}{_OPTIONAL_WHITESPACE},{_OPTIONAL_WHITESPACE})*+(?:{_CLAUSE})?"
)
_QUOTED = r"""'[^']*+'|"[^"]*+\""""
_OPERAND = rf"(?:\b(?:{_MARKER_VARIABLES})\b|{_QUOTED})"
_COMPARISON = rf"[( \t]*+{_OPERAND}{_OPTIONAL_WHITESPACE}(?:===|[=~!<>]=|[<>]|\b(?:not[ \t]+)?in\b){_OPTIONAL_WHITESPACE}{_OPERAND}[) \t]*+"
_MARKER = rf";{_COMPARISON}(?:\b(?:and|or)\b{_COMPARISON})*+"
_PACKAGE = rf"{_NAME}{_OPTIONAL_WHITESPACE}(?:{_EXTRAS}{_OPTIONAL_WHITESPACE})?"
_URL = rf"@{_OPTIONAL_WHITESPACE}[^ \t]++"


def parse_logical_lines(text: str) -> str:
    """Parse text into ``array(struct(line_no, line))``, joining continuation lines and stripping inline comments.

    Each logical line takes the number of its first physical line.
    """
    start_indexes = indexes_where(
        "physical",
        f"i -> i = 0 OR physical[i - 1] NOT RLIKE {sql_literal(_CONTINUATION)}",
    )
    physical_lines = "slice(physical, start + 1, coalesce(get(starts, i + 1), size(physical)) - start)"
    joined_line = f"array_join(transform({physical_lines}, piece -> {regex_replace('piece', _CONTINUATION, ' ')}), '')"
    content = regex_replace(
        strip(f"substring_index({joined_line}, ' #', 1)"), _HASH_OPTION, ""
    )
    numbered_lines = f"transform(starts, (start, i) -> named_struct('line_no', start + 1, 'line', {content}))"
    return let("physical", lines(text), let("starts", start_indexes, numbered_lines))


def extract_include_path(line: str) -> str:
    """Extract the path from a requirements or constraints include line, returning null for other lines."""
    return f"IF(startswith({line}, '-'), nullif(regexp_extract({line}, {anchor_pattern(_INCLUDE)}, 1), ''), NULL)"


def is_package_requirement(line: str) -> str:
    """Check whether the line is a package index requirement, with optional extras, version specifiers and marker."""
    pattern = rf"{_PACKAGE}(?:\({_OPTIONAL_WHITESPACE}{_CLAUSES}{_OPTIONAL_WHITESPACE}\)|{_CLAUSES}){_OPTIONAL_WHITESPACE}(?:{_MARKER})?"
    return f"({is_full_match(line, pattern)} AND {_has_balanced_parentheses(line, before_marker='[^;]*')})"


def is_url_requirement(line: str) -> str:
    """Check whether the line is a direct URL requirement."""
    pattern = rf"{_PACKAGE}{_URL}{_OPTIONAL_WHITESPACE}(?:{_MARKER})?"
    return f"({is_full_match(line, pattern)} AND {_has_balanced_parentheses(line, before_marker='[^@]*' + _URL)})"


def extract_package_name(line: str) -> str:
    """Extract the canonical package name from a requirement."""
    return canonicalize_package_name(f"regexp_extract({line}, {sql_literal(_NAME)}, 0)")


def _has_balanced_parentheses(line: str, before_marker: str) -> str:
    """Check whether the marker's unquoted parentheses are balanced, which a regex alone cannot validate."""
    parentheses = regex_replace(
        regex_replace(line, rf"\A{before_marker}", ""), rf"""{_QUOTED}|[^()'"]+""", ""
    )
    depth = f"""aggregate(split({parentheses}, ''), 0, (depth, bracket) -> CASE
        WHEN depth < 0 OR bracket = '' THEN depth WHEN bracket = '(' THEN depth + 1 ELSE depth - 1 END)"""
    return f"IF(contains({line}, '(') OR contains({line}, ')'), {depth} = 0, true)"
