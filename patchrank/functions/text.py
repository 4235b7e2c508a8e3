"""String expressions for trimming, pattern matching, strict date parsing and identifiers."""

from patchrank.functions.arrays import last_where
from patchrank.functions.expressions import let, sql_literal

# Unicode space separators (category Zs), and all characters with the White_Space property.
SPACE_SEPARATORS = " \xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)
WHITE_SPACE = (
    SPACE_SEPARATORS + "\t\n\v\f\r\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
)

CVE_PREFIX = "CVE-"
CVE_ID = r"CVE-\d{4}-\d{4,}"
ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
ISO_TIMESTAMP = ISO_DATE + r"T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z?"

NULL_PLACEHOLDER = "\N{EN DASH}"
ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


def trim_spaces(text: str) -> str:
    """Trim leading and trailing space separators, preserving tabs and line breaks."""
    return f"btrim({text}, {sql_literal(SPACE_SEPARATORS)})"


def strip(text: str) -> str:
    """Trim all leading and trailing whitespace."""
    return f"btrim({text}, {sql_literal(WHITE_SPACE)})"


def anchor_pattern(pattern: str) -> str:
    """Return a regex literal anchored to the whole string. Avoids ``$``, which would allow a trailing newline."""
    return sql_literal(rf"\A(?:{pattern})\z")


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the whole string matches the pattern; false for null."""
    return f"coalesce({text} RLIKE {anchor_pattern(pattern)}, false)"


def regex_replace(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of the pattern."""
    return f"regexp_replace({text}, {sql_literal(pattern)}, {sql_literal(replacement)})"


def lines(text: str) -> str:
    """Split text on LF or CRLF line endings."""
    return rf"split(replace({text}, '\r\n', '\n'), '\n')"


def lookup_value(key: str, pairs: str) -> str:
    """Look up ``key`` in an array of ``key:value`` strings, using the last occurrence of a duplicate key."""
    pair = last_where(pairs, f"pair -> startswith(pair, {sql_literal(key + ':')})")
    return f"substr({pair}, {len(key) + 2})"


def parse_iso_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD date; null if invalid. A plain cast would also accept '2024' or '2024-1-1 x'."""
    return f"IF({is_full_match(text, ISO_DATE)}, try_cast({text} AS DATE), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse a YYYY-MM-DDTHH:MM:SS UTC timestamp with optional fractional seconds and 'Z'; null if invalid."""
    return f"IF({is_full_match(text, ISO_TIMESTAMP)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a TIMESTAMP_NTZ as YYYY-MM-DDTHH:MM:SS, appending six-digit microseconds when nonzero."""
    text = f"replace(string({timestamp}), ' ', 'T')"
    return f"IF(contains({text}, '.'), rpad({text}, 26, '0'), {text})"


def is_cve_id(text: str) -> str:
    """Check whether the text is a well-formed CVE id."""
    return is_full_match(text, CVE_ID)


def canonicalize_package_name(name: str) -> str:
    """Normalize a Python package name according to PEP 503."""
    return f"lower({regex_replace(name, '[-_.]+', '-')})"


def format_code_span(text: str, max_length: int = 300) -> str:
    """Format untrusted text as a single Markdown code span, preventing markup injection and @mentions."""
    single_line = regex_replace(text, r"(?U)[`|\s]+", " ")
    sanitized = f"replace(trim({single_line}), '@', '@{ZERO_WIDTH_SPACE}')"
    truncated = f"IF(length(quiet) > {max_length}, left(quiet, {max_length - 1}) || '{ELLIPSIS}', quiet)"
    return let(
        "quiet",
        sanitized,
        f"IF(quiet <> '', '`' || {truncated} || '`', '{NULL_PLACEHOLDER}')",
    )


def contains_search(text: str, search_term: str | None) -> str:
    """Check for a case-insensitive substring match, treating '_' and '%' as SQL LIKE wildcards."""
    if not search_term:
        return "true"
    pattern = "%" + search_term.replace("\\", "\\\\") + "%"
    return f"{text} ILIKE {sql_literal(pattern)}"
