"""Parse untrusted requirements files. Only packages and includes within the repository tree are allowed."""

from pyspark.sql import DataFrame

from patchrank.functions.expressions import case_when
from patchrank.functions.paths import resolve_relative_path, normalize_repo_path
from patchrank.functions.requirements import (
    extract_include_path,
    is_package_requirement,
    is_url_requirement,
    parse_logical_lines,
    extract_package_name,
)
from patchrank.operators.relational import compute_once

ACCEPTABLE_KINDS = ("package", "include")


def requirement_lines(files: DataFrame) -> DataFrame:
    """Return one row per logical line, classified by ``kind``. Blank lines and comments are skipped.

    ``value`` is the canonical name for a 'package' and the resolved file path for an 'include'. The violations are
    'outside' (an include outside the repository tree), 'option', 'url' and 'syntax'.
    """
    logical_lines = files.distinct().selectExpr(
        "asset", "file", f"inline({parse_logical_lines('text')})"
    )
    content_lines = compute_once(
        logical_lines.where("line <> '' AND NOT startswith(line, '#')"),
        named=extract_include_path("line"),
    )
    resolved = compute_once(
        content_lines,
        target=f"IF(named IS NULL, NULL, {normalize_repo_path(resolve_relative_path('file', 'named'))})",
    )
    kind = case_when(
        {
            "include": "target IS NOT NULL",
            "outside": "named IS NOT NULL",
            "option": "startswith(line, '-')",
            "package": is_package_requirement("line"),
            "url": is_url_requirement("line"),
        },
        otherwise="syntax",
    )
    return compute_once(resolved, kind=kind).selectExpr(
        "asset",
        "file",
        "line_no",
        "kind",
        f"IF(kind = 'package', {extract_package_name('line')}, target) AS value",
    )
