"""Expressions for paths within an asset's source tree."""

from patchrank.functions.expressions import let
from patchrank.functions.text import regex_replace


def normalize_repo_path(path: str) -> str:
    """Normalize a path, returning null if it is absolute, escapes the repository root, or has a drive or scheme."""
    segments = """aggregate(split(slashed, '/'), CAST(array() AS ARRAY<STRING>), (kept, segment) -> CASE
        WHEN segment IN ('', '.') THEN kept
        WHEN segment = '..' AND try_element_at(kept, -1) <> '..' THEN slice(kept, 1, size(kept) - 1)
        ELSE array_append(kept, segment) END)"""
    validated_path = """CASE
        WHEN startswith(slashed, '/') OR startswith(normal || '/', '../') OR contains(normal, ':') THEN NULL
        WHEN normal = '' THEN '.'
        ELSE normal END"""
    return let(
        "slashed",
        rf"replace({path}, '\\', '/')",
        let("normal", f"array_join({segments}, '/')", validated_path),
    )


def resolve_relative_path(base_file: str, path: str) -> str:
    """Resolve ``path`` against the parent directory of ``base_file``. Absolute paths are returned unchanged."""
    parent_dir = regex_replace(base_file, r"(?<![^/])[^/]*\z", "")
    return rf"IF(left({path}, 1) IN ('/', '\\'), {path}, {parent_dir} || {path})"
