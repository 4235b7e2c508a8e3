"""Array expressions that ignore null arrays and null elements."""

from patchrank.functions.expressions import let


def drop_nulls(array: str) -> str:
    """Remove null elements, returning an empty array for null input."""
    return f"filter(coalesce({array}, array()), item -> item IS NOT NULL)"


def flatten_non_null(arrays: str) -> str:
    """Flatten an array of arrays. Unlike ``flatten``, a null inner array does not make the result null."""
    return f"flatten({drop_nulls(arrays)})"


def sorted_distinct(array: str) -> str:
    """Return the distinct non-null elements in ascending order."""
    return f"sort_array(array_distinct({drop_nulls(array)}))"


def first_non_null(array: str) -> str:
    """Return the first non-null element, or null if there is none."""
    return f"get({drop_nulls(array)}, 0)"


def last_where(array: str, predicate: str) -> str:
    """Return the last element that satisfies the SQL lambda ``predicate``, or null if there is none."""
    return f"try_element_at(filter({array}, {predicate}), -1)"


def indexes_where(array: str, predicate: str) -> str:
    """Return the zero-based indexes of ``array`` that satisfy the SQL lambda ``predicate``."""
    return f"filter(transform({array}, (item, index) -> index), {predicate})"


def most_frequent(array: str) -> str:
    """Return the mode, breaking ties by smallest value. Sorting first avoids rescanning the array for each element."""
    run_starts = indexes_where("ordered", "i -> i = 0 OR ordered[i] <> ordered[i - 1]")
    longest_run_start = """array_min(transform(starts, (start, i) ->
        named_struct('shortness', start - coalesce(get(starts, i + 1), size(ordered)), 'start', start))).start"""
    return let(
        "ordered",
        f"sort_array({array})",
        f"get(ordered, {let('starts', run_starts, longest_run_start)})",
    )
