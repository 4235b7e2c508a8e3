"""Strict JSON parsing with explicit schemas."""

from patchrank.functions.expressions import let, sql_literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_document(text: str, data_type: str) -> str:
    """Parse the text as ``data_type``, returning null unless it is exactly one complete JSON value.

    ``from_json`` alone ignores trailing content and may return partial results for malformed input. The text is
    therefore wrapped in an envelope with a final sentinel field that is only parsed if the document is well formed.
    """
    envelope = f"""concat('{{"values":[', {text}, '],"envelope_closed":true}}')"""
    schema = sql_literal(
        " ".join(f"values ARRAY<{data_type}>, envelope_closed BOOLEAN".split())
    )
    parsed = f"from_json({envelope}, {schema}, {_STRICT_JSON_OPTIONS})"
    return let(
        "parsed",
        parsed,
        "IF(parsed.envelope_closed AND size(parsed.values) = 1, parsed.values[0], NULL)",
    )


def parse_json_array(text: str, field: str, element_type: str) -> str:
    """Parse the array of objects in ``field`` of a complete JSON object, returning null on failure.

    Non-object elements become null. They make the single-pass parse fail, so only documents that contain them fall
    back to per-element parsing.
    """
    typed = parse_json_document(text, f"STRUCT<{field}: ARRAY<{element_type}>>")
    untyped = parse_json_document(text, f"STRUCT<{field}: ARRAY<VARIANT>>")
    parsed_element = parse_json_document("to_json(element)", element_type)
    return f"coalesce({typed}.{field}, transform({untyped}.{field}, element -> {parsed_element}))"


def json_lists(text: str, element_type: str) -> str:
    """Parse a complete JSON object as a map of arrays, returning null on failure.

    A type mismatch in one entry does not affect the others.
    """
    typed = parse_json_document(text, f"MAP<STRING, ARRAY<{element_type}>>")
    untyped = parse_json_document(text, "MAP<STRING, VARIANT>")
    parsed_array = parse_json_document("to_json(member)", f"ARRAY<{element_type}>")
    return f"coalesce({typed}, transform_values({untyped}, (name, member) -> {parsed_array}))"
