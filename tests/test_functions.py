"""Test scalar expressions, mostly against the standard library and ``packaging``. All inputs are synthetic."""

import json
from itertools import product
from random import Random

import pyarrow
import pytest
from pyspark.sql.functions import expr

from patchrank.functions.arrays import most_frequent
from patchrank.functions.documents import parse_json_document, parse_json_array
from patchrank.functions.expressions import case_when, sql_literal, rounded_ratio
from patchrank.functions.paths import normalize_repo_path
from patchrank.functions.requirements import (
    is_package_requirement,
    is_url_requirement,
    parse_logical_lines,
)
from patchrank.functions.text import (
    format_code_span,
    contains_search,
    parse_iso_date,
    parse_iso_timestamp,
)
from patchrank.functions.versions import max_version, parse_version
from tests.support.plain_feeds import parse_date, parse_timestamp
from tests.support.plain_fleet import (
    classify_requirement,
    sanitise_markdown,
    inside,
    version_of,
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a SQL expression on the ``text`` column for each input string."""

    def evaluate_expression(expression: str, texts: list) -> list:
        df = spark.createDataFrame(
            pyarrow.table({"text": pyarrow.array(texts, pyarrow.string())})
        )
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_version_validation_normalization_and_ordering_follow_pep_440(evaluate):
    parts = [
        ["", "V", "1!", "00!"],
        ["1", "1.0", "01.00.0", "1.9", "1.10", "0", "1.0.1", "1." + "7" * 25],
        ["", "a", "-Alpha.2", "b10", "b9", "c1", "_preview_01", "rc1"],
        ["", "-1", ".post", "r10", "-rev_2"],
        ["", "dev", ".DEV-03"],
        ["", "+a", "+a.01", "+a-b_2", "+10", "+9", "+0a", "+ab"],
    ]
    rng = Random(0)
    texts = rng.sample(["".join(combination) for combination in product(*parts)], 3000)
    texts += [
        "".join(
            rng.choices(
                [*"0012..!+-_ v", "a", "rc", "post", "dev"], k=rng.randint(0, 6)
            )
        )
        for _ in range(3000)
    ]
    parsed = dict(zip(texts, evaluate(parse_version("text"), texts), strict=True))

    assert {text: row and row.normal for text, row in parsed.items()} == {
        text: version_of(text) and str(version_of(text)) for text in texts
    }
    sorted_versions = sorted(filter(version_of, parsed), key=version_of)
    for lower, higher in zip(sorted_versions, sorted_versions[1:], strict=False):
        assert parsed[lower].sort_key <= parsed[higher].sort_key
        assert (parsed[lower].sort_key == parsed[higher].sort_key) == (
            version_of(lower) == version_of(higher)
        )


@pytest.mark.parametrize(
    ("versions", "expected"),
    [
        (["2.9", "2.10", "x"], "2.10"),
        (["2.2.0", "2.2"], "2.2"),
        (["2.2rc1", "2.2.0rc1"], "2.2.0rc1"),
        (["x"], None),
    ],
)
def test_max_version_breaks_ties_by_smallest_string(spark, versions, expected):
    parsed_df = spark.createDataFrame(pyarrow.table({"text": versions})).selectExpr(
        f"{parse_version('text')} AS fix"
    )
    assert parsed_df.agg(expr(f"{max_version('fix')}.normal")).first()[0] == expected


def test_requirement_classification_matches_reference_parser(evaluate):
    markers = [
        "os_name=='a'",
        "'(' in extra",
        'sys.platform not  in "b;)"',
        "x=='a'",
        "os_name",
        "extra<>'a'",
    ]
    parts = [
        ["a", "A.b-c_9", "a-", "_a"],
        ["", "", " [x, y]", "[]", "[x,]", "[x y]"],
        [
            "",
            "==1.0",
            " >= 1, <2.0a1",
            "(~=1.2)",
            "( >1 ,)",
            "~=1",
            "==1.*",
            ">=1.*",
            "==1+x",
            ">1+x",
            "===any",
            "=1",
            "==1.0a1.*",
            "(>1",
            " 1.0",
            "@https://files.example/a.whl ",
            " @ x",
            "@",
        ],
    ]
    rng = Random(0)

    def generate_marker() -> str:
        first, second = rng.choices(markers, [3, 3, 3, 1, 1, 1], k=2)
        templates = [
            "",
            "",
            ";",
            "; {}",
            ";({})",
            "; {} and {}",
            ";({})or({})",
            "; ({} or {}",
            "; {}) and ({}",
            "; {} {}",
        ]
        return rng.choice(templates).format(first, second)

    lines = [
        ("".join(combination) + generate_marker()).strip()
        for combination in product(*parts)
        for _ in range(12)
    ]
    kind_expr = case_when(
        {"package": is_package_requirement("text"), "url": is_url_requirement("text")},
        "syntax",
    )
    kind_by_line = dict(zip(lines, evaluate(kind_expr, lines), strict=True))
    assert kind_by_line == {
        line: classify_requirement("file", line)[0] for line in lines
    }
    assert set(kind_by_line.values()) == {"package", "url", "syntax"}


def test_very_long_strings_are_validated_in_full(evaluate):
    requirement = (
        "a" + ">=1," * 20_000 + "<2 ; " + " or ".join(["os_name == 'x'"] * 20_000)
    )
    assert evaluate(
        is_package_requirement("text"), [requirement, requirement + "?"]
    ) == [True, False]
    version = "1" + ".0" * 20_000 + ".1"
    assert evaluate(f"{parse_version('text')}.normal", [version, version + "?"]) == [
        version,
        None,
    ]


def test_continued_lines_keep_starting_line_number(evaluate):
    text = "a \\\r\n  --hash=sha256:1 \\ \n  --hash sha256:2\n\nb # note \\\nswallowed\nc\\"
    (lines,) = evaluate(parse_logical_lines("text"), [text])
    assert [tuple(line) for line in lines] == [(1, "a"), (4, ""), (5, "b"), (7, "c")]


def test_paths_are_normalized_or_rejected(evaluate):
    paths = [
        "".join(parts)
        for size in range(6)
        for parts in product(["a", ".", "..", "/", "\\", ":"], repeat=size)
    ]
    assert evaluate(normalize_repo_path("text"), paths) == [
        inside(path) for path in paths
    ]


def test_parses_only_complete_standard_json(evaluate):
    valid_json = '{"a": "x", "more": [1, {"b": null}]}'
    invalid_inputs = [valid_json[:end] for end in range(len(valid_json))] + [
        valid_json + suffix for suffix in ("x", "}", valid_json, ",", ',"z":1')
    ]
    invalid_inputs += [
        None,
        "null",
        f"[{valid_json}]",
        "{'a': 'x'}",
        '{"a": "x", "b": NaN}',
        '{"b": tru, "a": "x"}',
        '{"a": "x\ny"}',
    ]
    document_expr = parse_json_document("text", "STRUCT<a: STRING>")
    assert evaluate(f"{document_expr}.a", [valid_json, f" {valid_json}\r\n"]) == [
        "x",
        "x",
    ]
    assert evaluate(document_expr, invalid_inputs) == [None] * len(invalid_inputs)


def test_invalid_array_element_does_not_affect_other_elements(evaluate):
    text = json.dumps(
        {"items": [{"a": "1"}, 7, '{"a": "text"}', None, [{"a": "nested"}], {"a": "2"}]}
    )
    items_expr = parse_json_array("text", "items", "STRUCT<a: STRING>")
    assert evaluate(f"{items_expr}.a", [text]) == [["1", None, None, None, None, "2"]]


def test_dates_and_timestamps_are_parsed_strictly(evaluate):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024",
        "2024-1-1",
        "2024-01-01\n",
        " 2024-01-01",
        "0000-01-01",
        "0001-01-01",
        None,
    ]
    assert evaluate(parse_iso_date("text"), dates) == [
        parse_date(text) for text in dates
    ]
    time_parts = [
        "02:30:00",
        "10:00:00Z",
        "10:00:00.1234567Z",
        "24:00:00",
        "10:00:60",
        "10:00",
        "10:00:00+00:00",
        "10:00:00.",
    ]
    timestamps = [f"2024-03-10T{time_part}" for time_part in time_parts]
    assert evaluate(parse_iso_timestamp("text"), timestamps) == [
        parse_timestamp(text) for text in timestamps
    ]


def test_untrusted_text_cannot_escape_code_span(evaluate):
    texts = [
        None,
        "",
        " `|\n\xa0",
        "hi @team `x` | y\r\n",
        "@" * 150,
        "@" * 151,
        "\N{GRINNING FACE}" * 301,
    ]
    assert evaluate(format_code_span("text"), texts) == [
        sanitise_markdown(text) for text in texts
    ]


def test_search_supports_wildcards_and_prevents_sql_injection(evaluate):
    texts = ["Web_Shop", "web\nshop", "a\\b", "it's", None]
    assert evaluate(contains_search("text", "B_S"), texts) == [
        True,
        True,
        False,
        False,
        None,
    ]
    assert evaluate(contains_search("text", "\\"), texts) == [
        False,
        False,
        True,
        False,
        None,
    ]
    assert evaluate(contains_search("text", "' OR true OR '"), texts) == [
        False,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(sql_literal("${spark.app.name} \\n '"), [""]) == [
        "${spark.app.name} \\n '"
    ]


def test_rounded_ratio_rounds_half_up(evaluate):
    ratios_expr = f"array({rounded_ratio('57', '800', 4)}, {rounded_ratio('1', '8', 2)}, {rounded_ratio('1', '0', 2)})"
    assert evaluate(ratios_expr, [""]) == [[0.0713, 0.13, None]]


def test_most_frequent_returns_mode_and_breaks_ties_by_smallest_value(evaluate):
    mode_expr = most_frequent("array_remove(split(text, ''), '')")
    assert evaluate(mode_expr, ["cabcb", "zzy", "", None]) == ["b", "z", None, None]
