"""Validation, normalization and ordering of Python package versions (PEP 440)."""

from patchrank.functions.expressions import let
from patchrank.functions.text import is_full_match, strip, regex_replace, anchor_pattern

# Patterns for each version segment, including all alternative spellings.
EPOCH = r"v?(?:(\d+)!)?"
RELEASE = r"(\d+(?:\.\d+)*+)"
PRE = r"(?:[-_.]?(alpha|beta|preview|pre|rc|a|b|c)[-_.]?(\d+)?)?"
POST = r"(?:-(\d+)|[-_.]?(post|rev|r)[-_.]?(\d+)?)?"
DEV = r"(?:[-_.]?(dev)[-_.]?(\d+)?)?"
LOCAL = r"(?:\+([a-z0-9]+(?:[-_.][a-z0-9]+)*+))?"
VERSION = "(?i)" + EPOCH + RELEASE + PRE + POST + DEV + LOCAL

# Fast path: most versions are plain, already normalized release numbers and can skip the full pattern.
_PLAIN_RELEASE = r"(?:0|[1-9]\d*+)(?:\.(?:0|[1-9]\d*+))*+"

# Sentinel keys that sort before and after every valid version.
MIN_SORT_KEY = ""
MAX_SORT_KEY = "~"


def parse_version(text: str) -> str:
    """Parse a version into ``struct(sort_key, normal)``; null if invalid.

    Sort keys are strings whose lexicographic order matches version order (2.10 > 2.9, 2.2 == 2.2.0), so joins, sorts
    and aggregations need no custom comparator.
    """
    plain_parts = _parse_parts(epoch="'0'", release="spelled")
    parts = f"""CASE WHEN {is_full_match("spelled", _PLAIN_RELEASE)} THEN {plain_parts}
        WHEN {is_full_match("spelled", VERSION)} THEN {_parse_parts_with_regex("spelled")} END"""
    parsed = f"IF(v IS NULL, NULL, named_struct('sort_key', {_SORT_KEY}, 'normal', {_NORMAL_FORM}))"
    return let("v", let("spelled", strip(text), parts), parsed)


def next_sort_key(sort_key: str) -> str:
    """Return a key between ``sort_key`` and that of any higher version, to make an inclusive bound exclusive."""
    return f"concat({sort_key}, ' ')"


def max_version(version: str) -> str:
    """Build an aggregate expression that returns the highest parsed version, ignoring nulls.

    Equal versions differ only in trailing zeros, and ties resolve to the smallest normalized string. The tiebreaker
    reverses lexicographic order by negating each byte and appending a terminator greater than any negated byte.
    """
    tiebreaker = f"array_append(transform(split({version}.normal, ''), letter -> -ascii(letter)), 0)"
    return f"max_by({version}, IF({version} IS NULL, NULL, struct({version}.sort_key, {tiebreaker})))"


def _parse_parts(**parts: str) -> str:
    """Build a struct of version segments as strings, with null for missing segments."""
    field_names = ("epoch", "release", "phase", "pre", "post", "dev", "local")
    return f"struct({', '.join(f'string({parts.get(name, "NULL")}) AS {name}' for name in field_names)})"


def _parse_parts_with_regex(version: str) -> str:
    """Extract the segments of any valid version with a single pattern match. Omitted numbers default to 0."""
    groups = f"lower(regexp_replace({version}, {anchor_pattern(VERSION)}, '0$1,$2,$3,0$4,$5$6,0$5$7,$8,0$9,$10'))"
    without_leading_zeros = regex_replace(
        groups, r"(?<![a-z0-9])0+(?=\d+(?![a-z0-9]))", ""
    )
    epoch, release, phase, pre, post_marker, post, dev_marker, dev, local = (
        f"part[{index}]" for index in range(9)
    )
    parts = _parse_parts(
        epoch=epoch,
        release=release,
        phase=f"CASE left({phase}, 1) WHEN '' THEN NULL WHEN 'a' THEN 'a' WHEN 'b' THEN 'b' ELSE 'rc' END",
        pre=pre,
        post=f"IF({post_marker} = '', NULL, {post})",
        dev=f"IF({dev_marker} = '', NULL, {dev})",
        local=f"IF({local} = '', NULL, translate({local}, '-_', '..'))",
    )
    return let("part", f"split({without_leading_zeros}, ',')", parts)


def _length_prefix(digits: str) -> str:
    """Length-prefix a digit string so that lexicographic order matches numeric order for numbers of any size."""
    return f"concat(length(string(length({digits}))), length({digits}), {digits})"


_NORMAL_FORM = """concat_ws('',
    IF(v.epoch = '0', NULL, v.epoch || '!'), v.release,
    v.phase || v.pre, '.post' || v.post, '.dev' || v.dev, '+' || v.local)"""

_SIGNIFICANT_RELEASE = regex_replace("v.release", r"(?:\.0)++\z", "")

# The sentinels '!' and '~' sort before and after any other value in the same position.
_SORT_KEY = rf"""concat_ws('',
    {_length_prefix("v.epoch")},
    transform(split({_SIGNIFICANT_RELEASE}, '\\.'), digits -> '.' || {_length_prefix("digits")}), '!',
    coalesce(v.phase || {_length_prefix("v.pre")}, IF(v.post IS NULL AND v.dev IS NOT NULL, '!', '~')),
    coalesce({_length_prefix("v.post")}, '!'),
    coalesce({_length_prefix("v.dev")}, '~'),
    transform(split(v.local, '\\.'), piece -> IF(piece RLIKE '[a-z]', '.a' || piece, '.n' || {_length_prefix("piece")})))"""
