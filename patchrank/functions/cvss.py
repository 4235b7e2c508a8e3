"""Expressions that derive attack characteristics from CVSS vectors and scores."""

from patchrank.functions.expressions import case_when, sql_literal

# Vector tokens that must all be present to classify an attack as automatable or as having total impact.
AUTOMATABLE_TOKENS = {
    "cvss3": ("AV:N", "AC:L", "PR:N", "UI:N"),
    "cvss4": ("AV:N", "AC:L", "AT:N", "PR:N", "UI:N"),
    "cvss2": ("AV:N", "AC:L", "Au:N"),
}
TOTAL_IMPACT_TOKENS = {
    "cvss3": ("C:H", "I:H"),
    "cvss4": ("VC:H", "VI:H"),
    "cvss2": ("C:C", "I:C"),
}

# CVSS versions in order of precedence. Their vectors are stored in columns named <version>_vector.
CVSS_VERSIONS = ("cvss3", "cvss4", "cvss2")


def vector_source(versions: tuple[str, ...] = CVSS_VERSIONS) -> str:
    """Return the first CVSS version with a non-null vector, or null if there is none."""
    return case_when({version: f"{version}_vector IS NOT NULL" for version in versions})


def is_automatable(versions: tuple[str, ...] = CVSS_VERSIONS) -> str:
    """Check whether the first non-null vector describes an automatable attack; null if there is no vector.

    An automatable attack is a low-complexity network attack that requires no privileges or user interaction.
    """
    return _first_vector_has_tokens(AUTOMATABLE_TOKENS, versions)


def has_total_impact(versions: tuple[str, ...] = CVSS_VERSIONS) -> str:
    """Check the first non-null vector for total loss of confidentiality and integrity; null if there is no vector."""
    return _first_vector_has_tokens(TOTAL_IMPACT_TOKENS, versions)


def derive_automatable(versions: tuple[str, ...] = CVSS_VERSIONS) -> str:
    """Derive the SSVC Automatable value ('yes' or 'no') from the CVSS vector."""
    return f"IF({is_automatable(versions)}, 'yes', 'no')"


def derive_technical_impact(versions: tuple[str, ...] = CVSS_VERSIONS) -> str:
    """Derive the SSVC Technical Impact value ('total' or 'partial') from the CVSS vector."""
    return f"IF({has_total_impact(versions)}, 'total', 'partial')"


def has_token(vector: str, token: str) -> str:
    """Check whether the vector contains the exact slash-delimited token, so that AV:N does not match MAV:N."""
    return f"contains('/' || {vector} || '/', {sql_literal(f'/{token}/')})"


def severity_from_score(score: str) -> str:
    """Map a score to its CVSS v3 severity rating."""
    bands = {
        "NONE": f"{score} = 0",
        "LOW": f"{score} < 4",
        "MEDIUM": f"{score} < 7",
        "HIGH": f"{score} < 9",
    }
    return case_when(bands | {"CRITICAL": f"{score} >= 9"})


def _first_vector_has_tokens(
    required_tokens: dict[str, tuple[str, ...]], versions: tuple[str, ...]
) -> str:
    branches = (
        f"WHEN {version}_vector IS NOT NULL THEN "
        + " AND ".join(
            has_token(f"{version}_vector", token) for token in required_tokens[version]
        )
        for version in versions
    )
    return f"CASE {' '.join(branches)} END"
