"""Validate the manually maintained registry of systems (assets) to scan."""

from pyspark.sql import DataFrame

from patchrank.functions.expressions import case_when, is_in
from patchrank.functions.paths import normalize_repo_path
from patchrank.functions.text import is_full_match, strip
from patchrank.operators.relational import compute_once, look_up
from patchrank.sources.decision_tables import EXPOSURES, MISSION_IMPACTS

DEFAULT_PYTHON = "3.13"
DEFAULT_REF = "main"

# Valid formats for a Python version, a repository and a branch or tag.
_PYTHON_VERSION_PATTERN = r"3\.[0-9]{1,2}"
_REPO_PATTERN = r"[\w.-]+/[\w.-]+"
_REF_PATTERN = r"[\w./-]+"


def validate_registry(registry: DataFrame) -> DataFrame:
    """Apply defaults, normalize file paths, and record each entry's first validation error in ``problem``."""
    entries = compute_once(
        registry,
        asset=strip("name"),
        in_repo="coalesce(repo, '') <> ''",
        branch=f"coalesce(ref, '{DEFAULT_REF}')",
        python_version=f"coalesce(python, '{DEFAULT_PYTHON}')",
        files=_normalise_paths("requirements"),
        direct_files=_normalise_paths("direct_requirements"),
    )
    is_valid_repo = f"{is_full_match('repo', _REPO_PATTERN)} AND {is_full_match('branch', _REF_PATTERN)} AND NOT contains(branch, '..')"
    row_error = case_when(
        {
            "name": "coalesce(asset, '') = ''",
            "location": "in_repo = (coalesce(path, '') <> '')",
            "requirements": "size(files) = 0",
            "python": f"NOT {is_full_match('python_version', _PYTHON_VERSION_PATTERN)}",
            "exposure": f"NOT {is_in('publicly_exposed', EXPOSURES)}",
            "impact": f"NOT {is_in('mission_impact', MISSION_IMPACTS)}",
            "repo": f"in_repo AND NOT ({is_valid_repo})",
            "path": "exists(files || direct_files, file -> file IS NULL)",
        }
    )
    entries = compute_once(entries, own_problem=row_error)
    duplicate_names = (
        entries.where("own_problem IS NULL").groupBy("asset").count().where("count > 1")
    )
    error = "coalesce(own_problem, IF(count > 1, 'duplicate', NULL))"
    return look_up(entries, duplicate_names, ["asset"], "left").selectExpr(
        "entry_no",
        "asset",
        f"{error} AS problem",
        f"IF({error} IS NULL, IF(in_repo, 'github:' || repo || '@' || branch, 'local:' || path), NULL) AS location",
        "python_version AS python",
        "publicly_exposed",
        "mission_impact",
        "coalesce(alerts, true) AS alerts",
        "files AS requirements",
        "direct_files AS direct_requirements",
    )


def valid_assets(validated: DataFrame) -> DataFrame:
    """Return the entries that passed validation, one per asset."""
    return validated.where("problem IS NULL").drop("problem")


def get_rejected_entries(validated: DataFrame) -> DataFrame:
    """Return the entries that failed validation, for the registry maintainer to fix."""
    return validated.where("problem IS NOT NULL").select("entry_no", "asset", "problem")


def _normalise_paths(paths: str) -> str:
    return f"transform(coalesce({paths}, array()), listed -> {normalize_repo_path('listed')})"
