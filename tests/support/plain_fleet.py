"""Pure-Python reference implementation of the fleet queries, using ``packaging`` for versions and requirements."""

from __future__ import annotations

import posixpath
import re
from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from functools import cache, cached_property
from operator import itemgetter

from packaging.requirements import InvalidRequirement, Requirement
from packaging.utils import canonicalize_name
from packaging.version import InvalidVersion, Version

from tests.support.plain_feeds import (
    NOW,
    get_nested,
    get_nested_list,
    first_true,
    group_rows,
    parse_json_object,
    pick,
)

DASH = "\N{EN DASH}"


@cache
def version_of(text: str | None) -> Version | None:
    try:
        return Version(text or "")
    except InvalidVersion:
        return None


def max_version(versions) -> str | None:
    return max(sorted(filter(None, versions)), key=version_of, default=None)


def min_non_null(numbers) -> int | None:
    return min((number for number in numbers if number is not None), default=None)


def inside(path: str | None) -> str | None:
    normalized = (
        posixpath.normpath(path.replace("\\", "/")) if path is not None else "/"
    )
    return None if re.search(r"^/|^\.\.(/|\Z)|:", normalized) else normalized


def get_canonical_id(aliases) -> str:
    return min(aliases, key=lambda alias: (not alias.startswith("CVE-"), alias))


def classify_requirement(file: str, line: str) -> tuple[str, str | None]:
    if include := re.fullmatch(
        r"-(?:r|c|-requirement|-constraint)(?:=|\s+)(\S+)", line
    ):
        target = inside(
            posixpath.join(posixpath.dirname(file), include[1].replace("\\", "/"))
        )
        return ("include" if target else "outside"), target
    try:
        requirement = Requirement(line)
    except InvalidRequirement:
        return ("option" if line[0] == "-" else "syntax"), None
    return (
        ("url", None)
        if requirement.url
        else ("package", canonicalize_name(requirement.name))
    )


def affects_version(entry: dict, text: str) -> bool:
    version = version_of(text)
    for events in get_range_events(entry) if version else []:
        for event, next_event in zip(events, [*events[1:], None], strict=False):
            start = get_nested(event, "introduced")
            fixed = get_nested(next_event, "fixed")
            last = get_nested(next_event, "last_affected")
            if fixed is not None:
                before_end = version_of(fixed) and version < version_of(fixed)
            else:
                before_end = last is None or (
                    version_of(last) and version <= version_of(last)
                )
            if before_end and (
                start == "0" or (version_of(start) and version_of(start) <= version)
            ):
                return True
    return text in get_nested_list(entry, "versions")


def get_range_events(entry: dict) -> list[list]:
    return [
        get_nested_list(version_range, "events")
        for version_range in get_nested_list(entry, "ranges")
        if get_nested(version_range, "type") == "ECOSYSTEM"
    ]


def sanitise_markdown(text: str | None) -> str:
    cleaned = " ".join(
        (text or "").replace("`", " ").replace("|", " ").split()
    ).replace("@", "@\N{ZERO WIDTH SPACE}")
    return (
        f"`{cleaned if len(cleaned) <= 300 else cleaned[:299] + '\N{HORIZONTAL ELLIPSIS}'}`"
        if cleaned
        else DASH
    )


class ReferenceFleet:
    def __init__(
        self, inputs: dict[str, list[dict]], sql: Callable[[str], list[dict]]
    ) -> None:
        self.inputs = inputs
        self.sql = sql
        self.texts = {
            (row["asset"], row["file"]): row["text"]
            for row in inputs["requirement_files"]
        }

    @cached_property
    def registered_assets(self):
        rows = []
        for entry in self.inputs["asset_registry"]:
            entry = entry | {
                key: default
                for key, default in (
                    ("python", "3.13"),
                    ("ref", "main"),
                    ("alerts", True),
                )
                if entry[key] is None
            }
            name = entry["name"] and entry["name"].strip()
            repo = entry["repo"]
            ref = entry["ref"]
            problem = first_true(
                name=not name,
                location=[bool(repo), bool(entry["path"])].count(True) != 1,
                requirements=not entry["requirements"],
                python=not re.fullmatch(r"3\.[0-9][0-9]?", entry["python"]),
                exposure=entry["publicly_exposed"] not in ("yes", "no"),
                impact=entry["mission_impact"] not in ("low", "medium", "high"),
                repo=repo
                and (
                    ".." in ref
                    or not re.fullmatch(
                        r"[-\w.]+/[-\w.]+ [-\w./]+", f"{repo} {ref}", re.ASCII
                    )
                ),
                path=not all(
                    map(
                        inside,
                        get_nested_list(entry, "requirements")
                        + get_nested_list(entry, "direct_requirements"),
                    )
                ),
            )
            location = f"github:{repo}@{ref}" if repo else f"local:{entry['path']}"
            settings = pick(
                entry, "entry_no python publicly_exposed mission_impact alerts"
            )
            rows.append(
                settings
                | {
                    "asset": name,
                    "problem": problem,
                    "location": None if problem else location,
                }
            )
        name_counts = Counter(row["asset"] for row in rows if not row["problem"])
        duplicate = {"problem": "duplicate", "location": None}
        return [
            (
                row | duplicate
                if not row["problem"] and name_counts[row["asset"]] > 1
                else row
            )
            for row in rows
        ]

    @cached_property
    def assets(self) -> dict[str, dict]:
        entries = {entry["entry_no"]: entry for entry in self.inputs["asset_registry"]}
        return {
            row["asset"]: entries[row["entry_no"]] | row
            for row in self.registered_assets
            if not row["problem"]
        }

    @cached_property
    def requirement_lines(self):
        rows = []
        for (asset, file), text in self.texts.items():
            remaining = list(enumerate(re.split("\r?\n", text), 1))
            while remaining:
                line_no, raw_line = remaining.pop(0)
                line = ""
                while raw_line.rstrip().endswith("\\"):
                    line = line + raw_line.rstrip()[:-1] + " "
                    raw_line = remaining.pop(0)[1] if remaining else ""
                line = re.sub(
                    r"\s+--hash(=|\s)\S+",
                    "",
                    (line + raw_line).partition(" #")[0].strip(),
                )
                if line[:1] not in ("", "#"):
                    kind, value = classify_requirement(file, line)
                    rows.append(
                        {
                            "asset": asset,
                            "file": file,
                            "line_no": line_no,
                            "kind": kind,
                            "value": value,
                        }
                    )
        return rows

    @cached_property
    def lines(self) -> dict:
        return group_rows(self.requirement_lines, "asset", "file")

    @cached_property
    def requirement_closure(self):
        rows = []
        for asset, entry in self.assets.items():
            for list_name in ("requirements", "direct_requirements"):
                depths = dict.fromkeys(
                    map(inside, get_nested_list(entry, list_name)), 0
                )
                queue = list(depths)
                for file in queue:
                    for line in self.lines[asset, file]:
                        if line["kind"] == "include" and line["value"] not in depths:
                            depths[line["value"]] = depths[file] + 1
                            queue.append(line["value"])
                    found = (asset, file) in self.texts
                    rows.append(
                        {
                            "asset": asset,
                            "list_name": list_name,
                            "file": file,
                            "depth": depths[file],
                            "found": found,
                        }
                    )
        return rows

    @cached_property
    def readable_reports(self) -> list[dict]:
        reports = []
        for row in sorted(
            self.inputs["resolver_reports"], key=itemgetter("scanned_at")
        ):
            install = get_nested(parse_json_object(row["report"]), "install")
            packages = {}
            for entry in reversed(install or []):
                name = get_nested(entry, "metadata", "name")
                version = get_nested(entry, "metadata", "version")
                if None not in (name, version):
                    package = {
                        "package": canonicalize_name(name),
                        "version": version,
                        "requested": bool(entry.get("requested")),
                    }
                    packages[package["package"]] = (
                        pick(row, "asset scanned_at") | package
                    )
            if install is not None:
                reports.append(row | {"packages": list(packages.values())})
        return reports

    @cached_property
    def scans(self) -> dict[str, dict]:
        return {
            report["asset"]: report
            for report in self.readable_reports
            if report["asset"] in self.assets
        }

    @cached_property
    def scanned_assets(self):
        return [
            pick(
                self.assets[asset],
                "asset location python publicly_exposed mission_impact alerts",
            )
            | {
                "requirements": list(map(inside, self.assets[asset]["requirements"])),
                "scanned_at": scan["scanned_at"],
            }
            for asset, scan in self.scans.items()
        ]

    @cached_property
    def asset_scan_status(self):
        attempts = group_rows(self.inputs["resolver_reports"], "asset")
        closure = group_rows(self.requirement_closure, "asset")
        rows = [
            {"asset": asset, "status": "removed", "files": 0, "inventory_at": None}
            for asset in attempts.keys() - self.assets
        ]
        for asset in self.assets:
            files, inventory_at = {row["file"] for row in closure[asset]}, get_nested(
                self.scans, asset, "scanned_at"
            )
            status = first_true(
                missing_file=not all(row["found"] for row in closure[asset]),
                too_many_files=max(
                    Counter(row["list_name"] for row in closure[asset]).values()
                )
                > 50,
                bad_line=any(
                    line["value"] is None
                    for file in files
                    for line in self.lines[asset, file]
                ),
                resolver_failed=not inventory_at
                or any(row["scanned_at"] > inventory_at for row in attempts[asset]),
                ok=True,
            )
            rows.append(
                {
                    "asset": asset,
                    "status": status,
                    "files": len(files),
                    "inventory_at": inventory_at,
                }
            )
        return rows

    @cached_property
    def resolved_packages(self):
        return [package for scan in self.scans.values() for package in scan["packages"]]

    @cached_property
    def package_version_order(self):
        rows = []
        for package, installs in group_rows(self.resolved_packages, "package").items():
            version_counts = Counter(install["version"] for install in installs)
            sorted_versions = sorted(set(map(version_of, version_counts)) - {None})
            for text, asset_count in version_counts.items():
                version = version_of(text)
                rank_fields = {
                    "normal_version": version and str(version),
                    "version_rank": version and sorted_versions.index(version) + 1,
                }
                rows.append(
                    {"package": package, "version": text, "assets": asset_count}
                    | rank_fields
                )
        return rows

    @cached_property
    def cached_advisories(self) -> dict[str, dict]:
        cached = {}
        for row in sorted(self.inputs["advisory_docs"], key=itemgetter("fetched_at")):
            document = parse_json_object(row["doc"])
            if (
                document is not None
                and get_nested(cached, row["osv_id"], "modified") != row["modified"]
            ):
                aliases = sorted(
                    {row["osv_id"], *get_nested_list(document, "aliases")} - {None}
                )
                vectors = {
                    get_nested(entry, "type"): get_nested(entry, "score")
                    for entry in get_nested_list(document, "severity")
                }
                cached[row["osv_id"]] = row | {
                    "vuln_key": get_canonical_id(aliases),
                    "aliases": aliases,
                    "summary": document.get("summary"),
                    "cvss3_vector": vectors.get("CVSS_V3"),
                    "cvss4_vector": vectors.get("CVSS_V4"),
                    "affected": get_nested_list(document, "affected"),
                }
        return dict(sorted(cached.items()))

    @cached_property
    def refresh_advisories(self):
        stored_columns = "osv_id vuln_key aliases summary cvss3_vector cvss4_vector modified fetched_at"
        return [
            pick(advisory, stored_columns)
            for advisory in self.cached_advisories.values()
        ]

    @cached_property
    def advisory_flaws(self):
        def pick_first_non_null(advisories: list[dict], column: str) -> dict:
            return {
                column: next(
                    (
                        advisory[column]
                        for advisory in advisories
                        if advisory[column] is not None
                    ),
                    None,
                )
            }

        return [
            {"vuln_key": key, "osv_ids": [advisory["osv_id"] for advisory in group]}
            | pick_first_non_null(
                [
                    advisory
                    for advisory in group
                    if advisory["osv_id"].startswith("GHSA-")
                ]
                + group,
                "summary",
            )
            | pick_first_non_null(group, "cvss3_vector")
            | pick_first_non_null(group, "cvss4_vector")
            for key, group in group_rows(self.refresh_advisories, "vuln_key").items()
        ]

    @cached_property
    def advisory_alias_groups(self):
        components = {}
        for advisory in self.refresh_advisories:
            merged = set(advisory["aliases"]).union(
                *(components.get(alias, ()) for alias in advisory["aliases"])
            )
            components |= dict.fromkeys(merged, merged)
        rows = [
            pick(row, "osv_id vuln_key")
            | {"group_key": get_canonical_id(components[row["osv_id"]])}
            for row in self.refresh_advisories
        ]
        return [
            row
            | {
                "group_advisories": len(group),
                "group_flaws": len(group_rows(group, "vuln_key")),
            }
            for group in group_rows(rows, "group_key").values()
            for row in group
        ]

    @cached_property
    def entries(self) -> dict[str, list[dict]]:
        pypi_entries = [
            entry
            | {"name": canonicalize_name(entry["package"]["name"]), "osv_id": osv_id}
            for osv_id, advisory in self.cached_advisories.items()
            for entry in advisory["affected"]
            if get_nested(entry, "package", "ecosystem") == "PyPI"
            and get_nested(entry, "package", "name") is not None
        ]
        return group_rows(pypi_entries, "name")

    def matches_of(self, packages: list[dict]) -> list[dict]:
        return [
            {"package": package, "version": version}
            | pick(self.cached_advisories[osv_id], "osv_id vuln_key")
            for package, version in group_rows(packages, "package", "version")
            for osv_id in {
                entry["osv_id"]
                for entry in self.entries[package]
                if affects_version(entry, version)
            }
        ]

    @cached_property
    def advisory_matches(self):
        return self.matches_of(self.resolved_packages)

    def exact_exposure(self) -> dict[str, tuple]:
        """Return, per package, the first and last scan times with a vulnerable version and the exact asset count."""
        installs = [
            package
            for report in self.readable_reports
            for package in report["packages"]
        ]
        vulnerable = group_rows(self.matches_of(installs), "package", "version")
        detections = group_rows(
            (row for row in installs if (row["package"], row["version"]) in vulnerable),
            "package",
        )
        return {
            package: (
                rows[0]["scanned_at"],
                rows[-1]["scanned_at"],
                len(group_rows(rows, "asset")),
            )
            for package, rows in detections.items()
        }

    @cached_property
    def first_fixes(self):
        rows = []
        for match in self.advisory_matches:
            entries = [
                entry
                for entry in self.entries[match["package"]]
                if entry["osv_id"] == match["osv_id"]
            ]
            fixes = [
                version_of(get_nested(event, "fixed"))
                for entry in entries
                for events in get_range_events(entry)
                for event in events
            ]
            installed = version_of(match["version"])
            newer_fixes = sorted(
                (fix, str(fix))
                for fix in fixes
                if fix and installed and fix > installed
            )
            rows.append(
                pick(match, "package version osv_id")
                | {"fixed_in": newer_fixes[0][1] if newer_fixes else None}
            )
        return rows

    @cached_property
    def scan_dependencies(self):
        fixes = [
            match | fix
            for match, fix in zip(self.advisory_matches, self.first_fixes, strict=True)
        ]
        by_version = group_rows(fixes, "package", "version")
        return [
            pick(install, "asset package version")
            | {"vuln_key": key, "osv_ids": sorted(fix["osv_id"] for fix in group)}
            | {"fixed_in": max_version(fix["fixed_in"] for fix in group)}
            for install in self.resolved_packages
            for key, group in group_rows(
                by_version[install["package"], install["version"]], "vuln_key"
            ).items()
        ]

    def flaws_of(self, package: str, version: str) -> set[str]:
        return {
            match["vuln_key"]
            for match in self.matches_of([{"package": package, "version": version}])
        }

    @cached_property
    def check_upgrade_plan(self):
        rows, get_vulns = [], cache(self.flaws_of)
        for asset, package in group_rows(self.scan_dependencies, "asset", "package"):
            plan = pick(
                self.packages[asset, package], "asset package version upgrade_to"
            )
            before = get_vulns(package, plan["version"])
            after = get_vulns(package, plan["upgrade_to"] or plan["version"])
            events = [
                event
                for entry in self.entries[package]
                for events in get_range_events(entry)
                for event in events
            ]
            fixes = sorted(
                {
                    (fix, str(fix))
                    for event in events
                    if (fix := version_of(get_nested(event, "fixed")))
                }
            )
            installed = version_of(plan["version"])
            clean_versions = (
                text
                for fix, text in fixes
                if installed and fix > installed and not get_vulns(package, text)
            )
            vuln_diff = {
                "cleared": before - after,
                "remaining": before & after,
                "introduced": after - before,
            }
            plan["clean_version"] = next(clean_versions, None)
            rows.append(plan | {name: len(keys) for name, keys in vuln_diff.items()})
        return rows

    @cached_property
    def remediation_history(self):
        cves = {row["cve_id"]: row for row in self.sql("cve_priorities")}
        vulns = {vuln["vuln_key"]: vuln for vuln in self.advisory_flaws}
        deadlines = group_rows(
            self.sql("deadline_rules"), "in_kev", "automatable", "technical_impact"
        )

        def get_remediation_days(asset: str, key: str) -> int | None:
            evidence = cves.get(key) or self.evidence_of(vulns[key])
            exposure = (
                "if_exposed"
                if self.assets[asset]["publicly_exposed"] == "yes"
                else "if_internal"
            )
            rules = deadlines[
                evidence["in_kev"],
                evidence["automatable"],
                evidence["technical_impact"],
            ]
            return next(
                (
                    int(rule[exposure].split()[0])
                    for rule in rules
                    if rule[exposure][0].isdigit()
                ),
                None,
            )

        rows = []
        open_findings = {asset: {} for asset in self.assets}
        for (asset, scanned_at), (report, *_) in group_rows(
            self.readable_reports, "asset", "scanned_at"
        ).items():
            if asset not in open_findings:
                continue
            versions = {row["package"]: row["version"] for row in report["packages"]}
            detected = {
                (package, key)
                for package in versions
                for key in self.flaws_of(package, versions[package])
            }
            for package, key in open_findings[asset].keys() - detected:
                resolution = {
                    "closed_at": scanned_at,
                    "outcome": "changed" if package in versions else "removed",
                }
                open_findings[asset].pop((package, key)).update(resolution)
            for package, key in detected - open_findings[asset].keys():
                new_finding = {
                    "asset": asset,
                    "package": package,
                    "vuln_key": key,
                    "version": versions[package],
                }
                rows.append(
                    new_finding
                    | {
                        "opened_at": scanned_at,
                        "scans": 0,
                        "closed_at": None,
                        "outcome": "open",
                    }
                )
                open_findings[asset][package, key] = rows[-1]
            for finding in open_findings[asset].values():
                finding["scans"] += 1
        for row in rows:
            days = row["remediation_days"] = get_remediation_days(
                row["asset"], row["vuln_key"]
            )
            row["overdue"] = days is not None and (row["closed_at"] or NOW) - row[
                "opened_at"
            ] > timedelta(days=days)
        return rows

    @cached_property
    def kev_dates(self) -> dict:
        return {
            entry["cve_id"]: entry["date_added"] for entry in self.inputs["kev_entries"]
        }

    @cached_property
    def stream_exploited_dependencies(self):
        return [
            pick(row, "asset package vuln_key version")
            | {
                "kev_date_added": self.kev_dates[row["vuln_key"]],
                "scanned_at": self.scans[row["asset"]]["scanned_at"],
            }
            for row in self.scan_dependencies
            if row["vuln_key"] in self.kev_dates
        ]

    @cached_property
    def packages(self) -> dict[tuple[str, str], dict]:
        direct_files = [
            row
            for row in self.requirement_closure
            if row["list_name"] == "direct_requirements"
        ]
        direct_lines = [
            line
            for row in direct_files
            for line in self.lines[row["asset"], row["file"]]
        ]
        declared = {
            (line["asset"], line["value"])
            for line in direct_lines
            if line["kind"] == "package"
        }
        vulns = group_rows(self.scan_dependencies, "asset", "package")
        packages = {}
        for row in self.resolved_packages:
            key = row["asset"], row["package"]
            packages[key] = pick(row, "asset package version") | {
                "is_direct": (
                    key in declared
                    if self.assets[row["asset"]]["direct_requirements"]
                    else row["requested"]
                ),
                "upgrade_to": max_version(vuln["fixed_in"] for vuln in vulns[key]),
            }
        return packages

    @cached_property
    def asset_packages(self):
        return list(self.packages.values())

    @staticmethod
    def evidence_of(vuln: dict) -> dict:
        is_v3 = vuln["cvss3_vector"] is not None
        tokens = set(
            (vuln["cvss3_vector"] if is_v3 else vuln["cvss4_vector"] or "").split("/")
        )
        automatable = {"AV:N", "AC:L", "PR:N", "UI:N"} <= tokens and (
            is_v3 or "AT:N" in tokens
        )
        has_total_impact = ({"C:H", "I:H"} if is_v3 else {"VC:H", "VI:H"}) <= tokens
        defaults = {
            "in_kev": False,
            "epss": None,
            "cvss_score": None,
            "exploitation": "none",
        }
        reason = "; ".join(
            ["automatable"] * automatable + ["total control"] * has_total_impact
        )
        derived = {
            "automatable": "yes" if automatable else "no",
            "technical_impact": "total" if has_total_impact else "partial",
        }
        return defaults | derived | {"priority_reason": reason}

    @cached_property
    def asset_findings(self):
        cves = {row["cve_id"]: row for row in self.sql("cve_priorities")}
        vulns = {vuln["vuln_key"]: vuln for vuln in self.advisory_flaws}
        decisions = group_rows(
            self.sql("decision_rules"),
            "exploitation",
            "automatable",
            "technical_impact",
        )
        deadlines = group_rows(
            self.sql("deadline_rules"), "in_kev", "automatable", "technical_impact"
        )
        rows = []
        for finding in self.scan_dependencies:
            key = finding["vuln_key"]
            asset = self.assets[finding["asset"]]
            evidence = cves.get(key) or self.evidence_of(vulns[key])
            attributes = evidence["automatable"], evidence["technical_impact"]
            impact_index = ("low", "medium", "high").index(asset["mission_impact"])
            exposure = (
                "if_exposed" if asset["publicly_exposed"] == "yes" else "if_internal"
            )
            deadline = next(
                (rule[exposure] for rule in deadlines[evidence["in_kev"], *attributes]),
                None,
            )
            reasons = [
                re.sub(
                    r"public exploit \(.*?\)",
                    "public exploit",
                    evidence["priority_reason"],
                )
            ]
            reasons.append(
                f"fixed in {finding['fixed_in']}"
                if finding["fixed_in"]
                else "no fix released"
            )
            rows.append(
                pick(finding, "asset package version fixed_in osv_ids")
                | pick(asset, "publicly_exposed mission_impact")
                | pick(
                    evidence,
                    "in_kev epss cvss_score exploitation automatable technical_impact",
                )
                | {
                    "is_direct": self.packages[finding["asset"], finding["package"]][
                        "is_direct"
                    ],
                    "vuln_id": key,
                    "cve_id": key if key.startswith("CVE-") else None,
                    "summary": vulns[key]["summary"],
                    "ssvc_decision": next(
                        (
                            rule["by_impact"][impact_index]
                            for rule in decisions[evidence["exploitation"], *attributes]
                        ),
                        None,
                    ),
                    "remediation": deadline,
                    "remediation_days": (
                        int(deadline.split()[0])
                        if deadline and "days" in deadline
                        else None
                    ),
                    "priority_reason": "; ".join(filter(None, reasons)),
                }
            )

        def priority_sort_key(row: dict) -> tuple:
            scores = (
                1 if row[name] is None else -row[name]
                for name in ("epss", "cvss_score")
            )
            tier = {"act": 0, "attend": 1}.get(row["ssvc_decision"], 2)
            return (
                not row["in_kev"],
                tier,
                *scores,
                row["asset"],
                row["package"],
                row["vuln_id"],
            )

        return [
            row | {"priority_rank": rank}
            for rank, row in enumerate(sorted(rows, key=priority_sort_key), 1)
        ]

    @cached_property
    def asset_upgrades(self):
        return [
            self.packages[key]
            | pick(findings[0], "ssvc_decision priority_rank")
            | {
                "vulnerabilities": len(findings),
                "without_fix": sum(not row["fixed_in"] for row in findings),
                "in_kev": sum(row["in_kev"] for row in findings),
                "deadline_days": min_non_null(
                    row["remediation_days"] for row in findings
                ),
                "most_urgent": findings[0]["vuln_id"],
            }
            for key, findings in group_rows(
                self.asset_findings, "asset", "package"
            ).items()
        ]

    @cached_property
    def asset_summary(self):
        packages = group_rows(self.asset_packages, "asset")
        findings = group_rows(self.asset_findings, "asset")
        return [
            pick(self.assets[asset], "asset location publicly_exposed mission_impact")
            | {
                "packages": len(packages[asset]),
                "direct_packages": sum(row["is_direct"] for row in packages[asset]),
                "vulnerable_packages": len(group_rows(findings[asset], "package")),
                "findings": len(findings[asset]),
                "in_kev": sum(row["in_kev"] for row in findings[asset]),
                "act_or_attend": sum(
                    row["ssvc_decision"] in ("act", "attend") for row in findings[asset]
                ),
                "without_fix": sum(not row["fixed_in"] for row in findings[asset]),
                "shortest_deadline_days": min_non_null(
                    row["remediation_days"] for row in findings[asset]
                ),
                "scanned_at": scan["scanned_at"],
            }
            for asset, scan in self.scans.items()
        ]

    @cached_property
    def asset_worklist(self):
        columns = "package version upgrade_to vulnerabilities ssvc_decision deadline_days most_urgent priority_rank"
        matching_assets = [
            row for row in self.asset_summary if "web" in row["asset"].lower()
        ]
        matching_assets.sort(key=lambda row: (-row["findings"], row["asset"]))
        upgrades = group_rows(self.asset_upgrades, "asset")
        return [
            pick(asset, "asset findings")
            | {"asset_position": position, "step": step}
            | pick(upgrade, columns)
            for position, asset in enumerate(matching_assets, 1)
            for step, upgrade in list(enumerate(upgrades[asset["asset"]], 1))
            or [(0, dict.fromkeys(columns.split()))]
        ]

    @cached_property
    def fleet_flaw_exposure(self):
        return [
            pick(findings[0], "vuln_id in_kev")
            | {
                "assets": len(group_rows(findings, "asset")),
                "exposed_assets": len(
                    {
                        row["asset"]
                        for row in findings
                        if row["publicly_exposed"] == "yes"
                    }
                ),
                "act_assets": len(
                    {row["asset"] for row in findings if row["ssvc_decision"] == "act"}
                ),
                "packages": len(group_rows(findings, "package")),
                "without_fix": sum(not row["fixed_in"] for row in findings),
                "shortest_deadline_days": min_non_null(
                    row["remediation_days"] for row in findings
                ),
                "best_rank": findings[0]["priority_rank"],
            }
            for findings in group_rows(self.asset_findings, "vuln_id").values()
        ]

    @cached_property
    def asset_alerts(self):
        columns = "asset package version fixed_in vuln_id cve_id summary in_kev ssvc_decision remediation"
        return [
            pick(row, columns + " remediation_days epss priority_reason priority_rank")
            | {
                "alert_key": "{asset}|{package}|{vuln_id}".format(**row),
                "upgrade_to": self.packages[row["asset"], row["package"]]["upgrade_to"],
                "kev_date_added": (
                    self.kev_dates[row["vuln_id"]] if row["in_kev"] else None
                ),
            }
            for row in self.asset_findings
            if (row["in_kev"] or row["ssvc_decision"] == "act")
            and self.assets[row["asset"]]["alerts"]
        ]

    @cached_property
    def alert_messages(self):
        messages = []
        for alert in self.asset_alerts:
            deadline = (
                f"within {alert['remediation_days']} days"
                if alert["remediation_days"]
                else "at the next upgrade"
            )
            title = (
                "Exploited" if alert["in_kev"] else "Act now"
            ) + ": {vuln_id} in {package} {version} ({asset})"
            body = [
                f"Decision: {alert['ssvc_decision'] or DASH}, fix {deadline}",
                f"Upgrade to: {sanitise_markdown(alert['upgrade_to'] or alert['fixed_in'])}",
                f"In KEV since: {alert['kev_date_added'] or DASH}",
                f"Why: {sanitise_markdown(alert['priority_reason'])}",
                f"Advisory: {sanitise_markdown(alert['summary'])}",
                f"<!-- alert:{alert['alert_key']} -->",
            ]
            messages.append(
                {
                    "alert_key": alert["alert_key"],
                    "title": title.format(**alert)[:250],
                    "body": "\n".join(body),
                }
            )
        return messages

    @cached_property
    def sync_alert_tickets(self):
        tickets, actions = {}, []
        for ticket in sorted(self.inputs["open_tickets"], key=itemgetter("number")):
            if not ticket["is_pull_request"] and (
                marker := re.search("<!-- alert:(.+?) -->", ticket["body"] or "")
            ):
                tickets.setdefault(marker[1], ticket)
        for message in self.alert_messages:
            ticket = tickets.pop(message["alert_key"], None)
            if not ticket or pick(ticket, "title body") != pick(message, "title body"):
                actions.append(
                    message
                    | {
                        "action": "update" if ticket else "create",
                        "number": get_nested(ticket, "number"),
                    }
                )
        close_action = {"action": "close", "title": None, "body": None}
        return actions + [
            close_action | {"alert_key": key, "number": ticket["number"]}
            for key, ticket in tickets.items()
        ]
