"""Builders for test rows and documents. All IDs, names, addresses and texts are synthetic."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime

CRITICAL_NETWORK_VECTOR = "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H"
LOW_LOCAL_VECTOR = "CVSS:3.1/AV:L/AC:L/PR:L/UI:N/S:U/C:L/I:N/A:N"
PUBLISHER = "cna@vendor.example"
LOADED_AT = datetime(2025, 9, 14, 12)


def cve(number: int) -> str:
    return f"CVE-2024-{number:04d}"


def at(day: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a timestamp in September 2025."""
    return datetime(2025, 9, day, hour, minute)


def score(
    version="3.1",
    value=9.8,
    vector=CRITICAL_NETWORK_VECTOR,
    severity="CRITICAL",
    provider="nvd",
) -> dict:
    source = {"nvd": "analyst@database.example", "cna": PUBLISHER}.get(
        provider, "someone@else.example"
    )
    cvss_data = {
        "version": version,
        "vectorString": vector,
        "baseScore": value,
        "baseSeverity": severity,
    }
    return {
        "source": source,
        "type": "Primary" if provider == "nvd" else "Secondary",
        "cvssData": cvss_data,
    }


def make_assessment(
    timestamp: str,
    exploitation="none",
    automatable="no",
    impact="partial",
    role="CISA Coordinator",
) -> dict:
    options = [
        {"exploitation": exploitation},
        {"automatable": automatable},
        {"technicalImpact": impact},
    ]
    return {
        "source": "coordinator",
        "ssvcData": {
            "timestamp": timestamp,
            "role": role,
            "version": "2.0.3",
            "options": options,
        },
    }


def make_nvd_record(number: int, scores=(), assessments=(), **fields) -> dict:
    """Build a row for the nvd_records table."""
    return {
        "cve_id": cve(number),
        "source_identifier": PUBLISHER,
        "published": datetime(2023, 6, 1),
        "last_modified": datetime(2024, 1, 1),
        "vuln_status": "Analyzed",
        "description_en": "stored",
        "metrics": json.dumps(
            {"cvssMetricV31": list(scores), "ssvcV203": list(assessments)}
        ),
        "loaded_at": LOADED_AT,
    } | fields


def make_kev_entry(number: int, added: date = date(2025, 9, 1), **fields) -> dict:
    """Build a row for the kev_entries table."""
    name_fields = {
        "vendor_project": "Acme",
        "product": "Widget",
        "vulnerability_name": "Widget flaw",
    }
    load_metadata = {"catalog_version": "stored", "loaded_at": LOADED_AT}
    return (
        {"cve_id": cve(number), "date_added": added}
        | name_fields
        | load_metadata
        | fields
    )


def make_epss_score(number: int, score_date: date, epss: float, **fields) -> dict:
    """Build a row for the epss_scores table."""
    return {
        "score_date": score_date,
        "cve_id": cve(number),
        "epss": epss,
        "loaded_at": LOADED_AT,
    } | fields


def sync(covered_until: datetime) -> dict:
    return {
        "mode": "api",
        "covered_until": covered_until,
        "cve_count": 1,
        "finished_at": covered_until,
    }


def landed(
    source: str, fetched_at: datetime, text: str, name: str = "file", **fields
) -> dict:
    """Build a row for the landed_files table."""
    path = f"{source}/{fetched_at:%Y-%m-%dT%H%M}/{name}"
    return {
        "path": path,
        "source": source,
        "fetched_at": fetched_at,
        "url": f"{source}/{name}",
        "text": text,
    } | fields


def make_catalog_entry(number: int, **fields) -> dict:
    name_fields = {
        "vendorProject": "Acme",
        "product": "Widget",
        "vulnerabilityName": "Widget flaw",
    }
    return {"cveID": cve(number), "dateAdded": "2025-09-01"} | name_fields | fields


def catalog(
    fetched_at: datetime, entries: list, name: str = "catalog.json", **header
) -> dict:
    document = {
        "catalogVersion": f"{fetched_at:%Y.%m.%d}",
        "count": len(entries),
        "vulnerabilities": entries,
    }
    return landed("kev", fetched_at, json.dumps(document | header), name)


def make_score_file(
    fetched_at: datetime,
    score_date: date,
    cve_numbers=range(20),
    epss: float = 0.5,
    part: str = "",
) -> dict:
    header_lines = [
        f"#model_version:v1,score_date:{score_date}T00:00:00Z",
        "cve,epss,percentile",
    ]
    text = (
        "\n".join(
            header_lines + [f"{cve(number)},{epss},0.5" for number in cve_numbers]
        )
        + "\n"
    )
    return landed(
        "epss",
        fetched_at,
        text,
        f"scores-{score_date}{part}.csv",
        requested_day=score_date,
    )


def change(number: int, modified: datetime, text: str = "landed", **fields) -> dict:
    """Build a CVE change record for an NVD API page or feed."""
    timestamps = {
        "published": "2023-06-01T00:00:00.000",
        "lastModified": modified.isoformat(),
    }
    details = {
        "vulnStatus": "Analyzed",
        "descriptions": [
            {"lang": "es", "value": "otro"},
            {"lang": "en", "value": text},
        ],
    }
    return {"cve": {"id": cve(number)} | timestamps | details | fields}


def make_api_page(fetched_at: datetime, changes: list, name: str = "page.json") -> dict:
    return landed("nvd_api", fetched_at, json.dumps({"vulnerabilities": changes}), name)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_feed_file(
    fetched_at: datetime, year: int, changes: list, part: str = ""
) -> dict:
    text = json.dumps({"vulnerabilities": changes}, ensure_ascii=False)
    manifest = (
        f"gzSize:1\r\nsize:{len(text.encode())}\r\nsha256:{sha256(text).upper()}\r\n"
    )
    return landed(
        "nvd_feed", fetched_at, text, f"year-{year}{part}.json", manifest=manifest
    )


def asset(entry_no: int, name: str | None, **fields) -> dict:
    """Build a row for the asset_registry table."""
    defaults = {
        "path": "here",
        "requirements": ["requirements.txt"],
        "publicly_exposed": "yes",
        "mission_impact": "high",
    }
    return {"entry_no": entry_no, "name": name} | defaults | fields


def make_requirement_file(
    name: str, text: str = "", file: str = "requirements.txt"
) -> dict:
    return {"asset": name, "file": file, "text": text}


def make_resolver_report(
    name: str, scanned_at: datetime, packages: dict[str, str] | None
) -> dict:
    """Build a row for the resolver_reports table. ``packages=None`` represents a failed scan."""
    install_entries = [
        {"metadata": {"name": package, "version": version}}
        for package, version in (packages or {}).items()
    ]
    return {
        "asset": name,
        "scanned_at": scanned_at,
        "report": (
            None if packages is None else json.dumps({"install": install_entries})
        ),
    }


def make_affected_entry(package: str, *events: dict) -> dict:
    return {
        "package": {"name": package, "ecosystem": "PyPI"},
        "ranges": [{"type": "ECOSYSTEM", "events": list(events)}],
    }


def make_advisory(
    osv_id: str, fetched_at: datetime = LOADED_AT, modified: str = "1", **document
) -> dict:
    """Build a row for the advisory_docs table."""
    return {
        "osv_id": osv_id,
        "modified": modified,
        "fetched_at": fetched_at,
        "doc": json.dumps(document),
    }


def make_cve_advisory(number: int, package: str, fixed_version: str) -> dict:
    """Build an advisory for one CVE that affects all package versions below ``fixed_version``."""
    affected_entries = [
        make_affected_entry(package, {"introduced": "0"}, {"fixed": fixed_version})
    ]
    return make_advisory(
        f"GHSA-{number}",
        aliases=[cve(number)],
        summary="A made-up flaw",
        affected=affected_entries,
    )
