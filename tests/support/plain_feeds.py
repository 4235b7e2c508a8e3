"""Pure-Python reference implementations of the feed queries: slow and sequential, but easy to verify."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cached_property
from operator import itemgetter

from tests.support.builders import sha256

NOW = datetime(2025, 9, 20, 18)
KEV_TEXT_FIELDS = {
    "cve_id": "cveID",
    "vendor_project": "vendorProject",
    "product": "product",
    "vulnerability_name": "vulnerabilityName",
    "short_description": "shortDescription",
    "required_action": "requiredAction",
    "known_ransomware_use": "knownRansomwareCampaignUse",
    "notes": "notes",
}
RECORD_FIELDS = (
    "cve_id source_identifier published last_modified vuln_status description_en cpes"
)


def pick(row: dict, columns: str) -> dict:
    return {column: row[column] for column in columns.split()}


def group_rows(rows, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def parse_json_object(text: str | None) -> dict | None:
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def get_nested(value, *keys: str):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_nested_list(value, *keys: str) -> list:
    return get_nested(value, *keys) or []


def _parse_iso(target_type: type, pattern: str, text: str | None):
    try:
        return (
            target_type.fromisoformat(text.rstrip("Z"))
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_date(text: str | None) -> date | None:
    return _parse_iso(date, r"\d{4}-\d\d-\d\d", text)


def parse_timestamp(text: str | None) -> datetime | None:
    return _parse_iso(datetime, r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d+)?Z?", text)


def is_valid_cve_id(text: str | None) -> bool:
    return bool(re.fullmatch(r"CVE-[0-9]{4}-[0-9]{4,}", text or ""))


def first_true(**conditions) -> str | None:
    return next((name for name, condition in conditions.items() if condition), None)


def parse_key_values(pairs) -> dict:
    return dict(pair.split(":", 1) for pair in pairs if ":" in pair)


class ReferenceFeeds:
    def __init__(self, inputs: dict[str, list[dict]], min_score_rows: int = 20) -> None:
        self.inputs = inputs
        self.min_score_rows = min_score_rows

    def files(self, *sources: str) -> list[dict]:
        source_files = (
            file for file in self.inputs["landed_files"] if file["source"] in sources
        )
        return sorted(source_files, key=itemgetter("fetched_at", "path"))

    def batches(self, source: str) -> dict[datetime, list[dict]]:
        return group_rows(self.files(source), "fetched_at")

    @staticmethod
    def catalog(file: dict) -> dict | None:
        document = parse_json_object(file["text"])
        field_types = type(get_nested(document, "catalogVersion")), type(
            get_nested(document, "vulnerabilities")
        )
        return document if field_types == (str, list) else None

    def catalog_rows(self, file: dict) -> list[dict]:
        document = self.catalog(file)
        return [
            {
                "path": file["path"],
                "position": position,
                "catalog_version": document["catalogVersion"],
            }
            | {
                column: get_nested(entry, field)
                for column, field in KEV_TEXT_FIELDS.items()
            }
            | {
                "date_added": parse_date(get_nested(entry, "dateAdded")),
                "due_date": parse_date(get_nested(entry, "dueDate")),
            }
            | {"cwes": get_nested_list(entry, "cwes")}
            for position, entry in enumerate(
                get_nested_list(document, "vulnerabilities")
            )
        ]

    @cached_property
    def read_kev_files(self):
        return [row for file in self.files("kev") for row in self.catalog_rows(file)]

    @cached_property
    def kev_entry_problems(self):
        rows, seen = [], set()
        for file in self.files("kev"):
            for position, entry in enumerate(
                get_nested_list(self.catalog(file), "vulnerabilities")
            ):
                cve_id = get_nested(entry, "cveID")
                due_date = get_nested(entry, "dueDate")
                required_fields = (
                    "cveID",
                    "vendorProject",
                    "product",
                    "vulnerabilityName",
                    "dateAdded",
                )
                problem = first_true(
                    not_object=not isinstance(entry, dict),
                    missing_field=not all(
                        get_nested(entry, field) for field in required_fields
                    ),
                    bad_id=not is_valid_cve_id(cve_id),
                    repeated_id=(file["fetched_at"], cve_id) in seen,
                    bad_date=not parse_date(get_nested(entry, "dateAdded"))
                    or (due_date and not parse_date(due_date)),
                )
                if problem in (None, "bad_date"):
                    seen.add((file["fetched_at"], cve_id))
                if problem:
                    rows.append(
                        pick(file, "path fetched_at")
                        | {"position": position, "cve_id": cve_id, "problem": problem}
                    )
        return rows

    @cached_property
    def validate_kev_batches(self):
        rows = []
        table_row_count = len(self.inputs["kev_entries"])
        for fetched_at, files in self.batches("kev").items():
            catalogs = [self.catalog(file) for file in files]
            row = {
                "fetched_at": fetched_at,
                "files": len(files),
                "bad_files": sum(
                    not doc or doc.get("count") != len(doc["vulnerabilities"])
                    for doc in catalogs
                ),
                "entries": sum(
                    len(get_nested_list(doc, "vulnerabilities")) for doc in catalogs
                ),
                "bad_entries": sum(
                    problem["fetched_at"] == fetched_at
                    for problem in self.kev_entry_problems
                ),
                "rows_before": table_row_count,
            }
            status = first_true(
                invalid=row["bad_files"] or row["bad_entries"],
                empty=not row["entries"],
                shrunk=row["entries"] * 20 < table_row_count * 19,
                accepted=True,
            )
            rows.append(row | {"verdict": status})
            table_row_count = (
                row["entries"] if status == "accepted" else table_row_count
            )
        return rows

    @cached_property
    def ingest_kev(self):
        table = self.inputs["kev_entries"]
        columns = (
            " ".join(KEV_TEXT_FIELDS) + " date_added due_date cwes catalog_version"
        )
        for fetched_at, files in self.accepted("kev").items():
            table = [
                pick(row, columns) | {"loaded_at": fetched_at}
                for file in files
                for row in self.catalog_rows(file)
            ]
        return table

    @staticmethod
    def score_header(file: dict) -> tuple[dict, int]:
        first_line, second_line = (
            line.strip() for line in (file["text"] + "\n").split("\n")[:2]
        )
        comment, header = (
            (first_line[1:], second_line)
            if first_line.startswith("#")
            else (None, first_line)
        )
        metadata = parse_key_values((comment or "").split(","))
        header_date = parse_date(metadata.get("score_date", "")[:10])
        requested_date = file.get("requested_day")
        problem = first_true(
            bad_header=header not in ("cve,epss", "cve,epss,percentile"),
            date_mismatch=header_date
            and requested_date
            and header_date != requested_date,
            no_date=not (header_date or requested_date),
        )
        row = {
            "path": file["path"],
            "score_date": header_date or requested_date,
            "model_version": metadata.get("model_version"),
        }
        return row | {
            "has_percentile": header == "cve,epss,percentile",
            "problem": problem,
        }, 1 + (comment is not None)

    def score_rows(self, file: dict) -> list[dict]:
        header, header_line_count = self.score_header(file)
        rows = []
        for line_no, line in enumerate(re.split("\r?\n", file["text"]), 1):
            if header["problem"] or line_no <= header_line_count or not line:
                continue
            cve_id, *fields = line.split(",")
            all_numeric = all(
                re.fullmatch(
                    r"([-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?)?", field, re.ASCII
                )
                for field in fields
            )
            unparsable = len(fields) != 1 + header["has_percentile"] or not all_numeric
            epss, percentile, *_ = [
                float(field) if field and not unparsable else None
                for field in [*fields, "", ""]
            ]
            parsed = {
                "cve_id": cve_id or None,
                "epss": epss,
                "percentile": percentile,
                "unparsable": unparsable,
            }
            rows.append(
                pick(header, "path score_date model_version")
                | {"line_no": line_no}
                | parsed
            )
        return rows

    @cached_property
    def epss_file_headers(self):
        return [self.score_header(file)[0] for file in self.files("epss")]

    @cached_property
    def read_epss_files(self):
        return [row for file in self.files("epss") for row in self.score_rows(file)]

    @cached_property
    def validate_epss_batches(self):
        results = []
        for fetched_at, files in self.batches("epss").items():
            headers = [self.score_header(file)[0] for file in files]
            score_dates = {
                header["score_date"] for header in headers if not header["problem"]
            }
            rows = [row for file in files for row in self.score_rows(file)]
            error_counts = {
                "bad_files": sum(bool(header["problem"]) for header in headers),
                "unparsable": sum(row["unparsable"] for row in rows),
                "duplicates": len(rows) - len({row["cve_id"] for row in rows} - {None}),
                "bad_ids": sum(not is_valid_cve_id(row["cve_id"]) for row in rows),
                "bad_scores": sum(
                    row["epss"] is None or not 0 <= row["epss"] <= 1 for row in rows
                ),
                "bad_percentiles": sum(
                    not 0 <= (row["percentile"] or 0) <= 1 for row in rows
                ),
            }
            accepted = (
                len(score_dates) == 1
                and not any(error_counts.values())
                and len(rows) >= self.min_score_rows
            )
            batch = {
                "fetched_at": fetched_at,
                "score_date": score_dates.pop() if len(score_dates) == 1 else None,
            }
            results.append(
                batch
                | {"files": len(files), "row_count": len(rows), "accepted": accepted}
                | error_counts
            )
        return results

    def score_history(self) -> dict[date, list[dict]]:
        loads = group_rows(self.inputs["epss_scores"], "score_date", "loaded_at")
        return {day: loads[day, loaded_at] for day, loaded_at in sorted(loads)}

    def landed_days(self) -> dict[date, list[dict]]:
        scores_by_date = {}
        for fetched_at, files in self.accepted("epss").items():
            rows = [
                row | {"loaded_at": fetched_at}
                for file in files
                for row in self.score_rows(file)
            ]
            scores_by_date[rows[0]["score_date"]] = [
                pick(row, "score_date cve_id epss percentile model_version loaded_at")
                for row in rows
            ]
        return scores_by_date

    @staticmethod
    def pruned(scores_by_date: dict[date, list[dict]]) -> dict[date, list[dict]]:
        monthly_dates = {
            day.replace(day=1): day for day in sorted(scores_by_date, reverse=True)
        }.values()
        return {
            day: rows
            for day, rows in scores_by_date.items()
            if (max(scores_by_date) - day).days <= 35 or day in monthly_dates
        }

    @cached_property
    def ingest_epss(self):
        return [
            row
            for rows in self.pruned(self.score_history() | self.landed_days()).values()
            for row in rows
        ]

    @cached_property
    def retry_refused_loads(self):
        scores_by_date = self.score_history()
        accepted = {}
        results = []
        for run, (min_rows, requested_date) in enumerate(
            [(20_000, None), (20, date(2025, 9, 16)), (20, None), (20, None)], 1
        ):
            outcomes = []
            for batch in self.validate_epss_batches:
                fetched_at, day = batch["fetched_at"], batch["score_date"]
                outcome = first_true(
                    settled=fetched_at in accepted,
                    skipped=requested_date and day != requested_date,
                    accepted=batch["accepted"] and batch["row_count"] >= min_rows,
                    refused=True,
                )
                if outcome == "accepted":
                    accepted[fetched_at] = day
                    if not any(
                        other_ts > fetched_at and other_day == day
                        for other_ts, other_day in accepted.items()
                    ):
                        scores_by_date[day] = [{"loaded_at": fetched_at}] * batch[
                            "row_count"
                        ]
                outcomes.append(
                    pick(batch, "fetched_at score_date")
                    | {"run": run, "outcome": outcome}
                )
            scores_by_date = self.pruned(scores_by_date)
            for row in outcomes:
                rows = scores_by_date.get(row["score_date"], [])
                results.append(
                    row
                    | {
                        "day_rows": len(rows),
                        "day_loaded_at": rows[0]["loaded_at"] if rows else None,
                    }
                )
        return results

    @cached_property
    def backfill_epss_months(self):
        stored = self.score_history()
        landed = self.landed_days()
        rows = []
        month = date(2021, 12, 1)
        while month <= NOW.date():
            candidates = [
                ("present", day, len(stored[day]))
                for day in sorted(stored)
                if day.replace(day=1) == month
            ]
            candidates += [
                ("loaded", day, len(landed[day]))
                for day in sorted(landed)
                if 0 <= (day - month).days < 3
            ]
            status, day, count = (
                candidates[0] if candidates else ("unavailable", None, 0)
            )
            rows.append(
                {
                    "month_start": month,
                    "status": status,
                    "score_date": day,
                    "row_count": count,
                }
            )
            month = (month + timedelta(days=31)).replace(day=1)
        return rows

    @staticmethod
    def verified(file: dict) -> dict:
        manifest = parse_key_values(
            line.strip() for line in (file.get("manifest") or "").split("\n")
        )
        size = int(manifest["size"]) if manifest.get("size", "").isdigit() else None
        digest = manifest["sha256"].lower() if "sha256" in manifest else None
        actual = {
            "actual_size": len(file["text"].encode()),
            "actual_sha256": sha256(file["text"]),
        }
        status = first_true(
            bad_manifest=None in (size, digest),
            size_mismatch=size != actual["actual_size"],
            hash_mismatch=digest != actual["actual_sha256"],
            ok=True,
        )
        return {
            "path": file["path"],
            "expected_size": size,
            "expected_sha256": digest,
            "verdict": status,
        } | actual

    @cached_property
    def verify_feed_files(self):
        return [self.verified(file) for file in self.files("nvd_feed")]

    @cached_property
    def changed_feed_files(self):
        log = sorted(self.inputs["load_log"], key=itemgetter("loaded_at", "sha256"))
        last_sha256_by_url = {
            entry["url"]: entry["sha256"] for entry in log if entry["source"] == "nvd"
        }
        rows = [
            pick(file, "path url")
            | {
                "sha256": self.verified(file)["expected_sha256"],
                "last_sha256": last_sha256_by_url.get(file["url"]),
            }
            | {"reason": "changed" if file["url"] in last_sha256_by_url else "new"}
            for file in self.files("nvd_feed")
        ]
        return [row for row in rows if row["sha256"] not in (None, row["last_sha256"])]

    @staticmethod
    def record_rows(file: dict) -> list[dict]:
        rows = []
        for position, entry in enumerate(
            get_nested_list(parse_json_object(file["text"]), "vulnerabilities")
        ):
            cve = get_nested(entry, "cve")
            nodes = [
                node
                for configuration in get_nested_list(cve, "configurations")
                for node in get_nested_list(configuration, "nodes")
            ]
            cpes = {
                get_nested(match, "criteria")
                for node in nodes
                for match in get_nested_list(node, "cpeMatch")
                if get_nested(match, "vulnerable")
            }
            descriptions_en = [
                get_nested(desc, "value")
                for desc in get_nested_list(cve, "descriptions")
                if get_nested(desc, "lang") == "en"
            ]
            rows.append(
                {
                    "path": file["path"],
                    "position": position,
                    "cve_id": get_nested(cve, "id"),
                    "source_identifier": get_nested(cve, "sourceIdentifier"),
                    "published": parse_timestamp(get_nested(cve, "published")),
                    "last_modified": parse_timestamp(get_nested(cve, "lastModified")),
                    "vuln_status": get_nested(cve, "vulnStatus"),
                    "description_en": descriptions_en[0] if descriptions_en else None,
                    "cpes": sorted(cpes - {None}),
                    "reference_count": len(get_nested_list(cve, "references")),
                }
            )
        return rows

    @cached_property
    def read_nvd_files(self):
        return [
            row
            for file in self.files("nvd_feed", "nvd_api")
            for row in self.record_rows(file)
        ]

    def kept(self, files: list[dict]) -> list[dict]:
        rows = [
            row | {"loaded_at": file["fetched_at"]}
            for file in files
            for row in self.record_rows(file)
        ]
        rows.sort(
            key=lambda row: (
                row["last_modified"] or datetime.min,
                row["path"],
                row["position"],
            )
        )
        return list({row["cve_id"]: row for row in rows}.values())

    def judge_records(self, files: list[dict]) -> dict:
        deduped_rows = self.kept(files)
        is_feed = files[0]["source"] == "nvd_feed"
        error_counts = {
            "bad_files": sum(
                get_nested(parse_json_object(file["text"]), "vulnerabilities") is None
                or (is_feed and self.verified(file)["verdict"] != "ok")
                for file in files
            ),
            "bad_ids": sum(not is_valid_cve_id(row["cve_id"]) for row in deduped_rows),
            "bad_dates": sum(
                None in (row["published"], row["last_modified"]) for row in deduped_rows
            ),
            "no_status": sum(row["vuln_status"] is None for row in deduped_rows),
        }
        raw_row_count = sum(len(self.record_rows(file)) for file in files)
        counts = {
            "files": len(files),
            "kept": len(deduped_rows),
            "collapsed": raw_row_count - len(deduped_rows),
        }
        accepted = not any(error_counts.values()) and bool(deduped_rows or not is_feed)
        return (
            pick(files[0], "source fetched_at")
            | counts
            | error_counts
            | {"accepted": accepted}
        )

    @cached_property
    def validate_nvd_batches(self):
        return [
            self.judge_records(files)
            for source in ("nvd_feed", "nvd_api")
            for files in self.batches(source).values()
        ]

    def accepted(self, source: str) -> dict[datetime, list[dict]]:
        if source == "kev":
            passed = [
                row for row in self.validate_kev_batches if row["verdict"] == "accepted"
            ]
        else:
            validation_results = (
                self.validate_epss_batches
                if source == "epss"
                else self.validate_nvd_batches
            )
            passed = [
                row
                for row in validation_results
                if row["accepted"] and row.get("source", source) == source
            ]
        return {
            row["fetched_at"]: self.batches(source)[row["fetched_at"]] for row in passed
        }

    def current_records(self) -> dict[str, dict]:
        record_versions = sorted(
            self.inputs["nvd_records"], key=itemgetter("last_modified", "loaded_at")
        )
        return {
            row["cve_id"]: row | {"cpes": row["cpes"] or []} for row in record_versions
        }

    @staticmethod
    def merge(table: dict[str, dict], records: list[dict]) -> dict:
        counts = {
            "records": len(records),
            "inserted": 0,
            "updated": 0,
            "same": 0,
            "outdated": 0,
        }
        for row in records:
            new_ts = row["last_modified"]
            old_ts = get_nested(table, row["cve_id"], "last_modified")
            outcome = first_true(
                inserted=not old_ts,
                updated=old_ts and new_ts > old_ts,
                same=new_ts == old_ts,
                outdated=True,
            )
            counts[outcome] += 1
            if outcome != "outdated":
                table[row["cve_id"]] = row
        return counts

    def merge_changes(
        self, table: dict[str, dict], watermark: datetime | None, now: datetime = NOW
    ) -> list[dict]:
        def is_in_sync_window(row: dict) -> bool:
            return (
                not watermark
                or watermark - timedelta(days=1) <= row["last_modified"] <= now
            )

        return [
            {"fetched_at": fetched_at}
            | self.merge(table, list(filter(is_in_sync_window, self.kept(files))))
            for fetched_at, files in self.accepted("nvd_api").items()
        ]

    @cached_property
    def synced(self) -> tuple[dict[str, dict], list[dict]]:
        table = self.current_records()
        watermark = max(
            (sync["covered_until"] for sync in self.inputs["nvd_syncs"]),
            default=datetime.min,
        )
        return table, self.merge_changes(
            table, watermark if NOW - watermark <= timedelta(days=90) else None
        )

    @cached_property
    def ingest_nvd_changes(self):
        return [
            pick(row, RECORD_FIELDS + " loaded_at") for row in self.synced[0].values()
        ]

    @cached_property
    def nvd_change_counts(self):
        return self.synced[1]

    def whole_records(self, table: dict[str, dict]) -> list[dict]:
        """Return the merged records with their nested fields re-read from the landed files."""
        files = self.files("nvd_feed", "nvd_api")
        entries_by_path = {
            file["path"]: get_nested_list(
                parse_json_object(file["text"]), "vulnerabilities"
            )
            for file in files
        }

        def get_nested_fields(row: dict) -> dict:
            cve = entries_by_path[row["path"]][row["position"]]["cve"]
            return {
                "metrics": json.dumps(cve.get("metrics")),
                "weaknesses": cve.get("weaknesses"),
                "refs": cve.get("references"),
            }

        return [
            row | get_nested_fields(row) if "path" in row else row
            for row in table.values()
        ]

    @cached_property
    def rebuild_nvd_from_feeds(self):
        table = self.current_records()
        changed_paths = {row["path"] for row in self.changed_feed_files}
        for files in self.accepted("nvd_feed").values():
            self.merge(
                table, [row for row in self.kept(files) if row["path"] in changed_paths]
            )
        watermark_candidates = [row["last_modified"] for row in table.values()]
        watermark_candidates += [
            sync["covered_until"] for sync in self.inputs["nvd_syncs"]
        ]
        self.merge_changes(table, max(watermark_candidates, default=None))
        return [pick(row, RECORD_FIELDS + " loaded_at") for row in table.values()]

    @cached_property
    def sync_nvd(self):
        sync = ReferenceSync(self.inputs["landed_files"])
        first_run_at = datetime(2025, 9, 15, 5, 2)
        later_run_times = [
            first_run_at + timedelta(minutes=1),
            datetime(2025, 9, 17, 18),
            NOW,
            datetime(2025, 12, 31, 18),
        ]
        runs = [
            (first_run_at, (1999, 2016)),
            (first_run_at, (2016,)),
            *((now, ()) for now in [first_run_at, *later_run_times]),
        ]
        return [
            {"run": run_number} | sync.run(*run_args)
            for run_number, run_args in enumerate(runs, 1)
        ]

    @cached_property
    def stream_nvd_pages(self):
        table = {}
        for file in self.files("nvd_feed", "nvd_api"):
            if self.judge_records([file])["accepted"]:
                self.merge(table, self.kept([file]))
        return [
            pick(
                row,
                "cve_id published last_modified vuln_status description_en cpes path",
            )
            for row in table.values()
        ]

    @cached_property
    def append_load_log(self):
        parsers = {
            "kev": lambda file: (
                self.catalog(file)["catalogVersion"],
                self.catalog_rows(file),
            ),
            "epss": lambda file: (
                str(self.score_header(file)[0]["score_date"]),
                self.score_rows(file),
            ),
            "nvd_api": lambda file: (
                f"api to {file['fetched_at']:%Y-%m-%dT%H:%M}",
                self.record_rows(file),
            ),
        }
        entries = []
        for source in parsers:
            for file in (
                file for files in self.accepted(source).values() for file in files
            ):
                version, rows = parsers[source](file)
                entry = {
                    "source": source.removesuffix("_api"),
                    "version": version,
                    "row_count": len(rows),
                }
                entries.append(
                    entry
                    | pick(file, "path url")
                    | {"sha256": sha256(file["text"]), "loaded_at": file["fetched_at"]}
                )
        return entries


class ReferenceSync:
    """Simulate successive NVD syncs from an empty table. Each run revalidates all available batches from scratch."""

    def __init__(self, landed_files: list[dict]) -> None:
        self.landed = landed_files
        self.table = {}
        self.log = []
        self.syncs = []

    @staticmethod
    def year_of(file: dict) -> int:
        return int(file["url"].partition("year-")[2][:4])

    @property
    def watermark(self) -> datetime | None:
        return max((sync["covered_until"] for sync in self.syncs), default=None)

    def run(self, now: datetime, years: tuple[int, ...] = ()) -> dict:
        mode = first_true(
            refused=any(not 2002 <= year <= now.year for year in years),
            years=years,
            feeds=not self.watermark or now - self.watermark > timedelta(days=90),
            api=True,
        )
        files = [file for file in self.landed if file["fetched_at"] <= now]
        files = [
            file
            for file in files
            if not years
            or (file["source"] == "nvd_feed" and self.year_of(file) in years)
        ]
        feeds = ReferenceFeeds(
            {"landed_files": files, "load_log": list(self.log), "kev_entries": []}
        )
        table_before, loaded_files, accepted_by_year = dict(self.table), [], {}

        if mode in ("years", "feeds"):
            changed_paths, accepted = {
                row["path"] for row in feeds.changed_feed_files
            }, feeds.accepted("nvd_feed")
            logged_loads = group_rows(self.log, "url", "loaded_at")
            changed_paths -= {
                file["path"]
                for file in files
                if (file["url"], file["fetched_at"]) in logged_loads
            }
            for fetched_at, batch in feeds.batches("nvd_feed").items():
                accepted_by_year |= dict.fromkeys(
                    map(self.year_of, batch), fetched_at in accepted
                )
            for batch in accepted.values():
                feeds.merge(
                    self.table,
                    [row for row in feeds.kept(batch) if row["path"] in changed_paths],
                )
                loaded_files += [
                    file for file in batch if file["path"] in changed_paths
                ]
            entries = (
                {"sha256": sha256(file["text"]), "loaded_at": file["fetched_at"]} | file
                for file in loaded_files
            )
            self.log += [
                pick(entry, "url sha256 loaded_at") | {"source": "nvd"}
                for entry in entries
            ]
        if mode in ("feeds", "api"):
            watermark_candidates = (
                [row["last_modified"] for row in self.table.values()]
                if mode == "feeds"
                else []
            )
            start_watermark = max(
                filter(None, [self.watermark, *watermark_candidates]),
                default=datetime(2000, 1, 1),
            )
            feeds.merge_changes(self.table, start_watermark, now)
            self.log += [row for row in feeds.append_load_log if row["source"] == "nvd"]
            if mode == "api" or (accepted_by_year and all(accepted_by_year.values())):
                self.syncs += [
                    {"covered_until": ts}
                    for ts in [*watermark_candidates, *feeds.accepted("nvd_api")]
                ]

        return {
            "mode": mode,
            "failed_years": list(accepted_by_year.values()).count(False),
            "feed_files": len(loaded_files),
            "inserted": len(self.table) - len(table_before),
            "updated": sum(
                self.table[key]["last_modified"] > row["last_modified"]
                for key, row in table_before.items()
            ),
            "watermark": self.watermark,
        }
