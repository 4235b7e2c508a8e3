"""Generate a small dataset for every input table, with an edge case in nearly every row.

All data is synthetic, and malformed documents are intentional. Only key and not-null constraints are guaranteed.
The data is skewed: in each of the record version, advisory fetch and report tables, one key has a third of the rows.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import builders as b
from tests.support.builders import at, cve

CVES = range(260)
PADDING = ["", "", " ", "\xa0", "\t", "\N{EM SPACE} ", "\n"]
VECTORS = [
    b.CRITICAL_NETWORK_VECTOR,
    b.LOW_LOCAL_VECTOR,
    "CVSS:3.1/MAV:N/AC:L/PR:N/UI:N/MC:H/I:H",
    "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H",
    "CVSS:4.0/AV:N/AC:L/AT:P/PR:N/UI:N/VC:H/VI:L",
    "AV:N/AC:L/Au:N/C:C/I:C",
    "av:n/ac:l/au:n",
    "",
]
TIMES = [
    "2024-10-01T00:00:00Z",
    "2024-09-30T23:59:59.999999",
    "2023-01-01T08:00:00.5Z",
    "2025-01-15T10:00:00",
]
BAD_TIMES = [
    "2024-02-30T00:00:00",
    "2024-01-01",
    "2024-01-01 10:00:00",
    "2024-01-01T10:00:00+01:00",
    "2024-01-01T24:00:00",
    "",
]
DAYS = [
    date(2021, 12, 1),
    date(2024, 10, 1),
    date(2024, 10, 15),
    date(2024, 12, 2),
    date(2025, 1, 1),
    date(2025, 2, 1),
    date(2025, 3, 1),
    date(2025, 8, 1),
    date(2025, 8, 9),
    date(2025, 8, 10),
    date(2025, 9, 14),
]
PACKAGES = ["Web_Kit", "web.kit", "WEB--KIT", "zlib", "a-b", "Ünï"]
VERSIONS = [
    "1",
    "1.0",
    "1.0.0",
    "v1.0.0.0",
    "1.0rc1",
    "1.0.0-RC.1",
    "1.0-1",
    "1.0.post1.dev2",
    "1.0.dev0",
    "1.0+x.1",
    "2.9",
    "2.10",
    "2.10.0",
    "1!0.1",
    "0",
    "0.dev0",
    " 2.9 ",
    "nightly",
    "",
    "1.0.*",
    "3." + "9" * 30,
]
LINES = [
    "web-kit==1.0",
    "Zlib[a,b] >=1, <3 ; os_name == 'posix'  # why",
    "a.b \\",
    "    --hash=sha256:00 \\ ",
    "",
    "  # note",
    "-r base.txt",
    "-c ../requirements.txt",
    "--requirement=sub/more.txt",
    "\xa0a_b\t",
]
BAD_LINES = [
    "-r ../../up.txt",
    "-r /etc/x",
    "-r c:\\x",
    "-rbase.txt",
    "-r a b",
    "--pre",
    "x @ https://files.example/x",
    "x=1",
    "x#y",
    "x ; (os_name == 'a'",
    "-r missing.txt",
]
FILES = [
    "requirements.txt",
    "base.txt",
    "sub/more.txt",
    "sub/base.txt",
    "sub/sub/more.txt",
]


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    generator = _InputGenerator(seed)
    landed_files = (
        generator.catalogs() + generator.score_files() + generator.record_files()
    )
    return {
        "nvd_records": generator.records(),
        "kev_entries": generator.kev_entries(),
        "epss_scores": generator.scores(),
        "landed_files": landed_files,
        "load_log": generator.load_log(landed_files),
        "nvd_syncs": [
            b.sync(at(14)),
            b.sync(at(2)) | {"finished_at": at(15)},
            b.sync(at(14)),
        ],
        "advisory_docs": generator.advisories(),
        "asset_registry": generator.registry(),
        "requirement_files": generator.requirement_files(),
        "resolver_reports": generator.reports(),
        "open_tickets": generator.tickets(),
    }


class _InputGenerator(Random):
    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def some(self, factory, max_size: int = 3) -> list | None:
        """Generate a random list that may be null, be empty or contain null elements."""
        return self.maybe(
            [self.maybe(factory(), 0.92) for _ in range(self.randint(0, max_size))],
            0.92,
        )

    def holed(self, **fields) -> dict:
        """Return a dict of the given fields, with some randomly set to null or omitted."""
        return {
            name: self.maybe(value, 0.95)
            for name, value in fields.items()
            if self.random() < 0.95
        }

    def one(self, *choices):
        return self.choice(choices)

    def padded(self, text: str) -> str:
        return self.choice(PADDING) + text + self.choice(PADDING)

    def damaged(self, text: str, probability: float = 0.1) -> str | None:
        if self.random() > probability:
            return text
        return self.one(
            None,
            "",
            text[:-1],
            text[: len(text) // 2],
            text + "x",
            text + text,
            f"[{text}]",
            "null",
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def metrics(self) -> dict:
        def make_cvss() -> dict:
            data = self.holed(
                version=self.one("3.1", "3.1", "3.1", "3.0", "4.0", "2.0", "9.9"),
                vectorString=self.choice(VECTORS),
                baseScore=self.one(0, 3.9, 4, 6.0, 6.9, 7.0, 7.25, 9.8, 9.8, 10),
                baseSeverity=self.one("HIGH", "critical", "MEDIUM", "Odd"),
            )
            metric_type = self.one("Primary", "Secondary", "Secondary", "primary")
            return self.holed(
                source=self.one(b.PUBLISHER, "x"),
                type=metric_type,
                baseSeverity="low",
                cvssData=data,
            )

        def make_ssvc() -> dict:
            options = [
                self.maybe(
                    self.holed(exploitation=self.one("none", "poc", "active", "Active"))
                ),
                self.holed(automatable=self.one("yes", "yes", "no", "no", "Yes")),
                self.holed(
                    technicalImpact=self.one("total", "partial"), exploitation="poc"
                ),
            ]
            role = self.one(
                "CISA Coordinator", "CISA Coordinator", "CISA Coordinator", "Supplier"
            )
            time = self.choice(TIMES * 4 + BAD_TIMES)
            return self.holed(
                source="s",
                ssvcData=self.holed(
                    timestamp=time, role=role, version="2", options=options
                ),
            )

        return self.holed(
            cvssMetricV31=self.some(make_cvss, 4),
            other=self.one([], [1, "x"], [{"source": "s"}]),
            cvssMetricV9=self.some(make_cvss, 1),
            ssvcV203=self.some(make_ssvc),
        )

    def weaknesses(self) -> list | None:
        def make_desc() -> dict:
            return self.holed(
                lang=self.one("en", "en", "EN"),
                value=self.one("CWE-79", "CWE-120", "cwe-1", "NVD-CWE-Other"),
            )

        return self.some(
            lambda: self.holed(
                source=self.one("a", "b"),
                type="Primary",
                description=self.some(make_desc),
            )
        )

    def links(self) -> list | None:
        def make_tag() -> str:
            return self.one("Exploit", "exploit", "Patch", "Vendor Advisory", "Other")

        return self.some(
            lambda: self.holed(
                url="https://vendor.example/1", source="s", tags=self.some(make_tag)
            )
        )

    def cpe(self) -> str:
        return self.one(
            "cpe:2.3:a:Sombre:r-s:1",
            "cpe:2.3:a:a:b:2",
            "cpe:2.3:a:a-:a:2",
            "cpe:2.3:a:a\\:b:c",
            "cpe:2.3:a:a",
            "",
        )

    def records(self) -> list[dict]:
        rows_by_key = {}
        for number in [*CVES[10:], *self.choices(CVES[10:], k=60), *[11] * 150]:
            modified = self.one(at(1), at(14), at(16)) + timedelta(
                seconds=self.randint(0, 50) * (number == 11)
            )
            row = b.make_nvd_record(
                number,
                source_identifier=self.maybe(b.PUBLISHER),
                published=self.one(
                    datetime(2017, 12, 31, 23),
                    *[datetime(2020, 1, 1)] * 3,
                    datetime(2025, 1, 1),
                ),
                last_modified=modified,
                vuln_status=self.one(*["Analyzed"] * 9, "Rejected", "rejected"),
                cve_tags=self.some(
                    lambda: self.holed(
                        source_identifier="s",
                        tags=self.some(lambda: self.one("b", "B", "é")),
                    )
                ),
                description_en=self.maybe(self.padded("A fläw \N{GRINNING FACE}")),
                metrics=self.damaged(json.dumps(self.metrics()), 0.05),
                weaknesses=self.weaknesses(),
                refs=self.links(),
                cpes=self.some(self.cpe, 6),
                loaded_at=self.one(at(10), at(13), at(14, 20)),
            )
            rows_by_key[number, modified, row["loaded_at"]] = row
        return self.repeated(list(rows_by_key.values()))

    def kev_entries(self) -> list[dict]:
        return [
            b.make_kev_entry(
                number,
                added=self.choice(DAYS[:-1])
                + timedelta(days=self.one(-1, 0, 1, 28, 29, 30)),
                vendor_project=self.padded("Ombre"),
                product=self.padded("r s"),
                short_description=self.maybe(self.padded("text")),
                known_ransomware_use=self.one("Known", "known", "Unknown", None),
                cwes=self.some(lambda: self.one("CWE-9", "CWE-1")),
            )
            for number in CVES[::3]
        ]

    def scores(self) -> list[dict]:
        return [
            b.make_epss_score(
                number,
                day,
                self.one(
                    0.0,
                    0.001,
                    0.001,
                    0.001,
                    0.29,
                    0.99999,
                    1.0,
                    round(self.random(), 5),
                ),
                percentile=self.one(None, 0.89999, 0.9, 1.0),
                model_version=self.one(None, "v1", "v2"),
                loaded_at=loaded_at,
            )
            for day in DAYS
            for loaded_at in self.sample(
                [at(9, 20), at(13, 18), at(14)], self.randint(1, 3)
            )
            for number in CVES
            if self.random() < 0.9
        ]

    def catalogs(self) -> list[dict]:
        def make_entries(numbers: range) -> list[dict]:
            return [
                b.make_catalog_entry(
                    number, product=self.padded("W"), dateAdded=str(self.choice(DAYS))
                )
                | self.holed(
                    dueDate=self.one("", "2025-10-01"),
                    notes="",
                    cwes=self.some(lambda: "CWE-1"),
                    more={"a": [1]},
                )
                for number in numbers
            ]

        invalid_entries = [
            *(
                None,
                7,
                "text",
                json.dumps(b.make_catalog_entry(1)),
                [b.make_catalog_entry(1)],
                {},
            ),
            *(
                b.make_catalog_entry(1, product=""),
                b.make_catalog_entry(1, dateAdded="2025-9-1"),
                b.make_catalog_entry(1),
            ),
            *(
                b.make_catalog_entry(2, product=" "),
                b.make_catalog_entry(2, dueDate="soon"),
                b.make_catalog_entry(3, dueDate="2025-02-29"),
            ),
            *(
                b.make_catalog_entry(0, cveID=cve_id)
                for cve_id in (
                    "CVE-24-1",
                    cve(4) + "\n",
                    "cve-2024-0004",
                    "CVE-2024-٠٠٠٤",
                    None,
                )
            ),
        ]
        payload = b.catalog(at(19), make_entries(range(100)))["text"]
        return [
            b.catalog(at(15), make_entries(range(82))),
            b.catalog(at(16), make_entries(range(60)), "a"),
            b.catalog(at(16), make_entries(range(60, 100)), "b"),
            b.catalog(at(16), [], "c"),
            b.catalog(at(17), make_entries(range(94))),
            b.catalog(at(17, 13), make_entries(range(5, 100))),
            b.catalog(at(18), invalid_entries, "a"),
            b.catalog(at(18), make_entries(range(5)), "B"),
            b.catalog(at(18, 13), []),
            b.catalog(at(18, 14), make_entries(range(3)), count=4),
            b.catalog(at(18, 15), make_entries(range(3)), count=None),
            b.catalog(at(18, 16), make_entries(range(3)), catalogVersion=None),
            b.catalog(at(18, 17), [], vulnerabilities=None),
            *(
                b.landed("kev", at(19), text, str(i))
                for i, text in enumerate([payload[:-1], payload + "]", "", "[]"])
            ),
        ]

    def score_files(self) -> list[dict]:
        valid_rows = "".join(
            f"{cve(number)},{self.one('1', '0', '.5', '5e-1', '+0.25', '1.')}\r\n"
            for number in CVES
        )
        bad_rows = "a,1,\n,0.5,0.5\n\n \na,,2\na,-1,-0.1\na,NaN,1\na, 1,1\na,1\na,1,1,1\na,1d,1\na,0x1,1\na,1e999,1\r"
        headers = [
            "",
            "#",
            "#score_date:2025-02-30\ncve,epss",
            "\ncve,epss",
            "CVE,EPSS\na,1",
            "cve,epss\na,1",
            " #model_version:a,x,model_version:b:c,score_date:2025-09-19x \r\n\xa0cve,epss \na,1",
            "#model_version:, score_date:2025-09-19\ncve,epss",
        ]
        return [
            b.landed(
                "epss",
                at(15),
                "cve,epss\r\n" + valid_rows,
                requested_day=date(2025, 9, 15),
            ),
            b.make_score_file(at(15, 13), date(2025, 2, 1), CVES, 0.1),
            b.make_score_file(at(15, 14), date(2025, 2, 1), CVES[:150], 0.2),
            b.make_score_file(at(16, 1), date(2024, 11, 3)),
            b.make_score_file(at(16, 2), date(2024, 11, 2), range(30)),
            b.make_score_file(at(16, 3), date(2024, 11, 2), range(15), part="a"),
            b.make_score_file(at(16, 3), date(2024, 11, 2), range(15, 25), part="b"),
            b.make_score_file(at(16, 3), date(2024, 11, 2), [], part="c"),
            b.make_score_file(at(16, 4), date(2024, 11, 1), range(19)),
            b.make_score_file(at(16, 5), date(2024, 5, 4)),
            b.make_score_file(at(17), date(2025, 9, 17), part="a"),
            b.make_score_file(at(17), date(2025, 9, 17), range(19, 40), part="b"),
            b.make_score_file(at(17, 13), date(2025, 9, 16)),
            b.make_score_file(at(17, 13), date(2025, 9, 17), []),
            b.make_score_file(at(17, 14), date(2025, 9, 17))
            | {"requested_day": date(2025, 9, 18)},
            b.landed(
                "epss",
                at(18),
                "cve,epss,percentile\n" + bad_rows,
                requested_day=date(2025, 9, 18),
            ),
            *(b.landed("epss", at(19), text, str(i)) for i, text in enumerate(headers)),
        ]

    def record_files(self) -> list[dict]:
        def make_cpe_node() -> dict:
            return self.holed(
                cpeMatch=self.some(
                    lambda: self.holed(
                        vulnerable=self.random() < 0.7, criteria=self.cpe()
                    )
                )
            )

        def make_changes(count: int, *times: datetime) -> list[dict]:
            return [
                b.change(
                    self.randrange(40),
                    self.choice(times),
                    self.padded(f"ünï {self.random()}"),
                    **self.holed(
                        sourceIdentifier=b.PUBLISHER,
                        cveTags=self.some(
                            lambda: self.holed(sourceIdentifier="s", tags=["t"])
                        ),
                        metrics=self.metrics(),
                        weaknesses=self.weaknesses(),
                        references=self.links(),
                        configurations=self.some(
                            lambda: self.holed(nodes=self.some(make_cpe_node))
                        ),
                    ),
                )
                for _ in range(count)
            ]

        times = (
            at(13, 11, 59),
            at(13),
            at(14),
            at(16),
            at(17),
            at(20, 18),
            at(20, 18, 1),
        )
        invalid_changes = [
            None,
            {},
            {"cve": None},
            b.change(1, at(17), id="x"),
            b.change(2, at(17), vulnStatus=None),
        ]
        invalid_changes += [
            b.change(3 + i, at(17), published=time) for i, time in enumerate(BAD_TIMES)
        ]
        duplicate_key_changes = [
            b.change(50, at(17), lastModified="never"),
            b.change(50, at(17)),
            b.change(50, at(16), vulnStatus=None),
        ]
        valid_feed = b.make_feed_file(at(15, 6), 2019, make_changes(5, at(1)))
        manifests = [
            None,
            "size:1",
            "size:x\nsha256:a",
            "size:1\nsha256:a",
            valid_feed["manifest"] + " sha256:AB \n",
        ]
        return [
            *(
                b.make_api_page(at(day), make_changes(15, *times), name)
                for day in (15, 16, 17)
                for name in ("a", "B")
            ),
            b.make_api_page(at(17, 13), duplicate_key_changes),
            b.make_api_page(at(18), invalid_changes, "a"),
            b.make_api_page(at(18), make_changes(5, *times), "b"),
            b.make_api_page(at(19), []),
            b.landed(
                "nvd_api",
                at(19, 13),
                '{"vulnerabilities": [{"cve": {"id": "CVE-2024-0001"}}',
            ),
            b.landed("nvd_api", at(19, 14), "{}"),
            *(
                b.make_feed_file(
                    at(15, hour), 2017, make_changes(15, at(1), at(14), at(16)), part
                )
                for hour in (3, 4)
                for part in "abc"
            ),
            b.make_feed_file(at(15, 5), 2018, []),
            *(
                valid_feed | {"path": f"feed-{i}", "manifest": manifest}
                for i, manifest in enumerate(manifests)
            ),
        ]

    def load_log(self, landed_files: list[dict]) -> list[dict]:
        def make_log_entry(
            file: dict, source: str, sha256: str, loaded_at: datetime
        ) -> dict:
            metadata = {"version": self.one("a", "B"), "row_count": self.randint(0, 9)}
            return {
                "source": source,
                "url": file["url"],
                "sha256": sha256,
                "loaded_at": loaded_at,
            } | metadata

        tied_file, superseded_file, wrong_case_file = [
            file for file in landed_files if file["source"] == "nvd_feed"
        ][:3]
        rows = [
            make_log_entry(tied_file, "nvd", b.sha256(tied_file["text"]), at(9)),
            make_log_entry(tied_file, "nvd", "0" * 64, at(9)),
            make_log_entry(
                superseded_file, "nvd", b.sha256(superseded_file["text"]), at(8)
            ),
            make_log_entry(superseded_file, "nvd", "0" * 64, at(9)),
            make_log_entry(
                wrong_case_file, "NVD", b.sha256(wrong_case_file["text"]), at(9)
            ),
        ]
        return rows + rows[:1]

    def advisories(self) -> list[dict]:
        def make_events() -> list:
            codes = self.one("if", "if", "il", "i", "ifif", "iif", "fi", "ilf")
            names = {"i": "introduced", "f": "fixed", "l": "last_affected"}
            return [
                self.maybe(
                    {names[code]: self.choice(VERSIONS + ["0"] * 9 * (code == "i"))},
                    0.95,
                )
                for code in codes
            ]

        def make_affected_entry() -> dict:
            return self.holed(
                package=self.holed(
                    name=self.choice(PACKAGES),
                    ecosystem=self.one(*["PyPI"] * 6, "pypi"),
                ),
                versions=self.some(lambda: self.choice(VERSIONS), 2),
                ranges=self.some(
                    lambda: self.holed(
                        type=self.one(*["ECOSYSTEM"] * 5, "GIT"), events=make_events()
                    ),
                    2,
                ),
            )

        ids = [f"{self.one('GHSA', 'PYSEC', 'ABC')}-{number}" for number in range(60)]
        summaries = [
            "",
            " `|\n",
            "Tell @all `now`\xa0| ok",
            "@" * 151,
            "\N{GRINNING FACE}" * 300,
            "plain",
        ]
        rows = []
        for number, osv_id in enumerate(ids * 2 + ids[:1] * 60):
            document = self.holed(
                aliases=self.some(
                    lambda: self.one(
                        cve(self.randrange(45)),
                        cve(self.randrange(45)),
                        self.choice(ids),
                    ),
                    2,
                ),
                summary=self.choice(summaries),
                severity=self.some(
                    lambda: self.holed(
                        type=self.one("CVSS_V3", "CVSS_V4"), score=self.choice(VECTORS)
                    )
                ),
                affected=self.some(make_affected_entry),
            )
            row = b.make_advisory(
                osv_id,
                at(1) + timedelta(hours=number),
                self.one("1", "1", "1", "2", "3"),
            )
            rows.append(row | {"doc": self.damaged(json.dumps(document))})
        return self.repeated(rows)

    def asset_name(self, number: int) -> str:
        return f"{('WEB', 'db', 'büro-web', 'x' * 250)[number % 4]}-{number}"

    def registry(self) -> list[dict]:
        valid_assets = [
            b.asset(
                number,
                self.padded(self.asset_name(number)),
                requirements=self.one(
                    ["requirements.txt"],
                    ["./sub\\..\\requirements.txt", "base.txt", "base.txt"],
                ),
                direct_requirements=self.one(
                    None, [], ["base.txt"], ["sub//more.txt"], ["base.txt", ""]
                ),
                publicly_exposed=self.one("yes", "no"),
                mission_impact=self.one("low", "medium", "high"),
                alerts=self.one(None, True, True, False),
                **self.one(
                    {},
                    {"path": "", "repo": "a/b.c"},
                    {"path": None, "repo": "a/b", "ref": "v/1"},
                    {"ref": ".."},
                ),
            )
            for number in range(24)
        ]
        edge_cases = [
            *({"name": name} for name in (None, " \t", "twin", " twin")),
            *(
                {"path": None},
                {"repo": "a/b"},
                {"python": "3.100"},
                {"python": ""},
                {"python": "3.9\n"},
            ),
            *(
                {"requirements": files}
                for files in (None, [], [None], ["/a"], ["a/../.."], ["c:\\a"], ["\\a"])
            ),
            *(
                {"publicly_exposed": None},
                {"mission_impact": "High"},
                {"direct_requirements": ["../a"]},
            ),
            *(
                {"path": None, "repo": repo, "ref": ref}
                for repo, ref in (
                    ("a", None),
                    ("ä/b", None),
                    ("a/b", ""),
                    ("a/b", "a..b"),
                )
            ),
            {"name": self.asset_name(1), "python": "2.7"},
            {"requirements": ["a:b/../..a"]},
        ]
        return valid_assets + [
            b.asset(100 + i, self.asset_name(24 + i)) | case
            for i, case in enumerate(edge_cases)
        ]

    def requirement_files(self) -> list[dict]:
        def make_text(number: int, file: str) -> str:
            lines = (
                LINES
                if number % 2
                else [line for line in LINES if not line.startswith("-")]
            )
            lines = self.choices(
                lines + BAD_LINES * (number % 5 == 0), k=self.randint(0, 7)
            )
            return self.one("\n", "\r\n").join(
                ["-r chain/0.txt"] * (number == 2 and file == FILES[0]) + lines
            )

        rows = [
            b.make_requirement_file(self.asset_name(n), make_text(n, file), file)
            for n in range(26)
            for file in FILES
        ]
        include_chain = [
            b.make_requirement_file(
                self.asset_name(2), f"-r {(n + 1) % 52}.txt", f"chain/{n}.txt"
            )
            for n in range(52)
        ]
        return self.repeated(rows + include_chain)

    def reports(self) -> list[dict]:
        def make_entry() -> dict:
            package = self.holed(
                name=self.choice(PACKAGES), version=self.choice(VERSIONS)
            )
            return self.holed(metadata=package, requested=self.random() < 0.5)

        return self.repeated(
            [
                {
                    "asset": self.asset_name(number),
                    "scanned_at": at(1) + timedelta(hours=hours),
                    "report": self.damaged(
                        json.dumps(
                            self.holed(version="1", install=self.some(make_entry, 9))
                        ),
                        0.2,
                    ),
                }
                for hours, number in enumerate(
                    [*range(1, 28), *range(1, 28), *[4] * 27]
                )
            ]
        )

    def tickets(self) -> list[dict]:
        def make_alert_marker() -> str:
            return f"<!-- alert:{self.asset_name(self.randrange(24))}|web-kit|{cve(self.randrange(0, 45, 3))} -->"

        edge_case_bodies = [
            None,
            "",
            "<!-- alert: -->",
            "<!-- alert: --> -->",
            "<!-- alert:a\nb --> <!-- alert:c --> <!-- alert:d -->",
        ]
        bodies = edge_case_bodies + [
            f"old text\n{make_alert_marker()}" for _ in range(200)
        ]
        return self.repeated(
            [
                {
                    "number": number,
                    "title": "old",
                    "body": body,
                    "is_pull_request": self.random() < 0.1,
                }
                for number, body in enumerate(bodies)
            ]
        )
