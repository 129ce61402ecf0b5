"""Generate a small but complete dataset with ties, nulls, duplicates and edge-case strings.

All values are synthetic, and the malformed documents and lines are intentional.
Value pools are kept small so that watches, keys and timestamps collide frequently.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table

BUCKETS = ["b", "B", "b é"]
FOLDERS = ["a", "ab", "a", "ds=1", ".h", "_t", "[x]", "é😀", "a b", "*", ""]
NAMES = [
    "x.csv",
    "y.csv",
    "X.CSV",
    "x.csv ",
    ".x.csv",
    "_SUCCESS",
    "a",
    "😀.csv",
    "￮.csv",
    "a\nb",
    "q?#%\\",
    "",
]
NUMBERED = [
    "part-00000.csv",
    "part-00000.gz",
    "part-00001.csv",
    "part-00003.x",
    "part-0002.csv",
]
WILDCARDS = [
    "*",
    "**",
    "?",
    "*.csv",
    "?.csv",
    "[a-y].csv",
    "[!x]*",
    ".*",
    "a*",
    "[[]x]",
    "[x",
    "[]]",
    "[z-a]",
    "??",
]
PARTITION_SEGMENTS = [
    f"ds=2025-{day}" for day in ("03-01", "03-02", "03-05", "03-09", "02-30")
] + ["v=1.5", "r=w", "r=", "x"]
PARTITION_CLAUSES = [
    "r='w'",
    " ds = '2025-03-01' ,r='w' ",
    "v='1.50'",
    "v='1.5'",
    "r=''",
    "r='a,b=$1'",
]
INVALID_PARTITION_CLAUSES = ["r=w", "r='w',", "", "r='w'\n"]
DAYS = [date(2025, 3, day) for day in (12, 13, 19, 20)]
EDGE_CASE_DATE_STRINGS = [
    "2025-3-12",
    " 2025-03-12",
    "2025-03-12\n",
    "2025-02-30",
    "2025-03-12T00",
    "",
    "2024-02-29",
    None,
]
LABELS = [
    "d'Ule",
    "d'ule",
    "",
    " ",
    "0",
    " 5 ",
    "None",
    "Straße",
    "é",
    "é",
    "😀",
    "￮",
    None,
]
METRICS = [
    "COUNT(*)",
    "COUNT(DISTINCT name)",
    "SUM(value)",
    "MIN(value)",
    "MAX(name)",
    "count(*)",
    None,
]
RUN_STATES = [
    "success",
    "success",
    "success",
    "failed",
    "skipped",
    "running",
    "Success",
    None,
]
FINAL_STATES = ["SUCCESS", "FINISHED", "Failed", "FAILED", "CANCELLED", "done"]
JOB_STATES = ["RUNNING", "InProgress", "Stopped", None] * 3 + FINAL_STATES
SERVICES = ["training", "notebook", "transform"]
JOB_NAMES = ["j", "j/w", "jj", "p1", "p2", "P3", "é", "", "k1", "k2", "k3", "k4"]
CELL_VALUES = [
    "0",
    "-0.0",
    "+7",
    "1e3",
    ".5",
    "5.",
    " 5",
    "9223372036854775808",
    "true",
    "false",
    "True",
    "NaN",
    "",
    None,
]
STATES = [
    "QB",
    "qb",
    "Q/B",
    "007",
    " ",
    "é😀",
    "a=b%20",
    "..",
    "~x",
    "__HIVE_DEFAULT_PARTITION__",
    "s" * 300,
    r"\N",
    "",
]
WATCH_KINDS = """keys wildcard prefix folder glob updated pickup quiet_count quiet_set table partition named_partition
    upstream_task upstream_run job truthy value tolerance interval_ratio interval_diff other""".split()
SHARED_SCHEMAS = {
    "events": "event_id bigint, ts timestamp_ntz, event_type string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_quantity double, l_discount double, l_returnflag string",
    "customer": "c_custkey bigint",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    for name, records in _EdgeCaseDataGenerator(seed).tables().items():
        pq.write_table(
            make_arrow_table(SHARED_SCHEMAS.get(name, name), records),
            data_dir / f"{name}.parquet",
        )


class _EdgeCaseDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        self.keys = [self.path(NAMES + NUMBERED) for _ in range(90)]
        watches = [
            self.watch(n, WATCH_KINDS[n % len(WATCH_KINDS)])
            for n in range(30 * len(WATCH_KINDS))
        ]
        polled_watch_ids = [
            watch["watch_id"] for watch in watches if watch["kind"].startswith("quiet")
        ]
        tables_to_duplicate = {
            "store_objects": [self.version(n) for n in range(300)],
            "listing_polls": [
                row
                for watch_id in [*polled_watch_ids, -1]
                for row in self.listings(watch_id)
            ],
            "table_partitions": [self.partition(n) for n in range(70)],
            "task_runs": [self.task_run(n) for n in range(120)],
            "task_results": [self.task_result(n) for n in range(80)],
            "job_polls": [self.job_poll(n) for n in range(260)],
            "log_events": [self.log_event(n) for n in range(400)],
            "query_jobs": [self.query_job(n) for n in range(70)],
            "measurements": [self.measurement(n) for n in range(110)],
            "events": [self.event(n) for n in range(80)],
        }
        return {
            **{
                name: self.with_repeats(records)
                for name, records in tables_to_duplicate.items()
            },
            "watches": watches,
            "catalog_columns": self.catalog(),
            "landing_lines": [self.landing_line(n) for n in range(300)],
            "orders": [self.order(n) for n in range(40)],
            "documents": [
                {"doc_id": n, "text": self.maybe(self.text())} for n in range(30)
            ],
            "embeddings": [self.embedding(n) for n in range(40)],
            "lineitem": self.with_repeats([self.line_item() for _ in range(60)]),
            "customer": [{"c_custkey": n} for n in (1, 2)],
        }

    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.2 else default

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def some(self, options: list, max_size: int = 3) -> list:
        return self.choices(options, k=self.randint(0, max_size))

    def with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=len(records) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def moment(self) -> datetime:
        day = datetime(2025, 3, self.pick(8, 14, 15, 15, 27, 28), tzinfo=timezone.utc)
        return day + timedelta(
            seconds=self.pick(
                0, 0, 0.5, 1, 120, 120.000001, 3600, 7200, 21600, 82800, 86399.999999
            )
        )

    def path(self, file_names: list[str], folders: list[str] = FOLDERS) -> str:
        return "/".join([*self.some(folders, 2), self.choice(file_names)])

    def table_name(self) -> str:
        return self.pick("t", "t", "u", "t.u", "T")

    def spec(self) -> str:
        return "/".join(self.choices(PARTITION_SEGMENTS, k=self.randint(1, 3)))

    def watch(self, watch_id: int, kind: str) -> dict:
        settings = {
            "scope": self.choice(BUCKETS),
            "cutoff": self.moment(),
            "pattern": self.pick("", None, *WILDCARDS),
            "is_recursive": self.pick(True, True, False),
            "period_s": self.pick(0, 1, 120, 3600, -5),
            "min_objects": self.pick(0, 1, 2, 3),
            "allow_delete": self.pick(True, False),
            "previous_keys": self.some(["a", "b", "c", None]),
            "clause": self.choice(PARTITION_CLAUSES + INVALID_PARTITION_CLAUSES),
            "logical_dates": self.some(
                [self.logical_date(), self.logical_date(), None]
            ),
            "delta_s": self.pick(0, 0, 86400, -86400),
            "max_tries": self.pick(None, -1, 0, 1, 2, 4),
            "check_day": self.choice(DAYS),
            "pass_value": self.pick(
                "0", "2", " 3e0 ", "-5", "+5.", "None", "", "😀", "nan", "2\n"
            ),
            "tolerance": self.pick(0.0, 0.5, 1.0, -0.5),
            "threshold": self.pick(0.0, 1.0, 1.5, 2.0),
            "days_back": self.pick(-7, 7, 1, 0),
            "ignore_zero": self.pick(True, False),
            **self.question(kind),
        }
        return {
            "watch_id": watch_id,
            "gate_id": self.randint(1, 40),
            "kind": kind,
            "created_at": self.moment(),
            "timeout_s": self.pick(0, 3600, 86400, 2_000_000),
            **{name: self.maybe(value) for name, value in settings.items()},
        }

    def question(self, kind: str) -> dict:
        key = self.choice(self.keys)
        prefixes = [self.choice(self.keys)[: self.randint(0, 5)] for _ in range(3)]
        wildcards = [
            self.path(WILDCARDS + NAMES, FOLDERS + ["*", "**", "**"]) for _ in range(3)
        ]
        if kind in ("table", "partition", "named_partition"):
            names = [
                f"{self.pick('', 's.', 'default.')}{self.table_name()}/{self.choice(PARTITION_SEGMENTS)}"
                for _ in range(8)
            ]
            names += ["s.t", "t/", f"s.t/{self.spec()}", None]
            return {
                "scope": self.pick("s", "S", "default"),
                "subject": self.table_name(),
                "targets": self.some(names),
            }
        if kind in ("upstream_task", "upstream_run", "job"):
            scopes, subjects = (
                (SERVICES, JOB_NAMES)
                if kind == "job"
                else (list("defghi"), ["t", "u", ""])
            )
            states = JOB_STATES if kind == "job" else RUN_STATES
            state_settings = {
                "allowed_states": self.some(states),
                "failed_states": self.some(states, 6),
            }
            return {
                "scope": self.choice(scopes),
                "subject": self.choice(subjects),
                **state_settings,
            }
        if kind in ("truthy", "value", "tolerance", "interval_ratio", "interval_diff"):
            return {"scope": self.choice("mnopqz"), "targets": self.some(METRICS)}
        if kind in ("wildcard", "glob"):
            return {"subject": wildcards[0], "targets": self.some([*wildcards, None])}
        if kind in ("prefix", "folder"):
            return {"targets": self.some([*prefixes, "a", "a/", None])}
        subject = (
            prefixes[0]
            if kind.startswith("quiet")
            else self.pick(key, key, "a", "a/", "")
        )
        urls = [f"store://{self.choice(BUCKETS)}/{self.choice(self.keys)}", "store://b"]
        return {
            "subject": subject,
            "targets": self.some([key, key, *self.sample(self.keys, 2), *urls, None]),
        }

    def version(self, n: int) -> dict:
        return {
            "version_id": n,
            "bucket": self.choice(BUCKETS),
            "object_key": self.choice(self.keys),
            "size": self.pick(None, 0, 1024, 1025, 5000, 5000),
            "etag": self.maybe(f"e{n}"),
            "modified_at": self.moment(),
            "seen_at": self.moment(),
        }

    def listings(self, watch_id: int) -> list[dict]:
        rows, keys = [], self.some(["a", "b", "c"])
        for polled_at in sorted({self.moment() for _ in range(self.randint(0, 12))}):
            keys = self.pick(
                keys, [*keys, self.choice("abcdeA")], self.some(["a", "b", "c", ""])
            )
            listed_keys = [*keys, None] if not keys or self.random() < 0.1 else keys
            rows += [
                {"watch_id": watch_id, "polled_at": polled_at, "object_key": key}
                for key in listed_keys
            ]
        return rows

    def partition(self, n: int) -> dict:
        location = f"store://{self.choice(BUCKETS)}/{self.choice(FOLDERS)}"
        return {
            "partition_id": n,
            "table_schema": self.pick("s", "default"),
            "table_name": self.table_name(),
            "spec": self.spec(),
            "location": self.pick(
                location, location, f"{location}/", "file://b/a", None
            ),
            "created_at": self.moment(),
        }

    def catalog(self) -> list[dict]:
        columns = [
            (s, t, c)
            for s in "sS"
            for t in ("t", "T", "T1", "T2")
            for c in ("a", "A", "b", "é")
        ]
        return [
            {
                **dict(zip(("table_schema", "table_name", "column_name"), column)),
                "ordinal_position": self.pick(1, 2, 10),
                "data_type": self.pick("INT", "", None),
            }
            for column in self.sample(columns, 20)
        ]

    def logical_date(self) -> datetime:
        return datetime(2025, 3, self.randint(8, 10), 12, tzinfo=timezone.utc)

    def task_run(self, n: int) -> dict:
        base_uri = self.mostly("warehouse://h?", "w://h?", "warehouse://h")
        location_params = self.pick(
            "&table=T", "&table=T", "&stage=S", "table=T&stage=S", "&xtable=T"
        )
        key = f"d/{self.pick('t', 'u')}/r+1?/{self.pick('k', 'k', 'k.json', 'k.json.json', 'k/l', '')}"
        extra_params = self.pick(
            "",
            "",
            "",
            "&map_index=0",
            "&map_index=-1",
            "&map_index=x",
            "&map_index=4294967296",
            "&key=z",
        )
        return {
            "entry_id": n,
            "dag_id": self.choice("defghi"),
            "task_id": self.pick("t", "u", "", None),
            "run_id": "r",
            "map_index": self.pick(-1, 0),
            "logical_date": self.logical_date(),
            "state": self.choice(RUN_STATES),
            "updated_at": self.maybe(self.moment()),
            "input_uri": self.maybe(
                f"{base_uri}{location_params}&key={key}{extra_params}"
            ),
        }

    def task_result(self, n: int) -> dict:
        return {
            "write_id": n,
            "dag_id": "d",
            "task_id": self.pick("t", "T"),
            "run_id": "r+1?",
            "map_index": self.pick(None, -1, 0),
            "result_key": self.pick("k", "k ", "k.json", ""),
            "value_json": self.pick(
                None,
                "",
                "null",
                '{"a":\n"\\u00e9😀"}',
                "x" * 4095,
                "é" * 2048,
                "\x00\r",
            ),
            "written_at": self.moment(),
        }

    def job_poll(self, n: int) -> dict:
        tasks = [
            {
                "task_key": self.maybe(f"t{k}"),
                "result_state": state,
                "error": self.pick(None, "", f"e{n}.{k}"),
            }
            for k, state in enumerate(
                self.some(["FAILED", "FAILED", "SUCCESS", None], 4)
            )
        ]
        return {
            "poll_id": n,
            "service": self.choice(SERVICES),
            "job_name": self.choice(JOB_NAMES),
            "polled_at": self.moment(),
            "state": (
                self.choice(JOB_STATES)
                if n % 3
                else self.pick("FINISHED", "FINISHED", "FAILED", "ABORTED", None)
            ),
            "message": self.maybe(f"m{n}"),
            "tasks": self.maybe([self.maybe(task) for task in tasks]),
            "batch_id": None if n % 3 else self.maybe(self.randint(1, 20)),
            "batch_position": self.maybe(self.pick(-1, 0, 5)),
        }

    def log_event(self, n: int) -> dict:
        return {
            "event_id": n * 7 % 401,
            "log_group": self.pick("g", "g", "G"),
            "log_stream": self.choice(JOB_NAMES[:9])
            + self.pick("/w/1", "/😀", "/￮", ""),
            "ts_ms": self.pick(-1, 0, 5, 5, 5, 6, 2**62),
            "message": self.pick(None, "", "same", f"line\n{n}"),
            "ingested_at": self.moment(),
        }

    def query_job(self, n: int) -> dict:
        def make_table_ref(table_number: int) -> dict | int | None:
            valid_ref = {
                "projectId": "p",
                "datasetId": "s",
                "tableId": f"t{table_number}",
            }
            return self.mostly(
                valid_ref, {**valid_ref, "tableId": None}, {"datasetId": "S"}, None, 5
            )

        destination_number = self.randint(1, 30)
        bytes_billed, affected_rows = self.choices(
            ["12", "007", "-1", "", "1.5", "9" * 20, 3, None], k=2
        )
        counts = {"totalBytesBilled": bytes_billed, "numDmlAffectedRows": affected_rows}
        referenced_tables = [
            make_table_ref(destination_number + offset)
            for offset in self.some([-1, -1, -2, 0, 1, 30])
        ]
        document = {
            "status": self.mostly(
                {},
                "DONE",
                *({"errorResult": error} for error in (None, {}, {"message": "é\n"})),
            ),
            "configuration": {
                "query": {"destinationTable": make_table_ref(destination_number)}
            },
            "statistics": {
                "query": {**counts, "referencedTables": self.maybe(referenced_tables)}
            },
        }
        pages = [self.damaged(self.page()) for _ in range(self.randint(0, 2))]
        return {
            "job_id": f"j{n}",
            "fetched_at": self.moment(),
            "document": self.damaged(document),
            "result_pages": self.maybe(pages),
        }

    def page(self) -> dict:
        field_types = self.some(
            ["INTEGER", "FLOAT", "BOOLEAN", "STRING", "integer", None]
        )
        rows = [
            {"f": [self.maybe({"v": cell}) for cell in self.some(CELL_VALUES, 5)]}
            for _ in range(self.randint(0, 3))
        ]
        fields = [
            {"name": self.maybe(f"c{k}"), "type": field_type}
            for k, field_type in enumerate(field_types)
        ]
        return {
            "schema": self.maybe({"fields": fields}),
            "rows": self.maybe([self.maybe(row) for row in rows]),
        }

    def damaged(self, document: dict) -> str | None:
        text = json.dumps(document, indent=self.pick(None, 1))
        duplicate_key_json = '{"z": 1, "z": 2, ' + text[1:]
        return self.mostly(
            text,
            None,
            "",
            text[:-1],
            f"{text} x",
            f"[{text}]",
            text.replace('"', "'"),
            duplicate_key_json,
        )

    def measurement(self, n: int) -> dict:
        return {
            "row_id": n * 13 % 113,
            "dataset": self.choice("mmnopq"),
            "value": self.maybe(self.pick(0, 2, 3, 5, -5, -2)),
            "name": self.choice(LABELS),
            "ds": (
                str(self.choice(DAYS))
                if self.random() < 0.7
                else self.choice(EDGE_CASE_DATE_STRINGS)
            ),
            "loaded_at": self.moment(),
        }

    def landing_line(self, n: int) -> dict:
        feed = self.pick("postal", "train", "score")
        if feed == "postal":
            numbers = ["1", "+007", "-0", " 1", "1.0", "2147483648", "١", r"\N", ""]
            record_number, zipcode = self.choices(numbers, k=2)
            fields = [
                record_number,
                '"a',
                self.pick('b"', " ", "c\rd"),
                zipcode,
                self.choice(STATES),
                "x",
            ]
            line = self.pick(
                "", " ", *(",".join(fields[:length]) for length in (3, 5, 5, 5, 5, 6))
            )
        else:
            numbers = self.choices(
                ["0", "1", " 2e0 ", "-.5", "1e999", "nan", ""],
                [20, 20, 20, 20, 1, 1, 1],
                k=5,
            )
            label = (
                [self.pick("1", " 2", "3", "-1", "+1", "1.0")]
                if feed == "train"
                else []
            )
            line = ",".join(label + numbers[: self.choices([3, 4, 5], [1, 12, 1])[0]])
        path = self.pick(
            "a.csv",
            "x/y-1/b.csv",
            "x/c.csv",
            "x/d.csv",
            "../e.csv",
            "x/f.txt",
            "/g.csv",
        )
        return {
            "line_id": n,
            "feed": feed,
            "file_path": path,
            "line_no": n,
            "line": line,
        }

    def event(self, n: int) -> dict:
        naive_ts = self.maybe(self.moment().replace(tzinfo=None))
        return {
            "event_id": n,
            "ts": naive_ts,
            "event_type": self.pick("a", "A", None) if naive_ts else "timeless",
        }

    def order(self, n: int) -> dict:
        values = (
            n,
            self.pick(1, 2, 3, None),
            self.pick("F", "O", "f", None),
            self.pick(0.5, 2.25, None),
        )
        return dict(
            zip(("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice"), values)
        )

    def line_item(self) -> dict:
        values = (
            self.randint(0, 45),
            self.pick(20.0, 30.0, None),
            self.pick(0.5, None),
            self.pick("", "é", "R", None),
        )
        return dict(
            zip(("l_orderkey", "l_quantity", "l_discount", "l_returnflag"), values)
        )

    def text(self) -> str:
        return "".join(self.some(list('aA,"\\\ufeffé\x0b\xa0  \t\r\n\f'), 12))

    def embedding(self, n: int) -> dict:
        vector = [float(self.randint(0, 2)) for _ in range(3)] + [0.0] * 61
        invalid_vectors = [
            None,
            vector[:63],
            [*vector, 0.0],
            [*vector[:63], None],
            [*vector[:63], float("nan")],
        ]
        return {
            "vec_id": n,
            "embedding": self.mostly(vector, *invalid_vectors),
            "label": self.maybe(self.randint(0, 4)),
        }
