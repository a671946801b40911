"""Helpers for building small test stores. All names, text and tokens are synthetic."""

import random
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tableaudit import DNS_STORE
from tableaudit.periods import SECONDS_PER_DAY as DAY
from tableaudit.periods import to_epoch_seconds
from tableaudit.plans.defaults import AUDIT_TIME
from tableaudit.sources.schemas import LINKS_SCHEMA, SETS_SCHEMA
from tableaudit.sources.tables import declared_schemas, get_standard_bundles

NOW = to_epoch_seconds(AUDIT_TIME)
SOURCES = sorted(declared_schemas().keys() - get_standard_bundles(DNS_STORE).keys())


def at(moment: str) -> int:
    """Convert an ISO 8601 date or timestamp in UTC to epoch seconds."""
    return to_epoch_seconds(datetime.fromisoformat(moment))


def write_source(path: Path, source: str, rows: Sequence[Mapping]) -> None:
    """Write rows to one Parquet file using the source's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(declared_schemas()[source])),
        path,
    )


def write_store(data_dir: Path, **sources: Sequence[Mapping] | None) -> str:
    """Write one Parquet file per source. Unspecified sources are empty, and those set to None are skipped."""
    assert sources.keys() <= set(SOURCES)
    for source in SOURCES:
        if (rows := sources.get(source, [])) is not None:
            write_source(data_dir / f"{source}.parquet", source, rows)
    return str(data_dir)


def make_set_rows(*rows: tuple) -> list[dict]:
    """Build record set rows from (ID, zone ID, type, first seen, last seen) tuples."""
    return [dict(zip(SETS_SCHEMA.names, row, strict=True)) for row in rows]


def make_link_rows(*rows: tuple) -> list[dict]:
    """Build link rows from (ID, timestamp, live set ID, archive set ID) tuples."""
    return [dict(zip(LINKS_SCHEMA.names, row, strict=True)) for row in rows]


def make_ledger_rows(*runs: Mapping[str, int]) -> list[dict]:
    """Build ledger rows for daily runs, numbered from 1 and ending the day before the audit time."""
    entries = [
        (run_id, table, count)
        for run_id, run in enumerate(runs, 1)
        for table, count in run.items()
    ]
    return [
        dict(
            id=id_,
            run_id=run_id,
            table_name=table,
            ts=NOW - (len(runs) + 1 - run_id) * DAY,
            n_rows=count,
        )
        for id_, (run_id, table, count) in enumerate(entries, 1)
    ]


class EdgeCaseStore:
    """Seeded generator for a random store that covers edge cases.

    Timestamps fall on and next to every boundary that a job uses. IDs need 64 bits and span word and block
    boundaries. Foreign keys are skewed, with a third referencing one hot key. Nullable columns often contain
    nulls, and some rows belong to unmonitored tables.
    """

    BOUNDARIES = [
        *map(
            at,
            (
                "2017-05-01",
                "2017-06-01",
                "2017-07-01",
                "2018-08-01",
                "2018-10-01",
                "2018-11-01",
            ),
        ),
        *map(
            at,
            (
                "2019-03-01",
                "2019-05-01",
                "2019-06-01",
                "2019-07-01",
                "2019-08-01",
                "2019-09-01",
            ),
        ),
        *map(
            at,
            (
                "2019-07-16",
                "2019-07-17",
                "2018-10-28 11:10:50",
                "2018-10-21 12:00",
                "2016-02-29",
            ),
        ),
        *(NOW - days * DAY for days in (0, 1, 7, 250)),
    ]
    TEXTS = [
        "",
        " ",
        "a",
        "A",
        "a ",
        "caf\u00e9",
        "cafe\u0301",
        "\U0001f511",
        '"x",\\N',
        "y" * 5000,
    ]
    NAMES = [
        *(
            "a.example.",
            "A.Example",
            " a.example.\r",
            "b.test\tsigned",
            "b.test..",
            "under_score-1.test",
        ),
        *(
            "",
            ".",
            "\r",
            "\tlate.test.",
            "# note",
            "\u212a.test.",
            "\u0130.test",
            "c.test.\u2028",
            "\\N",
        ),
        *(
            '"q",r.test.',
            "x" * 63 + ".test",
            "x" * 64 + ".test",
            "a." * 127,
            "a." * 128,
            "a." * 9000,
        ),
    ]

    def __init__(self, seed: int, loses_rows: bool = False) -> None:
        self.random = random.Random(seed)
        self.loses_rows = loses_rows
        self.zone_ids, self.set_ids = self.ids(40), self.ids(500)

    def write(self, data_dir: Path) -> str:
        """Write the store and return its data directory."""
        sources = {
            "rrset": self.sets(),
            "exp_rrset": self.sets(),
            "payload": self.children(
                [*DNS_STORE.live.payloads, "exp_rr", "rrsig", "RR"]
            ),
            "exp_payload": self.children([*DNS_STORE.archive.payloads, "rr", "zones"]),
            "rrsig": self.children(["unused"]),
            "exp_rrsig": self.children(["unused"]),
            "rrset_exp_rel": self.links(),
            "stat_rows": self.stats(),
            "zones": self.zones(),
            "run_stats": [
                dict(id=id_, started=self.time(), ended=self.time())
                for id_ in range(1, 40)
            ],
            "hopper_lines": self.lines(),
        }
        return write_store(data_dir, **sources, count_ledger=self.ledger(sources))

    def ids(self, count: int) -> list[int]:
        starts = (0, 2**16 - count // 8, 2**32 - count // 8, 2**48 - 5, 2**62)
        candidate_ids = [
            start + offset for start in starts for offset in range(count // 4)
        ]
        return sorted(self.random.sample(candidate_ids, count))

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else value

    def one_of(self, keys: Sequence[int], null_rate: float = 0.08) -> int | None:
        key = (
            keys[3]
            if self.random.random() < 1 / 3
            else self.random.choice([*keys, 777_777])
        )
        return self.maybe(key, null_rate)

    def time(self) -> int | None:
        boundary_ts = self.random.choice(self.BOUNDARIES) + self.random.choice(
            (-1, 0, 1)
        )
        uniform_ts = self.random.randrange(at("2017-01-01"), at("2019-11-01"))
        recent_ts = self.random.randrange(at("2019-04-20"), NOW)
        return self.maybe(
            self.random.choices(
                (boundary_ts, uniform_ts, recent_ts, 0, 2**31 - 1), (9, 9, 9, 1, 1)
            )[0]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def sets(self) -> list[dict]:
        rows = []
        for id_ in self.random.sample(self.set_ids, 420):
            first_seen = self.time()
            last_seen = first_seen if self.random.random() < 0.2 else self.time()
            rr_type = self.maybe(self.random.choice((2, 6, 43, 48, 52, 1)))
            zone_id = self.one_of(self.zone_ids)
            rows.append(
                dict(
                    id=id_,
                    zone_id=zone_id,
                    rr_type=rr_type,
                    first_seen=first_seen,
                    last_seen=last_seen,
                )
            )
        return rows

    def children(self, table_names: Sequence[str]) -> list[dict]:
        rows = [
            dict(
                id=self.maybe(self.random.choice(self.set_ids)),
                table_name=self.random.choice(table_names),
                set_id=self.one_of(self.set_ids),
                rdata=self.maybe(self.random.choice(self.TEXTS)),
            )
            for _ in range(150 * len(table_names) ** 2 // 2)
        ]
        return self.with_repeats(rows)

    def links(self) -> list[dict]:
        return [
            dict(
                id=id_,
                seen=self.time(),
                set_id=self.one_of(self.set_ids),
                exp_set_id=self.one_of(self.set_ids, 0.4),
            )
            for id_ in self.ids(900)
        ]

    def stats(self) -> list[dict]:
        rows = [
            dict(
                id=self.maybe(id_),
                table_name=self.random.choice([*DNS_STORE.stats, "run_stats"]),
                crawl_id=self.one_of(range(1, 40)),
                zone_id=self.one_of(self.zone_ids),
                seen=self.time(),
                reading=self.maybe(self.random.randrange(-3, 9)),
            )
            for id_ in self.ids(400)
        ]
        return self.with_repeats(rows)

    def zones(self) -> list[dict]:
        return [
            dict(
                id=id_,
                name=self.maybe(self.random.choice(self.NAMES[:12])),
                parent_id=self.one_of(self.zone_ids),
            )
            for id_ in self.zone_ids
        ]

    def lines(self) -> list[dict]:
        files = ("list.txt", "_hidden.txt", ".dotted", "odd name=1.gz")
        return [
            dict(
                file_name=self.random.choice(files), line=self.random.choice(self.NAMES)
            )
            for _ in range(200)
        ]

    def ledger(self, sources: Mapping[str, list[dict]]) -> list[dict]:
        """Generate ledger history backwards from approximately the current row counts.

        Includes gaps in run IDs, missing and duplicate entries, and out-of-order timestamps.
        """
        bundled_sources = set(get_standard_bundles(DNS_STORE).values())
        counts = Counter(
            row["table_name"] if source in bundled_sources else source
            for source, rows in sources.items()
            for row in rows
            if row.get("id") is not None
        )
        counts.update({"rrset": -60, "exp_rrset": 5 if self.loses_rows else -30})
        entries = []
        for runs_ago, run_id in enumerate(
            sorted(self.random.sample(range(1, 200), 120), reverse=True)
        ):
            ts = (
                NOW
                - (runs_ago + 1) * 7 * DAY
                + self.random.randrange(-9 * DAY, 6 * DAY)
            )
            low_churn = self.random.random() < 0.3
            for table in (*DNS_STORE.tables, "retired", "Zones"):
                num_entries = self.random.choices(
                    (0, 1, 2), (1, 40, 2) if table in DNS_STORE.tables else (1, 3, 0)
                )[0]
                entries += [
                    (run_id, table, ts + i, max(0, counts[table] + i))
                    for i in range(num_entries)
                ]
                counts[table] -= self.random.choices(
                    (0, 1, 2, -1, 25), (200 if low_churn else 20, 8, 4, 3, 0.3)
                )[0]
        columns = ("id", "run_id", "table_name", "ts", "n_rows")
        return [
            dict(zip(columns, (3 * id_, *entry), strict=True))
            for id_, entry in enumerate(reversed(entries), 1)
        ]
