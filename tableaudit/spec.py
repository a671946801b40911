"""Audit configuration: the monitored tables and their roles."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Side:
    """A record set table and its child tables, in either the live store or the archive.

    Each side assigns its own set ids, so ids are never compared across sides.

    Attributes:
        sets: The parent table, keyed by ``id``.
        signatures: The optional child table, with foreign key ``set_id``.
        payloads: The required child tables, each mapped to the record types it stores.
    """

    sets: str
    signatures: str
    payloads: Mapping[str, tuple[int, ...]]

    def __post_init__(self) -> None:
        if len(self.routes) != sum(map(len, self.payloads.values())):
            raise ValueError(
                f"a record type of {self.sets} is routed to more than one table"
            )

    @property
    def routes(self) -> dict[int, str]:
        """Mapping from each routed record type to its payload table."""
        return {
            rr_type: table
            for table, types in self.payloads.items()
            for rr_type in types
        }

    @property
    def children(self) -> tuple[str, ...]:
        """The signature table and the payload tables."""
        return (self.signatures, *self.payloads)

    @property
    def tables(self) -> tuple[str, ...]:
        """The record set table and its child tables."""
        return (self.sets, *self.children)

    def prefixed(self, prefix: str) -> "Side":
        """Return a copy with ``prefix`` prepended to every table name."""
        payloads = {prefix + table: types for table, types in self.payloads.items()}
        return Side(prefix + self.sets, prefix + self.signatures, payloads)


@dataclass(frozen=True)
class AuditSpec:
    """The monitored tables of one store.

    Attributes:
        live: The tables that receive new record sets. Their parent table is the audit's *root* table.
        archive_prefix: Prepended to a live table's name to get the archive table for its expired rows.
        link: The observations table, which maps a live ``set_id`` to its archived ``exp_set_id``.
        tracked: Tables that are counted but not validated.
        stats: Tables that should grow whenever the root table does.
        gauge: The table whose row count (rather than growth) scales the expected monthly volume.
    """

    live: Side
    archive_prefix: str
    link: str
    tracked: tuple[str, ...]
    stats: tuple[str, ...]
    gauge: str

    def __post_init__(self) -> None:
        if len(set(self.tables)) != len(self.tables):
            raise ValueError(f"a table plays more than one part: {self.tables}")

    @property
    def archive(self) -> Side:
        """The archive counterparts of the live tables."""
        return self.live.prefixed(self.archive_prefix)

    @property
    def sides(self) -> tuple[Side, Side]:
        """The live and archive sides, in that order."""
        return self.live, self.archive

    @property
    def set_tables(self) -> tuple[str, str]:
        """The live and archive record set tables."""
        return self.live.sets, self.archive.sets

    def link_column(self, side: Side) -> str:
        """Return the link table's foreign key column for the record sets of ``side``."""
        return "set_id" if side == self.live else "exp_set_id"

    @property
    def twins(self) -> dict[str, str]:
        """Mapping from each live table to its archive table."""
        return dict(zip(self.live.tables, self.archive.tables, strict=True))

    @property
    def judged(self) -> tuple[str, ...]:
        """The tables that get an audit verdict. A live table's verdict also covers its archive table."""
        return (*self.live.tables, self.link)

    @property
    def grow_only(self) -> tuple[str, ...]:
        """The append-only tables, whose rows should never be deleted."""
        return (*self.archive.tables, self.link, *self.stats)

    @property
    def checked(self) -> tuple[str, ...]:
        """The tables to which at least one growth rule applies."""
        return (*self.live.tables, *self.grow_only)

    @property
    def tables(self) -> tuple[str, ...]:
        """All monitored tables, in the order an audit run assigns ids to their counts."""
        paired = (table for pair in self.twins.items() for table in pair)
        return (*paired, self.link, *self.tracked, *self.stats, self.gauge)


# The store of a DNSSEC crawler. Record types: 2 NS, 6 SOA, 48 DNSKEY, 43 DS, 52 TLSA.
DNS_STORE = AuditSpec(
    live=Side(
        sets="rrset",
        signatures="rrsig",
        payloads={"rr": (2, 6), "dnskey": (48,), "ds": (43,), "tlsa": (52,)},
    ),
    archive_prefix="exp_",
    link="rrset_exp_rel",
    tracked=("run_stats",),
    stats=("zone_stats", "key_stats", "nameserver_stats", "tlsa_stats"),
    gauge="zones",
)
