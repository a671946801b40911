"""Extract the data for selected zones into a small standalone store.

Filtering follows the foreign keys: from zones to their sets and stats rows, and from sets to their child and link rows.
Each step uses a ``KeySet``, so tables are filtered at scan time and only matching rows are shuffled.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tableaudit.concurrency import run_concurrently
from tableaudit.operators.keys import KeySet
from tableaudit.sources.frames import union_all
from tableaudit.sources.tables import Tables, load_tables
from tableaudit.sources.versions import VersionedDirectory
from tableaudit.sources.workspace import materialize


def filter_by_zone_ids(tables: Tables, zone_ids: DataFrame | Collection[int]) -> Tables:
    """Filter the monitored tables to ``zone_ids``, given as a list or a single-column DataFrame.

    Each set keeps all its child and link rows, so its outcome is the same as in the full store. Link rows matched by
    both sides are deduplicated, and crawler runs are not filtered. Unmonitored zones are allowed; null ids are ignored.
    """
    spark, spec = tables.spark, tables.spec
    zone_keys = KeySet.of(spark, zone_ids)
    set_ids_by_table = {
        name: tables.set_ids(zone_keys.select(tables[name], "zone_id").select("id"))
        for name in spec.set_tables
    }
    key_filters = dict.fromkeys(
        tables.by_source(spec.set_tables + spec.stats), (zone_keys, "zone_id")
    )
    key_filters[spec.gauge] = zone_keys, "id"
    for side in spec.sides:
        key_filters |= dict.fromkeys(
            tables.by_source(side.children), (set_ids_by_table[side.sets], "set_id")
        )

    def read_filtered_source(source: str) -> DataFrame:
        if source == spec.link:
            link_dfs = (
                set_ids_by_table[side.sets].select(
                    tables.links_of(side), spec.link_column(side)
                )
                for side in spec.sides
            )
            return union_all(link_dfs).distinct()
        if source not in key_filters:
            return tables[source]
        key_set, key_col = key_filters[source]
        return key_set.select(tables[source], key_col)

    return Tables(spark, read_filtered_source, spec, tables.bundles)


def extract_zones(
    tables: Tables, zone_ids: DataFrame | Collection[int], out_dir: str
) -> Tables:
    """Atomically publish the result of ``filter_by_zone_ids`` as a new version of ``out_dir``, and load it.

    The ledger is not copied, since its counts describe the full store.
    """
    spark = tables.spark
    filtered_tables = filter_by_zone_ids(tables, zone_ids)
    # Materialize each multi-table source after filtering, so it is scanned once and then split into its tables.
    shared_sources = sorted(set(tables.bundles.values()))
    shared_dfs = run_concurrently(
        spark,
        lambda source: materialize(filtered_tables[source], f"extracted-{source}"),
        shared_sources,
    )
    unshared_dfs = {
        source: filtered_tables[source]
        for source in tables.by_source(tables.spec.tables).keys() - shared_sources
    }
    extract = Tables(
        spark,
        (unshared_dfs | dict(zip(shared_sources, shared_dfs, strict=True))).__getitem__,
        tables.spec,
        tables.bundles,
    )
    with VersionedDirectory(spark, out_dir).publishing() as version:
        run_concurrently(
            spark,
            lambda name: extract[name].write.parquet(f"{version.path}/{name}"),
            tables.spec.tables,
        )
    return load_tables(spark, out_dir, tables.spec)
