"""Status tracking for sets that failed earlier audits.

Audits are incremental: each checks only the sets added since the previous run, so it never rechecks a failed set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.operators.integrity import MISSING_PAYLOAD, UNLINKED
from tableaudit.plans.audits.scope import judge_sets
from tableaudit.sources.tables import Tables
from tableaudit.sources.workspace import materialize
from tableaudit.spec import Side

OPEN, REPAIRED, GONE = "OPEN", "REPAIRED", "GONE"


def get_fault_states(tables: Tables, recorded_faults: DataFrame) -> DataFrame:
    """Return the ``first_run_id`` and current ``state`` for each recorded ``table_name``, ``id`` and ``fault``.

    A fault is GONE if its set is no longer in that table, OPEN if an audit would report it again, and REPAIRED
    otherwise. Each table is filtered to the recorded sets at read time.
    """
    grouped_faults = recorded_faults.groupBy("table_name", "id", "fault")
    faults = materialize(
        grouped_faults.agg(F.min("run_id").alias("first_run_id")), "recorded-faults"
    )

    def recheck_sets(side: Side) -> DataFrame:
        id_filter = tables.set_ids(
            faults.filter(F.col("table_name") == side.sets).select("id")
        )
        sets = id_filter.narrow(tables[side.sets], "id").select("id", "rr_type")
        return judge_sets(tables, side, sets, id_filter.narrow, with_signatures=False)

    is_unresolved = F.when(F.col("fault") == UNLINKED, ~F.col("linked")).otherwise(
        F.col("outcome") == MISSING_PAYLOAD
    )
    state = (
        F.when(F.col("outcome").isNull(), GONE)
        .when(is_unresolved, OPEN)
        .otherwise(REPAIRED)
    )
    rechecked_faults = faults.join(
        tables.per_side(recheck_sets), ["table_name", "id"], "left"
    )
    return rechecked_faults.select(*faults.columns, state.alias("state"))
