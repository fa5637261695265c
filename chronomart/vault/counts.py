"""Row counts per load, computed from the vault tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_literal
from chronomart.model import ORDER, Entity
from chronomart.operators.frames import from_records, union_by_name
from chronomart.sources.schemas import EXTRACTED_AT, TIMESTAMP
from chronomart.storage.store import Table
from chronomart.vault.views import StoredVault

_EVENTS = (
    "hubs_inserted",
    "versions_inserted",
    "deletions_opened",
    "deletions_closed",
    "links_inserted",
)

LOAD_COUNTS = Table(
    "load_counts",
    {
        EXTRACTED_AT: TIMESTAMP,
        "entity": "string",
        **dict.fromkeys([*_EVENTS, "versions_closed", "pit_rows"], "bigint"),
        **dict.fromkeys(["first_date", "last_date"], "date"),
        "run_seconds": "double",
    },
    (EXTRACTED_AT, "entity"),
)


def compute_load_counts(
    vault: StoredVault, load_times: Mapping[Entity, list[datetime]], since: datetime
) -> DataFrame:
    """Compute the rows added, running totals and calendar range for each entity at each of its `load_times`.

    Loads before `since` reuse the stored counts, so scans skip the files of older loads.
    Every key has exactly one open version, so the closed version count is total versions minus total keys.
    """
    loads = [
        {"entity": entity.name, EXTRACTED_AT: time}
        for entity, times in load_times.items()
        for time in times
    ]
    event_dfs = [
        from_records(
            vault.snapshot.spark, loads, f"entity string, {EXTRACTED_AT} {TIMESTAMP}"
        )
    ]
    for entity in load_times:
        deletions_df = vault.deletions(entity)
        event_dfs += [
            _to_load_events(entity, vault.hub(entity), "hubs_inserted"),
            _to_load_events(entity, vault.details(entity), "versions_inserted"),
            _to_load_events(entity, deletions_df, "deletions_opened"),
            _to_load_events(
                entity,
                deletions_df.filter("load_end_date IS NOT NULL"),
                "deletions_closed",
                at="load_end_date",
            ),
        ]
        if entity is ORDER:
            event_dfs.append(_to_load_events(entity, vault.links(), "links_inserted"))
    calendar_day = F.when(
        F.col("event").isin("versions_inserted", "deletions_opened"), F.col("day")
    )
    is_recent = F.col(EXTRACTED_AT) >= timestamp_literal(since)
    recent_counts_df = (
        union_by_name(event_dfs)
        .filter(is_recent)
        .groupBy("entity", EXTRACTED_AT)
        .agg(
            *[F.count_if(F.col("event") == event).alias(event) for event in _EVENTS],
            F.min(calendar_day).alias("first_date"),
            F.max(calendar_day).alias("last_date"),
        )
    )

    def cumulative(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("entity").orderBy(EXTRACTED_AT))

    total_keys = cumulative(F.sum("hubs_inserted"))
    first_date = cumulative(F.min("first_date"))
    last_date = cumulative(F.max("last_date"))
    totals = {
        "links_inserted": F.when(
            F.col("entity") == ORDER.name, F.col("links_inserted")
        ),
        "versions_closed": cumulative(F.sum("versions_inserted")) - total_keys,
        "pit_rows": total_keys * (F.datediff(last_date, first_date) + 1),
        "first_date": first_date,
        "last_date": last_date,
    }
    stored_counts_df = (
        vault.snapshot.read(LOAD_COUNTS)
        .filter(~is_recent)
        .select(recent_counts_df.columns)
    )
    return union_by_name([stored_counts_df, recent_counts_df]).withColumns(totals)


def _to_load_events(
    entity: Entity, df: DataFrame, event: str, at: str = "inserted_at"
) -> DataFrame:
    return df.selectExpr(
        f"'{entity.name}' AS entity",
        f"{at} AS {EXTRACTED_AT}",
        f"'{event}' AS event",
        "CAST(load_date AS date) AS day",
    )
