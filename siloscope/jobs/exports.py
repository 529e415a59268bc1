"""Jobs that export the stored tables for downstream systems and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siloscope.jobs.layout import with_company_bucket
from siloscope.operators import feeds
from siloscope.registry import integrity, views
from siloscope.registry.entities import ENTITIES
from siloscope.session import run_concurrently
from siloscope.sources.store import TableStore, replace
from siloscope.sources.tables import InputTables


def export_registry(tables: InputTables, store: TableStore) -> None:
    """Copy the six registry tables, and write foreign key and uniqueness violations to ``offending_rows``.

    Nothing is committed if a table's columns do not match its declared schema, or if a copy differs from its source.
    """
    table_names = [entity.table for entity in ENTITIES]
    sources = dict(
        zip(
            table_names,
            run_concurrently(store.spark, tables.checked, table_names),
            strict=True,
        )
    )

    def verify_copies(copies: dict[str, DataFrame]) -> None:
        if mismatched_tables := integrity.differing_tables(sources, copies):
            raise integrity.IntegrityError(
                f"the copy differs from its source: {', '.join(mismatched_tables)}"
            )

    writes = (replace(name, df) for name, df in sources.items())
    store.commit(
        *writes,
        replace("offending_rows", integrity.offenders(sources)),
        verify=verify_copies,
    )


def export_rosters(tables: InputTables, store: TableStore) -> None:
    """Write ``company_rosters``: one nested document per company with all its users and silos."""
    rosters = views.company_rosters(
        tables["companies"], tables["users"], tables["silos"]
    )
    store.commit(replace("company_rosters", rosters))


def export_pages(
    tables: InputTables, store: TableStore, page_size: int = views.PAGE_SIZE
) -> None:
    """Paginate users and silos per company into ``roster_pages``, and online devices per silo into ``online_pages``."""
    silos = tables["silos"]
    store.commit(
        replace(
            "roster_pages",
            views.roster_pages(tables["companies"], tables["users"], silos, page_size),
        ),
        replace(
            "online_pages", views.online_pages(silos, tables["devices"], page_size)
        ),
    )


def rebuild_company_feed(tables: InputTables, store: TableStore) -> None:
    """Write all stored records and alerts to ``company_feed`` in order, routing those with no company to ``undeliverable``."""
    events = feeds.company_events(
        tables["stored_metrics"], tables["alerts"], tables["silos"]
    )
    # Numbering already co-locates each company's events, so sort within partitions to avoid a second shuffle.
    feed = feeds.in_room_order(with_company_bucket(events)).sortWithinPartitions(
        "bucket", "company_id", "event_no"
    )
    store.commit(
        replace("company_feed", feed, "bucket"),
        replace("undeliverable", feeds.undeliverable(events)),
    )
