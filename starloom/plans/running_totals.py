"""Materialized order totals that are updated incrementally as orders change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from starloom.functions.calendar import date_key
from starloom.functions.money import PAISE_TYPE, to_paise, to_rupees
from starloom.model import FACT_ORDERS, MESSAGE_HEADER, MESSAGE_SORT_KEYS, TableSpec
from starloom.operators.joins import semi_join, skew_safe_join, union_by_name
from starloom.reports.totals import roll_up, aggregate_totals
from starloom.sources.warehouse import Table, Warehouse

MEASURES = {"orders": "bigint", "paise": PAISE_TYPE}


@dataclass(frozen=True)
class RunningTotals:
    """Order count and revenue by ``groups``, which may be ``status``, ``date_sk`` or both.

    Each change is first written to a ledger, retracting the order's previous contribution and
    adding its new one. New ledger revisions are then merged into the totals. Messages no newer than
    the order's latest ledger entry are ignored, so a log can safely be replayed, applied late, or
    retried after a failure.
    """

    warehouse: Warehouse
    name: str
    groups: Sequence[str]

    def start(self, facts: DataFrame) -> None:
        """Initialize the totals from the baseline facts that later messages will update."""
        self._totals().replace(
            aggregate_totals(facts, *self.groups), marks={"revision": 0}
        )

    def apply(self, order_log: DataFrame, facts: DataFrame | None = None) -> None:
        """Apply order messages. ``facts`` is the baseline passed to :meth:`start`, if any."""
        ledger, totals = self._ledger(), self._totals()
        entries = self._entries(self._bookings(order_log), ledger.read(), facts)
        ledger.append(entries.withColumn("revision", lit(ledger.version + 1)))

        pending_revisions = range(totals.mark("revision", 0) + 1, ledger.version + 1)
        changes = ledger.read([str(revision) for revision in pending_revisions])
        merged = roll_up(union_by_name([totals.read(), changes]), *self.groups)
        totals.replace(merged.filter("orders <> 0"), marks={"revision": ledger.version})

    def read(self) -> DataFrame:
        totals = self._totals().read()
        return totals.select(
            *self.groups,
            col("orders").alias("order_count"),
            to_rupees("paise").alias("revenue"),
        )

    def _columns(self) -> dict[str, str]:
        return {name: FACT_ORDERS.columns[name] for name in self.groups} | MEASURES

    def _totals(self) -> Table:
        return self.warehouse.table(TableSpec("gold", self.name, self._columns()))

    def _ledger(self) -> Table:
        columns = {
            "revision": "bigint",
            "order_id": "string",
            **MESSAGE_HEADER,
            **self._columns(),
        }
        spec = TableSpec("silver", f"{self.name}_ledger", columns, partition="revision")
        return self.warehouse.table(spec)

    def _bookings(self, order_log: DataFrame) -> DataFrame:
        """Compute each message's contribution. Messages without a date add zero to daily totals."""
        is_counted = isnotnull("order_date") if "date_sk" in self.groups else lit(True)
        contributions = order_log.dropna(subset="order_id").withColumns(
            {
                "date_sk": date_key("order_date"),
                "orders": is_counted.cast("bigint"),
                "paise": when(is_counted, to_paise("amount")).otherwise(0),
            }
        )
        return contributions.select("order_id", *MESSAGE_SORT_KEYS, *self._columns())

    def _entries(
        self, incoming: DataFrame, ledger: DataFrame, facts: DataFrame | None
    ) -> DataFrame:
        """Build the new ledger entries. Retractions have a null ``order_id``."""
        entry = struct(*MESSAGE_SORT_KEYS, *self._columns())
        existing = semi_join(ledger, incoming, "order_id")
        accepted = (
            union_by_name(
                [incoming.withColumn("new", entry), existing.withColumn("old", entry)]
            )
            .groupBy("order_id")
            .agg(F.max("new").alias("new"), F.max("old").alias("old"))
            .filter("old IS NULL OR new > old")
        )
        superseded = accepted.filter("old IS NOT NULL").select("old.*")
        if facts is not None:
            superseded_facts = skew_safe_join(
                facts, accepted.filter("old IS NULL"), "order_id", "left_semi"
            )
            superseded = union_by_name(
                [superseded, aggregate_totals(superseded_facts, *self.groups)]
            )
        retractions = superseded.selectExpr(
            *self.groups, "-orders AS orders", "-paise AS paise"
        )
        return union_by_name([accepted.select("order_id", "new.*"), retractions])
