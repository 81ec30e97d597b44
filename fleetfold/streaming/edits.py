"""Streaming consumers for the server list's change feed.

Late, out-of-order and duplicate delivery of edits does not affect the results.
"""

from functools import cached_property, partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.numbers import EXACT_SUM_TYPE, Exact
from fleetfold.functions.text import normalize_or_blank
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import (
    add_constants,
    derive_columns,
    select_columns,
    union_by_name,
)
from fleetfold.operators.duplicates import keep_last
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.rules import classify
from fleetfold.operators.windows import OrderedGroups, lag
from fleetfold.plans import changes
from fleetfold.plans.changes import EDIT_ORDER, IS_DELETE
from fleetfold.plans.consolidation import (
    PLAN_COLUMNS,
    PLAN_KEYS,
    plan_census,
    pool_machines,
)
from fleetfold.plans.reconcile import (
    FLEET_TABLES,
    HOST_ROW_IDS,
    Fleet,
    mark_dedicated,
    merge_inventories,
    normalize_text,
)
from fleetfold.policy import Policy
from fleetfold.sources.schemas import EDITED_COLUMNS, TABLES, to_ddl
from fleetfold.sources.tables import Estate
from fleetfold.sources.versions import KeyedHistory
from fleetfold.streaming.feeds import Consumer
from fleetfold.workspace import run_concurrently, materialize

_EDITED_SCHEMA = to_ddl(
    field for field in TABLES["server_edits"] if field.name in EDITED_COLUMNS
)


class _FleetConsumer(Consumer):
    """A consumer that enriches records from an inventory snapshot taken when its stream began."""

    def __init__(self, estate: Estate, folder: str, policy: Policy):
        super().__init__(estate.spark, folder)
        self.estate, self.policy = estate, policy

    def standing(self, name: str, df: DataFrame, key: str) -> KeyedHistory:
        """Return a static table, written once per stream as a single-version history."""
        table = self.history(name, df.schema.toNullable().toDDL(), key)
        if not table.has(0):
            table.add(df, 0)
        return table

    @cached_property
    def hosts(self) -> KeyedHistory:
        """A snapshot of the merged inventories, keyed by hostname."""
        merged = merge_inventories(*self.estate.open(*FLEET_TABLES[1:]))
        return self.standing("known_hosts", merged, "hostname")

    def fleet_of(self, records: DataFrame) -> Fleet:
        """Build a fleet from a few materialized server list records and the hosts matching by name."""
        hosts = self.hosts.matching(
            records.selectExpr("system_name AS hostname"), before=1
        )
        return Fleet.of_hosts(records, hosts, self.policy)


class ClassifiedEdits(_FleetConsumer):
    """Appends each upserted server, enriched from the inventories and assigned a target."""

    def __init__(self, estate: Estate, folder: str, policy: Policy):
        super().__init__(estate, folder, policy)
        self.classified = self.table(
            "classified",
            f"""edit_id bigint, inventory_row bigint, guest_row bigint, host_row bigint,
                row_id bigint, {_EDITED_SCHEMA}, consolidate string, rules string, target string""",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upserts = select_columns(
            batch.filter(f"NOT {IS_DELETE}"), ["edit_id", "row_id", *EDITED_COLUMNS]
        )
        new_edits = self.first_deliveries(upserts, batch_id)
        missing_fields = [
            field
            for field in TABLES["server_list"]
            if field.name not in new_edits.columns
        ]
        # Use edit_id as the row ID so that each edit is treated as a separate server.
        records = derive_columns(
            new_edits,
            row_id="edit_id",
            record="row_id",
            **{field.name: f"CAST(NULL AS {field.type})" for field in missing_fields},
        )
        servers = self.fleet_of(records).classified(self.policy.rules)
        output_columns = [
            "record AS row_id",
            *EDITED_COLUMNS,
            "consolidate",
            "rules",
            "target",
        ]
        self.classified.write(
            servers.selectExpr("edit_id", *HOST_ROW_IDS, *output_columns), batch_id
        )

    def result(self) -> DataFrame:
        return self.classified.appended()


class LivePlan(_FleetConsumer):
    """Incrementally maintains the consolidation plan.

    Only the records affected by a batch are classified, once before and once after the edits.
    The delta is added to the stored plan, whose core sums are exact, so it never drifts.
    """

    START = -1

    def __init__(self, estate: Estate, folder: str, policy: Policy):
        super().__init__(estate, folder, policy)
        self.edits = self.history(
            "deciding_edits",
            f"""row_id bigint, modified_at timestamp_ntz, edit_id bigint, edit_kind string,
                {_EDITED_SCHEMA}""",
            "row_id",
        )
        self.plan = self.table(
            "plan",
            f"""{", ".join(f"{key} string" for key in PLAN_KEYS)}, exact_cores {EXACT_SUM_TYPE},
                server_count bigint, cores double, consolidated_count bigint""",
        )

    @cached_property
    def exported(self) -> KeyedHistory:
        """The initial snapshot of the server list, before any edits."""
        return self.standing("exported_list", self.estate["server_list"], "row_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        setup_tasks = [
            partial(materialize, changes.get_latest_edits(batch)),
            self._standing_tables,
        ]
        edits, _ = run_concurrently(self.spark, call, setup_tasks)
        batch_tasks = [
            partial(func, edits, batch_id) for func in (self._moves, self.edits.add)
        ]
        deltas, *_ = run_concurrently(self.spark, call, [*batch_tasks, self._start])
        self._store(union_by_name(self.plan.read([batch_id - 1]), deltas), batch_id)

    def result(self) -> DataFrame:
        self._start()
        return select_columns(self.plan.latest(), PLAN_COLUMNS)

    def _standing_tables(self) -> list[KeyedHistory]:
        return run_concurrently(
            self.spark, partial(getattr, self), ["exported", "hosts"]
        )

    def _start(self) -> None:
        """Write the initial plan from the exported server list, unless it already exists."""
        if not self.plan.has(self.START):
            tables = (table.rows(before=1) for table in self._standing_tables())
            server_counts = plan_census(
                Fleet.of_hosts(*tables, self.policy), self.policy
            )
            self._store(self._pools(server_counts, "copies"), self.START)

    def _moves(self, edits: DataFrame, batch_id: int) -> DataFrame:
        """Compute the per-pool core and server count deltas for a batch of edits."""
        prior_state = changes.initialize_ledger(self.exported.matching(edits, before=1))
        if batch_id:
            prior_state = changes.merge_edits(
                prior_state, self.edits.matching(edits, before=batch_id)
            )
        records = union_by_name(
            add_constants(changes.get_active_records(prior_state), {"sign": -1}),
            add_constants(
                changes.get_active_records(changes.merge_edits(prior_state, edits)),
                {"sign": 1},
            ),
        )
        server_counts = plan_census(
            self.fleet_of(materialize(records)), self.policy, ["sign"]
        )
        return self._pools(server_counts, "sign * copies")

    @staticmethod
    def _pools(server_counts: DataFrame, weight: str) -> DataFrame:
        cores = Exact.of("cores", weight).summed().packed()
        return aggregate(
            server_counts, PLAN_KEYS, exact_cores=cores, server_count=f"sum({weight})"
        )

    def _store(self, partial_sums: DataFrame, version: int) -> None:
        cores = Exact.stored("exact_cores").summed()
        pools = aggregate(
            partial_sums,
            PLAN_KEYS,
            exact_cores=cores.packed(),
            server_count="sum(server_count)",
            cores=cores.rounded(),
        )
        machine_count = pool_machines(self.policy, "cores", "server_count")
        self.plan.write(
            derive_columns(
                pools.filter("server_count > 0"), consolidated_count=machine_count
            ),
            version,
        )


class TargetChanges(Consumer):
    """Tracks the edits that change a server's target.

    A late edit is inserted into its record's history in event-time order, which also revises the
    result for the next edit. Results are append-only, and the latest one per edit takes precedence.
    """

    def __init__(self, spark: SparkSession, folder: str, policy: Policy):
        super().__init__(spark, folder)
        self.policy = policy
        edit_schema = "edit_id bigint, row_id bigint, modified_at timestamp_ntz"
        self.targets = self.history(
            "targets", f"{edit_schema}, new_target string", "row_id"
        )
        self.verdicts = self.table(
            "verdicts",
            f"{edit_schema}, old_target string, new_target string, batch bigint",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        servers = normalize_text(derive_columns(batch, is_delete=IS_DELETE))
        servers = mark_dedicated(servers, self.policy.importing)
        targets = classify(servers, self.policy.rules, "target").selectExpr(
            "edit_id",
            "row_id",
            "modified_at",
            "if(is_delete, NULL, target) AS new_target",
        )
        new_edits = self.first_deliveries(targets, batch_id)
        self.targets.add(new_edits, batch_id)
        prior_edits = self.targets.matching(new_edits, before=batch_id)
        history = union_by_name(
            add_constants(new_edits, {"is_fresh": True}),
            add_constants(prior_edits, {"is_fresh": False}),
        )
        record_groups = OrderedGroups(history, ["row_id"], EDIT_ORDER)
        lagged = record_groups.scan(history, before=lag("struct(new_target, is_fresh)"))
        is_change = "before IS NOT NULL AND NOT before.new_target <=> new_target"
        transitions = lagged.filter(
            f"if(is_fresh, {is_change}, before.is_fresh)"
        ).selectExpr(
            "edit_id",
            "row_id",
            "modified_at",
            "before.new_target AS old_target",
            "new_target",
            f"{batch_id}L AS batch",
        )
        self.verdicts.write(transitions, batch_id)

    def result(self) -> DataFrame:
        latest = keep_last(self.verdicts.appended(), ["edit_id"], ["batch"])
        return latest.filter("NOT old_target <=> new_target").drop("batch")


class EditActivity(Consumer):
    """Counts edits, deletes, distinct records and late arrivals per day and account.

    Each batch appends its count increments. A record is counted only by the first batch that sees
    it for that day and account, which keeps the distinct count exact.
    """

    KEYS = ("edit_day", "account")
    COUNTS = ("edit_count", "delete_count", "record_count", "late_count")
    LATE_AFTER = "INTERVAL 1 HOUR"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = "edit_day date, account string"
        self.records = self.history(
            "counted_records", f"{key_schema}, row_id bigint", "row_id"
        )
        count_schema = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self.increments = self.table("increments", f"{key_schema}, {count_schema}")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        edits = batch.selectExpr(
            "edit_id",
            "date(modified_at) AS edit_day",
            f"{normalize_or_blank('modified_by')} AS account",
            "row_id",
            f"{IS_DELETE} AS is_delete",
            f"received_at > modified_at + {self.LATE_AFTER} AS is_late",
        )
        new_edits = self.first_deliveries(edits, batch_id)
        record_keys = [*self.KEYS, "row_id"]
        counts_by_record = aggregate(
            new_edits,
            record_keys,
            edit_count="count(*)",
            delete_count="count_if(is_delete)",
            late_count="count_if(is_late)",
        )
        already_counted = add_constants(
            self.records.matching(new_edits, before=batch_id), {"counted": True}
        )
        flagged = materialize(
            join_key_attributes(counts_by_record, already_counted, record_keys)
        )
        self.records.add(
            select_columns(flagged.filter("counted IS NULL"), record_keys), batch_id
        )
        increments = derive_columns(flagged, record_count="int(counted IS NULL)")
        self.increments.write(self._summed(increments), batch_id)

    def result(self) -> DataFrame:
        return self._summed(self.increments.appended())

    def _summed(self, df: DataFrame) -> DataFrame:
        return aggregate(
            df, self.KEYS, **{name: f"sum({name})" for name in self.COUNTS}
        )
