"""Reconcile overlapping inventories into one cleaned, classified table of servers.

The server list defines which servers are in scope. The general inventory and the two VM sheets
are merged into a table of known hosts, which is used to fill missing values in the list.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fleetfold.functions.numbers import Exact
from fleetfold.functions.parsing import SPEED_NUMBER_PATTERN
from fleetfold.functions.sql import literal, quoted, make_struct
from fleetfold.functions.text import capitalized
from fleetfold.operators import cleaning
from fleetfold.operators.columns import (
    derive_columns,
    order_columns,
    select_columns,
    rename_columns,
    rewrite_headers,
    union_by_name,
)
from fleetfold.operators.duplicates import drop_repeated_keys, keep_last
from fleetfold.operators.folding import Need, patch_missing_collapsed
from fleetfold.operators.joins import outer_merge, patch_missing
from fleetfold.operators.rules import (
    Rule,
    classify,
    matched_rules,
    rule_inputs,
    extract_thresholds,
)
from fleetfold.operators.skew import (
    HotKeys,
    allocate_salt_buckets,
    collapse_rows,
    estimate_heavy_keys,
    hot_join_keys,
    is_hot_key,
)
from fleetfold.policy import STANDARD_IMPORT, STANDARD_POLICY, ImportSettings, Policy
from fleetfold.sources.schemas import NUMBER_SIGN_REWRITE
from fleetfold.sources.tables import Estate

FLEET_TABLES = ("server_list", "inventory", "vm_servers", "vm_hosts")
HOST_ROW_IDS = ("inventory_row", "guest_row", "host_row")
SERVER_ROW_IDS = ("list_row", *HOST_ROW_IDS)

# The server model recorded for virtual machines, and the default labels for a blank platform.
VIRTUAL_MODEL = "Vmware virtual platform"
PLATFORM_LABELS = (
    (f"hardware_abstraction = '' AND server_model = '{VIRTUAL_MODEL}'", "Vmguest"),
    ("hardware_abstraction = ''", "Bare-metal"),
)
# Source columns that each reconciled column depends on, in addition to itself and its fallbacks.
DERIVED_FROM = {
    "cpu_mhz": ("cpu_speed",),
    "hardware_abstraction": ("server_model",),
    "consolidate": ("purpose",),
}
# Trailing delimiter left on values pasted from a comma-separated list.
TRAILING_COMMA = ", "


def union_vm_sheets(vm_servers: DataFrame, vm_hosts: DataFrame) -> DataFrame:
    """Union VM guests and hosts, keeping their row IDs as ``guest_row`` and ``host_row``."""
    unioned = union_by_name(
        rename_columns(vm_servers, {"row_id": "guest_row"}),
        rename_columns(vm_hosts, {"row_id": "host_row"}),
    )
    return order_columns(unioned, ["guest_row", "host_row"])


def combine_vm_sheets(vm_servers: DataFrame, vm_hosts: DataFrame) -> DataFrame:
    """Union the VM sheets, dropping all rows with a duplicate hostname as unreliable."""
    return drop_repeated_keys(union_vm_sheets(vm_servers, vm_hosts), ["hostname"])


def named_inventory(inventory: DataFrame) -> DataFrame:
    """Return the inventory rows whose hostname cell is of type text."""
    return cleaning.filter_text_cells(inventory, "hostname").drop("hostname__type")


def merge_inventories(
    inventory: DataFrame,
    vm_servers: DataFrame,
    vm_hosts: DataFrame,
    hot_names: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the known hosts table by outer joining the inventory and VM sheets on hostname.

    Hostnames are lowercased only after the join. ``hot_names`` optionally supplies the inventory's
    precomputed hot keys.
    """
    inventory_hosts = rename_columns(
        named_inventory(inventory), {"row_id": "inventory_row"}
    )
    if hot_names is None:
        hot_names, _ = hot_join_keys(inventory_hosts.select("hostname"))
    hot_keys = HotKeys(hot_names, ["inventory_row"]), HotKeys({}, ["hostname"])
    hosts = outer_merge(
        inventory_hosts,
        combine_vm_sheets(vm_servers, vm_hosts),
        "hostname",
        hot=hot_keys,
    )
    hosts = cleaning.lowercase_column(
        rewrite_headers(hosts, *NUMBER_SIGN_REWRITE), "hostname"
    )
    hosts = cleaning.update_where(hosts, "hardware_abstraction", PLATFORM_LABELS)
    return order_columns(hosts, HOST_ROW_IDS)


def recode_speeds(
    df: DataFrame, col: str, settings: ImportSettings = STANDARD_IMPORT
) -> DataFrame:
    """Replace known CPU speed strings in ``col`` with their MHz values."""
    return cleaning.recode(
        df, col, {text: str(mhz) for text, mhz in settings.known_speeds.items()}
    )


def parse_speeds(
    df: DataFrame, col: str, settings: ImportSettings = STANDARD_IMPORT
) -> DataFrame:
    """Parse the CPU speed strings in ``col`` as MHz, setting unparseable values to null."""
    recoded = recode_speeds(df, col, settings)
    return cleaning.cast_strict(
        recoded, col, on_error="null", pattern=SPEED_NUMBER_PATTERN
    )


def cpu_speed_rejects(
    server_list: DataFrame, settings: ImportSettings = STANDARD_IMPORT
) -> DataFrame:
    """Return listed servers whose CPU speed would fail a strict import, with the reason."""
    source_columns = ("cpu_speed", *settings.fallbacks.get("cpu_mhz", ()))
    string_exprs = (
        f"string({quoted(name)})"
        for name in source_columns
        if name in server_list.columns
    )
    speed_expr = f"coalesce({', '.join(string_exprs)})"
    parsed = parse_speeds(
        derive_columns(server_list, speed_text=speed_expr, cpu_mhz=speed_expr),
        "cpu_mhz",
        settings,
    )
    return parsed.filter("cpu_mhz IS NULL").selectExpr(
        "row_id",
        "system_name",
        "speed_text",
        """CASE WHEN speed_text IS NULL THEN 'missing'
                WHEN cpu_speed IS NOT NULL THEN 'bad_speed'
                ELSE 'bad_model' END AS reason""",
    )


def normalize_text(df: DataFrame) -> DataFrame:
    """Convert string columns to sentence case and replace their nulls with empty strings."""
    return cleaning.fill_null_text(cleaning.sentence_case(df))


def mark_dedicated(
    df: DataFrame, settings: ImportSettings = STANDARD_IMPORT
) -> DataFrame:
    """Set ``consolidate`` to 'One' (dedicated) or 'Many' (shared) from the normalized purpose."""
    return cleaning.flag_by_substring(
        df,
        "purpose",
        settings.dedicated_purposes,
        hit="One",
        miss="Many",
        out="consolidate",
    )


def patch_servers(
    server_list: DataFrame,
    hosts: DataFrame,
    hot_keys: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Fill missing values in the server list from the known hosts. Unknown columns pass through.

    A listed server is repeated for every host row that matches its name exactly.
    """
    aligned_servers, aligned_hosts = _align_column_names(server_list, hosts)
    # The hosts table grows with the server list, so use a sort-merge join instead of a broadcast.
    return patch_missing(
        aligned_servers,
        aligned_hosts.hint("merge"),
        "system_name",
        how="left",
        hot=hot_keys,
    )


def _align_column_names(
    server_list: DataFrame, hosts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        rename_columns(server_list, {"row_id": "list_row", "cpu_speed": "cpu_mhz"}),
        rename_columns(hosts, {"hostname": "system_name"}),
    )


def clean_servers(
    patched: DataFrame, settings: ImportSettings = STANDARD_IMPORT
) -> DataFrame:
    """Apply column fallbacks, parse CPU speeds, normalize text and flag dedicated servers."""
    servers = parse_speeds(
        cleaning.coalesce_columns(patched, settings.fallbacks), "cpu_mhz", settings
    )
    return order_columns(
        mark_dedicated(normalize_text(servers), settings), SERVER_ROW_IDS
    )


def classify_servers(servers: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the matching ``rules`` and the resulting ``target`` to each reconciled server."""
    classified = classify(matched_rules(servers, rules, "rules"), rules, "target")
    return cleaning.strip_suffix(classified, TRAILING_COMMA)


@dataclass(frozen=True)
class Fleet:
    """A server list, the inventories used to patch it, and the hot keys of both joins.

    ``hot_listed`` and ``hot_inventoried`` apply to the join between the list and the lowercased
    hostnames. ``hot_as_typed`` applies to the preceding inventory merge. ``hot_hosted`` holds the
    keys from the first two that are known to occur in the inventory.
    """

    server_list: DataFrame
    inventory: DataFrame
    vm_servers: DataFrame | None
    vm_hosts: DataFrame | None
    hot_listed: Mapping[str, int]
    hot_inventoried: Mapping[str, int]
    hot_hosted: Sequence[str]
    hot_as_typed: Mapping[str, int]
    settings: ImportSettings

    @classmethod
    def of(cls, estate: Estate, policy: Policy = STANDARD_POLICY) -> Self:
        """Create a fleet from an estate, detecting hot keys by sampling."""
        tables = server_list, inventory, *_ = estate.open(*FLEET_TABLES)
        hostnames = named_inventory(inventory).select("hostname")
        *hot_keys, hot_hosted = _hot_names(
            server_list, hostnames.selectExpr("lower(hostname)")
        )
        # A raw hostname can be a hot key only if its lowercased form is.
        raw_hot_keys = hot_join_keys(hostnames)[0] if hot_hosted else {}
        return cls(*tables, *hot_keys, hot_hosted, raw_hot_keys, policy.importing)

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
    ) -> Self:
        """Load a fleet from the estate tables in ``data_dir``."""
        return cls.of(Estate.load(spark, data_dir), policy)

    @classmethod
    def of_hosts(cls, server_list: DataFrame, hosts: DataFrame, policy: Policy) -> Self:
        """Create a fleet from a server list and an already merged table of known hosts."""
        hot_keys = _hot_names(server_list, hosts.select("hostname"))
        inventory = rename_columns(hosts, {"inventory_row": "row_id"})
        return cls(server_list, inventory, None, None, *hot_keys, {}, policy.importing)

    @property
    def hot(self) -> tuple[HotKeys, HotKeys]:
        """The hot keys of the join between the server list and the known hosts."""
        return (
            HotKeys(self.hot_listed, ["list_row"]),
            HotKeys(self.hot_inventoried, ["inventory_row"]),
        )

    def is_hot(self, key_expr: str) -> str:
        """Build a predicate for whether a listed or lowercased name is a hot key on either side."""
        return is_hot_key(key_expr, [*self.hot_listed, *self.hot_inventoried])

    def strictly(self, strict: bool = True) -> Self:
        """Return this fleet, or raise ``ValueError`` if ``strict`` and any CPU speed is unusable."""
        if strict and not self.census(["cpu_mhz"]).filter("cpu_mhz IS NULL").isEmpty():
            rejected_row = cpu_speed_rejects(self.server_list, self.settings).first()
            raise ValueError(
                f"Unusable CPU speed {rejected_row.speed_text!r} in server_list row {rejected_row.row_id}; "
                "the job cpu_speed_rejects lists all such rows"
            )
        return self

    def with_list_columns(self, **expressions: str) -> Self:
        """Return a copy with extra columns on the raw list, which pass through to the output."""
        return replace(
            self, server_list=derive_columns(self.server_list, **expressions)
        )

    def hosts(self) -> DataFrame:
        """Return all known hosts, including those not in the server list."""
        if self.vm_servers is None:
            return rename_columns(self.inventory, {"row_id": "inventory_row"})
        return merge_inventories(
            self.inventory, self.vm_servers, self.vm_hosts, self.hot_as_typed
        )

    def patched(self) -> DataFrame:
        """Return all listed servers with missing values filled from their hosts, before cleaning."""
        return patch_servers(self.server_list, self.hosts(), self.hot)

    def reconciled(self) -> DataFrame:
        """Return all listed servers, patched and cleaned."""
        return clean_servers(self.patched(), self.settings)

    def classified(self, rules: Sequence[Rule]) -> DataFrame:
        """Return all reconciled servers with their assigned targets."""
        return self.judged(self.reconciled(), rules)

    def judged(self, servers: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Assign targets to the given subset of reconciled servers."""
        return classify_servers(servers, rules)

    def census(
        self,
        columns: Sequence[str],
        rules: Sequence[Rule] | None = None,
        summed: Sequence[str] = (),
    ) -> DataFrame:
        """Return server columns for aggregation, with each row representing ``copies`` servers.

        Each ``summed`` column holds the ``EXACT_SUM_TYPE`` total for those servers. If ``rules``
        are given, the servers are classified and the other rule inputs are included, although
        values that the rules treat as equivalent may be collapsed.

        Hot key rows are pre-aggregated on each side of the join. For a key that is skewed in both
        tables, this multiplies counts instead of emitting every pair, even if all its sizes differ.
        """
        remaining_fleet = self._without_hosted_names()
        input_columns = self._input_columns(
            remaining_fleet.server_list, [*columns, *summed], rules or ()
        )
        is_hot = remaining_fleet.is_hot("system_name")
        collapsed_list = collapse_rows(
            remaining_fleet.server_list, is_hot, input_columns, "row_id", "_copies"
        )
        patched = replace(remaining_fleet, server_list=collapsed_list).patched()
        total_exprs = {
            name: Exact.of(quoted(name), "_copies").packed() for name in summed
        }
        if self.hot_hosted:
            hot_fleet = self._where_named(is_hosted=True)
            requirements = self._needs(
                dict(patched.dtypes), columns, rules or (), summed
            )
            join_inputs = _align_column_names(hot_fleet.server_list, hot_fleet.hosts())
            hot_patched = patch_missing_collapsed(
                *join_inputs, "system_name", requirements, SERVER_ROW_IDS[:2]
            )
            patched = union_by_name(patched, hot_patched)
            for name in summed:
                total_exprs[name] = (
                    f"coalesce({quoted(f'_total_{name}')}, {total_exprs[name]})"
                )

        servers = clean_servers(patched, self.settings)
        servers = servers if rules is None else self.judged(servers, rules)
        output_columns = dict.fromkeys(
            [*columns, *summed, *rule_inputs(rules or (), servers.columns)]
        )
        select_exprs = (
            f"{total_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in output_columns
        )
        return servers.selectExpr(*select_exprs, "_copies AS copies")

    def with_latest_inventory(
        self, columns: Sequence[str], rules: Sequence[Rule]
    ) -> Self:
        """Return a copy with the inventory deduplicated to the latest row per hostname.

        Only the inventory columns required by ``columns`` and ``rules`` are populated.
        """
        input_columns = ["row_id", *self._input_columns(self.inventory, columns, rules)]
        inventory_hosts = select_columns(
            cleaning.filter_text_cells(self.inventory, "hostname"), input_columns
        )
        latest = keep_last(inventory_hosts, ["hostname"], ["row_id"])
        # The deduplicated inventory has no hot keys, but the list may still be skewed on them.
        return replace(
            self,
            inventory=union_by_name(self.inventory.limit(0), latest),
            hot_listed={**self.hot_inventoried, **self.hot_listed},
            hot_inventoried={},
            hot_as_typed={},
        )

    def specimens(self, rules: Sequence[Rule]) -> DataFrame:
        """Return classified rows covering every value of each column, without full hot key fan-out.

        A value comes from the list row, or from the host row if the list value is null. Each list
        row therefore needs only one host, and each host only one list row per null pattern. Rule
        results depend on both sides together, so they are taken from ``census``.
        """
        if self.is_hot("system_name") == "false":
            return self.classified(rules)

        def deduplicate_hot_rows(
            df: DataFrame, key_expr: str, dedup_keys: Sequence[str]
        ) -> DataFrame:
            hot_rows = derive_columns(
                df.filter(self.is_hot(key_expr)), _kind=make_struct(dedup_keys)
            )
            deduplicated = keep_last(hot_rows, ["_kind"], ["~row_id"]).drop("_kind")
            return union_by_name(
                df.filter(f"NOT {self.is_hot(key_expr)}"), deduplicated
            )

        inventory_hosts = cleaning.filter_text_cells(self.inventory, "hostname")
        patchable_columns = set(self.hosts().columns)
        for name, fallbacks in self.settings.fallbacks.items():
            if patchable_columns.intersection([name, *fallbacks]):
                patchable_columns |= {name, *fallbacks, *DERIVED_FROM.get(name, ())}
        null_checks = [
            f"{quoted(name)} IS NULL"
            for name in self.server_list.columns
            if name in patchable_columns
        ]
        with_deduped_hosts = replace(
            self,
            inventory=deduplicate_hot_rows(
                inventory_hosts, "lower(hostname)", ["hostname"]
            ),
        )
        hot_servers = self.server_list.filter(self.is_hot("system_name"))
        hot_servers = deduplicate_hot_rows(
            hot_servers, "system_name", ["system_name", *null_checks]
        )
        rule_results = self.census(["rules", "target"], rules).select("rules", "target")
        with_deduped_list = replace(self, server_list=hot_servers)
        return union_by_name(
            with_deduped_hosts.classified(rules),
            with_deduped_list.classified(rules),
            rule_results,
        )

    def _where_named(self, is_hosted: bool) -> Self:
        """Filter the fleet to names in ``hot_hosted``, or to the rest if ``is_hosted`` is false."""

        def filter_table(table: str) -> DataFrame:
            key_expr = "system_name" if table == "server_list" else "lower(hostname)"
            return getattr(self, table).filter(
                f"{is_hot_key(key_expr, self.hot_hosted)} = {is_hosted}"
            )

        tables = (table for table in FLEET_TABLES if getattr(self, table) is not None)
        return replace(self, **{table: filter_table(table) for table in tables})

    def _without_hosted_names(self) -> Self:
        if not self.hot_hosted:
            return self
        remaining_hot_keys = {
            name: n
            for name, n in self.hot_listed.items()
            if name not in self.hot_hosted
        }
        remaining_fleet = self._where_named(is_hosted=False)
        return replace(
            remaining_fleet,
            hot_listed=remaining_hot_keys,
            hot_inventoried={},
            hot_hosted=(),
            hot_as_typed={},
        )

    def _needs(
        self,
        dtypes: Mapping[str, str],
        columns: Sequence[str],
        rules: Sequence[Rule],
        summed: Sequence[str],
    ) -> dict[str, Need]:
        """Build the per-column requirements for ``census``, given the patched columns' types."""

        def build_dedicated_predicates(purpose: str) -> list[str]:
            keywords = map(literal, self.settings.dedicated_purposes)
            return [
                f"contains({capitalized(purpose)}, {keyword})" for keyword in keywords
            ]

        def build_requirement(name: str) -> Need:
            source = "purpose" if name == "consolidate" else name
            source_columns = (source, *self.settings.fallbacks.get(source, ()))
            source_types = {dtypes.get(col) for col in source_columns}
            thresholds = extract_thresholds(rules, name)
            if name == "consolidate" and source_types == {"string"}:
                return Need(source_columns, build_dedicated_predicates)
            if name in columns or thresholds is None or source_types != {"double"}:
                return Need(source_columns, is_summed=name in summed)
            return Need(
                source_columns,
                lambda expr: [f"{expr} {threshold}" for threshold in thresholds],
                name in summed,
            )

        required_columns = [
            *columns,
            *summed,
            *rule_inputs(rules, [*dtypes, "consolidate"]),
        ]
        return {
            name: build_requirement(name)
            for name in required_columns
            if name not in ("system_name", *SERVER_ROW_IDS[:2])
        }

    def _input_columns(
        self, source: DataFrame, columns: Sequence[str], rules: Sequence[Rule]
    ) -> list[str]:
        """Return the raw source columns that the reconciled ``columns`` or the ``rules`` depend on."""
        reconciled_names = {
            name: name.replace(*NUMBER_SIGN_REWRITE) for name in source.columns
        }
        lineage = [*DERIVED_FROM.items(), *self.settings.fallbacks.items()]
        rule_columns = rule_inputs(rules, [*reconciled_names.values(), *dict(lineage)])
        required = {
            *columns,
            *rule_columns,
            "system_name",
            "hostname",
            "hostname__type",
        }
        required |= {
            col
            for name, source_columns in lineage
            if name in required
            for col in source_columns
        }
        return [
            name
            for name, reconciled in reconciled_names.items()
            if reconciled in required
        ]


def _hot_names(
    server_list: DataFrame, hostnames: DataFrame
) -> tuple[dict[str, int], dict[str, int], list[str]]:
    """Return the server list's hot keys, the hosts' hot keys, and those of either with host rows."""
    heavy_keys = estimate_heavy_keys(server_list.select("system_name"), hostnames)
    hot_hosted = [
        literal(entry.key)
        for entry in heavy_keys
        if entry.key is not None and entry.right_rows
    ]
    return *allocate_salt_buckets(server_list.sparkSession, heavy_keys), hot_hosted
