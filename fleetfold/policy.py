"""Planning configuration: import settings, target catalog, classification rules and report layout."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace

from fleetfold.operators.capacity import Target, target_size
from fleetfold.operators.rules import Rule

UNASSIGNED = ""


@dataclass(frozen=True)
class ImportSettings:
    """Settings for reading and cleaning the source tables.

    ``sheets`` maps each table to its worksheet name, or None for the first sheet. ``fallbacks``
    lists the columns used to fill missing values, in priority order. ``known_speeds`` maps
    non-numeric CPU speed strings to MHz. ``dedicated_purposes`` lists the keywords in a cleaned
    purpose that mark a server as requiring a dedicated machine.
    """

    sheets: Mapping[str, str | None]
    fallbacks: Mapping[str, Sequence[str]]
    known_speeds: Mapping[str, int]
    dedicated_purposes: Sequence[str]


@dataclass(frozen=True)
class Policy:
    """The parameters of a consolidation. Derive variants with ``dataclasses.replace``."""

    targets: Sequence[Target]
    rules: Sequence[Rule]
    core_ratios: Mapping[str, float]
    hidden_columns: Sequence[str]
    importing: ImportSettings

    @property
    def target_cores(self) -> str:
        """SQL expression for the cores per machine of each row's ``target``."""
        return target_size(self.targets, "cores")

    @property
    def target_memory_gb(self) -> str:
        """SQL expression for the memory per machine of each row's ``target``."""
        return target_size(self.targets, "memory_gb")

    @property
    def target_columns(self) -> dict[str, str]:
        """Mapping from each target in the catalog or rules to its crosstab column name."""
        names = [target.name for target in self.targets] + [
            rule.label for rule in self.rules
        ]
        columns = {name: re.sub(r"\W+", "_", name.lower()) for name in names if name}
        return {UNASSIGNED: "unassigned", **columns}


# Default sheet names, fallback columns, CPU speed mappings and dedicated-purpose keywords.
STANDARD_IMPORT = ImportSettings(
    sheets={
        "server_list": None,
        "inventory": "Inventory",
        "prod_master": "Prod Master",
        "vm_servers": "Production Servers",
        "vm_hosts": "Production Hosts",
    },
    fallbacks={
        "cores": ("cpu", "num_cores"),
        "ram_gb": ("memory_gb", "installed_ram_gb"),
        "environment": ("environment_dup",),
        "server_model": ("hardware_model",),
        "cpu_mhz": ("cpu_model_alt",),
    },
    known_speeds={
        "2.40GHz": 2400,
        "2.50GHz": 2500,
        "2.13GHz": 2130,
        "Intel(R) Xeon(R) CPU E7- 4870  @ 2.40GHz": 2400,
    },
    dedicated_purposes=("Customer", "drm"),
)
# Trial variant: prefers the inventory fallbacks, adds two CPU speeds, and matches the purpose
# keywords at any position.
TRIAL_IMPORT = replace(
    STANDARD_IMPORT,
    fallbacks={
        **STANDARD_IMPORT.fallbacks,
        "cores": ("num_cores", "cpu"),
        "ram_gb": ("installed_ram_gb", "memory_gb"),
    },
    known_speeds={**STANDARD_IMPORT.known_speeds, "2.60GHz": 2600, "3.00GHz": 3000},
    dedicated_purposes=("Customer", "customer", "Drm", "drm"),
)

STANDARD_POLICY = Policy(
    # Standard models as (name, cores, memory in GB). The last is a placeholder for unassigned servers.
    targets=(
        Target("DL360-10-low", 48, 768),
        Target("DL360-10-high", 48, 1536),
        Target("DL580-10-low", 96, 1536),
        Target("DL580-10-high", 96, 3072),
        Target("Oversize", 112, 3072),
        Target(UNASSIGNED, None, None),
    ),
    # Standard size thresholds. The last matching rule takes precedence.
    rules=(
        Rule("ram_gb <= 768 AND cores <= 48", "DL360-10-low"),
        Rule("ram_gb > 768 AND ram_gb < 1536 AND cores <= 48", "DL360-10-high"),
        Rule("cores > 48 AND ram_gb <= 1536", "DL580-10-low"),
        Rule("ram_gb > 1536", "DL580-10-high"),
        Rule("consolidate = 'One'", "DL580-10-high"),
        Rule("cores > 96", "Oversize"),
    ),
    # New-to-old core ratio, keyed by the generation in the model name. The last match takes precedence.
    core_ratios={"gen9": 0.9, "g7": 0.8},
    # Intermediate columns hidden from the server report.
    hidden_columns=(
        "added_at",
        "cluster_name",
        "cpu",
        "cpu_model",
        "cpu_model_alt",
        "created_at",
        "environment_dup",
        "eosl",
        "guest_row",
        "hardware_abstraction",
        "host_row",
        "installed_ram_gb",
        "inventory_row",
        "max_cores_used",
        "max_ram_used_gb",
        "num_cores",
        "os",
        "os_dup",
        "parent_host",
        "remarks",
        "serial_number",
        "server_model_alt",
        "specint",
        "target_data_center",
    ),
    importing=STANDARD_IMPORT,
)
# Variant with additional rules based on the annotations in teams' custom columns.
ANNOTATED_POLICY = replace(
    STANDARD_POLICY,
    rules=(
        *STANDARD_POLICY.rules,
        Rule("extra_boolean['Checked?'] = false AND cores <= 48", "DL360-10-high"),
        Rule(
            "extra_boolean['Checked?'] AND extra_boolean['Checked?_dup'] = false",
            "DL580-10-low",
        ),
        Rule(
            "'See left' IN (extra_text['Data Center.1'], extra_text['Server Model.1'])",
            "DL580-10-high",
        ),
    ),
)


def policy_from_json(text: str) -> Policy:
    """Parse a policy from a JSON object. Omitted fields default to their standard values."""
    overrides = json.loads(text)
    for key, row_type in (("targets", Target), ("rules", Rule)):
        if key in overrides:
            overrides[key] = tuple(row_type(**row) for row in overrides[key])
    overrides["importing"] = _apply_overrides(
        STANDARD_IMPORT, overrides.get("importing", {})
    )
    return _apply_overrides(STANDARD_POLICY, overrides)


def _apply_overrides[Settings](
    defaults: Settings, overrides: Mapping[str, object]
) -> Settings:
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(defaults)})
    if unknown_keys:
        raise ValueError(f"Unknown policy parts: {', '.join(unknown_keys)}")
    return replace(defaults, **overrides)
