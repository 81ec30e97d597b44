"""Source table schemas and their workbook header mappings."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A source column definition. Required columns must be present; the rest are optional."""

    name: str
    type: str
    header: str | None = None
    required: bool = False


_ROW_ID = Field("row_id", "bigint", required=True)

TABLES: dict[str, tuple[Field, ...]] = {
    "server_list": (
        _ROW_ID,
        Field("system_name", "string", "System name", required=True),
        Field("data_center", "string", "Data Center", required=True),
        Field("app_tier", "string", "App Tier", required=True),
        Field("purpose", "string", "Server Purpose", required=True),
        Field("cores", "double", "Present State Cores", required=True),
        Field("ram_gb", "double", "Present State RAM GB", required=True),
        Field("cpu_speed", "string", "CPU Speed", required=True),
        Field("cpu_model_alt", "string", "CPU model", required=True),
        Field("server_model_alt", "string", "Server model", required=True),
        Field("environment", "string", "Environment"),
        Field("os", "string", "OS"),
        Field("serial_number", "string", "Server serial number"),
        Field("target_data_center", "string", "Target Data Center"),
        Field("created_at", "timestamp_ntz", "CreationTimestamp"),
    ),
    "inventory": (
        _ROW_ID,
        Field("hostname", "string", "Server Name", required=True),
        Field("hostname__type", "string", required=True),
        Field("server_model", "string", "Server Model", required=True),
        Field("cpu_model", "string", "CPU Model"),
        Field("hardware_abstraction", "string", "Hardware Abstraction", required=True),
        Field("num_cores", "double", "# Cores", required=True),
        Field("installed_ram_gb", "double", "RAM (GB)", required=True),
        Field("specint", "double", "Specint"),
        Field("environment", "string", "Environment", required=True),
        Field("os", "string", "OS"),
        Field("serial_number", "string", "Server serial number"),
        Field("max_cores_used", "double", "Max # of Cores Used"),
        Field("max_ram_used_gb", "double", "Max RAM used (GB)"),
        Field("eosl", "string", "~EOSL"),
        Field("added_at", "timestamp_ntz", "Add Date"),
        Field("remarks", "string", "Comments"),
    ),
    "vm_servers": (
        _ROW_ID,
        Field("hostname", "string", "Hostname", required=True),
        Field("cpu", "double", "CPU", required=True),
        Field("memory_gb", "double", "Memory (GB)", required=True),
        Field("environment", "string", "Environment", required=True),
        Field("os", "string", "OS"),
        Field("parent_host", "string", "Parent ESX"),
    ),
    "vm_hosts": (
        _ROW_ID,
        Field("hostname", "string", "Hostname", required=True),
        Field("cpu", "double", "CPU", required=True),
        Field("memory_gb", "double", "Memory (GB)", required=True),
        Field("hardware_model", "string", "Hardware Model Description", required=True),
        Field("cluster_name", "string", "Cluster Name"),
    ),
    "prod_master": (
        _ROW_ID,
        Field("hostname", "string", "ServerName", required=True),
        Field("hostname__type", "string", required=True),
        Field("application", "string", "Application", required=True),
        Field("app_dependencies", "string", "App Dependencies"),
    ),
    "server_edits": (
        Field("edit_id", "bigint", required=True),
        _ROW_ID,
        Field("edit_kind", "string", required=True),
        Field("modified_at", "timestamp_ntz", required=True),
        Field("received_at", "timestamp_ntz", required=True),
        Field("modified_by", "string"),
        Field("system_name", "string", required=True),
        Field("data_center", "string", required=True),
        Field("app_tier", "string", required=True),
        Field("purpose", "string", required=True),
        Field("cores", "double", required=True),
        Field("ram_gb", "double", required=True),
    ),
    "workbooks": (
        Field("file_id", "bigint", required=True),
        Field("file_name", "string", required=True),
        Field("book_kind", "string", required=True),
        Field("received_at", "timestamp_ntz"),
        Field("file_bytes", "binary", required=True),
    ),
    "scenario_targets": (
        Field("target_id", "bigint", required=True),
        Field("target_name", "string", required=True),
        Field("target_cores", "double", required=True),
        Field("target_memory_gb", "double", required=True),
    ),
    "scenario_rules": (
        Field("rule_id", "bigint", required=True),
        Field("scenario", "string", required=True),
        Field("predicate", "string", required=True),
        Field("target_name", "string", required=True),
    ),
}

# The host name column of each table that teams maintain as a worksheet.
NAME_COLUMNS = {
    "server_list": "system_name",
    "inventory": "hostname",
    "vm_servers": "hostname",
    "vm_hosts": "hostname",
    "prod_master": "hostname",
}
# Tables in which a host name is valid only if its cell type is text.
TYPED_NAME_TABLES = ("inventory", "prod_master")
# Server list columns that an edit sets.
EDITED_COLUMNS = (
    "system_name",
    "data_center",
    "app_tier",
    "purpose",
    "cores",
    "ram_gb",
)
# (old, new) replacements that normalize headers across sheets.
NUMBER_SIGN_REWRITE = ("#", "Num")
HEADER_REWRITES = (
    ("Server Name", "Hostname"),
    ("ServerName", "Hostname"),
    NUMBER_SIGN_REWRITE,
)


def to_ddl(fields: Iterable[Field]) -> str:
    """Convert fields to a DDL schema string for Spark readers."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)
