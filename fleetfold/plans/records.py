"""Map the source sheets to a common schema for jobs that compare hosts across sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetfold.functions.text import normalize_or_null, short_name
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import (
    derive_columns,
    add_pushdown_barrier,
    union_by_name,
)
from fleetfold.operators.joins import join_key_attributes
from fleetfold.sources.schemas import NAME_COLUMNS, TABLES, TYPED_NAME_TABLES
from fleetfold.sources.tables import Estate
from fleetfold.workspace import materialize

SHEET_TABLES = tuple(NAME_COLUMNS)
# Per-sheet mapping from canonical column names to source column names.
SOURCE_COLUMN_NAMES = {
    "server_list": {
        "hostname": "system_name",
        "server_model": "server_model_alt",
        "cpu_model": "cpu_model_alt",
    },
    "inventory": {
        "cores": "num_cores",
        "ram_gb": "installed_ram_gb",
        "created_at": "added_at",
    },
    "vm_servers": {"cores": "cpu", "ram_gb": "memory_gb"},
    "vm_hosts": {"cores": "cpu", "ram_gb": "memory_gb"},
}
IDENTIFIERS = ("short_name", "serial_number")
# A name or serial number on more rows than this is treated as a template or placeholder value.
MAX_ROWS_PER_IDENTIFIER = 20


def short_name_expr(table: str) -> str:
    """Build a SQL expression for a row's short hostname, which is null if it has no hostname."""
    name_expr = NAME_COLUMNS[table]
    if table in TYPED_NAME_TABLES:
        name_expr = f"if({name_expr}__type = 'text', {name_expr}, NULL)"
    return short_name(name_expr)


def host_records(
    estate: Estate, tables: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Union the given sheets as ``table_name``, ``row_id``, ``short_name`` and ``columns``.

    Columns use their canonical names and are null for sheets that do not have them.
    """

    def to_common_schema(table: str, df: DataFrame) -> DataFrame:
        schema_columns = {field.name for field in TABLES[table]}
        column_mapping = {
            name: SOURCE_COLUMN_NAMES.get(table, {}).get(name, name) for name in columns
        }
        return df.selectExpr(
            f"'{table}' AS table_name",
            "row_id",
            f"{short_name_expr(table)} AS short_name",
            *(
                f"{source} AS {name}"
                for name, source in column_mapping.items()
                if source in schema_columns
            ),
        )

    return union_by_name(*map(to_common_schema, tables, estate.open(*tables)))


def named_records(
    estate: Estate, tables: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return the host records with a non-null short name."""
    records = add_pushdown_barrier(host_records(estate, tables, columns), "short_name")
    return records.filter("short_name IS NOT NULL")


def identified_records(
    estate: Estate,
    tables: Sequence[str],
    columns: Sequence[str] = (),
    **derived_exprs: str,
) -> DataFrame:
    """Return host records with placeholder ``short_name`` and ``serial_number`` values set to null.

    No remaining name or serial number appears on more than ``MAX_ROWS_PER_IDENTIFIER`` rows.
    ``derived_exprs`` defines extra columns, which are computed before the placeholders are nulled.
    """
    records = host_records(estate, tables, ["serial_number", *columns])
    records = derive_columns(
        derive_columns(records, serial_number=normalize_or_null("serial_number")),
        **derived_exprs,
    )
    occurrences = records.selectExpr(
        f"posexplode(array({', '.join(IDENTIFIERS)})) AS (kind, identifier)"
    )
    counts = aggregate(occurrences.dropna(), ["kind", "identifier"], rows="count(*)")
    placeholders = materialize(counts.filter(f"rows > {MAX_ROWS_PER_IDENTIFIER}"))
    for index, name in enumerate(IDENTIFIERS):
        column_placeholders = placeholders.filter(f"kind = {index}").selectExpr(
            f"identifier AS {name}", "rows"
        )
        records = join_key_attributes(records, column_placeholders, [name])
        records = derive_columns(
            records, **{name: f"if(rows IS NULL, {name}, NULL)"}
        ).drop("rows")
    return records
