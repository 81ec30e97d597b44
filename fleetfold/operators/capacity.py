"""Capacity planning for groups of rows against a catalog of machines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import Exact, required_machines
from fleetfold.functions.sql import case_when, literal, quoted
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns


class Target(NamedTuple):
    """A machine model that can be ordered. Unknown sizes are None."""

    name: str
    cores: float | None
    memory_gb: float | None


def target_size(
    targets: Sequence[Target], size_field: str, name_expr: str = "target"
) -> str:
    """Build an expression for the ``cores`` or ``memory_gb`` of the first target matching by name."""
    cases = [
        (f"{name_expr} = {literal(target.name)}", literal(getattr(target, size_field)))
        for target in targets
    ]
    return f"double({case_when(cases)})"


def machines_needed(
    demand: str, member_count: str, capacity: str, dedicated: str
) -> str:
    """Build a machine count expression: one per member if dedicated, else from pooled demand."""
    return f"if({dedicated}, {member_count}, {required_machines(demand, capacity)})"


def consolidated_count(
    df: DataFrame,
    keys: Sequence[str],
    demand: str,
    capacity: str,
    dedicated: str,
    weight: str = "1",
    **measures: str,
) -> DataFrame:
    """Compute the total ``demand``, ``server_count`` and required machine count per group.

    ``capacity`` and ``dedicated`` are expressions over the keys. Demand is pooled, not bin-packed.
    It is either a value for each of a row's ``weight`` members, or their ``EXACT_SUM_TYPE`` total.
    Additional aggregate measures are computed in the same pass.
    """
    is_total = dict(df.dtypes)[demand].startswith("struct")
    row_demand = (
        Exact.stored(quoted(demand)) if is_total else Exact.of(quoted(demand), weight)
    )
    totals = {demand: row_demand.summed().rounded(), "server_count": f"sum({weight})"}
    machine_count = machines_needed(quoted(demand), "server_count", capacity, dedicated)
    return aggregate(df, keys, **totals, **measures).selectExpr(
        *map(quoted, [*keys, *totals]),
        f"{machine_count} AS consolidated_count",
        *map(quoted, measures),
    )


def target_utilization(
    df: DataFrame,
    targets: Sequence[Target],
    cores_col: str = "cores",
    memory_col: str = "ram_gb",
) -> DataFrame:
    """Add each row's cores and memory as fractions of its ``target`` machine's capacity."""
    return derive_columns(
        df,
        core_fraction=f"try_divide({quoted(cores_col)}, {target_size(targets, 'cores')})",
        memory_fraction=f"try_divide({quoted(memory_col)}, {target_size(targets, 'memory_gb')})",
    )
