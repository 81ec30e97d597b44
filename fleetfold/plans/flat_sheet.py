"""Export servers as a flat sheet with one column per undeclared header."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import Exact
from fleetfold.functions.sql import literal, quoted
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.joins import CLASH_SUFFIX
from fleetfold.sources.sinks import write_sheet
from fleetfold.sources.tables import create_dimension_table

# The maximum number of columns in a spreadsheet.
SHEET_COLUMNS = 16_384
EXTRA_LISTS = ("extra_headers", "extra_values")


class FlatSheet(NamedTuple):
    """The ``rows`` read back from a written sheet, where ``extra_<n>`` maps to ``headers[n]``."""

    rows: DataFrame
    headers: Sequence[str]

    def profile(self) -> DataFrame:
        """Profile each extra column: ordinal, completeness, cardinality, core total and width."""
        columns = ", ".join(f"extra_{ordinal}" for ordinal in range(len(self.headers)))
        cells = self.rows.selectExpr(
            "cores",
            f"posexplode(CAST(array({columns}) AS array<string>)) AS (ordinal, value)",
        )
        cores = Exact.of("if(value = '', NULL, cores)").summed().packed()
        value_counts = aggregate(
            cells, ["ordinal", "value"], rows="count(*)", cores=cores
        )
        spark = self.rows.sparkSession
        headers = ([header] for header in self.headers)
        return aggregate(
            union_by_name(
                value_counts,
                create_dimension_table(spark, headers, "header string", "ordinal"),
            ),
            ["ordinal"],
            header="max(header)",
            row_count="coalesce(sum(rows), 0)",
            filled_count="sum(if(value != '', rows, 0))",
            distinct_count="count_if(value != '')",
            filled_cores=Exact.stored("cores").summed().rounded(),
            width="max(length(coalesce(header, value)))",
        ).selectExpr("header", "* EXCEPT (header)")


def write_flat_sheet(
    servers: DataFrame,
    extra_headers: DataFrame,
    output_dir: str | None,
    name: str,
    max_columns: int = SHEET_COLUMNS,
) -> FlatSheet:
    """Write servers as CSV, flattening their arrays of extras into one column per ``header``.

    Extra columns follow the declared ones in code point order, with '' for missing values. A header
    that collides with a declared column gets a suffix. Raises ``ValueError`` before writing
    anything if the sheet would exceed ``max_columns``.
    """
    declared_columns = [
        column for column in servers.columns if column not in EXTRA_LISTS
    ]
    headers = [row.header for row in extra_headers.orderBy("header").take(max_columns)]
    if len(declared_columns) + len(headers) > max_columns:
        raise ValueError(
            f"The sheet needs over {max_columns} columns; raise max_columns"
        )
    extra_exprs = (
        f"coalesce(_extras[{literal(header)}], '') AS extra_{ordinal}"
        for ordinal, header in enumerate(headers)
    )
    with_extras = derive_columns(
        servers, _extras=f"map_from_arrays({', '.join(EXTRA_LISTS)})"
    )
    flattened = with_extras.selectExpr(*map(quoted, declared_columns), *extra_exprs)
    return FlatSheet(
        write_sheet(
            flattened, _header_line(declared_columns, headers), output_dir, name
        ),
        headers,
    )


def _header_line(declared_columns: Sequence[str], headers: Sequence[str]) -> list[str]:
    header_row = list(declared_columns)
    used_names = {*declared_columns, *headers}
    for header in headers:
        if header in declared_columns:
            while header in used_names:
                header += CLASH_SUFFIX
            used_names.add(header)
        header_row.append(header)
    return header_row
