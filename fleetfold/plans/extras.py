"""Carrying the spreadsheet columns that no schema declares through to the classified servers.

Which extra headers exist is known only from the data, and each team may have its own. So they
travel as a list of cells per row, and the table keeps one shape however many there are.

A rule finds an extra cell under its header in the map for the cell's type: ``extra_text``,
``extra_number``, ``extra_boolean`` or ``extra_date``, as in ``extra_number['Rack units'] > 2``. A
cell of another type, like a missing one, is null there, so the comparison does not hold.
"""

import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame

from fleetfold.functions.sql import literal
from fleetfold.functions.text import capitalized, remove_suffix
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, union_by_name
from fleetfold.operators.joins import (
    CLASH_SUFFIX,
    anti_join,
    join_key_attributes,
    semi_join,
)
from fleetfold.operators.rules import Rule, classify, rule_inputs
from fleetfold.plans.intake import BOOKS, VM_TABLES, name_header
from fleetfold.plans.reconcile import TRAILING_COMMA, SERVER_ROW_IDS, Fleet
from fleetfold.policy import STANDARD_POLICY, Policy
from fleetfold.sources.schemas import NUMBER_SIGN_REWRITE
from fleetfold.sources.tables import Estate

# The columns with each source row's place and extra cells, most trusted first.
ORIGINS = tuple(f"{kind}_origin" for kind in BOOKS)
# The type of the values in the map ``extra_<kind>``, by the kind of cell.
VALUE_TYPES = {
    "text": "string",
    "number": "double",
    "boolean": "boolean",
    "date": "timestamp_ntz",
}
EXTRA_MAPS = tuple(f"extra_{kind}" for kind in VALUE_TYPES)
_TEXT_CONSTANT = r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*" """.strip()
_LOOKUP = re.compile(rf"(?is)\b(?:{'|'.join(EXTRA_MAPS)})\s*[\[,]\s*({_TEXT_CONSTANT})")


class FleetWithExtras(Fleet):
    """The fleet of an estate that was imported with the origins of its rows."""

    @classmethod
    def of(cls, estate: Estate, policy: Policy = STANDARD_POLICY) -> Self:
        """Give extra headers the spelling that merging the inventories gives declared ones."""
        as_in_vm = _replace_expr(
            "cell.header", name_header("inventory"), name_header("vm_servers")
        )
        inventory = _normalize_extra_headers(
            estate["inventory"], "inventory_origin", as_in_vm
        )
        taken = inventory.selectExpr(
            "explode(inventory_origin.extras.header) AS header"
        )
        vm_headers = union_by_name(*(estate[table] for table in VM_TABLES)).selectExpr(
            "vm_origin.file_id AS _file", "explode(vm_origin.extras.header) AS header"
        )
        clashing = semi_join(vm_headers.distinct(), taken, ["header"])
        clashes = aggregate(clashing, ["_file"], _clashes="collect_set(header)")

        suffix = f"if(array_contains(_clashes, cell.header), '{CLASH_SUFFIX}', '')"
        vm_header = _replace_expr(f"cell.header || {suffix}", *NUMBER_SIGN_REWRITE)
        header = _replace_expr("cell.header", *NUMBER_SIGN_REWRITE)
        tables = {
            "inventory": _normalize_extra_headers(inventory, "inventory_origin", header)
        }
        for table in VM_TABLES:
            rows = join_key_attributes(
                derive_columns(estate[table], _file="vm_origin.file_id"),
                clashes,
                ["_file"],
            )
            tables[table] = _normalize_extra_headers(rows, "vm_origin", vm_header).drop(
                "_file", "_clashes"
            )
        return super().of(estate.replacing(**tables), policy)

    def judged(self, servers: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Let the rules see the extras, and then list these as ``extra_headers`` and values."""
        maps = {
            f"extra_{kind}": f"""map_from_entries(transform(
                filter(_cells, cell -> cell.type = '{kind}'),
                cell -> struct(cell.header, try_cast(cell.text AS {value_type}))))"""
            for kind, value_type in VALUE_TYPES.items()
        }
        classified = super().judged(
            derive_columns(_coalesce_extra_cells(servers), **maps), rules
        )
        value = f"if(cell.type = 'text', {remove_suffix('cell.text', TRAILING_COMMA)}, cell.text)"
        return derive_columns(
            classified,
            extra_headers="_cells.header",
            extra_values=f"transform(_cells, cell -> {value})",
        ).drop("_cells", *maps)

    def classified(self, rules: Sequence[Rule]) -> DataFrame:
        """Every classified server with its ``extra_headers``, in order, and ``extra_values``."""
        return super().classified(rules).drop(*ORIGINS)

    def census(
        self,
        columns: Sequence[str],
        rules: Sequence[Rule] | None = None,
        summed: Sequence[str] = (),
    ) -> DataFrame:
        """A census in which rows are not folded if the rules test their extras."""
        kept = ORIGINS if rules_use_extras(rules or ()) else ()
        return super().census([*columns, *kept], rules, summed).drop(*kept)

    def traced(
        self, rules: Sequence[Rule], standard: Sequence[Rule] | None = None
    ) -> DataFrame:
        """The classified servers, led by the files and sheet rows that each comes from.

        Given ``standard`` rules, ``standard_target`` tells what those make of the server.
        """
        servers = self.reconciled()
        if standard is not None:
            servers = classify(servers, standard, "standard_target")
        return self.judged(servers, rules).selectExpr(
            "server_list_origin.file_id AS list_file",
            "server_list_origin.sheet_row AS list_row",
            "inventory_origin.file_id AS inventory_file",
            "inventory_origin.sheet_row AS inventory_row",
            "vm_origin.file_id AS vm_file",
            "vm_origin.sheet_name AS vm_sheet",
            "vm_origin.sheet_row AS vm_row",
            f"* EXCEPT ({', '.join(SERVER_ROW_IDS + ORIGINS)})",
        )

    def extra_headers(self) -> DataFrame:
        """Each rewritten ``header`` of an extra in a source row, even if no server takes it."""
        sources = (self.server_list, self.inventory, self.vm_servers, self.vm_hosts)
        headers = (
            rows.selectExpr(f"explode({origin}.extras.header) AS header")
            for rows in sources
            for origin in ORIGINS
            if origin in rows.columns
        )
        return union_by_name(*headers).distinct()

    def unknown_headers(self, rules: Sequence[Rule]) -> DataFrame:
        """Each ``rule_no`` and ``header`` that it tests in vain, since no file has such extras."""
        tests = ", ".join(
            f"struct({number}, {header})"
            for number, rule in enumerate(rules)
            for header in _LOOKUP.findall(rule.condition)
        )
        tested = self.server_list.sparkSession.range(1).selectExpr(
            f"inline(CAST(array({tests}) AS array<struct<rule_no int, header string>>))"
        )
        return anti_join(tested.distinct(), self.extra_headers(), ["header"])


def rules_use_extras(rules: Sequence[Rule]) -> bool:
    """Whether any rule tests an extra cell."""
    return bool(rule_inputs(rules, EXTRA_MAPS))


def _replace_expr(text: str, old: str, new: str) -> str:
    return f"replace({text}, {literal(old)}, {literal(new)})"


def _normalize_extra_headers(rows: DataFrame, origin: str, header: str) -> DataFrame:
    place = ", ".join(
        f"{origin}.{name}" for name in ("file_id", "sheet_name", "sheet_row")
    )
    cells = f"transform({origin}.extras, cell -> struct({header} AS header, cell.type, cell.text))"
    return derive_columns(rows, **{origin: f"struct({place}, {cells} AS extras)"})


def _coalesce_extra_cells(servers: DataFrame) -> DataFrame:
    """Add ``_cells``: per header, the first cell in the order of trust, with text in tidy case."""
    cells = ", ".join(f"coalesce({origin}.extras, array())" for origin in ORIGINS)
    headers = "sort_array(array_distinct(_cells.header))"
    firsts = (
        f"transform({headers}, name -> _cells[array_position(_cells.header, name) - 1])"
    )
    text = f"if(cell.type = 'text', {capitalized('cell.text')}, cell.text) AS text"
    winning = f"transform({firsts}, cell -> struct(cell.header, cell.type, {text}))"
    return derive_columns(
        derive_columns(servers, _cells=f"concat({cells})"), _cells=winning
    )
