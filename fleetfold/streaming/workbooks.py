"""Streaming consumer that ingests the workbook delivery feed."""

from pyspark.sql import DataFrame, SparkSession

from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import union_by_name
from fleetfold.plans import intake
from fleetfold.policy import STANDARD_POLICY, Policy
from fleetfold.sources.schemas import NAME_COLUMNS, TABLES, to_ddl
from fleetfold.sources.tables import Estate
from fleetfold.streaming.feeds import Consumer
from fleetfold.workspace import run_concurrently


class WorkbookIngestor(Consumer):
    """Appends the rows of each distinct workbook to the five source tables exactly once.

    Files are deduplicated by digest, so a previously ingested file is not decoded again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = STANDARD_POLICY
    ):
        super().__init__(spark, folder)
        self.settings = policy.importing
        self.deliveries = self.history(
            "deliveries", "digest string, book_kind string", "digest"
        )
        self.quarantine = self.table(
            "quarantine",
            """file_id bigint, file_name string, book_kind string, table_name string,
               status string, error string""",
        )
        self.sources = {}
        for name in NAME_COLUMNS:
            fields = {
                field.name: field
                for field in (*TABLES[name], *intake.sheet_fields(name))
            }
            self.sources[name] = self.table(
                name, f"digest string, {to_ddl(fields.values())}"
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        index = intake.delivery_index(batch)
        new_df = intake.distinct_deliveries(
            batch, index, self.deliveries.matching(index, batch_id)
        )
        decoded_df = intake.required_sheets(new_df, self.settings, ["digest"])
        with intake.decoded_once(decoded_df) as sheets:
            self.quarantine.write(intake.unusable_sheets(sheets), batch_id)
            outputs = {
                table: intake.source_rows(sheets, name, ["digest"])
                for name, table in self.sources.items()
            }
            self.deliveries.add(
                sheets.select(*intake.DELIVERY_KEY).distinct(), batch_id
            )
            run_concurrently(
                self.spark, lambda sink: sink.write(outputs[sink], batch_id), outputs
            )

    def estate(self) -> Estate:
        """Return the current source tables as an ``Estate`` that any batch plan can read."""
        return Estate(
            self.spark, lambda name: self.sources[name].appended().drop("digest")
        )

    def result(self) -> DataFrame:
        name_dfs = (
            table.appended().selectExpr(
                "digest", f"'{name}' AS table_name", f"{NAME_COLUMNS[name]} AS name"
            )
            for name, table in self.sources.items()
        )
        return aggregate(
            union_by_name(*name_dfs),
            ["digest", "table_name"],
            row_count="count(*)",
            name_count="count(DISTINCT name)",
        )
