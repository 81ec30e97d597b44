"""Data quality profiles of the raw sheets, for review before merging them."""

from pyspark.sql import DataFrame

from fleetfold.functions.numbers import positive_or_null
from fleetfold.functions.sql import literal, quoted
from fleetfold.functions.text import normalize_or_blank, normalize_or_null
from fleetfold.operators.aggregates import aggregate
from fleetfold.operators.columns import derive_columns, select_columns, union_by_name
from fleetfold.operators.joins import join_key_attributes
from fleetfold.operators.statistics import group_median, stratified_sample
from fleetfold.plans.records import SHEET_TABLES, named_records
from fleetfold.sources.tables import Estate, create_dimension_table
from fleetfold.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILE_FIELDS = (
    "num_cores",
    "installed_ram_gb",
    "max_cores_used",
    "max_ram_used_gb",
)
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
IDENTIFIER_COLUMNS = ("hostname", "serial_number")
# An identifier is frequent if it appears in an estimated 1 / FREQUENT_ONE_IN of the rows or more.
# With FREQUENT_COUNTERS counters, the estimation error is less than one row in 4,000.
FREQUENT_ONE_IN = 250
FREQUENT_COUNTERS = 10_000
# Memory per core is an outlier if it differs from the tier median by more than this factor.
OUTLIER_FACTOR = 16
AUDIT_ONE_IN = 20


def source_profile(estate: Estate) -> DataFrame:
    """Count the rows, nulls, blanks and distinct values in each column of each sheet."""
    sheets = dict(zip(SHEET_TABLES, estate.open(*SHEET_TABLES)))
    columns = [(table, name) for table, df in sheets.items() for name in df.columns]

    def unpivot_sheet(table: str, df: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0 before the cast to string.
        string_exprs = (
            f"string({quoted(name)}{' + 0' if data_type == 'double' else ''})"
            for name, data_type in df.dtypes
        )
        column_offset = columns.index((table, df.columns[0]))
        exploded = df.selectExpr(
            f"posexplode(array({', '.join(string_exprs)})) AS (position, value)"
        )
        return exploded.selectExpr(f"position + {column_offset} AS column_no", "value")

    unpivoted = union_by_name(
        *(unpivot_sheet(table, df) for table, df in sheets.items())
    )
    profile = aggregate(
        aggregate(unpivoted, ["column_no", "value"], cells="count(*)"),
        ["column_no"],
        row_count="sum(cells)",
        missing_count="sum(if(value IS NULL, cells, 0))",
        blank_count="sum(if(trim(value) = '', cells, 0))",
        distinct_count="count(value)",
        top_count="max(if(value IS NULL, 0, cells))",
    )
    schema = "table_name string, column_name string"
    column_dim = create_dimension_table(estate.spark, columns, schema, "column_no")
    return column_dim.join(profile, "column_no", "left").drop("column_no").na.fill(0)


def approx_distinct_hosts(estate: Estate) -> DataFrame:
    """Count rows with a hostname and estimate distinct hosts, per sheet and overall ('all')."""
    sketches = aggregate(
        named_records(estate, SHEET_TABLES),
        ["table_name"],
        rows="count(*)",
        hosts=f"hll_sketch_agg(short_name, {SKETCH_BITS})",
    )
    scoped_sketches = derive_columns(
        sketches, table_name="explode(array(table_name, 'all'))"
    )
    merged_sketch = "hll_union_agg(hosts)"
    # A union estimates from the registers alone, so the result is independent of row order.
    estimates = aggregate(
        scoped_sketches,
        ["table_name"],
        row_count="sum(rows)",
        host_estimate=f"hll_sketch_estimate(hll_union({merged_sketch}, {merged_sketch}))",
    )
    scope_rows = [(table,) for table in (*SHEET_TABLES, "all")]
    scope_dim = create_dimension_table(estate.spark, scope_rows, "table_name string")
    return scope_dim.join(estimates, "table_name", "left").na.fill(0)


def approx_size_percentiles(inventory: DataFrame) -> DataFrame:
    """Estimate size and peak usage percentiles per server model, using positive values only."""
    percentages = f"array({', '.join(map(literal, PERCENTILES.values()))})"
    stats_structs = ", ".join(
        f"""struct('{field}' AS size_field, count({positive_or_null(field)}) AS value_count,
            percentile_approx({positive_or_null(field)}, {percentages}, {PERCENTILE_ACCURACY}) AS estimates)"""
        for field in PERCENTILE_FIELDS
    )
    normalized = derive_columns(
        inventory, server_model=normalize_or_blank("server_model")
    )
    model_stats = aggregate(
        normalized, ["server_model"], spreads=f"array({stats_structs})"
    )
    field_stats = model_stats.selectExpr("server_model", "inline(spreads)").filter(
        "value_count > 0"
    )
    percentile_exprs = {
        name: f"estimates[{index}]" for index, name in enumerate(PERCENTILES)
    }
    return derive_columns(field_stats, **percentile_exprs).drop("estimates")


def frequent_identifiers(inventory: DataFrame) -> DataFrame:
    """Use a top-k sketch to find hostnames and serial numbers too common to identify a machine."""
    stack_args = ", ".join(
        f"'{name}', {normalize_or_null(name)}" for name in IDENTIFIER_COLUMNS
    )
    identifiers = inventory.selectExpr(
        f"stack({len(IDENTIFIER_COLUMNS)}, {stack_args}) AS (column_name, identifier)"
    )
    sketches = aggregate(
        identifiers.filter("identifier IS NOT NULL"),
        ["column_name"],
        filled="count(*)",
        top=f"approx_top_k(identifier, {FREQUENT_ONE_IN}, {FREQUENT_COUNTERS})",
    )
    top_k = sketches.selectExpr("*", "inline(top) AS (identifier, count_estimate)")
    return top_k.filter(f"count_estimate * {FREQUENT_ONE_IN} >= filled").drop(
        "top", "filled"
    )


def suspect_sizes(server_list: DataFrame) -> DataFrame:
    """Return listed servers with a non-positive size or outlier memory per core for their tier."""
    servers = server_list.selectExpr(
        "row_id",
        f"{normalize_or_blank('app_tier')} AS app_tier",
        f"{positive_or_null('ram_gb')} / {positive_or_null('cores')} AS gb_per_core",
        "cores <= 0 OR ram_gb <= 0 AS not_positive",
    )
    medians = materialize(
        group_median(servers, ["app_tier"], "gb_per_core", "tier_median")
    )
    reason = f"""CASE WHEN not_positive THEN 'not_positive'
                      WHEN gb_per_core > tier_median * {OUTLIER_FACTOR} THEN 'high'
                      WHEN gb_per_core < tier_median / {OUTLIER_FACTOR} THEN 'low' END"""
    flagged = derive_columns(
        join_key_attributes(servers, medians, ["app_tier"]), reason=reason
    )
    return flagged.filter("reason IS NOT NULL").drop("not_positive")


def audit_sample(server_list: DataFrame, seed: int = 0) -> DataFrame:
    """Sample 5% of the listed servers, rounded up, from each data center and tier."""
    strata = ["data_center", "app_tier"]
    servers = select_columns(server_list, ["row_id", "system_name", *strata])
    servers = derive_columns(
        servers, **{key: normalize_or_blank(key) for key in strata}
    )
    return stratified_sample(servers, strata, "row_id", AUDIT_ONE_IN, seed)
