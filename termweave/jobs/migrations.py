"""Job that validates the requested index specs and builds their indexes."""

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termweave.concurrency import map_rows_concurrently
from termweave.functions.analyzers import DEFAULT_ANALYZER, PLAIN_ANALYZERS
from termweave.functions.sql import string_literals
from termweave.functions.vectors import WEIGHT_LABELS
from termweave.jobs.corpora import INDEX_SPECS, get_searchable_table
from termweave.settings import DEFAULT_MAX_LENGTH, IndexSpec
from termweave.sources.tables import read_table
from termweave.sources.workspace import resolve_output_dir

_SIZE_COLUMNS = ("n_postings", "n_terms", "n_characters")


def validate_specs(specs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add a ``verdict`` column with each index spec's first validation error, or 'ok' if it is valid."""
    text_column_cases = " ".join(
        f"WHEN '{name}' THEN array({string_literals(column for column, dtype in table.dtypes if dtype == 'string')})"
        for name, table in tables.items()
    )
    valid_fields = (
        f"array_intersect(weights.field, CASE table_name {text_column_cases} END)"
    )
    return specs.selectExpr(
        "*",
        f"""CASE
            WHEN (table_name IN ({string_literals(tables)})) IS NOT TRUE THEN 'bad_table'
            WHEN weights IS NULL OR size(weights) = 0 THEN 'no_columns'
            WHEN exists(weights, entry -> (entry.weight IN ({string_literals(WEIGHT_LABELS)})) IS NOT TRUE) THEN 'bad_weight'
            WHEN size({valid_fields}) < size(weights) THEN 'bad_column'
            WHEN analyzer NOT IN ({string_literals(PLAIN_ANALYZERS)}) THEN 'bad_analyzer'
            ELSE 'ok' END AS verdict""",
    )


def migrate_index_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a separate index for each valid spec and report its size; reject invalid specs with a reason."""
    out_dir = resolve_output_dir(spark, out_dir)
    tables = {name: read_table(spark, data_dir, name) for name in INDEX_SPECS}
    specs = validate_specs(read_table(spark, data_dir, "index_specs"), tables)

    def build_index(spec_row: Row) -> DataFrame:
        spec = IndexSpec(
            INDEX_SPECS[spec_row.table_name].key,
            dict(spec_row.weights),
            spec_row.analyzer or DEFAULT_ANALYZER,
            DEFAULT_MAX_LENGTH if spec_row.max_length is None else spec_row.max_length,
        )
        index = (
            get_searchable_table(spark, f"index_{spec_row.spec_id}", out_dir)
            .create(tables[spec_row.table_name], spec)
            .index()
        )
        lengths = index.texts.selectExpr("length(search_text) AS length")
        return (
            index.terms.select("term")
            .unionByName(lengths, True)
            .withColumn("spec_id", F.lit(spec_row.spec_id))
        )

    placeholder_rows = specs.selectExpr(
        "string(NULL) AS term", "0 AS length", "spec_id"
    )
    sizes = (
        reduce(
            DataFrame.unionByName,
            map_rows_concurrently(specs.where("verdict = 'ok'"), build_index),
            placeholder_rows,
        )
        .groupBy("spec_id")
        .agg(F.count("term"), F.count_distinct("term"), F.sum("length"))
        .toDF("spec_id", *_SIZE_COLUMNS)
    )
    return specs.join(sizes, "spec_id").selectExpr(
        "spec_id",
        "verdict",
        *(
            f"if(verdict = 'ok', {column}, NULL) AS {column}"
            for column in _SIZE_COLUMNS
        ),
    )


JOBS = (migrate_index_specs,)
