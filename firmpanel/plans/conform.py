"""Rewrite one year partition to match the core schema."""

from pyspark.sql import DataFrame, SparkSession

from firmpanel.operators.conform import conform, union_by_name
from firmpanel.schemas import CORE_FIRM_MONTH
from firmpanel.sources.paths import require_disjoint_paths, year_partition_path
from firmpanel.sources.sinks import overwrite_year_partition
from firmpanel.sources.tables import create_empty_df, read_by_file_schema, read_table


def conform_year(
    spark: SparkSession, input_dir: str, output_dir: str, year: int
) -> DataFrame:
    """Conform ``input_dir/year=Y`` into ``output_dir/year=Y`` and return the output.

    The output is partitioned by month. Input files may have different schemas. A missing column or
    a value that cannot be cast fails the job and leaves existing output for that year unchanged.
    """
    require_disjoint_paths(spark, input_dir, output_dir)
    schema_groups = read_by_file_schema(
        spark, year_partition_path(input_dir, year), CORE_FIRM_MONTH.names
    )
    conformed = union_by_name(
        [create_empty_df(spark, CORE_FIRM_MONTH), *map(conform, schema_groups)]
    )
    overwrite_year_partition(conformed, output_dir, year, ["month"], gather=False)
    return read_table(spark, year_partition_path(output_dir, year), CORE_FIRM_MONTH)
