"""Raking weights that make the filing firms representative of the whole cohort."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.operators.joins import join_lookup
from firmpanel.schemas import DOUBLE, INT, LONG, STRING, build_schema
from firmpanel.sources.scratch import materialize, new_scratch_path
from firmpanel.sources.sinks import write_new_table

_MARGINS = ("region", "okved_section")
_WEIGHT = build_schema(
    year=INT, region=STRING, okved_section=STRING, n_filers=LONG, weight=DOUBLE
)
_CELLS_PER_TASK = 1_000_000


def filer_raking_weights(cohort: DataFrame, sweeps: int = 20) -> DataFrame:
    """Compute one weight per year, region and industry section that has filers.

    Uses iterative proportional fitting: each sweep scales the weights so that weighted filer counts
    match the cohort totals by region, then by section. Statements are pre-aggregated to cell
    counts. With two-digit regions and section letters a year has under 3,000 cells, so each year
    is fitted in a single task. If any year has too many cells, the same sweeps run as joins.
    """

    def rake_year(cells: pd.DataFrame) -> pd.DataFrame:
        n_filers = cells["n_filers"].to_numpy()
        margin_codes = [
            pd.factorize(cells[name], use_na_sentinel=False)[0] for name in _MARGINS
        ]
        weights = np.ones(len(cells))
        for codes in margin_codes * sweeps:
            target_totals = np.bincount(codes, cells["n_rows"])
            weighted_totals = np.bincount(codes, n_filers * weights)
            factors = np.divide(
                target_totals,
                weighted_totals,
                out=np.ones_like(target_totals),
                where=weighted_totals > 0,
            )
            weights *= factors[codes]
        return cells.assign(weight=weights).loc[n_filers > 0, _WEIGHT.names]

    is_filed = F.col("filed").cast("int") == 1
    cells = materialize(
        cohort.groupBy("year", *_MARGINS).agg(
            F.count("*").alias("n_rows"), F.count_if(is_filed).alias("n_filers")
        )
    )
    if cells.groupBy("year").count().filter(F.col("count") > _CELLS_PER_TASK).isEmpty():
        return cells.groupBy("year").applyInPandas(rake_year, _WEIGHT)
    return _rake_by_joins(cells, sweeps)


def _rake_by_joins(cells: DataFrame, sweeps: int) -> DataFrame:
    cells = cells.withColumn("weight", F.lit(1.0))
    factor = F.try_divide(F.sum("n_rows"), F.sum(F.col("n_filers") * F.col("weight")))
    for margin in _MARGINS * sweeps:
        factors = cells.groupBy("year", margin).agg(
            F.coalesce(factor, F.lit(1.0)).alias("factor")
        )
        scaled = join_lookup(cells, factors, ["year", margin])
        scaled = scaled.withColumn("weight", F.col("weight") * F.col("factor")).drop(
            "factor"
        )
        cells = write_new_table(scaled, new_scratch_path(cells.sparkSession, "raking"))
    return cells.filter(F.col("n_filers") > 0).select(*_WEIGHT.names)
