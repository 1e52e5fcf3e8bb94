"""Write smaller tables derived from the register for downstream use."""

from pyspark.sql import DataFrame

from firmpanel.operators.sampling import get_sampled_histories, stratified_firm_sample
from firmpanel.sources.paths import join_path
from firmpanel.sources.sinks import write_new_table


def write_firm_sample(
    firm_months: DataFrame, output_dir: str, one_in: int, seed: int
) -> DataFrame:
    """Write a region-stratified sample to ``firms`` and its monthly rows to ``firm_months``."""
    sample = stratified_firm_sample(firm_months, one_in, seed)
    firms = write_new_table(sample, join_path(output_dir, "firms"))
    write_new_table(
        get_sampled_histories(firm_months, firms), join_path(output_dir, "firm_months")
    )
    return firms
