"""Firm-level bootstrap standard errors and confidence intervals for cohort effects.

Each bootstrap sample is drawn with replacement and has exactly as many firms as its group. Large
groups are split into shards: per-shard sample sizes (quotas) are drawn first, then each shard is
sampled independently. All seeds are derived from the group and shard keys, so task retries are
deterministic.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.sources.scratch import materialize
from firmpanel.support.differences import (
    change_from_base_year,
    build_equity_histories,
    pair_treated_and_control,
)
from firmpanel.support.treatment import with_cohorts

_GROUP = ["support_year", "treated"]
_SHARD = [*_GROUP, "shard"]
_QUOTAS = "support_year int, treated boolean, shard long, quotas array<long>"
_TOTALS = "support_year int, treated boolean, draw long, total double"
_FIRMS_PER_SHARD = 250_000


def effect_bootstrap(
    panel: DataFrame,
    grants: DataFrame,
    n_draws: int = 500,
    seed: int = 42,
    min_firms: int = 5,
) -> DataFrame:
    """Estimate each cohort's effect one year after support, with a standard error and 95% CI."""
    return (
        resampled_effects(panel, grants, n_draws, seed, min_firms)
        .groupBy("support_year", "n_treated", "n_control", "effect")
        .agg(
            F.stddev("resampled").alias("std_error"),
            F.percentile("resampled", 0.025).alias("ci_low"),
            F.percentile("resampled", 0.975).alias("ci_high"),
        )
    )


def resampled_effects(
    panel: DataFrame,
    grants: DataFrame,
    n_draws: int = 500,
    seed: int = 42,
    min_firms: int = 5,
) -> DataFrame:
    """Return the observed and ``resampled`` effects for each cohort and bootstrap ``draw``."""
    changes = materialize(
        with_cohorts(build_equity_histories(panel), grants)
        .withColumn("change", change_from_base_year(F.col("support_year") + 1))
        .dropna(subset="change")
        .select(*_GROUP, "change", F.xxhash64("inn").alias("firm"))
    )
    # Small enough to broadcast: two rows per calendar year.
    group_stats = F.broadcast(
        materialize(
            changes.groupBy(*_GROUP)
            .agg(F.count("*").alias("n"), F.avg("change").alias("mean"))
            .filter(F.col("n") >= min_firms)
        )
    )
    shard_id = F.pmod("firm", F.ceil(F.col("n") / _FIRMS_PER_SHARD)).alias("shard")
    shards = (
        changes.join(group_stats, _GROUP)
        .select(*_GROUP, shard_id, "change")
        .groupBy(*_SHARD)
    )

    def allocate_quotas(group_key: tuple, shard_sizes: pd.DataFrame) -> pd.DataFrame:
        return _allocate_shard_quotas(n_draws, seed, group_key, shard_sizes)

    def resample(
        shard: tuple, firms: pd.DataFrame, quotas: pd.DataFrame
    ) -> pd.DataFrame:
        return _resample_shard(seed, shard, firms, quotas)

    quotas = shards.count().groupBy(*_GROUP).applyInPandas(allocate_quotas, _QUOTAS)
    resamples = (
        shards.cogroup(materialize(quotas).groupBy(*_SHARD))
        .applyInPandas(resample, _TOTALS)
        .groupBy(*_GROUP, "draw")
        .agg(F.sum("total").alias("total"))
        .join(group_stats, _GROUP)
        .withColumn("resampled", F.col("total") / F.col("n"))
    )
    return pair_treated_and_control(resamples, "support_year", "draw").select(
        "support_year",
        "draw",
        F.col("treated.n").alias("n_treated"),
        F.col("control.n").alias("n_control"),
        (F.col("treated.mean") - F.col("control.mean")).alias("effect"),
        (F.col("treated.resampled") - F.col("control.resampled")).alias("resampled"),
    )


def _allocate_shard_quotas(
    n_draws: int, seed: int, group_key: tuple, shards: pd.DataFrame
) -> pd.DataFrame:
    """Draw the number of firms to sample from each of a group's shards, per bootstrap sample."""
    shards = shards.sort_values("shard")
    sizes = shards.pop("count").to_numpy()
    rng = np.random.default_rng([seed, 0, *map(int, group_key)])
    return shards.assign(
        quotas=list(rng.multinomial(sizes.sum(), sizes / sizes.sum(), n_draws).T)
    )


def _resample_shard(
    seed: int, shard: tuple, firms: pd.DataFrame, quotas: pd.DataFrame
) -> pd.DataFrame:
    """Sample one shard's firms with replacement and sum their changes, per bootstrap sample."""
    changes = np.sort(firms["change"].to_numpy())
    rng = np.random.default_rng([seed, 1, *map(int, shard)])
    totals = [rng.choice(changes, quota).sum() for quota in quotas["quotas"].iloc[0]]
    return pd.DataFrame(
        {**dict(zip(_GROUP, shard)), "draw": range(len(totals)), "total": totals}
    )
