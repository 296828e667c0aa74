"""A what-if scenario on the trip baseline: how likely each trip is to be cycled, and which trips switch to the bicycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.functions.columns import bin_sql
from diaryfuse.operators.hotdeck import seed_sql, uniform_hash_sql

#: Trips of weight one by which a group's share of cycled trips is drawn towards that of all trips of its length.
PRIOR_TRIPS = 20


def build_cycling_scenario(baseline: DataFrame, uplift: float = 2.0, seed: int | None = None,
                           config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """``baseline`` with ``Pcyc`` and ``now_cycle`` filled in; no row is added or dropped.

    ``Pcyc`` is the weighted share of cycled trips among those of the same length band and
    age-sex label. ``now_cycle`` is 1 for trips cycled already and for others drawn so that
    ``uplift`` times as many trips are cycled in each group, at most all. The draw is a hash of
    the seed and the trip, so a larger uplift only adds trips. A trip without a
    weight has no part in the shares; trips of unknown length form a band of their own.
    """
    if uplift < 1:
        raise ValueError("uplift must be 1 or more")
    seed = config.seed if seed is None else seed
    trips = baseline.withColumn("_band", F.expr(f"coalesce({bin_sql('TripDisIncSW', config.trip_distance_bins)}, 0)"))
    groups = trips.where("W5 > 0 AND NOT isnan(W5)").groupBy("_band", "agesex").agg(
        F.expr("sum(W5) AS _trips"), F.expr("sum(W5 * Cycled) AS _cycled"))
    # A few dozen rows, whatever the number of trips.
    band = "OVER (PARTITION BY _band)"
    chances = groups.selectExpr(
        "_band", "agesex", f"(_cycled + {PRIOR_TRIPS} * sum(_cycled) {band} / sum(_trips) {band}) "
                           f"/ (_trips + {PRIOR_TRIPS}) AS _chance")
    draw = uniform_hash_sql(seed_sql(seed), "source_trip_id", "copy_no")
    return trips.join(chances, ["_band", "agesex"], "left").withColumns({
        "Pcyc": F.expr("coalesce(_chance, 0D)"),
        "now_cycle": F.expr(f"CASE WHEN Cycled = 1 OR {draw} * (1 - _chance) < {float(uplift) - 1}D * _chance "
                            "THEN 1 ELSE 0 END"),
    }).select(*baseline.columns)
