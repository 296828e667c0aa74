"""Share of adults who are active enough, travel and recreation together: what the fusion is for.

Instead of one drawn donor, all of a person's possible donors count, so nothing is random. As travel is in whole
minutes, each donor comes down to the minutes of travel that are needed beside their recreation, and each match cell
to the weight of its donors by these minutes: no pair of a person and a donor is formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.functions import survey
from diaryfuse.plans.fusion import donated_values, eligible_donors, recipients_by_tier


def active_enough_share(person_activity: DataFrame, individuals: DataFrame, donors: DataFrame, hours: float = 2.5,
                        config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """By region and age-sex group: ``people``, ``active_share`` and ``travel_share``, those who need no recreation for it.

    A person's chance is the weight of their donors with whom both surveys' walking and cycling come to ``hours`` a week, over
    that of all their donors with known recreation; people without such a donor, or without a positive weight ``W2``, are left out.
    """
    people = person_activity.join(individuals.select("IndividualID", "W2"), "IndividualID").where("W2 > 0 AND NOT isnan(W2)")
    people = recipients_by_tier(people, donors, config).where("_tier IS NOT NULL").selectExpr(
        "*", f"{survey.label_age_sex_sql('Age_B01ID', 'Sex_B01ID', config)} AS agesex", "WalkTime + CycleTime AS _minutes")
    needed = f"CAST(greatest(0, ceil(({float(hours)}D - walkAPS - cycleAPS - 1e-9D) * 60)) AS BIGINT) AS _needed"
    known = donated_values(eligible_donors(donors, config)).where("walkAPS + cycleAPS IS NOT NULL AND NOT isnan(walkAPS + cycleAPS)")
    rows = []
    for tier in config.tiers:
        weights = known.selectExpr(*[f"{d} AS {r}" for r, d in tier.keys], needed, config.weight_column).groupBy(*tier.recipient_keys, "_needed").agg(
            F.sum(config.weight_column).alias("_weight"))
        cells = weights.groupBy(*tier.recipient_keys).agg(F.sum("_weight").alias("_all"), F.collect_list(F.struct("_needed", "_weight")).alias("_donors"))
        rows.append(people.where(f"_tier = {tier.tier}").join(cells, tier.recipient_keys).selectExpr(
            "HHoldGOR_B02ID", "agesex", "W2", f"_minutes / 60 >= {float(hours)}D - 1e-9D AS _travel",
            "aggregate(filter(_donors, d -> d._needed <= _minutes), 0D, (sum, d) -> sum + d._weight) / _all AS _chance"))
    return reduce(DataFrame.unionAll, rows).groupBy("HHoldGOR_B02ID", "agesex").agg(
        F.count("*").alias("people"), F.expr("sum(W2 * _chance) / sum(W2) AS active_share"), F.expr("sum(IF(_travel, W2, 0D)) / sum(W2) AS travel_share"))
