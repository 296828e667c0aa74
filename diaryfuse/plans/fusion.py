"""Fusing the two surveys: a tiered, weighted random hot deck.

Recipients are the people of the person activity table; donors are the
harmonised activity-survey respondents with positive weight. Tier 1 matches
on six keys; recipients whose tier-1 cell has no donor fall back to the four
tier-2 keys; anyone left is reported, not imputed. Each recipient takes one
donor of its cell with probability weight / cell total.

The match cells are combinations of codebook categories (age band, sex,
region, ethnicity, walking bin, cycling flag), so cell tables have at most a
few thousand rows whatever the data size. They are written once and read back,
so Spark knows their size and chooses the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, MatchTier, SurveyConfig
from diaryfuse.operators.hotdeck import (
    DrawSettings, cell_table, donor_cells, draw_donors, fingerprint_sql, match_candidates, seed_sql,
    uniform_hash_sql, unmatched_recipients,
)
from diaryfuse.schemas import DONATED_COLUMNS, DONOR_VALUE_COLUMNS, FUSED_COLUMNS, RECIPIENT_OUTPUT_COLUMNS
from diaryfuse.session import new_work_dir
from diaryfuse.sources.sinks import write_and_read_back

PAIR_COLUMNS = ["IndividualID", "id", "weightla_truepop"]
DONATED_VALUE_COLUMNS = ["id", "weightla_truepop", "mets_sport_wk", "walkAPS", "cycleAPS", "IndividualID",
                         "Age_B01ID", "Sex_B01ID", "HHoldGOR_B02ID", "EthGroupTS_B02ID", "WalkTime", "CycleTime"]


def _tier(config: SurveyConfig, number: int) -> MatchTier:
    return next(t for t in config.tiers if t.tier == number)


def _keys_known(keys: list[str]) -> str:
    return " AND ".join(f"{k} IS NOT NULL" for k in keys)


def eligible_donors(donors: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Donors that can be drawn: positive weight."""
    return donors.where(f"{config.weight_column} > 0")


def tier_cells(donors: DataFrame, tier: MatchTier, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct cells (recipient key names) holding at least one positive-weight donor."""
    d = eligible_donors(donors, config).where(_keys_known(tier.donor_keys))
    return d.selectExpr(*[f"{b} AS {a}" for a, b in tier.keys]).distinct()


def _recipient_frame(recipients: DataFrame, config: SurveyConfig) -> DataFrame:
    keys = sorted({k for t in config.tiers for k in t.recipient_keys})
    cols = list(dict.fromkeys(RECIPIENT_OUTPUT_COLUMNS + keys))
    return recipients.selectExpr(*cols)


def recipients_by_tier(recipients: DataFrame, donors: DataFrame,
                       config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each recipient with ``_tier``: the first tier whose cell has a donor, NULL if none.

    Two left joins with the tiers' distinct donor cells. No broadcast is
    forced: adaptive execution broadcasts a cell table once its measured size
    is under the threshold (codebook cells always are), and otherwise keeps a
    shuffle join, whose hot partitions it splits.
    """
    out = recipients
    whens = []
    for tier in sorted(config.tiers, key=lambda t: t.tier):
        flag = f"_in_tier{tier.tier}"
        cells = tier_cells(donors, tier, config).selectExpr("*", f"TRUE AS {flag}")
        out = out.join(cells, tier.recipient_keys, "left")
        whens.append(f"WHEN {flag} THEN {tier.tier}")
    out = out.withColumn("_tier", F.expr(f"CASE {' '.join(whens)} END"))
    return out.drop(*[f"_in_tier{t.tier}" for t in config.tiers])


def donated_values(picked: DataFrame) -> DataFrame:
    """Recreational walking is halved; cycling is taken as it is."""
    return picked.selectExpr("*", "CAST(dur_walk10_healthrec_wk AS DOUBLE) / 2D AS walkAPS",
                             "CAST(dur_cycle_rec_wk AS DOUBLE) AS cycleAPS")


@dataclass(frozen=True)
class FusionResult:
    fused: DataFrame  # one row per matched recipient
    coverage: DataFrame  # tier, recipients, unmatched


def _cell_keys(config: SurveyConfig) -> list[str]:
    """Recipient key names across all tiers, in tier-1 order."""
    keys: list[str] = []
    for t in sorted(config.tiers, key=lambda t: t.tier):
        keys += [k for k in t.recipient_keys if k not in keys]
    return keys


def _stacked_cells(config: SurveyConfig) -> tuple[list[str], dict[int, dict[str, str]]]:
    """Cell columns ``_tier, _k0.._kn`` and, per tier, recipient key -> donor key."""
    names = _cell_keys(config)
    per_tier = {t.tier: dict(t.keys) for t in config.tiers}
    return ["_tier"] + [f"_k{i}" for i in range(len(names))], per_tier


def _written_cells(df: DataFrame) -> DataFrame:
    """A table of match cells, computed once: read back, its size is known, and Spark decides how to join it."""
    spark = df.sparkSession
    return write_and_read_back(spark, df, f"{new_work_dir(spark, 'match_cells')}/cells")


def _tiered_draws(recipients: DataFrame, donors: DataFrame, seed: int, config: SurveyConfig,
                  draw_col: str | None = None, settings: DrawSettings = DrawSettings(),
                  donated: Sequence[str] = DONATED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """All tiers in one draw: the cell is (tier, keys), a tier's unused keys set to 0.

    Donors are listed once per tier (one scan, ``explode``), recipients once, in
    the first tier whose cell has a donor; one pass then serves every tier. The
    per-cell tables (donor counts and weight totals, recipient counts) are
    computed once and read back by every join.
    """
    names = _cell_keys(config)
    cell_cols, per_tier = _stacked_cells(config)

    def key_sql(side: str, i: int, name: str) -> str:
        whens = " ".join(
            f"WHEN {t} THEN {name if side == 'r' else keys[name]}" if name in keys else f"WHEN {t} THEN 0"
            for t, keys in per_tier.items())
        return f"CASE _tier {whens} END AS _k{i}"

    tiers = ", ".join(str(t) for t in per_tier)
    dk = (eligible_donors(donors, config).selectExpr("*", f"explode(array({tiers})) AS _tier")
          .selectExpr(*[c for c in donors.columns], "_tier", *[key_sql("d", i, n) for i, n in enumerate(names)]))
    stacked = _written_cells(donor_cells(dk, cell_cols, config.weight_column))
    r, whens = recipients, []
    for tier in sorted(config.tiers, key=lambda t: t.tier):
        flag = f"_in_tier{tier.tier}"
        found = stacked.where(f"_tier = {tier.tier}").selectExpr(
            *[f"_k{names.index(k)} AS {k}" for k in tier.recipient_keys], f"TRUE AS {flag}")
        r = r.join(found, tier.recipient_keys, "left")
        whens.append(f"WHEN {flag} THEN {tier.tier}")
    r = r.withColumn("_tier", F.expr(f"CASE {' '.join(whens)} END")).drop(*[f"_in_tier{t}" for t in per_tier])
    rk = r.where("_tier IS NOT NULL").selectExpr("*", *[key_sql("r", i, n) for i, n in enumerate(names)])
    counts = rk.groupBy(*cell_cols).agg(F.expr("count(1) AS _recipients"))
    cells = _written_cells(cell_table(stacked, counts, cell_cols, settings))
    picks = draw_donors(
        rk, dk, cell_cols, cell_cols, config.weight_column, seed, recipient_id="IndividualID",
        donor_values=donated, tie_cols=["id"], stream=0, draw_col=draw_col, settings=settings,
        cells=cells,
    )
    return picks.withColumnRenamed("_tier", "match_tier").drop(*cell_cols[1:]), r


def match_coverage(tiered: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two rows: recipients still without a donor after tier 1 and after tier 2."""
    tiers = sorted(t.tier for t in config.tiers)
    aggs = [F.expr("count(1) AS recipients")]
    for i, t in enumerate(tiers):
        aggs.append(F.expr(f"count_if(_tier IS NULL OR _tier > {t}) AS _u{i}"))
    wide = tiered.agg(*aggs)
    pairs = ", ".join(f"{t}, _u{i}" for i, t in enumerate(tiers))
    return wide.selectExpr(f"stack({len(tiers)}, {pairs}) as (tier, unmatched)", "recipients").selectExpr(
        "CAST(tier AS INT) AS tier", "CAST(recipients AS BIGINT) AS recipients",
        "CAST(unmatched AS BIGINT) AS unmatched")


def fuse_surveys(recipients: DataFrame, donors: DataFrame, seed: int | None = None,
                 config: SurveyConfig = DEFAULT_CONFIG, settings: DrawSettings = DrawSettings()) -> FusionResult:
    """Recreational activity values of one similar respondent for each recipient.

    ``recipients`` is the person activity table, ``donors`` the harmonised
    respondents. Same seed, same output, whatever the partitioning.
    """
    seed = config.seed if seed is None else seed
    picks, tiered = _tiered_draws(_recipient_frame(recipients, config), donors, seed, config, settings=settings)
    fused = donated_values(picks).selectExpr(*FUSED_COLUMNS)
    return FusionResult(fused=fused, coverage=match_coverage(tiered, config))


def fuse_chosen_columns(recipients: DataFrame, donors: DataFrame, columns: Sequence[str] = DONOR_VALUE_COLUMNS,
                        seed: int | None = None, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The person activity rows of matched recipients with ``columns`` of the donor row drawn for each.

    Values are the donor's own; nothing is halved. The choice of columns changes neither
    rows nor picks. A column that ``donors`` lack is an error.
    """
    missing = [c for c in columns if c not in donors.columns]
    if missing:
        raise ValueError(f"donors lack {', '.join(missing)}")
    seed = config.seed if seed is None else seed
    picks, _ = _tiered_draws(recipients, donors, seed, config, donated=list(dict.fromkeys(["id", *columns])))
    return picks.select(*recipients.columns, "match_tier", *columns)


def tier_picks(recipients: DataFrame, donors: DataFrame, seed: int | None = None,
               config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """``IndividualID``, picked donor ``id`` and ``match_tier`` for every matched recipient."""
    seed = config.seed if seed is None else seed
    picks, _ = _tiered_draws(_recipient_frame(recipients, config), donors, seed, config)
    return picks.selectExpr("IndividualID", "id", "match_tier")


def repeated_fusion_draws(recipients: DataFrame, donors: DataFrame, draws: int = 20, seed: int | None = None,
                          config: SurveyConfig = DEFAULT_CONFIG,
                          settings: DrawSettings = DrawSettings()) -> DataFrame:
    """Multiple imputation: ``draws`` independent hot-deck draws pooled per recipient.

    Each recipient's donated values are averaged over the draws (the pooled
    estimate) with their between-draw variance, as Rubin's rules combine
    them; ``distinct_donors`` shows how varied the donor pool was.
    """
    if draws < 1:
        raise ValueError("draws must be >= 1")
    seed = config.seed if seed is None else seed
    base = _recipient_frame(recipients, config)
    many = base.selectExpr("*", f"explode(sequence(0, {int(draws) - 1})) AS _draw")
    picks, _ = _tiered_draws(many, donors, seed, config, "_draw", settings)
    picks = donated_values(picks)
    stats = []
    for v in ("walkAPS", "cycleAPS", "mets_sport_wk"):
        stats += [F.expr(f"avg({v}) AS {v}_mean"), F.expr(f"var_samp({v}) AS {v}_between_var")]
    return (picks.groupBy("IndividualID", "match_tier")
            .agg(F.expr("count(1) AS draws"), *stats, F.expr("count(DISTINCT id) AS distinct_donors")))


def candidate_pairs(recipients: DataFrame, donors: DataFrame, tier: MatchTier,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Every recipient-donor pair of a tier (donors of any weight), with all recipient columns or those named."""
    donor_side = donors.selectExpr(*[f"{c} AS d_{c}" if c in tier.donor_keys else c for c in donors.columns])
    return match_candidates(recipients, donor_side, tier.recipient_keys, [f"d_{c}" for c in tier.donor_keys],
                            recipient_columns=columns)


def tier_one_candidates(recipients: DataFrame, donors: DataFrame, config: SurveyConfig = DEFAULT_CONFIG,
                        columns: Sequence[str] | None = None) -> DataFrame:
    return candidate_pairs(_recipient_frame(recipients, config), donors, _tier(config, 1), columns)


def fallback_candidates(recipients: DataFrame, donors: DataFrame, config: SurveyConfig = DEFAULT_CONFIG,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Tier-2 pairs for the recipients with no positive-weight tier-1 donor."""
    t1 = _tier(config, 1)
    left = unmatched_recipients(_recipient_frame(recipients, config), donors, t1.recipient_keys, t1.donor_keys,
                                config.weight_column)
    return candidate_pairs(left, donors, _tier(config, 2), columns)


def unmatched_after_tier_one(recipients: DataFrame, donors: DataFrame,
                             config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    t1 = _tier(config, 1)
    return unmatched_recipients(recipients.selectExpr("IndividualID", *t1.recipient_keys), donors,
                                t1.recipient_keys, t1.donor_keys, config.weight_column).selectExpr("IndividualID")


def pick_tier_one_donor(recipients: DataFrame, donors: DataFrame, seed: int | None = None,
                        config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The tier-1 picks of the fusion: one candidate per recipient, without listing the pairs."""
    seed = config.seed if seed is None else seed
    picks, _ = _tiered_draws(_recipient_frame(recipients, config), donors, seed, config)
    return picks.where("match_tier = 1").selectExpr(*PAIR_COLUMNS)


def project_donated_values(pairs: DataFrame) -> DataFrame:
    """Candidate pairs shaped into the fused columns, recreational walking halved."""
    return donated_values(pairs).selectExpr(*DONATED_VALUE_COLUMNS)


def fusion_cell_sizes(recipients: DataFrame, donors: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tier-1 cell: recipients, positive-weight donors and their total weight."""
    t1 = _tier(config, 1)
    keys = t1.recipient_keys
    r = recipients.where(_keys_known(keys)).groupBy(*keys).agg(F.expr("count(1) AS recipients"))
    d = eligible_donors(donors, config).where(_keys_known(t1.donor_keys))
    d = (d.selectExpr(*[f"{b} AS {a}" for a, b in t1.keys], config.weight_column)
         .groupBy(*keys)
         .agg(F.expr("count(1) AS donors"),
              F.expr(f"sum(CAST({config.weight_column} AS DECIMAL(38,9))) AS _weight")))
    cells = r.join(d, keys, "full_outer")
    return cells.selectExpr(
        *keys,
        "CAST(coalesce(recipients, 0) AS BIGINT) AS recipients",
        "CAST(coalesce(donors, 0) AS BIGINT) AS donors",
        "coalesce(CAST(_weight AS DOUBLE), 0D) AS donor_weight",
    )


BALANCE_VALUES = ("walkAPS", "cycleAPS", "mets_sport_wk")


def fusion_balance(fused: DataFrame, donors: DataFrame, config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Donated values against the donor survey, per region and age band.

    For each (``HHoldGOR_B02ID``, ``Age_B01ID``) cell: the fused recipients'
    mean of each donated value (each recipient counts once) beside the
    survey-weighted mean over the positive-weight donors of the same region
    and age band, and their difference. Large differences point at cells
    where the other match keys pull the draw away from the donor population,
    or at thin donor cells. Means skip missing values. Both sides are
    aggregated map-side to one row per cell before the (small) join.
    """
    cell = ["HHoldGOR_B02ID", "Age_B01ID"]
    weight = config.weight_column
    fused_side = fused.groupBy(*cell).agg(
        F.expr("count(1) AS recipients"), *[F.expr(f"avg({v}) AS fused_mean_{v}") for v in BALANCE_VALUES])
    d = donated_values(eligible_donors(donors, config).where("region IS NOT NULL AND ageband IS NOT NULL"))
    weighted = []
    for v in BALANCE_VALUES:
        weighted += [F.expr(f"sum(CASE WHEN {v} IS NOT NULL AND NOT isnan({v}) THEN {weight} * {v} END) AS _s_{v}"),
                     F.expr(f"sum(CASE WHEN {v} IS NOT NULL AND NOT isnan({v}) THEN {weight} END) AS _w_{v}")]
    donor_side = (d.selectExpr("region AS HHoldGOR_B02ID", "ageband AS Age_B01ID", weight, *BALANCE_VALUES)
                  .groupBy(*cell)
                  .agg(F.expr("count(1) AS donors"), F.expr(f"sum({weight}) AS donor_weight"), *weighted))
    out = fused_side.join(donor_side, cell, "full_outer")
    cols = [*cell, "CAST(coalesce(recipients, 0) AS BIGINT) AS recipients",
            "CAST(coalesce(donors, 0) AS BIGINT) AS donors", "coalesce(donor_weight, 0D) AS donor_weight"]
    for v in BALANCE_VALUES:
        cols += [f"fused_mean_{v}", f"_s_{v} / _w_{v} AS donor_mean_{v}",
                 f"fused_mean_{v} - _s_{v} / _w_{v} AS diff_{v}"]
    return out.selectExpr(*cols)


def split_holdout(donors: DataFrame, share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """(held-out respondents, the remaining pool): a repeatable split by a hash of each whole row.

    Held-out rows get ``IndividualID``, a fingerprint of the row; rows that
    are equal in every column are one respondent there.
    """
    if not 0 < share < 1:
        raise ValueError("share must be between 0 and 1")
    marked = donors.selectExpr("*", f"{fingerprint_sql(donors.columns)} AS _fp")
    held = marked.where(f"{uniform_hash_sql(seed_sql(seed), '_fp')} < {float(share)}D")
    pool = marked.where(f"NOT ({uniform_hash_sql(seed_sql(seed), '_fp')} < {float(share)}D)").drop("_fp")
    held = held.dropDuplicates(["_fp"]).withColumnRenamed("_fp", "IndividualID")
    return held, pool


def fusion_holdout_check(donors: DataFrame, share: float = 0.2, seed: int | None = None,
                         config: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Held-out accuracy of the hot deck: fuse a share of the respondents from the others.

    A repeatable ``share`` of the harmonised respondents is set aside and
    treated as recipients, their own categories standing in for the
    recipient keys; the same tiered weighted draw gives each one a donor
    from the remaining respondents. Per donated value: respondents held
    out and matched, pairs where both values are known, the true and
    donated means, mean absolute error and correlation (null where a side
    does not vary). A matching that
    carries information gives a correlation above zero; values that
    depend only on the match cell are recovered exactly.
    """
    seed = config.seed if seed is None else seed
    held, pool = split_holdout(donors, share, seed)
    t1 = _tier(config, 1)
    as_recipient = {d: r for r, d in t1.keys}
    truth = donated_values(held).selectExpr("IndividualID", *[f"{v} AS true_{v}" for v in BALANCE_VALUES])
    recipients = held.selectExpr(
        "IndividualID", *[f"{d} AS {r}" for d, r in as_recipient.items()],
        "CAST(NULL AS BIGINT) AS WalkTime", "CAST(NULL AS BIGINT) AS CycleTime")
    picks, _ = _tiered_draws(recipients, pool, seed, config)
    donated = donated_values(picks).selectExpr("IndividualID", "TRUE AS _picked", *BALANCE_VALUES)
    both = truth.join(donated, "IndividualID", "left")
    stats = [F.expr("count(1) AS held_out")]
    for v in BALANCE_VALUES:
        known = f"true_{v} IS NOT NULL AND {v} IS NOT NULL"
        own, given = f"CASE WHEN {known} THEN true_{v} END", f"CASE WHEN {known} THEN {v} END"
        stats += [F.expr(f"count(_picked) AS _matched_{v}"),
                  F.expr(f"count_if({known}) AS _compared_{v}"),
                  F.expr(f"avg(CASE WHEN {known} THEN true_{v} END) AS _true_{v}"),
                  F.expr(f"avg(CASE WHEN {known} THEN {v} END) AS _donated_{v}"),
                  F.expr(f"avg(CASE WHEN {known} THEN abs({v} - true_{v}) END) AS _mae_{v}"),
                  F.expr(f"covar_pop({own}, {given}) / nullif(stddev_pop({own}) * stddev_pop({given}), 0D) AS _corr_{v}")]
    one_row = both.agg(*stats)
    rows = [f"struct('{v}' AS value_name, held_out, _matched_{v} AS matched, _compared_{v} AS compared, "
            f"_true_{v} AS mean_true, _donated_{v} AS mean_donated, _mae_{v} AS mean_abs_error, "
            f"_corr_{v} AS correlation)" for v in BALANCE_VALUES]
    return one_row.selectExpr(f"inline(array({', '.join(rows)}))")
