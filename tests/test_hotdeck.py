"""The weighted hot deck: exact rule, distribution, repeatability and tiering."""

import math

import numpy as np

from diaryfuse.operators.hotdeck import DrawSettings, cell_table, draw_donors, weighted_pick_per_group


def _donors(spark, rows):
    return spark.createDataFrame(rows, "cell int, id long, w double, v double")


def _recipients(spark, n, cells=(1,)):
    return spark.createDataFrame([(i, cells[i % len(cells)]) for i in range(n)], "IndividualID long, cell int")


def _draw(recipients, donors, seed=7, settings=DrawSettings()):
    return draw_donors(recipients, donors, ["cell"], ["cell"], "w", seed, "IndividualID", ["id", "v"], ["id"],
                       settings=settings)


def test_shares_follow_weights(spark):
    donors = _donors(spark, [(1, 1, 1.0, 0.0), (1, 2, 3.0, 0.0), (1, 3, 0.0, 0.0), (1, 4, None, 0.0)])
    picks = _draw(_recipients(spark, 20000), donors).groupBy("id").count().collect()
    counts = {r.id: r["count"] for r in picks}
    assert set(counts) <= {1, 2}  # zero and missing weights are never drawn
    n = sum(counts.values())
    share = counts.get(1, 0) / n
    assert abs(share - 0.25) < 3 * math.sqrt(0.25 * 0.75 / n)


def test_each_recipient_once_and_unknown_cells_absent(spark):
    donors = _donors(spark, [(1, 1, 2.0, 1.0), (2, 2, 1.0, 2.0)])
    recipients = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None)], "IndividualID long, cell int")
    got = {r.IndividualID: r.id for r in _draw(recipients, donors).collect()}
    assert got == {1: 1, 2: 2}


def test_same_seed_same_picks_whatever_the_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [(int(c), int(i), float(w), float(i)) for i, (c, w) in
            enumerate(zip(rng.integers(0, 5, 300), rng.uniform(0.1, 9, 300)))]
    donors = _donors(spark, rows)
    recipients = _recipients(spark, 2000, cells=(0, 1, 2, 3, 4))
    first = sorted(_draw(recipients, donors).select("IndividualID", "id").collect())
    again = sorted(_draw(recipients.repartition(7), donors.repartition(5),
                         settings=DrawSettings(donors_per_block=13, recipients_per_bucket=3))
                   .select("IndividualID", "id").collect())
    assert first == again
    other = sorted(_draw(recipients, donors, seed=8).select("IndividualID", "id").collect())
    assert first != other


def test_buckets_hold_many_donors_and_do_not_change_the_picks(spark):
    sizes = spark.createDataFrame([(1, 6400, 10), (2, 1, 5000), (3, 3, 3)], "cell int, _donors long, _recipients long")
    found = cell_table(sizes.selectExpr("cell", "_donors", "1BD AS _total"), sizes.select("cell", "_recipients"), ["cell"])
    assert {r.cell: r._k for r in found.collect()} == {1: 100, 2: 5, 3: 1}
    # One heavy donor, many light ones, some of them equal in every column.
    donors = _donors(spark, [(1, i // 2, 500.0 if i == 40 else 0.001 * (i % 5), 0.0) for i in range(400)])
    picks = [sorted(_draw(_recipients(spark, 3000), donors, settings=DrawSettings(donors_per_bucket=n)).select("IndividualID", "id").collect())
             for n in (1, 64, 1000)]
    assert picks[0] == picks[1] == picks[2] and len(picks[0]) == 3000


def test_matches_brute_force_interval_rule(spark):
    """Each pick is the donor whose cumulative-weight interval holds the recipient's uniform number."""
    rng = np.random.default_rng(5)
    rows = [(int(c), int(i), float(w), 0.0) for i, (c, w) in
            enumerate(zip(rng.integers(0, 3, 60), rng.choice([0.5, 1.0, 2.25, 7.0], 60)))]
    donors = _donors(spark, rows)
    recipients = _recipients(spark, 500, cells=(0, 1, 2))
    settings = DrawSettings(donors_per_block=1_000_000, recipients_per_bucket=1_000_000)
    got = {r.IndividualID: r.id for r in _draw(recipients, donors, settings=settings).collect()}
    u = {r.IndividualID: r.u for r in recipients.selectExpr(
        "IndividualID", "(CAST(shiftrightunsigned(xxhash64(CAST(7 AS BIGINT), 0, IndividualID), 11) AS DOUBLE)"
        " + 0.5D) / 9007199254740992D AS u").collect()}
    # donors in the cell's canonical order: a hash of id and row fingerprint
    ranked = donors.where("w > 0").selectExpr(
        "cell", "id", "w", "shiftrightunsigned(xxhash64(id, xxhash64(cell, id, w, v)), 1) AS ord").toPandas()
    for rid, cell in ((i, i % 3) for i in range(500)):
        cands = ranked[ranked.cell == cell].sort_values(["ord", "id"])
        cum = np.concatenate([[0.0], np.cumsum(cands.w.to_numpy())])
        k = int(np.searchsorted(cum / cum[-1], u[rid], side="right") - 1)
        assert got[rid] == cands.id.to_numpy()[k]


def test_hot_cell_is_split_across_buckets(spark):
    donors = _donors(spark, [(1, i, 1.0 + (i % 3), 0.0) for i in range(50)])
    recipients = _recipients(spark, 5000)
    small = DrawSettings(donors_per_block=7, recipients_per_bucket=100)
    a = sorted(_draw(recipients, donors, settings=small).select("IndividualID", "id").collect())
    b = sorted(_draw(recipients, donors).select("IndividualID", "id").collect())
    assert a == b and len(a) == 5000


def test_weighted_pick_from_pairs(spark):
    rows = [(g, d, float(d)) for g in range(4000) for d in (1, 3)] + [(5000, 9, 0.0)]
    pairs = spark.createDataFrame(rows, "IndividualID long, id long, weightla_truepop double")
    picks = weighted_pick_per_group(pairs, "IndividualID", "weightla_truepop", 42, ["id"])
    counts = {r.id: r["count"] for r in picks.groupBy("id").count().collect()}
    assert set(counts) == {1, 3}
    n = sum(counts.values())
    assert n == 4000
    assert abs(counts[1] / n - 0.25) < 3 * math.sqrt(0.25 * 0.75 / n)
    again = weighted_pick_per_group(pairs.repartition(9), "IndividualID", "weightla_truepop", 42, ["id"])
    assert sorted(picks.collect()) == sorted(again.collect())


def test_tier_one_pick_holds_one_candidate_per_person(spark, data_root):
    from diaryfuse import jobs

    data_dir = f"{data_root}/odd"
    picks = jobs.weighted_pick_per_group(spark, data_dir)
    pairs = jobs.match_candidates(spark, data_dir).where("weightla_truepop > 0")
    assert picks.columns == ["IndividualID", "id", "weightla_truepop"]
    assert picks.count() == picks.select("IndividualID").distinct().count()
    # Every pick is one of the person's positive-weight candidate pairs, and every such person has a pick.
    assert picks.join(pairs, ["IndividualID", "id", "weightla_truepop"], "left_anti").count() == 0
    assert pairs.select("IndividualID").distinct().join(picks, "IndividualID", "left_anti").count() == 0


def test_chunked_pairs_equal_a_plain_join(spark):
    from diaryfuse.operators.hotdeck import match_candidates

    # Made-up rows: one hot cell (60 recipients, 35 donors, with repeated rows), small cells and NULL keys.
    recipients = [(i, 1, 1) for i in range(60)] + [(5, 1, 1), (100, 2, 1), (101, 2, None), (102, 3, 3)]
    donors = [(1000 + i, 1, 1, float(i)) for i in range(35)] + [(1000, 1, 1, 0.0), (2000, 2, 1, 1.0), (2001, None, 1, 1.0)]
    r = spark.createDataFrame(recipients, "IndividualID long, a int, b int")
    d = spark.createDataFrame(donors, "id long, da int, db int, w double")
    chunked = match_candidates(r, d, ["a", "b"], ["da", "db"], rows_per_chunk=7)
    plain = r.join(d, (r.a == d.da) & (r.b == d.db), "inner")
    assert chunked.columns == plain.columns
    assert sorted(chunked.collect()) == sorted(plain.collect())
    assert chunked.count() == 61 * 36 + 1


def test_fusion_without_broadcasts_gives_the_same_picks(spark, data_root):
    from diaryfuse import jobs
    from diaryfuse.plans import fusion

    data_dir = f"{data_root}/odd"
    activity = jobs._written_activity(spark, data_dir, jobs.new_work_dir(spark, "fusion_paths"))
    donors = jobs._donors(spark, data_dir)
    broadcast = {r.IndividualID: (r.id, r.match_tier) for r in fusion.fuse_surveys(activity, donors, 42).fused.collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as when the cell tables are large
    try:
        distributed = {r.IndividualID: (r.id, r.match_tier) for r in fusion.fuse_surveys(activity, donors, 42).fused.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broadcast and distributed == broadcast


def test_tier_one_picks_are_those_of_the_fusion(spark, data_root):
    from diaryfuse import jobs

    data_dir = f"{data_root}/sf0.001"
    single = {r.IndividualID: r.id for r in jobs.weighted_pick_per_group(spark, data_dir).collect()}
    stacked = {r.IndividualID: r.id for r in jobs.union_match_tiers(spark, data_dir).where("match_tier = 1").collect()}
    assert single and single == stacked


def test_chosen_columns_are_those_of_the_donor_drawn(spark, data_root):
    import pytest

    from diaryfuse import jobs
    from diaryfuse.plans import fusion

    data_dir = f"{data_root}/odd"
    fused = jobs.fuse_chosen_columns(spark, data_dir).collect()
    rows = {tuple(map(str, r)) for r in jobs._donors(spark, data_dir).select("id", "age", "mets_sport_wk").collect()}
    assert fused and {(str(r.id), str(r.age), str(r.mets_sport_wk)) for r in fused} <= rows
    sports = {(r.id, str(r.sports)) for r in jobs.read_donor_table(spark, data_dir).collect()}
    assert {(r.id, str(r.sports)) for r in fused} <= sports
    few = jobs.fuse_chosen_columns(spark, data_dir, ["age"]).collect()
    assert few[0].__fields__[-2:] == ["match_tier", "age"]
    assert {(r.IndividualID, r.age) for r in few} == {(r.IndividualID, r.age) for r in fused} and len(few) == len(fused)
    with pytest.raises(ValueError, match="shoe_size"):
        fusion.fuse_chosen_columns(spark.range(1), jobs._donors(spark, data_dir), ["shoe_size"])


def test_written_candidates_take_little_room(spark, scratch):
    """1.6 million pairs of scattered ids (made up for the test) are written in less than a byte each."""
    import os

    from diaryfuse.operators.hotdeck import match_candidates

    r = spark.range(40_000).selectExpr("xxhash64(id) AS person", "id % 1000 AS cell")
    d = spark.range(40_000).selectExpr("xxhash64(-id) AS donor", "id % 1000 AS d_cell", "sqrt(id) AS weight")
    match_candidates(r, d, ["cell"], ["d_cell"]).select("person", "donor", "weight").write.parquet(f"{scratch}/pairs")
    assert spark.read.parquet(f"{scratch}/pairs").distinct().count() == 1_600_000
    assert sum(f.stat().st_size for f in os.scandir(f"{scratch}/pairs")) < 1_600_000


def test_candidates_carry_only_the_columns_asked_for(spark):
    from diaryfuse.operators.hotdeck import match_candidates

    r = spark.createDataFrame([(1, 7, "x"), (2, 7, "y"), (3, 8, "z")], "person long, cell int, note string")
    d = spark.createDataFrame([(10, 7), (10, 7)], "donor long, d_cell int")
    pairs = match_candidates(r, d, ["cell"], ["d_cell"], recipient_columns=["person"])
    assert pairs.columns == ["person", "donor", "d_cell"]
    assert sorted(map(tuple, pairs.collect())) == [(1, 10, 7), (1, 10, 7), (2, 10, 7), (2, 10, 7)]
