"""Weighted random hot deck: each recipient takes one donor of its match cell.

Within a cell (donors and recipients equal on the match keys) a donor is
picked with probability weight / cell total, independently for every
recipient; a donor may serve many recipients.

Two ways are offered, with the same distribution:

* :func:`draw_donors` never forms recipient-donor pairs. Donors get
  consecutive intervals of the cell's cumulative weight, scaled to [0, 1);
  each recipient draws a repeatable uniform ``u`` and takes the donor whose
  interval holds it. The lookup is a sort, not a product: ``[0, 1)`` is cut
  into ``K`` equal buckets per cell, a donor is copied into the buckets its
  interval touches (at most ``D + K`` rows per cell), and a window over each
  ``(cell, bucket)`` carries the last donor forward to the recipients. ``K``
  grows with both the cell's donors and recipients, so a cell holding a large
  share of all rows is spread over many tasks. Cumulative weights are exact
  decimal sums built in blocks (block totals, then running sums within a
  block), so no cell is summed in one task and results do not depend on
  partitioning.
* :func:`weighted_pick_per_group` starts from candidate pairs and keeps one
  per recipient with Efraimidis-Spirakis keys ``-ln(u) / w``; the per-group
  minimum is an aggregate that combines map-side.

Randomness is a hash of the seed and row identities, never ``rand()``, so the
same seed and input give the same picks however the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT_TYPE = "DECIMAL(38,18)"
_MIN_WEIGHT = "0.000000000000000001BD"  # smallest positive weight at WEIGHT_TYPE scale
#: Recipients that candidate pairs list together for each donor.
RECIPIENTS_PER_GROUP = 256


def _q(name: str) -> str:
    return f"`{name}`"


def uniform_hash_sql(*parts: str) -> str:
    """SQL for a repeatable uniform number in (0, 1) from a 64-bit hash of ``parts``."""
    return f"((CAST(shiftrightunsigned(xxhash64({', '.join(parts)}), 11) AS DOUBLE) + 0.5D) / {float(1 << 53)}D)"


def seed_sql(seed: int | str) -> str:
    """A seed is a number, or the name of a column holding one per row."""
    return f"CAST({_q(seed)} AS BIGINT)" if isinstance(seed, str) else f"CAST({int(seed)} AS BIGINT)"


def fingerprint_sql(columns: Sequence[str]) -> str:
    """A hash of every column: tells apart rows that share an id."""
    return f"xxhash64({', '.join(_q(c) for c in columns)})"


@dataclass(frozen=True)
class DrawSettings:
    """Sizes that shape the work, not the result.

    ``donors_per_block`` bounds the rows summed in one running-sum window;
    ``recipients_per_bucket`` bounds the recipients handled per bucket, ``donors_per_bucket``
    the donors on average: a donor is copied into each bucket its interval touches, so with
    many donors to a bucket few are copied.
    """

    donors_per_block: int = 200_000
    recipients_per_bucket: int = 1024
    donors_per_bucket: int = 64


def _known(keys: Sequence[str]) -> str:
    return " AND ".join(f"{_q(k)} IS NOT NULL" for k in keys) or "TRUE"


def decimal_weight_sql(weight_col: str) -> str:
    """A positive weight as an exact decimal; one below 1e-18 counts as 1e-18."""
    return f"greatest(CAST({_q(weight_col)} AS {WEIGHT_TYPE}), {_MIN_WEIGHT})"


def donor_cells(donors: DataFrame, keys: Sequence[str], weight_col: str) -> DataFrame:
    """Per cell: number of positive-weight donors and their exact weight total."""
    return (donors.where(f"{_known(keys)} AND {_q(weight_col)} > 0")
            .groupBy(*keys)
            .agg(F.expr("count(1) AS _donors"), F.expr(f"sum({decimal_weight_sql(weight_col)}) AS _total")))


def cell_table(donor_cells: DataFrame, recipient_counts: DataFrame, keys: Sequence[str],
               settings: DrawSettings = DrawSettings()) -> DataFrame:
    """Cells that have donors and recipients: ``_donors``, ``_total`` and ``_k``, the number of buckets of [0, 1).

    ``_k`` grows with the cell's donors (about ``donors_per_bucket`` each) and with its recipients
    (about ``recipients_per_bucket`` each), so no bucket holds a large share of a cell.
    """
    return (donor_cells.join(recipient_counts, list(keys))
            .selectExpr(*keys, "_donors", "_total",
                        f"CAST(greatest(ceil(_donors / {int(settings.donors_per_bucket)}), ceil(_recipients / "
                        f"{int(settings.recipients_per_bucket)}), 1) AS BIGINT) AS _k"))


def donor_intervals(donors: DataFrame, keys: Sequence[str], weight_col: str, cells: DataFrame,
                    tie_cols: Sequence[str], settings: DrawSettings) -> DataFrame:
    """Positive-weight donors with their share ``[_s, _e)`` of [0, 1) within the cell.

    Donors of a cell are ordered by ``_ord``, a hash of the donor row (then
    ``tie_cols`` and the row fingerprint), and blocks are contiguous ranges of
    ``_ord`` holding about ``donors_per_block`` donors each: block totals, then
    running sums inside a block, so neither step holds a whole large cell, and
    the order (hence every pick) does not depend on the block size. Sums are
    exact decimals, so positions do not depend on partitioning either.
    """
    d = donors.where(f"{_known(keys)} AND {_q(weight_col)} > 0")
    tie = ", ".join(_q(c) for c in tie_cols)
    d = d.selectExpr("*", f"{fingerprint_sql(donors.columns)} AS _rowhash", f"{decimal_weight_sql(weight_col)} AS _w")
    d = d.withColumn("_ord", F.expr(f"shiftrightunsigned(xxhash64({tie}, _rowhash), 1)"))
    blocks = cells.selectExpr(*keys, "_total",
                              f"CAST(greatest(1, ceil(_donors / {int(settings.donors_per_block)})) AS BIGINT) AS _blocks")
    d = d.join(blocks, list(keys))
    d = d.withColumn("_blk", F.expr(f"least(CAST(floor(_ord / {float(1 << 63)}D * _blocks) AS BIGINT), _blocks - 1)"))
    part = ", ".join(_q(k) for k in keys)
    block_offsets = (d.groupBy(*keys, "_blk").agg(F.expr("sum(_w) AS _bw"))
                     .selectExpr(*keys, "_blk",
                                 f"coalesce(sum(_bw) OVER (PARTITION BY {part} ORDER BY _blk "
                                 f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), CAST(0 AS {WEIGHT_TYPE})) AS _boff"))
    d = d.join(block_offsets, [*keys, "_blk"])
    window = f"PARTITION BY {part}, _blk ORDER BY _ord, {tie}, _rowhash"
    # A donor's end is computed exactly like the next donor's start, so the
    # intervals meet without gaps or overlaps.
    return d.selectExpr(
        "*",
        f"CAST(_boff + coalesce(sum(_w) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), "
        f"CAST(0 AS {WEIGHT_TYPE})) AS DOUBLE) / CAST(_total AS DOUBLE) AS _s",
        f"_boff + sum(_w) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _hi",
    ).selectExpr("*", "CAST(_hi AS DOUBLE) / CAST(_total AS DOUBLE) AS _e", "_hi >= _total AS _last").drop(
        "_hi", "_boff", "_blocks", "_total", "_w", "_blk")


def draw_donors(recipients: DataFrame, donors: DataFrame, recipient_keys: Sequence[str],
                donor_keys: Sequence[str], weight_col: str, seed: int | str,
                recipient_id: str, donor_values: Sequence[str], tie_cols: Sequence[str],
                stream: int = 0, draw_col: str | None = None,
                settings: DrawSettings = DrawSettings(), cells: DataFrame | None = None) -> DataFrame:
    """One donor per recipient whose cell has a positive-weight donor.

    Returns the recipient rows (all their columns) with the donor's
    ``donor_values``. Recipients whose cell has no donor, or with a NULL key,
    are absent. ``seed`` is a number or a column name (several draws at once,
    told apart by ``draw_col``); ``stream`` separates independent uses of one
    seed, such as the tiers of a hot deck. ``cells``, if given, is the
    :func:`cell_table` of these recipients and donors, computed once by the caller.
    """
    keys = list(recipient_keys)
    rename = dict(zip(donor_keys, keys))
    for v in donor_values:
        if v in recipients.columns and v not in keys:
            raise ValueError(f"donor column {v} clashes with a recipient column")
    dn = donors.selectExpr(*[f"{_q(c)} AS {_q(rename.get(c, c))}" for c in donors.columns])

    r = recipients.where(_known(keys))
    if cells is None:
        cells = cell_table(donor_cells(dn, keys, weight_col), r.groupBy(*keys).agg(F.expr("count(1) AS _recipients")),
                           keys, settings)
    cell_k = cells.select(*keys, "_k")

    d = donor_intervals(dn, keys, weight_col, cells.drop("_k"), tie_cols, settings).join(cell_k, keys)
    tie_struct = f"struct(_ord, {', '.join(_q(c) for c in tie_cols)}, _rowhash)"
    donor_struct = f"struct({', '.join(_q(c) for c in donor_values)})"
    recipient_struct = f"struct({', '.join(_q(c) for c in r.columns)})"
    # Types of the NULL halves of the union, spelled from the known input schemas.
    dn_types = {f.name: f.dataType.simpleString() for f in dn.schema.fields}
    tie_type = "struct<_ord:bigint," + ",".join(f"{c}:{dn_types[c]}" for c in tie_cols) + ",_rowhash:bigint>"
    donor_type = "struct<" + ",".join(f"{c}:{dn_types[c]}" for c in donor_values) + ">"
    recipient_type = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in r.schema.fields) + ">"
    donor_rows = d.selectExpr(
        *keys,
        "explode(sequence(least(CAST(floor(_s * _k) AS BIGINT), _k - 1), "
        "CASE WHEN _last THEN _k - 1 ELSE least(CAST(floor(_e * _k) AS BIGINT), _k - 1) END)) AS _bucket",
        "_s AS _pos", "0 AS _kind", f"{tie_struct} AS _tie", f"{donor_struct} AS _donor",
        f"CAST(NULL AS {recipient_type}) AS _recipient",
    )
    parts = [seed_sql(seed), str(int(stream)), _q(recipient_id)] + ([_q(draw_col)] if draw_col else [])
    u = uniform_hash_sql(*parts)
    recipient_rows = r.join(cell_k, keys).selectExpr(
        *keys,
        f"least(CAST(floor({u} * _k) AS BIGINT), _k - 1) AS _bucket",
        f"{u} AS _pos", "1 AS _kind",
        f"CAST(NULL AS {tie_type}) AS _tie",
        f"CAST(NULL AS {donor_type}) AS _donor",
        f"{recipient_struct} AS _recipient",
    )
    part = ", ".join(_q(k) for k in keys)
    picked = donor_rows.unionByName(recipient_rows).selectExpr(
        "_kind", "_recipient",
        f"last(_donor, TRUE) OVER (PARTITION BY {part}, _bucket ORDER BY _pos, _kind, _tie "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _pick",
    ).where("_kind = 1")
    return picked.selectExpr(*[f"_recipient.{_q(c)} AS {_q(c)}" for c in r.columns],
                             *[f"_pick.{_q(c)} AS {_q(c)}" for c in donor_values])


def match_candidates(recipients: DataFrame, donors: DataFrame, recipient_keys: Sequence[str],
                     donor_keys: Sequence[str], rows_per_chunk: int = 10_000,
                     recipient_columns: Sequence[str] | None = None) -> DataFrame:
    """Every recipient-donor pair equal on all keys (an equi-join; NULL never matches).

    The output grows as recipients x donors within each cell; the fusion
    itself uses :func:`draw_donors`, which never forms these pairs. So that a
    cell holding a large share of the rows is not joined in one task, each
    cell is cut into a grid: its recipients into ``ceil(r / rows_per_chunk)``
    chunks by a hash of the row, its donors likewise. A recipient is copied to
    every donor chunk of its cell and a donor to every recipient chunk, and
    the join key includes both chunk numbers, so each key holds at most
    ``rows_per_chunk`` rows per side and each pair is formed exactly once.
    Cells below ``rows_per_chunk`` on both sides are one chunk (no copies).

    Recipients are joined in groups of ``RECIPIENTS_PER_GROUP``, which are unpacked
    for one donor after the other. A donor's values thus stay the same over many rows and
    the recipients' come again in the same order, so a written pair table
    compresses to a fraction of its size in any other order. ``recipient_columns``
    are those of the result (all by default); the others are left behind before the join.
    """
    keys, dkeys = list(recipient_keys), list(donor_keys)
    r = recipients.where(_known(keys))
    d = donors.where(_known(dkeys))
    n = int(rows_per_chunk)
    r_counts = r.groupBy(*keys).agg(F.expr("count(1) AS _nr"))
    d_counts = d.groupBy(*dkeys).agg(F.expr("count(1) AS _nd")).selectExpr(
        *[f"{_q(b)} AS {_q(a)}" for a, b in zip(keys, dkeys)], "_nd")
    grid = r_counts.join(d_counts, keys).selectExpr(
        *keys, f"CAST(ceil(_nr / {n}) AS INT) AS _chunks_r", f"CAST(ceil(_nd / {n}) AS INT) AS _chunks_d")
    r_side = (r.join(grid, keys)
              .selectExpr(*[_q(k) for k in keys], f"struct({', '.join(_q(c) for c in recipient_columns or r.columns)}) AS _recipient",
                          f"CAST(pmod({fingerprint_sql(r.columns)}, _chunks_r) AS INT) AS _r_chunk",
                          "explode(sequence(0, _chunks_d - 1)) AS _d_chunk")
              .groupBy(*keys, "_r_chunk", "_d_chunk").agg(F.expr("collect_list(_recipient) AS _chunk"))
              .selectExpr(*[_q(k) for k in keys], "_r_chunk", "_d_chunk",
                          f"explode(transform(sequence(1, size(_chunk), {RECIPIENTS_PER_GROUP}), "
                          f"i -> slice(_chunk, i, {RECIPIENTS_PER_GROUP}))) AS _group"))
    d_grid = grid.selectExpr(*[f"{_q(a)} AS {_q(b)}" for a, b in zip(keys, dkeys)], "_chunks_r", "_chunks_d")
    d_side = (d.join(d_grid, dkeys)
              .selectExpr(*[_q(c) for c in d.columns],
                          f"CAST(pmod({fingerprint_sql(d.columns)}, _chunks_d) AS INT) AS _dd_chunk",
                          "explode(sequence(0, _chunks_r - 1)) AS _dr_chunk"))
    cond = [F.col(f"_r.{_q(a)}") == F.col(f"_d.{_q(b)}") for a, b in zip(keys, dkeys)]
    cond += [F.expr("_r_chunk = _dr_chunk"), F.expr("_d_chunk = _dd_chunk")]
    # A merge join takes one group after the other and all its donors for each; a broadcast would mix the cells.
    return r_side.alias("_r").hint("merge").join(d_side.alias("_d"), cond, "inner").select(
        F.inline("_r._group"), *[F.col(f"_d.{_q(c)}") for c in d.columns])


def unmatched_recipients(recipients: DataFrame, donors: DataFrame, recipient_keys: Sequence[str],
                         donor_keys: Sequence[str], weight_col: str | None = None) -> DataFrame:
    """Recipients with no donor equal on all keys (positive weight if ``weight_col``).

    The donor side is reduced to its distinct cells first, so the anti join
    meets one row per cell.
    """
    d = donors if weight_col is None else donors.where(f"{_q(weight_col)} > 0")
    cells = d.where(_known(donor_keys)).selectExpr(
        *[f"{_q(b)} AS {_q(a)}" for a, b in zip(recipient_keys, donor_keys)]).distinct()
    return recipients.join(cells, list(recipient_keys), "left_anti")


def weighted_pick_per_group(pairs: DataFrame, group_col: str, weight_col: str, seed: int,
                            tie_cols: Sequence[str], stream: int = 0) -> DataFrame:
    """Keep one row per ``group_col``, each with probability weight / group total.

    Rows with weight not above 0 (or NULL) are never picked. The row with the
    smallest ``-ln(u) / w`` wins (Efraimidis-Spirakis), ``u`` hashed from the
    seed, the group and the row, so picks are repeatable and independent
    across groups. ``min_by`` is an aggregate that combines map-side, so a
    large group never has to sit in one task whole.
    """
    cols = pairs.columns
    p = pairs.where(f"{_q(weight_col)} > 0").selectExpr("*", f"{fingerprint_sql(cols)} AS _rowhash")
    ties = ", ".join(_q(c) for c in tie_cols)
    u = uniform_hash_sql(seed_sql(seed), str(int(stream)), _q(group_col), ties, "_rowhash")
    order = f"struct(-ln({u}) / {_q(weight_col)}, {ties}, _rowhash)"
    payload = f"struct({', '.join(_q(c) for c in cols)})"
    picked = p.groupBy(group_col).agg(F.expr(f"min_by({payload}, {order}) AS _row"))
    return picked.selectExpr(*[f"_row.{_q(c)} AS {_q(c)}" for c in cols])
