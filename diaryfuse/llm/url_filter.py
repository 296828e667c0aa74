"""URL filtering by dated lists: each capture is judged by the entries that were active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def url_keys(url: Column) -> Column:
    """What a list entry can name of a URL: its host, each parent domain but the top one, and the host with each leading part of the path."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^(?:[^/?#@]*@)?([^/?#]*)", 1), r"\.?(:\d*)?$", "")
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), "/"), lambda s: s != "")
    paths = F.transform(F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>")),
                        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))
    return F.array_distinct(F.concat(parents, paths))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``pattern``, ``since`` and ``until`` (exclusive; null: still active) from dated changes.

    ``entries`` has ``list_name``, ``pattern``, ``changed_at`` and ``listed`` (true: added,
    false: removed). Changes at the same time apply in the order of ``number``, if there is such a column, and then removals
    last. Repeated additions continue an interval. Rows with a null in one of the four columns are ignored.
    """
    number = F.col("number") if "number" in entries.columns else F.lit(0)
    changes = entries.dropna(subset=["list_name", "pattern", "changed_at", "listed"]).groupBy(
        "list_name", F.regexp_replace(F.lower(F.trim("pattern")), "/+$", "").alias("pattern"), "changed_at").agg(
        F.max_by("listed", F.struct(number, ~F.col("listed"))).alias("listed"))
    of_pattern = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed", 1, False).over(of_pattern)).where("listed != before")
    return turns.withColumn("until", F.lead("changed_at").over(of_pattern)).where("listed").select(
        "list_name", "pattern", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """Each capture's ``lists``: the names of lists, sorted, with an entry for its URL at its fetch time.

    Returns ``id_col``, ``url_col``, ``time_col``, ``lists`` and ``blocked`` (whether there is any). An entry covers
    a host with its subdomains, or a path with what lies below it; a top-level domain alone covers nothing. A capture with a null URL
    or time is on no list. Rows that share id, URL and time are one capture, returned once. Only what the lists name is
    looked for: captures are joined with the entries first and come back once, with what was found.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at")).distinct()
    active = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    found = rows.withColumn("pattern", F.explode(url_keys(F.col("url")))).join(validity_intervals(entries), "pattern").where(active).groupBy(
        F.col("id").alias("_id"), F.col("url").alias("_url"), F.col("at").alias("_at")).agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    same = [F.col("id").eqNullSafe(F.col("_id")), F.col("url") == F.col("_url"), F.col("at") == F.col("_at")]
    return rows.join(found, same, "left").withColumn("lists", F.coalesce("lists", F.array().cast("array<string>"))).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col), "lists", (F.size("lists") > 0).alias("blocked"))
