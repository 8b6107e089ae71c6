"""Operators on the versioned history table.

The history table holds cells ``(row_key, family, qualifier, ts, ts_millis,
value, load_id)``. A cell's identity is ``(row_key, family, qualifier, ts)``:
the record second is the version, and the value is not part of the identity.
When several rows share an identity, the row of the highest ``load_id`` wins,
and inside one load the greatest value by UTF-8 bytes wins.

Per-key version limits use ``row_number`` over a window partitioned by the
key. For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark
inserts a partial ``WindowGroupLimit`` before the shuffle, so even a hot key
with a large share of all cells reaches the window as at most N rows per
input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phonelog.functions import FAMILY, QUALIFIER, cell_header, epoch_millis
from phonelog.operators.ordering import downwards, with_position
from phonelog.operators.records import evaluate_once

KEY = ["row_key", "family", "qualifier"]
IDENTITY = KEY + ["ts"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "ts_millis", "value"]
DEFAULT_MAX_VERSIONS = 100


def to_cells(accepted: DataFrame, *keep: str) -> DataFrame:
    """One cell per accepted record: ``(tel, 'f', 'q', ts, ts_millis, line)``.

    Columns named in ``keep`` (such as a load id) are carried along.
    """
    return accepted.select(
        F.col("tel").alias("row_key"),
        F.lit(FAMILY).alias("family"),
        F.lit(QUALIFIER).alias("qualifier"),
        "ts",
        "ts_millis",
        F.col("line").alias("value"),
        *keep,
    )


def dedupe_cells(cells: DataFrame, with_counts: bool = False) -> DataFrame:
    """Collapse cells of one load that share an identity into one.

    The surviving value is the greatest by UTF-8 bytes. With ``with_counts``
    the result also has ``n_records``, the number of cells collapsed.
    """
    aggs = [F.max("value").alias("value"), F.max("ts_millis").alias("ts_millis")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_records"))
    return cells.groupBy(*IDENTITY).agg(*aggs).select(
        *CELL_COLUMNS, *(["n_records"] if with_counts else [])
    )


def load_rows(judged: DataFrame, *keep: str) -> DataFrame:
    """What one load stores of judged records: a cell per accepted one, and every rejected record.

    A rejected record has its ``reject_reason``, its ``src_file`` and its line as
    ``value``, no identity, and a ``record`` number that keeps it apart. With
    a column ``file_mtime``, ``arrived`` tells when a cell's line came. Cells
    that share an identity are settled by :func:`settle_load_rows`, once the
    load is laid out.
    """
    rejected = F.col("reject_reason").isNotNull()
    arrived = F.col("file_mtime") if "file_mtime" in judged.columns else F.lit(None).cast("timestamp_ntz")
    rows = to_cells(judged.withColumn("arrived", arrived), "arrived", "src_file", "reject_reason", *keep)
    return rows.withColumns(
        {
            **{c: F.when(~rejected, F.col(c)) for c in IDENTITY},
            "src_file": F.when(rejected, F.col("src_file")),
            "record": F.when(rejected, F.monotonically_increasing_id()),
        }
    )


def settle_load_rows(rows: DataFrame) -> DataFrame:
    """The rows of one or more loads in scan order, with one cell per identity and every rejected record.

    A cell keeps the line that arrived last; of equal times, the greatest
    line stays. Rows move once: the ranges of the scan order hold all rows of
    an identity, and the order of the groups is that of the files. A key with
    very many cells is spread over several ranges.
    """
    # Times differ from row to row and hardly compress, so only one of them moves; the other two follow from it.
    down, epoch_millis_of = downwards(F.col("ts")), F.expr("(-__down) div 1000")
    rows = rows.withColumns({"rejected": F.col("reject_reason").isNotNull(), "__down": down})
    rows = rows.withColumn("__offset", F.col("ts_millis") - epoch_millis_of)
    order = ["load_id", "rejected", *KEY, "__down", "record"]
    content = ["arrived", "value", "__offset", "src_file", "reject_reason"]
    # Spark knows the groups are together only if no column of the order is a constant to it.
    laid_out = evaluate_once(rows.select(*order, *content)).repartitionByRange(*order)
    settled = laid_out.groupBy(*order).agg(F.max(F.struct(*content)).alias("__last")).sortWithinPartitions(*order)
    return settled.select(
        *KEY,
        F.expr("timestampadd(MICROSECOND, -__down, timestamp_ntz'1970-01-01')").alias("ts"),
        (epoch_millis_of + F.col("__last.__offset")).alias("ts_millis"),
        *[f"__last.{name}" for name in content if name != "__offset"],
        "record",
        "load_id",
        "rejected",
    )


def resolve_cells(cells: DataFrame) -> DataFrame:
    """One row per identity across loads: highest ``load_id``, then greatest value.

    Cells are dealt out by ranges of the identity first. Loads are stored in
    that order, so the cells of a key stay together on the way and take less
    room, and nothing is sorted before they have moved.
    """
    return (
        cells.repartitionByRange(*IDENTITY)
        .groupBy(*IDENTITY)
        .agg(F.max(F.struct("load_id", "value", "ts_millis")).alias("__w"))
        .select(*IDENTITY, "__w.ts_millis", "__w.value", "__w.load_id")
    )


def number_versions(cells: DataFrame, max_versions: int | None = DEFAULT_MAX_VERSIONS) -> DataFrame:
    """Add ``version`` (1 = newest ``ts`` of its key) and keep versions up to ``max_versions``."""
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("ts").desc())
    numbered = cells.withColumn("version", F.row_number().over(newest_first))
    if max_versions is None:
        return numbered
    return numbered.where(F.col("version") <= max_versions)


def latest_versions(cells: DataFrame, max_versions: int = DEFAULT_MAX_VERSIONS) -> DataFrame:
    """The ``max_versions`` newest resolved cells of every key, numbered newest first."""
    return number_versions(resolve_cells(cells), max_versions)


def order_history(cells: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based place of each cell in scan order: key bytes ascending, then newest first."""
    return with_position(cells, [*map(F.col, KEY), downwards(F.col("ts"))])


def render_history(cells: DataFrame) -> DataFrame:
    """Add ``header``, the printable first line of each cell."""
    return cells.withColumn(
        "header", cell_header(F.col("row_key"), F.col("family"), F.col("qualifier"), F.col("ts"))
    )


def dump_history(cells: DataFrame, max_versions: int = DEFAULT_MAX_VERSIONS) -> DataFrame:
    """Newest versions of every key, rendered and numbered in scan order."""
    return render_history(order_history(latest_versions(cells, max_versions)))


def text_dump(dumped: DataFrame) -> DataFrame:
    """Two text lines per dumped cell: header at ``2k-1`` and value at ``2k``."""
    return dumped.select(
        F.inline(
            F.array(
                F.struct((F.col("position") * 2 - 1).alias("position"), F.col("header").alias("text")),
                F.struct((F.col("position") * 2).alias("position"), F.col("value").alias("text")),
            )
        )
    )


def latest_version_per_key(cells: DataFrame) -> DataFrame:
    """Current state: the newest resolved cell of every key, with its version count."""
    resolved = resolve_cells(cells)
    return resolved.groupBy(*KEY).agg(
        F.max_by(F.struct("ts", "value"), F.col("ts")).alias("__n"),
        F.count(F.lit(1)).alias("n_versions"),
    ).select(*KEY, "__n.ts", "__n.value", "n_versions")


def history_as_of(cells: DataFrame, as_of) -> DataFrame:
    """Newest resolved cell of every key with ``ts`` strictly before ``as_of``."""
    before = resolve_cells(cells).where(F.col("ts") < F.lit(as_of).cast("timestamp_ntz"))
    return before.groupBy(*KEY).agg(
        F.max_by(F.struct("ts", "value"), F.col("ts")).alias("__n")
    ).select(*KEY, "__n.ts", "__n.value")


def history_time_range(cells: DataFrame, start, stop, max_versions: int = DEFAULT_MAX_VERSIONS) -> DataFrame:
    """Resolved cells with ``start <= ts < stop``, newest ``max_versions`` per key."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(stop).cast("timestamp_ntz")
    inside = resolve_cells(cells.where((F.col("ts") >= lo) & (F.col("ts") < hi)))
    return number_versions(inside, max_versions)


def history_key_range(
    cells: DataFrame, start_row: str, stop_row: str, max_versions: int = DEFAULT_MAX_VERSIONS
) -> DataFrame:
    """Row keys with ``start_row <= row_key < stop_row`` (bytes), newest versions, in scan order."""
    inside = cells.where((F.col("row_key") >= start_row) & (F.col("row_key") < stop_row))
    return order_history(latest_versions(inside, max_versions))


def compact_cells(cells: DataFrame) -> DataFrame:
    """Every resolved cell once, without a version limit (the content of a compaction)."""
    return resolve_cells(cells).select(*CELL_COLUMNS)


def trim_versions(cells: DataFrame, max_versions: int = DEFAULT_MAX_VERSIONS) -> DataFrame:
    """Resolved cells within the newest ``max_versions`` of their key (a retention rewrite)."""
    return latest_versions(cells, max_versions).select(*CELL_COLUMNS)


def load_changes(cells: DataFrame) -> DataFrame:
    """Per stored load: how many of its cells were new, plain reloads or corrections.

    Each load's cell (resolved inside the load) is compared with the same
    identity in the highest lower load, found with ``lag`` over the identity's
    loads in order; the window is partitioned by the identity, which holds one
    row per load, so no group grows with the data.
    """
    per_load = cells.groupBy(*IDENTITY, "load_id").agg(
        F.max("value").alias("value"), F.count(F.lit(1)).alias("n_rows")
    )
    by_load = Window.partitionBy(*IDENTITY).orderBy("load_id")
    previous = F.lag("value").over(by_load)
    judged = per_load.withColumn(
        "change",
        F.when(previous.isNull(), F.lit("new"))
        .when(previous == F.col("value"), F.lit("reloaded"))
        .otherwise(F.lit("corrected")),
    )

    def rows_of(kind: str) -> Column:
        return F.sum(F.when(F.col("change") == kind, F.col("n_rows")).otherwise(0))

    return judged.groupBy("load_id").agg(
        F.sum("n_rows").alias("n_cells"),
        rows_of("new").alias("n_new"),
        rows_of("reloaded").alias("n_reloaded"),
        rows_of("corrected").alias("n_corrected"),
    )


def keys_over_version_limit(cells: DataFrame, max_versions: int = DEFAULT_MAX_VERSIONS) -> DataFrame:
    """Keys holding more than ``max_versions`` resolved cells, so a default read hides some.

    Version counts come from an aggregate; the oldest shown time comes from a
    limited window (``version == max_versions``), which Spark pre-limits per
    partition before the shuffle.
    """
    identities = cells.select(*IDENTITY).distinct()
    counts = identities.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("ts").alias("oldest_ts")
    ).where(F.col("n_versions") > max_versions)
    shown = number_versions(identities, max_versions).where(F.col("version") == max_versions)
    return counts.join(shown.select(*KEY, F.col("ts").alias("oldest_shown_ts")), KEY).select(
        *KEY,
        "n_versions",
        (F.col("n_versions") - max_versions).alias("n_hidden"),
        "oldest_shown_ts",
        "oldest_ts",
    )


def activity_span(cells: DataFrame) -> DataFrame:
    """Per row key: first and last version time, version count and active days."""
    identities = cells.select(*IDENTITY).distinct()
    return identities.groupBy("row_key").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct(F.to_date("ts")).alias("n_days"),
    )


def with_zone_millis(cells: DataFrame, zone: str) -> DataFrame:
    """Recompute ``ts_millis`` of cells from their wall-clock ``ts`` in ``zone``."""
    return cells.withColumn("ts_millis", epoch_millis(F.col("ts"), zone))


def version_gaps(cells: DataFrame) -> DataFrame:
    """Per row key: versions, and the largest gap between consecutive versions.

    Consecutive versions are found without a window per key, which would put
    a hot key's whole history in one task: resolved cells are numbered in
    (key, time) order by a range sort, which spreads a hot key over several
    partitions, and each cell is joined to the next position, an equality
    join on a uniformly spread number. ``max_gap_seconds`` is null for a key
    with one version; among equal gaps the earliest wins.
    """
    identities = cells.select(*IDENTITY).distinct()
    numbered = with_position(identities, [*map(F.col, IDENTITY)])
    following = numbered.select(
        (F.col("position") - 1).alias("position"),
        *[F.col(c).alias(f"next_{c}") for c in KEY],
        F.col("ts").alias("next_ts"),
    )
    same_key = [F.col(c) == F.col(f"next_{c}") for c in KEY]
    pairs = numbered.join(following, "position", "left")
    gap = F.when(
        same_key[0] & same_key[1] & same_key[2],
        F.timestamp_diff("SECOND", F.col("ts"), F.col("next_ts")),
    )
    with_gaps = pairs.select("row_key", "ts", gap.alias("gap"), "next_ts")
    # Smallest (-gap, start): the widest gap, the earliest among equal ones;
    # keys without a following version rank last.
    widest = F.min_by(
        F.struct(F.col("gap"), F.col("ts").alias("gap_start"), F.col("next_ts").alias("gap_end")),
        F.struct(F.coalesce(-F.col("gap"), F.lit(2**62)).alias("neg_gap"), F.col("ts")),
    )
    return with_gaps.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_versions"), widest.alias("__w")
    ).select(
        "row_key",
        "n_versions",
        F.col("__w.gap").alias("max_gap_seconds"),
        F.when(F.col("__w.gap").isNotNull(), F.col("__w.gap_start")).alias("gap_start"),
        F.when(F.col("__w.gap").isNotNull(), F.col("__w.gap_end")).alias("gap_end"),
    )


def select_versions(
    cells: DataFrame,
    load_id: int | None = None,
    rows: tuple[str | None, str | None] = (None, None),
    times: tuple[str | None, str | None] = (None, None),
    max_versions: int = DEFAULT_MAX_VERSIONS,
) -> DataFrame:
    """The newest versions of every key inside a key range and a time range, as of a load.

    Later loads than ``load_id`` are ignored. Both ranges include their start
    and exclude their end; None leaves a side open. Cells outside the ranges
    do not use up versions.
    """
    if load_id is not None:
        cells = cells.where(F.col("load_id") <= load_id)
    for name, (start, stop) in {"row_key": rows, "ts": times}.items():
        kind = "timestamp_ntz" if name == "ts" else "string"
        if start is not None:
            cells = cells.where(F.col(name) >= F.lit(start).cast(kind))
        if stop is not None:
            cells = cells.where(F.col(name) < F.lit(stop).cast(kind))
    return latest_versions(cells, max_versions)


def changes_since(cells: DataFrame, load_id: int) -> DataFrame:
    """Cells that were added or got another value after ``load_id``, with both values.

    The older and the newer state come from one aggregate per identity.
    """
    order = F.struct("load_id", "value")
    states = cells.groupBy(*IDENTITY).agg(
        F.max_by("value", F.when(F.col("load_id") <= load_id, order)).alias("old_value"),
        F.max_by(F.struct("ts_millis", "value"), order).alias("__new"),
    )
    change = F.when(F.col("old_value").isNull(), "added").otherwise("corrected")
    return states.where(~F.col("old_value").eqNullSafe(F.col("__new.value"))).select(
        *IDENTITY, "__new.ts_millis", change.alias("change"), "old_value", "__new.value"
    )


def with_last_version(accepted: DataFrame, cells: DataFrame) -> DataFrame:
    """Accepted records with ``prev_ts, prev_value``: their key's newest cell from before their time.

    Records and cells of one key and hour are sorted together, so a busy key
    is spread over many groups. A record without an earlier cell in its hour
    takes the last one of the hours before, found among one row per key and
    hour.
    """
    cell = F.struct("ts", "value")
    stored = resolve_cells(cells.where((F.col("family") == FAMILY) & (F.col("qualifier") == QUALIFIER)))
    records = accepted.select("tel", "ts", "src_file", "line")
    both = records.unionByName(
        stored.select(F.col("row_key").alias("tel"), "ts", cell.alias("cell")), allowMissingColumns=True
    ).withColumns({"day": F.to_date("ts"), "hour": F.hour("ts")})
    hour = ["tel", "day", "hour"]
    last = both.groupBy(*hour).agg(F.max_by("cell", F.col("cell.ts")).alias("last"))
    before = Window.partitionBy("tel").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*hour, F.last("last", ignorenulls=True).over(before).alias("carried"))
    # At equal times records come first, so they only see older cells.
    so_far = Window.partitionBy(*hour).orderBy("ts", F.col("cell").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("seen", F.last("cell", ignorenulls=True).over(so_far)).where(F.col("cell").isNull())
    found = seen.join(carried, hour).withColumn("found", F.coalesce("seen", "carried"))
    return found.select(
        "src_file", "line", "tel", "ts", F.col("found.ts").alias("prev_ts"), F.col("found.value").alias("prev_value")
    )


def weekly_retention(cells: DataFrame) -> DataFrame:
    """Keys grouped by the week of their first cell, and how many of them are active in each later week.

    ``cohort_week, weeks_later, n_tels, n_active``; weeks start on Monday and
    go on to the last one of the table, weeks without activity included.
    """
    active = cells.select("row_key", F.trunc(F.to_date("ts"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("row_key"))
    counts = active.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_active"))
    last = counts.agg(F.max("week")).scalar()
    cohorts = counts.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("n_active").alias("n_tels"))
    grid = cohorts.withColumn("week", F.explode(F.sequence("cohort_week", last, F.expr("interval 7 days"))))
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "n_tels",
        F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
    )


def changes_without(cells: DataFrame, load_id: int) -> DataFrame:
    """Cells that read differently once a load is taken out: ``removed``, or ``reverted`` to an earlier load's value.

    ``old_value`` is the load's own value and ``value`` what shows afterwards.
    """
    own = F.col("load_id") == load_id
    both = cells.groupBy(*IDENTITY).agg(
        F.max(F.when(own, F.col("value"))).alias("old_value"),
        F.max(F.when(~own, F.struct("load_id", "value"))).alias("other"),
    )
    shown = both.where(F.col("old_value").isNotNull() & (F.coalesce("other.load_id", F.lit(0)) < load_id))
    changed = shown.where(~F.col("other.value").eqNullSafe(F.col("old_value")))
    change = F.when(F.col("other").isNull(), "removed").otherwise("reverted")
    return changed.select(*IDENTITY, change.alias("change"), "old_value", F.col("other.value").alias("value"))


def weekly_features(cells: DataFrame) -> DataFrame:
    """Recent activity per key as it was known on each Monday (``as_of``), up to the first one after the newest cell.

    A row looks back from 00:00 of its Monday: times in the last 7 and 28
    days, dates with a time in the last 28, and number, first and last of all
    earlier times. Keys without a time in the 28 days have no row. All these
    spans are whole weeks, so times are first added up by day and week, and a
    key with very many cells has one row per week from there on.
    """
    times = cells.select("row_key", "ts").distinct()
    span = (F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    days = times.groupBy("row_key", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    monday = F.date_sub("day", F.weekday("day")).alias("week")
    weeks = days.groupBy("row_key", monday).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_days"), *span)
    so_far = Window.partitionBy("row_key").orderBy("week")
    known = F.struct("week", F.sum("n").over(so_far).alias("n"), F.min("first_ts").over(so_far).alias("first_ts"), "last_ts")
    seen = weeks.select("row_key", "week", "n", "n_days", known.alias("known"))
    ahead = seen.withColumn("weeks_ago", F.explode(F.array(*map(F.lit, range(1, 5)))))
    ahead = ahead.withColumn("as_of", F.date_add("week", F.col("weeks_ago") * 7))
    newest = cells.agg(F.max("ts").alias("newest"))
    features = ahead.groupBy("row_key", "as_of").agg(
        F.sum(F.when(F.col("weeks_ago") == 1, F.col("n")).otherwise(0)).alias("n_7d"),
        F.sum("n").alias("n_28d"),
        F.sum("n_days").alias("n_days_28d"),
        F.max("known").alias("known"),
    )
    # One row on the right side.
    features = features.crossJoin(F.broadcast(newest)).where(F.date_sub("as_of", 7) <= F.to_date("newest"))
    return features.select(
        "row_key", "as_of", "n_7d", "n_28d", "n_days_28d", F.col("known.n").alias("n_before"), "known.first_ts", "known.last_ts"
    )
