"""Point-in-time matching of web captures against URL blocklists and allowlists."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
)

from epitide import files
from epitide.llm.frames import staged_job
from epitide.operators.joins import lookup_join

_ENTRY_KEY = ["list_name", "domain", "path"]

_URL_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"  # scheme and user, both optional
    r"(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+"  # host and port
    r"([^?#\s]*+)"  # path
)


def _host_labels(url: Column) -> Column:
    return array_remove(split(regexp_extract(lower(url), _URL_PATTERN, 1), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(lower(url), _URL_PATTERN, 2), "/"), "")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into ``[valid_from, valid_to)`` validity intervals.

    An entry has a ``list_name``, a ``pattern`` (a domain with an optional path), an ``action`` and
    an ``effective_at`` timestamp. 'block' and 'allow' apply until the same list assigns the pattern
    another action, such as 'remove'; open intervals have a null ``valid_to``. Repeating an action
    has no effect, so daily snapshots of a list collapse into a few intervals.

    Timestamp ties are resolved in the order 'block', 'allow', 'remove'. Entries without a domain, a
    timestamp or one of these actions are ignored. A null ``list_name`` is treated as its own list.
    """
    pattern = col("pattern")
    priority = array_position(lit(["remove", "allow", "block"]), col("action"))
    valid_entries = entries.select(
        "list_name",
        array_join(_host_labels(pattern), ".").alias("domain"),
        array_join(_path_segments(pattern), "/").alias("path"),
        col("effective_at").alias("valid_from"),
        "action",
    ).filter((col("domain") != "") & col("valid_from").isNotNull() & (priority > 0))

    strictest_action = max_by("action", priority).alias("action")
    deduplicated = valid_entries.groupBy(*_ENTRY_KEY, "valid_from").agg(
        strictest_action
    )
    # Drop unchanged entries per day first, so no single task receives every row of a hot key.
    daily_window = Window.partitionBy(*_ENTRY_KEY, to_date("valid_from")).orderBy(
        "valid_from"
    )
    history_window = Window.partitionBy(*_ENTRY_KEY).orderBy("valid_from")
    changes = _drop_unchanged_entries(
        _drop_unchanged_entries(deduplicated, daily_window), history_window
    )
    intervals = changes.withColumn("valid_to", lead("valid_from").over(history_window))
    return intervals.filter(col("action") != "remove")


def _drop_unchanged_entries(entries: DataFrame, window_spec: WindowSpec) -> DataFrame:
    with_previous = entries.withColumn("previous", lag("action").over(window_spec))
    changed = with_previous.filter(~col("action").eqNullSafe(col("previous")))
    return changed.select(*_ENTRY_KEY, "action", "valid_from")


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    passthrough_cols: tuple[str, ...] = ("page_id",),
) -> DataFrame:
    """Return a ``blocked`` flag and the matching entry for each capture (``url``, ``fetched_at``).

    An entry matches its domain and subdomains, and its path and subpaths, case-insensitively.
    Among entries valid at fetch time, precedence goes to the longest domain, then the longest path,
    then 'block' over 'allow', then the first list by name.

    Captures are equi-joined on their candidate domains and paths, up to the maximum depth in the
    lists. Each capture therefore joins only the intervals of matching entries, and adaptive query
    execution can split the partition of a skewed host.

    Captures without a host or timestamp match nothing and are not blocked. Every row is returned,
    including duplicates, and empty input produces empty output. Other columns are dropped unless
    listed in ``passthrough_cols``.
    """
    with staged_job(captures.sparkSession) as job:
        intervals = files.materialize(build_validity_intervals(entries), "intervals")
        max_labels, max_segments = intervals.agg(
            F.max(size(split("domain", r"\."))), F.max(size(split("path", "/")))
        ).first()

        fetch_key = struct("url", "fetched_at").alias("fetch")
        fetched_at = col("fetch.fetched_at")
        is_active = (col("valid_from") <= fetched_at) & coalesce(
            fetched_at < col("valid_to"), lit(True)
        )
        precedence = struct(
            -length("domain"), -length("path"), col("action") != "block", "list_name"
        )
        best_matches = (
            _explode_lookup_keys(
                captures.select(fetch_key).distinct(),
                max_labels or 1,
                max_segments or 0,
            )
            .join(intervals, ["domain", "path"])
            .filter(is_active)
            .groupBy("fetch")
            .agg(min_by(struct(*intervals.columns), precedence).alias("entry"))
        )
        joined = lookup_join(
            captures.select(*passthrough_cols, fetch_key), best_matches, "fetch", "left"
        )
        is_blocked = col("entry.action").eqNullSafe("block").alias("blocked")
        return job.keep(
            joined.select(*passthrough_cols, "fetch.*", is_blocked, "entry.*"),
            "judged-captures",
        )


def _explode_lookup_keys(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each fetch into one row per combination of host suffix and path prefix."""
    url = col("fetch.url")
    labels = col("labels")
    segments = col("segments")
    parsed = fetches.withColumns(
        {"labels": _host_labels(url), "segments": _path_segments(url)}
    )
    host_suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels))),
        lambda depth: array_join(F.slice(labels, -depth, depth), "."),
    )
    path_prefixes = transform(
        sequence(lit(0), least(size(segments), lit(max_segments))),
        lambda depth: array_join(F.slice(segments, 1, depth), "/"),
    )
    by_domain = parsed.filter(size(labels) > 0).withColumn(
        "domain", explode(host_suffixes)
    )
    return by_domain.select("fetch", "domain", explode(path_prefixes).alias("path"))
