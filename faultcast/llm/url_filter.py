"""Point-in-time filtering of captured URLs against blocklists and allowlists.

Each list is a change log with the columns ``list_name``, ``pattern``, ``action`` (``block``,
``allow`` or ``remove``), ``effective_at`` and, optionally, ``expires_at``. A pattern is a host,
which also matches its subdomains, and an optional path, which also matches its subpaths. Scheme,
user, port, query and fragment are ignored, and hosts are case-insensitive. All logic is implemented
with DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.llm.columns import alias_columns, nest_row, unnest_row
from faultcast.operators.joins import Lookup, null_safe_join
from faultcast.operators.ordered import SortedGroups
from faultcast.runtime import materialize

_HOST_AND_PATH_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::\d*+)?([^?#\s]*+)"
)
_ENTRY_KEY = ["pattern", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log to ``[valid_from, valid_to)`` intervals, with null for an open end.

    An entry is valid until it expires or is superseded by a later entry for the same list and
    pattern. Ties on the timestamp are broken by the strictest action, then the latest expiry.
    Entries without a host, a timestamp or a known action are ignored; ``list_name`` may be null.
    Returns the normalised ``pattern``, ``list_name``, ``version`` (1-based), ``action``,
    ``valid_from`` and ``valid_to``.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    action = F.lower(F.trim("action"))
    labels, segments = _parts(F.col("pattern"))
    precedence = F.struct(
        F.array_position(F.lit(["remove", "allow", "block"]), action).alias(
            "strictness"
        ),
        expiry.isNull().alias("is_lasting"),
        expiry.cast("timestamp").alias("expires_at"),
        action.alias("action"),
    )
    normalised_df = entries.where(F.size(labels) > 0).select(
        _url_pattern(labels, segments).alias("pattern"),
        "list_name",
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        precedence.alias("claim"),
    )
    valid_df = normalised_df.where("valid_from is not null and claim.strictness > 0")
    events_df = materialize(
        valid_df.groupBy(*_ENTRY_KEY, "valid_from").agg(F.max("claim").alias("claim"))
    )
    history = SortedGroups.of(events_df, _ENTRY_KEY, "valid_from")
    return (
        history.numbered("version")
        .with_next("replaced_at", F.col("valid_from"))
        .rows.select(
            *_ENTRY_KEY,
            "version",
            "claim.action",
            "valid_from",
            F.least("replaced_at", "claim.expires_at").alias("valid_to"),
        )
    )


def with_url_decisions(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the entries that were valid at its ``fetched_at``.

    The longest host takes precedence, then the longest path; across lists, ``block`` overrides
    ``allow``. Adds ``blocked`` and the matched entry's ``matched_list``, ``matched_pattern`` and
    ``listed_since``, which are null if nothing matches. A capture without a host or a timestamp
    matches nothing and is not blocked. Duplicate captures get the same decision.
    """
    labels, segments = _parts(F.col("pattern"))
    intervals = Lookup(
        build_validity_intervals(entries),
        [*_ENTRY_KEY, "version"],
        max_labels=F.max(F.size(labels)),
        max_segments=F.max(F.size(segments)),
    )
    join_keys = {"url": F.col("url"), "moment": F.col("fetched_at").cast("timestamp")}
    nested_df = nest_row(captures, **join_keys)
    probes = _build_probes(
        captures.select(*alias_columns(join_keys)).dropna().distinct(), intervals
    )
    active_df = _as_of_join(probes, intervals).where(
        "action != 'remove' and (valid_to is null or moment < valid_to)"
    )
    precedence = F.struct(
        F.size(labels),
        F.size(segments),
        (F.col("action") == "block").alias("blocks"),
        "list_name",
        "pattern",
        "valid_from",
    )
    decisions_df = active_df.groupBy(*join_keys).agg(F.max(precedence).alias("entry"))
    return unnest_row(
        null_safe_join(
            nested_df, materialize(decisions_df).hint("merge"), list(join_keys), "left"
        ),
        blocked=F.coalesce("entry.blocks", F.lit(False)),
        matched_list=F.col("entry.list_name"),
        matched_pattern=F.col("entry.pattern"),
        listed_since=F.col("entry.valid_from"),
    )


def _build_probes(captures: DataFrame, intervals: Lookup) -> DataFrame:
    """Return one row per capture and matching pattern, for each list that ever held the pattern.

    Host suffixes and path prefixes are only generated up to the maximum depth of any entry.
    """
    labels = F.col("labels")
    segments = F.col("segments")
    n_labels = F.least(F.size(labels), F.lit(intervals.facts["max_labels"] or 1))
    n_segments = F.least(F.size(segments), F.lit(intervals.facts["max_segments"] or 0))

    def build_host_patterns(depth: Column) -> Column:
        host = F.slice(labels, -depth, depth)
        path_depths = F.sequence(F.lit(0), n_segments)
        return F.transform(
            path_depths, lambda n: _url_pattern(host, F.slice(segments, 1, n))
        )

    patterns = F.flatten(
        F.transform(F.sequence(F.lit(1), n_labels), build_host_patterns)
    )
    parsed_df = captures.withColumns(
        dict(zip(("labels", "segments"), _parts(F.col("url"))))
    )
    candidates_df = parsed_df.where(F.size(labels) > 0).select(
        *captures.columns, F.explode(patterns).alias("pattern")
    )
    entry_keys_df = intervals.table.where("version = 1").select(*_ENTRY_KEY)
    return materialize(Lookup(entry_keys_df, ["pattern"]).join(candidates_df))


def _as_of_join(probes: DataFrame, intervals: Lookup) -> DataFrame:
    """Join each probe to its entry's latest interval starting at or before the probe's ``moment``.

    Probes and interval starts are unioned and sorted by time, and a running count of the starts
    gives the version. The cost for a hot host with a long history is therefore the sum of its
    captures and versions rather than their product.
    """
    starts_df = intervals.table.select(*_ENTRY_KEY, F.col("valid_from").alias("moment"))
    timeline_df = probes.unionByName(starts_df, allowMissingColumns=True)
    sorted_groups = SortedGroups.of(
        timeline_df, _ENTRY_KEY, "moment", F.asc_nulls_first("url")
    )
    versioned_df = sorted_groups.with_running_sums(
        version=F.isnull("url").cast("long")
    ).rows
    return intervals.join(
        versioned_df.where("url is not null").select(*probes.columns, "version")
    )


def _parts(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
