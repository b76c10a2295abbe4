"""Point-in-time classification of captured pages against blocklists and allowlists.

An entry added after a page was fetched, or removed before, does not apply to that page. The lists are joined, never
broadcast, so they can be of any size. All logic uses native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    when,
)

from tillstream.llm.documents import stored, unpack_rows
from tillstream.operators.skew import salted_join
from tillstream.operators.timeline import as_of_join, with_next_row

# List entry actions in ascending priority. The highest priority wins a tie.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)(?::\d*+)?(/[^?#]*+)?"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"

_TARGET_KEY = ["domain", "path"]
_ENTRY_KEY = ["list_name", *_TARGET_KEY]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries into rows of `list_name`, `domain`, `path`, `action`, `valid_from` and `valid_to`.

    `entries` has `list_name`, a `pattern` such as `example.com` or `example.com/forum`, an `action` from `ACTIONS`,
    `effective_at`, and a nullable `expires_at`. An entry is valid from `effective_at` (inclusive) until it expires or
    is superseded by a later entry for the same list and pattern (exclusive). `valid_to` is null if open-ended.

    Entries with the same timestamp are resolved by action priority, then by latest expiry. Entries without a host, a
    known action or a start time are ignored. A null list name is treated as an empty string.
    """
    parsed = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        _extract_host("pattern").alias("domain"),
        array_join(_extract_path_segments("pattern"), "/").alias("path"),
        col("effective_at").try_cast("timestamp").alias("valid_from"),
        col("expires_at").try_cast("timestamp").alias("expires_at"),
        lower("action").alias("action"),
    )
    valid = parsed.filter(
        (col("domain") != "")
        & col("action").isin(*ACTIONS)
        & col("valid_from").isNotNull()
    )
    highest_priority = F.max(
        struct(
            _action_priority("action"),
            col("expires_at").isNull(),
            "expires_at",
            "action",
        )
    )
    deduplicated = valid.groupBy(*_ENTRY_KEY, "valid_from").agg(
        highest_priority.alias("entry")
    )
    valid_to = least("next.valid_from", "entry.expires_at").alias("valid_to")
    intervals = with_next_row(
        deduplicated, _ENTRY_KEY, ["valid_from"], ["valid_from"]
    ).select(*_ENTRY_KEY, "entry.action", "valid_from", valid_to)
    return intervals.filter(
        "action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `verdict` and the entry that determined it to every row of `captures` (`url`, `fetched_at`).

    An entry matches its domain and all subdomains, and its path as a prefix of whole segments. Entries valid at fetch
    time are ranked by longest domain, then longest path, then block over allow, then greatest list name. The verdict
    is `blocked`, `allowed` or `unlisted`, or `unknown` if the host or fetch time is missing.

    The added columns are `verdict`, `list_name`, `pattern` and `listed_since`; they replace any of the same name.
    Every input row, including duplicates, produces one output row.
    """
    intervals = stored(build_validity_intervals(entries))
    fetched_at = col("fetched_at").try_cast("timestamp").alias("fetched_at")
    packed = captures.select(
        struct("url", fetched_at).alias("capture"), struct("*").alias("row")
    )

    matched = salted_join(
        _expand_lookup_keys(packed, intervals),
        intervals.select(_ENTRY_KEY).distinct(),
        _TARGET_KEY,
    )
    versioned = as_of_join(
        stored(matched), intervals, _ENTRY_KEY, "fetched_at", "valid_from"
    )
    active = versioned.filter(
        "version IS NOT NULL AND (version.valid_to IS NULL OR fetched_at < version.valid_to)"
    )
    ranked_entry = struct(
        length("domain"),
        length("path"),
        _action_priority("version.action"),
        "list_name",
        concat_ws("/", "domain", nullif("path", lit(""))).alias("pattern"),
        "version",
    )
    # Materialize the decisions so Spark knows their size and can avoid shuffling the pages when there are few.
    decisions = stored(
        active.groupBy("capture").agg(F.max(ranked_entry).alias("entry"))
    )

    is_classifiable = (_extract_host("capture.url") != "") & col(
        "capture.fetched_at"
    ).isNotNull()
    action = col("entry.version.action")
    verdict = (
        when(action == "block", "blocked")
        .when(action == "allow", "allowed")
        .when(is_classifiable, "unlisted")
    )
    verdict_columns = {
        "verdict": verdict.otherwise("unknown"),
        "list_name": col("entry.list_name"),
        "pattern": col("entry.pattern"),
        "listed_since": col("entry.version.valid_from"),
    }
    return unpack_rows(
        packed.join(decisions, "capture", "left").withColumns(verdict_columns),
        *verdict_columns
    )


def _expand_lookup_keys(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into `domain` suffix and `path` prefix join keys, up to the maximum depth in the lists."""
    depths = size(split("domain", r"\.")), regexp_count("path", lit("[^/]+"))
    max_labels, max_segments = intervals.agg(
        *(coalesce(F.max(depth), lit(1)) for depth in depths)
    ).first()

    host = _extract_host("capture.url")
    parsed = captures.filter(
        (host != "") & col("capture.fetched_at").isNotNull()
    ).select(
        "capture",
        when(host.rlike(_IP_ADDRESS_PATTERN), array(host))
        .otherwise(split(host, r"\."))
        .alias("labels"),
        _extract_path_segments("capture.url").alias("segments"),
    )
    domains = transform(
        sequence(lit(1), least(size("labels"), lit(max_labels))),
        lambda count: array_join(F.slice("labels", -count, count), "."),
    )
    paths = transform(
        sequence(lit(0), least(size("segments"), lit(max_segments))),
        lambda count: array_join(F.slice("segments", 1, count), "/"),
    )
    lookup_keys = parsed.withColumn("domain", explode(domains)).withColumn(
        "path", explode(paths)
    )
    return lookup_keys.select("capture", "capture.fetched_at", *_TARGET_KEY)


def _extract_host(url_col: str) -> Column:
    """Extract the lowercased host without leading or trailing dots, or an empty string if there is none."""
    return btrim(lower(regexp_extract(url_col, _URL_PATTERN, 1)), lit("."))


def _extract_path_segments(url_col: str) -> Column:
    """Split the path into segments, URL-decoding it first if its percent-encoding is valid."""
    path = rtrim(regexp_extract(url_col, _URL_PATTERN, 2))
    return array_remove(split(coalesce(try_url_decode(path), path), "/"), "")


def _action_priority(action_col: str) -> Column:
    return array_position(lit(list(ACTIONS)), col(action_col))
