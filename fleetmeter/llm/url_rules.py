"""Apply host and path allow/block rules to pages using a sort-merge range join.

Host labels are reversed so that subdomains share their parent's prefix, and all keys with a given prefix form an
interval. These intervals are either disjoint or nested, so a sweep line over the sorted endpoints and keys only
needs a stack of open intervals. The first sweep finds the rule hosts that match a URL, and the second finds the
longest matching path prefix under each host. Rules are never broadcast, so the rule set can be arbitrarily large.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.llm.expressions import text_or_empty, unpack_row, pack_row
from fleetmeter.llm.ranges import find_range_index, sample_range_boundaries
from fleetmeter.llm.staging import materialize
from fleetmeter.runtime import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host(host: Column) -> Column:
    """Convert ``www.example.com`` to ``com/example/www/``. An empty host stays empty, so it prefixes every host."""
    labels = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))
    return F.when(host != "", labels).otherwise("")


def _url_sort_key(reversed_host: Column, *suffixes: Column | str) -> Column:
    """Build a binary sort key. Separators are safe: hosts have no ``/``, and hosts and paths have no ``?`` or ``#``."""
    return F.concat(reversed_host, F.lit("?"), *suffixes).cast("binary")


def _match_prefixes(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add a ``stack`` column of the entries whose ``prefix`` matches the probe's ``key``, shortest prefix first.

    Keys and prefixes must be distinct. Each key range is swept independently, with the intervals that overlap it.
    """
    all_keys = probes.select("key").union(intervals.select("prefix"))
    boundaries = sample_range_boundaries(
        all_keys, "key", 4 * get_shuffle_partitions(probes.sparkSession)
    )
    bounded = intervals.withColumn("end", F.concat("prefix", F.lit(_MAX_KEY_SENTINEL)))
    range_ids = F.sequence(
        find_range_index(F.col("prefix"), boundaries),
        find_range_index(F.col("end"), boundaries),
    )
    push = F.struct(F.col("prefix").alias("key"), F.lit(1).alias("step"))
    pop = F.struct(F.col("end").alias("key"), F.lit(-1).alias("step"))
    events = bounded.withColumn("range", F.explode(range_ids)).select(
        "range", "entry", F.inline(F.array(push, pop))
    )
    probe_events = probes.withColumns(
        {"range": find_range_index(F.col("key"), boundaries), "step": F.lit(0)}
    )

    window = (
        Window.partitionBy("range")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window)
    max_depth = events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    # Each stack level holds the entry most recently pushed at that depth.
    push_depth = F.when(F.col("step") == 1, F.col("depth"))
    levels = [
        F.last(F.when(push_depth == n + 1, F.col("entry")), True).over(window)
        for n in range(max_depth)
    ]
    with_depth = events.unionByName(probe_events, allowMissingColumns=True).withColumn(
        "depth", depth
    )
    with_stack = with_depth.withColumn(
        "stack", F.slice(F.array(*levels), 1, F.col("depth").cast("int"))
    )
    return with_stack.where(F.col("step") == 0).select(*probes.columns, "stack")


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalize rules, drop those that cannot match any URL, and deduplicate by host and path."""
    normalized = rules.select(
        _lower_ascii(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        F.col("verdict").eqNullSafe(ALLOW).alias("allows"),
    )
    valid_rules = normalized.where(
        ~F.col("host").rlike("[/?#]") & ~F.col("path").rlike("[?#]")
    )
    return valid_rules.groupBy("host", "path").agg(F.bool_and("allows").alias("allows"))


def _find_longest_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule for each distinct ``host`` and ``path``, omitting unmatched URLs."""
    host = _reversed_host(F.col("host"))
    host_prefixes = rules.select(
        host.cast("binary").alias("prefix"), host.alias("entry")
    ).distinct()
    host_probes = materialize(
        urls.withColumn("key", _url_sort_key(host, "path")), "addresses"
    )
    host_matches = _match_prefixes(host_probes, host_prefixes).select(
        "host", "path", F.explode("stack").alias("listed")
    )

    name = F.concat("host", "path")
    rule = F.struct(
        F.length(name).alias("length"),
        F.length("host").alias("host_length"),
        name.alias("name"),
        "allows",
    )
    path_prefixes = rules.select(
        _url_sort_key(host, "path").alias("prefix"), rule.alias("entry")
    )
    path_key = _url_sort_key(F.col("listed"), "path", F.lit("#"), "host")
    path_probes = materialize(
        host_matches.select("host", "path", path_key.alias("key")), "covered-addresses"
    )
    path_matches = _match_prefixes(path_probes, path_prefixes).where(
        F.size("stack") > 0
    )
    return path_matches.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("winner")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each page's ``host``, ``path``, matched ``rule`` (host and path concatenated) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the page's path. The longest rule takes precedence, with ties broken by the longer host.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before any ``?`` or ``#``. Both are
    empty for a null URL or one without ``://``. In a rule, a null or empty host matches every host, and a null path
    is treated as empty. A rule blocks unless all its rows are ``allow``. Duplicate pages are preserved, and empty
    inputs are supported. URLs are deduplicated before matching, and a large host is spread over many key ranges.
    """
    url = text_or_empty(url_col)
    parsed = pages.select(
        pack_row(),
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    matches = _find_longest_matching_rules(
        parsed.select("host", "path").distinct(),
        materialize(_prepare_rules(rules), "url-rules"),
    )
    # Materialize the matches so AQE can split join partitions skewed by a very frequent URL.
    joined = parsed.join(materialize(matches, "url-verdicts"), ["host", "path"], "left")
    verdict = (
        F.when(F.col("winner.allows"), ALLOW)
        .when(~F.col("winner.allows"), BLOCK)
        .otherwise(default)
    )
    return unpack_row(
        joined,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.name"),
        verdict=verdict,
    )
