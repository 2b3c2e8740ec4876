"""Apply allow and block rules to URLs with a sort-merge range join, using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and strings that share a prefix
are contiguous in sort order. These intervals nest but never partially overlap, so a sorted sweep
over rules and URLs only needs a stack of open rules. The first sweep finds the rule hosts that match
each URL, and the second finds the longest matching rule path for each of those hosts. Rules are
sorted together with the URLs rather than broadcast, so the rule list can be arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.expressions import ascii_lower, null_to_empty
from basketlens.operators.joins import join_dimension
from basketlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USER_OR_PORT_PATTERN = r"(?s)\A.*@|\.?(:\d*)?\z"
# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_NUMBER_BITS = 33


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Return page_id, host, path, the matched ``rule`` and the ``verdict`` for each row of ``pages`` (page_id, url).

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    ``bare_hosts`` also strips user info, the port and a trailing dot, which would otherwise bypass the rules.

    A row of ``rules`` (host, path, verdict) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule wins, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A rule listed with both verdicts blocks, a rule with
    a null host or verdict is ignored, and a null path matches every path. Duplicate pages and pages
    with a null id are processed normally, and extra columns are ignored.
    """
    host = ascii_lower(
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    )
    urls = pages.select(
        "page_id",
        (
            F.regexp_replace(host, _USER_OR_PORT_PATTERN, "") if bare_hosts else host
        ).alias("host"),
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = materialize(
        rules.dropna(subset=["host", "verdict"])
        .groupBy(
            ascii_lower(F.col("host")).alias("host"),
            null_to_empty("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    rule_hosts = rules.select(
        reversed_host_key("host").alias("key"), F.col("host").alias("value")
    ).distinct()
    host_matches = match_prefixes(
        urls.withColumn("key", reversed_host_key("host")), rule_hosts
    ).select(
        *urls.columns,
        F.col("point").alias("url_row"),
        F.explode_outer("stack").alias("rule_host"),
    )

    rule_name = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule_name), F.length("host"), rule_name.alias("rule"), "verdict"
    )
    rule_paths = rules.select(
        _path_key("host").alias("key"), ranked_rule.alias("value")
    )
    path_matches = match_prefixes(
        host_matches.withColumn("key", _path_key("rule_host")), rule_paths
    )
    longest_match = F.try_element_at("stack", F.lit(-1))
    return (
        path_matches.groupBy("url_row", *urls.columns)
        .agg(F.max(longest_match).alias("best"))
        .select(
            *urls.columns,
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def reversed_host_key(host: str) -> Column:
    """Reverse a host's labels, turning ``www.example.org`` into ``org.example.www.``.

    The trailing dot restricts prefix matches to whole labels, so ``example.org`` doesn't match ``examples.org``.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host: str) -> Column:
    """Concatenate host and path with a delimiter that cannot occur in either."""
    return F.concat(host, F.lit("?"), "path")


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a unique row id, ``point``, and the ``stack`` of prefixes that match each row's ``key``.

    ``prefixes`` must have distinct keys, each with a ``value``. A stack lists those values, shortest prefix first.
    Rows are range-partitioned evenly, splitting hot keys where necessary, and each partition starts
    with the stack carried over from the preceding partitions.
    """
    events = (
        points.withColumn("spread", F.xxhash64(F.spark_partition_id(), *points.columns))
        .unionByName(_build_prefix_stacks(prefixes), allowMissingColumns=True)
        .repartitionByRange("key", "spread")
        .withColumn("point", F.monotonically_increasing_id())
    )
    # Range bounds are sampled, so materialize to give both downstream reads the same partitioning.
    events = materialize(events).withColumn(
        "range", F.shiftright("point", _ROW_NUMBER_BITS).cast("int")
    )

    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_stacks = (
        events.groupBy("range")
        .agg(
            F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias(
                "stack"
            )
        )
        .select(
            "range",
            F.last("stack", ignorenulls=True).over(preceding_ranges).alias("stack"),
        )
    )

    # Relies on nulls sorting first: initial stacks have a null key, and prefixes have a null spread.
    sweep_window = (
        Window.partitionBy("range")
        .orderBy("key", "spread")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matching_prefixes = F.filter(
        "stack", lambda prefix: F.startswith("key", prefix["key"])
    )
    n_ranges = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        events.unionByName(initial_stacks, allowMissingColumns=True)
        .repartitionById(n_ranges, "range")
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep_window))
        .filter(F.col("spread").isNotNull())
        .select(*points.columns, "point", matching_prefixes["value"].alias("stack"))
    )


def _build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Return the stack just after each prefix is pushed: its enclosing prefixes, with the prefix itself on top."""
    lengths = prefixes.select(
        F.col("key").alias("opened"),
        F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"),
    )
    enclosing = join_dimension(
        lengths.select("opened", F.left("opened", "n").alias("key")),
        prefixes,
        ["key"],
        "inner",
    )
    stack = F.sort_array(F.collect_list(F.struct("key", "value")))
    return (
        enclosing.groupBy("opened")
        .agg(stack.alias("stack"))
        .withColumnRenamed("opened", "key")
    )
