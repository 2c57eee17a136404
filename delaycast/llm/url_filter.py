"""Rule-based URL filtering by host-suffix and path-prefix expressions.

A URL is expanded into every (host suffix, path prefix) pair that a rule could
name. The expressions meet the rules in an equi-join on a short digest prefix;
full digests, the rest of the rule's path and rule precedence decide after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_HEX_DIGITS = 8


def url_parts(url) -> tuple:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://`` or for NULL."""
    url = F.coalesce(url, F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + F.lit(3))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + F.lit(1)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), path


def _expressions(host, path, labels: int, depth: int):
    """Digests' input strings: each of the last ``labels`` host suffixes with each of the first ``depth`` path cuts."""
    names = F.split(host, r"\.")
    n = F.least(F.size(names), F.lit(labels))
    suffixes = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(names, -i, i), "."))
    parts = F.split(path, "/")
    cuts = F.least(F.size(parts) - 1, F.lit(depth))
    # Cut 0 is the empty path, cut k ends with the path's k-th slash.
    prefixes = F.transform(
        F.sequence(F.lit(0), cuts),
        lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                unlisted: str = "allow") -> DataFrame:
    """Verdict of the longest fitting rule for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. The longest rule
    (host and path together) wins; of equally long ones the one with the longer
    host, then ``block`` before ``allow``. Rules with a NULL in any field are ignored.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (NULL when
    none fits) and ``verdict`` (``unlisted`` when none fits). A NULL or empty URL,
    or one without ``://``, has an empty host and path. An empty table gives no
    rows; repeated rows are each judged.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))

    rules = rules.select("host", "path", "action").dropna()
    stem = F.regexp_extract("path", r"^(.*/)?", 0)
    listed = rules.select(
        F.concat("host", "path").alias("rule"), "action",
        F.col("path").alias("rule_path"), F.length("host").alias("host_length"),
        F.sha2(F.concat(F.col("host"), stem), 256).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, PREFIX_HEX_DIGITS))
    # One row: how many labels and slashes the longest rules have bounds the expansion of any URL.
    most = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()

    digests = (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), most[0] or 1, most[1] or 0)).alias("e"))
        .select("host", "path", F.sha2("e", 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, PREFIX_HEX_DIGITS))
    )
    best = (
        digests.join(listed, "short")
        .filter((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "host_length", "action", "rule")).alias("best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(unlisted)).alias("verdict"),
    )
