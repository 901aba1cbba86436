"""Allow and block rules for web addresses.

A rule names a host and the beginning of a path, and fits all subdomains too.
Rather than holding every address against every rule, each address is expanded
into the expressions that a rule fitting it would have to equal: endings of its
host joined with beginnings of its path. Expressions meet rules by the first
bytes of their digests, whole digests confirm, and the longest rule decides.
"""
from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that expressions and rules are joined on.
PREFIX = 8
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first `://` up to a slash, `?` or `#`, with A-Z in lower
    case. Null and addresses without `://` have an empty host."""
    found = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _host_end(name: Column, labels: Column) -> Column:
    return F.call_function("substring_index", name, F.lit("."), -labels)


def _path_start(name: Column, slashes: Column, more: Column) -> Column:
    """A path up to and with so many slashes, and so many characters more."""
    before = F.length(F.call_function("substring_index", name, F.lit("/"), slashes))
    return F.substring(name, F.lit(1), F.when(slashes > 0, before + 1).otherwise(0) + more)


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
          default: str = "allow") -> DataFrame:
    """Finds the rule that decides on each address.

    `rules` has the columns host, path and verdict; a rule fits its host and all
    subdomains where the path begins with the rule's. The longest fitting rule
    wins, of equally long ones that with the longer host, of equal ones with
    different verdicts the one that doesn't say `default`. Rules with a null or
    an empty host fit nothing; a null path is empty.

    Returns for each row of `pages` its id, host and path, the rule (host and
    path as one string, null if none fits) and the verdict, `default` without a
    rule. Ids may be null or repeated; other columns are neither read nor
    returned. An empty table gives an empty result, no rules the default.

    What decides is the end of the host and the start of the path, as far as
    rules look at them. Only distinct ones are expanded, so that an address or
    host with most of the rows counts once.
    """
    known = rules.select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("rule_host"),
                         F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")).filter("rule_host <> ''")
    slashes = F.regexp_count("rule_path", F.lit("/"))
    shape = F.struct(F.regexp_count("rule_host", F.lit(r"\.")) + 1, slashes,
                     F.length(F.substring_index("rule_path", "/", -1)))
    # rules of one shape cut addresses alike; even long lists have few shapes
    shapes = [tuple(r[0]) for r in known.select(shape).distinct().collect()]
    urls = pages.select(F.col(id_column).alias("id"), host(F.col(url_column)).alias("host"), path(F.col(url_column)).alias("path"))
    if not shapes:
        return urls.select(F.col("id").alias(id_column), "host", "path", F.lit(None).cast("string").alias("rule"),
                           F.lit(default).alias("verdict"))
    labels, depth, rest = (F.lit(max(s[i] for s in shapes)) for i in range(3))
    sites = urls.select("*", _host_end(F.col("host"), labels).alias("host_end"),
                        _path_start(F.col("path"), depth, rest).alias("path_start"))
    choices = F.array(*(F.struct(*map(F.lit, s)) for s in sorted(shapes)))
    expressions = F.array_distinct(F.transform(choices, lambda s: F.concat(
        _host_end(F.col("host_end"), s["col1"]), _path_start(F.col("path_start"), s["col2"], s["col3"]))))

    def keyed(df: DataFrame, text: Column, name: str) -> DataFrame:
        digest = F.sha2(text.cast("binary"), 256)
        return df.withColumn(name, digest).withColumn("prefix", F.substring(digest, 1, PREFIX))

    asked = keyed(sites.select("host_end", "path_start").distinct().withColumn("text", F.explode(expressions)), F.col("text"), "digest")
    held = keyed(known, F.concat("rule_host", "rule_path"), "rule_digest")
    order = F.struct(F.length("text"), F.length("rule_host"), F.col("rule_verdict") != default, F.col("text").alias("rule"),
                     F.col("rule_verdict").alias("verdict"))
    decided = (asked.join(held, "prefix").filter("digest = rule_digest")
               .groupBy("host_end", "path_start").agg(F.max(order).alias("best")))
    return sites.join(decided, ["host_end", "path_start"], "left").select(
        F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
