"""Allow and block rules for URLs, matched by a sorted sweep.

A rule is a host and a path, such as ``example.org/es/``.  It fits its host
and all subdomains where the URL's path starts with the rule's path; of all
fitting rules the longest wins.

With its labels reversed, a host becomes a key under which all its subdomains
form one interval: ``org|example|``.  URLs and interval borders are sorted
together, and each border carries the stack of rules that are active from
there on, so a URL only looks at the last border before it.  The sweep runs
within top-level domains, and busy ones are dealt out over several sweeps, each
with its own copy of their borders.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.llm.tables import corpus_table, row_hash

#: URLs that one sweep takes at least, and how many times as many URLs as borders.
SWEEP_ROWS, ROWS_PER_BORDER = 2_000, 10
#: Ends a label in a key; sorts before every character that hosts have.
END, AFTER_END = "\x00", "\x01"
RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for a null or a text without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each with an end mark."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), END), F.lit(END))


def zone(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def rule_borders(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes, as ``(zone, key, active)``.

    ``rules`` has the columns ``rule`` (host and path) and ``verdict``.  Rules
    without a host or a slash, or with a null, are left out.
    """
    parts = rules.where("instr(rule, '/') > 1 and verdict is not null").select(
        "rule", "verdict", lower_ascii(F.substring_index("rule", "/", 1)).alias("host"),
        F.expr("substring(rule, instr(rule, '/'))").alias("path"),
    ).distinct()
    hosts = parts.groupBy("host").agg(F.collect_set(F.struct("rule", "verdict", "host", "path")).alias("own"))
    labels = F.split("host", r"\.")
    # Each host looks its parent domains up: those whose intervals it lies in.
    above = hosts.select(
        "host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("parent")
    )
    parents = hosts.select(F.col("host").alias("parent"), "own")
    stacks = above.join(parents, "parent").groupBy("host").agg(
        F.flatten(F.collect_list("own")).alias("active"),
        F.flatten(F.collect_list(F.when(F.col("parent") != F.col("host"), F.col("own")))).alias("outer"),
    )
    key = host_key(F.col("host"))
    start = F.struct(key.alias("key"), F.col("active"))
    end = F.struct(F.concat(key.substr(F.lit(1), F.length(key) - 1), F.lit(AFTER_END)).alias("key"), F.col("outer").alias("active"))
    return stacks.select(zone(F.col("host")).alias("zone"), F.inline(F.array(start, end)))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, in place of columns of these names.

    Where no rule fits, ``rule`` is null and the verdict is ``default``.  Of
    two fitting rules of one length the one with the longer host wins, then
    the one that blocks.
    """
    names = ["host", "path", "rule", "verdict"]
    others = [c for c in urls.columns if c not in names]
    host, path = split_url(F.col(url))
    pages = urls.select(F.struct(*others).alias("row"), row_hash(urls, others).alias("hash"), host.alias("host"), path.alias("path"))
    pages = pages.withColumn("zone", zone(F.col("host")))
    borders = rule_borders(rules)
    sizes = borders.groupBy("zone").agg((F.count("*") * ROWS_PER_BORDER).alias("least"))
    copies = pages.groupBy("zone").agg(F.count("*").alias("rows")).join(sizes, "zone", "left").select(
        "zone", F.ceil(F.col("rows") / F.greatest(F.coalesce("least", F.lit(0)), F.lit(SWEEP_ROWS))).cast("int").alias("sweeps")
    )
    dealt = borders.join(copies, "zone").select(
        "zone", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"), "key", "active"
    )
    # Broadcast: a row for SWEEP_ROWS URLs at most, as only zones of several sweeps are listed.
    numbered = pages.join(F.broadcast(copies.where("sweeps > 1")), "zone", "left")
    events = numbered.select(
        "zone", F.pmod("hash", F.coalesce("sweeps", F.lit(1))).cast("int").alias("sweep"),
        host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url"), "row", "host", "path",
    ).unionByName(dealt.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    sweep = Window.partitionBy("zone", "sweep").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.filter(
        F.last("active", ignorenulls=True).over(sweep),
        lambda r: ((F.col("host") == r["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), r["host"])))
        & F.startswith(F.col("path"), r["path"]),
    )
    best = F.array_max(F.transform(fits, lambda r: F.struct(
        F.length(r["rule"]).alias("size"), F.length(r["host"]).alias("host_size"), r["verdict"].alias("verdict"), r["rule"].alias("rule")
    )))
    judged = events.withColumn("best", best).where("is_url = 1")
    return judged.select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(spark: SparkSession, folder: str, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """The verdict on the URL of every page."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    listed = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules))
    judged = judge_urls(pages, spark.range(1).select(F.inline(listed)))
    return judged.select("page_id", "host", "path", "rule", "verdict")
