"""URL filters: allow and block rules for hosts, their subdomains and path beginnings.

A URL's key is its host with the labels reversed, then its path; a rule's key is
made the same way, so the URLs under a rule form one interval of the sorted
keys, and rule intervals nest.  Rules and URLs are sorted together and swept
once: each rule brings the stack of rules open at its start, and a URL takes
the stack of the last rule before it and passes over those that have ended.
The longest rule that fits wins.

A subdomain's URL is looked up under its own host and under its parent hosts,
as deep as any rule's host goes.  A null URL, or one without ``://``, has an
empty host and path.  Of equal rules with different verdicts, ``block`` holds.
Repeated rows are judged one by one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.columns import free_name
from plover.llm.ordered import in_chunks

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL, without its query and fragment."""
    after = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after.substr(F.length(host) + 1, F.length(after)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def _key(host: Column, path: Column, depth: Column | None = None) -> Column:
    labels = F.reverse(F.split(host, r"\.", -1))
    return F.concat(F.array_join(labels if depth is None else F.slice(labels, 1, depth), "."), F.lit("/"), path)


def _stacks(rules: DataFrame) -> DataFrame:
    """``key, stack``: every rule's key with the rules it lies in and itself, longest first."""
    named = (rules.withColumn("key", _key(F.col("host"), F.col("path")))
             .groupBy("key", F.concat("host", "path").alias("rule")).agg(F.max("verdict").alias("verdict")))
    starts = named.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")) \
        .select(F.col("key").alias("inner"), F.col("key").substr(F.lit(1), F.col("n")).alias("key"))
    found = F.struct(F.length("key").alias("length"), "key", "rule", "verdict")
    return (starts.join(named, "key").groupBy("inner").agg(F.sort_array(F.collect_list(found), False).alias("stack"))
            .withColumnRenamed("inner", "key"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` without its URL column, plus ``host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  URLs under no rule get a null ``rule`` and the default verdict.
    Where ``pages`` has a column of such a name, the new one gets an underscore after it.
    """
    depth = rules.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0] or 1
    host, path = host_and_path(F.col(url))
    page = F.struct(*[c for c in pages.columns if c != url])
    rows = pages.select(page.alias("page"), host.alias("host"), path.alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    levels = F.sequence(F.lit(1), F.least(F.lit(depth), F.size(F.split("host", r"\.", -1))))
    keys = rows.select("*", F.explode(levels).alias("level"))
    keys = keys.select(_key(F.col("host"), F.col("path"), F.col("level")).alias("key"), "row", "level",
                       # One of the keys carries the page.
                       *[F.when(F.col("level") == 1, F.col(c)).alias(c) for c in ("page", "host", "path")])
    both = in_chunks(_stacks(rules).withColumn("row", F.lit(-1).cast("long")).unionByName(keys, allowMissingColumns=True),
                     "key", "row", "level")
    # The stack that is open at each chunk's start; one row per chunk.
    ends = both.where("stack is not null").groupBy("chunk").agg(F.max(F.struct("key", "stack"))["stack"].alias("last"))
    ends = both.select("chunk").distinct().join(ends, "chunk", "left")
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("chunk", F.last("last", True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("chunk").orderBy("key", "row", "level")
    swept = both.withColumn("open", F.last("stack", True).over(so_far)).where("row >= 0").join(carried, "chunk")
    fits = F.filter(F.coalesce("open", "carried"), lambda r: F.startswith(F.col("key"), r["key"]))
    best = F.get(fits, F.lit(0))
    judged = swept.select("row", "page", "host", "path",
                          F.struct(best["length"].alias("length"), best["rule"].alias("rule"),
                                   best["verdict"].alias("verdict")).alias("best"))
    # A rule's length counts its host and path, so the longest over all parent hosts wins.
    whole = judged.groupBy("row").agg(F.max("best").alias("best"), *[F.first(c, True).alias(c) for c in ("page", "host", "path")])
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("best.rule"),
           "verdict": F.coalesce("best.verdict", F.lit(default))}
    others = pages.drop(url)
    return whole.select("page.*", *[column.alias(free_name(name, others)) for name, column in new.items()])
