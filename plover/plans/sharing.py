"""Posts prepared for people outside: no deleted content, pseudonyms, masked handles."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.records import day_of_epoch_ms, epoch_ms, full_text
from plover.operators.dedup import latest_delivery
from plover.operators.graph import follow_links
from plover.operators.state import deleted_ids
from plover.session import cut_lineage, new_folder
from plover.sources import tables


def pseudonym(account: Column, key: bytes) -> Column:
    """The account id encrypted with ``key`` (16, 24 or 32 bytes), as hex text; null stays null.

    Encryption keeps different accounts apart for certain, and an id can't be tried out without the key, as it could
    with a plain hash.  The key stands in the query plan, so guard event logs like the key itself.
    """
    return F.hex(F.aes_encrypt(F.unhex(F.lpad(F.hex(account), 16, "0")), F.lit(key), F.lit("ECB")))


def withdrawn_ids(posts: DataFrame, reposts: DataFrame) -> DataFrame:
    """Ids that deletion notices in ``posts`` name, and all reposts of them, direct or through other reposts.

    ``reposts`` has ``id, parent``.  Deleted posts are left out of the links, so a chain that comes to one ends there.
    """
    deleted = cut_lineage(deleted_ids(posts))
    roots = follow_links(reposts.where("parent is not null").join(deleted, "id", "left_anti"))
    return deleted.unionByName(roots.join(deleted.withColumnRenamed("id", "root_id"), "root_id", "left_semi").select("id"))


def shareable_posts(posts: DataFrame, path: str, key: bytes) -> DataFrame:
    """Write the distinct posts that nobody withdrew as the table ``path`` and return it.

    ``author`` is a pseudonym, ``day`` the UTC date of posting, and every ``@handle`` in the full text reads ``@user``.
    """
    latest = cut_lineage(latest_delivery(posts, {
        "author": pseudonym(F.col("user.id"), key), "day": day_of_epoch_ms(epoch_ms()), "lang": "lang",
        "text": F.regexp_replace(full_text(), "@[A-Za-z0-9_]+", "@user"), "parent": "retweeted_status.id"}))
    kept = latest.join(withdrawn_ids(posts, latest.select("id", "parent")), "id", "left_anti")
    # Ids tell the time of posting and could be looked up, so they stay behind, and so does their order.
    kept.select("author", "day", "lang", "text").repartition("text").write.parquet(path)
    return posts.sparkSession.read.parquet(path)


def shareable_posts_from(spark: SparkSession, folder: str) -> DataFrame:
    """With a new key that nobody keeps, so that not even two releases can be linked."""
    return shareable_posts(tables.stream_posts(spark, folder), new_folder(spark, "shareable"), secrets.token_bytes(32))
