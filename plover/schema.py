"""Declared schema of one stream record (a post, or a delete / limit notice).

The stream is stored as Parquet with this shape plus ``received_at``; the raw
feed is JSON lines with the same fields.  Declaring the schema (instead of
inferring it per file) keeps the nested types stable when a file happens to
have, say, no tagged place at all.
"""

from pyspark.sql import types as T

_user = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("created_at", T.StringType()),
])

_place = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country", T.StringType()),
])

_coordinates = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

_entities = T.StructType([
    T.StructField("hashtags", T.ArrayType(T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("indices", T.ArrayType(T.LongType())),
    ]))),
    T.StructField("user_mentions", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ]))),
    T.StructField("urls", T.ArrayType(T.StructType([
        T.StructField("expanded_url", T.StringType()),
    ]))),
])

# Fields of a record as the collector delivers it (JSON feed), in stream order.
RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("source", T.StringType()),
    T.StructField("user", _user),
    T.StructField("place", _place),
    T.StructField("coordinates", _coordinates),
    T.StructField("entities", _entities),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("screen_name", T.StringType()),
        ])),
    ])),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
        ])),
        T.StructField("timestamp_ms", T.StringType()),
    ])),
    T.StructField("limit", T.StructType([
        T.StructField("track", T.LongType()),
        T.StructField("timestamp_ms", T.StringType()),
    ])),
])

# A stored stream record: the delivered fields plus the collector's arrival time.
STREAM_SCHEMA = T.StructType(list(RECORD_SCHEMA.fields) + [
    T.StructField("received_at", T.TimestampType()),
])
