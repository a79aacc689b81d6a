"""Scan the raw JSON-lines feed.

Each feed line should be one JSON object with the stream record fields.
Lines can be blank, cut short, end in ``,}``, start with a byte-order mark,
carry extra fields, or hold values of the wrong JSON type (``"true"`` for a
boolean).  The scan keeps every non-blank line:

* ``parsed`` tells whether the line is exactly one JSON object;
* a value whose JSON type does not fit its declared column is null while the
  line's other values stay (Spark's permissive parser with partial results);
* unknown fields are ignored.

Validity is decided by Spark itself: the line must parse as the only element of
a JSON array and as the only value of a JSON object (which together reject
trailing commas, cut-short text and stray text after the object), and it must
be an object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.schema import RECORD_SCHEMA

_BOM = "﻿"


_STRICT = {"allowSingleQuotes": "false"}
_CORRUPT = "_corrupt_record"


def _open(kind: T.DataType) -> T.DataType:
    """The type with every string as a variant, which remembers what the JSON value was."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _open(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_open(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _strings_only(value: Column, kind: T.DataType) -> Column:
    """Turn the variants back into strings; numbers, booleans and objects in their place become null."""
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_strings_only(value[f.name], f.dataType).alias(f.name) for f in kind]))
    if isinstance(kind, T.ArrayType) and _open(kind) != kind:
        return F.transform(value, lambda x: _strings_only(x, kind.elementType))
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def _clean(line: Column) -> Column:
    """The line without one leading byte-order mark."""
    return F.when(line.startswith(_BOM), line.substr(F.lit(2), F.length(line))).otherwise(line)


def is_blank(line: Column) -> Column:
    """Empty or only white space (a byte-order mark alone counts as blank)."""
    return F.regexp_replace(line, r"(?U)[\s﻿]", "") == F.lit("")


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed)."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StringType()), _STRICT)
    named = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), T.MapType(T.StringType(), T.StringType()), _STRICT)
    return (F.coalesce((F.size(wrapped) == 1) & (F.size(named) == 1), F.lit(False))
            & F.json_object_keys(text).isNotNull())


def infer_schema(spark, path: str) -> T.StructType:
    """One nested schema for all JSON lines of the files under ``path``, found in a distributed pass over them."""
    return spark.read.options(recursiveFileLookup="true", mode="PERMISSIVE", **_STRICT).json(path).schema


def _as_declared(value: Column, found: T.DataType, declared: T.DataType) -> Column:
    """``value`` of the type that inference found, in the declared type.

    Numbers, booleans and text are cast, and what doesn't fit is null.  A record or list that inference took for text,
    because some lines hold something else there, is read from that text.  Further fields of a record stay behind the declared ones.
    """
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        known = {f.name: f.dataType for f in found}
        fields = [_as_declared(value[f.name], known[f.name], f.dataType) if f.name in known else F.lit(None).cast(f.dataType)
                  for f in declared]
        names = declared.fieldNames()
        more = [f.name for f in found if f.name not in names]
        return F.when(value.isNotNull(), F.struct(*[c.alias(n) for c, n in zip(fields, names, strict=True)], *[value[n].alias(n) for n in more]))
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return F.transform(value, lambda x: _as_declared(x, found.elementType, declared.elementType))
    if isinstance(declared, (T.StructType, T.ArrayType)):
        return F.from_json(value, declared, _STRICT) if isinstance(found, T.StringType) else F.lit(None).cast(declared)
    if isinstance(found, (T.StructType, T.ArrayType)):
        return F.lit(None).cast(declared)
    return value.try_cast(declared)


def read_posts(spark, path: str, infer: bool = False) -> DataFrame:
    """Records of a folder of JSON-lines files, nested folders too.

    By default they have the declared fields.  With ``infer`` the schema comes from the files: the declared fields keep
    their types, typed nulls where no line has them, fields that the schema doesn't declare follow, and
    ``_corrupt_record`` holds the text of a line that is no JSON object.  This reads the files twice.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")
    if not infer:
        return feed_records(lines)
    found = infer_schema(spark, path)
    if _CORRUPT not in found.fieldNames():
        found = found.add(_CORRUPT, T.StringType())
    declared = T.StructType([*RECORD_SCHEMA, T.StructField(_CORRUPT, T.StringType())])
    record = F.from_json(_clean(F.col("line")), found, _STRICT | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    return (lines.where(~is_blank(F.col("line"))).select(record.alias("found"))
            .select(_as_declared(F.col("found"), found, declared).alias("record")).select("record.*"))


def parse_feed(lines: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Parse non-blank feed lines into ``line_id, file_name, line_no, parsed, record``.

    ``record`` has the declared ``schema``; it is null when ``parsed`` is false.
    """
    place = ["line_id", "file_name", "line_no"]
    text = _clean(F.col("line"))
    # The parsed line is a column of its own, so that each line is parsed once and not once for every field.
    opened = F.from_json(text, _open(schema), _STRICT | {"mode": "PERMISSIVE"})
    parsed = lines.where(~is_blank(F.col("line"))).select(*place, is_json_object(text).alias("parsed"), opened.alias("opened"))
    return parsed.select(*place, "parsed", F.when(F.col("parsed"), _strings_only(F.col("opened"), schema)).alias("record"))


def feed_records(lines: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """One record per non-blank line with the declared fields as top-level columns.

    A damaged line gives a record with every field null, as the permissive
    JSON reader does.
    """
    numbered = lines.select("line", *[F.lit(None).alias(c) for c in ("line_id", "file_name", "line_no")])
    parsed = parse_feed(numbered, schema)
    return parsed.select(*[F.col("record")[f.name].alias(f.name) for f in schema.fields])


def json_scan(lines: DataFrame) -> DataFrame:
    """Typed view of every non-blank feed line with the fields most analyses use."""
    parsed = parse_feed(lines)
    r = F.col("record")
    return parsed.select(
        "line_id", "parsed",
        r["id"].alias("id"),
        r["created_at"].alias("created_at"),
        r["lang"].alias("lang"),
        r["user"]["screen_name"].alias("screen_name"),
        r["user"]["verified"].alias("verified"),
        r["retweet_count"].alias("retweet_count"),
        r["delete"]["status"]["id"].alias("delete_id"),
        r["entities"]["hashtags"]["text"].alias("hashtags"),
    )


def json_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank feed lines that are not exactly one JSON object, copied unchanged."""
    bad = ~is_json_object(_clean(F.col("line")))
    return lines.where(~is_blank(F.col("line")) & bad).select("line_id", "file_name", "line_no", "line")


def json_scan_inferred(lines: DataFrame, staging_dir: str) -> DataFrame:
    """Parse feed lines with a nested schema inferred from the lines themselves.

    The non-blank lines are staged as JSON-lines text under ``staging_dir``
    (shared storage), and Spark's JSON reader infers one schema from them in a
    distributed pass, as it would over the collector's hourly files.  The
    lines are then parsed with that schema next to their ``line_id``; a line
    that does not parse keeps its text in ``_corrupt_record``.
    """
    spark = lines.sparkSession
    text = lines.where(~is_blank(F.col("line"))).select("line_id", _clean(F.col("line")).alias("value"))
    text.select("value").write.mode("errorifexists").text(staging_dir)
    inferred = spark.read.option("mode", "PERMISSIVE").json(staging_dir).schema
    if "_corrupt_record" not in inferred.fieldNames():
        inferred = inferred.add("_corrupt_record", T.StringType())
    rec = F.from_json("value", inferred, {"mode": "PERMISSIVE",
                                          "columnNameOfCorruptRecord": "_corrupt_record"})
    return text.select("line_id", rec.alias("record")).select("line_id", "record.*")
