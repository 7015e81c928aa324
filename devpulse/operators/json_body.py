"""Message bodies as JSON: typed columns, reading rows and member maps.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``,
so invalid JSON becomes null instead of failing the job, and everything else
is typed column expressions evaluated on the JVM.  A member of the wrong
JSON type gives null rather than a coerced value.  When a member name
repeats, the last occurrence wins; this needs
``spark.sql.variant.allowDuplicateKeys`` (see :data:`PARSE_CONF`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session settings the body parsers rely on: a repeated member name keeps
# its last occurrence, both in VARIANT values and in parsed maps.
PARSE_CONF = {"spark.sql.variant.allowDuplicateKeys": "true",
              "spark.sql.mapKeyDedupPolicy": "LAST_WIN"}

# Whitespace-only bodies count as blank.
BLANK_BODY = r"\A\s*\z"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def apply_parse_conf(spark) -> None:
    for k, v in PARSE_CONF.items():
        spark.conf.set(k, v)


def _is_integer(v: Column) -> Column:
    return F.schema_of_variant(v).isin(*INTEGER_TYPES)


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def _member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def body_kind(body: Column, parsed: Column) -> Column:
    """'null', 'blank', 'object', 'other' (valid non-object JSON) or 'invalid'."""
    return (F.when(body.isNull(), F.lit("null"))
            .when(body.rlike(BLANK_BODY), F.lit("blank"))
            .when(parsed.isNull(), F.lit("invalid"))
            .when(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("other")))


def body_record(messages: DataFrame, body: str = "body", key: str = "seq") -> DataFrame:
    """Typed members of object bodies: bat, sig, temp, meta.fw, number of readings."""
    parsed = messages.select(key, F.col(body).alias("_body"),
                             F.try_parse_json(F.col(body)).alias("_v"))
    kind = body_kind(F.col("_body"), F.col("_v"))
    obj = kind == "object"

    def typed(path: str, test, cast: str) -> Column:
        m = _member(F.col("_v"), path)
        return F.when(obj & test(m), F.try_variant_get(m, "$", cast))

    readings = _member(F.col("_v"), "$.readings")
    n_readings = F.when(obj & F.schema_of_variant(readings).startswith("ARRAY"),
                        F.size(F.try_variant_get(readings, "$", "array<variant>")))
    return parsed.select(
        key, kind.alias("body_kind"),
        typed("$.bat", _is_integer, "bigint").alias("bat"),
        typed("$.sig", _is_integer, "bigint").alias("sig"),
        typed("$.temp", _is_number, "double").alias("temp"),
        typed("$.meta.fw", _is_string, "string").alias("fw"),
        n_readings.cast("int").alias("n_readings"),
    )


def body_readings(messages: DataFrame, body: str = "body", key: str = "seq") -> DataFrame:
    """One row per object element of the readings list, with its position.

    The list is the body itself when it is an array, else its ``readings``
    member.  Positions count every element; non-object elements give no row.
    """
    v = F.try_parse_json(F.col(body))
    kinds = messages.select(key, v.alias("_v"))
    top = F.schema_of_variant(F.col("_v"))
    member = _member(F.col("_v"), "$.readings")
    lst = (F.when(top.startswith("ARRAY"), F.col("_v"))
           .when(top.startswith("OBJECT") & F.schema_of_variant(member).startswith("ARRAY"), member))
    arr = F.try_variant_get(lst, "$", "array<variant>")
    rows = kinds.select(key, F.posexplode(arr).alias("pos", "_e"))
    e = F.col("_e")
    k = _member(e, "$.k")
    val = _member(e, "$.v")
    return (rows.filter(F.schema_of_variant(e).startswith("OBJECT"))
            .select(key, F.col("pos").cast("int").alias("pos"),
                    F.when(_is_string(k), F.try_variant_get(k, "$", "string")).alias("k"),
                    F.when(_is_number(val), F.try_variant_get(val, "$", "double")).alias("v")))


def body_members(messages: DataFrame, body: str = "body", key: str = "seq") -> DataFrame:
    """Top-level members of object bodies as a map of compact JSON texts.

    Non-string members keep their text as written (member order, number
    spelling), copied compactly by the JSON reader; string and null members
    are written from the parsed value, so strings keep their quotes and
    escapes.  Blank or null bodies give an empty map; other non-object
    bodies a null map.
    """
    b, v = F.col("_body"), F.col("_v")
    # parsed in a step of its own, so that no member parses the body again; the entries drop repeated names
    parsed = (messages.select(key, F.col(body).alias("_body"), F.try_parse_json(F.col(body)).alias("_v"))
              .withColumns({"_typed": F.try_variant_get(v, "$", "map<string,variant>"),
                            "_raw": F.map_from_entries(F.map_entries(F.from_json(b, "map<string,string>")))}))

    def text(_, written, member):
        return F.when(F.schema_of_variant(member).isin("STRING", "VOID"), F.to_json(member)).otherwise(written)

    empty = F.create_map().cast("map<string,string>")
    members = (F.when(b.isNull() | b.rlike(BLANK_BODY), empty)
               .when(F.schema_of_variant(v).startswith("OBJECT"), F.map_zip_with("_raw", "_typed", text)))
    return parsed.select(key, members.alias("members")) \
        .withColumn("n_members", F.when(F.col("members").isNull(), F.lit(None).cast("int"))
                    .otherwise(F.size("members").cast("int")))


def expand_json(df: DataFrame, column: str, schema, alias: str | None = None) -> DataFrame:
    """Parse a JSON text column into a typed column of ``schema``.

    ``schema`` may be a struct (object to record), ``map<string, ...>``
    (object to map of records) or ``array<...>`` (list of records).  Bad
    input gives null; unknown members are ignored.  Parsed maps or lists can
    be turned into records with ``expand_json(to_json(col), schema)``.
    """
    return df.withColumn(alias or column, F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"}))


def export_json(df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Each row as one JSON object, nulls kept, timestamps as text in the session zone."""
    return df.select(F.to_json(F.struct(*df.columns),
                               {"ignoreNullFields": "false", "timestampFormat": timestamp_format})
                     .alias("json"))
