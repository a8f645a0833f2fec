"""JSON payload parsing with the reading schema.

Spark's ``from_json`` parses permissively: a field of the wrong JSON type
becomes null while the rest of the object survives, and the corrupt-record
column carries the text.  Some gaps remain and are closed here without a UDF:

* Spark reads the quoted strings "NaN" and "Infinity" into double fields,
  although they are strings.  A lenient parse, with every field as text,
  tells a bare ``NaN`` token (re-rendered with quotes) from a quoted one.
* A corrupt record may be a whole-payload failure (truncated text, not an
  object) or a single mistyped field.  The lenient parse accepts any value
  type, so it fails only when the payload is not a JSON object.
* Spark puts any value into a text field.  Where a text field's value doesn't
  start with a quote, a parse into variants tells its type.  Numbers keep
  their own text (``1.10`` stays ``1.10``); other types are mistyped.
* Spark ignores what follows the object.  Where anything follows a closing
  brace, the payload is parsed again inside brackets, which fails or gives
  several elements unless it is one object.

These parses run only for rows that need them, so ordinary rows are parsed
once.

Catalyst pushes later filters below a projection by copying the projected
expressions into the filter, which would repeat the parse once per field a
filter reads.  The parse is therefore guarded by a condition that is always
true but non-deterministic (the task's partition id is never negative), which
keeps it in its own projection: every row is parsed exactly once, however
many filters and columns follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.schemas import CORRUPT_FIELD, MEASURES, READING_FIELDS, READING_SCHEMA

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}

TYPED_SCHEMA = T.StructType(list(READING_SCHEMA.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])
LENIENT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in READING_FIELDS] + [T.StructField(CORRUPT_FIELD, T.StringType())]
)


def _non_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def _number_text(text: Column, name: str, value: Column) -> Column:
    """The number as the payload writes it; nested fields of that name are told apart by their value."""
    written = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    same = F.filter(written, lambda x: x.try_cast("double") == value.try_cast("double"))
    return F.coalesce(F.get(same, F.lit(0)), F.replace(value, F.lit('"'), F.lit("")))


def _schemas(extra_strings: tuple[str, ...]):
    if not extra_strings:
        return TYPED_SCHEMA, LENIENT_SCHEMA
    extra = [T.StructField(n, T.StringType()) for n in extra_strings]
    typed = T.StructType(list(READING_SCHEMA.fields) + extra + [T.StructField(CORRUPT_FIELD, T.StringType())])
    lenient = T.StructType([T.StructField(n, T.StringType()) for n in READING_FIELDS] + extra
                           + [T.StructField(CORRUPT_FIELD, T.StringType())])
    return typed, lenient


def with_parsed_payload(df: DataFrame, text_col: str, out: str = "_p",
                        extra_strings: tuple[str, ...] = ()) -> DataFrame:
    """Add struct ``out`` holding the ten reading fields, ``is_corrupt`` and ``not_object``.

    A null, empty, truncated or non-object payload gives all fields null and
    ``is_corrupt`` true.  A mistyped field is null and makes the row corrupt.
    ``extra_strings`` names further text fields to read (such as the times an
    archived record carries).  ``not_object`` is true when the text is not
    one JSON object at all.

    The parses are separate projections, so each ``from_json`` runs once per
    row however many fields are taken from it.
    """
    typed_schema, lenient_schema = _schemas(extra_strings)
    text = F.col(text_col)
    once = F.spark_partition_id() >= F.lit(0)
    step = df.withColumn("_typed", F.when(once, F.from_json(text, typed_schema, _OPTIONS)))
    typed = F.col("_typed")
    suspicious = typed[CORRUPT_FIELD].isNotNull()
    for m in MEASURES:
        suspicious = suspicious | F.coalesce(_non_finite(typed[m]), F.lit(False))
    step = step.withColumn("_lenient", F.when(once & suspicious, F.from_json(text, lenient_schema, _OPTIONS)))
    lenient = F.col("_lenient")
    not_object = typed.isNull() | (
        typed[CORRUPT_FIELD].isNotNull() & (lenient.isNull() | lenient[CORRUPT_FIELD].isNotNull())
    )
    followed = F.coalesce(text.rlike(r"\}\s*\S"), F.lit(False))
    elements = F.when(once & followed, F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _OPTIONS)))
    step = step.withColumn("_not_object", not_object | (followed & (F.coalesce(elements, F.lit(0)) != 1)))
    text_fields = [f.name for f in typed_schema if f.dataType == T.StringType() and f.name != CORRUPT_FIELD]
    unquoted = text.rlike(rf'"({"|".join(text_fields)})"\s*:\s*[^"\sn]')  # n starts a null
    step = step.withColumn("_variants", F.when(
        once & unquoted, F.from_json(text, ", ".join(f"`{n}` variant" for n in text_fields), _OPTIONS)))
    fields = {}
    mistyped = F.lit(False)
    for name in READING_FIELDS + tuple(extra_strings):
        value = typed[name]
        if name in MEASURES:
            # A non-finite value that came from a quoted string is a mistyped field.
            quoted = F.coalesce(_non_finite(value) & ~F.coalesce(lenient[name].startswith('"'), F.lit(False)),
                                F.lit(False))
            mistyped = mistyped | quoted
            value = F.when(~quoted, value)
        elif name in text_fields:
            kind = F.coalesce(F.schema_of_variant(F.col("_variants")[name]), F.lit(""))
            number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
            other = F.col("_variants").isNotNull() & value.isNotNull() & ~number & (kind != "STRING")
            mistyped = mistyped | other
            value = F.when(number, _number_text(text, name, value)).when(~other, value)
        fields[name] = F.when(~F.col("_not_object"), value)
    is_corrupt = F.col("_not_object") | typed[CORRUPT_FIELD].isNotNull() | mistyped
    parsed = F.struct(*[fields[n].alias(n) for n in READING_FIELDS + tuple(extra_strings)],
                      is_corrupt.alias("is_corrupt"), F.col("_not_object").alias("not_object"))
    return step.withColumn(out, parsed).drop("_typed", "_lenient", "_not_object", "_variants")
