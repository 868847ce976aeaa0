"""Loading raw JSON document bodies into the catalog.

``parse_bodies`` conforms each body to the catalog's declared field kinds and rejects bodies that
are not JSON objects or hold a value that does not convert; rejected bodies keep a reason.
``load_inferred`` lets the data decide the field kinds instead. Both parse with Spark's VARIANT
type, so the JSON is read once per body and each field's JSON kind can be inspected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import (BooleanType, DataType, DoubleType, NullType, StringType, StructField, StructType,
                               TimestampType, VariantType)

from searchframe.functions.json import field_path, json_object

# Declared field kinds of a catalog document.
CATALOG_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("price", DoubleType()),
    StructField("category", StringType()),
    StructField("description", StringType()),
    StructField("in_stock", BooleanType()),
    StructField("created_at", TimestampType()),
    StructField("rating", DoubleType()),
])
FIELD_NAMES = [f.name for f in CATALOG_SCHEMA.fields]

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _kind(v: Column, field: str) -> Column:
    """JSON kind of a top-level field: STRING, BIGINT, DECIMAL(p,s), BOOLEAN, VOID (null), ...;
    SQL null when the field is missing."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit("VOID"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL")


def _text(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "string")


def _convert(field: str, kind: Column, text: Column) -> tuple[Column, Column]:
    """(value, ok) for one declared field, from its JSON kind and its text."""
    if field in ("name", "category", "description"):
        return F.when(kind == "STRING", text), _absent(kind) | (kind == "STRING")
    if field in ("price", "rating"):
        num_ok = _is_number(kind) | ((kind == "STRING") & text.rlike(DECIMAL_TEXT))
        return F.when(num_ok, text.try_cast("double")), _absent(kind) | num_ok
    if field == "in_stock":
        ok = (kind == "BOOLEAN") | ((kind == "STRING") & text.isin("true", "false"))
        return F.when(ok, text == F.lit("true")), _absent(kind) | ok
    if field == "created_at":
        ts = F.when((kind == "STRING") & text.rlike(DATE_TEXT), text.try_cast("timestamp"))
        return ts, _absent(kind) | ts.isNotNull()
    raise ValueError(field)


def parse_bodies(bodies: DataFrame, body: str = "body") -> DataFrame:
    """Add the typed catalog fields and ``reject_reason`` (null when the body is accepted).

    A body is accepted when, trimmed, it is a JSON object and every declared field present
    converts: text fields must be JSON strings, numbers may be JSON numbers or decimal strings,
    the flag may be a boolean or "true"/"false", and the timestamp must be an ISO date or
    date-time (UTC when no zone is given). Missing fields and JSON null give null. Unknown
    fields are ignored. Strings are kept as they are.
    """
    parsed = bodies.withColumn("_v", json_object(F.col(body)))
    vc = F.col("_v")
    # taken out of the body once: the conditions below name each of them several times
    parsed = parsed.withColumns({f"_kind_{f}": _kind(vc, f) for f in FIELD_NAMES} | {f"_text_{f}": _text(vc, f) for f in FIELD_NAMES})
    values, reasons = {}, F.when(vc.isNull(), F.lit("not_object"))
    for f in FIELD_NAMES:
        value, ok = _convert(f, F.col(f"_kind_{f}"), F.col(f"_text_{f}"))
        values[f] = value.cast(CATALOG_SCHEMA[f].dataType)
        reasons = reasons.when(~ok, F.lit(f"bad_{f}"))
    out = parsed.withColumns({**values, "reject_reason": reasons})
    return out.drop("_v", *[f"_{part}_{f}" for part in ("kind", "text") for f in FIELD_NAMES])


def parse_once(bodies: DataFrame) -> DataFrame:
    """``parse_bodies`` of one row per distinct (batch_id, line_no): whole repeated rows count once."""
    return parse_bodies(bodies.dropDuplicates(["batch_id", "line_no"]))


def accepted_and_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed bodies as catalog rows with the declared schema, and the rejected ones with their reason.

    ``parsed`` should be stored. Spark would otherwise repeat the whole parse inside the filter on its result.
    """
    accepted = parsed.where(F.col("reject_reason").isNull()).select("batch_id", "line_no", "doc_id", *FIELD_NAMES)
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select("batch_id", "line_no", "doc_id", "body", "reject_reason")
    return accepted, rejected


def inferred_schema(bodies: DataFrame, body: str = "body") -> str:
    """The merged schema of all JSON-object bodies, as inferred from their values.

    One aggregate (``schema_of_variant_agg``) over all bodies; only the schema string, whose
    size depends on the number of distinct field names, comes back to the driver.
    """
    objects = bodies.select(json_object(F.col(body)).alias("v")).where(F.col("v").isNotNull())
    return objects.agg(F.schema_of_variant_agg("v").alias("s")).first()["s"]


def load_inferred(bodies: DataFrame) -> DataFrame:
    """Catalog rows with field kinds inferred from the data; later fields extend the schema.

    A body field named like one of the key columns gets the prefix ``body_``. Fields whose values
    disagree in kind are kept as JSON text. Bodies that are not JSON
    objects are left out.
    """
    schema = inferred_schema(bodies)
    once = bodies.dropDuplicates(["batch_id", "line_no"])
    keys = ["batch_id", "line_no", "doc_id"]
    typed = once.select(*keys, json_object(F.col("body")).alias("v")).where(F.col("v").isNotNull())
    struct = DataType.fromDDL(schema.replace("OBJECT<", "STRUCT<"))
    cols = []
    for field in struct.fields:
        path = field_path(field.name)
        name = f"body_{field.name}" if field.name in keys else field.name
        if isinstance(field.dataType, VariantType):
            cols.append(F.to_json(F.variant_get("v", path, "variant")).alias(name))
        elif isinstance(field.dataType, NullType):
            cols.append(F.lit(None).cast("string").alias(name))
        else:
            cols.append(F.try_variant_get("v", path, field.dataType.simpleString()).alias(name))
    return typed.select(*keys, *cols)

