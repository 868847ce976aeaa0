"""Strict recognition of JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchframe.functions.text import strip_ws

END = "end"


def json_object(text: Column) -> Column:
    """``text`` as a variant when it is exactly one JSON object, apart from white space; else null.

    Spark's parser stops after the first value and ignores what follows. So the text is parsed as the
    first item of an array that ends with a mark: text after the object breaks the array, and further
    values move the mark. An object that repeats a key is not accepted. Only text in braces reaches the
    parser, since failing on other text costs far more than parsing an object.
    """
    trimmed = strip_ws(text)
    braced = F.when(trimmed.startswith("{") & trimmed.endswith("}"), F.concat(F.lit("["), trimmed, F.lit(f',"{END}"]')))
    items = F.try_parse_json(braced)
    first = F.try_variant_get(items, "$[0]", "variant")
    alone = ((F.try_variant_get(items, "$[1]", "string") == END) & F.try_variant_get(items, "$[2]", "variant").isNull()
             & F.schema_of_variant(first).startswith("OBJECT"))
    return F.when(alone, first)


def field_path(name: str) -> str:
    """The variant path of a top-level field, whatever characters its name has but both quotes."""
    quote = '"' if "'" in name else "'"
    return f"$[{quote}{name}{quote}]"
