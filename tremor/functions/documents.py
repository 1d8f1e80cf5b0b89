"""Reading text that must be exactly one JSON document.

Spark's JSON functions stop at the end of the first value and accept single
quotes, so `{"a": 1} junk` and `{'a': 1}` would pass as good documents.  Here
the text is framed as the first of two array elements, the second an end mark
that holds the text's length: only one whole JSON value leaves both in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.schema import CORRUPT_COLUMN

_END = "_end"
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _framed(text: Column, element: T.DataType) -> Column:
    valid = F.when(F.is_valid_utf8(text), text)
    frame = F.concat(F.lit('{"documents":['), valid, F.lit(f',{{"{_END}":"'), F.char_length(text).cast("string"), F.lit('"}]}'))
    schema = T.StructType(
        [T.StructField("documents", T.ArrayType(element)), T.StructField(CORRUPT_COLUMN, T.StringType())]
    )
    return F.from_json(frame, schema, _OPTIONS)


def parse_object(text: Column, fields: T.StructType) -> Column:
    """The `fields` of a JSON object, and `_corrupt_record`: the text itself
    when it is not exactly one JSON object or a field holds a JSON type its
    column cannot take.  A mistyped field is null and leaves the others as
    they are; text that is no JSON object, or null, gives nulls."""
    element = T.StructType(fields.fields + [T.StructField(_END, T.StringType())])

    def read(parsed: Column) -> Column:
        documents = parsed.getField("documents")
        whole = (F.size(documents) == 2) & (F.get(documents, 1).getField(_END) == F.char_length(text).cast("string"))
        document = F.when(whole, F.get(documents, 0))
        good = document.isNotNull() & parsed.getField(CORRUPT_COLUMN).isNull()
        return F.struct(
            *[document.getField(f.name).alias(f.name) for f in fields.fields],
            F.when(~good, text).alias(CORRUPT_COLUMN),
        )

    return _let(_framed(text, element), read)


def is_json(text: Column) -> Column:
    """Whether the text is exactly one JSON value of any kind; false for null."""
    end = F.concat(F.lit(f'{{"{_END}":"'), F.char_length(text).cast("string"), F.lit('"}'))

    def check(parsed: Column) -> Column:
        documents = parsed.getField("documents")
        whole = parsed.getField(CORRUPT_COLUMN).isNull() & (F.size(documents) == 2) & (F.get(documents, 1) == end)
        return F.coalesce(whole, F.lit(False))

    return _let(_framed(text, T.StringType()), check)
