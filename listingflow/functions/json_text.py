"""Strict JSON parsing against a declared schema.

Spark's variant parser handles most input, but rejects valid JSON that is very large, is deeply
nested or has duplicate keys. Only the input it rejects falls back to a Python UDF.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The variant types that may be cast to each Spark type.
_ACCEPTED_TYPE_PATTERNS = {
    "bigint": "^BIGINT",
    "string": "^STRING",
    "double": "^(BIGINT|DOUBLE|DECIMAL)",
}
_MAX_BIGINT_CHARS = len(str(-(2**63)))


def with_parsed_content(files: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse ``body`` into ``content`` with a struct or array schema of strings and numbers.

    The result is null unless the entire body is one JSON object or array, as the schema requires.
    Unknown keys are ignored, duplicate keys use the last value, and type mismatches become null.
    """
    data_type = DataType.fromDDL(schema_ddl)
    body = F.col("body")
    has_expected_root = body.rlike(
        r"\A\s*\{" if isinstance(data_type, StructType) else r"\A\s*\["
    )
    parsed = files.withColumn(
        "content", F.when(has_expected_root, _parse_json_native(body, data_type))
    )
    fallback_body = F.when(
        has_expected_root & F.isnull("content"), F.make_valid_utf8(body)
    )
    return parsed.withColumn(
        "content", F.coalesce("content", _parse_json_with_udf(fallback_body, data_type))
    )


def _parse_json_native(body: Column, data_type: DataType) -> Column:
    """Parse JSON with Spark's variant parser, rejecting trailing content.

    ``try_parse_json`` ignores anything after the first value, so the text is wrapped in an array
    with its own hash as a sentinel. The result is valid only if the second element is that hash.
    """
    sentinel = F.xxhash64(body)
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    valid_pairs = F.filter(
        F.array(F.try_parse_json(wrapped_json)),
        lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
    )
    values = F.transform(
        valid_pairs, lambda pair: F.try_variant_get(pair, "$[0]", "variant")
    )
    return F.get(F.transform(values, lambda value: _cast_variant(value, data_type)), 0)


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(
            elements, lambda element: _cast_variant(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        members = (
            (F.try_variant_get(value, f"$.{field.name}", "variant"), field)
            for field in data_type
        )
        return F.struct(
            *(
                _cast_variant(v, field.dataType).alias(field.name)
                for v, field in members
            )
        )
    type_name = data_type.simpleString()
    is_compatible = F.schema_of_variant(value).rlike(_ACCEPTED_TYPE_PATTERNS[type_name])
    return F.when(is_compatible, F.try_variant_get(value, "$", type_name))


def _parse_json_with_udf(body: Column, data_type: DataType) -> Column:
    """Parse JSON in Python with an Arrow UDF.

    The UDF is marked non-deterministic only to stop the optimiser from duplicating the native and
    Python parsing expressions.
    """
    arrow_type = to_arrow_type(data_type)

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [text and _try_parse_json(text, data_type) for text in bodies.to_pylist()],
            arrow_type,
        )

    return F.arrow_udf(parse_batch, data_type).asNondeterministic()(body)


def _try_parse_json(text: str, data_type: DataType) -> object:
    try:
        # NaN and Infinity are not valid JSON; ``parse_constant=int`` rejects them.
        return _cast_python_value(
            json.loads(text, parse_int=_parse_integer, parse_constant=int), data_type
        )
    except (ValueError, RecursionError):
        return None


def _parse_integer(digits: str) -> int | float:
    fits_bigint = len(digits) <= _MAX_BIGINT_CHARS and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_bigint else float(digits)


def _cast_python_value(value: object, data_type: DataType) -> object:
    match data_type, value:
        case StructType(), _:
            members = value if isinstance(value, dict) else {}
            return {
                field.name: _cast_python_value(members.get(field.name), field.dataType)
                for field in data_type
            }
        case ArrayType(), list():
            return [
                _cast_python_value(element, data_type.elementType) for element in value
            ]
        case StringType(), str():
            return value.encode(errors="replace").decode()
        case LongType(), int() if not isinstance(value, bool):
            return value
        case DoubleType(), int() | float() if not isinstance(value, bool):
            return float(value)
    return None
