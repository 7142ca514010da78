"""Strict, lossless parsing of loosely typed JSON."""

from collections.abc import Sequence

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from nightkeep.functions.exact_json import parse_document
from nightkeep.shipping import ship_package

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_END_SENTINEL = "_end_7f3a9c51d2e8"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
# Encoders never need to escape letters or digits, but such escapes could obscure a field name.
_ESCAPED_LETTER = r"\\u00(?:3[0-9]|[46][1-9a-fA-F]|[57][0-9aA]|5[fF])"


def parse_objects(
    df: DataFrame,
    input_col: str,
    output_col: str,
    schema: StructType,
    text_fields: Sequence[str] = (),
    number_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse the JSON in ``input_col`` into the struct column ``output_col``.

    The result is null unless the input is exactly one JSON object matching ``schema``. Values in
    ``text_fields`` and ``number_fields`` are preserved exactly. Spark's parser reformats values it
    reads as strings (``1.50`` becomes ``1.5``, objects lose their whitespace) and rejects very long
    or deeply nested ones. Only documents that may be affected are reparsed in a Python UDF.
    """
    ship_package(df.sparkSession)
    sentinel_schema = StructType(
        [*schema.fields, StructField(_END_SENTINEL, BooleanType())]
    )

    @F.arrow_udf(schema)
    def parse_exact(texts: pyarrow.Array) -> pyarrow.Array:
        documents = [
            parse_document(text, schema) if text else None for text in texts.to_pylist()
        ]
        return pyarrow.array(documents, to_arrow_type(schema))

    text = F.col(input_col)
    native_result = F.col("_quick")
    needs_fallback = F.col("_is_doubtful")
    fallback_result = parse_exact(F.when(needs_fallback, text))
    return (
        df.withColumn("_quick", _from_json_strict(text, sentinel_schema))
        .withColumn(
            "_is_doubtful",
            native_result.isNull()
            | needs_exact_parse(text, text_fields, number_fields),
        )
        .withColumn(
            output_col,
            F.when(needs_fallback, fallback_result).otherwise(
                native_result.dropFields(_END_SENTINEL)
            ),
        )
        .drop("_quick", "_is_doubtful")
    )


def needs_exact_parse(
    text: Column, text_fields: Sequence[str], number_fields: Sequence[str]
) -> Column:
    """Check whether Spark's parser might accept ``text`` but alter its values.

    For speed, the regex anchors on colons and runs the field-name lookbehind last. If whitespace
    puts the name beyond the lookbehind, only the value's format is checked.
    """
    # Any reformatting affects text fields; numbers are affected only if a double loses precision.
    patterns = [
        rf'(?=\s*+(?:{value_pattern}))(?<=(?:"(?:{"|".join(field_names)})"\s?|\s\s):)'
        for field_names, value_pattern in (
            (text_fields, r"[\[{]|-0|-?\d++[.eE]"),
            (number_fields, r"[-.\d]{16}|[-.\d]++[eE]"),
        )
        if field_names
    ]
    is_ambiguous = text.contains(_END_SENTINEL) | (
        text.contains("\\u00") & text.rlike(_ESCAPED_LETTER)
    )
    return (
        is_ambiguous | text.rlike(rf':(?!\s?")(?:{"|".join(patterns)})')
        if patterns
        else is_ambiguous
    )


def _from_json_strict(text: Column, item_schema: StructType) -> Column:
    """Parse JSON, returning null on trailing content that plain ``from_json`` would ignore.

    The text is wrapped in an array whose second and final element must be the sentinel.
    """
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("malformed", StringType())
    )
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["malformed"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END_SENTINEL]
        )
        return F.when(is_valid, F.get(items, 0))

    # Bind the result to a lambda argument so the JSON is parsed once despite multiple references.
    return F.transform(
        F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def to_number(text: Column, data_type: DataType) -> Column:
    """Cast a decimal string to ``data_type``, rounding half away from zero.

    Leading and trailing spaces are ignored. Non-numeric and out-of-range values return null.
    """
    decimal_type = (
        data_type if isinstance(data_type, DecimalType) else DecimalType(19, 0)
    )
    # Rounding an exact decimal such as 1e-999999999 would take minutes or throw.
    magnitude = F.abs(text.try_cast("double"))
    number = (
        F.when(magnitude < 1e-40, "0")
        .when(magnitude < 1e40, text)
        .try_cast(decimal_type)
        .try_cast(data_type)
    )
    is_simple_int = text.rlike(r"\A[0-9]{1,9}\z")
    return F.when(is_simple_int, text.try_cast(data_type)).when(
        text.rlike(_DECIMAL_PATTERN), number
    )
