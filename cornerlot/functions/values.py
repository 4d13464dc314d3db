"""SQL expressions for null handling, strict number parsing, rounding and the success label."""

from collections.abc import Iterable

SUCCESS_RATING = 4.0

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INFINITY = "double('inf')"

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_WHOLE_NUMBER = r"\A *+[+-]?[0-9]++ *+\z"
_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float | None) -> str:
    """Return a full-precision double literal. Spark would parse a bare ``0.1`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def null_if_nan(number: str) -> str:
    """Cast to double and replace NaN with NULL, since Spark treats NaN as larger than any other number."""
    return f"nanvl(double({number}), NULL)"


def is_located(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Test that neither coordinate is NULL or NaN. Ranges are not validated, so (0, 0) passes."""
    return " AND ".join(
        f"{coord} IS NOT NULL AND NOT isnan({coord})" for coord in (latitude, longitude)
    )


def first_non_empty(*exprs: str) -> str:
    """Return the first string that is neither NULL nor empty, without trimming."""
    return "coalesce(" + ", ".join(f"nullif({value}, '')" for value in exprs) + ")"


def null_if_token(field: str, null_tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """Replace the field with NULL if it exactly matches one of ``null_tokens``."""
    return f"if({field} IN ({', '.join(map(text, null_tokens))}), NULL, {field})"


def parse_double(field: str) -> str:
    """Parse a finite decimal number, or return NULL. A plain cast would accept ``1d`` and ``inf``."""
    return f"if({field} RLIKE {text(_DECIMAL_NUMBER)} AND abs(double({field})) < {INFINITY}, double({field}), NULL)"


def parse_integer(field: str) -> str:
    """Parse an integer written without a decimal point, or return NULL."""
    return f"if({field} RLIKE {text(_WHOLE_NUMBER)}, try_cast({field} AS BIGINT), NULL)"


def parse_field(
    field: str, data_type: str, null_tokens: Iterable[str] = MISSING_TOKENS
) -> str:
    """Parse a string field as ``data_type``, returning NULL if it is missing or invalid."""
    if data_type == "double":
        return parse_double(field)
    if data_type == "bigint":
        return parse_integer(field)
    return f"try_cast({null_if_token(field, null_tokens)} AS {data_type})"


def infer_narrowest_type(value: str) -> str:
    """Build an aggregate that infers the narrowest type of ``value`` (bigint, double, string); NULL if all are NULL."""
    cases = " ".join(
        f"WHEN count({parse_field(value, dtype)}) THEN '{dtype}'"
        for dtype in ("bigint", "double")
    )
    return f"CASE count({value}) WHEN 0 THEN NULL {cases} ELSE 'string' END"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as an unclamped percentage of ``total``, or NULL if either is missing or ``total`` is 0."""
    return f"(try_divide({null_if_nan(part)}, {null_if_nan(total)}) * 100)"


def round_half_even(value: str, decimals: int = 2) -> str:
    """Round half to even after scaling in double precision. Non-numeric values become NULL.

    This matches NumPy. Spark's ``round`` and ``bround`` use the decimal representation, so their results can differ.
    """
    number = null_if_nan(f"try_cast({value} AS DOUBLE)")
    return f"(rint({number} * {double_literal(10**decimals)}) / {double_literal(10**decimals)})"


def success_label(rating: str, threshold: float = SUCCESS_RATING) -> str:
    """Return 1 if the rating is at least ``threshold``, else 0. Unrated stores are labelled 0."""
    return f"if({null_if_nan(rating)} >= {double_literal(threshold)}, 1L, 0L)"


def normalise_brand(store_name: str) -> str:
    """Trim and lowercase a store name, returning NULL if the result is empty."""
    return f"lower(nullif(trim({store_name}), ''))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_strict_json(document: str, schema: str) -> str:
    """Parse a document as a struct of ``schema``, returning NULL unless the entire input is valid JSON.

    By default ``from_json`` accepts single quotes, NaN and trailing text, and returns partial results
    on error. The document is therefore wrapped in an object whose final sentinel field must be parsed.
    It must also parse as the only element of an array, which rejects input that injects wrapper fields.
    """
    wrapped = f"""concat('{{"document":', {document}, ',"is_complete":true}}')"""
    wrapper_schema = text(
        f"document STRUCT<{schema}>, is_complete BOOLEAN, fault STRING"
    )
    wrapper = f"from_json({wrapped}, {wrapper_schema}, {_STRICT_OPTIONS})"
    is_valid = f"wrapper.is_complete AND wrapper.fault IS NULL AND json_array_length(concat('[', {document}, ']')) = 1"
    return let("wrapper", wrapper, f"if({is_valid}, wrapper.document, NULL)")
