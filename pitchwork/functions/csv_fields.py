"""SQL expressions for parsing fields from raw CSV lines.

Spark's CSV reader applies one column order to all files and silently repairs unclosed quotes.
Input files have different headers and malformed files must be rejected, so lines are parsed with regexes instead.
Every quantifier is possessive, which keeps matching linear on fields of any length.
"""

from pyspark.sql.types import DataType, IntegralType, NumericType

from pitchwork.functions.sql import is_in

# Tokens treated as null when they match an entire field.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'"(?<![^,]"){_INSIDE_QUOTES}"[^,]*+'
_PLAIN_FIELDS = r'(?!")[^,]*+(?:,(?!")[^,]*+)*+'
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def mask_quoted_fields(line: str) -> str:
    """Blank out quoted fields and prepend a comma, for counting fields and detecting unclosed quotes."""
    return f"(',' || regexp_replace({line}, r'{_QUOTED_FIELD}', ''))"


def has_unclosed_quote(masked_line: str) -> str:
    return f"""contains({masked_line}, ',"')"""


def field_count(masked_line: str) -> str:
    return (
        f"(octet_length({masked_line}) - octet_length(replace({masked_line}, ',', '')))"
    )


def split_fields(line: str) -> str:
    """Split a line into an array of field values. Text after a closing quote is appended to its field unchanged.

    The regex only separates quoted fields from runs of unquoted fields, which are parsed with a much cheaper split.
    Lines without quotes skip the regex entirely.
    """
    segments = (
        rf"regexp_extract_all(',' || {line}, r'\G,({_QUOTED_FIELD}|{_PLAIN_FIELDS})')"
    )
    unescaped = (
        rf"""replace(regexp_extract(piece, r'\A"({_INSIDE_QUOTES})"'), '""', '"')"""
    )
    suffix = rf"""regexp_replace(piece, r'\A"{_INSIDE_QUOTES}"', '')"""
    fields = f"""if(startswith(piece, '"'), array({unescaped} || {suffix}), split(piece, ','))"""
    return f"""if(contains({line}, '"'), flatten(transform({segments}, piece -> {fields})), split({line}, ','))"""


def null_if_token(text: str) -> str:
    return f"if({is_in(text, NULL_TOKENS)}, NULL, {text})"


def is_integer(text: str) -> str:
    return f"({text} RLIKE r'{_INTEGER}')"


def is_decimal(text: str) -> str:
    return f"({text} RLIKE r'{_DECIMAL}')"


def try_parse_as(text: str, data_type: DataType) -> str:
    """Cast text to ``data_type``, returning null for malformed or out-of-range numbers."""
    cast_expr = f"try_cast({text} AS {data_type.simpleString()})"
    if not isinstance(data_type, NumericType):
        return cast_expr
    well_formed = (
        is_integer(text) if isinstance(data_type, IntegralType) else is_decimal(text)
    )
    return f"if({well_formed}, {cast_expr}, NULL)"
