"""Column functions that turn record text into typed fields and back.

Parsing rules (shared by files, topic messages and landing lines):

* text is UTF-8; invalid byte sequences become U+FFFD;
* fields are split at commas with double quotes honoured; missing fields
  are null and extra fields are ignored;
* a number field holds its value when, with surrounding white space removed,
  it is decimal text (sign and exponent allowed), ``NaN``, ``Inf`` or
  ``-Inf``; anything else is null;
* text fields keep their text, spaces and carriage returns included; an
  empty field is null.

All of it runs as built-in expressions in the JVM.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.schema import RECORD_FIELDS, field_type

# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space removed around number fields before they are read.
NUMBER_PADDING = " \t\n\r\u000b\u000c"

# Any character that neither decimal number text nor the white space around it has.
_NOT_DECIMAL = f"[^0-9+.eE{NUMBER_PADDING}-]"

_RAW_DDL = ", ".join(f"`{n}` string" for n in RECORD_FIELDS)
_CSV_OPTIONS = {"mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "escape": '"'}

# The text parser takes up to 20,480 fields, so a longer text may have more and is cut after the
# last field that counts.  A field is quoted text with what follows it, or text up to a comma.
_LONG_TEXT = 20_000
_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'
_COUNTED_FIELDS = rf"(?s)\A{_FIELD}(?:,{_FIELD}){{0,{len(RECORD_FIELDS) - 1}}}+"


def decode_utf8(value: Column) -> Column:
    """Bytes (or text) to valid UTF-8 text; bad sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_number(text: Column) -> Column:
    """Number field rule: decimal text, 'NaN', 'Inf' or '-Inf', else null."""
    t = F.btrim(text, F.lit(NUMBER_PADDING))
    return (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
            .when(t == F.lit("NaN"), F.lit(float("nan")))
            .when(t == F.lit("Inf"), F.lit(float("inf")))
            .when(t == F.lit("-Inf"), F.lit(float("-inf"))))


def parse_numbers(texts: Column) -> Column:
    """The number field rule for each text of an array.

    Text made of nothing but the characters of decimal numbers is either such a
    number or can't be cast.  So one look at all texts together, which nearly
    always hold no others, spares checking each one.
    """
    return (F.when(F.concat_ws("", texts).rlike(_NOT_DECIMAL), F.transform(texts, parse_number))
            .otherwise(F.transform(texts, lambda text: text.try_cast("double"))))


def parse_text(text: Column) -> Column:
    """Text field rule: kept as is, empty becomes null."""
    return F.when(text != F.lit(""), text)


def split_fields(text: Column) -> Column:
    """Split one record line into a struct of 43 raw text fields."""
    counted = F.when(F.length(text) > _LONG_TEXT, F.regexp_extract(text, _COUNTED_FIELDS, 0)).otherwise(text)
    return F.from_csv(counted, _RAW_DDL, _CSV_OPTIONS)


def parse_records(df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Parse the record text in ``text_col`` into the 43 typed record fields.

    The split happens once per row: the struct is produced inside a generator
    so that later filters on single fields cannot copy the split into each
    predicate.
    """
    raw = F.inline(F.array(split_fields(F.col(text_col))))
    staged = df.select(*[F.col(k) for k in keep], raw)
    numbers = [name for name in RECORD_FIELDS if field_type(name).simpleString() == "double"]

    def typed(values: Column) -> Column:
        return F.struct(*[(values[numbers.index(name)] if name in numbers else parse_text(F.col(name))).alias(name)
                          for name in RECORD_FIELDS])

    # A second generator keeps later filters above the typing, so each field is converted once instead
    # of once per predicate that reads it.  Typing field by field makes a method too long for the JVM
    # to compile; an array of all numbers doesn't.
    record = F.transform(F.array(parse_numbers(F.array(*numbers))), typed)
    return staged.select(*[F.col(k) for k in keep], F.inline(record))


def parse_messages(df: DataFrame, keep: list[str] | tuple[str, ...] = ("topic", "partition", "offset"),
                   value_col: str = "value") -> DataFrame:
    """Typed records from topic messages whose ``value`` holds one record as bytes."""
    staged = df.withColumn("__text", decode_utf8(F.col(value_col)))
    return parse_records(staged, "__text", keep=keep)


def format_number(c: Column) -> Column:
    """A double as record text: null stays null, NaN as 'NaN', infinities as 'Inf'/'-Inf'."""
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(c == F.lit(float("inf")), F.lit("Inf"))
            .when(c == F.lit(float("-inf")), F.lit("-Inf"))
            .otherwise(c.cast("string")))


def format_record(fields: list[str] | tuple[str, ...] = RECORD_FIELDS) -> Column:
    """One comma-separated record line from typed columns.

    Null is an empty field; text that holds a comma, quote or line break is
    quoted, so parsing the line gives the values back.
    """
    parts = []
    for name in fields:
        c = F.col(name)
        parts.append((format_number(c) if field_type(name).simpleString() == "double" else c).alias(name))
    return F.to_csv(F.struct(*parts), {"ignoreLeadingWhiteSpace": "false",
                                       "ignoreTrailingWhiteSpace": "false",
                                       "nullValue": "", "emptyValue": "",
                                       "quoteAll": "false", "escape": '"'})


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return (lines written with CRLF endings)."""
    return F.regexp_replace(line, r"\r\z", "")
