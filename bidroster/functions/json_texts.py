"""Extract top-level JSON fields as strings. Non-string values keep their JSON text and original number formatting."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidroster.sources.schemas import build_string_schema

CORRUPT_RECORD_COLUMN = "_unparsed"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# `from_json` reformats numbers such as 2.50, 1e3 and -0. This pattern matches the start of any value it may have
# changed. Rewriting numbers as marked strings before parsing preserves them.
_MAYBE_REFORMATTED_PATTERN = r'\A(?:[\[{]|-?\d++\.|0\z|"?-?Infinity)'
_UP_TO_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
# The marker is delimited by a code point that Unicode reserves for internal use.
_NUMBER_MARKER = f"{0xFDD0:c}number{0xFDD0:c}"


def json_object(json_text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON object into a single-element array holding a struct of `fields`.

    The struct is null or has `CORRUPT_RECORD_COLUMN` set unless the input is a JSON object in valid UTF-8.
    """
    schema = build_string_schema(*fields, CORRUPT_RECORD_COLUMN)

    def restore_numbers(record: Column) -> Column:
        needs_reparse = (
            _may_have_reformatted_numbers(record, fields)
            & record[CORRUPT_RECORD_COLUMN].isNull()
        )
        return F.when(
            needs_reparse, _parse_preserving_numbers(json_text, schema)
        ).otherwise(record)

    return F.transform(F.array(_parse(json_text, schema)), restore_numbers)


def parse_json_objects(json_text: Column, fields: Sequence[str]) -> Column:
    """Parse JSON into an array with one struct of `fields` per object, or null if the input `is_malformed`."""
    schema = f"array<struct<{build_string_schema(*fields)}>>"

    def validate_and_restore_numbers(records: Column) -> Column:
        # Partial results that Spark recovers from malformed JSON always contain a null.
        has_null_field = F.exists(
            records,
            lambda record: F.concat(*(record[name] for name in fields)).isNull(),
        )
        needs_reparse = F.exists(
            records, lambda record: _may_have_reformatted_numbers(record, fields)
        )
        restored_records = F.when(
            needs_reparse, _parse_preserving_numbers(json_text, schema)
        ).otherwise(records)
        return F.when(~(has_null_field & is_malformed(json_text)), restored_records)

    # Bind the result to a lambda argument so the JSON is parsed once, not in every branch that references it.
    return F.transform(
        F.array(_parse(json_text, schema)), validate_and_restore_numbers
    )[0]


def is_malformed(json_text: Column) -> Column:
    """Check whether the input is anything other than a JSON object or array of objects in valid UTF-8.

    The schema has no data fields, so Spark cannot return partial results.
    """
    return ~F.exists(
        _parse(
            json_text, f"array<struct<{build_string_schema(CORRUPT_RECORD_COLUMN)}>>"
        ),
        F.isnull,
    ).eqNullSafe(False)


def _parse(json_text: Column, schema: str) -> Column:
    return F.from_json(F.try_validate_utf8(json_text), schema, JSON_OPTIONS)


def _may_have_reformatted_numbers(record: Column, fields: Sequence[str]) -> Column:
    return reduce(
        or_, (record[name].rlike(_MAYBE_REFORMATTED_PATTERN) for name in fields)
    )


def _parse_preserving_numbers(json_text: Column, schema: str) -> Column:
    """Quote and mark every number, extract the fields, then strip the markers. Slow path for the few affected rows."""
    marked = _parse(
        F.regexp_replace(
            json_text,
            _UP_TO_NEXT_NUMBER_PATTERN + _NUMBER_PATTERN,
            f'$1"{_NUMBER_MARKER}$2"',
        ),
        schema,
    )
    return _parse(
        F.regexp_replace(
            F.to_json(marked),
            rf'\\"{_NUMBER_MARKER}([^\\]*+)\\"|{_NUMBER_MARKER}',
            "$1",
        ),
        schema,
    )
