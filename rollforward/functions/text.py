"""Parsers for free-text fields in raw feeds: clock times, codes, hostnames, URLs and JSON."""

from __future__ import annotations

import json
import secrets
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Generated randomly so that a payload cannot spoof the end of the wrapper array it is parsed in.
_SENTINEL = secrets.token_hex(12)


def parse_minutes(clock: Column) -> Column:
    """Parse ``M`` or ``M:SS`` into minutes rounded to two decimal places. Return null for any other format."""
    minutes = substring_index(clock, ":", 1).try_cast("double")
    seconds = when(
        clock.contains(":"), substring_index(clock, ":", -1).try_cast("double")
    ).otherwise(0.0)
    return when(clock.rlike(r"^\d+(:\d+)?\z"), F.round(minutes + seconds / 60, 2))


def contains_code(text: Column, code: str) -> Column:
    """Check whether ``text`` contains ``code`` (case-sensitive). Return false for null text."""
    return coalesce(text.contains(code), lit(False))


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, following hostname rules, so that Unicode homoglyphs remain distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def site_of(host: Column) -> Column:
    """Return the last two labels of a hostname in lowercase."""
    return ascii_lower(substring_index(host, ".", -2))


def link_host(link: Column) -> Column:
    """Extract the lowercased host after a URL's first ``://``, or null if there is none."""
    return nullif(ascii_lower(regexp_extract(link, "://([^/:?#]*)", 1)), lit(""))


def parse_json_fields(text: Column, fields: Sequence[str]) -> Column:
    """Parse the given JSON fields into a struct of strings. Return null unless ``text`` is exactly one JSON object.

    ``from_json`` stops at the first complete value and ignores what follows. Wrapping the text in an array that
    must end with a sentinel rejects such trailing content without a second parse.
    """
    schema = ArrayType(
        StructType([StructField(field, StringType()) for field in fields])
    )
    wrapped = concat(lit("["), text, lit(f",{json.dumps({fields[0]: _SENTINEL})}]"))

    def unwrap_object(elements: Column) -> Column:
        return when(get(elements, 1)[fields[0]] == _SENTINEL, get(elements, 0))

    # Bind the parsed value to a lambda variable so that referencing it twice doesn't parse it twice.
    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_object
    )[0]
