"""Strict JSON payload parsing using built-in Spark functions.

from_json alone is too permissive to decide what to quarantine: it coerces the number 7 to the
string "7" and ignores anything after the closing brace. This module parses each declared field into
a *token* that preserves its JSON type: ':text' for a string, '' for null or missing, and otherwise
the raw value.

Producers nearly always send valid fields in the declared order and without escapes. These payloads
take a fast path, where a single regex both validates and tokenizes them. All other payloads fall
back to from_json and are validated field by field.
"""

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from policylake.functions.text_fields import TIME_PATTERN, DATE_PATTERN
from policylake.schemas import TIME

_SEPARATOR = "\x01"
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken')"""

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_PLAIN_TEXT_PATTERN = r'[^"\\\x00-\x1f]*'
_PLAIN_MEMBER_PATTERN = rf'"{_PLAIN_TEXT_PATTERN}": ?(?:"{_PLAIN_TEXT_PATTERN}"|0|-?[1-9]\d*|null|true|false)'
_PLAIN_OBJECT_PATTERN = (
    rf"\A\{{{_PLAIN_MEMBER_PATTERN}(?:, ?{_PLAIN_MEMBER_PATTERN})*+\}}\z"
)
# Match only dates that are valid in every year, which excludes 29 February.
_VALID_MONTH_DAY_PATTERN = (
    r"(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_VALID_TIMESTAMP_PATTERN = (
    rf"[12]\d\d\d-{_VALID_MONTH_DAY_PATTERN}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)

_FIELD_ERROR_SQL = rf"""CASE
    WHEN token = '' THEN if(field.required, 'missing', NULL)
    WHEN field.kind = 'text' THEN if(startswith(token, ':'), NULL, 'wrong_type')
    WHEN field.kind = 'time' THEN if(token RLIKE r'\A:{DATE_PATTERN}[ T]{TIME_PATTERN}\z'
        AND try_cast(substr(token, 2) AS {TIME}) IS NOT NULL, NULL, 'wrong_type')
    WHEN try_cast(token AS bigint) IS NULL THEN 'wrong_type'
    WHEN bigint(token) < field.least OR bigint(token) > field.greatest THEN 'out_of_range'
    END"""


@dataclass(frozen=True)
class Field:
    """A message schema field. Times are 'yyyy-MM-dd HH:mm:ss' strings, with a space or a 'T'."""

    name: str
    kind: Literal["text", "time", "integer"]
    required: bool = True
    signed: bool = True
    greatest: int = 2**63 - 1

    def value(self, token: str) -> str:
        """Return SQL that converts a valid token to its typed value."""
        text = f"substr({token}, 2)"
        casts = {
            "text": text,
            "time": f"cast({text} AS {TIME})",
            "integer": f"bigint({token})",
        }
        return f"if({token} = '', NULL, {casts[self.kind]})"

    def sure_pattern(self) -> str:
        """Return a regex for a colon and a guaranteed-valid value. Its groups form the token."""
        if self.kind == "integer":
            # A number is below the limit if it is shorter, or as long with a smaller first digit.
            first_digit = int(str(self.greatest)[0])
            exponent = len(str(self.greatest)) - 1
            number_pattern = rf"[1-9]\d*(?<![{first_digit}-9]\d{{{exponent}}})(?<!\d{{{exponent + 2}}})"
            pattern = rf": ?({'-?' if self.signed else ''}{number_pattern}|0)"
        else:
            pattern = rf'(:) ?"({_VALID_TIMESTAMP_PATTERN if self.kind == "time" else _PLAIN_TEXT_PATTERN})"'
        return pattern if self.required else f"(?:{pattern}|: ?null)"

    def as_struct(self) -> str:
        """Return the field's validation rules as a SQL struct."""
        return (
            f"struct('{self.name}' AS name, '{self.kind}' AS kind, {self.required} AS required,"
            f" {-(2**63) if self.signed else 0}L AS least, {self.greatest}L AS greatest)"
        )


def case_by_topic(expressions: Mapping[str, str]) -> str:
    """Return SQL that selects an expression by topic. A single expression applies to all rows."""
    if len(expressions) == 1:
        return next(iter(expressions.values()))
    branches = " ".join(
        f"WHEN '{topic}' THEN {sql}" for topic, sql in expressions.items()
    )
    return f"CASE topic {branches} END"


def parse_payloads(
    messages: DataFrame, schemas: Mapping[str, Sequence[Field]]
) -> DataFrame:
    """Parse each `payload` against its topic's schema, using the last value for duplicate keys.

    Valid messages get a `tokens` array with one token per field. Invalid ones get a `reason`:
    'not_object', or 'missing', 'wrong_type' or 'out_of_range' with the first invalid `field_name`.
    """
    fast_tokens = case_by_topic(
        {topic: _fast_parse_sql(fields) for topic, fields in schemas.items()}
    )
    fast_result = _parse_result_sql(f"split(_cut, '{_SEPARATOR}')", "NULL", "NULL")
    fallback_result = case_by_topic(
        {topic: _full_parse_sql(fields) for topic, fields in schemas.items()}
    )
    # The generator blocks predicate pushdown, which would parse the payload a second time.
    return messages.selectExpr("*", f"{fast_tokens} AS _cut").selectExpr(
        "* EXCEPT (_cut)",
        f"inline(if(_cut != payload, array({fast_result}), {fallback_result}))",
    )


def field_names_sql() -> str:
    """Return SQL for the distinct top-level keys in `payload`; null if not exactly one object."""
    parsed_keys = _extract_from_object_sql(
        "map<string, string>", "transform(map_keys(found), n -> substr(n, 2))"
    )
    is_plain_object = f"payload RLIKE r'{_PLAIN_OBJECT_PATTERN}'"
    return f"array_distinct(if({is_plain_object}, json_object_keys(payload), {parsed_keys}[0]))"


def _parse_result_sql(tokens: str, reason: str, field_name: str) -> str:
    return f"named_struct('tokens', {tokens}, 'reason', {reason}, 'field_name', {field_name})"


def _fast_parse_sql(fields: Sequence[Field]) -> str:
    """Return SQL that turns a fast-path payload into delimited tokens, leaving others unchanged."""
    group_numbers = itertools.count(1)
    tokens = (
        "".join(
            f"${next(group_numbers)}"
            for _ in range(re.compile(field.sure_pattern()).groups)
        )
        for field in fields
    )
    members = ", ?".join(f'"{field.name}"{field.sure_pattern()}' for field in fields)
    declared_names = "|".join(field.name for field in fields)
    extra_members = rf'(?:, ?(?!"(?:{declared_names})"){_PLAIN_MEMBER_PATTERN})*+'
    pattern = rf"\A\{{{members}{extra_members}\}}\z"
    return f"regexp_replace(payload, r'{pattern}', '{_SEPARATOR.join(tokens)}')"


def _full_parse_sql(fields: Sequence[Field]) -> str:
    """Return SQL that parses and validates any payload, yielding a single-element result array."""
    struct_fields = ", ".join(f"`:{field.name}`: string" for field in fields)
    token_exprs = ", ".join(f"coalesce(found.`:{field.name}`, '')" for field in fields)
    tokens = _extract_from_object_sql(
        f"struct<{struct_fields}, seal: string>", f"array({token_exprs})"
    )
    rules = f"array({', '.join(field.as_struct() for field in fields)})"
    field_result = _parse_result_sql("NULL", _FIELD_ERROR_SQL, "field.name")
    field_results = f"zip_with(tokens, {rules}, (token, field) -> {field_result})"
    first_error = (
        f"get(filter({field_results}, verdict -> verdict.reason IS NOT NULL), 0)"
    )
    default_result = _parse_result_sql(
        "tokens", "if(tokens IS NULL, 'not_object', NULL)", "NULL"
    )
    return f"transform({tokens}, tokens -> coalesce({first_error}, {default_result}))"


def _extract_from_object_sql(data_type: str, value_sql: str) -> str:
    """Return SQL for a single-element array: `value_sql` over the parsed object `found`, or null.

    Every string in the payload, including keys, is first prefixed with a colon. This distinguishes
    strings from other types and prevents a payload from forging the unprefixed `seal` sentinel
    appended to it. The sentinel parses as the second item only if the payload is exactly one
    complete JSON value.
    """
    prefixed = f"""regexp_replace(payload, r'{_JSON_STRING_PATTERN}', '":$1"')"""
    with_sentinel = f"""concat('{{"items":[', {prefixed}, ',{{"seal":1}}]}}')"""
    parsed = f"from_json({with_sentinel}, 'items array<{data_type}>, broken string', {_STRICT_JSON_OPTIONS})"
    is_well_formed = (
        "parsed.broken IS NULL AND get(parsed.items, 1)['seal'] IS NOT NULL"
    )
    # Binding a value to a lambda variable evaluates it once, however often it is referenced.
    object_sql = f"transform(array({parsed}), parsed -> if({is_well_formed}, get(parsed.items, 0), NULL))"
    return f"transform({object_sql}, found -> if(found IS NULL, NULL, {value_sql}))"
