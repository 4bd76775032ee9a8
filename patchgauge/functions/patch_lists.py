"""Parse patch-list cells without evaluating them as code.

A cell contains a Python list literal, such as ``[{'KBId': 'KB1', 'State': 'Failed'}]``. It is well formed
if it is a single list made of dicts, lists, strings, numbers, ``None``, ``True``, ``False`` and
``datetime.datetime(...)``. Each top-level dict is a patch. Null and blank cells are treated as empty lists.

These cells make up most of the inventory by size, so each is parsed by the cheapest method that gives an
exact result. Lists in the scanner's standard layout take a fast path: one anchored regex validates them and
fields are extracted directly. All others are tokenized, converted to JSON and validated by ``from_json``.

The expressions are built as SQL strings because they are deeply nested and generated for three columns at
once, so the functions take a column name rather than a ``Column``.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchgauge.functions.text import (
    DECIMAL_PATTERN,
    to_sql_literal,
    full_match_pattern,
)

# Maps each parsed struct field to its case-sensitive key in the source dict.
PATCH_KEYS = {
    "kb_id": "KBId",
    "title": "Title",
    "severity": "Severity",
    "patch_state": "State",
}

_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}|[^xuU])"
_SINGLE_QUOTED = rf"'(?:[^'\\\r\n]++|{_ESCAPE})*+'"
_STRING_LITERAL = rf'{_SINGLE_QUOTED}|"(?:[^"\\\r\n]++|{_ESCAPE})*+"'
_UNESCAPED_STRING = r"'[^'\\\r\n]*+'"

# Standard patch layout: these keys in this order, followed by the timestamp. No value can contain a quote
# followed by a colon, so a key pattern never matches inside a value.
_STANDARD_VALUE_PATTERNS = {
    "Title": rf"""{_SINGLE_QUOTED}|"(?:[^"'\\\r\n]++|'(?!:)|{_ESCAPE})*+\"""",
    "KBId": _UNESCAPED_STRING,
    "Classification": _UNESCAPED_STRING,
    "Severity": f"{_UNESCAPED_STRING}|None",
    "State": r"'\w*+'",
}
_STANDARD_TIMESTAMP = r"'InstalledTime': datetime\.datetime\([0-9, ]++tzinfo=\w++\(\)\)"


def _standard_entry_pattern(key: str) -> str:
    return f"'{key}': (?:{_STANDARD_VALUE_PATTERNS[key]}), "


def _nested_parentheses_pattern(depth: int) -> str:
    nested = f"|{_nested_parentheses_pattern(depth - 1)}" if depth > 1 else ""
    return rf"""\((?:[^()'"]++|'[^']*+'|"[^"]*+"{nested})*+\)"""


_STANDARD_LIST = rf"\A\[(?:\{{{''.join(map(_standard_entry_pattern, _STANDARD_VALUE_PATTERNS))}{_STANDARD_TIMESTAMP}\}}(?:, ?|(?=\])))*+\]\z"
# Time zones add nested calls, e.g. datetime.datetime(..., tzinfo=datetime.timezone(datetime.timedelta(0))).
_TIMESTAMP = rf"datetime\.datetime{_nested_parentheses_pattern(4)}"
# At the first invalid token, the fallback branch consumes the rest of the cell and leaves the capture group empty.
_TOKEN = rf"[ \t\r\n\f]*+(?:([\[\]{{}},:]|{_STRING_LITERAL}|{_TIMESTAMP}|{DECIMAL_PATTERN}|None|True|False)|(?s:.++))"
_EMPTY_LIST = full_match_pattern(r"(?:\[ *+\])?")
_BRACKETED_LIST = full_match_pattern(r"(?s:(\[.*\]))")
_TRAILING_COMMA = r",(?=[\]}])(?<![\[{,],)"


def parse_patches(col_name: str) -> Column:
    """Parse a cell into ``array<struct<element_no, kb_id, title, severity, patch_state>>``, or null if malformed.

    ``element_no`` is the 1-based position among all list elements. A field is null if it is missing or not a string.
    """
    col_sql = f"`{col_name}`"
    return _dispatch_by_layout(
        col_sql,
        "array()",
        _parse_standard_patches_sql(col_sql),
        _parse_generic_patches_sql(col_sql, PATCH_KEYS),
    )


def is_malformed(col_name: str) -> Column:
    """Check whether the cell contains text that is not a well-formed list. The result is never null."""
    col_sql = f"`{col_name}`"
    return _dispatch_by_layout(
        col_sql, "false", "false", f"{_json_elements_sql(col_sql, ())} IS NULL"
    )


def count_in_state(col_name: str, state: str) -> Column:
    """Count the patches in ``state``, ignoring case and surrounding whitespace; null if the cell is malformed."""
    col_sql = f"`{col_name}`"
    standard_sql = (
        f"regexp_count({col_sql}, {to_sql_literal(_standard_state_pattern(state))})"
    )
    return _dispatch_by_layout(
        col_sql,
        "0L",
        standard_sql,
        f"array_size({_filter_by_state_sql(_parse_generic_patches_sql(col_sql, ['patch_state']), state)})",
    )


def count_parsed_in_state(col_name: str, state: str) -> Column:
    """Like ``count_in_state``, but for a column already parsed by ``parse_patches``."""
    return F.expr(f"bigint(array_size({_filter_by_state_sql(f'`{col_name}`', state)}))")


def kb_ids_in_state(col_name: str, state: str) -> Column:
    """Return the string ``KBId`` of each patch in ``state``, including duplicates; null if the cell is malformed."""
    col_sql = f"`{col_name}`"
    standard_pattern = f"'KBId': '([^']*+)', {_standard_entry_pattern('Classification')}{_standard_entry_pattern('Severity')}{_standard_state_pattern(state)}"
    generic_sql = f"array_compact(({_filter_by_state_sql(_parse_generic_patches_sql(col_sql, ['kb_id', 'patch_state']), state)}).kb_id)"
    return _dispatch_by_layout(
        col_sql, "array()", _extract_all_sql(col_sql, standard_pattern), generic_sql
    )


def _dispatch_by_layout(
    col_sql: str, empty_sql: str, standard_sql: str, generic_sql: str
) -> Column:
    return F.expr(f"""CASE
        WHEN {col_sql} IS NULL OR {col_sql} = '[]' THEN {empty_sql}
        WHEN {col_sql} RLIKE {to_sql_literal(_STANDARD_LIST)} THEN {standard_sql}
        WHEN {col_sql} RLIKE {to_sql_literal(_EMPTY_LIST)} THEN {empty_sql}
        ELSE {generic_sql} END""")


def _extract_all_sql(text_sql: str, pattern: str) -> str:
    return f"regexp_extract_all({text_sql}, {to_sql_literal(pattern)}, 1)"


def _standard_state_pattern(state: str) -> str:
    return f"'State': '(?i:{re.escape(state)})'"


def _filter_by_state_sql(patches_sql: str, state: str) -> str:
    return f"filter({patches_sql}, patch -> patch.patch_state RLIKE {to_sql_literal(full_match_pattern(f'(?i:{re.escape(state)})'))})"


def _parse_standard_patches_sql(col_sql: str) -> str:
    """Build SQL that parses a cell in the standard layout, where every patch has each key exactly once."""
    titles = _extract_all_sql(col_sql, f"'Title': ({_STRING_LITERAL})")
    kb_ids, states = (
        _extract_all_sql(col_sql, f"'{key}': '([^']*+)'") for key in ("KBId", "State")
    )
    severities = _extract_all_sql(col_sql, "'Severity': ('[^']*+'|None)")
    return f"""transform(arrays_zip({kb_ids}, {titles}, {severities}, {states}), (found, i) -> named_struct(
        'element_no', i + 1,
        'kb_id', found.`0`,
        'title', {_unescape_literal_sql("found.`1`")},
        'severity', if(found.`2` = 'None', NULL, replace(found.`2`, '\\'', '')),
        'patch_state', found.`3`))"""


def _parse_generic_patches_sql(col_sql: str, fields: Collection[str]) -> str:
    """Build SQL that parses the given patch fields from any layout. ``unhex`` returns null for non-string values."""
    hex_keys = {
        field: f"`{PATCH_KEYS[field].encode().hex().upper()}`" for field in fields
    }
    schema = ", ".join(f"{key} string" for key in hex_keys.values())
    struct_args = ", ".join(
        f"'{field}', string(unhex(entry.{key}))" for field, key in hex_keys.items()
    )
    parse_dict_sql = f"if(startswith(json, '{{'), from_json(json, '{schema}'), NULL)"
    return f"""array_compact(transform(
        transform({_json_elements_sql(col_sql, fields)}, json -> {parse_dict_sql}),
        (entry, i) -> if(entry IS NULL, NULL, named_struct('element_no', i + 1, {struct_args}))))"""


def _json_elements_sql(col_sql: str, fields: Collection[str]) -> str:
    """Build SQL that converts each list element to a JSON string, or returns null if the cell is malformed.

    Strings are hex-encoded so their contents cannot be mistaken for JSON syntax; all other scalars become "-".
    ``from_json`` stops after the first value, so a sentinel is appended to detect trailing text after the list.
    """
    list_sql = f"regexp_extract({col_sql}, {to_sql_literal(_BRACKETED_LIST)}, 1)"
    json_sql = f"""
        array_join(transform({_extract_all_sql(_prune_fields_sql(list_sql, fields), _TOKEN)}, token -> CASE
            WHEN token = '' THEN '!'
            WHEN contains('[]{{}},:', token) THEN token
            WHEN startswith(token, '\\'') OR startswith(token, '"')
                THEN concat('"', hex({_unescape_literal_sql("token")}), '"')
            ELSE '"-"' END), '')"""
    with_sentinel_sql = f"concat('[', regexp_replace({json_sql}, {to_sql_literal(_TRAILING_COMMA)}, ''), ',[0]]')"
    parsed_sql = f"from_json({with_sentinel_sql}, 'array<array<string>>')"
    return f"get(get(filter(array({parsed_sql}), parts -> get(parts, 1) = array('0')), 0), 0)"


def _prune_fields_sql(text_sql: str, fields: Collection[str]) -> str:
    """Build SQL that prunes standard patches to ``fields``, as most non-standard lists have just one irregular element.

    String literals outside those patches are also matched and preserved, so that no match starts inside a string.
    """
    selected_keys = [PATCH_KEYS[field] for field in fields]
    entries_pattern = "".join(
        (
            f"({_standard_entry_pattern(key)})"
            if key in selected_keys
            else _standard_entry_pattern(key)
        )
        for key in _STANDARD_VALUE_PATTERNS
    )
    pattern = rf"(\{{){entries_pattern}{_STANDARD_TIMESTAMP}(\}})|({_STRING_LITERAL})"
    replacement = "".join(f"${i + 1}" for i in range(len(selected_keys) + 3))
    return f"regexp_replace({text_sql}, {to_sql_literal(pattern)}, '{replacement}')"


def _unescape_literal_sql(literal_sql: str) -> str:
    """Build SQL that strips the quotes from a string literal and decodes its backslash escapes."""
    unquoted_sql = f"substr({literal_sql}, 2, length({literal_sql}) - 2)"
    segments_sql = _extract_all_sql(unquoted_sql, rf"([^\\]++|{_ESCAPE})")
    return rf"""
        if(NOT contains({literal_sql}, '\\'), {unquoted_sql}, array_join(transform({segments_sql}, piece -> CASE
            WHEN NOT startswith(piece, '\\') THEN piece
            WHEN substr(piece, 2) IN ('\\', '\'', '"') THEN substr(piece, 2)
            WHEN piece RLIKE '^.[abtnvfr]' THEN char(6 + instr('abtnvfr', substr(piece, 2)))
            WHEN piece RLIKE '^.(u|U0000)(?i:d[89a-f])' THEN '\uFFFD'
            WHEN piece RLIKE '^.[xuU]' THEN decode(unhex('0000FEFF' || lpad(substr(piece, 3), 8, '0')), 'UTF-32')
            WHEN piece RLIKE '^.[0-7]' THEN decode(unhex(lpad(conv(substr(piece, 2), 8, 16), 4, '0')), 'UTF-16BE')
            WHEN substr(piece, 2) = '\n' THEN ''
            ELSE piece END), ''))"""
