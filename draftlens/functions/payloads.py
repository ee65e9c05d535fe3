"""Strict parsing of the match service's JSON payloads. Only three fields are extracted.

``from_json`` with a typed schema is fast, but it coerces the number 5 to the hero name "5" and drops the
whole player list if one player is malformed. The few payloads that may be affected by either problem are
reparsed as variants, which preserve JSON types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    exists,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from draftlens.functions.columns import let

_PAYLOAD_SCHEMA = "start_time: BIGINT, radiant_win: BOOLEAN, players: ARRAY<STRUCT<hero_name: STRING>>"
_NON_STRING_JSON_PATTERN = r"^(?:[-0-9\[{]|true$|false$)"
_ESCAPED_QUOTE_OR_OTHER_ESCAPE = r'\\(?:"|u0022)|(\\.)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_payload(payload: Column) -> Column:
    """Parse a payload into a ``(start_time, radiant_win, heroes)`` struct.

    A field is null if it is missing, null or has the wrong JSON type. All three are null unless the
    payload is exactly one complete JSON object. ``heroes`` contains the lowercased hero names in player
    order, with a null for any player without one.
    """

    def convert_or_reparse(match: Column) -> Column:
        names = match["players"]["hero_name"]
        needs_reparse = match.isNull() | exists(
            names, lambda name: name.rlike(_NON_STRING_JSON_PATTERN)
        )
        typed_result = _build_payload_struct(
            match["start_time"], match["radiant_win"], transform(names, lower)
        )
        return when(needs_reparse, _parse_with_variants(payload)).otherwise(
            typed_result
        )

    return let(_parse_strict(payload, _PAYLOAD_SCHEMA), convert_or_reparse)


def _parse_strict(payload: Column, fields: str) -> Column:
    """Parse the payload as a struct of ``fields``, or return null if it is malformed or does not match the schema."""

    # from_json ignores anything after the first value, so wrap the payload in an array between two sentinels.
    # They carry the payload's hash, so it cannot forge them, and land at indices 0 and 2 only if it is a single value.
    def parse_with_sentinels(payload_hash: Column) -> Column:
        sentinel = concat(lit('{"_seal":"'), payload_hash, lit('"}'))
        wrapped_json = concat(
            lit('{"items":['),
            sentinel,
            lit(","),
            payload,
            lit(","),
            sentinel,
            lit("]}"),
        )
        parsed = from_json(
            wrapped_json,
            f"items ARRAY<STRUCT<{fields}, _seal: STRING>>, malformed STRING",
            _STRICT_JSON_OPTIONS,
        )

        def unwrap(envelope: Column) -> Column:
            before, match, after = (get(envelope["items"], index) for index in range(3))
            return when(
                envelope["malformed"].isNull()
                & (before["_seal"] == payload_hash)
                & (after["_seal"] == payload_hash),
                match,
            )

        return let(parsed, unwrap)

    return let(xxhash64(payload).cast("string"), parse_with_sentinels)


def _parse_with_variants(payload: Column) -> Column:
    """Parse only the required fields as variants, because a variant rejects duplicate keys at any depth."""

    def parse_players(json_text: Column) -> Column:
        return _parse_strict(json_text, "players: ARRAY<STRING>")["players"]

    # Players are parsed as raw JSON text. With escaped quotes removed, a string cannot be mistaken for an object.
    stripped_players = parse_players(
        regexp_replace(payload, _ESCAPED_QUOTE_OR_OTHER_ESCAPE, "$1")
    )
    heroes = zip_with(
        parse_players(payload),
        stripped_players,
        lambda player, stripped: when(
            stripped.contains('"'), _extract_hero_name(player)
        ),
    )
    return let(
        _parse_strict(payload, "start_time: VARIANT, radiant_win: VARIANT"),
        lambda match: _build_payload_struct(
            _cast_if_type(match["start_time"], "BIGINT"),
            _cast_if_type(match["radiant_win"], "BOOLEAN"),
            heroes,
        ),
    )


def _build_payload_struct(
    start_time: Column, radiant_win: Column, heroes: Column
) -> Column:
    return struct(
        start_time.alias("start_time"),
        radiant_win.alias("radiant_win"),
        heroes.alias("heroes"),
    )


def _extract_hero_name(player: Column) -> Column:
    name = from_json(player, "hero_name VARIANT")["hero_name"]
    return lower(let(name, lambda value: _cast_if_type(value, "STRING")))


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return when(schema_of_variant(value) == sql_type, value.cast(sql_type))
