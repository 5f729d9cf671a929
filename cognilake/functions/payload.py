"""Parsing of the per-play trial payload (a JSON array of trial objects).

The payload is parsed once to ``array<map<string,string>>``.  Keys are matched without
regard to case (``RT`` is ``rt``), "key absent" stays distinct from "value null", and
numbers stored as strings are read as numbers.  The typed trial array that results stays
nested in the play row, so per-play scores are computed with higher-order array functions
in the same task that parsed the row: scoring never shuffles trials.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Trial fields read from the payload and their Spark types.
TRIAL_FIELDS: list[tuple[str, str]] = [
    ("rt", "double"), ("acc", "int"), ("resp", "string"), ("cresp", "string"), ("device", "string"),
    ("cond", "string"), ("type", "string"), ("level", "double"), ("ssd", "double"), ("err", "double"),
    ("setsize", "int"), ("a", "double"), ("b", "double"), ("score", "double"), ("status", "string"),
]

PAYLOAD_TYPE = "array<map<string,string>>"


def payload_array(col: str | Column = "game_data") -> Column:
    """Array with the parsed payload as its only element; that is null when the text is null, not valid JSON, or
    not an array of objects.

    The text is read as the first element of an outer array and a marker follows as the second, as the parser would overlook
    text or brackets after it.  Explode the array to parse each row once, however often later steps name the result.
    """
    text = F.col(col) if isinstance(col, str) else col
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    outer = F.from_json(F.concat(F.lit("["), text, F.lit(',[{"end":""}]]')), f"array<{PAYLOAD_TYPE}>", strict)

    def checked(found: Column) -> Column:
        trials, whole = F.get(found, 0), (F.size(found) == 2) & (F.size(F.get(found, 1)) == 1)
        return F.when(whole & F.forall(trials, lambda m: m.isNotNull()), trials)
    return F.transform(F.array(outer), checked)


def parse_payload(col: str | Column = "game_data") -> Column:
    """The parsed payload; null when the text is null, not valid JSON, or not an array of objects."""
    return F.get(payload_array(col), 0)


def parse_status(text: Column, parsed: Column) -> Column:
    """'missing' (null text), 'invalid' (not a JSON array of objects), 'empty' or 'ok'."""
    return (F.when(text.isNull(), F.lit("missing"))
            .when(parsed.isNull(), F.lit("invalid"))
            .when(F.size(parsed) == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def _typed(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return text
    number = text.try_cast("double")
    if dtype == "int":
        return F.when(number == F.floor(number), number.try_cast("int"))
    return number


def typed_trials(parsed: Column, fields: list[str] | None = None) -> Column:
    """``array<struct<trial_no, rt, acc, ...>>`` with one element per trial, in play order.

    Of keys that differ only in case, the first counts.  ``fields`` limits the fields read.
    """
    wanted = [f for f in TRIAL_FIELDS if fields is None or f[0] in fields]

    def one(m: Column, i: Column) -> Column:
        # As the element of an array, the lower-cased keys are made once for all fields.
        keys = F.array(F.transform(F.map_keys(m), F.lower))
        read = lambda k: F.struct((i + 1).alias("trial_no"), *[
            _typed(F.get(F.map_values(m), F.nullif(F.array_position(k, name), F.lit(0)).cast("int") - 1), dtype).alias(name)
            for name, dtype in wanted])
        return F.get(F.transform(keys, read), 0)
    return F.transform(parsed, one)


def trial_keys(parsed: Column) -> Column:
    """Distinct lower-cased keys over all trials of a play."""
    return F.array_distinct(F.flatten(F.transform(parsed, lambda m: F.transform(F.map_keys(m), F.lower))))
