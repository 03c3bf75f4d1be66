"""Parsing of current-weather replies.

A reply succeeds when the HTTP status is 2xx and the body is a JSON object whose
``current`` object holds all four measure keys; a JSON null counts as present.
Anything else (no reply, error status, text that is not JSON, a missing
``current`` or key) falls back to four NULL measures. Parsing never fails.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from firelake.schemas import CURRENT_FIELDS, SOURCE_FALLBACK, SOURCE_OK

_CURRENT_DDL = ", ".join(f"{key} double" for key, _ in CURRENT_FIELDS)


def _holds_object(body: Column, path: str) -> Column:
    """True when the whole body is JSON and holds an object at ``path``.

    The parser stops after one value. Text behind that value can't be valid both
    in an array and in an object, so the body is parsed inside each.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    kind = F.schema_of_variant(F.try_variant_get(in_object, path, "variant"))
    return F.coalesce(in_array.isNotNull() & kind.startswith("OBJECT"), F.lit(False))


def current_object(body: Column | str) -> Column:
    """The ``current`` object as JSON text, NULL when the body has none or is not JSON."""
    b = F.col(body) if isinstance(body, str) else body
    return F.when(_holds_object(b, "$.body.current"), F.get_json_object(b, "$.current"))


def body_is_object(body: Column | str) -> Column:
    """True when the whole body is a JSON object."""
    return _holds_object(F.col(body) if isinstance(body, str) else body, "$.body")


def current_keys_present(current: Column) -> Column:
    """True when the current object lists all four measure keys."""
    keys = F.json_object_keys(current)
    present = [F.array_contains(keys, key) for key, _ in CURRENT_FIELDS]
    out = present[0]
    for p in present[1:]:
        out = out & p
    return F.coalesce(out, F.lit(False))


def status_ok(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def reply_columns(status: Column | str = "http_status", body: Column | str = "body") -> list[Column]:
    """The four measures and ``fonte`` of one attempt, as named columns."""
    cur = current_object(body)
    ok = status_ok(status) & body_is_object(body) & current_keys_present(cur)
    parsed = F.from_json(cur, _CURRENT_DDL)
    cols = [F.when(ok, parsed[key]).alias(measure) for key, measure in CURRENT_FIELDS]
    cols.append(F.when(ok, F.lit(SOURCE_OK)).otherwise(F.lit(SOURCE_FALLBACK)).alias("fonte"))
    return cols


def reply_category(status: Column | str = "http_status", body: Column | str = "body") -> Column:
    """First matching shape of a reply, for drift and failure monitoring."""
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    cur = current_object(b)
    cur_is_object = F.coalesce(F.json_object_keys(cur).isNotNull(), F.lit(False))
    parsed = F.from_json(cur, _CURRENT_DDL)
    any_null = None
    for key, _ in CURRENT_FIELDS:
        cond = parsed[key].isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return (
        F.when(s.isNull(), "no_reply")
        .when(~status_ok(s), "error_status")
        .when(~body_is_object(b), "not_json")
        .when(~cur_is_object, "missing_current")
        .when(~current_keys_present(cur), "missing_key")
        .when(any_null, "null_value")
        .otherwise("complete")
    )
