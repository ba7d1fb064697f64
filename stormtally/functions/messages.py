"""Strict decoding of the JSON messages on the incident and report topics.

A message is accepted only when its value is a JSON object whose field names
are all known.  Incident fields must be strings or null; report measures
that are not numbers become NULL and flags that are not booleans become
false.  Every check runs inside the JVM on Spark's variant type: the text is
parsed once with ``try_parse_json`` and inspected with ``schema_of_variant``,
so a bad message yields a reject reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormtally.functions.conditions import FLAGS

INCIDENT_FIELDS = ("id", "date", "primaryType", "locationDescription")
REPORT_FIELDS = ("temperature", "visibility", "clear") + FLAGS
REPORT_MEASURES = ("temperature", "visibility")

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Type signature (``schema_of_variant``) of an acceptable incident message:
# an object whose every field is a known name with a STRING or NULL value.
# Checking one signature string keeps the common case inside whole-stage
# codegen; only messages failing it go through the per-field checks.
_INCIDENT_SIGNATURE = (r"^OBJECT<(?:(?:id|date|primaryType|locationDescription): (?:STRING|VOID)(?:, |>$))*"
                       r"(?:>$)?$")

# Text of an incident message as producers write it: the known fields in their order,
# each at most once, with plain strings or null.  It needs no parsing to be accepted.
# Any other text, such as one with escapes or very long values, may still be.
_PLAIN_TEXT = r'(?:"[^"\\\x00-\x1f]{0,9999}"|null)'
_PLAIN_INCIDENT = (r"^\{" + "".join(rf'(?:"{name}": ?{_PLAIN_TEXT}(?:, ?(?=")|(?=\}})))?' for name in INCIDENT_FIELDS)
                   + r"\}\z")

# Signature of a report whose fields are all known and of scalar types.
_SCALAR = r"[A-Z_]+(?:\(\d+,\d+\))?"
_REPORT_SIGNATURE = (r"^OBJECT<(?:(?:temperature|visibility|clear|fog|rain|snow|hail|thunder|tornado): "
                     + _SCALAR + r"(?:, |>$))*(?:>$)?$")
_NUMBER_SIG = r"(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))"


def _field_has_type(signature: Column, field: str, types: str) -> Column:
    return signature.rlike(r"(?:<|, )" + field + ": " + types + r"(?:, |>)")


def _fields(parsed: Column) -> Column:
    """Map of field name to variant value, NULL unless the JSON is an object."""
    return F.try_variant_get(parsed, "$", "map<string,variant>")


def _vtype(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v), F.lit("VOID"))


def _unknown_field(fields: Column, allowed: tuple[str, ...]) -> Column:
    names = F.array(*[F.lit(n) for n in allowed])
    return F.exists(F.map_keys(fields), lambda k: ~F.array_contains(names, k))


def reject_reason(value: Column, kind: str, parsed: Column | None = None) -> Column:
    """First failing check of a message: null, not_json, unknown_field, bad_type."""
    parsed = F.try_parse_json(value) if parsed is None else parsed
    fields = _fields(parsed)
    allowed = INCIDENT_FIELDS if kind == "incident" else REPORT_FIELDS
    reason = (F.when(value.isNull(), F.lit("null"))
              .when(fields.isNull(), F.lit("not_json"))
              .when(_unknown_field(fields, allowed), F.lit("unknown_field")))
    if kind == "incident":
        bad_type = F.exists(F.map_values(fields), lambda v: ~_vtype(v).isin("STRING", "VOID"))
        reason = reason.when(bad_type, F.lit("bad_type"))
    return reason


def with_reject_reason(messages: DataFrame, kind: str, value: str = "value") -> DataFrame:
    parsed = messages.withColumn("_v", F.try_parse_json(value))
    return parsed.withColumn("reason", reject_reason(F.col(value), kind, F.col("_v"))).drop("_v")


def incident_accepted(value: Column, parsed: Column) -> Column:
    """True for an acceptable incident message (plain text first, then the fast signature test)."""
    fast = F.coalesce(F.schema_of_variant(parsed).rlike(_INCIDENT_SIGNATURE), F.lit(False))
    return (F.when(value.rlike(_PLAIN_INCIDENT), F.lit(True)).when(fast, F.lit(True))
            .otherwise(reject_reason(value, "incident", parsed).isNull()))


def _decode(messages: DataFrame, kind: str, keep: tuple[str, ...]) -> DataFrame:
    # The text is parsed once into a variant column; the checks are read from it.
    parsed = messages.select(*keep, "value", F.try_parse_json("value").alias("_v"))
    if kind == "incident":
        accepted = parsed.where(incident_accepted(F.col("value"), F.col("_v")))
        # json_tuple reads all fields at once; later filters use them without parsing again.
        return accepted.select(*keep, F.json_tuple("value", *INCIDENT_FIELDS).alias(
            "id", "crime_date", "primary_type", "location_description"))
    # Reports: the type signature of a message decides acceptance and field
    # types in one pass; only signatures with nested values take the
    # per-field checks.
    sig = parsed.withColumn("_sig", F.schema_of_variant("_v"))
    fast = F.coalesce(F.col("_sig").rlike(_REPORT_SIGNATURE), F.lit(False))
    accepted = F.when(fast, F.lit(True)).otherwise(reject_reason(F.col("value"), "report", F.col("_v")).isNull())
    out: dict[str, Column] = {}
    for m in REPORT_MEASURES:
        out[m] = F.when(_field_has_type(F.col("_sig"), m, _NUMBER_SIG),
                        F.try_variant_get("_v", f"$.{m}", "double"))
    flags = {f: F.coalesce(F.when(_field_has_type(F.col("_sig"), f, "BOOLEAN"),
                                  F.try_variant_get("_v", f"$.{f}", "boolean")), F.lit(False))
             for f in FLAGS}
    any_flag = None
    for c in flags.values():
        any_flag = c if any_flag is None else (any_flag | c)
    out["clear"] = ~any_flag
    out.update(flags)
    return sig.where(accepted).select(*keep, *[c.alias(n) for n, c in out.items()])


def decode_incidents(messages: DataFrame, keep: tuple[str, ...] = ("seq", "arrived_at")) -> DataFrame:
    """Accepted incident messages as typed rows (works on batch and streaming frames)."""
    return _decode(messages, "incident", keep)


def decode_reports(messages: DataFrame,
                   keep: tuple[str, ...] = ("station", "seq", "arrived_at")) -> DataFrame:
    """Accepted report messages as typed rows (works on batch and streaming frames)."""
    return _decode(messages, "report", keep)


def rejected(messages: DataFrame, kind: str) -> DataFrame:
    """Messages that cannot be decoded, with stream name and reason."""
    return (with_reject_reason(messages, kind)
            .where(F.col("reason").isNotNull())
            .select(F.lit(kind).alias("stream"), "seq", "arrived_at", "value", "reason"))
