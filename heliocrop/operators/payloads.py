"""Archive bodies → judged payloads → flat hourly and daily rows.

One body is a JSON object of about 1 MB: an ``hourly`` section of parallel
arrays (``time`` and one per measure), a ``daily`` section (``time``,
``sunrise``, ``sunset``, ``daylight_duration``) and a units map for each.

Each well-formed body is parsed exactly once.  ``decode`` is a single strict
``from_json`` of the body in an array between two markers, so that trailing
text, a second body or text that closes the array is an error; every check and
the flattening read that one struct.  Only a body the typed layout cannot hold is looked at again: a strict
parser tells invalid JSON from a valid object with odd values, whose good array
elements are kept while text in number arrays becomes null.  A body with more
arrays than the known variables has them counted by name for the length check.
Filtering on the verdict *after* decoding would let the
optimizer copy ``from_json`` into the pushed-down filter and parse every body
again, so the flattening uses a generator over ``when(accepted, rows)``
instead: rejected bodies simply generate no rows.

Checks, in order; the first failing one is the reason:

``empty``           body null, only white space, JSON ``null`` or ``{}``
``malformed``       not valid JSON, or valid JSON that is not an object
``missing_section`` ``hourly`` or ``daily`` absent or not an object
``missing_units``   ``hourly_units`` or ``daily_units`` absent or not an object
``no_rows``         ``hourly.time`` absent, not an array or empty
``ragged``          the arrays of ``hourly`` (or of ``daily``) differ in length
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from heliocrop.schemas import (
    DAILY_VARIABLES,
    HOURLY_MEASURES,
    INTEGER_MEASURES,
    PAYLOAD,
    unit_column,
)

REASONS = ("empty", "malformed", "missing_section", "missing_units", "no_rows", "ragged")

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_SPACE = " \t\n\r"
_JSON_TEXT = r'"(?:[^"\\]|\\.)*"'
_WRAPPED = StructType([StructField("b", ArrayType(PAYLOAD)), StructField("_corrupt_record", StringType())])
_BY_NAME = "hourly map<string, string>, hourly_units map<string, string>, daily map<string, string>, daily_units map<string, string>"


#: Stands before and after the body in the array; one is missing if the body itself closed the array.
_MARKER = "beside-the-body"


def decode(body: Column | str = "body") -> Column:
    """The body as the second of three elements of ``b``; ``_corrupt_record`` is set if it does not fit."""
    b = F.col(body) if isinstance(body, str) else body
    marker = f'{{"daily_units":{{"time":"{_MARKER}"}}}}'
    wrapped = F.concat(F.lit(f'{{"b":[{marker},'), b, F.lit(f",{marker}]}}"))
    return F.from_json(wrapped, _WRAPPED, _JSON_OPTIONS)


def _is_alone(elements: Column) -> Column:
    """Whether there is one element between two markers."""
    marked = [F.try_element_at(F.get(elements, F.lit(i))["daily_units"], F.lit("time")) for i in (0, 2)]
    return (F.size(elements) == 3) & marked[0].eqNullSafe(F.lit(_MARKER)) & marked[1].eqNullSafe(F.lit(_MARKER))


def _typed_by_name(sections: Column, body: Column) -> Column:
    """A ``PAYLOAD`` struct from sections whose values are still JSON text."""

    def texts(value: Column) -> Column:
        return F.from_json(value, "array<string>", _JSON_OPTIONS)

    def numbers(value: Column) -> Column:
        only_numbers = F.regexp_replace(value, _JSON_TEXT, '"-"')  # text is no number, whatever it says
        return F.transform(texts(only_numbers), lambda x: x.try_cast("double"))

    def section(name: str, as_text: tuple[str, ...], as_numbers: tuple[str, ...]) -> Column:
        get = lambda v: F.try_element_at(sections[name], F.lit(v))
        fields = [texts(get(v)).alias(v) for v in as_text] + [numbers(get(v)).alias(v) for v in as_numbers]
        return F.when(sections[name].isNotNull(), F.struct(*fields)).alias(name)

    return F.struct(
        section("hourly", ("time",), HOURLY_MEASURES),
        sections["hourly_units"].alias("hourly_units"),
        section("daily", ("time", "sunrise", "sunset"), ("daylight_duration",)),
        sections["daily_units"].alias("daily_units"),
        body.alias("_corrupt_record"),
    )


def with_payload(responses: DataFrame, only: Column | None = None) -> DataFrame:
    """Adds ``payload``: the typed parse, or for bodies that do not fit it, one by name.

    Each parse is its own projected column, referenced several times, so the
    optimizer keeps one ``from_json`` of each per row instead of inlining it;
    the second parse runs only where the typed one flagged the record.
    """
    strict = decode("body") if only is None else F.when(only, decode("body"))
    typed = F.col("_strict")
    flagged = typed["_corrupt_record"].isNotNull() | ~_is_alone(typed["b"])
    by_name = F.from_json("body", _BY_NAME, _JSON_OPTIONS)
    return (
        responses.withColumn("_strict", strict)
        .withColumn("_by_name", F.when(flagged, by_name))
        .withColumn(
            "payload",
            F.when(flagged, _typed_by_name(F.col("_by_name"), F.col("body"))).otherwise(F.get(typed["b"], F.lit(1))),
        )
        .drop("_strict", "_by_name")
    )


def _other_lengths_differ(body: Column, known: list[Column]) -> Column:
    """Whether arrays of any name differ in length; looks only if there are more than the known ones."""
    arrays = F.octet_length(body) - F.octet_length(F.replace(body, F.lit("["), F.lit("")))
    expected = sum((F.when(a.isNotNull(), 1).otherwise(0) for a in known), F.lit(0))
    sections = F.from_json(body, _BY_NAME, _JSON_OPTIONS)

    def differ(section: Column) -> Column:
        sizes = F.transform(F.map_values(section), lambda v: F.json_array_length(v))
        return F.size(F.array_distinct(F.array_compact(sizes))) > 1

    return F.when(arrays > expected, differ(sections["hourly"]) | differ(sections["daily"])).otherwise(F.lit(False))


def _lengths_differ(arrays: list[Column]) -> Column:
    sizes = F.array_compact(F.array(*[F.when(a.isNotNull(), F.size(a)) for a in arrays]))
    return F.array_max(sizes) != F.array_min(sizes)


def verdict(payload: Column, body: Column) -> Column:
    """The first failing check of a decoded body, or null when it is accepted."""
    hourly = payload["hourly"]
    daily = payload["daily"]
    corrupt = payload["_corrupt_record"]
    sections = [hourly, daily, payload["hourly_units"], payload["daily_units"]]
    nothing_known = corrupt.isNull()
    for s in sections:
        nothing_known = nothing_known & s.isNull()
    # Only bodies with none of the four sections, or flagged by the parser,
    # pay for the key listing (a third parse).
    empty_object = nothing_known & (F.size(F.json_object_keys(body)) == 0)
    blank = corrupt.isNotNull() & F.btrim(corrupt, F.lit(_JSON_SPACE)).isin("", "null")
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_MARKER}"]')))
    invalid = ~F.try_variant_get(listed, "$[1]", "string").eqNullSafe(F.lit(_MARKER))
    not_an_object = corrupt.isNotNull() & (invalid | F.json_object_keys(body).isNull())
    hourly_arrays = [hourly["time"]] + [hourly[m] for m in HOURLY_MEASURES]
    daily_arrays = [daily["time"]] + [daily[v] for v in DAILY_VARIABLES]
    return (
        F.when(body.isNull() | payload.isNull() | blank | empty_object, F.lit("empty"))
        .when(not_an_object, F.lit("malformed"))
        .when(hourly.isNull() | daily.isNull(), F.lit("missing_section"))
        .when(payload["hourly_units"].isNull() | payload["daily_units"].isNull(), F.lit("missing_units"))
        .when(hourly["time"].isNull() | (F.size(hourly["time"]) == 0), F.lit("no_rows"))
        .when(
            _lengths_differ(hourly_arrays)
            | _lengths_differ(daily_arrays)
            | _other_lengths_differ(body, hourly_arrays + daily_arrays),
            F.lit("ragged"),
        )
    )


def payload_year(payload: Column) -> Column:
    """Text before the first ``-`` of the first *hourly* time; names both archives."""
    return F.substring_index(F.get(payload["hourly"]["time"], 0), "-", 1)


def judge(responses: DataFrame) -> DataFrame:
    """Responses with ``payload``, ``reason`` and ``accepted``.

    Only status-200 responses are decoded and judged: for them ``reason`` is
    the first failing check and ``accepted`` is true when there is none.  Other
    responses keep a null payload and reason and are never accepted.
    """
    is_200 = F.col("status") == 200
    decoded = with_payload(responses, is_200)
    reason = F.when(is_200, verdict(F.col("payload"), F.col("body")))
    return decoded.withColumn("reason", reason).withColumn(
        "accepted", F.coalesce(is_200 & F.col("reason").isNull(), F.lit(False))
    )


def rejected_payloads(judged: DataFrame) -> DataFrame:
    """One row per rejected status-200 response, with the first reason it fails."""
    entry = F.struct(
        F.col("response_id"),
        F.col("request_id"),
        F.col("site_id"),
        F.col("year").cast("int").alias("year"),
        F.col("fetched_at"),
        F.col("reason"),
    )
    return judged.select(F.inline(F.when(F.col("reason").isNotNull(), F.array(entry))))


def accepted_only(responses: DataFrame) -> DataFrame:
    """Status-200 responses judged; the status filter reaches the scan before decoding."""
    return judge(responses.filter(F.col("status") == 200))


def _unit_labels(units: Column, variables: tuple[str, ...]) -> list[Column]:
    """The unit label of each variable, looked up in the section's units map."""
    return [F.try_element_at(units, F.lit(v)).alias(unit_column(v)) for v in variables]


def _daily_rows(payload: Column) -> Column:
    """Per position of the daily arrays: the row with its unit labels."""
    daily = payload["daily"]
    units = payload["daily_units"]
    arrays = [daily["time"]] + [daily[v] for v in DAILY_VARIABLES]
    n = F.greatest(*[F.when(a.isNotNull(), F.size(a)) for a in arrays])

    def row(i: Column) -> Column:
        fields = [
            i.cast("int").alias("position"),
            F.try_element_at(daily["time"], i).alias("time"),
        ]
        fields += [F.try_element_at(daily[v], i).alias(v) for v in DAILY_VARIABLES]
        fields += _unit_labels(units, ("time",) + DAILY_VARIABLES)
        return F.struct(*fields)

    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), row))


def flatten_hourly(judged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per position of ``hourly.time`` of every accepted body.

    Measures are the array elements at that position (null when absent, null
    or not a number); the four whole-number measures are truncated toward zero
    to bigint.  Unit labels are copied, never used for conversion.

    Arrays and labels are taken out of a body once.  Its rows then only pick their
    elements by position, in compiled code, and are never all held at a time.
    """
    p = F.col("payload")
    names = ["site_id", "request_id", "response_id", "year", *carry]
    labels = _unit_labels(p["hourly_units"], ("time",) + HOURLY_MEASURES)
    bodies = judged.withColumn("year", payload_year(p)).select(
        *names,
        "accepted",
        p["hourly"]["time"].alias("_times"),
        *(p["hourly"][m].alias(f"_{m}") for m in HOURLY_MEASURES),
        *labels,
    )
    # Exploding an expression, not a column: a filter on the column would parse bodies twice.
    times = F.posexplode(F.when(F.col("accepted"), F.col("_times"))).alias("_index", "time")

    def value(m: str) -> Column:
        element = F.get(f"_{m}", F.col("_index"))
        return (element.try_cast("bigint") if m in INTEGER_MEASURES else element).alias(m)

    return bodies.select("*", times).select(
        *names,
        (F.col("_index") + 1).alias("position"),
        "time",
        *(value(m) for m in HOURLY_MEASURES),
        *(unit_column(v) for v in ("time",) + HOURLY_MEASURES),
    )


def flatten_daily(judged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per position of the daily arrays of every accepted body.

    ``year`` is the payload year, taken from the hourly section.
    """
    p = F.col("payload")
    rows = F.when(F.col("accepted"), _daily_rows(p))
    return judged.select(
        "site_id",
        "request_id",
        "response_id",
        payload_year(p).alias("year"),
        *carry,
        F.inline(rows),
    )


def with_row_counts(judged: DataFrame) -> DataFrame:
    """Adds ``hourly_rows`` and ``daily_rows``: rows an accepted body yields, else 0."""
    p = F.col("payload")
    daily = p["daily"]
    arrays = [daily["time"]] + [daily[v] for v in DAILY_VARIABLES]
    accepted = F.col("accepted")
    daily_n = F.coalesce(F.greatest(*[F.when(a.isNotNull(), F.size(a)) for a in arrays]), F.lit(0))
    return judged.withColumns(
        {
            "hourly_rows": F.when(accepted, F.size(p["hourly"]["time"])).otherwise(0).cast("long"),
            "daily_rows": F.when(accepted, daily_n).otherwise(0).cast("long"),
        }
    )
