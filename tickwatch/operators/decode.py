"""Broker records to typed ticks, and the records that do not decode.

A payload is UTF-8 text holding one JSON object. Parsing is Spark's JSON
reader (``from_json``), lenient about single quotes and unquoted field names,
strict about field-name case, and reading only the first of several
concatenated objects. Every wire field is read as text, so that a value is
checked against the decimal grammar instead of being coerced. The reader would
pass bare fractions through a double on the way to text, so bare numbers are
put in quotes first and keep their digits as written.

A record is rejected with the first reason that applies:
``malformed`` (null, empty, not UTF-8, not a JSON object), ``missing_code``
(no non-empty ``code``), ``bad_number`` (a price/percent field that is not a
decimal number, or lots that is not a whole number; a number too large for its column is none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.keys import batch_id
from tickwatch.functions.numbers import WIRE_DECIMAL, decimal_text, integer_text
from tickwatch.functions.text import split_spaces
from tickwatch.schemas import DECIMAL_WIRE_FIELDS, LATE, RECORD_ID, TICK_COLUMNS, WIRE_TO_COLUMN

MALFORMED = "malformed"
MISSING_CODE = "missing_code"
BAD_NUMBER = "bad_number"
MISSING_TIME = "missing_time"

_CORRUPT = "_corrupt_record"
TEXT_SCHEMA = ", ".join(f"`{name}` STRING" for name in WIRE_TO_COLUMN) + f", `{_CORRUPT}` STRING"
# A JSON number after a colon. The match goes on from the last one and steps over strings whole,
# so colons and digits inside them are left alone.
BARE_NUMBER = (r"""\G((?:[^"':]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|:(?!\s*+-?[0-9]))*+:\s*+)"""
               r"""(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])""")
# Whole numbers keep their digits anyway, so only text that may hold another number (or a very long one) takes the full match.
INEXACT_NUMBER = r":\s*+-?(?:[0-9]{19}|[0-9]++[.eE])"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "columnNameOfCorruptRecord": _CORRUPT,
}


def payload_text(value: Column) -> Column:
    """Binary payload as UTF-8 text; null when null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def message_payload(messages: DataFrame) -> DataFrame:
    """Keep each record's identity and its payload as text; the message key is dropped."""
    return messages.select(*RECORD_ID, payload_text(F.col("value")).alias("value"))


def message_split(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per space-separated token of each payload: ``topic, partition, offset, pos, token``."""
    if distinct:
        messages = distinct_records(messages)
    text = messages.select(*RECORD_ID, split_spaces(payload_text(F.col("value"))).alias("tokens"))
    return text.select(*RECORD_ID, F.posexplode("tokens").alias("pos", "token")).select(
        *RECORD_ID, F.col("pos").cast("int").alias("pos"), "token")


# Pattern of date-time text in tick payloads, e.g. the optional 'datetime' field.
JSON_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_ticks(df: DataFrame, text_col: str, keep: list[str], ts_col: str = "timestamp",
                timestamp_fields: dict[str, str] | None = None) -> DataFrame:
    """Parse the JSON text in ``text_col`` into tick columns plus ``reason``.

    ``reason`` is null for a decoded tick. ``keep`` columns pass through; the
    record timestamp becomes ``ingest_ts``. ``timestamp_fields`` maps extra
    payload fields to date-time patterns (e.g. ``{"datetime":
    JSON_TIMESTAMP_PATTERN}``); each becomes a TIMESTAMP column of that name,
    null when absent or not in the pattern.
    """
    timestamp_fields = timestamp_fields or {}
    text = F.col(text_col)
    # The parse sits in a one-element generator: filters on the decoded
    # columns cannot be pushed below it, so each payload is parsed exactly
    # once, after any shuffle above the scan, rather than again inside a filter.
    schema = TEXT_SCHEMA + "".join(f", `{name}` STRING" for name in timestamp_fields)
    # The reader takes far longer to fail on text without an object than to read one.
    exact = F.when(text.rlike(INEXACT_NUMBER), F.regexp_replace(text, BARE_NUMBER, '$1"$2"')).otherwise(text)
    closed = F.when(may_hold_object(text), exact)
    parsed = df.select(*keep, F.col(ts_col).alias("ingest_ts"), text.alias("_text"),
                       F.explode(F.array(F.from_json(closed, schema, JSON_OPTIONS))).alias("_j"))
    j = F.col("_j")
    raw = {name: j.getField(name) for name in WIRE_TO_COLUMN}
    malformed = (F.col("_text").isNull() | (F.length(F.trim(F.col("_text"))) == 0)
                 | j.isNull() | j.getField(_CORRUPT).isNotNull())
    no_code = raw["code"].isNull() | (raw["code"] == "")
    values = {name: decimal_text(raw[name], WIRE_DECIMAL) for name in DECIMAL_WIRE_FIELDS}
    values["dealnowShou"] = integer_text(raw["dealnowShou"])
    # The numbers come in a step of their own, so that each is worked out once. One step for all would also become
    # a method too long for the JVM to compile, and run slowly.
    typed = parsed.select("*", *[value.alias(WIRE_TO_COLUMN[name]) for name, value in values.items()])
    bad = F.lit(False)
    for name in values:
        bad = bad | (raw[name].isNotNull() & F.col(WIRE_TO_COLUMN[name]).isNull())
    reason = (F.when(malformed, F.lit(MALFORMED))
              .when(no_code, F.lit(MISSING_CODE))
              .when(bad, F.lit(BAD_NUMBER)))
    cols = [raw["code"].alias("code"), raw["time"].alias("time"), *[WIRE_TO_COLUMN[name] for name in values]]
    cols += [F.try_to_timestamp(j.getField(name), F.lit(pattern)).alias(name)
             for name, pattern in timestamp_fields.items()]
    return typed.select(*keep, "ingest_ts", F.col("_text").alias("value"), *cols, reason.alias("reason"))


def classify_records(messages: DataFrame, timestamp_fields: dict[str, str] | None = None) -> DataFrame:
    """Every record with its decoded tick columns, payload text and reject ``reason``.

    Records repeated whole are kept; callers that need one row per record
    drop the copies first (``distinct_records``).
    """
    keep = with_late(messages, RECORD_ID)
    df = messages.select(*keep, "timestamp", payload_text(F.col("value")).alias("_payload"))
    return parse_ticks(df, "_payload", keep, timestamp_fields=timestamp_fields)


def with_late(df: DataFrame, columns: list[str]) -> list[str]:
    """``columns``, and ``late`` if ``df`` has it."""
    return columns + [LATE] * (LATE in df.columns)


def by_receipt(captures: DataFrame) -> DataFrame:
    """Records of a relayed feed under the clock of their receipt.

    ``timestamp`` becomes the time of receipt, so that a tick belongs to the batch and date in which it came in.
    ``late`` tells whether it was sent in an earlier batch.
    """
    late = batch_id(F.col("timestamp")) < batch_id(F.col("received"))
    return captures.withColumn(LATE, late).withColumn("timestamp", F.col("received")).drop("received")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record: copies of a record are equal in every column, so a
    plain ``distinct`` over the columns decoding needs drops them.

    The grouping is a hash aggregation with a map-side phase. Used before
    splitting payloads, where the tokens would outnumber the records.
    """
    return messages.select(*RECORD_ID, "timestamp", "value").distinct()


def tick_decode(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Decoded ticks, one per record: ``topic, partition, offset, ingest_ts, code, time, close,
    pct_change, turnover_rate, lots``.

    Records are decoded where they are read, and copies of a record are then
    dropped on the narrow decoded rows (copies decode to equal rows), so the
    shuffle carries typed columns rather than raw payloads. With
    ``distinct=False`` copies stay, which is harmless for keyed merges and
    saves that shuffle.
    """
    ticks = classify_records(messages).where(F.col("reason").isNull()).select(*with_late(messages, TICK_COLUMNS))
    return ticks.distinct() if distinct else ticks


def tick_rejects(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Records that do not decode: ``topic, partition, offset, value, reason``.

    Only the (rare) rejects are shuffled to drop copies.
    """
    rejects = classify_records(messages).where(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason")
    return rejects.distinct() if distinct else rejects


def may_hold_object(text: Column) -> Column:
    """Whether the text has both braces; without them it is malformed for certain."""
    return F.contains(text, F.lit("{")) & F.contains(text, F.lit("}"))


def classify_split(messages: DataFrame) -> DataFrame:
    """Split each payload on spaces and decode every token that may hold an object.

    Columns as in ``classify_tokens``, and ``pieces``. A payload written with spaces falls into many tokens that
    are only pieces of an object. Such a payload has one row for all of them, with its text in ``pieces``, until
    ``token_rows`` takes them apart.
    """
    text, token = F.col("_text"), F.col("token")
    records = messages.select(*RECORD_ID, "timestamp", payload_text(F.col("value")).alias("_text"))
    # The first element stands for all pieces.
    places = F.concat(F.array(F.lit(None).cast("string")), split_spaces(text))
    rows = records.select("*", F.posexplode(places).alias("place", "token"))
    whole = (F.col("place") == 0) & (F.contains(text, F.lit(" ")) | ~may_hold_object(text))
    rows = rows.where(whole | may_hold_object(token)).select(
        *RECORD_ID, "timestamp", F.when(F.col("place") > 0, F.col("place") - 1).alias("pos"), "token",
        F.when(F.col("place") == 0, text).alias("pieces"))
    return parse_ticks(rows, "token", RECORD_ID + ["pos", "pieces"])


def token_rows(rows: DataFrame) -> DataFrame:
    """One row per token from rows of ``classify_split``, with the same other columns."""
    pieces, token = F.col("pieces"), F.col("_token")
    tokens = F.when(pieces.isNull(), F.array("value")).otherwise(split_spaces(pieces))
    found = {"pos": F.coalesce("pos", "_place").alias("pos"), "value": token.alias("value")}
    return (rows.select("*", F.posexplode(tokens).alias("_place", "_token")).where(pieces.isNull() | ~may_hold_object(token))
            .select(*[found.get(c, F.col(c)) for c in rows.columns if c != "pieces"]))


def classify_tokens(messages: DataFrame) -> DataFrame:
    """Split each payload on spaces and decode every token as a payload of its own.

    Columns: ``topic, partition, offset, pos, ingest_ts, value`` (the token),
    the tick columns and ``reason``. Token position orders writes within a record.
    """
    return token_rows(classify_split(messages))
