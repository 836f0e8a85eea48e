"""Keyed JSON messages: decode, classify, encode.

A topic row has the broker shape (key, value, topic, partition, offset, timestamp).
Values are parsed once with ``from_json`` against a fixed schema that has a corrupt-
record column, so unreadable text, wrong JSON types and bad numbers are all visible
without any Python on the executors. Classifying never drops a row: every record comes
out either accepted or rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake import schemas as S
from quotelake.functions.numbers import has_fraction, integral_to_long, nan_to_null
from quotelake.functions.text import utf8_or_null
from quotelake.functions.times import iso_date, iso_timestamp_ntz

TICK = "tick"
BAR = "bar"

ACCEPTED = "accepted"
REJECTED = "rejected"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": S.CORRUPT, "allowNonNumericNumbers": "true"}
_PARSED = "_msg"
# The same message with each value as it stands, so that its JSON type can be told. It is
# read as the one element of an array, which text after the object or a second object
# would break.
_AS_WRITTEN = "_raw"
_TEXT_FIELDS = ("symbol", "timestamp", "date", "ingestion_time2", "batch_id", "batch_date")

POSITION = ["topic", "partition", "offset"]


def _parsed(df: DataFrame, kind: str) -> DataFrame:
    schema = S.TICK_JSON if kind == TICK else S.BAR_JSON
    text = F.col("value").cast("string")
    raw = T.ArrayType(T.StructType([T.StructField(f, T.VariantType()) for f in _names(kind)]))
    strict = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    # The parsed columns leave a generator of one row. Spark moves filters and projections
    # below plain columns, and would then parse the text again for every field they name; it
    # never moves them below a generator's output.
    once = F.struct(
        F.from_json(text, schema, _JSON_OPTIONS).alias(_PARSED),
        F.from_json(F.concat(F.lit("["), text, F.lit("]")), raw, strict).alias(_AS_WRITTEN),
    )
    return df.select("*", F.inline_outer(F.array(once)))


def _names(kind: str) -> list[str]:
    schema = S.TICK_JSON if kind == TICK else S.BAR_JSON
    return [f for f in schema.fieldNames() if f != S.CORRUPT]


def _as_written(name: str) -> Column:
    return F.get(F.col(_AS_WRITTEN), F.lit(0))[name]


def _right_type(name: str) -> Column:
    """Whether the field is absent, JSON null or of its JSON type (text or number)."""
    right = "STRING|VOID" if name in _TEXT_FIELDS else "BIGINT|DOUBLE|FLOAT|DECIMAL.*|VOID"
    return F.coalesce(F.schema_of_variant(_as_written(name)).rlike(f"^({right})$"), F.lit(True))


def _right_types(kind: str) -> Column:
    """``_right_type`` of all fields at once. One pattern for the texts and one for the
    numbers keep the compiled step small."""
    right = F.lit(True)
    for texts, types in ((True, "STRING|VOID"), (False, r"BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|VOID")):
        found = [F.schema_of_variant(_as_written(name)) for name in _names(kind) if (name in _TEXT_FIELDS) == texts]
        right = right & F.concat_ws(";", *found).rlike(f"^(({types})(;|$))*$")
    return right


def _text(name: str, accepted: bool) -> Column:
    return _field(name) if accepted else F.when(_right_type(name), _field(name))


def _whole(name: str, accepted: bool) -> Column:
    """A number without a fraction, to its last digit."""
    whole = integral_to_long(_field(name)).isNotNull()
    return F.when(whole if accepted else whole & _right_type(name), F.try_variant_get(_as_written(name), "$", "bigint"))


def _field(name: str) -> Column:
    return F.col(f"{_PARSED}.{name}")


def _reason(kind: str) -> Column:
    value = F.col("value")
    empty = value.isNull() | (F.octet_length(value) == 0)
    not_object = (
        F.col(_PARSED).isNull()
        | _field(S.CORRUPT).isNotNull()
        | ~F.is_valid_utf8(value.cast("string"))
        | ~F.coalesce(F.size(_AS_WRITTEN) == 1, F.lit(False))
        | F.get(F.col(_AS_WRITTEN), F.lit(0)).isNull()
        | ~_right_types(kind)
    )
    if kind == TICK:
        bad_number = has_fraction(_field("volume")) | has_fraction(_field("volumes"))
        bad_text = _field("timestamp").isNotNull() & iso_timestamp_ntz(_field("timestamp")).isNull()
        missing = F.coalesce(F.length(_field("symbol")) == 0, F.lit(True))
    else:
        bad_number = has_fraction(_field("volume"))
        bad_text = F.lit(False)
        for name in ("date", "batch_date"):
            bad_text = bad_text | (_field(name).isNotNull() & iso_date(_field(name)).isNull())
        bad_text = bad_text | (
            _field("ingestion_time2").isNotNull() & iso_timestamp_ntz(_field("ingestion_time2")).isNull()
        )
        missing = F.coalesce(F.length(_field("symbol")) == 0, F.lit(True)) | _field("batch_date").isNull()
    return (
        F.when(empty, F.lit(EMPTY))
        .when(not_object | F.coalesce(bad_number | bad_text, F.lit(False)), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
    )


def classify(feed: DataFrame, kind: str) -> DataFrame:
    """Every record of a tick or bar topic with ``status`` and ``reason``.

    ``reason`` is null for accepted records, else the first that applies:
    ``empty`` (null or zero-byte value), ``malformed`` (not one UTF-8 JSON object, a
    field of the wrong JSON type, a volume with a fraction, a time or date that does
    not parse), ``missing_field`` (no non-empty symbol; for bars also no batch_date).
    The parsed message stays on the row for the decoders below.
    """
    reason = _reason(kind)
    return (
        _parsed(feed, kind)
        .withColumn("reason", reason)
        .withColumn("status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
    )


def split_rejects(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """One verdict row per record of both topics: topic, partition, offset, status, reason."""
    cols = [*POSITION, "status", "reason"]
    return classify(ticks, TICK).select(*cols).unionByName(classify(bars, BAR).select(*cols))


def _tick_fields(accepted: bool = False) -> list[Column]:
    """The typed fields of a tick message. The types of ``accepted`` records are known to be
    right and not looked at again: the JVM compiles no method above 8,000 bytes, and with
    these checks in it the step that decodes valid ticks runs interpreted, at half the speed."""
    return [
        _text("symbol", accepted).alias("symbol"),
        nan_to_null(_field("price")).alias("price"),
        nan_to_null(_field("change")).alias("change"),
        nan_to_null(_field("percent_change")).alias("percent_change"),
        _whole("volume", accepted).alias("volume"),
        _whole("volumes", accepted).alias("volumes"),
        iso_timestamp_ntz(_field("timestamp")).alias("timestamp"),
    ]


def decode_ticks(feed: DataFrame, *keep: str) -> DataFrame:
    """Every tick record decoded into the superset of both tick shapes, rejects included,
    with the columns of the feed named in ``keep``.

    Fields that are missing, JSON null, of the wrong type or unparseable are null;
    for a value that is not a JSON object all of them are null.
    """
    return classify(feed, TICK).select(
        *POSITION,
        utf8_or_null(F.col("key")).alias("key"),
        *_tick_fields(),
        F.col("timestamp").alias("broker_time"),
        "status",
        "reason",
        *keep,
    )


def judged_ticks(feed: DataFrame) -> DataFrame:
    """Every tick record with its verdict and the columns of ``align_ticks``. Rejected ones
    also keep their key and value as stored."""
    rejected = F.col("status") == REJECTED
    return (
        classify(feed, TICK)
        .select(
            *POSITION,
            *_tick_fields(),
            F.col("timestamp").alias("broker_time"),
            "status",
            "reason",
            *[F.when(rejected, F.col(c)).alias(c) for c in ("key", "value")],
        )
        .withColumn("volume", F.coalesce("volume", "volumes"))
        .drop("volumes")
    )


def align_ticks(feed: DataFrame, *keep: str) -> DataFrame:
    """Accepted tick records in one fixed column set; ``volumes`` folds into ``volume``.

    Keeps ``broker_time`` for arrival ordering; callers project it away when unneeded.
    Columns of the feed named in ``keep`` follow.
    """
    return (
        classify(feed, TICK)
        .where(F.col("status") == ACCEPTED)
        .select(*POSITION, *_tick_fields(accepted=True), F.col("timestamp").alias("broker_time"), *keep)
        .select(
            *POSITION,
            "symbol",
            "price",
            "change",
            "percent_change",
            F.coalesce("volume", "volumes").alias("volume"),
            "timestamp",
            "broker_time",
            *keep,
        )
    )


def _bar_fields(accepted: bool = False) -> list[Column]:
    return [
        iso_date(_field("date")).alias("date"),
        _text("symbol", accepted).alias("symbol"),
        nan_to_null(_field("open")).alias("open"),
        nan_to_null(_field("high")).alias("high"),
        nan_to_null(_field("low")).alias("low"),
        nan_to_null(_field("close")).alias("close"),
        _whole("volume", accepted).alias("volume"),
        iso_timestamp_ntz(_field("ingestion_time2")).alias("ingestion_time2"),
        _text("batch_id", accepted).alias("batch_id"),
        iso_date(_field("batch_date")).alias("batch_date"),
    ]


def decode_bars(feed: DataFrame, keep_broker_time: bool = False) -> DataFrame:
    """Accepted bar records as typed stamped bars with their message position."""
    extra = [F.col("timestamp").alias("broker_time")] if keep_broker_time else []
    return (
        classify(feed, BAR)
        .where(F.col("status") == ACCEPTED)
        .select(*POSITION, utf8_or_null(F.col("key")).alias("key"), *_bar_fields(accepted=True), *extra)
    )


def published(feed: DataFrame, kind: str) -> DataFrame:
    """Every record's decoded fields beside its key and value as stored. Nothing is
    judged, so a publisher finds each message that it sent."""
    if kind == BAR:
        return _parsed(feed, BAR).select(*_bar_fields(), "key", "value")
    fields = _parsed(feed, TICK).select(*_tick_fields(), "key", "value")
    return fields.withColumn("volume", F.coalesce("volume", "volumes")).drop("volumes")


def quarantine(feed: DataFrame, kind: str) -> DataFrame:
    """Rejected records with their position, reason and original bytes."""
    return (
        classify(feed, kind)
        .where(F.col("status") == REJECTED)
        .select(*POSITION, "reason", "key", "value", F.col("timestamp").alias("broker_time"))
    )


def encode(rows: DataFrame, key_col: str, fields: list[str | Column]) -> DataFrame:
    """Rows as broker messages: key = ``key_col`` as UTF-8, value = the fields as JSON.

    Nulls are written as JSON null so every message carries every field, and
    timestamps keep six fraction digits.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "dateFormat": "yyyy-MM-dd",
    }
    return rows.withColumns(
        {
            "key": F.col(key_col).cast("binary"),
            "value": F.to_json(F.struct(*fields), options).cast("binary"),
        }
    )
