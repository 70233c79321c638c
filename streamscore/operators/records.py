"""Decoding posts and scored posts from log payloads, and checking them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscore.functions import format_iso_micros, is_json_object, json_fields, strip_ws
from streamscore.schemas import POST_FIELDS, SCORED_FIELDS
from streamscore.operators.windows import with_event_time
from streamscore.session import use_utc
from streamscore.sources.logs import distinct_records


def decode_payloads(log: DataFrame, fields=None, keep=("seq",), payload="data") -> DataFrame:
    """Decode ``fields`` (default: the post fields) from each row's payload.

    Keeps one row per input row; ``keep`` names the log columns to carry.
    """
    return json_fields(log, payload, fields or POST_FIELDS, keep=list(keep))


def decode_posts(log: DataFrame, keep=("seq",)) -> DataFrame:
    return decode_payloads(log, POST_FIELDS, keep)


def decode_scored(log: DataFrame, keep=("seq",), fields=None, payload="data") -> DataFrame:
    """Decode scored payloads; ``fields`` may be narrowed to what a job needs."""
    chosen = SCORED_FIELDS if fields is None else {f: SCORED_FIELDS[f] for f in fields}
    return decode_payloads(log, chosen, keep, payload)


def is_valid_post(id_col: str = "id", text_col: str = "text") -> Column:
    """A post can be scored when its id and text are JSON strings (empty text included)."""
    return F.col(id_col).isNotNull() & F.col(text_col).isNotNull()


def valid_posts(decoded: DataFrame) -> DataFrame:
    """Keep the posts that can be scored."""
    return decoded.where(is_valid_post())


def rejection_reason(payload: str = "data", id_col: str = "id", text_col: str = "text") -> Column:
    """Why a post cannot be scored: the first of not_json, no_id, no_text; else null."""
    return (
        F.when(~is_json_object(payload), F.lit("not_json"))
        .when(F.col(id_col).isNull(), F.lit("no_id"))
        .when(F.col(text_col).isNull(), F.lit("no_text"))
    )


def post_records(log: DataFrame, keep=("seq",)) -> DataFrame:
    """Distinct post records (copies removed), decoded."""
    cols = list(dict.fromkeys(["shard", "seq", *keep]))
    return decode_posts(distinct_records(log.select(*cols, "data")), keep=keep)


def scored_events(log: DataFrame, fields=("sentiment",), keep=()) -> DataFrame:
    """Distinct scored records with their event time ``proc_time``.

    Decodes only ``fields`` plus ``processed_timestamp``, drops records whose
    scoring time is missing or unreadable, then removes copies.  Decoding
    before the de-duplication keeps the shuffled rows narrow.
    """
    wanted = list(dict.fromkeys([*fields, "processed_timestamp"]))
    carry = list(dict.fromkeys(["shard", "seq", *keep]))
    decoded = decode_scored(log, keep=carry, fields=wanted)
    return distinct_records(with_event_time(decoded))


def make_posts(
    texts: DataFrame,
    text: str,
    post_id: Column | None = None,
    created_at: Column | None = None,
    fallback_text: str = "No text.",
) -> DataFrame:
    """Turn a table of texts into posts ``id, timestamp, text``.

    The text loses Unicode white space at both ends; a missing text becomes
    ``fallback_text`` and an all-space text becomes empty.  ``created_at`` is
    written as ``YYYY-MM-DDTHH:MM:SS.ffffff`` (UTC, six fraction digits).
    Without ``post_id`` each post gets a random UUID; without ``created_at``
    the time of the query.
    """
    use_utc(texts.sparkSession)
    post_id = F.expr("uuid()") if post_id is None else post_id
    created_at = F.current_timestamp() if created_at is None else created_at
    return texts.select(
        post_id.cast("string").alias("id"),
        format_iso_micros(created_at).alias("timestamp"),
        F.when(F.col(text).isNull(), F.lit(fallback_text)).otherwise(strip_ws(text)).alias("text"),
    )
