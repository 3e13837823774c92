"""Clean events for readers who must not learn who the users are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.contract import DOCUMENTED_PAYLOAD_KEYS
from eventlake.functions.jsontext import (
    exact_json,
    is_json_object_text,
    member,
    quote_huge_numbers,
    unquote_huge_numbers,
    with_canonical_json,
)

_BLOCK = 64


def _pads(events: DataFrame, secret: bytes) -> tuple[Column, Column]:
    """The inner and outer key of HMAC-SHA256, as subqueries.

    Unlike a literal, a subquery's value shows in no plan, so the secret
    reaches neither ``explain`` nor event logs.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    spark = events.sparkSession
    key = spark.createDataFrame([(bytearray(secret),)], "secret binary")
    if len(secret) > _BLOCK:
        key = key.select(F.unhex(F.sha2("secret", 256)).alias("secret"))
    digits = F.rpad(F.hex("secret"), 2 * _BLOCK, "0")

    def padded(with_byte: int) -> Column:
        # Bytes are combined as eight 64-bit words.
        mask = F.conv(F.lit(f"{with_byte:02X}" * 8), 16, -10).cast("long")
        words = [F.conv(F.substring(digits, 1 + 16 * i, 16), 16, -10).cast("long").bitwiseXOR(mask) for i in range(_BLOCK // 8)]
        return F.unhex(F.concat(*[F.lpad(F.hex(w), 16, "0") for w in words]))

    return key.select(padded(0x36)).scalar(), key.select(padded(0x5C)).scalar()


def _keyed(value: Column, kind: str, pads: tuple[Column, Column]) -> Column:
    """HMAC-SHA256 of the text of ``value``; ``kind`` keeps users and sessions of one text apart."""
    text = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(pads[1], F.unhex(F.sha2(F.concat(pads[0], text), 256))), 256)


def _documented_only(events: DataFrame, documented: dict) -> DataFrame:
    """``events`` whose payloads keep only the top-level keys documented for their event name."""
    text = F.col("properties_json")
    marked = F.coalesce(exact_json(quote_huge_numbers(text)), exact_json(text))
    parsed = events.withColumn("_payload", F.when(is_json_object_text(text), marked))
    kept = F.lit("{}")
    for name, keys in documented.items():
        members = [F.concat(F.lit(f'"{key}":'), F.to_json(member("_payload", key))) for key in sorted(keys)]
        if members:  # concat_ws leaves out absent keys
            kept = F.when(F.col("event_name") == name, F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))).otherwise(kept)
    written = parsed.withColumn("_kept", F.when(F.col("_payload").isNotNull(), unquote_huge_numbers(kept)))
    return with_canonical_json(written, "_kept", "properties_json").drop("_payload", "_kept")


def pseudonymise_events(events: DataFrame, secret: bytes, documented: dict = DOCUMENTED_PAYLOAD_KEYS) -> DataFrame:
    """``events`` with keyed hashes in place of users and sessions, and without undocumented payload.

    Equal users and equal sessions keep equal keys, in every run with the same
    ``secret``; without it, trying out all user ids leads nowhere. Free text such as
    search queries is no documented key and goes. A null user or session stays null.
    """
    pads = _pads(events, secret)
    return _documented_only(events, documented).select(
        "event_id", "event_name", "event_ts", "event_date",
        _keyed(F.col("user_id"), "user", pads).alias("user_key"),
        _keyed(F.col("session_id"), "session", pads).alias("session_key"),
        "platform", "properties_json",
    )
