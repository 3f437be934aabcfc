"""Corrected event messages, which replace what was stored for them by message id.

A message whose ad_id came as text is decoded with the number in it.  Stored
events are never rewritten: a reader takes the repaired row where there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstream.functions import json_values as J
from adstream.operators import messages as M
from adstream.sources.schemas import AD_EVENT, MESSAGE_ID


def repaired_events(quarantine: DataFrame) -> DataFrame:
    """Events of rejected messages (with their ``value``) whose ad_id is a text of ASCII digits within 32 bits."""
    v = F.col("_v")
    digits = J.string_field(v, "ad_id")
    ad_id = F.when(F.col("_obj") & digits.rlike(r"^[0-9]+\z"), digits.try_cast("int"))
    _, timestamp, uuid = M.event_fields(v, F.col("_obj"))
    return M.parsed(quarantine, MESSAGE_ID).select(*MESSAGE_ID, ad_id.alias("ad_id"), timestamp, uuid).where("ad_id is not null")


def with_repairs(events: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each stored event, or the repaired one with the same message id, and whether it was ``repaired``."""
    fixed = repairs.select(*MESSAGE_ID, F.struct(*AD_EVENT.names).alias("fixed"))
    repaired = F.col("fixed").isNotNull()
    return events.join(fixed, MESSAGE_ID, "left").select(
        *MESSAGE_ID, *[F.when(repaired, F.col("fixed")[c]).otherwise(F.col(c)).alias(c) for c in AD_EVENT.names],
        repaired.alias("repaired"))
