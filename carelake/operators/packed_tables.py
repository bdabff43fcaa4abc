"""Table-level operators over packed encounters: pack, unpack, version merge, report decode.

All but ``pack_observations`` and ``latest_versions`` are row-wise: they never shuffle, keep
one task per input split and run unchanged on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import packed
from carelake.operators.codebook import ReportDefinition

REPORT_KEYS = ("person_id", "encounter_id", "encounter_type", "location_id")


def render_value():
    """One observation's value as packed text: coded id, date, 4-decimal number, or text.

    Adding ``0.0`` turns a negative zero into zero so it prints as ``0.0000``.
    """
    return F.coalesce(
        F.col("value_coded").cast("string"),
        F.date_format(F.col("value_datetime"), "yyyy-MM-dd"),
        F.when(F.col("value_numeric").isNotNull(), F.format_string("%.4f", F.col("value_numeric") + F.lit(0.0))),
        F.col("value_text"),
    )


def pack_observations(obs: DataFrame) -> DataFrame:
    """One packed string per encounter from one-row-per-fact observations.

    Copies sharing an ``obs_id`` count once, rows without an encounter or without a value are
    skipped. Tokens are ordered by concept, observation id and token text and joined by `` ## ``.
    Copies are identical, so they give identical ``(concept, obs_id, token)`` entries and a set
    per encounter removes them; ``collect_set`` drops them map-side, so the job shuffles once,
    on the encounter. Each group is one encounter's form, which is also the output row.
    """
    value = render_value()
    toks = (
        obs.where(F.col("encounter_id").isNotNull())
        .select("obs_id", "encounter_id", "concept_id", value.alias("value"))
        .where(F.col("value").isNotNull())
        .select(
            "encounter_id",
            F.struct(
                F.col("concept_id"),
                F.col("obs_id"),
                F.concat(
                    F.lit(packed.MARK), F.col("concept_id").cast("string"), F.lit(packed.EQ),
                    F.col("value"), F.lit(packed.MARK),
                ).alias("token"),
            ).alias("t"),
        )
    )
    return toks.groupBy("encounter_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("t")), lambda t: t["token"]), packed.SEP).alias("obs")
    )


def unpack_observations(flat: DataFrame, keys: Sequence[str] = ("encounter_id", "person_id", "date_created")) -> DataFrame:
    """One row per token of every packed string: keys, position, concept id and text, value.

    ``concept_id`` is the concept text as INT when it is one to nine ASCII digits, else NULL.
    Rows without tokens give no rows; repeated rows repeat their tokens.
    """
    exploded = flat.select(*keys, F.inline(packed.tokens(F.col("obs"))))
    return exploded.select(
        *keys,
        F.col("position").cast("int").alias("position"),
        packed.concept_id_of(F.col("concept_text")).alias("concept_id"),
        "concept_text",
        "value",
    )


def latest_versions(flat: DataFrame, key: str = "encounter_id", version: str = "date_created") -> DataFrame:
    """Each key's row with the greatest ``version``; exact copies collapse.

    One aggregate over rows that start with the version, so that each row carries its columns once.
    Rows equal in key and version are identical, so the pick is deterministic in content.
    """
    others = [version, *[c for c in flat.columns if c not in (key, version)]]
    picked = flat.groupBy(key).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in flat.columns])


def latest_decoded(flat: DataFrame, columns: dict[str, Column], types: Sequence[int]) -> DataFrame:
    """Each encounter's latest version, if it has one of ``types``, with ``columns`` decoded from it.

    Strings are decoded where they are read, so only the decoded values take part in the pick of the
    latest version. Returns ``encounter_id, person_id, encounter_type, encounter_datetime,
    date_created`` and ``columns``.
    """
    in_cohort = F.col("encounter_type").isin([int(t) for t in types])
    keys = ("encounter_id", "person_id", "encounter_type", "encounter_datetime", "date_created")
    decoded = flat.select(*keys, *[F.when(in_cohort, c).alias(name) for name, c in columns.items()])
    return latest_versions(decoded).where(in_cohort)


def oncology_report(
    flat: DataFrame,
    definition: ReportDefinition,
    keep_packed: bool = False,
    legacy: bool = False,
    keys: Sequence[str] = REPORT_KEYS,
) -> DataFrame:
    """Decode packed encounters into the wide report: one row out per row in.

    Columns: ``keys``, ``obs`` when ``keep_packed``, then the definition's columns in order. One
    projection, no shuffle. ``legacy`` reproduces the earlier report format's lossy lists,
    rendered as ``[a, b]`` strings. The free-value columns share one split of the string.
    """
    packed_col = [F.col("obs")] if keep_packed else []
    split = flat.withColumn("_bodies", packed.token_bodies("obs"))
    return split.select(*[F.col(k) for k in keys], *packed_col, *definition.select_exprs("obs", legacy, "_bodies"))


def split_well_formed(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(loadable, malformed)``: malformed rows have a non-NULL string that breaks the format."""
    ok = packed.is_well_formed(F.col("obs"))
    malformed = flat.where(F.col("obs").isNotNull() & ~ok)
    loadable = flat.where(F.col("obs").isNull() | ok)
    return loadable, malformed
