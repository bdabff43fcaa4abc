"""Aggregates over decoded reports, kept wide so no step multiplies rows by the column count.

A decoded report has one row per encounter and one column per report field. Statistics per
field are taken as one aggregation with one aggregate per field (partial aggregation on every
task, a single tiny final row) and turned into one row per field only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import packed
from carelake.operators.codebook import ReportColumn, ReportDefinition


def per_column_rows(agg_row: DataFrame, rows: Sequence[tuple[dict, dict]]) -> DataFrame:
    """Turn a one-row aggregate into one row per report column.

    ``rows`` holds, per output row, literal fields and ``{name: aggregate column name}``.
    """
    structs = []
    for literals, measures in rows:
        fields = [F.lit(v).alias(k) for k, v in literals.items()]
        fields += [F.col(src).alias(k) for k, src in measures.items()]
        structs.append(F.struct(*fields))
    return agg_row.select(F.inline(F.array(*structs)))


def code_column_name(c: ReportColumn) -> str:
    return f"_c{c.pos}"


def rule_hits(cohort: DataFrame, definition: ReportDefinition) -> DataFrame:
    """Per coded rule: how many rows it decided (0 when never).

    Each row's decoded codes are turned into ``(column_pos, code)`` pairs, NULLs dropped before
    the explode, and counted with a map-side combine; the result (a few hundred rows) is then
    joined to the rule list so rules that never win show 0.
    """
    coded = definition.coded_columns
    pairs = F.filter(
        F.array(*[F.struct(F.lit(c.pos).alias("column_pos"), c.expr("obs").alias("code")) for c in coded]),
        lambda s: s["code"].isNotNull(),
    )
    counts = cohort.select(F.inline(pairs)).groupBy("column_pos", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    spark = cohort.sparkSession
    rules = spark.createDataFrame(
        [(c.pos, c.name, code, ans) for c in coded for code, ans in c.rules],
        "column_pos int, report_column string, code int, answer_id int",
    )
    return (
        rules.join(counts, ["column_pos", "code"], "left")
        .select("column_pos", "report_column", "code", "answer_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    )


def fill_rates(cohort: DataFrame, definition: ReportDefinition) -> DataFrame:
    """Per report column: cohort rows and rows where the column is not NULL."""
    filled = [
        F.count(c.expr("obs")) if c.coded else F.count_if(packed.has_value("_bodies", c.concept)) for c in definition.columns
    ]
    aggs = [n.alias(code_column_name(c)) for c, n in zip(definition.columns, filled, strict=True)]
    one = cohort.withColumn("_bodies", packed.token_bodies("obs")).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return per_column_rows(
        one,
        [
            (
                {"column_pos": c.pos, "report_column": c.name, "value_kind": c.kind},
                {"n_rows": "_n", "n_filled": code_column_name(c)},
            )
            for c in definition.columns
        ],
    ).select(
        F.col("column_pos").cast("int"), "report_column", "value_kind",
        F.col("n_rows").cast("bigint"), F.col("n_filled").cast("bigint"),
    )


def code_array(definition: ReportDefinition, obs: str = "obs") -> Column:
    """The codes of all coded columns of a packed string, in the definition's order."""
    return F.array(*[c.expr(obs) for c in definition.coded_columns])


def code_changes(pairs: DataFrame, definition: ReportDefinition) -> DataFrame:
    """Per row and coded column whose code differs (NULL-safe) between ``first_codes`` and ``last_codes``."""
    names = F.array(*[F.lit(c.name) for c in definition.coded_columns])
    cells = F.arrays_zip(names, "first_codes", "last_codes").cast("array<struct<report_column: string, first_code: int, last_code: int>>")
    differ = F.filter(cells, lambda s: ~s["first_code"].eqNullSafe(s["last_code"]))
    return pairs.select("encounter_id", F.inline(differ))


def codes_from_observations(obs: DataFrame, definition: ReportDefinition) -> DataFrame:
    """Per encounter with observations: each coded column's smallest code among them, NULL if none matches.

    Observations are matched to the rule list (a few hundred rows, from the compiled definition) on
    ``(concept_id, value_coded)``, then reduced per encounter with one ``min`` per column. Copies of an
    observation cannot change a minimum, so no de-duplication shuffle is needed.
    """
    spark = obs.sparkSession
    coded = definition.coded_columns
    rules = spark.createDataFrame(
        [(c.concept, ans, c.pos, code) for c in coded for code, ans in c.rules if ans is not None],
        "concept_id int, value_coded int, column_pos int, code int",
    )
    known = obs.where(F.col("encounter_id").isNotNull()).select("encounter_id", "concept_id", "value_coded")
    return known.join(rules, ["concept_id", "value_coded"], "left").groupBy("encounter_id").agg(
        *[F.min(F.when(F.col("column_pos") == c.pos, F.col("code"))).alias(c.name) for c in coded]
    )


def codes_long(df: DataFrame, definition: ReportDefinition, obs: str = "obs", key: str = "encounter_id") -> DataFrame:
    """``(key, column_pos, code)`` for every non-NULL coded cell of the decoded packed strings."""
    cells = F.filter(
        F.array(*[F.struct(F.lit(c.pos).alias("column_pos"), c.expr(obs).alias("code")) for c in definition.coded_columns]),
        lambda s: s["code"].isNotNull(),
    )
    return df.select(key, F.inline(cells))


def observation_codes_long(obs: DataFrame, definition: ReportDefinition) -> DataFrame:
    """``(encounter_id, column_pos, code)``: each column's smallest code among an encounter's
    coded observations that match one of its rules (a join with the short rule list, then one small
    aggregate keyed by encounter and column; copies cannot change a minimum)."""
    spark = obs.sparkSession
    rules = spark.createDataFrame(
        [(c.concept, ans, c.pos, code) for c in definition.coded_columns for code, ans in c.rules if ans is not None],
        "concept_id int, value_coded int, column_pos int, code int",
    )
    matched = obs.where(F.col("encounter_id").isNotNull() & F.col("value_coded").isNotNull()).select(
        "encounter_id", "concept_id", "value_coded"
    ).join(rules, ["concept_id", "value_coded"])
    return matched.groupBy("encounter_id", "column_pos").agg(F.min("code").alias("code"))


def sparse_agreement(a_long: DataFrame, b_long: DataFrame, compared: DataFrame, definition: ReportDefinition) -> DataFrame:
    """Per coded column: compared keys, equal codes (NULL-safe) and differing codes.

    Both sides hold only non-NULL cells, so a cell missing on both sides is two NULLs, which
    agree; a full outer join finds every differing cell and ``n_equal`` is the remainder. The
    number of compared keys is counted once, as a plain number.
    """
    spark = compared.sparkSession
    n = F.lit(compared.count())
    a = a_long.join(compared, "encounter_id", "left_semi").withColumnRenamed("code", "a_code")
    b = b_long.join(compared, "encounter_id", "left_semi").withColumnRenamed("code", "b_code")
    cells = a.join(b, ["encounter_id", "column_pos"], "full_outer")
    differ = cells.where(~F.col("a_code").eqNullSafe(F.col("b_code"))).groupBy("column_pos").agg(
        F.count(F.lit(1)).alias("n_differ")
    )
    cols = spark.createDataFrame([(c.pos, c.name) for c in definition.coded_columns], "column_pos int, report_column string")
    out = cols.join(differ, "column_pos", "left").withColumn("n_differ", F.coalesce("n_differ", F.lit(0)))
    return out.select(
        "report_column",
        n.cast("bigint").alias("n_compared"),
        (n - F.col("n_differ")).cast("bigint").alias("n_equal"),
        F.col("n_differ").cast("bigint").alias("n_differ"),
    )
