"""Learned jobs: missed-return risk, implausible measurements, and missing cancer types.

All three build features with DataFrame expressions and fit with Spark ML or Spark
aggregates, so training data never leaves the cluster, and scoring is a projection.

* ``missed_visit_risk_model``: logistic regression on scheduled returns whose outcome is
  known, trained on the older schedules and evaluated on the newer ones (a time split), then
  applied to every oncology encounter that schedules a return.
* ``numeric_value_anomaly_model``: robust ranges (median and median absolute deviation) per
  numeric question and a usual value per patient, learned with mergeable quantile sketches. What is
  expected moves from the question's median towards the patient's own as their values add up. A
  value far from both, one near 100 or 1/100 times the expected one, or a zero or negative value
  on a question whose values are normally positive, is flagged.
* ``cancer_type_imputation_model``: regularised multinomial logistic regression over hashed
  tokens (the other coded report answers and the words of the free-text answers), fitted on
  oncology encounters with a recorded cancer type and used to propose one where it is missing.
  Without signal in the tokens it falls back to the class frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import observations as obs_ops
from carelake.operators import packed_tables
from carelake.operators.codebook import ReportDefinition
from carelake.operators.sequence import day_bucket, sequence_scan
from carelake.plans.common import ONCOLOGY_TYPES, report_definition, table
from carelake.workspace import cut_lineage, stored

MISSED_GRACE_DAYS = 30  # a return more than this late (or never) counts as missed
TRAIN_SHARE = 0.8  # the older share of labelled schedules, used for training when the rest is held back
ROBUST_Z = 6.0  # distance from the median, in robust standard deviations, that is implausible
UNIT_RATIO = (50.0, 200.0)  # a value this many times the expected one looks like a unit slip
MAD_TO_SIGMA = 1.4826  # median absolute deviation to standard deviation, normal data
PRIOR_VALUES = 2.0  # how many values of a patient the question's median outweighs
QUANTILE_ACCURACY = 10_000
HASH_FEATURES = 1 << 12
RISK_COLUMNS = ("cur_visit_type", "ecog_performance", "patient_on_chemo", "treatment_plan", "cancer_stage")
WORD_PATTERN = r"[^\p{L}]+"  # free text is split on anything that is not a letter


# --- missed return risk -------------------------------------------------------------------

def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encounters with their place in the patient's history."""
    enc = table(spark, base_dir, "encounters").where(F.col("patient_id").isNotNull()).select(
        "encounter_id", "patient_id", "encounter_type", "location_id", "encounter_datetime"
    )
    seq = sequence_scan(
        enc, "patient_id", ["encounter_datetime", "encounter_id"], day_bucket("encounter_datetime"),
        lag_cols=["encounter_datetime"], number="visit_number",
    )
    return seq.withColumn(
        "days_since_prev", F.datediff(F.to_date("encounter_datetime"), F.to_date("prev_encounter_datetime"))
    ).drop("prev_encounter_datetime")


def _tokens(prefix: str, col: Column) -> Column:
    return F.when(col.isNotNull(), F.concat(F.lit(prefix + "="), col.cast("string")))


def missed_visit_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per scheduled return at a known encounter, with features and outcome.

    ``missed`` is 1 when the next visit came more than the grace period late or never, 0
    otherwise, and NULL when the data end too early to know or the return is dated before the
    encounter that schedules it, as placeholder dates are.
    """
    from carelake.plans.timeline_jobs import return_to_clinic_adherence

    adherence = return_to_clinic_adherence(spark, base_dir)
    visits = _visits(spark, base_dir)
    horizon = table(spark, base_dir, "encounters").agg(F.max(F.to_date("encounter_datetime"))).scalar()
    definition = report_definition(spark, base_dir).only(list(RISK_COLUMNS))
    latest = packed_tables.latest_versions(table(spark, base_dir, "flat_obs"))
    report = latest.select("encounter_id", *definition.select_exprs("obs"))
    ex = adherence.join(visits, ["encounter_id", "patient_id"]).join(report, "encounter_id", "left")
    late = F.col("next_visit_date").isNull() | (F.col("days_late") > MISSED_GRACE_DAYS)
    known = (F.date_add(F.col("scheduled_date"), MISSED_GRACE_DAYS) < horizon) & (
        F.col("scheduled_date") >= F.to_date("encounter_datetime")
    )
    tokens = F.filter(
        F.array(
            _tokens("loc", F.col("location_id")),
            _tokens("type", F.col("encounter_type")),
            *[_tokens(c, F.col(c)) for c in RISK_COLUMNS],
        ),
        lambda t: t.isNotNull(),
    )
    return ex.select(
        "obs_id", "encounter_id", "patient_id", "encounter_type", "scheduled_date",
        F.when(known, late.cast("double")).alias("missed"),
        F.datediff(F.col("scheduled_date"), F.to_date("encounter_datetime")).cast("double").alias("lead_days"),
        F.log1p(F.col("visit_number").cast("double")).alias("log_visits"),
        F.coalesce(F.col("days_since_prev").cast("double"), F.lit(-1.0)).alias("gap_days"),
        F.col("days_since_prev").isNull().cast("double").alias("first_visit"),
        tokens.alias("tokens"),
    )


def _risk_pipeline() -> Pipeline:
    hashed = HashingTF(inputCol="tokens", outputCol="cat", numFeatures=HASH_FEATURES, binary=True)
    assembled = VectorAssembler(
        inputCols=["lead_days", "log_visits", "gap_days", "first_visit", "cat"], outputCol="features", handleInvalid="keep"
    )
    lr = LogisticRegression(labelCol="missed", featuresCol="features", tol=1e-4, regParam=0.01, standardization=True)
    return Pipeline(stages=[hashed, assembled, lr])


@dataclass
class RiskModel:
    model: PipelineModel
    test_auc: float | None = None


def fit_missed_visit_model(examples: DataFrame, evaluate: bool = False, train_share: float = TRAIN_SHARE) -> RiskModel:
    """Fit on all schedules with a known outcome.

    With ``evaluate``, fit on the older ones only and report the area under ROC on the newer ones.
    """
    labelled = examples.where(F.col("missed").isNotNull()).withColumn("_day", F.unix_date("scheduled_date"))
    if not evaluate:
        return RiskModel(_risk_pipeline().fit(labelled))
    cutoff = labelled.approxQuantile("_day", [train_share], 0.001)
    cutoff_day = int(cutoff[0]) if cutoff else 0
    train = labelled.where(F.col("_day") <= cutoff_day)
    test = labelled.where(F.col("_day") > cutoff_day)
    model = _risk_pipeline().fit(train)
    auc = None
    if not test.isEmpty() and test.select("missed").distinct().count() > 1:
        auc = BinaryClassificationEvaluator(labelCol="missed", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    return RiskModel(model, auc)


def missed_visit_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk that the patient misses the return scheduled at each oncology encounter."""
    # fitted and scored: materialised once in shared storage, not on executor heaps
    examples = cut_lineage(missed_visit_examples(spark, base_dir))
    fitted = fit_missed_visit_model(examples)
    onc = examples.where(F.col("encounter_type").isin(list(ONCOLOGY_TYPES)))
    scored = fitted.model.transform(onc)
    return scored.select(
        "obs_id", "encounter_id", "patient_id", "scheduled_date",
        vector_to_array("probability")[1].alias("risk"),
        F.col("missed").cast("int").alias("missed"),
    )


# --- implausible numeric values -------------------------------------------------------------

def numeric_ranges(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learned ranges: per question (median, robust sd, low percentile) and per patient (median).

    Medians and absolute deviations come from ``percentile_approx``, a mergeable sketch, so a
    question holding a large share of rows is summarised on every task and merged. The table of
    questions is stored before values are joined with it: Spark sees how small it is and need
    not shuffle the values by question.
    """
    med = F.percentile_approx("value_numeric", 0.5, QUANTILE_ACCURACY)
    per_q = stored(
        values.groupBy("concept_id").agg(
            med.alias("q_median"), F.percentile_approx("value_numeric", 0.01, QUANTILE_ACCURACY).alias("q_p01")
        ),
        "numeric_medians",
    )
    dev = values.join(per_q.select("concept_id", "q_median"), "concept_id").select(
        "concept_id", F.abs(F.col("value_numeric") - F.col("q_median")).alias("dev")
    )
    mad = dev.groupBy("concept_id").agg(F.percentile_approx("dev", 0.5, QUANTILE_ACCURACY).alias("q_mad"))
    per_q = per_q.join(mad, "concept_id").withColumn(
        "q_sd", F.greatest(F.col("q_mad") * F.lit(MAD_TO_SIGMA), F.abs(F.col("q_median")) * F.lit(0.01), F.lit(1e-9))
    )
    per_p = values.groupBy("concept_id", "person_id").agg(med.alias("p_median"), F.count(F.lit(1)).alias("p_n"))
    return stored(per_q, "numeric_ranges"), per_p


def score_numeric_values(values: DataFrame, per_q: DataFrame, per_p: DataFrame) -> DataFrame:
    """Every value with its expected value, robust z-score and the reason it is implausible."""
    v = F.col("value_numeric")
    scored = values.join(per_q, "concept_id").join(per_p, ["concept_id", "person_id"], "left")
    others = F.coalesce(F.col("p_n") - 1, F.lit(0))  # a value says nothing about what to expect of itself
    own = others / (others + PRIOR_VALUES)
    expected = F.col("q_median") + own * (F.coalesce("p_median", "q_median") - F.col("q_median"))
    z_q = F.abs(v - F.col("q_median")) / F.col("q_sd")
    z_expected = F.abs(v - expected) / F.col("q_sd")
    ratio = F.when((others > 0) & (expected > 0), v / expected)  # a slip shows against the patient's other values
    lo, hi = UNIT_RATIO
    unit_slip = (ratio.between(lo, hi)) | (ratio.between(1.0 / hi, 1.0 / lo))
    reason = (
        F.when((v <= 0) & (F.col("q_p01") > 0), F.lit("non_positive"))
        .when(F.coalesce(unit_slip, F.lit(False)), F.lit("unit_error"))
        .when((z_q > ROBUST_Z) & (z_expected > ROBUST_Z), F.lit("outlier"))
    )
    return scored.select(
        "obs_id", "person_id", "concept_id", "value_numeric",
        expected.alias("expected_value"), z_q.alias("robust_z"), reason.alias("reason"),
    )


def numeric_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct numeric observations of questions whose datatype is Numeric."""
    v = F.col("value_numeric")
    numeric_q = table(spark, base_dir, "concepts").where(F.col("datatype") == "Numeric").select("concept_id")
    return (
        table(spark, base_dir, "obs")
        .where(v.isNotNull() & ~F.isnan(v))
        .select("obs_id", "person_id", "concept_id", "value_numeric")
        .join(numeric_q, "concept_id", "left_semi")
        .dropDuplicates(["obs_id"])
    )


def numeric_value_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Implausible numeric measurements, with the expected value and the reason."""
    values = stored(numeric_values(spark, base_dir), "numeric_values")
    per_q, per_p = numeric_ranges(values)
    return score_numeric_values(values, per_q, per_p).where(F.col("reason").isNotNull())


# --- missing cancer type ----------------------------------------------------------------------

def cancer_type_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest oncology encounters with tokens from their other report answers and notes."""
    definition = report_definition(spark, base_dir)
    latest = obs_ops.cohort_by_encounter_type(packed_tables.latest_versions(table(spark, base_dir, "flat_obs")), ONCOLOGY_TYPES)
    return latest.select(
        "encounter_id", "person_id",
        definition.column("cancer_type").expr("obs").alias("cancer_type"),
        imputation_tokens(definition, "obs").alias("tokens"),
    )


def imputation_tokens(definition: ReportDefinition, obs: str) -> Column:
    """``name=code`` for every coded answer but the cancer type, plus ``w:word`` per note word."""
    coded = [_tokens(c.name, c.expr(obs)) for c in definition.coded_columns if c.name != "cancer_type"]
    coded_arr = F.filter(F.array(*coded), lambda t: t.isNotNull())
    texts = [
        F.coalesce(c.expr(obs), F.array().cast("array<string>"))
        for c in definition.columns
        if not c.coded and c.kind == "text"
    ]
    words = F.filter(
        F.split(F.lower(F.array_join(F.flatten(F.array(*texts)), " ")), WORD_PATTERN), lambda w: F.length(w) > 0
    )
    return F.concat(coded_arr, F.transform(words, lambda w: F.concat(F.lit("w:"), w)))


def _imputation_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
            LogisticRegression(labelCol="label", featuresCol="features", family="multinomial", tol=1e-4, regParam=0.05),
        ]
    )


@dataclass
class ImputationModel:
    model: PipelineModel
    labels: list[int]  # class index -> cancer_type code
    held_out_accuracy: float | None = None

    def predicted_code(self, prediction: Column) -> Column:
        codes = F.array(*[F.lit(c) for c in self.labels])
        return F.element_at(codes, prediction.cast("int") + 1)


def fit_cancer_type_model(examples: DataFrame, evaluate: bool = False, test_share: float = 0.2) -> ImputationModel:
    """Fit on all encounters with a cancer type.

    With ``evaluate``, a share of the patients is held back with all their encounters, and the accuracy
    on those is reported.

    Codes are indexed to contiguous class numbers first (the classifier needs 0..k-1), and
    predictions are mapped back through the same index.
    """
    labelled = examples.where(F.col("cancer_type").isNotNull())
    indexer = StringIndexer(inputCol="cancer_type", outputCol="label", stringOrderType="alphabetAsc").fit(labelled)
    labels = [int(x) for x in indexer.labels]
    indexed = indexer.transform(labelled)
    if not evaluate:
        return ImputationModel(_imputation_pipeline().fit(indexed), labels)
    held_back = F.pmod(F.xxhash64("person_id"), F.lit(1000)) < test_share * 1000
    train, test = indexed.where(~held_back), indexed.where(held_back)
    model = _imputation_pipeline().fit(train)
    acc = None
    if not test.isEmpty():
        acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(model.transform(test))
    return ImputationModel(model, labels, acc)


def cancer_type_imputation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A proposed cancer type, with its probability, for oncology encounters lacking one."""
    examples = cut_lineage(cancer_type_examples(spark, base_dir))
    fitted = fit_cancer_type_model(examples)
    missing = examples.where(F.col("cancer_type").isNull())
    scored = fitted.model.transform(missing)
    return scored.select(
        "encounter_id", "person_id",
        fitted.predicted_code(F.col("prediction")).alias("predicted_cancer_type"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
