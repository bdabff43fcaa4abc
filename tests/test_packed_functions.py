"""Decoder semantics on hand-built packed strings, every codebook rule, and properties.

All packed strings here are made up for the tests; none comes from a real patient.
"""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.functions import packed
from carelake.functions.sql import register_sql_functions
from carelake.operators import packed_tables
from carelake.operators.codebook import ReportDefinition
from carelake.sources.tables import read_table
from conftest import data_dir

VISIT = 1834  # cur_visit_type: answers 1068, 7850, 1246, 2345, 10037 give codes 1..5
NOTE = 1915  # other_cancer, free text
VISIT_RULES = [(1, 1068), (2, 7850), (3, 1246), (4, 2345), (5, 10037)]

# (obs, cur_visit_type, other_cancer default, other_cancer legacy)
EDGE_CASES = [
    ("!!1834=7850!! ## !!1915=a!! ## !!5219=1!!", 2, ["a"], "[a]"),
    ("!!1915=a!! ## !!1834=1068!!", 1, ["a"], "[]"),
    ("!!1834=1068!! ## !!1915=a!!", 1, ["a"], "[]"),
    ("!!1834=1246!! ## !!1915=a!! ## !!1915=b!! ## !!1915=c!! ## !!5219=1!!", 3, ["a", "b", "c"], "[a, c]"),
    ("!!1834=10037!! ## !!1834=1068!!", 1, None, None),
    ("!!1834=999999!!", None, None, None),
    ("!!11834=1068!! ## !!1834=10680!!", None, None, None),
    ("!!1834=2345!! ## !!1915=x=y, z!!! ## !!5219=1!!", 4, ["x=y, z!"], "[x=y, z!]"),
    ("!!1834=2345!! ## !!1915=!! ## !!5219=1!! ## !!5220=1!!", 4, [""], "[!! ## !!5219=1]"),
    ("!!1834=2345!! ## !!1915=a\nb!! ## !!5219=1!!", 4, ["a\nb"], "[]"),
    ("!!1915=see !!1834=1068!! above!!", 1, ["see !!1834=1068!! above"], "[]"),
    ("!!1915=a", None, None, "[]"),
    ("junk", None, None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def definition(spark):
    return ReportDefinition.from_codebook(read_table(spark, data_dir("sf0.001"), "codebook"))


def _one(spark, obs, *cols):
    return spark.createDataFrame([(obs,)], "obs string").select(*cols).first()


@pytest.mark.parametrize("obs,code,default,legacy", EDGE_CASES)
def test_edge_cases(spark, obs, code, default, legacy):
    row = _one(
        spark,
        obs,
        packed.decode_coded("obs", VISIT, VISIT_RULES).alias("code"),
        packed.decode_values("obs", NOTE).alias("default"),
        F.when(packed.has_concept("obs", NOTE), packed.legacy_render(packed.legacy_extract_values("obs", NOTE))).alias("legacy"),
    )
    assert row.code == code
    assert row.default == default
    assert row.legacy == legacy


@pytest.mark.parametrize("obs,code,default,legacy", EDGE_CASES)
def test_column_and_sql_text_forms_agree(spark, obs, code, default, legacy):
    df = spark.createDataFrame([(obs,)], "obs string")
    by_name = df.select(packed.decode_coded("obs", VISIT, VISIT_RULES), packed.extract_values("obs", NOTE)).first()
    by_col = df.select(packed.decode_coded(F.col("obs"), VISIT, VISIT_RULES), packed.extract_values(F.col("obs"), NOTE)).first()
    assert tuple(by_name) == tuple(by_col)


def test_report_decodes_the_last_listed_answer_of_every_coded_column(spark, definition):
    # made-up packed strings: each column's question with its last answer, one row per column
    coded = [c for c in definition.coded_columns if c.rules]
    rows = [(i, i, 38, 1, f"!!{c.concept}={c.rules[-1][1]}!!") for i, c in enumerate(coded)]
    df = spark.createDataFrame(rows, "person_id long, encounter_id long, encounter_type int, location_id int, obs string")
    report = {r["encounter_id"]: r for r in packed_tables.oncology_report(df, definition).collect()}
    for i, c in enumerate(coded):
        assert report[i][c.name] == c.rules[-1][0], c.name


def test_report_shape(spark, definition):
    df = spark.createDataFrame([], "person_id long, encounter_id long, encounter_type int, location_id int, obs string")
    out = packed_tables.oncology_report(df, definition)
    assert len(out.columns) == 4 + len(definition.columns) == 105
    assert out.columns[4:] == definition.names
    kept = packed_tables.oncology_report(df, definition, keep_packed=True)
    assert len(kept.columns) == 106 and kept.columns[4] == "obs"
    assert len(definition.coded_columns) == 82
    assert sum(len(c.rules) for c in definition.coded_columns) == 420


def test_every_rule_decodes_alone(spark, definition):
    rows = []
    for c in definition.coded_columns:
        for code, ans in c.rules:
            rows.append((c.pos, code, packed.answer_token(c.concept, ans)))
    df = spark.createDataFrame(rows, "pos int, code int, obs string")
    report = df.select("pos", "code", *definition.select_exprs("obs"))
    by_pos = {c.pos: c.name for c in definition.columns}
    bad = []
    for r in report.collect():
        d = r.asDict()
        if d[by_pos[d["pos"]]] != d["code"]:
            bad.append((d["pos"], d["code"], d[by_pos[d["pos"]]]))
    assert not bad


def test_sql_function_matches_column_function(spark):
    register_sql_functions(spark)
    register_sql_functions(spark)  # a second registration replaces the first
    df = spark.createDataFrame([(c[0],) for c in EDGE_CASES], "obs string")
    df.createOrReplaceTempView("packed_cases")
    got = spark.sql("SELECT obs, GetValues(obs, 1915) AS v FROM packed_cases").collect()
    want = df.select("obs", packed.extract_values("obs", NOTE).alias("v")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_well_formed(spark):
    cases = {
        "!!1=a!!": True,
        "!!1=a!! ## !!22=b!!": True,
        "!!1=a!! ## !!x=b!!": False,
        "": False,
        "junk": False,
        "!!1=a": False,
        "!!1=a!!\n": False,
        "!!1=a!!##!!2=b!!": True,  # one piece "1=a!!##!!2=b" still starts with digits and '='
        "!!!!": False,
        "!!2=1!! ## !!1=2!!": True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "obs string")
    got = {r.obs: r.ok for r in df.select("obs", packed.is_well_formed("obs").alias("ok")).collect()}
    assert got == cases


token = st.tuples(st.sampled_from([1834, 1915, 6584, 7176, 9918]), st.sampled_from(["1068", "7850", "1115", "6485", "x y", ""]))


@settings(max_examples=25, deadline=None)
@given(st.lists(token, min_size=1, max_size=8), st.randoms())
def test_token_order_never_changes_codes(spark, definition, toks, rnd):
    def pack(ts):
        return " ## ".join(f"!!{c}={v}!!" for c, v in ts)

    shuffled = list(toks)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame([(pack(toks),), (pack(shuffled),)], "obs string")
    coded = [c for c in definition.coded_columns]
    a, b = df.select(*[c.expr("obs").alias(c.name) for c in coded]).collect()
    assert a == b


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 99999), st.text(alphabet="abc ,=#é\n", max_size=6)), min_size=1, max_size=6))
def test_unpack_inverts_pack(spark, facts):
    rows = [(i, 7, c, None, None, None, v) for i, (c, v) in enumerate(facts)]
    obs = spark.createDataFrame(
        rows, "obs_id long, encounter_id long, concept_id int, value_coded int, value_datetime timestamp_ntz, value_numeric double, value_text string"
    )
    packed_df = packed_tables.pack_observations(obs)
    flat = packed_df.select("encounter_id", F.lit(1).cast("long").alias("person_id"), F.lit(None).cast("timestamp_ntz").alias("date_created"), "obs")
    back = packed_tables.unpack_observations(flat).select("concept_text", "value").collect()
    if any("!! ## !!" in v for _, v in facts):
        return  # such values cannot round-trip; the format has no escaping
    assert sorted((r.concept_text, r.value) for r in back) == sorted((str(c), v) for c, v in facts)


def test_positions_count_every_piece(spark):
    df = spark.createDataFrame([(1, 2, None, "!!5=a!! ## !!junk!! ## !!6=b!!")], "encounter_id long, person_id long, date_created timestamp_ntz, obs string")
    rows = packed_tables.unpack_observations(df).collect()
    assert [(r.position, r.concept_id, r.value) for r in rows] == [(1, 5, "a"), (3, 6, "b")]


def test_random_rows_match_substring_rule(spark, definition):
    """The guarded chain equals a direct reading of the rule: smallest listed code present."""
    rnd = random.Random(3)
    col = definition.column("chemo_drug")
    answers = [a for _, a in col.rules] + [1, 999999]
    strings = []
    for _ in range(40):
        toks = [f"!!{col.concept}={rnd.choice(answers)}!!" for _ in range(rnd.randint(0, 4))]
        strings.append(" ## ".join(toks) if toks else "junk")
    df = spark.createDataFrame([(s,) for s in strings], "obs string")
    got = [r[0] for r in df.select(col.expr("obs")).collect()]
    for s, g in zip(strings, got):
        hits = [code for code, a in col.rules if f"!!{col.concept}={a}!!" in s]
        assert g == (min(hits) if hits else None)


def test_drop_packed_step_has_105_columns(spark):
    from carelake.plans import step_jobs

    df = step_jobs.drop_packed(spark, data_dir("sf0.001"))
    assert len(df.columns) == 105 and "obs" not in df.columns
    assert df.count() == read_table(spark, data_dir("sf0.001"), "flat_obs").where("encounter_type IN (38, 39)").count()
