"""Registry, planning, privacy and merge jobs on small tables written out by the tests."""

from __future__ import annotations

import hashlib
import hmac
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from carelake.plans import merge_jobs, planning_jobs, privacy_jobs, registry_jobs, timeline_jobs
from carelake.sources.tables import SCHEMAS, read_table
from carelake.streaming import appointment_book
from carelake.streaming.obs_streams import StreamPaths
from conftest import data_dir

DAY = timedelta(days=1)
# concept: (column, {answer: code}) of a made-up codebook
CODED = {7176: ("cancer_type", [6485, 6514]), 6504: ("method_of_diagnosis", [6505, 6506]), 6582: ("cancer_stage", [1067, 6566]), 8723: ("treatment_plan", [7465, 8427])}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


@pytest.fixture
def write(spark, tmp_path):
    """Write tables given as lists of dicts; missing columns are null and missing tables empty."""

    def go(**tables) -> str:
        rows = [(i, n, c, a, k, "coded") for i, (c, (n, answers)) in enumerate(CODED.items()) for k, a in enumerate(answers, 1)]
        rows.append((9, "diagnosis_date", 9728, None, None, "date"))
        codebook = [dict(zip(SCHEMAS["codebook"].names, r, strict=True)) for r in rows]
        for name in ("encounters", "obs", "flat_obs", "loaded_encounters", "codebook"):
            given = codebook if name == "codebook" else tables.get(name, [])
            data = [tuple(r.get(c) for c in SCHEMAS[name].names) for r in given]
            spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return go


def enc(id, patient, when, type=1, clinic=1, created=None):
    when = at(when) if isinstance(when, str) else when
    return {
        "encounter_id": id, "patient_id": patient, "encounter_datetime": when, "encounter_type": type, "location_id": clinic,
        "date_created": created or when,
    }


def ob(id, person, when, concept=1, **more):
    return {"obs_id": id, "person_id": person, "obs_datetime": at(when), "concept_id": concept, "date_created": at(when)} | more


def flat(id, person, when, obs, type=38, created=None):
    when = at(when)
    return {"encounter_id": id, "person_id": person, "encounter_datetime": when, "encounter_type": type, "obs": obs, "date_created": created or when}


def order(id, person, when, drug):
    return [ob(id, person, when, 40001), ob(id + 1, person, when, 9918, value_group_id=id, value_coded=drug)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_appointment_book_in_any_order(spark, tmp_path):
    feed = [
        ob(1, 1, "2020-01-01 09:00", 5096, value_datetime=at("2020-02-01"), location_id=4),
        ob(2, 1, "2020-01-01 09:00", 5096, value_datetime=at("2020-03-01"), location_id=5),  # same time, greater id
        ob(3, 1, "2020-01-01 23:59", 7),  # later, but the same day
        ob(4, 2, "2020-01-05 10:00", 5096, value_datetime=at("1900-01-01")),
        ob(5, 2, "2020-01-06 00:00", 7),
        ob(6, 3, "2020-01-06 00:00", 5096),  # no date
        ob(7, 4, "2019-01-06 00:00", 5096, value_datetime=at("2019-02-01")),
        ob(8, 4, "2018-01-06 00:00", 5096, value_datetime=at("2018-02-01")),
    ]
    want = [(1, 2, 5, date(2020, 3, 1), False), (2, 4, None, date(1900, 1, 1), True), (4, 7, None, date(2019, 2, 1), False)]
    for seed in range(3):
        random.Random(seed).shuffle(arrivals := feed + feed[::2])
        paths = StreamPaths(f"{tmp_path}/{seed}/feed", f"{tmp_path}/{seed}/out", f"{tmp_path}/{seed}/checkpoint")
        for part in (arrivals[:5], arrivals[5:], []):  # stops between the parts
            data = [tuple(r.get(c) for c in SCHEMAS["obs"].names) for r in part]
            spark.createDataFrame(data, SCHEMAS["obs"]).coalesce(1).write.mode("append").parquet(paths.source)
            appointment_book.stream_appointments(spark, paths)
        assert rows(appointment_book.current_appointments(spark, paths.output)) == want


def test_orphans_get_the_nearest_encounter(spark, write):
    visits = [enc(10, 1, "2020-01-01"), enc(9, 1, "2020-01-03"), enc(8, 1, "2020-01-03"), enc(7, 1, "2020-01-09"), enc(6, 2, "2020-01-01"), enc(5, None, "2020-01-01")]
    lost = [
        ob(1, 1, "2020-01-02"),  # as far from both: the earlier
        ob(2, 1, "2020-01-02 00:01"),
        ob(3, 1, "2020-01-03"),
        ob(4, 1, "2019-01-01"),
        ob(5, 1, "2024-01-01", encounter_id=404),
        ob(6, 3, "2020-01-01"),
        ob(7, 1, "2020-01-06"),  # tie again, two encounters before
    ]
    base = write(encounters=visits, obs=[*lost, lost[0], ob(8, 1, "2020-01-01", encounter_id=10)])
    found = {r["obs_id"]: (r["proposed_encounter_id"], r["proposed_datetime"]) for r in timeline_jobs.orphan_observation_relink(spark, base).collect()}
    first, second = at("2020-01-01"), at("2020-01-03")
    assert found == {1: (10, first), 2: (8, second), 3: (8, second), 4: (10, first), 5: (7, at("2020-01-09")), 6: (None, None), 7: (8, second)}


def test_registry_takes_each_field_from_its_earliest_encounter(spark, write):
    base = write(
        flat_obs=[
            flat(1, 1, "2020-01-01", "!!7176=6485!! ## !!9728=2019-13-01!! ## !!8723=8427!!"),
            flat(2, 1, "2020-02-01", "!!6504=6506!! ## !!7176=6485!! ## !!8723=7465!! ## !!9728=2019-05-02 00:00:00.0!! ## !!9728=2019-04-01x!!"),
            flat(3, 1, "2020-02-01", "!!6504=6505!! ## !!7176=6485!! ## !!9728=unknown!!"),
            flat(3, 1, "2020-02-01", "!!7176=6514!!", created=at("2019-01-01")),  # an older version
            flat(4, 1, "2020-03-01", "!!7176=6514!!"),
            flat(5, 1, "2020-03-01", "!!7176=6514!!", type=1),
            flat(6, 2, "2020-03-01", None),
            flat(7, 3, "2020-03-01", "!!7176=6485!!"),
        ],
        encounters=[enc(1, 1, "2021-01-01"), enc(2, 1, "2020-01-01")],
        obs=order(10, 1, "2019-03-31", 1) + order(20, 1, "2019-04-11 08:00", 2) + order(30, 2, "2019-04-11", 3),
    )
    assert rows(registry_jobs.cancer_registry_cases(spark, base)) == [
        (1, 1, 3, at("2020-01-01"), date(2019, 4, 1), 2, None, 2, at("2021-01-01")),
        (1, 2, 1, at("2020-03-01"), None, None, None, None, at("2021-01-01")),
        (3, 1, 1, at("2020-03-01"), None, None, None, None, None),
    ]
    assert rows(registry_jobs.treatment_delay(spark, base)) == [(1, 1, 1, 10, 10)]


def test_pathways_list_each_drug_once(spark, write):
    orders = order(10, 1, "2020-01-02", 7) + order(20, 1, "2020-01-01", 9) + order(30, 1, "2020-01-03", 9) + order(40, 2, "2020-01-01", 9)
    orders += order(50, 2, "2020-01-01", 10) + order(60, 3, "2020-01-01", None) + order(70, 4, "2021-01-01", 7) + order(80, 5, "2022-01-01", 7)
    base = write(obs=orders + orders[:3])
    assert rows(registry_jobs.treatment_pathways(spark, base)) == [("7", 1, 2), ("9>10", 2, 1), ("9>7", 2, 1)]


def test_retention_curve_reaches_zero_when_the_last_patient_is_lost(spark, write):
    visits = [
        enc(1, 1, "2020-01-01", 38), enc(2, 1, "2020-01-11"),
        enc(3, 2, "2019-01-01"), enc(4, 2, "2020-01-01", 39), enc(5, 2, "2020-01-21"),
        enc(6, 3, "2020-01-01", 38), enc(7, 3, "2020-01-21"),
        enc(8, 4, "2020-01-01", 1),  # never seen in oncology
        enc(9, 5, "2024-07-05", 38),  # 180 days before the end: still in care
        enc(10, 6, "2024-07-04", 38), enc(11, 6, "2025-01-01", 38),  # lost; what comes later is not known yet
    ]
    base = write(encounters=visits, flat_obs=[flat(i, i, "2020-01-01", "!!7176=6514!!") for i in (5, 6)])
    found = rows(registry_jobs.follow_up_survival(spark, base))
    assert found == [(2, 0, 2, 1, 0.5), (None, 10, 3, 1, pytest.approx(2 / 3)), (None, 20, 2, 2, 0.0)]


def test_drug_signals_count_patients_once(spark, write):
    def finding(id, person, when):
        return ob(id, person, when, 500, value_coded=1)

    orders = order(10, 1, "2020-01-01", 7) + order(20, 2, "2020-01-01", 7) + order(30, 3, "2020-01-01", 9) + order(40, 4, "2020-01-01", 9)
    seen = [finding(100, 1, "2020-01-02"), finding(101, 1, "2020-01-31"), finding(102, 2, "2020-02-01"), finding(103, 3, "2020-01-01 20:00"), finding(104, 4, "2020-01-31")]
    base = write(obs=orders + seen + seen)
    assert rows(registry_jobs.drug_event_signals(spark, base)) == [(7, 500, 1, 2, 1, 2, 1, 1.0), (9, 500, 1, 2, 1, 2, 1, 1.0)]


def test_research_extract_links_and_hides(spark, write):
    facts = [
        ob(1, 1, "2020-03-10 10:00", encounter_id=5, value_datetime=at("2020-03-20 11:00"), value_text="made up for the test: a name"),
        ob(2, 1, "2020-03-01", 2, encounter_id=1, value_numeric=3.5),
        ob(3, 2, "2020-03-10", 3, value_datetime=at("2099-01-01"), value_coded=4, value_drug=6),
    ]
    base = write(obs=[*facts, facts[0]])
    secret = b"made up for the test"
    found = {r["concept_id"]: r for r in privacy_jobs.deidentified_research_extract(spark, base, secret).collect()}
    assert len(found) == 3 and "value_text" not in found[1]

    def key(purpose, id):
        return hmac.new(secret, f"{purpose}:{id}".encode(), hashlib.sha256).hexdigest()

    assert found[1]["patient_key"] == found[2]["patient_key"] == key("patient", 1) != found[3]["patient_key"]
    assert found[2]["encounter_key"] == key("encounter", 1) and found[3]["encounter_key"] is None
    shift = date(2020, 3, 10) - found[1]["obs_date"]
    assert DAY <= shift <= 365 * DAY and found[2]["obs_date"] == date(2020, 3, 1) - shift
    assert found[1]["value_date"] == date(2020, 3, 20) - shift and found[3]["value_date"] is None
    assert (found[3]["value_coded"], found[3]["value_drug"], found[2]["value_numeric"]) == (4, 6, 3.5)


def test_research_releases_link_by_secret_alone(spark, tmp_path):
    base = data_dir("sf0.001")
    secret = b"another one made up for the test"
    first = privacy_jobs.deidentified_research_extract(spark, base, secret)
    assert rows(first) == rows(privacy_jobs.deidentified_research_extract(spark, base, secret))
    obs = read_table(spark, base, "obs")
    assert first.count() == obs.select("obs_id").distinct().count()
    assert first.select("patient_key").distinct().count() == obs.select("person_id").distinct().count()
    fresh = privacy_jobs.deidentified_research_extract(spark, base)
    assert fresh.join(first.select("patient_key").distinct(), "patient_key").count() == 0
    first.write.parquet(f"{tmp_path}/release")
    for file in (tmp_path / "release").iterdir():
        assert secret not in file.read_bytes() and secret.hex().encode() not in file.read_bytes()
    with pytest.raises(ValueError, match="16 bytes"):
        privacy_jobs.deidentified_research_extract(spark, base, b"short")


def test_erasure_is_complete_and_repeatable(spark, write, tmp_path):
    base = write(
        encounters=[enc(1, 999, "2020-01-01"), enc(2, 1, "2020-01-01"), enc(3, None, "2020-01-01")],
        obs=[ob(1, 999, "2020-01-01", encounter_id=2), ob(1, 999, "2020-01-01", encounter_id=2), ob(2, 1, "2020-01-01", encounter_id=1)],
        flat_obs=[flat(1, 999, "2020-01-01", "x"), flat(2, 999, "2020-01-01", "x"), flat(4, 999, "2020-01-01", "x")],
        loaded_encounters=[{"encounter_id": i} for i in (1, 2, 3, 4, 4, 5)],
    )
    after = f"{tmp_path}/after"
    assert rows(privacy_jobs.patient_record_erasure(spark, base, target=after)) == [
        ("encounters", 3, 1, 2), ("flat_obs", 3, 3, 0), ("loaded_encounters", 6, 3, 3), ("obs", 3, 2, 1)
    ]
    assert sorted(r[0] for r in read_table(spark, after, "loaded_encounters").select("encounter_id").collect()) == [2, 3, 5]
    assert rows(privacy_jobs.patient_record_erasure(spark, after)) == [
        ("encounters", 2, 0, 2), ("flat_obs", 0, 0, 0), ("loaded_encounters", 3, 0, 3), ("obs", 1, 0, 1)
    ]


def test_merges_chain_to_the_smallest_id(spark, write, tmp_path):
    base = write(
        encounters=[enc(1, 5, "2020-01-01"), enc(2, 4, "2020-01-01"), enc(3, 8, "2020-01-01"), enc(4, None, "2020-01-01")],
        obs=[ob(1, 5, "2020-01-01"), ob(1, 5, "2020-01-01"), ob(2, 2, "2020-01-01")],
        flat_obs=[flat(1, 9, "2020-01-01", "x")],
    )
    notices = spark.createDataFrame([(5, 4), (9, 8), (3, 4), (3, 2), (5, 2), (7, 7), (None, 1)], "patient_id long, same_as long")
    after = f"{tmp_path}/after"
    assert rows(merge_jobs.merge_patients(spark, base, notices, after)) == [(3, 2, 0, 0, 0), (4, 2, 1, 0, 0), (5, 2, 1, 2, 0), (9, 8, 0, 0, 1)]
    assert rows(read_table(spark, after, "encounters").select("encounter_id", "patient_id")) == [(1, 2), (2, 2), (3, 8), (4, None)]
    assert read_table(spark, after, "obs").count() == 3


def _squared_errors(spark, base, cutoff):
    """Of the forecast and of the plain yearly mean, against the four weeks after ``cutoff``."""
    actual = read_table(spark, base, "encounters").groupBy("location_id", F.to_date("encounter_datetime").alias("day")).count()
    past = actual.where((F.col("day") < F.lit(cutoff)) & (F.col("day") >= F.lit(cutoff - 365 * DAY)))
    plain = past.groupBy("location_id").agg((F.sum("count") / 365).alias("plain"))
    found = planning_jobs.clinic_workload_forecast(spark, base, cutoff)
    joined = found.join(plain, "location_id").join(actual, ["location_id", "day"], "left").fillna(0, ["count"])
    assert found.count() == joined.count() == 28 * past.where("location_id IS NOT NULL").select("location_id").distinct().count()
    assert found.where("expected IS NULL OR isnan(expected) OR expected < 0").count() == 0
    return joined.agg(F.sum((F.col("expected") - F.col("count")) ** 2), F.sum((F.col("plain") - F.col("count")) ** 2)).first()


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_forecast_is_as_good_as_the_yearly_mean(spark, scale):
    for cutoff in (date(2024, 12, 1), date(2023, 6, 1), date(2021, 2, 1)):
        own, plain = _squared_errors(spark, data_dir(scale), cutoff)
        assert own <= 1 + 1.1 * plain


def test_forecast_follows_growth_and_weekdays(spark, write):
    rnd = random.Random(3)
    visits = []
    for ago in range(-28, 400):
        day = at("2024-12-01") - ago * DAY
        busy = (0.2 if day.weekday() > 4 else 1.3) * (4 if ago > 100 else 12)
        visits += [enc(len(visits), 1, day, clinic=7) for _ in range(round(rnd.gauss(busy, busy**0.5 / 2)))]
    visits += [enc(len(visits), 1, "2023-12-02", clinic=8), enc(len(visits) + 1, 1, "2024-11-30", clinic=None)]
    own, plain = _squared_errors(spark, write(encounters=visits), date(2024, 12, 1))
    assert own < 0.3 * plain


def test_recent_months_are_raised_by_what_older_ones_gained(spark, write):
    visits = [enc(i, 1, "2024-07-10", clinic=i % 2) for i in range(4)] + [enc(9, 1, "2024-07-10", clinic=0, created=at("2024-08-02"))]
    visits += [enc(10 + i, 1, "2024-08-10", clinic=1) for i in range(4)] + [enc(20, 1, "2024-08-31", clinic=1, created=at("2024-09-01"))]
    visits += [enc(30 + i, 1, "2024-09-10", clinic=None) for i in range(8)] + [enc(40, 1, "2024-09-30", created=at("2024-10-01"))]
    found = rows(planning_jobs.late_entry_nowcast(spark, write(encounters=visits)))
    assert found == [
        (0, date(2024, 7, 1), 3, 3.0), (1, date(2024, 7, 1), 2, 2.0), (1, date(2024, 8, 1), 5, 5.0), (None, date(2024, 9, 1), 8, 10.0)
    ]
