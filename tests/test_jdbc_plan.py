"""How JDBC reads are planned: bounds discovery, range options and the derived-table query.

No database is available to the tests, so a recording stand-in for ``spark.read`` captures
the options each read would send; the URL and credentials below are made up.
"""

from __future__ import annotations

from carelake.sources import jdbc


class _Reader:
    def __init__(self, log, probe):
        self.log, self.probe, self.opts = log, probe, {}

    def format(self, f):
        self.opts["format"] = f
        return self

    def options(self, **kw):
        self.opts.update(kw)
        return self

    def option(self, k, v):
        self.opts[k] = v
        return self

    def load(self):
        self.log.append(dict(self.opts))
        return self

    def first(self):
        return self.probe


class _Spark:
    def __init__(self, probe):
        self.log, self.probe = [], probe

    @property
    def read(self):
        return _Reader(self.log, self.probe)


SOURCE = jdbc.JdbcSource(url="jdbc:example://db.invalid/clinic", driver="org.example.Driver", properties={"user": "u"})


def test_bounds_are_discovered_when_missing():
    spark = _Spark(probe=(5, 905))
    jdbc.jdbc_table_scan(spark, SOURCE, "encounters", jdbc.ScanSpec("encounter_id", num_partitions=10))
    probe, read = spark.log
    assert "MIN(encounter_id)" in probe["query"] and "MAX(encounter_id)" in probe["query"]
    assert read["dbtable"] == "encounters"
    assert (read["lowerBound"], read["upperBound"], read["numPartitions"]) == (5, 905, 10)
    assert read["partitionColumn"] == "encounter_id" and read["fetchsize"] == 5000


def test_configured_bounds_are_used_and_ranges_capped():
    spark = _Spark(probe=None)
    jdbc.jdbc_table_scan(spark, SOURCE, "obs", jdbc.ScanSpec("obs_id", num_partitions=300, lower_bound=1, upper_bound=50))
    (read,) = spark.log
    assert (read["lowerBound"], read["upperBound"], read["numPartitions"]) == (1, 50, 50)


def test_empty_table_reads_without_ranges():
    spark = _Spark(probe=(None, None))
    jdbc.jdbc_table_scan(spark, SOURCE, "obs", jdbc.ScanSpec("obs_id"))
    read = spark.log[-1]
    assert "partitionColumn" not in read


def test_query_scan_uses_a_derived_table():
    spark = _Spark(probe=(38, 38))
    q = "SELECT encounter_id FROM encounters WHERE encounter_type IN (38, 39)"
    jdbc.jdbc_query_scan(spark, SOURCE, q, jdbc.ScanSpec("encounter_id", num_partitions=4))
    read = spark.log[-1]
    assert read["dbtable"].startswith(f"({q})")
    assert read["numPartitions"] == 1 and read["url"] == SOURCE.url and read["driver"] == SOURCE.driver


def _parse(spark, text):
    """Fails where the text is no valid query."""
    spark._jsparkSession.sessionState().sqlParser().parseQuery(text)


def test_every_query_sent_is_valid_sql(spark):
    query = "SELECT e.encounter_id, e.patient_id FROM encounters e WHERE e.encounter_type IN (38, 39)"
    for scan in (
        lambda s: jdbc.jdbc_table_scan(s, SOURCE, "clinic.obs", jdbc.ScanSpec("obs_id", num_partitions=4)),
        lambda s: jdbc.flat_obs_scan(s, SOURCE, "flat_obs"),
        lambda s: jdbc.jdbc_query_scan(s, SOURCE, query, jdbc.ScanSpec("encounter_id", num_partitions=4)),
    ):
        recorder = _Spark(probe=(1, 1000))
        scan(recorder)
        bounds, read = recorder.log
        _parse(spark, bounds["query"])
        _parse(spark, f"SELECT * FROM ({bounds['query']}) SPARK_GEN_SUBQ_0 WHERE 1=0")  # how Spark asks for its columns
        _parse(spark, f"SELECT {read['partitionColumn']} FROM {read['dbtable']} WHERE {read['partitionColumn']} < 250")


def test_packed_table_is_read_in_encounter_ranges():
    recorder = _Spark(probe=(7, 90000))
    jdbc.flat_obs_scan(recorder, SOURCE, "flat_obs")
    read = recorder.log[-1]
    assert (read["dbtable"], read["partitionColumn"], read["numPartitions"], read["fetchsize"]) == ("flat_obs", "encounter_id", 300, 5000)
    assert (read["lowerBound"], read["upperBound"]) == (7, 90000)


def test_append_stores_arrays_as_text_with_bounded_writers(spark, monkeypatch):
    saved = {}

    class Writer:
        def __init__(self, df):
            saved["schema"] = dict(df.dtypes)

        def format(self, name):
            return self.option("format", name)

        def options(self, **given):
            saved.update(given)
            return self

        def option(self, name, value):
            saved[name] = value
            return self

        def mode(self, name):
            return self.option("mode", name)

        def save(self):
            saved["done"] = True

    report = spark.createDataFrame([(1, ["a", "b"])], "encounter_id long, other_cancer array<string>")
    monkeypatch.setattr(type(report), "write", property(Writer))
    jdbc.jdbc_append(report, SOURCE, "report", num_partitions=12, batchsize=100)
    assert saved["schema"] == {"encounter_id": "bigint", "other_cancer": "string"} and saved["done"]
    assert (saved["format"], saved["mode"], saved["dbtable"], saved["numPartitions"], saved["batchsize"]) == ("jdbc", "append", "report", 12, 100)
