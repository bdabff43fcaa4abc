"""SQL surface: the value extractor as a SQL function, and replaceable named views.

``GetValues(obs, concept)`` is registered as a SQL function whose body is built-in
expressions, so SQL that calls it runs in the JVM with no Python worker, exactly like
``carelake.functions.packed.extract_values``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GET_VALUES_BODY = """
CASE
  WHEN obs IS NULL THEN NULL
  WHEN startswith(obs, '!!') AND endswith(obs, '!!') THEN
    transform(
      filter(
        split(substring(obs, 3, greatest(length(obs) - 4, 0)), '!! ## !!', -1),
        p -> startswith(p, concat(CAST(concept AS STRING), '='))
      ),
      p -> substring(p, length(CAST(concept AS STRING)) + 2)
    )
  ELSE CAST(array() AS ARRAY<STRING>)
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``GetValues(obs STRING, concept INT) -> ARRAY<STRING>`` callable from SQL.

    Safe to call again in the same session: the function is created or replaced.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION GetValues(obs STRING, concept INT) "
        f"RETURNS ARRAY<STRING> RETURN {GET_VALUES_BODY}"
    )


def publish_view(df: DataFrame, name: str) -> str:
    """Expose ``df`` to SQL under ``name``, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)
    return name


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text against the session's views and functions."""
    return spark.sql(text)
