"""Queries on people's jobs and hobbies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.analytics.people import rank_hobbies_by_job
from pipekit.operators.grouping import cogroup, concat_distinct_texts
from pipekit.operators.joins import skew_join
from pipekit.operators.routing import branch, union_labelled
from pipekit.plans.tables import read_table


def jobs_hobbies_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup each person's jobs and hobbies into two sorted arrays."""
    jobs_df, hobbies_df = _read_jobs_and_hobbies(spark, data_dir)
    return cogroup({"jobs": jobs_df, "hobbies": hobbies_df}, ["person_name"])


JOBS_HOBBIES_COGROUP_SQL = """
SELECT person_name,
       coalesce(list(item ORDER BY item NULLS FIRST) FILTER (is_job), []) AS jobs,
       coalesce(list(item ORDER BY item NULLS FIRST) FILTER (NOT is_job), []) AS hobbies
FROM (SELECT person_name, job AS item, true AS is_job FROM person_jobs
      UNION ALL SELECT person_name, hobby, false FROM person_hobbies)
GROUP BY person_name
"""


def jobs_hobbies_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join jobs and hobbies on ``person_name``, returning every combination per person."""
    return skew_join(*_read_jobs_and_hobbies(spark, data_dir), ["person_name"])


JOBS_HOBBIES_JOIN_SQL = """
SELECT person_name, job, hobby FROM person_jobs JOIN person_hobbies USING (person_name)
"""


def top_hobbies_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common hobbies for each job."""
    return rank_hobbies_by_job(*_read_jobs_and_hobbies(spark, data_dir))


TOP_HOBBIES_PER_JOB_SQL = """
WITH holders AS (SELECT job, count(DISTINCT person_name) AS n_holders FROM person_jobs GROUP BY job),
counts AS (SELECT job, hobby, count(DISTINCT person_name) AS n_people
           FROM person_jobs JOIN person_hobbies USING (person_name)
           WHERE hobby IS NOT NULL GROUP BY ALL)
SELECT job, (row_number() OVER (PARTITION BY job ORDER BY n_people DESC, hobby))::INT AS place,
       hobby, n_people, n_people / n_holders AS share
FROM counts JOIN holders USING (job) QUALIFY place <= 3
"""


def join_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the distinct job titles, in sorted order, into a single string."""
    titles_df = concat_distinct_texts(
        read_table(spark, data_dir, "person_jobs"), [], "job", ". "
    )
    return titles_df.withColumnRenamed("n_texts", "n_titles")


JOIN_JOB_TITLES_SQL = """
SELECT count(job) AS n_titles, coalesce(string_agg(job, '. ' ORDER BY job), '') AS joined_text
FROM (SELECT DISTINCT job FROM person_jobs)
"""


def branch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out every row to a names branch and a hobbies branch, then union the outputs."""
    projections = {
        "names": [F.col("person_name").alias("item")],
        "hobbies": [F.col("hobby").alias("item")],
    }
    return union_labelled(
        branch(read_table(spark, data_dir, "person_hobbies"), projections), "branch"
    )


BRANCH_COLUMNS_SQL = """
SELECT 'names' AS branch, person_name AS item FROM person_hobbies
UNION ALL SELECT 'hobbies', hobby FROM person_hobbies
"""


def _read_jobs_and_hobbies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "person_jobs"), read_table(
        spark, data_dir, "person_hobbies"
    )
