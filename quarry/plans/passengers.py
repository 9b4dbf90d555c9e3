"""Passenger survival jobs: rates by age group and by class and sex, and the class-by-sex chart grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import categories, text
from quarry.operators.estimates import estimate_from_others
from quarry.session import run_dir
from quarry.sources.files import read_back
from quarry.sources.tables import read_table


def _p(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


def _rate(survived, total):
    return F.try_divide(survived.cast("double"), total.cast("double"))


def survival_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop unknown ages first, fill cabin and port, bucket ages, then rates by age group and by class and sex.

    Both chart data sets come from one cached-free pass each over the prepared rows and are saved.
    """
    prepared = (
        _p(spark, tables_dir)
        .dropna(subset=["age"])
        .fillna({"cabin": "Unknown", "embarked": "Unknown"})
        .withColumn("age_group", categories.age_group("age"))
    )

    def rates(cols, grouping):
        # grouped by the columns, not by their label, which is NULL for every group with an unknown part
        groups = prepared.groupBy(*cols).agg(F.sum("survived").alias("survived"), F.count(F.lit(1)).alias("total"))
        label = text.composite_label([F.col(c) for c in cols])
        return groups.select(F.lit(grouping).alias("grouping"), label.alias("group_label"), "survived", "total")

    by_age = rates(["age_group"], "age_group")
    by_class_sex = rates(["pclass", "sex"], "class_sex")
    report = by_age.unionByName(by_class_sex).withColumn("survival_rate", _rate(F.col("survived"), F.col("total")))
    path = out_dir or run_dir(spark, "survival_report")
    report.write.mode("errorifexists").partitionBy("grouping").parquet(path)
    return read_back(spark, path, report).select("grouping", "group_label", "survived", "total", "survival_rate")


SURVIVAL_REPORT_SQL = """
with p as (select *, case when age < 18 then 'Child' when age < 25 then 'Young Adult' when age < 60 then 'Adult'
                     else 'Senior' end as age_group from passengers where age is not null)
select 'age_group' as grouping, age_group as group_label, sum(survived)::bigint as survived, count(*) as total,
  sum(survived) / count(*) as survival_rate from p group by 2
union all
select 'class_sex', pclass || '-' || sex, sum(survived)::bigint, count(*), sum(survived) / count(*) from p group by pclass, sex
"""


def survival_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors, non-survivors, total and rate per age group (known ages only)."""
    df = _p(spark, tables_dir).filter(F.col("age").isNotNull()).withColumn("age_group", categories.age_group("age"))
    out = df.groupBy("age_group").agg(
        F.count_if(F.col("survived") == 1).alias("survived"),
        F.count_if(F.col("survived") == 0).alias("not_survived"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.withColumn("survival_rate", _rate(F.col("survived"), F.col("survived") + F.col("not_survived")))


SURVIVAL_BY_AGE_GROUP_SQL = """
with p as (select *, case when age < 18 then 'Child' when age < 25 then 'Young Adult' when age < 60 then 'Adult'
                     else 'Senior' end as age_group from passengers where age is not null)
select age_group, count(*) filter (where survived = 1) as survived, count(*) filter (where survived = 0) as not_survived,
  count(*) as total,
  (count(*) filter (where survived = 1))::double / nullif(count(*) filter (where survived in (0, 1)), 0) as survival_rate
from p group by 1
"""


def survival_by_sex_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival counts and rate by sex and class, NULL being its own group."""
    out = _p(spark, tables_dir).groupBy("sex", "pclass").agg(
        F.sum("survived").alias("survived"), F.count(F.lit(1)).alias("total")
    )
    return out.withColumn("survival_rate", _rate(F.col("survived"), F.col("total")))


SURVIVAL_BY_SEX_CLASS_SQL = """
select sex, pclass, sum(survived)::bigint as survived, count(*) as total, sum(survived) / count(*) as survival_rate
from passengers group by 1, 2
"""


def class_sex_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (class, sex) pair of the observed values, with its passenger count (0 when unobserved).

    The grid is the product of two category domains, built from their distinct values by two generators on
    one row; observed counts are one grouped aggregate joined onto it.
    """
    df = _p(spark, tables_dir)
    domains = df.agg(F.collect_set("pclass").alias("_classes"), F.collect_set("sex").alias("_sexes"))
    grid = domains.select(F.explode("_classes").alias("pclass"), "_sexes").select(
        "pclass", F.explode("_sexes").alias("sex")
    )
    counts = df.filter(F.col("pclass").isNotNull() & F.col("sex").isNotNull()).groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("passengers")
    )
    out = grid.join(counts, on=["pclass", "sex"], how="left").fillna({"passengers": 0})
    return out.select("pclass", "sex", text.composite_label([F.col("pclass"), F.col("sex")]).alias("label"), "passengers")


CLASS_SEX_GRID_SQL = """
with c as (select distinct pclass from passengers where pclass is not null),
s as (select distinct sex from passengers where sex is not null),
n as (select pclass, sex, count(*) as passengers from passengers group by all)
select c.pclass, s.sex, c.pclass || '-' || s.sex as label, coalesce(n.passengers, 0) as passengers
from c cross join s left join n on n.pclass = c.pclass and n.sex = s.sex
"""


def survival_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passenger's chance of survival, by how the others fared who are like them.

    Sex and class tell most; age in decades, fare, port and deck (the cabin's letter) correct the estimate where enough
    passengers share them. Unknown values form groups of their own. A lone passenger's chance is a half.
    """
    fare = F.floor(F.log2(F.greatest(F.col("fare"), F.lit(0.0)) + 1))
    levels = [[F.col("sex")], [F.col("pclass")], [F.floor(F.col("age") / 10)], [fare, F.col("embarked")], [F.substring("cabin", 1, 1)]]
    found = estimate_from_others(_p(spark, tables_dir), F.col("survived"), "passenger_id", levels, "survival_probability", inertia=30)
    return found.select("passenger_id", "survived", F.coalesce("survival_probability", F.lit(0.5)).alias("survival_probability"))
