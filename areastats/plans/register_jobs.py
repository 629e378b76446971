"""Jobs over the population register (``residents``).

Each takes a SparkSession and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import register
from areastats.operators.facts import latest_values
from areastats.operators.levels import clean_levels
from areastats.sources import Tables, replace_partitions

DEFAULT_PROJECT = "PAD2018"
# File name under which register counts enter the load; dataset REN.
REGISTER_FACT_FILE = "REN_Padron.csv"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records as read; every tabulation counts each record once itself."""
    return Tables(spark, data_dir)["residents"]


def dedupe_register_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records with each record number once."""
    return register.dedupe_records(_records(spark, data_dir))


def write_deduped_records(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the deduplicated register as a table partitioned by year.

    Only the years present in the input are replaced, so loading one more
    yearly extract keeps the earlier ones and a rerun changes nothing.
    """
    replace_partitions(dedupe_register_records(spark, data_dir), target, ["year"])
    return spark.read.parquet(target)


def age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per municipality and year in broad age bands, and their mean age."""
    return register.age_structure(_records(spark, data_dir))


def sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women per 100 men per municipality and year."""
    return register.sex_ratio(_records(spark, data_dir))


def population_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents by five-year age band and sex per province and year."""
    return register.population_pyramid(_records(spark, data_dir))


def top_birth_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common birth-place group per municipality and year."""
    return register.top_birth_place(_records(spark, data_dir))


def foreign_born_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of residents born abroad per municipality and year."""
    return register.foreign_born_share(_records(spark, data_dir))


def late_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records registered after the extract's reference date, per municipality and year."""
    return register.late_registrations(_records(spark, data_dir))


def household_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households by number of members, per year."""
    return register.household_size_distribution(Tables(spark, data_dir)["residents"])


def migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between municipalities from one yearly extract to the next."""
    return register.migration_flows(Tables(spark, data_dir)["residents"])


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct persons per municipality and year."""
    return register.approx_distinct_persons(Tables(spark, data_dir)["residents"])


def approx_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median age per municipality and year."""
    return register.approx_median_age(_records(spark, data_dir))


def _levels(spark: SparkSession, data_dir: str, project: str) -> list[tuple[str, int]]:
    """``(sumlev, code_len)`` of the project's levels, from the top."""
    lv = clean_levels(Tables(spark, data_dir)["geo_levels"]).filter(F.col("project") == project).orderBy("ord").collect()
    return [(r["sumlev"], r["code_len"]) for r in lv]


def tabulate_residents_by_area(spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Population counts by sex for every area at every level and year."""
    return register.tabulate_by_area(_records(spark, data_dir), _levels(spark, data_dir, project))


def register_cube(spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Persons by sex, age group, nationality and place of birth, with all subtotals, for every area and year."""
    return register.cube_by_area(_records(spark, data_dir), _levels(spark, data_dir, project))


def population_balance(spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT, lowest: str = "SL050") -> DataFrame:
    """Moves, arrivals and departures behind each area's population change, down to municipalities."""
    levels = _levels(spark, data_dir, project)
    return register.population_balance(_records(spark, data_dir), levels[: [sumlev for sumlev, _ in levels].index(lowest) + 1])


def register_fact_rows(
    counts: DataFrame, facts_schema, project_prefix: str = "PAD", source_file: str = REGISTER_FACT_FILE
) -> DataFrame:
    """Area counts as fact rows of the load's input shape.

    Project ``{prefix}{year}``, the given file name (its dataset, the text
    before the first ``_``, picks the levels the coverage list gives it) and
    delivery time 1 January of the year, the register's reference date.
    Population, men and women fill the first three measures, the same
    quantities the publication's first table carries; the other measures are
    typed NULLs. Weighted population has no measure slot and is not carried.
    """
    filled = {"pad_v1": "population", "pad_v2": "men", "pad_v3": "women"}
    cols = {
        "project": F.concat(F.lit(project_prefix), F.col("year").cast("string")),
        "source_file": F.lit(source_file),
        "delivered_at": F.make_timestamp_ntz(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)),
        "geo": F.col("fips"),
        "sumlev": F.col("sumlev"),
    }
    out = []
    for f in facts_schema.fields:
        if f.name in cols:
            out.append(cols[f.name].cast(f.dataType).alias(f.name))
        elif f.name in filled:
            out.append(F.col(filled[f.name]).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return counts.select(*out)


def write_register_facts(
    spark: SparkSession, data_dir: str, target: str, project: str = DEFAULT_PROJECT,
    project_prefix: str = "PAD", source_file: str = REGISTER_FACT_FILE,
) -> DataFrame:
    """Write the register's area counts as fact rows, ready for the load.

    The rows have the columns and types of ``area_facts`` and are written
    partitioned by project and file, replacing only those partitions.
    """
    t = Tables(spark, data_dir)
    counts = tabulate_residents_by_area(spark, data_dir, project)
    rows = register_fact_rows(counts, t["area_facts"].schema, project_prefix, source_file)
    replace_partitions(rows, target, ["project", "source_file"])
    return spark.read.parquet(target)


def published_population(facts: DataFrame, table_file: str = "PAD_Tabla1.csv", level: str = "SL050",
                         code_len: int = 11, measure: str = "pad_v1") -> DataFrame:
    """Published municipal population per year: each code's latest delivery, whether or not its row names a level."""
    at_level = (F.col("sumlev") == level) | (F.col("sumlev").isNull() & (F.length("geo") == code_len))
    rows = facts.filter((F.col("source_file") == table_file) & at_level & F.col("project").startswith("PAD"))
    return latest_values(rows, [measure], ("project", "geo")).select(
        F.right("project", F.lit(4)).cast("int").alias("year"),
        F.col("geo").alias("fips"),
        F.col(measure).alias("published_population"),
    )


def reconcile_register_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register counts against published population, per municipality and year."""
    t = Tables(spark, data_dir)
    reg = (
        register.distinct_records(_records(spark, data_dir), ["year", "municipality_code"])
        .groupBy("year", F.col("municipality_code").alias("fips"))
        .agg(F.count("*").alias("register_population"))
    )
    pub = published_population(t["area_facts"])
    both = reg.join(pub, ["year", "fips"], "full")
    return both.select(
        "year",
        "fips",
        "register_population",
        "published_population",
        (F.col("register_population") - F.col("published_population")).alias("difference"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the tables.

DEDUPED_RECORDS_SQL = "SELECT DISTINCT ON (record_id) * FROM residents"
DEDUPE_REGISTER_RECORDS_SQL = DEDUPED_RECORDS_SQL

AGE_STRUCTURE_SQL = f"""
WITH r AS ({DEDUPED_RECORDS_SQL})
SELECT year, municipality_code,
       count(*) FILTER (WHERE age < 18) AS under_18,
       count(*) FILTER (WHERE age BETWEEN 18 AND 34) AS age_18_34,
       count(*) FILTER (WHERE age BETWEEN 35 AND 64) AS age_35_64,
       count(*) FILTER (WHERE age >= 65) AS age_65_plus,
       count(*) FILTER (WHERE age IS NULL) AS unknown_age,
       avg(age + 0.5) AS mean_age
FROM r GROUP BY year, municipality_code
"""

SEX_RATIO_SQL = f"""
WITH r AS ({DEDUPED_RECORDS_SQL}),
c AS (SELECT year, municipality_code,
             count(*) FILTER (WHERE upper(trim(sex)) = 'H') AS men,
             count(*) FILTER (WHERE upper(trim(sex)) = 'M') AS women
      FROM r GROUP BY year, municipality_code)
SELECT year, municipality_code, men, women,
       CASE WHEN men = 0 THEN NULL ELSE 100.0 * women / men END AS women_per_100_men
FROM c
"""

POPULATION_PYRAMID_SQL = f"""
WITH r AS ({DEDUPED_RECORDS_SQL})
SELECT year, left(municipality_code, 6) AS province, upper(trim(sex)) AS sex,
       CAST(least(floor(age / 5) * 5, 100) AS INTEGER) AS band_start,
       count(*) AS persons, sum(weight) AS weighted_persons
FROM r WHERE age IS NOT NULL AND upper(trim(sex)) IN ('H', 'M')
GROUP BY ALL
"""

TOP_BIRTH_PLACE_SQL = f"""
WITH r AS ({DEDUPED_RECORDS_SQL}),
c AS (SELECT year, municipality_code, lower(trim(birth_place)) AS birth_place, count(*) AS persons
      FROM r WHERE birth_place IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(persons) OVER (PARTITION BY year, municipality_code) AS total,
             row_number() OVER (PARTITION BY year, municipality_code ORDER BY persons DESC, birth_place) AS rn
      FROM c)
SELECT year, municipality_code, birth_place, persons, persons / total AS share FROM t WHERE rn = 1
"""

FOREIGN_BORN_SHARE_SQL = f"""
WITH r AS ({DEDUPED_RECORDS_SQL}),
c AS (SELECT year, municipality_code, count(*) AS known,
             count(*) FILTER (WHERE starts_with(lower(trim(birth_place)), 'extranjero')) AS abroad,
             coalesce(sum(weight) FILTER (WHERE starts_with(lower(trim(birth_place)), 'extranjero')), 0) AS w_abroad,
             sum(weight) AS w_known
      FROM r WHERE birth_place IS NOT NULL GROUP BY ALL)
SELECT year, municipality_code, known, abroad, abroad / known AS share,
       CASE WHEN w_known = 0 THEN NULL ELSE w_abroad / w_known END AS weighted_share
FROM c
"""

LATE_REGISTRATIONS_SQL = f"""
WITH r AS (SELECT *, make_timestamp(year, 1, 1, 0, 0, 0) AS ref FROM ({DEDUPED_RECORDS_SQL})),
c AS (SELECT year, municipality_code, count(*) AS records,
             count(*) FILTER (WHERE registered_at >= ref) AS late_records,
             max(floor(epoch(registered_at - ref) / 86400)) FILTER (WHERE registered_at >= ref) AS max_days
      FROM r GROUP BY year, municipality_code)
SELECT year, municipality_code, records, late_records, late_records / records AS late_share,
       CAST(max_days AS INTEGER) AS max_days_late
FROM c
"""

HOUSEHOLD_SIZE_DISTRIBUTION_SQL = """
WITH h AS (SELECT year, household_id, count(DISTINCT person_id) AS household_size FROM residents GROUP BY ALL)
SELECT year, CAST(household_size AS INTEGER) AS household_size, count(*) AS households,
       count(*) * any_value(household_size) AS persons
FROM h GROUP BY year, household_size
"""

MIGRATION_FLOWS_SQL = """
WITH pm AS (
  SELECT person_id, year, municipality_code FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, year
                                 ORDER BY registered_at DESC, municipality_code) AS rn
    FROM residents) WHERE rn = 1)
SELECT a.year AS year_from, a.municipality_code AS origin, b.municipality_code AS destination,
       count(DISTINCT a.person_id) AS movers
FROM pm a JOIN pm b ON a.person_id = b.person_id AND b.year = a.year + 1
WHERE a.municipality_code <> b.municipality_code
GROUP BY ALL
"""

TABULATE_RESIDENTS_BY_AREA_SQL = f"""
WITH r AS ({DEDUPED_RECORDS_SQL}),
lv AS (SELECT DISTINCT sumlev, code_len FROM geo_levels WHERE project = '{DEFAULT_PROJECT}'),
x AS (SELECT r.year, lv.sumlev,
             CASE WHEN lv.code_len <= 11 THEN left(r.municipality_code, lv.code_len) ELSE r.tract_code END AS fips,
             upper(trim(r.sex)) AS s, r.weight
      FROM r CROSS JOIN lv)
SELECT year, sumlev, fips, count(*) AS population,
       count(*) FILTER (WHERE s = 'H') AS men, count(*) FILTER (WHERE s = 'M') AS women,
       sum(weight) AS weighted_population
FROM x WHERE fips IS NOT NULL GROUP BY ALL
"""

REGISTER_CUBE_SQL = f"""
WITH r AS ({DEDUPED_RECORDS_SQL}),
lv AS (SELECT DISTINCT sumlev, code_len FROM geo_levels WHERE project = '{DEFAULT_PROJECT}'),
x AS (SELECT r.year, lv.sumlev, CASE WHEN lv.code_len <= 11 THEN left(r.municipality_code, lv.code_len) ELSE r.tract_code END AS fips,
             CASE upper(trim(r.sex)) WHEN 'H' THEN 'H' WHEN 'M' THEN 'M' ELSE 'unknown' END AS sex,
             CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under 18' WHEN age <= 34 THEN '18-34' WHEN age <= 64 THEN '35-64' ELSE '65+' END AS age_group,
             CASE WHEN nationality = 'ES' THEN 'Spanish' ELSE 'foreign' END AS nationality,
             CASE WHEN birth_place IS NULL THEN 'unknown' WHEN trim(birth_place) ILIKE 'extranjero%' THEN 'abroad' ELSE 'Spain' END AS born, weight
      FROM r CROSS JOIN lv)
SELECT year, sumlev, fips, coalesce(sex, 'total') AS sex, coalesce(age_group, 'total') AS age_group,
       coalesce(nationality, 'total') AS nationality, coalesce(born, 'total') AS born,
       count(*) AS persons, sum(weight) AS weighted_persons
FROM x WHERE fips IS NOT NULL GROUP BY year, sumlev, fips, CUBE (sex, age_group, nationality, born)
"""

POPULATION_BALANCE_SQL = f"""
WITH pm AS (
  SELECT person_id, year, municipality_code AS m FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, year ORDER BY registered_at DESC, municipality_code) AS rn
    FROM residents) WHERE rn = 1),
y AS (SELECT DISTINCT a.year FROM residents a WHERE a.year + 1 IN (SELECT year FROM residents)),
p AS (SELECT y.year AS year_from, a.m AS origin, b.m AS destination
      FROM y JOIN pm a ON a.year = y.year LEFT JOIN pm b ON b.person_id = a.person_id AND b.year = y.year + 1
      UNION ALL
      SELECT y.year, NULL, b.m FROM y JOIN pm b ON b.year = y.year + 1
      WHERE NOT EXISTS (SELECT 1 FROM pm a WHERE a.person_id = b.person_id AND a.year = y.year)),
lv AS (SELECT DISTINCT sumlev, code_len FROM geo_levels WHERE project = '{DEFAULT_PROJECT}' AND code_len <= 11),
x AS (SELECT year_from, sumlev, left(origin, code_len) AS o, left(destination, code_len) AS d FROM p, lv),
a AS (SELECT *, o AS fips FROM x WHERE o IS NOT NULL UNION ALL SELECT *, d FROM x WHERE d IS NOT NULL AND d IS DISTINCT FROM o)
SELECT year_from, sumlev, fips, count(*) FILTER (o = fips) AS population_start,
       count(*) FILTER (d = fips AND o <> fips) AS moved_in, count(*) FILTER (o = fips AND d <> fips) AS moved_out,
       count(*) FILTER (o IS NULL) AS joined, count(*) FILTER (d IS NULL) AS departed, count(*) FILTER (d = fips) AS population_end
FROM a GROUP BY ALL
"""

# Latest delivery per key; among tied deliveries the greatest whole row, as merge_latest does.
LATEST_FACTS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY project, source_file, sumlev, geo "
    "ORDER BY delivered_at DESC, "
    + ", ".join(f"pad_v{n} DESC NULLS LAST" for n in range(1, 24))
    + ") AS rn FROM area_facts) WHERE rn = 1"
)

PUBLISHED_POPULATION_SQL = """
SELECT CAST(right(project, 4) AS INTEGER) AS year, geo AS fips, pad_v1 AS published_population
FROM area_facts
WHERE source_file = 'PAD_Tabla1.csv' AND starts_with(project, 'PAD')
  AND (sumlev = 'SL050' OR (sumlev IS NULL AND length(geo) = 11))
QUALIFY row_number() OVER (PARTITION BY project, geo ORDER BY delivered_at DESC, pad_v1 DESC NULLS LAST) = 1
"""

RECONCILE_REGISTER_WITH_FACTS_SQL = f"""
WITH r AS ({DEDUPED_RECORDS_SQL}),
reg AS (SELECT year, municipality_code AS fips, count(*) AS register_population FROM r GROUP BY ALL),
pub AS ({PUBLISHED_POPULATION_SQL})
SELECT year, fips, register_population, published_population,
       register_population - published_population AS difference
FROM reg FULL JOIN pub USING (year, fips)
"""
