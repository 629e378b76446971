"""Population register records: one row per person record of a yearly extract.

Records of the same ``record_id`` are copies, so deduplication keeps any one
of them. Every tabulation here is a grouped aggregation that Spark combines
partially before the shuffle, so a municipality holding a large share of the
records does not end up as one large task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions import code_prefix

AREA_YEAR = ("year", "municipality_code")


def dedupe_records(residents: DataFrame) -> DataFrame:
    """One row per ``record_id``; copies are identical, any one is kept."""
    return residents.dropDuplicates(["record_id"])


def distinct_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """The records' ``columns``, one row per record.

    Rows sharing a ``record_id`` are identical copies, so the distinct rows
    of ``record_id`` and the columns a tabulation needs are exactly its
    deduplicated records. Grouping on those columns is a hash aggregation
    combined before the shuffle, and the scan reads only those columns.
    """
    return records.select("record_id", *columns).distinct()


def clean_sex(col: str = "sex") -> Column:
    """Sex code trimmed and upper-cased: ``H`` men, ``M`` women."""
    return F.upper(F.trim(F.col(col)))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def age_structure(records: DataFrame) -> DataFrame:
    """Broad age bands, unknown ages and mean age (of ``age + 0.5``) per area and year."""
    age = F.col("age")
    return distinct_records(records, [*AREA_YEAR, "age"]).groupBy(*AREA_YEAR).agg(
        _count_if(age < 18).alias("under_18"),
        _count_if(age.between(18, 34)).alias("age_18_34"),
        _count_if(age.between(35, 64)).alias("age_35_64"),
        _count_if(age >= 65).alias("age_65_plus"),
        _count_if(age.isNull()).alias("unknown_age"),
        F.avg(age + F.lit(0.5)).alias("mean_age"),
    )


def sex_ratio(records: DataFrame) -> DataFrame:
    """Men, women and women per 100 men per area and year."""
    sex = clean_sex()
    out = distinct_records(records, [*AREA_YEAR, "sex"]).groupBy(*AREA_YEAR).agg(
        _count_if(sex == "H").alias("men"), _count_if(sex == "M").alias("women")
    )
    return out.withColumn(
        "women_per_100_men", F.try_divide(F.col("women") * F.lit(100.0), F.nullif(F.col("men"), F.lit(0)))
    )


def population_pyramid(records: DataFrame, province_len: int = 6) -> DataFrame:
    """Persons by five-year band (100 and over together) and sex, per province and year."""
    sex = clean_sex()
    band = F.least(F.floor(F.col("age") / 5) * 5, F.lit(100)).cast("int")
    kept = distinct_records(records, [*AREA_YEAR, "age", "sex", "weight"]).filter(
        F.col("age").isNotNull() & sex.isin("H", "M")
    )
    return kept.groupBy(
        "year",
        code_prefix("municipality_code", province_len).alias("province"),
        sex.alias("sex"),
        band.alias("band_start"),
    ).agg(F.count("*").alias("persons"), F.sum("weight").alias("weighted_persons"))


def birth_place_group(col: str = "birth_place") -> Column:
    return F.lower(F.trim(F.col(col)))


def top_birth_place(records: DataFrame) -> DataFrame:
    """Most common birth-place group per area and year; ties go to the smaller group."""
    known = distinct_records(records, [*AREA_YEAR, "birth_place"]).filter(F.col("birth_place").isNotNull())
    counts = known.groupBy(*AREA_YEAR, birth_place_group().alias("birth_place")).agg(F.count("*").alias("persons"))
    # After the aggregation each area has one row per birth-place group (a few).
    w = Window.partitionBy(*AREA_YEAR)
    ranked = counts.withColumn("_total", F.sum("persons").over(w)).withColumn(
        "_rank", F.row_number().over(w.orderBy(F.desc("persons"), F.asc("birth_place")))
    )
    return ranked.filter(F.col("_rank") == 1).select(
        *AREA_YEAR, "birth_place", "persons", (F.col("persons") / F.col("_total")).alias("share")
    )


def foreign_born_share(records: DataFrame, abroad_prefix: str = "extranjero") -> DataFrame:
    """Share of residents born abroad, by count and by weight, per area and year."""
    known = distinct_records(records, [*AREA_YEAR, "birth_place", "weight"]).filter(F.col("birth_place").isNotNull())
    abroad = birth_place_group().startswith(abroad_prefix)
    out = known.groupBy(*AREA_YEAR).agg(
        F.count("*").alias("known"),
        _count_if(abroad).alias("abroad"),
        F.sum(F.when(abroad, F.col("weight")).otherwise(F.lit(0.0))).alias("_w_abroad"),
        F.sum("weight").alias("_w_known"),
    )
    return out.select(
        *AREA_YEAR,
        "known",
        "abroad",
        (F.col("abroad") / F.col("known")).alias("share"),
        F.try_divide(F.col("_w_abroad"), F.nullif(F.col("_w_known"), F.lit(0.0))).alias("weighted_share"),
    )


def late_registrations(records: DataFrame) -> DataFrame:
    """Records registered at or after 1 January of their extract year, per area and year."""
    ref = F.make_timestamp_ntz(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    late = F.col("registered_at") >= ref
    days = F.timestamp_diff("DAY", ref, F.col("registered_at"))
    out = distinct_records(records, [*AREA_YEAR, "registered_at"]).groupBy(*AREA_YEAR).agg(
        F.count("*").alias("records"),
        _count_if(late).alias("late_records"),
        F.max(F.when(late, days)).cast("int").alias("max_days_late"),
    )
    return out.select(
        *AREA_YEAR,
        "records",
        "late_records",
        (F.col("late_records") / F.col("records")).alias("late_share"),
        "max_days_late",
    )


def household_size_distribution(residents: DataFrame) -> DataFrame:
    """Households by number of distinct members, per year.

    Counting distinct persons makes repeated records harmless, so no separate
    deduplication pass is needed.
    """
    sizes = residents.groupBy("year", "household_id").agg(
        F.count_distinct("person_id").cast("int").alias("household_size")
    )
    return sizes.groupBy("year", "household_size").agg(F.count("*").alias("households")).withColumn(
        "persons", F.col("households") * F.col("household_size")
    )


def person_municipality(residents: DataFrame) -> DataFrame:
    """Each person's municipality per year: the latest registration, ties to the smaller code.

    Copies of a record cannot change the choice, so no deduplication is needed.
    The choice is combined on each partition before the shuffle, so even a
    person recorded in very many rows reaches the shuffle as a few rows.
    """
    # Counted from a fixed time without a zone, so clock changes cannot reorder registrations.
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    key = F.struct((-F.timestamp_diff("MICROSECOND", epoch, F.col("registered_at"))).alias("t"), F.col("municipality_code").alias("m"))
    return (
        residents.select("person_id", "year", "registered_at", "municipality_code")
        .groupBy("person_id", "year")
        .agg(F.min(key)["m"].alias("municipality_code"))
    )


def migration_flows(residents: DataFrame) -> DataFrame:
    """People whose municipality differs between consecutive yearly extracts."""
    pm = person_municipality(residents)
    w = Window.partitionBy("person_id").orderBy("year")
    nxt = pm.select(
        "person_id",
        F.col("year").alias("year_from"),
        F.col("municipality_code").alias("origin"),
        F.lead("year").over(w).alias("_next_year"),
        F.lead("municipality_code").over(w).alias("destination"),
    )
    moves = nxt.filter((F.col("_next_year") == F.col("year_from") + 1) & (F.col("origin") != F.col("destination")))
    # A person has one row per year, so each move is one distinct person.
    return moves.groupBy("year_from", "origin", "destination").agg(F.count("*").alias("movers"))


def approx_distinct_persons(residents: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct persons per area and year from mergeable HLL sketches.

    Small areas are counted exactly (the sketch keeps every hash until it
    fills); large ones within about 1% (lgConfigK 14). Repeats do not change a
    sketch.
    """
    return residents.groupBy(*AREA_YEAR).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_config_k)).alias("est_persons")
    )


def approx_median_age(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact record count and an approximate median age per area and year.

    ``percentile_approx`` keeps a bounded sketch per group and returns an age
    present in the data, with a rank error of at most n / accuracy.
    """
    known = distinct_records(records, [*AREA_YEAR, "age"]).filter(F.col("age").isNotNull())
    return known.groupBy(*AREA_YEAR).agg(
        F.count("*").alias("n"), F.percentile_approx("age", 0.5, accuracy).cast("int").alias("median_age")
    )


def _area_keys(levels: list[tuple[str, int]], municipality_len: int) -> Column:
    """A record's areas: one ``(sumlev, fips)`` per level, tracts by their own code and all others by municipality."""
    keys = []
    for sumlev, code_len in levels:
        fips = code_prefix("municipality_code", code_len) if code_len <= municipality_len else F.col("tract_code")
        keys.append(F.struct(F.lit(sumlev).alias("sumlev"), fips.alias("fips")))
    return F.array(*keys)


def tabulate_by_area(records: DataFrame, levels: list[tuple[str, int]], municipality_len: int = 11) -> DataFrame:
    """Population, men, women and weighted population for every area at every level.

    ``levels`` lists ``(sumlev, code_len)``. Levels whose codes are no longer
    than a municipality code group by that prefix of ``municipality_code``;
    deeper levels group by ``tract_code`` (records without one are left out
    there only). Each record is expanded once per level and the aggregation
    combines partially before the shuffle.
    """
    sex = clean_sex()
    keys = _area_keys(levels, municipality_len)
    deduped = distinct_records(records, ["year", "municipality_code", "tract_code", "sex", "weight"])
    per_level = deduped.select(
        "year", F.explode(keys).alias("_k"), sex.alias("_sex"), "weight"
    ).select("year", "_k.sumlev", "_k.fips", "_sex", "weight").filter(F.col("fips").isNotNull())
    return per_level.groupBy("year", "sumlev", "fips").agg(
        F.count("*").alias("population"),
        _count_if(F.col("_sex") == "H").alias("men"),
        _count_if(F.col("_sex") == "M").alias("women"),
        F.sum("weight").alias("weighted_population"),
    )


# Values of the cube's traits. Each value is one bit, so a combination is a sum of bits; all bits of a trait are its total.
TRAITS = {
    "sex": ("H", "M", "unknown"),
    "age_group": ("under 18", "18-34", "35-64", "65+", "unknown"),
    "nationality": ("Spanish", "foreign"),
    "born": ("Spain", "abroad", "unknown"),
}
_VALUES = [(trait, value) for trait, values in TRAITS.items() for value in values]
_BITS = {trait: {v: 1 << i for i, (t, v) in enumerate(_VALUES) if t == trait} for trait in TRAITS}


def _with_subtotals(cells: Column) -> Column:
    """``(combination, persons, weighted_persons)`` of every combination, totals included, that some of one area's cells fall into."""
    totals = [sum(bits) for n in range(len(TRAITS) + 1) for bits in combinations([sum(b.values()) for b in _BITS.values()], n)]
    found = F.array_distinct(F.flatten(F.transform(cells, lambda c: F.array(*[c["cell"].bitwiseOR(F.lit(t)) for t in totals]))))

    def summed(combination: Column) -> Column:
        def add(s: Column, c: Column) -> Column:
            weight = F.coalesce(s["weighted_persons"] + c["w"], s["weighted_persons"], c["w"])
            more = F.struct((s["persons"] + c["n"]).alias("persons"), weight.alias("weighted_persons"))
            return F.when(c["cell"].bitwiseAND(combination) == c["cell"], more).otherwise(s)

        none = F.struct(F.lit(0).cast("long").alias("persons"), F.lit(None).cast("double").alias("weighted_persons"))
        s = F.aggregate(cells, none, add)
        return F.struct(combination.alias("combination"), s.alias("sums"))

    return F.transform(found, summed)


def cube_by_area(records: DataFrame, levels: list[tuple[str, int]], municipality_len: int = 11) -> DataFrame:
    """Persons by sex, age group, nationality and place of birth, with all subtotals, for every area and year.

    Records are first counted per smallest area and combination of traits; levels
    are sums of those far fewer counts. An area has at most 90 such counts, so its subtotals
    are computed from them row by row, and the many rows of the result are neither
    shuffled nor held in memory. ``total`` stands for all values of a trait.
    """
    age, place = F.col("age"), F.lower(F.trim("birth_place"))
    traits = {
        "sex": F.when(clean_sex().isin("H", "M"), clean_sex()).otherwise("unknown"),
        "age_group": F.when(age.isNull(), "unknown").when(age < 18, "under 18").when(age < 35, "18-34").when(age < 65, "35-64").otherwise("65+"),
        "nationality": F.when(F.col("nationality") == "ES", "Spanish").otherwise("foreign"),
        "born": F.when(place.isNull(), "unknown").when(place.startswith("extranjero"), "abroad").otherwise("Spain"),
    }
    areas, key = ["year", "municipality_code", "tract_code"], ["year", "sumlev", "fips"]
    rows = distinct_records(records, [*areas, "sex", "age", "nationality", "birth_place", "weight"])
    rows = rows.select(*areas, *[c.alias(n) for n, c in traits.items()], "weight")
    bits = [F.coalesce(*[F.when(F.col(t) == v, F.lit(bit)) for v, bit in _BITS[t].items()]) for t in TRAITS]
    cells = rows.select(*areas, reduce(Column.bitwiseOR, bits).alias("cell"), "weight")
    cells = cells.groupBy(*areas, "cell").agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
    cells = cells.select("year", "cell", "n", "w", F.inline(_area_keys(levels, municipality_len))).where("fips is not null")
    cells = cells.groupBy(*key, "cell").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    by_area = cells.groupBy(*key).agg(F.collect_list(F.struct("cell", "n", "w")).alias("cells"))
    cube = by_area.select(*key, F.inline(_with_subtotals(F.col("cells"))))

    def value(trait: str) -> Column:
        own = F.col("combination").bitwiseAND(F.lit(sum(_BITS[trait].values())))
        return F.coalesce(*[F.when(own == bit, v) for v, bit in _BITS[trait].items()], F.lit("total")).alias(trait)

    return cube.select(*key, *[value(t) for t in TRAITS], "sums.persons", "sums.weighted_persons")


def population_balance(residents: DataFrame, levels: list[tuple[str, int]]) -> DataFrame:
    """What changed each area's population between consecutive extracts: moves, new people and people who left.

    People are first counted by where they were and where they are; the levels
    are sums of those flows. A move inside an area is no move at its level.
    """
    person = person_municipality(residents)
    years = residents.select("year").distinct()
    pairs = years.join(years.select((F.col("year") - 1).alias("year")), "year").withColumnRenamed("year", "year_from")
    by_year = Window.partitionBy("person_id").orderBy("year")  # a person has one row per year
    near = person.select(
        "year", "municipality_code",
        F.when(F.lead("year").over(by_year) == F.col("year") + 1, F.lead("municipality_code").over(by_year)).alias("later"),
        F.coalesce(F.lag("year").over(by_year) == F.col("year") - 1, F.lit(False)).alias("known"),
    )
    stays = F.struct(F.col("year").alias("year_from"), F.col("municipality_code").alias("origin"), F.col("later").alias("destination"))
    joins = F.struct((F.col("year") - 1).alias("year_from"), F.lit(None).cast("string").alias("origin"), F.col("municipality_code").alias("destination"))
    flows = near.select(F.inline(F.array_compact(F.array(stays, F.when(~F.col("known"), joins)))))
    flows = flows.groupBy("year_from", "origin", "destination").agg(F.count("*").alias("n")).join(F.broadcast(pairs), "year_from")

    def effects(sumlev: str, code_len: int) -> list[Column]:
        origin, destination = code_prefix("origin", code_len), code_prefix("destination", code_len)
        inside, new, gone = F.coalesce(origin == destination, F.lit(False)), F.col("origin").isNull(), F.col("destination").isNull()

        def row(area: Column, **counted: Column) -> Column:
            counts = [F.when(counted.get(c, F.lit(False)), F.col("n")).otherwise(0).alias(c) for c in BALANCE]
            return F.struct(F.lit(sumlev).alias("sumlev"), area.alias("fips"), *counts)

        start = row(origin, population_start=F.lit(True), population_end=inside, moved_out=~gone & ~inside, departed=gone)
        end = row(destination, population_end=F.lit(True), moved_in=~new, joined=new)
        return [F.when(~new, start), F.when(~gone & ~inside, end)]

    rows = flows.select("year_from", F.inline(F.array_compact(F.array(*[e for lv in levels for e in effects(*lv)]))))
    return rows.groupBy("year_from", "sumlev", "fips").agg(*[F.sum(c).alias(c) for c in BALANCE])


BALANCE = ("population_start", "moved_in", "moved_out", "joined", "departed", "population_end")
