"""Analytic reports over the staging and star tables.

Reports aggregate first and only then join, rank or take shares, so every
join, window and total runs on small aggregated results, never on raw rows.
Grouped counts are partial aggregates before the shuffle: a hot carrier or
state is collapsed on the map side. Window totals (``partitionBy()`` with no
keys) are only used on results already reduced to one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.keys import row_key
from portolan.operators.ids import materialize
from portolan.schemas import INVALID_PREFIX, NOT_PROVIDED

SKETCH_LG_K = 14
"""log2 of the HyperLogLog registers per distinct-count sketch (DataSketches HLL).

2^14 registers give about 0.8% relative standard error, so 5% is more than six
standard errors; small groups stay in the sketch's sparse mode, which is
practically exact, and a full sketch is only 8 KB, so per-group partial
aggregates stay cheap however skewed the groups are."""


SKETCH_SALTS = 64
"""Sketches of one group are merged in this many parallel tasks before the final union."""


def approx_distinct(df: DataFrame, group: list[str], value: Column, name: str, extra=()) -> DataFrame:
    """Estimated distinct ``value`` per group, with partial sketches spread over salted tasks.

    Each input split builds one sketch per group. Salting the group key with
    the split's partition number sends those partial sketches to
    ``SKETCH_SALTS`` tasks rather than one, and a final union of at most that
    many sketches per group gives the same registers, hence the same estimate,
    as a single merge. ``extra`` are additional (column, aggregate) pairs that
    are summed across salts.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % SKETCH_SALTS)
    partial = salted.groupBy(*group, "_salt").agg(
        F.hll_sketch_agg(value, SKETCH_LG_K).alias("_sketch"), *[agg.alias(col) for col, agg in extra]
    )
    return partial.groupBy(*group).agg(
        *[F.sum(col).cast("bigint").alias(col) for col, _ in extra],
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias(name),
    )


def _count(name: str = "n") -> Column:
    return F.count(F.lit(1)).alias(name)


def _share(n: Column) -> Column:
    """100 * n / total of n over the whole (already aggregated) result."""
    total = F.sum(n).over(Window.partitionBy())
    return F.lit(100.0) * n.cast("double") / total.cast("double")


def known_genders(immigrants: DataFrame) -> DataFrame:
    """Traveller rows whose gender is exactly 'M' or 'F'."""
    return immigrants.where(F.col("gender").isin("M", "F"))


def count_by_gender(immigrants: DataFrame) -> DataFrame:
    """Male and female travellers over all years."""
    return known_genders(immigrants).groupBy("gender").agg(_count())


def influx_by_month(facts: DataFrame) -> DataFrame:
    """Arrivals per capture year and month."""
    return facts.groupBy("year", "month").agg(_count())


def arrivals_by_gender_month_state(staging: DataFrame) -> DataFrame:
    return staging.groupBy("year", "month", "state_address", "gender").agg(_count())


def arrivals_by_visa_and_mode(staging: DataFrame) -> DataFrame:
    counts = staging.groupBy("visa_type", "transport_mode").agg(_count())
    return counts.withColumn("pct", _share(F.col("n")))


def arrival_share_by_state(immigrants: DataFrame, states: DataFrame) -> DataFrame:
    """Each state's percentage of all arrivals, by the traveller's address.

    Arrivals are first counted per upper-cased address; the join with the
    states then runs on two results of a few hundred rows each. A state with
    several spellings takes the smallest one, so each arrival counts once.
    """
    by_address = immigrants.groupBy(F.upper(F.col("address")).alias("state_code")).agg(_count())
    names = states.groupBy("state_code").agg(F.min("state").alias("state"))
    joined = by_address.join(names, "state_code", "left")
    matched = F.col("state").isNotNull()
    grouped = joined.groupBy(
        F.when(matched, F.col("state_code")).otherwise(F.lit(NOT_PROVIDED)).alias("state_code"),
        F.when(matched, F.col("state")).otherwise(F.lit(NOT_PROVIDED)).alias("state"),
    ).agg(F.sum("n").alias("n"))
    return grouped.withColumn("pct", _share(F.col("n"))).select("state_code", "state", "n", "pct")


def distinct_city_measures(geography: DataFrame, cities: DataFrame, measures: list[str]) -> DataFrame:
    """City facts joined to city names, one row per distinct city and measures."""
    joined = geography.join(cities, "city_id", "inner")
    return joined.select("city", "state_code", *measures).distinct()


def foreign_born_share_by_state(geography: DataFrame, cities: DataFrame) -> DataFrame:
    rows = distinct_city_measures(geography, cities, ["total_population", "no_of_immigrants"])
    rows = rows.where(F.col("total_population").isNotNull() & F.col("no_of_immigrants").isNotNull())
    sums = rows.groupBy("state_code").agg(
        F.sum("no_of_immigrants").alias("foreign_born"), F.sum("total_population").alias("population")
    )
    pct = F.try_divide(F.lit(100.0) * F.col("foreign_born").cast("double"), F.col("population").cast("double"))
    return sums.withColumn("pct", F.when(F.col("population") != 0, pct))


def arrivals_per_foreign_born_by_state(shares: DataFrame, foreign_born: DataFrame) -> DataFrame:
    joined = shares.select("state_code", "n").join(
        foreign_born.select("state_code", "foreign_born"), "state_code", "inner"
    )
    rate = F.lit(1000.0) * F.col("n").cast("double") / F.col("foreign_born").cast("double")
    return joined.withColumn(
        "arrivals_per_1000", F.when(F.col("foreign_born") != 0, rate)
    )


def _is_invalid(label: Column) -> Column:
    return label.startswith(INVALID_PREFIX)


TOP_K_SALTS = 64
"""Buckets a group's labels are spread over before the final ranking."""


def _top_n(counts: DataFrame, group: list[str], label: str, limit: int) -> DataFrame:
    """Exact top ``limit`` labels per group by ``n`` desc, then label asc.

    Each (group, label) count falls in one of ``TOP_K_SALTS`` buckets by a
    hash of the label. The top ``limit`` of each bucket are ranked first, and
    the overall top ``limit`` must be among them, so the final ranking sees at
    most ``limit * TOP_K_SALTS`` rows per group. That holds however many
    distinct labels a hot group has.
    """
    order = [F.col("n").desc(), F.col(label).asc()]
    salted = counts.withColumn("_bucket", F.pmod(F.xxhash64(F.col(label)), F.lit(TOP_K_SALTS)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    candidates = first.where(F.col("_r") <= limit).drop("_r", "_bucket")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= limit).select(*group, "rank", label, "n")


def top_resident_countries_by_month(staging: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` residence countries with most arrivals in each capture month."""
    c = F.col("resident_country")
    kept = staging.where((c != NOT_PROVIDED) & ~_is_invalid(c))
    counts = kept.groupBy("year", "month", "resident_country").agg(_count())
    return _top_n(counts, ["year", "month"], "resident_country", limit)


def top_airlines_by_state(staging: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` carriers with most arrivals for each decoded state."""
    s, a = F.col("state_address"), F.col("airline")
    kept = staging.where((s != NOT_PROVIDED) & ~_is_invalid(s) & (a != NOT_PROVIDED))
    counts = kept.groupBy("state_address", "airline").agg(_count())
    return _top_n(counts, ["state_address"], "airline", limit)


def _trips(staging: DataFrame) -> DataFrame:
    """Arrivals with both dates and a departure not before the arrival, with ``stay`` in days."""
    a, d = F.col("arrival_date"), F.col("departure_date")
    trips = staging.where(a.isNotNull() & d.isNotNull() & (d >= a))
    return trips.withColumn("stay", F.datediff(d, a))


def stay_length_by_visa_type(staging: DataFrame) -> DataFrame:
    return _trips(staging).groupBy("visa_type").agg(
        _count("trips"),
        F.avg("stay").alias("mean_days"),
        F.min("stay").alias("min_days"),
        F.max("stay").alias("max_days"),
    )


def stay_length_outliers(staging: DataFrame) -> DataFrame:
    """Trips that end after their ``limit`` or last more than 1095 days, per visa type."""
    past = F.coalesce(F.col("departure_date") > F.col("limit"), F.lit(False))
    years = F.col("stay") > 1095
    return _trips(staging).groupBy("visa_type").agg(
        _count("trips"), F.count_if(past).alias("past_limit"), F.count_if(years).alias("multi_year"),
        F.count_if(past | years).alias("outliers"),
    )


def missing_departure_rate_by_country(staging: DataFrame) -> DataFrame:
    counts = staging.groupBy("resident_country").agg(
        _count(), F.count_if(F.col("departure_date").isNull()).alias("missing")
    )
    return counts.withColumn("rate", F.col("missing").cast("double") / F.col("n").cast("double"))


def age_band_by_gender(staging: DataFrame) -> DataFrame:
    age = F.col("age")
    band = F.when((age >= 0) & (age <= 109), (F.floor(age / 10) * 10).cast("int"))
    return known_genders(staging).groupBy("gender", band.alias("band")).agg(_count())


def _month_index(year: Column, month: Column) -> Column:
    return year.cast("bigint") * 12 + month


def month_over_month_change(influx: DataFrame) -> DataFrame:
    """Each month's arrivals against the previous calendar month's, in one pass over the counts."""
    before = Window.orderBy(_month_index(F.col("year"), F.col("month"))).rangeBetween(-1, -1)
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    out = influx.withColumn("prev_n", F.when(dated, F.max("n").over(before)))
    change = F.col("n") - F.col("prev_n")
    return out.select(
        "year",
        "month",
        "n",
        "prev_n",
        change.alias("change"),
        (F.lit(100.0) * change.cast("double") / F.col("prev_n").cast("double")).alias("pct_change"),
    )


def cumulative_arrivals_by_state(staging: DataFrame) -> DataFrame:
    counts = staging.groupBy("state_address", "year", "month").agg(_count())
    running = Window.partitionBy("state_address").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("running_n", F.sum("n").over(running))


def invalid_code_report(staging: DataFrame) -> DataFrame:
    """Rows with an unknown code, and how many distinct codes, per decoded field.

    The three fields are stacked into one column pass, so staging is read
    once; the distinct count is planned as a partial aggregate on
    ``(field, code)``.
    """
    stacked = staging.select(
        F.expr(
            "stack(3,"
            " 'resident_country', resident_country, CAST(resident_country_code AS STRING),"
            " 'state_address', state_address, address,"
            " 'transport_mode', transport_mode, mode) AS (field, label, code)"
        )
    )
    invalid = _is_invalid(F.col("label"))
    return stacked.groupBy("field").agg(
        F.count_if(invalid).alias("invalid_rows"),
        F.count_distinct(F.when(invalid, F.col("code"))).alias("distinct_codes"),
    )


def late_capture_records(staging: DataFrame) -> DataFrame:
    a = F.col("arrival_date")
    lag = _month_index(F.col("year"), F.col("month")) - _month_index(F.year(a), F.month(a))
    late = staging.where(a.isNotNull()).withColumn("lag", lag).where(F.col("lag") > 0)
    return late.groupBy("year", "month").agg(
        _count("late_rows"), F.max("lag").cast("int").alias("max_lag")
    )


def departures_before_arrival(travel_info: DataFrame) -> DataFrame:
    a, d = F.col("arrival_date"), F.col("departure_date")
    return travel_info.where(a.isNotNull() & d.isNotNull() & (d < a))


def age_birth_year_mismatch(staging: DataFrame) -> DataFrame:
    rows = staging.where(F.col("age").isNotNull() & F.col("birth_year").isNotNull())
    off = F.abs(F.col("year").cast("bigint") - F.col("birth_year") - F.col("age")) > 1
    counts = rows.groupBy("resident_country").agg(
        _count("checked"), F.count_if(off).alias("mismatched")
    )
    return counts.where(F.col("mismatched") > 0)


def histogram_quantiles(df: DataFrame, group: list[str], value: str, qs: dict[str, float],
                        count_name: str) -> DataFrame:
    """Quantiles of an integer ``value`` per group, from a per-group value histogram.

    The histogram (one row per group and distinct value) is a partial
    aggregate, so its size is bounded by the distinct values, not the rows:
    a group holding a third of all rows costs no more than any other, and no
    task ever merges one sketch per input split. For each fraction ``q`` the
    result is the smallest value whose running count reaches ``q * n``, the
    value at rank ``ceil(q * n)`` of the sorted group.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group))
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(value))).cast("int").alias(name)
        for name, q in qs.items()
    ]
    return hist.groupBy(*group).agg(F.max("_n").alias(count_name), *picks)


def approx_age_quantiles_by_visa(staging: DataFrame) -> DataFrame:
    """Age quartiles and 90th percentile per visa type (exact, via the age histogram)."""
    qs = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}
    return histogram_quantiles(staging, ["visa_type"], "age", qs, "n")


def approx_stay_length_quantiles_by_country(staging: DataFrame) -> DataFrame:
    """Median and 90th percentile of stay length per residence country (exact, via histograms)."""
    return histogram_quantiles(_trips(staging), ["resident_country"], "stay", {"p50": 0.5, "p90": 0.9}, "trips")


def approx_distinct_airlines_by_month(staging: DataFrame) -> DataFrame:
    flown = staging.where(F.col("airline") != NOT_PROVIDED)
    return approx_distinct(flown, ["year", "month"], F.col("airline"), "carriers")


def approx_distinct_travellers_by_state(staging: DataFrame) -> DataFrame:
    """Distinct (birth_year, gender, resident_country_code, airline) profiles per state.

    The profile is sketched through its null-aware row key, so NULLs in
    different fields never make two profiles look alike.
    """
    profile = row_key("birth_year", "gender", "resident_country_code", "airline")
    return approx_distinct(staging, ["state_address"], profile, "profiles", extra=[("rows", F.count(F.lit(1)))])


def state_population_profile(geography: DataFrame, cities: DataFrame) -> DataFrame:
    measures = [
        "male_population", "female_population", "total_population",
        "num_of_veterans", "no_of_immigrants", "avg_household_size",
    ]
    rows = distinct_city_measures(geography, cities, measures)
    return rows.groupBy("state_code").agg(
        F.count_distinct("city").alias("cities"),
        F.sum("total_population").alias("total_population"),
        F.sum("male_population").alias("male_population"),
        F.sum("female_population").alias("female_population"),
        F.sum("num_of_veterans").alias("num_of_veterans"),
    )


def state_age_profile(staging_cities: DataFrame) -> DataFrame:
    rows = staging_cities.select(
        "city", "state_code", "median_age", "avg_household_size", "total_population"
    ).distinct()
    rows = rows.where(
        F.col("median_age").isNotNull()
        & F.col("avg_household_size").isNotNull()
        & F.col("total_population").isNotNull()
    )
    pop = F.col("total_population").cast("double")
    sums = rows.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum(F.col("median_age").cast("double") * pop).alias("_age"),
        F.sum(F.col("avg_household_size").cast("double") * pop).alias("_hh"),
        F.sum(pop).alias("_pop"),
    )
    return sums.select(
        "state_code",
        "cities",
        F.try_divide(F.col("_age"), F.col("_pop")).alias("weighted_age"),
        F.try_divide(F.col("_hh"), F.col("_pop")).alias("weighted_household"),
    )


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Nulls, NaN and empty text per raw column, in one pass over the rows."""
    numeric = {"double", "float"}
    exprs = []
    for field in raw.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType.simpleString()
        nan = F.count_if(F.isnan(c)) if t in numeric else F.lit(0).cast("bigint")
        empty = F.count_if(c == "") if t == "string" else F.lit(0).cast("bigint")
        exprs += [
            F.count_if(c.isNull()).alias(f"{field.name}__null"),
            nan.alias(f"{field.name}__nan"),
            empty.alias(f"{field.name}__empty"),
        ]
    wide = raw.agg(*exprs)
    parts = ", ".join(
        f"'{f.name}', `{f.name}__null`, `{f.name}__nan`, `{f.name}__empty`" for f in raw.schema.fields
    )
    return wide.select(
        F.expr(f"stack({len(raw.schema.fields)}, {parts}) AS (column_name, null_count, nan_count, empty_count)")
    )


def arrivals_per_resident_by_state(shares: DataFrame, population: DataFrame) -> DataFrame:
    """Arrivals per 1000 residents of each state's listed cities, both sides already aggregated."""
    joined = shares.select("state_code", "n").join(
        population.select("state_code", F.col("total_population").alias("population")), "state_code", "inner"
    )
    rate = F.lit(1000.0) * F.col("n").cast("double") / F.col("population").cast("double")
    return joined.withColumn("arrivals_per_1000_residents", F.when(F.col("population") != 0, rate))


def travellers_present_by_state(staging: DataFrame) -> DataFrame:
    """Arrivals, departures and travellers present per state, on days when a trip begins or ends.

    Trips are reduced to counts per state and day before the running totals, so a busy state's
    window holds one row a day. Arrival and departure day both count as present.
    """
    events = _trips(staging).select(
        "state_address", F.expr("stack(2, arrival_date, 1, 0, departure_date, 0, 1) AS (day, arrived, departed)")
    )
    days = events.groupBy("state_address", "day").agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    so_far = Window.partitionBy("state_address").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("present", F.sum(F.col("arrived") - F.col("departed")).over(so_far) + F.col("departed"))


def stay_curve_by_visa_type(staging: DataFrame) -> DataFrame:
    """Share of travellers still in the country a number of days after arrival, per visa type.

    Trips without a departure up to the end of the latest capture month are open. They count as
    at risk for as long as they have been seen, and never as departed. Trips that begin after that
    day, or end before they begin, are left out. Everything after the first count runs on one row per
    visa type and pair of dates.
    """
    month = F.when(F.col("year").between(1, 9999) & F.col("month").between(1, 12), F.make_date("year", "month", F.lit(1)))
    dates = materialize(staging.groupBy("visa_type", "arrival_date", "departure_date").agg(F.max(month).alias("captured"), _count()))
    end = F.lit(dates.agg(F.last_day(F.max("captured"))).first()[0]).cast("date")
    trips = dates.where((F.col("arrival_date") <= end) & (F.col("departure_date").isNull() | (F.col("departure_date") >= F.col("arrival_date"))))
    finished = F.coalesce(F.col("departure_date") <= end, F.lit(False))
    day = F.date_diff(F.when(finished, F.col("departure_date")).otherwise(end), "arrival_date").alias("day")
    days = trips.groupBy("visa_type", day).agg(F.sum("n").alias("trips"), F.sum(F.when(finished, F.col("n")).otherwise(0)).alias("departed"))
    by_day = Window.partitionBy("visa_type").orderBy("day")
    at_risk = F.sum("trips").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    curve = days.withColumn("at_risk", at_risk).where("departed > 0")
    stayed = F.when(F.col("departed") < F.col("at_risk"), F.log1p(-F.col("departed") / F.col("at_risk")))
    staying = F.when(stayed.isNull(), 0.0).otherwise(F.exp(F.sum(stayed).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return curve.select("visa_type", "day", "at_risk", "departed", staying.alias("staying"))


def dominant_race_by_city(cities: DataFrame) -> DataFrame:
    """The race group with the highest ``race_count`` of each city; the smallest name wins a tie."""
    best = F.min(F.struct(F.col("race_count").isNull(), -F.col("race_count").cast("bigint"), "race", "race_count"))
    return cities.groupBy("city", "state_code").agg(best.alias("best")).select("city", "state_code", "best.race", "best.race_count")
