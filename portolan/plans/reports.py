"""Report jobs over the warehouse, each taking ``(spark, data_dir)``.

Each job derives the staging and star tables it reads from the raw inputs in
``data_dir`` and returns a lazy report. Reports that never read ids run on
the lazy staging plan, so Catalyst prunes the unused id expression and every
column the report does not need. Beside each job is its reference SQL for
DuckDB, over the raw tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.operators import reports as R
from portolan.operators import star
from portolan.operators.cleaning import fill_missing_text, keep_and_cast
from portolan.operators.decoding import decode_state, decode_visa, require_known_visa_codes
from portolan.operators.forecast import forecast_by_state
from portolan.operators.lasting_changes import lasting_share_changes
from portolan.operators.small_groups import totals_without_small_groups
from portolan.plans.arrivals import FILLED_ARRIVALS_SQL, STAGED_ARRIVALS_SQL, filled_arrivals_with, renamed_arrivals
from portolan.plans.cities import STAGED_CITIES_SQL
from portolan.plans.staging import lookups_for, staged_arrivals, staged_cities
from portolan.functions.casting import admitted_until, day_number_to_date
from portolan.functions.keys import row_fingerprint
from portolan.schemas import ARRIVAL_COLUMNS, ARRIVAL_TEXT_COLUMNS, ARRIVAL_WORKING_TYPES, RAW_ARRIVAL_SCHEMA
from portolan.sources.inputs import read_arrivals, read_cities

_STAGING = f"WITH staging AS ({STAGED_ARRIVALS_SQL})"
_CITIES = f"WITH cities AS ({STAGED_CITIES_SQL})"


def _typed_with(column: str) -> str:
    """Reference SQL for the typed and filled attributes next to one raw column."""
    return FILLED_ARRIVALS_SQL.replace("gender, airline, mode\nFROM", f"gender, airline, mode, {column}\nFROM").replace(
        "TRY_CAST(trunc(i94mode) AS INTEGER) AS mode\n", f"TRY_CAST(trunc(i94mode) AS INTEGER) AS mode, {column}\n"
    ).replace("AS airline, mode\n", f"AS airline, mode, {column}\n")


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_arrivals(spark, data_dir, check_ids=False)


def _city_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cities = staged_cities(spark, data_dir, check_ids=False)
    return star.fact_us_geography(cities), star.dim_us_cities(cities)


def count_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female travellers over all years: the warehouse's sample question."""
    return R.count_by_gender(star.dim_immigrants(_staging(spark, data_dir)))


COUNT_BY_GENDER_SQL = f"""{_STAGING}
SELECT gender, count(*) AS n FROM staging WHERE gender IN ('M', 'F') GROUP BY gender
"""


def filter_known_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traveller rows whose gender is exactly M or F, ids as in staging."""
    return R.known_genders(star.dim_immigrants(staged_arrivals(spark, data_dir, check_ids=True)))


def monthly_influx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.influx_by_month(star.fact_immigrants(_staging(spark, data_dir)))


MONTHLY_INFLUX_SQL = f"""{_STAGING}
SELECT year, month, count(*) AS n FROM staging GROUP BY year, month
"""


def arrivals_by_gender_month_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.arrivals_by_gender_month_state(_staging(spark, data_dir))


ARRIVALS_BY_GENDER_MONTH_STATE_SQL = f"""{_STAGING}
SELECT year, month, state_address, gender, count(*) AS n
FROM staging GROUP BY year, month, state_address, gender
"""


def arrival_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    immigrants = star.dim_immigrants(_staging(spark, data_dir))
    states = star.dim_us_states(staged_cities(spark, data_dir, check_ids=False))
    return R.arrival_share_by_state(immigrants, states)


_SHARE_BODY = """
names AS (SELECT state_code, min(state) AS state FROM (SELECT DISTINCT state_code, state FROM cities) GROUP BY state_code),
grouped AS (
  SELECT coalesce(n.state_code, 'not provided') AS state_code, coalesce(n.state, 'not provided') AS state,
         count(*) AS n
  FROM staging s LEFT JOIN names n ON upper(s.address) = n.state_code
  GROUP BY ALL)
"""

ARRIVAL_SHARE_BY_STATE_SQL = f"""{_STAGING}, cities AS ({STAGED_CITIES_SQL}), {_SHARE_BODY}
SELECT state_code, state, n, 100.0 * n / sum(n) OVER () AS pct FROM grouped
"""


def foreign_born_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.foreign_born_share_by_state(*_city_star(spark, data_dir))


_FOREIGN_BORN_BODY = """
fb AS (
  SELECT state_code, CAST(sum(no_of_immigrants) AS BIGINT) AS foreign_born,
         CAST(sum(total_population) AS BIGINT) AS population
  FROM (SELECT DISTINCT city, state_code, total_population, no_of_immigrants FROM cities)
  WHERE total_population IS NOT NULL AND no_of_immigrants IS NOT NULL
  GROUP BY state_code)
"""

FOREIGN_BORN_SHARE_BY_STATE_SQL = f"""{_CITIES}, {_FOREIGN_BORN_BODY}
SELECT state_code, foreign_born, population,
  CASE WHEN population <> 0 THEN 100.0 * CAST(foreign_born AS DOUBLE) / CAST(population AS DOUBLE) END AS pct
FROM fb
"""


def arrivals_per_foreign_born_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = arrival_share_by_state(spark, data_dir)
    return R.arrivals_per_foreign_born_by_state(shares, foreign_born_share_by_state(spark, data_dir))


ARRIVALS_PER_FOREIGN_BORN_BY_STATE_SQL = f"""{_STAGING}, cities AS ({STAGED_CITIES_SQL}), {_SHARE_BODY}, {_FOREIGN_BORN_BODY}
SELECT g.state_code, g.n, fb.foreign_born,
  CASE WHEN fb.foreign_born <> 0 THEN 1000.0 * CAST(g.n AS DOUBLE) / CAST(fb.foreign_born AS DOUBLE) END
    AS arrivals_per_1000
FROM grouped g JOIN fb ON g.state_code = fb.state_code
"""


def arrivals_per_resident_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's arrivals per 1000 residents of its listed cities, each city counted once."""
    shares = arrival_share_by_state(spark, data_dir)
    return R.arrivals_per_resident_by_state(shares, state_population_profile(spark, data_dir))


ARRIVALS_PER_RESIDENT_BY_STATE_SQL = f"""{_STAGING}, cities AS ({STAGED_CITIES_SQL}), {_SHARE_BODY},
pop AS (
  SELECT state_code, CAST(sum(total_population) AS BIGINT) AS population
  FROM (SELECT DISTINCT city, state_code, male_population, female_population, total_population,
          num_of_veterans, no_of_immigrants, avg_household_size FROM cities)
  GROUP BY state_code)
SELECT g.state_code, g.n, p.population,
  CASE WHEN p.population <> 0 THEN 1000.0 * CAST(g.n AS DOUBLE) / CAST(p.population AS DOUBLE) END
    AS arrivals_per_1000_residents
FROM grouped g JOIN pop p ON g.state_code = p.state_code
"""


def top_resident_countries_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten report: the limit is the feature, applied after a full aggregation."""
    return R.top_resident_countries_by_month(_staging(spark, data_dir))


TOP_RESIDENT_COUNTRIES_BY_MONTH_SQL = f"""{_STAGING},
counts AS (
  SELECT year, month, resident_country, count(*) AS n FROM staging
  WHERE resident_country <> 'not provided' AND NOT starts_with(resident_country, 'invalid code ')
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY n DESC, resident_country ASC) AS INTEGER) AS rank
  FROM counts)
SELECT year, month, rank, resident_country, n FROM ranked WHERE rank <= 10
"""


def arrivals_by_visa_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.arrivals_by_visa_and_mode(_staging(spark, data_dir))


ARRIVALS_BY_VISA_AND_MODE_SQL = f"""{_STAGING},
counts AS (SELECT visa_type, transport_mode, count(*) AS n FROM staging GROUP BY ALL)
SELECT visa_type, transport_mode, n, 100.0 * n / sum(n) OVER () AS pct FROM counts
"""


def stay_length_by_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stay_length_by_visa_type(_staging(spark, data_dir))


_TRIPS = """trips AS (
  SELECT *, CAST(departure_date - arrival_date AS INTEGER) AS stay FROM staging
  WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date)"""

STAY_LENGTH_BY_VISA_TYPE_SQL = f"""{_STAGING}, {_TRIPS}
SELECT visa_type, count(*) AS trips, avg(stay) AS mean_days, min(stay) AS min_days, max(stay) AS max_days
FROM trips GROUP BY visa_type
"""


def missing_departure_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_departure_rate_by_country(_staging(spark, data_dir))


MISSING_DEPARTURE_RATE_BY_COUNTRY_SQL = f"""{_STAGING}
SELECT resident_country, count(*) AS n, count(*) FILTER (WHERE departure_date IS NULL) AS missing,
  CAST(count(*) FILTER (WHERE departure_date IS NULL) AS DOUBLE) / count(*) AS rate
FROM staging GROUP BY resident_country
"""


def age_band_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.age_band_by_gender(_staging(spark, data_dir))


AGE_BAND_BY_GENDER_SQL = f"""{_STAGING}
SELECT gender, CASE WHEN age BETWEEN 0 AND 109 THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS band,
  count(*) AS n
FROM staging WHERE gender IN ('M', 'F') GROUP BY ALL
"""


def top_airlines_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-five report: the limit is the feature, applied after a full aggregation."""
    return R.top_airlines_by_state(_staging(spark, data_dir))


TOP_AIRLINES_BY_STATE_SQL = f"""{_STAGING},
counts AS (
  SELECT state_address, airline, count(*) AS n FROM staging
  WHERE state_address <> 'not provided' AND NOT starts_with(state_address, 'invalid code ')
    AND airline <> 'not provided'
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY state_address ORDER BY n DESC, airline ASC) AS INTEGER) AS rank
  FROM counts)
SELECT state_address, rank, airline, n FROM ranked WHERE rank <= 5
"""


def month_over_month_influx_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.month_over_month_change(monthly_influx(spark, data_dir))


MONTH_OVER_MONTH_INFLUX_CHANGE_SQL = f"""{_STAGING},
influx AS (SELECT year, month, count(*) AS n, year * 12 + month AS idx FROM staging GROUP BY year, month)
SELECT c.year, c.month, c.n, p.n AS prev_n, c.n - p.n AS change,
  100.0 * CAST(c.n - p.n AS DOUBLE) / CAST(p.n AS DOUBLE) AS pct_change
FROM influx c LEFT JOIN influx p ON p.idx + 1 = c.idx
"""


def cumulative_arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cumulative_arrivals_by_state(_staging(spark, data_dir))


CUMULATIVE_ARRIVALS_BY_STATE_SQL = f"""{_STAGING},
counts AS (SELECT state_address, year, month, count(*) AS n FROM staging GROUP BY ALL)
SELECT state_address, year, month, n,
  CAST(sum(n) OVER (PARTITION BY state_address ORDER BY year, month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_n
FROM counts
"""


def invalid_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.invalid_code_report(_staging(spark, data_dir))


INVALID_CODE_REPORT_SQL = f"""{_STAGING},
stacked AS (
  SELECT 'resident_country' AS field, resident_country AS label, CAST(resident_country_code AS VARCHAR) AS code FROM staging
  UNION ALL SELECT 'state_address', state_address, address FROM staging
  UNION ALL SELECT 'transport_mode', transport_mode, mode FROM staging)
SELECT field, count(*) FILTER (WHERE starts_with(label, 'invalid code ')) AS invalid_rows,
  count(DISTINCT CASE WHEN starts_with(label, 'invalid code ') THEN code END) AS distinct_codes
FROM stacked GROUP BY field
"""


def late_capture_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_capture_records(_staging(spark, data_dir))


LATE_CAPTURE_RECORDS_SQL = f"""{_STAGING},
lagged AS (
  SELECT year, month, (12 * year + month) - (12 * year(arrival_date) + month(arrival_date)) AS lag
  FROM staging WHERE arrival_date IS NOT NULL)
SELECT year, month, count(*) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag
FROM lagged WHERE lag > 0 GROUP BY year, month
"""


def departure_before_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose departure date is earlier than their arrival date, ids as in staging."""
    return R.departures_before_arrival(star.dim_travel_info(staged_arrivals(spark, data_dir, check_ids=True)))


def age_birth_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.age_birth_year_mismatch(_staging(spark, data_dir))


AGE_BIRTH_YEAR_MISMATCH_SQL = f"""{_STAGING},
counts AS (
  SELECT resident_country, count(*) AS checked,
    count(*) FILTER (WHERE abs(year - birth_year - age) > 1) AS mismatched
  FROM staging WHERE age IS NOT NULL AND birth_year IS NOT NULL GROUP BY resident_country)
SELECT * FROM counts WHERE mismatched > 0
"""


def approx_age_quantiles_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_age_quantiles_by_visa(_staging(spark, data_dir))


def approx_stay_length_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_stay_length_quantiles_by_country(_staging(spark, data_dir))


def _histogram_quantiles_sql(source: str, group: str, value: str, count_name: str, qs: dict[str, float]) -> str:
    picks = ", ".join(f"CAST(min(CASE WHEN cum >= {q} * n THEN {value} END) AS INTEGER) AS {name}" for name, q in qs.items())
    return f"""
hist AS (SELECT {group}, {value}, count(*) AS c FROM {source} WHERE {value} IS NOT NULL GROUP BY ALL),
cum AS (
  SELECT *, sum(c) OVER (PARTITION BY {group} ORDER BY {value} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(c) OVER (PARTITION BY {group}) AS n
  FROM hist)
SELECT {group}, CAST(max(n) AS BIGINT) AS {count_name}, {picks} FROM cum GROUP BY {group}
"""


APPROX_AGE_QUANTILES_BY_VISA_SQL = f"""{_STAGING},{_histogram_quantiles_sql(
    "staging", "visa_type", "age", "n", {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9})}"""

APPROX_STAY_LENGTH_QUANTILES_BY_COUNTRY_SQL = f"""{_STAGING}, {_TRIPS},{_histogram_quantiles_sql(
    "trips", "resident_country", "stay", "trips", {"p50": 0.5, "p90": 0.9})}"""


def approx_distinct_airlines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_airlines_by_month(_staging(spark, data_dir))


def approx_distinct_travellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_travellers_by_state(_staging(spark, data_dir))


def state_population_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.state_population_profile(*_city_star(spark, data_dir))


STATE_POPULATION_PROFILE_SQL = f"""{_CITIES}
SELECT state_code, count(DISTINCT city) AS cities,
  CAST(sum(total_population) AS BIGINT) AS total_population,
  CAST(sum(male_population) AS BIGINT) AS male_population,
  CAST(sum(female_population) AS BIGINT) AS female_population,
  CAST(sum(num_of_veterans) AS BIGINT) AS num_of_veterans
FROM (SELECT DISTINCT city, state_code, male_population, female_population, total_population,
        num_of_veterans, no_of_immigrants, avg_household_size FROM cities)
GROUP BY state_code
"""


def state_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.state_age_profile(staged_cities(spark, data_dir, check_ids=False))


STATE_AGE_PROFILE_SQL = f"""{_CITIES},
rows AS (
  SELECT DISTINCT city, state_code, median_age, avg_household_size, total_population FROM cities)
SELECT state_code, count(*) AS cities,
  CASE WHEN sum(total_population) <> 0 THEN
    sum(CAST(median_age AS DOUBLE) * CAST(total_population AS DOUBLE)) / sum(CAST(total_population AS DOUBLE)) END
    AS weighted_age,
  CASE WHEN sum(total_population) <> 0 THEN
    sum(CAST(avg_household_size AS DOUBLE) * CAST(total_population AS DOUBLE)) / sum(CAST(total_population AS DOUBLE)) END
    AS weighted_household
FROM rows
WHERE median_age IS NOT NULL AND avg_household_size IS NOT NULL AND total_population IS NOT NULL
GROUP BY state_code
"""


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.raw_null_profile(read_arrivals(spark, data_dir))


RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
    + (
        f"count(*) FILTER (WHERE isnan({f.name})) AS nan_count, CAST(0 AS BIGINT) AS empty_count"
        if f.dataType.simpleString() == "double"
        else f"CAST(0 AS BIGINT) AS nan_count, count(*) FILTER (WHERE {f.name} = '') AS empty_count"
    )
    + " FROM arrival_records"
    for f in RAW_ARRIVAL_SCHEMA.fields
)


def duplicate_collapse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, exact repeats and surviving staged rows per capture month.

    Rows are told apart by 128-bit fingerprints (``row_fingerprint``), one of all raw
    columns and one of the twelve staged attributes. One scan computes both, and the
    shuffles carry fingerprints, not rows.
    """
    raw = read_arrivals(spark, data_dir)
    whole = [key.alias(name) for key, name in zip(row_fingerprint(*raw.columns), ("_raw_a", "_raw_b"))]
    rows = filled_arrivals_with(raw.select("*", *whole), {"_raw_a": "bigint", "_raw_b": "bigint"})
    require_known_visa_codes(rows.select("visa_code"), lookups_for(spark, data_dir))
    month, staged = ["year", "month"], ["_fp_a", "_fp_b"]
    copies = rows.select(*month, "_raw_a", "_raw_b", *row_fingerprint(*ARRIVAL_COLUMNS)).groupBy(
        *month, *staged, "_raw_a", "_raw_b"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_staged = copies.groupBy(*month, *staged).agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"))
    return per_staged.groupBy(*month).agg(
        F.sum("n").alias("raw_rows"), F.sum("repeats").alias("exact_repeats"), F.count(F.lit(1)).alias("staged_rows")
    )


def arrivals_by_port_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per port of entry and capture month; equal travellers at two ports count at each."""
    rows = filled_arrivals_with(read_arrivals(spark, data_dir), {"i94port": "string"})
    distinct = rows.select("year", "month", F.col("i94port").alias("port"), *row_fingerprint(*ARRIVAL_COLUMNS)).distinct()
    return distinct.groupBy("year", "month", "port").agg(F.count(F.lit(1)).alias("n"))


ARRIVALS_BY_PORT_AND_MONTH_SQL = f"""
WITH typed AS ({_typed_with("i94port")})
SELECT year, month, i94port AS port, count(*) AS n FROM (SELECT DISTINCT * FROM typed) GROUP BY ALL
"""


def visa_class_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per visa class and decoded state, with each class's share of its state."""
    rows = filled_arrivals_with(read_arrivals(spark, data_dir), {"visatype": "string"})
    counts = rows.select("address", "visatype", *row_fingerprint(*ARRIVAL_COLUMNS)).distinct().groupBy(
        "address", "visatype").agg(F.count(F.lit(1)).alias("n"))
    states = decode_state(counts, lookups_for(spark, data_dir)).groupBy("state_address", "visatype").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("state_address"))
    return states.withColumn("pct", 100.0 * F.col("n") / total)


VISA_CLASS_MIX_BY_STATE_SQL = f"""
WITH typed AS ({_typed_with("visatype")}), decoded AS (
  SELECT CASE WHEN address = 'not provided' THEN address ELSE coalesce(rtrim(s.label), 'invalid code ' || address) END
    AS state_address, visatype
  FROM (SELECT DISTINCT * FROM typed) t LEFT JOIN state_codes s ON lower(s.code) = lower(t.address)),
counts AS (SELECT state_address, visatype, count(*) AS n FROM decoded GROUP BY ALL)
SELECT *, 100.0 * n / sum(n) OVER (PARTITION BY state_address) AS pct FROM counts
"""


def stay_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visa type, trips that outlast the admitted-until date or three years.

    A trip's limit is the latest valid date among the raw records merged into it.
    """
    lookups = lookups_for(spark, data_dir)
    rows = filled_arrivals_with(read_arrivals(spark, data_dir), {"dtaddto": "string"})
    require_known_visa_codes(rows.select("visa_code"), lookups)
    limits = rows.withColumn("_limit", admitted_until(F.col("dtaddto"))).groupBy(*ARRIVAL_COLUMNS).agg(F.max("_limit").alias("limit"))
    dated = limits.select(
        "visa_code", "limit", day_number_to_date(F.col("arrival_date")).alias("arrival_date"),
        day_number_to_date(F.col("departure_date")).alias("departure_date"),
    )
    return R.stay_length_outliers(decode_visa(dated, lookups))


STAY_LENGTH_OUTLIERS_SQL = f"""
WITH typed AS ({_typed_with("dtaddto")}), limited AS (
  SELECT * EXCLUDE (dtaddto), max(CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') AND dtaddto[5:8] > '0000'
    THEN TRY_CAST(dtaddto[5:8] || '-' || dtaddto[1:2] || '-' || dtaddto[3:4] AS DATE) END) AS last_day
  FROM typed GROUP BY ALL),
trips AS (
  SELECT CASE WHEN visa_code IS NULL THEN 'not provided' ELSE rtrim(v.label) END AS visa_type, last_day,
    DATE '1960-01-01' + TRY_CAST(floor(arrival_date) AS INTEGER) AS a,
    DATE '1960-01-01' + TRY_CAST(floor(departure_date) AS INTEGER) AS d
  FROM limited LEFT JOIN visa_codes v ON lower(v.code) = CAST(visa_code AS VARCHAR)
  WHERE arrival_date BETWEEN -100000 AND 100000 AND departure_date BETWEEN -100000 AND 100000)
SELECT visa_type, count(*) AS trips, count(*) FILTER (WHERE d > last_day) AS past_limit,
  count(*) FILTER (WHERE d - a > 1095) AS multi_year,
  count(*) FILTER (WHERE coalesce(d > last_day, false) OR d - a > 1095) AS outliers
FROM trips WHERE d >= a GROUP BY visa_type
"""


DUPLICATE_COLLAPSE_REPORT_SQL = f"""{_STAGING},
raw AS (
  SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
         count(*) AS raw_rows FROM arrival_records GROUP BY ALL),
dist AS (
  SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM arrival_records) GROUP BY ALL),
st AS (SELECT year, month, count(*) AS staged_rows FROM staging GROUP BY ALL)
SELECT raw.year, raw.month, raw.raw_rows, raw.raw_rows - dist.distinct_rows AS exact_repeats,
  coalesce(st.staged_rows, 0) AS staged_rows
FROM raw JOIN dist USING (year, month) LEFT JOIN st USING (year, month)
"""



def resent_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture month, staged rows that absorbed re-sent records.

    A record re-sent under a new cicid repeats all twelve warehouse
    attributes of an earlier one, so staging keeps one row for both. For each
    staged row this counts the distinct cicids behind it: resent_groups are the
    staged rows with more than one, and resent_records the extra records they
    absorbed. Exact repeats (same cicid) are not re-sends. Staged rows are
    told apart by their 128-bit fingerprint, so the shuffles carry a few bytes
    per record, not the records.
    """
    raw = read_arrivals(spark, data_dir)
    typed = keep_and_cast(renamed_arrivals(raw), ARRIVAL_WORKING_TYPES + [("cicid", "double")])
    filled = fill_missing_text(typed, ARRIVAL_TEXT_COLUMNS)
    records = filled.select("year", "month", *row_fingerprint(*ARRIVAL_COLUMNS), "cicid").distinct()
    per_row = records.groupBy("year", "month", "_fp_a", "_fp_b").agg(F.count(F.lit(1)).alias("records"))
    return per_row.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("records") > 1).alias("resent_groups"),
        F.sum(F.col("records") - 1).cast("bigint").alias("resent_records"),
    )


RESENT_RECORD_REPORT_SQL = """
WITH typed AS (
  SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
    TRY_CAST(trunc(i94res) AS INTEGER) AS resident_country_code, arrdate, coalesce(i94addr, 'not provided') AS address,
    depdate, TRY_CAST(trunc(i94bir) AS INTEGER) AS age, TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code,
    TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year, coalesce(gender, 'not provided') AS gender,
    coalesce(airline, 'not provided') AS airline, TRY_CAST(trunc(i94mode) AS INTEGER) AS mode, cicid
  FROM arrival_records),
groups AS (
  SELECT year, month, count(DISTINCT cicid) AS records FROM typed
  GROUP BY year, month, resident_country_code, arrdate, address, depdate, age, visa_code, birth_year, gender,
    airline, mode)
SELECT year, month, count(*) AS staged_rows, count(*) FILTER (WHERE records > 1) AS resent_groups,
  CAST(sum(records - 1) AS BIGINT) AS resent_records
FROM groups GROUP BY year, month
"""


def travellers_present_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.travellers_present_by_state(_staging(spark, data_dir))


TRAVELLERS_PRESENT_BY_STATE_SQL = f"""{_STAGING}, {_TRIPS},
days AS (SELECT DISTINCT state_address, unnest([arrival_date, departure_date]) AS day FROM trips)
SELECT state_address, day, count(*) FILTER (WHERE arrival_date = day) AS arrived,
  count(*) FILTER (WHERE departure_date = day) AS departed, count(*) AS present
FROM days JOIN trips USING (state_address) WHERE day BETWEEN arrival_date AND departure_date GROUP BY ALL
"""


def dominant_race_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dominant_race_by_city(fill_missing_text(read_cities(spark, data_dir), ["city", "state_code", "race"]))


DOMINANT_RACE_BY_CITY_SQL = """
WITH filled AS (
  SELECT coalesce(city, 'not provided') AS city, coalesce(state_code, 'not provided') AS state_code,
    coalesce(race, 'not provided') AS race, race_count FROM city_demographics)
SELECT * FROM filled
QUALIFY row_number() OVER (PARTITION BY city, state_code ORDER BY race_count DESC NULLS LAST, race) = 1
"""


def forecast_arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's expected arrivals in the next three months, and a test on the latest three."""
    return forecast_by_state(_staging(spark, data_dir))


def stay_curve_by_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stay_curve_by_visa_type(_staging(spark, data_dir))


STAY_CURVE_BY_VISA_TYPE_SQL = f"""{_STAGING},
latest AS (SELECT last_day(max(make_date(year, month, 1))) AS e FROM staging WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12),
trips AS (
  SELECT visa_type, coalesce(departure_date <= e, false) AS finished,
    CAST(CASE WHEN departure_date <= e THEN departure_date ELSE e END - arrival_date AS INTEGER) AS day
  FROM staging, latest WHERE arrival_date <= e AND (departure_date IS NULL OR departure_date >= arrival_date)),
days AS (SELECT visa_type, day, count(*) AS trips, count(*) FILTER (WHERE finished) AS departed FROM trips GROUP BY ALL),
risks AS (SELECT *, sum(trips) OVER (PARTITION BY visa_type ORDER BY day DESC) AS at_risk FROM days)
SELECT visa_type, day, CAST(at_risk AS BIGINT) AS at_risk, departed,
  product(1 - departed / at_risk) OVER (PARTITION BY visa_type ORDER BY day) AS staying
FROM risks WHERE departed > 0
"""


def publish_totals_without_small_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by state and visa type, with totals, from which no group of fewer than ten can be learned."""
    return totals_without_small_groups(_staging(spark, data_dir), "state_address", "visa_type")


def lasting_share_changes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each state's share of all arrivals changed lastingly, told apart from monthly ups and downs."""
    return lasting_share_changes(_staging(spark, data_dir))


def over_warehouse(warehouse) -> dict[str, DataFrame]:
    """Every report as a lazy DataFrame over a refreshed warehouse's stored tables.

    Staging and the star are read from their tables, so the reports share one
    stored intermediate instead of re-deriving staging from the raw inputs.
    Reports over raw records (null profile, repeats, re-sends) are not here.
    """
    staging = warehouse.table("staging_immigrations")
    cities = warehouse.table("staging_cities")
    immigrants, facts = warehouse.table("immigrants"), warehouse.table("immigrants_facts")
    geography, us_cities = warehouse.table("us_geography"), warehouse.table("us_cities")
    shares = R.arrival_share_by_state(immigrants, warehouse.table("us_states"))
    foreign_born = R.foreign_born_share_by_state(geography, us_cities)
    influx = R.influx_by_month(facts)
    return {
        "count_by_gender": R.count_by_gender(immigrants),
        "filter_known_genders": R.known_genders(immigrants),
        "monthly_influx": influx,
        "month_over_month_influx_change": R.month_over_month_change(influx),
        "arrivals_by_gender_month_state": R.arrivals_by_gender_month_state(staging),
        "arrival_share_by_state": shares,
        "foreign_born_share_by_state": foreign_born,
        "arrivals_per_foreign_born_by_state": R.arrivals_per_foreign_born_by_state(shares, foreign_born),
        "arrivals_per_resident_by_state": R.arrivals_per_resident_by_state(
            shares, R.state_population_profile(geography, us_cities)
        ),
        "top_resident_countries_by_month": R.top_resident_countries_by_month(staging),
        "arrivals_by_visa_and_mode": R.arrivals_by_visa_and_mode(staging),
        "stay_length_by_visa_type": R.stay_length_by_visa_type(staging),
        "missing_departure_rate_by_country": R.missing_departure_rate_by_country(staging),
        "age_band_by_gender": R.age_band_by_gender(staging),
        "top_airlines_by_state": R.top_airlines_by_state(staging),
        "cumulative_arrivals_by_state": R.cumulative_arrivals_by_state(staging),
        "invalid_code_report": R.invalid_code_report(staging),
        "late_capture_records": R.late_capture_records(staging),
        "departure_before_arrival": R.departures_before_arrival(warehouse.table("travel_info")),
        "age_birth_year_mismatch": R.age_birth_year_mismatch(staging),
        "approx_age_quantiles_by_visa": R.approx_age_quantiles_by_visa(staging),
        "approx_stay_length_quantiles_by_country": R.approx_stay_length_quantiles_by_country(staging),
        "approx_distinct_airlines_by_month": R.approx_distinct_airlines_by_month(staging),
        "approx_distinct_travellers_by_state": R.approx_distinct_travellers_by_state(staging),
        "state_population_profile": R.state_population_profile(geography, us_cities),
        "state_age_profile": R.state_age_profile(cities),
        "travellers_present_by_state": R.travellers_present_by_state(staging),
        "forecast_arrivals_by_state": forecast_by_state(staging),
        "stay_curve_by_visa_type": R.stay_curve_by_visa_type(staging),
        "publish_totals_without_small_groups": totals_without_small_groups(staging, "state_address", "visa_type"),
        "lasting_share_changes_by_state": lasting_share_changes(staging),
    }
