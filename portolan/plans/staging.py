"""Staging jobs: each reads the raw input folder and returns one staging step's result.

``data_dir`` is a folder holding the raw inputs as ``<name>.parquet``. These
jobs expose the cleaning chain step by step (rename, cast, fill, deduplicate,
key, decode) and end to end (``clean_arrivals``, ``clean_city_demographics``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.casting import date_text, parse_date_lenient, to_int_truncating
from portolan.operators import decoding as D
from portolan.operators.ids import ensure_unique_ids
from portolan.plans import arrivals as A
from portolan.plans import cities as C
from portolan.operators.quality import gate
from portolan.schemas import ARRIVAL_COLUMNS
from portolan.sources.inputs import read_arrivals, read_arrivals_slice, read_cities, read_dictionaries


def lookups_for(spark: SparkSession, data_dir: str) -> D.Lookups:
    """Validated, join-ready code dictionaries of ``data_dir``."""
    _, lookups = D.validate_dictionaries(read_dictionaries(spark, data_dir))
    return lookups


def staged_arrivals(spark: SparkSession, data_dir: str, check_ids: bool = False) -> DataFrame:
    """Staging arrivals of ``data_dir``; ids are checked when ``check_ids``."""
    return A.stage_arrivals(read_arrivals(spark, data_dir), lookups_for(spark, data_dir), check_ids=check_ids)


def staged_cities(spark: SparkSession, data_dir: str, check_ids: bool = False) -> DataFrame:
    return C.stage_cities(read_cities(spark, data_dir), check_ids=check_ids)


def scan_arrival_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw arrival record with its 24 declared columns."""
    return read_arrivals(spark, data_dir)


def rename_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.renamed_arrivals(read_arrivals(spark, data_dir))


def cast_arrival_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.typed_arrivals(read_arrivals(spark, data_dir))


def cast_city_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.typed_cities(read_cities(spark, data_dir))


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.filled_arrivals(read_arrivals(spark, data_dir))


def distinct_arrival_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_arrivals(read_arrivals(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct arrival rows with a checked-unique repeatable ``immigrant_id``."""
    rows = A.keyed_arrivals(A.distinct_arrivals(read_arrivals(spark, data_dir)))
    return ensure_unique_ids(rows, ARRIVAL_COLUMNS, A.ID_COLUMN)


def default_mode_code(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_arrivals(spark, data_dir).select("i94mode").distinct()
    return raw.withColumn("mode", D.mode_text(F.col("i94mode").try_cast("bigint")))


def decode_transport_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    modes = read_arrivals(spark, data_dir).select(D.mode_text(to_int_truncating(F.col("i94mode"))).alias("mode")).distinct()
    return D.decode_mode(modes, lookups_for(spark, data_dir)).select("mode", "transport_mode")


def decode_resident_country(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = A.typed_arrivals(read_arrivals(spark, data_dir)).select("resident_country_code").distinct()
    return D.decode_country(codes, lookups_for(spark, data_dir)).select("resident_country_code", "resident_country")


def decode_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visa codes with labels; fails, naming them, on codes without a label."""
    lookups = lookups_for(spark, data_dir)
    codes = A.typed_arrivals(read_arrivals(spark, data_dir)).select("visa_code").distinct()
    D.require_known_visa_codes(codes, lookups)
    return D.decode_visa(codes, lookups).select("visa_code", "visa_type")


def decode_state_address(spark: SparkSession, data_dir: str) -> DataFrame:
    addresses = A.filled_arrivals(read_arrivals(spark, data_dir)).select("address").distinct()
    return D.decode_state(addresses, lookups_for(spark, data_dir)).select("address", "state_address")


def decode_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    days = read_arrivals(spark, data_dir).select("arrdate").distinct()
    return days.withColumn("arrival_text", date_text(F.col("arrdate")))


def parse_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_arrivals(spark, data_dir).select(date_text(F.col("depdate")).alias("departure_text")).distinct()
    return texts.withColumn("departure_date", parse_date_lenient(F.col("departure_text")))


def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw arrival records -> staging arrivals with checked-unique ids."""
    return staged_arrivals(spark, data_dir, check_ids=True)


def clean_city_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city extract -> staging cities with checked-unique ids."""
    return staged_cities(spark, data_dir, check_ids=True)


def validate_code_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the four dictionaries; fails after reporting when one fails."""
    return gate(D.dictionary_report(read_dictionaries(spark, data_dir)))


def load_month_slice(spark: SparkSession, raw_root: str, data_dir: str, year: int, month: int) -> DataFrame:
    """Load and clean the one capture month a scheduled run names.

    ``raw_root`` holds arrival files delivered partitioned by capture year and
    month; only the named month's folder is read. Dictionaries come from
    ``data_dir``. Ids equal a full load's, because they depend only on row values.
    """
    raw = read_arrivals_slice(spark, raw_root, {"year": year, "month": month})
    return A.stage_arrivals(raw, lookups_for(spark, data_dir), check_ids=True)


def _in_month(year: int, month: int) -> Column:
    y, m = F.col("i94yr"), F.col("i94mon")
    return (y >= year) & (y < year + 1) & (m >= month) & (m < month + 1)


def month_slice(raw: DataFrame, year: int, month: int) -> DataFrame:
    """Raw records of one capture month."""
    return raw.where(_in_month(year, month))


def without_month(raw: DataFrame, year: int, month: int) -> DataFrame:
    """All other raw records, those without a readable year or month included."""
    return raw.where(~F.coalesce(_in_month(year, month), F.lit(False)))


def latest_month(raw: DataFrame) -> tuple[int, int]:
    """Latest capture year and month among the raw records; fails if there is none."""
    months = A.typed_arrivals(raw).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    last = months.agg(F.max(F.struct("year", "month")).alias("last")).first()["last"]
    if last is None:
        raise ValueError("no arrival record has a capture month")
    return last["year"], last["month"]


def load_arrivals_month_slice(spark: SparkSession, data_dir: str, year: int = 2016, month: int = 7) -> DataFrame:
    """Load and clean one capture month of arrival files that are not laid out by month.

    The month condition is on raw columns, so it is pushed into the Parquet
    scan and row groups of other months are skipped by their statistics. Ids
    are the same as a full load's, because they depend only on row values.
    """
    return A.stage_arrivals(month_slice(read_arrivals(spark, data_dir), year, month), lookups_for(spark, data_dir), check_ids=True)



# Reference SQL (DuckDB, over the raw tables registered as views under their names).
_MODE_TEXT = "coalesce(CAST(TRY_CAST(trunc(i94mode) AS INTEGER) AS VARCHAR), '4')"


def _day_text(col: str) -> str:
    return (
        f"coalesce(strftime(CASE WHEN {col} BETWEEN -100000 AND 100000 THEN "
        f"DATE '1960-01-01' + TRY_CAST(floor({col}) AS INTEGER) END, '%Y-%m-%d'), 'not provided')"
    )


SCAN_ARRIVAL_FILES_SQL = "SELECT * FROM arrival_records"

RENAME_RAW_COLUMNS_SQL = """
SELECT cicid, i94yr AS year, i94mon AS month, i94cit, i94res AS resident_country_code, i94port,
  arrdate AS arrival_date, i94mode AS mode, i94addr AS address, depdate AS departure_date,
  i94bir AS age, i94visa AS visa_code, dtadfile, visapost, entdepa, entdepd, matflag,
  biryear AS birth_year, dtaddto, gender, airline, admnum, fltno, visatype
FROM arrival_records
"""

CAST_ARRIVAL_COLUMNS_SQL = A.TYPED_ARRIVALS_SQL
CAST_CITY_COLUMNS_SQL = C.TYPED_CITIES_SQL
FILL_MISSING_TEXT_SQL = A.FILLED_ARRIVALS_SQL
DISTINCT_ARRIVAL_ROWS_SQL = A.DISTINCT_ARRIVALS_SQL

DEFAULT_MODE_CODE_SQL = """
SELECT DISTINCT i94mode, coalesce(CAST(TRY_CAST(trunc(i94mode) AS BIGINT) AS VARCHAR), '4') AS mode FROM arrival_records
"""

DECODE_TRANSPORT_MODE_SQL = f"""
WITH m AS (SELECT DISTINCT {_MODE_TEXT} AS mode FROM arrival_records)
SELECT m.mode, CASE WHEN m.mode = '4' THEN 'not provided'
                    ELSE coalesce(rtrim(d.label), 'invalid code ' || m.mode) END AS transport_mode
FROM m LEFT JOIN mode_codes d ON lower(d.code) = m.mode
"""

DECODE_RESIDENT_COUNTRY_SQL = """
WITH c AS (SELECT DISTINCT TRY_CAST(trunc(i94res) AS INTEGER) AS resident_country_code FROM arrival_records)
SELECT c.resident_country_code,
  CASE WHEN c.resident_country_code IS NULL THEN 'not provided'
       ELSE coalesce(rtrim(d.label), 'invalid code ' || CAST(c.resident_country_code AS VARCHAR)) END
    AS resident_country
FROM c LEFT JOIN country_codes d ON lower(d.code) = CAST(c.resident_country_code AS VARCHAR)
"""

DECODE_VISA_TYPE_SQL = """
WITH c AS (SELECT DISTINCT TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code FROM arrival_records)
SELECT c.visa_code, CASE WHEN c.visa_code IS NULL THEN 'not provided' ELSE rtrim(d.label) END AS visa_type
FROM c LEFT JOIN visa_codes d ON lower(d.code) = CAST(c.visa_code AS VARCHAR)
"""

DECODE_STATE_ADDRESS_SQL = """
WITH a AS (SELECT DISTINCT coalesce(i94addr, 'not provided') AS address FROM arrival_records)
SELECT a.address, CASE WHEN a.address = 'not provided' THEN 'not provided'
                       ELSE coalesce(rtrim(d.label), 'invalid code ' || a.address) END AS state_address
FROM a LEFT JOIN state_codes d ON lower(d.code) = lower(a.address)
"""

DECODE_DAY_OFFSETS_SQL = f"SELECT DISTINCT arrdate, {_day_text('arrdate')} AS arrival_text FROM arrival_records"

PARSE_DATES_LENIENT_SQL = f"""
SELECT departure_text, TRY_CAST(departure_text AS DATE) AS departure_date
FROM (SELECT DISTINCT {_day_text('depdate')} AS departure_text FROM arrival_records)
"""

VALIDATE_CODE_DICTIONARIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS dictionary, count(*) AS entries,
  count(*) - count(DISTINCT lower(code)) AS repeated_keys,
  count(*) FILTER (WHERE code IS NULL OR label IS NULL OR code = '' OR label = '') AS missing,
  count(*) - count(DISTINCT lower(code)) = 0
    AND count(*) FILTER (WHERE code IS NULL OR label IS NULL OR code = '' OR label = '') = 0 AS passed
FROM {name}"""
    for name in ("visa_codes", "mode_codes", "state_codes", "country_codes")
)
