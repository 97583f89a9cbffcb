"""Raw arrival records -> staging arrivals.

The chain is: rename raw codes, keep the twelve warehouse attributes with their
working types, fill missing text, deduplicate whole rows, key each row, then
decode codes and day numbers. Keys are computed before decoding: decoding
merges values (a NULL transport code and code 4 both read '4', and day numbers
that differ by a fraction give the same date), and rows that differ before
decoding must keep different ids.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.casting import day_number_to_date
from portolan.operators.cleaning import distinct_rows, fill_missing_text, keep_and_cast, rename_columns
from portolan.operators.decoding import (
    Lookups,
    decode_country,
    decode_mode,
    decode_state,
    decode_visa,
    mode_text,
    require_known_visa_codes,
)
from portolan.operators.ids import assign_row_ids, ensure_unique_ids
from portolan.schemas import (
    ARRIVAL_COLUMNS,
    ARRIVAL_RENAMES,
    ARRIVAL_TEXT_COLUMNS,
    ARRIVAL_WORKING_TYPES,
    STAGING_IMMIGRATIONS,
)

ID_COLUMN = "immigrant_id"
HASH_BITS = 52
"""Lower bits of an id, which come from a hash of the row."""


def renamed_arrivals(raw: DataFrame) -> DataFrame:
    """All raw columns, with the ten coded names made readable."""
    return rename_columns(raw, ARRIVAL_RENAMES)


def typed_arrivals(raw: DataFrame) -> DataFrame:
    """The twelve warehouse attributes with their working types, one row per raw row."""
    return keep_and_cast(renamed_arrivals(raw), ARRIVAL_WORKING_TYPES)


def filled_arrivals(raw: DataFrame) -> DataFrame:
    """Typed attributes with missing address, gender and airline set to 'not provided'."""
    return fill_missing_text(typed_arrivals(raw), ARRIVAL_TEXT_COLUMNS)


def filled_arrivals_with(raw: DataFrame, extra: dict[str, str]) -> DataFrame:
    """``filled_arrivals`` next to further raw columns, given with their types."""
    types = [*ARRIVAL_WORKING_TYPES, *extra.items()]
    return fill_missing_text(keep_and_cast(renamed_arrivals(raw), types), ARRIVAL_TEXT_COLUMNS)


def distinct_arrivals(raw: DataFrame, combined: Mapping[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """One row per distinct combination of the twelve typed and filled attributes.

    ``combined`` names further raw columns, each with the aggregate that joins its values over equal rows.
    """
    if not combined:
        return distinct_rows(filled_arrivals(raw))
    types = {name: kind for name, kind in raw.dtypes if name in combined}
    return filled_arrivals_with(raw, types).groupBy(*ARRIVAL_COLUMNS).agg(*[join(name).alias(name) for name, join in combined.items()])


def keyed_arrivals(rows: DataFrame) -> DataFrame:
    """Distinct arrivals with their repeatable ids, whose upper bits hold the capture month.

    Rows of different months so never share an id, and a clash is found by looking at one month.
    Months before 1900 or after 2240, and unreadable ones, count as one.
    """
    month = (F.col("year").cast("long") - 1900) * 12 + F.col("month") - 1
    code = F.when(month.between(0, 4094) & F.col("month").between(1, 12), month).otherwise(4095)
    hashed = assign_row_ids(rows, ARRIVAL_COLUMNS, ID_COLUMN)
    return hashed.withColumn(ID_COLUMN, F.shiftleft(code, HASH_BITS).bitwiseOR(F.col(ID_COLUMN).bitwiseAND((1 << HASH_BITS) - 1)))


def decode_arrivals(rows: DataFrame, lookups: Lookups, keep: Sequence[str] = ()) -> DataFrame:
    """Decode keyed distinct rows into the staging layout, followed by the columns ``keep``.

    Dictionaries are small, so Spark broadcasts them and decoding adds no shuffle.
    """
    out = rows.withColumn("mode", mode_text(F.col("mode")))
    out = decode_mode(out, lookups)
    out = decode_country(out, lookups)
    out = decode_visa(out, lookups)
    out = decode_state(out, lookups)
    out = out.withColumn("arrival_date", day_number_to_date(F.col("arrival_date"))).withColumn(
        "departure_date", day_number_to_date(F.col("departure_date"))
    )
    return out.select(*STAGING_IMMIGRATIONS.names, *keep)


def stage_arrivals(raw: DataFrame, lookups: Lookups, check_ids: bool = True,
                   combined: Mapping[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """Raw arrival records -> staging arrivals, in the staging table's column order, then the ``combined`` ones.

    ``check_ids`` materializes the distinct rows in the shared checkpoint folder
    and verifies that ids are unique before anything uses them; reports that
    never read ids pass False and keep a single lazy plan, where the unused id
    expression is pruned away.

    A visa code without a label fails the job, naming the code. The check scans
    the visa column alone before anything else is planned, so it holds for every
    report, whatever rows the report filters out.
    """
    require_known_visa_codes(typed_arrivals(raw).select("visa_code"), lookups)
    rows = keyed_arrivals(distinct_arrivals(raw, combined))
    if check_ids:
        rows = ensure_unique_ids(rows, ARRIVAL_COLUMNS, ID_COLUMN)
    return decode_arrivals(rows, lookups, keep=tuple(combined or ()))


# Reference SQL (DuckDB, over the raw tables registered as views under their
# names) for the staging arrivals without ids; the reports' reference SQL
# builds on it. DuckDB rounds when it casts a double to an integer, so values
# are truncated first.
TYPED_ARRIVALS_SQL = """
SELECT
  TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
  TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
  TRY_CAST(trunc(i94res) AS INTEGER) AS resident_country_code,
  arrdate AS arrival_date,
  i94addr AS address,
  depdate AS departure_date,
  TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
  TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code,
  TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
  gender,
  airline,
  TRY_CAST(trunc(i94mode) AS INTEGER) AS mode
FROM arrival_records
"""

FILLED_ARRIVALS_SQL = f"""
SELECT year, month, resident_country_code, arrival_date,
  coalesce(address, 'not provided') AS address, departure_date, age, visa_code, birth_year,
  coalesce(gender, 'not provided') AS gender, coalesce(airline, 'not provided') AS airline, mode
FROM ({TYPED_ARRIVALS_SQL}) typed
"""

DISTINCT_ARRIVALS_SQL = f"SELECT DISTINCT * FROM ({FILLED_ARRIVALS_SQL}) filled"

STAGED_ARRIVALS_SQL = f"""
SELECT r.year, r.month, r.resident_country_code,
  CASE WHEN r.arrival_date BETWEEN -100000 AND 100000
       THEN DATE '1960-01-01' + TRY_CAST(floor(r.arrival_date) AS INTEGER) END AS arrival_date,
  r.address,
  CASE WHEN r.departure_date BETWEEN -100000 AND 100000
       THEN DATE '1960-01-01' + TRY_CAST(floor(r.departure_date) AS INTEGER) END AS departure_date,
  r.age, r.visa_code, r.birth_year, r.gender, r.airline,
  coalesce(CAST(r.mode AS VARCHAR), '4') AS mode,
  CASE WHEN r.resident_country_code IS NULL THEN 'not provided'
       ELSE coalesce(rtrim(c.label), 'invalid code ' || CAST(r.resident_country_code AS VARCHAR)) END
    AS resident_country,
  CASE WHEN r.visa_code IS NULL THEN 'not provided' ELSE rtrim(v.label) END AS visa_type,
  CASE WHEN r.address = 'not provided' THEN 'not provided'
       ELSE coalesce(rtrim(s.label), 'invalid code ' || r.address) END AS state_address,
  CASE WHEN coalesce(CAST(r.mode AS VARCHAR), '4') = '4' THEN 'not provided'
       ELSE coalesce(rtrim(m.label), 'invalid code ' || CAST(r.mode AS VARCHAR)) END AS transport_mode
FROM ({DISTINCT_ARRIVALS_SQL}) r
LEFT JOIN country_codes c ON lower(c.code) = CAST(r.resident_country_code AS VARCHAR)
LEFT JOIN visa_codes v ON lower(v.code) = CAST(r.visa_code AS VARCHAR)
LEFT JOIN state_codes s ON lower(s.code) = lower(r.address)
LEFT JOIN mode_codes m ON lower(m.code) = CAST(r.mode AS VARCHAR)
"""
