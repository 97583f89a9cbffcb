"""Decode coded arrival fields through the code dictionaries.

A decode is a left equi-join of the rows with a ``(code, label)`` dictionary on
the lower-cased code, followed by one ``CASE`` that applies the field's rules
for missing and unknown codes. Dictionaries are validated first: a key that
repeats after lower-casing would multiply rows. Spark broadcasts a dictionary
that is small enough by its size in bytes, and shuffles a larger one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.schemas import INVALID_PREFIX, NOT_PROVIDED
from portolan.sources.inputs import CodeDictionaries

class DictionaryError(ValueError):
    """A code dictionary has repeated keys or missing codes or labels."""


class UnknownCodeError(ValueError):
    """A code that must be known is absent from its dictionary."""


def dictionary_report(dicts: CodeDictionaries) -> DataFrame:
    """One row per dictionary: entries, repeated_keys, missing and passed.

    An empty dictionary has a row too and passes: every code is then unknown.
    """
    code, label = F.col("code"), F.col("label")
    missing = code.isNull() | label.isNull() | (code == "") | (label == "")
    parts = [
        frame.agg(
            F.count(F.lit(1)).alias("entries"),
            (F.count(F.lit(1)) - F.count_distinct(F.lower(code))).alias("repeated_keys"),
            F.count_if(missing).alias("missing"),
        ).select(F.lit(name).alias("dictionary"), "*")
        for name, frame in dicts.named().items()
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", (F.col("repeated_keys") == 0) & (F.col("missing") == 0))


@dataclass
class Lookup:
    """A validated dictionary ready to join: lower-cased code, trimmed label."""

    name: str
    frame: DataFrame

    def join_side(self) -> DataFrame:
        """One row per lower-cased code with its trimmed label.

        Validation already proved the codes unique; stating it as an
        aggregate lets Catalyst see it too, so a report that reads no label
        drops the join altogether.
        """
        return self.frame.groupBy(F.lower(F.col("code")).alias("code")).agg(
            F.max(F.rtrim(F.col("label"))).alias("label")
        )


@dataclass
class Lookups:
    visa: Lookup
    mode: Lookup
    state: Lookup
    country: Lookup


def validate_dictionaries(dicts: CodeDictionaries) -> tuple[list, Lookups]:
    """Check the dictionaries and return the report rows and join-ready lookups.

    Raises ``DictionaryError`` naming every dictionary that fails.
    """
    rows = dictionary_report(dicts).collect()
    failed = [r["dictionary"] for r in rows if not r["passed"]]
    if failed:
        details = "; ".join(
            f"{r['dictionary']}: {r['repeated_keys']} repeated keys, {r['missing']} missing"
            for r in rows
            if not r["passed"]
        )
        raise DictionaryError(f"code dictionaries failed validation: {details}")
    named = dicts.named()
    lookups = Lookups(
        *(Lookup(n, named[n]) for n in ("visa_codes", "mode_codes", "state_codes", "country_codes"))
    )
    return rows, lookups


def decode(
    df: DataFrame,
    lookup: Lookup,
    key: Column,
    output: str,
    missing: Column,
    unknown: Column,
) -> DataFrame:
    """Add ``output``: NP where ``missing``, else the label of ``key``, else ``unknown``.

    ``key`` is compared with the dictionary codes without regard to case and
    without trimming. The join never multiplies rows because validated codes
    are unique after lower-casing.
    """
    key_col, label_col = f"__{output}_code", f"__{output}_label"
    side = lookup.join_side().select(
        F.col("code").alias(key_col), F.col("label").alias(label_col)
    )
    joined = df.withColumn(key_col, F.lower(key)).join(side, on=key_col, how="left")
    value = (
        F.when(missing, F.lit(NOT_PROVIDED))
        .when(F.col(label_col).isNotNull(), F.col(label_col))
        .otherwise(unknown)
    )
    return joined.withColumn(output, value).drop(key_col, label_col)


def invalid_label(code_text: Column) -> Column:
    return F.concat(F.lit(INVALID_PREFIX), code_text)


def unknown_visa_error(code: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit("visa code absent from visa_codes: "), code.cast("string"))
    )


def mode_text(mode: Column) -> Column:
    """Transport code as text, '4' (not reported) when missing."""
    return F.coalesce(mode.cast("string"), F.lit("4"))


def decode_country(df: DataFrame, lookups: Lookups, code: str = "resident_country_code",
                   output: str = "resident_country") -> DataFrame:
    text = F.col(code).cast("string")
    return decode(df, lookups.country, text, output, F.col(code).isNull(), invalid_label(text))


def decode_visa(df: DataFrame, lookups: Lookups, code: str = "visa_code",
                output: str = "visa_type") -> DataFrame:
    text = F.col(code).cast("string")
    return decode(df, lookups.visa, text, output, F.col(code).isNull(), unknown_visa_error(F.col(code)))


def decode_state(df: DataFrame, lookups: Lookups, address: str = "address",
                 output: str = "state_address") -> DataFrame:
    a = F.col(address)
    return decode(df, lookups.state, a, output, a.isNull() | (a == NOT_PROVIDED), invalid_label(a))


def decode_mode(df: DataFrame, lookups: Lookups, mode: str = "mode",
                output: str = "transport_mode") -> DataFrame:
    """Decode text transport codes; '4' means not reported and gives NP."""
    m = F.col(mode)
    return decode(df, lookups.mode, m, output, m.isNull() | (m == "4"), invalid_label(m))


def require_known_visa_codes(codes: DataFrame, lookups: Lookups, code: str = "visa_code") -> None:
    """Fail, naming the codes, if any non-null visa code has no label.

    Reads the one column, and brings back only distinct codes that are unknown.
    """
    side = lookups.visa.join_side().select(F.col("code").alias("__visa_code"))
    unknown = (
        codes.select(F.col(code))
        .where(F.col(code).isNotNull())
        .distinct()
        .join(side, F.col(code).cast("string") == F.col("__visa_code"), "left_anti")
    )
    found = [r[0] for r in unknown.collect()]
    if found:
        raise UnknownCodeError(f"visa code absent from visa_codes: {', '.join(map(str, sorted(found)))}")
