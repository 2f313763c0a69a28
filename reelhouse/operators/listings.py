"""Typed feature table of house-sale listings.

Raw listings hold every column as text. ``select_columns`` fixes the 19 model columns
and parses the numeric ones; ``derive_features`` adds the engineered flags and the age.
Both are single projections, so Spark fuses them into the scan's codegen stage and
reads only the referenced columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.flags import age_years, any_prefix_flag, changed_flag, ordinal_grade, prefix_flag
from reelhouse.functions.parsing import lenient_int, unreadable_int

KEY = "id"
LABEL = "sale_price"

# The 19 model columns, in order, and which of them are parsed as integers.
MODEL_COLUMNS = (
    "sale_price", "lot_area", "utilities", "neighborhood", "bldg_type", "overall_qual", "overall_cond",
    "year_built", "year_remod_add", "exter_qual", "bsmt_cond", "heating_qc", "central_air",
    "kitchen_qual", "fireplaces", "garage_area", "pool_area", "first_flr_sf", "second_flr_sf",
)
INT_COLUMNS = (
    "sale_price", "lot_area", "overall_qual", "overall_cond", "year_built", "year_remod_add",
    "fireplaces", "garage_area", "pool_area", "first_flr_sf", "second_flr_sf",
)
GRADE_COLUMNS = ("exter_qual", "bsmt_cond", "heating_qc", "kitchen_qual")
FLAG_COLUMNS = ("HasAllUtils", "IsFor1Fam", "HasCentralAir", "WasReconstructed")

# Feature roles of the price model.
SCALED_FEATURES = ("lot_area", "garage_area", "pool_area", "first_flr_sf", "second_flr_sf", "Age")
GRADE_FEATURES = ("overall_qual", "overall_cond", "exter_qual", "bsmt_cond", "heating_qc", "kitchen_qual")
CATEGORY = "neighborhood"
FEATURES = SCALED_FEATURES + GRADE_FEATURES + FLAG_COLUMNS

DEFAULT_AS_OF_YEAR = 2024


def parse_ints(listings: DataFrame, columns=INT_COLUMNS, keep=(KEY,)) -> DataFrame:
    """``keep`` columns copied, ``columns`` parsed by the lenient integer rule."""
    return listings.select(*keep, *[lenient_int(c).alias(c) for c in columns])


def select_columns(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 19 model columns in order, the eleven numeric ones as 32-bit ints.

    A missing column raises an analysis error; every other column is dropped except
    ``keep``, which is placed first.
    """
    return listings.select(
        *keep, *[lenient_int(c).alias(c) if c in INT_COLUMNS else F.col(c) for c in MODEL_COLUMNS]
    )


def feature_columns(as_of_year: int = DEFAULT_AS_OF_YEAR) -> dict:
    """The five derived columns, in order, over a table of :func:`select_columns`."""
    return {
        "HasAllUtils": prefix_flag("utilities", "AllPub"),
        "IsFor1Fam": any_prefix_flag("bldg_type"),
        "HasCentralAir": prefix_flag("central_air", "Y"),
        "WasReconstructed": changed_flag("year_remod_add", "year_built"),
        "Age": age_years("year_built", as_of_year),
    }


def derive_features(selected: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Grades replaced in place, then the four flags and ``Age`` appended; all rows kept."""
    graded = selected.withColumns({c: ordinal_grade(c) for c in GRADE_COLUMNS})
    return graded.withColumns(feature_columns(as_of_year))


def feature_table(listings: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR, keep: tuple[str, ...] = ()) -> DataFrame:
    """``select_columns`` then ``derive_features``: 24 columns after ``keep``."""
    return derive_features(select_columns(listings, keep), as_of_year)


def distinct_listings(listings: DataFrame) -> DataFrame:
    """One row per ``id``: identical repeated rows count once."""
    return listings.dropDuplicates([KEY])


def is_complete(df: DataFrame) -> F.Column:
    """Label, category and all 16 features present."""
    cond = F.col(LABEL).isNotNull() & F.col(CATEGORY).isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def incomplete_reason() -> F.Column:
    """Why a feature row cannot train or be scored: the first missing input."""
    expr = F.when(F.col(LABEL).isNull(), F.lit(f"null_{LABEL}")).when(
        F.col(CATEGORY).isNull(), F.lit(f"null_{CATEGORY}")
    )
    for c in FEATURES:
        expr = expr.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    return expr


def feature_preview(features: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest integer ``id``: the 16 features and the label.

    ``orderBy().limit()`` plans as a distributed top-k (``TakeOrderedAndProject``).
    """
    order_key = F.col(KEY).try_cast("decimal(38,0)")
    return features.orderBy(order_key.asc_nulls_last(), F.col(KEY)).limit(n).select(*FEATURES, LABEL)


def input_validation(listings: DataFrame, columns=INT_COLUMNS) -> DataFrame:
    """Per integer column: rows, nulls, unreadable values and valid values.

    One global aggregation (partial per partition) computes all counts, then ``stack``
    turns the single wide row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(unreadable_int(c)).alias(f"{c}__bad"))
    wide = listings.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__null`, `{c}__bad`" for c in columns)
    long = wide.selectExpr("n_rows", f"stack({len(columns)}, {pairs}) as (column_name, n_null, n_unreadable)")
    return long.select(
        "column_name",
        "n_rows",
        F.col("n_null").cast("bigint").alias("n_null"),
        F.col("n_unreadable").cast("bigint").alias("n_unreadable"),
        (F.col("n_rows") - F.col("n_null") - F.col("n_unreadable")).alias("n_valid"),
    )


def unreadable_listings(listings: DataFrame, columns=INT_COLUMNS) -> DataFrame:
    """``id, column_name, raw_value``: every numeric value that is present but unreadable.

    Each listing row becomes one row per unreadable column through a generator in the
    scan's projection, so the work is a filter over the listings, with no shuffle besides
    removing identical copies (repeated rows of one listing report a value once).
    """
    cells = F.array(*[
        F.when(unreadable_int(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c in columns
    ])
    bad = listings.select(KEY, F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("cell"))
    return bad.select(KEY, "cell.column_name", "cell.raw_value").distinct()


def price_index(listings: DataFrame) -> DataFrame:
    """``neighborhood, yr_sold, mo_sold, n_sales, median_price`` over the distinct listings with a readable price, year and month."""
    sales = distinct_listings(listings).select("neighborhood", *(lenient_int(c).alias(c) for c in ("yr_sold", "mo_sold", "sale_price"))).dropna(subset=["yr_sold", "mo_sold", "sale_price"])
    return sales.groupBy("neighborhood", "yr_sold", "mo_sold").agg(F.count("*").alias("n_sales"), F.median("sale_price").alias("median_price"))
