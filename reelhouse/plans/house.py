"""House-sale jobs over ``<root>/house_listings.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.flags import age_years, any_prefix_flag, changed_flag, ordinal_grade, prefix_flag
from reelhouse.functions.parsing import lenient_int
from reelhouse.ml import price_model as pm
from reelhouse.ml.model_selection import select_price_model
from reelhouse.operators import listings as L
from reelhouse.operators.metrics import one_metric, regression_metrics
from reelhouse.operators.split import keyed_split, random_split
from reelhouse.session import checkpoint_root, store_path
from reelhouse.sources.tables import read_table, replace_table


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "house_listings")


def lenient_int_columns(spark: SparkSession, root: str) -> DataFrame:
    """``id`` and the eleven numeric columns parsed by the lenient integer rule."""
    return L.parse_ints(_listings(spark, root))


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    return L.select_columns(_listings(spark, root))


def prefix_flags(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select(
        "id",
        prefix_flag("utilities", "AllPub").alias("HasAllUtils"),
        prefix_flag("central_air", "Y").alias("HasCentralAir"),
    )


def single_family_flag(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select("id", any_prefix_flag("bldg_type").alias("IsFor1Fam"))


def grade_scores(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select("id", *[ordinal_grade(c).alias(c) for c in L.GRADE_COLUMNS])


def remodel_flag(spark: SparkSession, root: str) -> DataFrame:
    return _listings(spark, root).select(
        "id", changed_flag(lenient_int("year_remod_add"), lenient_int("year_built")).alias("WasReconstructed")
    )


def house_age(spark: SparkSession, root: str, as_of_year: int = L.DEFAULT_AS_OF_YEAR) -> DataFrame:
    return _listings(spark, root).select("id", age_years(lenient_int("year_built"), as_of_year).alias("Age"))


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    return L.feature_table(_listings(spark, root))


def feature_preview(spark: SparkSession, root: str) -> DataFrame:
    feats = L.feature_table(L.distinct_listings(_listings(spark, root)), keep=("id",))
    return L.feature_preview(feats)


def input_validation(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unreadable values per numeric column; the listings at fault are written as a table."""
    replace_table(unreadable_values(spark, root), store_path(spark, root, "unreadable-listings"))
    return L.input_validation(_listings(spark, root))


def unreadable_values(spark: SparkSession, root: str) -> DataFrame:
    """Numeric listing values that are present but unreadable, to fix at the source."""
    return L.unreadable_listings(_listings(spark, root))


def random_split_listings(spark: SparkSession, root: str) -> DataFrame:
    return random_split(_listings(spark, root).select("id")).select("id", "split")


def keyed_split_listings(spark: SparkSession, root: str) -> DataFrame:
    return keyed_split(_listings(spark, root).select("id").distinct()).select("id", "split")


def numeric_vectors(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    v = pm.numeric_vectors(_listings(spark, root))
    return v.select("id", vector_to_array(pm.NUMERIC_VECTOR).alias(pm.NUMERIC_VECTOR))


def standardized(spark: SparkSession, root: str) -> DataFrame:
    return pm.standardized(_listings(spark, root))


def category_index(spark: SparkSession, root: str) -> DataFrame:
    return pm.category_index(spark, _listings(spark, root))


def category_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return pm.category_one_hot(spark, _listings(spark, root))


def assembled_features(spark: SparkSession, root: str) -> DataFrame:
    return pm.assembled_features(_listings(spark, root))


def neighbourhood_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    return pm.neighbourhood_mean_baseline(_listings(spark, root))


def _baseline_metric(metric: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return one_metric(neighbourhood_mean_baseline(spark, root), metric, "sale_price", "prediction")

    job.__name__ = f"baseline_{metric}"
    job.__doc__ = f"``split, n_rows, value`` of {metric} for the neighbourhood-mean predictor."
    return job


baseline_rmse = _baseline_metric("rmse")
baseline_mse = _baseline_metric("mse")
baseline_r2 = _baseline_metric("r2")
baseline_mae = _baseline_metric("mae")
baseline_var = _baseline_metric("var")


def baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return regression_metrics(neighbourhood_mean_baseline(spark, root), "sale_price", "prediction")


def set_aside_counts(spark: SparkSession, root: str) -> DataFrame:
    """``split, reason, n_rows``: listings the price model cannot use, by the first missing input."""
    return pm.set_aside_counts(_listings(spark, root))


def price_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Linear regression against two forests: cross-validated errors, and the winner's error on the test rows."""
    return select_price_model(spark, _listings(spark, root))


def comparable_houses(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """For every house without a usable price the ``n`` most similar sold ones."""
    checkpoint_root(spark)
    return pm.comparable_houses(_listings(spark, root), n)


def daily_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Number of sales and median price per neighbourhood and month sold."""
    return L.price_index(_listings(spark, root))


def forest_fit(spark: SparkSession, root: str) -> DataFrame:
    return pm.forest_importances(spark, _listings(spark, root))


def pipeline_fit(spark: SparkSession, root: str) -> DataFrame:
    return pm.fitted_stages(spark, _listings(spark, root))


def forest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return pm.predict(_listings(spark, root))


def holdout_evaluate(spark: SparkSession, root: str, metric: str = "rmse") -> DataFrame:
    return pm.holdout_evaluate(_listings(spark, root), metric)


def price_report(spark: SparkSession, root: str) -> DataFrame:
    return pm.price_report(_listings(spark, root))


# Reference SQL (DuckDB dialect, tables as views under their names) for the row-wise
# listing rules; the tests compare the jobs with them.

def _int_sql(c: str) -> str:
    """The lenient integer rule in SQL for column ``c``."""
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]*)?$') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS INTEGER) "
        f"WHEN regexp_matches({s}, '^[+-]?\\.[0-9]*$') THEN 0 END"
    )


def _grade_sql(c: str) -> str:
    return (
        f"CASE WHEN starts_with({c}, 'Ex') THEN 5 WHEN starts_with({c}, 'Gd') THEN 4 "
        f"WHEN starts_with({c}, 'TA') THEN 3 WHEN starts_with({c}, 'Fa') THEN 2 ELSE 1 END"
    )


_IS_1FAM_SQL = (
    "coalesce(starts_with(bldg_type, '1Fam') OR starts_with(bldg_type, 'TwnhsE') "
    "OR starts_with(bldg_type, 'TwnhsI'), false)"
)

LENIENT_INT_SQL = "SELECT id, " + ", ".join(f"{_int_sql(c)} AS {c}" for c in L.INT_COLUMNS) + " FROM house_listings"

SELECT_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{_int_sql(c)} AS {c}" if c in L.INT_COLUMNS else c for c in L.MODEL_COLUMNS
) + " FROM house_listings"

PREFIX_FLAG_SQL = """SELECT id, starts_with(utilities, 'AllPub') AS HasAllUtils,
  starts_with(central_air, 'Y') AS HasCentralAir FROM house_listings"""

ANY_PREFIX_FLAG_SQL = f"SELECT id, {_IS_1FAM_SQL} AS IsFor1Fam FROM house_listings"

ORDINAL_GRADE_SQL = "SELECT id, " + ", ".join(f"{_grade_sql(c)} AS {c}" for c in L.GRADE_COLUMNS) + " FROM house_listings"

CHANGED_FLAG_SQL = (
    f"SELECT id, ({_int_sql('year_remod_add')}) <> ({_int_sql('year_built')}) AS WasReconstructed FROM house_listings"
)

AGE_YEARS_SQL = f"SELECT id, (2024 - ({_int_sql('year_built')}))::INTEGER AS Age FROM house_listings"

_DERIVED_COLUMNS_SQL = (
    ", ".join(
        _int_sql(c) + f" AS {c}" if c in L.INT_COLUMNS else (_grade_sql(c) + f" AS {c}" if c in L.GRADE_COLUMNS else c)
        for c in L.MODEL_COLUMNS
    )
    + ", starts_with(utilities, 'AllPub') AS HasAllUtils, " + _IS_1FAM_SQL + " AS IsFor1Fam, "
    + "starts_with(central_air, 'Y') AS HasCentralAir, "
    + f"({_int_sql('year_remod_add')}) <> ({_int_sql('year_built')}) AS WasReconstructed, "
    + f"(2024 - ({_int_sql('year_built')}))::INTEGER AS Age"
)

DERIVE_FEATURES_SQL = "SELECT " + _DERIVED_COLUMNS_SQL + " FROM house_listings"

_SPLIT_SQL = "CASE WHEN ('0x' || substr(md5('42:' || id), 1, 8))::UBIGINT % 100 >= 80 THEN 'test' ELSE 'train' END"

# Distinct listings with features, keyed split and completeness; the train rows; the rows
# the model scores (train, and test rows whose neighbourhood occurs in train).
_MODEL_ROWS_SQL = (
    "WITH f AS (SELECT id, " + _DERIVED_COLUMNS_SQL
    + " FROM (SELECT DISTINCT ON (id) * FROM house_listings)),\n"
    + "p AS (SELECT *, " + _SPLIT_SQL + " AS split, ("
    + " AND ".join(f"{c} IS NOT NULL" for c in (L.LABEL, L.CATEGORY, *L.FEATURES)) + ") AS complete FROM f),\n"
    + "train AS (SELECT * FROM p WHERE complete AND split = 'train'),\n"
    + "scored AS (SELECT * FROM train UNION ALL SELECT * FROM p WHERE complete AND split = 'test'"
    + " AND neighborhood IN (SELECT neighborhood FROM train))\n"
)

NEIGHBOURHOOD_MEAN_BASELINE_SQL = _MODEL_ROWS_SQL + """SELECT s.id, s.split, s.sale_price, m.prediction
FROM scored s JOIN (SELECT neighborhood, avg(sale_price::DOUBLE) AS prediction FROM train GROUP BY neighborhood) m
  USING (neighborhood)"""

_METRICS_SQL = (
    _MODEL_ROWS_SQL.rstrip("\n")
    + """,
b AS (SELECT s.split, s.sale_price::DOUBLE AS y, m.prediction AS p FROM scored s
      JOIN (SELECT neighborhood, avg(sale_price::DOUBLE) AS prediction FROM train GROUP BY neighborhood) m
      USING (neighborhood)),
agg AS (SELECT split, count(*) AS n_rows, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
          var_pop(y) AS var_y, var_pop(p) AS var_p, avg(y) AS mean_y, avg(p) AS mean_p FROM b GROUP BY split),
metrics AS (SELECT split, n_rows, sqrt(mse) AS rmse, mse,
          CASE WHEN var_y <> 0 THEN 1 - mse / var_y END AS r2, mae,
          var_p + (mean_p - mean_y) * (mean_p - mean_y) AS var FROM agg)
"""
)

REGRESSION_METRICS_SQL = _METRICS_SQL + "SELECT split, n_rows, rmse, mse, r2, mae, var FROM metrics"
METRIC_RMSE_SQL = _METRICS_SQL + "SELECT split, n_rows, rmse AS value FROM metrics"
METRIC_MSE_SQL = _METRICS_SQL + "SELECT split, n_rows, mse AS value FROM metrics"
METRIC_R2_SQL = _METRICS_SQL + "SELECT split, n_rows, r2 AS value FROM metrics"
METRIC_MAE_SQL = _METRICS_SQL + "SELECT split, n_rows, mae AS value FROM metrics"
METRIC_VAR_SQL = _METRICS_SQL + "SELECT split, n_rows, var AS value FROM metrics"

INDEX_CATEGORY_SQL = _MODEL_ROWS_SQL + """SELECT neighborhood, n_rows,
  (row_number() OVER (ORDER BY n_rows DESC, neighborhood) - 1)::DOUBLE AS index
FROM (SELECT neighborhood, count(*) AS n_rows FROM train GROUP BY neighborhood)"""

HOUSE_FEATURE_PREVIEW_SQL = (
    "SELECT " + ", ".join((*L.FEATURES, L.LABEL)) + " FROM (SELECT id, " + _DERIVED_COLUMNS_SQL
    + " FROM (SELECT DISTINCT ON (id) * FROM house_listings)) ORDER BY id::DECIMAL(38, 0), id LIMIT 5"
)

HOUSE_INPUT_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_int_sql(c)}) IS NULL) AS n_unreadable, "
    f"count(*) FILTER (WHERE ({_int_sql(c)}) IS NOT NULL) AS n_valid FROM house_listings"
    for c in L.INT_COLUMNS
)

KEYED_SPLIT_SQL = "SELECT DISTINCT id, " + _SPLIT_SQL + " AS split FROM house_listings"

UNREADABLE_LISTINGS_SQL = " UNION ".join(
    f"SELECT id, '{c}' AS column_name, {c} AS raw_value FROM house_listings "
    f"WHERE {c} IS NOT NULL AND ({_int_sql(c)}) IS NULL"
    for c in L.INT_COLUMNS
)

HOUSE_SET_ASIDE_SQL = _MODEL_ROWS_SQL + "SELECT split, reason, count(*) AS n_rows FROM (SELECT split, CASE " + " ".join(
    f"WHEN {c} IS NULL THEN 'null_{c}'" for c in (L.LABEL, L.CATEGORY, *L.FEATURES)
) + """ END AS reason FROM p WHERE NOT complete
  UNION ALL SELECT split, 'unseen_neighborhood' FROM p
  WHERE complete AND split = 'test' AND neighborhood NOT IN (SELECT neighborhood FROM train))
GROUP BY split, reason"""

DAILY_PRICE_INDEX_SQL = f"""SELECT neighborhood, y AS yr_sold, m AS mo_sold, count(*) AS n_sales, median(p)::DOUBLE AS median_price
FROM (SELECT DISTINCT id, neighborhood, {_int_sql('yr_sold')} AS y, {_int_sql('mo_sold')} AS m, {_int_sql('sale_price')} AS p FROM house_listings)
WHERE y IS NOT NULL AND m IS NOT NULL AND p IS NOT NULL GROUP BY neighborhood, y, m"""
