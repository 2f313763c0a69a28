"""House-sale listings as exported to comma-separated text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Reader settings for the export format: a header row, double quotes around fields that
# hold a comma, quote or line break, inner quotes doubled, an empty field meaning null.
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Words that column names of the export write as numbers.
ORDINALS = {"1st": "first", "2nd": "second"}


def _plain(name: str) -> str:
    for number, word in ORDINALS.items():
        name = name.replace(number, word)
    return re.sub(r"[\W_]", "", name).lower()


def with_library_names(listings: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``listings`` with columns such as ``LotArea`` or ``1stFlrSF`` renamed to the matching one of ``names``."""
    known = {_plain(n): n for n in names}
    return listings.toDF(*(known.get(_plain(c), c) for c in listings.columns))


def read_listings_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read every CSV file under ``path``; every column is a string named by the header.

    An empty field is null, ``NA`` stays text, spaces inside fields are kept, a short line
    is padded with nulls and a long line is cut. ``multiLine`` is needed for quoted line
    breaks; it makes each file one split, so large exports should be written as many files.
    """
    return spark.read.options(**{**CSV_OPTIONS, **options}).csv(path)
