"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from shelfcast.runtime import ship_modules_with_tasks


def normalize_text(text: Column | str) -> Column:
    """Convert text to Unicode NFC, lowercase it and trim spaces. This is a Python UDF, so deduplicate inputs first."""
    ship_modules_with_tasks(__name__)
    return pandas_udf(_normalize_texts, "string")(text)


def _normalize_texts(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: unicodedata.normalize("NFC", text).lower().strip(" "),
        na_action="ignore",
    )
