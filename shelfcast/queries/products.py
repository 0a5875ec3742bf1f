"""Queries for the product dimension and for inconsistent product codes and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import SALES
from shelfcast.operators import products
from shelfcast.period import Period
from shelfcast.queries.defaults import PERIOD
from shelfcast.sources.inputs import InputTables


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of product attributes in sales, orders and stock."""
    return products.build_product_dimension(InputTables(spark, data_dir).histories())


def product_calendar(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return one row per product and calendar day, as a dense spine for daily reporting."""
    return products.build_product_calendar(product_dimension(spark, data_dir), period)


def assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject and size combinations in sales, with counts of lines, subjects and combinations."""
    return products.summarize_assortment(InputTables(spark, data_dir).history(SALES))


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes that were sold under more than one subject."""
    return products.find_barcode_conflicts(InputTables(spark, data_dir).history(SALES))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of article codes, subjects and brands, which split one product or series into several."""
    return products.find_spelling_variants(InputTables(spark, data_dir).histories())


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the article codes and barcodes that identify the same physical product across relabellings."""
    return products.resolve_product_identities(InputTables(spark, data_dir).histories())
