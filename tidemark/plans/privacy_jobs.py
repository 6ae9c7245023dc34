"""Publishing with personal data protected: pseudonymised views and row-level access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import CUSTOMERS
from tidemark.functions.hashing import pseudonymise
from tidemark.plans.common import entity_current
from tidemark.plans.load_jobs import open_store
from tidemark.plans.loads import apply_deliveries, serving_name
from tidemark.sources.snapshots import read_entity


def mask_columns(df: DataFrame, columns: list[str], env: str) -> DataFrame:
    """Replace ``columns`` by their pseudonym unless ``env`` is ``prod``; NULL stays NULL.

    Masking runs at publish time, after change detection, so the log and
    history keep real values and equal values keep equal pseudonyms.
    """
    if env == "prod":
        return df
    return df.select(*[pseudonymise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def current_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customers, cleansed: snake_case columns, Birthday as a date."""
    cur = entity_current(spark, base_dir, CUSTOMERS)
    return cur.select(*[CUSTOMERS.cleansed_value(c).alias(CUSTOMERS.clean_name(c)) for c in CUSTOMERS.columns])


def masked_customers(spark: SparkSession, base_dir: str, env: str = "dev") -> DataFrame:
    """Current customers' personal columns pseudonymised for a non-production environment."""
    pii = [CUSTOMERS.clean_name(c) for c in CUSTOMERS.pii]
    masked = mask_columns(current_customers(spark, base_dir), pii, env)
    return masked.select("customer_key", *[F.col(c).cast("string").alias(c) for c in pii])


def masked_serving_summary(spark: SparkSession, base_dir: str, env: str = "dev") -> DataFrame:
    """Load all customers, publish them masked, and count customers and distinct surnames per country in the view."""
    store = open_store(spark, "masked")
    apply_deliveries(store, CUSTOMERS, read_entity(spark, base_dir, CUSTOMERS), one_batch=True, mask_env=env)
    return store.view(serving_name(CUSTOMERS)).groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.count_distinct("surname").alias("distinct_surnames")
    )


def restrict_rows(published: DataFrame, grants: DataFrame, column: str, reader_col: str = "reader") -> DataFrame:
    """Rows of ``published`` each reader may see, per ``grants`` (reader, allowed value of ``column``).

    An equi-join on ``column``: a reader is only ever paired with rows whose
    value it was granted; a reader allowed several values holds one grant each.
    """
    return published.join(grants.where(F.col(column).isNotNull()), column, "inner").select(
        reader_col, *published.columns
    )


def secure_view(published: DataFrame, grants: DataFrame, column: str, view_name: str) -> None:
    """Register ``view_name``: the published rows the *querying* user is granted.

    The filter compares grants with Spark's ``current_user()`` when the view is
    queried, so one view serves every reader; it is a semi-join, so rows are
    never repeated.
    """
    mine = grants.where(F.col("reader") == F.expr("current_user()")).select(column)
    published.join(mine, column, "left_semi").createOrReplaceTempView(view_name)


def continent_grants(published: DataFrame) -> DataFrame:
    """One reader per continent present in the published rows, allowed only that continent."""
    return published.select("continent").distinct().where(F.col("continent").isNotNull()).select(
        F.concat(F.lit("analyst_"), F.lower(F.regexp_replace("continent", r"\s+", "_"))).alias("reader"), "continent"
    )


def customers_by_reader(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published customers as each continent's analyst may see them, personal columns masked."""
    pii = [CUSTOMERS.clean_name(c) for c in CUSTOMERS.pii]
    published = mask_columns(current_customers(spark, base_dir), pii, "dev")
    grants = continent_grants(published)
    secure_view(published, grants, "continent", "serving_customers_secure")
    visible = restrict_rows(published, grants, "continent")
    return visible.select("reader", "customer_key", "continent", "country", "surname")
