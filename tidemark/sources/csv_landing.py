"""Landing of delivered CSV snapshot files.

A delivered file is UTF-8 CSV with a header row; an empty field is NULL. The
file is read with every column as text and each declared column is then bound
by its header name (never by position) and cast to its declared type. Values
that cannot be cast become NULL here and are refused later by the entity's
rules; landing itself drops, trims and deduplicates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.entities import DELIVERED_AT, Entity
from tidemark.operators.capture import ContractError


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A header CSV file or folder with every column as a string.

    ``multi_line`` allows quoted values that span lines (long free-text
    addresses); a file is then read by one task, so deliver large snapshots as
    several files.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("encoding", "UTF-8")
        .csv(path)
    )


def cast_by_name(text: DataFrame, entity: Entity, delivered_at: str | None = None) -> DataFrame:
    """Bind declared columns by header name and cast them; add ``delivered_at`` if given."""
    missing = [f.name for f in entity.schema.fields if f.name not in text.columns]
    if missing:
        raise ContractError(f"{entity.table}: columns missing from the file header: {missing}")
    cols = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in entity.schema.fields]
    if delivered_at is not None:
        cols.append(F.lit(delivered_at).cast("timestamp_ntz").alias(DELIVERED_AT))
    return text.select(*cols)


def write_delivery_csv(df: DataFrame, path: str) -> None:
    """Write rows as one delivered CSV snapshot folder: header, every column as text, NULL empty, blanks kept."""
    blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("errorifexists").options(header="true", escape='"', **blanks).csv(path)
