"""Mix sources to target weights by iterative proportional fitting, then sample documents.

Documents are counted in cells (one value of every dimension). Cell weights are raked to the target share
of each dimension in turn until all shares fit. A document is kept with a probability proportional to its
cell's weight per document, but at most 1: scarce cells are kept whole, and the others fill up to a stated
share of the corpus. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir, shared_dir


def flattened_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares: present shares to the given power, which lifts rare values; they sum to 1."""
    shares = cells.groupBy(dimension).agg(F.pow(F.sum("mass"), F.lit(power)).alias("raised"))
    total = shares.agg(F.sum("raised")).first()[0] or 1.0
    return shares.select(dimension, (F.col("raised") / total).alias("target"))


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """Rake ``mass`` to ``weight`` so that its share of each dimension value is the value's ``target``.

    ``targets`` maps each dimension column to a table of that column and ``target``. NULL is a value like
    any other; values without a target get weight 0. Stops when no share is off by more than ``tolerance``
    of its target, or after ``rounds`` rounds if the targets contradict each other.
    """
    spark = cells.sparkSession
    folder = new_run_dir(spark, "mixing")
    fitted = cells.withColumn("weight", F.col("mass").cast("double"))
    for dimension, target in targets.items():
        target = target.select(F.col(dimension).alias("value"), F.col("target").alias(f"to_{dimension}"))
        fitted = fitted.join(target, F.col(dimension).eqNullSafe(F.col("value")), "left").drop("value")
    for number in range(rounds):
        off = []
        for dimension in targets:
            # only cells meet here, one row for all documents of a combination
            total = F.sum("weight").over(Window.partitionBy(dimension))
            factor = F.coalesce(F.when(total > 0, F.col(f"to_{dimension}") / total), F.lit(0.0))
            fitted = fitted.withColumn(f"by_{dimension}", factor).withColumn("weight", F.col("weight") * F.col(f"by_{dimension}"))
            off.append(F.max(F.when(F.col("weight") > 0, F.abs(F.col(f"by_{dimension}") - 1))))
        seen = Observation()
        fitted.observe(seen, F.greatest(*off, F.lit(0.0)).alias("off")).drop(*(f"by_{dimension}" for dimension in targets)).write.parquet(f"{folder}/{number}")
        fitted = spark.read.parquet(f"{folder}/{number}")
        if seen.get["off"] <= tolerance:
            break
    return fitted.drop(*(f"to_{dimension}" for dimension in targets))


def fill_factor(fitted: DataFrame, share: float) -> float:
    """The factor at which cells of ``min(mass, factor * weight)`` add up to ``share`` of all mass.

    Each step solves for the cells that are not full yet. The factor only grows, and no cell is emptied
    again, so it ends at the exact factor; if the weighted cells hold less than asked, all become full.
    """
    cells = fitted.where("mass > 0")
    wanted = share * (cells.agg(F.sum("mass")).first()[0] or 0.0)
    factor, full = 0.0, -1
    while True:
        is_full = F.col("weight") * factor >= F.col("mass")
        now = cells.agg(
            F.count_if(is_full).alias("full"), F.sum(F.when(is_full, F.col("mass")).otherwise(0.0)).alias("held"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            return factor
        factor, full = max(factor, (wanted - now["held"]) / now["open"]), now["full"]


def sample_mixture(
    docs: DataFrame, dimensions: dict[str, Column], id_col: str = "doc_id", mass: Column | None = None,
    power: float = 0.7, share: float = 0.5, seed: int = 11,
) -> DataFrame:
    """All columns of ``docs`` with ``mix_weight``, ``mix_probability`` and ``mix_kept``.

    ``dimensions`` names the columns to balance and how to compute them. ``mass`` is what is balanced, such
    as characters for tokens; by default each document counts the same. The share of each dimension value
    goes to its present share to the ``power``, normalised. The sample is expected to hold ``share`` of all
    mass, however rare the rarest cell is: cells with less mass than they are wanted for are kept whole, and
    the others make up for them in proportion to their weights. The draw is a hash of the id, so it can be
    repeated; rows with the same id are kept or left out together. NULL dimension values form a group of
    their own, NULL or negative mass counts as 0, and an empty table stays empty.
    """
    shared_dir(docs.sparkSession)
    names = {f"mix_{name}": column for name, column in dimensions.items()}
    amount = F.lit(1.0) if mass is None else F.greatest(F.coalesce(mass.cast("double"), F.lit(0.0)), F.lit(0.0))
    cells = docs.select(*(column.alias(name) for name, column in names.items()), amount.alias("mass"))
    cells = cells.groupBy(*names).agg(F.sum("mass").alias("mass")).checkpoint()
    fitted = fit_weights(cells, {name: flattened_targets(cells, name, power).checkpoint() for name in names})
    ratio = fitted.withColumn("mix_weight", F.when(F.col("mass") > 0, F.col("weight") / F.col("mass")).otherwise(0.0))
    # a full cell has probability 1 also where rounding leaves the product below it
    wanted = F.col("weight") * fill_factor(fitted, share)
    full = wanted >= F.col("mass") * (1 - 1e-9)
    ratio = ratio.withColumn("mix_probability", F.when(F.col("mass") <= 0, 0.0).when(full, 1.0).otherwise(wanted / F.col("mass")))
    ratio = ratio.select(*(F.col(name).alias(f"cell_{name}") for name in names), "mix_weight", "mix_probability")
    matched = docs.withColumns(names)
    joined = matched.join(ratio, [F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in names], "left")
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)) / float(1 << 40)
    kept = joined.withColumn("mix_kept", drawn < F.col("mix_probability"))
    return kept.drop(*names, *(f"cell_{name}" for name in names))
