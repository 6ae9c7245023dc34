"""Credentials in texts, told apart by who owns them across the corpus.

Three patterns find candidates. The hash of each candidate value is counted over the distinct sources
that hold it: a value in many sources is a copied example, one that a single source holds is likely to be
live. Everything is built-in SQL functions; positions are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

#: kind, pattern, group that holds the value, least length of that group; in the order that breaks ties.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
)
#: Matches that are folded into one array; arrays are copied for every match added, so they are kept short.
_FOLDED = 128
#: A quick test that any text with a match passes.
_HINTS = {"assign": r"(?i)passw|secret|token|api_?key", "access": "AKIA", "hex": "[0-9a-f]{24}"}


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind from left to right as (start, kind, stop, value, value_start)."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    whole, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), F.transform(whole, F.char_length).alias("length"), values.alias("value"))
    span = "array<struct<start:int,kind:int,stop:int,value:string,value_start:int>>"
    none = F.expr(f"named_struct('upto', 0, 'found', cast(array() as {span}), 'done', cast(array() as array<{span}>))")
    firsts = F.when(F.size(parts) > 0, F.sequence(F.lit(1), F.size(parts), F.lit(_FOLDED))).otherwise(F.expr("cast(array() as array<int>)"))
    number = [k for k, *_ in KINDS].index(kind)

    def add(state: Column, part: Column) -> Column:
        start = state["upto"] + part["gap"]
        stop = start + part["length"]
        here = F.struct(
            start.alias("start"), F.lit(number).alias("kind"), stop.alias("stop"),
            part["value"].alias("value"), (stop - F.char_length(part["value"])).alias("value_start"),
        )
        found = F.when(F.char_length(part["value"]) >= least, F.concat(state["found"], F.array(here))).otherwise(state["found"])
        return F.struct(stop.alias("upto"), found.alias("found"), state["done"].alias("done"))

    def add_all(state: Column, some: Column) -> Column:
        done = F.concat(state["done"], F.array(state["found"]))
        return F.aggregate(some, F.struct(state["upto"].alias("upto"), none["found"].alias("found"), done.alias("done")), add)

    groups = F.transform(firsts, lambda first: F.slice(parts, first, _FOLDED))
    spans = F.aggregate(groups, none, add_all, lambda state: F.flatten(F.concat(state["done"], F.array(state["found"]))))
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(none["found"])


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """One row per text: ``id``, ``owner`` and ``spans``, the candidates by start and kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.array_sort(F.concat(*(_spans(text, *kind) for kind in KINDS)))
    return docs.select(F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), found.alias("spans"))


def ownership(candidates: DataFrame) -> DataFrame:
    """``value_hash``, ``owners`` (distinct sources) and ``texts`` of every candidate value."""
    values = candidates.select("id", "owner", F.explode(F.array_distinct(F.col("spans.value"))).alias("value"))
    per_owner = values.groupBy(F.sha2("value", 256).alias("value_hash"), "owner").agg(F.count("*").alias("texts"))
    return per_owner.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("texts").alias("texts"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """Candidates of every text, with those that look live and those that are copied examples.

    Returns one row per text: ``id_col``, ``spans`` (start, kind number in :data:`KINDS`, stop, value,
    value_start) and ``live`` and ``examples``, the values' spans as (start, stop). A value is live if one
    source holds it and an example from ``example_owners`` sources on; in between it is neither. NULL and
    empty texts have no spans; a NULL source counts as one source. Rows with repeated or NULL ids stay apart.
    """
    shared_dir(docs.sparkSession)
    candidates = find_candidates(docs, id_col, text_col, owner_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    uses = candidates.where(F.size("spans") > 0).select(F.col("row").alias("in_row"), F.explode("spans").alias("span"))
    uses = uses.withColumn("value_hash", F.sha2("span.value", 256)).join(ownership(candidates), "value_hash")
    place = F.struct(F.col("span.value_start").alias("start"), F.col("span.stop").alias("stop"))
    judged = uses.groupBy("in_row").agg(
        F.sort_array(F.collect_set(F.when(F.col("owners") == 1, place))).alias("live"),
        F.sort_array(F.collect_set(F.when(F.col("owners") >= example_owners, place))).alias("examples"),
    )
    none = F.expr("cast(array() as array<struct<start:int,stop:int>>)")
    return candidates.join(judged, F.col("row") == F.col("in_row"), "left").select(
        F.col("id").alias(id_col), "spans", F.coalesce("live", none).alias("live"), F.coalesce("examples", none).alias("examples")
    )
