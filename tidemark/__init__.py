"""tidemark: turn repeated full snapshots into trustworthy analytical tables on Spark.

Layers: landing (typed image of a delivered file), log (append-only, one row per
new fingerprint), silver (version history, current state or newest row per key),
gold (current business rows) and serving (views, optionally pseudonymised).
"""

__version__ = "0.1.0"
