"""Benchmark items inside documents, by size-partitioned MinHash containment.

Items are short and documents long, so their Jaccard similarity says nothing.
What counts is containment: the share of an item's runs of words that the
document holds.  A MinHash sketch is kept of the items only, and documents are
read through it whole.  Items are partitioned by size, and each partition keeps
so many minima that a document with enough of an item holds at least one of
them: with n shingles, of which at most (1 - t) n may be missing, any
(1 - t) n + 1 will do.  So the search misses nothing, and an exact count
of the item's shingles decides.  Column expressions only; no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import stored

_SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
_ASCII_SEPARATORS = "".join(chr(c) for c in range(1, 128) if not chr(c).isalnum())


def with_shingles(table: DataFrame, width: int = 5, shorter: Sequence[int] = ()) -> DataFrame:
    """Adds ``shingles``: a hash for every run of ``width`` words of ``text``, and for those of each ``shorter`` width.

    Words are runs of letters and digits in lower case.  A shorter text has one shingle of all
    its words; a text without words, like NULL, has none.
    """
    trimmed = F.trim(F.coalesce("text", F.lit("")), F.lit(_ASCII_SEPARATORS))
    words = F.when(F.length(trimmed) > 0, F.split(F.lower(trimmed), _SEPARATORS)).otherwise(F.array().cast("array<string>"))

    def runs(hashes: Column) -> Column:
        def run(i: Column) -> Column:
            return F.xxhash64(*[F.get(hashes, i + k) for k in range(width)])

        found = F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - width, F.lit(0))), run)
        for few in shorter:
            inner = F.transform(F.sequence(F.lit(0), F.size(hashes) - few), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(few)]))
            found = F.when(F.size(hashes) > few, F.concat(found, inner)).otherwise(found)
        return F.when(F.size(hashes) > 0, found)

    # As the variable of a lambda the word hashes are computed once, wherever the optimizer moves the expression.
    hashed = F.array(F.transform(words, lambda word: F.xxhash64(word)))
    return table.withColumn("shingles", F.coalesce(F.get(F.transform(hashed, runs), F.lit(0)), F.array().cast("array<bigint>")))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, containment: float = 0.8, width: int = 5) -> DataFrame:
    """doc_id, item_id, item_shingles, shared and containment for every item of which a document holds enough.

    ``benchmark`` has item_id and text.  Items without words match nothing; an item shorter than ``width``
    words is a single run, which documents are searched for as well.  Rows with a NULL id are left out; rows that
    repeat an id count together.  Without documents or items there are no rows.
    """
    spark = documents.sparkSession
    item = with_shingles(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null"), width)
    words = F.size(F.split(F.trim("text", F.lit(_ASCII_SEPARATORS)), _SEPARATORS))
    shorter = sorted(r[0] for r in item.where(F.size("shingles") == 1).select(words.alias("n")).where(F.col("n") < width).distinct().collect())
    item = item.select("item_id", F.explode("shingles").alias("shingle")).distinct()
    sizes = item.groupBy("item_id").agg(F.count("*").alias("item_shingles"), F.sort_array(F.collect_list("shingle")).alias("sorted"))
    largest_of_partition = F.pow(F.lit(2), F.ceil(F.log2("item_shingles")))
    minima = F.slice("sorted", F.lit(1), F.floor(largest_of_partition * (1 - containment) + 1e-9).cast("int") + 1)
    items = stored(spark, sizes.select("item_id", "item_shingles", minima.alias("minima"), "sorted"), "items")

    text = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketch = stored(spark, items.select("item_id", F.ceil(F.col("item_shingles") * containment - 1e-9).alias("needed"), F.explode("minima").alias("shingle")), "sketch")
    read = with_shingles(text, width, shorter).select("doc_id", F.size("shingles").alias("size"), F.explode_outer("shingles").alias("shingle"))
    found = read.join(sketch, "shingle").where("size >= needed").select("doc_id", "item_id").distinct()
    candidates = stored(spark, found, "candidates")

    held = with_shingles(text.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"), width, shorter).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    whole = stored(spark, items.select("item_id", "item_shingles", F.explode("sorted").alias("shingle")), "items")
    shared = (held.join(whole, "shingle").join(candidates, ["doc_id", "item_id"], "left_semi")
              .groupBy("doc_id", "item_id", "item_shingles").agg(F.count_distinct("shingle").alias("shared")))
    return shared.withColumn("containment", F.col("shared") / F.col("item_shingles")).where(F.col("containment") >= containment - 1e-9)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = stored(documents.sparkSession, benchmark_matches(documents, benchmark, containment).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, documents["doc_id"].cast("long") == leaks["doc_id"], "left_anti")
