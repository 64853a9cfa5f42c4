"""Copies of documents so that each source takes its share of all words.

The rates stay as near to one copy per document as the shares allow (entropy
balancing): the solution tilts them exponentially by document length, with one
dual variable per source.  Newton steps find those variables for all sources at
once, over counts of documents by source and length.  Rates are then rounded
into whole copies, and what rounding leaves over is made up in ever smaller
steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.stored import stored

#: Copies of a document, and words of a source against its own, at most.
MOST = 3
NEWTON_STEPS, FILL_STEPS = 40, 8
#: Share of a source's words within which the dual is solved.
CLOSE = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should give: ``key``, ``source_size`` and ``target``.

    ``sizes`` has key, source and size.  Sources in order of code points, null
    last, weigh 1, 2, 3 and again 1; all words are shared by weight.  No source
    gives more than ``MOST`` times what it has, and the rest goes to the others.
    """
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    limit = F.col("source_size") * MOST
    by_room = Window.orderBy(limit / F.col("weight"), "key")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # the water level if all sources with less room for their weight are full
    totals = totals.withColumn("level", (F.sum("source_size").over(everything) - F.sum(limit).over(by_room) + limit)
                               / (F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")))
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    return totals.withColumn("level", F.max(fits).over(everything)).select(
        "key", "source_size", F.least(F.coalesce(F.col("level") * F.col("weight"), limit), limit).cast("double").alias("target"))


def tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``key``, ``mean`` and ``tilt``: a document of ``size`` words has the rate min(MOST, exp(tilt * size / mean)).

    Newton steps on the dual, all sources at once; where a step leaves the
    interval that is known to hold the solution, the interval is halved.
    """
    counts = stored(sizes.filter("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")), "lengths")
    means = counts.groupBy("key").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    state = stored(targets.join(means, "key").select("key", "mean", "target", F.log(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-6))).alias("tilt"),
                                                     (-40 * F.col("mean")).alias("low"), (2 * F.col("mean")).alias("high"), F.lit(False).alias("done")), "tilts")
    for _ in range(NEWTON_STEPS):
        rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(40.0)))
        words = F.col("n") * F.col("size")
        sums = counts.join(state, "key").groupBy("key", "mean", "target", "tilt", "low", "high", "done").agg(
            (F.sum(words * F.least(rate, F.lit(float(MOST)))) - F.col("target")).alias("over"),
            F.sum(F.when(rate < MOST, words * F.col("size") / F.col("mean") * rate).otherwise(0.0)).alias("slope"))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        sums = sums.withColumns({"low": low, "high": high, "next": F.col("tilt") - F.try_divide(F.col("over"), F.col("slope"))})
        done = F.col("done") | (F.abs("over") <= CLOSE * F.col("target")) | (F.col("high") - F.col("low") < 1e-12)
        step = F.when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(sums.withColumn("done", done).select("key", "mean", "target", F.when(F.col("done"), F.col("tilt")).otherwise(step).alias("tilt"), "low", "high", "done"), "tilts")
        if state.filter("not done").isEmpty():
            break
    return state.select("key", "mean", F.round("tilt", 7).alias("tilt"))


def source_key(source: Column) -> Column:
    """The source as text that is never null, different for a null and an empty one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mixed_copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each row of ``docs``: doc_id, size, source_size, target, ``copies`` and ``taken`` (words, repeats counted).

    ``docs`` needs doc_id, text and source.  A null text has no words and is
    left out of the mix (no copies), as is an empty one.  A null source is a
    source of its own.  An empty table gives no rows.  Each source comes within
    about one short document of its target; copies depend on nothing but the
    data, so reruns agree.  Rows of a source with the same doc_id and size, a
    null doc_id included, are all taken equally often.
    """
    return _copies(docs).select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _copies(docs: DataFrame) -> DataFrame:
    """Copies of every row; doc_id, ``key`` and size settle them."""
    sizes = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
                   .withColumn("key", source_key(F.col("source"))), "sizes")
    targets = stored(source_targets(sizes), "targets")
    rate = F.least(F.lit(float(MOST)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(40.0))))
    draw = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / (1 << 30)
    # a cell holds the documents of a source that have about the same length; it is small against a large source, and few cells hold any source
    rows = (sizes.join(targets, "key").join(tilts(sizes, targets), "key", "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.least(F.floor(rate + draw), F.lit(MOST))).otherwise(0).cast("int"))
            .withColumn("cell", F.floor(4 * F.log2(F.greatest("size", F.lit(1)))) * 64 + F.pmod(F.xxhash64("doc_id"), F.lit(64)))
            .select("doc_id", "key", "size", "source_size", "target", "copies", "cell"))
    for _ in range(FILL_STEPS):
        rows = stored(rows, "copies")
        lacks = rows.groupBy("key", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).select("key", (F.col("target") - F.col("taken")).alias("lack"))
        cells = rows.filter("size > 0").groupBy("key", "cell").agg(
            F.sum(F.when(F.col("copies") < MOST, F.col("size")).otherwise(0)).alias("more"), F.sum(F.when(F.col("copies") > 0, F.col("size")).otherwise(0)).alias("less"))
        cells = (cells.join(lacks, "key").withColumn("words", F.when(F.col("lack") > 0, F.col("more")).otherwise(F.col("less")))
                 .filter("words > 0 and words <= abs(lack)"))
        # cells from the largest down, as long as they fit: what is left over at least halves
        largest = Window.partitionBy("key").orderBy(F.desc("words"), "cell")
        change = (cells.withColumn("sum", F.sum("words").over(largest)).filter("sum <= abs(lack)")
                  .select("key", "cell", F.signum("lack").cast("int").alias("change")))
        change = stored(change, "changes")
        if change.isEmpty():
            break
        rows = (rows.join(change, ["key", "cell"], "left")
                .withColumn("copies", F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(MOST), F.col("copies") + F.coalesce("change", F.lit(0))))).otherwise(0))
                .drop("change").select("doc_id", "key", "size", "source_size", "target", "copies", "cell"))
    return rows


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, with all columns, each as often as ``mixed_copies`` says, those without doc_id included."""
    copies = _copies(docs).filter("copies > 0").select("doc_id", "key", "size", "copies").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), source_key(F.col("source")).alias("source_key"), word_count(F.col("text")).alias("words"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("source_key") == F.col("key")) & (F.col("words") == F.col("size"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
