"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the ``k`` smallest distinct hashes of a text's five-word
shingles, in ascending order.  Sketches of parts merge into the sketch of the
whole, and two sketches estimate resemblance, containment and distinct counts
without the texts.  A text of one to four words counts as one shingle; a text
without words has an empty sketch.  Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfolio.llm.text import GAP, let, read_documents, whole_text

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``width`` words, in text order and with repeats."""
    words = F.filter(F.split(F.lower(text), GAP), lambda w: w != "")
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(
        F.size(h).between(1, width - 1), F.array(F.xxhash64(h))).otherwise(
        F.transform(F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0))),
                    lambda _, i: F.xxhash64(*[F.get(h, i + j) for j in range(width)]))))


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, width))), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of both sketches' texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets; two empty sets are alike."""
    return let(merge(a, b, k), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles, exact below ``k``."""
    reach = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has; an empty set is contained."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def written(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next_document(docs: DataFrame, ranges: int) -> tuple[DataFrame, Window]:
    """Deal documents into ranges of ``doc_id`` in which each one meets the next lower.

    Every range also receives the document that follows its last one (column
    ``guest``), so that a window within a range sees all successors.  Only one id
    for each range reaches the driver.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0] or []
    splits = [float("-inf"), *(sorted({float(x) for x in cuts}) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="at", outputCol="range", handleInvalid="keep").transform(
        docs.withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)))).drop("at")
    tops = [tuple(r) for r in ranged.groupBy("range").agg(F.max("doc_id")).orderBy("range").collect()]
    # The successor of a range's lowest document is the top of the range below; the lowest range wraps round.
    visits = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    guests = docs.sparkSession.createDataFrame(visits, "doc_id long, visits double")
    dealt = ranged.join(F.broadcast(guests), "doc_id", "left").select(
        "doc_id", "text", F.explode(F.filter(
            F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                    F.struct(F.col("visits").alias("range"), F.lit(True).alias("guest"))),
            lambda x: x["range"].isNotNull())).alias("seat")).select("doc_id", "text", "seat.*")
    order = Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc(), F.xxhash64("text"))
    return dealt, order


def fingerprint_documents(docs: DataFrame, k: int = SKETCH_SIZE, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes from its successor.

    The successor is the next document by descending ``doc_id``, the first one
    following the last.  ``near_edited`` and ``near_next`` say how alike a
    document is to its edited version and to its successor.  Null texts count as
    empty, a lone document follows itself, other columns are ignored.
    """
    spark = docs.sparkSession
    ranges = ranges or 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt, order = with_next_document(docs.select("doc_id", whole_text().alias("text")), ranges)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("after", F.lit(1), half))
    sketched = dealt.withColumn("after", F.coalesce(F.lead("text").over(order), "text")).withColumn(
        "n_chars", F.length("text")).select("*", sketch(F.col("text"), k).alias("own"), edited.alias("edited")).withColumn(
        "next_own", F.coalesce(F.lead("own").over(order), "own"))
    return sketched.where(~F.col("guest")).withColumn("changed", sketch(F.col("edited"), k)).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("own")).alias("fingerprint"), written(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed"), k).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_own"), k).alias("near_next"),
        distinct_shingles(F.col("own"), k).alias("distinct_shingles"))


def run_document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    return fingerprint_documents(read_documents(spark, tables))
