"""Line dedup by log templates: lines that recur across documents are dropped.

Lines are parsed down a tree of fixed depth: by their number of tokens, then
by one leading token per level. Tokens with digits count as variable fields,
and so does all that follows the last level. Lines that end in one leaf share
a template. A template recurs if it stands in several documents that are no
copies of one another. Telling copies apart from originals is not this
operator's task, so all copies of a document count as one.

A document with enough text that no other has is nobody's copy. The others are
told apart by the lines they share: copies of one document share most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeforge.session import cut_lineage

#: Levels of leading tokens below the level of token counts.
DEPTH = 8
#: Documents with a template that are no copies of one another, at least, for it to be dropped.
MIN_DOCUMENTS = 5
#: Share of a document's text that no other has, at least, for it to be no copy.
OWN_SHARE = 0.2


def leading(line: Column, depth: int = DEPTH) -> Column:
    """The first tokens of a line, those with digits as variable fields."""
    tokens = F.filter(F.split(line, r"\s+"), lambda t: t != "")
    return F.array_join(F.transform(F.slice(tokens, 1, depth), lambda t: F.when(t.rlike("[0-9]"), "<*>").otherwise(t)), " ")


def template(line: Column, depth: int = DEPTH) -> Column:
    """The leaf of the tree that a line ends in, as a 64-bit hash; null for a line without tokens."""
    size = F.size(F.filter(F.split(line, r"\s+"), lambda t: t != ""))
    return F.when(F.trim(line) != "", F.xxhash64(size, leading(line, depth)))


def shared_lines(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` (document, start) whose start is in several documents, with its number of lines ``n``."""
    several = (
        lines.groupBy("start")
        .agg(F.count("*").alias("n"), F.min("document").alias("least"), F.max("document").alias("most"))
        .where("least <> most")
        .select("start", "n")
    )
    return lines.join(several, "start")


def originals(shared: DataFrame) -> DataFrame:
    """For each document of ``shared`` its ``original``, which is the same for copies of one document.

    Lines are compared by their first tokens only, as copies often have words
    put in or left out. Copies are known by one line, the least by hash. Lines much
    rarer or more common than most in the document are passed over, as they
    come from edits or stand in unlike documents too. Some copies lack the
    line that the others are known by; the line they have instead mostly
    stands in copies that do have it, and so leads there.
    """
    documents = (
        shared.groupBy("document")
        .agg(
            (1 - F.sum("length") / F.first("size")).alias("own"),
            F.sort_array(F.collect_list(F.struct("n", "start"))).alias("held"),
        )
        .withColumn("middle", F.get("held", F.floor(F.size("held") / 2).cast("int"))["n"])
        .withColumn("usual", F.filter("held", lambda h: (2 * h["n"] >= F.col("middle")) & (h["n"] <= 2 * F.col("middle"))))
        .select("document", "own", "held.start", F.array_min("usual.start").alias("known_by"))
    )
    documents = cut_lineage(documents)
    copies = documents.where(F.col("own") < OWN_SHARE)
    leads = (
        copies.select("known_by", F.explode(F.array_distinct("start")).alias("start"))
        .groupBy("start", "known_by")
        .count()
        .groupBy("start")
        .agg(F.max_by("known_by", F.struct("count", "known_by")).alias("original"))
        .withColumnRenamed("start", "known_by")
    )
    return (
        copies.join(leads, "known_by")
        .select("document", F.col("original").cast("string").alias("original"))
        .unionByName(documents.where(F.col("own") >= OWN_SHARE).select("document", F.col("document").alias("original")))
    )


def recurring_templates(shared: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Templates of ``shared`` (document, size, template, start, length, n) that recur, however many copies have them too."""
    return (
        shared.select("document", "template")
        .join(originals(shared), "document")
        .groupBy("template")
        .agg(F.count_distinct("original").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("template")
    )


def drop_recurring_lines(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Take lines with recurring templates out of every text; add ``n_dropped_lines``.

    Lines part at line feeds, and those left are joined by them. Null texts
    stay null, texts of recurring lines only become empty, and lines without
    tokens stay. Rows with equal texts are one document in the count and get
    equal results. A column already named ``n_dropped_lines`` is replaced.
    """
    marked = docs.withColumn("_document", F.md5(F.col(text)))
    numbered = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(i.alias("place"), template(line).alias("template"), F.xxhash64(leading(line)).alias("start"), F.length(line).alias("length")),
    )
    parsed = cut_lineage(
        marked.where(F.col(text).isNotNull())
        .select(F.col("_document").alias("document"), F.filter(numbered, lambda line: line["template"].isNotNull()).alias("lines"))
        .groupBy("document")
        .agg(F.first("lines").alias("lines"))
    )
    size = F.aggregate("lines.length", F.lit(0), lambda total, length: total + length)
    shared = cut_lineage(shared_lines(parsed.select("document", size.alias("size"), F.inline("lines"))))
    dropped = (
        shared.select("document", "place", "template")
        .join(recurring_templates(shared, min_documents), "template", "left_semi")
        .groupBy(F.col("document").alias("_document"))
        .agg(F.map_from_entries(F.collect_list(F.struct("place", F.lit(True)))).alias("_dropped"))
    )
    kept = F.filter(F.split(text, "\n"), lambda _, i: F.element_at("_dropped", i).isNull())
    return (
        marked.join(dropped, "_document", "left")
        .withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_dropped_lines", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
        .drop("_document", "_dropped")
    )


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose templates recur across documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "text", "n_dropped_lines")
