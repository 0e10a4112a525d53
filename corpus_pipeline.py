"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before it
kept, and returns documents with the columns they came with; the last
returns the packed pieces.  The operators decide on narrow rows, and texts stay where they are stored.

A row is known by a 64-bit hash of all its columns, so a document delivered twice is two equal rows
with one hash.  Among ten billion different rows, about three pairs share a hash by chance.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitfolio.llm.common import staged
from pitfolio.llm.exact_dedup import exact_duplicates
from pitfolio.llm.mixing import mix_sources
from pitfolio.llm.near_dedup import near_duplicates
from pitfolio.llm.packing import pack_documents
from pitfolio.llm.quality import judge_quality


#: Rows of a file whose numbers of copies are kept together.
BLOCK = 4096


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows with their hash as ``_row``."""
    return docs.withColumn("_row", F.xxhash64(*docs.columns))


def _placed(docs: DataFrame) -> DataFrame:
    """The rows with their place: the ``_spot`` in a ``_block`` of a file.

    Only rows just as they are read have a place, which the alias makes sure of; others are stored first.
    """
    index = F.col("_metadata.row_index")
    block = F.xxhash64("_metadata.file_path", F.floor(index / BLOCK)).alias("_block")
    try:
        return docs.alias("read").select("*", block, (index % BLOCK).cast("int").alias("_spot"))
    except AnalysisException:
        return _placed(staged(docs))


def _as_often(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each document as often as it is ``wanted``.

    ``counts`` has every ``_row``, how many equal rows there are (``found``), and how many shall be.
    A block's numbers of copies are one row of a byte per document, so texts stay where they are
    until even that table is too large to be sent to every task.
    """
    turn = F.row_number().over(Window.partitionBy("_row").orderBy("_block", "_spot"))
    copies = F.floor(F.col("wanted") / F.col("found")) + (turn <= F.col("wanted") % F.col("found")).cast("int")
    placed = _placed(docs)
    places = placed.select(F.xxhash64(*docs.columns).alias("_row"), "_block", "_spot").join(counts, "_row", "left")
    places = places.select("_block", F.struct("_spot", copies.cast("tinyint").alias("copies")).alias("place"))
    blocks = staged(places.groupBy("_block").agg(F.array_sort(F.collect_list("place"))["copies"].alias("_copies")))
    again = F.explode(F.array_repeat(F.lit(0), F.get("_copies", F.col("_spot")).cast("int"))).alias("_copy")
    return placed.join(blocks, "_block").select(*docs.columns, again).drop("_copy")


def _first_of_each(docs: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The first document of each group by ``order``; ``groups`` has ``_row`` and ``_group``, once or more per row."""
    place = F.min(F.struct(*order, F.col("_row").alias("row"))).alias("place")
    rows = _keyed(docs).groupBy("_row").agg(place, F.count(F.lit(1)).alias("found"))
    grouped = staged(rows.join(groups.groupBy("_row").agg(F.min("_group").alias("_group")), "_row"))
    first = staged(grouped.groupBy("_group").agg(F.min("place").alias("first")))
    wanted = (F.col("first.row") == F.col("_row")).cast("long").alias("wanted")
    return _as_often(docs, grouped.join(first, "_group").select("_row", "found", wanted))


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_quality(_keyed(docs), "_row").groupBy(F.col("doc_id").alias("_row"))
    return _as_often(docs, judged.agg(F.count(F.lit(1)).alias("found"), F.count_if("kept").alias("wanted")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space: the longest, then the least id."""
    groups = exact_duplicates(_keyed(docs), "_row").select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("_group"))
    return _first_of_each(docs, groups, (-F.length(F.coalesce("text", F.lit("")))).alias("less"), F.col("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the least id."""
    groups = near_duplicates(_keyed(docs), "_row").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    return _first_of_each(docs, groups, F.col("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, which may be never."""
    taken = mix_sources(_keyed(docs), id_col="_row").groupBy(F.col("doc_id").alias("_row"))
    return _as_often(docs, taken.agg(F.count(F.lit(1)).alias("found"), F.sum("copies").cast("long").alias("wanted")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_text),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written and read again before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
