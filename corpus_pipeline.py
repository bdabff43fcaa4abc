"""The training corpus pipeline: from raw documents to packed sequences.

Four stages run one after another. Each is a function ``(spark, docs, base_dir) -> DataFrame``; what it
returns is written as Parquet and read again as the next stage's ``docs``. All but the last return
the columns they were given, whatever their names: a stage carries the whole row beside its own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.language_id import learn_languages, predict_language
from carelake.llm.mixing import mix_sources, word_count
from carelake.llm.ngram_join import similar_texts
from carelake.llm.packing import pack_sequences, token_pieces
from carelake.llm.token_ids import tokenizer_path
from carelake.workspace import run_dir

#: Tokens per training sequence.
SEQUENCE = 2048


def _with_row(docs: DataFrame, *columns: Column, without: str = "") -> DataFrame:
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != without]).alias("row"), *columns)


def _rows(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The rows that ``_with_row`` packed, with some columns changed."""
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any recognisable language: null texts and texts without a letter.

    ``lang`` becomes the recognised language, ``und`` where no document is labelled to learn from.
    """
    # texts are sent to the recognition once, not in the row as well
    lettered = _with_row(docs.where(F.col("text").rlike(r"\p{L}")), F.col("text"), without="text")
    found = predict_language(lettered, learn_languages(docs.select("doc_id", "text", "lang")))
    return _rows(found, docs, text=F.col("text"), lang=F.col("lang_pred"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents whose five-word n-grams are similar, keep one.

    Documents are told apart by id and text, so a null or repeated id loses no text; of repeated
    rows one stays. Texts without words are similar to none.
    """
    keyed = _with_row(docs, F.xxhash64("doc_id", "text").alias("key"), F.col("text"))
    classes = similar_texts(keyed.select(F.col("key").alias("doc_id"), "text"), run_dir(spark, "pipeline_join"))
    kept = classes.where("kept").select(F.col("doc_id").alias("key"))
    return _rows(keyed.drop("text").join(kept, "key", "left_semi").dropDuplicates(["key"]), docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its share of the corpus.

    Documents are told apart by id, source and text; repeated rows are drawn together. Texts without
    words are left out.
    """
    key = F.xxhash64("doc_id", "source", "text").alias("key")
    sized = docs.select(key.alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    taken = mix_sources(sized, run_dir(spark, "pipeline_mixing")).where("taken > 0")
    copies = taken.groupBy(F.col("doc_id").alias("key")).agg(F.expr("cast(max(taken div size) AS int)").alias("copies"))
    repeated = _with_row(docs, key).join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return _rows(repeated, docs)


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences; one row per piece with its token ids.

    A null text counts as empty and gives one piece that holds only the end token; repeated rows are
    packed as often as they stand there.
    """
    folder = run_dir(spark, "pipeline_packing")
    token_pieces(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE).write.parquet(f"{folder}/pieces")
    return pack_sequences(spark.read.parquet(f"{folder}/pieces"), SEQUENCE)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_join", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages on the documents of ``base_dir`` and return the last one's rows."""
    folder = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
