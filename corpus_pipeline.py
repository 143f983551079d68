"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its decisions
take effect: rejected documents and near-duplicates are gone, personal data is
replaced.  The last stage turns the texts into token sequences.  Stages are
written to the cluster's shared checkpoint folder and read again, so a stage
never repeats the work of another when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.columns import unused_name
from ingot.llm.language import UNKNOWN, identified_documents
from ingot.llm.packing import pack_documents
from ingot.llm.personal_data import example_table, fit_tagger, redacted
from ingot.llm.quality import judged_documents
from ingot.llm.simhash import without_near_duplicates
from ingot.session import scratch_path
from ingot.sources.tables import read_table

# Below this fit a text is in no learnt language: too few of its n-grams are usual in the closest one.
LEAST_LANGUAGE_FIT = 0.45


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and do not look unusual.

    A NULL or empty text fails the rules.  Repeated rows are judged alike and all stay or go.
    """
    judged = unused_name(docs, "_quality")
    return judged_documents(docs, read_table(spark, folder, "labels"), judged).where(F.col(judged)["kept"]).select(docs.columns)


def documents_in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages learnt from the corpus.

    A text without letters, or NULL, is in none.  Where no row has a language,
    none can be learnt and no document stays.
    """
    name = unused_name(docs, "_language")
    found = F.col(name)
    kept = (found["lang_pred"] != UNKNOWN) & (found["fit"] >= LEAST_LANGUAGE_FIT)
    return identified_documents(docs, name).where(kept).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Of repeated rows one stays, also where their ids are NULL.  Texts without words, or NULL, are copies of each other.
    """
    return without_near_duplicates(docs)


def documents_without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind.

    A NULL text stays NULL; every row stays, and ``n_chars`` follows the new text.
    """
    text = redacted(F.col("text"), fit_tagger(example_table(spark)))
    clean = docs.withColumn("text", text)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in sequences of equal capacity.

    A NULL or empty text is its end id alone; repeated rows are packed each.
    """
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("language ID", documents_in_a_language),
    ("SimHash near-dedup", distinct_documents),
    ("PII", documents_without_personal_data),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the packed pieces of the last one."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
