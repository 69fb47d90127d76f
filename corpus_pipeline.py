"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) and works on all that the one before it kept.  All but
the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditvault.llm import classifier, jobs, near_text, repeats, secrets
from auditvault.session import saved
from auditvault.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 50256


def _with_text(row: str, text, columns: list[str]) -> list:
    """The columns of `documents` from a row's other columns and its new text, whose length is counted anew."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new[c].alias(c) if c in new else F.col(f"{row}.`{c}`").alias(c) for c in columns]


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier finds more likely good than not."""
    model = classifier.fit_on_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    row = F.struct(*docs.columns).alias("row")
    return docs.select(row, classifier.scorer(spark, model)(F.col("text")).alias("score")).where("score >= 0.5").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_text.deduplicated(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of documents that also occur elsewhere."""
    return repeats.without_repeats(docs).select(*_with_text("row", F.col("left"), docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in documents."""
    found = secrets.scan(docs.select(F.struct(*docs.columns).alias("row"), "text"), "row")
    text = F.when(F.size("spans") > 0, secrets.masked(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return found.select("row", text.alias("masked")).select(*_with_text("row", F.col("masked"), docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of fixed length."""
    return jobs.pack_documents(docs, SEQUENCE_LENGTH, END_ID, "doc_id")


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated-passage removal", without_repeated_passages),
    ("secret masking", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
