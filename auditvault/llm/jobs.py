"""Jobs over the text tables: each reads whole tables and returns one operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditvault.llm import archives, bpe, centroids, classifier, importance, near_text, near_vectors, packing, quality_rules, repeats, secrets, sharding
from auditvault.session import saved
from auditvault.sources.tables import read_table


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    digests = bpe.round_trip(spark, bpe.tokenizer_file())("text").alias("trip")
    return read_table(spark, folder, "documents").select("doc_id", digests).select("doc_id", "trip.*")


def packed_sequences(spark: SparkSession, folder: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens, each document followed by an end marker."""
    return pack_documents(read_table(spark, folder, "documents"), length, end_id, "doc_id")


def pack_documents(docs: DataFrame, length: int, end_id: int, *keep: str) -> DataFrame:
    """One row per piece of a document, with the columns `keep` of its document and its place in a sequence."""
    ids = bpe.encoder(docs.sparkSession, bpe.tokenizer_file())("text")
    items = saved(packing.pieces(docs.select(*keep, ids.alias("ids")), F.col("ids"), length, end_id, *keep)
                  .withColumn("item", F.monotonically_increasing_id()))
    return packing.pack(items, length).select(*keep, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def byte_balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Put every document into one of `shards` shards with near-equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = sharding.shard(docs, F.col("text_hash"), F.col("size"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def credential_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each base kind, and where all of them stand."""
    found = secrets.scan(read_table(spark, folder, "documents"), "doc_id")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in secrets.BASE),
        F.sha2(secrets.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def deduplicated_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives that hold each payload once, and report what the archives hold."""
    return archives.rewritten(read_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained on the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = classifier.fit_on_labels(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", classifier.held_out("doc_id").alias("held_out"), classifier.scorer(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def risk_controlled_quality(spark: SparkSession, folder: str, share: float = 0.02, level: float = 0.05) -> DataFrame:
    """Measure all documents and keep those within cutoffs that reject at most `share` of a language's good documents."""
    docs = read_table(spark, folder, "documents")
    measures = saved(quality_rules.measured(docs, "doc_id", "lang"))
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    known = measures.join(good, "doc_id", "left_semi").where(~quality_rules.base_failed())
    judged = quality_rules.judge(measures, quality_rules.cutoffs(known, "lang", share, level), "lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one document kept of it."""
    return near_text.grouped(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "group_id", "kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors each embedding is linked to by a cosine of at least 0.95, and the component it is in."""
    return near_vectors.linked(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when every 200-byte string that also starts elsewhere is removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs, with_text=False).select("row.*", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts; undrawn ones have no rank."""
    docs, target = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return importance.resampled(docs, target, keep=("doc_id",)).select("row.doc_id", "n_features", "weight", "score", "rank")


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, its squared distance, the inertia of clusters, and a digest of its centroid."""
    placed, found = centroids.clustered(read_table(spark, folder, "embeddings"))
    total = F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia")
    # one row per cluster
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).select("*", total)
    digest = F.sha2(F.concat_ws(",", F.transform("centroid", lambda x: x.cast("string"))), 256)
    about = inertia.join(found.select("cluster", digest.alias("centroid_sha256")), "cluster")
    placed = placed.withColumnRenamed("id", "vec_id").join(F.broadcast(about), "cluster")
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
