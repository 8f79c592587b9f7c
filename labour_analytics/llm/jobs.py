"""Jobs over a folder of corpus tables: each reads whole tables and returns one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labour_analytics.checkpoints import new_run_folder
from labour_analytics.llm import decontaminate, fingerprints, html_text, lexical_index, license_scan, near_duplicates, packing, shard_tree, token_fertility, token_files, toxicity, url_filter, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_by_token_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and token measures of every document, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = token_fertility.judge(docs, "m", carry=["doc_id"])
    return judged.select("doc_id", "m.*")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document: how many, where, and their labels.

    ``score`` is the length of the longest matched wording against the text's, in words.
    """
    found = license_scan.scan_licenses(_table(spark, folder, "documents"), "m", carry=["doc_id"])
    base = F.filter("m.matches", lambda x: x["label"].isin(*license_scan.PHRASES))
    starts = F.transform(base, lambda x: x["start"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda x: x["label"]))), ",")

    longest = F.coalesce(F.array_max(F.transform("m.matches", lambda x: x["length"])), F.lit(0))
    return found.select(
        "doc_id",
        F.col("m.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("m.matches")).alias("labels"),
        (longest / F.greatest(F.col("m.n_words"), F.lit(1))).alias("score"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark wording in every document: words hit, the items it comes from, and whether that is too much."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), "m", carry=["doc_id"])
    m = F.col("m")
    return found.select(
        "doc_id",
        m["n_words"].alias("n_words"),
        decontaminate.words_hit(m).alias("n_hit"),
        F.size(m["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(m["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_affected(m).alias("contaminated"),
        m["longest"].alias("longest_match"),
        m["longest_item"].alias("longest_item"),
    )


def held_out():
    """Documents whose labels no model may learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    grammar = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_texts(docs, grammar, "m", carry=["doc_id"])
    score = F.col("m.score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= toxicity.THRESHOLD).cast("int").alias("predicted"), "m.n_clauses", "m.first_clause"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, and list what the files hold."""
    files = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files)
    found = token_files.read_token_files(spark, files)
    return found.select(F.col("key").alias("doc_id"), "start", F.col("length").alias("n_tokens"), "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences of power-of-two lengths."""
    return packing.pack(_table(spark, folder, "documents"), with_ids=False)


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_tree.place_rows(rows, "doc_id", shard_tree.even_tree(shards, 2 * shards), shard_tree.even_tree(shards + 1, 2 * shards))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard", "region", "rack")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page's URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.RULES, url_filter.unwanted_hosts(pages)).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(_table(spark, folder, "pages"), "m", carry=["page_id", "url"])
    return found.select("page_id", "url", "m.text", "m.n_chars")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and how many others it is linked to."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("group").alias("class_id"), F.col("links").alias("n_links"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the least document that it is linked to."""
    found = fingerprints.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("group").alias("component_id"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    index = lexical_index.build_index(_table(spark, folder, "documents"))
    return lexical_index.search(index, _table(spark, folder, "benchmark")).withColumnRenamed("key", "doc_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 16 leading components, scaled to unit variance, one row for each component."""
    vectors = _table(spark, folder, "embeddings")
    model, error = whitening.fit(vectors)
    explained = F.array([F.lit(float(share)) for share in model.explained])
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
